"""Recompression of word sequences (Jeż, "Recompression: a simple and powerful technique for word equations").

Each round replaces every run of a repeated symbol with a new symbol, partitions the alphabet into left and right
sets, and replaces every adjacent left-right pair with a new symbol. Symbol ids and the partition are derived from
content hashes, so all tasks build the same global grammar without communicating.

Identical passages are parsed identically except near their boundaries. To bound that effect, each symbol tracks its
context: the span of words that determined its creation. A symbol whose context lies inside a window is created in
every occurrence of that window, regardless of the surrounding text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np

from vidmetrics.llm.arrays import (
    hash_pairs,
    hash_windows,
    mix64,
    lengths_to_segment_ids,
    run_offsets,
)

_LEVEL_BITS = 5


@dataclass(frozen=True)
class Parse:
    """The symbol sequence after a compression step.

    `names` holds the symbol hashes, `starts` their first word offsets, and `context_starts` and `context_ends` their
    context spans. `made` holds the indices of the symbols created by this step.

    Symbol `i` replaces the slice `children[i]:children[i + 1]` of the previous step's symbols. For each of those
    child symbols, `may_join_previous` and `may_join_next` indicate whether it could merge with a neighbour on that side.
    """

    names: np.ndarray
    starts: np.ndarray
    context_starts: np.ndarray
    context_ends: np.ndarray
    made: np.ndarray
    children: np.ndarray | None = None
    may_join_previous: np.ndarray | None = None
    may_join_next: np.ndarray | None = None


def recompress(words: np.ndarray, num_rounds: int) -> Iterator[Parse]:
    """Yield the parse of a word-hash sequence after each step. A round is run compression, then pair compression."""
    positions = np.arange(len(words), dtype=np.int32)
    parse = Parse(words, positions, positions, positions + 1, positions)
    for round_index in range(num_rounds):
        parse = _compress_runs(parse, words)
        yield parse
        parse = _compress_pairs(parse, round_index)
        yield parse


class Grammar:
    """The parses of a word-hash sequence, up to the level at which symbols still fit in `window` words."""

    def __init__(self, words: np.ndarray, window: int):
        self._words = words
        self._window = window
        self._width = max(window // 2, 1)
        self._parses = (
            list(recompress(words, self._width.bit_length()))
            if len(words) >= window
            else []
        )

    def symbols(self) -> np.ndarray:
        """Return the highest-level symbol inside each window, hashed together with its context.

        Identical windows get the same symbol. Only contexts of at most half a window are eligible, so overlapping
        windows can share a symbol. Shorter contexts are extended to that width to reduce false positives.
        """
        num_windows = max(len(self._words) - self._window + 1, 0)
        context_hashes = hash_windows(self._words, self._width)
        max_ranks = context_hashes >> np.uint64(_LEVEL_BITS)
        for level, parse in enumerate(self._parses, start=1):
            starts = parse.context_starts[parse.made]
            ends = parse.context_ends[parse.made]
            is_eligible = (
                (ends - starts <= self._width)
                & (starts >= 0)
                & (starts < len(context_hashes))
            )
            hashes = hash_pairs(
                parse.names[parse.made[is_eligible]],
                context_hashes[starts[is_eligible]],
            )
            ranks = hashes >> np.uint64(_LEVEL_BITS) | np.uint64(
                level << (64 - _LEVEL_BITS)
            )
            np.maximum.at(max_ranks, starts[is_eligible], ranks)
        symbols = max_ranks[:num_windows].copy()
        for shift in range(1, self._window - self._width + 1):
            np.maximum(symbols, max_ranks[shift : shift + num_windows], out=symbols)
        return symbols

    def derivations(self, starts: np.ndarray) -> np.ndarray:
        """Return a hash of the derivation of the window at each offset in `starts`.

        At each step, symbols that could merge with a neighbour outside the window are popped from both ends, and the
        interior carries over to the next step. The popped runs and the final interior expand to exactly the window
        and are the same for every occurrence, so two windows are equal if and only if their derivations are equal.
        """
        hashes, active_windows = np.zeros(len(starts), np.uint64), np.arange(
            len(starts)
        )
        symbols, first, end = self._words, starts, starts + self._window

        def pop_runs(
            positions: np.ndarray, run_lengths: np.ndarray, from_right: bool = False
        ) -> None:
            popped = np.flatnonzero(run_lengths > 0)
            run_hashes = hash_pairs(
                symbols[positions[popped]], 2 * run_lengths[popped] + from_right
            )
            hashes[active_windows[popped]] = hash_pairs(
                hashes[active_windows[popped]], run_hashes
            )

        for parse in self._parses:
            parents = lengths_to_segment_ids(np.diff(parse.children))
            last = end - 1
            inner_first = parents[first] + parse.may_join_previous[first]
            inner_end = np.maximum(
                parents[last] + ~parse.may_join_next[last], inner_first
            )
            pop_runs(first, np.minimum(parse.children[inner_first], end) - first)
            pop_runs(last, end - parse.children[inner_end], from_right=True)
            has_interior = inner_first < inner_end
            symbols, active_windows, first, end = (
                parse.names,
                active_windows[has_interior],
                inner_first[has_interior],
                inner_end[has_interior],
            )
        for offset in range((end - first).max(initial=0)):
            pop_runs(first + offset, np.minimum(end - first - offset, 1))
        return hashes


def _compress_runs(parse: Parse, words: np.ndarray) -> Parse:
    offsets = run_offsets(parse.names)
    first, last = offsets[:-1], offsets[1:] - 1
    hashes = parse.names[first]
    starts = parse.starts[first]
    new_indices = np.flatnonzero(last > first)
    hashes[new_indices] = hash_pairs(
        hashes[new_indices], last[new_indices] - first[new_indices] + 1
    )
    # The adjacent word usually determines a run's boundary. Otherwise the context must cover the whole adjacent symbol.
    ends = np.append(starts[1:], np.int32(len(words)))
    first_words = words[starts]
    last_words = words[ends - 1]
    context_starts, context_ends = _merge_contexts(
        parse,
        first - np.append(False, last_words[1:] == last_words[:-1]),
        first,
        last,
        last + np.append(first_words[1:] == first_words[:-1], False),
    )
    contexts = np.minimum(context_starts, starts - 1), np.maximum(
        context_ends, ends + 1
    )
    all_mergeable = np.broadcast_to(True, len(parse.names))
    return Parse(
        hashes, starts, *contexts, new_indices, offsets, all_mergeable, all_mergeable
    )


def _compress_pairs(parse: Parse, seed: int) -> Parse:
    is_left = mix64(parse.names, seed).view(np.int64) < 0
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    first = np.flatnonzero(np.append(True, ~is_pair_start[:-1]))
    hashes = parse.names[first]
    new_indices = np.flatnonzero(is_pair_start[first])
    hashes[new_indices] = hash_pairs(
        hashes[new_indices], parse.names[first[new_indices] + 1]
    )
    # Pairing depends on the next symbol for a left symbol, and on the previous symbol for a right symbol.
    neighbours = np.clip(
        np.where(is_left[first], first + 1, first - 1), 0, len(is_left) - 1
    )
    contexts = _merge_contexts(parse, first, neighbours)
    children = np.append(first, len(is_left))
    return Parse(
        hashes, parse.starts[first], *contexts, new_indices, children, ~is_left, is_left
    )


def _merge_contexts(
    parse: Parse, *symbol_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, element-wise, the smallest span that covers the contexts of the symbols at `symbol_indices`."""
    return (
        reduce(
            np.minimum, (parse.context_starts[indices] for indices in symbol_indices)
        ),
        reduce(np.maximum, (parse.context_ends[indices] for indices in symbol_indices)),
    )
