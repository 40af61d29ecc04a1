"""Detect benchmark contamination by chaining and scoring n-gram matches between a document and a benchmark item."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

Span = tuple[int, int]


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document leaks a benchmark item.

    A document leaks an item if it matches at least `least_tokens` of the item's distinctive tokens, or at least a
    `least_share` fraction of them. N-grams shared by more than `most_sharing` differently worded items, such as a
    common instruction, are boilerplate and not distinctive. An item with no distinctive tokens must match in full.

    An item shorter than `window` tokens must also match in full, and one shorter than `shortest_item` must match an
    entire line or document. Length is measured separately for an item's literal text and for its template, where a
    multi-word slot counts as one token.

    Template match runs are chained if they occur in order and insertions or deletions shift each by at most
    `most_shift` tokens. Across a chain, at least a `least_consistency` fraction of the slots must be bound without
    conflict. Placeholders alone would match any table, so at least `least_literals` literal tokens must also match.

    The prefilter uses `filter_cells` * 8 bytes; allow one cell per five benchmark tokens. An undersized filter is
    slower but does not affect the results.
    """

    window: int = 8
    least_tokens: int = 13
    least_share: float = 0.8
    least_consistency: float = 0.85
    shortest_item: int = 5
    filter_cells: int = 1 << 20
    least_literals: int = 3
    most_sharing: int = 8
    most_shift: int = 64


class MatchRun(NamedTuple):
    """A run of consecutive n-grams that match at the same `offset`.

    `tokens`, `slots` and `own` are the spans it covers in the item's tokens, slots and distinctive tokens. Each binding
    pairs a slot id with the document's value at that position. Slots with the same value in the item share an id.
    """

    offset: int
    tokens: Span
    slots: Span
    own: Span
    bindings: frozenset[tuple[int, int]]


def find_leaking_chains(
    runs: Iterable[MatchRun],
    rule: LeakRule,
    total_tokens: int,
    total_slots: int,
    total_distinctive: int,
) -> Iterator[tuple[int, frozenset[tuple[int, int]]]]:
    """Yield the matched token count and bindings of each chain that leaks the item. `runs` must be in document order.

    An item without slots cannot have binding conflicts, so all of its runs form one chain regardless of position.
    """
    if total_slots:
        chains = _build_chains(runs, total_tokens, rule.most_shift)
    else:
        chains = [{run._replace(offset=0) for run in runs}]
    for chain in chains:
        matched_tokens, matched_slots, matched_distinctive = (
            _covered_length(getattr(run, field) for run in chain)
            for field in ("tokens", "slots", "own")
        )
        bindings = frozenset().union(*(run.bindings for run in chain))
        num_conflicts = len(bindings) - min(
            (len(set(values)) for values in zip(*bindings)), default=0
        )
        if matched_slots and (
            matched_tokens - matched_slots < rule.least_literals
            or 1 - num_conflicts / matched_slots < rule.least_consistency
        ):
            continue
        if (
            matched_tokens == total_tokens
            or matched_distinctive
            and (
                matched_distinctive >= rule.least_tokens
                or matched_distinctive / total_distinctive >= rule.least_share
            )
        ):
            yield matched_tokens, bindings


def _build_chains(
    runs: Iterable[MatchRun], total_tokens: int, max_shift: int
) -> Iterator[list[MatchRun]]:
    """Greedily append each run to the compatible chain with the smallest offset shift, or start a new chain.

    Chains that are too far behind to be extended are yielded and dropped from memory.
    """
    active_chains: list[list[MatchRun]] = []
    for run in runs:
        min_offset = run.offset + run.tokens[0] - total_tokens - max_shift
        yield from (chain for chain in active_chains if chain[-1].offset < min_offset)
        active_chains = [
            chain for chain in active_chains if chain[-1].offset >= min_offset
        ]
        candidates = [
            (abs(run.offset - chain[-1].offset), index)
            for index, chain in enumerate(active_chains)
            if all(
                previous < current
                for previous, current in zip(chain[-1].tokens, run.tokens)
            )
        ]
        if candidates and min(candidates)[0] <= max_shift:
            active_chains[min(candidates)[1]].append(run)
        else:
            active_chains.append([run])
    yield from active_chains


def _covered_length(spans: Iterable[Span]) -> int:
    total = max_end = 0
    for start, end in sorted(spans):
        total += max(end - max(start, max_end), 0)
        max_end = max(max_end, end)
    return total
