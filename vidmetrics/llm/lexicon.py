"""Fuzzy-match words against a lexicon within a bounded edit distance.

The terms' Levenshtein automata share prefixes in a trie, so each state of the combined automaton is a set of
trie nodes, each with the minimum edit count needed to reach it. States and transitions are built lazily and cached
in a transition table, which is used to advance all words of a chunk together, one character at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vidmetrics.llm.arrays import lengths_to_offsets

# A term ending in this wildcard is a stem: it matches any longer word with that prefix.
STEM_WILDCARD = "*"
NO_MATCH = -1

_MOST_STATES = 50_000
_DEAD, _START, _UNKNOWN = 0, 1, -1


def max_edit_distance(term: str) -> int:
    """Return the edits allowed for `term`. Short words and stems must match exactly to avoid false positives."""
    if term.endswith(STEM_WILDCARD) or len(term) < 5:
        return 0
    return 1 if len(term) < 9 else 2


@dataclass(eq=False)
class _TrieNode:
    """A prefix of one or more terms. `budget` is the maximum edit distance that any of them allows."""

    children: dict[int, _TrieNode] = field(default_factory=dict)
    budget: int = 0
    term: int = NO_MATCH
    any_ending: _TrieNode | None = None


class FuzzyLexicon:
    def __init__(self, terms: Sequence[str]):
        self._edits = [max_edit_distance(term) for term in terms]
        # Words can be truncated to this length: beyond it only stems can match, and they accept any suffix.
        self._deciding_length = (
            max((len(term) + max_edit_distance(term) for term in terms), default=0) + 1
        )
        alphabet = sorted(
            {
                ord(character)
                for term in terms
                for character in term.removesuffix(STEM_WILDCARD)
            }
        )
        # Symbol ids start at 1; characters that appear in no term map to 0.
        self._letters = np.zeros(max(alphabet, default=0) + 2, np.int32)
        self._letters[alphabet] = np.arange(1, len(alphabet) + 1)
        self._width = len(alphabet) + 1
        self._root = _TrieNode()
        for term_index, term in enumerate(terms):
            self._insert(term_index, term)
        self._forget_states()

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's closest term index (the lowest on ties, or `NO_MATCH`) and its edit distance."""
        if len(self._states) > _MOST_STATES:
            self._forget_states()
        words = pc.utf8_slice_codeunits(words, 0, self._deciding_length)
        code_points = np.frombuffer(
            "".join(words.to_numpy(zero_copy_only=False)).encode("utf-32-le"), np.uint32
        )
        symbols = self._letters[np.minimum(code_points, len(self._letters) - 1)]
        offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        states = np.full(len(words), _START)
        active = np.flatnonzero(np.diff(offsets))
        positions = offsets[active]
        while len(active):
            states[active] = self._step(states[active], symbols[positions])
            still_active = (states[active] != _DEAD) & (
                positions + 1 < offsets[active + 1]
            )
            active = active[still_active]
            positions = positions[still_active] + 1
        distances, term_indices = self._verdicts[states].T
        return term_indices, distances

    def _insert(self, number: int, term: str) -> None:
        path = [self._root]
        for character in term.removesuffix(STEM_WILDCARD):
            path.append(
                path[-1].children.setdefault(
                    int(self._letters[ord(character)]), _TrieNode()
                )
            )
        for node in path:
            node.budget = max(node.budget, self._edits[number])
        if term.endswith(STEM_WILDCARD):
            wildcard_node = path[-1].any_ending = _TrieNode(term=number)
            wildcard_node.any_ending = wildcard_node
        else:
            path[-1].term = number

    def _forget_states(self) -> None:
        self._states: list[dict[_TrieNode, int]] = []
        self._numbers: dict[frozenset, int] = {}
        self._table = np.full((2, self._width), _UNKNOWN, np.int32)
        self._verdicts = np.zeros((2, 2), np.int32)
        self._state_of([])
        self._state_of([(self._root, 0)])

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        is_uncached = self._table[states, symbols] == _UNKNOWN
        for state, symbol in set(
            zip(states[is_uncached].tolist(), symbols[is_uncached].tolist())
        ):
            successors = []
            for node, edits in self._states[state].items():
                successors.append((node, edits + 1))
                successors += [
                    (child, edits + (label != symbol))
                    for label, child in node.children.items()
                ]
                if node.any_ending:
                    successors.append((node.any_ending, edits))
            next_state = self._state_of(successors)
            self._table[state, symbol] = next_state
        return self._table[states, symbols]

    def _state_of(self, frontier: list[tuple[_TrieNode, int]]) -> int:
        """Get or create the state id for the epsilon closure of `frontier` (deleting characters from a term)."""
        min_edits: dict[_TrieNode, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, node.budget + 1):
                min_edits[node] = edits
                frontier += [(child, edits + 1) for child in node.children.values()]
        state_id = self._numbers.setdefault(
            frozenset(min_edits.items()), len(self._states)
        )
        if state_id == len(self._states):
            self._states.append(min_edits)
            if state_id == len(self._table):
                self._table = np.vstack(
                    [self._table, np.full_like(self._table, _UNKNOWN)]
                )
                self._verdicts = np.vstack(
                    [self._verdicts, np.zeros_like(self._verdicts)]
                )
            terminals = [
                (edits, node.term)
                for node, edits in min_edits.items()
                if node.term != NO_MATCH
            ]
            accepted = [
                (edits, term_index)
                for edits, term_index in terminals
                if edits <= self._edits[term_index]
            ]
            self._verdicts[state_id] = min(accepted, default=(0, NO_MATCH))
        return state_id
