"""T-occurrence search: find the rows that occur in at least T of a query's posting lists.

Implements DivideSkip from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches"
(2008). The short lists are merged on a heap, and only the candidate rows produced by that merge are looked up in the
long lists.

Near-duplicates produce many identical lists, as well as lists that contain nearly every row. Identical lists are
therefore deduplicated and weighted, and each list is run-length encoded as `edges`: the inclusive start and exclusive
end of each run of consecutive rows.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from vidmetrics.llm.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_offsets,
    run_start_mask,
)

# Cost of a binary search relative to one merge step. Determines how many lists are probed instead of merged.
PROBE_COST = 0.002


class InvertedIndex:
    """Inverted index over sorted, non-empty sets of hashes. A set's row id is its position in the input."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self._stride = len(sets) + 1
        tokens = np.concatenate(sets)
        order = np.argsort(tokens, kind="stable")
        rows = lengths_to_segment_ids(np.array([len(hash_set) for hash_set in sets]))[
            order
        ]
        bounds = run_offsets(tokens[order])
        self._tokens = tokens[order[bounds[:-1]]]
        list_hashes = np.add.reduceat(mix64(rows), bounds[:-1])
        _, first_indices, self._list_of_token = np.unique(
            list_hashes, return_index=True, return_inverse=True
        )
        self._lengths = np.diff(bounds)[first_indices]
        # Offset each list into its own numeric range so that one sorted array supports binary search in all of them.
        postings = (
            lengths_to_segment_ids(self._lengths) * self._stride
            + rows[concat_ranges(bounds[first_indices], self._lengths)]
        )
        is_run_start = run_start_mask(postings - np.arange(len(postings)))
        self._edges = np.column_stack(
            [postings[is_run_start], postings[np.roll(is_run_start, -1)] + 1]
        ).ravel()
        self._offsets = np.searchsorted(
            self._edges, np.arange(len(first_indices) + 1) * self._stride
        )

    def search(
        self, query: np.ndarray, min_overlap: int, start: int, end: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows in [`start`, `end`) sharing at least `min_overlap` hashes with `query`, and their overlaps."""
        list_ids, weights = self._lists_of(query)
        if weights.sum() < min_overlap:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        max_long_weight = min(
            int(min_overlap / (PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1)),
            min_overlap - 1,
        )
        num_long = np.searchsorted(np.cumsum(weights), max_long_weight, side="right")
        merge_threshold = int(min_overlap - weights[:num_long].sum())
        rows, counts = merge_skip(
            self._edges_of(list_ids[num_long:]),
            weights[num_long:].tolist(),
            merge_threshold,
            start,
            end,
        )
        if len(rows) and num_long:
            counts += self._probe(list_ids[:num_long], weights[:num_long], rows)
        return rows[counts >= min_overlap], counts[counts >= min_overlap]

    def _lists_of(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query's distinct posting list ids, longest list first, and the number of query hashes per list."""
        positions = np.searchsorted(self._tokens, query) % len(self._tokens)
        list_ids, weights = np.unique(
            self._list_of_token[positions[self._tokens[positions] == query]],
            return_counts=True,
        )
        order = np.argsort(-self._lengths[list_ids], kind="stable")
        return list_ids[order], weights[order]

    def _edges_of(self, list_ids: np.ndarray) -> list[list[int]]:
        spans = zip(
            self._offsets[list_ids].tolist(), self._offsets[list_ids + 1].tolist()
        )
        return [
            (self._edges[start:end] % self._stride).tolist() for start, end in spans
        ]

    def _probe(
        self, list_ids: np.ndarray, weights: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Sum the weights of the lists containing each of the sorted `rows`, binary searching the larger side."""
        sizes = self._offsets[list_ids + 1] - self._offsets[list_ids]
        if len(rows) * len(list_ids) <= sizes.sum():
            return weights @ (
                np.searchsorted(
                    self._edges, list_ids[:, None] * self._stride + rows, side="right"
                )
                & 1
            )
        positions = np.searchsorted(
            rows,
            self._edges[concat_ranges(self._offsets[list_ids], sizes)] % self._stride,
        )
        deltas = np.repeat(weights, sizes)
        deltas[1::2] *= -1
        return lengths_to_offsets(np.bincount(positions, deltas, len(rows) + 1))[1:-1]


def merge_skip(
    edge_lists: Sequence[list[int]],
    weights: Sequence[int],
    min_weight: int,
    start: int,
    end: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows in [`start`, `end`) whose lists have a total weight of at least `min_weight`, and those totals.

    The active heap holds the lists containing the current row, ordered by run end. The pending heap holds the rest,
    ordered by next run start. If the active weight is too low, the merge skips to the first row that could qualify.
    """
    active_heap: list[tuple[int, int]] = []
    pending_heap = [(edges[0], list_id) for list_id, edges in enumerate(edge_lists)]
    heapify(pending_heap)
    matched_runs, row, active_weight = [], start, 0
    popped_ids: list[int] = []
    while row < end:
        while active_heap and active_heap[0][0] <= row:
            popped_ids.append(heappop(active_heap)[1])
            active_weight -= weights[popped_ids[-1]]
        while pending_heap and pending_heap[0][0] <= row:
            popped_ids.append(heappop(pending_heap)[1])
        while popped_ids:
            list_id = popped_ids.pop()
            edges = edge_lists[list_id]
            position = bisect_right(edges, row)
            if position & 1:
                active_weight += weights[list_id]
                heappush(active_heap, (edges[position], list_id))
            elif position < len(edges):
                heappush(pending_heap, (edges[position], list_id))
        if active_weight >= min_weight:
            next_boundary = min(
                active_heap[0][0], pending_heap[0][0] if pending_heap else end, end
            )
            matched_runs.append((row, next_boundary - row, active_weight))
            row = next_boundary
            continue
        weight_upper_bound = active_weight
        while weight_upper_bound < min_weight and pending_heap:
            row, list_id = heappop(pending_heap)
            weight_upper_bound += weights[list_id]
            popped_ids.append(list_id)
        if weight_upper_bound < min_weight:
            break
    run_starts, lengths, counts = np.array(matched_runs, np.int64).reshape(-1, 3).T
    return concat_ranges(run_starts, lengths), np.repeat(counts, lengths)
