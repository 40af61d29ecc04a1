from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    brute_force_components,
    make_documents_df,
    generate_words,
    get_shingles,
    with_conflicting_columns,
)
from vidmetrics.llm import divide_skip, families
from vidmetrics.llm import jaccard_join as join
from vidmetrics.llm.arrays import mix64
from vidmetrics.llm.divide_skip import InvertedIndex, merge_skip
from vidmetrics.llm.families import compute_blocking_keys
from vidmetrics.llm.jaccard_join import jaccard_join
from vidmetrics.llm.near_duplicates import SimilarityConfig


def run_jaccard_join(docs, *args, **kwargs):
    rows = jaccard_join(docs, *args, **kwargs).collect()
    return sorted(map(tuple, rows), key=lambda row: (row[0] is not None, row))


def brute_force_jaccard_join(texts, threshold_percent=90, width=3):
    shingle_sets = [get_shingles(text, width) for text in texts]
    components = brute_force_components(enumerate(texts), threshold_percent, width)
    link_counts = [
        sum(
            100 * len(left & right) >= threshold_percent * len(left | right)
            for right in shingle_sets
        )
        - 1
        for left in shingle_sets
    ]
    return [
        (doc_id, *components[doc_id], link_counts[doc_id])
        for doc_id in range(len(texts))
    ]


def apply_random_edits(words, rng, n_edits):
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = generate_words(
            rng.randrange(40), rng.randrange(2)
        )
    return words


@pytest.mark.parametrize("density", [0.02, 0.5, 0.97])
@pytest.mark.parametrize("probe_cost", [0, 0.002, 10])
def test_index_search_returns_exactly_the_rows_meeting_min_overlap(
    monkeypatch, density, probe_cost
):
    monkeypatch.setattr(divide_skip, "PROBE_COST", probe_cost)
    rng = np.random.default_rng(1)
    incidence_matrix = np.repeat(
        rng.random((120, 30)) < density, rng.integers(1, 4, 30), axis=1
    )
    incidence_matrix[:, 0] = True
    tokens = np.sort(mix64(np.arange(incidence_matrix.shape[1])))
    index = InvertedIndex([tokens[row] for row in incidence_matrix[:100]])
    for query in incidence_matrix[80:]:
        overlaps = incidence_matrix[:100].astype(int) @ query
        min_overlap = int(rng.integers(1, query.sum() + 2))
        start, end = sorted(rng.integers(0, 101, 2).tolist())
        rows, counts = index.search(tokens[query], min_overlap, start, end)
        assert list(zip(rows, counts)) == [
            (row, overlaps[row])
            for row in range(start, end)
            if overlaps[row] >= min_overlap
        ]


def test_merge_skip_skips_rows_that_cannot_reach_min_overlap(monkeypatch):
    bisect_calls = []
    original_bisect = divide_skip.bisect_right
    monkeypatch.setattr(
        divide_skip,
        "bisect_right",
        lambda *args: bisect_calls.append(1) or original_bisect(*args),
    )
    every_other_row = list(range(100_000))
    rows, counts = merge_skip(
        [every_other_row, [70_000, 70_003]], [1, 2], 3, 0, 100_000
    )
    assert (rows.tolist(), counts.tolist()) == ([70_000, 70_002], [3, 3])
    assert len(bisect_calls) < 12


@pytest.mark.parametrize(
    "threshold", [Fraction(9, 10), Fraction(3, 4), Fraction(3, 10)]
)
def test_sets_at_threshold_share_a_blocking_key(threshold):
    rng, hash_sets = random.Random(1), []
    for overlap in range(9, 500):
        n_differing = int(overlap / threshold) - overlap
        hashes = mix64(np.arange(overlap + n_differing), seed=overlap)
        n_left_only = rng.choice([0, 1, n_differing // 2])
        hash_sets += [
            np.sort(hashes[: overlap + n_left_only]),
            np.sort(np.delete(hashes, range(overlap, overlap + n_left_only))),
        ]
    keys = list(map(set, compute_blocking_keys(hash_sets, threshold).to_pylist()))
    assert all(left & right for left, right in zip(keys[::2], keys[1::2]))
    if threshold > Fraction(3, 4):
        assert not any(left & right for left, right in combinations(keys[::2], 2))


@pytest.mark.parametrize(
    ("percent", "width", "block", "counted"),
    [
        (90, 3, 500, True),
        (90, 3, 12, True),
        (60, 2, 12, True),
        (90, 3, 12, False),
        (80, 3, 5, False),
    ],
)
def test_components_and_link_counts_match_brute_force(
    spark, monkeypatch, percent, width, block, counted
):
    monkeypatch.setattr(families, "BLOCK_DOCUMENTS", block)
    rng = random.Random(2)
    chain = [generate_words(1, 150)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], rng, 2))
    cluster = [
        apply_random_edits(generate_words(2, 120), rng, rng.randrange(5))
        for _ in range(70)
    ]
    templated = [
        generate_words(3, 100)
        + generate_words(100 + seed // 2, 20)
        + generate_words(seed, 1)
        for seed in range(50)
    ]
    pairs = [
        apply_random_edits(generate_words(seed, seed), rng, 1)
        for seed in range(10, 70)
        for _ in range(2)
    ]
    texts = [" ".join(words) for words in chain + cluster + templated + pairs]
    rng.shuffle(texts)
    expected = [
        row if counted else row[:3]
        for row in brute_force_jaccard_join(texts, percent, width)
    ]
    assert (
        run_jaccard_join(
            make_documents_df(spark, texts),
            SimilarityConfig(percent / 100, width),
            count_links=counted,
        )
        == expected
    )


def test_large_cluster_of_variants_is_joined_with_linear_work(spark, monkeypatch):
    input_row_counts = []
    original_map_groups = join.map_groups
    monkeypatch.setattr(
        join,
        "map_groups",
        lambda df, *args: input_row_counts.append(df.count())
        or original_map_groups(df, *args),
    )
    monkeypatch.setattr(families, "BLOCK_DOCUMENTS", 50)
    base_words = generate_words(1, 90, 10**9)

    def make_variant(doc_id, n_edits):
        positions = {(doc_id + 30 * edit) % 80 + 5 for edit in range(n_edits)}
        return " ".join(
            f"{doc_id}.{position}" if position in positions else word
            for position, word in enumerate(base_words)
        )

    texts = [
        *(make_variant(doc_id, 1 + (doc_id >= 1000)) for doc_id in range(1500)),
        make_variant(0, 0),
    ]
    components = [
        row[2]
        for row in run_jaccard_join(make_documents_df(spark, texts), count_links=False)
    ]

    assert components == [*[0] * 1000, *range(1000, 1500), 0]
    assert sum(input_row_counts) < 1200


def test_pair_exactly_at_threshold_is_linked(spark):
    texts = [
        " ".join(generate_words(seed, 30)[:length])
        for seed, length in [(1, 20), (1, 22), (2, 19), (2, 21)]
    ]
    assert run_jaccard_join(make_documents_df(spark, texts)) == [
        (0, 18, 0, 1),
        (1, 20, 0, 1),
        (2, 17, 2, 0),
        (3, 19, 3, 0),
    ]


def test_handles_edge_case_rows(spark):
    long_text = " ".join(generate_words(1, 300_000, vocabulary=10**6))
    rows = [
        *[
            (None, "two words"),
            (1, None),
            (2, None),
            (3, " \t"),
            (4, "Two\nWORDS"),
            (5, "two words"),
            (5, "two words"),
        ],
        *[(6, "É"), (7, "é"), (8, long_text), (9, f"{long_text} more"), (9, "é")],
    ]
    assert run_jaccard_join(
        with_conflicting_columns(make_documents_df(spark, rows))
    ) == [
        *[
            (None, 1, None, 0),
            (1, 0, 1, 0),
            (2, 0, 2, 0),
            (3, 0, 3, 0),
            (4, 1, 4, 1),
            (5, 1, 4, 1),
            (5, 1, 4, 1),
        ],
        *[
            (6, 1, 6, 0),
            (7, 1, 7, 1),
            (8, 299_998, 7, 1),
            (9, 1, 7, 1),
            (9, 299_999, 7, 1),
        ],
    ]
