from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    brute_force_components,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)
from vidmetrics.llm import near_duplicates as operator
from vidmetrics.llm.arrays import mix64
from vidmetrics.llm.hyperminhash import (
    Banding,
    estimate_similarity,
    expected_collisions,
    may_reach_threshold,
    compute_sketches,
)
from vidmetrics.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicates,
)


def components(docs, config=SimilarityConfig()):
    return {
        row.doc_id: (row.n_shingles, row.component_id)
        for row in near_duplicates(docs, config).collect()
    }


def hash_range(start, end, seed):
    return np.sort(mix64(mix64(np.arange(start, end)), seed))


def apply_random_edits(words, rng, n_edits):
    edited_words = list(words)
    for _ in range(n_edits):
        edited_words[rng.randrange(len(edited_words))] = f"edit{rng.random()}"
    return " ".join(edited_words)


def test_components_match_brute_force_when_buckets_span_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(operator, "BLOCK_DOCUMENTS", 8)
    rng = random.Random(1)
    shared_prefix = generate_words(1, 60)
    chain_words = generate_words(2, 400)
    texts = [
        *(
            apply_random_edits(generate_words(3, 120), rng, rng.randrange(6))
            for _ in range(120)
        ),
        *(
            " ".join(shared_prefix + generate_words(100 + i, rng.randrange(8, 25)))
            for i in range(80)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)),
        *(" ".join(generate_words(200 + i, 12, vocabulary=2)) for i in range(60)),
    ]
    rng.shuffle(texts)
    assert components(make_documents_df(spark, texts)) == brute_force_components(
        enumerate(texts)
    )


def test_custom_threshold_and_shingle_length(spark):
    rng = random.Random(2)
    texts = [
        apply_random_edits(generate_words(i % 15, 40), rng, rng.randrange(8))
        for i in range(60)
    ]
    assert components(
        make_documents_df(spark, texts), SimilarityConfig(0.5, 3)
    ) == brute_force_components(enumerate(texts), 50, 3)


def test_handles_boundary_values_and_edge_case_rows(spark):
    long_text = generate_words(5, 150_000, vocabulary=10**9)
    rows = [
        (1, "a b c d e f g h"),
        (2, "A B\tc\nd\x0be\x0cf\rg"),
        (3, "a b c d e f"),
        (4, "Only two"),
        (5, " only  TWO "),
        (6, "É"),
        (7, "é"),
        (8, None),
        (9, ""),
        (10, " \n"),
        (None, "Only two"),
        (None, None),
        (11, "x x x x x"),
        (12, "x x x x x x x"),
        (12, "x x x x x x x"),
        (-13, " ".join(long_text)),
        (2**62, " ".join(long_text[:120_000])),
        (15, " ".join(long_text[:80_000])),
    ]
    result = near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    assert sorted(map(tuple, result), key=str) == sorted(
        [
            (1, 4, 1, True),
            (2, 3, 1, False),
            (3, 2, 3, True),
            (4, 1, 4, True),
            (5, 1, 4, False),
            (6, 1, 6, True),
            (7, 1, 7, True),
            (8, 0, 8, True),
            (9, 0, 9, True),
            (10, 0, 10, True),
            (None, 1, None, True),
            (None, 0, None, True),
            (11, 1, 11, True),
            (12, 1, 11, False),
            (12, 1, 11, False),
            (-13, 149_996, -13, True),
            (2**62, 119_996, -13, False),
            (15, 79_996, 15, True),
        ],
        key=str,
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (1, "same"),
        (1, "same"),
        (2, "same"),
        (3, None),
        (4, None),
        (None, "same"),
        (5, "b"),
        (5, "a"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [row[:2] for row in deduped_df.orderBy("doc_id").collect()] == [
        (None, "same"),
        (1, "same"),
        (3, None),
        (4, None),
        (5, "a"),
    ]


def test_large_cluster_is_compared_in_bounded_blocks_not_all_pairs(spark, monkeypatch):
    group_sizes = []
    original_map_groups = operator.map_groups

    def spy_map_groups(df, key, *args):
        group_sizes.extend(row["count"] for row in df.groupBy(key).count().collect())
        return original_map_groups(df, key, *args)

    monkeypatch.setattr(operator, "map_groups", spy_map_groups)
    text = F.concat(F.lit(" ".join(generate_words(1, 200)) + " "), F.col("id"))
    cluster_df = spark.range(3000).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    assert near_duplicates(cluster_df).filter("kept").count() == 1
    assert max(group_sizes) <= operator.BLOCK_DOCUMENTS and sum(group_sizes) < 3 * 3000


@pytest.mark.parametrize("union", [4, 20, 400, 8000])
def test_pairs_at_threshold_pass_banding_and_similarity_estimate_filters(union):
    banding = Banding.for_threshold(0.75)
    subset_size = union * 3 // 4
    left_sketches = compute_sketches(
        [hash_range(0, union, seed) for seed in range(300)]
    )
    right_sketches = compute_sketches(
        [hash_range(0, subset_size, seed) for seed in range(300)]
    )
    assert (
        (banding.keys(left_sketches) == banding.keys(right_sketches)).sum(axis=1)
        >= banding.least_shared
    ).all()
    results = [
        estimate_similarity(left, union, right[None], np.array([subset_size]))
        for left, right in zip(left_sketches, right_sketches)
    ]
    estimates, occupied_counts = map(np.concatenate, zip(*results))
    assert may_reach_threshold(0.75, estimates, occupied_counts).all()
    assert estimates.mean() == pytest.approx(0.75, abs=0.01)


def test_expected_collisions_match_observed_for_disjoint_sets():
    left_sketches = compute_sketches([hash_range(0, 3000, seed) for seed in range(200)])
    right_sketches = compute_sketches(
        [hash_range(3000, 8000, seed) for seed in range(200)]
    )
    observed = np.mean(
        [((right_sketches == left) & (left != 0)).sum(axis=1) for left in left_sketches]
    )
    assert observed == pytest.approx(
        expected_collisions(3000, np.array([5000]))[0], rel=0.1
    )
