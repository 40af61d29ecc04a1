from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from vidmetrics.llm import search
from vidmetrics.llm.search import ImpactIndex, find_top_k_matches


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def collect_ranked(matches_df):
    return [tuple(row) for row in matches_df.orderBy("query_id", "rank").collect()]


def brute_force_top_k(matrix, query_id, k):
    return sorted(
        (-int(row @ matrix[query_id]), vec_id)
        for vec_id, row in enumerate(matrix)
        if vec_id != query_id
    )[:k]


@pytest.mark.parametrize(
    "largest, density", [(1, 1.0), (300, 1.0), (300, 0.1), (10**8, 0.7), (5, 0.0)]
)
def test_index_is_exact_for_dense_sparse_tied_and_large_values(largest, density):
    rng = np.random.default_rng(largest)
    matrix = rng.integers(-largest, largest + 1, (500, 24)) * (
        rng.random((500, 24)) < density
    )
    matrix[100:250] = matrix[0]
    index = ImpactIndex.build(np.arange(500), matrix)
    for query_id in range(0, 500, 13):
        ids, scores = index.search(matrix[query_id], 10, query_id)
        assert list(zip(-scores, ids)) == brute_force_top_k(matrix, query_id, 10)


def test_pruning_leaves_few_candidates_to_rescore():
    matrix = (np.random.default_rng(0).normal(size=(4000, 64)) * 128).astype(int)
    index = ImpactIndex.build(np.arange(4000), matrix)
    assert len(index.possible_members(matrix[0], 10, np.arange(1, 4000))) <= 500


def test_sharded_and_blocked_search_is_exact_and_indexes_each_shard_once(
    spark, monkeypatch
):
    build_count = spark.sparkContext.accumulator(0)
    original_index_shard = search._index_shard
    monkeypatch.setattr(
        search,
        "_index_shard",
        lambda *args: build_count.add(1) or original_index_shard(*args),
    )
    embeddings = np.random.default_rng(1).integers(-3, 4, (200, 6)) / 7
    vectors_df = vectors(spark, list(enumerate(embeddings.tolist())))
    matrix = np.floor(embeddings * 1024).astype(int)
    assert collect_ranked(
        find_top_k_matches(
            vectors_df,
            vectors_df.filter("vec_id < 30"),
            shard_vectors=25,
            block_bytes=500,
        )
    ) == [
        (query_id, rank, vec_id, -negated_score)
        for query_id in range(30)
        for rank, (negated_score, vec_id) in enumerate(
            brute_force_top_k(matrix, query_id, 10), start=1
        )
    ]
    assert build_count.value == 200 / 25


def test_ranks_finite_vectors_of_any_magnitude(spark):
    first_components = [1.0, 3e6, 0.5, 1e30, -1.7e308, 2.0**40 + 2.0**-10]
    vectors_df = vectors(
        spark,
        [
            (vec_id, [value, 1e200 * (vec_id == 2)])
            for vec_id, value in enumerate(first_components)
        ],
    )
    assert [
        row[2:]
        for row in collect_ranked(
            find_top_k_matches(vectors_df, vectors_df.filter("vec_id = 0"))
        )
    ] == [
        (3, None),
        (5, 2**60 + 1024),
        (1, 3_145_728_000_000),
        (2, 524_288),
        (4, None),
    ]


def test_handles_edge_case_rows(spark):
    invalid_embeddings = [None, [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    valid_rows = [
        (0, [1.0, 2.0]),
        (1, [-0.5]),
        (2, []),
        (3, [1.0, 1.0, 9.0]),
        (3, [1.0, 1.0, 9.0]),
        (3, [5.0]),
        (4, [3.9]),
    ]
    vectors_df = with_conflicting_columns(
        vectors(
            spark,
            [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_embeddings, start=10)],
        )
    )
    assert collect_ranked(
        find_top_k_matches(
            vectors_df, vectors_df.filter("vec_id = 0 or vec_id >= 10"), scale=1
        )
    ) == [
        (0, 1, 3, 3),
        (0, 2, 4, 3),
        (0, 3, 2, 0),
        (0, 4, 1, -1),
    ]
    assert (
        collect_ranked(find_top_k_matches(vectors_df.limit(0), vectors_df))
        == collect_ranked(find_top_k_matches(vectors_df, vectors_df.limit(0)))
        == []
    )
