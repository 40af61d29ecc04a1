from __future__ import annotations

from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from tests.llm.support import make_documents_df, with_conflicting_columns
from tests.support import get_executed_plan
from vidmetrics.llm.sharding import assign_shards, document_size, write_shards


def group_by_shard(assigned_df):
    shards = {
        shard: list(rows)
        for shard, rows in groupby(
            assigned_df.orderBy("shard", "slot").collect(), lambda row: row.shard
        )
    }
    assert all(
        [row.slot for row in rows] == list(range(len(rows))) for rows in shards.values()
    )
    return shards


@pytest.mark.parametrize(
    "key, row_id",
    [
        ("id * 7919 % 10007", "id"),
        ("if(id % 3 = 0, 5000, id)", "id"),
        ("if(id % 3 = 0, 5000, id)", "0"),
    ],
    ids=["spread keys", "a third under one key", "a third repeats one row"],
)
def test_shards_are_balanced_by_bytes_and_ordered_by_key(spark, key, row_id):
    input_df = spark.range(20_000).selectExpr(
        f"{key} as k", f"{row_id} as i", "if(id < 2000, 200, 1 + id % 20) as bytes"
    )
    shards = group_by_shard(
        assign_shards(input_df, 12, F.col("k"), F.col("i"), F.col("bytes"))
    )
    sizes = [sum(row.bytes for row in shard) for shard in shards.values()]
    assert list(shards) == list(range(12)) and sizes == pytest.approx(
        [sum(sizes) / 12] * 12, rel=0.02
    )
    ordered_rows = [row[:3] for shard in shards.values() for row in shard]
    assert sorted(ordered_rows) == sorted(map(tuple, input_df.collect()))
    assert [row[:2] for row in ordered_rows] == sorted(row[:2] for row in ordered_rows)


def test_shard_boundaries_are_within_two_ranges_of_exact_weighted_quantiles(spark):
    input_df = spark.range(30_000).selectExpr(
        "id", "xxhash64(id) AS k", "if(id % 97 = 0, 400, 1 + id % 7) AS bytes"
    )
    assigned_rows = (
        assign_shards(input_df, 10, F.col("k"), F.col("id"), F.col("bytes"), 32)
        .orderBy("k")
        .collect()
    )
    cumulative_bytes = list(accumulate(row.bytes for row in assigned_rows))
    shard_boundaries = {
        row.shard: offset for row, offset in zip(assigned_rows, cumulative_bytes)
    }
    exact_boundaries = [
        next(
            offset
            for offset in cumulative_bytes
            if offset * 10 >= cumulative_bytes[-1] * decile
        )
        for decile in range(1, 11)
    ]
    assert list(shard_boundaries.values()) == pytest.approx(
        exact_boundaries, abs=2 * cumulative_bytes[-1] / (10 * 32)
    )


def test_small_key_groups_are_colocated_regardless_of_partitioning(spark):
    input_df = spark.range(6000).selectExpr("id", "cast(id % 2000 as string) as k")
    baseline_rows, repartitioned_rows = (
        assign_shards(df, 5, F.col("k"), F.col("id"), F.lit(10), 32).collect()
        for df in (input_df, input_df.repartition(7))
    )
    assert sorted(baseline_rows) == sorted(repartitioned_rows)
    assert len({(row.k, row.shard) for row in baseline_rows}) == 2000


def test_splitters_are_not_projected_into_rows(spark):
    assigned_df = assign_shards(spark.range(100), 2, F.col("id"), F.col("id"), F.lit(1))
    assert "AS splitters" not in get_executed_plan(assigned_df)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, None),
        (None, "é"),
        (3, "same"),
        (3, "same"),
        (4, "x" * 3_000_000),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    shards = group_by_shard(
        assign_shards(docs_df, 4, F.col("text"), F.col("doc_id"), F.length("text"))
    )
    assert [row.doc_id for shard_rows in shards.values() for row in shard_rows] == [
        None,
        1,
        2,
        3,
        3,
        4,
        None,
    ]
    assert (len(shards[0]), shards[2][0].doc_id) == (5, 4)
    assert shards[2][0]["a.b"] == shards[2][0]["size"] == "extra"
    assert [row[0] for row in docs_df.select(document_size()).limit(4).collect()] == [
        8,
        8,
        8,
        10,
    ]


def test_written_shards_contain_each_document_exactly_once(spark, tmp_path):
    docs_df = make_documents_df(spark, [f"text {i}" for i in range(300)])
    write_shards(docs_df, str(tmp_path / "shards"), 3)
    shards = group_by_shard(spark.read.parquet(str(tmp_path / "shards")))
    assert sorted(
        row[:2] for shard_rows in shards.values() for row in shard_rows
    ) == sorted(map(tuple, docs_df.collect()))
    assert [len(shard_rows) for shard_rows in shards.values()] == pytest.approx(
        [100] * 3, abs=3
    )
