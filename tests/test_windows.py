"""Compare distributed window functions with plain Python, using a skewed group that spans all partitions."""

from __future__ import annotations

from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from tests.support import collect_multiset, make_df, rows
from vidmetrics.operators import windows
from vidmetrics.operators.requests import batch_video_ids
from vidmetrics.schemas import BIGINT, TEXT, build_struct_type

SCHEMA = build_struct_type(team=TEXT, id=BIGINT, value=BIGINT, sparse=BIGINT)


@pytest.fixture(scope="module")
def records():
    rng = Random(3)
    teams = ["hot"] * 300 + [None] * 200 + ["a", "b", "b", "z", "z", "z"]
    return [
        {
            "team": team,
            "id": i,
            "value": rng.choice([0, 0, 0, 1, 7, -2]),
            "sparse": rng.choice([None] * 50 + [-i]),
        }
        for i, team in enumerate(teams)
    ]


def get_sorted_group_rows(records, group_cols, row):
    return sorted(
        (other for other in records if all(other[k] == row[k] for k in group_cols)),
        key=lambda r: (r["value"], r["id"]),
    )


@pytest.mark.parametrize("group", [["team"], []])
def test_distributed_window_matches_python_reference(spark, records, group):
    result_df = windows.with_distributed_window(
        make_df(spark, records, SCHEMA),
        group,
        ["value", "id"],
        position=windows.row_position(),
        size=windows.group_size(),
        so_far=windows.running_sum("value"),
        total=windows.group_sum("value"),
        previous=windows.max_before("value"),
        lowest=windows.running_min("sparse"),
    )
    expected = []
    for row in records:
        group_rows = get_sorted_group_rows(records, group, row)
        frame_rows = group_rows[: group_rows.index(row) + 1]
        aggregates = {
            "position": len(frame_rows),
            "size": len(group_rows),
            "so_far": sum(r["value"] for r in frame_rows),
            "total": sum(r["value"] for r in group_rows),
            "previous": frame_rows[-2]["value"] if len(frame_rows) > 1 else None,
            "lowest": min(
                (r["sparse"] for r in frame_rows if r["sparse"] is not None),
                default=None,
            ),
        }
        expected.append(row | aggregates)
    assert collect_multiset(result_df) == collect_multiset(expected)


def test_distributed_window_handles_empty_input(spark):
    assert (
        rows(
            windows.with_distributed_window(
                make_df(spark, [], SCHEMA), ["team"], ["id"], n=windows.row_position()
            )
        )
        == []
    )


def test_exact_median_of_odd_and_even_sized_groups(spark, records):
    ranked_df = windows.with_distributed_window(
        make_df(spark, records, SCHEMA),
        ["team"],
        ["id"],
        place=windows.row_position(),
        size=windows.group_size(),
    )
    medians_df = ranked_df.groupBy("team").agg(
        windows.exact_median("id", "place", "size").alias("median")
    )
    expected = {
        (
            row["team"],
            median(r["id"] for r in get_sorted_group_rows(records, ["team"], row)),
        )
        for row in records
    }
    assert set(collect_multiset(medians_df, "team", "median")) == expected


def test_tied_values_have_same_percentile_rank(spark, records):
    ranks_df = windows.compute_percentile_ranks(
        make_df(spark, records, SCHEMA), [], "value", "share"
    )
    values = [row["value"] for row in records]
    assert set(collect_multiset(ranks_df, "value", "share")) == {
        (v, sum(w <= v for w in values) / len(values)) for v in set(values)
    }


def test_batch_video_ids_preserves_order_and_fills_all_but_last_request(spark):
    videos_df = spark.range(123).select(
        F.when(F.col("id") < 120, "big").otherwise("small").alias("channel_id"),
        F.col("id").cast("string").alias("video_id"),
        (-F.col("id")).alias("place"),
    )
    requests_df = batch_video_ids(videos_df, ["channel_id"], ["place"])
    assert set(
        collect_multiset(requests_df, "channel_id", "request_no", "request_key")
    ) == {
        ("big", 1, ",".join(map(str, range(119, 69, -1)))),
        ("big", 2, ",".join(map(str, range(69, 19, -1)))),
        ("big", 3, ",".join(map(str, range(19, -1, -1)))),
        ("small", 1, "122,121,120"),
    }
