"""Test scalability properties of query plans that results on small datasets cannot reveal."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import get_executed_plan
from vidmetrics.catalog import NAMED_QUERIES
from vidmetrics.operators import joins
from vidmetrics.operators.joins import lookup_join
from vidmetrics.operators.windows import row_position, with_distributed_window

NUM_ROWS = 90_000


@pytest.fixture(scope="module")
def small_cluster(spark):
    """Return a session with AQE size thresholds scaled down to kilobytes and automatic broadcast joins disabled."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="module")
def skewed(small_cluster):
    """Return a skewed DataFrame in which one third of the rows share a single key."""
    return small_cluster.range(0, NUM_ROWS, 1, 12).withColumn(
        "key", F.expr("if(id % 3 = 0, -1, id % 1000)")
    )


@pytest.fixture
def plan_of(spark, data_root):
    return lambda name: get_executed_plan(
        NAMED_QUERIES[name](spark, str(data_root / "sf0.001"))
    )


def max_partition_fraction(df: DataFrame) -> float:
    return (
        df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        / NUM_ROWS
    )


def test_lookup_join_splits_hot_key_across_partitions_unlike_plain_join(skewed):
    key_counts_df = skewed.groupBy("key").count()
    assert max_partition_fraction(skewed.join(key_counts_df, "key")) > 0.33
    assert max_partition_fraction(lookup_join(skewed, key_counts_df, ["key"])) < 0.15


def test_lookup_join_coerces_key_types_like_plain_join(spark):
    assert (
        lookup_join(
            spark.range(5), spark.range(9).selectExpr("int(id) AS id"), ["id"]
        ).count()
        == 5
    )


def test_join_side_is_broadcast_only_within_size_limit(skewed, monkeypatch):
    keys_df = skewed.select("key").distinct()
    assert "BroadcastHashJoin" in get_executed_plan(
        skewed.join(joins.materialize_join_side(keys_df), "key")
    )
    monkeypatch.setattr(joins, "MOST_BROADCAST_BYTES", 1000)
    assert "BroadcastHashJoin" not in get_executed_plan(
        skewed.join(joins.materialize_join_side(keys_df), "key")
    )


@pytest.fixture
def plans_of(small_cluster, data_root, monkeypatch):
    """Return a function that lists the plans of a query's checkpointed DataFrames, followed by its final plan."""
    df_class, plans = type(small_cluster.range(0)), []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_executed_plan(df)) or original_checkpoint(df),
    )

    def collect_plans(name):
        result = NAMED_QUERIES[name](small_cluster, str(data_root / "sf0.001"))
        return [*plans, get_executed_plan(result)]

    return collect_plans


@pytest.mark.parametrize(
    ("name", "count"),
    [("channel_scorecard", 1), ("upload_cadence", 2), ("engagement_percentiles", 3)],
)
def test_ranking_checkpoints_its_input_once(plans_of, name, count):
    assert len(plans_of(name)) - 1 == count


def test_playlist_items_are_numbered_without_checkpointing_pages(plans_of):
    assert not re.search(r"ExistingRDD.*items#", plans_of("playlist_memberships")[-1])


@pytest.mark.parametrize(
    ("job", "most_shuffles"), [("ingest", 16), ("backfill", 18), ("refresh", 3)]
)
def test_jobs_filter_payloads_with_semi_join_before_ranking(
    plans_of, job, most_shuffles
):
    *checkpoint_plans, plan = plans_of(f"preview_{job}_batch")
    assert re.search(
        r"WindowGroupLimit .*fetched_at.*Partial(\n.*(Sort|Project) .*)*\n.*Join .*LeftSemi",
        plan,
    )
    assert (
        "".join([*checkpoint_plans, plan]).count("Exchange hashpartitioning")
        <= most_shuffles
    )


def test_distributed_window_splits_hot_key_across_partitions(skewed):
    numbered_df = with_distributed_window(
        skewed, ["key"], ["id"], position=row_position()
    )
    assert max_partition_fraction(numbered_df.filter("position > 0")) < 0.06


@pytest.mark.parametrize(
    "name",
    ["latest_video_performance", "top_videos_per_channel", "current_video_details"],
)
def test_partial_window_group_limit_precedes_every_shuffle(plan_of, name):
    plan = plan_of(name)
    assert (
        len(re.findall(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan))
        == plan.count("Exchange ")
        > 0
    )


def test_refresh_window_filter_is_pushed_down_to_scan(plan_of):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(published_at",
        plan_of("recent_video_performance"),
    )


@pytest.mark.parametrize("name", ["channel_cutoffs", "backfill_coverage"])
def test_unused_title_column_is_pruned(plan_of, name):
    assert "video_title" not in plan_of(name)


@pytest.mark.parametrize(
    "name", ["daily_video_gains", "video_attribute_history", "view_spikes"]
)
def test_time_series_queries_use_one_scan_and_two_shuffles(plan_of, name):
    plan = plan_of(name)
    assert (plan.count("FileScan"), plan.count("Exchange ")) == (1, 2)


@pytest.mark.parametrize("name", ["views_at_age", "fit_view_growth"])
def test_extra_scans_in_video_age_queries_read_only_capture_columns(plan_of, name):
    plan = plan_of(name)
    assert (
        plan.count("FileScan parquet [video_id"),
        plan.count("Exchange hashpartitioning"),
    ) == (1, 2)
    other_scans = re.findall(
        r"FileScan parquet \[(?!video_id)(.*?)\]", re.sub(r"#\d+", "", plan)
    )
    assert set(other_scans) == {"data_capture_date,data_capture_timestamp_utc"}
