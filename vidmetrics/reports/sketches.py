"""Approximate aggregations using fixed-size, mergeable sketches, for metrics that would otherwise need a large shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidmetrics.functions import month_text, words
from vidmetrics.operators.series import get_daily_rows_with_age, build_date_spine
from vidmetrics.operators.snapshots import REFRESH_DAYS, get_latest_per_video
from vidmetrics.reports.measures import fill_subtotal_label
from vidmetrics.schemas import CAPTURE_DATE
from vidmetrics.scratch import materialize_with_metrics

# Theta sketches keep the 2**14 smallest hashes: exact up to that many ids, and a standard error of 0.8%
# beyond. Unlike Spark's HLL sketches, their estimate is not affected by row order or duplicates.
SKETCH_BITS = 14

VIEW_PERCENTILES = (10, 50, 90, 99)
PERCENTILE_ACCURACY = 2_000

# A frequent-items sketch that tracks n items overestimates by at most 3.5 / n of all occurrences.
FREQUENT_ITEMS_ERROR = 3.5
MOST_TRACKED_ITEMS = 1_000_000
SKETCHES_PER_MERGE = 128


def _build_theta_sketch(column: str) -> Column:
    return F.theta_sketch_agg(column, SKETCH_BITS)


def _estimate_union_count(sketch_column: str) -> Column:
    return F.theta_sketch_estimate(F.theta_union_agg(sketch_column, SKETCH_BITS))


def captured_videos(snapshots: DataFrame) -> DataFrame:
    """Roll up row counts and approximate distinct video counts by channel and capture month, by channel, and overall."""
    monthly_sketches = snapshots.groupBy(
        "channel_id", month_text(F.col(CAPTURE_DATE)).alias("capture_month")
    ).agg(
        F.count("*").alias("row_count"), _build_theta_sketch("video_id").alias("videos")
    )
    rollup_level = (F.grouping("channel_id") + F.grouping("capture_month")).cast("int")
    rollup_df = monthly_sketches.rollup("channel_id", "capture_month").agg(
        F.get(F.lit(["channel_month", "channel", "total"]), rollup_level).alias(
            "level"
        ),
        F.sum("row_count").alias("row_count"),
        _estimate_union_count("videos").alias("approx_videos"),
    )
    return rollup_df.select(
        "level",
        fill_subtotal_label("channel_id"),
        fill_subtotal_label("capture_month"),
        "row_count",
        "approx_videos",
    )


def daily_summaries(snapshots: DataFrame) -> DataFrame:
    """Return the row count and the video and channel sketches per capture date, to be stored and merged later."""
    return snapshots.groupBy(CAPTURE_DATE).agg(
        F.count("*").alias("row_count"),
        _build_theta_sketch("video_id").alias("videos"),
        _build_theta_sketch("channel_id").alias("channels"),
    )


def estimate_rolling_activity(
    summaries: DataFrame, window_lengths: Sequence[int] = (7, 28)
) -> DataFrame:
    """Return row counts and approximate distinct video and channel counts over trailing windows ending on each date.

    `window_lengths` are in days. Only the output of `daily_summaries` is needed.
    """
    window_days = F.explode(F.lit(list(window_lengths)))
    end_dates = F.sequence(
        CAPTURE_DATE, F.date_add(CAPTURE_DATE, F.col("window_days") - 1)
    )
    window_totals = (
        summaries.withColumn("window_days", window_days)
        .withColumn("end_date", F.explode(end_dates))
        .groupBy("end_date", "window_days")
        .agg(
            F.sum("row_count").alias("row_count"),
            _estimate_union_count("videos").alias("approx_videos"),
            _estimate_union_count("channels").alias("approx_channels"),
        )
    )
    windows = build_date_spine(summaries).select(
        F.col(CAPTURE_DATE).alias("end_date"), window_days.alias("window_days")
    )
    return windows.join(window_totals, ["end_date", "window_days"], "left").fillna(0)


def estimate_view_percentiles(
    snapshots: DataFrame, days: int = REFRESH_DAYS
) -> DataFrame:
    """Return the video count and approximate view count percentiles for each video age up to `days`."""
    views_by_age = get_daily_rows_with_age(snapshots, "view_count").filter(
        F.col("age_days").between(0, days)
    )
    percentiles = F.percentile_approx(
        "view_count",
        [percent / 100 for percent in VIEW_PERCENTILES],
        PERCENTILE_ACCURACY,
    )
    return views_by_age.groupBy("age_days").agg(
        F.count("*").alias("videos"),
        *(
            percentiles[index].alias(f"p{percent}_views")
            for index, percent in enumerate(VIEW_PERCENTILES)
        ),
    )


def find_frequent_words(
    snapshots: DataFrame, share: float = 0.01, error: float = 0.002
) -> DataFrame:
    """Return every word that appears in at least `share` of the latest titles, and none below `share - error`.

    Counts are off by less than `error` times the number of titles. Each task builds frequent-items sketches, sized
    from the observed average words per title, so the long tail of rare words is never shuffled.
    """
    titles = get_latest_per_video(snapshots, "video_title").select(
        words("video_title").alias("words")
    )
    titles, metrics = materialize_with_metrics(
        titles, titles=F.count("*"), words_per_title=F.avg(F.size("words"))
    )
    items = titles.select(F.explode("words").alias("item"))
    # A sketch overestimates by up to the error margin and omits items whose count is below twice that margin.
    error_margin = error / 3
    tracked = math.ceil(
        FREQUENT_ITEMS_ERROR * max(metrics["words_per_title"] or 0, 1) / error_margin
    )
    frequent_items = _estimate_item_counts(items, tracked).filter(
        F.col("count") >= (share - 2 * error_margin) * metrics["titles"]
    )
    return frequent_items.select(
        F.col("item").alias("word"), F.col("count").alias("approx_videos")
    )


def _estimate_item_counts(items: DataFrame, tracked: int) -> DataFrame:
    """Estimate the `count` of each frequent `item`. Sketches are merged in groups, never all in one task.

    Spark limits the size of a sketch, so items are hash-bucketed across enough sketches to hold `tracked` items.
    """
    num_buckets = math.ceil(tracked / MOST_TRACKED_ITEMS)
    sketch_size = F.lit(math.ceil(tracked / num_buckets))
    groups = items.groupBy(
        F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE),
        F.pmod(F.hash("item"), F.lit(num_buckets)),
    )
    top_items = groups.agg(
        F.call_function("approx_top_k", "item", sketch_size, sketch_size).alias("top")
    )
    return (
        top_items.select(F.inline("top"))
        .groupBy("item")
        .agg(F.sum("count").alias("count"))
    )
