"""Gains (deltas of cumulative counters) per video, channel and cohort.

Channel and cohort windows run after aggregating by date, so the date range bounds their partition size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidmetrics.functions import utc_week
from vidmetrics.operators.series import (
    get_daily_rows_with_age,
    daily_window,
    days_elapsed,
    counter_gain,
    compute_one_day_gains,
    previous_value,
    day_range_window,
)
from vidmetrics.operators.snapshots import dedupe_daily
from vidmetrics.operators.windows import top_per_group
from vidmetrics.reports.measures import TOTAL_COLUMNS
from vidmetrics.schemas import CAPTURE_DATE, COUNTER_COLUMNS, SNAPSHOT_KEY


def compute_video_gains(snapshots: DataFrame) -> DataFrame:
    """Compute days elapsed and view, like and comment gains between each video's successive daily snapshots."""
    return dedupe_daily(snapshots, "channel_id", *COUNTER_COLUMNS).select(
        *SNAPSHOT_KEY,
        "channel_id",
        "view_count",
        days_elapsed().alias("days_elapsed"),
        counter_gain("view_count").alias("view_gain"),
        counter_gain("like_count").alias("like_gain"),
        counter_gain("comment_count").alias("comment_gain"),
    )


def compute_daily_totals(snapshots: DataFrame) -> DataFrame:
    """Compute each channel's totals for every day, using each video's latest snapshot as of that day.

    Video rows are not forward-filled. Instead, each daily row adds its values to its channel and reverses
    the previous row's contribution; a running sum of these deltas gives the totals.
    """
    current_values = F.struct("channel_id", *COUNTER_COLUMNS)
    daily_rows = dedupe_daily(snapshots, "channel_id", *COUNTER_COLUMNS).withColumn(
        "before", previous_value(current_values)
    )
    signed_entries = F.array(
        current_values.withField("sign", F.lit(1)),
        F.col("before").withField("sign", F.lit(-1)),
    )
    sign = F.col("sign")
    deltas = (
        daily_rows.select(CAPTURE_DATE, F.inline(signed_entries))
        .filter(sign.isNotNull())
        .groupBy("channel_id", CAPTURE_DATE)
        .agg(
            F.count_if(sign > 0).alias("captured"),
            F.sum(sign).alias("videos"),
            *(
                F.sum(sign * F.col(counter)).alias(name)
                for name, counter in TOTAL_COLUMNS.items()
            ),
        )
    )
    channel_window = daily_window("channel_id")
    max_capture_date = snapshots.select(F.max(CAPTURE_DATE)).scalar()
    running_totals = deltas.withColumns(
        {
            "holds_until": F.date_sub(F.lead(CAPTURE_DATE).over(channel_window), 1),
            **{
                name: F.sum(name).over(channel_window)
                for name in ["videos", *TOTAL_COLUMNS]
            },
        }
    )
    daily_totals = running_totals.withColumn(
        "as_of_date",
        F.explode(
            F.sequence(CAPTURE_DATE, F.coalesce("holds_until", max_capture_date))
        ),
    )
    captured_count = F.when(
        F.col("as_of_date") == F.col(CAPTURE_DATE), F.col("captured")
    ).otherwise(0)
    return daily_totals.select(
        "channel_id",
        "as_of_date",
        "videos",
        captured_count.alias("captured_videos"),
        *TOTAL_COLUMNS,
    )


def compute_rolling_gains(snapshots: DataFrame) -> DataFrame:
    """Compute daily, 7-day and 28-day view gains and the week-over-week ratio per channel and capture date."""
    gains = dedupe_daily(snapshots, "channel_id", "view_count").withColumn(
        "gain", counter_gain("view_count")
    )
    daily_gains = gains.groupBy("channel_id", CAPTURE_DATE).agg(
        F.coalesce(F.sum("gain"), F.lit(0)).alias("gain_1d")
    )

    def sum_gains(start_offset: int, end_offset: int) -> Column:
        return F.coalesce(
            F.sum("gain_1d").over(
                day_range_window(start_offset, end_offset, "channel_id")
            ),
            F.lit(0),
        )

    rolling_gains = daily_gains.withColumns(
        {
            "gain_7d": sum_gains(-6, 0),
            "gain_28d": sum_gains(-27, 0),
            "gain_previous_7d": sum_gains(-13, -7),
        }
    )
    previous_week_gain = F.col("gain_previous_7d")
    return rolling_gains.withColumn(
        "week_over_week",
        F.when(previous_week_gain > 0, F.col("gain_7d") / previous_week_gain),
    )


def rank_trending_videos(snapshots: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each day's `top_n` videos by day-over-day view gain, with their rank on the previous day."""
    positive_gains = compute_one_day_gains(
        snapshots, "channel_id", "video_title"
    ).filter(F.col("view_gain") > 0)
    ranked = top_per_group(
        positive_gains,
        [CAPTURE_DATE],
        [F.desc("view_gain"), "video_id"],
        top_n,
        "chart_rank",
    )
    previous_rank = F.when(days_elapsed() == 1, previous_value("chart_rank")).alias(
        "previous_rank"
    )
    return ranked.select(
        CAPTURE_DATE,
        "chart_rank",
        "video_id",
        "channel_id",
        "video_title",
        "view_gain",
        previous_rank,
    )


def detect_view_spikes(
    snapshots: DataFrame,
    factor: float = 3,
    min_gain: int = 100,
    min_baseline_days: int = 3,
) -> DataFrame:
    """Find days when a video gained at least `factor` times its median daily gain over the previous 7 days.

    Gains below `min_gain` and baselines with fewer than `min_baseline_days` observations are excluded as noise.
    """
    baseline_gains = F.sort_array(
        F.collect_list("view_gain").over(day_range_window(-7, -1))
    )
    gains = compute_one_day_gains(snapshots, "channel_id").withColumn(
        "week", baseline_gains
    )
    baseline_days = F.size("week")
    median = (
        F.get("week", F.shiftright(baseline_days - 1, 1))
        + F.get("week", F.shiftright(baseline_days, 1))
    ) / 2
    with_baseline = gains.select(
        *SNAPSHOT_KEY,
        "channel_id",
        "view_gain",
        median.alias("baseline_gain"),
        baseline_days.alias("baseline_days"),
    )
    return with_baseline.filter(
        (F.col("baseline_days") >= min_baseline_days)
        & (F.col("view_gain") >= min_gain)
        & (F.col("view_gain") >= factor * F.col("baseline_gain"))
    )


def compute_cohort_gains(snapshots: DataFrame) -> DataFrame:
    """Aggregate view gains by publish-week cohort and video age in weeks."""
    daily_rows = get_daily_rows_with_age(snapshots, "view_count").withColumn(
        "gain", counter_gain("view_count")
    )
    has_valid_gain = F.col("gain").isNotNull() & (F.col("age_days") >= 0)
    week_of_life = F.when(
        has_valid_gain, F.floor(F.col("age_days") / 7).cast("int")
    ).alias("week_of_life")
    # Each video has exactly one row with a null gain, so counting those gives the cohort size in the same pass.
    per_video = daily_rows.groupBy(
        "video_id", utc_week("published_at").alias("cohort_week"), week_of_life
    ).agg(
        F.sum("gain").alias("gain"),
        F.count_if(F.col("gain").isNull()).alias("first_rows"),
    )
    cohort_totals = per_video.groupBy("cohort_week", "week_of_life").agg(
        F.sum("first_rows").alias("first_rows"),
        F.count("*").alias("observed_videos"),
        F.sum("gain").alias("view_gain"),
    )
    return cohort_totals.select(
        "cohort_week",
        "week_of_life",
        F.sum("first_rows")
        .over(Window.partitionBy("cohort_week"))
        .alias("cohort_videos"),
        "observed_videos",
        "view_gain",
        (F.col("view_gain") / F.col("observed_videos")).alias("gain_per_video"),
    ).filter(F.col("week_of_life").isNotNull())
