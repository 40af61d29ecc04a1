"""Video lifecycle reports: views at fixed ages, view milestones and attribute changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidmetrics.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
)
from vidmetrics.operators.series import (
    get_daily_rows_with_age,
    daily_window,
    preceding_days_window,
    previous_value,
    day_range_window,
)
from vidmetrics.operators.snapshots import dedupe_daily
from vidmetrics.schemas import CAPTURE_DATE, CAPTURED_AT, PLAYLIST_COLUMNS

LAUNCH_AGES = (1, 7, 14, 21)
MILESTONES = (1_000, 10_000, 100_000, 1_000_000)
TRACKED_ATTRIBUTES = ("video_title", "channel_name", *PLAYLIST_COLUMNS)


def interpolate_views(
    snapshots: DataFrame, ages: Sequence[int] = LAUNCH_AGES
) -> DataFrame:
    """Linearly interpolate each video's views at `ages` days after publication from the two surrounding captures.

    Jobs run at a fixed hour but videos are published at any time, so raw snapshots are not comparable.
    Values are never extrapolated. `span_hours` is the interval between the two captures.
    """
    daily_rows = get_daily_rows_with_age(
        snapshots, CAPTURED_AT, "view_count", from_latest=["channel_id"]
    )

    def find_bounding_captures(age: int) -> Column:
        target_micros = (
            F.unix_micros("published_at") + age * SECONDS_PER_DAY * MICROS_PER_SECOND
        )
        offset_micros = F.unix_micros(CAPTURED_AT) - target_micros
        capture = F.struct((-F.abs(offset_micros)).alias("nearness"), "view_count")
        return F.struct(
            F.lit(age).alias("age_days"),
            F.max(F.when(offset_micros <= 0, capture)).alias("before"),
            F.max(F.when(offset_micros >= 0, capture)).alias("after"),
        )

    videos = daily_rows.groupBy("video_id", "channel_id").agg(
        F.array(*map(find_bounding_captures, ages)).alias("targets")
    )
    before, after = F.col("before"), F.col("after")
    span_micros = -(before["nearness"] + after["nearness"])
    fraction = F.coalesce(F.try_divide(-before["nearness"], span_micros), F.lit(0.0))
    estimate = (
        before["view_count"] + (after["view_count"] - before["view_count"]) * fraction
    )
    return (
        videos.select("video_id", "channel_id", F.inline("targets"))
        .filter(before.isNotNull() & after.isNotNull())
        .select(
            "video_id",
            "age_days",
            "channel_id",
            estimate.alias("estimated_views"),
            (span_micros / (SECONDS_PER_HOUR * MICROS_PER_SECOND)).alias("span_hours"),
        )
    )


def find_view_milestones(
    snapshots: DataFrame, milestones: Sequence[int] = MILESTONES
) -> DataFrame:
    """Return the capture date and age at which each video first reached each milestone, and the prior capture date."""
    daily_rows = get_daily_rows_with_age(
        snapshots, "channel_id", "view_count"
    ).withColumns(
        {
            "peak": F.max("view_count").over(preceding_days_window()),
            "last_below_on": previous_value(CAPTURE_DATE),
        }
    )
    milestone = F.col("milestone")
    first_reached = (F.col("view_count") >= milestone) & F.coalesce(
        F.col("peak") < milestone, F.lit(True)
    )
    return (
        daily_rows.withColumn(
            "milestone", F.explode(F.lit(list(milestones)).cast("array<bigint>"))
        )
        .filter(first_reached)
        .withColumnRenamed(CAPTURE_DATE, "reached_on")
        .select(
            "video_id",
            "milestone",
            "channel_id",
            "reached_on",
            "age_days",
            "last_below_on",
        )
    )


def build_attribute_history(
    snapshots: DataFrame, attributes: Sequence[str] = TRACKED_ATTRIBUTES
) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which a video's `attributes` were unchanged.

    `valid_from` is inclusive. `valid_to` is exclusive, and null for the current version.
    """
    tracked_values = F.struct(*attributes)
    daily_rows = dedupe_daily(snapshots, *attributes).withColumns(
        {
            "changed": ~tracked_values.eqNullSafe(previous_value(tracked_values)),
            "row_no": F.row_number().over(daily_window()),
            "rows": F.count("*").over(Window.partitionBy("video_id")),
        }
    )
    next_version_row_no = F.coalesce(
        F.lead("row_no").over(daily_window()), F.col("rows") + 1
    )
    return daily_rows.filter("changed").select(
        "video_id",
        F.row_number().over(daily_window()).alias("version"),
        *attributes,
        F.col(CAPTURE_DATE).alias("valid_from"),
        F.lead(CAPTURE_DATE).over(daily_window()).alias("valid_to"),
        (next_version_row_no - F.col("row_no")).alias("snapshots"),
    )


def find_title_changes(snapshots: DataFrame, days: int = 3) -> DataFrame:
    """Return title changes with view gains over the `days` before and after (null if a boundary snapshot is missing)."""
    views = F.col("view_count")
    daily_rows = dedupe_daily(snapshots, "video_title", "view_count").withColumns(
        {
            "gain_up_to": views - F.max(views).over(day_range_window(-days, -days)),
            "gain_after": F.max(views).over(day_range_window(days, days)) - views,
        }
    )
    return daily_rows.select(
        "video_id",
        F.col(CAPTURE_DATE).alias("changed_on"),
        previous_value("video_title").alias("old_title"),
        F.col("video_title").alias("new_title"),
        previous_value("gain_up_to").alias("gain_before"),
        "gain_after",
    ).filter(F.col("old_title") != F.col("new_title"))
