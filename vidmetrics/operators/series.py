"""Daily time series operators over video snapshots.

Snapshots are deduplicated before any per-video window, so a window has at most one row per calendar day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vidmetrics.functions import utc_date
from vidmetrics.operators.snapshots import (
    get_ranking_columns,
    dedupe_daily,
    latest_first_order,
)
from vidmetrics.schemas import CAPTURE_DATE, CAPTURED_AT, SNAPSHOT_KEY


def daily_window(key: str = "video_id", date_column: str = CAPTURE_DATE) -> WindowSpec:
    """Return a window partitioned by `key` and ordered by date."""
    return Window.partitionBy(key).orderBy(date_column)


def preceding_days_window() -> WindowSpec:
    """Return a window over all of the video's daily rows before the current row."""
    return daily_window().rowsBetween(Window.unboundedPreceding, -1)


def day_range_window(
    start_offset: int, end_offset: int, key: str = "video_id"
) -> WindowSpec:
    """Return a per-key range window from `start_offset` to `end_offset` calendar days after the current row."""
    return (
        Window.partitionBy(key)
        .orderBy(F.unix_date(CAPTURE_DATE))
        .rangeBetween(start_offset, end_offset)
    )


def build_date_spine(df: DataFrame) -> DataFrame:
    """Return one row per date from the first to the last capture date in `df`."""
    date_bounds = df.agg(
        F.min(CAPTURE_DATE).alias("first"), F.max(CAPTURE_DATE).alias("last")
    )
    return date_bounds.select(
        F.explode(F.sequence("first", "last")).alias(CAPTURE_DATE)
    )


def previous_value(column: Column | str) -> Column:
    """Return `column` from the video's previous daily row."""
    return F.lag(column).over(daily_window())


def counter_gain(counter: str) -> Column:
    """Return the change in `counter` since the video's previous daily row, or null for its first row."""
    return F.col(counter) - previous_value(counter)


def days_elapsed() -> Column:
    """Return the number of days since the video's previous daily row, or null for its first row."""
    return F.datediff(CAPTURE_DATE, previous_value(CAPTURE_DATE))


def compute_one_day_gains(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Return daily rows with `columns` and the day-over-day `view_gain`, where the previous day also has a row."""
    daily = dedupe_daily(snapshots, "view_count", *columns)
    gains = daily.withColumn(
        "view_gain", F.when(days_elapsed() == 1, counter_gain("view_count"))
    )
    return gains.filter(F.col("view_gain").isNotNull())


def get_daily_rows_with_age(
    snapshots: DataFrame, *columns: str, from_latest: Sequence[str] = ()
) -> DataFrame:
    """Return daily rows with `columns`, `published_at` and `age_days` (days since the publish date).

    Publish times can be corrected later, so `published_at` comes from the video's latest row, as do the
    columns in `from_latest`.
    """
    latest_columns = ["published_at", *from_latest]
    required_columns = dict.fromkeys([CAPTURED_AT, *columns, *latest_columns])
    tie_breakers = [
        name
        for name in get_ranking_columns(latest_columns)
        if name not in (*SNAPSHOT_KEY, *required_columns)
    ]
    # Daily rows can tie on capture time only if some row's capture date differs from its timestamp's UTC date.
    # Otherwise, null out titles and the other tie-breakers to keep them out of the second shuffle.
    can_tie = snapshots.select(
        F.bool_or(F.col(CAPTURE_DATE) != utc_date(CAPTURED_AT))
    ).scalar()
    daily = dedupe_daily(snapshots, *required_columns, *tie_breakers).withColumns(
        {name: F.when(can_tie, F.col(name)) for name in tie_breakers}
    )
    latest_window = Window.partitionBy("video_id").orderBy(
        *latest_first_order(latest_columns)
    )
    enriched = daily.select(
        *SNAPSHOT_KEY,
        *columns,
        *(F.first(name).over(latest_window).alias(name) for name in latest_columns),
    )
    return enriched.withColumn(
        "age_days", F.datediff(CAPTURE_DATE, utc_date("published_at"))
    )


def value_at_age(column: str, age_days: int) -> Column:
    """Return an aggregate that selects `column` from a video's daily row at `age_days`, or null if there is none."""
    return F.max(F.when(F.col("age_days") == age_days, F.col(column)))
