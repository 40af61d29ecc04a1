"""Current channel metrics, computed from the latest snapshot of each video."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidmetrics.functions import month_text, seconds_between, utc_date
from vidmetrics.operators.joins import lookup_join
from vidmetrics.operators.series import daily_window
from vidmetrics.operators.snapshots import get_latest_per_video, latest_video_value
from vidmetrics.operators.windows import (
    group_size,
    group_sum,
    max_before,
    exact_median,
    row_position,
    running_sum,
    with_distributed_window,
)
from vidmetrics.reports.measures import (
    TOTAL_COLUMNS,
    engagement_rate,
    fill_subtotal_label,
    totals,
)
from vidmetrics.schemas import CAPTURED_AT, COUNTER_COLUMNS, PLAYLIST_COLUMNS
from vidmetrics.scratch import materialize

NO_PLAYLIST = "(none)"
MAX_SHORT_SECONDS = 60
MAX_MEDIUM_SECONDS = 1200


def build_channel_scorecard(snapshots: DataFrame) -> DataFrame:
    """Return each channel's current name, totals, exact median views, engagement rate and latest upload time."""
    latest = get_latest_per_video(
        snapshots,
        "channel_id",
        "channel_name",
        "published_at",
        CAPTURED_AT,
        *COUNTER_COLUMNS,
    )
    ranked = with_distributed_window(
        latest,
        ["channel_id"],
        ["view_count", "video_id"],
        place=row_position(),
        size=group_size(),
    )
    channels = ranked.groupBy("channel_id").agg(
        latest_video_value("channel_name").alias("channel_name"),
        *totals(),
        exact_median("view_count", "place", "size").alias("median_views"),
        F.max("published_at").alias("last_published_at"),
    )
    return channels.select(
        "channel_id",
        "channel_name",
        "videos",
        *TOTAL_COLUMNS,
        "median_views",
        engagement_rate(),
        "last_published_at",
    )


def build_totals_cube(snapshots: DataFrame) -> DataFrame:
    """Aggregate totals by channel and publish month with all subtotals; `level` identifies the grouping set.

    The input is pre-aggregated to the finest grain, so the cube does not replicate video rows per grouping set.
    """
    latest = get_latest_per_video(
        snapshots,
        "channel_id",
        "published_at",
        "video_duration_seconds",
        *COUNTER_COLUMNS,
    )
    monthly_totals = latest.groupBy(
        "channel_id", month_text(utc_date("published_at")).alias("publish_month")
    ).agg(*totals(), F.sum("video_duration_seconds").alias("duration_seconds"))
    measures = [*TOTAL_COLUMNS, "duration_seconds"]
    cube = monthly_totals.cube("channel_id", "publish_month").agg(
        F.get(
            F.lit(["channel_month", "channel", "month", "total"]),
            F.grouping_id().cast("int"),
        ).alias("level"),
        F.count_distinct("channel_id").alias("channels"),
        *(F.sum(name).alias(name) for name in ["videos", *measures]),
    )
    return cube.select(
        "level",
        fill_subtotal_label("channel_id"),
        fill_subtotal_label("publish_month"),
        "videos",
        "channels",
        *measures,
    )


def summarize_by_playlist(snapshots: DataFrame) -> DataFrame:
    """Aggregate each channel's totals by attributed playlist, with each playlist's view share and rank."""
    latest = get_latest_per_video(
        snapshots, "channel_id", *PLAYLIST_COLUMNS, CAPTURED_AT, *COUNTER_COLUMNS
    )
    playlist_id = F.coalesce("playlist_id", F.lit(NO_PLAYLIST)).alias("playlist_id")
    playlist_name = latest_video_value("playlist_name").alias("playlist_name")
    playlists = materialize(
        latest.groupBy("channel_id", playlist_id).agg(playlist_name, *totals())
    )
    # Group by view count before ranking so that tied playlists share a rank.
    tie_groups = with_distributed_window(
        playlists.groupBy("channel_id", "views").agg(F.count("*").alias("tied")),
        ["channel_id"],
        [F.desc("views")],
        through_tier=running_sum("tied"),
        channel_views=group_sum(F.col("views") * F.col("tied")),
    )
    return lookup_join(playlists, tie_groups, ["channel_id", "views"]).select(
        *playlists.columns,
        F.try_divide("views", "channel_views").alias("view_share"),
        (F.col("through_tier") - F.col("tied") + 1).cast("int").alias("view_rank"),
    )


def summarize_by_duration_band(snapshots: DataFrame) -> DataFrame:
    """Aggregate each channel's views and engagement by duration band: `short`, `medium`, `long` or `unknown`."""
    duration_seconds = F.col("video_duration_seconds")
    band = (
        F.when(duration_seconds <= 0, "unknown")
        .when(duration_seconds <= MAX_SHORT_SECONDS, "short")
        .when(duration_seconds <= MAX_MEDIUM_SECONDS, "medium")
        .otherwise("long")
    )
    latest = get_latest_per_video(
        snapshots, "channel_id", "video_duration_seconds", *COUNTER_COLUMNS
    )
    band_totals = latest.groupBy("channel_id", band.alias("band")).agg(*totals())
    mean_views = (F.col("views") / F.col("videos")).alias("mean_views")
    return band_totals.select(
        "channel_id", "band", "videos", "views", mean_views, engagement_rate()
    )


def compute_upload_cadence(snapshots: DataFrame) -> DataFrame:
    """Compute each channel's median and maximum gap between uploads, and its longest daily upload streak."""
    latest = get_latest_per_video(snapshots, "channel_id", "published_at")
    uploads = with_distributed_window(
        latest,
        ["channel_id"],
        ["published_at", "video_id"],
        previous_at=max_before("published_at"),
    )
    gaps = uploads.select(
        "channel_id",
        "video_id",
        seconds_between("previous_at", "published_at").alias("gap"),
    )
    gaps = gaps.filter(F.col("gap").isNotNull())
    ranked_gaps = with_distributed_window(
        gaps,
        ["channel_id"],
        ["gap", "video_id"],
        place=row_position(),
        size=group_size(),
    )
    gap_stats = ranked_gaps.groupBy("channel_id").agg(
        exact_median("gap", "place", "size").alias("median_gap_seconds"),
        F.max("gap").alias("longest_gap_seconds"),
    )
    channels = _compute_publish_streaks(uploads).join(gap_stats, "channel_id", "left")
    return channels.select(
        "channel_id",
        "videos",
        "median_gap_seconds",
        "longest_gap_seconds",
        "publish_days",
        "longest_streak_days",
    )


def _compute_publish_streaks(uploads: DataFrame) -> DataFrame:
    daily_uploads = uploads.groupBy(
        "channel_id", utc_date("published_at").alias("day")
    ).agg(F.count("*").alias("videos"))
    # Gaps and islands: date minus row number is constant across consecutive days.
    streak_key = F.date_sub(
        "day", F.row_number().over(daily_window("channel_id", "day"))
    )
    streaks = (
        daily_uploads.withColumn("streak", streak_key)
        .groupBy("channel_id", "streak")
        .agg(F.sum("videos").alias("videos"), F.count("*").alias("days"))
    )
    return streaks.groupBy("channel_id").agg(
        F.sum("videos").alias("videos"),
        F.sum("days").alias("publish_days"),
        F.max("days").alias("longest_streak_days"),
    )


def compute_view_concentration(snapshots: DataFrame) -> DataFrame:
    """Compute each channel's top-video view share and the fewest videos covering 50% and 80% of its views."""
    viewed = get_latest_per_video(snapshots, "channel_id", "view_count").filter(
        F.col("view_count") > 0
    )
    ranked = with_distributed_window(
        viewed,
        ["channel_id"],
        [F.desc("view_count"), "video_id"],
        so_far=running_sum("view_count"),
        views=group_sum("view_count"),
    )

    def count_videos_to_reach(percent: int) -> Column:
        decimal_type = "decimal(20, 0)"
        return (
            F.count_if(
                F.col("so_far").cast(decimal_type) * 100
                < F.col("views").cast(decimal_type) * percent
            )
            + 1
        )

    return ranked.groupBy("channel_id").agg(
        F.count("*").alias("videos"),
        F.sum("view_count").alias("views"),
        (F.max("view_count") / F.sum("view_count")).alias("top_video_share"),
        count_videos_to_reach(50).alias("videos_for_half"),
        count_videos_to_reach(80).alias("videos_for_80_percent"),
    )
