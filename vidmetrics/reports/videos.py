"""Reports that compare videos by views, engagement, hashtag and publish time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidmetrics.functions import hashtags, utc_date, utc_hour
from vidmetrics.operators.joins import lookup_join
from vidmetrics.operators.series import get_daily_rows_with_age
from vidmetrics.operators.snapshots import get_latest_per_video
from vidmetrics.operators.windows import (
    group_size,
    exact_median,
    row_position,
    with_distributed_window,
    top_per_group,
    compute_percentile_ranks,
)
from vidmetrics.reports.measures import engagement_rate
from vidmetrics.schemas import COUNTER_COLUMNS
from vidmetrics.scratch import materialize


def get_top_videos(snapshots: DataFrame, count: int = 10) -> DataFrame:
    """Return each channel's `count` most viewed videos, breaking ties by ascending video id."""
    detail_columns = ["video_title", "published_at", *COUNTER_COLUMNS]
    latest_videos = get_latest_per_video(snapshots, "channel_id", *detail_columns)
    top_videos = top_per_group(
        latest_videos,
        ["channel_id"],
        [F.desc("view_count"), "video_id"],
        count,
        "view_rank",
    )
    return top_videos.select("channel_id", "view_rank", "video_id", *detail_columns)


def compute_engagement_percentiles(snapshots: DataFrame) -> DataFrame:
    """Return each viewed video's engagement rate and its exact percentile rank within its channel and overall."""
    viewed_videos = get_latest_per_video(
        snapshots, "channel_id", *COUNTER_COLUMNS
    ).filter(F.col("view_count") > 0)
    rates = materialize(
        viewed_videos.select(
            "video_id", "channel_id", engagement_rate(*COUNTER_COLUMNS)
        )
    )
    channel_ranks = compute_percentile_ranks(
        rates, ["channel_id"], "engagement_rate", "channel_percentile"
    )
    overall_ranks = compute_percentile_ranks(
        rates, [], "engagement_rate", "overall_percentile"
    )
    ranked_videos = lookup_join(
        lookup_join(rates, channel_ranks, ["channel_id", "engagement_rate"]),
        overall_ranks,
        ["engagement_rate"],
    )
    return ranked_videos.select(
        *rates.columns, "channel_percentile", "overall_percentile"
    )


def compute_hashtag_totals(snapshots: DataFrame) -> DataFrame:
    """Return the video count, channel count, total views and most viewed video per hashtag in the latest titles."""
    latest_videos = get_latest_per_video(
        snapshots, "channel_id", "video_title", "view_count"
    )
    video_hashtags = latest_videos.withColumn(
        "hashtag", F.explode(hashtags("video_title"))
    )
    return video_hashtags.groupBy("hashtag").agg(
        F.count("*").alias("videos"),
        F.count_distinct("channel_id").alias("channels"),
        F.sum("view_count").alias("views"),
        F.min_by("video_id", F.struct(F.bitwise_not("view_count"), "video_id")).alias(
            "top_video_id"
        ),
    )


def summarize_by_publish_slot(snapshots: DataFrame, age_days: int = 7) -> DataFrame:
    """Aggregate views at `age_days` by the UTC weekday (1 is Monday) and hour of publication."""
    snapshots_at_age = get_daily_rows_with_age(
        snapshots, "channel_id", "view_count"
    ).filter(F.col("age_days") == age_days)
    videos = snapshots_at_age.select(
        (F.weekday(utc_date("published_at")) + 1).alias("weekday"),
        utc_hour("published_at").alias("publish_hour"),
        "video_id",
        "channel_id",
        "view_count",
    )
    group_columns = ["weekday", "publish_hour"]
    ranked_videos = with_distributed_window(
        videos,
        group_columns,
        ["view_count", "video_id"],
        place=row_position(),
        size=group_size(),
    )
    return ranked_videos.groupBy(*group_columns).agg(
        F.count("*").alias("videos"),
        F.count_distinct("channel_id").alias("channels"),
        F.avg("view_count").alias("mean_views"),
        exact_median("view_count", "place", "size").alias("median_views"),
    )
