"""Resolve the tracked channels and their publish-time cutoffs for incremental ingestion."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidmetrics.functions import lookback, split_ids
from vidmetrics.operators.joins import materialize_join_side, lookup_join
from vidmetrics.operators.listings import scan_channels
from vidmetrics.schemas import CAPTURED_AT

# Ingestion lookback window for a channel with no stored videos.
FALLBACK_HOURS = 24


def parse_configured_channels(channel_lists: DataFrame) -> DataFrame:
    """Parse the comma-separated `channel_ids` lists into one row per `channel_id`, with a `times_listed` count.

    The input may instead have a `channel_id` column of individual IDs, which are used as is.
    """
    channel_id = (
        F.explode(split_ids("channel_ids"))
        if "channel_ids" in channel_lists.columns
        else F.col("channel_id")
    )
    channel_ids = channel_lists.select(channel_id.alias("channel_id"))
    return channel_ids.groupBy("channel_id").agg(F.count("*").alias("times_listed"))


def filter_configured_channels(df: DataFrame, channel_lists: DataFrame) -> DataFrame:
    """Keep the rows that belong to a configured channel."""
    channels = materialize_join_side(
        parse_configured_channels(channel_lists).select("channel_id")
    )
    return lookup_join(df, channels, ["channel_id"], "left_semi").select(*df.columns)


def build_channel_directory(
    channel_lists: DataFrame, channel_pages: DataFrame
) -> DataFrame:
    """Return the configured channels with title and uploads playlist, flagging those the API returned as `tracked`."""
    channel_details = scan_channels(channel_pages).select(
        F.col("request_key").alias("channel_id"), "channel_name", "uploads_playlist_id"
    )
    directory = parse_configured_channels(channel_lists).join(
        channel_details, "channel_id", "left"
    )
    return directory.withColumn("tracked", F.col("channel_name").isNotNull())


def get_tracked_channels(
    channel_lists: DataFrame, channel_pages: DataFrame
) -> DataFrame:
    """Return the channels that the jobs process. Unknown or closed channels are skipped without failing the run."""
    directory = build_channel_directory(channel_lists, channel_pages)
    return directory.filter("tracked").select(
        "channel_id", "channel_name", "uploads_playlist_id"
    )


def resolve_handles(handles: DataFrame, channel_pages: DataFrame) -> DataFrame:
    """Add the `channel_id` and `channel_name` of each `handle`, or nulls if the API returned no match."""
    channel_details = scan_channels(channel_pages).withColumnRenamed(
        "request_key", "handle"
    )
    return lookup_join(handles, channel_details, ["handle"], "left").select(
        *handles.columns, "channel_id", "channel_name"
    )


def compute_high_water_marks(snapshots: DataFrame) -> DataFrame:
    """Return each channel's latest stored publish time, last capture time and row count. Supports streaming input."""
    return snapshots.groupBy("channel_id").agg(
        F.max("published_at").alias("high_water_mark"),
        F.max(CAPTURED_AT).alias("last_captured_at"),
        F.count("*").alias("rows_seen"),
    )


def with_cutoffs(
    channels: DataFrame,
    high_water_marks: DataFrame,
    run_time: datetime,
    fallback_hours: int = FALLBACK_HOURS,
) -> DataFrame:
    """Join `high_water_marks` and add `cutoff`: the high-water mark, or else `fallback_hours` before `run_time`."""
    fallback = lookback(run_time.replace(microsecond=0), hours=fallback_hours)
    joined = channels.join(high_water_marks, "channel_id", "left")
    return joined.withColumn("cutoff", F.coalesce("high_water_mark", fallback))


def filter_since_cutoff(
    df: DataFrame, timestamp_col: str = "published_at", *, inclusive: bool = True
) -> DataFrame:
    """Keep the rows whose `timestamp_col` is at or after their `cutoff`. Rows with a null timestamp are dropped.

    The boundary is inclusive by default because several videos can share the high-water mark's timestamp.
    """
    return df.filter(
        F.col(timestamp_col) >= F.col("cutoff")
        if inclusive
        else F.col(timestamp_col) > F.col("cutoff")
    )
