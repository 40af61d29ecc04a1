"""Operators that map videos to playlists and channel uploads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidmetrics.operators.joins import (
    materialize_join_side,
    lookup_join,
    prefilter_by_keys,
)
from vidmetrics.operators.listings import (
    get_playlist_entries,
    scan_playlist_items,
    scan_playlists,
)
from vidmetrics.operators.snapshots import is_valid, with_capture_time
from vidmetrics.operators.videos import lookup_videos
from vidmetrics.operators.windows import (
    row_position,
    with_distributed_window,
    top_per_group,
)
from vidmetrics.schemas import CAPTURE_DATE, CAPTURED_AT, PLAYLIST_COLUMNS


def get_playlist_memberships(
    playlist_pages: DataFrame, entry_pages: DataFrame
) -> DataFrame:
    """Return all playlist entries for each channel, with playlists and entries numbered in listing order."""
    playlists = with_distributed_window(
        scan_playlists(playlist_pages),
        ["channel_id"],
        ["playlist_place"],
        playlist_position=row_position(),
    )
    return lookup_join(
        scan_playlist_items(entry_pages), playlists, ["playlist_id"]
    ).select(
        "channel_id",
        "playlist_id",
        F.col("entry_position").cast("int"),
        "playlist_name",
        F.col("playlist_position").cast("int"),
        "video_id",
        "video_published_at",
    )


def get_playlist_videos(playlists: DataFrame, entry_pages: DataFrame) -> DataFrame:
    """Return the distinct (`playlist_id`, `video_id`) pairs for `playlists`."""
    entries = get_playlist_entries(
        entry_pages, playlists.select("playlist_id").distinct()
    )
    return entries.select("playlist_id", "video_id").distinct()


def attribute_to_first_playlist(entries: DataFrame, *aggregates: Column) -> DataFrame:
    """Attribute each video, per channel, to the first playlist in the channel's listing that contains it.

    `entries` is the output of `get_playlist_entries` for scanned playlists. Any extra `aggregates` are
    computed per channel and video and appended as columns.
    """
    first_playlist = F.min_by(F.struct(*PLAYLIST_COLUMNS), "playlist_place").alias(
        "_first"
    )
    grouped = entries.groupBy("channel_id", "video_id").agg(first_playlist, *aggregates)
    return grouped.select("channel_id", "video_id", "_first.*", *grouped.columns[3:])


def attach_playlist(
    videos: DataFrame, entries: DataFrame, video_keys: DataFrame
) -> DataFrame:
    """Add each video's first playlist within its own channel, or null if there is none.

    `video_keys` must have one row per channel and video in `videos`. It is used to prefilter `entries`.
    """
    join_keys = ["channel_id", "video_id"]
    return videos.join(
        attribute_to_first_playlist(
            prefilter_by_keys(entries, video_keys.select(*join_keys))
        ),
        join_keys,
        "left",
    )


def get_channel_uploads(channels: DataFrame, entry_pages: DataFrame) -> DataFrame:
    """Return one row per video in each channel's uploads playlist, with its lowest `entry_place`.

    All columns of `channels` except `uploads_playlist_id` are preserved.
    """
    channel_columns = [
        name for name in channels.columns if name != "uploads_playlist_id"
    ]
    entries = get_playlist_entries(
        entry_pages, channels.withColumnRenamed("uploads_playlist_id", "playlist_id")
    )
    return entries.groupBy(*channel_columns, "video_id").agg(
        F.min("entry_place").alias("entry_place")
    )


def get_first_entries(
    playlists: DataFrame, entry_pages: DataFrame, limit: int
) -> DataFrame:
    """Return the first `limit` entries of each playlist, numbered in `entry_position`."""
    entries = get_playlist_entries(
        entry_pages, playlists.select("playlist_id").distinct()
    )
    distinct_entries = entries.select(
        "playlist_id", "entry_place", "video_id"
    ).distinct()
    return top_per_group(
        distinct_entries, ["playlist_id"], ["entry_place"], limit, "entry_position"
    )


def preview_uploads(
    channels: DataFrame,
    entry_pages: DataFrame,
    video_pages: DataFrame,
    run_time: datetime,
    limit: int = 5,
) -> DataFrame:
    """Return current metrics for the first `limit` entries of each uploads playlist, labeled "Uploads".

    Videos without a valid payload are dropped and are not replaced by later entries.
    """
    uploads = channels.select(F.col("uploads_playlist_id").alias("playlist_id"))
    first_entries = (
        get_first_entries(uploads, entry_pages, limit)
        .select("playlist_id", "video_id")
        .distinct()
    )
    videos = lookup_videos(
        materialize_join_side(first_entries).withColumn(
            "playlist_name", F.lit("Uploads")
        ),
        video_pages,
    )
    valid_snapshots = with_capture_time(videos, run_time).filter(is_valid())
    return valid_snapshots.select(
        "video_id",
        "video_title",
        "channel_name",
        *PLAYLIST_COLUMNS,
        "channel_id",
        F.col("published_at").alias("publish_datetime"),
        F.col("video_duration_seconds").alias("video_duration"),
        "like_count",
        "view_count",
        "comment_count",
        CAPTURE_DATE,
        CAPTURED_AT,
    )
