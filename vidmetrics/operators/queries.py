"""Named queries that run the jobs' operators against a dataset directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidmetrics.functions import format_utc
from vidmetrics.operators import channels, playlists, videos
from vidmetrics.operators.listings import get_playlist_entries, scan_playlists
from vidmetrics.operators.snapshots import filter_recent, get_latest_per_video
from vidmetrics.scratch import new_scratch_path
from vidmetrics.sinks.exports import publish_table, publish_view
from vidmetrics.sources.dataset import DEFAULT_RUN_TIME, Dataset


def latest_video_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current metrics of every stored video, published to SQL users as `latest_video_performance`."""
    return publish_view(
        get_latest_per_video(Dataset(spark, data_dir).snapshots),
        "latest_video_performance",
    )


def recent_video_performance(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the latest metrics and playlist for videos due for refresh (published in the last 28 days)."""
    return get_latest_per_video(
        filter_recent(Dataset(spark, data_dir).snapshots, run_time)
    )


def configured_channel_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every channel ID configured by any team, with its title and uploads playlist where known."""
    dataset = Dataset(spark, data_dir)
    return channels.build_channel_directory(
        dataset.channel_lists, dataset.pages.channels
    )


def resolve_channel_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each handle that a user looked up to its channel."""
    dataset = Dataset(spark, data_dir)
    return channels.resolve_handles(dataset.handles, dataset.pages.channels)


def channel_cutoffs(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each configured channel's high-water mark, last capture time, and cutoff for its next search."""
    dataset = Dataset(spark, data_dir)
    configured_channels = channels.parse_configured_channels(dataset.channel_lists)
    return channels.with_cutoffs(
        configured_channels,
        channels.compute_high_water_marks(dataset.snapshots),
        run_time,
    ).select(
        "channel_id",
        "high_water_mark",
        "last_captured_at",
        "cutoff",
        format_utc("cutoff").alias("cutoff_text"),
    )


def new_videos_newest_first(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Rank each configured channel's videos since its cutoff, newest first, without using search results."""
    current_videos = videos.get_current_videos(Dataset(spark, data_dir).pages.videos)
    return videos.rank_new_videos(
        current_videos, channel_cutoffs(spark, data_dir, run_time)
    )


def playlist_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel, playlist, video and position of every playlist entry."""
    pages = Dataset(spark, data_dir).pages
    return playlists.get_playlist_memberships(pages.playlists, pages.entries)


def first_playlist_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's attributed playlist per channel, and the number of playlists that contain it."""
    pages = Dataset(spark, data_dir).pages
    entries = get_playlist_entries(pages.entries, scan_playlists(pages.playlists))
    return playlists.attribute_to_first_playlist(
        entries, F.count_distinct("playlist_id").alias("playlist_count")
    )


def channel_upload_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full, deduplicated upload history of each tracked channel."""
    dataset = Dataset(spark, data_dir)
    tracked_channels = channels.get_tracked_channels(
        dataset.channel_lists, dataset.pages.channels
    )
    return playlists.get_channel_uploads(tracked_channels, dataset.pages.entries).drop(
        "entry_place"
    )


def uploads_preview(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return current metrics for the first five entries of each tracked channel's uploads playlist."""
    dataset = Dataset(spark, data_dir)
    tracked_channels = channels.get_tracked_channels(
        dataset.channel_lists, dataset.pages.channels
    )
    return playlists.preview_uploads(
        tracked_channels, dataset.pages.entries, dataset.pages.videos, run_time
    )


def quarantine_bad_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every missing or malformed payload field to a quarantine table and read it back."""
    errors = videos.find_payload_errors(Dataset(spark, data_dir).pages.videos)
    return publish_table(errors, new_scratch_path(spark, "quarantine"))
