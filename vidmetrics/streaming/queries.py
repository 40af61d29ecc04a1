"""Named queries that replay a dataset through a streaming job and return its output table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vidmetrics.schemas import ENDPOINTS, PLAYLIST_ITEMS, SEARCH, VIDEOS
from vidmetrics.sinks.tables import create_working_copy
from vidmetrics.sources.dataset import Dataset
from vidmetrics.streaming import calls, pages, snapshots, videos
from vidmetrics.streaming.replay import ReplayFeed, replay


def load_new_landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all pages as JSON, load them incrementally and return the current items of the typed page tables."""
    page_source = Dataset(spark, data_dir).pages
    return replay(
        pages.load_pages,
        *(ReplayFeed.of_pages(page_source, endpoint) for endpoint in ENDPOINTS),
    )


def stream_video_pages_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all video pages into a copy of the snapshot table and return the result."""
    dataset = Dataset(spark, data_dir)
    table = create_working_copy(dataset.snapshots)
    return replay(
        snapshots.upsert_video_pages,
        ReplayFeed.of_pages(dataset.pages, VIDEOS),
        location=table.root.uri,
    )


def stream_channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all snapshot lines and return channel totals based on each video's latest row."""
    return replay(
        snapshots.track_channel_totals,
        ReplayFeed(Dataset(spark, data_dir).lines.select("raw_line"), "text"),
    )


def stream_high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all snapshots and return each channel's high-water mark, last capture time and row count."""
    return replay(
        snapshots.track_high_water_marks, ReplayFeed(Dataset(spark, data_dir).snapshots)
    )


def stream_new_video_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream search and playlist pages and return the queue of discovered videos that are not yet stored."""
    dataset = Dataset(spark, data_dir)
    job = partial(videos.discover_videos, snapshots=dataset.snapshots)
    return replay(
        job,
        ReplayFeed.of_pages(dataset.pages, SEARCH),
        ReplayFeed.of_pages(dataset.pages, PLAYLIST_ITEMS),
    )


def stream_search_to_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed search hit with the latency to its video details, or null if none arrived within an hour."""
    page_source = Dataset(spark, data_dir).pages
    return replay(
        videos.match_searches,
        ReplayFeed.of_pages(page_source, SEARCH),
        ReplayFeed.of_pages(page_source, VIDEOS),
    )


def stream_view_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all video pages and return each video's current views per hour."""
    return replay(
        videos.track_view_velocity,
        ReplayFeed.of_pages(Dataset(spark, data_dir).pages, VIDEOS),
    )


def stream_hourly_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the call log and return call counts, failures by type and success rate per endpoint and hour."""
    return replay(calls.track_fetch_health, ReplayFeed(Dataset(spark, data_dir).calls))


def stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the call log and return failure bursts: sequences of an endpoint's failures at most a minute apart."""
    return replay(
        calls.track_failure_bursts, ReplayFeed(Dataset(spark, data_dir).calls)
    )
