"""Daily ingest: take the first snapshot of the videos published since each channel's cutoff."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidmetrics.operators.channels import (
    build_channel_directory,
    parse_configured_channels,
    filter_since_cutoff,
    get_tracked_channels,
    with_cutoffs,
)
from vidmetrics.operators.joins import materialize_join_side
from vidmetrics.operators.listings import (
    get_playlist_entries,
    scan_playlists,
    scan_search_results,
)
from vidmetrics.operators.playlists import attach_playlist
from vidmetrics.operators.snapshots import (
    is_valid,
    get_latest_per_video,
    with_capture_time,
    union_batches,
)
from vidmetrics.operators.videos import lookup_videos
from vidmetrics.schemas import PLAYLIST_COLUMNS
from vidmetrics.scratch import materialize
from vidmetrics.sinks.runs import RunReport, open_run, build_run_name
from vidmetrics.sinks.tables import SnapshotTable, TableOrLocation
from vidmetrics.sources.pages import Pages

JOB = "ingest"


def ingest(
    location: TableOrLocation,
    channel_lists: DataFrame,
    pages: Pages,
    run_time: datetime,
    marks: DataFrame | None = None,
) -> RunReport:
    """Upsert the configured channels' new videos into the table at `location`, creating it if needed.

    High-water marks are read from the table, except for channels with an override in `marks`. To resume an
    interrupted run, call again with the same `run_time`.
    """
    table = SnapshotTable.at(channel_lists.sparkSession, location)
    with open_run(table, build_run_name(JOB, run_time)) as run:
        if not run.awaits_merge:
            run.stage(
                build_ingest_rows(
                    channel_lists,
                    pages,
                    fill_missing_high_water_marks(marks, channel_lists, table),
                    run_time,
                )
            )
        run.merge()
    return run.report


def fill_missing_high_water_marks(
    marks: DataFrame | None, channel_lists: DataFrame, table: SnapshotTable
) -> DataFrame:
    """Return `marks` with missing configured channels filled in from the table, which is read only if needed."""
    if marks is None:
        return table.marks()
    missing_channels = materialize_join_side(
        parse_configured_channels(channel_lists).join(marks, "channel_id", "left_anti")
    )
    return (
        marks
        if missing_channels.isEmpty()
        else marks.unionByName(
            table.marks().join(missing_channels, "channel_id", "left_semi")
        )
    )


def build_ingest_rows(
    channel_lists: DataFrame, pages: Pages, marks: DataFrame, run_time: datetime
) -> DataFrame:
    """Build unvalidated snapshot rows for the search hits published since their channel's cutoff.

    Hits without a parseable publish time are kept so that they end up in quarantine.
    """
    channels = materialize_join_side(
        with_cutoffs(
            get_tracked_channels(channel_lists, pages.channels), marks, run_time
        )
    )
    hits = materialize_join_side(_get_search_hits(channels, pages))
    videos = lookup_videos(hits, pages.videos)
    new_videos = videos.filter(
        F.coalesce(F.col("published_at") >= F.col("cutoff"), F.lit(True))
    )
    return with_capture_time(
        attach_playlist(
            new_videos, _get_new_entries(_get_playlists(channels, pages), pages), hits
        ),
        run_time,
    )


def _get_search_hits(channels: DataFrame, pages: Pages) -> DataFrame:
    return scan_search_results(
        pages.search, channels.select("channel_id", "channel_name", "cutoff")
    )


def _get_playlists(channels: DataFrame, pages: Pages) -> DataFrame:
    return scan_playlists(pages.playlists, channels.select("channel_id", "cutoff"))


def _get_new_entries(playlists: DataFrame, pages: Pages) -> DataFrame:
    return filter_since_cutoff(
        get_playlist_entries(pages.entries, playlists), "video_published_at"
    )


def summarize_ingest(
    channel_lists: DataFrame, pages: Pages, marks: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the row counts each ingest step would produce, per configured channel and in a `total` row."""
    channel_directory = materialize(
        with_cutoffs(
            build_channel_directory(channel_lists, pages.channels), marks, run_time
        )
    )
    channels = channel_directory.filter("tracked")
    playlists = _get_playlists(channels, pages)
    hits = materialize_join_side(_get_search_hits(channels, pages))
    new_videos = materialize(filter_since_cutoff(lookup_videos(hits, pages.videos)))
    # Duplicate rows for a video differ by channel, so the playlist columns never act as a tiebreaker.
    videos_without_playlist = new_videos.withColumns(
        {name: F.lit(None).cast("string") for name in PLAYLIST_COLUMNS}
    )
    dfs_to_count = {
        "tracked": channels,
        "playlists": playlists,
        "mapped_videos": _get_new_entries(playlists, pages)
        .select("channel_id", "video_id")
        .distinct(),
        "search_hits": hits,
        "new_videos": new_videos,
        "batch_rows": get_latest_per_video(
            with_capture_time(videos_without_playlist, run_time).filter(is_valid()),
            "channel_id",
        ),
    }
    per_channel = materialize(count_rows_per_channel(channel_directory, dfs_to_count))
    total = per_channel.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in dfs_to_count)
    )
    return per_channel.select(F.lit("channel").alias("scope"), "*").unionByName(
        total.withColumns({"scope": F.lit("total"), "channel_id": F.lit("ALL")})
    )


def count_rows_per_channel(
    channels: DataFrame, dfs_to_count: dict[str, DataFrame]
) -> DataFrame:
    """Count each channel's rows in every DataFrame of `dfs_to_count`, using a single aggregation and no joins."""
    tagged_dfs = [
        df.select("channel_id", F.lit(name).alias("table"))
        for name, df in dfs_to_count.items()
    ]
    all_channels = channels.select("channel_id", F.lit(None).alias("table"))
    counts = [F.count_if(F.col("table") == name).alias(name) for name in dfs_to_count]
    return union_batches(all_channels, *tagged_dfs).groupBy("channel_id").agg(*counts)
