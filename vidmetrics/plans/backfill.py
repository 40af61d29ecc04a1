"""Backfill job: add uploads that are missing from the snapshot table.

Use it to bootstrap a new table, rebuild a lost one, or pick up late-arriving videos that ingest skips
because they are below their channel's high-water mark.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidmetrics.operators.channels import (
    compute_high_water_marks,
    get_tracked_channels,
    with_cutoffs,
)
from vidmetrics.operators.joins import materialize_join_side, lookup_join
from vidmetrics.operators.listings import (
    get_playlist_entries,
    scan_playlists,
    scan_search_results,
)
from vidmetrics.operators.playlists import (
    attach_playlist,
    get_channel_uploads,
    get_playlist_videos,
)
from vidmetrics.operators.snapshots import (
    is_valid,
    get_known_video_ids,
    missing_videos,
    with_capture_time,
)
from vidmetrics.operators.videos import get_current_videos, lookup_videos
from vidmetrics.sinks.runs import RunReport, open_run, build_run_name
from vidmetrics.sinks.tables import SnapshotTable, TableOrLocation
from vidmetrics.sources.pages import Pages

JOB_NAME = "backfill"


def backfill(
    location: TableOrLocation,
    channel_lists: DataFrame,
    pages: Pages,
    run_time: datetime,
) -> RunReport:
    """Remove daily duplicates from the table at `location`, then append the missing uploads.

    If nothing is missing, the table is unchanged. Missing uploads are recomputed on every call, so retrying an
    interrupted run adds no duplicates. Stored IDs come from the table's index, and deduplication only checks where
    rows were appended, so only a table's first backfill scans the keys of its full history.
    """
    table = SnapshotTable.at(channel_lists.sparkSession, location)
    with open_run(table, build_run_name(JOB_NAME, run_time)) as run:
        run.stage(
            build_backfill_rows(channel_lists, pages, table.video_index(), run_time)
        )
        if run.report.batch_rows:
            table.compact()
            table.append(run.batch(), one_date=True)
        run.succeed(table_rows=table.summarized_row_count())
        run.announce_batch()
    return run.report


def find_missing_uploads(
    channels: DataFrame, pages: Pages, snapshots: DataFrame
) -> DataFrame:
    """Return the uploads of `channels` that are not in `snapshots`, with their channel columns and `entry_place`."""
    return missing_videos(get_channel_uploads(channels, pages.entries), snapshots)


def build_backfill_rows(
    channel_lists: DataFrame, pages: Pages, snapshots: DataFrame, run_time: datetime
) -> DataFrame:
    """Build unvalidated snapshot rows for the missing uploads. Metrics for past days cannot be recovered."""
    channels = materialize_join_side(
        get_tracked_channels(channel_lists, pages.channels)
    )
    missing_uploads = materialize_join_side(
        find_missing_uploads(channels, pages, snapshots).drop("entry_place")
    )
    entries = get_playlist_entries(
        pages.entries, scan_playlists(pages.playlists, channels.select("channel_id"))
    )
    return with_capture_time(
        attach_playlist(
            lookup_videos(missing_uploads, pages.videos), entries, missing_uploads
        ),
        run_time,
    )


def compute_upload_coverage(
    channel_lists: DataFrame, pages: Pages, snapshots: DataFrame
) -> DataFrame:
    """Count the total, stored and missing uploads for each tracked channel."""
    channels = get_tracked_channels(channel_lists, pages.channels).withColumnRenamed(
        "uploads_playlist_id", "playlist_id"
    )
    stored_ids = get_known_video_ids(snapshots).withColumn("stored", F.lit(True))
    uploads = lookup_join(
        get_playlist_videos(channels, pages.entries), stored_ids, ["video_id"], "left"
    )
    counts = uploads.groupBy("playlist_id").agg(
        F.count("*").alias("total_videos"),
        F.count("stored").alias("stored_videos"),
        F.count_if(F.col("stored").isNull()).alias("missing_videos"),
    )
    return (
        lookup_join(channels, counts, ["playlist_id"], "left")
        .drop("playlist_id")
        .fillna(0)
    )


def explain_missing_uploads(
    channel_lists: DataFrame, pages: Pages, snapshots: DataFrame, run_time: datetime
) -> DataFrame:
    """Return each missing upload with the first matching `cause` that explains why it has not been ingested."""
    channels = with_cutoffs(
        get_tracked_channels(channel_lists, pages.channels),
        compute_high_water_marks(snapshots),
        run_time,
    )
    missing_uploads = find_missing_uploads(
        channels.select("channel_id", "uploads_playlist_id", "cutoff"), pages, snapshots
    )
    videos = get_current_videos(pages.videos).drop("channel_id", "channel_name")
    details = videos.select(
        "video_id", "published_at", is_valid(videos.columns).alias("valid")
    )
    search_results = scan_search_results(pages.search).withColumn("found", F.lit(True))
    cause = (
        F.when(F.col("valid").isNull(), "no_payload")
        .when(~F.col("valid"), "invalid")
        .when(F.col("published_at") < F.col("cutoff"), "below_cutoff")
        .when(F.col("found").isNull(), "not_in_search")
        .otherwise("awaiting_ingest")
    )
    joined = lookup_join(missing_uploads, details, ["video_id"], "left").join(
        search_results, ["channel_id", "video_id"], "left"
    )
    return joined.select(
        "channel_id", "video_id", "cutoff", "published_at", cause.alias("cause")
    )
