"""Expose the jobs as named queries over a dataset directory.

The dataset is never modified. Jobs that write run against a copy of the snapshot table in the shared scratch
directory, and the query returns the job's output.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidmetrics.functions.times import start_of_day
from vidmetrics.operators.channels import (
    compute_high_water_marks,
    filter_configured_channels,
    get_tracked_channels,
)
from vidmetrics.operators.joins import materialize_join_side
from vidmetrics.operators.requests import batch_video_ids
from vidmetrics.operators.snapshots import (
    dedupe_daily,
    dedupe_stored,
    filter_recent,
    is_valid,
    get_known_video_ids,
    get_latest_per_video,
    union_batches,
)
from vidmetrics.plans import loads
from vidmetrics.plans.backfill import (
    backfill,
    build_backfill_rows,
    explain_missing_uploads,
    find_missing_uploads,
    compute_upload_coverage,
)
from vidmetrics.plans.daily import run_daily_jobs
from vidmetrics.plans.dashboard import (
    DashboardTables,
    channel_overview,
    create_uncached_session,
    video_overview,
)
from vidmetrics.plans.from_service import fetch_and_run_daily_jobs, onboard_channels
from vidmetrics.plans.harvest import Source, fetch_job_inputs
from vidmetrics.plans.ingest import ingest, build_ingest_rows, summarize_ingest
from vidmetrics.plans.refresh import due_videos, refresh, build_refresh_rows
from vidmetrics.scratch import new_scratch_path
from vidmetrics.sinks.exports import export_json
from vidmetrics.sinks.partitioned import COMPACT_WRITE_OPTIONS
from vidmetrics.sinks.runs import open_run
from vidmetrics.sinks.tables import LatestTable, SnapshotTable, create_working_copy
from vidmetrics.sinks.video_index import merge_capture_ranges
from vidmetrics.sources.batches import Batches
from vidmetrics.sources.dataset import DEFAULT_RUN_TIME, Dataset

REFRESH_DELAY = timedelta(minutes=30)
# The name under which runs on the staged rows are recorded.
DELIVERY = "staged"


def ingest_new_videos(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Ingest the videos published since each channel's high-water mark and return the table."""
    data = Dataset(spark, data_dir)
    table = create_working_copy(data.snapshots)
    ingest(table.root.uri, data.channel_lists, data.pages, run_time)
    return table.read()


def refresh_recent_stats(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Take a new snapshot of the videos from the last 28 days and return the table."""
    data = Dataset(spark, data_dir)
    table = create_working_copy(data.snapshots)
    refresh(table.root.uri, data.pages.videos, run_time)
    return table.read()


def backfill_missing_videos(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Deduplicate the daily snapshots, backfill missing uploads and return the table."""
    data = Dataset(spark, data_dir)
    table = create_working_copy(data.snapshots)
    backfill(table.root.uri, data.channel_lists, data.pages, run_time)
    return table.read()


def rebuild_lost_table(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Backfill a new table from the channels' upload histories and return it."""
    data = Dataset(spark, data_dir)
    location = new_scratch_path(spark, "snapshots")
    backfill(location, data.channel_lists, data.pages, run_time)
    return SnapshotTable(spark, location).read()


def daily_ingest_then_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run the daily ingest, then the refresh 30 minutes later, and return each video's current metrics."""
    data = Dataset(spark, data_dir)
    table = create_working_copy(data.snapshots)
    run_daily_jobs(
        table.root.uri,
        data.channel_lists,
        data.pages,
        run_time,
        run_time + REFRESH_DELAY,
    )
    return get_latest_per_video(table.read())


def harvest_live_service(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Fetch all inputs for the configured channels from the recorded service and return listing and video outcomes."""
    data = Dataset(spark, data_dir)
    table = create_working_copy(data.snapshots)
    source = Source(data.service, new_scratch_path(spark, "landing"))
    return fetch_job_inputs(
        source, data.channel_lists, table.root.uri, run_time, for_backfill=True
    ).outcomes()


def daily_run_from_service(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run the daily jobs from fetch to merge and return the table. Ingest skips channels with unfinished listings."""
    data = Dataset(spark, data_dir)
    table = create_working_copy(data.snapshots)
    source = Source(data.service, new_scratch_path(spark, "landing"))
    fetch_and_run_daily_jobs(
        source, data.channel_lists, table.root.uri, run_time, run_time + REFRESH_DELAY
    )
    return table.read()


def onboard_channels_by_handle(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Resolve, fetch and backfill the channel of each requested handle, and return the result per handle."""
    data = Dataset(spark, data_dir)
    table = create_working_copy(data.snapshots)
    source = Source(data.service, new_scratch_path(spark, "landing"))
    return onboard_channels(source, data.handles, table.root.uri, run_time).lookups


def preview_ingest_batch(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the rows that ingest would upsert, without modifying any table."""
    data = Dataset(spark, data_dir)
    rows = build_ingest_rows(
        data.channel_lists,
        data.pages,
        compute_high_water_marks(data.snapshots),
        run_time,
    )
    return dedupe_daily(rows.filter(is_valid()))


def preview_refresh_batch(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the rows that refresh would upsert, without modifying any table."""
    data = Dataset(spark, data_dir)
    return build_refresh_rows(
        materialize_join_side(due_videos(data.snapshots, run_time)),
        data.pages.videos,
        run_time,
    ).filter(is_valid())


def preview_backfill_batch(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the rows that backfill would append, without modifying any table."""
    data = Dataset(spark, data_dir)
    return dedupe_daily(
        build_backfill_rows(
            data.channel_lists, data.pages, data.snapshots, run_time
        ).filter(is_valid())
    )


def ingest_run_summary(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return ingest counts per configured channel and in total, with zeros for unknown channels."""
    data = Dataset(spark, data_dir)
    return summarize_ingest(
        data.channel_lists,
        data.pages,
        compute_high_water_marks(data.snapshots),
        run_time,
    )


def backfill_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each channel's stored uploads and the missing uploads that a backfill would request."""
    data = Dataset(spark, data_dir)
    return compute_upload_coverage(data.channel_lists, data.pages, data.snapshots)


def missing_upload_causes(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the cause of each missing upload, which indicates whether ingest will still pick it up."""
    data = Dataset(spark, data_dir)
    return explain_missing_uploads(
        data.channel_lists, data.pages, data.snapshots, run_time
    )


def plan_backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail requests for each channel's missing uploads, in batches of 50 ids in listing order."""
    data = Dataset(spark, data_dir)
    channels = get_tracked_channels(data.channel_lists, data.pages.channels).drop(
        "channel_name"
    )
    requests = batch_video_ids(
        find_missing_uploads(channels, data.pages, data.snapshots),
        ["channel_id"],
        ["entry_place"],
    )
    return requests.select(
        "channel_id",
        F.col("request_no").cast("int"),
        F.size("video_ids").alias("id_count"),
        "request_key",
    )


def plan_refresh_requests(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Assign each video due for refresh to a request, using as few requests as possible."""
    due_ids = get_known_video_ids(
        filter_recent(Dataset(spark, data_dir).snapshots, run_time)
    )
    return batch_video_ids(due_ids).select(
        F.explode("video_ids").alias("video_id"), "request_key"
    )


def load_snapshot_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pending JSON lines to files, load them and return the staged rows. Invalid lines are quarantined."""
    work_dir = new_scratch_path(spark, "load")
    Dataset(spark, data_dir).lines.select("raw_line").write.text(f"{work_dir}/landing")
    return loads.load_json(
        spark, f"{work_dir}/landing", f"{work_dir}/stage", f"{work_dir}/quarantine"
    )


def export_snapshot_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the configured channels' daily snapshots as gzipped JSON Lines and read them back."""
    data = Dataset(spark, data_dir)
    rows = filter_configured_channels(dedupe_stored(data.snapshots), data.channel_lists)
    return export_json(rows, new_scratch_path(spark, "export"), gzip=True)


def upsert_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all staged rows as one batch, keeping the batch's latest row per key, and return the table."""
    data = Dataset(spark, data_dir)
    table = create_working_copy(data.snapshots)
    loads.merge_rows(table, data.staged, DELIVERY)
    return table.read()


def resume_staged_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged batches in order, simulating an interruption and restart, and return the table.

    The first attempt stops after staging the last batch, before merging it. The second relies only on the persisted
    run state: it skips the completed batches and merges the pending one.
    """
    data = Dataset(spark, data_dir)
    table = create_working_copy(data.snapshots)
    batches = Batches(data.staged)
    if batches:
        *earlier_batch_nos, last_batch_no = batches
        loads.merge_batches(
            table,
            {batch_no: batches[batch_no] for batch_no in earlier_batch_nos},
            DELIVERY,
        )
        with open_run(table, loads.format_batch_name(DELIVERY, last_batch_no)) as run:
            run.stage(batches[last_batch_no])
    reopened_table = SnapshotTable(spark, table.root.uri)
    loads.merge_batches(reopened_table, batches, DELIVERY)
    return reopened_table.read()


def append_with_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged rows and return the before, appended, rejected and after row counts per capture date."""
    data = Dataset(spark, data_dir)
    return loads.append_and_reconcile(
        create_working_copy(data.snapshots), data.staged, DELIVERY
    )


def compact_daily_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the table in place to one row per video and capture date, and return it."""
    table = create_working_copy(Dataset(spark, data_dir).snapshots)
    table.compact()
    return table.read()


def compact_after_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged rows to a compacted table, recompact only the affected partitions and return the table."""
    data = Dataset(spark, data_dir)
    table = create_working_copy(data.snapshots)
    table.compact()
    loads.append_rows(table, data.staged, DELIVERY, from_files=True)
    table.compact()
    return table.read()


def merge_batches_into_buckets(
    spark: SparkSession, data_dir: str, buckets: int = 4
) -> DataFrame:
    """Merge the staged batches in order into a bucketed table and return it. Only affected buckets are rewritten."""
    data = Dataset(spark, data_dir)
    table = create_working_copy(data.snapshots, buckets)
    loads.merge_batches(table, Batches(data.staged), DELIVERY)
    return table.read()


def index_stored_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the video index, merge the staged rows, and return each video's first and last indexed capture date."""
    data = Dataset(spark, data_dir)
    table = create_working_copy(data.snapshots)
    table.video_index()
    loads.merge_rows(table, data.staged, DELIVERY)
    return merge_capture_ranges(table.video_index())


def look_up_staged_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored row for each staged video, using the video index to prune partitions."""
    data = Dataset(spark, data_dir)
    return create_working_copy(data.snapshots).latest_rows(data.staged)


def find_due_videos(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the latest recent row per video due for refresh after a merge, using the summary to prune partitions."""
    data = Dataset(spark, data_dir)
    table = create_working_copy(data.snapshots)
    table.summary()
    loads.merge_rows(table, data.staged, DELIVERY)
    return get_latest_per_video(table.recent_rows(run_time))


def merge_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how merging the staged rows would affect each key, without writing anything."""
    data = Dataset(spark, data_dir)
    return loads.preview_merge(data.snapshots, data.staged)


def maintain_latest_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current metrics table from the history, update it batch by batch and return it."""
    data = Dataset(spark, data_dir)
    table = LatestTable(spark, new_scratch_path(spark, "latest"))
    table.build(data.snapshots)
    loads.update_latest_table(table, Batches(data.staged), DELIVERY)
    return table.read()


def publish_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published channel overview as read by another session, before and after merging the staged rows."""
    data = Dataset(spark, data_dir)
    with _publish_temp_dashboard(data, channel_overview) as (tables, capture_overview):
        before = capture_overview("before")
        tables.merge(data.staged, DELIVERY)
        return before.union(capture_overview("after"))


def dashboard_follows_jobs(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return another session's video overview after publishing, the next nightly ingest and refresh, and a backfill."""
    data = Dataset(spark, data_dir)
    next_run_time = start_of_day(run_time) + timedelta(days=1, hours=1)
    with _publish_temp_dashboard(data, video_overview) as (tables, capture_overview):
        location = tables.history.root.uri
        overviews = [capture_overview("published")]
        ingest(location, data.channel_lists, data.pages, next_run_time)
        overviews.append(capture_overview("ingest"))
        refresh(location, data.pages.videos, next_run_time + REFRESH_DELAY)
        overviews.append(capture_overview("refresh"))
        backfill(location, data.channel_lists, data.pages, run_time + timedelta(days=2))
        return union_batches(*overviews, capture_overview("backfill"))


@contextmanager
def _publish_temp_dashboard(
    data: Dataset, overview: Callable[[SparkSession, str, str], DataFrame]
) -> Iterator[tuple[DashboardTables, Callable[[str], DataFrame]]]:
    """Temporarily publish a history copy. Yield the tables and a function that saves another session's `overview`."""
    spark = data.spark
    work_dir = new_scratch_path(data.spark, "dashboard")
    reader_session = create_uncached_session(data.spark)
    history_name, current_name = (
        f"{name}_{uuid.uuid4().hex}"
        for name in ("video_history", "current_video_metrics")
    )
    tables = DashboardTables(
        spark, history_name, f"{work_dir}/history", current_name, f"{work_dir}/current"
    )

    def capture_overview(phase: str) -> DataFrame:
        rows = overview(reader_session, history_name, current_name)
        output_path = f"{work_dir}/seen/{phase}"
        rows.write.options(**COMPACT_WRITE_OPTIONS).parquet(output_path)
        return (
            spark.read.schema(rows.schema)
            .parquet(output_path)
            .select(F.lit(phase).alias("phase"), "*")
        )

    try:
        tables.publish(data.snapshots, from_files=True)
        yield tables, capture_overview
    finally:
        for name in (history_name, current_name):
            spark.sql(f"DROP TABLE IF EXISTS {name}")
