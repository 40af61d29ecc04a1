"""Jobs that fetch and load their inputs in one run, skipping channels with incomplete listings.

Search results are ordered newest first. If the first page were ingested without the second, the channel's
high-water mark would advance past videos that no later ingest would pick up. Likewise, a missing playlist page would
permanently leave videos without their playlist. Skipping a blocked channel loses no data: the next run starts from
the same high-water mark.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidmetrics.operators.channels import parse_configured_channels, resolve_handles
from vidmetrics.operators.joins import lookup_join
from vidmetrics.operators.listings import scan_search_results
from vidmetrics.plans import backfill, ingest, refresh
from vidmetrics.plans.harvest import BLOCKED_LISTING_SCHEMA, FetchSession, Source
from vidmetrics.schemas import CHANNELS
from vidmetrics.scratch import materialize
from vidmetrics.sinks.exports import replace_output
from vidmetrics.sinks.runs import RunDirectory, RunReport, build_run_name
from vidmetrics.sinks.tables import SnapshotTable
from vidmetrics.sources.fetch import build_listings

log = logging.getLogger(__name__)

# A fetch overwrites an endpoint's pages with the same fetch time, so fetches within a run are offset by this much.
_FETCH_TIME_INCREMENT = timedelta(microseconds=1)


@dataclass(frozen=True)
class DailyRunResult:
    """The ingest and refresh reports, and the listings that blocked a channel's ingest (`BLOCKED_LISTING_SCHEMA`)."""

    reports: list[RunReport]
    held_back: DataFrame


@dataclass(frozen=True)
class OnboardingResult:
    """The backfill report, the listings that blocked a channel (`BLOCKED_LISTING_SCHEMA`), and the lookup results."""

    report: RunReport
    held_back: DataFrame
    lookups: DataFrame


def fetch_and_run_daily_jobs(
    source: Source,
    channel_lists: DataFrame,
    location: str,
    ingest_time: datetime,
    refresh_time: datetime | None = None,
    marks: DataFrame | None = None,
) -> DailyRunResult:
    """Fetch and ingest the configured channels' new videos, then fetch and refresh recent videos of all channels.

    The table at `location` is locked before the first request, so a concurrent run is rejected. Repeating the call
    resumes an interrupted run and skips fetching for any job that has already staged its batch. High-water marks are
    read from the table, except for channels with an override in `marks`.
    """
    spark = channel_lists.sparkSession
    table = SnapshotTable(spark, location)
    refresh_time = refresh_time or ingest_time
    with table.writer():
        ingest_run, fetch_session = RunDirectory(
            table, build_run_name(ingest.JOB, ingest_time)
        ), FetchSession(spark, source, ingest_time)
        if not ingest_run.report.staged:
            channels = fetch_session.channels(channel_lists)
            fetch_session.listings(
                channels,
                marks=materialize(
                    ingest.fill_missing_high_water_marks(marks, channel_lists, table)
                ),
            )
            fetch_session.details(
                scan_search_results(
                    fetch_session.pages.search, fetch_session.unhindered(channels)
                )
            )
            _write_blocked_listings(ingest_run, fetch_session)
        blocked_listings = _read_blocked_listings(ingest_run)
        ingest_report = ingest_run.report
        if not ingest_run.succeeded:
            unblocked_channels = _exclude_blocked_channels(
                channel_lists, blocked_listings
            )
            ingest_report = ingest.ingest(
                table,
                unblocked_channels,
                fetch_session.pages.parsed_once(),
                ingest_time,
                marks,
            )

        refresh_run = RunDirectory(table, build_run_name(refresh.JOB, refresh_time))
        fetch_session = FetchSession(
            spark, source, max(refresh_time, ingest_time + _FETCH_TIME_INCREMENT)
        )
        if not refresh_run.report.staged:
            fetch_session.details(table.recent_rows(refresh_time))
        refresh_report = refresh_run.report
        if not refresh_run.succeeded:
            refresh_report = refresh.refresh(
                table, fetch_session.pages.videos, refresh_time
            )
    return DailyRunResult([ingest_report, refresh_report], blocked_listings)


def onboard_channels(
    source: Source, handles: DataFrame, location: str, run_time: datetime
) -> OnboardingResult:
    """Resolve each `handle` and backfill its channel into the table at `location`. Reruns do not duplicate videos.

    Each lookup result has the `channel_id`, the channel's `added_videos` and `table_rows`, and a `status`: `blank`,
    `failed` if the service returned no complete response, `unknown`, `held_back`, `untracked` if the channel has no
    title, or `loaded`.
    """
    table = SnapshotTable(handles.sparkSession, location)
    run_name = build_run_name(backfill.JOB_NAME, run_time)
    with table.writer():
        resolved_handles = _resolve_channel_ids(
            FetchSession(table.spark, source, run_time - _FETCH_TIME_INCREMENT), handles
        )
        channel_ids = resolved_handles.select("channel_id").dropna()
        fetch_session = FetchSession(table.spark, source, run_time)
        channels = fetch_session.channels(channel_ids)
        fetch_session.listings(channels, uploads=True)
        pages = fetch_session.pages.parsed_once()
        missing_uploads = backfill.find_missing_uploads(
            fetch_session.unhindered(channels), pages, table.video_index()
        )
        fetch_session.details(materialize(missing_uploads))
        _write_blocked_listings(RunDirectory(table, run_name), fetch_session)
        blocked_listings = _read_blocked_listings(RunDirectory(table, run_name))
        report = backfill.backfill(
            table,
            _exclude_blocked_channels(channel_ids, blocked_listings),
            pages,
            run_time,
        )

        dfs_to_count = {
            "holdups": blocked_listings,
            "tracked": channels,
            "added_videos": RunDirectory(table, run_name).batch(),
        }
        counts_with_marks = ingest.count_rows_per_channel(
            channel_ids, dfs_to_count
        ).join(table.marks(), "channel_id", "left")
        channel_stats = counts_with_marks.select(
            "channel_id", *dfs_to_count, F.zeroifnull("rows_seen").alias("table_rows")
        )
        status = (
            F.when(F.coalesce("handle", F.lit("")) == "", "blank")
            .when(F.col("state").isNotNull(), "failed")
            .when(F.col("channel_id").isNull(), "unknown")
            .when(F.col("holdups") > 0, "held_back")
            .when(F.col("tracked") == 0, "untracked")
            .otherwise("loaded")
        )
        lookups = lookup_join(
            resolved_handles, channel_stats, ["channel_id"], "left"
        ).select(
            *handles.columns,
            "channel_id",
            status.alias("status"),
            "added_videos",
            "table_rows",
        )
        return OnboardingResult(report, blocked_listings, materialize(lookups))


def _resolve_channel_ids(fetch_session: FetchSession, handles: DataFrame) -> DataFrame:
    """Add each handle's `channel_id`, or the `state` of its listing if the listing is unfinished."""
    unfinished = fetch_session.fetch(
        build_listings(handles.filter(F.col("handle") != ""), CHANNELS, "handle")
    )
    states = unfinished.select(F.col("request_key").alias("handle"), "state")
    resolved_handles = lookup_join(
        resolve_handles(handles, fetch_session.pages.channels),
        states,
        ["handle"],
        "left",
    )
    return materialize(
        resolved_handles.withColumn(
            "channel_id", F.when(F.col("state").isNull(), F.col("channel_id"))
        )
    )


def _exclude_blocked_channels(
    channel_lists: DataFrame, blocked_listings: DataFrame
) -> DataFrame:
    blocked_ids = blocked_listings.select("channel_id").distinct()
    return (
        parse_configured_channels(channel_lists)
        .join(blocked_ids, "channel_id", "left_anti")
        .select("channel_id")
    )


def _write_blocked_listings(run: RunDirectory, fetch_session: FetchSession) -> None:
    blocked_listings = fetch_session.holdups()
    folder = run.folder / "held_back"
    replace_output(blocked_listings, folder.uri)
    if not blocked_listings.isEmpty():
        log.warning(
            "Some channels are held back; %s names their unfinished listings.",
            folder.uri,
        )


def _read_blocked_listings(run: RunDirectory) -> DataFrame:
    folder = run.folder / "held_back"
    folder.make_folder()
    return folder.spark.read.schema(BLOCKED_LISTING_SCHEMA).parquet(folder.uri)
