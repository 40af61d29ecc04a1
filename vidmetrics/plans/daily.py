"""Orchestrate the daily jobs and catch up on missed runs."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame

from vidmetrics.plans import ingest, refresh
from vidmetrics.sinks.runs import RunDirectory, RunReport, build_run_name
from vidmetrics.sinks.tables import SnapshotTable
from vidmetrics.sources.pages import Pages

DAILY_RUN_AT = time(12)


def run_daily_jobs(
    location: str,
    channel_lists: DataFrame,
    pages: Pages,
    ingest_time: datetime,
    refresh_time: datetime | None = None,
) -> list[RunReport]:
    """Run ingest, then refresh, on the table at `location`.

    A job that has already succeeded for its run time is skipped, so repeating an interrupted call resumes
    from the first incomplete job.
    """
    table = SnapshotTable(channel_lists.sparkSession, location)
    refresh_time = refresh_time or ingest_time

    def run_if_needed(run_name: str, job: Callable[[], RunReport]) -> RunReport:
        previous_run = RunDirectory(table, run_name)
        return previous_run.report if previous_run.succeeded else job()

    return [
        run_if_needed(
            build_run_name(ingest.JOB, ingest_time),
            lambda: ingest.ingest(location, channel_lists, pages, ingest_time),
        ),
        run_if_needed(
            build_run_name(refresh.JOB, refresh_time),
            lambda: refresh.refresh(location, pages.videos, refresh_time),
        ),
    ]


def catch_up(
    location: str,
    channel_lists: DataFrame,
    pages: Pages,
    first_day: date,
    last_day: date,
    run_at: time = DAILY_RUN_AT,
) -> list[RunReport]:
    """Replay the daily runs from `first_day` through `last_day`, as if each had started at `run_at` UTC.

    Each run reads only the pages fetched by its run time and builds on the previous day's table state.
    """
    if last_day < first_day:
        raise ValueError(
            f"The range of days ends on {last_day}, before it starts on {first_day}."
        )
    reports = []
    pages = pages.as_of(datetime.combine(last_day, run_at, timezone.utc)).parsed_once()
    for offset in range((last_day - first_day).days + 1):
        run_time = datetime.combine(
            first_day + timedelta(days=offset), run_at, timezone.utc
        )
        reports += run_daily_jobs(
            location, channel_lists, pages.as_of(run_time), run_time
        )
    return reports
