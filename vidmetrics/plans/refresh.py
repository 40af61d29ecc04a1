"""Daily refresh job: capture a new snapshot of every stored video within the refresh window."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from vidmetrics.operators.joins import materialize_join_side
from vidmetrics.operators.snapshots import (
    REFRESH_DAYS,
    filter_recent,
    prefilter_latest_captures,
    get_latest_per_video,
    with_capture_time,
)
from vidmetrics.operators.videos import get_current_videos
from vidmetrics.schemas import PLAYLIST_COLUMNS
from vidmetrics.sinks.runs import RunReport, open_run, build_run_name
from vidmetrics.sinks.tables import SnapshotTable, TableOrLocation

JOB = "refresh"


def refresh(
    location: TableOrLocation,
    video_pages: DataFrame,
    run_time: datetime,
    days: int = REFRESH_DAYS,
) -> RunReport:
    """Upsert current metrics of the videos published in the last `days` into the table at `location`.

    The report's `candidates` is the number of videos due for refresh. To resume an interrupted run, call
    again with the same `run_time`.
    """
    table = SnapshotTable.at(video_pages.sparkSession, location)
    with open_run(table, build_run_name(JOB, run_time)) as run:
        if not run.awaits_merge:
            observation = Observation()
            recent = prefilter_latest_captures(table.recent_rows(run_time, days))
            due = materialize_join_side(
                due_videos(recent, run_time, days).observe(
                    observation, F.count("*").alias("videos")
                )
            )
            run.stage(
                build_refresh_rows(due, video_pages, run_time),
                candidates=observation.get["videos"],
            )
        run.merge()
    return run.report


def due_videos(
    snapshots: DataFrame, run_time: datetime, days: int = REFRESH_DAYS
) -> DataFrame:
    """Return the videos due for refresh, each with the playlist from its latest recent snapshot.

    The filter is applied first so that it is pushed down to the scan and prunes files with old capture dates.
    """
    return get_latest_per_video(
        filter_recent(snapshots, run_time, days), *PLAYLIST_COLUMNS
    )


def build_refresh_rows(
    due: DataFrame, video_pages: DataFrame, run_time: datetime
) -> DataFrame:
    """Build new, unvalidated snapshot rows for the `due` videos.

    The channel comes from the payload. The playlist is carried forward, even when null, and never looked up.
    Only payloads of due videos are ranked, so `due` is read twice: prepare it with `materialize_join_side`.
    """
    return with_capture_time(
        due.join(get_current_videos(video_pages, due, exact=False), "video_id"),
        run_time,
    )
