"""Tests for the ingest, refresh and backfill jobs on the shared scenario, with hand-computed expected results."""

from __future__ import annotations

from datetime import date

import pytest

from tests.scenario import RUN_TIME, STORED_SNAPSHOTS, channel_lists, make_landed_pages
from tests.support import (
    Stop,
    at,
    collect_multiset,
    list_data_files,
    make_df,
    snapshot,
    stop,
    write_dataset,
)
from vidmetrics.operators.channels import compute_high_water_marks
from vidmetrics.plans import daily
from vidmetrics.plans.backfill import (
    backfill,
    explain_missing_uploads,
    compute_upload_coverage,
)
from vidmetrics.plans.ingest import ingest
from vidmetrics.plans.queries import plan_refresh_requests
from vidmetrics.plans.refresh import refresh
from vidmetrics.schemas import SNAPSHOT_SCHEMA
from vidmetrics.sinks.lease import TableBusyError
from vidmetrics.sinks.runs import RunDirectory, build_run_name
from vidmetrics.sinks.tables import SnapshotTable
from vidmetrics.sources.pages import Pages

TODAY = RUN_TIME.date()
EXPECTED_INGESTED_ROWS = [("a3", None, 300), ("a4", "pM", 0), ("b1", None, 600)]


@pytest.fixture
def table(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.append(make_df(spark, STORED_SNAPSHOTS, SNAPSHOT_SCHEMA))
    return table


@pytest.fixture
def inputs(spark):
    return channel_lists(spark), make_landed_pages(spark)


def read_snapshots_for_day(table, day=TODAY):
    return sorted(
        collect_multiset(
            table.read([day]), "video_id", "playlist_id", "view_count"
        ).elements()
    )


def test_ingest(table, inputs):
    report = ingest(table.root.uri, *inputs, RUN_TIME)

    assert read_snapshots_for_day(table) == EXPECTED_INGESTED_ROWS
    assert table.row_count() == 8
    assert set(
        collect_multiset(
            table.read([TODAY]), "channel_name", "data_capture_timestamp_utc"
        )
    ) == {
        ("Channel A", RUN_TIME),
        ("Channel B", RUN_TIME),
    }
    assert (report.outcome, report.batch_rows, report.rejected_rows) == (
        "succeeded",
        3,
        1,
    )
    assert list(
        collect_multiset(
            RunDirectory(table, report.name).rejects(), "video_id", "reason"
        )
    ) == [("a7", "missing or malformed: view_count")]


def test_ingest_creates_missing_table_and_accepts_external_high_water_marks(
    spark, tmp_path, inputs
):
    marks_df = compute_high_water_marks(
        make_df(spark, [snapshot("b0", channel_id="cB")], SNAPSHOT_SCHEMA)
    )
    ingest(str(tmp_path / "new"), *inputs, RUN_TIME, marks_df)
    assert read_snapshots_for_day(SnapshotTable(spark, str(tmp_path / "new"))) == [
        ("b1", None, 600),
        ("b2", None, 700),
    ]


def test_ingest_resumes_from_staged_batch_without_rereading_pages(
    table, inputs, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(RunDirectory, "succeed", stop)
        ingest(table.root.uri, *inputs, RUN_TIME)
    assert (
        RunDirectory(table, build_run_name("ingest", RUN_TIME)).report.outcome
        == "failed"
    )

    report = ingest(table.root.uri, inputs[0], Pages(stop), RUN_TIME)

    assert (report.outcome, report.error, read_snapshots_for_day(table)) == (
        "succeeded",
        None,
        EXPECTED_INGESTED_ROWS,
    )


def test_jobs_are_rejected_while_another_writer_holds_the_lease(table, inputs):
    with table.writer():
        with pytest.raises(TableBusyError):
            ingest(table.root.uri, *inputs, RUN_TIME)
        with pytest.raises(TableBusyError):
            refresh(table.root.uri, inputs[1].videos, RUN_TIME)


def test_refresh(table, inputs):
    report = refresh(table.root.uri, inputs[1].videos, RUN_TIME)

    assert read_snapshots_for_day(table) == [
        ("a2", None, 3_000_000_000),
        ("a3", "pOld", 300),
    ]
    assert set(collect_multiset(table.read([TODAY]), "channel_name")) == {
        ("Payload name of cA",)
    }
    assert (report.candidates, report.batch_rows, table.row_count()) == (3, 2, 7)


def test_empty_batch_writes_no_data_files(table, inputs, tmp_path):
    files_before = list_data_files(tmp_path)
    report = refresh(table.root.uri, inputs[1].videos, RUN_TIME, days=1)
    assert (report.outcome, report.candidates, list_data_files(tmp_path)) == (
        "succeeded",
        0,
        files_before,
    )


def test_backfill_rerun_after_crash_is_idempotent(table, inputs, tmp_path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(RunDirectory, "succeed", stop)
        backfill(table.root.uri, *inputs, RUN_TIME)
    files_before_rerun = list_data_files(tmp_path)

    report = backfill(table.root.uri, *inputs, RUN_TIME)

    assert read_snapshots_for_day(table) == [
        ("a3", "pOld", 30),
        ("a4", "pZ", 0),
        ("a5", "pZ", 500),
        ("b1", None, 600),
        ("b2", None, 700),
    ]
    assert read_snapshots_for_day(table, date(2024, 1, 29)) == [("a2", None, 22)]
    assert (report.batch_rows, report.rejected_rows, report.table_rows) == (0, 1, 9)
    assert list_data_files(tmp_path) == files_before_rerun


def test_backfill_with_no_new_rows_does_not_deduplicate(spark, table, inputs):
    assert backfill(
        table.root.uri, channel_lists(spark, ""), inputs[1], RUN_TIME
    ).table_rows == len(STORED_SNAPSHOTS)


def test_upload_coverage_and_missing_upload_causes(spark, inputs):
    stored_df = make_df(spark, STORED_SNAPSHOTS, SNAPSHOT_SCHEMA)
    coverage_df = compute_upload_coverage(*inputs, stored_df)
    assert set(
        collect_multiset(
            coverage_df, "channel_id", "total_videos", "stored_videos", "missing_videos"
        )
    ) == {
        ("cA", 7, 4, 3),
        ("cB", 2, 0, 2),
    }
    assert set(
        collect_multiset(
            explain_missing_uploads(*inputs, stored_df, RUN_TIME), "video_id", "cause"
        )
    ) == {
        ("a4", "awaiting_ingest"),
        ("a5", "below_cutoff"),
        ("a7", "invalid"),
        ("b1", "awaiting_ingest"),
        ("b2", "below_cutoff"),
    }


def test_daily_run_resumes_at_refresh_after_crash_between_jobs(
    table, inputs, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(daily.refresh, "due_videos", stop)
        daily.run_daily_jobs(table.root.uri, *inputs, RUN_TIME)
    outcomes = [
        RunDirectory(table, build_run_name(job, RUN_TIME)).report.outcome
        for job in ("ingest", "refresh")
    ]
    assert outcomes == ["succeeded", "failed"]

    monkeypatch.setattr(daily.ingest, "ingest", stop)
    reports = daily.run_daily_jobs(table.root.uri, *inputs, RUN_TIME)

    assert [report.outcome for report in reports] == ["succeeded", "succeeded"]
    assert read_snapshots_for_day(table) == [
        ("a2", None, 3_000_000_000),
        *EXPECTED_INGESTED_ROWS,
    ]


def test_catch_up_reads_pages_as_of_each_day(table, inputs):
    reports = daily.catch_up(table.root.uri, *inputs, date(2024, 1, 29), TODAY)
    assert [report.batch_rows for report in reports] == [0, 0, 3, 4]
    assert read_snapshots_for_day(table, date(2024, 1, 28)) == [("a2", "pOld", 20)]
    assert (
        daily.catch_up(table.root.uri, inputs[0], Pages(stop), date(2024, 1, 29), TODAY)
        == reports
    )


def test_refresh_plan_batches_each_due_video_once_into_fewest_requests(spark, tmp_path):
    due_ids = [f"v{n}" for n in range(120)] + ["V1", "é"]
    due_rows = [
        snapshot(video_id, channel_id=video_id[-1], published_at=at("2024-01-02 12:00"))
        for video_id in due_ids * 2
    ]
    old_rows = [
        snapshot(video_id, published_at=at("2024-01-02 11:59:59"))
        for video_id in ("old", "v1")
    ]

    plan = collect_multiset(
        plan_refresh_requests(
            spark, write_dataset(tmp_path, {"video_snapshots": due_rows + old_rows})
        ),
        "video_id",
        "request_key",
    )

    request_keys = {key for _, key in plan}
    assert sorted(video_id for video_id, _ in plan.elements()) == sorted(due_ids)
    assert set(plan) == {
        (video_id, key) for key in request_keys for video_id in key.split(",")
    }
    assert sorted(len(key.split(",")) for key in request_keys) == [22, 50, 50]
