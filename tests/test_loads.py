"""Tests for loading files and batches into the table and exporting from it. The malformed lines are synthetic."""

from __future__ import annotations

import json

import pytest
from py4j.protocol import Py4JJavaError

from tests.support import (
    Stop,
    at,
    collect_multiset,
    make_df,
    page,
    payload,
    rows,
    measure_rows_scanned,
    snapshot,
    stop,
    write_dataset,
)
from tests.worked import assert_rows_equal, day, make_daily_snapshot
from vidmetrics.files import Location
from vidmetrics.operators.queries import latest_video_performance
from vidmetrics.plans import loads
from vidmetrics.schemas import SNAPSHOT_SCHEMA, TABLE_SCHEMAS, VIDEOS
from vidmetrics.sinks.exports import export_json
from vidmetrics.sinks.runs import RunDirectory
from vidmetrics.sinks.tables import SnapshotTable
from vidmetrics.sources.batches import Batches
from vidmetrics.sources.pages import Pages, get_endpoint_dir, land_pages

EDGE_CASE_ROWS = [
    snapshot(
        "a",
        "2024-01-29 01:00:00.000001",
        video_title='"quoted"\r\n\t\\   \U0001f3ac',
        view_count=2**62,
    ),
    snapshot("b", video_title="", playlist_id="p", playlist_name="null"),
]


def test_json_export_and_load_round_trip_and_overwrite_previous_output(spark, tmp_path):
    export_dir, stage_dir, quarantine_dir = (
        str(tmp_path / name) for name in ("files", "stage", "quarantine")
    )
    for exported_rows in ([snapshot("earlier")], EDGE_CASE_ROWS):
        export_json(make_df(spark, exported_rows, SNAPSHOT_SCHEMA), export_dir)
        assert collect_multiset(
            loads.load_json(spark, export_dir, stage_dir, quarantine_dir)
        ) == collect_multiset(exported_rows)

    records = [
        json.loads(line)
        for file in (tmp_path / "files").glob("*.json")
        for line in file.read_bytes().splitlines()
    ]
    assert [list(record) for record in records] == [SNAPSHOT_SCHEMA.names] * 2


def test_export_does_not_overwrite_non_export_directory(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.append(make_df(spark, EDGE_CASE_ROWS, SNAPSHOT_SCHEMA))
    with pytest.raises(FileExistsError):
        export_json(table.read(), str(tmp_path))
    assert collect_multiset(table.read()) == collect_multiset(EDGE_CASE_ROWS)


def test_load_quarantines_malformed_lines_with_raw_text_and_skips_blank_lines(
    spark, tmp_path
):
    record = snapshot("a") | {
        "published_at": "2024-01-20T00:00:00Z",
        "data_capture_timestamp_utc": "2024-01-29T01:00:00Z",
    }
    valid_line = json.dumps(record, default=str)
    wrong_types_line = json.dumps(
        record | {"like_count": 1.5, "playlist_id": 7}, default=str
    )
    reasons_by_line = {
        valid_line[:-5]: "not a JSON object",
        valid_line + valid_line: "not a JSON object",
        wrong_types_line: "missing or malformed: playlist_id, like_count",
    }
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "rows.jsonl").write_text(
        "\n".join([valid_line + "\r", "", " \t", *reasons_by_line, valid_line])
    )

    staged_df = loads.load_json(
        spark, *(str(tmp_path / name) for name in ("files", "stage", "quarantine"))
    )

    assert rows(staged_df) == [snapshot("a")] * 2
    quarantined_rows = collect_multiset(
        spark.read.parquet(str(tmp_path / "quarantine")),
        "file_name",
        "raw_line",
        "reason",
    )
    assert set(quarantined_rows) == {
        ("rows.jsonl", line, reason) for line, reason in reasons_by_line.items()
    }


def test_landed_pages_round_trip(spark, tmp_path):
    pages = [
        page("a,b", [payload("a"), None], "2024-01-30 11:00:00.000001", token="next"),
        page("c", None),
        page("", []),
    ]
    original_df = make_df(spark, pages, VIDEOS.page)
    land_pages(original_df, get_endpoint_dir(str(tmp_path), VIDEOS))

    landed_pages = Pages.from_landing(spark, str(tmp_path))

    assert rows(landed_pages.videos.orderBy("request_key")) == rows(
        original_df.orderBy("request_key")
    )
    assert landed_pages.as_of(at("2024-01-30 11:00")).videos.count() == 2
    assert landed_pages.search.count() == 0


def test_read_fails_on_malformed_page_or_missing_landing_directory(spark, tmp_path):
    (tmp_path / "endpoint=videos").mkdir()
    (tmp_path / "endpoint=videos" / "pages.json").write_text(
        '{"request_key": "a", "items": [{"id": "a"'
    )
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        Pages.from_landing(spark, str(tmp_path)).videos.select("request_key").collect()
    with pytest.raises(FileNotFoundError):
        Pages.from_landing(spark, str(tmp_path / "mistyped"))


def test_each_batch_scans_only_its_own_rows(spark, tmp_path):
    staged_rows = [
        snapshot(f"v{n}") | {"batch_no": batch_no}
        for n, batch_no in enumerate([10, 2, None, -1, 0, 2] * 20)
    ]
    make_df(spark, staged_rows, TABLE_SCHEMAS["snapshot_stage"]).write.parquet(
        str(tmp_path / "delivery")
    )

    batches = Batches(spark.read.parquet(str(tmp_path / "delivery")))

    assert list(batches) == [-1, 0, 2, 10] and 3 not in batches
    for batch_no, batch_df in batches.items():
        assert collect_multiset(batch_df) == collect_multiset(
            [
                row | {"batch_no": batch_no}
                for row in staged_rows
                if (row["batch_no"] or 0) == batch_no
            ]
        )
    assert measure_rows_scanned(
        spark, lambda: [batch_df.collect() for batch_df in batches.values()]
    ) == len(staged_rows)
    assert not Batches(make_df(spark, [], TABLE_SCHEMAS["snapshot_stage"]))


def test_merge_batches_resumes_after_crash_mid_merge(spark, tmp_path, monkeypatch):
    newer = snapshot("a", "2024-01-29 09:00")
    older = snapshot("a", view_count=5)
    other = snapshot("b")
    staged_rows = [row | {"batch_no": 2} for row in (newer, other, snapshot(None))] + [
        older | {"batch_no": 10}
    ]
    batches = Batches(make_df(spark, staged_rows, TABLE_SCHEMAS["snapshot_stage"]))
    table = SnapshotTable(spark, str(tmp_path))
    loads.merge_batches(table, {2: batches[2]}, "monday")
    monkeypatch.setattr(table, "_overwrite_partitions", stop)
    with pytest.raises(Stop):
        loads.merge_batches(table, batches, "monday")

    monkeypatch.setattr(RunDirectory, "stage", stop)
    reopened_table = SnapshotTable(spark, str(tmp_path))
    reports = loads.merge_batches(reopened_table, batches, "monday")

    assert collect_multiset(reopened_table.read()) == collect_multiset([older, other])
    assert [
        (report.outcome, RunDirectory(reopened_table, report.name).rejects().count())
        for report in reports
    ] == [
        ("succeeded", 1),
        ("succeeded", 0),
    ]


def test_append_keeps_duplicate_rows_but_is_idempotent_per_delivery(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    delivery_df = make_df(
        spark,
        [snapshot("a"), snapshot("a"), snapshot("b", channel_id=None)],
        SNAPSHOT_SCHEMA,
    )
    for _ in range(2):
        report = loads.append_rows(table, delivery_df, "monday").report
    assert (
        report.batch_rows,
        report.rejected_rows,
        report.table_rows,
        table.row_count(),
    ) == (2, 1, 2, 2)


@pytest.mark.parametrize("moved_files", [0, 1, 2])
def test_append_rerun_after_crash_writes_delivery_exactly_once(
    spark, tmp_path, monkeypatch, moved_files
):
    delivery_rows = [snapshot("a"), snapshot("a"), snapshot("b", "2024-01-30")]
    table = SnapshotTable(spark, str(tmp_path))
    delivery_df = make_df(spark, delivery_rows, SNAPSHOT_SCHEMA)
    successful_moves = iter([Location.move_into] * moved_files)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(
            Location, "move_into", lambda *args: next(successful_moves, stop)(*args)
        )
        patch.setattr(RunDirectory, "succeed", stop)
        loads.append_rows(table, delivery_df, "monday")

    report = loads.append_rows(table, delivery_df, "monday").report

    assert (collect_multiset(table.read()), report.batch_rows, report.table_rows) == (
        collect_multiset(delivery_rows),
        3,
        3,
    )


def test_latest_video_performance_is_queryable_from_sql(spark, tmp_path):
    stored_rows = [
        snapshot("a", "2024-01-28", view_count=1),
        snapshot("a", view_count=2),
        snapshot("b", view_count=40),
    ]
    latest_video_performance(
        spark, write_dataset(tmp_path, {"video_snapshots": stored_rows})
    )
    assert (
        spark.sql("SELECT sum(view_count) FROM latest_video_performance").first()[0]
        == 42
    )


def test_append_with_rejects(ask):
    staged_rows = [
        make_daily_snapshot(29, "a"),
        make_daily_snapshot(29, "a"),
        make_daily_snapshot(29, None),
        make_daily_snapshot(30, "b"),
        make_daily_snapshot(31, "c", None),
    ]
    result = ask(
        "append_with_rejects",
        video_snapshots=[make_daily_snapshot(28, "a"), make_daily_snapshot(29, "a")],
        snapshot_stage=[row | {"batch_no": 1} for row in staged_rows],
    )
    assert_rows_equal(
        result,
        [
            (day(28), 1, 0, 0, 1),
            (day(29), 1, 2, 1, 3),
            (day(30), 0, 1, 0, 1),
            (day(31), 0, 0, 1, 0),
        ],
    )
