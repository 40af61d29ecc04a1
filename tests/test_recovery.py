"""Test recovery of a table with corrupt files. All corruption in these tests is synthetic."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from tests import scenario
from tests.support import (
    Stop,
    collect_multiset,
    list_data_files,
    make_df,
    snapshot,
    stop,
)
from vidmetrics.plans import recovery
from vidmetrics.plans.dashboard import DashboardTables, create_uncached_session
from vidmetrics.schemas import SNAPSHOT_SCHEMA
from vidmetrics.sinks import damage
from vidmetrics.sinks.damage import find_corrupt_files
from vidmetrics.sinks.tables import SnapshotTable


def corrupt_file(file, transform, keep_checksum=False):
    file.write_bytes(transform(file.read_bytes()))
    if not keep_checksum:
        file.with_name(f".{file.name}.crc").unlink()


def get_partition_file(table_dir, capture_date):
    (file,) = table_dir.glob(f"data_capture_date={capture_date}/**/*.parquet")
    return file


@pytest.mark.parametrize("buckets", [0, 1])
def test_detects_each_corruption_type_without_false_positives(spark, tmp_path, buckets):
    table_dir = tmp_path / "a table"
    table = SnapshotTable(spark, str(table_dir))
    if buckets:
        table.use_buckets(buckets)
    table.append(
        make_df(
            spark,
            [snapshot("a", f"2024-01-0{day}") for day in range(1, 8)],
            SNAPSHOT_SCHEMA,
        )
    )
    files = {
        day: get_partition_file(table_dir, f"2024-01-0{day}") for day in range(1, 8)
    }
    pq.write_table(
        pq.read_schema(files[6]).empty_table(), files[6].with_name("no rows.parquet")
    )

    corrupt_file(files[1], lambda _: b"not parquet")
    corrupt_file(files[2], lambda content: content[:-20])
    corrupt_file(files[3], lambda _: b"")
    corrupt_file(
        files[4], lambda content: content.replace(b"Title of a", b"Tuple of a", 1)
    )
    corrupt_file(
        files[5],
        lambda content: content.replace(b"Title of a", b"Tuple of a"),
        keep_checksum=True,
    )

    corrupt_files = find_corrupt_files(table)
    assert [(table_dir / file.path, file.capture_date) for file in corrupt_files] == [
        (files[day], f"2024-01-0{day}") for day in range(1, 6)
    ]
    assert (
        "not a Parquet file" in corrupt_files[0].error
        and "checksum" in corrupt_files[3].error.lower()
    )


def test_corruption_scan_parses_paths_per_file_and_allows_duplicates_and_nulls(
    spark, tmp_path, monkeypatch
):
    table = SnapshotTable(spark, str(tmp_path))
    table.append(
        make_df(
            spark,
            [snapshot("a"), snapshot(None, video_title=None)] * 2,
            SNAPSHOT_SCHEMA,
        )
    )
    df_class, plans = type(table.read()), []
    original_to_arrow = df_class.toArrow

    def to_arrow_spy(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_to_arrow(df)

    monkeypatch.setattr(df_class, "toArrow", to_arrow_spy)
    monkeypatch.setattr(damage, "_probe", stop)
    assert find_corrupt_files(table) == []
    per_file_plan, _, per_row_plan = plans[0].partition("Aggregate")
    assert "regexp_extract" in per_file_plan and "regexp_extract" not in per_row_plan
    assert "xxhash64" in per_row_plan


@pytest.mark.parametrize(
    ("cause", "of_the_file"),
    [
        (
            "java.lang.RuntimeException: no magic\n\tat org.apache.parquet.hadoop.ParquetFileReader.readFooter",
            True,
        ),
        (
            "org.apache.hadoop.fs.ChecksumException: at 0\n\tat org.apache.hadoop.fs.FSInputChecker.verifySums",
            True,
        ),
        (
            "java.net.SocketTimeoutException: slow\n\tat java.net.Socket\n\tat org.apache.hadoop.fs.s3a.Stream",
            False,
        ),
        (
            "java.lang.OutOfMemoryError: Java heap space\n\tat org.apache.parquet.bytes.BytesInput",
            False,
        ),
    ],
)
def test_infrastructure_errors_are_not_classified_as_corruption(cause, of_the_file):
    assert (not damage._INFRASTRUCTURE_ERROR_PATTERN.match(cause)) == of_the_file


def test_recovery_restores_lost_videos_updates_dashboard_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    table_dir = tmp_path / "table"
    tables = DashboardTables(
        spark,
        "recovered",
        str(table_dir),
        "recovered_metrics",
        str(tmp_path / "current"),
    )
    tables.publish(make_df(spark, scenario.STORED_SNAPSHOTS, SNAPSHOT_SCHEMA))
    tables.history.video_index()
    for day in ("2024-01-05", "2024-01-16", "2024-01-28"):
        corrupt_file(get_partition_file(table_dir, day), lambda _: b"not parquet")
    job_args = (
        str(table_dir),
        scenario.channel_lists(spark, "cA"),
        scenario.make_landed_pages(spark),
        scenario.RUN_TIME,
    )
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(damage.log, "warning", stop)
        recovery.recover_table(*job_args)

    report = recovery.recover_table(*job_args)

    assert (
        len(report.damaged_files),
        report.surviving_rows,
        report.added_rows,
        report.final_rows,
    ) == (2, 3, 3, 5)
    expected = {
        ("a1", 100): 1,
        ("a2", 22): 1,
        ("a3", 30): 1,
        ("a4", 0): 1,
        ("a5", 500): 1,
    }
    for table_name in ("recovered", "recovered_metrics"):
        assert (
            collect_multiset(
                create_uncached_session(spark).table(table_name),
                "video_id",
                "view_count",
            )
            == expected
        )
    quarantine_records = [
        json.loads(path.read_text())
        for path in sorted(tmp_path.glob("table-damaged/*/part*.json"))
    ]
    assert [record["capture_date"] for record in quarantine_records] == [
        "2024-01-05",
        "2024-01-16",
        "2024-01-28",
    ]
    assert {
        (tmp_path / "table-damaged" / record["path"]).read_bytes()
        for record in quarantine_records
    } == {b"not parquet"}

    files = list_data_files(table_dir)
    assert recovery.recover_table(*job_args) == recovery.RecoveryReport([], 5, 0, 1, 5)
    assert list_data_files(table_dir) == files
