"""Test table writes: which partitions are rewritten, crash recovery, and writer leases."""

from __future__ import annotations

import os
import shutil
import time
from datetime import date

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from tests.support import (
    Stop,
    collect_multiset,
    list_data_files,
    make_df,
    rows,
    snapshot,
)
from vidmetrics.files import Location
from vidmetrics.plans.loads import merge_rows
from vidmetrics.schemas import SNAPSHOT_SCHEMA
from vidmetrics.sinks.lease import (
    LEASE_SECONDS,
    LeaseLostError,
    TableBusyError,
    hold_lease,
)
from vidmetrics.sinks.runs import RunDirectory, open_run
from vidmetrics.sinks.tables import LatestTable, SnapshotTable
from vidmetrics.sources.dataset import Dataset

OLD_DAY_ROWS = [snapshot("a", "2024-01-28 01:00")]
NEW_DAY_ROWS = [snapshot("a"), snapshot("a", view_count=2), snapshot("b")]


@pytest.fixture
def table(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.append(make_df(spark, OLD_DAY_ROWS + NEW_DAY_ROWS, SNAPSHOT_SCHEMA))
    return table


def test_missing_table_reads_as_empty(spark, tmp_path):
    result_df = SnapshotTable(spark, str(tmp_path / "missing")).read()
    assert (result_df.columns, result_df.count()) == (SNAPSHOT_SCHEMA.names, 0)


def test_corrupt_file_raises_on_read(table, tmp_path):
    # Simulate a corrupt Parquet file.
    (tmp_path / "data_capture_date=2024-01-28" / "damaged.parquet").write_text(
        "not parquet"
    )
    with pytest.raises(Py4JJavaError, match="damaged.parquet"):
        table.row_count()


def test_append_rejects_unpartitioned_directory(spark, tmp_path):
    snapshots_df = make_df(spark, NEW_DAY_ROWS, SNAPSHOT_SCHEMA)
    snapshots_df.write.parquet(str(tmp_path / "flat"))
    with pytest.raises(ValueError, match="not partitioned"):
        SnapshotTable(spark, str(tmp_path / "flat")).append(snapshots_df)


def test_upsert_rewrites_only_affected_partitions(spark, table, tmp_path):
    files_before = list_data_files(tmp_path)
    batch_rows = [snapshot("b", view_count=7), snapshot("c", "2024-01-30 01:00")]

    table.upsert(make_df(spark, batch_rows, SNAPSHOT_SCHEMA))

    assert collect_multiset(table.read()) == collect_multiset(
        OLD_DAY_ROWS + NEW_DAY_ROWS[:2] + batch_rows
    )
    assert {
        name.split("/")[0] for name in files_before & list_data_files(tmp_path)
    } == {"data_capture_date=2024-01-28"}
    assert collect_multiset(spark.read.parquet(str(tmp_path))) == collect_multiset(
        table.read()
    ), "plain readers see the same rows"
    assert not any((tmp_path / "_rewrites").iterdir())


def test_compact_rewrites_only_partitions_with_duplicates_and_is_idempotent(table):
    assert table.compact() == {date(2024, 1, 29)}
    assert collect_multiset(table.read()) == collect_multiset(
        OLD_DAY_ROWS + NEW_DAY_ROWS[1:]
    )
    assert table.compact() == set()


def test_crash_during_partition_overwrite_loses_no_data(
    spark, table, tmp_path, monkeypatch
):
    def drop_partition_and_crash(*_):
        shutil.rmtree(tmp_path / "data_capture_date=2024-01-29")
        raise Stop

    monkeypatch.setattr(table, "_overwrite_partitions", drop_partition_and_crash)
    with pytest.raises(Stop):
        table.compact()

    reopened_table = SnapshotTable(spark, str(tmp_path))
    assert collect_multiset(reopened_table.read()) == collect_multiset(
        OLD_DAY_ROWS + NEW_DAY_ROWS[1:]
    )
    reopened_table.compact()
    assert collect_multiset(spark.read.parquet(str(tmp_path))) == collect_multiset(
        OLD_DAY_ROWS + NEW_DAY_ROWS[1:]
    )


def test_append_does_not_commit_orphaned_task_output(spark, table, tmp_path):
    orphaned_task_dir = (
        tmp_path / "_temporary" / "0" / "task_202401300000_0001_m_000000"
    )
    shutil.copytree(
        tmp_path / "data_capture_date=2024-01-28",
        orphaned_task_dir / "data_capture_date=2024-01-30",
    )
    retry_rows = [snapshot("a", "2024-01-30 01:00")]

    table.append(make_df(spark, retry_rows, SNAPSHOT_SCHEMA))

    assert collect_multiset(table.read()) == collect_multiset(
        OLD_DAY_ROWS + NEW_DAY_ROWS + retry_rows
    )


def test_published_at_has_parquet_statistics_regardless_of_session_config(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.outputTimestampType", "INT96")
    SnapshotTable(session, str(tmp_path)).append(
        make_df(session, OLD_DAY_ROWS, SNAPSHOT_SCHEMA)
    )

    (data_file,) = list_data_files(tmp_path)
    column_metadata = (
        pq.read_metadata(tmp_path / data_file)
        .row_group(0)
        .column(SNAPSHOT_SCHEMA.names.index("published_at"))
    )
    assert column_metadata.statistics.max == OLD_DAY_ROWS[0]["published_at"]
    assert session.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"


def test_concurrent_writer_is_rejected_until_lease_is_released(spark, tmp_path):
    first = SnapshotTable(spark, str(tmp_path))
    second = SnapshotTable(spark, str(tmp_path))
    with first.writer(), first.writer(), pytest.raises(TableBusyError):
        second.compact()
    assert second.compact() == set()


def test_orphaned_lease_expires_and_is_not_deleted(spark, tmp_path):
    orphaned_lease = tmp_path / "abandoned"
    orphaned_lease.touch()
    with pytest.raises(TableBusyError), hold_lease(Location(spark, str(tmp_path))):
        pass

    expired_mtime = time.time() - LEASE_SECONDS - 5
    os.utime(orphaned_lease, (expired_mtime, expired_mtime))
    with hold_lease(Location(spark, str(tmp_path))):
        pass
    assert list(tmp_path.iterdir()) == [orphaned_lease]


def test_running_job_renews_its_lease(spark, tmp_path):
    lease_dir = Location(spark, str(tmp_path))
    with hold_lease(lease_dir, seconds=2):
        time.sleep(2.5)
        with pytest.raises(TableBusyError), hold_lease(lease_dir, seconds=2):
            pass


def expire_leases(table_dir):
    """Backdate the table's lease files to simulate a writer that stalled past the lease timeout."""
    expired_mtime = time.time() - LEASE_SECONDS - 5
    for lease in (table_dir / "_leases").iterdir():
        os.utime(lease, (expired_mtime, expired_mtime))


def test_writer_that_lost_lease_does_not_commit_stale_rewrite(spark, table, tmp_path):
    def simulate_lease_takeover(existing_df):
        stale_df = make_df(spark, rows(existing_df), SNAPSHOT_SCHEMA)
        new_writer = SnapshotTable(spark, str(tmp_path))
        new_df = make_df(spark, [snapshot("c")], SNAPSHOT_SCHEMA)
        expire_leases(tmp_path)
        new_writer.append(new_df)
        return stale_df

    with pytest.raises(LeaseLostError):
        table.rewrite([date(2024, 1, 29)], simulate_lease_takeover)

    assert collect_multiset(table.read()) == collect_multiset(
        [*OLD_DAY_ROWS, *NEW_DAY_ROWS, snapshot("c")]
    )
    assert table.compact() == {date(2024, 1, 29)}, "it can take another turn"


def test_run_that_lost_lease_does_not_overwrite_successor_report(
    spark, table, tmp_path
):
    batch_df = make_df(spark, [snapshot("c")], SNAPSHOT_SCHEMA)
    with pytest.raises(LeaseLostError), open_run(table, "monday"):
        expire_leases(tmp_path)
        merge_rows(SnapshotTable(spark, str(tmp_path)), batch_df, "monday")
        table.append(batch_df)

    assert RunDirectory(table, "monday").succeeded
    assert collect_multiset(table.read()) == collect_multiset(
        [*OLD_DAY_ROWS, *NEW_DAY_ROWS, snapshot("c")]
    )


def test_stalled_writer_continues_if_expired_lease_was_not_taken_over(
    spark, table, tmp_path
):
    with table.writer():
        expire_leases(tmp_path)
        table.append(make_df(spark, [snapshot("c")], SNAPSHOT_SCHEMA))
    assert table.row_count() == 5


def test_waiting_writer_acquires_lease_after_expiry(spark, tmp_path):
    (tmp_path / "other").touch()
    start_time = time.monotonic()
    with hold_lease(Location(spark, str(tmp_path)), seconds=1, wait_seconds=60):
        assert time.monotonic() - start_time > 0.9


def test_latest_table_moves_updated_video_out_of_old_partition(spark, tmp_path):
    table = LatestTable(spark, str(tmp_path))
    inactive_row = snapshot("settled", "2023-11-01")
    outdated_row = snapshot("moving", "2023-12-01")
    current_row = snapshot("current")
    table.build(
        make_df(spark, [inactive_row, outdated_row, current_row], SNAPSHOT_SCHEMA)
    )
    files_before = list_data_files(tmp_path)
    batch_df = make_df(
        spark,
        [snapshot("moving"), current_row, snapshot("current", "2024-01-02")],
        SNAPSHOT_SCHEMA,
    )

    table.apply(batch_df, 1)
    table.apply(batch_df, 2)

    expected = [
        inactive_row | {"from_batch": None},
        current_row | {"from_batch": None},
        snapshot("moving", from_batch=1),
    ]
    assert collect_multiset(table.read()) == collect_multiset(expected)
    assert len(files_before & list_data_files(tmp_path)) == 1
    with pytest.raises(FileExistsError):
        table.build(batch_df)


def test_dataset_reads_partitioned_table_directory(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path / "video_snapshots.parquet")).append(
        make_df(spark, OLD_DAY_ROWS, SNAPSHOT_SCHEMA)
    )
    snapshots_df = Dataset(spark, str(tmp_path)).snapshots
    assert (snapshots_df.columns, rows(snapshots_df)) == (
        SNAPSHOT_SCHEMA.names,
        OLD_DAY_ROWS,
    )
