"""Recover a table with corrupt files, preserving all history that is still readable."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from vidmetrics.plans.backfill import backfill
from vidmetrics.sinks.damage import CorruptFile, find_corrupt_files, quarantine_files
from vidmetrics.sinks.tables import SnapshotTable, TableOrLocation
from vidmetrics.sources.pages import Pages


@dataclass(frozen=True)
class RecoveryReport:
    """Quarantined files and row counts. Deduplication can make `final_rows` less than `surviving_rows + added_rows`."""

    damaged_files: list[CorruptFile]
    surviving_rows: int
    added_rows: int
    rejected_rows: int
    final_rows: int


def recover_table(
    location: TableOrLocation,
    channel_lists: DataFrame,
    pages: Pages,
    run_time: datetime,
    quarantine_dir: str | None = None,
) -> RecoveryReport:
    """Move the table's corrupt files to `quarantine_dir` (default `<location>-damaged`), then backfill.

    A video that lost all its rows gets a single new row captured at `run_time`; lost daily snapshots cannot be
    restored. Published tables are rebuilt from the remaining data. The call is idempotent, and repeating it resumes
    an interrupted recovery.
    """
    table = SnapshotTable.at(channel_lists.sparkSession, location)
    with table.writer():
        corrupt_files = find_corrupt_files(table)
        quarantine_files(
            table, corrupt_files, quarantine_dir or f"{table.root.uri}-damaged"
        )
        surviving_rows = table.row_count()
        backfill_report = backfill(table, channel_lists, pages, run_time)
    return RecoveryReport(
        corrupt_files,
        surviving_rows,
        backfill_report.batch_rows,
        backfill_report.rejected_rows,
        backfill_report.table_rows,
    )
