"""Staging, quarantine and persistent reports for job runs that write to the snapshot table."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from vidmetrics.functions.times import format_path_timestamp
from vidmetrics.operators.snapshots import dedupe_stored, is_valid, rejects
from vidmetrics.schemas import (
    CAPTURE_DATE,
    SNAPSHOT_SCHEMA,
    SNAPSHOT_COLUMNS,
    TEXT,
    empty_table,
    build_struct_type,
)
from vidmetrics.scratch import materialize_with_metrics
from vidmetrics.sinks.exports import replace_output
from vidmetrics.sinks.lease import LeaseLostError
from vidmetrics.sinks.partitioned import COMPACT_WRITE_OPTIONS, PartitionedTable
from vidmetrics.sinks.tables import SnapshotTable

log = logging.getLogger(__name__)

REJECTED_ROW_SCHEMA = build_struct_type(SNAPSHOT_SCHEMA, reason=TEXT)
STORED_BATCHES_DIR = "_stored"


def build_run_name(job_name: str, run_time: datetime) -> str:
    return f"{job_name}-{format_path_timestamp(run_time)}"


def get_quarantine_dir(table: PartitionedTable, name: str) -> str:
    """Return the directory under `table` for rows rejected by the run or batch `name`."""
    return f"{table.root.uri}/_quarantine/{name}"


@dataclass(frozen=True)
class ValidatedBatch:
    """The valid rows of a batch, their capture dates, and the valid and rejected row counts."""

    valid: DataFrame
    dates: list[date]
    valid_rows: int
    rejected_rows: int


def validate_batch(
    rows: DataFrame, quarantine_dir: str, *, from_files: bool = False
) -> ValidatedBatch:
    """Materialize and validate snapshot rows, writing invalid ones to `quarantine_dir` with the rejection reason.

    With `from_files`, the input is re-read instead of checkpointed, so its files must not change in the meantime.
    """
    rows = rows.select(*SNAPSHOT_COLUMNS)
    metric_exprs = {
        "valid": F.count_if(is_valid()),
        "rejected": F.count_if(~is_valid()),
        "dates": F.collect_set(F.when(is_valid(), F.col(CAPTURE_DATE))),
    }
    if from_files:
        metrics = rows.agg(
            *(expr.alias(name) for name, expr in metric_exprs.items())
        ).first()
    else:
        rows, metrics = materialize_with_metrics(rows, **metric_exprs)
    if metrics["rejected"]:
        replace_output(rejects(rows), quarantine_dir)
        log.warning(
            "%d invalid rows were set aside in %s.", metrics["rejected"], quarantine_dir
        )
    return ValidatedBatch(
        rows.filter(is_valid()),
        sorted(metrics["dates"]),
        metrics["valid"],
        metrics["rejected"],
    )


@dataclass(frozen=True)
class RunReport:
    """A run's progress. `outcome` is `open`, `succeeded` or `failed`; `batch_folder` is relative to the table root."""

    name: str
    outcome: str = "open"
    staged: bool = False
    candidates: int = 0
    batch_rows: int = 0
    rejected_rows: int = 0
    capture_dates: list[str] = field(default_factory=list)
    batch_folder: str | None = None
    table_rows: int | None = None
    error: str | None = None


class RunDirectory:
    """The files of one run, stored under the table's `_runs/<name>` and isolated from other runs."""

    def __init__(self, table: SnapshotTable, name: str):
        self.table = table
        self.folder = table.root / "_runs" / name
        self._stage = self.folder / "stage"
        self._record = self.folder / "report.json"
        self._quarantine = get_quarantine_dir(table, name)
        self.report = RunReport(**(self._record.read_json() or {"name": name}))

    @property
    def succeeded(self) -> bool:
        return self.report.outcome == "succeeded"

    @property
    def awaits_merge(self) -> bool:
        """Whether a previous attempt staged a batch but did not finish.

        A retry must merge that same batch, because the table may have changed since its cutoffs were computed.
        """
        return self.report.staged and not self.succeeded

    def stage(self, rows: DataFrame, candidates: int | None = None) -> None:
        """Overwrite the staging directory with the latest valid row per key, and quarantine the invalid rows."""
        if self.report != RunReport(self.report.name):
            self._save(RunReport(self.report.name))
        validated = validate_batch(rows, self._quarantine)
        self.note(
            staged=True,
            candidates=(
                validated.valid_rows + validated.rejected_rows
                if candidates is None
                else candidates
            ),
            batch_rows=(
                write_stage(dedupe_stored(validated.valid), self._stage.uri)
                if validated.dates
                else 0
            ),
            rejected_rows=validated.rejected_rows,
            capture_dates=[*map(str, validated.dates)],
            batch_folder=f"{STORED_BATCHES_DIR}/{self.report.name}-{uuid.uuid4().hex}",
        )

    def batch(self) -> DataFrame:
        """Read the staged rows, even after `announce_batch` has moved them."""
        if not self.report.batch_rows:
            return empty_table(self.table.spark, SNAPSHOT_SCHEMA)
        batch_dir = (
            self._stage
            if self._stage.exists()
            else self.table.root / self.report.batch_folder / self._stage.name
        )
        return self.table.spark.read.schema(SNAPSHOT_SCHEMA).parquet(batch_dir.uri)

    def rejects(self) -> DataFrame:
        """Read the quarantined rows."""
        if not self.report.rejected_rows:
            return empty_table(self.table.spark, REJECTED_ROW_SCHEMA)
        return self.table.spark.read.schema(REJECTED_ROW_SCHEMA).parquet(
            self._quarantine
        )

    def merge(self) -> None:
        """Upsert the staged batch into the table and mark the run as succeeded. An empty batch writes no data."""
        self.table.upsert(
            self.batch(), [date.fromisoformat(day) for day in self.report.capture_dates]
        )
        self.succeed()
        self.announce_batch()

    def announce_batch(self) -> None:
        """Move the staged batch to the directory that streaming consumers read. Call after it has been merged."""
        if self.report.batch_rows and self._stage.exists():
            batch_dir = self.table.root / self.report.batch_folder
            batch_dir.make_folder()
            self._stage.move_into(batch_dir)

    def succeed(self, **metrics: Any) -> None:
        """Sync the published tables with the run's rows, then mark the run as succeeded."""
        self.table.propagate()
        self.note(outcome="succeeded", error=None, **metrics)
        log.info("Finished %s", self.report)

    def note(self, **changes: Any) -> None:
        self._save(replace(self.report, **changes))

    def _save(self, report: RunReport) -> None:
        self._record.write_json(asdict(report))
        self.report = report


@contextmanager
def open_run(table: SnapshotTable, name: str) -> Iterator[RunDirectory]:
    """Start or resume a run while holding the table's write lease. Failures are recorded and re-raised."""
    with table.writer():
        run = RunDirectory(table, name)
        try:
            yield run
        except LeaseLostError:
            # Don't update the report: it may now belong to the job that took over the lease.
            raise
        except Exception as error:
            run.note(
                outcome="failed",
                staged=run.awaits_merge,
                error=f"{type(error).__name__}: {error}",
            )
            raise


def write_stage(batch_df: DataFrame, location: str) -> int:
    """Overwrite the staging directory with `batch_df`, and return the number of rows written."""
    observation = Observation()
    replace_output(
        batch_df.observe(observation, F.count("*").alias("rows")),
        location,
        **COMPACT_WRITE_OPTIONS,
    )
    return observation.get["rows"]
