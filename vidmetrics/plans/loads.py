"""Load externally produced snapshot rows from JSON Lines files and numbered batches."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidmetrics.operators.joins import lookup_join
from vidmetrics.operators.snapshots import dedupe_daily, is_valid
from vidmetrics.schemas import CAPTURE_DATE, CAPTURED_AT, SNAPSHOT_COLUMNS, SNAPSHOT_KEY
from vidmetrics.scratch import materialize, materialize_with_metrics
from vidmetrics.sinks.exports import publish_table
from vidmetrics.sinks.partitioned import collect_distinct_dates
from vidmetrics.sinks.runs import (
    RunDirectory,
    RunReport,
    open_run,
    get_quarantine_dir,
    validate_batch,
)
from vidmetrics.sinks.tables import LatestTable, SnapshotTable
from vidmetrics.sources.lines import (
    parse_lines,
    read_lines,
    get_valid_rows,
    get_invalid_lines,
)

log = logging.getLogger(__name__)


def load_json(
    spark: SparkSession, input_dir: str, staging_dir: str, quarantine_dir: str
) -> DataFrame:
    """Overwrite `staging_dir` with the valid lines of the files in `input_dir`, and return the rows read back from it.

    Invalid non-blank lines overwrite `quarantine_dir`, along with their source file, text and rejection reason.
    """
    parsed, counts = materialize_with_metrics(
        parse_lines(read_lines(spark.read, input_dir)),
        lines=F.count("*"),
        unsound=F.count("reason"),
    )
    publish_table(get_invalid_lines(parsed), quarantine_dir)
    log.info(
        "Of %d lines, %d were set aside in %s.",
        counts["lines"],
        counts["unsound"],
        quarantine_dir,
    )
    return publish_table(get_valid_rows(parsed), staging_dir)


def merge_rows(table: SnapshotTable, rows: DataFrame, run_name: str) -> RunReport:
    """Stage `rows` under `run_name` and upsert them. This is a no-op if the run has already succeeded."""
    with open_run(table, run_name) as run:
        if not run.succeeded:
            if not run.awaits_merge:
                run.stage(rows)
            run.merge()
    return run.report


def format_batch_name(delivery: str, batch_no: int) -> str:
    return f"{delivery}-batch-{batch_no}"


def merge_batches(
    table: SnapshotTable, batches: Mapping[int, DataFrame], delivery: str
) -> list[RunReport]:
    """Upsert a delivery's batches in order, skipping completed ones. The highest batch number wins for each key."""
    with table.writer():
        return [
            merge_rows(table, batches[batch_no], format_batch_name(delivery, batch_no))
            for batch_no in sorted(batches)
        ]


def append_rows(
    table: SnapshotTable, rows: DataFrame, run_name: str, *, from_files: bool = False
) -> RunDirectory:
    """Append the valid `rows` without checking for duplicate keys and quarantine the rest, under `run_name`.

    This is a no-op if the run has already succeeded. Rows are written to a staging directory and then moved into the
    table, so rerunning an interrupted append adds only what is still missing. If `from_files` is set, the rows are
    not checkpointed.
    """
    with open_run(table, run_name) as run:
        if run.succeeded:
            return run
        if not run.awaits_merge:
            validated = validate_batch(
                rows, get_quarantine_dir(table, run_name), from_files=from_files
            )
            staging_dir = f"_runs/{run_name}/delivery-{uuid.uuid4().hex}"
            staging_table = SnapshotTable(table.spark, (table.root / staging_dir).uri)
            if table.bucket_count:
                staging_table.use_buckets(table.bucket_count)
            staging_table.append(validated.valid, from_files=True)
            run.note(
                staged=True,
                candidates=validated.valid_rows + validated.rejected_rows,
                batch_rows=validated.valid_rows,
                rejected_rows=validated.rejected_rows,
                batch_folder=staging_dir,
            )
        table.adopt(
            SnapshotTable(table.spark, (table.root / run.report.batch_folder).uri)
        )
        run.succeed(table_rows=table.summarized_row_count())
    return run


def append_and_reconcile(
    table: SnapshotTable, rows: DataFrame, run_name: str
) -> DataFrame:
    """Run `append_rows` and return the before, appended, rejected and after row counts per capture date."""

    def count_by_date(df: DataFrame, count_column: str) -> DataFrame:
        return df.groupBy(CAPTURE_DATE).agg(F.count("*").alias(count_column))

    with table.writer():
        counts_before = materialize(count_by_date(table.read(), "rows_before"))
        run = append_rows(table, rows, run_name)
        return materialize(
            counts_before.join(
                count_by_date(rows.filter(is_valid()), "appended_rows"),
                CAPTURE_DATE,
                "full",
            )
            .join(count_by_date(run.rejects(), "rejected_rows"), CAPTURE_DATE, "full")
            .join(count_by_date(table.read(), "rows_after"), CAPTURE_DATE, "full")
            .fillna(0)
        )


def preview_merge(snapshots: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the action a merge would take for each key in `rows`: `insert`, `update`, `unchanged` or `stale`.

    `stale` means the merge would overwrite a snapshot with an older one.
    """
    valid_rows = rows.filter(is_valid())
    same_date_snapshots = snapshots.filter(
        F.col(CAPTURE_DATE).isin(collect_distinct_dates(valid_rows, CAPTURE_DATE))
    )
    matched = lookup_join(
        same_date_snapshots,
        valid_rows.select(*SNAPSHOT_KEY).distinct(),
        SNAPSHOT_KEY,
        "left_semi",
    )
    row_struct = F.struct(*SNAPSHOT_COLUMNS)
    comparison = (
        dedupe_daily(valid_rows)
        .select(*SNAPSHOT_KEY, row_struct.alias("new"))
        .join(
            dedupe_daily(matched).select(*SNAPSHOT_KEY, row_struct.alias("old")),
            [*SNAPSHOT_KEY],
            "left",
        )
        .join(matched.groupBy(*SNAPSHOT_KEY).count(), [*SNAPSHOT_KEY], "left")
    )
    new, old = F.col("new"), F.col("old")
    changed_columns = F.concat_ws(
        ",",
        *(
            F.when(old.isNotNull() & ~new[name].eqNullSafe(old[name]), name)
            for name in SNAPSHOT_COLUMNS
        ),
    )
    action = (
        F.when(old.isNull(), "insert")
        .when(changed_columns == "", "unchanged")
        .when(new[CAPTURED_AT] < old[CAPTURED_AT], "stale")
        .otherwise("update")
    )
    return comparison.select(
        *SNAPSHOT_KEY,
        F.coalesce("count", F.lit(0)).alias("stored_rows"),
        action.alias("action"),
        changed_columns.alias("changed_columns"),
        (new["view_count"] - old["view_count"]).alias("view_change"),
    )


def update_latest_table(
    table: LatestTable, batches: Mapping[int, DataFrame], delivery: str
) -> None:
    """Incrementally update the current metrics table from each batch, quarantining invalid rows."""
    with table.writer():
        for batch_no in sorted(batches):
            validated = validate_batch(
                batches[batch_no],
                get_quarantine_dir(table, format_batch_name(delivery, batch_no)),
            )
            table.apply(validated.valid, batch_no)
