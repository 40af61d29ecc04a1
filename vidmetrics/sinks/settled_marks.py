"""Per-channel high-water marks, maintained incrementally to avoid a full scan of the snapshot table."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidmetrics.operators.channels import compute_high_water_marks
from vidmetrics.schemas import HIGH_WATER_MARK_SCHEMA, empty_table
from vidmetrics.sinks.backlog import MARKS, Backlog
from vidmetrics.sinks.exports import publish_table
from vidmetrics.sinks.partitioned import PartitionedTable

# Partitions more than this far behind the table's latest date are not expected to change.
MUTABLE_PERIOD = timedelta(days=7)


class FinalizedHighWaterMarks:
    """High-water marks for finalized dates, cached in the table's `_marks` directory. Requires the write lease.

    A merge can lower a mark, so dates that are still mutable are re-read on every call. Older dates are aggregated
    into the cache as they are finalized. If a finalized date does change, the cache is rebuilt.
    """

    def __init__(self, table: PartitionedTable, backlog: Backlog):
        self._table, self._backlog = table, backlog
        self._root = table.root / "_marks"
        self._record = self._root / "files.json"

    def read(self) -> DataFrame:
        """Return the same result as running `compute_high_water_marks` on the entire table."""
        spark = self._table.spark
        dates = self._table.dates()
        state = self._record.read_json() or {}
        cached_dates = {day for day in dates if str(day) <= state.get("through", "")}
        if self._backlog.must_start_over(MARKS) or cached_dates.intersection(
            self._backlog.due(MARKS).dates
        ):
            cached_dates = set()
        finalized_df = empty_table(spark, HIGH_WATER_MARK_SCHEMA)
        if cached_dates:
            finalized_df = spark.read.schema(HIGH_WATER_MARK_SCHEMA).parquet(
                (self._root / state["folder"]).uri
            )
        latest_date = max(dates, default=date.max)
        if dates_to_finalize := {
            day for day in dates - cached_dates if latest_date - day > MUTABLE_PERIOD
        }:
            # Alternate between two directories so that an interrupted update leaves the previous marks intact.
            target_dir, cached_dates = (
                "b" if state.get("folder") == "a" else "a"
            ), cached_dates | dates_to_finalize
            finalized_df = publish_table(
                self._extended(finalized_df, dates_to_finalize),
                (self._root / target_dir).uri,
            )
            self._record.write_json(
                {"folder": target_dir, "through": str(max(cached_dates))}
            )
        elif state and not cached_dates:
            self._record.write_empty()
        self._backlog.clear(MARKS)
        return self._extended(finalized_df, dates - cached_dates)

    def _extended(self, marks_df: DataFrame, dates: set[date]) -> DataFrame:
        by_channel = marks_df.unionByName(
            compute_high_water_marks(self._table.read(dates))
        ).groupBy("channel_id")
        return by_channel.agg(
            F.max("high_water_mark"), F.max("last_captured_at"), F.sum("rows_seen")
        ).toDF(*HIGH_WATER_MARK_SCHEMA.names)
