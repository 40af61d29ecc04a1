"""Per-date statistics for the snapshot table, so jobs can prune partitions without listing or opening their files."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import functions as F

from vidmetrics.functions.times import as_utc
from vidmetrics.schemas import CAPTURE_DATE
from vidmetrics.sinks.backlog import SUMMARY, Backlog
from vidmetrics.sinks.partitioned import PartitionedTable

_EPOCH = datetime.fromtimestamp(0, timezone.utc)


class DateStats(NamedTuple):
    """A date partition's row count and latest publish time, if any, in microseconds since the epoch."""

    rows: int = 0
    last_published: int | None = None

    def reaches(self, cutoff: datetime) -> bool:
        """Return whether any video in this partition was published at or after `cutoff`."""
        cutoff_micros = (as_utc(cutoff) - _EPOCH) // timedelta(microseconds=1)
        return self.last_published is not None and self.last_published >= cutoff_micros


class DateSummary:
    """The `DateStats` of every date, persisted in the table's `_dates.json`. Only the table's writer may use it.

    Parquet footers hold the same statistics, but reading them means listing all files and launching tasks to open them.
    The summary stays small because it has only one entry per date.
    """

    def __init__(self, table: PartitionedTable, backlog: Backlog):
        self._table, self._backlog = table, backlog
        self._record = table.root / "_dates.json"

    def read(self) -> dict[date, DateStats]:
        """Return statistics for every stored date, recomputing only the dates that changed since the last read."""
        dates = self._table.dates()
        raw_stats = self._record.read_json() or {}
        cached_stats = {
            date.fromisoformat(day): DateStats(*values)
            for day, values in raw_stats.items()
        }
        unchanged_dates = (dates & cached_stats.keys()).difference(
            self._backlog.due(SUMMARY).dates
        )
        current_stats = {
            day: cached_stats[day] for day in unchanged_dates
        } | self._measure(dates - unchanged_dates)
        if current_stats != cached_stats:
            self._record.write_json(
                {str(day): current_stats[day] for day in sorted(current_stats)}
            )
        if dates:
            self._backlog.clear(SUMMARY)
        return current_stats

    def _measure(self, dates: set[date]) -> dict[date, DateStats]:
        if not dates:
            return {}
        stats_df = (
            self._table.read(dates)
            .groupBy(CAPTURE_DATE)
            .agg(F.count("*"), F.unix_micros(F.max("published_at")))
        )
        return dict.fromkeys(dates, DateStats()) | {
            day: DateStats(*values) for day, *values in stats_df.collect()
        }
