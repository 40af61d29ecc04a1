"""Persistent configuration that keeps a snapshot table and its current metrics published in the catalog."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from typing import TYPE_CHECKING

from pyspark.sql import SparkSession

from vidmetrics.files import Location
from vidmetrics.functions import utc_week
from vidmetrics.operators.snapshots import get_latest_stored
from vidmetrics.schemas import CAPTURED_AT, SNAPSHOT_SCHEMA
from vidmetrics.sinks.backlog import PUBLICATION
from vidmetrics.sinks.partitioned import KeyedTable, PartitionScope

if TYPE_CHECKING:
    from vidmetrics.sinks.tables import SnapshotTable


@dataclass(frozen=True)
class Publication:
    """Both catalog table names and the current metrics location, stored in the history table's `_published.json`."""

    history_name: str
    current_name: str
    current_location: str

    @classmethod
    def of(cls, history: SnapshotTable) -> Publication | None:
        config = _get_publication_path(history).read_json()
        return cls(**config) if config else None

    def current(self, spark: SparkSession) -> KeyedTable:
        """Return the current metrics table, which holds the latest row for each video."""
        week = utc_week(CAPTURED_AT)
        return KeyedTable(
            spark,
            self.current_location,
            SNAPSHOT_SCHEMA,
            week,
            ["video_id"],
            lookup_key="video_id",
        )

    def start(self, history: SnapshotTable) -> None:
        """Enable this publication, replacing any existing one. Names used by other tables are rejected first."""
        if Publication.of(history) == self:
            return
        current_table = self.current(history.spark)
        if history.bucket_count and not current_table.dates():
            current_table.use_buckets(history.bucket_count)
        history.register(self.history_name, PartitionScope(()))
        current_table.register(self.current_name, PartitionScope(()))
        history.backlog.forget(PUBLICATION)
        _get_publication_path(history).write_json(asdict(self))

    @staticmethod
    def stop(history: SnapshotTable) -> None:
        """Disable publication, leaving catalog entries and data files in place."""
        _get_publication_path(history).write_empty()
        history.backlog.forget(PUBLICATION)

    def catch_up(self, history: SnapshotTable) -> None:
        """Sync both catalog tables with changes to the history. Only the first call does a full scan.

        The latest row is looked up again for every video in the changed partitions, because a merge may replace a
        video's latest row with an older capture.
        """
        current_table = self.current(history.spark)
        if history.backlog.must_start_over(PUBLICATION):
            changed_scope = rewritten_scope = None
            current_table.replace_all(get_latest_stored(history.read()))
        else:
            changed_scope = history.backlog.due(PUBLICATION)
            rewritten_scope = (
                current_table.upsert(history.latest_rows(history.read(*changed_scope)))
                if changed_scope.dates
                else PartitionScope(())
            )
        history.register(self.history_name, changed_scope)
        current_table.register(self.current_name, rewritten_scope)
        history.backlog.clear(PUBLICATION)


def _get_publication_path(history: SnapshotTable) -> Location:
    return history.root / "_published.json"
