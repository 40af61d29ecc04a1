"""Publish snapshot history and current metrics as tables that any session sharing the catalog can query by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidmetrics.files import Location
from vidmetrics.plans.loads import append_rows, merge_rows
from vidmetrics.reports.measures import totals
from vidmetrics.schemas import CAPTURE_DATE, SNAPSHOT_COLUMNS
from vidmetrics.session import clone_session
from vidmetrics.sinks.publication import Publication
from vidmetrics.sinks.runs import RunReport
from vidmetrics.sinks.tables import SnapshotTable

FILE_LIST_CACHE_CONFIG = "spark.sql.hive.filesourcePartitionFileCacheSize"


class DashboardTables:
    """Manage the history table (all snapshots) and the current table (latest snapshot per video)."""

    def __init__(
        self,
        spark: SparkSession,
        history_name: str,
        history_location: str,
        current_name: str,
        current_location: str,
    ):
        self.history = SnapshotTable(spark, history_location)
        self.publication = Publication(
            history_name, current_name, Location(spark, current_location).qualified_uri
        )

    def publish(
        self, initial_rows: DataFrame | None = None, *, from_files: bool = False
    ) -> None:
        """Build the current table and register both tables in the catalog. Later history writes keep them up to date.

        `initial_rows` are loaded into the history only by the first call that has any, so republishing adds no
        duplicates. Set `from_files` if they are read directly from files, to skip checkpointing.
        """
        with self.history.writer():
            if initial_rows is not None:
                append_rows(
                    self.history,
                    initial_rows,
                    "first-publication",
                    from_files=from_files,
                )
            self.publication.start(self.history)

    def merge(self, batch: DataFrame, run_name: str) -> RunReport:
        """Upsert `batch` into the history table as the run `run_name`."""
        return merge_rows(self.history, batch, run_name)


def unpublish(spark: SparkSession, history_location: str) -> None:
    """Stop updating the tables published from the history at `history_location`."""
    history = SnapshotTable(spark, history_location)
    with history.writer():
        Publication.stop(history)


def create_uncached_session(spark: SparkSession) -> SparkSession:
    """Create a session with the file listing cache disabled, so it needs no `REFRESH TABLE` after a job."""
    reader = clone_session(spark)
    reader.conf.set(FILE_LIST_CACHE_CONFIG, 0)
    return reader


def channel_overview(
    reader: SparkSession, history_name: str, current_name: str
) -> DataFrame:
    """Return each channel's history row count, capture date count and current totals from the catalog tables."""
    for table_name in (history_name, current_name):
        reader.catalog.refreshTable(table_name)
    history_by_channel = reader.table(history_name).groupBy("channel_id")
    history_counts = history_by_channel.agg(
        F.count("*").alias("history_rows"),
        F.count_distinct(CAPTURE_DATE).alias("capture_dates"),
    )
    return history_counts.join(
        reader.table(current_name).groupBy("channel_id").agg(*totals()),
        "channel_id",
        "left",
    ).fillna(0)


def video_overview(
    reader: SparkSession, history_name: str, current_name: str
) -> DataFrame:
    """Return each video's current metrics and `history_rows` count, using a `create_uncached_session` reader."""
    history_counts = (
        reader.table(history_name)
        .groupBy("video_id")
        .agg(F.count("*").alias("history_rows"))
    )
    return (
        reader.table(current_name)
        .select(*SNAPSHOT_COLUMNS)
        .join(history_counts, "video_id", "full")
    )
