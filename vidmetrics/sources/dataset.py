"""Read warehouse tables stored in a directory as `<name>.parquet`."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from vidmetrics.schemas import TABLE_SCHEMAS
from vidmetrics.sources.pages import Pages
from vidmetrics.sources.services import RunReplayService, ReplayService

# Default as-of timestamp for the named queries. It is fixed so that
# a query over the same directory always returns the same rows.
DEFAULT_RUN_TIME = datetime(2024, 1, 30, 12, tzinfo=timezone.utc)


@dataclass(frozen=True)
class Dataset:
    """Read-only access to the tables, each with its declared schema."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table with its columns in schema order, whether it is a single file or a partitioned directory."""
        schema = TABLE_SCHEMAS[name]
        df = self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
        return df if df.columns == schema.names else df.select(*schema.names)

    @property
    def snapshots(self) -> DataFrame:
        """Snapshot history: one row per video and capture date, plus some duplicates."""
        return self.table("video_snapshots")

    @property
    def staged(self) -> DataFrame:
        """Staged snapshot rows waiting to be merged, with their `batch_no`."""
        return self.table("snapshot_stage")

    @property
    def lines(self) -> DataFrame:
        """Raw JSON snapshot rows that have not been loaded yet."""
        return self.table("snapshot_lines")

    @property
    def channel_lists(self) -> DataFrame:
        """The comma-separated `channel_ids` that teams want to track."""
        return self.table("channel_config")

    @property
    def handles(self) -> DataFrame:
        """Channel handles that users asked to resolve."""
        return self.table("handle_lookups")

    @property
    def calls(self) -> DataFrame:
        """The log of calls to the video service, one row per attempt."""
        return self.table("api_calls")

    @property
    def service(self) -> RunReplayService:
        """A service that replays the responses recorded at the default run time, including failures."""
        return RunReplayService(
            ReplayService(self.table("service_calls")), self.table("service_videos")
        )

    @property
    def pages(self) -> Pages:
        """Landed API response pages."""
        return Pages(lambda endpoint: self.table(endpoint.table), typed=True)
