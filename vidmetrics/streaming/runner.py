"""Helpers for starting file streams and processing their micro-batches with `foreachBatch`."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from vidmetrics.files import Location
from vidmetrics.schemas import Endpoint, empty_table
from vidmetrics.session import temporary_setting
from vidmetrics.sources.pages import get_endpoint_dir, read_pages

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class Pace:
    """Micro-batch size (maximum files per source) and trigger interval.

    Without an `interval`, such as "5 minutes", a job processes all available files and then returns.
    `state_partitions` defaults to the session's shuffle partitions. The state store fixes this count on the
    first run and commits every partition on every batch.
    """

    files_per_batch: int = 1000
    interval: str | None = None
    state_partitions: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        # By default, Spark skips a newly moved file whose modification time is over a week older than the latest file's.
        reader = spark.readStream.options(
            maxFileAge="36500d", recursiveFileLookup="true"
        )
        return reader.option("maxFilesPerTrigger", self.files_per_batch)


def stream_pages(
    spark: SparkSession, landing_dir: str, endpoint: Endpoint, pace: Pace
) -> DataFrame:
    """Read an endpoint's pages as a stream, creating its landing directory if it does not exist yet."""
    endpoint_dir = Location(spark, get_endpoint_dir(landing_dir, endpoint))
    endpoint_dir.make_folder()
    return read_pages(pace.reader(spark), endpoint_dir.uri, endpoint)


def stream_parquet(
    spark: SparkSession, landing_dir: str, schema: StructType, pace: Pace
) -> DataFrame:
    return pace.reader(spark).schema(schema).parquet(landing_dir)


def build_batch_label(progress: str, batch_id: int) -> str:
    """Build a micro-batch label that is stable across replays and distinct across streams writing to the same table."""
    return f"stream-{zlib.crc32(progress.encode()):08x}-batch-{batch_id}"


def run_stream(
    rows: DataFrame, progress: str, pace: Pace, apply: Callable[[DataFrame, int], None]
) -> None:
    """Call `apply` with each micro-batch of new or updated `rows` and its ID, resuming from the `progress` checkpoint."""
    await_streams([start_stream(rows, progress, pace, apply)])


def start_stream(
    rows: DataFrame, progress: str, pace: Pace, apply: Callable[[DataFrame, int], None]
) -> StreamingQuery:
    """Start the same streaming query as `run_stream` and return it without blocking."""
    spark = rows.sparkSession

    def apply_in_caller_session(batch: DataFrame, batch_id: int) -> None:
        # Use the caller's session: a stateful stream disables AQE, and therefore skew handling, in its own.
        apply(empty_table(spark, batch.schema).unionByName(batch), batch_id)

    trigger = (
        {"availableNow": True}
        if pace.interval is None
        else {"processingTime": pace.interval}
    )
    writer = (
        rows.writeStream.outputMode("update")
        .option("checkpointLocation", progress)
        .trigger(**trigger)
    )
    # A streaming query copies the session configuration when it starts.
    with temporary_setting(spark, SHUFFLE_PARTITIONS_KEY, pace.state_partitions):
        return writer.foreachBatch(apply_in_caller_session).start()


def await_streams(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all `queries` to terminate. On the first failure, stop the others and raise the error."""
    with ExitStack() as cleanup:
        running = []
        for query in queries:
            cleanup.callback(query.stop)
            running.append(query)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
