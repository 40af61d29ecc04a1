"""Incrementally load landed JSON pages into typed tables, processing each file once."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vidmetrics.files import Location
from vidmetrics.schemas import ENDPOINTS, Endpoint
from vidmetrics.session import temporary_setting
from vidmetrics.sinks.page_tables import PageTables
from vidmetrics.sinks.partitioned import TIMESTAMP_MICROS_SETTING
from vidmetrics.streaming.runner import Pace, await_streams, start_stream, stream_pages


def load_pages(
    spark: SparkSession,
    landing: str,
    location: str,
    progress: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Load unprocessed files for all five endpoints into the `PageTables` at `location`.

    Returns the current items. Checkpoints are stored in `progress`, which defaults to `<location>/_progress`. A file
    is marked as processed only after its pages are written, and writes are idempotent, so a restart neither loses nor
    duplicates pages. A corrupt file fails every run until it is fixed or removed.
    """
    if not Location(spark, landing).exists():
        raise FileNotFoundError(f"There is no landing folder at {landing}.")
    tables, progress = PageTables(spark, location), progress or f"{location}/_progress"
    Location(spark, location).make_folder()

    def process_batch(endpoint: Endpoint, pages: DataFrame, _batch_id: int) -> None:
        tables.add(endpoint, pages)

    # Set this once for all streams so the first writer to finish does not reset it while others are running.
    with temporary_setting(spark, *TIMESTAMP_MICROS_SETTING):
        await_streams(
            start_stream(
                stream_pages(spark, landing, endpoint, pace),
                f"{progress}/{endpoint.table}",
                pace,
                partial(process_batch, endpoint),
            )
            for endpoint in ENDPOINTS
        )
    return tables.current_items()
