"""SparkSession configuration. The CLI builds its session here; library code works with any session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job generates more classes than the default cache size of 100, and streaming and catch-up runs reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session using the master set by `spark-submit`, or in local mode with `local_cores` threads."""
    builder = SparkSession.builder.appName("vidmetrics").config(map=DEFAULT_SETTINGS)
    if local_cores is not None:
        builder = builder.master(f"local[{local_cores}]").config(
            map=_local_settings(local_cores)
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def _local_settings(cores: int) -> dict[str, str]:
    return {
        "spark.sql.shuffle.partitions": str(cores),
        # Listing a few thousand directories on local disk is faster than launching a parallel listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    }


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session that shares the catalog of `spark` and copies its config, but no other session state."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


@contextmanager
def temporary_setting(
    spark: SparkSession, name: str, value: str | int | None
) -> Iterator[None]:
    """Override a session setting for the duration of the block. A `value` of None leaves it unchanged."""
    original_value = spark.conf.get(name, None)
    if value is not None:
        spark.conf.set(name, value)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, original_value)
