from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.support import write_dataset
from vidmetrics.catalog import NAMED_QUERIES
from vidmetrics.session import build_session

TEST_SETTINGS = {
    # A time zone with DST and a half-hour offset exposes any dependency on the session time zone.
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.shuffle.partitions": "3",
    # AQE would otherwise coalesce tiny inputs into one partition and hide bugs at partition boundaries.
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.driver.memory": "6g",
    # Share generated classes across sessions, and skip detailed plan formatting for the unused Spark UI.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Many small queries finish faster with the JVM's slow C2 JIT compiler disabled.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session(os.cpu_count(), TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a named query on a dataset built from the given rows."""
    return lambda name, **tables: NAMED_QUERIES[name](
        spark, write_dataset(tmp_path, tables)
    )
