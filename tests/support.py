"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
import tempfile
from collections import Counter
from collections.abc import Callable
from datetime import datetime, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from vidmetrics.files import Location
from vidmetrics.schemas import TABLE_SCHEMAS


class Stop(Exception):
    """Raised to simulate a job being killed."""


def stop(*_, **__):
    raise Stop


def at(timestamp: str) -> datetime:
    """The UTC instant of text such as `2024-01-30 12:00`."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=timezone.utc)


def snapshot(
    video_id: str | None, captured: str = "2024-01-29 01:00", **values
) -> dict:
    return {
        "video_id": video_id,
        "video_title": f"Title of {video_id}",
        "channel_name": "Channel A",
        "channel_id": "cA",
        "playlist_id": None,
        "playlist_name": None,
        "published_at": at("2024-01-20"),
        "video_duration_seconds": 60,
        "like_count": 0,
        "view_count": 0,
        "comment_count": 0,
        "data_capture_date": at(captured).date(),
        "data_capture_timestamp_utc": at(captured),
        **values,
    }


def page(
    request_key: str,
    items: list | None,
    fetched_at: str = "2024-01-30 11:00",
    number: int = 0,
    token=None,
) -> dict:
    return {
        "request_key": request_key,
        "page_no": number,
        "fetched_at": at(fetched_at),
        "items": items,
        "next_page_token": token,
    }


def make_channel(channel_id, title, uploads_playlist_id) -> dict:
    return {
        "id": channel_id,
        "snippet": {"title": title},
        "contentDetails": {"relatedPlaylists": {"uploads": uploads_playlist_id}},
    }


def make_playlist(playlist_id, title) -> dict:
    return {"id": playlist_id, "snippet": {"title": title}}


def make_playlist_item(video_id, published_at=None) -> dict:
    return {"contentDetails": {"videoId": video_id, "videoPublishedAt": published_at}}


def make_search_result(video_id) -> dict:
    return {"id": {"videoId": video_id}}


def payload(
    video_id,
    published_at="2024-01-20T00:00:00Z",
    duration="PT1M",
    views="1",
    channel_id="cA",
    **overrides,
) -> dict:
    snippet = {
        "title": f"Title of {video_id}",
        "channelId": channel_id,
        "channelTitle": f"Payload name of {channel_id}",
        "publishedAt": published_at,
    }
    details = {
        "contentDetails": {"duration": duration},
        "statistics": {"viewCount": views},
    }
    return {"id": video_id, "snippet": snippet, **details, **overrides}


def make_arrow_table(records: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, records: list[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def rows(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_multiset(result: DataFrame | list[dict], *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, optionally selecting only `columns`."""
    records = result if isinstance(result, list) else rows(result)
    return Counter(
        tuple(record[name] for name in columns or sorted(record)) for record in records
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_rows_scanned(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of rows that the tasks of `action` read from files."""
    return sum(
        task["Input Metrics"]["Records Read"]
        for task in collect_task_metrics(spark, action)
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for task in collect_task_metrics(spark, action)
    )


def measure_output_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(
        task["Output Metrics"]["Bytes Written"]
        for task in collect_task_metrics(spark, action)
    )


def measure_checkpoint_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total checkpoint bytes written by `action`, measuring each checkpoint before Spark can clean it up."""
    df_class, sizes = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def checkpoint_and_record_size(df: DataFrame) -> DataFrame:
        checkpointed_df = original_checkpoint(df)
        checkpoint_dir = (
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        sizes.extend(Location(spark, checkpoint_dir).file_sizes().values())
        return checkpointed_df

    with patch.object(df_class, "checkpoint", checkpoint_and_record_size):
        action()
    return sum(sizes)


def collect_task_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[dict]:
    """Run `action` with a temporary event log and return the metrics of each task."""
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.addSparkListener(listener)
        try:
            action()
            spark_context.listenerBus().waitUntilEmpty()
        finally:
            spark_context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (Path(log_dir) / "events").read_text().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def list_data_files(table_dir: Path) -> set[str]:
    """Return the relative paths of a partitioned table's data files. Rewritten files get new names."""
    return {
        str(file.relative_to(table_dir)) for file in table_dir.glob("*=*/**/*.parquet")
    }


def write_dataset(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write the tables to `data_dir` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(statement).to_arrow_table()


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns and rows, ignoring row order. Floats use a tolerance because summation order can vary."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    expected = expected.cast(
        pa.schema([(field.name, field.type) for field in actual.schema])
    )
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert (
        actual.drop_columns(float_columns).to_pylist()
        == expected.drop_columns(float_columns).to_pylist()
    )
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, atol=1e-12, err_msg=name
        )
