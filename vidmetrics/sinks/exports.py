"""Export results to dashboards, SQL users and other warehouses."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidmetrics.files import Location
from vidmetrics.functions import format_capture_time, format_utc
from vidmetrics.schemas import CAPTURE_DATE, CAPTURED_AT, SNAPSHOT_COLUMNS


def replace_output(
    rows: DataFrame, location: str, file_format: str = "parquet", **options: str
) -> None:
    """Overwrite `location` with `rows`, or raise `FileExistsError` if it holds anything but a previous output.

    Spark's overwrite mode deletes everything at the target path, so a mistyped path could otherwise destroy a table.
    """
    output_file_pattern = re.compile(
        rf"_SUCCESS|_temporary|\..*\.crc|part-.*\.{file_format}(\.gz)?"
    )
    for name in Location(rows.sparkSession, location).children():
        if not output_file_pattern.fullmatch(name):
            raise FileExistsError(
                f"{location} is not an earlier output: it holds {name}."
            )
    rows.write.save(location, file_format, mode="overwrite", **options)


def export_json(
    snapshots: DataFrame, output_dir: str, *, gzip: bool = False
) -> DataFrame:
    """Overwrite `output_dir` with `snapshots` as JSON Lines in the load format, and return the data read back.

    Timestamps are ISO 8601 strings in UTC, and every line includes all keys, even for null values. The keys make up
    half of the output, so large exports should use `gzip`.
    """
    rows = snapshots.select(*SNAPSHOT_COLUMNS).withColumns(
        {
            "published_at": format_utc("published_at"),
            CAPTURE_DATE: F.col(CAPTURE_DATE).cast("string"),
            CAPTURED_AT: format_capture_time(CAPTURED_AT),
        }
    )
    replace_output(
        rows,
        output_dir,
        "json",
        ignoreNullFields="false",
        compression="gzip" if gzip else "none",
    )
    return rows.sparkSession.read.schema(rows.schema).json(output_dir, mode="FAILFAST")


def publish_table(rows: DataFrame, location: str) -> DataFrame:
    """Overwrite the Parquet table at `location` with `rows`, and return the data read back.

    Intended for derived results that can be recomputed; `rows` must not read from `location`.
    """
    replace_output(rows, location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def publish_view(rows: DataFrame, name: str) -> DataFrame:
    """Register `rows` as the session-scoped temporary view `name`, and return the view."""
    rows.createOrReplaceTempView(name)
    return rows.sparkSession.table(name)
