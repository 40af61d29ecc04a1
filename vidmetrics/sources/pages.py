"""Read and write video service responses in the landing directory.

A landing directory has one subdirectory per endpoint, such as `endpoint=videos`, with JSON Lines files at any
depth. Each line is one response (`items`, `nextPageToken`) plus its request metadata: `request_key`, `page_no` and
`fetched_at`. An ingestion run writes its files directly to `fetch=<timestamp>`, or to `fetch=<timestamp>-<pass>`
when it writes one pass at a time. It gzips them, but uncompressed files can be read as well.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType
from pyspark.sql.streaming import DataStreamReader

from vidmetrics.files import Location
from vidmetrics.functions import instant, parse_json_object
from vidmetrics.functions.times import format_path_timestamp
from vidmetrics.schemas import (
    CHANNELS,
    PLAYLIST_ITEMS,
    TIMESTAMP,
    INT,
    PLAYLISTS,
    SEARCH,
    TEXT,
    VIDEOS,
    Endpoint,
    empty_table,
    build_struct_type,
)
from vidmetrics.scratch import materialize

FETCH_COLUMN = "fetch"

# Spark's default format would truncate `fetched_at` to milliseconds, which could merge two listings.
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class Pages:
    """Pages for all five endpoints, read on demand by `scan`, which may include the `fetch` partition column.

    `typed` means the pages are stored as typed columns, so rereading them requires no parsing.
    """

    scan: Callable[[Endpoint], DataFrame]
    typed: bool = False

    @classmethod
    def from_landing(
        cls, spark: SparkSession, landing: str, fetched_at: datetime | None = None
    ) -> Pages:
        """Create a source for a landing directory, optionally limited to one fetch. An endpoint may have no pages."""
        if not Location(spark, landing).exists():
            raise FileNotFoundError(f"There is no landing folder at {landing}.")

        def scan(endpoint: Endpoint) -> DataFrame:
            folder = Location(spark, get_endpoint_dir(landing, endpoint))
            prefix = (
                ""
                if fetched_at is None
                else f"{FETCH_COLUMN}={format_path_timestamp(fetched_at)}"
            )
            return _read_landed_pages(folder, endpoint, prefix)

        return cls(scan)

    def as_of(self, cutoff: datetime) -> Pages:
        """Filter to pages fetched at or before `cutoff`, pruning later fetch partitions."""

        def scan(endpoint: Endpoint) -> DataFrame:
            pages = self.scan(endpoint)
            if FETCH_COLUMN in pages.columns:
                # A tilde sorts after the timestamp's optional pass suffix.
                pages = pages.filter(
                    F.col(FETCH_COLUMN).isNull()
                    | (F.col(FETCH_COLUMN) < f"{format_path_timestamp(cutoff)}~")
                )
            return pages.filter(F.col("fetched_at") <= instant(cutoff))

        return Pages(scan, self.typed)

    def parsed_once(self) -> Pages:
        """Return a source for repeated reads. Unless already `typed`, pages are checkpointed on first use."""
        return (
            self
            if self.typed
            else Pages(
                cache(lambda endpoint: materialize(self.load(endpoint))), typed=True
            )
        )

    def load(self, endpoint: Endpoint) -> DataFrame:
        return self.scan(endpoint).drop(FETCH_COLUMN)

    @property
    def channels(self) -> DataFrame:
        return self.load(CHANNELS)

    @property
    def playlists(self) -> DataFrame:
        return self.load(PLAYLISTS)

    @property
    def entries(self) -> DataFrame:
        return self.load(PLAYLIST_ITEMS)

    @property
    def search(self) -> DataFrame:
        return self.load(SEARCH)

    @property
    def videos(self) -> DataFrame:
        return self.load(VIDEOS)


def get_endpoint_dir(landing: str, endpoint: Endpoint) -> str:
    return f"{landing}/endpoint={endpoint.name}"


def serialize_page(items: Column) -> Column:
    """Serialize a page with the given `items` as one JSON line of a landing file."""
    token = F.col("next_page_token").alias("nextPageToken")
    return F.to_json(
        F.struct("request_key", "page_no", "fetched_at", items.alias("items"), token),
        _JSON_TIMESTAMP_OPTIONS,
    )


def serialize_pages(pages: DataFrame) -> DataFrame:
    """Serialize each page as one JSON line."""
    return pages.select(serialize_page(F.col("items")).alias("line"))


def land_pages(pages: DataFrame, path: str) -> None:
    """Append one endpoint's pages to its landing directory."""
    serialize_pages(pages).write.mode("append").text(path)


def read_pages(
    reader: DataFrameReader | DataStreamReader, path: str, endpoint: Endpoint
) -> DataFrame:
    """Read one endpoint's landed files with `spark.read` or `spark.readStream`.

    A line that is not exactly one page fails the read, regardless of the selected columns. Permissive parsing would
    treat it as an empty page, which would wrongly imply that the video or playlist does not exist.
    """
    return _parse_pages(reader.text(path, recursiveFileLookup=True), endpoint)


def _read_landed_pages(folder: Location, endpoint: Endpoint, prefix: str) -> DataFrame:
    """Read pages from the children of `folder` that start with `prefix`, adding any `fetch=` value as a column."""
    names = [name for name in folder.visible_children() if name.startswith(prefix)]
    fetch_paths = [
        (folder / name).uri for name in names if name.startswith(f"{FETCH_COLUMN}=")
    ]
    other_paths = [
        (folder / name).uri for name in names if not name.startswith(f"{FETCH_COLUMN}=")
    ]
    schema = build_struct_type(value=TEXT, **{FETCH_COLUMN: TEXT})
    lines = empty_table(folder.spark, schema)
    if fetch_paths:
        lines = lines.union(
            folder.spark.read.schema(schema)
            .option("basePath", folder.uri)
            .text(fetch_paths)
        )
    if other_paths:
        lines = lines.unionByName(
            folder.spark.read.text(other_paths, recursiveFileLookup=True),
            allowMissingColumns=True,
        )
    return _parse_pages(lines, endpoint, FETCH_COLUMN)


def _parse_pages(
    lines: DataFrame, endpoint: Endpoint, *extra_columns: str
) -> DataFrame:
    line = F.col("value")
    schema = build_struct_type(
        request_key=TEXT,
        page_no=INT,
        fetched_at=TIMESTAMP,
        items=ArrayType(endpoint.item),
        nextPageToken=TEXT,
    )

    def validate_page(page: Column) -> Column:
        has_metadata = (
            page["request_key"].isNotNull()
            & page["page_no"].isNotNull()
            & page["fetched_at"].isNotNull()
        )
        error_message = F.concat(
            F.lit("[MALFORMED_RECORD] Not one whole page: "), line.substr(1, 200)
        )
        return F.when(has_metadata, page).otherwise(F.raise_error(error_message))

    # Unlike a projection, a generator is evaluated even if none of its columns is used.
    pages = F.inline(
        F.transform(
            F.array(parse_json_object(line, schema, mode="FAILFAST")), validate_page
        )
    )
    parsed = lines.filter(line.rlike(r"\S")).select(pages, *extra_columns)
    return parsed.withColumnRenamed("nextPageToken", "next_page_token").select(
        *endpoint.page.names, *extra_columns
    )
