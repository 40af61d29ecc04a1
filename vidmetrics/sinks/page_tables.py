"""Store landed API pages as typed Parquet tables, so their JSON is parsed once rather than by every job."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidmetrics.files import Location
from vidmetrics.functions import utc_date
from vidmetrics.operators.joins import lookup_join, prefilter_by_keys
from vidmetrics.operators.listings import (
    abridged_key,
    get_current_payloads,
    dedupe_pages,
    dedupe_payloads,
    explode_page_items,
)
from vidmetrics.operators.snapshots import union_batches
from vidmetrics.operators.windows import find_duplicate_keys
from vidmetrics.schemas import (
    ENDPOINTS,
    TIMESTAMP,
    INT,
    LISTING_KEY,
    PAGE_KEY,
    TEXT,
    VIDEOS,
    Endpoint,
    build_struct_type,
)
from vidmetrics.scratch import materialize, materialize_with_metrics
from vidmetrics.sinks.partitioned import (
    KeyedTable,
    PartitionedTable,
    collect_distinct_dates,
)
from vidmetrics.sources.pages import Pages

CURRENT_FETCH_SCHEMA = build_struct_type(request_key=TEXT, fetched_at=TIMESTAMP)
CURRENT_PAYLOAD_SCHEMA = build_struct_type(
    CURRENT_FETCH_SCHEMA,
    page_no=INT,
    item_position=INT,
    item=VIDEOS.item,
    video_id=TEXT,
)


@dataclass(frozen=True)
class PageTables:
    """Two tables per endpoint under `location`, both partitioned by fetch date.

    `<table>/pages` holds the deduplicated page history with all item fields. `<table>/current` holds the latest fetch
    per request key or, for the videos endpoint, the latest payload per video with its `abridged_key`.
    """

    spark: SparkSession
    location: str

    def add(self, endpoint: Endpoint, pages: DataFrame) -> None:
        """Append new `pages` and upsert into the current table. This is idempotent, and pages may arrive in any order."""
        pages, metrics = materialize_with_metrics(
            pages, dates=F.collect_set(utc_date("fetched_at"))
        )
        if not metrics["dates"]:
            return
        pages_table = self._stored(endpoint)
        current_table = self._current(endpoint)
        with pages_table.writer():
            pages_table.append(
                _filter_new_pages(pages, pages_table.read(metrics["dates"])),
                from_files=True,
            )
            if endpoint == VIDEOS:
                updates = get_current_payloads(pages).select(
                    *CURRENT_PAYLOAD_SCHEMA.names
                )
                get_latest = partial(
                    _get_latest_payloads, pages_table.read(metrics["dates"])
                )
            else:
                updates, get_latest = _get_latest_fetches(pages), _get_latest_fetches
            current_table.merge(
                updates,
                lambda existing, incoming: get_latest(existing.unionByName(incoming)),
            )

    def all_pages(self) -> Pages:
        """Return a source of every page ever loaded, for replaying past days."""
        self._require_tables()
        return Pages(lambda endpoint: self._stored(endpoint).read())

    def current_pages(self) -> Pages:
        """Return a source of the pages with a current listing or payload. Ingest, refresh and backfill read only these.

        Date partitions whose fetches have all been superseded are not scanned.
        """
        self._require_tables()

        def read_current_pages(endpoint: Endpoint) -> DataFrame:
            key_columns = PAGE_KEY if endpoint == VIDEOS else LISTING_KEY
            current_keys = self._current(endpoint).read().select(*key_columns)
            pages = self._stored(endpoint).read(
                collect_distinct_dates(current_keys, utc_date("fetched_at"))
            )
            join_keys = _with_abridged_key(current_keys).drop("request_key").distinct()
            return lookup_join(
                prefilter_by_keys(_with_abridged_key(pages), join_keys),
                join_keys,
                join_keys.columns,
                "left_semi",
            ).select(*pages.columns)

        return Pages(cache(read_current_pages))

    def current_items(self) -> DataFrame:
        """Return the position, id and title of each item in a current listing and of each current payload.

        The `subject` column holds the listing's request key or the payload's video id.
        """
        return union_batches(*map(self._current_items, ENDPOINTS))

    def _current_items(self, endpoint: Endpoint) -> DataFrame:
        current_table = self._current(endpoint)
        items = (
            current_table.read()
            if endpoint == VIDEOS
            else explode_page_items(self.current_pages().load(endpoint))
        )
        title = (
            F.col("item.snippet.title")
            if "snippet" in endpoint.item.names
            else F.lit(None).cast(TEXT)
        )
        return items.select(
            F.lit(endpoint.table).alias("page_table"),
            F.col(current_table.keys[0]).alias("subject"),
            "page_no",
            "item_position",
            "fetched_at",
            F.col(f"item.{endpoint.id_path}").alias("item_id"),
            title.alias("title"),
        )

    def _stored(self, endpoint: Endpoint) -> PartitionedTable:
        location = f"{self.location}/{endpoint.table}/pages"
        return PartitionedTable(
            self.spark, location, endpoint.page, utc_date("fetched_at")
        )

    def _current(self, endpoint: Endpoint) -> KeyedTable:
        location = f"{self.location}/{endpoint.table}/current"
        schema, key_column = (
            (CURRENT_PAYLOAD_SCHEMA, "video_id")
            if endpoint == VIDEOS
            else (CURRENT_FETCH_SCHEMA, "request_key")
        )
        return KeyedTable(
            self.spark, location, schema, utc_date("fetched_at"), [key_column]
        )

    def _require_tables(self) -> None:
        if not Location(self.spark, self.location).exists():
            raise FileNotFoundError(f"No pages were loaded into {self.location}.")


def _with_abridged_key(pages: DataFrame) -> DataFrame:
    return pages.withColumn("abridged_key", abridged_key())


def _filter_new_pages(pages: DataFrame, existing_pages: DataFrame) -> DataFrame:
    """Deduplicate `pages` and drop those already in `existing_pages`. Only potential duplicates are shuffled."""
    pages, existing_pages = (
        df.withColumn("_page", F.xxhash64(*PAGE_KEY)) for df in (pages, existing_pages)
    )
    duplicate_keys = materialize(
        find_duplicate_keys(
            pages.select("_page").union(existing_pages.select("_page")), ["_page"]
        )
    )
    deduped_pages = dedupe_pages(prefilter_by_keys(pages, duplicate_keys)).join(
        prefilter_by_keys(existing_pages, duplicate_keys), [*PAGE_KEY], "left_anti"
    )
    return (
        prefilter_by_keys(pages, duplicate_keys, "left_anti")
        .unionByName(deduped_pages)
        .drop("_page")
    )


def _get_latest_payloads(pages: DataFrame, payloads: DataFrame) -> DataFrame:
    # Tables written before request keys were abridged still contain full keys.
    return dedupe_payloads(payloads.withColumn("request_key", abridged_key()), pages)


def _get_latest_fetches(fetches: DataFrame) -> DataFrame:
    return fetches.groupBy("request_key").agg(F.max("fetched_at").alias("fetched_at"))
