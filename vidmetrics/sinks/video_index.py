"""Index of the videos in the snapshot table and their partitions, for lookups without a full table scan."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidmetrics.functions import utc_date
from vidmetrics.operators.joins import build_pushdown_filter
from vidmetrics.schemas import (
    BOOLEAN,
    CAPTURE_DATE,
    CAPTURED_AT,
    DATE,
    TEXT,
    empty_table,
    build_struct_type,
)
from vidmetrics.scratch import materialize_with_metrics
from vidmetrics.sinks.backlog import VIDEO_INDEX, Backlog
from vidmetrics.sinks.partitioned import (
    PartitionedTable,
    PartitionScope,
    bloom_filter_options,
)

# A video is `misdated` if any of its rows has a capture timestamp outside that row's capture date.
CAPTURE_RANGE_SCHEMA = build_struct_type(
    video_id=TEXT, first_capture_date=DATE, last_capture_date=DATE, misdated=BOOLEAN
)

ROWS_PER_BUCKET = 10_000_000
MAX_BUCKETS = 65_536
# After this many appends, the index is compacted to one file per bucket and the bucket count is recomputed.
MOST_ADDITIONS = 32


@dataclass(frozen=True)
class _IndexState:
    """Active index metadata. Rewrites alternate between two directories, so an interrupted one corrupts nothing."""

    folder: str
    buckets: int
    additions: int = 0


class VideoIndex:
    """`CAPTURE_RANGE_SCHEMA` rows in the table's `_video_index` directory, bucketed and sorted by video ID.

    Only the table's writer may use the index. Each access first appends the ranges of partitions changed since the
    last access. Ranges only widen, so merging is order-independent and indexing a partition is idempotent.
    """

    def __init__(self, table: PartitionedTable, backlog: Backlog):
        self._table, self._backlog = table, backlog
        self._root = table.root / "_video_index"
        self._record = self._root / "files.json"

    def read(self) -> DataFrame:
        """Return one or more rows per stored video. Grouping or joining them by `video_id` needs no shuffle."""
        if not self._table.dates():
            self._backlog.forget(VIDEO_INDEX)
            return empty_table(self._table.spark, CAPTURE_RANGE_SCHEMA)
        return self._scan(self._catch_up())

    def locate(self, ids: DataFrame) -> tuple[PartitionScope, DataFrame]:
        """Return the partitions and candidate keys of the latest rows for each stored video in `ids`."""
        ranges = merge_capture_ranges(
            self.read()
            .filter(build_pushdown_filter(ids))
            .join(ids, "video_id", "left_semi")
        )
        matched, metrics = materialize_with_metrics(
            ranges,
            dates=F.collect_set("last_capture_date"),
            doubtful_from=F.min(F.when(F.col("misdated"), F.col("first_capture_date"))),
        )
        dates = set(metrics["dates"])
        if metrics["doubtful_from"]:
            dates |= {
                day for day in self._table.dates() if day >= metrics["doubtful_from"]
            }
        first = F.col("first_capture_date")
        last = F.col("last_capture_date")
        all_dates = F.from_json(
            F.lit(json.dumps(sorted(map(str, dates)))), "array<string>"
        ).cast("array<date>")
        candidates = F.when(
            F.col("misdated"), F.filter(all_dates, lambda day: day.between(first, last))
        )
        keys = matched.select(
            "video_id",
            F.explode(candidates.otherwise(F.array(last))).alias(CAPTURE_DATE),
        )
        return self._table.scope_of(matched, dates), keys

    def _catch_up(self) -> _IndexState:
        saved_state = self._record.read_json()
        state = _IndexState(**saved_state) if saved_state else None
        if state is None or self._backlog.must_start_over(VIDEO_INDEX):
            state = self._write_anew(_to_capture_ranges(self._table.read()), state)
        elif (pending := self._backlog.due(VIDEO_INDEX)).dates:
            new_ranges = _to_capture_ranges(self._table.read(*pending))
            if state.additions < MOST_ADDITIONS:
                state = self._write(
                    new_ranges, replace(state, additions=state.additions + 1)
                )
            else:
                state = self._write_anew(self._scan(state).union(new_ranges), state)
        self._backlog.clear(VIDEO_INDEX)
        return state

    def _write_anew(
        self, ranges: DataFrame, previous: _IndexState | None
    ) -> _IndexState:
        buckets = max(
            math.ceil(ranges.count() / ROWS_PER_BUCKET),
            ranges.sparkSession.sparkContext.defaultParallelism,
        )
        folder = "b" if previous and previous.folder == "a" else "a"
        return self._write(ranges, _IndexState(folder, min(buckets, MAX_BUCKETS)))

    def _write(self, ranges: DataFrame, state: _IndexState) -> _IndexState:
        with self._in_catalog(state) as name:
            bucketed = merge_capture_ranges(ranges).repartition(
                state.buckets, "video_id"
            )
            bucketed.write.insertInto(name, overwrite=not state.additions)
        self._record.write_json(asdict(state))
        return state

    def _scan(self, state: _IndexState) -> DataFrame:
        if not (self._root / state.folder).exists():
            raise FileNotFoundError(
                f"The files of {self._root.uri} are gone. Reindex the table."
            )
        with self._in_catalog(state) as name:
            return self._table.spark.table(name)

    @contextmanager
    def _in_catalog(self, state: _IndexState) -> Iterator[str]:
        """Temporarily register the index as a table and yield its name. Spark only tracks buckets in the catalog."""
        spark = self._table.spark
        name = f"video_index_{uuid.uuid4().hex}"
        options = ", ".join(
            f"'{option}' = '{value}'"
            for option, value in bloom_filter_options("video_id").items()
        )
        spark.sql(
            f"CREATE TABLE {name} ({CAPTURE_RANGE_SCHEMA.toDDL()}) USING parquet OPTIONS ({options})"
            f" CLUSTERED BY (video_id) SORTED BY (video_id) INTO {state.buckets:d} BUCKETS LOCATION :location",
            {"location": (self._root / state.folder).qualified_uri},
        )
        try:
            yield name
        finally:
            spark.sql(f"DROP TABLE {name}")


def _to_capture_ranges(snapshots: DataFrame) -> DataFrame:
    is_misdated = utc_date(CAPTURED_AT) != F.col(CAPTURE_DATE)
    return snapshots.select("video_id", CAPTURE_DATE, CAPTURE_DATE, is_misdated).toDF(
        *CAPTURE_RANGE_SCHEMA.names
    )


def merge_capture_ranges(ranges: DataFrame) -> DataFrame:
    """Merge `CAPTURE_RANGE_SCHEMA` rows into one row per video."""
    aggregations = (
        F.min("first_capture_date"),
        F.max("last_capture_date"),
        F.bool_or("misdated"),
    )
    return (
        ranges.groupBy("video_id").agg(*aggregations).toDF(*CAPTURE_RANGE_SCHEMA.names)
    )
