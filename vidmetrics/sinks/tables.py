"""The snapshot history table and the dashboard's current metrics table."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidmetrics.functions import utc_week
from vidmetrics.functions.times import as_utc
from vidmetrics.operators import snapshots
from vidmetrics.operators.joins import (
    materialize_join_side,
    prefilter_by_keys,
    build_pushdown_filter,
)
from vidmetrics.operators.windows import first_per_group, find_duplicate_keys
from vidmetrics.schemas import (
    CAPTURE_DATE,
    CAPTURED_AT,
    INT,
    HIGH_WATER_MARK_SCHEMA,
    SNAPSHOT_SCHEMA,
    SNAPSHOT_COLUMNS,
    SNAPSHOT_KEY,
    build_struct_type,
)
from vidmetrics.scratch import materialize, new_scratch_path
from vidmetrics.sinks.backlog import (
    COMPACTION,
    CONSUMERS,
    MARKS,
    PUBLICATION,
    SUMMARY,
    VIDEO_INDEX,
    Backlog,
)
from vidmetrics.sinks.date_summary import DateStats, DateSummary
from vidmetrics.sinks.partitioned import KeyedTable, PartitionedTable, PartitionScope
from vidmetrics.sinks.publication import Publication
from vidmetrics.sinks.settled_marks import FinalizedHighWaterMarks
from vidmetrics.sinks.video_index import VideoIndex


class SnapshotTable(PartitionedTable):
    """The snapshot history, partitioned by capture date so that a daily job rewrites only one date.

    Every change is recorded in a backlog that tells compaction, the video index, the channel high-water marks, the
    date summary and the published tables which partitions to read. After their first use they all update
    incrementally, without a full scan.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(
            spark, location, SNAPSHOT_SCHEMA, CAPTURE_DATE, lookup_key="video_id"
        )
        self.backlog = Backlog(self)
        self._index = VideoIndex(self, self.backlog)

    @classmethod
    def at(cls, spark: SparkSession, location: TableOrLocation) -> SnapshotTable:
        """Return the table at `location`. Callers that already hold the write lease pass their table instance."""
        return location if isinstance(location, cls) else cls(spark, location)

    def append(
        self, rows: DataFrame, *, one_date: bool = False, from_files: bool = False
    ) -> None:
        with self.writer():
            if self.backlog.has_followers():
                self.backlog.note(self.scope_of(rows), *CONSUMERS)
            super().append(rows, one_date=one_date, from_files=from_files)

    def adopt(self, staging_table: PartitionedTable) -> None:
        with self.writer():
            self.backlog.note(PartitionScope(staging_table.dates()), *CONSUMERS)
            super().adopt(staging_table)

    def rewrite(
        self,
        dates: Collection[date],
        transform: Callable[[DataFrame], DataFrame],
        buckets: Collection[int] | None = None,
        keys: DataFrame | None = None,
    ) -> None:
        """Apply an arbitrary transform. It may delete rows, so the index and published tables are invalidated."""
        with self.writer():
            self.backlog.forget(VIDEO_INDEX, PUBLICATION)
            self.backlog.note(
                PartitionScope(dates, buckets), COMPACTION, MARKS, SUMMARY
            )
            super().rewrite(dates, transform, buckets, keys)

    def upsert(
        self,
        batch_df: DataFrame,
        dates: Collection[date] | None = None,
        combine: Callable[[DataFrame, DataFrame], DataFrame] = snapshots.upsert,
    ) -> None:
        """Upsert a batch with one valid row per key. Pass its capture `dates` if already known.

        Like the default, a custom `combine(existing, batch)` must not drop or duplicate keys, and must leave rows
        with other keys unchanged.
        """
        scope = self.scope_of(batch_df, dates)
        # Skip key filtering for bucketed tables: buckets already narrow the merge and are best kept as one file each.
        keys = None if self.bucket_count else batch_df.select(*SNAPSHOT_KEY)
        with self.writer():
            self.backlog.note(scope, VIDEO_INDEX, MARKS, SUMMARY, PUBLICATION)
            super().rewrite(
                scope.dates,
                lambda existing_df: combine(existing_df, batch_df),
                scope.buckets,
                keys,
            )

    def compact(self) -> set[date]:
        """Deduplicate to the latest row per video and date, and return the rewritten dates.

        Only partitions appended to since the last compaction are read, and only rows with duplicate keys are
        ranked.
        """
        with self.writer():
            scope = self.backlog.due(COMPACTION)
            if scope.dates:
                duplicate_keys_df = materialize(
                    find_duplicate_keys(self.read(*scope), SNAPSHOT_KEY)
                )
                scope = self.scope_of(duplicate_keys_df)
                self.backlog.note(scope, MARKS, SUMMARY)
                super().rewrite(
                    scope.dates,
                    snapshots.dedupe_daily,
                    scope.buckets,
                    duplicate_keys_df,
                )
            self.backlog.clear(COMPACTION)
        return set(scope.dates)

    def video_index(self) -> DataFrame:
        """Return each video's first and last capture dates, bucketed by `video_id`. Use under the write lease."""
        with self.writer():
            return self._index.read()

    def marks(self) -> DataFrame:
        """Return each channel's high-water mark, last capture time and row count. Use under the write lease."""
        with self.writer():
            return FinalizedHighWaterMarks(self, self.backlog).read()

    def summary(self) -> dict[date, DateStats]:
        """Return the row count and latest publish time for each capture date."""
        with self.writer():
            return DateSummary(self, self.backlog).read()

    def recent_rows(
        self, run_time: datetime, days: int = snapshots.REFRESH_DAYS
    ) -> DataFrame:
        """Apply `filter_recent` to the table, reading only dates with matching rows. Use under the write lease."""
        cutoff = as_utc(run_time) - timedelta(days=days)
        dates = [day for day, stats in self.summary().items() if stats.reaches(cutoff)]
        return snapshots.filter_recent(self.read(dates), run_time, days)

    def latest_rows(self, videos_df: DataFrame, *columns: str) -> DataFrame:
        """Return `get_latest_per_video` for the IDs in `videos_df`, using the video index to prune partitions."""
        video_ids_df = materialize_join_side(snapshots.get_known_video_ids(videos_df))
        with self.writer():
            scope, keys = self._index.locate(video_ids_df)
            candidates_df = prefilter_by_keys(
                self.read(*scope).filter(build_pushdown_filter(video_ids_df)), keys
            )
        return snapshots.get_latest_per_video(candidates_df, *columns).join(
            video_ids_df, "video_id"
        )

    def reindex(self) -> None:
        """Invalidate all state derived from the table. Required after an external program modifies a partition."""
        with self.writer():
            self.backlog.forget(*CONSUMERS)

    def propagate(self) -> None:
        if publication := Publication.of(self):
            publication.catch_up(self)

    def row_count(self) -> int:
        """Count rows using the Parquet footers of all files."""
        return self.read().count()

    def summarized_row_count(self) -> int:
        """Count rows using the date summary, opening only the files of dates changed since it was last read."""
        return sum(stats.rows for stats in self.summary().values())


TableOrLocation = SnapshotTable | str


def create_working_copy(history_df: DataFrame, num_buckets: int = 0) -> SnapshotTable:
    """Copy the history to a new table in the shared scratch directory, so a job can run without modifying the original."""
    table = SnapshotTable(
        history_df.sparkSession, new_scratch_path(history_df.sparkSession, "snapshots")
    )
    if num_buckets:
        table.use_buckets(num_buckets)
    table.append(history_df, from_files=True)
    return table


class LatestTable(KeyedTable):
    """The latest snapshot of each video, with its source batch number in `from_batch`."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(
            spark,
            location,
            build_struct_type(SNAPSHOT_SCHEMA, from_batch=INT),
            utc_week(CAPTURED_AT),
            ["video_id"],
        )

    def build(self, history_df: DataFrame) -> None:
        """Backfill a new table from the history. Afterwards it is updated from incremental batches only."""
        with self.writer():
            if self.dates():
                raise FileExistsError(f"{self.root.uri} has been built already.")
            self.append(
                snapshots.get_latest_per_video(history_df).withColumn(
                    "from_batch", F.lit(None).cast(INT)
                )
            )

    def apply(self, rows: DataFrame, batch_no: int) -> None:
        """Upsert the valid `rows` that are strictly newer than the existing ones. Replaying a batch is a no-op."""
        sort_order = [*snapshots.latest_first_order(), F.asc_nulls_first("from_batch")]
        batch_df = rows.select(
            *SNAPSHOT_COLUMNS, F.lit(batch_no).cast(INT).alias("from_batch")
        )
        self.merge(
            batch_df,
            lambda existing_df, new_df: first_per_group(
                existing_df.unionByName(new_df), self.keys, sort_order
            ),
        )


class HighWaterMarkTable(KeyedTable):
    """Each channel's high-water mark, last capture time and row count."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(
            spark,
            location,
            HIGH_WATER_MARK_SCHEMA,
            utc_week("last_captured_at"),
            ["channel_id"],
        )


def stored_videos(spark: SparkSession, location: str) -> DataFrame:
    """Read snapshot rows from the history table or current metrics table at `location`."""
    history = SnapshotTable(spark, location)
    is_history = any(
        name.startswith(f"{CAPTURE_DATE}=") for name in history.root.children()
    )
    return (
        (history if is_history else LatestTable(spark, location))
        .read()
        .select(*SNAPSHOT_COLUMNS)
    )
