"""Date-partitioned Parquet tables that are updated by rewriting only the affected partitions."""

from __future__ import annotations

import logging
import secrets
import threading
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vidmetrics.files import Location
from vidmetrics.operators.joins import prefilter_by_keys, build_pushdown_filter
from vidmetrics.schemas import DATE, INT, empty_table, build_struct_type
from vidmetrics.scratch import materialize_with_metrics
from vidmetrics.session import temporary_setting
from vidmetrics.sinks.lease import LeaseLostError, hold_lease

log = logging.getLogger(__name__)

BUCKET_COLUMN = "bucket"

# Unlike Spark's default INT96, this type has min/max statistics, which let timestamp filters skip old files.
TIMESTAMP_MICROS_SETTING = ("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
# Sorting by a key scatters repeated values in other columns. In large files their dictionaries would overflow
# Parquet's default 1 MB page size, so storage per row would grow with the table.
COMPACT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": str(8 << 20),
}
# Skip the shuffle if a direct write produces at most this many times as many files as a shuffled write could.
MOST_FILES_FACTOR = 8
# Also skip it if files average at least this many rows. In a large table, a few late rows give every task many dates.
TARGET_ROWS_PER_FILE = 10_000
# Hadoop commits all task output under this attempt ID, including output left behind by a killed job.
_COMMIT_ATTEMPT_KEY = "mapreduce.job.application.attempt.id"
_LOCATION_PROPERTY = "vidmetrics.location"
# A partition name is its date, followed by this marker and the bucket number if the table is bucketed.
_BUCKET_PATH_MARKER = f"/{BUCKET_COLUMN}="


class PartitionScope(NamedTuple):
    """A selection of partitions: the given `buckets` of each of the `dates`. `buckets=None` selects all buckets."""

    dates: Collection[date]
    buckets: Collection[int] | None = None


class PartitionedTable:
    """A standard partitioned Parquet directory. Metadata files are prefixed with `_` so that readers ignore them.

    `partition` is a date column in `schema`, or a date expression stored as the `period` column. With a
    `lookup_key`, files are sorted by that column and have Bloom filters on it, and date partitions can be bucketed.

    Spark overwrites a partition by deleting it and moving the new one into place, so a crash in between would lose
    data. New data is therefore first written in full to a staging directory and recorded as pending. Until it is
    committed, `read` serves those partitions from staging, and the next writer completes any interrupted commit.
    A commit overwrites each partition by rewriting only its smallest staged file, then moves in the remaining files.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        partition: str | Column,
        lookup_key: str | None = None,
    ):
        self.spark = spark
        self.root = Location(spark, location)
        self.schema = schema
        if isinstance(partition, str):
            self._column = partition
            self._date = F.col(partition)
            self._dated_schema = schema
        else:
            self._column = "period"
            self._date = partition
            self._dated_schema = build_struct_type(schema, period=DATE)
        self._lookup_key = lookup_key
        self._copies = self.root / "_rewrites"
        self._pending = self.root / "_pending.json"
        self._layout = self.root / "_layout.json"
        self._last_turn = self.root / "_last_turn.json"
        self._turn: str | None = None
        self._writing_thread: int | None = None

    @property
    def bucket_count(self) -> int:
        """The number of buckets per date, or 0 if the table is not bucketed."""
        layout = self._layout.read_json() if self._lookup_key else None
        return layout["buckets"] if layout else 0

    def use_buckets(self, num_buckets: int) -> None:
        """Configure a new table to hash-partition each date into `num_buckets` buckets by lookup key.

        Updating a few keys then rewrites only their buckets instead of entire dates. Plain Parquet readers see an
        additional `bucket` column.
        """
        if num_buckets < 1 or not self._lookup_key:
            raise ValueError(
                "Buckets need a lookup key, and there must be at least one."
            )
        with self.writer():
            if self.dates() and self.bucket_count != num_buckets:
                raise FileExistsError(
                    f"{self.root.uri} has rows already. Append them to a new table with buckets."
                )
            self._layout.write_json({"buckets": num_buckets})

    def dates(self) -> set[date]:
        """Return the dates of the existing partitions."""
        return self._dates_in(self.root)

    def read(
        self,
        dates: Collection[date] | None = None,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        """Read all rows, or only those in `dates` and `buckets`. A missing table is empty; an unreadable one raises."""
        rows = self._scan(self.root, dates)
        pending = self._pending.read_json()
        if pending and "moving" in pending:
            staged_df = self._scan_files(self._copy_of(pending), self._unmoved(pending))
            rows = rows.unionByName(
                staged_df
                if dates is None
                else staged_df.filter(F.col(self._column).isin([*dates]))
            )
        elif pending:
            partition_name = F.concat_ws(
                _BUCKET_PATH_MARKER,
                *(F.col(column).cast("string") for column in self._partition_columns),
            )
            unaffected_df = rows.filter(
                ~partition_name.isin(pending["filled"] + pending["emptied"])
            )
            rows = unaffected_df.unionByName(self._scan(self._copy_of(pending), dates))
        if buckets is not None:
            rows = rows.filter(F.col(BUCKET_COLUMN).isin(*buckets))
        return rows.select(*self.schema.names)

    def scope_of(
        self, rows: DataFrame, dates: Collection[date] | None = None
    ) -> PartitionScope:
        """Return the partitions that `rows` belong to. Pass their `dates` if already known."""
        scope_exprs = {"dates": self._date} if dates is None else {}
        if self.bucket_count:
            scope_exprs["buckets"] = self._bucket()
        if not scope_exprs:
            return PartitionScope(dates)
        distinct_values = rows.agg(
            *(F.collect_set(expr).alias(name) for name, expr in scope_exprs.items())
        ).first()
        return PartitionScope(**{"dates": dates, **distinct_values.asDict()})

    @contextmanager
    def writer(self, wait_seconds: float = 0) -> Iterator[None]:
        """Hold the exclusive write lease for the block, first recovering any interrupted rewrite. Reentrant.

        Raises `TableBusyError` if another writer still holds the lease after `wait_seconds`. A writer that stalls
        until its lease expires gets `LeaseLostError` before its next write, if another has since acquired the lease.
        """
        if self._writing_thread == threading.get_ident():
            self._require_turn()
            yield
            return
        lease = hold_lease(self.root / "_leases", wait_seconds=wait_seconds)
        with lease, temporary_setting(self.spark, *TIMESTAMP_MICROS_SETTING):
            self._turn = secrets.token_hex()
            self._last_turn.write_json(self._turn)
            self._writing_thread = threading.get_ident()
            try:
                if interrupted_rewrite := self._pending.read_json():
                    self._publish_pending()
                    log.warning(
                        "Finished a stopped rewrite. Its copy %s can be deleted.",
                        self._copy_of(interrupted_rewrite).uri,
                    )
                yield
                self._require_turn()
                self.propagate()
            finally:
                self._writing_thread = None

    def propagate(self) -> None:
        """Update dependents that must stay in sync with this table. Called before a writer releases its lease."""

    def append(
        self, rows: DataFrame, *, one_date: bool = False, from_files: bool = False
    ) -> None:
        """Append `rows` without checking existing data. Set `one_date` if they share a date, which may avoid a shuffle.

        Set `from_files` for file-backed input, which is cheap to scan twice. It is then shuffled only if its dates
        are scattered across tasks.
        """
        with self.writer():
            self._require_layout(self.root)
            is_clustered = one_date or (from_files and self._lie_by_date(rows))
            df_writer = self._in_order(self._placed(rows, is_clustered)).option(
                _COMMIT_ATTEMPT_KEY, secrets.randbits(31)
            )
            df_writer.mode("append").parquet(self.root.uri)

    def adopt(self, staging_table: PartitionedTable) -> None:
        """Move the data files of `staging_table` into this table. Both must have the same layout and file system.

        Each file is in exactly one of the tables at any time, so a retry moves only the remaining files.
        """
        with self.writer():
            self._require_layout(self.root)
            if staging_table.bucket_count != self.bucket_count:
                raise ValueError(
                    f"{staging_table.root.uri} does not have the buckets of {self.root.uri}."
                )
            for partition in staging_table._partitions_in(staging_table.root):
                source, target = (
                    self._folder_of(root, partition)
                    for root in (staging_table.root, self.root)
                )
                target.make_folder()
                for name in source.visible_children():
                    (source / name).move_into(target)

    def register(self, name: str, changed_scope: PartitionScope | None = None) -> None:
        """Register this table in the session catalog as external table `name`, or add new partitions if it exists.

        Pass `changed_scope` to avoid listing unchanged partitions. A session that has cached the table's file listing
        needs `REFRESH TABLE` to see the changes.
        """
        sql_args = {"name": name}
        location = self.root.qualified_uri
        if not self.spark.catalog.tableExists(name):
            changed_scope = None
            self.root.make_folder()
            self.spark.sql(
                f"CREATE TABLE IDENTIFIER(:name) ({self._stored_schema.toDDL()}) USING parquet"
                f" PARTITIONED BY ({', '.join(self._partition_columns)}) LOCATION :location"
                f" TBLPROPERTIES ('{_LOCATION_PROPERTY}' = :location)",
                sql_args | {"location": location},
            )
        properties = dict(
            self.spark.sql("SHOW TBLPROPERTIES IDENTIFIER(:name)", sql_args).collect()
        )
        if properties.get(_LOCATION_PROPERTY) != location:
            raise ValueError(f"The name {name} belongs to another table.")
        if changed_scope is None:
            self.spark.catalog.recoverPartitions(name)
        elif partition_specs := [
            *map(self._partition_spec, self._partitions_in(self.root, changed_scope))
        ]:
            self.spark.sql(
                f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS {' '.join(partition_specs)}",
                sql_args,
            )
        self.spark.catalog.refreshTable(name)

    def rewrite(
        self,
        dates: Collection[date],
        transform: Callable[[DataFrame], DataFrame],
        buckets: Collection[int] | None = None,
        keys: DataFrame | None = None,
    ) -> None:
        """Replace the rows in `dates` and `buckets` with `transform(rows)`, which must stay within those partitions.

        If `transform` only affects rows with certain keys, pass them as `keys`. Most other rows are then copied
        directly to the new files, bypassing `transform` and its shuffles.
        """
        if not dates:
            return
        with self.writer():
            existing_partitions = self._partitions_in(
                self.root, PartitionScope(dates, buckets)
            )
            affected_df, unaffected_df = self.read(dates, buckets), empty_table(
                self.spark, self.schema
            )
            if existing_partitions and keys is not None:
                affected_df, unaffected_df = prefilter_by_keys(
                    affected_df, keys
                ), prefilter_by_keys(affected_df, keys, "left_anti")
            transformed_df = self._placed(
                transform(affected_df), gathered=len(dates) <= MOST_FILES_FACTOR
            )
            df_writer = self._in_order(
                transformed_df.unionByName(self._with_partition(unaffected_df))
            )
            if not existing_partitions:
                self._overwrite_partitions(df_writer)
                return
            with self._copies.temporary_child(keep_on_error=True) as staging_dir:
                df_writer.parquet(staging_dir.uri)
                staged_partitions = self._partitions_in(staging_dir)
                self._require_turn()
                self._pending.write_json(
                    {
                        "copy": staging_dir.name,
                        "filled": [*staged_partitions],
                        "emptied": [*existing_partitions - staged_partitions],
                    }
                )
                self._publish_pending()

    def _require_turn(self) -> None:
        if self._last_turn.read_json() != self._turn:
            raise LeaseLostError(
                f"Another job has taken over {self.root.uri}. Run this one again."
            )

    @property
    def _partition_columns(self) -> list[str]:
        return [self._column, BUCKET_COLUMN] if self.bucket_count else [self._column]

    @property
    def _stored_schema(self) -> StructType:
        return (
            build_struct_type(self._dated_schema, **{BUCKET_COLUMN: INT})
            if self.bucket_count
            else self._dated_schema
        )

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self._lookup_key), F.lit(self.bucket_count)).cast(INT)

    def _partition_spec(self, partition: str) -> str:
        column_values = zip(
            self._partition_columns, partition.split(_BUCKET_PATH_MARKER)
        )
        return (
            "PARTITION ("
            + ", ".join(f"{column} = '{value}'" for column, value in column_values)
            + ")"
        )

    def _publish_pending(self) -> None:
        pending = self._pending.read_json()
        if not pending:
            return
        if "moving" in pending:
            files_to_move = self._unmoved(pending)
        else:
            files_to_move = self._replace_partitions(pending)
            self._require_turn()
            self._pending.write_json({"copy": pending["copy"], "moving": files_to_move})
        self._copy_of(pending).move_files(files_to_move, self.root)
        self._pending.write_empty()

    def _replace_partitions(self, pending: dict) -> list[str]:
        """Overwrite each pending partition with its smallest staged file, and return the remaining file paths."""
        staging_dir = self._copy_of(pending)
        smallest_files = []
        remaining_files = []
        for partition in pending["filled"]:
            sizes = self._folder_of(staging_dir, partition).file_sizes()
            smallest, *rest = (
                f"{self._column}={partition}/{name}"
                for name in sorted(sizes, key=sizes.get)
            )
            smallest_files.append(smallest)
            remaining_files += rest
        self._overwrite_partitions(
            self._in_order(self._scan_files(staging_dir, smallest_files))
        )
        for partition in pending["emptied"]:
            empty_df = empty_table(self.spark, self.schema).drop(self._column)
            empty_df.write.mode("overwrite").parquet(
                self._folder_of(self.root, partition).uri
            )
        return remaining_files

    def _unmoved(self, pending: dict) -> list[str]:
        """Return the staged files not yet moved. Each file is always in either staging or the table, never both."""
        staging_dir = self._copy_of(pending)
        return [path for path in pending["moving"] if (staging_dir / path).exists()]

    def _copy_of(self, pending: dict) -> Location:
        staging_dir = self._copies / pending["copy"]
        if not staging_dir.exists():
            raise FileNotFoundError(
                f"The unfinished rewrite {staging_dir.uri} is gone."
            )
        return staging_dir

    def _overwrite_partitions(self, df_writer: DataFrameWriter) -> None:
        df_writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.root.uri
        )

    def _lie_by_date(self, rows: DataFrame) -> bool:
        """Return whether `rows` are clustered by date well enough that an unshuffled write avoids many small files."""
        task_dates_df = rows.select(
            F.spark_partition_id().alias("task"), self._date.alias("day")
        )
        agg_exprs = (
            F.count("*"),
            F.count_distinct("task"),
            F.count_distinct("day"),
            F.sum("count"),
        )
        file_count, task_count, date_count, row_count = (
            task_dates_df.groupBy("task", "day").count().agg(*agg_exprs).first()
        )
        return (
            file_count <= MOST_FILES_FACTOR * (task_count + date_count)
            or row_count >= TARGET_ROWS_PER_FILE * file_count
        )

    def _placed(self, rows: DataFrame, gathered: bool) -> DataFrame:
        """Add the partition columns to `rows` and distribute them across write tasks.

        Rebalancing keeps every task from writing a small file per partition, while still splitting large partitions
        across tasks. It is skipped if the rows are already clustered by date (`gathered`) and the table is unbucketed.
        """
        output_df = self._with_partition(rows)
        return (
            output_df
            if gathered and not self.bucket_count
            else output_df.hint("rebalance", *self._partition_columns)
        )

    def _with_partition(self, rows: DataFrame) -> DataFrame:
        dated_df = rows.select(*self.schema.names).withColumn(self._column, self._date)
        return (
            dated_df.withColumn(BUCKET_COLUMN, self._bucket())
            if self.bucket_count
            else dated_df
        )

    def _in_order(self, output_df: DataFrame) -> DataFrameWriter:
        columns = self._partition_columns
        if not self._lookup_key:
            return output_df.write.partitionBy(*columns).options(
                **COMPACT_WRITE_OPTIONS
            )
        sorted_df = output_df.sortWithinPartitions(*columns, self._lookup_key)
        return sorted_df.write.partitionBy(*columns).options(
            **COMPACT_WRITE_OPTIONS, **bloom_filter_options(self._lookup_key)
        )

    def _scan(
        self, base_dir: Location, dates: Collection[date] | None = None
    ) -> DataFrame:
        existing_dates = self._dates_in(base_dir)
        selected_dates = (
            existing_dates if dates is None else existing_dates & set(dates)
        )
        if not selected_dates:
            return empty_table(self.spark, self._stored_schema)
        # Pass explicit partition paths to avoid listing files in the other partitions.
        paths = (
            [base_dir.uri]
            if selected_dates == existing_dates
            else [self._folder_of(base_dir, day).uri for day in sorted(selected_dates)]
        )
        return (
            self.spark.read.schema(self._stored_schema)
            .option("basePath", base_dir.uri)
            .parquet(*paths)
        )

    def _scan_files(self, base_dir: Location, paths: Collection[str]) -> DataFrame:
        if not paths:
            return empty_table(self.spark, self._stored_schema)
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", base_dir.uri
        )
        return reader.parquet(*((base_dir / path).uri for path in paths))

    def _folder_of(self, base_dir: Location, partition: date | str) -> Location:
        return base_dir / f"{self._column}={partition}"

    def _partitions_in(
        self, base_dir: Location, scope: PartitionScope | None = None
    ) -> set[str]:
        """Return the names of the partitions in `base_dir`, optionally restricted to `scope`."""
        dates = (
            self._dates_in(base_dir)
            if scope is None
            else self._dates_in(base_dir) & set(scope.dates)
        )
        if not self.bucket_count:
            return set(map(str, dates))
        selected_buckets = None if scope is None else scope.buckets
        bucket_dirs = (
            (day, name)
            for day in dates
            for name in self._folder_of(base_dir, day).visible_children()
        )
        partitions = ((day, int(name.partition("=")[2])) for day, name in bucket_dirs)
        return {
            f"{day}{_BUCKET_PATH_MARKER}{bucket}"
            for day, bucket in partitions
            if selected_buckets is None or bucket in selected_buckets
        }

    def _dates_in(self, base_dir: Location) -> set[date]:
        return {
            date.fromisoformat(name.partition("=")[2])
            for name in self._require_layout(base_dir)
        }

    def _require_layout(self, base_dir: Location) -> list[str]:
        """Return the partition directory names. Raises on any other visible entry, because a rewrite would miss it."""
        names = base_dir.visible_children()
        if unexpected_names := [
            name for name in names if not name.startswith(f"{self._column}=")
        ]:
            raise ValueError(
                f"{base_dir.uri} is not partitioned by {self._column}: it holds {unexpected_names[0]}."
            )
        return names


class KeyedTable(PartitionedTable):
    """A table with one row per key. Partitioning by last update time avoids rewriting rows that no longer change.

    Set `rows_move` to False if the key determines the partition, which skips the lookup of existing keys. A
    `lookup_key` must be one of the `keys`.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        partition: str | Column,
        keys: Sequence[str],
        rows_move: bool = True,
        lookup_key: str | None = None,
    ):
        super().__init__(spark, location, schema, partition, lookup_key)
        self.keys = list(keys)
        self._rows_move = rows_move

    def upsert(self, updates_df: DataFrame) -> PartitionScope:
        """Upsert `updates_df`, which must have one row per key, and return the rewritten partitions."""
        return self.merge(
            updates_df,
            lambda existing_df, new_df: existing_df.join(
                new_df, self.keys, "left_anti"
            ).unionByName(new_df),
        )

    def replace(self, keys: DataFrame, rows: DataFrame) -> None:
        """Delete the rows matching `keys` and insert `rows`, whose keys must be a subset of `keys`."""
        rows, metrics = materialize_with_metrics(rows, dates=F.collect_set(self._date))
        with self.writer():
            dates = set(metrics["dates"])
            dates |= self._dates_holding(keys, PartitionScope(self.dates() - dates))
            self.rewrite(
                dates,
                lambda existing_df: existing_df.join(
                    keys, self.keys, "left_anti"
                ).unionByName(rows),
            )

    def replace_all(self, rows: DataFrame) -> None:
        """Overwrite the entire table with `rows`, which must have one row per key."""
        with self.writer():
            if not self.dates():
                self.append(rows)
                return
            rows, metrics = materialize_with_metrics(
                rows, dates=F.collect_set(self._date)
            )
            self.rewrite(self.dates() | set(metrics["dates"]), lambda _: rows)

    def merge(
        self,
        updates_df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> PartitionScope:
        """Rewrite the partitions that receive updates or already contain their keys as `combine(existing, updates)`.

        `combine` must leave rows with other keys unchanged, and is not guaranteed to receive them.
        """
        updates_df, metrics = materialize_with_metrics(
            updates_df, dates=F.collect_set(self._date)
        )
        if not metrics["dates"]:
            return PartitionScope(())
        with self.writer():
            dates, buckets = self.scope_of(updates_df, set(metrics["dates"]))
            if self._rows_move:
                dates |= self._dates_holding(
                    updates_df, PartitionScope(self.dates() - dates, buckets)
                )
            self.rewrite(
                dates,
                lambda existing_df: combine(existing_df, updates_df),
                buckets,
                updates_df.select(*self.keys),
            )
        return PartitionScope(dates, buckets)

    def _dates_holding(self, keys_df: DataFrame, scope: PartitionScope) -> set[date]:
        if not scope.dates:
            return set()
        existing_df = self.read(*scope)
        if self._lookup_key:
            existing_df = existing_df.filter(
                build_pushdown_filter(keys_df.select(self._lookup_key))
            )
        return collect_distinct_dates(
            existing_df.join(
                keys_df.select(*self.keys).distinct(), self.keys, "left_semi"
            ),
            self._date,
        )


def bloom_filter_options(column: str) -> dict[str, str]:
    """Return Parquet Bloom filter options that let point lookups on `column` skip non-matching row groups."""
    return {
        f"parquet.bloom.filter.enabled#{column}": "true",
        f"parquet.bloom.filter.fpp#{column}": "0.001",
        f"parquet.bloom.filter.candidates.number#{column}": "10",
        "parquet.bloom.filter.adaptive.enabled": "true",
    }


def collect_distinct_dates(rows: DataFrame, date_column: Column | str) -> set[date]:
    """Collect the distinct dates in `rows`. Dates have low cardinality, so collecting them to the driver is safe."""
    return {row[0] for row in rows.select(date_column).distinct().collect()}
