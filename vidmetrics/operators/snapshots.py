"""Operators for deduplicating, validating and upserting snapshot rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidmetrics.functions import instant, lookback, utc_date
from vidmetrics.operators.joins import lookup_join, prefilter_by_keys
from vidmetrics.operators.windows import first_per_group, find_duplicate_keys
from vidmetrics.schemas import (
    CAPTURE_DATE,
    CAPTURED_AT,
    COUNTER_COLUMNS,
    REQUIRED_COLUMNS,
    SNAPSHOT_COLUMNS,
    SNAPSHOT_KEY,
)
from vidmetrics.scratch import materialize

# A video is captured daily for this many days after it was published.
REFRESH_DAYS = 28

# Rank by capture time descending. Break ties by counters descending, then the other columns ascending,
# so the latest row is deterministic regardless of row order or partitioning.
_DESCENDING_COLUMNS = (CAPTURED_AT, *COUNTER_COLUMNS)
_RANKING_COLUMNS = (
    *_DESCENDING_COLUMNS,
    *(name for name in SNAPSHOT_COLUMNS if name not in _DESCENDING_COLUMNS),
)


def get_ranking_columns(columns: Sequence[str]) -> tuple[str, ...]:
    """Return the prefix of the ranking columns that determines the latest values of `columns`.

    Rows that tie on this prefix have the same values in `columns`, so the rest need not be read or shuffled.
    """
    prefix_length = max(
        (
            position
            for position, name in enumerate(_RANKING_COLUMNS, start=1)
            if name in columns
        ),
        default=1,
    )
    return _RANKING_COLUMNS[:prefix_length]


def latest_first_order(columns: Sequence[str] = SNAPSHOT_COLUMNS) -> list[Column]:
    """Return a sort order that puts the latest row first, with only the tie-breakers needed for `columns`."""
    return [
        F.desc(name) if name in _DESCENDING_COLUMNS else F.asc_nulls_last(name)
        for name in get_ranking_columns(columns)
    ]


def latest_video_value(column: str) -> Column:
    """Return an aggregate that selects `column` from the latest row of a group with one row per video."""
    descending_keys = [
        F.bitwise_not(F.unix_micros(CAPTURED_AT)),
        *map(F.bitwise_not, COUNTER_COLUMNS),
    ]
    return F.min_by(column, F.struct(*descending_keys, "video_id"))


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row per key. If `columns` is given, select only the keys and those columns."""
    if not columns:
        return first_per_group(df, keys, latest_first_order())
    return first_per_group(df, keys, latest_first_order(columns)).select(
        *keys, *columns
    )


def get_latest_per_video(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Return the latest row per video. Counters are cumulative, so use these rows when summing across videos."""
    return get_latest_per_key(snapshots, ["video_id"], columns)


def prefilter_latest_captures(snapshots: DataFrame) -> DataFrame:
    """Keep each video's latest captures, plus a few false positives. Scans twice to avoid a full shuffle."""
    return prefilter_by_keys(
        snapshots,
        snapshots.groupBy("video_id").agg(F.max(CAPTURED_AT).alias(CAPTURED_AT)),
    )


def get_latest_stored(snapshots: DataFrame) -> DataFrame:
    """Like `get_latest_per_video`, for input that is cheap to scan twice. Ranks only rows that may tie for latest.

    The latest captures (about one row per video) are materialized so that downstream steps do not recompute them.
    """
    return _dedupe_stored_by_keys(
        materialize(prefilter_latest_captures(snapshots)), ["video_id"]
    )


def dedupe_daily(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate snapshots, keeping the latest row per video and capture date."""
    return get_latest_per_key(snapshots, SNAPSHOT_KEY, columns)


def dedupe_stored(snapshots: DataFrame) -> DataFrame:
    """Like `dedupe_daily`, for input that is cheap to rescan. Shuffles full rows only for duplicate keys."""
    return _dedupe_stored_by_keys(snapshots, SNAPSHOT_KEY)


def _dedupe_stored_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    duplicate_keys = materialize(find_duplicate_keys(df, keys))
    return prefilter_by_keys(df, duplicate_keys, "left_anti").unionByName(
        get_latest_per_key(prefilter_by_keys(df, duplicate_keys), keys)
    )


def filter_recent(
    snapshots: DataFrame, run_time: datetime, days: int = REFRESH_DAYS
) -> DataFrame:
    """Keep rows published at or after `run_time` minus `days`. There is no upper bound."""
    return snapshots.filter(F.col("published_at") >= lookback(run_time, days=days))


def get_known_video_ids(snapshots: DataFrame) -> DataFrame:
    return snapshots.select("video_id").distinct()


def missing_videos(videos: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the rows of `videos` whose ID is not stored under any channel or date. Expects few rows per video.

    A table's bucketed video index can be passed as `snapshots`, in which case it is joined without a shuffle.
    """
    return videos.join(get_known_video_ids(snapshots), "video_id", "left_anti")


def with_capture_time(df: DataFrame, captured_at: datetime | Column) -> DataFrame:
    """Return snapshot rows stamped with `captured_at`. A run uses one timestamp, even if it crosses midnight."""
    timestamp = (
        instant(captured_at) if isinstance(captured_at, datetime) else captured_at
    )
    return df.withColumns(
        {CAPTURE_DATE: utc_date(timestamp), CAPTURED_AT: timestamp}
    ).select(*SNAPSHOT_COLUMNS)


def is_valid(required_columns: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """Return a predicate that all required columns are non-null. By default, only playlist columns are nullable."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in required_columns))


def rejects(df: DataFrame) -> DataFrame:
    """Return the invalid rows, with a `reason` listing the required columns that are null."""
    null_columns = F.concat_ws(
        ", ",
        *(F.expr(f"IF({name} IS NULL, '{name}', NULL)") for name in REQUIRED_COLUMNS),
    )
    return df.filter(~is_valid()).withColumn(
        "reason", F.concat(F.lit("missing or malformed: "), null_columns)
    )


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union all batches by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), batches)


def upsert(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str] = SNAPSHOT_KEY
) -> DataFrame:
    """Upsert `batch` into `stored` with SQL MERGE semantics. `batch` must have one row per key.

    Matched rows are overwritten with all of the batch row's values, even nulls or an older capture time.
    Duplicate keys in `stored` are preserved. Unmatched batch rows are inserted and nothing is deleted.
    """
    value_struct = F.struct(*(name for name in stored.columns if name not in keys))
    joined = lookup_join(
        stored, batch.select(*keys, value_struct.alias("_new")), keys, "left"
    )
    updated = joined.select(
        *keys, F.coalesce("_new", value_struct).alias("_row")
    ).select(*keys, "_row.*")
    inserted = batch.join(stored.select(*keys).distinct(), list(keys), "left_anti")
    return updated.unionByName(inserted).select(*stored.columns)


def upsert_newest(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert `batch` into `stored`, keeping the latest row from either side for each key in `batch`.

    Unlike `upsert`, the result is the same regardless of batch order or replays.
    """
    batch_keys = batch.select(*SNAPSHOT_KEY).distinct()
    deduped = dedupe_daily(stored.filter(is_valid(SNAPSHOT_KEY)).unionByName(batch))
    flagged = deduped.join(
        batch_keys.withColumn("_touched", F.lit(True)), [*SNAPSHOT_KEY], "left"
    )
    upserted = flagged.filter(F.col("_touched") | ~is_valid(SNAPSHOT_KEY)).drop(
        "_touched"
    )
    unchanged = lookup_join(stored, batch_keys, SNAPSHOT_KEY, "left_anti")
    return unchanged.unionByName(upserted).select(*stored.columns)
