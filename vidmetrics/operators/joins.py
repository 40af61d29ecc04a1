"""Join helpers for data with skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidmetrics.scratch import materialize_with_metrics

MOST_BROADCAST_BYTES = 32 << 20
MOST_LISTED_KEYS = 256
# Maximum Bloom filter size in 64-bit words. Only non-zero words are broadcast.
FILTER_WORDS = 1 << 20

_KEY_HASH = "_key_hash"


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may have skewed keys, to a lookup `table` with few rows per key.

    Spark broadcasts `table` if it is small enough, and otherwise splits skewed partitions of `rows` across
    tasks. This skew join optimization only applies if both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. That excludes the most common case, a table that was just grouped
    by the key. Adding the key's hash to the join keys forces dedicated shuffles for the join.
    """
    key_hash = _key_hash(rows, table, keys)
    hashed_table = table.withColumn(_KEY_HASH, key_hash)
    return (
        rows.withColumn(_KEY_HASH, key_hash)
        .join(hashed_table, [_KEY_HASH, *keys], how)
        .drop(_KEY_HASH)
    )


def _key_hash(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> Column:
    # Cast to a common type, since equal values of different types, such as int and bigint, hash differently.
    common_dtypes = rows.select(*keys).union(table.select(*keys)).dtypes
    return F.xxhash64(*(F.col(key).cast(dtype) for key, dtype in common_dtypes))


def prefilter_by_keys(
    rows: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the `rows` that may match `keys` on its columns, without shuffling them. `left_anti` keeps the rest.

    This broadcasts a Bloom filter of bounded size, so more keys only raise the false positive rate. Every true match
    passes, including null keys, but false positives require an exact step afterwards. Rows with the same key are
    either all kept or all dropped.
    """
    key_hash = _key_hash(rows, keys, keys.columns)
    one = F.lit(1).cast("bigint")
    word_index = F.pmod(key_hash, F.lit(FILTER_WORDS))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 48, 56)
    )
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return rows.join(
        F.broadcast(bloom_filter),
        (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) == mask),
        how,
    )


def materialize_join_side(rows: DataFrame) -> DataFrame:
    """Materialize the side of a join that is expected to be smaller, adding a broadcast hint if it fits.

    Its size is estimated during materialization. Up to `MOST_BROADCAST_BYTES` it is broadcast, which avoids shuffling
    the other side; adaptive execution would only learn the size after that shuffle. Larger inputs are shuffled as usual.
    """
    size_bytes = F.coalesce(
        F.sum(F.octet_length(F.to_json(F.struct(*rows.columns)))), F.lit(0)
    )
    materialized, metrics = materialize_with_metrics(rows, size=size_bytes)
    return (
        F.broadcast(materialized)
        if metrics["size"] <= MOST_BROADCAST_BYTES
        else materialized
    )


def build_pushdown_filter(keys: DataFrame) -> Column:
    """Build a pushdown predicate to apply before joining to the single-column `keys`. The join result is unchanged.

    Up to `MOST_LISTED_KEYS` keys become an IN list, so the scan can prune buckets, row groups and pages.
    With more keys almost nothing would be pruned, so the predicate is always true.
    """
    key_values = [key for (key,) in keys.take(MOST_LISTED_KEYS + 1)]
    return (
        F.col(keys.columns[0]).isin(key_values)
        if len(key_values) <= MOST_LISTED_KEYS
        else F.lit(True)
    )
