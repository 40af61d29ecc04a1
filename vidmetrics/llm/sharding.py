"""Range-partition a table into shards of near-equal byte size, using splitters from size-weighted samples.

The key space is first split into many more ranges than shards, at the quantiles of a sample weighted by row size.
Exact range sizes are then computed, and any oversized range is resampled and split again. Finally, consecutive
ranges are assigned to shards. Each task sorts only some ranges, never a whole shard or key.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vidmetrics.scratch import materialize, materialize_with_metrics

SAMPLES_PER_RANGE = 8
# Per-record size in addition to the text.
RECORD_OVERHEAD_BYTES = 8
MAX_RANGES = 1 << 18

# Leaves enough headroom for the extra ranges created by splitting oversized ones.
_RANGE_BITS = 22


def document_size() -> Column:
    """Return the UTF-8 byte length of `text` (0 if null) plus the per-record overhead."""
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
        + RECORD_OVERHEAD_BYTES
    )


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: Column,
    row_id: Column,
    size: Column,
    ranges_per_shard: int = 128,
) -> DataFrame:
    """Add each row's `shard` and `slot` (position in the shard), both zero-based and ordered by `key`, then `row_id`.

    A shard deviates from the mean shard size by at most two ranges and one row. Rows with equal keys stay together
    unless they overflow a range, so skewed keys do not unbalance the shards. Duplicate rows each get their own slot
    and are also split up if necessary. Null keys and ids sort first, and a size that is null or below 1 counts as 1.
    With few or very large rows, some shards stay empty. Existing `shard` and `slot` columns are replaced, and empty
    input gives empty output.

    The samples and the broadcast shard assignments hold a few rows per range, regardless of table size.
    """
    if num_shards < 1 or not 1 <= num_shards * ranges_per_shard <= MAX_RANGES:
        raise ValueError(
            f"Shards times ranges per shard must be between 1 and {MAX_RANGES}."
        )
    sort_key = F.struct(
        key.alias("key"),
        row_id.alias("id"),
        F.monotonically_increasing_id().alias("serial"),
    )
    weight = F.greatest(size.cast("long"), F.lit(1))
    records, metrics = materialize_with_metrics(
        df.select(
            F.struct("*").alias("row"), sort_key.alias("place"), weight.alias("size")
        ),
        total=F.coalesce(F.sum("size"), F.lit(1)),
    )
    splitters, range_stats = _compute_balanced_ranges(
        materialize(records.drop("row")),
        metrics["total"] / (num_shards * ranges_per_shard),
    )
    sharded_df = _assign_ranges(records, splitters).join(
        F.broadcast(
            _assign_ranges_to_shards(range_stats, metrics["total"], num_shards)
        ),
        "range",
    )
    slot = (
        F.col("first_slot")
        + F.row_number().over(Window.partitionBy("range").orderBy("place"))
        - 1
    )
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    ]
    return sharded_df.select(*passthrough_cols, "shard", slot.alias("slot"))


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write documents to new `path/shard=<n>` partition directories, in files sorted by `slot`.

    The shard key is a hash of the text, which mixes sources evenly and keeps identical texts adjacent.
    """
    sharded_df = assign_shards(
        docs, num_shards, F.xxhash64("text"), F.col("doc_id"), document_size()
    )
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _compute_balanced_ranges(
    records: DataFrame, target_bytes: float
) -> tuple[DataFrame, DataFrame]:
    """Return one row of sorted `splitters` that leave no range oversized, and the `bytes` and `rows` per range."""
    is_oversized = F.col("bytes") - F.col("largest") > 2 * target_bytes
    splitters = materialize(_sample_splitters(records, target_bytes, depth=0))
    for depth in count(1):
        ranged_df = _assign_ranges(records, splitters)
        range_sizes = ranged_df.groupBy("range").agg(
            F.sum("size").alias("bytes"),
            F.count("*").alias("rows"),
            F.max("size").alias("largest"),
        )
        range_stats, metrics = materialize_with_metrics(
            range_sizes.withColumn("table", F.lit(0)), overfull=F.count_if(is_oversized)
        )
        if not metrics["overfull"]:
            return splitters, range_stats
        oversized_df = ranged_df.join(
            F.broadcast(range_stats.filter(is_oversized)), "range", "left_semi"
        )
        new_splitters = _sample_splitters(oversized_df, target_bytes, depth)
        splitters = materialize(
            new_splitters.select(
                F.sort_array(F.array_union("splitters", splitters.scalar()))
            )
        )


def _sample_splitters(records: DataFrame, target_bytes: float, depth: int) -> DataFrame:
    """Return one row with the sort keys that split `records` into ranges of about `target_bytes`.

    Depth 0 splits between keys, depth 1 also between ids, and greater depths also between duplicate rows.
    A large row is sampled several times, capped at the number of draws needed to make it a splitter.
    """
    serial = F.when(F.lit(depth >= 2), F.col("place.serial")).alias("serial")
    sort_key = F.struct(
        "place.key", F.when(F.lit(depth >= 1), F.col("place.id")).alias("id"), serial
    )
    uniform = F.xxhash64(F.lit(depth), "place.key", "place.id", serial) / 2.0**64 + 0.5
    draws_df = records.withColumn(
        "draws", F.floor(F.col("size") / target_bytes * SAMPLES_PER_RANGE + uniform)
    )
    capped_draws = (
        F.least(F.sum("draws"), F.lit(SAMPLES_PER_RANGE)).cast("int").alias("draws")
    )
    sample_df = (
        draws_df.filter(F.col("draws") > 0)
        .groupBy(sort_key.alias("place"))
        .agg(capped_draws)
    )
    sorted_samples = F.sort_array(
        F.flatten(F.collect_list(F.array_repeat("place", "draws")))
    )
    return sample_df.agg(
        F.filter(sorted_samples, lambda _, index: index % SAMPLES_PER_RANGE == 0).alias(
            "splitters"
        )
    )


def _assign_ranges(records: DataFrame, splitters: DataFrame) -> DataFrame:
    """Add `range`, the number of splitters less than or equal to `place`, using a bitwise binary search."""

    def search_step(acc: Column, bit: Column) -> Column:
        return F.when(
            F.try_element_at("splitters", acc + bit) <= F.col("place"), acc + bit
        ).otherwise(acc)

    range_index = F.aggregate(
        F.lit([1 << bit for bit in reversed(range(_RANGE_BITS))]), F.lit(0), search_step
    )
    # The column is referenced only once, so the optimizer inlines the subquery instead of adding the array to each row.
    ranged_df = records.withColumn("splitters", splitters.scalar()).withColumn(
        "range", F.coalesce(range_index, F.lit(0))
    )
    return ranged_df.drop("splitters")


def _assign_ranges_to_shards(
    range_stats: DataFrame, total_bytes: int, num_shards: int
) -> DataFrame:
    """Assign each range to the shard containing its byte midpoint, and compute its first slot in that shard."""
    midpoint = (
        _exclusive_running_sum("bytes", Window.partitionBy("table").orderBy("range"))
        + F.col("bytes") / 2
    )
    assignments = range_stats.withColumn(
        "shard",
        F.least(
            F.floor(midpoint / total_bytes * num_shards), F.lit(num_shards - 1)
        ).cast("int"),
    )
    first_slot = _exclusive_running_sum(
        "rows", Window.partitionBy("table", "shard").orderBy("range")
    )
    return assignments.select("range", "shard", first_slot.alias("first_slot"))


def _exclusive_running_sum(col_name: str, window: WindowSpec) -> Column:
    return F.sum(col_name).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col(col_name)
