"""Exact, skew-tolerant window calculations over groups of any size.

A standard window sends each group to a single task, which fails when one channel has a third of all videos.
These operators avoid that: `top_per_group` limits groups before the shuffle, and `with_distributed_window`
range-partitions them into ordered slices and combines partial aggregates across slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidmetrics.scratch import materialize_with_metrics

Ordering = Sequence[Column | str]


def top_per_group(
    rows: DataFrame, group: Sequence[str], order: Ordering, limit: int, rank_column: str
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in `rank_column`.

    Spark also applies the limit in each map task, so a skewed group shuffles at most `limit` rows per task.
    """
    ranked = rows.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    )
    return ranked.filter(F.col(rank_column) <= limit)


def first_per_group(
    rows: DataFrame, group: Sequence[str], order: Ordering
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(rows, group, order, 1, "_rank").drop("_rank")


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the values of `keys` that occur in more than one row. No other input columns are shuffled."""
    return rows.groupBy(*keys).count().filter(F.col("count") > 1).select(*keys)


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate from a group's first row to `frame_end`, with a function to combine partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    frame_end: int


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


def running_sum(value: Column | str) -> WindowAggregate:
    return WindowAggregate(value, F.sum, _null_safe_add, Window.currentRow)


def group_sum(value: Column | str) -> WindowAggregate:
    return WindowAggregate(value, F.sum, _null_safe_add, Window.unboundedFollowing)


def running_min(value: Column | str) -> WindowAggregate:
    return WindowAggregate(value, F.min, F.least, Window.currentRow)


def max_before(value: Column | str) -> WindowAggregate:
    """Return the maximum over all preceding rows. For the ordering column, this is the previous row's value."""
    return WindowAggregate(value, F.max, F.greatest, -1)


def row_position() -> WindowAggregate:
    """Return the 1-based row number within the group."""
    return running_sum(F.lit(1))


def group_size() -> WindowAggregate:
    return group_sum(F.lit(1))


def with_distributed_window(
    rows: DataFrame,
    group: Sequence[str],
    order: Ordering,
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Add one column per window aggregate, partitioned by `group` (all rows if empty) and ordered by `order`.

    Rows are range-partitioned by group and order, so slices are evenly sized regardless of skew, provided
    that `order` has no long runs of ties. `rows` is materialized eagerly.
    """
    sliced, num_slices = _range_partition_into_slices(rows, [*group, *order])
    keys = ["_all", *group]
    slice_window = Window.partitionBy(*group, "_slice").orderBy(*order)
    # Use one task per slice, since hash partitioning can assign several slices to the same task. Spark plans
    # a single partition differently, so use at least two to give small inputs the same plan as large ones.
    partial_results = sliced.repartitionById(max(num_slices, 2), "_slice").withColumns(
        {
            name: spec.aggregate(spec.value).over(
                slice_window.rowsBetween(Window.unboundedPreceding, spec.frame_end)
            )
            for name, spec in aggregates.items()
        }
    )
    # Safe to broadcast: only a slice's first and last groups can span slices, so there are at most two rows per slice.
    offsets = F.broadcast(_compute_slice_offsets(sliced, keys, aggregates))
    joined = partial_results.join(
        offsets, F.struct(*keys, "_slice") == F.col("_part"), "left"
    )
    result_columns = [
        spec.combine(F.col(name), F.col(f"_carried.{name}")).alias(name)
        for name, spec in aggregates.items()
    ]
    return joined.select(*rows.columns, *result_columns)


def _range_partition_into_slices(
    rows: DataFrame, order: Ordering
) -> tuple[DataFrame, int]:
    """Range-partition `rows`, adding the partition ID as `_slice` and a constant key `_all` for ungrouped windows.

    Returns the rows and the number of slices. Sampling the range bounds recomputes only the last stage of `rows`.
    The checkpoint ensures that all consumers see the same slices, even after an executor is lost.
    """
    partitioned = rows.repartitionByRange(*order)
    with_slice_ids = partitioned.withColumns(
        {"_slice": F.spark_partition_id(), "_all": F.lit(True)}
    )
    sliced, metrics = materialize_with_metrics(
        with_slice_ids, last=F.coalesce(F.max("_slice"), F.lit(0))
    )
    return sliced, metrics["last"] + 1


def _compute_slice_offsets(
    sliced: DataFrame, keys: list[str], aggregates: dict[str, WindowAggregate]
) -> DataFrame:
    """For each slice of a multi-slice group, compute what the group's other slices contribute to each aggregate."""
    subtotals = sliced.groupBy(*keys, "_slice").agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items())
    )
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_slices = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def compute_offset(name: str, spec: WindowAggregate) -> Column:
        if spec.frame_end == Window.unboundedFollowing:
            return _null_safe_add(F.sum(name).over(all_slices), -F.col(name))
        return spec.aggregate(name).over(preceding_slices)

    offsets = subtotals.select(
        F.struct(*keys, "_slice").alias("_part"),
        F.struct(
            *(
                compute_offset(name, spec).alias(name)
                for name, spec in aggregates.items()
            )
        ).alias("_carried"),
        F.count("*").over(all_slices).alias("_parts"),
    )
    return offsets.filter(F.col("_parts") > 1)


def exact_median(value_column: str, position_column: str, size_column: str) -> Column:
    """Return an aggregate for the exact median, given each row's 1-based position by value and its group size.

    Spark's built-in `median` buffers all of a group's values in a single task's memory.
    """
    return F.avg(
        F.when(
            (2 * F.col(position_column) - F.col(size_column)).between(0, 2),
            F.col(value_column),
        )
    )


def compute_percentile_ranks(
    rows: DataFrame, group: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """For each distinct value in a group, return the fraction of the group's rows at or below it (`cume_dist`).

    Equal values are pre-aggregated, so long runs of ties do not cause skew.
    """
    histogram = rows.groupBy(*group, value_column).count()
    cumulative_counts = with_distributed_window(
        histogram,
        group,
        [value_column],
        at_most=running_sum("count"),
        size=group_sum("count"),
    )
    return cumulative_counts.select(
        *group, value_column, (F.col("at_most") / F.col("size")).alias(output_column)
    )
