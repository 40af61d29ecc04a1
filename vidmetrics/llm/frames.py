"""Helpers for running NumPy and Arrow code in Spark tasks, in chunks of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vidmetrics.llm.arrays import run_offsets

# Takes a record batch and returns the output columns, keyed by name.
ChunkKernel = Callable[[pa.RecordBatch], Mapping[str, Any]]
# Takes a partition's chunks in order and yields zero or more batches of output columns.
PartitionScan = Callable[[Iterable[pa.RecordBatch]], Iterable[Mapping[str, Any]]]

CHUNK_BYTES = 2 << 20


def map_chunks(rows: DataFrame, kernel: ChunkKernel, schema: str) -> DataFrame:
    """Apply `kernel` to each chunk of `rows`."""
    return map_partition_chunks(rows, partial(map, kernel), schema)


def map_partition_chunks(
    rows: DataFrame, scan: PartitionScan, schema: str
) -> DataFrame:
    """Apply `scan` to the chunks of each partition of `rows`."""
    arrow_schema = _ddl_to_arrow_schema(schema)
    return rows.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema)
            for columns in scan(_split_batches(batches))
        ),
        schema,
    )


def map_groups(
    rows: DataFrame, key: str, kernel: ChunkKernel, schema: str
) -> DataFrame:
    """Like `map_chunks`, but rows with the same `key` are contiguous within one chunk. Group sizes must be bounded.

    Each chunk contains many groups, which is far cheaper than one call per group when groups have two or three rows.
    """
    grouped = rows.repartition(key).sortWithinPartitions(key)
    return map_partition_chunks(
        grouped,
        lambda chunks: map(kernel, _align_chunks_to_groups(chunks, key)),
        schema,
    )


def add_columns(
    rows: DataFrame,
    kernel: ChunkKernel,
    schema: str,
    *,
    chunk_bytes: int = CHUNK_BYTES,
    **inputs: Column,
) -> DataFrame:
    """Add the columns computed by `kernel`, which returns one row per input row. Only `inputs` are sent to Python."""
    arrow_schema = _ddl_to_arrow_schema(schema)

    def apply_kernel(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in _split_batches(
            map(pa.RecordBatch.from_struct_array, arrays), chunk_bytes
        ):
            yield _to_record_batch(kernel(chunk), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic, or Spark would evaluate it a second time for a filter on its result.
    kernel_udf = F.arrow_udf(
        apply_kernel, StructType.fromDDL(schema)
    ).asNondeterministic()
    return add_struct_fields(
        rows,
        kernel_udf(F.struct(*(value.alias(name) for name, value in inputs.items()))),
    )


def add_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as top-level columns, replacing any existing columns with the same names."""
    temp_col = unique_column_name(rows, "added")
    with_struct = rows.withColumn(temp_col, struct)
    field_names = with_struct.schema[temp_col].dataType.names
    return with_struct.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `rows`."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def valid_utf8_text() -> Column:
    """Return the `text` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string"))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(
    columns: Mapping[str, Any], arrow_schema: pa.Schema
) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(dict(columns), arrow_schema)


def _split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks that exceed `chunk_bytes` by at most one row."""
    for batch in batches:
        row_bytes = sum(map(_estimate_value_bytes, batch.columns))
        for start, end in pairwise(
            run_offsets((np.cumsum(row_bytes) - row_bytes) // chunk_bytes)
        ):
            yield batch.slice(start, end - start)
    # The Python worker is reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def _estimate_value_bytes(column: pa.Array) -> np.ndarray:
    if column.type in (pa.string(), pa.large_string(), pa.binary(), pa.large_binary()):
        return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64) + 8
    if pa.types.is_list(column.type):
        return (
            pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64) * 8
            + 8
        )
    return np.full(len(column), 8)


def _align_chunks_to_groups(
    chunks: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Realign chunk boundaries so that no group spans two chunks. The input must be sorted by `key`."""
    buffered: list[pa.RecordBatch] = []
    for chunk in chunks:
        last_group_start = run_offsets(chunk[key].to_numpy())[-2]
        if last_group_start or (buffered and buffered[0][key][0] != chunk[key][0]):
            yield pa.concat_batches([*buffered, chunk.slice(0, last_group_start)])
            buffered = []
        buffered.append(chunk.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)
