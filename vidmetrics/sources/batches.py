"""Split staged snapshot rows into numbered batches in a single pass."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidmetrics.files import Location
from vidmetrics.scratch import new_scratch_path

BATCH_NO = "batch_no"


class Batches(Mapping[int, DataFrame]):
    """Mapping of `batch_no` to its rows in `staged`, in ascending order. A null `batch_no` is treated as 0.

    The rows are written to the shared scratch directory, partitioned by batch. Reading all batches therefore takes
    one scan instead of one per batch, and later source changes have no effect. Large batches span multiple tasks.
    """

    def __init__(self, staged: DataFrame):
        spark = staged.sparkSession
        numbered = staged.withColumn(BATCH_NO, F.zeroifnull(BATCH_NO))
        self._root = Location(spark, new_scratch_path(spark, "batches"))
        self._schema = numbered.schema
        numbered.hint("rebalance", BATCH_NO).write.partitionBy(BATCH_NO).parquet(
            self._root.uri
        )

    def __getitem__(self, number: int) -> DataFrame:
        batch_dir = self._root / f"{BATCH_NO}={number}"
        if not batch_dir.exists():
            raise KeyError(number)
        reader = self._root.spark.read.schema(self._schema).option(
            "basePath", self._root.uri
        )
        return reader.parquet(batch_dir.uri).select(*self._schema.names)

    def __iter__(self) -> Iterator[int]:
        return iter(
            sorted(
                int(name.partition("=")[2]) for name in self._root.visible_children()
            )
        )

    def __len__(self) -> int:
        return len(self._root.visible_children())
