"""Exact top-k search by inner product over an impact-ordered index (Anh and Moffat, score-at-a-time evaluation).

Vectors are partitioned into shards of bounded size, and each shard is indexed once and written to shared storage.
Queries are broadcast in blocks of bounded size, and Spark merges the per-shard results into each query's top k.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidmetrics.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from vidmetrics.llm.frames import map_partition_chunks
from vidmetrics.operators.windows import (
    first_per_group,
    running_sum,
    with_distributed_window,
    top_per_group,
)
from vidmetrics.scratch import materialize, materialize_with_metrics, new_scratch_path

IMPACT_LEVELS = 16
# Maximum pruning passes per query. Pruning stops early once at most RESCORE_FRACTION of a shard is left to rescore.
MAX_PROOF_ATTEMPTS = 8
RESCORE_FRACTION = 1 / 8

_MATCH_SCHEMA = "query_id long, vec_id long, rounded_score double, score long"
_MAX_FLOAT = sys.float_info.max
_BYTES_PER_VALUE = 8


def find_top_k_matches(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: int = 1024,
    shard_vectors: int = 8192,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Return the top `k` vectors for each query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs have `vec_id` and `embedding` columns. Each component x is quantised to floor(`scale` * x), and the
    score is the inner product of the quantised vectors. Ties are broken by the smaller id, and a query never matches
    its own id. A score that overflows 64 bits is returned as null and ranked by its nearest double. A broadcast block
    exceeds `block_bytes` by at most one query.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors, including empty
    ones, are zero-padded. Rows are deduplicated by id, keeping the smallest vector. Extra columns are ignored, and the
    result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = vectors.sparkSession
    indexes = _build_shard_indexes(_clean_vectors(vectors), scale, shard_vectors)
    query_bytes = (F.size("vector") + 1) * _BYTES_PER_VALUE
    sized_queries = with_distributed_window(
        _clean_vectors(queries), [], ["vec_id"], through=running_sum(query_bytes)
    )
    query_blocks, metrics = materialize_with_metrics(
        sized_queries.withColumn(
            "block", F.floor((F.col("through") - query_bytes) / block_bytes)
        ),
        last=F.max("block"),
    )
    results_path = new_scratch_path(spark, "matches")
    for block_id in range((metrics["last"] or 0) + 1):
        block = spark.sparkContext.broadcast(
            query_blocks.filter(F.col("block") == block_id)
            .select("vec_id", "vector")
            .toArrow()
        )
        matches = map_partition_chunks(
            indexes, partial(_search_shards, block, k, scale), _MATCH_SCHEMA
        )
        top_matches = top_per_group(
            matches,
            ["query_id"],
            [F.desc("rounded_score"), F.desc("score"), "vec_id"],
            k,
            "rank",
        )
        top_matches.select("query_id", "rank", "vec_id", "score").write.mode(
            "append"
        ).parquet(results_path)
        block.destroy()
    return spark.read.parquet(results_path)


@dataclass(frozen=True)
class ImpactIndex:
    """An inverted index over integer-valued vectors, with each dimension's postings segmented by quantised value.

    All fields are flat arrays. `components` holds the concatenated vectors, and `lengths`, `dimensions`, `lowest` and
    `highest` have one entry per segment.
    """

    ids: np.ndarray
    components: np.ndarray
    postings: np.ndarray
    lengths: np.ndarray
    dimensions: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    SCHEMA = (
        "ids array<long>, components array<double>, postings array<long>, lengths array<long>, dimensions array<long>,"
        " lowest array<double>, highest array<double>"
    )

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> ImpactIndex:
        rows, dimensions = np.nonzero(vectors)
        values = vectors[rows, dimensions]
        levels = values // (np.abs(values).max(initial=0) // IMPACT_LEVELS + 1)
        order = np.lexsort((levels, dimensions))
        offsets = run_offsets(dimensions[order], levels[order])
        segment_min_max = (
            ufunc.reduceat(values[order], offsets[:-1])
            for ufunc in (np.minimum, np.maximum)
        )
        return cls(
            ids,
            vectors.ravel(),
            rows[order],
            np.diff(offsets),
            dimensions[order[offsets[:-1]]],
            *segment_min_max,
        )

    @cached_property
    def vectors(self) -> np.ndarray:
        return self.components.reshape(len(self.ids), -1)

    def search(
        self, query: np.ndarray, k: int, excluded_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the top `k` vectors."""
        num_dims = self.vectors.shape[1]
        query = np.append(query, np.zeros(num_dims))[:num_dims]
        candidates = self.possible_members(
            query, k, np.flatnonzero(self.ids != excluded_id)
        )
        candidates = candidates[np.argsort(self.ids[candidates])]
        scores = _compute_exact_scores(self.vectors[candidates], query)
        top_indices = np.argsort(-scores, kind="stable")[:k]
        return self.ids[candidates[top_indices]], scores[top_indices]

    def possible_members(
        self, query: np.ndarray, k: int, rows: np.ndarray
    ) -> np.ndarray:
        """Prune `rows` to the candidates that could still be in the top `k`.

        Segments are accumulated in descending order of absolute impact. Impacts are rounded up, and no unread posting
        can add more than the largest remaining impact, which gives an upper bound on each score. The full scores of
        the current top `k` give a lower bound on the kth best score.
        """
        weights = query[self.dimensions].astype(float)
        with np.errstate(over="ignore"):
            impacts = np.maximum(weights * self.lowest, weights * self.highest)
            tolerance = 1e-12 * (
                np.abs(weights) @ np.maximum(-self.lowest, self.highest)
            )
        if len(rows) <= k or math.isinf(tolerance):
            return rows
        order = np.argsort(-np.abs(impacts))[: np.count_nonzero(impacts)]
        impacts = impacts[order]
        starts = lengths_to_offsets(self.lengths)[order]
        lengths = self.lengths[order]
        partial_scores = np.zeros(len(self.ids))
        unread_counts = np.minimum(self._posting_counts, np.count_nonzero(query))
        posting_offsets = lengths_to_offsets(lengths)
        for start, end in pairwise(
            run_offsets(
                posting_offsets[:-1] * MAX_PROOF_ATTEMPTS // max(posting_offsets[-1], 1)
            )
        ):
            postings = self.postings[
                concat_ranges(starts[start:end], lengths[start:end])
            ]
            partial_scores += np.bincount(
                postings,
                np.repeat(impacts[start:end], lengths[start:end]),
                len(partial_scores),
            )
            unread_counts -= np.bincount(postings, minlength=len(partial_scores))
            top_rows = rows[np.argpartition(partial_scores[rows], -k)[-k:]]
            upper_bounds = (
                partial_scores[rows]
                + unread_counts[rows] * impacts[end:].max(initial=0)
                + tolerance
            )
            rows = rows[upper_bounds >= (self.vectors[top_rows] @ query).min()]
            if len(rows) <= max(k, RESCORE_FRACTION * len(partial_scores)):
                break
        return rows

    @cached_property
    def _posting_counts(self) -> np.ndarray:
        return np.count_nonzero(self.vectors, axis=1)


def _compute_exact_scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute integer inner products, using doubles when they are exact and arbitrary-precision integers otherwise."""
    with np.errstate(over="ignore"):
        if (np.abs(vectors) @ np.abs(query)).max(initial=0) < 2.0**53:
            return (vectors @ query).astype(np.int64)
    to_python_ints = np.frompyfunc(int, 1, 1)
    return to_python_ints(vectors) @ to_python_ints(query)


def _clean_vectors(rows: DataFrame) -> DataFrame:
    typed_df = rows.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    # Null and NaN both fail this comparison.
    is_finite = F.forall("vector", lambda component: F.abs(component) <= _MAX_FLOAT)
    return first_per_group(
        typed_df.filter(F.col("vec_id").isNotNull() & is_finite), ["vec_id"], ["vector"]
    )


def _build_shard_indexes(
    vectors: DataFrame, scale: int, shard_vectors: int
) -> DataFrame:
    """Build and materialize one `ImpactIndex` per partition."""
    materialized_df, metrics = materialize_with_metrics(vectors, size=F.count("*"))
    num_shards = max(math.ceil(metrics["size"] / shard_vectors), 1)
    return materialize(
        map_partition_chunks(
            materialized_df.repartition(num_shards),
            partial(_index_shard, scale),
            ImpactIndex.SCHEMA,
        )
    )


def _index_shard(scale: int, chunks: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    if chunks := list(chunks):
        ids, lengths, values = _quantise_vectors(pa.Table.from_batches(chunks), scale)
        matrix = np.zeros((len(ids), lengths.max()))
        matrix[np.arange(lengths.max()) < lengths[:, None]] = values
        yield {
            name: to_list_array(array, [0, len(array)])
            for name, array in vars(ImpactIndex.build(ids, matrix)).items()
        }


def _search_shards(
    block: Broadcast, k: int, scale: int, chunks: Iterable[pa.RecordBatch]
) -> Iterator[dict]:
    query_ids, lengths, values = _quantise_vectors(block.value, scale)
    for shard in (row for chunk in chunks for row in chunk.to_struct_array()):
        index = ImpactIndex(
            *(shard[field.name].values.to_numpy() for field in fields(ImpactIndex))
        )
        match_query_ids, match_vec_ids, scores = [], [], []
        for query_id, (start, end) in zip(
            query_ids.tolist(), pairwise(lengths_to_offsets(lengths))
        ):
            top_ids, top_scores = index.search(values[start:end], k, query_id)
            match_query_ids += [query_id] * len(top_ids)
            match_vec_ids += top_ids.tolist()
            scores += top_scores.tolist()
        yield {
            "query_id": match_query_ids,
            "vec_id": match_vec_ids,
            "rounded_score": [
                float(min(max(score, -_MAX_FLOAT), _MAX_FLOAT)) for score in scores
            ],
            "score": [score if -(2**63) <= score < 2**63 else None for score in scores],
        }


def _quantise_vectors(
    table: pa.Table, scale: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ids, the vector lengths and the flattened, quantised components."""
    with np.errstate(over="ignore"):
        values = np.floor(pc.list_flatten(table["vector"]).to_numpy() * scale).clip(
            -_MAX_FLOAT, _MAX_FLOAT
        )
    return (
        table["vec_id"].to_numpy(),
        pc.list_value_length(table["vector"]).to_numpy(),
        values,
    )
