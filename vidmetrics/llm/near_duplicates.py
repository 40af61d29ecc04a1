"""Near-duplicate detection using HyperMinHash sketches, with exact verification on full shingle sets.

Documents with identical shingle sets are deduplicated first. The rest are bucketed by LSH band. Candidate
pairs are never materialized: documents are compared in groups of bounded size, first by estimated and then by
exact similarity, and each group emits only a spanning forest of its edges. There are two passes:

1. Each document is grouped with the minimum id of each of its buckets. This connects a cluster of
   near-duplicates of any size in time linear in that size.
2. Buckets that still contain multiple components are split into blocks, and every pair of blocks that could
   contain a new edge forms a group. This ensures that every pair sharing a bucket is covered.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidmetrics.llm.arrays import (
    hash_windows,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_offsets,
    sorted_distinct,
)
from vidmetrics.llm.frames import (
    select_id_and_text,
    map_chunks,
    map_groups,
    unique_column_name,
)
from vidmetrics.llm.hyperminhash import (
    NUM_BUCKETS,
    Banding,
    estimate_similarity,
    may_reach_threshold,
    compute_sketches,
)
from vidmetrics.llm.words import Words
from vidmetrics.operators.graphs import connected_components
from vidmetrics.operators.joins import materialize_join_side, lookup_join
from vidmetrics.operators.windows import first_per_group, top_per_group
from vidmetrics.scratch import materialize

# Target block size in shingles, or in documents when the documents are short.
BLOCK_SHINGLES = 256_000
BLOCK_DOCUMENTS = 256

_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, registers binary"
_MATRIX_COLUMNS = 4096
_POOLING_FRACTION = 0.25


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold and shingle size (in words) that define a near-duplicate pair.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased.
    """

    threshold: float = 0.75
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and a shingle needs a word."
            )

    @property
    def banding(self) -> Banding:
        return Banding.for_threshold(self.threshold)

    def reached(
        self, intersection: np.ndarray | Column, union: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Check the threshold using integer arithmetic, so that a pair exactly at the threshold matches."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return intersection * ratio.denominator >= union * ratio.numerator


def near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the minimum id in the connected component) and `kept` per row.

    There are no false positives. A pair exactly at the threshold is missed with probability below one in a million.

    A text shorter than the shingle size counts as one shingle. Null or blank texts have no shingles and never match.
    Long texts are not truncated. Rows sharing an id are treated as one document that can match on any of their
    texts, and all of them are returned. Rows with a null id are not compared: they get a null component and are
    kept. Empty input produces empty output.
    """
    texts = select_id_and_text(docs)
    sketches = materialize(
        map_chunks(texts, partial(_sketch_texts, similarity), _SKETCH_SCHEMA)
    )
    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    unique_sketches = materialize(
        first_per_group(valid_sketches, ["digest"], ["doc_id"])
    )
    exact_edges = lookup_join(
        valid_sketches.select("digest", F.col("doc_id").alias("source")),
        unique_sketches.select("digest", F.col("doc_id").alias("target")),
        ["digest"],
    )
    edges = _find_links(unique_sketches, texts, similarity).unionByName(
        exact_edges.drop("digest")
    )
    return _with_component(
        sketches.select("doc_id", "n_shingles"), connected_components(edges)
    ).select(
        "doc_id",
        "n_shingles",
        F.col("component").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("component")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `near_duplicates` keeps. For a repeated id, keep the row whose text sorts first."""
    id_counts = near_duplicates(docs, similarity).groupBy("doc_id", "kept").count()
    duplicate_ids = materialize(id_counts.filter(~F.col("kept") | (F.col("count") > 1)))
    right_id_col = unique_column_name(docs, "id")
    rank_col = unique_column_name(docs, "rank")
    right_id = F.col("doc_id").alias(right_id_col)
    join_condition = F.col("doc_id") == F.col(right_id_col)
    repeated_rows = docs.join(
        materialize_join_side(duplicate_ids.filter("kept").select(right_id)),
        join_condition,
        "left_semi",
    )
    first_rows = top_per_group(
        repeated_rows, ["doc_id"], [F.col("text").asc_nulls_last()], 1, rank_col
    ).drop(rank_col)
    return docs.join(
        materialize_join_side(duplicate_ids.select(right_id)),
        join_condition,
        "left_anti",
    ).union(first_rows)


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = Words.split(pc.ascii_lower(texts))
    padded, starts, counts = _lay_out_shingles(words, words.hashes(), shingle_words)
    hashes = hash_windows(padded, shingle_words)[starts]
    return [
        sorted_distinct(hashes[start:end])
        for start, end in pairwise(lengths_to_offsets(counts))
    ]


def _find_links(
    unique_sketches: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `source`-`target` edges that span the components of documents with distinct shingle sets."""
    candidates = materialize(
        _find_lsh_candidates(unique_sketches, similarity).join(
            unique_sketches.drop("digest"), "doc_id"
        )
    )
    candidate_texts = materialize(
        texts.join(
            materialize_join_side(candidates.select("doc_id")), "doc_id", "left_semi"
        ).distinct()
    )

    def find_group_edges(groups: DataFrame) -> DataFrame:
        with_sketches = lookup_join(
            groups, candidates.select("doc_id", "n_shingles", "registers"), ["doc_id"]
        )
        filtered = map_groups(
            with_sketches,
            "group",
            partial(_filter_candidates, similarity),
            "group long, doc_id long",
        )
        with_texts = lookup_join(filtered, candidate_texts, ["doc_id"])
        return map_groups(
            with_texts,
            "group",
            partial(_verify_candidates, similarity),
            "source long, target long",
        )

    initial_components = connected_components(
        find_group_edges(_group_by_leader(candidates))
    )
    unresolved_members = materialize(
        _find_multi_component_buckets(_with_component(candidates, initial_components))
    )
    cross_component_edges = find_group_edges(
        _build_cross_component_groups(unresolved_members)
    )
    return cross_component_edges.union(initial_components.select("node", "component"))


def _find_lsh_candidates(
    unique_sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return documents with enough shared `buckets` to match, along with those buckets' minimum ids (`leaders`)."""
    # Skip sets so small that even one extra shingle would put the similarity below the threshold.
    large_enough = unique_sketches.filter(
        similarity.reached(F.col("n_shingles"), F.col("n_shingles") + 1)
    )
    doc_buckets = map_chunks(
        large_enough.select("doc_id", "registers"),
        partial(_compute_band_buckets, similarity.banding),
        "bucket long, doc_id long",
    )
    bucket_stats = doc_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("members")
    )
    collisions_by_doc = lookup_join(
        doc_buckets, bucket_stats.filter(F.col("members") > 1), ["bucket"]
    ).groupBy("doc_id")
    candidates = collisions_by_doc.agg(
        F.collect_set("bucket").alias("buckets"),
        F.collect_set("leader").alias("leaders"),
    )
    return candidates.filter(F.size("buckets") >= similarity.banding.least_shared)


def _group_by_leader(candidates: DataFrame) -> DataFrame:
    """Split documents with the same minimum leader into blocks, adding all their leaders to connect the blocks."""
    members = F.array_union("leaders", F.array("doc_id"))
    neighborhoods = candidates.select(
        "doc_id",
        F.array_min("leaders").alias("leader"),
        members.alias("members"),
        (_document_weight() * F.size(members)).alias("weight"),
    )
    block_counts = neighborhoods.groupBy("leader").agg(
        _block_count(F.sum("weight")).alias("blocks")
    )
    groups = lookup_join(neighborhoods, block_counts, ["leader"]).select(
        F.xxhash64("leader", _assign_block("blocks")).alias("group"),
        F.explode("members").alias("doc_id"),
    )
    return groups.distinct().withColumns(
        {"component": F.col("doc_id"), "band": F.lit(0)}
    )


def _find_multi_component_buckets(candidates: DataFrame) -> DataFrame:
    """Return the members of each bucket that contains multiple components.

    A cluster collides with the same similar documents in nearly every band. To compare them only once, buckets in
    which the same component has a large share of the weight are merged under a single band-0 key.
    """
    members = candidates.select(
        "doc_id",
        "component",
        _document_weight().alias("weight"),
        F.explode("buckets").alias("bucket"),
    )
    multi_component = lookup_join(
        members, _compute_bucket_stats(members).filter(F.col("outer") > 0), ["bucket"]
    )
    should_pool = F.col("inner") >= _POOLING_FRACTION * (
        F.col("inner") + F.col("outer")
    )
    bucket = F.when(
        should_pool, F.xxhash64("largest").bitwiseAND(-NUM_BUCKETS)
    ).otherwise(F.col("bucket"))
    return (
        multi_component.withColumn("bucket", bucket).select(*members.columns).distinct()
    )


def _compute_bucket_stats(members: DataFrame) -> DataFrame:
    """Return each bucket's `largest` component and the total weight inside (`inner`) and outside (`outer`) it."""
    component_weights = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    return component_weights.groupBy("bucket").agg(
        F.max(F.struct("weight", "component"))["component"].alias("largest"),
        F.max("weight").alias("inner"),
        (F.sum("weight") - F.max("weight")).alias("outer"),
    )


def _build_cross_component_groups(members: DataFrame) -> DataFrame:
    """Build a group for each pair of blocks in a bucket, skipping pairs entirely within its largest component."""
    block_counts = {
        f"{side}_blocks": _block_count(F.col(side)) for side in ("inner", "outer")
    }
    in_largest = F.col("component") == F.col("largest")
    outer_blocks = F.col("outer_blocks")
    block = F.when(in_largest, outer_blocks + _assign_block("inner_blocks")).otherwise(
        _assign_block("outer_blocks")
    )
    num_partners = F.when(in_largest, outer_blocks).otherwise(
        outer_blocks + F.col("inner_blocks")
    )
    block_pairs = lookup_join(
        members, _compute_bucket_stats(members).withColumns(block_counts), ["bucket"]
    ).withColumns(
        {"block": block, "partner": F.explode(F.sequence(F.lit(0), num_partners - 1))}
    )
    return block_pairs.filter(F.col("block") != F.col("partner")).select(
        F.xxhash64(
            "bucket", F.least("block", "partner"), F.greatest("block", "partner")
        ).alias("group"),
        "doc_id",
        "component",
        F.pmod("bucket", F.lit(NUM_BUCKETS)).alias("band"),
    )


def _document_weight() -> Column:
    return F.least(
        F.greatest("n_shingles", F.lit(BLOCK_SHINGLES // BLOCK_DOCUMENTS)),
        F.lit(BLOCK_SHINGLES),
    )


def _block_count(weight: Column) -> Column:
    return F.ceil(weight / BLOCK_SHINGLES)


def _assign_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(block_count_col))


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _lay_out_shingles(
    words: Words, values: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-word `values` zero-padded after each text, the shingle start indices, and shingle counts per text."""
    lengths = words.lengths
    text_starts = words.offsets[:-1] + width * np.arange(len(lengths))
    padded = np.zeros(len(values) + width * len(lengths), values.dtype)
    padded[concat_ranges(text_starts, lengths)] = values
    counts = np.maximum(lengths - width + 1, lengths > 0)
    return padded, concat_ranges(text_starts, counts), counts


def _sketch_texts(similarity: SimilarityConfig, chunk: pa.RecordBatch) -> dict:
    shingle_sets = compute_shingle_sets(chunk["text"], similarity.shingle_words)
    return {
        "doc_id": chunk["doc_id"],
        "n_shingles": [len(hashes) for hashes in shingle_sets],
        "digest": [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets],
        "registers": [sketch.tobytes() for sketch in compute_sketches(shingle_sets)],
    }


def _decode_registers(chunk: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(
        b"".join(chunk["registers"].to_numpy(zero_copy_only=False)), np.uint16
    ).reshape(-1, NUM_BUCKETS)


def _compute_band_buckets(banding: Banding, chunk: pa.RecordBatch) -> dict:
    keys = banding.keys(_decode_registers(chunk))
    return {
        "bucket": keys.ravel(),
        "doc_id": np.repeat(chunk["doc_id"].to_numpy(), keys.shape[1]),
    }


def _filter_candidates(similarity: SimilarityConfig, chunk: pa.RecordBatch) -> dict:
    """Keep group members that may match a member of another component, based on set size and estimated similarity."""
    registers = _decode_registers(chunk)
    keys = similarity.banding.keys(registers)
    groups, sizes, components, bands = (
        chunk[name].to_numpy() for name in ("group", "n_shingles", "component", "band")
    )
    is_candidate = np.zeros(len(chunk), bool)
    for start, end in pairwise(run_offsets(groups)):
        group_components = components[start:end]
        # Skip the median component (likely the largest): every cross-component pair has a row outside it.
        for row in start + np.flatnonzero(
            group_components != np.sort(group_components)[len(group_components) // 2]
        ):
            others = start + np.flatnonzero(group_components != components[row])
            # Compare a pair that collides in several bands only in the first of them.
            others = others[
                ~(keys[others, : bands[row]] == keys[row, : bands[row]]).any(axis=1)
            ]
            if not len(others):
                continue
            size, other_sizes = sizes[row], sizes[others]
            estimates = estimate_similarity(
                registers[row], size, registers[others], other_sizes
            )
            passes_size_filter = similarity.reached(
                np.minimum(other_sizes, size), np.maximum(other_sizes, size)
            )
            matches = others[
                passes_size_filter
                & may_reach_threshold(similarity.threshold, *estimates)
            ]
            is_candidate[matches] = True
            is_candidate[row] |= len(matches) > 0
    return {
        "group": groups[is_candidate],
        "doc_id": chunk["doc_id"].filter(is_candidate),
    }


def _verify_candidates(similarity: SimilarityConfig, chunk: pa.RecordBatch) -> dict:
    """Emit an edge from each member to the minimum id reachable within its group, using exact Jaccard similarity."""
    shingles, counts = _assign_shingle_ids(chunk["text"], similarity.shingle_words)
    offsets = lengths_to_offsets(counts)
    ids = chunk["doc_id"].to_numpy()
    min_ids = ids.copy()
    for start, end in pairwise(run_offsets(chunk["group"].to_numpy())):
        intersections, sizes = _count_intersections(
            shingles[offsets[start] : offsets[end]], counts[start:end]
        )
        adjacency = (intersections > 0) & similarity.reached(
            intersections, sizes[:, None] + sizes - intersections
        )
        labels = min_ids[start:end]
        while (
            (new_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
            < labels
        ).any():
            np.minimum(labels, new_labels, out=labels)
    return {"source": ids[min_ids != ids], "target": min_ids[min_ids != ids]}


def _assign_shingle_ids(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return collision-free integer ids for the texts' shingles, and the shingle count of each text."""
    words = Words.split(pc.ascii_lower(texts))
    padded, starts, counts = _lay_out_shingles(
        words, words.codes.astype(np.int64) + 1, width
    )
    shingle_ids = padded[starts]
    for offset in range(1, width):
        packed = pa.array(shingle_ids << 32 | padded[starts + offset])
        shingle_ids = packed.dictionary_encode().indices.to_numpy().astype(np.int64)
    return shingle_ids, counts


def _count_intersections(
    shingles: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise intersection sizes of a group's shingle sets, and the size of each set."""
    num_texts = len(counts)
    shingle_ids, rows = np.divmod(
        sorted_distinct(shingles * num_texts + lengths_to_segment_ids(counts)),
        num_texts,
    )
    sizes = np.bincount(rows, minlength=num_texts)
    doc_freqs = np.diff(run_offsets(shingle_ids))
    rows = rows[np.repeat(doc_freqs > 1, doc_freqs)]
    columns = lengths_to_segment_ids(doc_freqs[doc_freqs > 1])
    intersections = np.zeros((num_texts, num_texts), np.int64)
    for start, end in pairwise(run_offsets(columns // _MATRIX_COLUMNS)):
        local_columns = columns[start:end] - columns[start]
        incidence = np.zeros((num_texts, local_columns[-1] + 1), np.float32)
        incidence[rows[start:end], local_columns] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections, sizes
