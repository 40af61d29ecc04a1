"""Blocking for a Jaccard similarity join: group sets into families that no match crosses, then plan bounded searches.

Each set is hashed into more parts than a matching set can differ in, so matching sets have at least one identical part.
A family is a connected component of sets that share such parts. Families too large for one index are split by prefix
filtering: matching sets share one of their rarest shingles, unlike documents that only have a template or passage in
common. Families that are still too large are split into blocks.

`members` are distinct sets with `family`, `doc_id`, `digest`, `copies`, `n_shingles` and `shingles`. Within a `search`,
members flagged `asking` are the probe side and members flagged `indexed` are the build side.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidmetrics.llm.arrays import (
    to_list_array,
    hash_pairs,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from vidmetrics.llm.frames import map_chunks
from vidmetrics.operators.graphs import connected_components
from vidmetrics.operators.joins import materialize_join_side, lookup_join
from vidmetrics.scratch import materialize

# Approximate capacity of one index, in shingles or, for short documents, in documents.
BLOCK_SHINGLES = 500_000
BLOCK_DOCUMENTS = 500

# Maximum fraction of a set's parts that get a blocking key.
_KEYED_FRACTION = 0.75


def compute_blocking_keys(sets: list[np.ndarray], threshold: Fraction) -> pa.ListArray:
    """Compute blocking keys for sorted hash sets, such that any two sets meeting `threshold` share a key.

    A pair is compared using the part count of the smaller set, so each set is split at every granularity a smaller
    match could require. Matching sets differ in at most `max_diff` parts, so they agree on one of their `max_diff` + 1
    largest. The smaller parts, which unrelated texts could share by chance, need no key.
    """
    sizes = np.array([len(hashes) for hashes in sets])
    hashes = np.concatenate(sets)
    starts = lengths_to_offsets(sizes)[:-1]

    def max_diff(size: np.ndarray) -> np.ndarray:
        return (
            size * (threshold.denominator - threshold.numerator) // threshold.numerator
        )

    def part_bits(size: np.ndarray) -> np.ndarray:
        return np.ceil(np.log2((max_diff(size) + 1) / _KEYED_FRACTION)).astype(int)

    max_bits = part_bits(sizes)
    min_bits = part_bits(-(-sizes * threshold.numerator // threshold.denominator))
    row_arrays = [np.zeros(0, int)]
    key_arrays = [np.zeros(0, np.uint64)]
    for bits in range(1, max_bits.max() + 1):
        rows = np.flatnonzero(
            (min_bits <= bits) & (bits <= max_bits) & (max_diff(sizes) > 0)
        )
        row_hashes = hashes[concat_ranges(starts[rows], sizes[rows])]
        part_ids = lengths_to_segment_ids(sizes[rows]) << bits | (
            row_hashes >> np.uint64(64 - bits)
        ).astype(int)
        part_sizes = np.bincount(part_ids, minlength=len(rows) << bits)
        part_sums = np.diff(
            np.append(np.uint64(0), np.cumsum(row_hashes))[
                lengths_to_offsets(part_sizes)
            ]
        )
        key_counts = np.minimum(
            max_diff(sizes[rows]) + 1, int(_KEYED_FRACTION * 2**bits)
        )
        parts_by_size = np.argsort(
            -part_sizes.reshape(-1, 1 << bits), axis=1, kind="stable"
        )
        largest_parts = parts_by_size[np.arange(1 << bits) < key_counts[:, None]]
        row_arrays.append(np.repeat(rows, key_counts))
        key_arrays.append(
            hash_pairs(
                part_sums[lengths_to_segment_ids(key_counts) << bits | largest_parts],
                largest_parts | 1 << bits,
            )
        )
    key_rows = np.concatenate(row_arrays)
    keys_by_row = np.concatenate(key_arrays)[np.argsort(key_rows, kind="stable")]
    return to_list_array(
        keys_by_row.view(np.int64),
        lengths_to_offsets(np.bincount(key_rows, minlength=len(sets))),
    )


def assign_families(keyed_docs: DataFrame) -> DataFrame:
    """Assign each `doc_id` that shares any of its `keys` a `family`: the smallest id in its connected component."""
    # Sort so that a retried task picks the same first document for each key.
    sorted_docs = keyed_docs.select("doc_id", "keys").sortWithinPartitions(
        "doc_id", "keys"
    )
    salted_keys = map_chunks(sorted_docs, _salt_hot_keys, "key long, source long")
    edges = salted_keys.select(
        "source", F.min("source").over(Window.partitionBy("key")).alias("target")
    )
    components = connected_components(edges).toDF("doc_id", "family")
    return components.union(components.select("family", "family").distinct())


def find_oversized_families(members: DataFrame) -> DataFrame:
    """Return the families that need multiple `blocks`, with the size of their `smallest` set."""
    size_aggs = (
        _block_count(F.lit(True)).alias("blocks"),
        F.min("n_shingles").alias("smallest"),
    )
    return materialize_join_side(
        members.groupBy("family").agg(*size_aggs).filter(F.col("blocks") > 1)
    )


def split_oversized_families(
    members: DataFrame, oversized_families: DataFrame, threshold: Fraction
) -> DataFrame:
    """Regroup the members of `oversized_families` that may still have a match into new families, adding `oddity`.

    `oddity` holds a set's counts of rare and unique shingles. Shingles that occur in more sets than fit in a block
    cannot split a family, so they are not ranked. Sets with too few other shingles to fill their prefix stay together.
    """
    members = lookup_join(members, oversized_families, ["family"])
    postings = members.select("digest", F.explode("shingles").alias("shingle"))
    common_shingles = materialize_join_side(
        postings.groupBy("shingle")
        .count()
        .filter(F.col("count") > BLOCK_DOCUMENTS)
        .drop("count")
    )
    rare_postings = lookup_join(postings, common_shingles, ["shingle"], "left_anti")
    postings_by_digest = rare_postings.withColumn(
        "holders", F.count("*").over(Window.partitionBy("shingle"))
    ).groupBy("digest")
    shingles_by_frequency = F.sort_array(F.collect_list(F.struct("holders", "shingle")))
    rarity_counts = F.array(F.count("*"), F.count_if(F.col("holders") == 1))
    ranked_shingles = postings_by_digest.agg(
        shingles_by_frequency.alias("ranked"), rarity_counts.alias("oddity")
    )

    size, (numerator, denominator) = F.col("n_shingles"), threshold.as_integer_ratio()
    min_overlap = F.ceil(
        F.greatest(
            size * numerator / denominator,
            (size + F.col("smallest")) * numerator / (numerator + denominator),
        )
    )
    prefix_length = (size - min_overlap + 1).cast("int")
    prefix = F.slice(F.coalesce("ranked", F.array()), 1, prefix_length)
    keys = F.filter(prefix, lambda entry: entry["holders"] > 1)["shingle"].alias("keys")
    fallback_family = F.when(F.size(prefix) < prefix_length, F.col("family"))
    keyed_docs = materialize(
        members.join(ranked_shingles, "digest", "left").select(
            F.coalesce(fallback_family, "doc_id").alias("doc_id"),
            fallback_family.alias("stays_in"),
            "digest",
            "oddity",
            keys,
        )
    )
    regrouped = lookup_join(
        keyed_docs, assign_families(keyed_docs), ["doc_id"], "left"
    ).withColumn("family", F.nvl("family", "stays_in"))
    assignments = materialize_join_side(
        regrouped.select("digest", "family", "oddity").dropna(subset="family")
    )
    return members.drop(*oversized_families.columns).join(assignments, "digest")


def plan_family_searches(members: DataFrame) -> DataFrame:
    """Plan one search per family."""
    return _build_searches(members, F.lit(0), F.lit(0), F.lit(False))


def plan_hub_searches(members: DataFrame) -> DataFrame:
    """Plan one search per block. The family's `hub`, the member with the fewest rare shingles, is replicated to each."""
    hub_digest = F.min(F.struct("oddity", -F.col("n_shingles"), "digest"))[
        "digest"
    ].alias("typical")
    plans = materialize_join_side(
        members.groupBy("family").agg(
            _block_count(F.lit(True)).alias("blocks"), hub_digest
        )
    )
    with_hub_flag = lookup_join(members, plans, ["family"]).withColumn(
        "hub", F.col("digest") == F.col("typical")
    )
    num_blocks = F.col("blocks")
    block_ids = F.when(F.col("hub"), F.sequence(F.lit(0), num_blocks - 1)).otherwise(
        F.array(_assign_block(num_blocks))
    )
    return _build_searches(
        with_hub_flag.withColumn("block", F.explode(block_ids)),
        F.col("block"),
        F.col("block"),
        F.col("hub"),
    )


def plan_block_pair_searches(members: DataFrame, settled: Column) -> DataFrame:
    """Plan one search per pair of blocks in a family, skipping comparisons between `settled` members."""
    block_counts = (
        _block_count(~settled).alias("open_blocks"),
        _block_count(settled).alias("settled_blocks"),
    )
    open_blocks = F.col("open_blocks")
    settled_blocks = F.col("settled_blocks")
    plans = materialize_join_side(
        members.groupBy("family").agg(*block_counts).filter(open_blocks > 0)
    )
    block_id = F.when(settled, open_blocks + _assign_block(settled_blocks)).otherwise(
        _assign_block(open_blocks)
    )
    partner_ids = F.sequence(
        F.lit(0), open_blocks + F.when(settled, 0).otherwise(settled_blocks) - 1
    )
    paired = lookup_join(members, plans, ["family"]).withColumns(
        {"block": block_id, "partner": F.explode(partner_ids)}
    )
    return _build_searches(paired, F.col("block"), F.col("partner"), F.lit(False))


def _build_searches(
    members: DataFrame, block: Column, partner: Column, is_hub: Column
) -> DataFrame:
    return members.select(
        F.xxhash64("family", F.least(block, partner), F.greatest(block, partner)).alias(
            "search"
        ),
        (block <= partner).alias("indexed"),
        (block >= partner).alias("asking"),
        is_hub.alias("hub"),
        "doc_id",
        "digest",
        "copies",
        "shingles",
    )


def _block_count(condition: Column) -> Column:
    weight = F.least(
        F.greatest("n_shingles", F.lit(BLOCK_SHINGLES // BLOCK_DOCUMENTS)),
        F.lit(BLOCK_SHINGLES),
    )
    return F.ceil(F.sum(F.when(condition, weight).otherwise(0)) / BLOCK_SHINGLES)


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("digest"), num_blocks)


def _salt_hot_keys(chunk: pa.RecordBatch) -> dict:
    """Explode into (key, document) rows, salting hot keys to avoid skew.

    Only a key's first document in this chunk is emitted under the original key. If there are others, all of them,
    including the first, are emitted under a salted key derived from the first document's id.
    """
    keys = pc.list_flatten(chunk["keys"]).to_numpy()
    doc_ids = np.repeat(
        chunk["doc_id"].to_numpy(), pc.list_value_length(chunk["keys"]).to_numpy()
    )
    order = np.argsort(keys, kind="stable")
    keys, doc_ids = keys[order], doc_ids[order]
    bounds = run_offsets(keys)
    run_starts = bounds[:-1]
    doc_counts = np.diff(bounds)
    is_shared = np.repeat(doc_counts > 1, doc_counts)
    salted_pairs = np.unique(
        [
            mix64(np.repeat(doc_ids[run_starts], doc_counts)[is_shared]).view(np.int64),
            doc_ids[is_shared],
        ],
        axis=1,
    )
    return {
        "key": np.append(keys[run_starts], salted_pairs[0]),
        "source": np.append(doc_ids[run_starts], salted_pairs[1]),
    }
