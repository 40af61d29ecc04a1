"""Exact self-join of documents on the Jaccard similarity of their word n-grams.

A link (a pair at or above the threshold) requires a minimum overlap, so each document's links are found with a
T-occurrence query over the posting lists of its shingles (`divide_skip`). A corpus-wide index would be several times
the size of the corpus, so identical shingle sets are deduplicated and the rest are partitioned into blocking groups
(`families`). No link crosses families, so each one is indexed separately.

Pairs are never materialized. Each task returns per-document link counts and a spanning forest of the links.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidmetrics.llm.arrays import to_list_array, lengths_to_offsets, run_offsets
from vidmetrics.llm.divide_skip import InvertedIndex
from vidmetrics.llm.families import (
    plan_block_pair_searches,
    plan_hub_searches,
    find_oversized_families,
    split_oversized_families,
    assign_families,
    compute_blocking_keys,
    plan_family_searches,
)
from vidmetrics.llm.frames import select_id_and_text, map_chunks, map_groups
from vidmetrics.llm.near_duplicates import SimilarityConfig, compute_shingle_sets
from vidmetrics.operators.graphs import connected_components
from vidmetrics.operators.joins import materialize_join_side, lookup_join
from vidmetrics.operators.windows import first_per_group
from vidmetrics.scratch import materialize

TRIGRAM_SIMILARITY = SimilarityConfig(threshold=0.9, shingle_words=3)

_SET_SUMMARY_SCHEMA = "doc_id long, n_shingles long, digest binary, keys array<long>"
_SHINGLES_SCHEMA = "doc_id long, family long, digest binary, shingles array<long>"
_SEARCH_RESULT_SCHEMA = (
    "digest binary, links long, source long, target long, reaches_hub boolean"
)


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = TRIGRAM_SIMILARITY,
    *,
    count_links: bool = True,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (smallest id in the connected component) and `n_links` per row.

    `n_links` is the number of other documents linked to the row, including exact duplicates. Counting is quadratic in
    the size of a family of near-duplicates. With `count_links=False` the column is omitted, and a member is compared
    with all others only if it is not connected to the family's hub. Shingles are compared by 64-bit hash, so
    components and counts are exact barring hash collisions.

    A text shorter than one shingle is treated as a single shingle. Null or blank texts have no shingles and no links.
    Long texts are not truncated, and the threshold is inclusive. Every input row is returned, but duplicate rows are
    counted once; different texts with the same id are counted separately and share a component. Rows with a null id
    are excluded from matching and have no component. Other columns are ignored, and empty input gives empty output.
    """
    texts = select_id_and_text(docs)
    set_summaries = materialize(
        map_chunks(texts, partial(_summarise_sets, similarity), _SET_SUMMARY_SCHEMA)
    )
    valid_sets = set_summaries.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    representatives = materialize(first_per_group(valid_sets, ["digest"], ["doc_id"]))
    doc_families = assign_families(representatives)
    distinct_sets = representatives.drop("keys").withColumn("copies", F.lit(1))
    if count_links:
        copy_counts = valid_sets.groupBy("digest").agg(
            F.count_distinct("doc_id").alias("copies")
        )
        distinct_sets = materialize(
            distinct_sets.drop("copies").join(copy_counts, "digest")
        )
    shingled = map_chunks(
        lookup_join(texts, materialize_join_side(doc_families), ["doc_id"]),
        partial(_compute_shingles, similarity),
        _SHINGLES_SCHEMA,
    )
    members = materialize(
        shingled.join(distinct_sets, ["doc_id", "digest"]).dropDuplicates(
            ["doc_id", "digest"]
        )
    )
    search_results = _search_families(members, similarity, count_links)

    set_stats = distinct_sets.select(
        "digest", F.col("doc_id").alias("original"), "copies"
    )
    if count_links:
        set_stats = set_stats.join(
            search_results.groupBy("digest").agg(F.sum("links").alias("links")),
            "digest",
            "left",
        )
    doc_stats = materialize(
        lookup_join(set_summaries.drop("keys"), set_stats, ["digest"], "left").drop(
            "digest"
        )
    )
    components = connected_components(
        search_results.select("source", "target").union(
            doc_stats.select("doc_id", "original")
        )
    )
    joined = lookup_join(
        doc_stats, components.withColumnRenamed("node", "doc_id"), ["doc_id"], "left"
    )
    link_count = F.when(
        F.col("doc_id").isNotNull(), F.zeroifnull("links") + F.col("copies") - 1
    )
    count_cols = [F.zeroifnull(link_count).alias("n_links")] if count_links else []
    return joined.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        *count_cols,
    )


def _search_families(
    members: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return one row per linked set and search, with its `links` count and an edge to the smallest connected id."""

    def run_searches(searches: DataFrame) -> DataFrame:
        return materialize(
            map_groups(
                searches,
                "search",
                partial(_search_similar_sets, similarity),
                _SEARCH_RESULT_SCHEMA,
            )
        )

    oversized_families = find_oversized_families(members)
    small_searches = plan_family_searches(
        lookup_join(members, oversized_families, ["family"], "left_anti")
    )
    if oversized_families.isEmpty():
        return run_searches(small_searches)
    blocks = split_oversized_families(
        members, oversized_families, _threshold_fraction(similarity)
    )
    if count_links:
        return run_searches(
            small_searches.union(plan_block_pair_searches(blocks, settled=F.lit(False)))
        )
    first_pass = run_searches(small_searches.union(plan_hub_searches(blocks)))
    hub_connected = materialize_join_side(
        first_pass.filter("reaches_hub").select("digest", "reaches_hub").distinct()
    )
    remaining_searches = plan_block_pair_searches(
        blocks.join(hub_connected, "digest", "left"), F.col("reaches_hub").isNotNull()
    )
    return first_pass.union(run_searches(remaining_searches))


def _threshold_fraction(similarity: SimilarityConfig) -> Fraction:
    return Fraction(similarity.threshold).limit_denominator(10**6)


def _summarise_sets(similarity: SimilarityConfig, chunk: pa.RecordBatch) -> dict:
    shingle_sets = compute_shingle_sets(chunk["text"], similarity.shingle_words)
    return {
        "doc_id": chunk["doc_id"],
        "n_shingles": [len(hashes) for hashes in shingle_sets],
        "digest": [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets],
        "keys": compute_blocking_keys(shingle_sets, _threshold_fraction(similarity)),
    }


def _compute_shingles(similarity: SimilarityConfig, chunk: pa.RecordBatch) -> dict:
    shingle_sets = compute_shingle_sets(chunk["text"], similarity.shingle_words)
    return {
        "doc_id": chunk["doc_id"],
        "family": chunk["family"],
        "digest": [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets],
        "shingles": to_list_array(
            np.concatenate(shingle_sets).view(np.int64),
            lengths_to_offsets([len(hashes) for hashes in shingle_sets]),
        ),
    }


def _search_similar_sets(similarity: SimilarityConfig, chunk: pa.RecordBatch) -> dict:
    """Probe the indexed sets with each query set. Within a block, a set is compared only with those before it."""
    threshold = _threshold_fraction(similarity)
    doc_ids = chunk["doc_id"].to_numpy()
    copy_counts = chunk["copies"].to_numpy()
    is_indexed, is_query, is_hub = (
        chunk[name].to_numpy(zero_copy_only=False)
        for name in ("indexed", "asking", "hub")
    )
    sizes = pc.list_value_length(chunk["shingles"]).to_numpy().astype(np.int64)
    shingle_sets = np.split(
        pc.list_flatten(chunk["shingles"]).to_numpy().view(np.uint64),
        np.cumsum(sizes)[:-1],
    )
    link_counts = np.zeros(len(chunk), np.int64)
    component_ids = doc_ids.copy()
    reaches_hub = np.zeros(len(chunk), bool)
    for group_start, group_end in pairwise(run_offsets(chunk["search"].to_numpy())):
        rows_by_size = group_start + np.argsort(
            sizes[group_start:group_end], kind="stable"
        )
        indexed_rows, labels = (
            rows_by_size[is_indexed[rows_by_size]],
            component_ids[group_start:group_end],
        )
        index = InvertedIndex([shingle_sets[row] for row in indexed_rows])
        indexed_sizes = sizes[indexed_rows]
        for position, row in enumerate(rows_by_size[is_query[rows_by_size]]):
            size = int(sizes[row])
            start = int(
                np.searchsorted(
                    indexed_sizes,
                    -(-size * threshold.numerator // threshold.denominator),
                )
            )
            end = (
                position
                if is_indexed[row]
                else int(
                    np.searchsorted(indexed_sizes, size // threshold, side="right")
                )
            )
            if start >= end:
                continue
            min_overlap = -(
                -(size + int(indexed_sizes[start]))
                * threshold.numerator
                // (threshold.numerator + threshold.denominator)
            )
            candidates, overlaps = index.search(
                shingle_sets[row], min_overlap, start, end
            )
            matched_rows = indexed_rows[
                candidates[
                    similarity.reached(
                        overlaps, size + indexed_sizes[candidates] - overlaps
                    )
                ]
            ]
            if len(matched_rows):
                link_counts[row] += copy_counts[matched_rows].sum()
                link_counts[matched_rows] += copy_counts[row]
                labels_to_merge = np.append(
                    component_ids[matched_rows], component_ids[row]
                )
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        reaches_hub[group_start:group_end] = np.isin(
            labels, labels[is_hub[group_start:group_end]]
        )
    has_links = link_counts > 0
    return {
        "digest": chunk["digest"].filter(has_links),
        "links": link_counts[has_links],
        "source": doc_ids[has_links],
        "target": component_ids[has_links],
        "reaches_hub": reaches_hub[has_links],
    }
