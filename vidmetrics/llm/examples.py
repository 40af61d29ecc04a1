"""Bounded sampling of labelled examples for the classifiers, deduplicated so that no duplicate cluster dominates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidmetrics.llm.frames import map_chunks, valid_utf8_text
from vidmetrics.llm.hyperminhash import compute_sketches
from vidmetrics.llm.near_duplicates import SimilarityConfig, compute_shingle_sets
from vidmetrics.operators.windows import first_per_group
from vidmetrics.scratch import materialize

NUM_FOLDS = 5

_DEDUP_BANDS = 8


def is_held_out() -> Column:
    """Return whether `doc_id` falls in the 20% holdout set used for evaluation. Null ids are never held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0, F.lit(False)
    )


def sample_examples(
    docs: DataFrame, labels: DataFrame, label: Column, max_examples: int
) -> DataFrame:
    """Return `doc_id`, integer `label` and `text` for up to `max_examples` labelled documents, sampled by id hash.

    Null ids and labels are skipped. An id with several labels gets the maximum label, and one with several texts
    the minimum text. Exact and near-duplicates with the same label are reduced to roughly one example so that a
    model does not overfit to their wording.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), label.cast("int").alias("label")
    ).dropna()
    texts = docs.select(F.col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    doc_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(texts, "doc_id", "left_semi")
    )
    sampled_labels = F.broadcast(
        doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    sample = materialize(
        first_per_group(
            texts.join(sampled_labels, "doc_id"),
            ["doc_id"],
            [F.col("text").asc_nulls_last()],
        )
    )

    lsh_buckets = map_chunks(
        sample, _compute_dedup_buckets, "doc_id long, label int, bucket long"
    )
    bucket_min_ids = lsh_buckets.groupBy("label", "bucket").agg(
        F.min("doc_id").alias("doc_id")
    )
    deduplicated_ids = (
        bucket_min_ids.groupBy("doc_id").count().filter(F.col("count") == _DEDUP_BANDS)
    )
    return sample.join(
        F.broadcast(materialize(deduplicated_ids)), "doc_id", "left_semi"
    )


def _compute_dedup_buckets(chunk: pa.RecordBatch) -> dict:
    config = SimilarityConfig()
    band_keys = config.banding.keys(
        compute_sketches(compute_shingle_sets(chunk["text"], config.shingle_words))
    )
    return {
        "doc_id": np.repeat(chunk["doc_id"].to_numpy(), _DEDUP_BANDS),
        "label": np.repeat(chunk["label"].to_numpy(), _DEDUP_BANDS),
        "bucket": band_keys[:, :_DEDUP_BANDS].ravel(),
    }
