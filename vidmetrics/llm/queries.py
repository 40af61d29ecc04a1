"""Run the corpus operators with their default parameters on the tables in a dataset folder.

The tables are `documents`, `labels` (binary `quality` and `toxic` labels per document), `benchmark` and `embeddings`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidmetrics.llm.decontamination import flag_contamination
from vidmetrics.llm.examples import is_held_out
from vidmetrics.llm.jaccard_join import jaccard_join
from vidmetrics.llm.licences import scan_licences
from vidmetrics.llm.near_duplicates import near_duplicates
from vidmetrics.llm.pieces import encode_pieces
from vidmetrics.llm.quality import fit_quality_model, score_quality
from vidmetrics.llm.search import find_top_k_matches
from vidmetrics.llm.sharding import assign_shards, document_size
from vidmetrics.llm.substrings import annotate_duplicate_spans
from vidmetrics.llm.token_counts import count_tokens
from vidmetrics.llm.toxicity import fit_toxicity_model, score_toxicity


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels, excluding the held-out set."""
    return read_table(spark, folder, "labels").filter(~is_held_out())


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return near_duplicates(read_table(spark, folder, "documents"))


def similar_document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component, linking documents with word-trigram Jaccard similarity >= 0.9."""
    return jaccard_join(read_table(spark, folder, "documents"), count_links=False)


def similar_document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return `similar_document_components` plus each document's exact link count."""
    return jaccard_join(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    return flag_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without the held-out labels."""
    docs = read_table(spark, folder, "documents")
    scored = score_toxicity(
        docs, fit_toxicity_model(docs, read_training_labels(spark, folder))
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 10 nearest neighbours by inner product for each embedding whose id is a multiple of 100."""
    vectors = read_table(spark, folder, "embeddings")
    return find_top_k_matches(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that duplicate a span of an earlier document, and hash the remaining text."""
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return annotate_duplicate_spans(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode documents as SentencePiece ids, with a `sentencepiece` parity check and a round-trip check."""
    encoded = encode_pieces(read_table(spark, folder, "documents"), verify=True)
    return encoded.select("doc_id", "n_tokens", "token_ids", "parity", "round_trip")


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's expected grade: 0 for junk, 1 for well-formed but toxic text, 2 for good text.

    A document is kept if P(grade >= 1) is at least 0.5. The model is trained without the held-out labels.
    """
    docs = read_table(spark, folder, "documents")
    grade = F.when(F.col("quality") == 0, 0).when(
        F.col("quality") == 1, 2 - F.coalesce("toxic", F.lit(0))
    )
    graded = score_quality(
        docs,
        fit_quality_model(docs, read_training_labels(spark, folder), grade, grades=3),
    )
    return graded.select(
        "doc_id",
        "keep",
        "score",
        "expected_grade",
        "tail_probabilities",
        is_held_out().alias("held_out"),
    )


def licence_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licences that each document names or reproduces."""
    return scan_licences(read_table(spark, folder, "documents")).select(
        "doc_id", "licence", "dice", "licences"
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words and greedily matched subword tokens."""
    counts = count_tokens(read_table(spark, folder, "documents"))
    return counts.select(
        "doc_id", "n_words", "n_tokens", "n_unknown_words", "n_unknown_bytes"
    )


def shard_assignment(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Assign each document a shard and slot, ordering by text hash and balancing shards by byte size.

    Null text has the same size and checksum as an empty string.
    """
    checksum = F.crc32(F.coalesce("text", F.lit("")))
    records = read_table(spark, folder, "documents").select(
        "doc_id",
        document_size().alias("size"),
        checksum.alias("text_crc32"),
        F.xxhash64("text").alias("key"),
    )
    return assign_shards(
        records, shards, F.col("key"), F.col("doc_id"), F.col("size")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
