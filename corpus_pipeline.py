"""From raw documents to token ids: remove abuse, copies, repeated passages and benchmark items, then encode.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATASET_FOLDER OUTPUT_FOLDER

The dataset directory contains `documents`, `labels` and `benchmark` as `<name>.parquet`. Every stage except the last
preserves its input columns. Rows with null or empty text or a null id pass through all stages unless their text is
toxic or contains a benchmark item. Long texts are not truncated, duplicate rows are deduplicated, and empty input
produces empty output. Extra columns pass through, but the last stage overwrites any that share a name with its outputs.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidmetrics.llm.decontamination import drop_contaminated
from vidmetrics.llm.near_duplicates import drop_near_duplicates
from vidmetrics.llm.pieces import encode_pieces
from vidmetrics.llm.queries import read_table, read_training_labels
from vidmetrics.llm.substrings import remove_duplicate_spans
from vidmetrics.llm.toxicity import drop_toxic_docs, fit_toxicity_model
from vidmetrics.scratch import new_scratch_path
from vidmetrics.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the dataset's labelled documents."""
    return drop_toxic_docs(
        docs,
        fit_toxicity_model(
            read_table(spark, sf_dir, "documents"), read_training_labels(spark, sf_dir)
        ),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that appear in an earlier document, drop documents left empty, and recompute `n_chars`."""
    deduped_df = remove_duplicate_spans(docs)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, or a fragment of one left by substring deduplication."""
    original_df = read_table(spark, sf_dir, "documents")
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), uncut=original_df
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with verified `token_ids`, and add `n_tokens`, `parity` and `round_trip`.

    If the two tokenizers disagree, `token_ids` is null and the text is preserved in `quarantined_text`.
    """
    is_verified = F.col("parity")
    output_columns = {
        "token_ids": F.when(is_verified, F.col("token_ids")),
        "n_tokens": F.when(is_verified, F.col("n_tokens")).otherwise(0),
        "quarantined_text": F.when(~is_verified, F.col("text")),
    }
    return encode_pieces(docs, verify=True).withColumns(output_columns).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "dataset", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "output",
        help="a new folder for the encoded documents; unverified ones go to its _quarantine",
    )
    args = parser.parse_args()
    encoded_df = run(build_session(), args.dataset)
    encoded_df.filter("parity").drop("quarantined_text").write.parquet(args.output)
    encoded_df.filter("NOT parity").write.parquet(f"{args.output}/_quarantine")


if __name__ == "__main__":
    main()
