"""Tests for the operators on the sample dataset, on an empty dataset, and within the pipeline."""

from __future__ import annotations

import re
import zlib
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    brute_force_components,
    brute_force_kept_words,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_tables_equal, get_executed_plan, run_sql
from vidmetrics.definitions import load_definition
from vidmetrics.llm import queries
from vidmetrics.llm.pieces import PieceCodec
from vidmetrics.scratch import materialize

TABLE_NAMES = ("documents", "labels", "benchmark", "embeddings")
SQL_DEFINED_QUERIES = [
    queries.near_duplicate_components,
    queries.similar_document_components,
    queries.similar_document_links,
    queries.repeated_passages,
    queries.nearest_vectors,
]
NATIVE_QUERIES = [queries.licence_findings, queries.shard_assignment]
MODEL_QUERIES = [queries.toxicity_scores, queries.quality_grades]
ALL_QUERIES = [
    corpus_pipeline.run,
    *SQL_DEFINED_QUERIES,
    *NATIVE_QUERIES,
    *MODEL_QUERIES,
    queries.benchmark_contamination,
    queries.encoded_documents,
    queries.token_counts,
]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def long_passages(text, length=13):
    words = re.findall(r"\w+", text.lower())
    return {
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    }


def run_queries_concurrently(spark, data_dir, query_fns):
    with ThreadPoolExecutor(max_workers=4) as pool:
        return dict(
            zip(
                query_fns,
                pool.map(
                    lambda query: query(spark, str(data_dir)).toArrow(), query_fns
                ),
            )
        )


@pytest.fixture(scope="module")
def sample(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def tables(sample):
    return {name: pd.read_parquet(sample / f"{name}.parquet") for name in TABLE_NAMES}


@pytest.fixture(scope="module")
def results(spark, sample):
    return run_queries_concurrently(spark, sample, ALL_QUERIES)


@pytest.fixture(scope="module")
def benchmark_passages(tables):
    return set().union(*map(long_passages, tables["benchmark"].text))


@pytest.mark.parametrize("query", SQL_DEFINED_QUERIES)
def test_query_matches_sql_definition(results, sample, query):
    assert_tables_equal(
        results[query], run_sql(load_definition(query.__name__), sample)
    )


def test_models_are_accurate_on_held_out_documents(results, tables):
    toxicity, quality = (
        results[query].to_pandas().merge(tables["labels"]).query("held_out")
        for query in MODEL_QUERIES
    )
    assert (
        set(toxicity.doc_id)
        == set(quality.doc_id)
        == set(filter(is_held_out, tables["labels"].doc_id))
    )
    assert (toxicity.predicted == toxicity.toxic).groupby(
        toxicity.toxic
    ).mean().min() >= 0.9
    assert (quality.keep == quality.quality).groupby(
        quality.quality
    ).mean().min() >= 0.9


def test_held_out_labels_do_not_leak_into_training(spark, results, tables, tmp_path):
    labels = tables["labels"].copy()
    held_out = labels.doc_id.map(is_held_out)
    labels.loc[held_out, ["quality", "toxic"]] = (
        1 - labels.loc[held_out, ["quality", "toxic"]]
    )
    labels.to_parquet(tmp_path / "labels.parquet")
    tables["documents"].assign(lang=None, source=None).to_parquet(
        tmp_path / "documents.parquet"
    )
    for query, result in run_queries_concurrently(
        spark, tmp_path, MODEL_QUERIES
    ).items():
        assert_tables_equal(
            result.select(["doc_id", "score"]),
            results[query].select(["doc_id", "score"]),
        )


def test_contamination_flags_exactly_the_documents_with_benchmark_passages(
    results, tables, benchmark_passages
):
    actual = (
        results[queries.benchmark_contamination].to_pandas().merge(tables["documents"])
    )
    assert actual.contaminated.any()
    assert list(actual.contaminated) == [
        bool(long_passages(text) & benchmark_passages) for text in actual.text
    ]


def test_every_document_is_encoded_counted_scanned_and_sharded(results, tables):
    encoded, counted, scanned, sharded = (
        results[query].to_pandas().merge(tables["documents"], "right", validate="1:1")
        for query in (queries.encoded_documents, queries.token_counts, *NATIVE_QUERIES)
    )
    assert encoded.parity.all() and encoded.round_trip.all()
    assert counted.n_tokens.sum() == pytest.approx(encoded.n_tokens.sum(), rel=0.1)
    assert list(scanned.licence.notna()) == list(
        scanned.text.str.contains("License|rights reserved")
    )
    assert list(sharded.text_crc32) == [
        zlib.crc32(text.encode()) for text in sharded.text
    ]
    assert list(sharded["size"]) == [len(text.encode()) + 8 for text in sharded.text]
    assert list(sharded.groupby("shard")["size"].sum()) == pytest.approx(
        [sharded["size"].sum() / 24] * 24, rel=0.1
    )


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_native_query_plans_have_no_python_udfs_or_cross_joins(spark, sample, query):
    assert not re.search(
        "Python|Arrow|Pandas|CartesianProduct|NestedLoopJoin",
        get_executed_plan(query(spark, str(sample))),
    )


def test_empty_tables_return_empty_results_with_same_columns(
    spark, results, sample, tmp_path
):
    for name in TABLE_NAMES:
        pq.write_table(
            pq.read_schema(sample / f"{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    for query, result in run_queries_concurrently(spark, tmp_path, ALL_QUERIES).items():
        assert (result.num_rows, result.column_names) == (
            0,
            results[query].column_names,
        )


def test_each_pipeline_stage_consumes_previous_stage_output(
    results, tables, benchmark_passages
):
    non_toxic = (
        results[queries.toxicity_scores]
        .to_pandas()
        .query("predicted == 0")
        .merge(tables["documents"])
    )
    components = brute_force_components(zip(non_toxic.doc_id, non_toxic.text))
    deduplicated = [
        (doc_id, text)
        for doc_id, text in zip(non_toxic.doc_id, non_toxic.text)
        if components[doc_id][1] == doc_id
    ]
    benchmark_ngrams = [
        (long_passages(item), long_passages(item, 8))
        for item in tables["benchmark"].text
    ]

    def is_contaminated(original_text, cleaned_text):
        original_ngrams = long_passages(original_text)
        remaining_ngrams = long_passages(cleaned_text, 8)
        return long_passages(cleaned_text) & benchmark_passages or any(
            original_ngrams & long_ngrams and remaining_ngrams & short_ngrams
            for long_ngrams, short_ngrams in benchmark_ngrams
        )

    kept_words = brute_force_kept_words(deduplicated)
    expected = {
        doc_id: kept_words[doc_id]
        for doc_id, text in deduplicated
        if kept_words[doc_id]
        and not is_contaminated(text, " ".join(kept_words[doc_id]))
    }
    encoded = results[corpus_pipeline.run]
    texts = (
        PieceCodec.load()
        .decode(pa.concat_arrays(encoded["token_ids"].chunks))
        .to_pylist()
    )
    assert dict(zip(encoded["doc_id"].to_pylist(), map(words_of, texts))) == expected
    assert encoded["n_chars"].to_pylist() == list(map(len, texts))


def test_stages_handle_edge_case_rows_and_preserve_extra_columns(spark, sample):
    long_text = " ".join(generate_words(1, 200_000, vocabulary=10**6))
    rows = [
        (None, None),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, "twice"),
        (5, long_text),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    *cleaning_stages, (_, encode) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        input_dtypes, docs_df = docs_df.dtypes, materialize(
            stage(spark, docs_df, str(sample))
        )
        assert docs_df.dtypes == input_dtypes
    assert [row[:2] for row in docs_df.orderBy("doc_id").collect()] == [
        *rows[:4],
        rows[-1],
    ]
    assert (
        encode(spark, docs_df, str(sample))
        .where("parity and round_trip and score = 'extra'")
        .count()
        == 5
    )


def test_documents_failing_parity_check_are_quarantined(spark, sample, monkeypatch):
    original_encode = corpus_pipeline.encode_pieces

    def encode_with_parity_failure(docs, verify):
        return original_encode(docs, verify=verify).withColumn(
            "parity", F.col("doc_id") == 0
        )

    monkeypatch.setattr(corpus_pipeline, "encode_pieces", encode_with_parity_failure)
    encoded_df = corpus_pipeline.encode(
        spark, make_documents_df(spark, ["the", "disputed"]), str(sample)
    ).orderBy("doc_id")
    actual = [
        (row.token_ids is None, row.n_tokens, row.quarantined_text)
        for row in encoded_df.collect()
    ]
    assert actual == [(False, 1, None), (True, 0, "disputed")]
