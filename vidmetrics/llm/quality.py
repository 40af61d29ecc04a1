"""Grade documents with ordinal regression on hashed text features, and filter them by tail probability."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidmetrics.llm.arrays import (
    to_list_array,
    hash_pairs,
    hash_strings,
    mix64,
    lengths_to_segment_ids,
    run_offsets,
    run_start_mask,
)
from vidmetrics.llm.examples import sample_examples
from vidmetrics.llm.frames import (
    add_columns,
    map_chunks,
    map_partition_chunks,
    valid_utf8_text,
)
from vidmetrics.llm.ordinal import (
    LossAndGradients,
    OrdinalModel,
    SparseMatrix,
    fit_ordinal,
    fit_with_loss_fn,
    log_loss,
)
from vidmetrics.llm.words import Words
from vidmetrics.scratch import materialize_with_metrics

NUM_FEATURES = 1 << 16
# Maximum number of feature values (8 bytes each) to collect to the driver. Larger training sets stay on the executors.
MAX_COLLECTED_VALUES = 5_000_000

_SHAPE_RULES = ((r"[\p{Ll}\p{Lo}\pM]+", "a"), (r"\p{Lu}+", "A"), (r"\pN+", "9"))
_GRADE_SCHEMA = "expected_grade double, tail_probabilities array<double>"


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    grade: Column,
    grades: int,
    max_examples: int = 10_000,
    penalty: float = 0.5,
) -> OrdinalModel:
    """Fit an ordinal model on `ratings`, where `grade` labels each `doc_id` from 0 to `grades` - 1.

    Training uses at most `max_examples` documents; see `sample_examples` for null and duplicate handling.
    Out-of-range ratings are ignored, and not every grade has to occur. With no examples, the model predicts the
    midpoint of the scale for every text. If the features are too large to collect, the executors compute each step's
    gradient over all examples, which gives the same model up to floating-point rounding.
    """
    if grades < 2:
        raise ValueError("A scale needs at least two grades.")
    examples = sample_examples(
        docs, ratings.filter(grade.between(0, grades - 1)), grade, max_examples
    )
    hashed = map_chunks(
        examples,
        _extract_example_features,
        "doc_id long, label int, columns array<int>, values array<float>",
    )
    hashed, metrics = materialize_with_metrics(
        hashed, values=F.coalesce(F.sum(F.size("values")), F.lit(0))
    )
    uniform_cdf = np.arange(1, grades) / grades
    prior = OrdinalModel(
        np.zeros(NUM_FEATURES), np.log(uniform_cdf / (1 - uniform_cdf))
    )
    if metrics["values"] > MAX_COLLECTED_VALUES:
        return fit_with_loss_fn(
            partial(_compute_distributed_loss, hashed), prior, penalty
        )
    table = hashed.toArrow().sort_by("doc_id")
    features = _to_sparse_rows(
        table["columns"].combine_chunks(), table["values"].combine_chunks()
    )
    return fit_ordinal(features, table["label"].to_numpy(), prior, penalty)


def score_quality(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add `expected_grade`, `tail_probabilities` (P(grade >= 1), P(grade >= 2), ...), `score` and `keep`.

    `score` is P(grade >= `min_grade`), and `keep` is true if it is at least `min_probability`. Each row is scored
    independently on its full text, so ids and duplicates have no effect. Null text is treated as empty.
    Existing columns with these names are overwritten, and empty input yields an empty result.
    """
    if not 1 <= min_grade <= len(model.thresholds):
        raise ValueError(
            f"The least grade must be between 1 and {len(model.thresholds)}."
        )
    graded = add_columns(
        docs, partial(_grade_chunk, model), _GRADE_SCHEMA, text=valid_utf8_text()
    )
    score = F.element_at("tail_probabilities", min_grade)
    return graded.withColumns({"score": score, "keep": score >= min_probability})


def extract_text_features(texts: pa.Array) -> SparseMatrix:
    """Extract hashed features: words, word shapes, shape bigrams, consecutive repeats and a log-scale length bucket.

    Counts are scaled to the square root of their relative frequency, so each feature group has the same weight at
    any text length.
    """
    words = Words.split(texts)
    doc_indices = words.owners()
    lengths = words.lengths
    shapes = words.vocabulary
    for pattern, symbol in _SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    shape_hashes = hash_strings(shapes)[words.codes]
    previous_shapes = np.where(
        run_start_mask(doc_indices), np.uint64(0), np.roll(shape_hashes, 1)
    )
    feature_groups = (
        hash_strings(pc.utf8_lower(words.vocabulary))[words.codes],
        mix64(shape_hashes),
        hash_pairs(previous_shapes, shape_hashes),
        mix64(np.arange(2), seed=1)[
            run_start_mask(doc_indices, words.codes).astype(int)
        ],
    )
    flat_indices = np.sort(
        np.concatenate(
            [doc_indices * NUM_FEATURES + _column(hashes) for hashes in feature_groups]
        )
    )
    offsets = run_offsets(flat_indices)
    rows, columns = np.divmod(flat_indices[offsets[:-1]], NUM_FEATURES)
    length_columns = _column(mix64(np.frexp(lengths)[1], seed=2))
    return SparseMatrix(
        len(texts),
        np.append(rows, np.arange(len(texts))),
        np.append(columns, length_columns),
        np.append(np.sqrt(np.diff(offsets) / lengths[rows]), np.ones(len(texts))),
    )


def _column(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (NUM_FEATURES - 1)


def _extract_example_features(chunk: pa.RecordBatch) -> dict:
    features = extract_text_features(chunk["text"])
    order = np.argsort(features.rows, kind="stable")
    offsets = run_offsets(features.rows[order])
    return {
        "doc_id": chunk["doc_id"],
        "label": chunk["label"],
        "columns": to_list_array(features.columns[order].astype(np.int32), offsets),
        "values": to_list_array(features.values[order].astype(np.float32), offsets),
    }


def _to_sparse_rows(columns: pa.ListArray, values: pa.ListArray) -> SparseMatrix:
    rows = lengths_to_segment_ids(pc.list_value_length(columns).to_numpy())
    return SparseMatrix(
        len(columns),
        rows,
        columns.flatten().to_numpy().astype(np.intp),
        values.flatten().to_numpy(),
    )


def _compute_distributed_loss(
    hashed: DataFrame, model: OrdinalModel
) -> LossAndGradients:
    """Compute `log_loss` over all examples. Partial sums are added in sorted order to keep rounding deterministic."""
    partial_sums = map_partition_chunks(
        hashed, partial(_compute_partition_loss, model), "place long, share double"
    )
    sorted_sum = F.aggregate(
        F.sort_array(F.collect_list("share")), F.lit(0.0), lambda acc, x: acc + x
    )
    totals = partial_sums.groupBy("place").agg(sorted_sum.alias("total")).toArrow()
    loss_and_grads = np.bincount(
        totals["place"].to_numpy(),
        totals["total"].to_numpy(),
        1 + NUM_FEATURES + len(model.thresholds),
    )
    return (
        loss_and_grads[0],
        loss_and_grads[1 : 1 + NUM_FEATURES],
        loss_and_grads[1 + NUM_FEATURES :],
    )


def _compute_partition_loss(
    model: OrdinalModel, chunks: Iterable[pa.RecordBatch]
) -> Iterator[dict]:
    loss_and_grads = np.zeros(1 + NUM_FEATURES + len(model.thresholds))
    for chunk in chunks:
        loss_and_grads += np.hstack(
            log_loss(
                model,
                _to_sparse_rows(chunk["columns"], chunk["values"]),
                chunk["label"].to_numpy(),
            )
        )
    yield {
        "place": np.flatnonzero(loss_and_grads),
        "share": loss_and_grads[loss_and_grads != 0],
    }


def _grade_chunk(model: OrdinalModel, chunk: pa.RecordBatch) -> dict:
    tail_probs = model.tail_probabilities(extract_text_features(chunk["text"]))
    offsets = np.arange(len(chunk) + 1) * tail_probs.shape[1]
    return {
        "expected_grade": tail_probs.sum(axis=1),
        "tail_probabilities": to_list_array(tail_probs.ravel(), offsets),
    }
