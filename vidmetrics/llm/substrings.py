"""Deduplicate substrings by removing passages that also occur in an earlier document.

Recompression maps each window of words to one high-level symbol shared by all of its copies. Spark first finds
the symbols that occur in more than one document; there are about a fifth as many symbols as words. Only the
windows around those symbols are duplicate candidates. Each is verified by its derivation in the grammar: its interior
symbols and the remainder at its edges. Identical texts are deduplicated beforehand, so only the first is parsed.

Both comparisons start locally in each task, which reads its documents in id order. An occurrence of a symbol or
window is compared with those from other tasks only if its own task knows of no earlier one. This avoids skew: a passage
in a third of all documents sends about one row per task to the same partition, like a partial aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vidmetrics.llm.arrays import to_list_array, hash_pairs, run_offsets, run_start_mask
from vidmetrics.llm.frames import (
    add_columns,
    select_id_and_text,
    map_partition_chunks,
    unique_column_name,
)
from vidmetrics.llm.recompression import Grammar
from vidmetrics.llm.words import Words
from vidmetrics.operators.joins import lookup_join

WINDOW_WORDS = 13

# Takes a chunk and returns the document id and the key columns of each key occurrence.
_KeyExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, ...]]

_SPAN_REMOVAL_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept_text string"


def annotate_duplicate_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Add `n_words`, `n_removed`, `removed_spans` (zero-based word positions, end exclusive) and `kept_text`.

    A word is removed if it is part of `window` consecutive words that also occur in a document with a smaller id.
    Words are split on ASCII whitespace and compared without normalization. Windows are evaluated on the original input
    and identified by 64-bit hashes of their symbol and derivation. The kept text retains its spacing and line breaks.

    Null and blank texts have no words and are left unchanged, as are texts shorter than a window. Long texts are not
    truncated. Duplicates within a document are kept, and rows with the same id are not deduplicated against each other.
    Rows with a null id are excluded from matching and left unchanged. Existing columns with the output names are
    replaced, and empty input gives empty output.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    texts = select_id_and_text(docs)
    exact_duplicates = _find_exact_duplicates(texts)
    # Null out the text instead of filtering rows, so that all three joins with the texts can reuse one shuffle.
    is_eligible = F.col("doc_id").isNotNull() & ~_is_exact_duplicate("digests")
    unique_texts = texts.join(exact_duplicates, "doc_id", "left").select(
        "doc_id", F.when(is_eligible, F.col("text")).alias("text")
    )
    duplicate_windows = _find_duplicate_windows(
        unique_texts.join(_find_shared_symbols(unique_texts, window), "doc_id", "left"),
        window,
    )

    digests_col = unique_column_name(docs, "digests")
    hashes_col = unique_column_name(docs, "names")
    joined_df = _join_doc_column(
        _join_doc_column(docs, exact_duplicates, digests_col),
        duplicate_windows,
        hashes_col,
    )
    inputs = {
        "text": F.col("text").cast("string"),
        "is_copy": _is_exact_duplicate(digests_col),
        "names": F.col(hashes_col),
    }
    return add_columns(
        joined_df, partial(_remove_chunk_spans, window), _SPAN_REMOVAL_SCHEMA, **inputs
    ).drop(digests_col, hashes_col)


def remove_duplicate_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Replace `text` with `kept_text` from `annotate_duplicate_spans`, dropping documents that lose all their words."""
    safe_names = [
        name if name.lower() in ("doc_id", "text") else f"_{index}"
        for index, name in enumerate(docs.columns)
    ]
    annotated_df = annotate_duplicate_spans(docs.toDF(*safe_names), window)
    retained_df = annotated_df.filter(
        (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))
    )
    return (
        retained_df.withColumn("text", F.col("kept_text"))
        .select(*safe_names)
        .toDF(*docs.columns)
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(F.col("text").cast("string"), 256))


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Return, per `doc_id`, the `digests` of its texts that also occur under a smaller id."""
    digests_df = texts.select("doc_id", _text_digest().alias("digest"))
    id_bounds = digests_df.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicates = lookup_join(
        digests_df, id_bounds.filter(F.col("first") < F.col("last")), ["digest"]
    )
    later_duplicates = duplicates.filter(F.col("doc_id") > F.col("first"))
    return later_duplicates.groupBy("doc_id").agg(
        F.collect_set("digest").alias("digests")
    )


def _is_exact_duplicate(digests_col: str) -> Column:
    return F.coalesce(F.array_contains(digests_col, _text_digest()), F.lit(False))


def _join_doc_column(docs: DataFrame, lookup_df: DataFrame, col_name: str) -> DataFrame:
    """Left-join the second column of `lookup_df` as `col_name`, using its first column as the document id."""
    join_key = unique_column_name(docs, "id")
    return docs.join(
        lookup_df.toDF(join_key, col_name), F.col("doc_id") == F.col(join_key), "left"
    ).drop(join_key)


def _find_shared_symbols(unique_texts: DataFrame, window: int) -> DataFrame:
    """Return, per `doc_id`, the window `symbols` that also occur in another document."""
    occurrences = _find_key_occurrences(
        unique_texts, partial(_extract_symbol_keys, window), "symbol"
    )
    is_shared = (
        F.col("preceded")
        | F.col("followed")
        | (F.count("*").over(_first_occurrence_window("symbol")) > 1)
    )
    shared_df = occurrences.select(
        "doc_id", "symbol", is_shared.alias("shared")
    ).filter("shared")
    return shared_df.groupBy("doc_id").agg(F.collect_list("symbol").alias("symbols"))


def _find_duplicate_windows(candidates: DataFrame, window: int) -> DataFrame:
    """Return, per `doc_id`, the derivation hashes (`names`) of its windows that also occur under a smaller id."""
    occurrences = _find_key_occurrences(
        candidates, partial(_extract_window_keys, window), "symbol", "name"
    )
    is_duplicate = F.col("preceded") | (
        F.min("doc_id").over(_first_occurrence_window("name", "symbol"))
        < F.col("doc_id")
    )
    duplicates = occurrences.select(
        "doc_id", "name", is_duplicate.alias("repeated")
    ).filter("repeated")
    return duplicates.groupBy("doc_id").agg(F.collect_list("name").alias("names"))


def _first_occurrence_window(*key: str) -> WindowSpec:
    """Return a window spec that groups the first occurrences of a key from all tasks.

    Later occurrences are already known to be duplicates, so they are salted with `doc_id` to avoid skew.
    """
    return Window.partitionBy(*key, F.when(F.col("preceded"), F.col("doc_id")))


def _find_key_occurrences(
    texts: DataFrame, find: _KeyExtractor, *key: str
) -> DataFrame:
    """Return one row per `key` and `doc_id`, flagged if its task saw it `preceded` or `followed` by another id."""
    schema = ", ".join(
        [
            *(f"{name} long" for name in key),
            "doc_id long, preceded boolean, followed boolean",
        ]
    )
    # Sorting also ensures that a retried task picks the same first occurrences.
    return map_partition_chunks(
        texts.sortWithinPartitions("doc_id"),
        partial(_scan_key_occurrences, find, key),
        schema,
    )


def _scan_key_occurrences(
    find: _KeyExtractor, key: tuple[str, ...], chunks: Iterable[pa.RecordBatch]
) -> Iterator[dict]:
    """Yield the distinct key occurrences of each chunk with their `preceded` and `followed` flags.

    Only keys duplicated in the previous chunk are carried over, which bounds memory while retaining every hot key.
    """
    duplicate_keys = np.zeros((len(key), 0), np.uint64)
    for doc_ids, *columns in map(find, chunks):
        if not len(doc_ids):
            continue
        order = np.lexsort((doc_ids, *columns))
        order = order[
            run_start_mask(doc_ids[order], *(column[order] for column in columns))
        ]
        keys = np.stack([column[order] for column in columns])
        preceded_in_chunk = ~run_start_mask(*keys)
        preceded = preceded_in_chunk | _match_known_keys(keys, duplicate_keys)
        duplicate_keys = keys[:, preceded]
        flags = {"preceded": preceded, "followed": np.roll(preceded_in_chunk, -1)}
        yield {**dict(zip(key, keys.view(np.int64))), "doc_id": doc_ids[order], **flags}


def _match_known_keys(keys: np.ndarray, known_keys: np.ndarray) -> np.ndarray:
    """Return whether each column of `keys` equals the first column of `known_keys` with the same last element.

    `known_keys` must be sorted by its last row.
    """
    if not known_keys.size:
        return np.zeros(keys.shape[1], bool)
    return (
        known_keys.take(np.searchsorted(known_keys[-1], keys[-1]), axis=1, mode="clip")
        == keys
    ).all(axis=0)


def _extract_symbol_keys(window: int, chunk: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    words = Words.split(chunk["text"])
    starts, row_indices = words.windows(window)
    symbols = Grammar(words.hashes(), window).symbols()[starts]
    is_run_start = run_start_mask(symbols, row_indices)
    return (
        chunk["doc_id"].fill_null(0).to_numpy()[row_indices[is_run_start]],
        symbols[is_run_start],
    )


def _extract_window_keys(window: int, chunk: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    candidates = chunk.filter(chunk["symbols"].is_valid())
    words = Words.split(candidates["text"])
    grammar, (starts, row_indices) = Grammar(words.hashes(), window), words.windows(
        window
    )
    symbols = grammar.symbols()[starts]
    is_shared = _is_in(
        symbols, candidates["symbols"].flatten().to_numpy().view(np.uint64)
    )
    return (
        candidates["doc_id"].to_numpy()[row_indices[is_shared]],
        symbols[is_shared],
        grammar.derivations(starts[is_shared]),
    )


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _remove_chunk_spans(window: int, chunk: pa.RecordBatch) -> dict:
    words = Words.split(chunk["text"])
    starts, row_indices = words.windows(window)
    duplicate_hashes = hash_pairs(
        chunk["names"].flatten().to_numpy().view(np.uint64),
        pc.list_parent_indices(chunk["names"]).to_numpy(),
    )
    is_candidate_row = chunk["names"].is_valid().to_numpy(zero_copy_only=False)
    candidate_words = Words.split(chunk["text"].filter(is_candidate_row))
    is_candidate_window = is_candidate_row[row_indices]
    derivations = Grammar(candidate_words.hashes(), window).derivations(
        candidate_words.windows(window)[0]
    )
    is_duplicate = chunk["is_copy"].to_numpy(zero_copy_only=False)[row_indices]
    is_duplicate[is_candidate_window] |= _is_in(
        hash_pairs(derivations, row_indices[is_candidate_window]), duplicate_hashes
    )
    starts = starts[is_duplicate]
    row_indices = row_indices[is_duplicate]

    bounds = run_offsets(row_indices, np.cumsum(np.diff(starts, prepend=0) > window))
    row_indices = row_indices[bounds[:-1]]
    spans = (
        np.column_stack([starts[bounds[:-1]], starts[bounds[1:] - 1] + window])
        - words.offsets[row_indices, None]
    )
    offsets = np.searchsorted(row_indices, np.arange(len(chunk) + 1))
    kept_texts = chunk["text"].cast(pa.binary()).to_numpy(zero_copy_only=False)
    for row in np.flatnonzero(np.diff(offsets)):
        kept_texts[row] = _remove_word_spans(
            kept_texts[row], spans[offsets[row] : offsets[row + 1]]
        )
    return {
        "n_words": words.lengths,
        "n_removed": np.bincount(
            row_indices, spans[:, 1] - spans[:, 0], len(chunk)
        ).astype(np.int64),
        "removed_spans": to_list_array(
            pa.StructArray.from_arrays([spans[:, 0], spans[:, 1]], ["start", "end"]),
            offsets,
        ),
        "kept_text": pa.array(kept_texts, pa.binary()).view(pa.string()),
    }


def _remove_word_spans(text: bytes, spans: np.ndarray) -> bytes:
    """Remove each span's words and trailing whitespace. A span that ends the text also loses its leading whitespace."""
    characters = np.frombuffer(text, np.uint8)
    is_space = (characters == ord(" ")) | (
        (characters >= ord("\t")) & (characters <= ord("\r"))
    )
    word_starts = np.append(
        np.flatnonzero(~is_space & np.append(True, is_space[:-1])), len(text)
    )
    boundaries = [0, *word_starts[spans.ravel()], len(text)]
    kept_text = b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return kept_text.rstrip() if boundaries[-2] == len(text) else kept_text
