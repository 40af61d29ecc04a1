"""Helpers for building small test corpora, and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Output and intermediate column names used by the operators, plus one name that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "kept",
    "component",
    "group",
    "n_words",
    "kept_text",
    "token_ids",
    "n_tokens",
    "shard",
    "slot",
    "size",
    "licence",
    "item_id",
    "label",
    "toxic",
    "count",
    "_added",
    "_id",
    "_rank",
    "_names",
    "_key",
    "_range",
    "a.b",
)


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Build a (`doc_id`, `text`) DataFrame, coalesced to three partitions. Plain texts get their index as the id."""
    records = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return spark.createDataFrame(records, "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def generate_words(seed: int, length: int, vocabulary: int = 5000) -> list[str]:
    """Generate synthetic words made of lowercase letters."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocabulary) for _ in range(length))
    return [
        "w" + "".join("bcdfghjklm"[int(digit)] for digit in str(word_id))
        for word_id in word_ids
    ]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text: str | None, width: int = 5) -> frozenset:
    words = [word.encode().lower() for word in words_of(text)]
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_components(
    records, threshold_percent: int = 75, width: int = 5
) -> dict[int, tuple[int, int]]:
    """Map each id to its shingle count and its connected component's smallest id, comparing all pairs that share a shingle."""
    shingle_sets = {doc_id: get_shingles(text, width) for doc_id, text in records}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    parent = {doc_id: doc_id for doc_id in shingle_sets}

    def find_root(doc_id: int) -> int:
        return doc_id if parent[doc_id] == doc_id else find_root(parent[doc_id])

    for left, right in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        if find_root(left) != find_root(right) and 100 * len(
            shingle_sets[left] & shingle_sets[right]
        ) >= threshold_percent * len(shingle_sets[left] | shingle_sets[right]):
            low, high = sorted((find_root(left), find_root(right)))
            parent[high] = low
    return {
        doc_id: (len(shingles), find_root(doc_id))
        for doc_id, shingles in shingle_sets.items()
    }


def brute_force_kept_words(records, window_size: int = 13) -> dict[int, list[str]]:
    """Map each id to its words that are not covered by a window also found in a document with a smaller id."""
    seen_windows, kept_words = set(), {}
    for doc_id, text in sorted(records):
        words = words_of(text)
        windows = [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        removed_positions = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen_windows
            for offset in range(window_size)
        }
        kept_words[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        seen_windows.update(windows)
    return kept_words
