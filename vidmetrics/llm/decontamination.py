"""Detect benchmark items in documents, even when their numbers, names or units have been changed.

Both sides are split into sliding windows of template tokens and joined on the window hash. Consecutive matches form
runs, and ordered runs form a chain. A chain counts only if its slot bindings are consistent: each person or amount
in the item maps to exactly one in the document, and vice versa. The same join is also applied to the literal tokens,
which finds copies that differ in case and items that consist entirely of slots.

Items that differ only in their slot values are deduplicated into one pattern before the join. Windows shared by many
patterns are joined only for patterns that a document has already matched on a rarer window, so no join degenerates
into a cross product of documents and items. A fixed-size Bloom filter prunes nearly all corpus windows before the joins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from functools import partial
from itertools import groupby, islice, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidmetrics.llm.arrays import (
    to_list_array,
    hash_pairs,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from vidmetrics.llm.chains import LeakRule, MatchRun, find_leaking_chains
from vidmetrics.llm.frames import (
    select_id_and_text,
    map_chunks,
    map_partition_chunks,
    unique_column_name,
    valid_utf8_text,
)
from vidmetrics.llm.templates import TokenizedTexts, tokenize_texts
from vidmetrics.operators.joins import materialize_join_side, lookup_join
from vidmetrics.scratch import materialize, materialize_with_metrics

_ITEM_FORM_SCHEMA = (
    "item_key long, item_id long, wording long, pattern long, width int, windows array<long>, slots array<long>,"
    " values array<long>"
)
_TEXT_WINDOW_SCHEMA = (
    "window long, row_key long, doc_id long, text_place long, values array<long>"
)
_LEAK_SCHEMA = "row_key long, doc_id long, pattern long, coverage double, bindings array<struct<slot: long, value: long>>"

_SPANS = ("tokens", "slots", "own")
_TOTALS = ("item_tokens", "item_slots", "own_tokens")
_PAIR_COLUMNS = ("row_key", "pattern", "doc_id", *_TOTALS)
_NO_SLOT = -1
_LEAKS_PER_BATCH = 1000


class _BenchmarkIndex:
    """Index of a benchmark's tokenized `forms` (two per item) and the `windows` of their distinct patterns."""

    def __init__(self, benchmark: DataFrame, rule: LeakRule):
        items = benchmark.select(
            F.xxhash64("item_id", "text").alias("item_key"),
            F.col("item_id").cast("long"),
            valid_utf8_text().alias("text"),
        )
        self.forms, metrics = materialize_with_metrics(
            map_partition_chunks(
                items.distinct(),
                partial(_build_item_forms, rule.window),
                _ITEM_FORM_SCHEMA,
            ),
            widths=F.collect_set("width"),
        )
        self.windows = materialize(_build_pattern_windows(self.forms, rule))
        bloom = benchmark.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(self.windows, rule.filter_cells)
        )
        self._scan = partial(
            _extract_text_windows, bloom, metrics["widths"], rule.shortest_item
        )

    def sightings(self, docs: DataFrame) -> DataFrame:
        """Return the windows of `docs` that pass the benchmark's Bloom filter."""
        texts = docs.select(
            _row_key().alias("row_key"),
            F.col("doc_id").cast("long"),
            valid_utf8_text().alias("text"),
        )
        return materialize(map_partition_chunks(texts, self._scan, _TEXT_WINDOW_SCHEMA))

    def leaks(self, candidate_windows: DataFrame, rule: LeakRule) -> DataFrame:
        """Return a `_LEAK_SCHEMA` row for each chain that matches a document to a pattern."""
        seed_matches = materialize(
            lookup_join(candidate_windows, self.windows.filter("seeds"), ["window"])
        )
        non_seed_windows = lookup_join(
            seed_matches.select("row_key", "pattern").distinct(),
            self.windows.filter(~F.col("seeds")),
            ["pattern"],
        )
        matches = seed_matches.unionByName(
            candidate_windows.join(non_seed_windows, ["row_key", "window"])
        )
        sorted_runs = _find_match_runs(matches).sortWithinPartitions(
            *_PAIR_COLUMNS, F.col("offset") + F.col("tokens")[0], "tokens"
        )
        return map_partition_chunks(
            sorted_runs, partial(_detect_leaks, rule), _LEAK_SCHEMA
        )

    def leaked_items(self, leaks: DataFrame) -> DataFrame:
        """Expand `leaks` from patterns to items, keeping the highest-coverage chain and preferring verbatim on ties."""
        items = lookup_join(
            leaks,
            self.forms.select("pattern", "item_key", "item_id", "values"),
            ["pattern"],
        )
        is_reworded = F.exists(
            "bindings",
            lambda binding: F.col("values")[binding["slot"].cast("int")]
            != binding["value"],
        )
        per_item = items.withColumn("reworded", is_reworded).groupBy(
            "row_key", "doc_id", "item_key", "item_id"
        )
        best_chain_reworded = F.max_by(
            "reworded", F.struct("coverage", ~F.col("reworded"))
        )
        return per_item.agg(
            F.max("coverage").alias("coverage"), best_chain_reworded.alias("reworded")
        ).drop("item_key")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per document and `benchmark` item (`item_id`, `text`) that it contains.

    The output has `doc_id`, `item_id`, `coverage` (the matched fraction of the item), `reworded` (whether any slot
    changed) and `row_key` (a hash of the id and text). Matching ignores case, punctuation, the number of words in a
    slot and pronoun gender. Null and empty texts on either side match nothing, and long texts are not truncated.
    Null ids are reported as null, duplicate rows are reported once, and other columns are ignored.
    """
    index = _BenchmarkIndex(benchmark, rule)
    return index.leaked_items(index.leaks(index.sightings(docs), rule))


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return `doc_id`, `contaminated` and `n_items` per row, plus `item_id`, `coverage` and `match` of its top leak.

    The top leak has the highest coverage, with ties broken by smallest item id. `match` is `verbatim` or `reworded`.
    `shared_wording` flags texts containing a window common to many items, which alone is not a leak. Each row is
    evaluated on its own text, as in `find_leaks`. An empty benchmark flags nothing, and empty input gives empty output.
    """
    index = _BenchmarkIndex(benchmark, rule)
    candidate_windows = index.sightings(docs)
    match_type = (
        F.when(F.col("reworded"), "reworded").otherwise("verbatim").alias("match")
    )
    top_leak = F.min(
        F.struct(-F.col("coverage"), "item_id", "coverage", match_type)
    ).alias("leak")
    items = index.leaked_items(index.leaks(candidate_windows, rule))
    leaks = items.groupBy("row_key").agg(F.count("*").alias("n"), top_leak)
    common_matches = lookup_join(
        candidate_windows,
        index.windows.filter("common").select("window").distinct(),
        ["window"],
        "left_semi",
    )
    findings = leaks.join(
        common_matches.select("row_key", F.lit(True).alias("shared")).distinct(),
        "row_key",
        "full",
    )
    return lookup_join(
        docs.select("doc_id", _row_key().alias("row_key")),
        findings,
        ["row_key"],
        "left",
    ).select(
        "doc_id",
        F.col("n").isNotNull().alias("contaminated"),
        F.coalesce("n", F.lit(0)).alias("n_items"),
        "leak.item_id",
        F.coalesce("leak.coverage", F.lit(0.0)).alias("coverage"),
        "leak.match",
        F.col("shared").isNotNull().alias("shared_wording"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    uncut: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of `docs` that contain no `benchmark` item, unchanged.

    If passages were removed from the texts, pass the original documents as `uncut`. A row is then also dropped if it
    retains any window of an item it originally contained, so removing a passage cannot push a leak below the threshold.
    """
    index = _BenchmarkIndex(benchmark, rule)
    candidate_windows = index.sightings(docs)
    contaminated_keys = index.leaks(candidate_windows, rule).select("row_key")
    if uncut is not None:
        partial_leaks = index.leaks(candidate_windows, replace(rule, least_tokens=1))
        partial_leaks = materialize(
            partial_leaks.join(contaminated_keys, "row_key", "left_anti")
        )
        original_docs = select_id_and_text(uncut).join(
            materialize_join_side(partial_leaks.select("doc_id").distinct()),
            "doc_id",
            "left_semi",
        )
        original_leaks = index.leaks(index.sightings(original_docs), rule)
        contaminated_keys = contaminated_keys.union(
            partial_leaks.join(
                original_leaks, ["doc_id", "pattern"], "left_semi"
            ).select("row_key")
        )
    key_col = unique_column_name(docs, "key")
    return docs.join(
        materialize_join_side(contaminated_keys.distinct().toDF(key_col)),
        _row_key() == F.col(key_col),
        "left_anti",
    )


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _build_pattern_windows(forms: DataFrame, rule: LeakRule) -> DataFrame:
    """Return each pattern's windows with their `slot_numbers`, their `_SPANS` and the pattern's totals.

    `seeds` marks the windows that are not `common`. The pattern's rarest window is always a seed, in case all are common.
    """
    tokens = forms.dropDuplicates(["pattern"]).select(
        "pattern",
        "wording",
        F.posexplode(F.arrays_zip("windows", "slots")).alias("item_place", "token"),
    )
    tokens = tokens.withColumns(
        {"window": F.col("token.windows"), "slot": F.col("token.slots")}
    )
    window_starts = tokens.filter(F.col("window").isNotNull())
    with_frequency = lookup_join(
        window_starts,
        window_starts.groupBy("window").agg(
            F.count_distinct("wording").alias("sharing")
        ),
        ["window"],
    )
    tokens = with_frequency.unionByName(
        tokens.filter(F.col("window").isNull()), allowMissingColumns=True
    )

    pattern_spec = Window.partitionBy("pattern").orderBy("item_place")
    lookahead = rule.window - 1
    full_pattern_spec = pattern_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_common = F.col("sharing") > rule.most_sharing
    flagged_tokens = tokens.withColumn(
        "is_own", ~F.bool_or(is_common).over(pattern_spec.rowsBetween(-lookahead, 0))
    )
    counts = dict(
        zip(
            _SPANS,
            map(F.count_if, (F.lit(True), F.col("slot") != _NO_SLOT, F.col("is_own"))),
        )
    )
    spans = [
        F.array(
            *(
                count.over(pattern_spec.rowsBetween(Window.unboundedPreceding, end))
                for end in (-1, lookahead)
            )
        ).alias(name)
        for name, count in counts.items()
    ]
    frequency_order = F.when(
        F.col("window").isNotNull(), F.struct("sharing", "item_place")
    )
    return flagged_tokens.select(
        "window",
        "pattern",
        is_common.alias("common"),
        (
            ~is_common
            | (frequency_order == F.min(frequency_order).over(full_pattern_spec))
        ).alias("seeds"),
        F.collect_list("slot")
        .over(pattern_spec.rowsBetween(0, lookahead))
        .alias("slot_numbers"),
        *spans,
        *(
            count.over(full_pattern_spec).alias(name)
            for name, count in zip(_TOTALS, counts.values())
        ),
    ).filter(F.col("window").isNotNull())


def _find_match_runs(matches: DataFrame) -> DataFrame:
    """Group consecutive matching windows into runs. All runs of a document and pattern land in the same partition."""
    first_token = F.col("tokens")[0]
    with_offset = matches.repartition("row_key", "pattern").withColumn(
        "offset", F.col("text_place") - first_token
    )
    run_id = first_token - F.dense_rank().over(
        Window.partitionBy("row_key", "pattern", "offset").orderBy(first_token)
    )
    slot_bindings = F.filter(
        F.arrays_zip("slot_numbers", "values"),
        lambda token: token["slot_numbers"] != _NO_SLOT,
    )
    return (
        with_offset.withColumn("run", run_id)
        .groupBy(*_PAIR_COLUMNS, "offset", "run")
        .agg(
            *(
                F.array(F.min(F.col(name)[0]), F.max(F.col(name)[1])).alias(name)
                for name in _SPANS
            ),
            F.array_distinct(F.flatten(F.collect_set(slot_bindings))).alias("bindings"),
        )
    )


def _detect_leaks(rule: LeakRule, chunks: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    def to_match_run(row: dict) -> MatchRun:
        bindings = frozenset(tuple(binding.values()) for binding in row["bindings"])
        return MatchRun(row["offset"], *(tuple(row[name]) for name in _SPANS), bindings)

    rows_by_pair = groupby(
        (row for chunk in chunks for row in chunk.to_pylist()),
        itemgetter(*_PAIR_COLUMNS),
    )
    leaks = (
        (row_key, doc_id, pattern, matched_tokens / totals[0], list(bindings))
        for (row_key, pattern, doc_id, *totals), rows in rows_by_pair
        for matched_tokens, bindings in find_leaking_chains(
            map(to_match_run, rows), rule, *totals
        )
    )
    while batch := list(islice(leaks, _LEAKS_PER_BATCH)):
        yield dict(
            zip(
                ("row_key", "doc_id", "pattern", "coverage", "bindings"),
                map(list, zip(*batch)),
            )
        )


def _build_bloom_filter(windows: DataFrame, cells: int) -> np.ndarray:
    entries = map_chunks(
        windows.select("window"), partial(_bloom_entries, cells), "cell long, bits long"
    )
    cell_bits = entries.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    bloom = np.zeros(cells, np.int64)
    bloom[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy()
    return bloom


def _bloom_entries(cells: int, chunk: pa.RecordBatch) -> dict:
    keys = chunk["window"].to_numpy().view(np.uint64)
    return {"cell": _bloom_cell_indices(keys, cells), "bits": _bloom_bit_masks(keys)}


def _bloom_cell_indices(keys: np.ndarray, cells: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(cells) >> np.uint64(32)).view(np.int64)


def _bloom_bit_masks(keys: np.ndarray) -> np.ndarray:
    signed = keys.view(np.int64)
    return (
        1 << (signed & 63)
        | 1 << (signed >> 6 & 63)
        | 1 << (signed >> 12 & 63)
        | 1 << (signed >> 18 & 63)
    )


def _build_item_forms(window: int, chunks: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Tokenize benchmark items. `wording` hashes an item's symbols; `pattern` also encodes which slots share a value."""
    for chunk in chunks:
        for form in tokenize_texts(chunk["text"]):
            positions, slots = concat_ranges(
                np.zeros_like(form.lengths), form.lengths
            ), _assign_slot_numbers(form)
            token_hashes = hash_pairs(form.symbols, positions)
            wordings, patterns = (
                np.diff(np.append(np.uint64(0), np.cumsum(hashes))[form.offsets])
                for hashes in (token_hashes, hash_pairs(token_hashes, slots - _NO_SLOT))
            )
            widths = np.minimum(form.lengths, window)
            for width in np.unique(widths[widths > 0]).tolist():
                item_indices, (keys, _, text_indices) = np.flatnonzero(
                    widths == width
                ), form.windows(width)
                lengths = form.lengths[item_indices]
                token_indices = concat_ranges(
                    form.offsets[item_indices], form.lengths[item_indices]
                )
                yield {
                    "item_key": chunk["item_key"].take(item_indices),
                    "item_id": chunk["item_id"].take(item_indices),
                    "wording": wordings[item_indices].view(np.int64),
                    "pattern": patterns[item_indices].view(np.int64),
                    "width": np.full(len(item_indices), width),
                    "windows": to_list_array(
                        keys[widths[text_indices] == width].view(np.int64),
                        lengths_to_offsets(lengths - width + 1),
                    ),
                    "slots": to_list_array(
                        slots[token_indices], lengths_to_offsets(lengths)
                    ),
                    "values": to_list_array(
                        form.values[token_indices].view(np.int64),
                        lengths_to_offsets(lengths),
                    ),
                }


def _assign_slot_numbers(form: TokenizedTexts) -> np.ndarray:
    """Number each slot by the position of the first slot in its text with the same value."""
    slot_indices = np.flatnonzero(form.is_slot)
    text_indices = lengths_to_segment_ids(form.lengths)[slot_indices]
    _, first_indices, inverse = np.unique(
        hash_pairs(form.values[slot_indices], text_indices),
        return_index=True,
        return_inverse=True,
    )
    slot_numbers = np.full(len(form.symbols), _NO_SLOT)
    slot_numbers[slot_indices] = (
        slot_indices[first_indices[inverse]] - form.offsets[text_indices]
    )
    return slot_numbers


def _extract_text_windows(
    bloom: Broadcast,
    widths: Sequence[int],
    shortest: int,
    chunks: Iterable[pa.RecordBatch],
) -> Iterator[dict]:
    """Yield the windows that pass the Bloom filter. Windows narrower than `shortest` must span a whole line or text."""
    short_widths = [width for width in widths if width < shortest]
    for chunk in chunks:
        passages = [(chunk["text"], np.arange(len(chunk)), widths)]
        if short_widths:
            lines = pc.split_pattern(chunk["text"], "\n")
            passages.append(
                (
                    lines.flatten(),
                    pc.list_parent_indices(lines).to_numpy(),
                    short_widths,
                )
            )
        for texts, row_indices, scan_widths in passages:
            for form, width in product(tokenize_texts(texts), scan_widths):
                keys, starts, text_indices = form.windows(width)
                hits = _probe_bloom_filter(bloom.value, keys)
                if width < shortest:
                    hits = hits[form.lengths[text_indices[hits]] == width]
                starts = starts[hits]
                text_indices = text_indices[hits]
                values = form.values[(starts[:, None] + np.arange(width)).ravel()].view(
                    np.int64
                )
                yield {
                    "window": keys[hits].view(np.int64),
                    "row_key": chunk["row_key"].take(row_indices[text_indices]),
                    "doc_id": chunk["doc_id"].take(row_indices[text_indices]),
                    "text_place": starts - form.offsets[text_indices],
                    "values": to_list_array(values, width * np.arange(len(starts) + 1)),
                }


def _probe_bloom_filter(bloom: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indices of the keys that may be in the Bloom filter."""
    cells = bloom[_bloom_cell_indices(keys, len(bloom))]
    occupied = np.flatnonzero(cells)
    return occupied[_bloom_bit_masks(keys[occupied]) & ~cells[occupied] == 0]
