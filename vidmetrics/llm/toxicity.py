"""Score document toxicity with a learned lexicon, using fuzzy matching and context such as quotation.

Each word that matches a term is a hit. Its weight is the term's strength at that edit distance, increased if the
surrounding words address someone and decreased if they quote, report or negate it. Terms with false positives in clean
examples are also discounted more in longer texts. A logistic calibration curve maps a text's summed hits to a probability.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidmetrics.llm.arrays import to_list_array, lengths_to_segment_ids, sorted_distinct
from vidmetrics.llm.examples import sample_examples
from vidmetrics.llm.frames import add_columns, map_chunks, valid_utf8_text
from vidmetrics.llm.lexicon import NO_MATCH, STEM_WILDCARD, FuzzyLexicon
from vidmetrics.llm.ordinal import OrdinalModel, SparseMatrix, fit_ordinal
from vidmetrics.llm.words import Words, in_word_list
from vidmetrics.scratch import materialize, materialize_with_metrics

# Matches a word (possibly obfuscated with symbols), a quotation mark, or a clause delimiter.
_TOKEN_PATTERN = r'[\pL\pM\pN]+(?:[*@$!][\pL\pM\pN]+)*|["“”„«»,.;!?]'
_OBFUSCATION_PATTERN = r"[\pN*@$!]"
_QUOTATION_MARKS = tuple('"“”„«»')
_CLAUSE_DELIMITERS = tuple(",.;!?")

# Prior weights for hits at edit distances 0, 1 and 2, before adjusting to the training examples.
_EDIT_DISTANCE_WEIGHTS = np.array([1.0, 0.9, 0.8])
# Before calibration, one full-strength hit in a neutral context is just enough to classify a text as toxic.
_PRIOR_CALIBRATION = OrdinalModel(np.array([5.5]), np.array([3.0]))

_STEM_LENGTHS = range(3, 9)
_MIN_TOXIC_FRACTION = 0.5
_MIN_LOG_LIKELIHOOD_RATIO = 6.0
# In at least this many toxic examples, a term must reach this fraction of the example's highest term significance.
_LEAST_EXPLAINED = 2
_LEAST_RELATIVE_STRENGTH = 0.1

_EXAMPLE_HITS_SCHEMA = (
    "doc_id long, label int, length long, cells array<int>, factors array<double>"
)


@dataclass(frozen=True)
class Tokens(Words):
    """Word and quotation mark tokens, with the start position of each text and clause."""

    clause_starts: np.ndarray


@dataclass(frozen=True)
class ContextConfig:
    """Settings for weighting a hit by cue words within `words` tokens and quotation marks within `quoted_words`.

    A reporting or negation cue applies until the end of its clause. It does not discount a hit if someone is addressed
    in between ("I said you are ..."), unless it is a `naming` verb ("they called you ...") or a negated reporting cue.
    """

    words: int = 4
    quoted_words: int = 30
    addressing: tuple[str, ...] = ("you", "your", "yourself", "yourselves", "u", "ur")
    naming: tuple[str, ...] = ("called", "calling")
    reporting: tuple[str, ...] = (
        "insult",
        "quote",
        "quoted",
        "said",
        "slur",
        "term",
        "word",
    )
    denying: tuple[str, ...] = ("not", "never", "isn", "aren", "wasn")
    addressed_factor: float = 1.5
    mentioned_factor: float = 0.2
    denied_factor: float = 0.4

    def factors(
        self, tokens: Tokens, hit_positions: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Return the context factor for each token in `hit_positions`, given the index of its text."""
        text_starts = tokens.offsets[text_indices]
        text_ends = tokens.offsets[text_indices + 1]

        def find_positions(cues: Sequence[str]) -> np.ndarray:
            return np.flatnonzero(in_word_list(tokens.vocabulary, cues)[tokens.codes])

        def find_preceding(positions: np.ndarray) -> np.ndarray:
            return np.append(-1, positions)[
                np.searchsorted(positions, hit_positions, side="right")
            ]

        def has_nearby(positions: np.ndarray, before: int, after: int) -> np.ndarray:
            start = np.maximum(hit_positions - before, text_starts)
            end = np.minimum(hit_positions + 1 + after, text_ends)
            return np.searchsorted(positions, end) > np.searchsorted(positions, start)

        quote_marks = find_positions(_QUOTATION_MARKS)
        address_cues = find_positions(self.addressing)
        in_open_quote = (
            np.searchsorted(quote_marks, hit_positions)
            - np.searchsorted(quote_marks, text_starts)
        ) % 2 == 1
        is_quoted = (
            in_open_quote
            & has_nearby(quote_marks, self.quoted_words, 0)
            & has_nearby(quote_marks, 0, self.quoted_words)
        )

        report_cues = find_positions(self.reporting)
        negation_cues = find_positions(self.denying)
        negated_reports = np.setdiff1d(
            np.intersect1d(report_cues, negation_cues + 1), tokens.clause_starts
        )
        scope_start = np.maximum(
            hit_positions - self.words, find_preceding(tokens.clause_starts)
        )
        scope_start_after_address = np.maximum(
            scope_start, find_preceding(address_cues)
        )
        is_reported = (
            find_preceding(np.union1d(find_positions(self.naming), negated_reports))
            >= scope_start
        )
        is_mentioned = (
            is_quoted
            | is_reported
            | (find_preceding(report_cues) >= scope_start_after_address)
        )
        conditions = [
            is_mentioned,
            find_preceding(negation_cues) >= scope_start_after_address,
            has_nearby(address_cues, self.words, self.words),
        ]
        return np.select(
            conditions,
            [self.mentioned_factor, self.denied_factor, self.addressed_factor],
            1.0,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon-based toxicity classifier. `harmless` is an allowlist of words that never count as hits.

    `strengths` and `accident_odds` have one cell per term and edit distance. `accident_odds` holds the odds that a hit
    is a false positive, per token of its text.

    Stems only match exactly, so misspellings are matched through `inflections`: whole words with their own edit distance
    limits, each mapped to the index of its stem. Inflections share their stem's cells and fuzzy matches.
    """

    terms: Sequence[str]
    strengths: np.ndarray
    accident_odds: np.ndarray
    harmless: Sequence[str] = ()
    context: ContextConfig = ContextConfig()
    curve: OrdinalModel = _PRIOR_CALIBRATION
    inflections: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def from_lexicon(
        cls, strengths: Mapping[str, float], harmless: Sequence[str] = ()
    ) -> ToxicityModel:
        """Build a model from lowercase terms with strengths between 0 and 1. A term that ends in `*` is a stem."""
        strengths_by_distance = np.outer(
            list(strengths.values()), _EDIT_DISTANCE_WEIGHTS
        )
        return cls(
            list(strengths),
            strengths_by_distance,
            np.zeros_like(strengths_by_distance),
            harmless,
        )

    @cached_property
    def lexicon(self) -> FuzzyLexicon:
        return FuzzyLexicon([*self.terms, *self.inflections])

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the matching term (or `NO_MATCH`) and the edit distance for each word.

        An inflection obfuscated with digits or symbols is not an accidental near match, so it counts as exact.
        """
        term_ids, distances = self.lexicon.match(words)
        inflection_indices = np.flatnonzero(term_ids >= len(self.terms))
        is_obfuscated = pc.match_substring_regex(
            words.take(inflection_indices), _OBFUSCATION_PATTERN
        ).to_numpy(zero_copy_only=False)
        distances[inflection_indices[is_obfuscated]] = 0
        term_ids[inflection_indices] = np.fromiter(self.inflections.values(), int)[
            term_ids[inflection_indices] - len(self.terms)
        ]
        return term_ids, distances

    def hits(self, tokens: Tokens) -> tuple[SparseMatrix, Words]:
        """Return each text's summed context factors per (term, edit distance) cell, and its matched words."""
        term_ids, distances = self.match(tokens.vocabulary)
        hit_positions = np.flatnonzero(
            ((term_ids != NO_MATCH) & ~in_word_list(tokens.vocabulary, self.harmless))[
                tokens.codes
            ]
        )
        matched_words = Words(
            tokens.vocabulary,
            tokens.codes[hit_positions],
            np.searchsorted(hit_positions, tokens.offsets),
        )
        text_indices = matched_words.owners()
        cells = (term_ids * len(_EDIT_DISTANCE_WEIGHTS) + distances)[
            matched_words.codes
        ]
        entry_keys, entry_indices = np.unique(
            text_indices << 32 | cells, return_inverse=True
        )
        factors = np.bincount(
            entry_indices, self.context.factors(tokens, hit_positions, text_indices)
        ).astype(float)
        return (
            SparseMatrix(len(tokens.lengths), *np.divmod(entry_keys, 1 << 32), factors),
            matched_words,
        )

    def evidence(self, hits: SparseMatrix, lengths: np.ndarray) -> SparseMatrix:
        """Return the calibration curve's input for texts of the given `lengths`: log1p of their summed hit strength."""
        true_positive_probs = 1 / (
            1 + self.accident_odds.ravel()[hits.columns] * lengths[hits.rows]
        )
        total_strengths = replace(hits, values=hits.values * true_positive_probs).times(
            self.strengths.ravel()
        )
        return SparseMatrix(
            hits.count,
            np.arange(hits.count),
            np.zeros(hits.count, int),
            np.log1p(total_strengths),
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    context: ContextConfig = ContextConfig(),
) -> ToxicityModel:
    """Learn the terms, allowlist and calibration curve from `labels` with `doc_id` and `toxic` (0 or 1).

    Training uses at most `max_examples` documents; see `sample_examples` for null and duplicate handling. The model is
    sent to every task and holds every significant term and harmless fuzzy match in the examples, so its size is bounded
    by their vocabulary. Each stem includes all of its inflections that are significant on their own.
    Unless there are both toxic and clean examples, no terms are learned and every text gets the same score.
    """
    examples = sample_examples(
        docs, labels, F.col("toxic").cast("int") > 0, max_examples
    )
    example_words, metrics = materialize_with_metrics(
        map_chunks(
            examples,
            _extract_example_words,
            "doc_id long, label int, words array<string>",
        ),
        toxic_share=(F.count_if(F.col("label") == 1) + 1) / (F.count("*") + 2),
    )
    occurrences = example_words.select(
        "doc_id", "label", F.explode("words").alias("word")
    )
    word_counts = materialize(
        occurrences.groupBy("word").agg(
            F.sum("label").alias("toxic"), F.count("*").alias("all")
        )
    )
    candidates = _find_candidate_terms(word_counts, metrics["toxic_share"])
    model = ToxicityModel.from_lexicon(_select_terms(occurrences, candidates))
    model = replace(
        model, context=context, inflections=_find_inflections(model.terms, candidates)
    )
    model = _adjust_for_fuzzy_matches(model, word_counts)
    return _calibrate_model(
        model,
        map_chunks(
            examples, partial(_extract_example_hits, model), _EXAMPLE_HITS_SCHEMA
        ).toArrow(),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the `toxicity` probability and the distinct `toxic_words` that contributed to it.

    Rows are scored independently on their full text, so ids and duplicates have no effect. A null or empty text scores
    like any text without hits. Existing columns with the output names are replaced, and empty input gives empty output.
    """
    return add_columns(
        docs,
        partial(_score_chunk, model),
        "toxicity double, toxic_words array<string>",
        text=valid_utf8_text(),
    )


def drop_toxic_docs(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` whose toxicity is below `threshold`, unchanged."""
    scored_df = score_toxicity(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored_df.filter(F.col("toxicity") < threshold).select("row.*")


def _word_stems() -> Column:
    word = F.col("word")
    stems = (
        F.when(F.length(word) > n, F.concat(word.substr(1, n), F.lit(STEM_WILDCARD)))
        for n in _STEM_LENGTHS
    )
    return F.array_compact(F.array(*stems))


def _find_candidate_terms(word_counts: DataFrame, toxic_base_rate: float) -> DataFrame:
    """Return the words, and stems shared by several words, that are significantly overrepresented in toxic examples."""
    by_stem = word_counts.withColumn("term", F.explode(_word_stems())).groupBy("term")
    stem_counts = by_stem.agg(
        F.sum("toxic").alias("toxic"),
        F.sum("all").alias("all"),
        F.max("toxic").alias("commonest"),
    )
    term_counts = (
        stem_counts.filter(2 * F.col("commonest") <= F.col("toxic"))
        .drop("commonest")
        .union(word_counts)
    )
    toxic_count = F.col("toxic")
    clean_count = F.col("all") - F.col("toxic")
    toxic_rate = F.col("toxic") / F.col("all")
    clean_log_ratio = F.coalesce(
        clean_count * F.log((1 - toxic_rate) / (1 - toxic_base_rate)), F.lit(0.0)
    )
    scored_terms = term_counts.filter(
        toxic_rate > max(_MIN_TOXIC_FRACTION, toxic_base_rate)
    ).select(
        "term",
        (toxic_count * F.log(toxic_rate / toxic_base_rate) + clean_log_ratio).alias(
            "significance"
        ),
        (toxic_count / (F.col("all") + 3)).alias("strength"),
    )
    return scored_terms.filter(F.col("significance") >= _MIN_LOG_LIKELIHOOD_RATIO)


def _select_terms(occurrences: DataFrame, candidates: DataFrame) -> dict[str, float]:
    """Select the most significant candidates that explain toxic examples rather than just co-occur with toxic terms."""
    doc_terms = occurrences.filter(F.col("label") == 1).select(
        "doc_id", F.explode(F.array_append(_word_stems(), F.col("word")))
    )
    doc_candidates = (
        doc_terms.toDF("doc_id", "term").distinct().join(candidates, "term")
    )
    relative_significance = F.col("significance") / F.max("significance").over(
        Window.partitionBy("doc_id")
    )
    explanatory_terms = doc_candidates.withColumn(
        "relative", relative_significance
    ).filter(F.col("relative") >= _LEAST_RELATIVE_STRENGTH)
    term_support = explanatory_terms.groupBy("term", "significance", "strength").count()
    sort_cols = [F.desc("significance"), F.length("term").desc(), "term"]
    ranked_terms = term_support.filter(F.col("count") >= _LEAST_EXPLAINED).orderBy(
        *sort_cols
    )
    selected: dict[str, float] = {}
    stems_of_selected: set[str] = set()
    for row in ranked_terms.collect():
        if row.term not in stems_of_selected and selected.keys().isdisjoint(
            _covering_stems(row.term)
        ):
            selected[row.term] = row.strength
            stems_of_selected.update(_covering_stems(row.term))
    return selected


def _covering_stems(term: str) -> list[str]:
    return [
        term[:length] + STEM_WILDCARD for length in _STEM_LENGTHS if length < len(term)
    ]


def _find_inflections(terms: Sequence[str], candidates: DataFrame) -> dict[str, int]:
    """Map each candidate word covered by a stem in `terms` to the index of that stem."""
    term_ids = {term: index for index, term in enumerate(terms)}
    words = sorted(
        word
        for (word,) in candidates.select("term")
        .filter(~F.col("term").endswith(STEM_WILDCARD))
        .collect()
    )
    return {
        word: term_ids[stem]
        for word in words
        for stem in _covering_stems(word)
        if stem in term_ids
    }


def _adjust_for_fuzzy_matches(
    model: ToxicityModel, word_counts: DataFrame
) -> ToxicityModel:
    """Allowlist clean words that match a term, and down-weight the term's fuzzy matches by the number of such words."""
    mostly_clean_words = word_counts.filter(2 * F.col("toxic") < F.col("all")).select(
        "word", "all"
    )
    matches_df = map_chunks(
        mostly_clean_words,
        partial(_find_fuzzy_matches, model),
        "word string, all long, term int, distance int",
    )
    clean_matches = matches_df.toArrow().sort_by("word")
    ambiguity = np.ones_like(model.strengths)
    # A stem collects the fuzzy matches of all its inflections, so average the count over them.
    term_ids = clean_matches["term"].to_numpy()
    inflection_counts = np.bincount(
        np.fromiter(model.inflections.values(), int), minlength=len(model.terms)
    )
    np.add.at(
        ambiguity,
        (term_ids, clean_matches["distance"].to_numpy()),
        1 / np.maximum(inflection_counts[term_ids], 1),
    )
    ambiguity[:, 0] = 1
    # Words seen only once remain hits. During calibration they act as a proxy for unseen false positives.
    harmless = clean_matches.filter(pc.field("all") > 1)["word"].to_pylist()
    return replace(model, strengths=model.strengths / ambiguity, harmless=harmless)


def _calibrate_model(model: ToxicityModel, examples: pa.Table) -> ToxicityModel:
    """Fit the false positive odds, then the curve. False positive rates are per token; toxic hit rates are per text."""
    examples = examples.sort_by("doc_id")
    labels = examples["label"].to_numpy()
    lengths = examples["length"].to_numpy()
    cells, factors = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("cells", "factors")
    )
    hits = SparseMatrix(
        len(examples),
        lengths_to_segment_ids(pc.list_value_length(examples["cells"]).to_numpy()),
        cells,
        factors,
    )
    clean_counts, toxic_counts = (
        np.bincount(cells[labels[hits.rows] == label], minlength=model.strengths.size)
        for label in (0, 1)
    )
    false_positive_rates = clean_counts / (lengths[labels == 0].sum() + 1)
    toxic_rates = (toxic_counts + 1) / (len(examples) + 1)
    model = replace(
        model,
        accident_odds=(false_positive_rates / toxic_rates).reshape(
            model.strengths.shape
        ),
    )
    return replace(
        model,
        curve=fit_ordinal(
            model.evidence(hits, lengths), labels, _PRIOR_CALIBRATION, penalty=1
        ),
    )


def _tokens(texts: pa.Array) -> Tokens:
    words = Words.split(texts)
    raw_tokens = replace(words, vocabulary=pc.utf8_lower(words.vocabulary)).tokens(
        _TOKEN_PATTERN
    )
    delimiter_positions = np.flatnonzero(
        in_word_list(raw_tokens.vocabulary, _CLAUSE_DELIMITERS)[raw_tokens.codes]
    )
    offsets = raw_tokens.offsets - np.searchsorted(
        delimiter_positions, raw_tokens.offsets
    )
    clause_starts = sorted_distinct(
        np.append(offsets, delimiter_positions - np.arange(len(delimiter_positions)))
    )
    return Tokens(
        raw_tokens.vocabulary,
        np.delete(raw_tokens.codes, delimiter_positions),
        offsets,
        clause_starts,
    )


def _distinct_words_per_text(words: Words) -> pa.ListArray:
    """Return each text's distinct words in alphabetical order."""
    distinct_codes = sorted_distinct(words.codes)
    alphabetical_codes = distinct_codes[
        pc.sort_indices(words.vocabulary.take(distinct_codes)).to_numpy()
    ]
    ranks = np.zeros(len(words.vocabulary), np.int64)
    ranks[alphabetical_codes] = np.arange(len(distinct_codes))
    text_indices, word_ranks = np.divmod(
        sorted_distinct(words.owners() << 32 | ranks[words.codes]), 1 << 32
    )
    return to_list_array(
        words.vocabulary.take(alphabetical_codes[word_ranks]),
        np.searchsorted(text_indices, np.arange(len(words.offsets))),
    )


def _extract_example_words(chunk: pa.RecordBatch) -> dict:
    return {
        "doc_id": chunk["doc_id"],
        "label": chunk["label"],
        "words": _distinct_words_per_text(_tokens(chunk["text"])),
    }


def _find_fuzzy_matches(model: ToxicityModel, chunk: pa.RecordBatch) -> dict:
    term_ids, distances = model.match(chunk["word"])
    is_match = term_ids != NO_MATCH
    matched_rows = chunk.filter(is_match)
    return {
        "word": matched_rows["word"],
        "all": matched_rows["all"],
        "term": term_ids[is_match],
        "distance": distances[is_match],
    }


def _extract_example_hits(model: ToxicityModel, chunk: pa.RecordBatch) -> dict:
    tokens = _tokens(chunk["text"])
    hits, _ = model.hits(tokens)
    offsets = np.searchsorted(hits.rows, np.arange(len(chunk) + 1))
    return {
        "doc_id": chunk["doc_id"],
        "label": chunk["label"],
        "length": tokens.lengths,
        "cells": to_list_array(hits.columns.astype(np.int32), offsets),
        "factors": to_list_array(hits.values, offsets),
    }


def _score_chunk(model: ToxicityModel, chunk: pa.RecordBatch) -> dict:
    tokens = _tokens(chunk["text"])
    hits, matched_words = model.hits(tokens)
    toxicity = model.curve.tail_probabilities(model.evidence(hits, tokens.lengths))[
        :, 0
    ]
    return {
        "toxicity": toxicity,
        "toxic_words": _distinct_words_per_text(matched_words),
    }
