"""Detect licence notices and texts by the Dice coefficient between their word bigrams and known templates.

A notice is usually a small part of a document, so the full text, paragraphs, lines and sentences are each scored
as passages. Two lossless filters prune almost all comparisons: a passage must have roughly as many bigrams as the
template, and it must contain one of a few prefilter words without which too few bigrams could match.

Notices do not always align with passage boundaries, so sliding word windows that span those boundaries are also
scored, against templates that share enough bigrams with the document. The whole scan is a single column expression
and needs no shuffle.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidmetrics.llm.licence_templates import LicenceTemplate, standard_templates

# These patterns must behave identically in Spark (for documents) and Python (for templates).
_SEPARATOR_PATTERN = "[^a-z0-9ß-῿぀-퟿]+"
_COPYRIGHT_YEARS_PATTERN = r"(copyright|\(c\)|©)[ (c)©]*[0-9]{4}([ ,-]+[0-9]{4})*+"

# The most common English words, which appear in almost every text.
_STOP_WORDS = frozenset(
    "a all an and any as at be by for in is it not of on or that the this to with you".split()
)

_TEMPLATES_SCHEMA = "array<struct<licence: string, bigrams: array<string>, words: int>>"
_EPSILON = 1e-9


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Add `licences`, an array of (`licence`, `dice`) matches sorted best first, and the top match as those two columns.

    A passage matches its closest template if the Dice coefficient is at least `threshold`; ties are broken
    alphabetically by licence. Matching ignores case, punctuation, copyright years and the licence/license spelling.

    A word window matches in the same way, unless it overlaps one with a higher score, or an equal score and more
    shared bigrams. Windows shorter than the template are scored as if padded with non-matching words. Otherwise a
    prefix such as "this work is licensed under the" would match a notice regardless of the name that follows.

    Each row is scanned independently on its full text, so ids and duplicates have no effect. If nothing matches, as
    with null or empty text, the array is empty and the other two columns are null. Existing columns with these three
    names are overwritten, and empty input gives empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    tokenised_templates = [
        (template.licence, normalise_words(template.text))
        for template in (standard_templates() if templates is None else templates)
    ]
    prefilter_words = _select_prefilter_words(
        [set(pairwise(words)) for _, words in tokenised_templates], threshold
    )
    template_records = [
        {
            "licence": licence,
            "bigrams": sorted(set(map(" ".join, pairwise(words)))),
            "words": len(words),
        }
        for licence, words in tokenised_templates
        if len(words) > 1
    ]
    templates_col = F.from_json(F.lit(json.dumps(template_records)), _TEMPLATES_SCHEMA)

    def passes_prefilter(words: Column) -> Column:
        return F.exists(words, lambda word: word.isin(prefilter_words))

    def find_matches(text: Column) -> Column:
        passages = F.filter(
            F.transform(_split_passages(text), _words), passes_prefilter
        )
        bigram_sets = F.transform(
            passages, lambda words: F.array_distinct(_bigrams(words))
        )
        passage_matches = F.array_compact(
            F.transform(
                bigram_sets,
                lambda bigrams: _closest_template(bigrams, templates_col, threshold),
            )
        )
        window_matches = _let(
            _let(_words(text), _bigrams),
            lambda bigrams: _closest_windows(bigrams, templates_col, threshold),
        )
        return F.sort_array(F.concat(passage_matches, window_matches))

    text = F.replace(
        F.lower(F.coalesce(F.col("text").cast("string"), F.lit(""))),
        F.lit("licenc"),
        F.lit("licens"),
    )
    matches = F.when(
        passes_prefilter(F.split(text, _SEPARATOR_PATTERN)),
        _let(F.regexp_replace(text, _COPYRIGHT_YEARS_PATTERN, " "), find_matches),
    )
    best_match = F.get("licences", 0)
    scanned = docs.withColumn(
        "licences", _best_per_licence(matches.otherwise(F.array()))
    )
    return scanned.withColumns(
        {"licence": best_match["licence"], "dice": best_match["dice"]}
    )


def normalise_words(text: str) -> list[str]:
    """Tokenise a template using the same normalisation that is applied to documents."""
    normalised = re.sub(
        _COPYRIGHT_YEARS_PATTERN, " ", text.lower().replace("licenc", "licens")
    )
    return [word for word in re.split(_SEPARATOR_PATTERN, normalised) if word]


def _select_prefilter_words(
    template_bigrams: Sequence[set[tuple[str, str]]], threshold: float
) -> list[str]:
    """Select words such that every match contains at least one: without them, too few template bigrams remain.

    Long words shared by many templates are picked first and stop words last, to keep the prefilter selective.
    """
    vocabularies = [
        {word for bigram in bigrams for word in bigram} for bigrams in template_bigrams
    ]
    template_counts = Counter(
        word for vocabulary in vocabularies for word in vocabulary
    )
    priority = {
        word: (word in _STOP_WORDS, -min(len(word), 7), -count, word)
        for word, count in template_counts.items()
    }
    selected: set[str] = set()
    for bigrams, vocabulary in sorted(
        zip(template_bigrams, vocabularies), key=lambda template: len(template[0])
    ):
        min_overlap = threshold / (2 - threshold) * len(bigrams) - _EPSILON
        for word in sorted(vocabulary, key=priority.get):
            if sum(selected.isdisjoint(bigram) for bigram in bigrams) < min_overlap:
                break
            selected.add(word)
    return sorted(selected)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once however often `body` references it."""
    return F.transform(F.array(value), body)[0]


def _split_passages(text: Column) -> Column:
    parts = (
        F.split(text, boundary)
        for boundary in (r"\n[^a-z0-9\n]*\n", r"\n", r"\n|(?<=[.!?|])\s")
    )
    return F.array_distinct(F.concat(F.array(text), *parts))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, _SEPARATOR_PATTERN), "")


def _bigrams(words: Column) -> Column:
    count = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(
        F.slice(words, 1, count),
        F.slice(words, 2, count),
        lambda a, b: F.concat_ws(" ", a, b),
    )


def _closest_template(bigrams: Column, templates: Column, threshold: float) -> Column:
    """Return the highest-scoring template as a struct that sorts best first, or null if none meets `threshold`."""
    min_size_ratio = threshold / (2 - threshold) - _EPSILON

    def passes_size_filter(template: Column) -> Column:
        return (F.size(bigrams) / F.size(template["bigrams"])).between(
            min_size_ratio, 1 / min_size_ratio
        )

    def score_template(template: Column) -> Column:
        overlap = F.size(F.array_intersect(bigrams, template["bigrams"]))
        dice = 2 * overlap / (F.size(bigrams) + F.size(template["bigrams"]))
        return F.struct(
            (-dice).alias("negated_dice"), template["licence"].alias("licence")
        )

    scores = F.transform(F.filter(templates, passes_size_filter), score_template)
    return F.array_min(
        F.filter(scores, lambda score: -score["negated_dice"] >= threshold)
    )


def _closest_windows(bigrams: Column, templates: Column, threshold: float) -> Column:
    """Return the best non-overlapping matching windows of `bigrams`, with the same schema as `_closest_template`."""

    def find_windows(shared_bigrams: Column) -> Column:
        def has_min_overlap(template: Column) -> Column:
            overlap = F.size(F.array_intersect(template["bigrams"], shared_bigrams))
            return overlap >= _min_overlap(template, threshold)

        def match_at_positions(positions: Column) -> Column:
            def match_template(template: Column) -> Column:
                template_hits = F.filter(
                    positions,
                    lambda pos: F.array_contains(template["bigrams"], bigrams[pos]),
                )
                return _let(
                    template_hits,
                    lambda hits: _matching_windows(bigrams, hits, template, threshold),
                )

            return F.flatten(
                F.transform(F.filter(templates, has_min_overlap), match_template)
            )

        positions = F.transform(
            bigrams,
            lambda bigram, pos: F.when(F.array_contains(shared_bigrams, bigram), pos),
        )
        return _let(F.array_compact(positions), match_at_positions)

    windows = _let(
        F.array_intersect(bigrams, F.array_distinct(F.flatten(templates["bigrams"]))),
        find_windows,
    )
    non_overlapping = _let(F.sort_array(windows), _drop_overlapping_windows)
    return F.transform(
        non_overlapping,
        lambda window: window.dropFields("negated_common", "first", "last"),
    )


def _min_overlap(template: Column, threshold: float) -> Column:
    """Return the minimum number of bigrams a window must share with `template` to match it."""
    return F.greatest(
        F.ceil(threshold * F.size(template["bigrams"]) - _EPSILON), F.lit(1)
    ).cast("int")


def _matching_windows(
    bigrams: Column, hits: Column, template: Column, threshold: float
) -> Column:
    """Return the windows that match `template`, given the positions (`hits`) of its bigrams in the text.

    Extending a window to an adjacent hit never lowers the coefficient, so windows start and end at the boundaries of
    runs of hits. The threshold bounds how much longer than the template a window can be.
    """
    template_size = F.size(template["bigrams"])
    min_overlap = _min_overlap(template, threshold)
    max_length = F.least(
        F.ceil(template["words"] * (2 - threshold) / threshold), F.size(bigrams)
    ).cast("int")

    def score_span(first: Column, last: Column) -> Column:
        def score_window(window: Column) -> Column:
            overlap = F.size(F.array_intersect(window, template["bigrams"]))
            return F.struct(
                (
                    -2
                    * overlap
                    / (F.greatest(F.size(window), template_size) + template_size)
                ).alias("negated_dice"),
                (-overlap).alias("negated_common"),
                template["licence"].alias("licence"),
                first.alias("first"),
                last.alias("last"),
            )

        return _let(
            F.array_distinct(F.slice(bigrams, first + 1, last - first + 1)),
            score_window,
        )

    def score_windows_from(first: Column, hit_index: Column) -> Column:
        max_end = first + max_length - 1

        def is_window_end(last: Column, offset: Column) -> Column:
            return (last == max_end) | (last < max_end) & ~F.get(
                hits, hit_index + min_overlap + offset
            ).eqNullSafe(last + 1)

        is_window_start = ~F.get(hits, hit_index - 1).eqNullSafe(first - 1) & (
            F.get(hits, hit_index + min_overlap - 1) <= max_end
        )
        end_positions = F.filter(
            F.slice(hits, hit_index + min_overlap, max_length), is_window_end
        )
        return F.when(
            is_window_start,
            F.transform(end_positions, lambda last: score_span(first, last)),
        )

    windows = F.flatten(F.array_compact(F.transform(hits, score_windows_from)))
    return F.filter(windows, lambda window: -window["negated_dice"] >= threshold)


def _drop_overlapping_windows(windows: Column) -> Column:
    """Greedily keep each window that does not overlap one already kept. `windows` must be sorted best first."""

    def append_if_disjoint(acc: Column, window: Column) -> Column:
        overlaps = F.exists(
            acc,
            lambda other: (other["first"] <= window["last"])
            & (window["first"] <= other["last"]),
        )
        return F.when(overlaps, acc).otherwise(F.concat(acc, F.array(window)))

    return F.aggregate(windows, F.slice(windows, 1, 0), append_if_disjoint)


def _best_per_licence(matches: Column) -> Column:
    def append_if_new(acc: Column, match: Column) -> Column:
        entry = F.struct(
            match["licence"].alias("licence"), (-match["negated_dice"]).alias("dice")
        )
        is_duplicate = F.array_contains(acc["licence"], match["licence"])
        return F.when(is_duplicate, acc).otherwise(F.concat(acc, F.array(entry)))

    return F.aggregate(
        matches,
        F.array().cast("array<struct<licence: string, dice: double>>"),
        append_if_new,
    )
