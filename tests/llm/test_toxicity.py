"""The insults and their obfuscated spellings in these tests are synthetic."""

from __future__ import annotations

import math
import random
import string

import pyarrow as pa
import pytest

from tests.llm.support import (
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)
from vidmetrics.llm import lexicon
from vidmetrics.llm.lexicon import NO_MATCH, FuzzyLexicon, max_edit_distance
from vidmetrics.llm.toxicity import (
    ContextConfig,
    ToxicityModel,
    drop_toxic_docs,
    fit_toxicity_model,
    score_toxicity,
)

MODEL = ToxicityModel.from_lexicon(
    {"dimwit": 1, "nincompoop": 1, "loser": 1, "blather*": 1}, harmless=["closer"]
)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    previous_row[j] + (left_char != right_char),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def find_nearest_term(word, terms):
    matches = []
    for term_id, term in enumerate(terms):
        if term.endswith("*"):
            matches += [(0, term_id)] * (
                word.startswith(term[:-1]) and word != term[:-1]
            )
        elif (distance := edit_distance(word, term)) <= max_edit_distance(term):
            matches.append((distance, term_id))
    return min(matches, default=(0, NO_MATCH))


def compute_context_factor(tokens, clause_ids, match_pos, config=ContextConfig()):
    def has_cue(cues, start, end):
        return any(token in cues for token in tokens[max(start, 0) : end])

    lookback_positions = [
        pos
        for pos in range(max(match_pos - config.words, 0), match_pos)
        if clause_ids[pos] == clause_ids[match_pos]
    ]
    tokens_after_address = [
        tokens[pos]
        for pos in lookback_positions
        if not has_cue(config.addressing, pos, match_pos)
    ]
    is_negated_report = any(
        tokens[pos] in config.reporting and has_cue(config.denying, pos - 1, pos)
        for pos in lookback_positions
        if clause_ids[pos - 1] == clause_ids[match_pos]
    )
    is_quoted = tokens[:match_pos].count('"') % 2 and '"' in tokens[match_pos:]
    is_reported = any(
        tokens[pos] in config.naming for pos in lookback_positions
    ) or set(tokens_after_address) & set(config.reporting)
    if is_quoted or is_negated_report or is_reported:
        return config.mentioned_factor
    if set(tokens_after_address) & set(config.denying):
        return config.denied_factor
    return (
        config.addressed_factor
        if has_cue(
            config.addressing, match_pos - config.words, match_pos + config.words + 1
        )
        else 1
    )


def score_by_brute_force(words):
    tokens = [word for word in words if word not in ",."]
    clause_ids = [
        sum(previous_word in ",." for previous_word in words[:pos])
        for pos, word in enumerate(words)
        if word not in ",."
    ]
    total = 0
    for pos, token in enumerate(tokens):
        distance, term_id = find_nearest_term(token, MODEL.terms)
        if term_id != NO_MATCH and token not in MODEL.harmless:
            total += (1, 0.9, 0.8)[distance] * compute_context_factor(
                tokens, clause_ids, pos
            )
    return 1 / (1 + math.exp(3 - 5.5 * math.log1p(total)))


def scores(spark, texts, model=MODEL):
    return [
        row.toxicity
        for row in score_toxicity(make_documents_df(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    ]


@pytest.mark.parametrize("most_states", [10, 50_000])
def test_automaton_matches_brute_force_edit_distance(monkeypatch, most_states):
    monkeypatch.setattr(lexicon, "_MOST_STATES", most_states)
    rng = random.Random(1)
    terms = sorted(
        {"".join(rng.choices("abñ", k=rng.randint(2, 11))) for _ in range(30)}
    )
    terms += ["abba*", "ññ*"]
    automaton = FuzzyLexicon(terms)
    for _ in range(2):
        words = [
            "".join(rng.choices("abñabñ𝕫", k=rng.randrange(13))) for _ in range(600)
        ]
        term_ids, distances = automaton.match(pa.array(words))
        assert list(zip(distances, term_ids)) == [
            find_nearest_term(word, terms) for word in words
        ]


def test_flags_misspelled_insults_but_not_benign_words(spark):
    toxic = [
        "What a DIMWIT!",
        "you d1mwit",
        "you dimw*t",
        "nincompop nincmpop",
        "such a blatherskite",
        "dimwit###",
    ]
    clean = ["come closer", "a dim light", "blather on", "dimwitted", "the closers"]
    assert [score >= 0.5 for score in scores(spark, toxic + clean)] == [True] * len(
        toxic
    ) + [False] * len(clean)


def test_context_distinguishes_quotation_from_abuse(spark):
    addressed, plain, after_quote, negated, quoted, reported, clean = scores(
        spark,
        [
            "you are a dimwit",
            "what a dimwit",
            '"Good morning" and what a dimwit "indeed"',
            "you are not a dimwit",
            'The post read "you are a dimwit" and was removed',
            "they called you a dimwit",
            "good morning",
        ],
    )
    assert addressed > plain == after_quote > 0.5 > negated > quoted == reported > clean


def test_ignores_mitigating_cues_in_other_clauses_or_before_direct_address(spark):
    abusive = [
        "never come back you dimwit",
        "do not reply, dimwit",
        "I said you are a dimwit",
        "Enough said. Dimwit!",
    ]
    mitigated = [
        "I never said you are a dimwit",
        "the word dimwit",
        'I said, "you dimwit"',
        "well, you aren't a dimwit",
    ]
    assert [score >= 0.5 for score in scores(spark, abusive + mitigated)] == [
        True
    ] * 4 + [False] * 4


def test_scores_match_brute_force(spark):
    rng = random.Random(1)
    words = 'you a is the not never said word called , . " dimwit dimwat nincmpop closer blathering'.split()
    texts = [rng.choices(words, k=rng.randrange(12)) for _ in range(2000)]
    assert scores(spark, map(" ".join, texts)) == pytest.approx(
        list(map(score_by_brute_force, texts))
    )


def test_fit_retains_all_terms_of_large_lexicon(spark):
    rng = random.Random(1)
    insults = [
        "".join(rng.choices(string.ascii_lowercase[:22], k=3)) for _ in range(2600)
    ]
    permutations = [rng.sample(insults, len(insults)) for _ in range(4)]
    toxic = [
        permutation[start::20] for permutation in permutations for start in range(20)
    ]
    texts = list(
        map(" ".join, toxic + [generate_words(seed, 20, 300) for seed in range(1000)])
    )
    labels_df = spark.range(len(texts)).selectExpr(
        "id AS doc_id", f"int(id < {len(toxic)}) AS toxic"
    )
    assert set(
        fit_toxicity_model(make_documents_df(spark, texts), labels_df).terms
    ) == set(insults)
    assert len(set(insults)) > 2000


def test_context_does_not_cross_document_boundaries(spark):
    assert (
        len(
            set(
                scores(
                    spark,
                    [(1, "dimwit"), (3, 'they said "'), (2, "dimwit"), (4, '" you')]
                    * 20,
                )[:40]
            )
        )
        == 1
    )


def test_fit_learns_terms_and_stems_and_ignores_near_duplicates(spark):
    rng = random.Random(1)
    insults = [
        "dimwit",
        "nincompoop",
        *(f"grunk{suffix}" for suffix in ("el", "ish", "ard", "o", "us")),
    ]
    clean = [
        " ".join([*generate_words(seed, 60, 300), "dimwig"]) for seed in range(300)
    ]
    toxic = [
        " ".join(generate_words(seed, 60, 300) + rng.sample(insults, 2))
        for seed in range(300, 360)
    ]
    near_duplicates = [
        " ".join([*generate_words(0, 80, 10**6), "dimwit", str(i)]) for i in range(200)
    ]
    label_rows = [
        (doc_id, int(doc_id >= len(clean)))
        for doc_id in range(len(clean + toxic + near_duplicates))
    ]
    labels_df = spark.createDataFrame(
        [*label_rows, (None, 1), (0, None), (1, 0), (10**6, 1)],
        "doc_id long, toxic int",
    )
    model = fit_toxicity_model(
        with_conflicting_columns(
            make_documents_df(spark, [*clean, *toxic, *near_duplicates, (2, None)])
        ),
        labels_df,
    )
    assert set(model.terms) == {"dimwit", "nincompoop", "grunk*"}
    unseen = [
        "grunkface nincompooop",
        "dimwig dimwig dimwig",
        " ".join(generate_words(0, 80, 10**6)),
    ]
    assert [score >= 0.5 for score in scores(spark, unseen, model)] == [
        True,
        False,
        False,
    ]


def test_flags_misspelled_variants_of_learned_stem(spark):
    suffixes = [
        "el",
        "ish",
        "ard",
        "o",
        "us",
        "y",
        "ed",
        "ing",
        "ette",
        "ism",
        "let",
        "ster",
    ]
    clean = [
        generate_words(seed, 40, 300) + ["drunkard"] * (seed < 5) for seed in range(300)
    ]
    toxic = [
        [*generate_words(seed, 40, 300), f"grunk{suffixes[seed % 12]}"]
        for seed in range(300, 372)
    ]
    texts = list(map(" ".join, clean + toxic))
    label_rows = [(doc_id, int(doc_id >= len(clean))) for doc_id in range(len(texts))]
    model = fit_toxicity_model(
        make_documents_df(spark, texts),
        spark.createDataFrame(label_rows, "doc_id long, toxic int"),
    )
    assert model.terms == ["grunk*"]
    unseen = [
        "what a grunkish",
        "what a gr*nkish",
        "what a grnkster",
        "what a drunkard",
        "a trunkful",
    ]
    assert [score >= 0.5 for score in scores(spark, unseen, model)] == [
        True,
        True,
        True,
        False,
        False,
    ]


def test_incidental_matches_in_long_document_are_not_flagged(spark):
    suffixes = ["el", "ish", "ard", "o", "us", "y"]
    short_clean = [generate_words(seed, 40, 300) for seed in range(300)]
    long_clean = [
        [*generate_words(seed, 5000, 300), f"grunk{'a' * seed}"] for seed in range(1, 9)
    ]
    toxic_with_stem = [
        [*generate_words(seed, 40, 300), f"grunk{suffixes[seed % 6]}"]
        for seed in range(300, 340)
    ]
    toxic_with_term = [
        [*generate_words(seed, 40, 300), "dimwit"] for seed in range(340, 380)
    ]
    texts = list(
        map(" ".join, short_clean + long_clean + toxic_with_stem + toxic_with_term)
    )
    label_rows = [
        (doc_id, int(doc_id >= len(short_clean + long_clean)))
        for doc_id in range(len(texts))
    ]
    model = fit_toxicity_model(
        make_documents_df(spark, texts),
        spark.createDataFrame(label_rows, "doc_id long, toxic int"),
    )
    long_text = " ".join(generate_words(999, 50_000, 300))
    unseen = [
        f"grunkwood {long_text} grunkfield grunkton",
        "what a grunkface",
        f"{long_text} dimwit",
    ]
    assert [score >= 0.5 for score in scores(spark, unseen, model)] == [
        False,
        True,
        True,
    ]


@pytest.mark.parametrize(
    "flags", [[], [(0, 0), (1, 0)]], ids=["no labels", "only clean labels"]
)
def test_model_fit_without_toxic_examples_flags_nothing(spark, flags):
    model = fit_toxicity_model(
        make_documents_df(spark, ["a", None]),
        spark.createDataFrame(flags, "doc_id long, toxic int"),
    )
    assert all(0 < score < 0.5 for score in scores(spark, ["dimwit", None], model))


def test_handles_edge_case_rows(spark):
    long_text = " ".join([*generate_words(1, 400_000), "Dimwit"])
    rows = [
        (1, None),
        (2, ""),
        (None, "dimwit"),
        (3, "fine"),
        (3, "fine"),
        (4, long_text),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    scored_rows = score_toxicity(docs_df, MODEL).orderBy("doc_id").collect()
    assert [row.toxic_words for row in scored_rows] == [
        ["dimwit"],
        [],
        [],
        [],
        [],
        ["dimwit"],
    ]
    assert scored_rows[1].toxicity == scored_rows[2].toxicity == scored_rows[3].toxicity
    non_toxic_df = drop_toxic_docs(docs_df, MODEL)
    assert non_toxic_df.columns == docs_df.columns and sorted(
        row.doc_id for row in non_toxic_df.collect()
    ) == [1, 2, 3, 3]
