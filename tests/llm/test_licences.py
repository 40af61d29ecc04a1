"""Licence detection tests. Copyright holders and modified notices are fictional."""

from __future__ import annotations

import random
import re
import textwrap
from itertools import combinations, pairwise

import pytest

from tests.llm.support import (
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)
from vidmetrics.llm.licence_templates import (
    LicenceTemplate,
    read_templates,
    standard_templates,
)
from vidmetrics.llm.licences import scan_licences


def collect_findings(spark, texts, *args):
    scanned_df = scan_licences(
        with_conflicting_columns(make_documents_df(spark, texts)), *args
    )
    return [
        list(map(tuple, row.licences)) for row in scanned_df.orderBy("doc_id").collect()
    ]


def reference_normalise_words(text):
    return re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))


def brute_force_closest_template(text, templates, threshold):
    text_bigrams = set(pairwise(reference_normalise_words(text)))
    candidates = []
    for licence, template_text in templates:
        template_bigrams = set(pairwise(reference_normalise_words(template_text)))
        candidates.append(
            (
                -2
                * len(text_bigrams & template_bigrams)
                / (len(text_bigrams) + len(template_bigrams)),
                licence,
            )
        )
    return [
        (licence, -dice) for dice, licence in [min(candidates)] if -dice >= threshold
    ]


def brute_force_windows(text, templates, threshold):
    bigrams = list(pairwise(reference_normalise_words(text)))
    candidates = []
    matched_positions = set()
    for licence, template_text in templates:
        template_bigrams = set(pairwise(reference_normalise_words(template_text)))
        for start, end in (
            combinations(range(len(bigrams) + 1), 2)
            if template_bigrams.intersection(bigrams)
            else []
        ):
            window_bigrams = set(bigrams[start:end])
            overlap = len(window_bigrams & template_bigrams)
            if (
                dice := 2
                * overlap
                / (
                    max(len(window_bigrams), len(template_bigrams))
                    + len(template_bigrams)
                )
            ) >= threshold:
                candidates.append((-dice, -overlap, licence, start, end))
    for dice, _, licence, start, end in sorted(candidates):
        if matched_positions.isdisjoint(range(start, end)):
            matched_positions.update(range(start, end))
            yield licence, -dice


def brute_force_findings(*args):
    best_scores = {}
    for licence, dice in [
        *brute_force_closest_template(*args),
        *brute_force_windows(*args),
    ]:
        best_scores[licence] = max(dice, best_scores.get(licence, 0))
    return sorted(best_scores.items(), key=lambda finding: (-finding[1], finding[0]))


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruning_bounds_do_not_drop_matches(spark, threshold):
    rng = random.Random(1)
    templates = standard_templates()
    texts = []
    for template in rng.choices(templates, k=150) + templates[-12:] * 8:
        words = [
            word
            for word in reference_normalise_words(template.text)
            if rng.random() > 0.1
        ]
        texts.append(" ".join(words + generate_words(len(texts), rng.randrange(4))))
    expected = [brute_force_findings(text, templates, threshold) for text in texts]
    assert collect_findings(spark, texts, templates, threshold) == expected
    assert [] in expected and any(
        0 < findings[0][1] < 1 for findings in expected if findings
    )


def test_detects_notices_as_lines_sentences_and_wrapped_paragraphs(spark):
    filler = " ".join(generate_words(1, 300))
    header = next(
        text for licence, text in reversed(standard_templates()) if licence == "GPL-2.0"
    )
    comment = textwrap.indent(textwrap.fill(header, 50), " * ")
    assert collect_findings(
        spark,
        [
            f"{filler}\nRELEASED UNDER THE MIT LICENCE\n{filler}",
            f"{filler}. Licensed under CC BY-NC 4.0. {filler}",
            f"/* {filler}\n *\n * Copyright (C) 2019 Example Ltd\n{comment}\n *\n * {filler} */",
            "© 2020 Example Ltd, all rights reserved.\nLicensed under CC BY 4.0.\nCode licensed under CC BY 4.0.",
            f"The MIT campus requires a parking license for all visitors.\n{filler}",
        ],
    ) == [
        [("MIT", 1.0)],
        [("CC-BY-NC-4.0", 1.0)],
        [("GPL-2.0", 1.0)],
        [("CC-BY-4.0", 1.0), ("all-rights-reserved", 1.0)],
        [],
    ]


def test_detects_notice_on_copyright_line(spark):
    lines = [
        "Copyright 2020 Jane Doe, licensed under the MIT License.",
        "© 2021 Example Media | Licensed under CC BY-NC 4.0",
        f"Copyright (c) {'1999-2004, ' * 5000}2020 Example Ltd",
    ]
    assert collect_findings(spark, lines) == [
        [("MIT", 1.0)],
        [("CC-BY-NC-4.0", 1.0)],
        [],
    ]


def test_detects_notices_across_line_breaks_and_within_other_text(spark):
    template_texts = dict(standard_templates())
    filler = " ".join(generate_words(1, 40))
    expected = {
        **{
            template_texts[licence]: [(licence, 1.0)]
            for licence in ("BSD", "MIT", "GPL-3.0", "LGPL-2.1")
        },
        f"{template_texts['GPL-3.0']} {template_texts['GPL-2.0']}": [
            ("GPL-2.0", 1.0),
            ("GPL-3.0", 1.0),
        ],
        template_texts["BSD"].replace(
            "forms,", "forms, whether sold, lent, rented, given away,"
        ): [("BSD", 38 / 46)],
        "it is released under the MIT License and": [("MIT", 1.0)],
        "this work is licensed under the Example License": [],
    }
    texts = [textwrap.fill(f"{filler} {notice} {filler}", 70) for notice in expected]
    assert collect_findings(spark, texts) == list(expected.values())


def test_matches_full_text_to_template_files_and_breaks_ties_by_name(spark, tmp_path):
    text = "\n\n".join(" ".join(generate_words(seed, 80)) for seed in range(6))
    for name in ("Second", "First"):
        (tmp_path / f"{name}.txt").write_text(text)
    templates = [*read_templates(tmp_path), LicenceTemplate("Blank", "")]
    assert collect_findings(spark, [text, text[: len(text) // 2]], templates) == [
        [("First", 1.0)],
        [],
    ]
    assert collect_findings(spark, [text], []) == [[]]


def test_handles_edge_case_rows(spark):
    notice = "Released under the MIT License."
    long_text = "\n".join([*generate_words(1, 100_000), notice])
    rows = [
        (None, notice),
        (1, None),
        (2, ""),
        (3, "license"),
        (4, notice),
        (4, notice),
        (5, long_text),
    ]
    assert collect_findings(spark, rows) == [
        [("MIT", 1.0)],
        [],
        [],
        [],
        *[[("MIT", 1.0)]] * 3,
    ]
