from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.support import (
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)
from vidmetrics.llm.piece_model import PieceModel, read_model
from vidmetrics.llm.token_counts import LongestMatchAutomaton, count_tokens


def count_greedy_tokens(word, pieces):
    """Return the greedy longest-match token count, or None if the matches do not cover the word."""
    count, max_piece_length = 0, 20
    while word:
        length = next(
            (
                length
                for length in range(max_piece_length, 0, -1)
                if word[:length] in pieces
            ),
            None,
        )
        if length is None:
            return None
        word, count = word[length:], count + 1
    return count


@pytest.mark.parametrize("seed", range(20))
def test_counts_match_wordpiece_tokenizer(tmp_path, seed):
    rng = random.Random(seed)

    def generate_word(max_length):
        return "".join(rng.choices("abc", k=rng.randint(1, max_length)))

    pieces = sorted(
        {
            "[UNK]",
            *(rng.choice(["", "##"]) + generate_word(5) for _ in range(20 + 5 * seed)),
        }
    )
    tokenizer = Tokenizer(
        models.WordPiece({piece: token_id for token_id, piece in enumerate(pieces)})
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "vocabulary.json"))
    (tmp_path / "vocabulary.txt").write_text("\n".join(pieces) + "\n")
    automaton = LongestMatchAutomaton.from_file(
        tmp_path / ("vocabulary.txt" if seed % 2 else "vocabulary.json")
    )
    for word in (generate_word(16) for _ in range(500)):
        tokens = tokenizer.encode(word).tokens
        assert automaton.count(word) == (0 if tokens == ["[UNK]"] else len(tokens))


def test_counts_tokens_with_default_model_vocabulary(spark):
    pieces = PieceModel.parse(read_model()).scores
    texts = [
        "The unbelievably quick fox,\n\tcafé 日本語 a\U000e0041b",
        *(" ".join(generate_words(seed, 50)) for seed in range(20)),
    ]
    for row in count_tokens(make_documents_df(spark, texts)).collect():
        counts = [count_greedy_tokens("▁" + word, pieces) for word in row.text.split()]
        unknown_bytes = "".join(
            word for word, count in zip(row.text.split(), counts) if count is None
        ).encode()
        assert row[2:] == (
            len(counts),
            sum(count or 1 for count in counts),
            counts.count(None),
            len(unknown_bytes),
        )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "the"),
        (1, None),
        (2, " \n"),
        (3, "the"),
        (3, "the"),
        (4, "the " * 700_000 + "7" * 100_000),
    ]
    counts_df = count_tokens(
        with_conflicting_columns(make_documents_df(spark, rows))
    ).orderBy("doc_id")
    assert [(row.n_words, row.n_tokens) for row in counts_df.collect()] == [
        (1, 1),
        (0, 0),
        (0, 0),
        (1, 1),
        (1, 1),
        (700_001, 800_001),
    ]
