"""Convert texts to templates by replacing numbers, units and names with typed placeholders (slots)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vidmetrics.llm.arrays import (
    hash_strings,
    hash_windows,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
)
from vidmetrics.llm.words import Words, in_word_list

LITERAL, NUMBER, UNIT, NAME = range(4)

_TOKEN_PATTERN = r"[\pL\pM]+|\pN+(?:[.,]\pN+)*|[%°\p{Sc}]"

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, currency and proportion: names with a regular plural first, then other forms.
_UNIT_NAMES = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile milligram gram kilogram ton
    tonne ounce pound milliliter liter millilitre litre cup pint quart gallon second minute hour day week month year
    cent dollar euro rupee degree
""".split()
UNITS = [
    *_UNIT_NAMES,
    *(f"{name}s" for name in _UNIT_NAMES),
    *"inch inches foot feet mm cm m km ft mi mg g kg oz lb lbs ml l sec min h hr mph yen percent $ € £ ¥ % °".split(),
]

# Common sentence-initial words that are not treated as names even when capitalized.
SENTENCE_OPENERS = """
    after all an and as at before but by calculate compute each every find for from given how if in is it let of on
    solve suppose that the then there these they this to we what when where which while who why with you
""".split()

# English pronouns that can change when a name is swapped. Templates normalize them all to the same token.
GENDERED_PRONOUNS = "he she him her his hers himself herself".split()


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts without punctuation. Text `i` spans tokens `offsets[i]` to `offsets[i + 1]`.

    Windows are built from the tokens' `symbols`. For a slot, the symbol is its placeholder and the value is a hash of
    the tokens it replaces.
    """

    symbols: np.ndarray
    values: np.ndarray
    is_slot: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash key, start position and text index of each window."""
        counts = np.maximum(self.lengths - width + 1, 0)
        starts = concat_ranges(self.offsets[:-1], counts)
        return (
            hash_windows(self.symbols, width)[starts],
            starts,
            lengths_to_segment_ids(counts),
        )


def tokenize_texts(texts: pa.Array) -> tuple[TokenizedTexts, TokenizedTexts]:
    """Return two tokenizations of the texts: literal (lowercased, without slots) and templated."""
    tokens = Words.split(texts).tokens(_TOKEN_PATTERN)
    lowercase_vocab = pc.utf8_lower(tokens.vocabulary)
    hashes = hash_strings(lowercase_vocab)
    literal_hashes = hashes[tokens.codes]
    # Rehash so that template window keys do not collide with literal window keys.
    template_hashes = mix64(
        np.where(
            in_word_list(lowercase_vocab, GENDERED_PRONOUNS), np.uint64(0), hashes
        ),
        seed=1,
    )
    return (
        TokenizedTexts(
            literal_hashes,
            literal_hashes,
            np.zeros(len(literal_hashes), bool),
            tokens.offsets,
        ),
        _build_template(
            template_hashes[tokens.codes],
            _classify_tokens(tokens.vocabulary, lowercase_vocab)[tokens.codes],
            tokens,
        ),
    )


def _classify_tokens(vocabulary: pa.Array, lowercase_vocab: pa.Array) -> np.ndarray:
    is_numeric = pc.utf8_is_numeric(
        pc.utf8_slice_codeunits(lowercase_vocab, 0, 1)
    ).to_numpy(zero_copy_only=False)
    is_capitalized = pc.and_(
        pc.utf8_is_title(vocabulary), pc.greater(pc.utf8_length(lowercase_vocab), 1)
    )
    is_name = is_capitalized.to_numpy(zero_copy_only=False) & ~in_word_list(
        lowercase_vocab, SENTENCE_OPENERS + GENDERED_PRONOUNS
    )
    conditions = [
        is_numeric | in_word_list(lowercase_vocab, NUMBER_WORDS),
        in_word_list(lowercase_vocab, UNITS),
        is_name,
    ]
    return np.select(conditions, [NUMBER, UNIT, NAME], LITERAL).astype(np.uint8)


def _build_template(
    values: np.ndarray, token_types: np.ndarray, tokens: Words
) -> TokenizedTexts:
    """Merge adjacent placeholders of the same type into one slot, so "Mary Jane" matches "Bob" and "two hundred" "7"."""
    run_starts = np.flatnonzero(
        run_start_mask(token_types, tokens.owners()) | (token_types == LITERAL)
    )
    positions_in_run = np.arange(len(token_types)) - np.repeat(
        run_starts, np.diff(run_starts, append=len(token_types))
    )
    run_hashes = np.add.reduceat(
        values * (2 * positions_in_run + 1).view(np.uint64), run_starts
    )
    token_types = token_types[run_starts]
    symbols = np.where(
        token_types == LITERAL, run_hashes, mix64(np.arange(NAME + 1))[token_types]
    )
    return TokenizedTexts(
        symbols,
        run_hashes,
        token_types != LITERAL,
        np.searchsorted(run_starts, tokens.offsets),
    )
