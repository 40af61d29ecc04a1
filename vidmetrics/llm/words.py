"""Dictionary-encoded words for a batch of texts, so that each distinct word is processed only once."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vidmetrics.llm.arrays import (
    hash_strings,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded texts, where text `i` consists of `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace (space, and tab through carriage return). Null texts yield no words."""
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = word_lists.offsets.to_numpy()
        empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
        return cls(
            encoded.dictionary,
            np.delete(codes, empty_indices),
            offsets - np.searchsorted(empty_indices, offsets),
        )

    def tokens(self, pattern: str) -> Words:
        """Tokenize each word into its matches of `pattern`, which must match any alphabetic word in full."""
        non_alpha_mask = pc.invert(pc.utf8_is_alpha(self.vocabulary))
        delimited = pc.replace_substring_regex(
            self.vocabulary.filter(non_alpha_mask), f"({pattern})|.", r"\1 "
        )
        vocab_tokens = Words.split(
            pc.replace_with_mask(self.vocabulary, non_alpha_mask, delimited)
        )
        token_counts = vocab_tokens.lengths[self.codes]
        codes = vocab_tokens.codes[
            concat_ranges(vocab_tokens.offsets[self.codes], token_counts)
        ]
        return Words(
            vocab_tokens.vocabulary,
            codes,
            lengths_to_offsets(token_counts)[self.offsets],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return lengths_to_segment_ids(self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a hash of each word that is deterministic across tasks."""
        return hash_strings(self.vocabulary)[self.codes]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and text index of every n-gram of `width` words. N-grams never span texts."""
        ngram_counts = np.maximum(self.lengths - width + 1, 0)
        return concat_ranges(self.offsets[:-1], ngram_counts), lengths_to_segment_ids(
            ngram_counts
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, which holds one integer per vocabulary entry, over the words of each text."""
        return np.diff(lengths_to_offsets(values[self.codes])[self.offsets])


def in_word_list(vocabulary: pa.Array, words: Sequence[str]) -> np.ndarray:
    """Return a boolean mask of the `vocabulary` entries that are in `words`."""
    return pc.is_in(vocabulary, pa.array(words, vocabulary.type)).to_numpy(
        zero_copy_only=False
    )
