"""Count greedy WordPiece tokens in linear time without building them (Song et al., "Fast WordPiece Tokenization").

Each word is scanned once through the vocabulary trie. When a node has no transition for the next character,
longest-match tokenization would emit some pieces and resume inside the next one. Each node stores that piece count
and a failure link to the node to resume from, so no backtracking is needed.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Iterable
from functools import cached_property, lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from vidmetrics.llm.frames import add_columns, valid_utf8_text
from vidmetrics.llm.piece_model import SPACE_MARKER, PieceModel, read_model
from vidmetrics.llm.words import Words

# Word-initial pieces are prefixed with a space, which cannot occur inside a word.
WORD_START = " "
UNKNOWN = 0

_ROOT_NODE = 0
_WORD_CACHE_SIZE = 200_000


class LongestMatchAutomaton:
    def __init__(self, pieces: Iterable[str]):
        self._children: list[dict[str, int]] = [{}]
        terminal_nodes = {self._insert(piece) for piece in pieces}
        self._failure: list[int | None] = [None] * len(self._children)
        self._popped = [0] * len(self._children)
        queue = deque([_ROOT_NODE])
        while queue:
            parent = queue.popleft()
            for character, node in self._children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = _ROOT_NODE, 1
                else:
                    self._failure[node], self._popped[node] = self._fail_over(
                        parent, character
                    )

    @classmethod
    def from_word_pieces(
        cls, pieces: Iterable[str], continuation_prefix: str = "##"
    ) -> LongestMatchAutomaton:
        """Build an automaton from a vocabulary whose non-initial pieces start with `continuation_prefix`."""
        return cls(
            (
                piece.removeprefix(continuation_prefix)
                if piece.startswith(continuation_prefix)
                else WORD_START + piece
            )
            for piece in pieces
            if piece
        )

    @classmethod
    def from_file(cls, path: str | Path | None = None) -> LongestMatchAutomaton:
        """Build an automaton from a WordPiece `.txt` or `.json` vocabulary, or otherwise a SentencePiece model."""
        suffix = Path(path or "").suffix
        if suffix == ".txt":
            return cls.from_word_pieces(
                Path(path).read_text(encoding="utf-8").split("\n")
            )
        if suffix == ".json":
            model = json.loads(Path(path).read_bytes())["model"]
            if not model.get("continuing_subword_prefix"):
                raise ValueError(f"{path} holds no WordPiece vocabulary.")
            return cls.from_word_pieces(
                model["vocab"], model["continuing_subword_prefix"]
            )
        return cls(
            piece.replace(SPACE_MARKER, WORD_START)
            for piece in PieceModel.parse(read_model(path)).scores
        )

    def count(self, word: str) -> int:
        """Return the number of pieces in `word`, or `UNKNOWN` if longest-match tokenization cannot cover it."""
        children = self._children
        node = _ROOT_NODE
        num_pieces = 0
        for character in WORD_START + word:
            next_node = children[node].get(character)
            if next_node is None:
                next_node, num_popped = self._fail_over(node, character)
                if next_node is None:
                    return UNKNOWN
                num_pieces += num_popped
            node = next_node
        while node:
            node, num_pieces = self._failure[node], num_pieces + self._popped[node]
        return num_pieces if node == _ROOT_NODE else UNKNOWN

    @cached_property
    def remembering_count(self) -> Callable[[str], int]:
        return lru_cache(_WORD_CACHE_SIZE)(self.count)

    def _insert(self, piece: str) -> int:
        node = _ROOT_NODE
        for character in piece:
            node = self._children[node].setdefault(character, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _fail_over(self, node: int, character: str) -> tuple[int | None, int]:
        """Follow failure links until `character` matches, and return the next node and the number of pieces popped."""
        num_popped = 0
        while (failure := self._failure[node]) is not None:
            node, num_popped = failure, num_popped + self._popped[node]
            if character in self._children[node]:
                return self._children[node][character], num_popped
        return None, 0


def count_tokens(
    docs: DataFrame, vocabulary_path: str | Path | None = None
) -> DataFrame:
    """Add `n_words`, `n_tokens`, `n_unknown_words` and `n_unknown_bytes`, replacing existing columns with those names.

    See `LongestMatchAutomaton.from_file` for vocabulary formats. Words are split on ASCII whitespace, are not
    normalized, and have no length limit. As in WordPiece, a word that cannot be tokenized counts as one unknown token,
    even if it is an entire text without spaces; `n_unknown_bytes` indicates the possible undercount. Rows are counted
    independently, so ids and duplicates have no effect. Null and blank texts count as 0, and empty input gives empty
    output.
    """
    kernel = partial(
        _count_chunk_tokens, LongestMatchAutomaton.from_file(vocabulary_path)
    )
    schema = "n_words long, n_tokens long, n_unknown_words long, n_unknown_bytes long"
    return add_columns(docs, kernel, schema, text=valid_utf8_text())


def _count_chunk_tokens(
    automaton: LongestMatchAutomaton, chunk: pa.RecordBatch
) -> dict:
    words = Words.split(chunk["text"])
    distinct_words = words.vocabulary.to_numpy(zero_copy_only=False)
    piece_counts = np.fromiter(
        map(automaton.remembering_count, distinct_words), np.int64, len(distinct_words)
    )
    return {
        "n_words": words.lengths,
        "n_tokens": words.totals(np.maximum(piece_counts, 1)),
        "n_unknown_words": words.totals(piece_counts == UNKNOWN),
        "n_unknown_bytes": words.totals(
            (piece_counts == UNKNOWN) * pc.binary_length(words.vocabulary).to_numpy()
        ),
    }
