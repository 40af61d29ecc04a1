"""Encode texts to SentencePiece ids with the `tokenizers` library, decode them, and verify both."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from vidmetrics.llm.arrays import to_list_array, lengths_to_offsets
from vidmetrics.llm.frames import add_columns, valid_utf8_text
from vidmetrics.llm.piece_model import SPACE_MARKER, PieceType, PieceModel, read_model
from vidmetrics.llm.words import Words

# Every chunk has to index the remembered words anew, so chunks are larger here than elsewhere.
_CHUNK_BYTES = 4 << 20
_WORD_CACHE_BYTES = 24 << 20
_WORDS_PER_CALL = 16_384
# No UTF-8 text holds this byte.
_SEPARATOR_BYTE = 0xFF
_UNDECODABLE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_pieces(
    docs: DataFrame,
    model_path: str | Path | None = None,
    *,
    threads: int = 2,
    verify: bool = False,
) -> DataFrame:
    """Add the `token_ids` of the whole text, without start or end ids, and their number `n_tokens`.

    `verify` adds `parity`, whether the `sentencepiece` library encodes each word of the text alike, and
    `round_trip`, whether the ids decode to the text. They do not if the model normalises it or it holds U+2581.

    Every row is encoded by itself, so ids and repeats do not matter. An empty text has no ids. A null text has null
    ids and 0 tokens, and passes both checks. Columns with the added names are replaced, and no rows give no rows. A
    Python worker keeps the number of `threads` that it first encodes with.
    """
    schema = "token_ids array<int>, n_tokens long" + (
        ", parity boolean, round_trip boolean" if verify else ""
    )
    kernel = _ChunkEncoder(PieceCodec.load(model_path, threads), verify)
    return add_columns(
        docs, kernel, schema, chunk_bytes=_CHUNK_BYTES, text=valid_utf8_text()
    )


def decode_pieces(rows: DataFrame, model_path: str | Path | None = None) -> DataFrame:
    """Add the `decoded_text` of `token_ids`.

    Null gives null. Null and foreign ids decode like the unknown piece, control pieces to nothing, and bytes that
    are not UTF-8 to U+FFFD.
    """
    kernel = partial(_decode_chunk, PieceCodec.load(model_path))
    return add_columns(
        rows,
        kernel,
        "decoded_text string",
        ids=F.col("token_ids").try_cast("array<int>"),
    )


@dataclass(frozen=True)
class PieceCodec:
    """A model in the form that tasks need. `surfaces` has each piece's bytes, and then those it opens a text with."""

    serialized: bytes
    word_by_word: bool
    surfaces: pa.Array
    kinds: np.ndarray
    ends_opening: np.ndarray
    unknown_id: int
    threads: int

    @classmethod
    def load(cls, path: str | Path | None = None, threads: int = 1) -> PieceCodec:
        serialized = read_model(path)
        model = PieceModel.parse(serialized)
        surfaces = pa.array(
            [
                model.surface(piece, opening)
                for opening in (False, True)
                for piece in model.pieces
            ]
        )
        kinds = np.array([piece.kind for piece in model.pieces], np.uint8)
        squeezed = np.array(
            [
                model.squeeze_spaces and piece.text == SPACE_MARKER
                for piece in model.pieces
            ]
        )
        ends_opening = (kinds != PieceType.CONTROL) & ~squeezed
        return cls(
            serialized,
            model.encodes_word_by_word,
            surfaces,
            kinds,
            ends_opening,
            model.unknown_id,
            threads,
        )

    def split(self, texts: pa.Array) -> Words:
        """Cut texts where the model allows: at the first space after a word, which the next word's prefix replaces."""
        raw = texts.fill_null("").cast(pa.large_binary())
        offsets = np.frombuffer(raw.buffers()[1], np.int64)[
            raw.offset : raw.offset + len(raw) + 1
        ]
        data = np.frombuffer(raw.buffers()[2], np.uint8)[
            offsets[0] : offsets[-1]
        ].copy()
        offsets = offsets - offsets[0]
        if self.word_by_word and len(data):
            cuts = data == ord(" ")
            cuts[1:] &= (data[:-1] != ord(" ")) & (
                data[:-1] != SPACE_MARKER.encode()[-1]
            )
            cuts[offsets - 1] = cuts[offsets % len(data)] = False
            data[cuts] = _SEPARATOR_BYTE
        marked = pa.Array.from_buffers(
            pa.large_binary(),
            len(raw),
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )
        words = pc.split_pattern(marked, bytes([_SEPARATOR_BYTE]))
        encoded = words.flatten().dictionary_encode()
        return Words(
            encoded.dictionary.cast(pa.string()),
            encoded.indices.to_numpy(),
            words.offsets.to_numpy(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        os.environ.setdefault("RAYON_NUM_THREADS", str(self.threads))
        encode_batch = partial(
            self._tokenizer.encode_batch_fast, add_special_tokens=False
        )
        return _encode_in_batches(
            texts, lambda batch: [encoding.ids for encoding in encode_batch(batch)]
        )

    def encode_with_sentencepiece(self, texts: pa.Array) -> pa.ListArray:
        return _encode_in_batches(
            texts, partial(self._processor.encode, num_threads=self.threads)
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        offsets = lengths_to_offsets(
            pc.list_value_length(token_ids).fill_null(0).to_numpy()
        )
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        size = len(self.kinds)
        ids = np.where((ids >= 0) & (ids < size), ids, np.int32(self.unknown_id))
        ids[self._openings(ids, offsets)] += size
        joined = pc.binary_join(to_list_array(self.surfaces.take(ids), offsets), b"")
        try:
            texts = joined.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in joined.to_pylist()
            )
            texts = pa.array([_UNDECODABLE_PATTERN.sub("�", text) for text in escaped])
        return pc.if_else(token_ids.is_valid(), texts, None)

    def _openings(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Whether each piece has nothing visible before it in its text, or is a byte after a control piece."""
        kinds = self.kinds[ids]
        opening = np.zeros(len(ids), bool)
        opening[1:] = (kinds[1:] == PieceType.BYTE) & (kinds[:-1] == PieceType.CONTROL)
        for start, end in pairwise(offsets):
            for place in range(start, end):
                opening[place] = True
                if self.ends_opening[ids[place]]:
                    break
        return opening

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        """Built in the task, because pickling a tokenizer would turn its cache back on."""
        return PieceModel.parse(self.serialized).tokenizer()

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.serialized)


def _encode_in_batches(
    texts: pa.Array, encode: Callable[[list[str]], list[list[int]]]
) -> pa.ListArray:
    strings = texts.to_numpy(zero_copy_only=False).tolist()
    batches = (
        strings[start : start + _WORDS_PER_CALL]
        for start in range(0, len(strings) + 1, _WORDS_PER_CALL)
    )
    return pa.concat_arrays(
        [pa.array(encode(batch), pa.list_(pa.int32())) for batch in batches]
    )


@dataclass
class _ChunkEncoder:
    """Encodes the chunks of one task. It remembers the first words it meets, among which are all common ones."""

    codec: PieceCodec
    verify: bool
    known: pa.RecordBatch | None = None

    def __call__(self, chunk: pa.RecordBatch) -> dict:
        texts = chunk["text"]
        words = self.codec.split(texts)
        entries = self._entries(words.vocabulary)
        counts = words.totals(pc.list_value_length(entries["ids"]).to_numpy())
        offsets = pa.array(lengths_to_offsets(counts), pa.int32())
        token_ids = pa.ListArray.from_arrays(
            offsets, entries["ids"].take(words.codes).flatten(), mask=texts.is_null()
        )
        columns = {"token_ids": token_ids, "n_tokens": counts}
        if self.verify:
            columns["parity"] = (
                words.totals(entries["differs"].to_numpy(zero_copy_only=False)) == 0
            )
            columns["round_trip"] = pc.equal(
                self.codec.decode(token_ids), texts
            ).fill_null(True)
        return columns

    def _entries(self, words: pa.Array) -> pa.RecordBatch:
        known = self._encoded(words[:0]) if self.known is None else self.known
        places = pc.index_in(words, known["word"])
        extended = pa.concat_batches(
            [known, self._encoded(words.filter(places.is_null()))]
        )
        if extended.nbytes <= _WORD_CACHE_BYTES:
            self.known = extended
        new_places = pa.array(np.arange(len(known), len(extended)), places.type)
        return extended.take(pc.replace_with_mask(places, places.is_null(), new_places))

    def _encoded(self, words: pa.Array) -> pa.RecordBatch:
        ids = self.codec.encode(words)
        expected = self.codec.encode_with_sentencepiece(words) if self.verify else ids
        return pa.record_batch(
            {"word": words, "ids": ids, "differs": _mismatch_mask(ids, expected)}
        )


def _mismatch_mask(found: pa.ListArray, expected: pa.ListArray) -> np.ndarray:
    if found.equals(expected):
        return np.zeros(len(found), bool)
    return np.array(
        [left != right for left, right in zip(found.to_pylist(), expected.to_pylist())]
    )


def _decode_chunk(codec: PieceCodec, chunk: pa.RecordBatch) -> dict:
    return {"decoded_text": codec.decode(chunk["ids"])}
