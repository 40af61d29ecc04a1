"""Read a SentencePiece model file and rebuild it with the `tokenizers` library."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from pathlib import Path
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"
DEFAULT_MODEL_NAME = "piece_bpe_32k.model"

# SentencePiece protobuf field numbers, one line each for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec.
_PIECE, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_MARKER_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5

_VARINT = 0
_FIXED_64 = 1
_LENGTH_PREFIXED = 2
_FIXED_32 = 5


class ModelType(IntEnum):
    UNIGRAM = 1
    BPE = 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model. A piece's id is its index in `pieces`."""

    pieces: list[Piece]
    algorithm: ModelType
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> PieceModel:
        fields = list(_iter_proto_fields(serialized))
        pieces = [
            _parse_piece(dict(_iter_proto_fields(value)))
            for number, value in fields
            if number == _PIECE
        ]
        trainer_spec, normalizer_spec = (
            dict(_iter_proto_fields(dict(fields).get(number, b"")))
            for number in (_TRAINER, _NORMALISER)
        )
        piece_types = {piece.kind for piece in pieces}
        if PieceType.UNKNOWN not in piece_types:
            raise ValueError(
                "This is not a SentencePiece model: it has no piece for unknown text."
            )
        if piece_types & {PieceType.USER_DEFINED, PieceType.UNUSED}:
            raise ValueError(
                "Models with user-defined or unused pieces are not supported."
            )
        if trainer_spec.get(_MARKER_AS_SUFFIX) or not normalizer_spec.get(
            _ESCAPE_SPACES, True
        ):
            raise ValueError(
                "Only models that mark spaces at the start of a word are supported."
            )
        return cls(
            pieces,
            ModelType(trainer_spec.get(_ALGORITHM, ModelType.UNIGRAM)),
            bool(trainer_spec.get(_BYTE_FALLBACK)),
            trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            normalizer_spec.get(_CHARACTER_MAP, b""),
            bool(normalizer_spec.get(_DUMMY_PREFIX, True)),
            bool(normalizer_spec.get(_SQUEEZE_SPACES, True)),
        )

    @property
    def unknown_id(self) -> int:
        return next(
            piece_id
            for piece_id, piece in enumerate(self.pieces)
            if piece.kind == PieceType.UNKNOWN
        )

    @property
    def scores(self) -> dict[str, float]:
        """Scores of the normal (non-special) pieces, keyed by piece text."""
        return {
            piece.text: piece.score
            for piece in self.pieces
            if piece.kind == PieceType.NORMAL
        }

    @property
    def encodes_word_by_word(self) -> bool:
        """Whether encoding each word separately, with any extra leading spaces, matches encoding the full text."""
        spans_words = any(
            SPACE_MARKER in text.lstrip(SPACE_MARKER) for text in self.scores
        )
        return (
            self.dummy_prefix
            and not spans_words
            and (self.squeeze_spaces or not self.character_map)
        )

    def tokenizer(self) -> Tokenizer:
        """Build an equivalent tokenizer. Control piece names in the input, such as `<s>`, are treated as plain text."""
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == ModelType.UNIGRAM else self._bpe()
        )
        normalizer_steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeeze_spaces:
            normalizer_steps.append(
                normalizers.Replace(Regex(rf"\A +|[ {SPACE_MARKER}]+\z|(?<= ) +"), "")
            )
        if self.dummy_prefix:
            normalizer_steps.append(normalizers.Prepend(SPACE_MARKER))
        tokenizer.normalizer = normalizers.Sequence(
            [*normalizer_steps, normalizers.Replace(" ", SPACE_MARKER)]
        )
        if self.algorithm == ModelType.UNIGRAM and self.byte_fallback:
            # Prevent literal text such as "<0x41>" from being encoded as a byte piece.
            tokenizer.pre_tokenizer = pre_tokenizers.Split(
                Regex("<(?=0x[0-9A-F]{2}>)"), "merged_with_previous"
            )
        decoder_steps = [
            decoders.Replace(SPACE_MARKER, " "),
            decoders.ByteFallback(),
            decoders.Fuse(),
        ]
        tokenizer.decoder = decoders.Sequence(
            [*decoder_steps, decoders.Strip(" ", left=int(self.dummy_prefix))]
        )
        return tokenizer

    def surface(self, piece: Piece, at_start: bool) -> bytes:
        """Return the bytes that a piece decodes to.

        With `at_start`, a leading space marker is stripped if the model adds a dummy prefix or collapses spaces, and
        a UTF-8 continuation byte is treated as invalid.
        """
        if piece.kind == PieceType.BYTE:
            byte = bytes.fromhex(piece.text[3:5])
            return b"\xff" if at_start and b"\x80" <= byte < b"\xc0" else byte
        if piece.kind != PieceType.NORMAL:
            return (
                self.unknown_surface.encode()
                if piece.kind == PieceType.UNKNOWN
                else b""
            )
        strip_marker = at_start and (self.dummy_prefix or self.squeeze_spaces)
        return (
            (piece.text.removeprefix(SPACE_MARKER) if strip_marker else piece.text)
            .replace(SPACE_MARKER, " ")
            .encode()
        )

    def _unigram(self) -> models.Model:
        """Build the unigram model. Non-byte special pieces get a space prefix so normalized text never matches them."""
        min_score = min(self.scores.values(), default=0.0)
        vocabulary = [
            (
                (text, score)
                if kind == PieceType.NORMAL
                else (text if kind == PieceType.BYTE else f" {text}", min_score)
            )
            for text, score, kind in self.pieces
        ]
        return models.Unigram(vocabulary, self.unknown_id, self.byte_fallback)

    def _bpe(self) -> models.Model:
        """Build the BPE model, with a merge for any two pieces that concatenate to a third, highest score first.

        SentencePiece breaks score ties from left to right, so merges with a longer left piece take priority.
        """
        scores = self.scores
        merges = [
            (text[:split_idx], text[split_idx:])
            for text in scores
            for split_idx in range(1, len(text))
            if text[:split_idx] in scores and text[split_idx:] in scores
        ]
        merges.sort(key=lambda pair: (-scores[pair[0] + pair[1]], -len(pair[0])))
        vocabulary = {
            piece.text: piece_id for piece_id, piece in enumerate(self.pieces)
        }
        unk_options = {"unk_token": self.pieces[self.unknown_id].text, "fuse_unk": True}
        # Disable caching: the library's thread-local word caches outlive the model, so every task would leak one.
        return models.BPE(
            vocabulary,
            merges,
            cache_capacity=0,
            byte_fallback=self.byte_fallback,
            **unk_options,
        )


def read_model(path: str | Path | None = None) -> bytes:
    """Read a serialized model from `path`, defaulting to `DEFAULT_MODEL_NAME` in `$TOKENIZER_DIR`."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_NAME)
    ).read_bytes()


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode(), score, PieceType(fields.get(_KIND, PieceType.NORMAL))
    )


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, pos = _read_varint(message, pos)
            yield field_number, value
            continue
        if wire_type == _LENGTH_PREFIXED:
            length, pos = _read_varint(message, pos)
        else:
            length = {_FIXED_64: 8, _FIXED_32: 4}.get(wire_type)
        if length is None or pos + length > len(message):
            raise ValueError("The model file is damaged or cut off.")
        yield field_number, message[pos : pos + length]
        pos += length


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for pos in range(start, len(message)):
        value |= (message[pos] & 0x7F) << 7 * (pos - start)
        if message[pos] < 0x80:
            return value, pos + 1
    raise ValueError("The model file is damaged or cut off.")
