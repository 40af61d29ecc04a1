from __future__ import annotations

import random
import struct

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.support import (
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)
from vidmetrics.llm.piece_model import PieceType, PieceModel, read_model
from vidmetrics.llm.pieces import PieceCodec, decode_pieces, encode_pieces

TEXT_FRAGMENTS = [
    " ",
    " ",
    " ",
    "  ",
    " " * 15,
    " " * 33,
    "\n",
    "\t",
    "\r\n",
    "a",
    "aa",
    "b",
    "ab",
    "the",
    "The",
    "-",
    "....",
    "1234",
    "é",
    "ñ",
    "日本語",
    "😀",
    "𝕫",
    "\x00",
    "▁",
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
    " ",
    "ﬁ",
    "Ａ",
]
NFKC_NORMALISER_SPEC = SentencePieceNormalizer(
    rule_name="nmt_nfkc"
).serialized_normalizer_spec()


def generate_edge_case_texts(count):
    """Generate synthetic texts from fragments that tokenizers often handle differently."""
    rng = random.Random(1)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(count)
    ]


def encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + encode_varint(value // 128)
    )


def encode_field(field_number, value):
    if isinstance(value, bytes):
        return encode_varint(field_number * 8 + 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number * 8 + 5) + struct.pack("<f", value)
    return encode_varint(field_number * 8) + encode_varint(value)


def build_unigram_model(byte_fallback, normaliser):
    """Build a small serialized SentencePiece unigram model with synthetic scores."""
    rng = random.Random(2)
    pieces = [
        ("<unk>", 0.0, PieceType.UNKNOWN),
        ("<s>", 0.0, PieceType.CONTROL),
        ("</s>", 0.0, PieceType.CONTROL),
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, PieceType.BYTE) for byte in range(256 * byte_fallback)
    ]
    texts = "▁ a b t h e f i A ▁a ab ba the ▁the he".split()
    pieces += [(text, -rng.uniform(1, 9), PieceType.NORMAL) for text in texts]
    piece_messages = (
        encode_field(1, text.encode())
        + encode_field(2, score)
        + encode_field(3, piece_type)
        for text, score, piece_type in pieces
    )
    serialized_pieces = b"".join(encode_field(1, piece) for piece in piece_messages)
    return (
        serialized_pieces
        + encode_field(2, encode_field(3, 1) + encode_field(35, byte_fallback))
        + encode_field(3, normaliser)
    )


def assert_tokenizer_parity(spark, model_path, texts):
    processor = SentencePieceProcessor(model_proto=read_model(model_path))
    rows = (
        decode_pieces(
            encode_pieces(make_documents_df(spark, texts), model_path, verify=True),
            model_path,
        )
        .orderBy("doc_id")
        .collect()
    )
    for row in rows:
        assert (row.token_ids, row.parity) == (
            processor.encode(row.text),
            True,
        ), row.text
        assert row.decoded_text == processor.decode(row.token_ids), row.text
        assert (row.n_tokens, row.round_trip) == (
            len(row.token_ids),
            row.decoded_text == row.text,
        )
    return rows


def test_bpe_model_matches_sentencepiece_on_full_texts_and_round_trips(spark):
    rows = assert_tokenizer_parity(
        spark,
        None,
        generate_edge_case_texts(4000) + [" " * length + "x" for length in range(70)],
    )
    assert all(row.round_trip == ("▁" not in row.text) for row in rows)


@pytest.mark.parametrize(
    "byte_fallback, normaliser",
    [
        (True, encode_field(4, 0)),
        (True, encode_field(3, 0) + encode_field(4, 0)),
        (False, b""),
        (
            True,
            NFKC_NORMALISER_SPEC
            + encode_field(3, 1)
            + encode_field(4, 1)
            + encode_field(5, 1),
        ),
    ],
    ids=["plain", "no dummy prefix", "no byte fallback", "character map"],
)
def test_unigram_models_match_sentencepiece(spark, tmp_path, byte_fallback, normaliser):
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(build_unigram_model(byte_fallback, normaliser))
    assert_tokenizer_parity(spark, model_path, generate_edge_case_texts(1500))


def test_converted_tokenizer_works_standalone():
    tokenizer = PieceModel.parse(read_model()).tokenizer()
    text = "Hello   wörld 😀\n<s>"
    ids = tokenizer.encode(text).ids
    assert (
        ids == SentencePieceProcessor(model_proto=read_model()).encode(text)
        and tokenizer.decode(ids) == text
    )


def test_decoding_random_ids_matches_sentencepiece():
    rng = random.Random(3)
    processor = SentencePieceProcessor(model_proto=read_model())
    id_sequences = [
        [rng.randrange(rng.choice([4, 300, 32_000])) for _ in range(n % 8)]
        for n in range(2000)
    ]
    decoded = PieceCodec.load().decode(pa.array(id_sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        processor.decode(ids) if ids else "" for ids in id_sequences
    ]


def test_handles_edge_case_rows(spark):
    long_text = " ".join(generate_words(1, 300_000)) + "x" * 50_000
    rows = [(1, None), (2, ""), (None, "a"), (3, "a"), (3, "a"), (4, long_text)]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    result = decode_pieces(encode_pieces(docs, verify=True)).orderBy("doc_id").collect()
    assert [(row.token_ids, row.n_tokens) for row in result[:5]] == [
        ([264], 1),
        (None, 0),
        ([], 0),
        *[([264], 1)] * 2,
    ]
    assert all(
        row.parity and row.round_trip and row.decoded_text == row.text for row in result
    )


def test_invalid_utf8_and_token_ids_decode_to_placeholders(spark):
    # Synthetic byte sequence that is not valid UTF-8.
    invalid_utf8_df = spark.range(1).select(
        F.unhex(F.lit("61FF")).cast("string").alias("text")
    )
    assert decode_pieces(encode_pieces(invalid_utf8_df)).first().decoded_text == "a�"
    invalid_ids_df = spark.createDataFrame(
        [([None, -1, 2**40],)], "token_ids array<long>"
    )
    assert decode_pieces(invalid_ids_df).first().decoded_text == " ⁇ " * 3
