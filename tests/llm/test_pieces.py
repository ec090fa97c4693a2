"""Test the converted tokenizer for parity with the SentencePiece library on full texts."""

from __future__ import annotations

import random
import struct
from itertools import product

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from bidsift.llm import piece_model, pieces
from bidsift.llm.piece_model import PieceModel
from bidsift.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from bidsift.llm.queries import PIECE_MODEL
from bidsift.llm.word_cache import read_vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    generate_tokenizer_edge_cases,
    with_edge_case_rows,
)


@pytest.fixture(scope="module")
def original():
    return SentencePieceProcessor(model_proto=read_vocabulary(PIECE_MODEL))


def encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + encode_varint(value // 128)
    )


def encode_message(*fields):
    """Serialize (field number, value) pairs as a protobuf message."""
    encoders = {
        int: lambda value: (0, encode_varint(value)),
        bytes: lambda value: (2, encode_varint(len(value)) + value),
        float: lambda value: (5, struct.pack("<f", value)),
    }
    encoded = [
        (field_number, *encoders[type(value)](value)) for field_number, value in fields
    ]
    return b"".join(
        encode_varint(field_number * 8 + wire_type) + payload
        for field_number, wire_type, payload in encoded
    )


def build_small_model(
    model_type,
    byte_fallback,
    add_dummy_prefix,
    remove_extra_whitespaces,
    cross_word_pieces,
):
    """Build a small serialized SentencePiece model with synthetic scores."""
    rng = random.Random(0)
    texts = [
        *"▁abtheing<>s.",
        "▁a",
        "th",
        "the",
        "▁the",
        "in",
        "ing",
        "ab",
        "▁b",
        *["a▁", "a▁b"] * cross_word_pieces,
    ]
    vocabulary = [
        ("<unk>", 0.0, piece_model.UNKNOWN),
        ("<s>", 0.0, piece_model.CONTROL),
    ]
    vocabulary += [
        (f"<0x{byte:02X}>", 0.0, piece_model.BYTE)
        for byte in range(256 * byte_fallback)
    ]
    vocabulary += [(text, -rng.uniform(1, 9), piece_model.NORMAL) for text in texts]
    return encode_message(
        *(
            (1, encode_message((1, text.encode()), (2, score), (3, piece_type)))
            for text, score, piece_type in vocabulary
        ),
        (2, encode_message((3, model_type), (35, byte_fallback))),
        (3, encode_message((3, add_dummy_prefix), (4, remove_extra_whitespaces))),
    )


@pytest.mark.parametrize(
    "settings",
    [*product([piece_model.UNIGRAM, piece_model.BPE], *[[0, 1]] * 4)],
    ids=str,
)
def test_unigram_and_bpe_encodings_match_sentencepiece_for_all_settings(settings):
    serialized = build_small_model(*settings)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + generate_tokenizer_edge_cases(
        random.Random(1), 1_500
    )
    ids, parity = PieceCodec(serialized).encode(pa.array(texts))
    expected = SentencePieceProcessor(model_proto=serialized).encode(texts)
    assert [
        text
        for text, actual_ids, expected_ids in zip(texts, ids, expected)
        if actual_ids.tolist() != expected_ids
    ] == []
    assert parity.all()


def test_edge_case_round_trip_matches_sentencepiece(spark, original):
    rng = random.Random(2)
    whitespace_texts = [
        prefix + " " * width + suffix
        for width, prefix, suffix in product(range(70), ("", "a"), ("", "the", "日"))
    ]
    rows = with_edge_case_rows(
        [
            *generate_tokenizer_edge_cases(rng, 3_000),
            *whitespace_texts,
            generate_prose(rng, 200_000),
        ]
    )
    encoded = encode_pieces(make_documents(spark, rows), PIECE_MODEL)
    decoded = decode_pieces(encoded, PIECE_MODEL)
    for (doc_id, text), encoded_row, decoded_row in zip(
        rows, encoded.collect(), decoded.collect(), strict=True
    ):
        ids = original.encode(text or "")
        assert encoded_row == (doc_id, ids, len(ids), True, "▁" not in (text or ""))
        assert decoded_row == (doc_id, original.decode(ids))


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, original):
    rng = random.Random(3)
    id_lists = [
        rng.choices([*range(300), *range(300, 32_000, 97)], k=rng.randrange(8))
        for _ in range(2_000)
    ]
    encoded = spark.createDataFrame(
        list(enumerate([*id_lists, None, [None, -1, 10**10]])),
        "doc_id long, ids array<long>",
    )
    expected = [*map(original.decode, id_lists), "", original.decode([0, 0])]
    assert [
        row.text for row in decode_pieces(encoded, PIECE_MODEL).collect()
    ] == expected


def test_converted_tokenizer_works_standalone(original):
    tokenizer = PieceModel.parse(read_vocabulary(PIECE_MODEL)).tokenizer()
    text = " Two  words\n𐍈"
    assert tokenizer.encode(text).ids == original.encode(text)
    assert tokenizer.decode(original.encode(text)) == text


def test_parity_check_detects_backend_mismatch(monkeypatch):
    modified_tokenizer = PieceModel.parse(
        build_small_model(piece_model.BPE, 0, 1, 0, 0)
    ).tokenizer()
    modified_tokenizer.add_tokens(["the"])
    monkeypatch.setattr(PieceModel, "tokenizer", lambda model: modified_tokenizer)
    _, parity = PieceCodec(build_small_model(piece_model.BPE, 0, 1, 0, 0)).encode(
        pa.array(["a b", "a the b"])
    )
    assert parity.tolist() == [True, False]


def test_parity_check_detects_incorrect_word_splitting(monkeypatch):
    original_split = pieces.cut_into_words
    monkeypatch.setattr(
        pieces,
        "cut_into_words",
        lambda texts, boundaries: original_split(
            texts, boundaries | (texts.values == ord("h"))
        ),
    )
    _, parity = PieceCodec(build_small_model(piece_model.BPE, 0, 1, 0, 0)).encode(
        pa.array(["a b", "a the b"])
    )
    assert parity.tolist() == [True, False]


def test_empty_input_returns_no_rows(spark):
    assert (
        decode_pieces(
            encode_pieces(make_documents(spark, []), PIECE_MODEL), PIECE_MODEL
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "serialized",
    [b"", b'{"not": "protobuf"}', build_small_model(piece_model.BPE, 0, 1, 0, 0)[:-3]],
)
def test_rejects_malformed_model(serialized):
    with pytest.raises(ValueError, match="not a"):
        PieceModel.parse(serialized)
