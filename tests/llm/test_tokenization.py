"""Test encoding against the SentencePiece library and verify the encode/decode round trip."""

from __future__ import annotations

import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from raincheck.llm.piece_model import BPE, NORMAL, UNIGRAM, UNKNOWN, PieceModel
from raincheck.llm.tables import load_default_piece_model
from raincheck.llm.tokenization import decode, encode
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
)


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return load_default_piece_model()


def write_synthetic_model(
    path, model_type: int, scores: dict[str, float], kind: int = NORMAL
):
    """Write and load a SentencePiece model with synthetic pieces and no byte fallback."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [
        ("<unk>", 0, UNKNOWN),
        *((piece, score, kind) for piece, score in scores.items()),
    ]
    entries = (
        encode_field(1, p.encode()) + struct.pack("<BfBB", 0x15, s, 0x18, k)
        for p, s, k in pieces
    )
    specs = encode_field(2, bytes([0x18, model_type])) + encode_field(
        3, encode_field(1, b"identity")
    )
    path.write_bytes(b"".join(encode_field(1, entry) for entry in entries) + specs)
    return PieceModel.load(path)


def assert_matches_reference_tokenizer(
    spark, model: PieceModel, rows, **options
) -> list:
    reference = SentencePieceProcessor(model_proto=model.file)
    encoded_df = encode(documents(spark, rows), model, **options)
    assert encoded_df.columns == ["doc_id", *CONFLICTING_COLUMNS, "token_ids"]
    actual = encoded_df.select(
        "doc_id", "token_ids", decode("token_ids", model)
    ).collect()
    expected = [
        (doc_id, ids := reference.encode(text or ""), reference.decode(ids))
        for doc_id, text in rows
    ]
    assert sort_rows(actual) == sort_rows(expected)
    return actual


def test_token_ids_match_sentencepiece_and_round_trip(spark, model):
    rng = random.Random(0)
    pieces = list(model.vocabulary)
    texts = [
        "".join(rng.choices(pieces[: rng.choice([300, 30_000])], k=12))
        for _ in range(400)
    ]
    texts += [
        symbol * count
        for symbol in " a=.\n"
        for count in (*range(1, 36), 127, 128, 129)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        " <s> </s> <0x41> ",
        generate_text(0, 50_000),
        "ab" * 100_000,
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    actual = assert_matches_reference_tokenizer(
        spark, model, rows, broadcast_words=50, block_bytes=9000
    )
    assert sort_rows((doc_id, text) for doc_id, _, text in actual) == sort_rows(
        (doc_id, text or "") for doc_id, text in rows
    )


@pytest.mark.parametrize("model_type", [UNIGRAM, BPE])
def test_handles_score_ties_unordered_merges_and_unknown_characters(
    spark, tmp_path, model_type
):
    rng = random.Random(model_type)
    pieces = [
        *"▁abc",
        *("".join(rng.choices("▁aabbc", k=rng.randint(2, 5))) for _ in range(150)),
    ]
    scores = {piece: -float(rng.randint(1, 9)) for piece in pieces}
    texts = [
        "".join(rng.choices("aaaabbbbcc  ▁?", k=rng.randrange(40))) for _ in range(400)
    ]
    model = write_synthetic_model(tmp_path / "model", model_type, scores)
    assert_matches_reference_tokenizer(
        spark, model, list(enumerate([*texts, "??", "?", "ab " * 200]))
    )


def test_decode_handles_edge_case_token_ids(spark, model):
    hello_id = model.vocabulary[" Hello"]
    id_sequences = [
        None,
        [],
        [1, 2],
        [1, hello_id, hello_id, 2],
        [None, -1, 10**6],
        [model.byte_ids[0xC3]],
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in id_sequences], "ids array<long>"
    ).coalesce(1)
    texts = [text for (text,) in ids_df.select(decode("ids", model)).collect()]
    assert texts == [None, "", "", "Hello Hello", " ⁇ " * 3, "�"]


def test_rejects_model_with_custom_pieces(tmp_path):
    with pytest.raises(ValueError, match="custom pieces"):
        write_synthetic_model(tmp_path / "model", BPE, {"a": 0.0}, kind=4)


def test_encode_handles_empty_input_and_null_text(spark, model):
    assert encode(documents(spark, []), model).collect() == []
    null_text_df = spark.createDataFrame([(None, 5)], "text string, token_ids int")
    assert [row.asDict() for row in encode(null_text_df, model).collect()] == [
        {"token_ids": []}
    ]
