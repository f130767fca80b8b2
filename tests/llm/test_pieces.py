"""Tests for PieceCodec, using the SentencePiece library's whole-text encoding as the reference."""

import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tallybook.llm import piece_model as spec
from tallybook.llm import queries, word_cache
from tallybook.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    read_table_rows,
    with_clashing_columns,
)

MODEL_FILE = word_cache.resolve_tokenizer_file(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(MODEL_FILE))


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(MODEL_FILE.read_bytes())


def encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 128
        else bytes([number % 128 + 128]) + encode_varint(number // 128)
    )


def encode_field(field_number: int, value) -> bytes:
    if isinstance(value, float):
        return encode_varint(8 * field_number + 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return encode_varint(8 * field_number) + encode_varint(value)
    return encode_varint(8 * field_number + 2) + encode_varint(len(value)) + value


def make_unigram_model(
    byte_fallback: bool,
    remove_extra_whitespaces: bool,
    algorithm: int = spec.UNIGRAM,
    normalizer: bytes = b"",
) -> bytes:
    """Build a serialized SentencePiece model with synthetic pieces and scores."""
    rng = random.Random(1)
    texts = "▁ a b c < > s ab bc abc ▁a ▁ab ca cab ▁c bb".split()
    pieces = [
        ("<unk>", 0.0, spec.UNKNOWN),
        ("<s>", 0.0, spec.CONTROL),
        ("</s>", 0.0, spec.CONTROL),
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, spec.BYTE) for byte in range(256 * byte_fallback)
    ]
    pieces += [(text, rng.uniform(-9, -2), spec.NORMAL) for text in texts]
    entries = [
        encode_field(1, text.encode()) + encode_field(2, score) + encode_field(3, kind)
        for text, score, kind in pieces
    ]
    trainer_spec = encode_field(spec.TRAINER_ALGORITHM, algorithm)
    trainer_spec += encode_field(spec.TRAINER_BYTE_FALLBACK, byte_fallback)
    return (
        b"".join(encode_field(spec.MODEL_PIECE, entry) for entry in entries)
        + encode_field(spec.MODEL_TRAINER, trainer_spec)
        + encode_field(
            spec.MODEL_NORMALIZER,
            normalizer
            + encode_field(spec.NORMALIZER_SQUEEZE, remove_extra_whitespaces),
        )
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text() | st.text("  ▁\nab1é 語", max_size=60), max_size=4))
def test_encode_matches_sentencepiece(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text) for text in texts]


def test_consecutive_spaces_merge_left_to_right(codec, library):
    texts = [f"a{' ' * count}{suffix}" for count in range(70) for suffix in ("", "the")]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(3, 400) | st.integers(3, 31_999) | st.just(0), max_size=12))
def test_decode_matches_sentencepiece(codec, library, ids):
    ids_with_bos_eos = [1, *ids, 2]
    assert codec.decode(pa.array([ids_with_bos_eos])).to_pylist() == [
        library.decode(ids_with_bos_eos)
    ]


@pytest.mark.parametrize("squeeze", [False, True])
@pytest.mark.parametrize("byte_fallback", [False, True])
def test_unigram_model_matches_sentencepiece(byte_fallback, squeeze):
    model = make_unigram_model(byte_fallback, squeeze)
    rng = random.Random(2)
    parts = ["a", "b", "c", "abc", " ", "  ", "é", "z", "<s>"]
    texts = ["".join(rng.sample(parts, rng.randrange(9))) for _ in range(400)]
    codec = PieceCodec(model)
    library = SentencePieceProcessor(model_proto=model)
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert codec.decode(ids).to_pylist() == [
        library.decode(text_ids) or "" for text_ids in ids.to_pylist()
    ]


@pytest.mark.parametrize("rules", ["nmt_nfkc", "nmt_nfkc_cf"])
def test_normalization_rules_apply_and_parity_flags_mismatches(rules):
    normalizer = SentencePieceNormalizer(rule_name=rules).serialized_normalizer_spec()
    model = make_unigram_model(True, True, normalizer=normalizer)
    rng = random.Random(3)
    codec = PieceCodec(model)
    library = SentencePieceProcessor(model_proto=model)
    parts = [
        "a",
        "B",
        "abc",
        " ",
        "  ",
        "é",
        "ﬁ",
        "Ａ",
        "½",
        "\u3000",
        "\t",
        "\r\n",
        "\x01",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(6))) for _ in range(400)]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)

    combining_texts = pa.array(
        ["abc", "\uff76\uff9e", "\uff21\u0301", "\u1100\u1161\u11a8"]
    )
    ids = codec.encode(combining_texts)
    matches = [
        actual == expected
        for actual, expected in zip(
            ids.tolist(), library.encode(combining_texts.tolist())
        )
    ]
    assert list(codec.agrees_with_library(combining_texts, ids)) == matches


def test_parity_flags_only_mismatched_texts(monkeypatch):
    def encode_with_corruption(tokenizer, texts):
        encoded = word_cache.encode_in_threads(tokenizer, texts)
        return [[0] if text == "cab" else ids for text, ids in zip(texts, encoded)]

    monkeypatch.setattr(
        "tallybook.llm.pieces.encode_in_threads", encode_with_corruption
    )
    codec = PieceCodec(make_unigram_model(True, False))
    texts = pa.array(["a b", "a cab b", ""])
    assert list(codec.agrees_with_library(texts, codec.encode(texts))) == [
        True,
        False,
        True,
    ]


@pytest.mark.parametrize(
    "model", [b"", b"\x0a\xff", make_unigram_model(False, False, algorithm=3)]
)
def test_rejects_corrupt_and_unsupported_models(model):
    with pytest.raises(ValueError):
        spec.PieceModel.parse(model)


def test_full_cache_does_not_change_token_ids(library, monkeypatch):
    monkeypatch.setattr(word_cache, "CACHED_WORDS", 20)
    codec = PieceCodec(MODEL_FILE.read_bytes())
    for seed in range(3):
        assert codec.encode(pa.array([prose(seed)])).to_pylist() == [
            library.encode(prose(seed))
        ]


def test_edge_case_and_long_documents_round_trip(spark, library):
    texts = [*EDGE_CASE_TEXTS, "one", prose(0, words=450_000), "a literal ▁ mark"]
    encoded_df = encode_pieces(
        with_clashing_columns(documents(spark, texts)), MODEL_FILE
    )
    rows = collect_sorted_by_id(decode_pieces(encoded_df, MODEL_FILE))
    assert [row["ids"] for row in rows] == [
        library.encode(text or "") for text in texts
    ]
    assert [row["text"] for row in rows[:-1]] == [text or "" for text in texts[:-1]]
    assert [row["round_trip"] for row in rows] == [True] * (len(texts) - 1) + [False]
    assert all(
        row["parity"] and row["fields"] == row["a.b c"] == "theirs" for row in rows
    )


def test_invalid_utf8_is_read_as_replacement_characters(spark, library):
    invalid_utf8_df = spark.sql("SELECT string(X'61ff') AS text")
    assert encode_pieces(invalid_utf8_df, MODEL_FILE).first()["ids"] == library.encode(
        "a\ufffd"
    )


def test_null_and_out_of_range_ids_decode_as_unknown(spark):
    ids_df = spark.createDataFrame(
        enumerate([None, [None], [-1, 10**6]]), "n int, ids array<int>"
    )
    assert [
        row["text"] for row in collect_sorted_by_id(decode_pieces(ids_df, MODEL_FILE))
    ] == ["", " ⁇ ", " ⁇  ⁇ "]


def test_query_encodes_all_documents(spark, small_dir, library):
    expected = [
        library.encode(text)
        for _, text, *_ in sorted(read_table_rows(small_dir, "documents"))
    ]
    assert [
        row["ids"]
        for row in collect_sorted_by_id(queries.sentencepiece_ids(spark, small_dir))
    ] == expected
