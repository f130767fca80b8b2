"""Tests for token files, using the tokenizer's whole-text encoding as the reference."""

import itertools
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from xxhash import xxh64_digest

from tallybook.llm import queries
from tallybook.llm.token_files import TextEncoder, read_token_files, write_token_files
from tallybook.llm.word_cache import resolve_tokenizer_file
from tests.comparing import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_dataframe,
    prose,
    read_table_rows,
    with_clashing_columns,
)

TOKENIZER_FILE = resolve_tokenizer_file(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(str(TOKENIZER_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(TOKENIZER_FILE.read_text())


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text() | st.text("   \n's1é. \u0085 語", max_size=30), max_size=4))
def test_per_word_encoding_matches_whole_text_encoding(encoder, encode, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [list(ids[a:b]) for a, b in itertools.pairwise(offsets)] == list(
        map(encode, texts)
    )


def test_normalizing_tokenizer_encodes_whole_texts():
    path = resolve_tokenizer_file("word_bpe_49k.json")
    text = "Mixed  Case, it's é"
    ids, _ = TextEncoder(path.read_text()).encode(pa.array([text]))
    assert (
        list(ids)
        == Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False).ids
    )


def test_token_files_are_flat_arrays_ordered_by_doc_id(
    spark, like_a_cluster, tmp_path, encode
):
    texts = [*EDGE_CASE_TEXTS, prose(0, words=450_000), *map(prose, range(20))]
    output_dir = tmp_path / "token files é"
    docs = with_clashing_columns(documents(spark, texts))
    manifest = write_token_files(docs, str(output_dir), TOKENIZER_FILE, end_id=2)
    shards = manifest["shards"]
    expected = [[*encode(text), 2] for text in texts]
    starts = list(itertools.accumulate(map(len, expected), initial=0))[:-1]

    def read_shard_file(shard, suffix, dtype):
        return np.memmap(output_dir / f"{shard['name']}.{suffix}", dtype, "r").tolist()

    assert len(shards) > 1
    assert sum(
        (read_shard_file(shard, "tokens", "<u2") for shard in shards), []
    ) == sum(expected, [])
    assert [
        s["base"] + offset
        for s in shards
        for offset in read_shard_file(s, "offsets", "<u8")[:-1]
    ] == starts

    (output_dir / "shard-000000-of-a-lost-attempt.tokens").write_bytes(b"\1\0")
    actual = rows_of(read_token_files(spark, str(output_dir)), "doc_id", "start", "ids")
    assert actual == list(zip(itertools.count(), starts, expected))
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(output_dir), TOKENIZER_FILE, end_id=2)


def test_keeps_duplicates_sorts_nulls_last_and_uses_uint32_for_large_token_ids(
    spark, tmp_path, encode
):
    docs = make_dataframe(
        spark, "documents", [(None, "c"), (5, "b"), (5, "b"), (-1, None)]
    )
    assert (
        write_token_files(docs, str(tmp_path), TOKENIZER_FILE, 70_000)["id_type"]
        == "<u4"
    )
    assert rows_of(
        read_token_files(spark, str(tmp_path)), "start", "doc_id", "ids"
    ) == [
        (0, -1, [70_000]),
        (1, 5, [*encode("b"), 70_000]),
        (3, 5, [*encode("b"), 70_000]),
        (5, None, [*encode("c"), 70_000]),
    ]


@pytest.mark.parametrize("hot_id", [7, None])
def test_skewed_doc_id_is_spread_across_shards(
    spark, like_a_cluster, tmp_path, encode, hot_id
):
    texts = [f"text {number % 50}" for number in range(600)]
    docs = make_dataframe(
        spark, "documents", [(hot_id, text) for text in texts] + [(3, "first")]
    )
    shards = write_token_files(docs, str(tmp_path), TOKENIZER_FILE, end_id=2)["shards"]
    assert max(shard["documents"] for shard in shards) < 240

    texts.sort(
        key=lambda text: int.from_bytes(
            xxh64_digest(text.encode(), 42), "big", signed=True
        )
    )
    actual = rows_of(read_token_files(spark, str(tmp_path)), "start", "ids")
    assert [ids for _, ids in actual] == [
        [*encode(text), 2] for text in ["first", *texts]
    ]


def test_query_returns_offset_length_and_checksum_per_document(
    spark, small_dir, encode
):
    expected, start = [], 0
    for doc_id, text, *_ in sorted(read_table_rows(small_dir, "documents")):
        ids = np.array([*encode(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert rows_of(queries.token_files(spark, small_dir)) == expected
