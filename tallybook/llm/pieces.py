"""SentencePiece encoding and decoding of documents using a ``tokenizers`` backend.

The model file is read once on the driver and serialized with the tasks, so executors do not need a
local copy. No shuffle is required.
"""

from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tallybook.llm import batches
from tallybook.llm.carrying import with_struct_fields
from tallybook.llm.piece_model import CONTROL, SPACE_MARK, PieceModel
from tallybook.llm.word_cache import WordCache, split_before_spaces, encode_in_threads

# Decoding with "surrogateescape" maps each invalid UTF-8 byte to one of these code points.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode_pieces(docs: DataFrame, model_file: str | Path) -> DataFrame:
    """Tokenize each full ``text``, adding ``ids``, their count ``n_pieces``, and two checks.

    ``parity`` is true if the SentencePiece library produces the same ids. ``round_trip`` is true if
    the ids decode to the original text, which normalization or a literal space marker can prevent.
    Null and empty texts have no ids and pass both checks. Other columns are passed through
    unchanged, including nulls.

    If the model has normalization rules, the backend applies them differently to some characters
    with multiple code points, such as decomposed Hangul. ``parity`` is false for those texts.
    """
    model_bytes = Path(model_file).read_bytes()
    PieceModel.parse(model_bytes)

    def encode(texts: pa.Array) -> pa.Array:
        codec = codec_for(model_bytes)
        ids = codec.encode(texts)
        return batches.make_struct_array(
            ids=ids,
            n_pieces=pc.list_value_length(ids).cast(pa.int64()),
            parity=codec.agrees_with_library(texts, ids),
            round_trip=pc.equal(codec.decode(ids), texts),
        )

    schema = "ids array<int>, n_pieces long, parity boolean, round_trip boolean"
    return with_struct_fields(docs, batches.map_texts(encode, schema))


def decode_pieces(df: DataFrame, model_file: str | Path) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column.

    A null list decodes to an empty string, control pieces are dropped, and each invalid UTF-8 byte
    is replaced with U+FFFD. Null and out-of-vocabulary ids decode as the unknown piece.
    """
    model_bytes = Path(model_file).read_bytes()
    text = batches.map_slices(
        lambda ids: codec_for(model_bytes).decode(ids), col("ids"), "string"
    )
    return df.withColumn("text", text)


class PieceCodec:
    """Encodes and decodes Arrow arrays of texts with a SentencePiece model."""

    def __init__(self, serialized: bytes):
        self._model = model = PieceModel.parse(serialized)
        self._tokenizer = model.to_tokenizer()
        self._library = SentencePieceProcessor(model_proto=serialized)
        self._by_word = model.encodes_words_apart()
        self._words = WordCache(self._encode_checked)
        self._ever_disagreed = False

        surfaces = model.surfaces()
        strip_leading_space = model.adds_prefix or model.squeezes_spaces
        initial_surfaces = [
            (
                surface[1:]
                if strip_leading_space and piece.text.startswith(SPACE_MARK)
                else surface
            )
            for piece, surface in zip(model.pieces, surfaces)
        ]
        # The second half of the lookup table holds each piece's decoded form at the start of a text.
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.large_binary())
        self._leaves_start_open = [
            piece.kind == CONTROL or (model.squeezes_spaces and not initial_surface)
            for piece, initial_surface in zip(model.pieces, initial_surfaces)
        ]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each non-null text as a list of token ids."""
        # Prepend a space so every segment starts with one; the normalizer's prefix replaces it.
        prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
        segments = (
            split_before_spaces(prefixed)
            if self._by_word
            else (prefixed, np.arange(len(texts) + 1))
        )
        return batches.unflatten_lists(*self._words.ids_of(*segments))

    def agrees_with_library(self, texts: pa.Array, ids: pa.Array) -> np.ndarray:
        """Return whether each text's ``ids`` from :meth:`encode` match the SentencePiece library.

        Each word is checked when it is encoded, so full texts are only re-encoded after a mismatch
        has been detected.
        """
        if not self._ever_disagreed:
            return np.ones(len(texts), bool)
        expected_ids = self._library.encode(texts.to_pylist(), num_threads=1)
        return np.array(
            [
                expected == actual
                for expected, actual in zip(expected_ids, ids.to_pylist())
            ],
            bool,
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        vocabulary_size = len(self._model.pieces)
        ids, offsets = batches.flatten_lists(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        ids = np.where(
            (ids < 0) | (ids >= vocabulary_size), self._library.unk_id(), ids
        )
        for start, end in zip(offsets, offsets[1:]):
            for i in range(start, end):
                ids[i] += vocabulary_size
                if not self._leaves_start_open[ids[i] - vocabulary_size]:
                    break
        data, byte_offsets = batches.flatten_bytes(self._surfaces.take(ids))
        raw = batches.unflatten_bytes(data, byte_offsets[offsets])
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in raw.to_pylist()
            )
            return pa.array(
                [text.translate(_INVALID_BYTE_REPLACEMENTS) for text in escaped],
                pa.string(),
            )

    def _encode_checked(self, segments: list[str]) -> list[list[int]]:
        texts = [segment[1:] for segment in segments]
        ids = encode_in_threads(self._tokenizer, texts)
        self._ever_disagreed |= ids != self._library.encode(texts, num_threads=1)
        return ids


@lru_cache(maxsize=1)
def codec_for(serialized: bytes) -> PieceCodec:
    """Return the cached codec for a model, shared by tasks in the same worker process."""
    return PieceCodec(serialized)
