"""Parse a SentencePiece model file and convert it to a ``tokenizers`` tokenizer."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, models, normalizers

SPACE_MARK = "▁"

# Field numbers and enum values from the SentencePiece model's protobuf schema.
MODEL_PIECE = 1
MODEL_TRAINER = 2
MODEL_NORMALIZER = 3
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
TRAINER_ALGORITHM, TRAINER_SPACE_AS_SUFFIX = 3, 24
TRAINER_BYTE_FALLBACK = 35
TRAINER_UNKNOWN_SURFACE = 44
NORMALIZER_RULES = 2
NORMALIZER_DUMMY_PREFIX = 3
NORMALIZER_SQUEEZE = 4
NORMALIZER_MARK_SPACES = 5
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
# Protobuf wire types. FIXED_BYTES maps each fixed-width type to its size in bytes.
VARINT = 0
LENGTH_DELIMITED = 2
FIXED_BYTES = {1: 8, 5: 4}


class Piece(NamedTuple):
    """A vocabulary entry. Its token id is its index in the vocabulary."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary and encoding/decoding settings from a SentencePiece model file."""

    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    normalization_rules: bytes
    adds_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, message: bytes) -> "PieceModel":
        """Parse a serialized model. Raise ``ValueError`` if it cannot be converted faithfully."""
        fields = list(_fields(message))
        sections = dict(fields)
        trainer_spec = dict(_fields(sections.get(MODEL_TRAINER, b"")))
        normalizer_spec = dict(_fields(sections.get(MODEL_NORMALIZER, b"")))
        model = cls(
            pieces=[
                _parse_piece(value)
                for field_number, value in fields
                if field_number == MODEL_PIECE
            ],
            algorithm=trainer_spec.get(TRAINER_ALGORITHM, UNIGRAM),
            byte_fallback=bool(trainer_spec.get(TRAINER_BYTE_FALLBACK)),
            unknown_surface=trainer_spec.get(
                TRAINER_UNKNOWN_SURFACE, " ⁇ ".encode()
            ).decode(),
            normalization_rules=normalizer_spec.get(NORMALIZER_RULES, b""),
            adds_prefix=bool(normalizer_spec.get(NORMALIZER_DUMMY_PREFIX, True)),
            squeezes_spaces=bool(normalizer_spec.get(NORMALIZER_SQUEEZE, True)),
        )
        kinds = {piece.kind for piece in model.pieces}
        if model.algorithm not in (UNIGRAM, BPE) or UNKNOWN not in kinds:
            raise ValueError("This is not a unigram or BPE SentencePiece model.")
        if trainer_spec.get(TRAINER_SPACE_AS_SUFFIX) or not normalizer_spec.get(
            NORMALIZER_MARK_SPACES, True
        ):
            raise ValueError(
                "Only models that mark a space at the start of a piece are supported."
            )
        if model.algorithm == BPE and kinds & {USER_DEFINED, UNUSED}:
            raise ValueError(
                "BPE models with user-defined or unused pieces are not supported."
            )
        return model

    def encodes_words_apart(self) -> bool:
        """Return whether encoding each word separately gives the same ids as the full text."""
        spans_words = any(
            SPACE_MARK in piece.text.lstrip(SPACE_MARK) for piece in self.pieces
        )
        return self.adds_prefix and not spans_words

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes (surface form) of each token id."""

        def decode_piece(piece: Piece) -> bytes:
            if piece.kind == BYTE:
                return bytes([int(piece.text.strip("<>"), 16)])
            special_surfaces = {CONTROL: "", UNKNOWN: self.unknown_surface}
            return special_surfaces.get(
                piece.kind, piece.text.replace(SPACE_MARK, " ")
            ).encode()

        return [decode_piece(piece) for piece in self.pieces]

    def to_tokenizer(self) -> Tokenizer:
        """Build a tokenizer that produces the same ids, treating control pieces as plain text."""
        unknown_id = [piece.kind for piece in self.pieces].index(UNKNOWN)
        build_model = self._unigram if self.algorithm == UNIGRAM else self._bpe
        tokenizer = Tokenizer(build_model(unknown_id))
        tokenizer.normalizer = self._normalizer()
        return tokenizer

    def _normalizer(self) -> normalizers.Normalizer:
        steps = []
        if self.normalization_rules:
            steps.append(normalizers.Precompiled(self.normalization_rules))
        if self.squeezes_spaces:
            steps.append(
                normalizers.Replace(Regex(rf"\A +|[ {SPACE_MARK}]+\z|(?<= ) +"), "")
            )
        # Avoid the built-in Metaspace step, which omits the prefix if the text starts with a space.
        if self.adds_prefix:
            steps.append(normalizers.Prepend(SPACE_MARK))
        return normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE_MARK)])

    def _unigram(self, unknown_id: int) -> models.Model:
        min_score = min(piece.score for piece in self.pieces)

        def to_vocab_entry(piece: Piece) -> tuple[str, float]:
            if piece.kind == NORMAL:
                return piece.text, piece.score
            if piece.kind == USER_DEFINED:
                return piece.text, 0.0
            if piece.kind == BYTE:
                # Byte fallback looks this up by name, but splitting the literal must score higher.
                return piece.text, (min_score - 1) * len(piece.text)
            # Normalized text contains no literal spaces, so this entry never matches.
            return f" {piece.text}", 0.0

        return models.Unigram(
            list(map(to_vocab_entry, self.pieces)), unknown_id, self.byte_fallback
        )

    def _bpe(self, unknown_id: int) -> models.Model:
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.kind == NORMAL
        }
        merges = [
            (text[:split_idx], text[split_idx:])
            for text in scores
            for split_idx in range(1, len(text))
            if text[:split_idx] in scores and text[split_idx:] in scores
        ]
        # SentencePiece breaks ties by merging the leftmost pair, so prefer the longer left piece.
        merges.sort(key=lambda pair: (-scores[pair[0] + pair[1]], -len(pair[0])))
        return models.BPE(
            {piece.text: token_id for token_id, piece in enumerate(self.pieces)},
            merges,
            unk_token=self.pieces[unknown_id].text,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_fields(message))
    [score] = struct.unpack("<f", fields.get(PIECE_SCORE, bytes(4)))
    return Piece(fields[PIECE_TEXT].decode(), score, fields.get(PIECE_KIND, NORMAL))


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == VARINT:
            value, offset = _read_varint(message, offset)
        else:
            size = FIXED_BYTES.get(wire_type)
            if wire_type == LENGTH_DELIMITED:
                size, offset = _read_varint(message, offset)
            if size is None or offset + size > len(message):
                raise ValueError("The model file is damaged.")
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("The model file is damaged.")
