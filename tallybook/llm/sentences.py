"""Vectorized sentence splitting, word tokenization and word feature hashing."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tallybook.llm import batches

# Byte lengths of the prefixes and suffixes used as features, in addition to the word itself.
PREFIX_BYTES = (3, 4, 5, 6, 7, 8)
SUFFIX_BYTES = (4, 6)
# Odd 64-bit constants, from the golden ratio and SplitMix64, used to mix the feature hashes.
_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?\n"))
# Map non-alphanumeric ASCII bytes to spaces so that they act as word delimiters.
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class Sentences:
    """A batch of texts split into sentences at line breaks and at ``.!?`` followed by whitespace.

    ``cuts`` holds the sentence boundaries as byte offsets into ``data``, and ``offsets`` holds the
    index of each text's first sentence. ``words`` encodes the word sequence as indices into the
    lowercased ``vocabulary``.
    """

    data: np.ndarray
    cuts: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array
    words: np.ndarray
    sentence_of_word: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Split non-null texts into sentences. Empty texts produce no sentences."""
        data, text_offsets = batches.flatten_bytes(texts)
        terminators = np.flatnonzero(_ENDS_SENTENCE[data[:-1]])
        ends = (
            terminators[
                (data[terminators] == ord("\n")) | _IS_SPACE[data[terminators + 1]]
            ]
            + 1
        )
        boundaries = np.union1d(ends, text_offsets)
        normalized = np.frombuffer(data.tobytes().translate(_WORD_BYTES), np.uint8)
        sentences = batches.unflatten_bytes(normalized, boundaries).view(
            pa.large_string()
        )
        words, word_offsets = batches.split_lowercase_words(sentences)
        encoded = words.dictionary_encode()
        return cls(
            data=data,
            cuts=boundaries,
            offsets=np.searchsorted(boundaries, text_offsets),
            vocabulary=pc.utf8_lower(encoded.dictionary),
            words=encoded.indices.to_numpy(),
            sentence_of_word=batches.offsets_to_segment_ids(word_offsets),
        )

    @property
    def count(self) -> int:
        """The number of sentences."""
        return len(self.cuts) - 1

    def mentions(self, vocab_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence, word) index pairs for words selected by ``vocab_mask``."""
        selected = vocab_mask[self.words]
        vocab_size = max(len(vocab_mask), 1)
        return np.divmod(
            np.unique(
                self.sentence_of_word[selected] * vocab_size + self.words[selected]
            ),
            vocab_size,
        )

    def locate(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the start, end and text of the given sentences after trimming whitespace.

        Offsets are in code points, relative to each sentence's source text.
        """
        sentences = batches.unflatten_bytes(self.data, self.cuts).view(
            pa.large_string()
        )
        char_offsets = batches.sizes_to_offsets(pc.utf8_length(sentences).to_numpy())
        text_starts = char_offsets[
            self.offsets[np.searchsorted(self.offsets, indices, side="right") - 1]
        ]
        left_trimmed = pc.ascii_ltrim_whitespace(sentences.take(indices))
        trimmed = pc.ascii_rtrim_whitespace(left_trimmed)
        starts = (
            char_offsets[indices + 1]
            - pc.utf8_length(left_trimmed).to_numpy()
            - text_starts
        )
        return (
            starts,
            starts + pc.utf8_length(trimmed).to_numpy(),
            trimmed.cast(pa.string()),
        )


def hash_word_features(words: pa.Array) -> np.ndarray:
    """Return a row of 64-bit feature hashes per word. Affixes are capped at the word's length."""
    data, offsets = batches.flatten_bytes(words)
    windows = sliding_window_view(np.concatenate([data, np.zeros(8, np.uint8)]), 8)
    starts, sizes = offsets[:-1], np.diff(offsets)

    def pack_bytes(positions: np.ndarray, max_bytes: int) -> np.ndarray:
        unused_bits = (64 - 8 * np.minimum(sizes, max_bytes)).astype(np.uint64)
        return windows[positions].view("<u8").ravel() << unused_bits >> unused_bits

    def pack_suffix(max_bytes: int) -> np.ndarray:
        return pack_bytes(starts + np.maximum(sizes - max_bytes, 0), max_bytes)

    word_hashes = (
        pack_bytes(starts, 8) * _HASH_MULTIPLIERS[0] + pack_suffix(8)
    ) * _HASH_MULTIPLIERS[1] + sizes.astype(np.uint64)
    features = [
        word_hashes,
        *(pack_bytes(starts, length) for length in PREFIX_BYTES),
        *map(pack_suffix, SUFFIX_BYTES),
    ]
    salts = np.arange(len(features), dtype=np.uint64) * _HASH_MULTIPLIERS[0]
    return np.column_stack(features) + salts
