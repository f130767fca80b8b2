"""Cache token ids per distinct word, for tokenizers whose tokens never span a space."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from tokenizers import Tokenizer

from tallybook.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    flatten_lists,
    sizes_to_offsets,
)

# Cache limits per worker process: number of words, bytes per word and token ids per word.
CACHED_WORDS = 2**20
CACHED_BYTES, CACHED_IDS = 24, 13
# Limit the batch size, since the tokenizer returns about a kilobyte per word.
WORDS_PER_CALL = 4_096
MIN_THREADS = 2

Encode = Callable[[list[str]], list[list[int]]]

_ENTRY_DTYPE = np.dtype(
    [("key", "u8", CACHED_BYTES // 8), ("size", "i4"), ("ids", "i4", CACHED_IDS)]
)
# Row n selects the first n bytes of a key, or the first n ids of an entry.
_KEY_MASKS = (255 * np.tri(CACHED_BYTES + 1, CACHED_BYTES, -1, np.uint8)).view(
    np.uint64
)
_ID_MASKS = np.tri(CACHED_IDS + 1, CACHED_IDS, -1, bool)
# Odd 64-bit constants, from the golden ratio and SplitMix64, that distribute keys across slots.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def resolve_tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def encode_in_threads(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    """Encode a batch using one thread per task CPU, with a minimum of two."""
    if task := TaskContext.get():
        os.environ.setdefault("RAYON_NUM_THREADS", str(max(task.cpus(), MIN_THREADS)))
    return [
        result.ids
        for result in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space between visible characters; return the parts and per-text offsets.

    Only printable ASCII and U+00C0 to U+07FF count as visible, since no tokenizer treats them as
    whitespace. Other text is simply left in longer parts.
    """
    data, offsets = flatten_bytes(texts)
    # Zero-pad the buffer so that indexing past either end reads a non-visible byte.
    padded = np.concatenate([data, np.zeros(2, np.uint8)])
    spaces = np.flatnonzero(data == ord(" "))
    byte = np.arange(256)
    is_printable = (byte > 0x20) & (byte < 0x7F)
    is_two_byte_lead = (byte >= 0xC3) & (byte <= 0xDF)
    after_visible = (
        is_printable[padded[spaces - 1]] | is_two_byte_lead[padded[spaces - 2]]
    )
    before_visible = (is_printable | is_two_byte_lead)[padded[spaces + 1]]

    is_boundary = np.zeros(len(padded), bool)
    is_boundary[spaces[after_visible & before_visible]] = True
    # Don't split at a trailing space, since the byte after it belongs to the next text.
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return unflatten_bytes(data, bounds).view(pa.large_string()), np.searchsorted(
        bounds, offsets
    )


class WordCache:
    """Direct-mapped cache of token ids that calls ``encode`` only on cache misses.

    Each word hashes to one slot and evicts any existing entry. A slot stores the word's bytes as
    its key, so hits are exact. Lookups are vectorized over a whole array.
    """

    def __init__(self, encode: Encode):
        self._encode = encode
        self._entries = np.zeros(CACHED_WORDS, _ENTRY_DTYPE)

    def ids_of(
        self, words: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of ``words``, and word ``offsets`` as token offsets."""
        coded = words.dictionary_encode()
        data, word_offsets = flatten_bytes(
            self._look_up(coded.dictionary).take(coded.indices)
        )
        return data.view(np.int32), word_offsets[offsets] // 4

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each distinct word as bytes, encoding any cache misses."""
        keys, has_key = _build_cache_keys(words)
        slots = (((keys @ _HASH_MULTIPLIERS) >> 32) * len(self._entries) >> 32).astype(
            np.intp
        )
        entries = self._entries.take(slots)
        misses = np.flatnonzero(~has_key | (entries["key"] != keys).any(axis=1))
        cached_ids = entries["ids"][_ID_MASKS.take(entries["size"], axis=0)]
        packed = [unflatten_bytes(cached_ids, 4 * sizes_to_offsets(entries["size"]))]
        for start in range(0, len(misses), WORDS_PER_CALL):
            batch = misses[start : start + WORDS_PER_CALL]
            encoded = self._encode(
                words.take(batch).to_numpy(zero_copy_only=False).tolist()
            )
            id_lists = pa.array(encoded, pa.list_(pa.int32()))
            ids, offsets = flatten_lists(id_lists)
            packed.append(unflatten_bytes(ids.to_numpy(), 4 * offsets))
            cacheable = has_key[batch] & (np.diff(offsets) <= CACHED_IDS)
            self._remember(
                slots[batch[cacheable]],
                keys[batch[cacheable]],
                id_lists.filter(cacheable),
            )
        indices = np.arange(len(words))
        indices[misses] = len(words) + np.arange(len(misses))
        return pa.concat_arrays(packed).take(indices)

    def _remember(
        self, slots: np.ndarray, keys: np.ndarray, id_lists: pa.Array
    ) -> None:
        ids, offsets = flatten_lists(id_lists)
        entries = np.zeros(len(slots), _ENTRY_DTYPE)
        entries["key"], entries["size"] = keys, np.diff(offsets)
        entries["ids"][_ID_MASKS.take(entries["size"], axis=0)] = ids.to_numpy()
        slots, first_idx = np.unique(slots, return_index=True)
        self._entries.put(slots, entries.take(first_idx))


def _build_cache_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a fixed-width key from each word's prefix, and whether it uniquely identifies it."""
    data, offsets = flatten_bytes(words)
    # UTF-8 never contains 0xFF, so an inverted byte cannot be mistaken for padding or an empty slot.
    padded = np.concatenate([~data, np.zeros(CACHED_BYTES, np.uint8)])
    sizes = np.diff(offsets)
    keys = sliding_window_view(padded, CACHED_BYTES)[offsets[:-1]].view(np.uint64)
    return keys & _KEY_MASKS.take(sizes, axis=0, mode="clip"), (sizes > 0) & (
        sizes <= CACHED_BYTES
    )
