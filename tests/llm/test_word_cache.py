"""Tests for the word cache, using uncached encoding as the reference."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybook.llm import word_cache
from tallybook.llm.word_cache import CACHED_BYTES, WordCache

# Words that differ only in trailing NULs, or only beyond the bytes stored in a cache slot.
NEAR_DUPLICATE_WORDS = [
    "",
    "\0",
    "a",
    "a\0",
    *("x" * CACHED_BYTES + suffix for suffix in ("", "y", "z")),
]
WORDS = st.sampled_from(NEAR_DUPLICATE_WORDS) | st.text("a\0é語", max_size=30)


def spell(words):
    """Return fake token ids for each word: its length, then its bytes excluding "x"."""
    return [[len(word), *word.replace("x", "").encode()] for word in words]


def look_up(cache, words):
    ids, offsets = cache.ids_of(pa.array(words, pa.string()), np.arange(len(words) + 1))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.sampled_from([1, 3, 1_000]), st.lists(st.lists(WORDS, max_size=12), max_size=4)
)
def test_slot_collisions_do_not_change_token_ids(num_slots, batches):
    with patch.multiple(word_cache, CACHED_WORDS=num_slots, WORDS_PER_CALL=5):
        cache = WordCache(spell)
        for words in batches * 2:
            assert look_up(cache, words) == spell(words)


def test_cached_word_is_not_encoded_again():
    encoded_words = []

    def encode(words):
        encoded_words.extend(words)
        return spell(words)

    cache = WordCache(encode)
    look_up(cache, ["one", "two", "one"])
    look_up(cache, ["two", "three"])
    assert encoded_words == ["one", "two", "three"]
