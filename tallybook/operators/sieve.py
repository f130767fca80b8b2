"""Bloom filter pruning of a large table against a large key set, without shuffling the table.

The keys are stored in a split block Bloom filter: a key's hash selects one block, and one bit in
each of that block's words. At a few bytes per key, the filter can be broadcast when the keys cannot.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tallybook.functions.numbers import bitset_agg
from tallybook.sources.scratch import materialize

# These values give a false positive rate of about 0.1%.
WORDS_PER_BLOCK, KEYS_PER_BLOCK = 8, 32
# Caps the filter at about 50 MB. Overfull blocks add false positives, but never false negatives.
MOST_BLOCKS = 2**19


def split_by_candidate_keys(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into candidates that may match a row of ``keys``, and definite non-matches.

    The candidates include every match plus some false positives, so they still need an exact join.
    """
    # Cast to a common type, because equal numbers of different widths hash differently.
    common_schema = rows.select(keys.columns).union(keys).schema
    key_hash = xxhash64(*(col(key.name).cast(key.dataType) for key in common_schema))
    num_blocks = min(keys.count() // KEYS_PER_BLOCK + 1, MOST_BLOCKS)
    hashes = {"_block": pmod(key_hash, lit(num_blocks)), "_places": xxhash64(key_hash)}
    positions = {
        f"_word_{i}": shiftright("_places", 6 * i).bitwiseAND(63).cast("int")
        for i in range(WORDS_PER_BLOCK)
    }
    words = [bitset_agg(pos).alias(word) for word, pos in positions.items()]
    bloom_filter = materialize(keys.withColumns(hashes).groupBy("_block").agg(*words))

    probed = rows.withColumns(hashes).join(broadcast(bloom_filter), "_block", "left")
    may_match = sum(getbit(word, pos) for word, pos in positions.items()).eqNullSafe(
        len(positions)
    )
    return probed.filter(may_match).select(rows.columns), probed.filter(
        ~may_match
    ).select(rows.columns)
