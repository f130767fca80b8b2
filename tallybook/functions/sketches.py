"""Mergeable sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, when, xxhash64

# 2**14 registers give a standard error of about 0.8%, in at most 16 KB.
REGISTER_BITS = 14


def hll_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch does not support structs and skips empty strings.
    """
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), REGISTER_BITS)
