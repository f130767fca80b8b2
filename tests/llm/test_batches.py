"""Tests for applying vectorized Arrow functions to a column in slices."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import expr

from tallybook.llm import batches
from tests.comparing import rows_of


def test_map_texts_preserves_row_alignment_across_slices(spark):
    base_length = batches.SLICE_SIZE // 3
    docs_df = spark.range(0, 10, 1, 1).withColumn(
        "text", expr(f"repeat('x', int({base_length} + id + 1))")
    )
    length = batches.map_texts(lambda texts: pc.utf8_length(texts), "int")
    slice_rows = batches.map_texts(
        lambda texts: pa.repeat(len(texts), len(texts)), "long"
    )
    actual = rows_of(
        docs_df.select("id", length.alias("length"), slice_rows.alias("slice_rows"))
    )
    assert actual == [(n, base_length + n + 1, 3 if n < 9 else 1) for n in range(10)]
