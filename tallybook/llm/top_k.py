"""Exact top-k inner product search using one KD-tree per vector shard.

Vectors are randomly partitioned into shards and queries into blocks, so a task holds one of each
and nothing is broadcast. Each query first searches a single *home* shard. The k-th score found
there is a lower bound on its final scores, which the other shards use to prune bounding boxes and
return fewer candidates.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallybook.llm.kd_tree import NO_SCORE, KdTree
from tallybook.llm.vectors import as_matrix, max_vector_length
from tallybook.session import shuffle_tasks
from tallybook.sources.scratch import materialize, materialize_with_metrics

# The inner product of two vectors with at most this squared norm fits in a long.
MAX_SQUARED_NORM = 9e18
# Number of queries from a block that are batched into one tree traversal.
QUERIES_PER_TRAVERSAL = 4_096
HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(vector: Column, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or null if non-finite or wider than 63 bits."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**62, floor(scaled))

    return transform(vector, quantize_component)


def top_k_by_inner_product(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_rows: int = 16_384,
    block_rows: int = 32_768,
    leaf_rows: int = 256,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``embedding``; other columns are ignored. Ties go
    to the smaller id, and rows with the query's own id are excluded. A query with fewer than ``k``
    candidates returns them all. Duplicate candidates are ranked separately, while queries are
    deduplicated by id, keeping the smallest vector. Shorter vectors are zero-padded. Rows are
    dropped if the id, the vector or any component is null, or if the norm is large enough that
    scores could overflow 64 bits.
    """
    deduped_df = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    queries, num_blocks = _assign_groups(
        deduped_df.withColumnRenamed("vec_id", "query_id"), "block", block_rows
    )
    vectors, num_shards = _assign_groups(
        _filter_valid_vectors(vectors), "shard", shard_rows
    )
    num_partitions = shuffle_tasks(vectors.sparkSession)

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        if not query_block.num_rows or not shard.num_rows:
            return HITS_SCHEMA.empty_table()
        dim = max_vector_length(shard["embedding"])
        tree = KdTree(
            shard["vec_id"].to_numpy(), as_matrix(shard["embedding"], dim), leaf_rows
        )
        hits = []
        for batch in query_block.combine_chunks().to_batches(QUERIES_PER_TRAVERSAL):
            points = as_matrix(batch["embedding"], dim)
            lower_bounds = batch["floor"].to_numpy()
            hits.append(
                tree.search(batch["query_id"].to_numpy(), points, lower_bounds, k)
            )
        return pa.table(list(np.concatenate(hits, axis=1)), schema=HITS_SCHEMA)

    def search(query_df: DataFrame, block_count: int) -> DataFrame:
        # A fixed partition count stops Spark from coalescing these small but CPU-heavy partitions.
        left, right = (
            side.repartition(num_partitions, "shard", "block").groupBy("shard", "block")
            for side in (
                query_df,
                vectors.withColumn("block", _explode_range(block_count)),
            )
        )
        return left.cogroup(right).applyInArrow(
            search_shard, from_arrow_schema(HITS_SCHEMA)
        )

    home_shard = pmod(xxhash64("query_id"), lit(num_shards))
    home_blocks = math.ceil(num_blocks / num_shards)
    home_cols = {
        "shard": home_shard,
        "block": col("block") % home_blocks,
        "floor": lit(NO_SCORE),
    }
    hits = materialize(search(queries.withColumns(home_cols), home_blocks))
    if num_shards > 1:
        kth_score = when(F.count("*") == k, F.min("score"))
        fanout_df = (
            queries.join(
                hits.groupBy("query_id").agg(kth_score.alias("floor")),
                "query_id",
                "left",
            )
            .withColumn("floor", coalesce("floor", lit(NO_SCORE)))
            .withColumn("shard", _explode_range(num_shards))
            .where(col("shard") != home_shard)
        )
        hits = hits.unionByName(search(fanout_df, num_blocks))
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked_df = hits.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("embedding").cast("array<long>"))
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return df.where(col("vec_id").isNotNull() & (squared_norm <= MAX_SQUARED_NORM))


def _assign_groups(
    df: DataFrame, group_col: str, rows_per_group: int
) -> tuple[DataFrame, int]:
    """Add stable, uniformly distributed group ids as ``group_col``; also return the group count."""
    hashed_df = df.withColumn(group_col, xxhash64(monotonically_increasing_id()))
    materialized_df, metrics = materialize_with_metrics(hashed_df, rows=F.count("*"))
    num_groups = max(math.ceil(metrics["rows"] / rows_per_group), 1)
    return (
        materialized_df.withColumn(group_col, pmod(group_col, lit(num_groups))),
        num_groups,
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1).cast("long")))
