"""Deduplication, upserts and filtering by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    collect_set,
    lit,
    max_by,
    struct,
)

from tallybook.operators.groups import fits_broadcast, join_lookup
from tallybook.operators.hot_keys import HotKeys, Transform
from tallybook.operators.sieve import split_by_candidate_keys
from tallybook.sources.scratch import materialize, materialize_with_metrics

KEPT = "kept"
REPLACED = "replaced"
INSERTED = "inserted"
# Approximate limit on the distinct values per column pushed down to the scan as an IN filter.
PUSHED_VALUES = 20_000


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. Partial aggregation keeps the shuffle small for hot keys."""
    value_cols = [name for name in rows.columns if name not in key]
    latest = max_by(struct(*value_cols), struct(*order_by))
    return rows.groupBy(*key).agg(latest.alias("_last")).select(*key, "_last.*")


def upsert(
    base: DataFrame, updates: DataFrame, key: Sequence[str], inserted: str = INSERTED
) -> DataFrame:
    """Upsert ``updates`` (one row per non-null key) into ``base``, replacing all matching rows.

    ``merge_action`` is ``kept``, ``replaced`` or, for new rows, the value of ``inserted``.
    Columns present only in ``updates`` are null in kept rows. Unlike a full outer join, this avoids
    shuffling ``base`` when the update keys are small enough to broadcast. Otherwise it shuffles
    only the rows that pass a Bloom filter on those keys.
    """
    action_col = "merge_action"
    update_keys = updates.select(*key, lit(REPLACED).alias(action_col))
    if fits_broadcast(update_keys):
        tagged = base.join(broadcast(update_keys), list(key), "left")
    else:
        candidates, unmatched = split_by_candidate_keys(base, updates.select(*key))
        joined = materialize(
            HotKeys.estimate(candidates, key).join(candidates, update_keys, "left")
        )
        tagged = joined.unionByName(unmatched, allowMissingColumns=True)
    unchanged = tagged.filter(col(action_col).isNull()).fillna({action_col: KEPT})
    matched_keys = (
        tagged.filter(col(action_col).isNotNull()).select(*key, action_col).distinct()
    )
    upserted = updates.join(matched_keys, list(key), "left").fillna(
        {action_col: inserted}
    )
    return upserted.unionByName(unchanged, allowMissingColumns=True)


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys``, a DataFrame of distinct keys, on all columns of ``keys``."""
    return build_key_filter(keys)(rows)


def build_key_filter(keys: DataFrame) -> Transform:
    """Build a semi-join with ``keys`` that pushes down their range and, if possible, their values.

    Parquet skips row groups whose dictionary contains none of the values. A batch therefore reads
    only the row groups of a history table that contain its keys, however scattered they are.
    """
    count_aggs = {name: approx_count_distinct(name, rsd=0.2) for name in keys.columns}
    keys, distinct_counts = materialize_with_metrics(keys, **count_aggs)
    pushdown_cols = [
        name for name in keys.columns if distinct_counts[name] <= PUSHED_VALUES
    ]
    range_field = keys.schema[0]
    bounds = [agg(range_field.name).cast("string") for agg in (F.min, F.max)]
    # Keep the values in the JVM: Python would be slow and shift local times to its own time zone.
    key_stats = keys.agg(*bounds, *map(collect_set, pushdown_cols))._jdf.first()
    lower, upper = (
        lit(key_stats.getString(i)).cast(range_field.dataType) for i in (0, 1)
    )
    predicate = col(range_field.name).between(lower, upper)
    for i, name in enumerate(pushdown_cols, start=len(bounds)):
        predicate &= Column(col(name)._jc.isInCollection(key_stats.getList(i)))
    return lambda rows: join_lookup(
        rows.filter(predicate), keys, keys.columns, "left_semi"
    )
