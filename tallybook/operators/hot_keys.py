"""Hot key detection and salting for skewed data.

A window or a join shuffles every row of a key to one task. That is the cheapest plan for ordinary
keys but does not scale for a *hot* key, one with more rows than the average shuffle partition.
There are fewer hot keys than shuffle tasks, which bounds any list of them that is collected or
broadcast. Classifying a key as hot affects only the query plan, never the result.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallybook.session import shuffle_tasks

# Groups up to this size fit in any task, regardless of their share of the data.
SMALL_GROUP_ROWS = 10_000
# Expected number of rows sampled from a group of SMALL_GROUP_ROWS rows to estimate its size.
PROBED_ROWS = 100
# Salts hash to arbitrary tasks, so an even load requires many small salt buckets per task.
SALTS_PER_TASK = 16

_SALT = "_salt"

Transform = Callable[[DataFrame], DataFrame]


def is_large_group(size: str) -> Column:
    """Return a predicate for groups whose row count in ``size`` is large enough to be hot."""
    return col(size) > SMALL_GROUP_ROWS


@dataclass(frozen=True)
class HotKeys:
    """Hot keys of the columns in ``key_schema``. ``salts`` maps each key's hash to its salt count.

    ``total_rows`` is the row count across all keys, or 0 if that is at most ``SMALL_GROUP_ROWS``.
    """

    key_schema: StructType
    salts: Mapping[int, int]
    total_rows: int = 0

    @classmethod
    def none(cls, rows: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Return an instance with no hot keys, taking the key schema from ``rows``."""
        return cls(StructType([rows.schema[key] for key in keys]), {})

    @classmethod
    def estimate(cls, rows: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Estimate the hot keys of ``rows`` from a random sample."""
        fraction = min(1.0, PROBED_ROWS / SMALL_GROUP_ROWS)
        return cls.count(
            rows.select(*keys).sample(fraction, seed=0), keys, lit(1 / fraction)
        )

    @classmethod
    def count(cls, groups: DataFrame, keys: Sequence[str], size: Column) -> "HotKeys":
        """Find the hot keys in ``groups``, where each row represents ``size`` rows."""
        empty = cls.none(groups, keys)
        num_tasks = shuffle_tasks(groups.sparkSession)
        sizes = groups.select(empty._digest().alias("digest"), size.alias("rows"))
        totals = sizes.rollup("digest").agg(F.sum("rows").alias("rows"))
        counts = dict(
            totals.filter(is_large_group("rows"))
            .orderBy(desc("rows"))
            .take(num_tasks + 1)
        )
        total_rows = counts.pop(None, 0)
        rows_per_task = total_rows / num_tasks
        salts = {
            key_hash: math.ceil(SALTS_PER_TASK * row_count / rows_per_task)
            for key_hash, row_count in counts.items()
            if row_count > rows_per_task
        }
        return replace(empty, salts=salts, total_rows=round(total_rows))

    def match(self) -> Column:
        """Return a predicate for rows with a hot key."""
        return self._digest().isin(*self.salts)

    def route(self, rows: DataFrame, ordinary: Transform, hot: Transform) -> DataFrame:
        """Apply ``hot`` to rows with hot keys and ``ordinary`` to the rest, then union the results.

        The two transforms must be equivalent. If any key is hot, both read ``rows``.
        """
        if not self.salts:
            return ordinary(rows)
        return ordinary(rows.filter(~self.match())).unionByName(
            hot(rows.filter(self.match()))
        )

    @property
    def salted_keys(self) -> list[str]:
        """The join keys for the outputs of :meth:`scatter` and :meth:`repeat`."""
        return self.key_schema.names + ([_SALT] if self.salts else [])

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign each row one of its key's salts."""
        if not self.salts:
            return rows
        # The input partition ID spreads out exact duplicates and is stable across task retries.
        row_hash = xxhash64(spark_partition_id(), *rows.columns)
        return rows.withColumn(_SALT, pmod(row_hash, self._salt_count()).cast("int"))

    def repeat(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row once per salt of its key."""
        if not self.salts:
            return lookup
        return lookup.withColumn(
            _SALT, explode(sequence(lit(0), self._salt_count() - 1))
        )

    def unsalt(self, joined: DataFrame) -> DataFrame:
        """Drop the salt column."""
        return joined.drop(_SALT) if self.salts else joined

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Inner- or left-join on the keys, salting hot keys to spread their rows across tasks."""
        return self.unsalt(
            self.scatter(rows).join(self.repeat(lookup), self.salted_keys, how)
        )

    def _digest(self) -> Column:
        # Equal numbers of different widths hash differently; cast so both sides agree on hot keys.
        return xxhash64(
            *(col(key.name).try_cast(key.dataType) for key in self.key_schema)
        )

    def _salt_count(self) -> Column:
        counts = map_from_arrays(lit(list(self.salts)), lit(list(self.salts.values())))
        return when(self.match(), counts[self._digest()]).otherwise(1)
