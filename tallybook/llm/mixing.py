"""Mix sources to target weights using proportionate-fair (Pfair) scheduling.

Each source's documents are ordered by a seeded hash and split into blocks. For a source with share
``w``, block ``j`` (zero-based) is released in slot ``floor(j / w)`` and is due before slot
``ceil((j + 1) / w)``. Each slot is assigned the released block with the earliest deadline. No
deadline is missed, so after any number of slots each source is less than one block from its target
share (Baruah et al., "Proportionate Progress", 1996).

With rational shares the schedule is periodic. One period is computed from the weights alone, and
each document's slot is derived from its rank, so no sequential step grows with the data size.
"""

import heapq
import itertools
import math
import statistics
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallybook.llm.carrying import carry, restore_columns
from tallybook.operators.groups import join_null_safe
from tallybook.operators.ordered import number_rows, repartition_wide
from tallybook.sources.tables import literal_table

# One period of the schedule is broadcast. Weights that require a longer period raise an error.
MAX_PERIOD = 10**6


class MixConfig(NamedTuple):
    """Mix settings, including per-source weights and the total number of positions.

    If ``length`` is unset, the mix ends as soon as any source is exhausted. Otherwise, an exhausted
    source leaves its remaining positions empty and the other sources keep their proportions.
    """

    weights: Mapping[str | None, float | Fraction]
    length: int | None = None
    block_docs: int = 4
    seed: int = 0


class ScheduledBlock(NamedTuple):
    """Release, deadline and slot within a period for block ``turn`` of source index ``lane``."""

    lane: int
    turn: int
    release: int
    deadline: int
    slot: int


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Assign each document a position in a mix that interleaves each ``source`` by weight.

    Adds ``target_share``; the document's ``block`` with its ``release``, ``deadline`` and ``slot``;
    its zero-based ``position``; and ``in_mix``, which is false past the end of the mix.

    Null is treated as a regular source. Sources without a positive weight get nulls and are not in
    the mix, and the weight of an empty source is redistributed. Rows with a duplicate or null
    ``doc_id`` get distinct positions in arbitrary order. Document text is not used.
    """
    added_cols = (
        "target_share",
        "block",
        "release",
        "deadline",
        "slot",
        "position",
        "in_mix",
    )
    return restore_columns(_assign_positions(docs, config), *added_cols)


def build_mixed_corpus(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the documents selected by :func:`mix_sources`, unchanged and sorted by position.

    Each partition, and therefore each output file, holds a contiguous range of the mix.
    """
    partitioned_df = repartition_wide(
        _assign_positions(docs, config).filter("in_mix"), ["position"]
    )
    return restore_columns(partitioned_df.sortWithinPartitions("position"))


def build_tempered_mix_config(
    docs: DataFrame, exponent: float = 0.5, parts: int = 10_000
) -> MixConfig:
    """Build a config that keeps sources up to the median size in full and downsamples larger ones.

    A source ``r`` times the median size contributes ``r ** exponent`` times the median document
    count. Weights are scaled to a total of about ``parts`` and rounded down, with a minimum of 1.
    """
    doc_counts = count_docs_by_source(docs)
    median = statistics.median_high(doc_counts.values() or [1])
    target_counts = {
        source: min(n, median * (n / median) ** exponent)
        for source, n in doc_counts.items()
    }
    docs_per_part = max(sum(target_counts.values()) / parts, 1)
    weights = {
        source: max(int(target / docs_per_part), 1)
        for source, target in target_counts.items()
    }
    return MixConfig(weights, length=round(sum(weights.values()) * docs_per_part))


def count_docs_by_source(docs: DataFrame) -> dict[str | None, int]:
    """Return the document count per source, sorted by source name with nulls last."""
    counts_df = docs.groupBy(col("source").cast("string")).count()
    rows = counts_df.limit(MAX_PERIOD + 1).collect()
    if len(rows) > MAX_PERIOD:
        raise ValueError(
            "There are too many sources to give each a turn; group them first."
        )
    return dict(sorted(rows, key=lambda row: (row[0] is None, row[0])))


def schedule_pfair_period(quotas: Sequence[int]) -> Iterator[ScheduledBlock]:
    """Yield one period of the Pfair schedule, in which source ``i`` gets ``quotas[i]`` slots."""
    period = sum(quotas)
    waiting = [(0, source_idx, 0) for source_idx in range(len(quotas))]
    ready = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            release, source_idx, block_idx = heapq.heappop(waiting)
            deadline = -(-(block_idx + 1) * period // quotas[source_idx])
            heapq.heappush(ready, (deadline, source_idx, block_idx, release))
        deadline, source_idx, block_idx, release = heapq.heappop(ready)
        yield ScheduledBlock(source_idx, block_idx, release, deadline, slot)
        heapq.heappush(
            waiting,
            ((block_idx + 1) * period // quotas[source_idx], source_idx, block_idx + 1),
        )


def _assign_positions(docs: DataFrame, config: MixConfig) -> DataFrame:
    weights, length, block_docs, seed = config
    if block_docs < 1 or any(weight < 0 for weight in weights.values()):
        raise ValueError(
            "Blocks need at least one document, and weights cannot be negative."
        )
    doc_counts = {
        source: count
        for source, count in count_docs_by_source(docs).items()
        if weights.get(source)
    }
    quotas = _to_integer_quotas([weights[source] for source in doc_counts])
    schedule = list(schedule_pfair_period(quotas))
    if length is None:
        length = _first_exhausted_position(
            schedule, quotas, list(doc_counts.values()), block_docs
        )

    spark = docs.sparkSession
    source_offsets = itertools.accumulate(doc_counts.values(), initial=0)
    sources_schema = StructType.fromDDL(
        "source string, lane long, quota long, earlier long"
    )
    sources_df = literal_table(
        spark,
        sources_schema,
        zip(doc_counts, itertools.count(), quotas, source_offsets),
    )
    schedule_schema = StructType.fromDDL(
        ", ".join(f"{name} long" for name in ScheduledBlock._fields)
    )

    sort_hash = xxhash64("doc_id", lit(seed))
    keyed_df = carry(docs, source=col("source").cast("string"), draw=sort_hash)
    keyed_df = join_null_safe(keyed_df, broadcast(sources_df), ["source"], "left")
    # Range-partitioned row numbering spreads even a very large source across many tasks.
    numbered_df = number_rows(
        keyed_df, [isnull("lane"), "lane", "draw"], "number", first=0, wide=True
    )
    period_offset = expr("block div quota") * len(schedule)
    return (
        numbered_df.withColumn("rank", col("number") - col("earlier"))
        .withColumn("block", expr(f"rank div {block_docs}"))
        .withColumn("turn", col("block") % col("quota"))
        .join(
            broadcast(literal_table(spark, schedule_schema, schedule)),
            ["lane", "turn"],
            "left",
        )
        .withColumns(
            {
                name: period_offset + col(name)
                for name in ("release", "deadline", "slot")
            }
        )
        .withColumn("target_share", try_divide("quota", lit(len(schedule))))
        .withColumn("position", col("slot") * block_docs + col("rank") % block_docs)
        .withColumn("in_mix", coalesce(col("position") < length, lit(False)))
    )


def _to_integer_quotas(weights: Sequence[float | Fraction]) -> list[int]:
    """Return the smallest integers proportional to ``weights``."""
    total = sum(map(Fraction, weights))
    shares = [
        (Fraction(weight) / total).limit_denominator(MAX_PERIOD) for weight in weights
    ]
    period = math.lcm(*(share.denominator for share in shares))
    if period > MAX_PERIOD or not all(shares):
        raise ValueError(f"Round the weights to whole parts of at most {MAX_PERIOD:,}.")
    return [int(share * period) for share in shares]


def _first_exhausted_position(
    schedule: Sequence[ScheduledBlock],
    quotas: Sequence[int],
    doc_counts: Sequence[int],
    block_docs: int,
) -> int:
    """Return the first position whose source has no documents left."""
    slot_by_block = {(entry.lane, entry.turn): entry.slot for entry in schedule}
    exhausted_positions = []
    for source_idx, (quota, count) in enumerate(zip(quotas, doc_counts)):
        full_blocks, remainder = divmod(count, block_docs)
        full_periods, block_idx = divmod(full_blocks, quota)
        exhausted_positions.append(
            (full_periods * len(schedule) + slot_by_block[source_idx, block_idx])
            * block_docs
            + remainder
        )
    return min(exhausted_positions, default=0)
