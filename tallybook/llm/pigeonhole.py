"""Hamming-distance self-join of 64-bit fingerprints using the general pigeonhole principle.

Split the bits into ``m`` partitions and assign each a threshold of at least -1. If the thresholds
sum to ``distance - m + 1``, any matching pair is within the threshold in at least one partition
(Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Thresholds are chosen per fingerprint
to minimize cost, skipping partitions where its bucket is hot and widening the search radius in the
others. If all its buckets are hot, its few possible neighbours are looked up by their full 64-bit
value instead. This avoids an all-pairs comparison within a bucket, regardless of its size.

Candidate counts are estimated from sub-partition histograms and from the exact sizes of hot
buckets, which histograms would smooth out. The estimates only affect cost: every valid threshold
allocation finds all pairs.
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    col,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import StructType

from tallybook.functions.numbers import or_zero
from tallybook.llm.batches import sum_over_partitions
from tallybook.operators.groups import join_lookup
from tallybook.operators.hot_keys import HotKeys
from tallybook.sources.scratch import materialize_with_metrics
from tallybook.sources.tables import literal_table

BITS = 64
# Approximate cost of shuffling one probe, relative to verifying one candidate.
PROBE_COST = 20
# Maximum number of bits in a sub-partition.
HISTOGRAM_BITS = 11
PROBES_PER_BATCH = 2**18


def find_near_duplicate_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find all pairs within ``max_distance`` bits in a single column of distinct longs.

    Returns ``fingerprint`` and ``other``, with ``other < fingerprint``. A pair appears once for
    each bit partition in which it was found.
    """
    fingerprints = fingerprints.toDF("fingerprint")
    partitions = profile_partitions(fingerprints, max_distance)
    layout = [partition.bits for partition in partitions]

    def generate_probe_batches(batches):
        for batch in batches:
            hot_counts = (
                batch["crowds"]
                .flatten()
                .to_numpy()
                .reshape(-1, len(layout), max_distance + 1)
            )
            yield from generate_probes(
                _unsigned_fingerprints(batch), hot_counts, partitions, max_distance
            )

    with_hot_counts = with_hot_bucket_counts(fingerprints, layout, max_distance)
    probes = with_hot_counts.mapInArrow(
        generate_probe_batches, "part int, key long, fingerprint long"
    )
    index = _build_index(fingerprints, [*layout, range(BITS)])
    candidates = HotKeys.estimate(index, ["part", "key"]).join(index, probes)
    distance = bit_count(col("fingerprint").bitwiseXOR(col("other")))
    matches = candidates.filter(
        (col("other") < col("fingerprint")) & (distance <= max_distance)
    )
    return matches.select("fingerprint", "other")


@dataclass(frozen=True)
class BitPartition:
    """A subset of bit positions, with a value histogram for each sub-partition."""

    bits: tuple[int, ...]
    histograms: Sequence[np.ndarray]

    def candidates(self, fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
        """Estimate this partition's candidate counts per fingerprint and exact distance, from 0."""
        total = self.histograms[0].sum()
        counts = np.zeros((len(fingerprints), max_distance + 1))
        counts[:, 0] = total
        for sub_bits, histogram in zip(_sub_partitions(self.bits), self.histograms):
            values = _extract_bits(fingerprints, sub_bits)
            bins = np.arange(2 ** len(sub_bits))
            prev_counts = counts
            counts = np.zeros_like(counts)
            for distance in range(max_distance + 1):
                masks = bins[np.bitwise_count(bins) == distance]
                fraction = histogram[bins[:, None] ^ masks].sum(axis=1) / max(total, 1)
                reachable = prev_counts[:, : max_distance + 1 - distance]
                counts[:, distance:] += reachable * fraction[values, None]
        return counts


def profile_partitions(
    fingerprints: DataFrame, max_distance: int
) -> list[BitPartition]:
    """Choose the bit partitions and compute their histograms over all fingerprints."""
    count, correlation = _bit_correlation(fingerprints)
    layout = group_bits(correlation, choose_partition_count(count, max_distance))
    sub_partitions = [sub_bits for bits in layout for sub_bits in _sub_partitions(bits)]
    num_bins = 2**HISTOGRAM_BITS

    def compute_histograms(batches):
        for values in map(_unsigned_fingerprints, batches):
            yield np.stack(
                [
                    np.bincount(_extract_bits(values, p), minlength=num_bins)
                    for p in sub_partitions
                ]
            )

    counts = sum_over_partitions(
        fingerprints, compute_histograms, len(sub_partitions) * num_bins
    ).reshape(-1, num_bins)
    histograms = dict(zip(sub_partitions, counts))
    return [
        BitPartition(bits, [histograms[p] for p in _sub_partitions(bits)])
        for bits in layout
    ]


def with_hot_bucket_counts(
    fingerprints: DataFrame, layout: Sequence[tuple[int, ...]], max_distance: int
) -> DataFrame:
    """Add ``crowds``: candidate counts from hot buckets, ordered by partition and then distance.

    A bucket is hot if it has more members than there are keys within ``max_distance``. Replicating
    its size to all those keys therefore produces fewer rows than the index itself.
    """
    masks_by_part = [
        _flip_masks(bits, max_distance).view(np.int64).tolist() for bits in layout
    ]
    flip_masks = literal_table(
        fingerprints.sparkSession,
        StructType.fromDDL("part int, flip long"),
        [(part, mask) for part, masks in enumerate(masks_by_part) for mask in masks],
    )
    buckets = _build_index(fingerprints, layout).groupBy("part", "key").count()
    distances = list(range(max_distance + 1))
    hot_counts, metrics = materialize_with_metrics(
        buckets.filter(col("count") > max(map(len, masks_by_part)))
        .join(broadcast(flip_masks), "part")
        .groupBy("part", col("key").bitwiseXOR(col("flip")).alias("key"))
        .agg(
            *(
                _count_at_distance(distance).alias(f"at_{distance}")
                for distance in distances
            )
        ),
        rows=F.count("*"),
    )
    if not metrics["rows"]:
        return fingerprints.withColumn(
            "crowds", lit([0] * len(layout) * len(distances))
        )
    joined, count_cols = fingerprints, []
    for part, bits in enumerate(layout):
        names = [f"part_{part}_at_{distance}" for distance in distances]
        part_counts = (
            hot_counts.filter(col("part") == part).drop("part").toDF("key", *names)
        )
        joined = join_lookup(
            joined.withColumn("key", _bucket_key(bits)), part_counts, ["key"], "left"
        )
        count_cols += map(or_zero, names)
    return joined.select("fingerprint", array(count_cols).alias("crowds"))


def choose_partition_count(num_fingerprints: int, max_distance: int) -> int:
    """Return the lowest-cost number of bit partitions, assuming uniformly distributed fingerprints.

    The count decreases as the corpus grows, trading more probes for wider keys and smaller buckets.
    """

    def estimate_cost(num_partitions: int) -> float:
        width = BITS // num_partitions
        budgets = [
            len(split)
            for split in np.array_split(range(max_distance + 1), num_partitions)
        ]
        num_probes = sum(_hamming_ball_size(width, budget - 1) for budget in budgets)
        return num_probes * (PROBE_COST + num_fingerprints / 2**width)

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_bits(correlation: np.ndarray, num_partitions: int) -> list[tuple[int, ...]]:
    """Greedily group correlated bits into evenly sized partitions.

    Each starts from the most correlated unassigned pair and adds the bits most correlated with it.
    """
    abs_corr = np.abs(correlation) * (1 - np.eye(BITS))
    unassigned, groups = list(range(BITS)), []
    for size in map(len, np.array_split(unassigned, num_partitions)):
        group = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(abs_corr[np.ix_(unassigned, group)].sum(axis=1).argmax())
            )
        groups.append(tuple(group))
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the lowest-cost valid thresholds by dynamic programming over the partitions.

    ``costs[partition, row, t + 1]`` is the cost of threshold ``t``, from -1 to the maximum
    distance. The result is indexed by partition and row.
    """
    _, num_rows, num_options = costs.shape
    min_cost = costs[0]
    choices = [np.broadcast_to(np.arange(num_options), (num_rows, num_options))]
    for cost in costs[1:]:
        # Indexed by row, total budget allocated so far, and this partition's budget (t + 1).
        totals = np.full((num_rows, num_options, num_options), np.inf)
        for budget in range(num_options):
            totals[:, budget:, budget] = (
                min_cost[:, : num_options - budget] + cost[:, budget, None]
            )
        min_cost = totals.min(axis=2)
        choices.append(totals.argmin(axis=2))
    remaining = np.full(num_rows, num_options - 1)
    budgets = []
    for choice in reversed(choices):
        budgets.append(choice[np.arange(num_rows), remaining])
        remaining = remaining - budgets[-1]
    return np.array(budgets[::-1]) - 1


def generate_probes(
    fingerprints: np.ndarray,
    hot_counts: np.ndarray,
    partitions: Sequence[BitPartition],
    max_distance: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the bucket keys to probe for each fingerprint. The last ``part`` uses all 64 bits.

    ``hot_counts`` comes from :func:`with_hot_bucket_counts` and is indexed by row, partition and
    distance.
    """
    costs = np.zeros((len(partitions) + 1, len(fingerprints), max_distance + 2))
    for part, partition in enumerate(partitions):
        probe_counts = np.array(
            [
                _hamming_ball_size(len(partition.bits), t)
                for t in range(max_distance + 1)
            ]
        )
        candidate_counts = np.maximum(
            partition.candidates(fingerprints, max_distance), hot_counts[:, part]
        )
        costs[part, :, 1:] = PROBE_COST * probe_counts + candidate_counts.cumsum(axis=1)
    # The 64-bit key overlaps the partitions, so it either covers the full distance or is skipped.
    costs[-1, :, 1:] = np.inf
    costs[-1, :, -1] = PROBE_COST * _hamming_ball_size(BITS, max_distance)

    layout = [*(partition.bits for partition in partitions), tuple(range(BITS))]
    for part, (bits, thresholds) in enumerate(zip(layout, allocate_thresholds(costs))):
        for threshold in np.unique(thresholds[thresholds >= 0]):
            selected = fingerprints[thresholds == threshold]
            masks = _flip_masks(bits, threshold)
            for batch in np.array_split(
                selected, 1 + len(selected) * len(masks) // PROBES_PER_BATCH
            ):
                keys = ((batch & _mask(bits))[:, None] ^ masks).ravel()
                yield pa.record_batch(
                    {
                        "part": np.full(len(keys), part, np.int32),
                        "key": keys.view(np.int64),
                        "fingerprint": batch.repeat(len(masks)).view(np.int64),
                    }
                )


def _bit_correlation(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    def count_co_occurrences(batches):
        for values in map(_unsigned_fingerprints, batches):
            bits = np.unpackbits(
                values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
            )
            with_ones = np.column_stack([bits, np.ones(len(bits))])
            yield with_ones.T @ with_ones

    sums = sum_over_partitions(
        fingerprints, count_co_occurrences, (BITS + 1) ** 2
    ).reshape(BITS + 1, -1)
    moments = sums / max(sums[-1, -1], 1)
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    stddev = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    return int(sums[-1, -1]), covariance / np.outer(stddev, stddev)


def _build_index(fingerprints: DataFrame, layout: Sequence[Sequence[int]]) -> DataFrame:
    entries = posexplode(array([_bucket_key(bits) for bits in layout])).alias(
        "part", "key"
    )
    return fingerprints.select(entries, col("fingerprint").alias("other"))


def _bucket_key(bits: Sequence[int]) -> Column:
    return col("fingerprint").bitwiseAND(lit(int(_mask(bits).view(np.int64))))


def _count_at_distance(distance: int) -> Column:
    return F.sum(when(bit_count("flip") == distance, col("count")))


def _unsigned_fingerprints(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _sub_partitions(bits: tuple[int, ...]) -> list[tuple[int, ...]]:
    return [
        bits[start : start + HISTOGRAM_BITS]
        for start in range(0, len(bits), HISTOGRAM_BITS)
    ]


def _extract_bits(fingerprints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    """Extract the given bits of each fingerprint and pack them into an integer."""
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(bits)
    ).astype(int)


def _mask(bits: Sequence[int]) -> np.uint64:
    return np.uint64(sum(1 << bit for bit in bits))


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, distance) for distance in range(radius + 1))


@cache
def _flip_masks(bits: tuple[int, ...], radius: int) -> np.ndarray:
    """Return all XOR masks that flip at most ``radius`` of ``bits``."""
    subsets = (
        subset
        for count in range(radius + 1)
        for subset in itertools.combinations(bits, count)
    )
    return np.fromiter(map(_mask, subsets), np.uint64)
