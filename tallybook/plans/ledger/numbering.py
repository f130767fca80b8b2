"""Gap detection and renumbering for ledger IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    shiftleft,
    when,
)

from tallybook.functions.money import money_sum
from tallybook.functions.numbers import bitset_agg
from tallybook.operators.ordered import lead, number_rows, over_groups
from tallybook.plans.ledger.posting import last_txn_id

# A block's bitmap, plus one bit for the trailing boundary, must fit in a single long.
IDS_PER_BLOCK = 32


def renumber(ledger: DataFrame) -> DataFrame:
    """Assign consecutive new IDs by date, nulls first, above the current maximum to avoid reuse."""
    lines = ledger.select("txn_id", "txn_date")
    return number_rows(
        lines, ["txn_date", "txn_id"], "new_txn_id", first=last_txn_id(ledger) + 1
    )


def id_ranges(ledger: DataFrame) -> DataFrame:
    """Return contiguous ID ranges and the size of the gap after each (gaps and islands)."""
    boundary = col("edge")
    next_boundary = col("next_edge")
    is_start = col("opens") > 0
    boundaries = over_groups(
        _find_range_boundaries(ledger), [], ["edge"], next_edge=lead(boundary)
    )
    # Group by the exclusive end boundary, which a range shares with the gap that follows it.
    ranges = boundaries.groupBy(
        when(is_start, next_boundary).otherwise(boundary).alias("end")
    ).agg(
        F.min(boundary).alias("first_txn_id"),
        F.max(when(~is_start, next_boundary - boundary)).alias("gap_after"),
    )
    return ranges.select(
        "first_txn_id",
        (col("end") - 1).alias("last_txn_id"),
        (col("end") - col("first_txn_id")).alias("line_count"),
        "gap_after",
        lit(last_txn_id(ledger) + 1).cast("long").alias("next_free_id"),
    )


def _find_range_boundaries(ledger: DataFrame) -> DataFrame:
    """Return each range boundary as ``edge``, with ``opens`` 1 (start) or -1 (exclusive end).

    IDs are shuffled as one bitmap per block. A range that continues into the next block produces
    an end and a start at the same boundary, which cancel out.
    """
    offset = pmod("txn_id", lit(IDS_PER_BLOCK)).cast("int")
    block_start = (col("txn_id") - offset).alias("first")
    blocks = ledger.groupBy(block_start).agg(bitset_agg(offset).alias("used"))
    boundary_mask = col("used").bitwiseXOR(shiftleft("used", 1))
    bit_positions = sequence(lit(0), lit(IDS_PER_BLOCK))
    return (
        blocks.withColumn("place", explode(bit_positions))
        .filter(bit_get(boundary_mask, "place") == 1)
        .groupBy((col("first") + col("place")).alias("edge"))
        .agg(F.sum(2 * bit_get("used", "place") - 1).alias("opens"))
        .filter(col("opens") != 0)
    )


def daily_control_totals(ledger: DataFrame) -> DataFrame:
    """Return each day's line count, ID range and total amount, to verify a batch loaded once."""
    return ledger.groupBy("txn_date").agg(
        count("*").alias("line_count"),
        F.min("txn_id").alias("first_txn_id"),
        F.max("txn_id").alias("last_txn_id"),
        count_if(col("txn_amt").isNull()).alias("null_amounts"),
        money_sum("txn_amt").alias("amount"),
    )
