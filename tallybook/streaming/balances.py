"""Incrementally maintain account balances from a stream of ledger upserts (puts)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from tallybook.functions.money import money_sum, signed_amount
from tallybook.operators.groups import join_null_safe
from tallybook.plans.ledger.books import Books
from tallybook.plans.ledger.changes import PUT_ORDER, get_latest_puts
from tallybook.sources.schemas import TIMESTAMP_NTZ, LONG, MONEY_TOTAL, build_schema
from tallybook.sources.scratch import materialize, materialize_with_metrics
from tallybook.sources.versioned import VersionedTable
from tallybook.streaming.job import StreamJob

BALANCES_SCHEMA = build_schema(
    acc_no=LONG, line_count=LONG, balance=MONEY_TOTAL, last_put_at=TIMESTAMP_NTZ
)


def ledger_balances(puts: DataFrame, books: Books) -> StreamJob:
    """Build a job that upserts ``puts`` into the ledger and maintains the ``balances`` table.

    A put is applied only if it is newer than the stored line. Each batch adds its lines to the
    balances and retracts those they overwrite. Balances are labelled with the ledger version they
    reflect, and are fully recomputed only if another job has written to the ledger since.
    """
    ledger = books.ledger
    balances = VersionedTable(books.spark, f"{books.path}/balances", BALANCES_SCHEMA)

    def get_version_label(before: str | None = None) -> str:
        return f"ledger-{ledger.version(before)}"

    def refresh_balances() -> DataFrame:
        if not balances.has(get_version_label()):
            balances.replace(
                _aggregate_deltas(_addition_deltas(ledger.read())), get_version_label()
            )
        return balances.read()

    def process_batch(batch: DataFrame, label: str) -> None:
        incoming = materialize(get_latest_puts(batch))
        existing = ledger.read(incoming.select("txn_id"), before=label)
        existing = existing.select("txn_id", struct(*incoming.columns).alias("old"))
        is_newer = struct(*PUT_ORDER) > struct(*(f"old.{name}" for name in PUT_ORDER))
        upserts = materialize(
            incoming.join(existing, "txn_id", "left").filter(is_newer)
        )
        ledger.put(upserts, label)

        is_latest_commit = ledger.commits.labelled(label).number == ledger.version()
        if (
            is_latest_commit
            and balances.has(get_version_label(label))
            and not balances.has(get_version_label())
        ):
            overwritten = upserts.filter(col("old").isNotNull()).select("old.*")
            deltas = _addition_deltas(upserts).unionByName(
                _retraction_deltas(overwritten)
            )
            totals = _aggregate_deltas(
                deltas.unionByName(balances.read(), allowMissingColumns=True)
            )
            balances.replace(_with_exact_last_put(totals, ledger), get_version_label())
        refresh_balances()

    return StreamJob(
        puts, process_batch, refresh_balances, f"{books.path}/checkpoints/balances"
    )


def _addition_deltas(lines: DataFrame) -> DataFrame:
    return lines.select(
        "acc_no",
        lit(1).alias("line_count"),
        signed_amount().alias("balance"),
        col("put_at").alias("last_put_at"),
        lit(None).cast(TIMESTAMP_NTZ).alias("withdrawn_put_at"),
    )


def _retraction_deltas(lines: DataFrame) -> DataFrame:
    return lines.select(
        "acc_no",
        lit(-1).alias("line_count"),
        (-signed_amount()).alias("balance"),
        lit(None).cast(TIMESTAMP_NTZ).alias("last_put_at"),
        col("put_at").alias("withdrawn_put_at"),
    )


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    totals = deltas.groupBy("acc_no").agg(
        F.sum("line_count").alias("line_count"),
        money_sum("balance").alias("balance"),
        F.max("last_put_at").alias("last_put_at"),
        (F.max("withdrawn_put_at") >= F.max("last_put_at")).alias("lost_last_put"),
    )
    return totals.filter(col("line_count") > 0)


def _with_exact_last_put(totals: DataFrame, ledger: VersionedTable) -> DataFrame:
    """Recompute ``last_put_at`` from the ledger for accounts whose latest line was retracted.

    Unlike a sum, a maximum cannot be updated incrementally on retraction.
    """
    totals, metrics = materialize_with_metrics(totals, stale=count_if("lost_last_put"))
    if not metrics["stale"]:
        return totals
    upserted_lines = ledger.read().filter(col("put_at").isNotNull())
    stale_accounts = totals.filter("lost_last_put").select("acc_no")
    stale_account_lines = join_null_safe(
        upserted_lines, stale_accounts, ["acc_no"], "left_semi"
    )
    latest = stale_account_lines.groupBy("acc_no").agg(F.max("put_at").alias("found"))
    last_put_at = when(col("lost_last_put"), col("found")).otherwise(col("last_put_at"))
    return join_null_safe(totals, latest, ["acc_no"], "left").withColumn(
        "last_put_at", last_put_at
    )
