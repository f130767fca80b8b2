"""Entry points that run the ledger jobs and reports on the tables in a data directory.

Jobs write their output under ``output_dir``, or to scratch space if none is given. The data
directory is read-only: the stored ledger references ``ledger_txn`` in place.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallybook.functions.file_keys import PARQUET
from tallybook.plans.ledger import (
    audit,
    changes,
    estimates,
    models,
    numbering,
    posting,
    statements,
)
from tallybook.plans.ledger.adjustments import post_adjustments
from tallybook.plans.ledger.books import MASTER_SCHEMAS, Books, load_master_puts
from tallybook.plans.ledger.posting_job import PostingJob
from tallybook.sources.schemas import LEDGER
from tallybook.sources.scratch import scratch_path
from tallybook.sources.tables import read_table, read_tables, table_path
from tallybook.sources.typed_items import export_items, list_attributes
from tallybook.sources.versioned import publish


def open_books(spark: SparkSession, data_dir: str, output_dir: str | None) -> Books:
    """Open the books under ``output_dir``, initializing the ledger from ``ledger_txn``."""
    books = Books(spark, output_dir or scratch_path(spark))
    books.ledger.adopt(table_path(data_dir, "ledger_txn"))
    return books


def master_data_seed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create the keyed tables, load typed items into the masters and return all master items."""
    books = Books(spark, output_dir or scratch_path(spark))
    books.create(*read_tables(spark, data_dir, "accounts", "source_systems"))
    load_master_puts(books, read_table(spark, data_dir, "master_puts"))
    return books.master_items()


def ledger_posting_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Post ``source_txn`` as a single file, quarantine invalid rows and return the new lines."""
    books = open_books(spark, data_dir, output_dir)
    job = PostingJob(books.ledger, read_table(spark, data_dir, "accounts"), books.path)
    run = job.post_file(data_dir, "source_txn.parquet", PARQUET)
    run.raise_if_failed()
    return run.posted.select(LEDGER.names)


def ledger_post_new_only(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Post only lines missing from the ledger, so that resent sales are not duplicated."""
    ledger = open_books(spark, data_dir, output_dir).ledger
    transactions, accounts = read_tables(spark, data_dir, "source_txn", "accounts")
    lines = posting.build_unposted_lines(transactions, accounts, ledger.read())
    return ledger.append(lines).select(LEDGER.names)


def ledger_post_by_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the posting rules, writing lines with an unknown account to a separate output."""
    output_dir = output_dir or scratch_path(spark)
    inputs = read_tables(spark, data_dir, "source_txn", "posting_rules", "accounts")
    lines = posting.apply_posting_rules(*inputs)
    is_posted = col("status") == posting.POSTED
    posted_lines = publish(lines.filter(is_posted), f"{output_dir}/posted")
    return posted_lines.union(
        publish(lines.filter(~is_posted), f"{output_dir}/held_back")
    )


def ledger_adjustment_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Post and return adjustments for differences between posted and latest source amounts."""
    inputs = read_tables(spark, data_dir, "source_txn", "arrival_events", "accounts")
    return post_adjustments(open_books(spark, data_dir, output_dir).ledger, *inputs)


def keyed_store_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the ledger and both master tables as typed items, then read back all attributes."""
    output_dir = output_dir or scratch_path(spark)

    def export_table(table_name: str) -> DataFrame:
        table = read_table(spark, data_dir, table_name)
        export_dir = f"{output_dir}/items/{table_name}"
        export_items(table, export_dir)
        attributes = list_attributes(spark, export_dir, key=table.columns[0])
        return attributes.select(lit(table_name).alias("target_table"), "*")

    return reduce(DataFrame.union, map(export_table, ["ledger_txn", *MASTER_SCHEMAS]))


def voucher_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the voucher code for each sale reference and report collisions."""
    return posting.voucher_codes(read_table(spark, data_dir, "source_txn"))


def ledger_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert ``ledger_puts`` into the ledger with last-write-wins semantics."""
    ledger, puts = read_tables(spark, data_dir, "ledger_txn", "ledger_puts")
    return changes.merge_puts(ledger, puts, output_dir or scratch_path(spark))


def ledger_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each ledger line with its validity period."""
    history = changes.build_version_history(
        *read_tables(spark, data_dir, "ledger_txn", "ledger_puts")
    )
    return publish(history, f"{output_dir or scratch_path(spark)}/ledger_history")


def ledger_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effect of the upserts on each account's monthly totals."""
    return changes.compute_restatement(
        *read_tables(spark, data_dir, "ledger_txn", "ledger_puts")
    )


def account_balances_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time account balances as of the end of each write date."""
    history = changes.build_version_history(
        *read_tables(spark, data_dir, "ledger_txn", "ledger_puts")
    )
    return changes.balances_by_write_date(history)


def ledger_renumber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the existing ledger ids to consecutive ids in date order."""
    return numbering.renumber(read_table(spark, data_dir, "ledger_txn"))


def ledger_id_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contiguous ledger id ranges, the gaps between them and the next available id."""
    return numbering.id_ranges(read_table(spark, data_dir, "ledger_txn"))


def trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute credits, debits and balance per account, with subtotals and a grand total."""
    return statements.trial_balance(
        *read_tables(spark, data_dir, "ledger_txn", "accounts")
    )


def account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's lines with a running balance."""
    return statements.account_statement(read_table(spark, data_dir, "ledger_txn"))


def account_month_end_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly opening and closing balances per account, forward-filling inactive months."""
    return statements.month_end_balances(read_table(spark, data_dir, "ledger_txn"))


def monthly_tax_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate income and the four levies by source system and month."""
    tables = read_tables(spark, data_dir, "ledger_txn", "accounts", "source_systems")
    return statements.monthly_tax_summary(*tables)


def ledger_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines with missing values, unknown accounts or systems, or an incomplete sale."""
    tables = read_tables(spark, data_dir, "ledger_txn", "accounts", "source_systems")
    return audit.find_integrity_violations(*tables)


def ledger_double_posting_reversals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Post and return reversal entries for duplicate postings."""
    return audit.reverse_double_postings(open_books(spark, data_dir, output_dir).ledger)


def ledger_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of ledger lines, weighted by amount."""
    return audit.monetary_unit_sample(read_table(spark, data_dir, "ledger_txn"))


def source_ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the shop's sales against its ledger lines by sale reference."""
    return audit.reconcile(*read_tables(spark, data_dir, "source_txn", "ledger_txn"))


def linked_txn_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of lines connected by shared sales and vouchers."""
    return audit.find_linked_groups(read_table(spark, data_dir, "ledger_txn"))


def approx_distinct_txns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct reference and voucher counts."""
    sketches = estimates.build_monthly_sketches(
        read_table(spark, data_dir, "ledger_txn")
    )
    stored_sketches = publish(
        sketches, f"{output_dir or scratch_path(spark)}/monthly_sketches"
    )
    return estimates.estimate_distinct_counts(stored_sketches)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of each account's amounts."""
    return estimates.estimate_amount_quantiles(
        read_table(spark, data_dir, "ledger_txn")
    )


def daily_income_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily income per source system for the last four weeks of 2023."""
    return models.forecast_income(
        *read_tables(spark, data_dir, "ledger_txn", "accounts")
    )


def ledger_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each line from its system, account, amount and day."""
    tables = read_tables(spark, data_dir, "ledger_txn", "accounts", "source_systems")
    return models.score_anomalies(*tables)
