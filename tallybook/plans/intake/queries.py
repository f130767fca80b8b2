"""Intake validation queries over the tables in a data directory.

Jobs that persist data write to ``output_dir``, or to a scratch directory if none is given.
"""

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.file_keys import PARQUET, file_format
from tallybook.plans.intake import arrivals, profiling, quality
from tallybook.plans.ledger.posting import (
    STANDARD_POSTINGS,
    last_txn_id,
    posted_references,
)
from tallybook.plans.ledger.queries import open_books
from tallybook.sources.reject_files import read_reject_files, write_reject_files
from tallybook.sources.schemas import TRANSACTIONS
from tallybook.sources.scratch import scratch_path
from tallybook.sources.tables import read_table, read_tables
from tallybook.sources.versioned import publish


def arrival_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each arrival notification into posting run arguments or an error."""
    return arrivals.dispatch(read_table(spark, data_dir, "arrival_events"))


def arrival_posting_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the run log: one posting run per notification, with its allocated ledger IDs."""
    events, transactions, ledger = read_tables(
        spark, data_dir, "arrival_events", "source_txn", "ledger_txn"
    )
    return arrivals.build_posting_run_log(
        events, transactions, last_txn_id(ledger), len(STANDARD_POSTINGS)
    )


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed files that a first-record-only trigger loses, skips or posts twice."""
    return arrivals.audit_landing(
        *read_tables(spark, data_dir, "arrival_events", "source_txn")
    )


def txn_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize by month how long transactions take to reach the landing zone."""
    return arrivals.arrival_lag(
        *read_tables(spark, data_dir, "arrival_events", "source_txn")
    )


def txn_quality_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split transactions into valid rows and rejects with a reason, and return their union."""
    transactions = read_table(spark, data_dir, "source_txn")
    result = quality.run_quality_gate(transactions, output_dir or scratch_path(spark))
    return result.valid.unionByName(result.rejects)


def txn_reject_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each Parquet file's distinct invalid rows to a reject directory named after it."""
    output_dir = output_dir or scratch_path(spark)
    invalid_rows = read_table(spark, data_dir, "source_txn").filter(
        ~quality.is_postable()
    )
    write_reject_files(
        invalid_rows.filter(file_format("file_key") == PARQUET), output_dir
    )
    rejects = read_reject_files(spark, output_dir)
    return rejects.select("reject_path", "file_key", *TRANSACTIONS.names)


def txn_date_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with an unparseable date, and the repaired date where unambiguous."""
    return quality.repair_dates(read_table(spark, data_dir, "source_txn"))


def txn_resubmission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish unposted rejects that are valid after date repair, for resubmission."""
    books = open_books(spark, data_dir, output_dir)
    posted_refs = posted_references(books.ledger.read())
    repaired = quality.build_resubmission(
        read_table(spark, data_dir, "source_txn"), posted_refs
    )
    return publish(repaired, f"{books.path}/resubmission")


def txn_vat_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose VAT is an outlier relative to the sale amount."""
    return profiling.find_vat_outliers(read_table(spark, data_dir, "source_txn"))


def approx_frequent_txn_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-frequency voucher codes, transaction dates and source files."""
    return profiling.find_frequent_values(read_table(spark, data_dir, "source_txn"))
