"""Entry points that run the streaming jobs on the tables in a data directory.

Each call processes the available files and returns the stored result. A later call with the same
``output_dir`` resumes from the last checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from tallybook.plans.ledger.books import Books
from tallybook.plans.ledger.queries import open_books
from tallybook.sources.landing import find_files
from tallybook.sources.scratch import scratch_path
from tallybook.sources.tables import read_table, stream_table
from tallybook.streaming import balances, monitors, postings, scores


def _open_books_with_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Books:
    books = open_books(spark, data_dir, output_dir)
    books.master("accounts").create(read_table(spark, data_dir, "accounts"))
    return books


def stream_arrivals_to_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Post each file in the arrival events exactly once and return the lines posted from files."""
    job = postings.post_announced_files(
        stream_table(spark, data_dir, "arrival_events"),
        lambda keys_df: find_files(read_table(spark, data_dir, "source_txn"), keys_df),
        _open_books_with_accounts(spark, data_dir, output_dir),
    )
    return job.catch_up()


def stream_landing_to_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Post each landed file exactly once, with or without a notification.

    Returns the ledger lines posted from files.
    """
    books = _open_books_with_accounts(spark, data_dir, output_dir)
    return postings.post_landed_rows(
        stream_table(spark, data_dir, "source_txn"), books
    ).catch_up()


def stream_ledger_balances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply incoming ledger upserts and update the account balances."""
    upserts_df = stream_table(spark, data_dir, "ledger_puts")
    return balances.ledger_balances(
        upserts_df, open_books(spark, data_dir, output_dir)
    ).catch_up()


def stream_season_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain totals of runs, fours, sixes and wickets per season and player."""
    deliveries_df = stream_table(spark, data_dir, "deliveries")
    matches_df = read_table(spark, data_dir, "cricket_matches")
    return scores.season_leaderboard(
        deliveries_df, matches_df, output_dir or scratch_path(spark)
    ).catch_up()


def stream_century_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit century alerts and correct them when earlier deliveries arrive late."""
    deliveries_df = stream_table(spark, data_dir, "deliveries")
    return scores.century_alerts(
        deliveries_df, output_dir or scratch_path(spark)
    ).catch_up()


def stream_txn_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate incoming transactions, emitting each exactly once."""
    transactions_df = stream_table(spark, data_dir, "source_txn")
    return monitors.deduplicate_transactions(
        transactions_df, output_dir or scratch_path(spark)
    ).catch_up()


def stream_reject_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the reject rate of each landed file and flag files above the alert threshold."""
    transactions_df = stream_table(spark, data_dir, "source_txn")
    return monitors.reject_monitor(
        transactions_df, output_dir or scratch_path(spark)
    ).catch_up()


def stream_arrival_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count landed files by format in hourly windows, handling duplicate and late notifications."""
    events_df = stream_table(spark, data_dir, "arrival_events")
    return monitors.arrival_windows(
        events_df, output_dir or scratch_path(spark)
    ).catch_up()
