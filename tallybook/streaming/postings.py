"""Streaming jobs that post each incoming transaction file to the ledger exactly once.

All three jobs share the file log in ``Books``, so none reposts what another has already posted.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallybook.plans.intake.arrivals import explode_file_notifications
from tallybook.plans.ledger.books import Books
from tallybook.plans.ledger.file_posting import post_file_batch, filter_unposted_files
from tallybook.sources.landing import (
    PENDING,
    FileBatch,
    find_files,
    open_files,
    stream_landing,
)
from tallybook.sources.schemas import LEDGER, STRING, build_schema
from tallybook.sources.scratch import materialize
from tallybook.sources.versioned import VersionedTable
from tallybook.streaming.job import StreamJob


def post_announced_files(
    events_df: DataFrame, fetch_files: Callable[[DataFrame], FileBatch], books: Books
) -> StreamJob:
    """Post the files referenced by any notification record; ``fetch_files`` reads them by key.

    A file that is not yet visible when its notification arrives is logged as pending and retried
    in every subsequent batch.
    """
    pending_table = VersionedTable(
        books.spark, f"{books.path}/pending_files", build_schema(file_key=STRING)
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        file_keys_df = (
            explode_file_notifications(batch_df)
            .select("file_key")
            .union(pending_table.read(before=label))
        )
        unposted_df = filter_unposted_files(
            books, materialize(file_keys_df.distinct()), label
        )
        log_entries_df = post_file_batch(
            books, fetch_files(unposted_df), label, whole=True
        )
        pending_table.replace(log_entries_df.filter(col("status") == PENDING), label)

    return _build_posting_job(events_df, write_batch, books, "announced_files")


def post_landed_files(landing_dir: str, books: Books) -> StreamJob:
    """Post each new file under ``landing_dir`` using its own schema, and log failed files."""

    def write_batch(batch_df: DataFrame, label: str) -> None:
        unposted_df = filter_unposted_files(books, materialize(batch_df), label)
        post_file_batch(books, open_files(landing_dir, unposted_df), label, whole=True)

    return _build_posting_job(
        stream_landing(books.spark, landing_dir), write_batch, books, "landing_folder"
    )


def post_landed_rows(transactions_df: DataFrame, books: Books) -> StreamJob:
    """Post a stream of transactions, skipping rows from files already posted as a whole.

    The source delivers each row once, so a file's rows can safely span multiple batches.
    """

    def write_batch(batch_df: DataFrame, label: str) -> None:
        file_keys_df = materialize(batch_df.select("file_key").distinct())
        unposted_df = filter_unposted_files(books, file_keys_df, label, in_pieces=True)
        post_file_batch(books, find_files(batch_df, unposted_df), label, whole=False)

    return _build_posting_job(transactions_df, write_batch, books, "landed_files")


def _build_posting_job(
    updates_df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    books: Books,
    job_name: str,
) -> StreamJob:
    def read_file_postings() -> DataFrame:
        lines_df = books.ledger.read().filter(col("file_key").isNotNull())
        return lines_df.select(*LEDGER.names, "file_key")

    return StreamJob(
        updates_df,
        write_batch,
        read_file_postings,
        f"{books.path}/checkpoints/{job_name}",
    )
