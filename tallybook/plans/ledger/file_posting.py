"""Post landed files exactly once and log the status of each.

Each batch is logged and then posted under the same label. A batch replayed after an interruption
skips its committed writes, so it neither posts duplicates nor changes any IDs. A file is logged as
posted only after its rows have been read.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tallybook.functions.file_keys import file_format
from tallybook.functions.money import money_sum
from tallybook.operators.groups import join_lookup
from tallybook.plans.intake.quality import is_postable
from tallybook.plans.ledger.books import Books
from tallybook.plans.ledger.posting import build_standard_lines
from tallybook.sources import folders
from tallybook.sources.landing import POSTED, FileBatch, list_landing, open_files
from tallybook.sources.reject_files import write_reject_files
from tallybook.sources.scratch import materialize


def post_landing_folder(books: Books, root: str) -> DataFrame:
    """Post all unposted files under ``root``, reading each with its own schema.

    Returns each file's ``status``, ``error``, ``lines_posted`` and ``amount_posted``. A file that
    fails produces no ledger lines and is retried on the next run.
    """
    spark = books.spark
    checkpoint_dir = f"{books.path}/checkpoints/folder_runs"
    label = f"folder-{len(folders.list_names(spark, checkpoint_dir))}"
    file_keys = filter_unposted_files(
        books, materialize(list_landing(spark, root)), label
    )
    log_entries = post_file_batch(books, open_files(root, file_keys), label, whole=True)
    folders.write_text(spark, f"{checkpoint_dir}/{label}", "")
    totals = (
        books.ledger.written(label)
        .groupBy("file_key")
        .agg(
            count("*").alias("lines_posted"),
            money_sum("txn_amt").alias("amount_posted"),
        )
    )
    return (
        log_entries.select("file_key", "status", "error")
        .join(totals, "file_key", "left")
        .fillna(0)
    )


def filter_unposted_files(
    books: Books, file_keys: DataFrame, label: str, in_pieces: bool = False
) -> DataFrame:
    """Filter the distinct ``file_keys`` to those not posted before batch ``label``.

    With ``in_pieces``, only files posted in full are excluded; earlier partial loads are ignored.
    """
    posted = books.file_log.read(file_keys, before=label).filter(
        col("status") == POSTED
    )
    return file_keys.join(
        posted.filter("whole") if in_pieces else posted, "file_key", "left_anti"
    )


def post_file_batch(
    books: Books, batch: FileBatch, label: str, whole: bool
) -> DataFrame:
    """Log the files, write their rejects, post their sales and return the log entries."""
    metadata_cols = {"file_format": file_format("file_key"), "whole": lit(whole)}
    # A replay reuses the first attempt's log entries, so files that landed since are excluded.
    log_entries = books.file_log.put(batch.files.withColumns(metadata_cols), label)
    ledger = books.ledger
    if not ledger.has(label):
        files_to_post = log_entries.filter(col("status") == POSTED).select("file_key")
        rows = join_lookup(batch.rows, files_to_post, ["file_key"], "left_semi")
        write_reject_files(
            rows.filter(~is_postable()), books.path, piece="" if whole else label
        )
        ledger.append(
            build_standard_lines(rows, books.accounts(), ledger.highest_key()), label
        )
    return log_entries
