"""Posting job: quarantine invalid rows, post valid ones, and dead-letter failed ledger writes."""

import logging
import re
import uuid
from contextlib import suppress
from dataclasses import dataclass, replace

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from tallybook.functions.file_keys import PARQUET
from tallybook.plans.intake.quality import is_postable
from tallybook.plans.ledger.books import Books
from tallybook.plans.ledger.posting import build_standard_lines
from tallybook.sources.csv_files import read_csv, write_csv
from tallybook.sources.folders import list_names
from tallybook.sources.reject_files import raw_row_struct, write_reject_files
from tallybook.sources.schemas import (
    LEDGER,
    LINE_ATTRIBUTES,
    STRING,
    TRANSACTIONS,
    build_schema,
)
from tallybook.sources.scratch import materialize_with_metrics
from tallybook.sources.tables import literal_table
from tallybook.sources.versioned import VersionedTable

DEAD_LETTER_SCHEMA = build_schema(LEDGER, file_key=STRING)

log = logging.getLogger(__name__)


class IdConflictError(RuntimeError):
    """Raised when a dead-letter batch's ids have since been assigned to other lines."""


class BatchNotPostedError(RuntimeError):
    """Raised when the ledger write failed and the batch was dead-lettered for replay."""


@dataclass(frozen=True)
class PostingRun:
    """Result of a run. On write failure, ``posted`` is empty and ``dead_letter`` holds a path."""

    posted: DataFrame
    rejected: int = 0
    dead_letter: str | None = None

    def raise_if_failed(self) -> None:
        """Raise :class:`BatchNotPostedError` if the batch still has to be replayed."""
        if self.dead_letter:
            raise BatchNotPostedError(
                f"The ledger write failed. Replay {self.dead_letter}"
            )


@dataclass(frozen=True)
class PostingJob:
    """Posts to ``ledger``. Rejects and dead letters go to separate folders under ``output_dir``."""

    ledger: VersionedTable
    accounts: DataFrame
    output_dir: str

    @classmethod
    def for_books(cls, books: Books, output_dir: str) -> "PostingJob":
        """Create a job from the ledger and account master of ``books``."""
        return cls(books.ledger, books.accounts(), output_dir)

    def post_file(self, location: str, file_key: str, file_format: str) -> PostingRun:
        """Post the file at ``location/file_key``. Non-Parquet files are skipped."""
        if file_format != PARQUET:
            log.warning("%s is not posted: its format is %s", file_key, file_format)
            return PostingRun(self._no_lines())
        spark = self.accounts.sparkSession
        raw_df = spark.read.parquet(f"{location}/{file_key}")
        # Numeric types vary between shops; invalid amounts such as NaN are cast to null.
        typed_columns = [
            col(field.name).try_cast(field.dataType) for field in TRANSACTIONS
        ]
        transactions = raw_df.select(
            *typed_columns, lit(file_key), raw_row_struct(raw_df)
        )
        transactions = transactions.toDF(*TRANSACTIONS.names, "file_key", "sent")
        checked_files = literal_table(
            spark, build_schema(file_key=STRING), [(file_key,)]
        )
        invalid_rows = transactions.filter(~is_postable())
        rejected_count = write_reject_files(
            invalid_rows, self.output_dir, checked=checked_files
        )
        if rejected_count:
            log.warning("%s has %d distinct invalid rows", file_key, rejected_count)
        return replace(self.post(transactions), rejected=rejected_count)

    def post(self, transactions: DataFrame) -> PostingRun:
        """Post valid transactions with the next ids not used by the ledger or a dead letter."""
        self._reserve_dead_letters()
        last_id = self.ledger.highest_key()
        lines = build_standard_lines(transactions, self.accounts, last_id)
        try:
            return PostingRun(self.ledger.append(lines))
        except Exception:
            batch_name = (
                f"from_{last_id + 1}_to_{last_id + lines.count()}_{uuid.uuid4().hex}"
            )
            path = f"{self.output_dir}/dead_letters/{batch_name}"
            log.exception("The ledger write failed; saving the batch to %s", path)
            write_csv(lines.select(DEAD_LETTER_SCHEMA.names), path)
            # The ledger path may still be unavailable; if so, the next run reserves the ids.
            with suppress(Py4JJavaError):
                self._reserve_dead_letters()
            return PostingRun(self._no_lines(), dead_letter=path)

    def replay(self, dead_letter_path: str) -> int:
        """Append missing dead-letter lines with their original ids and return the number added.

        Idempotent. Raises :class:`IdConflictError` instead of overwriting other lines.
        """
        saved_lines = read_csv(
            self.accounts.sparkSession, dead_letter_path, DEAD_LETTER_SCHEMA
        )
        in_range = col("txn_id").between(
            *saved_lines.agg(F.min("txn_id"), F.max("txn_id")).first()
        )
        row_hash = xxhash64(*LINE_ATTRIBUTES.names)
        stored_hash = col("stored")
        existing_lines = (
            self.ledger.read()
            .filter(in_range)
            .select("txn_id", row_hash.alias("stored"))
        )
        # Force a sort-merge join: ledger files compress so well that Spark would broadcast a large batch.
        joined = saved_lines.join(existing_lines.hint("merge"), "txn_id", "left")
        unmatched_lines, counts = materialize_with_metrics(
            joined.filter(~stored_hash.eqNullSafe(row_hash)),
            clashes=count(stored_hash),
            lines=count("*"),
        )
        if counts["clashes"]:
            raise IdConflictError(
                f"{counts['clashes']} ids of {dead_letter_path} now belong to other lines"
            )
        if counts["lines"]:
            self.ledger.append(unmatched_lines)
        return counts["lines"]

    def _reserve_dead_letters(self) -> None:
        batch_names = list_names(
            self.accounts.sparkSession, f"{self.output_dir}/dead_letters"
        )
        if last_ids := re.findall(r"from_\d+_to_(\d+)_", "/".join(batch_names)):
            self.ledger.reserve(max(map(int, last_ids)))

    def _no_lines(self) -> DataFrame:
        return literal_table(self.accounts.sparkSession, self.ledger.schema)
