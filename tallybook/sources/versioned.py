"""Versioned tables with upserts and idempotent writes, stored as plain Parquet or CSV folders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit
from pyspark.sql.types import StructType

from tallybook.operators.keyed import build_key_filter, latest_per_key
from tallybook.sources import folders
from tallybook.sources.commits import APPEND, FULL, PUT, CommitFolders


class VersionedTable:
    """A table that supports overwrite, append and, if it has a non-null ``key``, upsert.

    Each write returns the written rows, read back from storage. Upserts are merge-on-read. If
    ``compact_after`` is set, the table compacts automatically once that many commits accumulate.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        file_format: str = "parquet",
        compact_after: int | None = None,
    ):
        self.schema = schema
        self.key = list(key)
        self.compact_after = compact_after
        self.commits = CommitFolders(spark, path, schema, file_format)
        self._reserved = f"{path}/_reserved"
        self._highest_key: int | None = None
        self._searched_up_to = 0

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self.commits.current())

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self.commits.labelled(label) is not None

    def create(self, df: DataFrame | None = None) -> None:
        """Create the table from ``df``, or empty if omitted. No-op if the table already exists."""
        if not self.exists():
            self.replace(self.read() if df is None else df)

    def adopt(self, source_path: str) -> None:
        """Like :meth:`create`, but reference the Parquet files at ``source_path`` without copying.

        The source files are never modified, and must not change until the table is compacted.
        """
        if not self.exists():
            self.commits.adopt(source_path)

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with ``df``."""
        return self._write(df, FULL, label)

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append rows. In a keyed table, their keys must not already exist."""
        self._compact_if_due()
        return self._write(df, APPEND, label)

    def put(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Upsert ``df``, which must contain at most one row per key."""
        if not self.key:
            raise ValueError(f"{self.commits.path} has no key to put rows by")
        self._compact_if_due()
        return self._write(df, PUT, label)

    def read(
        self, keys: DataFrame | None = None, before: str | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered by ``keys``.

        If ``before`` is given, read the snapshot preceding the commit with that label.
        """
        commits = self.commits.current(before)
        key_filter = (
            build_key_filter(keys) if commits and keys is not None else lambda df: df
        )
        df = key_filter(
            self.commits.read([commit for commit in commits if commit.kind != PUT])
        )
        if put_commits := [commit for commit in commits if commit.kind == PUT]:
            upserts = key_filter(self.commits.read(put_commits))
            latest = (
                upserts
                if len(put_commits) == 1
                else latest_per_key(upserts, self.key, ["commit"])
            )
            df = df.join(upserts, self.key, "left_anti").unionByName(latest)
        return df.select(self.schema.names)

    def written(self, label: str) -> DataFrame:
        """Return the rows written by the commit with this label."""
        return self.commits.read([self.commits.labelled(label)]).drop("commit")

    def version(self, before: str | None = None) -> int:
        """Return the latest commit number (0 if none), optionally ``before`` a labelled commit."""
        return max(
            (commit.number for commit in self.commits.current(before)), default=0
        )

    def reserve(self, key: int) -> None:
        """Reserve numeric keys up to ``key`` for rows that will be written later."""
        folders.write_text(
            self.commits.spark, f"{self._reserved}/{key}", "", overwrite=True
        )

    def highest_key(self) -> int:
        """Return the highest stored or reserved numeric key, or 0 if there is none.

        Commits are immutable, so repeated calls (e.g. once per micro-batch) scan only new commits.
        """
        new_commits = [
            commit
            for commit in self.commits.current()
            if commit.number > self._searched_up_to
        ]
        if new_commits:
            previous_max = None if new_commits[0].kind == FULL else self._highest_key
            max_key = greatest(F.max(self.key[0]), lit(previous_max))
            self._highest_key = self.commits.read(new_commits).agg(max_key).first()[0]
            self._searched_up_to = new_commits[-1].number
        reserved_keys = folders.list_names(self.commits.spark, self._reserved)
        return max([self._highest_key or 0, *map(int, reserved_keys)])

    def compact(self) -> None:
        """Merge all commits into one snapshot; earlier commit folders are no longer read."""
        self.replace(self.read())

    def _compact_if_due(self) -> None:
        if self.compact_after and len(self.commits.current()) >= self.compact_after:
            self.compact()

    def _write(self, df: DataFrame, kind: str, label: str | None) -> DataFrame:
        return self.commits.read([self.commits.write(df, kind, label)]).drop("commit")


def publish(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the stored rows."""
    table = VersionedTable(df.sparkSession, path, df.schema, file_format=file_format)
    return table.replace(df)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest Parquet snapshot published at ``path``."""
    commits = CommitFolders(spark, path, StructType()).current()
    if [commit.kind for commit in commits] != [FULL]:
        raise FileNotFoundError(f"{path} holds no table that was published as a whole")
    return spark.read.parquet(commits[0].path)
