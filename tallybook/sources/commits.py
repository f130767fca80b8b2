"""Atomic, append-only commits that keep output safe from interrupted or retried jobs.

Each write goes to a new numbered folder and is committed only once Spark writes its ``_SUCCESS``
marker. Nothing is overwritten or deleted, so readers see the previous state until the next commit
is complete. Writes with a label are idempotent, which makes micro-batches safe to replay.
Assumes a single writer at a time.
"""

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallybook.sources import csv_files, folders
from tallybook.sources.tables import conform_to_schema, literal_table

FULL = "full"
ADOPTED = "adopted"
APPEND = "append"
PUT = "put"
_COMMIT_FOLDER_PATTERN = re.compile(
    rf"commit=(\d+)-({FULL}|{ADOPTED}|{APPEND}|{PUT})(?:-(.+))?"
)
_SUCCESS_MARKER = "_SUCCESS"
_SOURCE_METADATA_FILE = "_source.json"


@dataclass(frozen=True)
class Commit:
    """Metadata and folder path of a single write."""

    number: int
    kind: str
    label: str | None
    path: str


@dataclass
class CommitFolders:
    """Numbered commit folders under ``path``, containing Parquet or CSV files with ``schema``."""

    spark: SparkSession
    path: str
    schema: StructType
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()
    _known_whole: set[Commit] = field(default_factory=set, init=False, repr=False)

    def current(self, before_label: str | None = None) -> list[Commit]:
        """Return the latest full commit and later commits, as of just before ``before_label``."""
        cutoff = self.labelled(before_label)
        commits = []
        for commit in self._newest_first():
            if (cutoff is None or commit.number < cutoff.number) and self._is_whole(
                commit
            ):
                commits.append(commit)
                if commit.kind == FULL:
                    break
        return commits[::-1]

    def superseded(self) -> list[Commit]:
        """Return commits older than the latest full commit, which new readers no longer use."""
        min_current_number = min(
            (commit.number for commit in self.current()), default=0
        )
        return [
            commit
            for commit in self._newest_first()
            if commit.number < min_current_number
        ]

    def labelled(self, label: str | None) -> Commit | None:
        """Return the completed commit with ``label``, if any."""
        attempts = (commit for commit in self._newest_first() if commit.label == label)
        return next(filter(self._is_whole, attempts), None) if label else None

    def write(self, df: DataFrame, kind: str, label: str | None = None) -> Commit:
        """Commit ``df`` unless ``label`` is already committed. Missing columns are set to null."""
        if existing_commit := self.labelled(label):
            return existing_commit
        commit = self._next(kind, label)
        writer = conform_to_schema(df, self.schema).write.partitionBy(
            *self.partition_by
        )
        if self.file_format == "csv":
            writer = writer.options(**csv_files.WRITE_OPTIONS)
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(commit.path, self.file_format)
        return commit

    def adopt(self, source_path: str) -> None:
        """Register the Parquet files at ``source_path`` as a commit without copying them."""
        metadata = {
            "location": folders.qualify_path(self.spark, source_path),
            "schema": self.spark.read.parquet(source_path).schema.jsonValue(),
        }
        commit_path = self._next(ADOPTED).path
        folders.write_text(
            self.spark, f"{commit_path}/{_SOURCE_METADATA_FILE}", json.dumps(metadata)
        )
        folders.write_text(self.spark, f"{commit_path}/{_SUCCESS_MARKER}", "")

    def read(self, commits: Sequence[Commit]) -> DataFrame:
        """Read ``commits``, adding a ``commit`` column that sorts oldest first."""
        df = self.scan([commit.path for commit in commits if commit.kind != ADOPTED])
        for commit in commits:
            if commit.kind == ADOPTED:
                metadata = json.loads(
                    folders.read_text(
                        self.spark, f"{commit.path}/{_SOURCE_METADATA_FILE}"
                    )
                )
                reader = self.spark.read.schema(StructType.fromJson(metadata["schema"]))
                df = df.union(
                    conform_to_schema(reader.parquet(metadata["location"]), df.schema)
                )
        return df

    def scan(self, paths: Sequence[str]) -> DataFrame:
        """Like :meth:`read`, but for commit or partition paths of non-adopted commits."""
        if not paths:
            return literal_table(self.spark, self.schema).withColumn("commit", lit(""))
        reader = self.spark.read.option("basePath", self.path)
        if self.file_format == "csv":
            reader = reader.options(**csv_files.READ_OPTIONS)
        read_schema = StructType(list(self.schema)).add("commit", "string")
        return reader.load(list(paths), self.file_format, read_schema).select(
            read_schema.names
        )

    def _next(self, kind: str, label: str | None = None) -> Commit:
        number = next((commit.number for commit in self._newest_first()), 0) + 1
        name = "-".join(filter(None, (f"commit={number:09d}", kind, label)))
        return Commit(number, kind, label, f"{self.path}/{name}")

    def _newest_first(self) -> Iterator[Commit]:
        for name in reversed(folders.list_names(self.spark, self.path)):
            if match := _COMMIT_FOLDER_PATTERN.fullmatch(name):
                yield Commit(int(match[1]), match[2], match[3], f"{self.path}/{name}")

    def _is_whole(self, commit: Commit) -> bool:
        if commit in self._known_whole or folders.exists(
            self.spark, f"{commit.path}/{_SUCCESS_MARKER}"
        ):
            self._known_whole.add(commit)
        return commit in self._known_whole
