"""Keyed tables for a set of accounting books, and master data loading."""

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.types import StructType

from tallybook.functions.raw_text import parse_typed_item
from tallybook.operators.keyed import latest_per_key
from tallybook.sources import schemas
from tallybook.sources.schemas import BOOLEAN, TIMESTAMP_NTZ, LONG, STRING, build_schema
from tallybook.sources.scratch import materialize_with_metrics
from tallybook.sources.tables import literal_table
from tallybook.sources.versioned import VersionedTable, publish

# Ledger columns plus lineage: the source file, put or duplicate posting that produced the line.
STORED_LINE_SCHEMA = build_schema(
    schemas.LEDGER,
    file_key=STRING,
    put_id=LONG,
    put_at=TIMESTAMP_NTZ,
    reverses_txn_id=LONG,
    original_txn_id=LONG,
)
# ``whole`` is true for a file ingested in full, and false if its rows are streamed incrementally.
FILE_LOG_SCHEMA = build_schema(
    file_key=STRING, file_format=STRING, status=STRING, error=STRING, whole=BOOLEAN
)
# Number of writes after which the ledger or file log is compacted into a single directory.
COMPACTION_THRESHOLD = 500
# Master table schemas by the ``target_table`` name used in puts. The first column is the key.
MASTER_SCHEMAS = {
    "accounts": schemas.ACCOUNTS,
    "source_systems": schemas.SOURCE_SYSTEMS,
}

# Default chart of accounts and source systems for new books.
SEED_ACCOUNTS = (
    (1, "furniture_sale_amt", "furniture sales", "income"),
    (2, "tools_sale_amt", "tools sales", "income"),
    (3, "gst", "goods and services tax", "expense"),
    (4, "vat", "vat", "expense"),
    (5, "custom_duty", "custom duty", "expense"),
    (6, "excise_duty", "excise duties", "expense"),
)
SEED_SOURCE_SYSTEMS = (
    (1, "Power Tools Shop"),
    (2, "Furniture Shop"),
    (3, "Back Office System"),
    (4, "E-Commerce Website"),
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Books:
    """The account master, the source systems and the ledger stored under ``path``."""

    spark: SparkSession
    path: str

    @cached_property
    def ledger(self) -> VersionedTable:
        """The ledger, keyed on ``txn_id``."""
        return self._growing("ledger", STORED_LINE_SCHEMA)

    @cached_property
    def file_log(self) -> VersionedTable:
        """The latest status of each file landed or named in an event, keyed on ``file_key``."""
        return self._growing("file_log", FILE_LOG_SCHEMA)

    def master(self, name: str) -> VersionedTable:
        """Return the named master table. Each item records the ``put_id`` that last wrote it."""
        schema = build_schema(MASTER_SCHEMAS[name], put_id=LONG)
        return VersionedTable(
            self.spark, f"{self.path}/{name}", schema, schema.names[:1]
        )

    def accounts(self) -> DataFrame:
        """Read the account master. Raise if it is missing, as lines would get null accounts."""
        master = self.master("accounts")
        if not master.exists():
            raise FileNotFoundError(
                f"{self.path} has no account master; create the books first"
            )
        return master.read()

    def create(
        self,
        accounts: DataFrame | None = None,
        source_systems: DataFrame | None = None,
        ledger: DataFrame | None = None,
    ) -> None:
        """Create any missing tables from the given DataFrames or the seed data."""
        if accounts is None:
            accounts = literal_table(self.spark, schemas.ACCOUNTS, SEED_ACCOUNTS)
        if source_systems is None:
            source_systems = literal_table(
                self.spark, schemas.SOURCE_SYSTEMS, SEED_SOURCE_SYSTEMS
            )
        self.master("accounts").create(accounts)
        self.master("source_systems").create(source_systems)
        self.ledger.create(ledger)

    def master_items(self) -> DataFrame:
        """Return the union of both master tables."""

        def read_items(name: str) -> DataFrame:
            key_col, name_col = MASTER_SCHEMAS[name].names[:2]
            items = (
                self.master(name).read().select(lit(name).alias("target_table"), "*")
            )
            return items.withColumnsRenamed(
                {key_col: "item_key", name_col: "item_name"}
            )

        return read_items("accounts").unionByName(
            read_items("source_systems"), allowMissingColumns=True
        )

    def _growing(self, name: str, schema: StructType) -> VersionedTable:
        path = f"{self.path}/{name}"
        key_cols = schema.names[:1]
        return VersionedTable(
            self.spark, path, schema, key_cols, compact_after=COMPACTION_THRESHOLD
        )


def parse_master_puts(puts: DataFrame) -> DataFrame:
    """Add the parsed ``item``, its ``item_key``, and a ``failure`` reason for invalid puts."""
    target = col("target_table")
    item = col("item")
    attributes = [name for schema in MASTER_SCHEMAS.values() for name in schema.names]
    raw_key = coalesce(
        *(
            when(target == name, item[schema.names[0]]["N"])
            for name, schema in MASTER_SCHEMAS.items()
        )
    )
    failure_reason = (
        when(~target.isin(*MASTER_SCHEMAS), "unknown_table")
        .when(item.isNull(), "invalid_item")
        .when(col("item_key").isNull(), "invalid_key")
    )
    return (
        puts.withColumn("item", parse_typed_item(col("item_json"), attributes))
        .withColumn(
            "item_key", when(raw_key.rlike(r"\A\d{1,18}\z"), raw_key).cast("long")
        )
        .withColumn("failure", failure_reason)
    )


def load_master_puts(books: Books, puts: DataFrame) -> DataFrame:
    """Upsert typed items into the master tables; a key's highest ``put_id`` replaces the whole row.

    Invalid puts are skipped without failing the load. They are written to the books'
    ``failed_master_puts`` table and returned.
    """
    parsed, metrics = materialize_with_metrics(
        parse_master_puts(puts), failed=count("failure")
    )
    for name, schema in MASTER_SCHEMAS.items():
        key_col, *string_cols = schema.names
        items = parsed.filter(
            col("failure").isNull() & (col("target_table") == name)
        ).select(
            col("item_key").alias(key_col),
            *(col("item")[col_name]["S"].alias(col_name) for col_name in string_cols),
            "put_id",
        )
        books.master(name).put(latest_per_key(items, [key_col], ["put_id"]))
    failed_puts = parsed.filter(col("failure").isNotNull()).select(
        *puts.columns, "failure"
    )
    failures_path = f"{books.path}/failed_master_puts"
    if metrics["failed"]:
        log.warning(
            "%d master puts failed; each is listed in %s",
            metrics["failed"],
            failures_path,
        )
    return publish(failed_puts, failures_path)
