"""Test data factories with defaults, so each test specifies only the relevant fields."""

import datetime
import uuid
from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallybook.sources.schemas import TABLES
from tallybook.sources.tables import table_path

parse_date = datetime.date.fromisoformat
parse_datetime = datetime.datetime.fromisoformat


def make_delivery(**values) -> dict:
    return {
        "match_id": 1,
        "innings": 1,
        "over_no": 0,
        "ball_no": 1,
        "batter": "A Opener",
        "non_striker": "B Partner",
        "bowler": "C Seamer",
        "batter_runs": 0,
        "extra_runs": 0,
        "extra_type": "NA",
        "batting_team": "Herons",
        "player_out": "NA",
        "bowler_wicket": False,
    } | values


def make_batter_deliveries(
    batter: str, scores: Iterable[int], first_ball: int = 0, **values
) -> list[dict]:
    """Build consecutive deliveries for one batter, one per entry in ``scores``."""
    return [
        make_delivery(
            batter=batter,
            batter_runs=runs,
            over_no=index // 6,
            ball_no=index % 6 + 1,
            **values,
        )
        for index, runs in enumerate(scores, start=first_ball)
    ]


def match(match_id: int = 1, played: str = "2008-03-07", **values) -> dict:
    return {
        "match_id": match_id,
        "match_date": parse_date(played),
        "season": "2007/08",
        "team1": "Herons",
        "team2": "Otters",
        "venue": "Mill Lane",
    } | values


def sale(trn_ref_id: str, **values) -> dict:
    return {
        "trn_ref_id": trn_ref_id,
        "code": "V1",
        "tdate": "05-Jan-23",
        "trn_amount": Decimal("100.00"),
        "vat": Decimal("12.00"),
        "excise_duty": Decimal("2.00"),
        "file_key": "inbox/till.parquet",
    } | values


def make_ledger_line(txn_id: int | None, **values) -> dict:
    return {
        "txn_id": txn_id,
        "source_system_txn_id": f"OLD{txn_id}",
        "voucher_code": None,
        "txn_type": "C",
        "txn_date": parse_date("2022-06-01"),
        "acc_no": 1,
        "txn_amt": Decimal("10.00"),
        "source_system_id": 2,
    } | values


def put(put_id: int, put_at: str, txn_id: int | None, **values) -> dict:
    return {"put_id": put_id, "put_at": parse_datetime(put_at)} | make_ledger_line(
        txn_id, **values
    )


def make_s3_record(key: str | None, bucket: str | None = "drop") -> dict:
    return {"s3": {"bucket": {"name": bucket}, "object": {"key": key}}}


def make_event(
    event_id: int, *keys: str | None, landed: str = "2023-01-06 09:30"
) -> dict:
    records = [make_s3_record(key) for key in keys]
    return {
        "event_id": event_id,
        "event_time": parse_datetime(landed),
        "records": records,
    }


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name]))


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of ``table_name``."""
    return spark.createDataFrame(make_arrow_table(table_name, rows), TABLES[table_name])


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each given table in ``data_dir``."""
    for table_name, rows in tables.items():
        path = Path(table_path(str(data_dir), table_name))
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, rows), path / f"{uuid.uuid4().hex}.parquet"
        )
    return str(data_dir)
