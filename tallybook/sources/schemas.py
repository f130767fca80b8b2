"""Explicit schemas for the input tables.

Schema inference is avoided: it costs an extra pass over the data, and it would type a season label
such as ``2009`` as a number in one file and a string in another.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


DELIVERIES = build_schema(
    match_id=LONG,
    innings=INT,
    over_no=INT,
    ball_no=INT,
    batter=STRING,
    non_striker=STRING,
    bowler=STRING,
    batter_runs=INT,
    extra_runs=INT,
    extra_type=STRING,
    batting_team=STRING,
    player_out=STRING,
    bowler_wicket=BOOLEAN,
)
MATCHES = build_schema(
    match_id=LONG,
    match_date=DATE,
    season=STRING,
    team1=STRING,
    team2=STRING,
    venue=STRING,
)
TEAM_CODES = build_schema(team_name=STRING, team_code=STRING)
BALL_CSV_LINES = build_schema(line_id=LONG, file_name=STRING, csv_text=STRING)

TRANSACTIONS = build_schema(
    trn_ref_id=STRING,
    code=STRING,
    tdate=STRING,
    trn_amount=MONEY,
    vat=MONEY,
    excise_duty=MONEY,
)
LANDED_TRANSACTIONS = build_schema(TRANSACTIONS, file_key=STRING)
ARRIVAL_EVENTS = build_schema(
    event_id=LONG,
    event_time=TIMESTAMP_NTZ,
    records=ArrayType(
        build_schema(
            s3=build_schema(
                bucket=build_schema(name=STRING), object=build_schema(key=STRING)
            )
        )
    ),
)

ACCOUNTS = build_schema(acc_no=LONG, acc_name=STRING, acc_desc=STRING, acc_type=STRING)
SOURCE_SYSTEMS = build_schema(system_id=LONG, system_name=STRING)
MASTER_PUTS = build_schema(put_id=LONG, target_table=STRING, item_json=STRING)
POSTING_RULES = build_schema(
    rule_no=LONG,
    amount_column=STRING,
    acc_name=STRING,
    txn_type=STRING,
    source_system_id=LONG,
    skip_null=BOOLEAN,
)

LINE_ATTRIBUTES = build_schema(
    source_system_txn_id=STRING,
    voucher_code=STRING,
    txn_type=STRING,
    txn_date=DATE,
    acc_no=LONG,
    txn_amt=MONEY,
    source_system_id=LONG,
)
LEDGER = build_schema(build_schema(txn_id=LONG), LINE_ATTRIBUTES)
LEDGER_PUTS = build_schema(build_schema(put_id=LONG, put_at=TIMESTAMP_NTZ), LEDGER)

TABLES = {
    "deliveries": DELIVERIES,
    "cricket_matches": MATCHES,
    "team_codes": TEAM_CODES,
    "ball_csv_lines": BALL_CSV_LINES,
    "source_txn": LANDED_TRANSACTIONS,
    "arrival_events": ARRIVAL_EVENTS,
    "accounts": ACCOUNTS,
    "source_systems": SOURCE_SYSTEMS,
    "master_puts": MASTER_PUTS,
    "posting_rules": POSTING_RULES,
    "ledger_txn": LEDGER,
    "ledger_puts": LEDGER_PUTS,
}
