"""Small random edge-case tables that satisfy only the schema constraints.

All data, including the malformed CSV and JSON, is synthetic. Values are drawn from small pools, so
nulls, duplicates, ties and hot keys are common.
"""

import csv
import datetime
import io
import json
import random
from decimal import Decimal

from tests.building import make_s3_record, parse_date, parse_datetime

PLAYERS = ["Hot"] * 5 + [
    "a b",
    "A B",
    "A B ",
    "B, A",
    'Q "Whip" T',
    "Żółć",
    "😀",
    "ｚ",
    "NA",
    "x\ny",
]
TEAMS = ["Herons", "Otters", "otters", "Pikes, The", ""]
EXTRAS = ["NA"] * 8 + [
    None,
    "",
    "wides",
    "Wides",
    "wides ",
    "noballs",
    "penalty",
    "byes",
]
RUNS = [0, 0, 1, 1, 2, 4, 4, 6, 6, 7, 13, -1, -5]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "V1",
    "v1",
    " V1 ",
    'a,"b"',
    "a\r\nb",
    "back\\slash",
    "\\N",
    "null",
    "#1",
]
EDGE_CASE_STRINGS += ["\r", "a\x00b", '""']
DATE_STRINGS = (
    ["05-Jan-23"] * 8
    + ["03-Sep-23", "29-Feb-24", "05-JAN-23", "31-dec-22", "05-Jan-99", "01-Mar-00"] * 2
    + [
        None,
        "",
        "29-Feb-23",
        "31-Apr-23",
        "00-Jan-23",
        "05-Foo-23",
        "5-Jan-23",
        " 05-Jan-23 ",
    ]
    + [
        "05-Jan-23\n",
        "\t5-Jan-23",
        "5-jan-2023",
        "05-Jan-1899",
        "29-Feb-1900",
        "05-Jan-2100",
    ]
    + [
        "2023-01-05",
        "2023-02-30",
        "2023-1-5",
        "1900-01-01",
        "05-January-23",
        "٠٥-Jan-23",
    ]
)
AMOUNTS = [
    None,
    "0.00",
    "-3.50",
    "0.01",
    "12.00",
    "12.00",
    "100.00",
    "9999.99",
    "10000.00",
]
HUGE_AMOUNT = "9999999999999999.99"
FILE_KEYS = ["in/hot.parquet"] * 4 + [
    "a/b.v2.parquet",
    "c.d/b.PARQUET",
    "café till+1 %41.Parquet",
    "in/09:30 [x]*.parquet",
    "in/" + "long" * 80 + ".parquet",
    ".parquet",
    "x.avro",
    "y.AVRO",
    "z.csv",
    "late.parquet ",
]
MALFORMED_FIELDS = [
    "",
    '""',
    "NA",
    "1.5",
    "+3",
    "-0",
    " 1",
    "007",
    "2147483648",
    "TRUE",
    "t",
    'a"b',
]
MALFORMED_LINES = [
    None,
    "",
    " ",
    "match_id",
    '"match_id",x',
    "match_ids,1",
    '1,"open',
    "," * 12,
]
MALFORMED_ITEMS = [
    None,
    "",
    "null",
    '[{"acc_no": {"N": "1"}}]',
    '{"acc_no": {"N": "1"}, "acc_name": {"S": "cut',
    '{"acc_no": {"N": "1"}} trailing',
    '{"acc_no": {"N": "1"}}, {"acc_no": {"N": "2"}}',
    '{"acc_no": {"N": "1"}, "acc_name": \'quoted\'}',
    '{"acc_no": {"N": "1"}, "acc_name": {"S": "raw\nbreak"}}',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    deliveries = _with_duplicates(rng, [_random_delivery(rng) for _ in range(3000)])
    return {
        "deliveries": deliveries,
        "cricket_matches": [
            _random_match(rng, match_id) for match_id in range(-1, 40) if match_id != 7
        ],
        "team_codes": [
            {"team_name": name, "team_code": "SAME"} for name in ("Herons", "otters")
        ],
        "ball_csv_lines": [
            _random_csv_line(rng, line_id, deliveries) for line_id in range(300)
        ],
        "source_txn": _with_duplicates(rng, [_random_sale(rng) for _ in range(600)]),
        "arrival_events": _with_duplicates(
            rng, [_random_event(rng, event_id) for event_id in range(16)]
        ),
        "accounts": _accounts(),
        "source_systems": [
            {"system_id": key, "system_name": rng.choice(EDGE_CASE_STRINGS)}
            for key in (1, 2)
        ],
        "master_puts": [_random_master_put(rng, put_id) for put_id in range(150)],
        "posting_rules": _posting_rules(),
        "ledger_txn": _random_ledger_rows(rng),
        "ledger_puts": _with_duplicates(
            rng, [_random_put_record(rng, put_id) for put_id in range(200)]
        ),
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 3)
    rng.shuffle(rows)
    return rows


def _random_amount(rng: random.Random) -> Decimal | None:
    text = HUGE_AMOUNT if rng.random() < 0.01 else rng.choice(AMOUNTS)
    return text and Decimal(text)


def _random_delivery(rng: random.Random) -> dict:
    batter = rng.choice(PLAYERS)
    return {
        "match_id": rng.choice([0, 0, 1, 2, 7, rng.randrange(-1, 36)]),
        "innings": rng.choice([1, 1, 1, 2, 2, 2, 3, 4, 0]),
        "over_no": rng.choice([-1, 0, 1, 5, 6, 9, 10, 14, 15, 19, 25]),
        "ball_no": rng.randint(1, 3),
        "batter": batter,
        "non_striker": rng.choice([None, *PLAYERS]),
        "bowler": rng.choice(PLAYERS),
        "batter_runs": rng.choice(RUNS),
        "extra_runs": rng.choice([None, 0, 0, 1, 5]),
        "extra_type": rng.choice(EXTRAS),
        "batting_team": rng.choice(TEAMS[:1] * 5 + TEAMS),
        "player_out": rng.choice([None, "NA", "NA", "NA", "", batter, "A B"]),
        "bowler_wicket": rng.random() < 0.1,
    }


def _random_match(rng: random.Random, match_id: int) -> dict:
    dates = [
        "2007-12-31",
        "2008-01-01",
        "2008-02-29",
        "2008-12-31",
        "2011-05-05",
        "2020-01-01",
    ]
    return {
        "match_id": match_id,
        "match_date": parse_date(dates[(match_id + 1) % len(dates)]),
        "season": "2007/08" if match_id % 4 else "2008",
        "team1": rng.choice(TEAMS),
        "team2": rng.choice(TEAMS),
        "venue": rng.choice(EDGE_CASE_STRINGS),
    }


def _random_csv_line(rng: random.Random, line_id: int, deliveries: list[dict]) -> dict:
    delivery = rng.choice([_random_delivery(rng), rng.choice(deliveries)])
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, quoting=quoting).writerow(delivery.values())
    fields = buffer.getvalue().removesuffix("\r\n").split(",")
    if rng.random() < 0.4:
        fields[rng.randrange(len(fields))] = rng.choice(MALFORMED_FIELDS)
    text = ",".join(fields)
    if rng.random() < 0.15:
        text = rng.choice(
            [*MALFORMED_LINES, text + ",", text[:20], '"' + 'x""' * 20_000]
        )
    return {"line_id": line_id, "file_name": f"fix_{line_id % 3}.csv", "csv_text": text}


def _random_sale(rng: random.Random) -> dict:
    return {
        "trn_ref_id": rng.choice(
            [f"R{rng.randrange(80)}"] * 5 + [rng.choice(EDGE_CASE_STRINGS[1:])]
        ),
        "code": rng.choice(EDGE_CASE_STRINGS),
        "tdate": rng.choice(DATE_STRINGS),
        "trn_amount": _random_amount(rng),
        "vat": _random_amount(rng),
        "excise_duty": _random_amount(rng),
        "file_key": rng.choice(FILE_KEYS),
    }


def _random_event(rng: random.Random, event_id: int) -> dict:
    def random_record() -> dict | None:
        key = rng.choice([*FILE_KEYS, "empty.parquet", "in/_SUCCESS"])
        malformed = [
            None,
            {"s3": None},
            make_s3_record(None),
            make_s3_record(key, bucket=None),
        ]
        return rng.choice(malformed) if rng.random() < 0.2 else make_s3_record(key)

    event_time = rng.choice(
        ["2023-01-05 00:00", "2023-01-31 23:59:59.999999", "2023-09-03 00:30"]
    )
    records = [random_record() for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))]
    return {
        "event_id": event_id,
        "event_time": parse_datetime(event_time),
        "records": None if event_id == 5 else records,
    }


def _accounts() -> list[dict]:
    accounts = [
        (1, "furniture_sale_amt", "income"),
        (2, "gst", "expense"),
        (3, "gst", "income"),
        (4, "custom_duty ", "Income"),
        (5, None, None),
        (6, "vat", "unknown"),
    ]
    return [
        dict(zip(("acc_no", "acc_name", "acc_type"), account)) for account in accounts
    ]


def _posting_rules() -> list[dict]:
    columns = (
        "rule_no",
        "amount_column",
        "acc_name",
        "txn_type",
        "source_system_id",
        "skip_null",
    )
    rules = [
        (1, "trn_amount", "furniture_sale_amt", "C", 2, False),
        (2, "vat", "gst", "D", 3, True),
        (3, "vat", "GST", "C", 2, False),
        (4, "excise_duty", "custom_duty", "C", 2, True),
        (5, "VAT", "vat", "C", 2, False),
        (6, "code", "vat", "C", 2, True),
    ]
    return [dict(zip(columns, rule)) for rule in rules]


def _random_master_put(rng: random.Random, put_id: int) -> dict:
    keys = [{"N": str(rng.randrange(40))}] * 12 + [{"S": "1"}, "1", None]
    keys += [
        {"N": digits}
        for digits in ("007", "-1", "1.0", "", " 1", "1\n", "9" * 18, "9" * 19)
    ]
    values = [{"S": text} for text in EDGE_CASE_STRINGS + PLAYERS] + [
        {"N": "5"},
        {"NULL": True},
        "bare",
        [1],
    ]
    item = {"acc_no": rng.choice(keys), "system_id": rng.choice(keys)}
    for name in rng.sample(
        ["acc_name", "acc_desc", "acc_type", "system_name", "ACC_NAME"], 4
    ):
        item[name] = rng.choice(values)
    return {
        "put_id": put_id,
        "target_table": rng.choice(
            ["accounts"] * 4 + ["source_systems"] * 2 + ["Accounts"]
        ),
        "item_json": (
            rng.choice(MALFORMED_ITEMS) if rng.random() < 0.3 else json.dumps(item)
        ),
    }


def _random_ledger_line(rng: random.Random) -> dict:
    dates = [None, "2021-01-31", "2021-03-01", "2023-09-03", "2023-12-03", "2023-12-04"]
    txn_date = rng.choice(dates)
    return {
        "source_system_txn_id": rng.choice(
            [None, "R0", f"R{rng.randrange(200)}"] + [""]
        ),
        "voucher_code": rng.choice([None, None, "", f"V{rng.randrange(150)}"]),
        "txn_type": rng.choice(["C", "C", "C", "D", "c", None]),
        "txn_date": txn_date and parse_date(txn_date),
        "acc_no": rng.choice([1, 1, 1, 2, 3, 4, 5, 99, None]),
        "txn_amt": _random_amount(rng),
        "source_system_id": rng.choice([2, 2, 2, 1, 42, None]),
    }


def _random_ledger_rows(rng: random.Random) -> list[dict]:
    lines = _with_duplicates(rng, [_random_ledger_line(rng) for _ in range(300)])
    txn_ids = rng.sample([*range(-20, 500), 2**40, 2**40 + 1], len(lines))
    return [{"txn_id": txn_id} | line for txn_id, line in zip(txn_ids, lines)]


def _random_put_record(rng: random.Random, put_id: int) -> dict:
    put_at = parse_datetime("2023-09-03 00:00") + datetime.timedelta(
        minutes=20 * rng.randrange(9)
    )
    txn_id = rng.choice([None, 3, 3, 3, 900] + [rng.randrange(480, 520)] * 4)
    payload = _random_ledger_line(random.Random(rng.randrange(4)))
    return {"put_id": put_id, "put_at": put_at, "txn_id": txn_id} | payload
