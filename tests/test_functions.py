"""Tests for column expressions, using hand-written inputs. Malformed values are synthetic."""

import hashlib

from pyspark.sql.functions import col, transform

from tallybook.functions import dates, file_keys, money, numbers, raw_text
from tallybook.sources.schemas import BOOLEAN, INT
from tests.building import parse_date


def apply(spark, column_fn, inputs, data_type="string") -> dict:
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return dict(df.select("value", column_fn(col("value"))).collect())


def test_parse_short_date_is_strict(spark):
    invalid_dates = [
        "5-Jan-23",
        "05-Jan-2023",
        "2023-01-05",
        "31-Apr-23",
        " 05-Jan-23",
        "",
        None,
    ]
    expected = {
        "05-Jan-23": parse_date("2023-01-05"),
        "05-JAN-23": parse_date("2023-01-05"),
        "05-Jan-99": parse_date("2099-01-05"),
        "29-feb-24": parse_date("2024-02-29"),
    } | dict.fromkeys(invalid_dates)
    assert apply(spark, dates.parse_short_date, expected) == expected


def test_repair_date_parses_three_formats_without_day_rollover(spark):
    expected = {
        " 5-jan-23 ": ("short_year", parse_date("2023-01-05")),
        "05-Jan-1999": ("long_year", parse_date("1999-01-05")),
        "2023-01-05": ("iso", parse_date("2023-01-05")),
    } | dict.fromkeys(
        ["31-Apr-23", "2023-02-29", "05-Jan-2100", "2023-1-5", "\t5-Jan-23", "soon"]
    )
    assert apply(spark, dates.repair_date, expected) == expected


def test_file_format_matches_extension_case_insensitively(spark):
    expected = {
        "a.b.parquet": "parquet",
        "A.PARQUET": "parquet",
        "a.AVRO": "avro",
        "a.csv": "other",
        "a.parquet ": "other",
        "a.parquet/_SUCCESS": "other",
        None: None,
    }
    assert apply(spark, file_keys.file_format, expected) == expected


def test_reject_path_uses_basename_before_first_dot(spark):
    expected = {
        "a/b.v2.parquet": "failed_transactions/failed_b",
        "run.7/daily.parquet": "failed_transactions/failed_daily",
        "../../loose": "failed_transactions/failed_loose",
    }
    assert apply(spark, file_keys.reject_path, expected) == expected


def test_voucher_code_is_md5_prefix(spark):
    expected = {
        ref: hashlib.md5(ref.encode()).hexdigest()[:10].upper()
        for ref in ("T1", "é ", "")
    }
    assert apply(spark, money.voucher_code, expected) == expected


def test_two_decimal_ratio_rounds_half_away_from_zero(spark):
    expected = {(201, 200): 1.01, (201, -200): -1.01, (1, 3): 0.33, (5, 0): None}
    result = apply(
        spark,
        lambda x: numbers.two_decimal_ratio(x.a, x.b),
        expected,
        "struct<a: long, b: long>",
    )
    assert result == expected


def test_split_csv_line_parses_only_well_formed_lines(spark):
    # The malformed lines are synthetic test data.
    expected = {
        'a,"b,""c""", d': ["a", 'b,"c"', " d"],
        ',"",""""': [None, None, '"'],
    } | dict.fromkeys(["a,b", "a,b,c,", 'a,b"c,d', 'a,"b"c,d', 'a,b,"c'])
    result = apply(
        spark,
        lambda line: transform(raw_text.split_csv_line(line, 3), raw_text.unquote),
        expected,
    )
    assert result == expected


def test_strict_cast_accepts_only_valid_literals(spark):
    integers = {"+7": 7, "-007": -7} | dict.fromkeys(
        ["1.0", " 1", "1e2", "2147483648", "٣"]
    )
    booleans = {"TRUE": True, "false": False} | dict.fromkeys(
        ["t", "1", "yes", " true"]
    )
    assert (
        apply(spark, lambda text: raw_text.strict_cast(text, INT), integers) == integers
    )
    assert (
        apply(spark, lambda text: raw_text.strict_cast(text, BOOLEAN), booleans)
        == booleans
    )
