"""Tests for mixed-schema, corrupt and late-arriving landing files. Corrupt files are synthetic."""

from decimal import Decimal
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallybook.plans.ledger.books import Books
from tallybook.plans.ledger.file_posting import post_landing_folder
from tallybook.sources.landing import open_files, stream_notifications
from tallybook.sources.reject_files import read_raw_rejects
from tallybook.sources.versioned import VersionedTable
from tallybook.streaming import postings
from tests.building import make_event, sale, write_tables
from tests.comparing import rows_of

EXPECTED_STATUSES = [
    ("a/decimal.parquet", "posted"),
    ("a/double [1].PARQUET", "posted"),
    ("garbage.parquet", "unreadable"),
    ("no_vat.parquet", "missing_column"),
    ("text.parquet", "posted"),
    ("till.avro", "unsupported_format"),
    ("torn.parquet", "unreadable"),
]


@pytest.fixture
def books(spark, tmp_path):
    books = Books(spark, str(tmp_path / "books"))
    books.create()
    return books


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing" / "a").mkdir(parents=True)
    return tmp_path / "landing"


def write_landing_file(path, *sales, without=()):
    table = pa.Table.from_pylist(list(sales)).drop_columns(["file_key", *without])
    pq.write_table(table, path, row_group_size=1)


@pytest.fixture
def mixed(landing):
    write_landing_file(landing / "a/decimal.parquet", sale("D1"), sale("D2"))
    write_landing_file(landing / "a/double [1].PARQUET", sale("F1", trn_amount=19.99))
    string_amount_rows = [
        sale("T1", trn_amount="7.5"),
        *[sale(' "T2",', code="", trn_amount="n/a")] * 2,
    ]
    write_landing_file(
        landing / "text.parquet",
        *({"TILL": [1, 2]} | row for row in string_amount_rows),
    )
    write_landing_file(landing / "no_vat.parquet", sale("N1"), without=["vat"])
    write_landing_file(landing / "till.avro", sale("A1"))
    (landing / "garbage.parquet").write_bytes(b"no footer")
    # Corrupt the second row group, leaving the footer and the first row group intact.
    write_landing_file(corrupt_path := landing / "torn.parquet", sale("X1"), sale("X2"))
    with open(corrupt_path, "r+b") as file:
        file.seek(
            pq.read_metadata(corrupt_path).row_group(1).column(0).dictionary_page_offset
        )
        file.write(b"\xff" * 40)
    return str(landing)


def read_posted_sales(books):
    return rows_of(
        books.ledger.read().filter("acc_no = 1"), "source_system_txn_id", "txn_amt"
    )


def test_reads_schema_per_file_and_isolates_failures(spark, books, mixed):
    postings.post_landed_files(mixed, books).catch_up()
    log = rows_of(books.file_log.read(), "file_key", "status", "error")
    assert [entry[:2] for entry in log] == EXPECTED_STATUSES
    assert all(bool(error) == (status != "posted") for _, status, error in log)
    assert read_posted_sales(books) == [
        ("D1", 100),
        ("D2", 100),
        ("F1", Decimal("19.99")),
        ("T1", 7.5),
    ]
    assert rows_of(books.ledger.read(), "txn_id") == [(n,) for n in range(1, 13)]

    [reject] = read_raw_rejects(spark, books.path, widest=9).collect()
    assert (reject.reject_path, reject.file_key) == (
        "failed_transactions/failed_text",
        log[4][0],
    )
    assert reject.sent.names[:5] == [
        "TILL",
        "trn_ref_id",
        "code",
        "tdate",
        "trn_amount",
    ]
    assert reject.sent.values[:5] == ["[1, 2]", ' "T2",', "", "05-Jan-23", "n/a"]


def test_post_landing_folder_resumes_after_crash_and_retries_corrected_files(
    books, landing, mixed, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VersionedTable, "append", lambda *args: 1 / 0)
        post_landing_folder(books, mixed)
    assert (
        rows_of(post_landing_folder(books, mixed), "file_key", "status")
        == EXPECTED_STATUSES
    )

    write_landing_file(landing / "torn.parquet", sale("X1"))
    retried_df = post_landing_folder(books, mixed).filter("status = 'posted'")
    assert rows_of(retried_df.drop("status", "error")) == [("torn.parquet", 3, 114)]
    assert [ref for ref, _ in read_posted_sales(books)] == [
        "D1",
        "D2",
        "F1",
        "T1",
        "X1",
    ]


@pytest.mark.parametrize("first_to_look", ["announced", "watching"])
def test_file_arriving_after_notification_is_posted_exactly_once(
    spark, books, landing, tmp_path, first_to_look
):
    def process_notification(*keys):
        data_dir = write_tables(tmp_path, arrival_events=[make_event(1, *keys)])
        events = stream_notifications(spark, f"{data_dir}/arrival_events.parquet")
        postings.post_announced_files(
            events, partial(open_files, str(landing)), books
        ).catch_up()
        return dict(rows_of(books.file_log.read(), "file_key", "status"))

    write_landing_file(tmp_path / "outside.parquet", sale("O1"))
    assert process_notification("late.parquet", "../outside.parquet") == {
        "late.parquet": "pending",
        "../outside.parquet": "unreadable",
    }
    write_landing_file(landing / "late.parquet", sale("L1"))
    if first_to_look == "announced":
        assert process_notification("other.csv")["late.parquet"] == "posted"
    postings.post_landed_files(str(landing), books).catch_up()
    assert process_notification("late.parquet")["late.parquet"] == "posted"
    assert read_posted_sales(books) == [("L1", 100)]
