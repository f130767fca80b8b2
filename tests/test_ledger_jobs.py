"""Tests for ledger job output, failure recovery and idempotency."""

from collections import Counter
from dataclasses import replace
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallybook.plans.intake.quality import (
    validate_transactions,
    build_resubmission,
    run_quality_gate,
)
from tallybook.plans.intake.queries import txn_resubmission
from tallybook.plans.ledger import audit, changes, queries
from tallybook.plans.ledger.books import Books, load_master_puts
from tallybook.plans.ledger.posting import build_standard_lines, posted_references
from tallybook.plans.ledger.posting_job import (
    BatchNotPostedError,
    IdConflictError,
    PostingJob,
)
from tallybook.sources.reject_files import read_reject_files
from tallybook.sources.schemas import LEDGER
from tallybook.sources.tables import read_tables
from tallybook.sources.versioned import read_published
from tests.building import (
    make_arrow_table,
    parse_date,
    make_dataframe,
    make_ledger_line,
    parse_datetime,
    put,
    sale,
    write_tables,
)
from tests.comparing import rows_of

SALES = [
    sale("R1", tdate="06-Jan-23", code=" padded, and\nbroken "),
    sale("R2", vat=None, code=""),
    sale("R3", tdate="soon"),
]
INVALID_SALES = [sale("X1", tdate=None)] * 2 + [sale("X2", trn_amount=Decimal(0))]


@pytest.fixture
def books(spark, tmp_path):
    books = Books(spark, str(tmp_path / "books"))
    books.create(ledger=make_dataframe(spark, "ledger_txn", [make_ledger_line(41)]))
    return books


@pytest.fixture
def job(books, tmp_path):
    return PostingJob.for_books(books, str(tmp_path / "out"))


@pytest.fixture
def failing_job(job, books):
    """Return a job whose ledger writes part of a batch and then raises OSError."""
    ledger = Books(books.spark, books.path).ledger

    def append_partial_then_fail(df):
        books.ledger.append(df.filter("txn_id < 45"))
        raise OSError("the store is unavailable")

    ledger.append = append_partial_then_fail
    return replace(job, ledger=ledger)


@pytest.fixture
def land(tmp_path):
    def write_file(rows):
        table = make_arrow_table("source_txn", rows).drop_columns("file_key")
        pq.write_table(table, tmp_path / "till.parquet")
        return str(tmp_path), "till.parquet", "parquet"

    return write_file


def test_each_sale_posts_three_credits_after_max_txn_id(job, land):
    result = job.post_file(*land(SALES + INVALID_SALES))
    assert result.rejected == 2
    assert rows_of(job.ledger.read(), "txn_id", "txn_date", "acc_no", "txn_amt") == [
        (41, parse_date("2022-06-01"), 1, 10),
        (42, None, 1, 100),
        (43, None, 3, 12),
        (44, None, 5, 2),
        (45, parse_date("2023-01-05"), 1, 100),
        (46, parse_date("2023-01-05"), 3, None),
        (47, parse_date("2023-01-05"), 5, 2),
        (48, parse_date("2023-01-06"), 1, 100),
        (49, parse_date("2023-01-06"), 3, 12),
        (50, parse_date("2023-01-06"), 5, 2),
    ]


def test_valid_file_creates_no_reject_directory(job, land, tmp_path):
    assert job.post_file(*land(SALES)).rejected == 0
    assert not (tmp_path / "out").exists()


def test_corrected_file_clears_previous_rejects(spark, job, land):
    job.post_file(*land(SALES + INVALID_SALES))
    job.post_file(*land(SALES))
    assert read_reject_files(spark, job.output_dir).isEmpty()


def test_unsupported_format_is_skipped(job):
    assert job.post_file("nowhere", "till.avro", "avro").posted.isEmpty()
    assert job.ledger.read().count() == 1


def test_floating_point_amounts_are_accepted_but_nan_is_rejected(job, tmp_path):
    rows = [
        sale(ref, trn_amount=amount)
        for ref, amount in (("A", 19.99), ("B", float("nan")))
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "floats.parquet")
    result = job.post_file(str(tmp_path), "floats.parquet", "parquet")
    assert result.rejected == 1
    assert rows_of(result.posted, "txn_amt") == [(2,), (12,), (Decimal("19.99"),)]
    [reject_file] = (tmp_path / "out").rglob("*.csv")
    assert "B,V1,05-Jan-23,NaN," in reject_file.read_text()


def test_ids_do_not_depend_on_row_order(spark, like_a_cluster, awkward_dir):
    transactions_df, accounts_df = read_tables(
        spark, awkward_dir, "source_txn", "accounts"
    )
    shuffled_df = build_standard_lines(transactions_df.repartition(7), accounts_df, 0)
    assert rows_of(shuffled_df) == rows_of(
        build_standard_lines(transactions_df, accounts_df, 0)
    )


def test_failed_write_preserves_rejects_and_replay_is_idempotent(
    spark, job, failing_job, land
):
    expected_df = build_standard_lines(
        make_dataframe(spark, "source_txn", SALES), job.accounts, 41
    )
    result = failing_job.post_file(*land(SALES + INVALID_SALES))
    assert result.posted.isEmpty()
    with pytest.raises(BatchNotPostedError, match=result.dead_letter):
        result.raise_if_failed()
    assert read_reject_files(spark, job.output_dir).count() == 2

    assert [job.replay(result.dead_letter), job.replay(result.dead_letter)] == [6, 0]
    posted_df = job.ledger.read().filter("txn_id > 41")
    assert rows_of(posted_df, *LEDGER.names) == rows_of(expected_df, *LEDGER.names)


def test_dead_letter_ids_stay_reserved_across_later_batches(
    spark, books, job, failing_job
):
    failed_result = failing_job.post(make_dataframe(spark, "source_txn", SALES))
    assert Books(spark, books.path).ledger.highest_key() == 50
    next_result = job.post(make_dataframe(spark, "source_txn", [sale("LATER")]))
    assert rows_of(next_result.posted, "txn_id") == [(51,), (52,), (53,)]
    assert job.replay(failed_result.dead_letter) == 6
    assert rows_of(job.ledger.read(), "txn_id") == [(n,) for n in range(41, 54)]


def test_replay_raises_on_id_conflict_and_leaves_ledger_unchanged(
    spark, job, failing_job
):
    result = failing_job.post(make_dataframe(spark, "source_txn", SALES))
    job.ledger.put(make_dataframe(spark, "ledger_txn", [make_ledger_line(47)]))
    rows_before = rows_of(job.ledger.read())
    with pytest.raises(IdConflictError):
        job.replay(result.dead_letter)
    assert rows_of(job.ledger.read()) == rows_before


def test_post_new_only_is_idempotent(spark, awkward_dir, tmp_path):
    assert not queries.ledger_post_new_only(spark, awkward_dir, str(tmp_path)).isEmpty()
    assert queries.ledger_post_new_only(spark, awkward_dir, str(tmp_path)).isEmpty()


def test_lines_with_unknown_account_are_quarantined(spark, awkward_dir, tmp_path):
    queries.ledger_post_by_rules(spark, awkward_dir, str(tmp_path))
    for table, expected_rules in (("posted", {1, 2, 5}), ("held_back", {3, 4})):
        published_df = read_published(spark, f"{tmp_path}/{table}")
        assert {
            rule_no for (rule_no,) in rows_of(published_df, "rule_no")
        } == expected_rules


def test_quality_gate_counts_rejects_by_first_failed_check(spark, tmp_path):
    rows = SALES + INVALID_SALES + [sale("X3", tdate="never", trn_amount=None)]
    result = run_quality_gate(make_dataframe(spark, "source_txn", rows), str(tmp_path))
    assert rows_of(result.valid, "trn_ref_id") == [("R1",), ("R2",)]
    assert result.counts == {
        "missing_date": 2,
        "missing_amount": 1,
        "amount_not_positive": 1,
        "bad_date": 1,
    }
    assert all(path.endswith(".csv") for path in result.rejects.inputFiles())


def test_resubmission_includes_only_rows_fixed_by_date_repair(spark):
    raw_dates = ["05-Jan-23", " 5-jan-23 ", "2023-02-28", "2023-02-30", "05-Jan-1999"]
    rows = [sale("R", tdate=raw_date) for raw_date in raw_dates]
    rows.append(sale("X", tdate="5-Jan-23", trn_amount=None))
    empty_refs_df = posted_references(make_dataframe(spark, "ledger_txn", []))
    resubmitted_df = validate_transactions(
        build_resubmission(make_dataframe(spark, "source_txn", rows), empty_refs_df)
    )
    assert rows_of(resubmitted_df, "tdate", "sent_as", "reject_reason") == [
        ("05-Jan-23", " 5-jan-23 ", None),
        ("28-Feb-23", "2023-02-28", None),
    ]


def test_resubmission_excludes_sale_already_posted_with_null_date(spark, tmp_path):
    tables = {
        "source_txn": [sale("R", tdate="2023-02-28")],
        "accounts": [],
        "ledger_txn": [],
    }
    dirs = write_tables(tmp_path / "data", **tables), str(tmp_path / "books")
    assert txn_resubmission(spark, *dirs).count() == 1
    queries.ledger_posting_job(spark, *dirs)
    assert txn_resubmission(spark, *dirs).isEmpty()


def test_adjustment_postings_are_idempotent(spark, awkward_dir, tmp_path):
    assert not queries.ledger_adjustment_postings(
        spark, awkward_dir, str(tmp_path)
    ).isEmpty()
    assert queries.ledger_adjustment_postings(
        spark, awkward_dir, str(tmp_path)
    ).isEmpty()


def test_duplicate_postings_are_reversed_only_once(spark, books):
    duplicates = [
        make_ledger_line(txn_id, source_system_txn_id="OLD41") for txn_id in (50, 60)
    ]
    books.ledger.append(make_dataframe(spark, "ledger_txn", duplicates))
    reversals_df = audit.reverse_double_postings(books.ledger)
    assert rows_of(
        reversals_df, "txn_id", "txn_type", "reverses_txn_id", "original_txn_id"
    ) == [
        (61, "D", 50, 41),
        (62, "D", 60, 41),
    ]
    assert audit.reverse_double_postings(books.ledger).isEmpty()
    assert books.ledger.read().count() == 5


def test_failed_master_puts_are_logged_without_aborting_load(spark, books):
    # The malformed items are synthetic test data.
    puts = [
        ("accounts", '{"acc_no": {"N": "1"}, "acc_name": {"S": "cut'),
        ("acounts", '{"acc_no": {"N": "1"}}'),
        ("accounts", '{"acc_no": {"S": "1"}}'),
        ("accounts", '{"acc_no": {"N": "2"}, "acc_name": {"S": "caf\\u00e9"}}'),
    ]
    rows = [
        {"put_id": put_id, "target_table": target, "item_json": item}
        for put_id, (target, item) in enumerate(puts)
    ]
    for _ in range(2):
        failed_df = load_master_puts(books, make_dataframe(spark, "master_puts", rows))
        assert rows_of(failed_df, "put_id", "failure") == [
            (0, "invalid_item"),
            (1, "unknown_table"),
            (2, "invalid_key"),
        ]
        assert rows_of(books.accounts())[:2] == [
            (1, "furniture_sale_amt", "furniture sales", "income", None),
            (2, "café", None, None, 3),
        ]


def test_upsert_quarantines_puts_with_null_key(spark, tmp_path):
    puts = [put(1, "2024-01-01", None), put(2, "2024-01-01", 7, txn_amt=None)]
    data_dir = write_tables(
        tmp_path / "data", ledger_txn=[make_ledger_line(7)], ledger_puts=puts
    )
    merged_df = queries.ledger_upsert(spark, data_dir, str(tmp_path))
    assert rows_of(merged_df, "txn_id", "txn_amt", "merge_action") == [
        (7, None, "replaced")
    ]
    assert rows_of(read_published(spark, f"{tmp_path}/keyless_puts"), "put_id") == [
        (1,)
    ]


@pytest.mark.parametrize(
    "when", ["2023-01-01 00:00", "2023-09-03 00:20", "2030-01-01 00:00"]
)
def test_as_of_returns_point_in_time_snapshot(spark, like_a_cluster, awkward_dir, when):
    ledger_df, puts_df = read_tables(spark, awkward_dir, "ledger_txn", "ledger_puts")
    snapshot_df = changes.as_of(
        changes.build_version_history(ledger_df, puts_df), parse_datetime(when)
    )
    expected_df = changes.apply_puts(
        ledger_df, puts_df.filter(f"put_at <= TIMESTAMP_NTZ '{when}'")
    )
    assert rows_of(snapshot_df) == rows_of(expected_df, *LEDGER.names)


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_linked_groups_match_min_label_propagation(
    spark, like_a_cluster, request, tables
):
    data_dir = request.getfixturevalue(tables)
    [ledger_df] = read_tables(spark, data_dir, "ledger_txn")
    labels, ids_by_key = {}, {}
    for txn_id, voucher, *sale_key in rows_of(
        ledger_df, "txn_id", "voucher_code", *audit.SALE_KEY
    ):
        labels[txn_id] = txn_id
        if voucher:
            ids_by_key.setdefault(voucher, []).append(txn_id)
        if None not in sale_key:
            ids_by_key.setdefault(tuple(sale_key), []).append(txn_id)
    while any(
        len({labels[txn_id] for txn_id in ids}) > 1 for ids in ids_by_key.values()
    ):
        for ids in ids_by_key.values():
            labels.update(dict.fromkeys(ids, min(labels[txn_id] for txn_id in ids)))

    component_sizes = Counter(labels.values())
    expected = [
        (txn_id, label, component_sizes[label]) for txn_id, label in labels.items()
    ]
    assert rows_of(queries.linked_txn_groups(spark, data_dir)) == expected
