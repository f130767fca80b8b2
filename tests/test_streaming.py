"""Tests for streaming queries: incremental input, out-of-order data and failures between writes."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallybook.catalog import load_equivalent_sql
from tallybook.operators import groups
from tallybook.plans.ledger.books import Books
from tallybook.plans.ledger.queries import ledger_posting_job
from tallybook.session import temporary_settings
from tallybook.sources.commits import CommitFolders
from tallybook.sources.reject_files import read_reject_files
from tallybook.sources.schemas import DELIVERIES
from tallybook.streaming import queries
from tallybook.streaming.once import open_history_table
from tests.awkward_tables import generate_edge_case_tables
from tests.building import (
    make_event,
    make_dataframe,
    make_batter_deliveries,
    make_ledger_line,
    parse_datetime,
    put,
    sale,
    write_tables,
)
from tests.comparing import assert_same_as_sql, rows_of


@pytest.fixture
def run_with_crashes(spark, tmp_path, monkeypatch):
    """Run a query on ``tmp_path``, failing and restarting it after each new labelled commit."""
    original_write = CommitFolders.write

    def write_then_fail(commits, rows, kind, label=None):
        is_new = label and not commits.labelled(label)
        commit = original_write(commits, rows, kind, label)
        if is_new:
            raise OSError("stopped after a write")
        return commit

    def run(query):
        with monkeypatch.context() as patch:
            patch.setattr(CommitFolders, "write", write_then_fail)
            for restarts in range(4):
                try:
                    result_df = query(spark, f"{tmp_path}/data", f"{tmp_path}/out")
                except StreamingQueryException as error:
                    assert "stopped after a write" in str(error)
                else:
                    assert restarts > 0
                    return result_df
        pytest.fail("the stream never got past its batch")

    return run


@pytest.fixture
def feed(spark, tmp_path):
    """Append rows to the input tables in ``tmp_path`` and run a query to process them."""

    def run(query, **tables):
        return query(
            spark, write_tables(tmp_path / "data", **tables), f"{tmp_path}/out"
        )

    return run


@pytest.mark.parametrize(
    ("query", "streamed"),
    [
        (queries.stream_season_leaderboard, "deliveries"),
        (queries.stream_century_alerts, "deliveries"),
        (queries.stream_ledger_balances, "ledger_puts"),
        (queries.stream_txn_dedup, "source_txn"),
        (queries.stream_reject_monitor, "source_txn"),
        (queries.stream_arrival_windows, "arrival_events"),
    ],
)
def test_incremental_runs_with_crashes_match_batch_sql(
    feed, run_with_crashes, tmp_path, query, streamed
):
    tables = generate_edge_case_tables(seed=2)
    rows = tables[streamed]
    feed(query, **tables | {streamed: rows[0::3]})
    data_dir = write_tables(tmp_path / "data", **{streamed: rows[1::3]})
    run_with_crashes(query)
    result_df = feed(query, **{streamed: rows[2::3]})
    assert assert_same_as_sql(result_df, load_equivalent_sql(query), data_dir) > 0


def test_unsupported_formats_are_logged_and_invalid_rows_are_rejected(
    spark, feed, tmp_path
):
    posted_df = feed(
        queries.stream_arrivals_to_ledger,
        arrival_events=[
            make_event(1, "a.avro", None, "b.PARQUET"),
            make_event(2, "b.PARQUET"),
        ],
        source_txn=[
            sale("A", file_key="a.avro"),
            sale("B", file_key="b.PARQUET"),
            sale("X", file_key="b.PARQUET", tdate=None),
            sale("C", file_key="unannounced.parquet"),
        ],
        accounts=[],
        ledger_txn=[],
    )
    assert rows_of(posted_df, "txn_id", "source_system_txn_id") == [
        (1, "B"),
        (2, "B"),
        (3, "B"),
    ]
    books = Books(spark, f"{tmp_path}/out")
    assert rows_of(
        books.file_log.read(), "file_key", "file_format", "status", "whole"
    ) == [
        ("a.avro", "avro", "unsupported_format", True),
        ("b.PARQUET", "parquet", "posted", True),
    ]
    assert rows_of(
        read_reject_files(spark, books.path), "reject_path", "trn_ref_id"
    ) == [("failed_transactions/failed_b", "X")]


def test_multi_batch_file_is_posted_once_across_arrival_and_landing_streams(feed):
    def run_and_collect_refs(query, **tables):
        return [
            ref
            for _, ref in rows_of(
                feed(query, **tables), "txn_id", "source_system_txn_id"
            )
        ]

    arrivals_query = queries.stream_arrivals_to_ledger
    landing_query = queries.stream_landing_to_ledger
    sales = [sale("A", file_key="a.parquet"), sale("B", file_key="b.parquet")]
    tables = {"source_txn": sales, "accounts": [], "ledger_txn": []}
    assert run_and_collect_refs(
        arrivals_query, arrival_events=[make_event(1, "a.parquet")], **tables
    ) == [*"AAA"]
    assert run_and_collect_refs(landing_query) == [*"AAABBB"]
    assert run_and_collect_refs(
        landing_query, source_txn=[sale("C", file_key="b.parquet")]
    ) == [*"AAABBBCCC"]
    assert run_and_collect_refs(
        arrivals_query, arrival_events=[make_event(2, "b.parquet")]
    ) == [*"AAABBBCCC"]


def test_century_alert_is_emitted_updated_and_retracted(feed):
    def run_and_collect_alerts(deliveries):
        alerts_df = feed(queries.stream_century_alerts, deliveries=deliveries)
        return rows_of(alerts_df, "balls_to_century", "runs")

    assert (
        run_and_collect_alerts(make_batter_deliveries("A", [6] * 16, first_ball=6))
        == []
    )
    assert run_and_collect_alerts(
        make_batter_deliveries("A", [6] * 17, first_ball=6)
    ) == [(17, 102)]
    assert run_and_collect_alerts(make_batter_deliveries("A", [0, 1])) == [(19, 103)]
    assert run_and_collect_alerts(make_batter_deliveries("A", [-5], first_ball=2)) == []


def test_reassigning_line_updates_balance_and_timestamp_of_both_accounts(feed):
    query = queries.stream_ledger_balances
    initial_upserts = [
        put(1, "2024-01-01", 2),
        put(2, "2024-01-02", 3, txn_amt=Decimal(5)),
    ]
    assert rows_of(
        feed(
            query,
            ledger_txn=[make_ledger_line(1), make_ledger_line(2)],
            ledger_puts=initial_upserts,
        )
    ) == [(1, 3, 25, parse_datetime("2024-01-02"))]
    new_and_stale_upserts = [
        put(3, "2024-01-03", 3, acc_no=None),
        put(4, "2023-12-31", 2, acc_no=9),
    ]
    assert rows_of(feed(query, ledger_puts=new_and_stale_upserts)) == [
        (None, 1, 10, parse_datetime("2024-01-03")),
        (1, 2, 20, parse_datetime("2024-01-01")),
    ]


def test_rows_landing_after_their_arrival_event_are_posted_in_later_batch(feed):
    query = queries.stream_arrivals_to_ledger
    tables = {"accounts": [], "ledger_txn": []}
    assert feed(
        query, arrival_events=[make_event(1, "a.parquet")], source_txn=[], **tables
    ).isEmpty()
    late_sales = [sale("A", file_key="a.parquet")]
    assert (
        feed(
            query, arrival_events=[make_event(2, "b.parquet")], source_txn=late_sales
        ).count()
        == 3
    )
    assert feed(queries.stream_landing_to_ledger).count() == 3


def test_rejects_from_same_file_accumulate_across_batches(spark, feed, tmp_path):
    for ref in ("X", "Y"):
        tables = {
            "source_txn": [sale(ref, tdate=None)],
            "accounts": [],
            "ledger_txn": [],
        }
        feed(queries.stream_landing_to_ledger, **tables)
    assert rows_of(read_reject_files(spark, f"{tmp_path}/out"), "trn_ref_id") == [
        ("X",),
        ("Y",),
    ]


def test_balances_include_lines_posted_by_other_jobs_between_runs(feed):
    def run_and_collect_balances(**tables):
        return rows_of(
            feed(queries.stream_ledger_balances, **tables), "line_count", "balance"
        )

    assert run_and_collect_balances(
        ledger_txn=[make_ledger_line(1)], ledger_puts=[put(1, "2024-01-01", 1)]
    ) == [(1, 10)]
    feed(ledger_posting_job, source_txn=[sale("A")], accounts=[])
    assert run_and_collect_balances() == [(1, 10), (3, 114)]
    feed(ledger_posting_job)
    assert run_and_collect_balances(ledger_puts=[put(2, "2024-01-02", 2)]) == [
        (2, 20),
        (5, 128),
    ]


@pytest.mark.parametrize(
    ("query", "history"),
    [
        (queries.stream_season_leaderboard, "counted_balls"),
        (queries.stream_century_alerts, "faced_balls"),
    ],
)
def test_rows_scanned_per_batch_do_not_grow_with_history(
    spark, feed, tmp_path, query, history
):
    def make_batch(batch_id: int) -> list[dict]:
        """Build deliveries for 300 matches with IDs interleaved across batches, plus one repeated from the previous batch."""
        match_ids = [*range(batch_id, 3_000, 10), batch_id + 9]
        return [
            delivery
            for match_id in match_ids
            for delivery in make_batter_deliveries("A", [1] * 6, match_id=match_id)
        ]

    def count_scanned_rows(deliveries: list[dict]) -> int:
        keys_df = (
            make_dataframe(spark, "deliveries", deliveries)
            .select("match_id")
            .distinct()
        )
        with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            history_df = open_history_table(
                spark, f"{tmp_path}/out/{history}", DELIVERIES
            ).read(keys_df)
            assert len(history_df.collect()) == 6
        scan = history_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    scanned_row_counts = []
    for batch_id in range(4):
        feed(query, deliveries=make_batch(batch_id), cricket_matches=[])
        scanned_row_counts.append(count_scanned_rows(make_batch(batch_id + 1)))
    assert 0 < max(scanned_row_counts) <= len(make_batch(0))


@pytest.mark.parametrize("matches", [400, 800])
def test_rows_per_task_stay_bounded_as_batch_size_grows(
    feed, tmp_path, monkeypatch, matches
):
    monkeypatch.setattr(groups, "MOST_ROWS_PER_TASK", 2_000)
    deliveries = [
        delivery
        for match_id in range(matches)
        for delivery in make_batter_deliveries("A", [2] * 50, match_id=match_id)
    ]
    assert feed(queries.stream_century_alerts, deliveries=deliveries).count() == matches
    files = (tmp_path / "out/faced_balls").rglob("*.parquet")
    rows_per_task = [pq.read_metadata(file).num_rows for file in files]
    assert sum(rows_per_task) == len(deliveries)
    assert max(rows_per_task) < 4_000
