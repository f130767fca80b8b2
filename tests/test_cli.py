"""End-to-end tests for the CLI, using realistic input files."""

import json

import pyarrow.parquet as pq
import pytest

from tallybook.cli import main
from tallybook.plans.ledger.books import Books
from tests.building import (
    make_s3_record,
    make_arrow_table,
    make_event,
    sale,
    write_tables,
)
from tests.comparing import rows_of

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def exports(spark, tmp_path):
    """Write a synthetic match in the public export format (different headers, extra columns)."""
    deliveries_path = tmp_path / "balls.csv"
    matches_path = tmp_path / "matches.csv"
    header = "ID,overs,ballnumber,batter,non-striker,extra_type,batsman_run,player_out,BattingTeam"
    rows = [
        f'7,{n // 6},{n % 6 + 1},"Hitter, AB",Other,NA,6,NA,Herons,Quick,NA'
        for n in range(18)
    ]
    rows.append("7,3,1,Other,Third,NA,0,Third,Herons,Quick,run out")
    rows.append("7,3,2,Other,Fourth,NA,0,Other,Herons,Quick,lbw")
    deliveries_path.write_text("\r\n".join([f"{header},bowler,kind", *rows]))
    matches_path.write_text(
        "ID,City,Date,Season,Team1,Team2,Venue\n7,Nowhere,2009-04-18,2009,Herons,Gujarat Lions,Oval"
    )
    yield [str(deliveries_path), str(matches_path)]
    # Drop the temp views so they don't shadow tables that later tests save under the same names.
    for view in ("deliveries", "cricket_matches"):
        spark.catalog.dropTempView(view)


@pytest.fixture
def printed(capsys):
    def run_cli(*argv) -> str:
        main([str(arg) for arg in argv])
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


@pytest.fixture
def land(tmp_path):
    def write_file(key: str, *sales: dict) -> None:
        path = tmp_path / "landing" / key
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table("source_txn", list(sales)).drop_columns("file_key"), path
        )

    return write_file


def test_prints_cricket_reports(printed, exports):
    century_output = printed("century-report", *exports, 2009)
    assert "|1|Hitter,AB|108|17|0|18|GL|Oval|18-Apr-09|" in century_output
    assert "|2009|1|Hitter,AB|1|1|1|108|" in printed(
        "season-leaderboard", *exports, "2009"
    )
    query = "SELECT count(*) FROM ball_by_ball JOIN match_list USING (match_id)"
    assert "|20|" in printed("sql", *exports, query)
    assert "|1|" in printed(
        "sql", *exports, f"{query} WHERE City = 'Nowhere' AND kind = 'lbw'"
    )
    assert "|cricket_matches|Date|3|date|1|0|1|2009-04-18|" in printed(
        "profile", *exports
    )


def test_exports_season_reports_partitioned_by_year(printed, exports, tmp_path):
    partition_dir = (
        tmp_path / printed("export-seasons", *exports, tmp_path / "reports").strip()
    )
    assert partition_dir.name == "season_year=2009"
    [sixes_file] = partition_dir.glob("report=most_sixes/*.csv")
    assert sixes_file.read_text() == 'pos,player,match_id,figure\n1,"Hitter, AB",,18\n'
    [wickets_file] = partition_dir.glob("report=most_wickets/*.csv")
    assert wickets_file.read_text() == "pos,player,match_id,figure\n1,Quick,,1\n"


def test_lists_and_runs_queries(spark, printed, small_dir, tmp_path):
    assert "trial_balance" in printed("list")
    printed("run", "trial_balance", small_dir, "--save", tmp_path / "saved")
    assert (
        spark.read.parquet(f"{tmp_path}/saved").filter("row_level = 'total'").count()
        == 1
    )


def test_post_file_succeeds_only_after_setup_books(spark, printed, land, tmp_path):
    books_dir = tmp_path / "books"
    land("in/till.parquet", sale("R1"), sale("X1", tdate=None))
    post_args = (
        "post-file",
        books_dir,
        tmp_path / "landing",
        "in/till.parquet",
        "parquet",
    )
    with pytest.raises(FileNotFoundError, match="create the books first"):
        printed(*post_args)

    printed("setup-books", books_dir)
    printed(*post_args)
    printed("compact", books_dir)
    ledger_df = Books(spark, str(books_dir)).ledger.read()
    assert rows_of(ledger_df, "txn_id", "acc_no") == [(1, 1), (2, 3), (3, 5)]
    assert (tmp_path / "landing" / "failed_transactions" / "failed_till").is_dir()


@pytest.mark.parametrize("announced", [False, True])
def test_post_arrivals_processes_files_incrementally(
    spark, printed, land, tmp_path, announced
):
    books_dir = tmp_path / "books"
    keys = ["shop 1/café+50%.PARQUET", "loose.parquet"]
    options = (
        ["--notifications", tmp_path / "arrival_events.parquet"] if announced else []
    )
    printed("setup-books", books_dir)
    for event_id, key in enumerate(keys):
        land(key, sale(f"R{event_id}"))
        write_tables(tmp_path, arrival_events=[make_event(event_id, key, keys[0])])
        printed("post-arrivals", books_dir, tmp_path / "landing", *options)

    ledger_df = Books(spark, str(books_dir)).ledger.read()
    assert rows_of(ledger_df, "txn_id", "file_key") == [
        (n + 1, keys[n // 3]) for n in range(6)
    ]


def test_json_notifications_post_only_referenced_files(spark, printed, land, tmp_path):
    books_dir = tmp_path / "books"
    inbox = tmp_path / "inbox"
    land("announced.parquet", sale("R1"))
    land("silent.parquet", sale("R2"))
    inbox.mkdir()
    # The first message is deliberately truncated to simulate malformed JSON.
    message = json.dumps({"Records": [make_s3_record("announced.parquet")]})
    (inbox / "messages.json").write_text(f"{message[:30]}\n{message}\n")

    printed("setup-books", books_dir)
    printed(
        "post-arrivals",
        books_dir,
        tmp_path / "landing",
        "--notifications",
        inbox,
        "--json",
    )
    assert (
        rows_of(Books(spark, str(books_dir)).ledger.read(), "source_system_txn_id")
        == [("R1",)] * 3
    )
    assert "|posted|1|" in printed("post-folder", books_dir, tmp_path / "landing")
