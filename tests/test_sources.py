"""Tests for readers and writers: round trips, idempotent reruns and failed writes."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from tallybook.sources import scratch
from tallybook.sources.csv_files import read_csv, write_csv
from tallybook.sources.csv_profile import open_inferred
from tallybook.sources.folders import exists
from tallybook.sources.reject_files import read_reject_files, write_reject_files
from tallybook.sources.schemas import INT, STRING, build_schema
from tallybook.sources.scorecards import open_scorecards
from tallybook.sources.season_store import SeasonStore
from tallybook.sources.tables import literal_table, read_table
from tallybook.sources.typed_items import export_items, restore_items
from tallybook.sources.versioned import VersionedTable, publish, read_published
from tests.awkward_tables import EDGE_CASE_STRINGS
from tests.building import parse_date, make_dataframe, sale
from tests.comparing import rows_of

ITEM_SCHEMA = build_schema(id=INT, text=STRING)


@pytest.fixture
def items(spark):
    return lambda *rows: literal_table(spark, ITEM_SCHEMA, rows)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "items"), ITEM_SCHEMA, ["id"])


def test_csv_round_trip_preserves_nulls_empty_strings_and_whitespace(
    spark, items, tmp_path
):
    df = items(*enumerate(EDGE_CASE_STRINGS))
    write_csv(df, str(tmp_path / "out"))
    assert rows_of(read_csv(spark, str(tmp_path / "out"), ITEM_SCHEMA)) == rows_of(df)


def test_open_scorecards_raises_on_missing_required_columns(spark, tmp_path):
    path = tmp_path / "balls.csv"
    path.write_text("ID,overs,ballnumber,batter\n1,0,1,A\n")
    with pytest.raises(ValueError, match="lacks the columns batter_runs, extra_type"):
        open_scorecards(spark, str(path), str(path))


def test_put_upserts_by_key_and_compaction_preserves_rows(table, items):
    table.create(items((1, "a"), (2, "b")))
    table.put(items((2, "x"), (3, "c")))
    table.append(items((4, "d")))
    table.put(items((2, None), (4, "y")))
    expected = [(1, "a"), (2, None), (3, "c"), (4, "y")]
    assert rows_of(table.read()) == expected
    assert rows_of(table.read(items((2, ""), (9, "")).select("id"))) == [(2, None)]

    table.compact()
    assert len(table.commits.current()) == 1
    assert rows_of(table.read()) == expected


def test_create_is_noop_when_table_exists(table, items):
    table.create(items((1, "a")))
    table.create(items((2, "b")))
    assert rows_of(table.read()) == [(1, "a")]


def test_adopted_files_are_read_in_place_until_compaction(table, items, tmp_path):
    source_dir = tmp_path / "old ledger é"
    items((1, "a"), (2, "b")).select("id").write.parquet(str(source_dir))
    source_files = set(source_dir.iterdir())
    table.adopt(str(source_dir))
    table.adopt("elsewhere")
    assert not list((tmp_path / "items").rglob("*.parquet"))

    table.append(items((3, "c")))
    table.put(items((2, "x")))
    assert rows_of(table.read()) == [(1, None), (2, "x"), (3, "c")]
    assert table.commits.superseded() == []

    table.compact()
    assert rows_of(table.read()) == [(1, None), (2, "x"), (3, "c")]
    assert all("/items/" in path for path in table.read().inputFiles())
    assert [commit.number for commit in table.commits.superseded()] == [3, 2, 1]
    assert set(source_dir.iterdir()) == source_files


def test_highest_key_reflects_append_upsert_and_replace(spark, table, items):
    other_writer = VersionedTable(spark, table.commits.path, ITEM_SCHEMA, ["id"])
    assert table.highest_key() == 0
    for write, rows, expected_max_key in (
        (table.append, [(-5, "a")], -5),
        (other_writer.put, [(9, "b")], 9),
        (table.append, [], 9),
        (table.put, [(2, "c")], 9),
        (other_writer.replace, [(4, "d")], 4),
    ):
        write(items(*rows))
        assert table.highest_key() == expected_max_key


def test_batch_replay_is_idempotent_with_auto_compaction(spark, items, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ITEM_SCHEMA, compact_after=2)
    for batch in (0, 1, 1, 2, 2):
        table.append(items((batch, "a")), f"batch-{batch}")
        assert rows_of(table.read(before=f"batch-{batch}"), "id") == [
            (n,) for n in range(batch)
        ]
    assert rows_of(table.read(), "id") == [(0,), (1,), (2,)]
    assert len(table.commits.current()) <= 2


def test_labelled_write_is_idempotent_and_supports_time_travel(table, items):
    table.append(items((1, "a")), "batch-0")
    table.append(items((2, "b")), "batch-1")
    table.append(items((3, "replayed")), "batch-1")
    assert rows_of(table.read()) == [(1, "a"), (2, "b")]
    assert rows_of(table.read(before="batch-1")) == [(1, "a")]


def test_failed_write_preserves_existing_rows(spark, table, items):
    table.create(items((1, "a")))
    failing_df = spark.range(8).select("id", when(col("id") == 7, raise_error("lost")))
    with pytest.raises(PySparkException):
        table.replace(failing_df.toDF("id", "text"), "attempt")
    assert rows_of(table.read()) == [(1, "a")]

    table.replace(items((2, "b")), "attempt")
    assert rows_of(table.read()) == [(2, "b")]


def test_publish_can_overwrite_its_source_table(spark, items, tmp_path):
    published_df = publish(items((1, "a")), str(tmp_path))
    publish(published_df.union(items((2, "b"))), str(tmp_path))
    assert rows_of(read_published(spark, str(tmp_path))) == [(1, "a"), (2, "b")]


def test_season_store_supports_partition_and_full_overwrite(spark, tmp_path):
    schema = build_schema(season_year=INT, player=STRING, runs=INT)
    store = SeasonStore(spark, str(tmp_path), schema)
    store.replace_all(literal_table(spark, schema, [(2008, "A", 1), (2009, "B", 2)]))
    store.replace_seasons(literal_table(spark, schema, [(2009, "C", 3)]))
    assert rows_of(store.read()) == [(2008, "A", 1), (2009, "C", 3)]
    assert all("season_year=2008" in path for path in store.read(2008).inputFiles())

    (notes_file := tmp_path / "season_year=2008" / "_notes.txt").write_text(
        "not a report"
    )
    store.replace_all(literal_table(spark, schema, [(2010, "D", 4)]))
    assert rows_of(store.read()) == [(2010, "D", 4)]
    assert rows_of(spark.read.csv(str(tmp_path), header=True)) == [("D", "4", 2010)]
    assert notes_file.read_text() == "not a report"


def test_rejects_are_written_as_csv_to_directory_named_after_source_file(
    spark, tmp_path
):
    invalid_sale = sale(" R1", code="", tdate=None, file_key="in/café till.v2.parquet")
    root = tmp_path / "drop box é"
    assert (
        write_reject_files(
            make_dataframe(spark, "source_txn", [invalid_sale, invalid_sale]), str(root)
        )
        == 1
    )

    [reject_file] = (root / "failed_transactions" / "failed_café till").iterdir()
    header, row = csv.reader(reject_file.read_text().splitlines())
    assert header == list(invalid_sale)
    assert row == [" R1", "", "", "100.00", "12.00", "2.00", "in/café till.v2.parquet"]


def test_reruns_and_file_name_collisions_do_not_drop_or_duplicate_rejects(
    spark, tmp_path
):
    monday = [
        sale(f"M{n}", tdate=None, file_key="mon/daily.parquet") for n in range(40)
    ]
    tuesday = [sale("T1", tdate=None, file_key="tue/daily.parquet")]
    for rows in (monday, tuesday, monday):
        write_reject_files(
            make_dataframe(spark, "source_txn", rows), str(tmp_path), rows_per_file=10
        )

    rejects_df = read_reject_files(spark, str(tmp_path)).drop("reject_path")
    assert rows_of(rejects_df) == rows_of(
        make_dataframe(spark, "source_txn", monday + tuesday)
    )
    assert len(list((tmp_path / "failed_transactions" / "failed_daily").iterdir())) == 5


def test_rerun_with_fewer_rejects_removes_stale_part_files(spark, tmp_path):
    rows = [sale(f"R{n}", tdate=None) for n in range(60)]
    for batch in (rows, rows[:40]):
        write_reject_files(
            make_dataframe(spark, "source_txn", batch), str(tmp_path), rows_per_file=50
        )
        assert read_reject_files(spark, str(tmp_path)).count() == len(batch)


def test_reject_paths_exist_and_are_sanitized_only_when_needed(spark, tmp_path):
    stems = ["é" * 124, "x" * 249, "nul\0", "50% + [a]:b"]
    rows = [
        sale(f"R{n}", tdate=None, file_key=f"{stem}.parquet")
        for n, stem in enumerate(stems)
    ]
    write_reject_files(make_dataframe(spark, "source_txn", rows), str(tmp_path))
    _, paths = zip(
        *rows_of(read_reject_files(spark, str(tmp_path)), "trn_ref_id", "reject_path")
    )
    assert all((tmp_path / path).is_dir() for path in paths)
    stem_preserved = [
        path == f"failed_transactions/failed_{stem}" for path, stem in zip(paths, stems)
    ]
    assert stem_preserved == [True, False, False, True]


def test_typed_items_round_trip_and_rerun_overwrites_export(
    spark, awkward_dir, tmp_path
):
    ledger_df = read_table(spark, awkward_dir, "ledger_txn")
    for df in (ledger_df.repartition(3), ledger_df.filter("txn_id % 2 = 0")):
        export_items(df, str(tmp_path))
        assert rows_of(
            restore_items(spark, str(tmp_path), ledger_df.schema)
        ) == rows_of(df)


def test_column_type_is_inferred_only_when_all_values_parse(spark, tmp_path):
    path = tmp_path / "unknown.csv"
    path.write_text(
        "n.o,flag,day,season,huge,blank\n"
        '+7,TRUE,2008-02-29,2009,1,""\n'
        "007,false,,2007/08,9223372036854775808,\n"
        "10,true,2008-01-01,2009,1,\n"
    )
    inferred = open_inferred(spark, str(path))
    assert rows_of(inferred.profile.drop("row_count")) == [
        ("blank", 6, "empty", 3, 0, None, None),
        ("day", 3, "date", 1, 2, "2008-01-01", "2008-02-29"),
        ("flag", 2, "boolean", 0, 2, "false", "true"),
        ("huge", 5, "text", 0, 2, "1", "9223372036854775808"),
        ("n.o", 1, "integer", 0, 2, "7", "10"),
        ("season", 4, "text", 0, 2, "2007/08", "2009"),
    ]
    assert rows_of(inferred.rows)[-1] == (
        10,
        True,
        parse_date("2008-01-01"),
        "2009",
        "1",
        None,
    )


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark, items):
    outer_df = scratch.materialize(items((1, "a")))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(checkpoint_dir).name in outer_df.inputFiles()[0]

    with scratch.scratch_scope(spark):
        scoped_file = scratch.materialize(outer_df).inputFiles()[0]
    assert not exists(spark, scoped_file)
    assert rows_of(outer_df) == [(1, "a")]


def test_materialize_and_cleanup_keeps_result_and_deletes_intermediates(spark, items):
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(scratch.materialize(items((1, "a"))))
        return intermediate_dfs[0]

    assert rows_of(scratch.materialize_and_cleanup(spark, build)) == [(1, "a")]
    assert not exists(spark, intermediate_dfs[0].inputFiles()[0])


def test_release_deletes_only_scratch_tables(spark, items, tmp_path):
    published_df = publish(items((1, "a")), str(tmp_path))
    scratch_df = scratch.materialize(published_df)
    scratch_file = scratch_df.inputFiles()[0]
    scratch.release(published_df)
    scratch.release(scratch_df)
    assert not exists(spark, scratch_file)
    assert rows_of(published_df) == [(1, "a")]


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(SimpleNamespace(sparkContext=context, conf={}))
