"""Tests for behaviour shared by the corpus queries, and for their CLI."""

import duckdb
import pytest

from tallybook.catalog import load_equivalent_sql, discover_queries
from tallybook.llm import queries
from tallybook.llm.__main__ import main
from tallybook.llm.token_files import read_token_files
from tests.comparing import rows_of
from tests.llm.corpus import read_table_rows, table, write_corpus

QUERIES = list(discover_queries(queries).values())


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_give_empty_results(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "query", [query for query in QUERIES if load_equivalent_sql(query)]
)
def test_results_match_equivalent_sql(spark, small_dir, tmp_path, query):
    rows = read_table_rows(small_dir, "embeddings")
    rows += [(1_000 + n, [0.1, *vector[1:]], label) for n, vector, label in rows[:60]]
    rows += [(2_000, None, 1), (2_050, [0.0] * 64, 1)]
    with duckdb.connect() as conn:
        conn.register("embeddings", table("embeddings", rows))
        expected = conn.sql(load_equivalent_sql(query)).to_arrow_table()
    actual = query(spark, write_corpus(tmp_path, embeddings=rows)).toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert rows_of(actual) == rows_of(expected)


def test_cli_writes_token_files_to_output_dir(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=[(1, "a"), (2, None)])
    main(["token_files", data_dir, "--output-dir", f"{tmp_path}/ids"])
    assert rows_of(read_token_files(spark, f"{tmp_path}/ids"), "start") == [(0,), (2,)]
