"""End-to-end pipeline tests on injected test records and empty tables. All secrets are fake."""

from collections import Counter

import pytest

import corpus_pipeline
from tallybook.llm.tables import read_documents
from tallybook.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    read_table_rows,
    with_clashing_columns,
    write_corpus,
)


def test_each_stage_handles_its_injected_records(spark, medium_dir, tmp_path):
    rows, labels = read_table_rows(medium_dir, "documents"), read_table_rows(
        medium_dir, "labels"
    )
    high_quality_ids = {doc_id for doc_id, quality, _ in labels if quality}
    first, second = [
        row[1] for row in rows if row[0] in high_quality_ids and len(row[1]) > 6_000
    ][:2]
    injected_texts = {
        2_000: " ".join(word + "#$%&*"[len(word) % 5] * 3 for word in first.split()),
        2_001: first,
        2_002: f"{first[:2_000]} password=notARealPassword99 {second[:2_000]}",
    }
    rows = [(*row[:3], "hot" if row[0] % 3 else row[3], row[4]) for row in rows]
    rows += [
        (doc_id, text, "en", "planted", len(text))
        for doc_id, text in injected_texts.items()
    ]
    rows += [*enumerate(EDGE_CASE_TEXTS, start=3_000), (None,), rows[0]]
    data_dir = write_corpus(tmp_path, documents=rows, labels=labels)

    input_df = docs = with_clashing_columns(read_documents(spark, data_dir))
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize(stage(spark, docs, data_dir))
        outputs[name] = collect_sorted_by_id(docs)
    ids = {
        name: [row["doc_id"] for row in stage_rows]
        for name, stage_rows in outputs.items()
    }

    assert (
        2_000 not in ids["quality"] and len(high_quality_ids - set(ids["quality"])) <= 3
    )
    assert 2_001 in ids["quality"] and 2_001 not in ids["near_duplicates"]
    assert len({row["text"] for row in outputs["near_duplicates"]}) == len(
        ids["near_duplicates"]
    )
    assert ids["secrets"] == ids["near_duplicates"]
    redacted = outputs["secrets"][ids["secrets"].index(2_002)]
    assert "password=[SECRET] " in redacted["text"] and redacted["n_chars"] == len(
        redacted["text"]
    )
    counts_before, counts_after = (
        Counter(row["source"] for row in outputs[s]) for s in ("secrets", "mixing")
    )
    assert (
        counts_after["hot"] < counts_before["hot"] / 3
        and counts_after.total() - counts_after["hot"] > 200
    )
    assert ids["sentencepiece"] == ids["mixing"]
    assert all(row["parity"] and row["round_trip"] for row in outputs["sentencepiece"])


@pytest.mark.parametrize(
    "rows", [[], [(None,), (None,)]], ids=["no rows", "only nulls"]
)
def test_pipeline_runs_without_labels_or_texts(spark, tmp_path, rows):
    result = corpus_pipeline.run_pipeline(spark, write_corpus(tmp_path, documents=rows))
    assert [(row.text, row.ids) for row in result.collect()] == [(None, [])][
        : len(rows)
    ]
