"""Tests for the quality and toxicity classifiers on held-out documents. Toxic terms are made up."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tallybook.llm import quality, queries, toxicity
from tallybook.llm.training import collect_labelled_sample
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    read_table_rows,
    with_clashing_columns,
    write_corpus,
)
from tests.llm.gradients import assert_gradient, random_weights


def held_out_positive_rates(rows, labels):
    """Return the false positive rate and true positive rate on held-out labelled rows."""
    eval_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    return [
        np.mean([r["predicted"] for r in eval_rows if labels[r["doc_id"]] == y])
        for y in (0, 1)
    ]


@pytest.fixture(scope="module")
def toxicity_model():
    insults = ["zorblax", "zorblaxen", "zorblaxish", "grünk"]
    toxic_texts = [
        f"{prose(n)} You {insults[n % 4]} there. {prose(-n)}" for n in range(1, 41)
    ]
    texts = pa.array(
        [*toxic_texts, *(f"{prose(n)} You dear there." for n in range(100, 400)), ""]
    )
    return toxicity.ToxicityModel.fit(texts, np.repeat([1.0, 0.0], [40, 301]))


@pytest.fixture(scope="module")
def quality_model():
    junk_texts = [prose(n).replace(" ", "$$$ ") for n in range(40)]
    texts = pa.array([*junk_texts, *map(prose, range(100, 200))])
    return quality.QualityModel.fit(texts, np.repeat([0.0, 1.0], [40, 100]), steps=60)


def test_toxicity_on_held_out_documents(spark, large_dir):
    rows = collect_sorted_by_id(queries.toxicity_scores(spark, large_dir))
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % r["doc_id"]) % 4 == 2) for r in rows
    )
    labels = {
        doc_id: toxic for doc_id, _, toxic in read_table_rows(large_dir, "labels")
    }
    false_positive_rate, true_positive_rate = held_out_positive_rates(rows, labels)
    assert false_positive_rate < 0.01 and true_positive_rate > 0.9


def test_quality_on_held_out_documents(spark, large_dir):
    rows = collect_sorted_by_id(queries.quality_scores(spark, large_dir))
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % r["doc_id"]) % 5 == 0) for r in rows
    )
    labels = {doc_id: good for doc_id, good, _ in read_table_rows(large_dir, "labels")}
    false_positive_rate, true_positive_rate = held_out_positive_rates(rows, labels)
    assert false_positive_rate < 0.08 and true_positive_rate > 0.99


@pytest.mark.parametrize(
    ("query", "fold", "folds", "untrained"),
    [(queries.toxicity_scores, 2, 4, 0.0), (queries.quality_scores, 0, 5, 0.5)],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, tmp_path, query, fold, folds, untrained
):
    texts = [(n, prose(n) + " zorblax" * (n % 2)) for n in range(200)]
    labels = [
        (n, n % 2, n % 2) for n in range(200) if zlib.crc32(b"%d" % n) % folds == fold
    ]
    rows = collect_sorted_by_id(
        query(spark, write_corpus(tmp_path, documents=texts, labels=labels))
    )
    assert [row["score"] for row in rows] == pytest.approx([untrained] * 200, abs=1e-5)


def test_locates_toxic_spans_at_any_offset(spark, toxicity_model):
    long_text = prose(7, words=450_000)
    toxic_texts = [
        "Ça va 🙂.\n  A ZORBLAX, no? Fine. grünk",
        "Such zorblaxery!",
        f"{long_text} Bye zorblax.",
    ]
    docs = with_clashing_columns(
        documents(spark, [*toxic_texts, long_text, *EDGE_CASE_TEXTS])
    )
    rows = collect_sorted_by_id(toxicity.score_toxicity(docs, toxicity_model))

    assert [row["predicted"] for row in rows] == [1] * 3 + [0] * (len(rows) - 3)
    span_texts = [
        [row["text"][s["start"] : s["end"]] for s in row["offending"]] for row in rows
    ]
    assert span_texts[:4] == [
        ["A ZORBLAX, no?", "grünk"],
        ["Such zorblaxery!"],
        ["Bye zorblax."],
        [],
    ]
    assert span_texts == [
        [span["sentence"] for span in row["offending"]] for row in rows
    ]
    non_toxic_probability = np.prod(
        [1 - span["score"] for span in rows[0]["offending"]]
    )
    assert 1 - rows[0]["score"] == pytest.approx(non_toxic_probability, rel=1e-3)
    assert rows[4]["score"] == rows[5]["score"] == 0


def test_quality_score_uses_full_text_and_is_independent_of_batch(spark, quality_model):
    good = prose(1)
    junk = prose(2, words=300_000).replace(" ", "$$$ ")
    docs = with_clashing_columns(
        documents(spark, [good, good, f"{good} {junk}", *EDGE_CASE_TEXTS])
    )
    rows = collect_sorted_by_id(quality.score_quality(docs, quality_model))
    scores = [row["score"] for row in rows]
    unbatched_scores = [
        quality_model.score(pa.array([row["text"] or ""]))[0].as_py() for row in rows
    ]
    assert scores == pytest.approx(unbatched_scores, abs=1e-4)
    assert [row["predicted"] for row in rows[:3]] == [1, 1, 0]
    assert all(0 <= score <= 1 for score in scores)

    expected = [
        doc for doc, row in zip(collect_sorted_by_id(docs), rows) if row["predicted"]
    ]
    assert (
        collect_sorted_by_id(quality.drop_low_quality(docs, quality_model)) == expected
    )


@pytest.mark.parametrize("size", [4, 127, 128, 129, 248, 249, 1_000])
def test_chunks_cover_every_convolution_window(size):
    def byte_ngrams(data):
        return {data[n : n + quality.FILTER_BYTES] for n in range(len(data) - 3)}

    text = bytes(np.random.default_rng(size).integers(32, 127, size, dtype=np.uint8))
    chunks, offsets = quality.chunk_texts(pa.array(["before", text.decode(), "after"]))
    text_chunks = [
        chunk.tobytes().rstrip(b"\xff") for chunk in chunks[offsets[1] : offsets[2]]
    ]
    assert set().union(*map(byte_ngrams, text_chunks)) == byte_ngrams(text)


def test_quality_model_gradient_matches_finite_differences():
    model = quality.QualityModel(random_weights(quality.PARAM_SHAPES))
    texts = pa.array([prose(1), "", "short", "ab " * 200])
    labels = np.array([1.0, 0, 1, 0])

    def loss():
        return -np.log(np.abs(1 - labels - model.score(texts).to_numpy())).mean()

    assert_gradient(model.weights, model.gradient(texts, labels), loss)


def test_labelled_sample_respects_limits_and_handles_dirty_labels(spark):
    docs = documents(
        spark, ["same", "same", None, "unlabelled", *map(prose, range(50))]
    )
    dirty_labels = [
        (0, 1),
        (0, 1),
        (1, 0),
        (2, 1),
        (3, None),
        (3, 7),
        (None, 1),
        (999, 1),
    ]
    labels = spark.createDataFrame(dirty_labels, "doc_id long, label int")
    texts, targets = collect_labelled_sample(docs, labels, 100, 10**6)
    assert sorted(zip(texts.to_pylist(), targets)) == [("", 1.0), ("same", 0.5)]

    labels = docs.selectExpr("doc_id", "1 AS label").filter("doc_id > 3")
    assert len(collect_labelled_sample(docs, labels, 7, 10**6)[0]) == 7
    assert (
        2_000
        < len("".join(collect_labelled_sample(docs, labels, 100, 3_000)[0].to_pylist()))
        <= 3_000
    )
