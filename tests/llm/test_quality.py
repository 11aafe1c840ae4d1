"""Tests for the quality classifier: held-out accuracy, calibration, data leakage and determinism."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyframe.llm import queries
from tallyframe.llm.fitting import fit_temperature, softmax
from tallyframe.llm.quality import filter_by_quality, score_quality, train_quality_model
from tallyframe.llm.word_vectors import learn_word_vectors, pool_word_vectors
from tests.helpers import assert_same_rows, create_df, read_table
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)


def create_labels_df(spark, rows):
    return with_clashing_columns(create_df(spark, "doc_id bigint, quality int", rows))


def low_quality_text(seed: int, n_words: int = 80) -> str:
    return random_text(seed, n_words, vocabulary=300).replace(" ", " | ")


def test_held_out_accuracy_and_calibration(spark, large_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_table(large_dir, "labels")
    }
    scored_rows = queries.quality_scores(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored_rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in true_labels
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out_rows
                    if true_labels[row.doc_id] == label
                ]
            )
            > 0.97
        )
    assert (
        np.mean([(row.score - true_labels[row.doc_id]) ** 2 for row in held_out_rows])
        < 0.01
    )


def test_scores_are_independent_of_held_out_labels_and_metadata_columns(
    spark, sample_dir, tmp_path
):
    text_only_table = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(text_only_table, tmp_path / "documents.parquet")
    flipped_labels = [
        {
            "doc_id": row["doc_id"],
            "quality": row["quality"]
            ^ (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1),
        }
        for row in read_table(sample_dir, "labels")
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    assert_same_rows(
        queries.quality_scores(spark, str(tmp_path)),
        queries.quality_scores(spark, sample_dir),
    )


def test_handles_edge_case_rows_and_labels(spark):
    examples = [
        (i, random_text(i, 80, vocabulary=300) if i % 2 else low_quality_text(i))
        for i in range(120)
    ]
    # The last document has a long clean prefix followed by low-quality text.
    unseen_rows = [
        (200, random_text(200, 80, vocabulary=300)),
        (
            201,
            f"{random_text(201, 5000, vocabulary=300)} {low_quality_text(201, 50_000)}",
        ),
    ]
    docs_df = create_documents_df(
        spark, examples + examples[:5] + unseen_rows + edge_case_rows()
    )
    labels = [(i, i % 2) for i in range(120)] + [
        (0, 0),
        (1, 0),
        (None, 1),
        (200, None),
        (1001, 1),
        (1003, 1),
        (5000, 1),
    ]
    model = train_quality_model(
        docs_df, create_labels_df(spark, labels), max_examples=100
    )

    scored_rows = score_quality(docs_df, model).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == docs_df.count() and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[200] > 0.5 > scores[201]
    assert scores[1001] == scores[1002] == scores[1003] == 0
    filtered_df = filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df.select("doc_id", "score"),
        [(row.doc_id, "mine") for row in scored_rows if row.predicted],
    )


def test_handles_empty_labels_and_documents(spark):
    docs_df = create_documents_df(spark, [(1, "some words"), (2, "")])
    empty_df = create_documents_df(spark, [])
    model = train_quality_model(empty_df, create_labels_df(spark, []))
    assert_same_rows(
        score_quality(docs_df, model).select("doc_id", "score"), [(1, 0.5), (2, 0.0)]
    )
    assert score_quality(empty_df, model).collect() == []


def test_word_vectors_reflect_shared_context_and_are_independent_of_partitioning(spark):
    texts = [f"the small {animal} ran off" for animal in ("cat", "dog")] + [
        "we paid tax last year"
    ]
    docs_df = create_documents_df(spark, enumerate(texts * 5 + [random_text(1, 500)]))
    vectors = learn_word_vectors(docs_df)
    cat, dog, tax = (
        vector / np.linalg.norm(vector)
        for vector in pool_word_vectors([b"cat", b"dog", b"tax"], vectors)
    )
    assert cat @ dog > 0.99 and abs(cat @ tax) < 0.6
    assert (learn_word_vectors(docs_df.coalesce(1)) == vectors).all()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(20_000, 2))
    labels = (rng.random(len(logits)) < softmax(logits)[:, 1]).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
