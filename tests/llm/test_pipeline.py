"""Integration tests for the corpus pipeline stages."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tallyframe.storage.workspace import materialize
from tests.helpers import arrow_schema
from tests.llm.corpora import (
    replace_random_words,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
}


def write_tables(output_dir, **tables) -> str:
    for name, ddl in SCHEMAS.items():
        schema = arrow_schema(ddl)
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def clean_text(seed: int, n_words: int = 150) -> str:
    return random_text(seed, n_words, vocabulary=300)


def test_each_stage_produces_expected_documents(spark, tmp_path):
    footer = clean_text(500, 30)
    benchmark_text = clean_text(501, 30)
    texts = {doc_id: f"{clean_text(doc_id)}\n{footer}" for doc_id in range(60)}
    texts |= {
        doc_id: clean_text(doc_id).replace(" ", " | ") for doc_id in range(60, 90)
    }
    # Document 92 is a near-duplicate of document 2 only after the footer is removed.
    texts |= {
        90: footer,
        91: texts[1],
        92: replace_random_words(clean_text(2), 0, 1),
        93: f"{clean_text(93)} {benchmark_text}",
        94: None,
    }
    rows = [
        (doc_id, text, "en", "ab"[doc_id % 2], len(text or ""))
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(90)]
    data_dir = write_tables(
        tmp_path, documents=rows, labels=labels, benchmark=[(0, benchmark_text)]
    )

    docs_df, remaining_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), set(
        texts
    )
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{*range(60, 90), 94}, {90}, {91, 92}, {93}]
    ):
        input_df, docs_df, remaining_ids = (
            docs_df,
            materialize(stage(spark, docs_df, data_dir)),
            remaining_ids - dropped_ids,
        )
        assert docs_df.dtypes == input_df.dtypes
        assert sorted(row.doc_id for row in docs_df.collect()) == sorted(remaining_ids)

    mixed_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    assert all(
        row.text == clean_text(row.doc_id) and row.n_chars == len(row.text)
        for row in mixed_rows
    )
    assert Counter((row.source, row.copy) for row in mixed_rows) == {
        ("a", 1): 30,
        ("a", 2): 30,
        ("b", 1): 30,
    }


def test_retains_one_copy_of_heavily_duplicated_document(spark, tmp_path):
    rows = [
        (doc_id, clean_text(min(doc_id, 20)), "en", "a", None) for doc_id in range(40)
    ]
    data_dir = write_tables(tmp_path, documents=rows)
    cleaned_df = corpus_pipeline.strip_boilerplate(
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    )
    assert (
        sorted(
            map(
                tuple,
                corpus_pipeline.keep_one_per_group(
                    spark, cleaned_df, data_dir
                ).collect(),
            )
        )
        == rows[:21]
    )


def test_each_stage_handles_edge_case_rows_and_extra_columns(spark, tmp_path):
    rows = [
        (doc_id, text, None, "a" if doc_id else None, None)
        for doc_id, text in edge_case_rows()
    ]
    data_dir = write_tables(tmp_path, documents=rows)
    docs_df = with_clashing_columns(spark.read.parquet(f"{data_dir}/documents.parquet"))
    result_dfs = [
        stage(spark, docs_df, data_dir) for _, stage in corpus_pipeline.STAGES
    ]
    assert [df.columns for df in result_dfs] == [docs_df.columns] * 4 + [
        [*docs_df.columns, "copy"]
    ]
    # Four documents have no words, and three are exact or near-duplicates of another.
    assert [len(df.collect()) for df in result_dfs[:4]] == [
        len(rows) - 4,
        len(rows),
        len(rows) - 3,
        len(rows),
    ]
    assert {row.size for row in result_dfs[4].collect()} == {"mine"}


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []
