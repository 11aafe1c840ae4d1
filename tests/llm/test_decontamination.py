"""Test benchmark decontamination against a brute-force containment check of every item in every document."""

import pytest

from tallyframe.llm import queries, queries_sql
from tallyframe.llm.decontamination import decontaminate, find_leaks
from tallyframe.llm.words import folded
from tests.helpers import assert_same_rows, create_df
from tests.llm.corpora import (
    assert_matches_sql,
    create_documents_df,
    replace_random_words,
    edge_case_rows,
    random_text,
    shingles,
    with_clashing_columns,
)

ITEMS = [
    (item_id, random_text(item_id, num_words))
    for item_id, num_words in enumerate([5, 6, 9, 14, 24, 54, 104, 300])
]
EDGE_CASE_ITEMS = [
    (20, None),
    (21, ""),
    (22, "One!"),
    (None, random_text(901, 60)),
    ITEMS[3],
]


def create_benchmark_df(spark, items):
    return with_clashing_columns(create_df(spark, "item_id bigint, text string", items))


def contaminated_rows() -> list[tuple]:
    """Embed each item verbatim, uppercased, edited, truncated to 80% of its shingles or just below, and split in two."""
    texts = []
    for item_id, item_text in ITEMS:
        words, filler = item_text.split(), random_text(100 + item_id, 3000)
        threshold_length, midpoint = 4 + (len(words) - 4) * 4 // 5, len(words) // 2
        variants = [
            item_text,
            f'"{item_text.upper()}."',
            replace_random_words(item_text, item_id, 2),
        ]
        variants += [
            " ".join(words[:count])
            for count in (threshold_length, threshold_length - 1)
        ]
        texts += [f"{filler} {variant} {filler[::-1]}" for variant in variants]
        texts.append(" ".join([*words[:midpoint], filler, *words[midpoint:]]))
    return list(enumerate(texts))


def brute_force(rows: list[tuple], items: list[tuple]) -> set[tuple]:
    doc_shingles, item_shingles = (
        [(key, shingles(folded((text or "").encode()))) for key, text in dataset]
        for dataset in (rows, items)
    )
    counts = (
        (doc_id, item_id, len(doc & item), len(item))
        for doc_id, doc in doc_shingles
        for item_id, item in item_shingles
        if item
    )
    return {
        (*ids, overlap, size, overlap / size)
        for *ids, overlap, size in counts
        if 100 * overlap >= 80 * size
    }


@pytest.mark.parametrize("block_bytes", [10**6, 4000])
def test_finds_items_of_all_sizes_in_long_and_edge_case_documents(spark, block_bytes):
    rows = contaminated_rows() + edge_case_rows()
    items = ITEMS + EDGE_CASE_ITEMS
    expected = brute_force(rows, items)
    assert 0.8 in {row[-1] for row in expected}
    assert_same_rows(
        find_leaks(
            create_documents_df(spark, rows),
            create_benchmark_df(spark, items),
            block_bytes=block_bytes,
        ),
        expected,
    )


def test_drops_only_contaminated_rows(spark):
    contaminated_text = f"as they say, {ITEMS[4][1]}"
    docs_df = create_documents_df(
        spark,
        [
            (1, contaminated_text),
            (1, "clean"),
            (None, contaminated_text),
            (None, "clean"),
            (2, None),
            (2, None),
        ],
    )
    clean_df = decontaminate(docs_df, create_benchmark_df(spark, ITEMS))
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [(1, "clean"), (None, "clean"), (2, None), (2, None)],
    )


def test_finds_no_leaks_when_either_input_is_empty(spark):
    assert (
        find_leaks(
            create_documents_df(spark, []), create_benchmark_df(spark, ITEMS)
        ).collect()
        == []
    )
    assert (
        find_leaks(
            create_documents_df(spark, ITEMS), create_benchmark_df(spark, [])
        ).collect()
        == []
    )


def test_benchmark_leaks_match_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(
        queries.benchmark_leaks(spark, sample_dir),
        sample_dir,
        queries_sql.BENCHMARK_LEAKS,
    )
