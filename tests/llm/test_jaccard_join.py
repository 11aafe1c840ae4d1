"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from itertools import combinations

import pytest

from tallyframe.llm import queries, queries_sql
from tallyframe.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from tallyframe.session import ROWS_PER_TASK_SETTING
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    assert_matches_sql,
    create_documents_df,
    replace_random_words,
    edge_case_rows,
    place_of,
    random_text,
    shingles,
)


def families() -> list[tuple]:
    """Return near-duplicates above, below and exactly at the threshold, plus a chain of overlapping texts."""
    base_text = random_text(1, 140)
    chain_words = random_text(2, 400).split()
    boundary_words = random_text(3, 104).split()
    texts = [base_text] * 10 + [
        replace_random_words(base_text, seed, 1 + seed % 4) for seed in range(60)
    ]
    texts += [" ".join(chain_words[start : start + 150]) for start in range(0, 200, 7)]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:84]),
        " ".join(boundary_words[21:]),
        base_text.upper(),
    ]
    texts += ["One two", "one  TWO", "one two three", "École un", "école un"]
    texts += [
        f"{random_text(4, 90)} {random_text(seed, 10 + seed % 3)}"
        for seed in range(100, 112)
    ]
    return [(index * 37 % 127, text) for index, text in enumerate(texts)]


def brute_force_similar_pairs(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [shingles((text or "").encode().lower()) for _, text in rows]
    pairs = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(range(len(rows)), 2)
    )
    pair_sizes = (
        (a, b, overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        for a, b, overlap in pairs
        if overlap
    )
    return [
        (a, b, overlap / union_size)
        for a, b, overlap, union_size in pair_sizes
        if 100 * overlap >= 80 * union_size
    ]


def groups_of(rows: list[tuple]) -> list[tuple]:
    labels = list(range(len(rows)))
    for a, b, _ in brute_force_similar_pairs(rows):
        labels = [labels[a] if label == labels[b] else label for label in labels]
    min_id_by_label = {
        label: min(
            (row[0] for row, row_label in zip(rows, labels) if row_label == label),
            key=place_of,
        )
        for label in labels
    }
    sizes = (len(shingles((text or "").encode().lower())) for _, text in rows)
    min_id_by_text = {
        text or "": doc_id
        for doc_id, text in sorted(rows, key=lambda row: -place_of(row[0]))
    }
    return [
        (doc_id, size, min_id_by_label[label], min_id_by_text[text or ""])
        for (doc_id, text), size, label in zip(rows, sizes, labels)
    ]


@pytest.fixture
def small_blocks(spark, tiny_tasks):
    spark.conf.set(ROWS_PER_TASK_SETTING, "700")


def test_groups_match_brute_force_on_edge_cases_and_near_duplicates(spark):
    rows = edge_case_rows() + families()
    assert_same_rows(
        near_duplicate_groups(create_documents_df(spark, rows)), groups_of(rows)
    )


def test_groups_match_brute_force_when_cells_are_split_into_blocks(spark, small_blocks):
    assert_same_rows(
        near_duplicate_groups(create_documents_df(spark, families())),
        groups_of(families()),
    )


def test_links_pair_found_only_in_skewed_cell_when_neither_matches_hub(
    spark, small_blocks
):
    # With unigram shingles, both documents in a pair share their rarest words with a hub that neither is similar to.
    rows = []
    for group in range(12):
        rare, left, right = (
            " ".join(f"{prefix}{group}x{n}" for n in range(40))
            for prefix in ("rare", "left", "right")
        )
        texts = [
            f"{rare} {left}",
            f"{rare} {right} one{group}",
            f"{rare} {right} two{group}",
        ]
        texts += [
            f"{left} {right} {random_text(10 * group + index, 80, vocabulary=10**9)}"
            for index in range(6)
        ]
        rows += enumerate(texts, start=len(rows))
    groups_df = near_duplicate_groups(create_documents_df(spark, rows), width=1).select(
        "doc_id", "component_id"
    )
    assert_same_rows(
        groups_df, [(doc_id, doc_id - (doc_id % 9 == 2)) for doc_id, _ in rows]
    )


def test_finds_all_similar_pairs_between_distinct_texts(spark, small_blocks):
    distinct_rows = sorted(
        (doc_id, text)
        for text, doc_id in {text: i for i, text in sorted(families())[::-1]}.items()
    )
    expected = [
        (distinct_rows[a][0], distinct_rows[b][0], similarity)
        for a, b, similarity in brute_force_similar_pairs(distinct_rows)
    ]
    assert 0.8 in {similarity for *_, similarity in expected}
    assert_same_rows(
        find_similar_pairs(create_documents_df(spark, families())), expected
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(1, 200)
    docs_df = create_documents_df(
        spark,
        [
            (5, text),
            *[(3, replace_random_words(text, 1, 1))] * 2,
            (8, None),
            (9, ""),
            (None, "a"),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "place"),
        [(3, "mine"), (8, "mine"), (9, "mine"), (None, "mine")],
    )


def test_groups_match_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, sample_dir),
        sample_dir,
        queries_sql.NEAR_DUPLICATES,
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []
