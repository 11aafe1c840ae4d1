"""Tests for word-window and byte-string deduplication against brute-force reference implementations."""

from hashlib import sha256
from itertools import groupby

import pytest

from tallyframe.llm import queries, queries_sql, substring_dedup
from tallyframe.llm.substring_dedup import remove_repeated_windows
from tallyframe.llm.suffix_dedup import remove_repeated_bytes
from tallyframe.session import ROWS_PER_TASK_SETTING
from tests.helpers import assert_same_rows, read_table
from tests.llm.corpora import (
    assert_matches_sql,
    create_documents_df,
    replace_random_words,
    edge_case_rows,
    place_of,
    random_text,
)


def duplicate_heavy_rows() -> list[tuple]:
    """Return rows with exact and near-duplicates, a common passage, and chance repeats from a two-word vocabulary."""
    base_text = random_text(1, 150)
    common_passage = random_text(2, 14)
    texts = (
        [base_text] * 20
        + [replace_random_words(base_text, seed, 3) for seed in range(20)]
        + ["ha " * 300, "ha " * 25, f"{base_text} {base_text}"]
    )
    texts += [
        f"{random_text(seed, 12)} {common_passage} {random_text(-seed - 500, 12)}"
        for seed in range(10, 130)
    ]
    texts += [random_text(seed, 700, vocabulary=2) for seed in range(8)]
    return [(index * 37 % 173, text) for index, text in enumerate(texts)]


def mark_repeated_windows(
    rows: list[tuple], tokenize, length: int, within_document: bool
) -> list[tuple]:
    """Return (doc_id, tokens, mask) for each row, where the mask flags tokens covered by a repeated window."""
    tokenized_rows = [
        (doc_id, tokenize((text or "").encode())) for doc_id, text in rows
    ]

    def iter_windows(doc_id, tokens):
        for start in range(len(tokens) - length + 1):
            yield start, tokens[start : start + length], (
                place_of(doc_id),
                start if within_document else 0,
            )

    first_occurrence = {}
    for row in tokenized_rows:
        for _, window, position in iter_windows(*row):
            first_occurrence[window] = min(
                first_occurrence.get(window, position), position
            )
    result = []
    for doc_id, tokens in tokenized_rows:
        mask = [False] * len(tokens)
        for start, window, position in iter_windows(doc_id, tokens):
            if first_occurrence[window] < position:
                mask[start : start + length] = [True] * length
        result.append((doc_id, tokens, mask))
    return result


def build_expected_rows(marked_rows: list[tuple], detokenize) -> list[tuple]:
    rows = []
    for doc_id, tokens, mask in marked_rows:
        removed_runs = [
            list(run)
            for is_removed, run in groupby(range(len(mask)), mask.__getitem__)
            if is_removed
        ]
        retained_text = detokenize(
            [token for token, is_removed in zip(tokens, mask) if not is_removed]
        )
        rows.append(
            (
                doc_id,
                len(mask),
                sum(mask),
                [(run[0], run[-1] + 1) for run in removed_runs],
                retained_text,
            )
        )
    return rows


def without_words(rows: list[tuple], window: int = 20) -> list[tuple]:
    marked_rows = mark_repeated_windows(
        rows, lambda text: tuple(text.split()), window, True
    )
    return build_expected_rows(marked_rows, lambda tokens: b" ".join(tokens).decode())


def without_bytes(rows: list[tuple], length: int = 50) -> list[tuple]:
    return build_expected_rows(mark_repeated_windows(rows, bytes, length, False), bytes)


def test_window_dedup_matches_hand_computed_values(spark):
    docs_df = create_documents_df(
        spark, [(2, "x a b c d y"), (1, "a b  c\nq b c d"), (3, "m m m m m")]
    )
    expected = [
        (1, 7, 0, [], "a b c q b c d"),
        (2, 6, 4, [(1, 5)], "x y"),
        (3, 5, 4, [(1, 5)], "m"),
    ]
    assert_same_rows(remove_repeated_windows(docs_df, window=3).collect(), expected)


def test_window_dedup_handles_edge_case_and_duplicate_heavy_rows(spark):
    rows = edge_case_rows() + duplicate_heavy_rows()
    assert_same_rows(
        remove_repeated_windows(create_documents_df(spark, rows)).collect(),
        without_words(rows),
    )


@pytest.mark.parametrize(
    "limits", [{}, {"SUPER_KMERS_PER_SORT": 7}, {"BUCKET_OVERLOAD": 1}]
)
def test_window_dedup_handles_minimisers_across_buckets_and_bucket_overflow(
    spark, monkeypatch, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(substring_dedup, name, value)
    result_df = remove_repeated_windows(
        create_documents_df(spark, duplicate_heavy_rows()), bucket_bytes=1000
    )
    assert_same_rows(result_df.collect(), without_words(duplicate_heavy_rows()))


def test_window_dedup_matches_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(
        queries.repeated_word_windows(spark, sample_dir),
        sample_dir,
        queries_sql.REPEATED_WORD_WINDOWS,
    )


def test_byte_dedup_matches_hand_computed_values(spark):
    docs_df = create_documents_df(
        spark, [(2, "-abcde-xyä"), (1, "abc abc cde xyö"), (3, "cdeabc")]
    )
    expected = [
        (1, 16, 0, [], "abc abc cde xyö".encode()),
        (2, 11, 8, [(1, 6), (7, 10)], b"--\xa4"),
        (3, 6, 6, [(0, 6)], b""),
    ]
    assert_same_rows(remove_repeated_bytes(docs_df, length=3).collect(), expected)


def test_byte_dedup_handles_edge_case_and_duplicate_heavy_rows(spark):
    rows = edge_case_rows() + duplicate_heavy_rows()
    assert_same_rows(
        remove_repeated_bytes(create_documents_df(spark, rows)).collect(),
        without_bytes(rows),
    )


def test_byte_dedup_handles_runs_spanning_many_buckets(spark, tiny_tasks):
    spark.conf.set(ROWS_PER_TASK_SETTING, "40")
    assert_same_rows(
        remove_repeated_bytes(
            create_documents_df(spark, duplicate_heavy_rows())
        ).collect(),
        without_bytes(duplicate_heavy_rows()),
    )


def test_byte_dedup_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_table(sample_dir, "documents")]
    expected = [
        (*id_and_counts, len(spans), sha256(retained_bytes).hexdigest())
        for *id_and_counts, spans, retained_bytes in without_bytes(rows)
    ]
    assert_same_rows(queries.repeated_byte_strings(spark, sample_dir), expected)


@pytest.mark.parametrize("operator", [remove_repeated_windows, remove_repeated_bytes])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(create_documents_df(spark, [])).collect() == []
