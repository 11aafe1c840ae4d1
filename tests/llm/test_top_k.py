"""Tests for top-k inner product search against brute-force scoring of all pairs."""

import math
from random import Random
from unittest.mock import patch

import pytest

from tallyframe.llm import queries, queries_sql, top_k
from tallyframe.llm.top_k import quantise_vectors, top_inner_products
from tests.helpers import INF, NAN, assert_same_rows
from tests.llm.corpora import assert_matches_sql, with_clashing_columns


def search(spark, rows: list[tuple], k: int, **options):
    vectors_df = quantise_vectors(
        with_clashing_columns(
            spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        )
    )
    return top_inner_products(
        with_clashing_columns(vectors_df), vectors_df, k, **options
    )


def brute_force(rows: list[tuple], k: int) -> list[tuple]:
    vectors = {
        vec_id: [math.floor(256 * x) for x in embedding] for vec_id, embedding in rows
    }
    neighbours = []
    for query_id, query_vector in vectors.items():
        scores = [
            (-sum(map(int.__mul__, query_vector, candidate_vector)), candidate_id)
            for candidate_id, candidate_vector in vectors.items()
            if candidate_id != query_id
        ]
        neighbours += [
            (query_id, rank, candidate_id, -negated_score)
            for rank, (negated_score, candidate_id) in enumerate(
                sorted(scores)[:k], start=1
            )
        ]
    return neighbours


@pytest.mark.parametrize("largest", [0.01, 1e5])
def test_handles_sparse_and_dense_dimensions_with_ties_across_tiles(spark, largest):
    rng, densities = Random(0), [1, 0.5] + [0.04] * 20
    rows = [
        (i, [rng.uniform(-largest, largest) * (rng.random() < p) for p in densities])
        for i in range(300)
    ]
    rows += [(i, rows[0][1]) for i in range(300, 450)]
    assert_same_rows(search(spark, rows, 5, block_entries=400), brute_force(rows, 5))


def test_searches_many_query_and_candidate_blocks_in_multiple_passes(spark):
    rng = Random(1)
    rows = [(i, [rng.uniform(0.1, 1) for _ in range(4)]) for i in range(200)]
    with patch.object(
        top_k, "_search_grid", wraps=top_k._search_grid
    ) as search_grid_spy:
        assert_same_rows(
            search(spark, rows, 3, block_entries=100), brute_force(rows, 3)
        )
    assert search_grid_spy.call_count == 3


def test_ignores_invalid_vectors_and_deduplicates_ids(spark):
    valid_rows = [(1, [1.0, -0.001]), (2, [0.5]), (3, []), (4, [0.0, 2.0, 9.0])]
    invalid_rows = [(5, None), (6, [1.0, None]), (7, [NAN]), (8, [-INF]), (None, [1.0])]
    duplicate_id_rows = [(1, [1.0, -0.001]), (2, [0.25])]
    assert_same_rows(
        search(spark, valid_rows + invalid_rows + duplicate_id_rows, 5),
        brute_force(valid_rows, 5),
    )


def test_scores_are_exact_within_int64_range(spark):
    rows = [(1, [2.0**46, 1 / 256]), (2, [1.0, 1 / 256]), (3, [-1e300])]
    expected = [(1, 1, 2, 2**62 + 1), (2, 1, 1, 2**62 + 1), (3, 1, 1, -(2**63))]
    assert_same_rows(search(spark, rows, 1), expected)


def test_empty_input_returns_no_rows(spark):
    assert search(spark, [], 5).collect() == []


def test_matches_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(
        queries.nearest_embeddings(spark, sample_dir),
        sample_dir,
        queries_sql.NEAREST_EMBEDDINGS,
    )
