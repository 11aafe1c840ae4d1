"""Tests that approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from random import Random

from pyspark.sql.functions import col

from tallyframe.layouts import LEGACY
from tallyframe.operators import sketches
from tallyframe.plans import estimates
from tallyframe.plans.common_sql import BALANCES_CTES, BOOKS_CTES, REPORT_CTES
from tests.helpers import (
    INF,
    create_books,
    make_entry,
    make_line,
    month,
    collect_rows,
    run_sql,
)


def test_estimates_distinct_accounts_from_stored_sketches(spark, data_dir, tmp_path):
    balances = run_sql(
        data_dir, f"WITH {BALANCES_CTES} SELECT * FROM balances"
    ).to_pylist()
    all_months = {row["billing_month"] for row in balances}

    def assert_close(estimated_counts: tuple, months: set) -> None:
        for estimate, count_columns in zip(
            estimated_counts,
            [["entry_count"], ["line_count"], ["entry_count", "line_count"]],
        ):
            rows = [
                row
                for row in balances
                if row["billing_month"] in months
                and any(row[column] for column in count_columns)
            ]
            exact = len({row["account_name"] for row in rows})
            assert abs(estimate - exact) <= 0.02 * exact

    result = {
        row[0]: row[1:]
        for row in collect_rows(
            estimates.approx_account_coverage(spark, data_dir, str(tmp_path))
        )
    }
    assert set(result) == all_months | {None}
    for billing_month, estimated_counts in result.items():
        assert_close(estimated_counts, {billing_month} if billing_month else all_months)

    quarter = {month(1), month(2), month(3)}
    sketches_df = spark.read.parquet(f"{tmp_path}/account_sketches").where(
        col("billing_month").isin(quarter)
    )
    assert_close(
        sketches.estimate_coverage(sketches_df)
        .where(col("billing_month").isNull())
        .first()[1:],
        quarter,
    )


def test_account_count_is_zero_for_empty_or_all_null_source(spark, tmp_path):
    books = create_books(
        spark,
        tmp_path,
        ledger_entries=[make_entry("", 1), make_entry(None, 1, in_month=2)],
    )
    result = set(collect_rows(estimates.approx_account_coverage(spark, books.folder)))
    assert result == {(month(1), 1, 0, 1), (month(2), 0, 0, 0), (None, 1, 0, 1)}


def assert_quantiles(quantiles_df, data_dir: str, rank_error: float) -> None:
    query = f"WITH {REPORT_CTES} SELECT billing_month, difference FROM report WHERE layout = 'legacy' ORDER BY 2"
    differences_by_month = defaultdict(list)
    for billing_month, difference in collect_rows(run_sql(data_dir, query)):
        if difference is not None:
            differences_by_month[billing_month].append(difference)
    rows = collect_rows(quantiles_df)
    assert Counter(row[0] for row in rows) == dict.fromkeys(differences_by_month, 7)
    for billing_month, percentile, pair_count, difference in rows:
        values = differences_by_month[billing_month]
        assert pair_count == len(values) and difference in values
        assert bisect_left(values, difference) <= (percentile / 100 + rank_error) * len(
            values
        )
        assert bisect_right(values, difference) >= (
            percentile / 100 - rank_error
        ) * len(values)


def test_difference_quantiles_are_within_rank_error(spark, data_dir):
    assert_quantiles(
        estimates.approx_difference_quantiles(spark, data_dir), data_dir, 0.004
    )


def test_quantiles_for_account_with_high_cardinality_quantities(spark, tmp_path):
    rng = Random(3)
    booked, billed = (
        [rng.gauss(0, 9) for _ in range(300)] + [1.0] * 90 + [INF, -INF] * 4
        for _ in range(2)
    )
    books = create_books(
        spark,
        tmp_path,
        ledger_entries=[make_entry(None, units) for units in booked]
        + [make_entry("A", 1)],
        invoice_legacy=[make_line(None, units) for units in billed]
        + [make_line("A", 2)],
    )
    quantiles_df = sketches.difference_quantiles(
        books.ledger(), books.lines(LEGACY), rank_error=0.04
    )
    assert_quantiles(quantiles_df, books.folder, 0.04)


def test_heavy_hitters_with_more_accounts_than_counters(spark, large_dir):
    query = f"""
        WITH {BOOKS_CTES} SELECT layout, account_name, count(*) AS n, (sum(n) OVER (PARTITION BY layout))::BIGINT
        FROM lines WHERE account_name IS NOT NULL GROUP BY 1, 2
    """
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.approx_heavy_accounts(spark, large_dir))
    }
    assert heavy_hitters
    for layout, name, line_count, total in collect_rows(run_sql(large_dir, query)):
        if (layout, name) in heavy_hitters:
            estimate, named_lines = heavy_hitters[layout, name]
            assert (
                named_lines == total
                and line_count >= 0.0015 * total
                and 0 <= line_count - estimate <= 0.0005 * total
            )
        else:
            assert line_count < 0.002 * total


def test_bloom_prescreen_returns_only_unbooked_accounts_with_high_recall(
    spark, data_dir, tmp_path
):
    query = f"""
        WITH {BALANCES_CTES} SELECT billing_month, account_name, line_count, billed FROM balances WHERE entry_count = 0
    """
    unbooked = set(collect_rows(run_sql(data_dir, query)))
    reported = collect_rows(
        estimates.prescreen_invoice_only(spark, data_dir, str(tmp_path))
    )
    assert set(reported) <= unbooked and 0.99 * len(unbooked) <= len(reported) == len(
        set(reported)
    )
    assert {
        dtype for _, dtype in spark.read.parquet(f"{tmp_path}/ledger_filter").dtypes
    } == {"bigint"}
