"""Tests for FIFO allocation of invoice lines to ledger entries against hand-computed results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tallyframe.plans.balances import allocate_lines_to_entries
from tallyframe.session import ROWS_PER_TASK_SETTING
from tests.helpers import INF, assert_same_rows, make_entry, make_line, write_books


def run_allocation(spark, output_dir, booked: list, billed: list):
    """Return (line ID, entry ID, units) allocations for a single account. IDs start at 1 and follow input order."""
    entries = [make_entry("A", units) for units in booked]
    lines = [make_line("A", units) for units in billed]
    data_dir = write_books(output_dir, ledger_entries=entries, invoice_summary=lines)
    return allocate_lines_to_entries(spark, data_dir).drop("account_name")


def test_splits_lines_and_entries_and_leaves_remainder_unallocated(spark, tmp_path):
    result_df = run_allocation(
        spark,
        tmp_path,
        booked=[0.1, 0.2, -5, INF, 4],
        billed=[0.3, 1e-9, "pending", 3, 2, 1],
    )
    assert_same_rows(
        result_df,
        [(1, 1, 0.1), (1, 2, 0.2), (4, 5, 3), (5, 5, 1), (5, None, 1), (6, None, 1)],
    )


def test_preserves_six_decimal_precision_after_large_quantity(spark, tmp_path):
    result_df = run_allocation(
        spark, tmp_path, booked=[1e20, 0.000001], billed=[1e20, 0.000003]
    )
    assert_same_rows(result_df, [(1, 1, 1e20), (2, 2, 0.000001), (2, None, 0.000002)])


def test_allocates_extreme_line_quantity_without_affecting_other_lines(
    spark, tmp_path, either_path
):
    entries = [make_entry("A", 1.5), make_entry("B", 0.3)]
    lines = [
        make_line("A", 1),
        make_line("A", "1e32"),
        make_line("A", 0.1),
        make_line("B", 0.4),
    ]
    result_df = allocate_lines_to_entries(
        spark, write_books(tmp_path, ledger_entries=entries, invoice_summary=lines)
    )
    expected = [
        (1, 1, 1),
        (2, 1, 0.5),
        (2, None, 1e32),
        (3, None, 0.1),
        (4, 2, 0.3),
        (4, None, 0.1),
    ]
    assert_same_rows(result_df.drop("account_name"), expected)


@pytest.mark.parametrize(
    ("billed", "rows"),
    [
        ([0.000001, 7], [(1, 1, 0.000001), (2, 1, 7)]),
        ([2, 1e299, 1e308], [(1, 1, 2), (2, 1, 1e299), (3, 1, 9e299)]),
    ],
    ids=["alone", "with absurd lines"],
)
def test_allocates_lines_up_to_extreme_entry_quantity(spark, tmp_path, billed, rows):
    assert_same_rows(
        run_allocation(spark, tmp_path, booked=[1e300], billed=billed).dropna(), rows
    )


@pytest.mark.parametrize("accounts", [500, 2000])
def test_partition_size_stays_bounded_as_account_count_grows(spark, tmp_path, accounts):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "200")
    entries = [make_entry(f"A{index}", 3) for index in range(accounts)]
    lines = [make_line(f"A{index}", 5) for index in range(accounts)]

    result_df = allocate_lines_to_entries(
        session, write_books(tmp_path, ledger_entries=entries, invoice_summary=lines)
    )

    expected = [
        row for key in range(1, accounts + 1) for row in [(key, key, 3), (key, None, 2)]
    ]
    assert_same_rows(result_df.drop("account_name"), expected)
    assert (
        result_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        <= 200
    )
