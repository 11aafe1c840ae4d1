"""Tests for attributing reconciliation differences to their causes."""

import pytest

from tallyframe.operators.causes import CAUSES
from tallyframe.plans.balances import attribute_difference_causes
from tallyframe.plans.common_sql import BALANCES_CTES
from tests.helpers import (
    assert_same_rows,
    make_entry,
    timestamp_at_day,
    make_line,
    make_review,
    run_sql,
    write_books,
)

BREAKDOWN_COLUMNS = [*CAUSES, "unexplained"]


def test_detects_each_cause(spark, tmp_path):
    books_dir = write_books(
        tmp_path,
        ledger_entries=[
            *(
                make_entry(name, 5)
                for name in [
                    "copied",
                    "rebilled",
                    "typed",
                    "late",
                    "Birch Auto",
                    "short",
                    "fine",
                ]
            ),
            *[make_entry("keyed twice", 5), make_entry("split", 5)] * 2,
        ],
        invoice_summary=[
            *[make_line("copied", 5, line_id=100)] * 2,
            *[make_line("rebilled", 5, shipment_ref="S1")] * 2,
            make_line("typed", "5 ea"),
            make_line("late", 5, in_month=2, shipped_at=timestamp_at_day(30)),
            make_line("BIRCH AUTO.", 2),
            make_line("B. A. Holdings", 3),
            make_line("short", 4),
            make_line("fine", 5),
            make_line("keyed twice", 5),
            make_line("split", 10),
        ],
        name_reviews=[make_review("B. A. Holdings", "Birch Auto", True)],
    )
    rows = attribute_difference_causes(spark, books_dir).collect()

    assert {
        (row.account_name, row.billing_month.month): (row.main_cause, row.difference)
        for row in rows
    } == {
        ("copied", 1): ("repeated_lines", -5),
        ("rebilled", 1): ("repeated_lines", -5),
        ("typed", 1): ("unreadable_quantities", 5),
        ("late", 1): ("late_billing", 5),
        ("late", 2): ("late_billing", -5),
        ("Birch Auto", 1): ("misspelt_names", 5),
        ("BIRCH AUTO.", 1): ("misspelt_names", -2),
        ("B. A. Holdings", 1): ("misspelt_names", -3),
        ("keyed twice", 1): ("double_entries", 5),
        ("short", 1): ("unexplained", 1),
    }
    assert all(row[row.main_cause] == row.difference for row in rows)


def test_typo_attribution_requires_unique_match_not_rejected_in_review(spark, tmp_path):
    ledger_names = [
        "Alder Motors",
        "Birch Auto East",
        "Birch Auto West",
        "Cedar Cars",
        "Elm",
    ]
    invoice_names = ["Adler Motors", "Birch Auto Wast", "Cedar Carts", "Elk"]
    books_dir = write_books(
        tmp_path,
        ledger_entries=[make_entry(name, 5) for name in ledger_names],
        invoice_summary=[make_line(name, 5) for name in invoice_names],
        name_reviews=[make_review("Cedar Carts", "Cedar Cars", False)],
    )
    misspelt_df = attribute_difference_causes(spark, books_dir).where(
        "misspelt_names <> 0"
    )
    assert_same_rows(
        misspelt_df.select("account_name", "misspelt_names"),
        [("Alder Motors", 5), ("Adler Motors", -5)],
    )


def test_cause_breakdown_sums_to_difference(spark, data_dir):
    result = attribute_difference_causes(spark, data_dir)
    columns = ["billing_month", "account_name", "booked", "billed", "difference"]
    query = f"WITH {BALANCES_CTES} SELECT {', '.join(columns)} FROM balances WHERE difference <> 0"
    assert_same_rows(
        result.where("difference <> 0").select(*columns), run_sql(data_dir, query)
    )

    result_pdf = result.toPandas()
    assert result_pdf[BREAKDOWN_COLUMNS].sum(axis=1).tolist() == pytest.approx(
        result_pdf.difference.tolist(), abs=1e-5
    )
    assert result_pdf[
        ["late_billing", "misspelt_names"]
    ].sum().tolist() == pytest.approx([0, 0], abs=1e-5)
