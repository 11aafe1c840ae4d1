"""Tests for the history, archive and alias jobs against small, manually calculated cases."""

import pytest

from tallyframe.plans import archive, history, names, uploads
from tests.helpers import (
    assert_same_rows,
    make_entry,
    timestamp_at_day,
    make_line,
    month,
    make_review,
    write_books,
)

# The January 2024 period closes at the start of 6 February.
JANUARY_CLOSE = timestamp_at_day(36)


def test_close_restatements(spark, tmp_path):
    late = {"received_at": JANUARY_CLOSE}
    on_time = {"received_at": timestamp_at_day(35.999)}
    books_dir = write_books(
        tmp_path,
        ledger_entries=[
            make_entry("billed late", 5),
            make_entry("booked late", 3, **late),
            make_entry("cancels out", 2),
        ],
        invoice_legacy=[
            make_line("billed late", 4, **on_time),
            make_line("booked late", 3),
            make_line("cancels out", 2),
        ],
        invoice_summary=[
            make_line("billed late", 3, **late),
            *(make_line("cancels out", units, **late) for units in (1, -1)),
        ],
    )
    result = history.close_restatements(spark, books_dir)
    metrics_df = result.select(
        "account_name", "closed_difference", "difference", "late_entries", "late_lines"
    )
    assert_same_rows(
        metrics_df, [("billed late", 1, -2, 0, 1), ("booked late", -3, 0, 1, 0)]
    )
    expected_statuses = [("underbilled", "overbilled"), ("invoice_only", "balanced")]
    assert_same_rows(result.select("closed_status", "status"), expected_statuses)


def test_arrival_completeness(spark, tmp_path):
    entries = [
        make_entry("A", 1, received_at=timestamp_at_day(day))
        for day in (3, 30.9, 31, 40.5)
    ]
    books_dir = write_books(
        tmp_path,
        ledger_entries=entries,
        invoice_customer=[make_line(None, 1, received_at=timestamp_at_day(32))],
    )
    expected = [
        ("ledger", 0, 2, 0.5),
        ("ledger", 1, 1, 0.75),
        ("ledger", 10, 1, 1.0),
        ("customer", 2, 1, 1.0),
    ]
    assert_same_rows(
        history.arrival_completeness(spark, books_dir),
        [(month(1), *row) for row in expected],
    )


def test_open_balance_aging(spark, tmp_path):
    differences = {
        "settled": [2, -2, 0],
        "reopened": [1, -1, 4],
        "changed sides": [3, 0, -5],
        "old": [-1, 0, 0],
    }
    rows = [
        (name, month_no, units)
        for name, monthly_diffs in differences.items()
        for month_no, units in enumerate(monthly_diffs, 1)
    ]
    books_dir = write_books(
        tmp_path,
        ledger_entries=[
            make_entry(name, 10 + units, month_no) for name, month_no, units in rows
        ],
        invoice_summary=[make_line(name, 10, month_no) for name, month_no, _ in rows],
    )
    expected = [(month(1), "overbilled", 2, 3, 2), (month(3), "underbilled", 1, 4, 4)]
    assert_same_rows(history.open_balance_aging(spark, books_dir), expected)


def test_layout_migrations(spark, tmp_path):
    books_dir = write_books(
        tmp_path,
        invoice_legacy=[
            make_line("A", 1, 1),
            make_line("A", 1, 2),
            make_line("A", 1, 3),
            make_line("stays", 1, 1),
            make_line("stays", 1, 9),
        ],
        invoice_summary=[make_line("A", 1, 3), make_line(None, 1, 3)],
        invoice_customer=[make_line("A", 1, 7), make_line(None, 1, 7)],
    )
    mixed_layouts = "legacy+summary"
    expected = [
        ("A", month(3), mixed_layouts, month(2), "legacy"),
        ("A", month(7), "customer", month(3), mixed_layouts),
    ]
    assert_same_rows(history.layout_migrations(spark, books_dir), expected)


def test_ledger_entry_history(spark, tmp_path):
    changes = [
        ("replace", 6, 10),
        ("replace", 7, 10),
        ("hold", 99, 15),
        ("void", None, 20),
        ("add", 8, 30),
    ]
    corrections = [
        make_entry(
            "A", units, entry_id=1, change_kind=kind, changed_at=timestamp_at_day(day)
        )
        for kind, units, day in changes
    ]
    books_dir = write_books(
        tmp_path,
        ledger_entries=[make_entry("A", 5), make_entry("B", 1)],
        ledger_corrections=corrections,
    )
    versions_df = history.ledger_entry_history(spark, books_dir)
    assert_same_rows(
        versions_df.select(
            "entry_id", "ccd_quantity", "correction_id", "valid_from", "valid_to"
        ),
        [
            (1, 5, None, None, timestamp_at_day(10)),
            (1, 7, 2, timestamp_at_day(10), timestamp_at_day(20)),
            (1, 8, 5, timestamp_at_day(30), None),
            (2, 1, None, None, None),
        ],
    )


def write_sheet_archive(folder, *sheets: tuple[str, int, list]) -> str:
    """Write archive tables from (path, month, rows) tuples. Sheet IDs start at 1 and arrival times follow input order."""
    return write_books(
        folder,
        invoice_sheets=[
            {
                "file_path": path,
                "billing_month": month(month_no),
                "received_at": timestamp_at_day(day),
            }
            for day, (path, month_no, _) in enumerate(sheets)
        ],
        sheet_rows=[
            {"sheet_id": sheet_id, "row_no": row_no, "cells": cells}
            for sheet_id, (*_, rows) in enumerate(sheets, start=1)
            for row_no, cells in enumerate(rows)
        ],
    )


@pytest.fixture(scope="module")
def rejected_sheets(tmp_path_factory) -> str:
    return write_sheet_archive(
        tmp_path_factory.mktemp("archive"),
        ("sound", 1, [["Ship To", "New Unit"], ["A", "1"]]),
        ("misspelt", 1, [["SHIPPED", "ship-to dealer"], ["2.5", "B"], ["N/A"]]),
        ("titled", 1, [["March invoice"], [], ["Ship To", "New Unit"], ["C", "4 ea"]]),
        ("foreign", 1, [["Kunde", "Menge"], ["Ship To", "7"]]),
        ("empty", 1, []),
    )


def test_header_near_misses(spark, rejected_sheets):
    near_misses = [(2, "spelling", 0, "legacy"), (3, "rows_above_header", 2, "summary")]
    unrecognised = [(sheet_id, "unrecognised", None, None) for sheet_id in (4, 5)]
    assert_same_rows(
        archive.header_near_misses(spark, rejected_sheets), near_misses + unrecognised
    )


def test_salvage_rejected_sheets(spark, rejected_sheets):
    expected = [(2, 1, "legacy", "B", "2.5", 2.5), (2, 2, "legacy", None, None, None)]
    expected += [(3, 3, "summary", "C", "4 ea", None)]
    assert_same_rows(archive.salvage_rejected_sheets(spark, rejected_sheets), expected)


def test_header_drift(spark, tmp_path):
    books_dir = write_sheet_archive(
        tmp_path,
        ("a", 1, [["Ship To", "New Unit", "Note", "Note ", " ", None]]),
        ("b", 4, [["Ship To", "New\nUnit"]]),
        ("c", 4, [["Ship To", "New Unit"]]),
        ("d", 2, [["Note"]]),
    )
    expected = [
        ("summary", "Ship To", 3, 1, month(1), month(4), 2),
        ("summary", "New Unit", 3, 2, month(1), month(4), 2),
        ("summary", "Note", 1, 2, month(1), month(1), 1),
        ("unknown", "Note", 1, 1, month(2), month(2), 1),
    ]
    assert_same_rows(archive.header_drift(spark, books_dir), expected)


def test_footer_total_check(spark, tmp_path):
    header = ["Ship To", "New Unit"]
    books_dir = write_sheet_archive(
        tmp_path,
        (
            "right",
            1,
            [header, ["A", "0.1"], ["Total", "9"], [None, "0.2"], ["Total", "0.3"]],
        ),
        (
            "short",
            1,
            [header, ["A", "2"], ["B", "1,200"], ["total", "1"], ["Total", "1203"]],
        ),
        ("blank", 1, [header, ["Total"]]),
        ("without", 1, [header, ["A", "2"]]),
    )
    expected = [
        (1, 4, 0.3, 0.3, 0, 0, True),
        (2, 4, 1203, 3, 1, 1200, False),
        (3, 1, None, 0, 0, None, False),
    ]
    assert_same_rows(archive.footer_total_check(spark, books_dir), expected)


def test_reissued_sheet_diff(spark, tmp_path):
    books_dir = write_sheet_archive(
        tmp_path,
        (
            "x",
            1,
            [
                ["Ship To", "New Unit"],
                ["same", "1"],
                ["same", "2"],
                ["changed", "5"],
                ["gone", "pending"],
            ],
        ),
        ("x", 1, [["no layout"], ["same", "9"]]),
        ("other", 1, [["Ship To", "New Unit"], ["same", "7"]]),
        (
            "x",
            1,
            [
                ["Shipped", "Ship To Dealer"],
                ["3", "same"],
                ["4", "changed"],
                ["6", "new"],
                ["8", None],
            ],
        ),
    )
    expected = [
        (4, "changed", 1, "changed", 5, 4),
        (4, "gone", 1, "removed", 0, None),
        (4, "new", 1, "added", None, 6),
    ]
    assert_same_rows(archive.reissued_sheet_diff(spark, books_dir), expected)


def test_reconcile_reviewed_aliases(spark, tmp_path):
    books_dir = write_books(
        tmp_path,
        ledger_entries=[make_entry("Alder", 10), make_entry("Birch", 2)],
        invoice_summary=[
            *(
                make_line("Alder", 3),
                make_line("Aldr", 4),
                make_line("Aldr", 1),
                make_line("Aldr", 6, in_month=2),
            ),
            *(make_line("Birch", 2), make_line("Elder", 8)),
        ],
        name_reviews=[
            *(
                make_review("Aldr", "Birch", True, day=1),
                make_review("Aldr", "Alder", True, day=2),
            ),
            *(
                make_review("Aldr", "Alder", None, day=3),
                make_review("Birch", "Alder", True),
            ),
            *(
                make_review("Elder", "Alder", True, day=1),
                make_review("Elder", "Alder", False, day=2),
            ),
        ],
    )
    expected = [
        (month(1), "Alder", 10, 8, 2, 2),
        (month(1), "Birch", 2, 2, 0, 0),
        (month(1), "Elder", None, 8, None, 0),
        (month(2), "Aldr", None, 6, None, 0),
    ]
    assert_same_rows(names.reconcile_reviewed_aliases(spark, books_dir), expected)


def test_duplicate_uploads(spark, tmp_path):
    files = [
        (b"x", "a", 5),
        (b"x", "b", 2),
        (b"x", "b", 2),
        (b"x ", "b", 9),
        (b"", "c", 1),
    ]
    rows = [
        {"content": content, "file_path": path, "uploaded_at": timestamp_at_day(day)}
        for content, path, day in files
    ]
    books_dir = write_books(
        tmp_path, ledger_files=rows, invoice_workbooks=[rows[0], rows[4], rows[4]]
    )
    expected = [
        ("ledger", 1, 2, False, 3),
        ("ledger", 3, 2, True, 3),
        ("invoice", 3, 2, True, 2),
    ]
    assert_same_rows(uploads.duplicate_uploads(spark, books_dir), expected)
