"""Tests for the output files of report jobs, including after failures and reruns."""

import csv
from collections import defaultdict
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, raise_error

from tallyframe.errors import MissingColumnsError, SheetTooLongError, UnknownLayoutError
from tallyframe.jobs.backfill import backfill, list_expected_reports, write_manifest
from tallyframe.jobs.monthly_report import write_monthly_report
from tallyframe.layouts import SUMMARY
from tallyframe.plans import archive, quality, reports, reports_sql
from tallyframe.sinks.reports import write_report
from tallyframe.sinks.workbooks import export_workbooks, read_workbooks
from tallyframe.sources.books import Books
from tests.helpers import (
    INF,
    assert_matches_sql,
    assert_same_rows,
    create_books,
    make_entry,
    make_line,
    month,
    collect_rows,
    list_visible_names,
)

RUN_DATE = date(2024, 3, 5)


def read_stored_column(folder: Path, column: str) -> list:
    return [
        value
        for part_file in sorted(folder.glob("part-*"))
        for value in pq.read_table(part_file)[column].to_pylist()
    ]


def get_file_mtimes(folder: Path) -> dict:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def test_report_is_dated_partitioned_by_month_and_sorted(spark, awkward_dir, tmp_path):
    reports.reconcile_summary(spark, awkward_dir, str(tmp_path), RUN_DATE)

    report_dir = tmp_path / "reconciliation_Mar_05_2024"
    assert [path.name for path in tmp_path.iterdir()] == [report_dir.name]
    assert list_visible_names(report_dir) == ["invoice_only", "matched"]
    january_df = spark.read.parquet(f"{report_dir}/matched/billing_month=2024-01-01")
    assert january_df.columns == [
        "Account Name",
        "CCD Quantity",
        "Total Quantity",
        "Difference",
    ]
    for partition in list_visible_names(report_dir / "invoice_only"):
        names = read_stored_column(
            report_dir / "invoice_only" / partition, "Account Name"
        )
        assert names and names == sorted(names)


def test_missing_required_columns_raise_before_writing(spark, awkward_dir, tmp_path):
    books = Books(spark, awkward_dir)
    invalid_ledger_df = books.ledger().drop("account_name")
    invoice_df = books.table(SUMMARY.table)
    with pytest.raises(
        UnknownLayoutError,
        match="Headers found: line_id, billing_month, Ship To, price_cents",
    ):
        write_monthly_report(
            invalid_ledger_df, invoice_df.drop("new_unit"), str(tmp_path), RUN_DATE
        )
    with pytest.raises(
        MissingColumnsError,
        match="Account Name. Headers found: entry_id, billing_month",
    ):
        write_monthly_report(invalid_ledger_df, invoice_df, str(tmp_path), RUN_DATE)
    assert list(tmp_path.iterdir()) == []


def test_failed_run_leaves_report_unchanged_and_rerun_replaces_it(spark, tmp_path):
    def build_comparison(units: int):
        books = create_books(
            spark, tmp_path / f"books{units}", invoice_summary=[make_line("A", units)]
        )
        return reports.monthly_comparison(books, SUMMARY)

    def read_stored_units() -> list:
        return collect_rows(
            spark.read.parquet(f"{report_dir}/invoice_only").select("TOTAL CCD Value")
        )

    report_dir = f"{tmp_path}/out/report"
    failing_attachments = {
        "notes": spark.range(1).select(raise_error(lit("disk full")).cast("string"))
    }
    with pytest.raises(Exception, match="disk full"):
        write_report(build_comparison(1), report_dir, attachments=failing_attachments)
    assert list_visible_names(tmp_path / "out") == []

    write_report(build_comparison(2), report_dir)
    with pytest.raises(Exception, match="disk full"):
        write_report(build_comparison(3), report_dir, attachments=failing_attachments)
    assert read_stored_units() == [(2,)]

    write_report(build_comparison(4), report_dir)
    assert read_stored_units() == [(4,)]
    assert (
        list_visible_names(tmp_path / "out") == ["report"]
        and len(list_visible_names(tmp_path / "out/_superseded")) == 1
    )


def test_totals_are_numbered_and_globally_sorted_across_files(
    spark, awkward_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.files.maxRecordsPerFile", "2")

    result_df = reports.sorted_account_totals(session, awkward_dir, str(tmp_path))

    assert_matches_sql(result_df, awkward_dir, reports_sql.SORTED_ACCOUNT_TOTALS)
    names = read_stored_column(tmp_path / "account_totals", "account_name")
    assert len(list_visible_names(tmp_path / "account_totals")) > 8 and names == sorted(
        names
    )


def test_exported_workbooks_contain_all_report_rows(spark, data_dir):
    exported_df = reports.export_report_workbooks(spark, data_dir)
    assert_matches_sql(
        exported_df.drop("file_name"), data_dir, reports_sql.EXPORTED_ROWS
    )
    assert all(
        name.endswith("_Nov_15_2024.xlsx")
        for (name,) in collect_rows(exported_df.select("file_name").distinct())
    )


def test_large_export_is_split_on_account_boundaries(spark, tmp_path):
    names = [f"Dealer {i}" for i in range(100)]
    books = create_books(
        spark,
        tmp_path / "books",
        ledger_entries=[
            make_entry(name, 1) for name in names[:50] * 2 + ["Large"] * 59
        ],
        invoice_summary=[make_line(name, 1) for name in [*names, "Large"]]
        + [make_line("Large", 1, in_month=2)],
    )
    comparison = reports.monthly_comparison(books, SUMMARY)

    export_dir = export_workbooks(
        comparison, f"{tmp_path}/out", RUN_DATE, rows_per_workbook=30, max_rows=60
    )

    rows = collect_rows(
        read_workbooks(spark, export_dir).select("file_name", "account_name")
    )
    files_by_month_account = defaultdict(set)
    for file_name, account in rows:
        files_by_month_account[file_name.split("_")[1], account].add(file_name)
    assert (
        len(rows) == comparison.rows.count() and len(list_visible_names(export_dir)) > 5
    )
    assert all(len(files) == 1 for files in files_by_month_account.values())

    with pytest.raises(SheetTooLongError, match="'Large' has 59 rows"):
        export_workbooks(
            comparison,
            f"{tmp_path}/refused",
            RUN_DATE,
            rows_per_workbook=30,
            max_rows=59,
        )
    assert list_visible_names(tmp_path / "refused") == []


def test_backfill_resumes_and_validates_output_files(spark, tmp_path):
    edge_case_names = [' a, "b" ', "two\nlines", "c\r\nd", "back\\", "#first", ""]
    books = create_books(
        spark,
        tmp_path / "books",
        ledger_entries=[make_entry(name, 3) for name in edge_case_names],
        invoice_legacy=[make_line(name, 1) for name in edge_case_names]
        + [make_line(None, None, in_month=2), make_line("A", INF, 2)],
        invoice_summary=[make_line(None, 1, in_month=3)],
    )
    entries_df = books.ledger()
    lines_df = books.lines()
    output_dir = tmp_path / "out"
    expected_reports = list_expected_reports(lines_df)

    assert (
        backfill(entries_df, lines_df, expected_reports, str(output_dir), max_reports=1)
        == expected_reports[:1]
    )
    original_mtimes = get_file_mtimes(output_dir / "legacy_Jan_31_2024")
    # Simulate the partial output of a run interrupted while writing a report.
    (output_dir / "legacy_Feb_29_2024/matched").mkdir(parents=True)
    (output_dir / "legacy_Feb_29_2024/matched/part-0.csv").write_text(
        "Account Name\nhalf"
    )
    assert (
        backfill(entries_df, lines_df, expected_reports, str(output_dir))
        == expected_reports[1:]
    )
    assert backfill(entries_df, lines_df, expected_reports, str(output_dir)) == []

    assert get_file_mtimes(output_dir / "legacy_Jan_31_2024") == original_mtimes
    with next(output_dir.glob("legacy_Jan_31_2024/matched/*.csv")).open(
        newline=""
    ) as file:
        assert sorted(
            record["Account Name"] for record in csv.DictReader(file)
        ) == sorted(edge_case_names)
    header_only_file = next(output_dir.glob("summary_Mar_31_2024/invoice_only/*.csv"))
    assert header_only_file.read_text() == "Account Name,TOTAL CCD Value\n"
    assert_same_rows(
        write_manifest(spark, expected_reports, str(output_dir)),
        [
            (month(1), "legacy", "Jan_31_2024", 6, 0, 12, 0),
            (month(2), "legacy", "Feb_29_2024", 0, 2, 0, float("inf")),
            (month(3), "summary", "Mar_31_2024", 0, 0, 0, 0),
        ],
    )

    header_only_file.with_name("part-stray.csv").write_text(
        "Account Name,TOTAL CCD Value\nStray,1.0\n"
    )
    with pytest.raises(Exception, match="summary_Mar_31_2024 do not hold"):
        write_manifest(spark, expected_reports, str(output_dir))


def test_every_line_is_either_clean_or_quarantined(spark, awkward_dir, tmp_path):
    quality.quarantine_invoice_lines(spark, awkward_dir, str(tmp_path))
    clean_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/invoice_lines/{name}")
        for name in ("clean", "quarantine")
    )
    lines_df = Books(spark, awkward_dir).lines()
    assert_same_rows(
        clean_df.select(*lines_df.columns).union(
            quarantined_df.select(*lines_df.columns)
        ),
        lines_df,
    )


def test_every_archived_sheet_is_either_compared_or_listed_as_rejected(
    spark, awkward_dir, tmp_path
):
    compared_ids = {
        row.sheet_id
        for row in archive.reconcile_sheet_archive(
            spark, awkward_dir, str(tmp_path)
        ).collect()
    }
    sheets = archive.classify_layouts(spark, awkward_dir, str(tmp_path)).collect()
    rejected_by_id = {
        row.sheet_id: row
        for row in spark.read.parquet(f"{tmp_path}/archive_report/rejected").collect()
    }
    unknown_by_id = {
        row.sheet_id: row
        for row in spark.read.parquet(f"{tmp_path}/unknown_sheets").collect()
    }

    assert not compared_ids & set(rejected_by_id)
    nonempty_legacy_ids = {
        sheet.sheet_id
        for sheet in sheets
        if sheet.layout == "legacy" and sheet.data_rows
    }
    assert nonempty_legacy_ids <= compared_ids | set(rejected_by_id)
    assert (
        set(unknown_by_id)
        == {sheet.sheet_id for sheet in sheets if sheet.layout == "unknown"}
        < set(rejected_by_id)
    )
    assert {row.reason for row in rejected_by_id.values()} == {
        "unknown_layout",
        "bad_quantity",
    }
    for row in unknown_by_id.values():
        assert (
            row.message.endswith(", ".join(row.headers_found))
            and "customer" in row.message
        )
