"""Jobs that reconcile the ledger with the invoice tables by month and export the reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, split, to_date

from tallyframe.jobs.backfill import backfill, list_expected_reports, write_manifest
from tallyframe.jobs.monthly_report import compare_by_month, write_monthly_report
from tallyframe.layouts import CUSTOMER, LEGACY, SUMMARY, Layout
from tallyframe.operators.comparison import Comparison, account_totals
from tallyframe.sinks.sorted_table import write_sorted_table
from tallyframe.sinks.workbooks import export_workbooks, read_workbooks
from tallyframe.sources.books import Books
from tallyframe.storage.workspace import output_folder

# Default report date: the day the books were closed for the year ending September 2024.
CLOSING_DATE = date(2024, 11, 15)


def _read_inputs(books: Books, layout: Layout) -> list[DataFrame]:
    # Infer the schema from the files so that a missing column is reported instead of being read as nulls.
    return [
        books.spark.read.parquet(books.path(table))
        for table in ("ledger_entries", layout.table)
    ]


def monthly_comparison(books: Books, layout: Layout) -> Comparison:
    """Compare one layout's invoice table with the ledger, per billing month."""
    return compare_by_month(*_read_inputs(books, layout))


def _monthly_report(
    books: Books, layout: Layout, output_dir: str | None, run_date: date
) -> DataFrame:
    folder = output_folder(books.spark, output_dir, f"{layout.name}_report")
    return write_monthly_report(*_read_inputs(books, layout), folder, run_date).rows


def reconcile_legacy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = CLOSING_DATE,
) -> DataFrame:
    """Compare every legacy line with its month's ledger entries and write the dated report."""
    return _monthly_report(Books(spark, data_dir), LEGACY, output_dir, run_date)


def reconcile_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = CLOSING_DATE,
) -> DataFrame:
    """Compare the summary layout's account totals with each month's ledger and write the dated report."""
    return _monthly_report(Books(spark, data_dir), SUMMARY, output_dir, run_date)


def reconcile_customer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = CLOSING_DATE,
) -> DataFrame:
    """Compare the customer layout's account totals with each month's ledger and write the dated report."""
    return _monthly_report(Books(spark, data_dir), CUSTOMER, output_dir, run_date)


def sorted_account_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each summary-layout account's total across all months, sorted and numbered by account name."""
    totals = account_totals(
        Books(spark, data_dir).lines(SUMMARY), [], count("*").alias("line_count")
    )
    output_path = f"{output_folder(spark, output_dir, 'sorted_totals')}/account_totals"
    sorted_totals = write_sorted_table(totals, output_path, "account_name")
    return sorted_totals.select(
        "account_name", "sort_no", "total_quantity", "line_count"
    )


def export_report_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = CLOSING_DATE,
) -> DataFrame:
    """Export the summary-layout report as two-sheet workbooks, and return the rows read back from them."""
    comparison = monthly_comparison(Books(spark, data_dir), SUMMARY)
    rows = read_workbooks(
        spark,
        export_workbooks(
            comparison, output_folder(spark, output_dir, "workbooks"), run_date
        ),
    )
    month = to_date(split("file_name", "_")[1]).alias("billing_month")
    return rows.select("file_name", month, *rows.drop("file_name").columns)


def backfill_monthly_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a CSV report for every month and layout, and return the manifest validated against the files.

    The first pass writes only the older half so that those reports are available early. The second pass skips
    the completed reports and writes the rest.
    """
    books = Books(spark, data_dir)
    folder = output_folder(spark, output_dir, "backfill")
    entries, lines = books.ledger(), books.lines()
    reports = list_expected_reports(lines)
    backfill(entries, lines, reports, folder, max_reports=len(reports) // 2)
    backfill(entries, lines, reports, folder)
    return write_manifest(spark, reports, folder)
