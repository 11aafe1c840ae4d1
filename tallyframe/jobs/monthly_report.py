"""Build the dated monthly report of matched and invoice-only accounts from a ledger table and an invoice table."""

from datetime import date

from pyspark.sql import DataFrame

from tallyframe.layouts import LAYOUTS, LEDGER_HEADERS, column_name
from tallyframe.operators.comparison import Comparison, reconcile
from tallyframe.sinks.reports import report_folder, write_report

KNOWN_HEADERS = [
    *LEDGER_HEADERS,
    *(header for layout in LAYOUTS for header in layout.headers),
]


def compare_by_month(ledger: DataFrame, invoice: DataFrame) -> Comparison:
    """Reconcile each `billing_month` separately. Accepts both header-style (`Ship To`) and snake_case column names."""
    return reconcile(
        _rename_to_headers(ledger), _rename_to_headers(invoice), by=["billing_month"]
    )


def _rename_to_headers(df: DataFrame) -> DataFrame:
    headers_by_column = {column_name(header): header for header in KNOWN_HEADERS}
    return df.toDF(*(headers_by_column.get(column, column) for column in df.columns))


def write_monthly_report(
    ledger: DataFrame, invoice: DataFrame, output_dir: str, run_date: date
) -> Comparison:
    """Write the `compare_by_month` result to the `run_date` folder, partitioned by month, and return the stored report.

    The invoice layout is validated before the ledger columns; on failure, an `InputError` lists the columns found.
    A failed run leaves no partial report, and a rerun for the same date overwrites the previous report.
    """
    return write_report(
        compare_by_month(ledger, invoice), report_folder(output_dir, run_date)
    )
