"""Jobs that incrementally merge late-arriving invoice lines and ledger corrections into stored tables.

A rerun with the same output directory merges only new rows. Changes to already processed rows trigger a full rebuild.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.jobs.corrections import StoredLedger, StoredReport
from tallyframe.jobs.late_lines import StoredTotals
from tallyframe.layouts import SUMMARY
from tallyframe.operators.closing import is_late
from tallyframe.operators.comparison import account_totals
from tallyframe.operators.entry_history import get_latest_corrections
from tallyframe.sources.books import Books
from tallyframe.storage.intake import split_into_increments
from tallyframe.storage.workspace import state_folder


def merge_late_invoice_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the summary-layout totals as of each month-end close, then merge in the late-arriving lines."""
    lines = _summary_lines(Books(spark, data_dir))
    state_dir = state_folder(spark, output_dir, "late_lines")
    totals = StoredTotals(spark, f"{state_dir}/account_totals")
    for increment in split_into_increments(state_dir, [lines]):
        totals.close(
            f"on-time-{increment.number}", increment.of(lines).where(~is_late())
        )
        totals.merge(f"late-{increment.number}", increment.of(lines).where(is_late()))
    return totals.read()


def merge_ledger_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ledger and merge the `add`, `replace` and `void` corrections into it."""
    books = Books(spark, data_dir)
    state_dir = state_folder(spark, output_dir, "corrected_ledger")
    entries = books.ledger()
    corrections = books.table("ledger_corrections")
    ledger = StoredLedger(spark, state_dir)
    for increment in split_into_increments(state_dir, [entries, corrections]):
        ledger.load(f"entries-{increment.number}", increment.of(entries))
        ledger.merge(f"corrections-{increment.number}", increment.of(corrections))
    return ledger.read()


def refresh_after_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the summary-layout report, refresh it with the latest corrections, and return the changed rows."""
    books = Books(spark, data_dir)
    state_dir = state_folder(spark, output_dir, "refreshed_report")
    entries = books.ledger()
    lines = _summary_lines(books)
    corrections = books.table("ledger_corrections")
    # `refresh` detects new corrections itself. Any other input change requires a full rebuild of the report.
    split_into_increments(state_dir, [corrections], fixed=[entries, lines])
    report = StoredReport(spark, f"{state_dir}/report")
    report.load(entries, account_totals(lines, ["billing_month"]))
    report.refresh(get_latest_corrections(corrections))
    return report.changes_since_load()


def _summary_lines(books: Books) -> DataFrame:
    return books.lines(SUMMARY).select(
        "billing_month", "account_name", "quantity", "received_at"
    )
