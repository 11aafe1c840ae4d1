"""Streaming jobs that replay historical data and return a snapshot of their output table."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.layouts import CUSTOMER, LAYOUTS, LEGACY, SUMMARY
from tallyframe.sinks.files import upload_file_name, upload_id
from tallyframe.sources.books import Books
from tallyframe.storage.workspace import state_folder
from tallyframe.streaming.daily_shipments import DailyShipments
from tallyframe.streaming.line_matching import LineMatching
from tallyframe.streaming.live_report import LiveReport
from tallyframe.streaming.overbilling_alerts import OverbillingAlerts
from tallyframe.streaming.replay import Replay
from tallyframe.streaming.unbooked_alerts import UnbookedAlerts
from tallyframe.streaming.workbook_inbox import WorkbookInbox


def stream_workbook_inbox(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Watch a folder for new workbooks and append their comparable rows to an invoice table."""
    job = WorkbookInbox(spark, state_folder(spark, output_dir, "workbook_inbox"))
    replay = Replay(spark, job.folder)
    workbooks = Books(spark, data_dir).table("invoice_workbooks")
    inbox = replay.files(
        "workbooks",
        workbooks.withColumn("file_name", upload_file_name("workbook_id", "xlsx")),
    )
    replay.run(job.writer(inbox))
    job.sweep(inbox)
    rows = job.invoice_rows.read()
    return rows.select(
        upload_id("file_path").alias("workbook_id"),
        "layout",
        "account_name",
        "total_quantity",
    )


def stream_summary_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the matched and invoice-only report from a stream of summary-layout lines."""
    job = LiveReport(spark, state_folder(spark, output_dir, "live_report"))
    books = Books(spark, data_dir)
    replay = Replay(spark, job.folder)
    streams = replay.tables(books, SUMMARY.table, fixed=["ledger_entries"])
    replay.run(job.writer(books.ledger(), streams.lines(SUMMARY)))
    return job.report.read()


def stream_legacy_matching(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match streams of ledger entries and legacy lines, regardless of which side arrives first."""
    job = LineMatching(spark, state_folder(spark, output_dir, "line_matching"))
    replay = Replay(spark, job.folder)
    streams = replay.tables(Books(spark, data_dir), "ledger_entries", LEGACY.table)
    replay.run(job.writer(streams.ledger(), streams.lines(LEGACY)))
    return job.pairs.read()


def stream_invoice_only_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert when a customer-layout account is still unbooked 30 days after its first line arrived."""
    job = UnbookedAlerts(spark, state_folder(spark, output_dir, "unbooked_alerts"))
    replay = Replay(spark, job.folder)
    tables = ["ledger_entries", CUSTOMER.table]
    # Closing the job emits alerts that a later entry would have prevented, so a closed job cannot accept more rows.
    streams = replay.tables(Books(spark, data_dir), *tables, fixed=tables)
    replay.run(job.writer(streams.ledger(), streams.lines(CUSTOMER)))
    job.close()
    return job.alerts.read()


def stream_overbilling_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert on the first summary-layout line where an account's monthly running total exceeds its booked quantity."""
    job = OverbillingAlerts(
        spark, state_folder(spark, output_dir, "overbilling_alerts")
    )
    books = Books(spark, data_dir)
    replay = Replay(spark, job.folder)
    streams = replay.tables(books, SUMMARY.table, fixed=["ledger_entries"])
    replay.run(job.writer(books.ledger(), streams.lines(SUMMARY)))
    return job.alerts.read()


def stream_daily_shipments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate units by ship date across all three invoice streams, dropping duplicates and counting late lines."""
    job = DailyShipments(spark, state_folder(spark, output_dir, "daily_shipments"))
    replay = Replay(spark, job.folder)
    streams = replay.tables(
        Books(spark, data_dir), *(layout.table for layout in LAYOUTS)
    )
    replay.run(job.writer(streams.lines()))
    return job.totals.read()
