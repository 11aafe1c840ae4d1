"""Jobs that process uploaded ledger CSV files and invoice workbooks."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyframe.jobs.files import compare_folders
from tallyframe.jobs.repairs import repair_ledgers
from tallyframe.jobs.requests import decode_requested_files, process_requests
from tallyframe.layouts import SUMMARY, Layout
from tallyframe.operators import uploads
from tallyframe.operators.duplicates import find_duplicate_files
from tallyframe.operators.tracing import trace_requests
from tallyframe.plans.reports import CLOSING_DATE
from tallyframe.sinks.files import upload_file_name, write_files
from tallyframe.sources.blocks import first_blocks
from tallyframe.sources.books import Books
from tallyframe.sources.ledger_csv import decode_ledger_headers, decode_ledgers
from tallyframe.sources.xlsx import decode_workbooks
from tallyframe.storage.publishing import publish_table, publish_tables, publishing
from tallyframe.storage.workspace import materialize, output_folder, scratch_scope


def reconcile_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile each request's ledger CSV with its invoice workbook and write a two-sheet report workbook."""
    books = Books(spark, data_dir)
    files = books.uploads("ledger_files"), books.uploads("invoice_workbooks")
    return process_requests(
        books.table("run_requests"),
        *files,
        output_folder(spark, output_dir, "requests"),
    )


def trace_report_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each request's report in source row order, with lineage from each row to its source records."""
    books = Books(spark, data_dir)
    inputs = (
        books.table("run_requests"),
        books.uploads("ledger_files"),
        books.uploads("invoice_workbooks"),
    )
    rows = process_requests(
        *inputs,
        output_folder(spark, output_dir, "traced_requests"),
        compare=trace_requests,
    )
    return rows.select(
        "request_id",
        "row_kind",
        "report_row",
        "account_name",
        "ledger_row",
        "invoice_rows",
    )


def upload_run_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a run log showing whether each request's files pass validation, or which check fails first."""
    books = Books(spark, data_dir)
    requests = books.table("run_requests")
    decoded = decode_requested_files(
        requests, books.uploads("ledger_files"), books.uploads("invoice_workbooks")
    )
    outcomes = uploads.request_outcomes(requests, *decoded)
    run_log = outcomes.select(
        "request_id", "outcome", "layout", "missing_columns", "message"
    )
    return publish_table(
        run_log, f"{output_folder(spark, output_dir, 'outcomes')}/run_log"
    )


def reconcile_folders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = CLOSING_DATE,
    layout: Layout = SUMMARY,
) -> DataFrame:
    """Export all uploads to a ledger folder and an invoice folder, and compare them, treating each as one dataset."""
    books = Books(spark, data_dir)
    folder = output_folder(spark, output_dir, "folders")

    def export_uploads(table: str, key: str, extension: str) -> str:
        with publishing(spark, f"{folder}/{table}") as staging_dir:
            write_files(
                books.uploads(table).withColumn(
                    "file_name", upload_file_name(key, extension)
                ),
                staging_dir,
            )
        return f"{folder}/{table}"

    ledger_dir = export_uploads("ledger_files", "ledger_file_id", "csv")
    invoice_dir = export_uploads("invoice_workbooks", "workbook_id", "xlsx")
    return compare_folders(
        spark, ledger_dir, invoice_dir, layout, folder, run_date
    ).rows


def scan_ledger_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all ledger files, regardless of schema, into one typed table, and list the rejected files."""
    folder = output_folder(spark, output_dir, "ledger_scan")
    key = "ledger_file_id"
    with scratch_scope():
        ledgers = materialize(
            decode_ledgers(Books(spark, data_dir).uploads("ledger_files"))
        )
        tables = {
            "ledger": uploads.ledger_rows(ledgers, key),
            "rejected": uploads.find_rejected_ledgers(ledgers, key),
        }
        return publish_tables(tables, folder)["ledger"]


def repair_rejected_ledgers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover the parseable records from rejected ledger files, and flag those that need manual re-entry."""
    return repair_ledgers(
        Books(spark, data_dir).uploads("ledger_files"),
        output_folder(spark, output_dir, "repairs"),
    )


def ingest_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the first sheet of every workbook into a table of text rows, and list the unreadable workbooks."""
    folder = output_folder(spark, output_dir, "workbook_ingest")
    with scratch_scope():
        workbooks = materialize(
            decode_workbooks(Books(spark, data_dir).uploads("invoice_workbooks"))
        )
        unreadable = (
            first_blocks(workbooks)
            .select("workbook_id", col("error").alias("reason"))
            .dropna()
        )
        tables = {
            "workbook_rows": uploads.workbook_rows(workbooks, "workbook_id"),
            "unreadable": unreadable,
        }
        return publish_tables(tables, folder)["workbook_rows"]


def check_ledger_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each ledger file's columns and any missing required columns."""
    headers = decode_ledger_headers(Books(spark, data_dir).uploads("ledger_files"))
    return uploads.ledger_columns(headers, "ledger_file_id")


def duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate uploads, which a comparison across all files would double-count."""
    books = Books(spark, data_dir)

    def read_files(table: str, key: str, file_kind: str) -> DataFrame:
        return (
            books.table(table)
            .withColumnRenamed(key, "file_id")
            .withColumn("file_kind", lit(file_kind))
        )

    ledgers = read_files("ledger_files", "ledger_file_id", "ledger")
    return find_duplicate_files(
        ledgers.unionByName(read_files("invoice_workbooks", "workbook_id", "invoice"))
    )
