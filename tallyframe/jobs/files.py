"""Compare ledger CSV files with invoice workbooks stored on a file system."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, when

from tallyframe.errors import (
    InputError,
    MissingColumnsError,
    UnknownLayoutError,
    UnreadableFileError,
)
from tallyframe.layouts import Layout
from tallyframe.operators import uploads
from tallyframe.operators.comparison import Comparison, compare_lines
from tallyframe.operators.tracing import trace_requests
from tallyframe.sinks.reports import report_folder, write_report
from tallyframe.sinks.workbooks import export_workbook
from tallyframe.sources.folders import read_files
from tallyframe.sources.ledger_csv import decode_ledgers
from tallyframe.sources.xlsx import decode_workbooks
from tallyframe.storage.workspace import materialize, materialize_all, scratch_scope

PATH_COLUMN = "file_path"
ERRORS = {
    "unreadable": UnreadableFileError,
    "unknown_layout": UnknownLayoutError,
    "missing_columns": MissingColumnsError,
}


def compare_files(
    spark: SparkSession,
    ledger_path: str,
    invoice_path: str,
    output_dir: str,
    run_date: date,
) -> str:
    """Compare one ledger CSV with one invoice workbook of any layout; return the report workbook's path.

    The report preserves the row order of the input files. Raises an `InputError` for the first failed check,
    before anything is written.
    """
    with scratch_scope():
        ledgers, workbooks = _decode_inputs(spark, ledger_path, invoice_path)
        checks = {
            "ledger": uploads.validate_ledgers(ledgers, PATH_COLUMN),
            "invoice": uploads.validate_workbooks(workbooks, PATH_COLUMN),
        }
        check_results = {side: df.take(2) for side, df in checks.items()}
        for side, reason, _ in uploads.OUTCOMES:
            if len(check_results[side]) != 1:
                raise InputError(f"The {side} path must name exactly one file")
            if check_results[side][0].reason == reason:
                raise ERRORS.get(reason, InputError)(check_results[side][0].message)
        request = spark.createDataFrame(
            [
                (
                    0,
                    check_results["ledger"][0][PATH_COLUMN],
                    check_results["invoice"][0][PATH_COLUMN],
                    None,
                )
            ],
            "request_id bigint, ledger_file_id string, workbook_id string, requested_at timestamp",
        )
        report = trace_requests(
            request,
            ledgers.withColumnRenamed(PATH_COLUMN, "ledger_file_id"),
            workbooks.withColumnRenamed(PATH_COLUMN, "workbook_id"),
        )
        return export_workbook(report, output_dir, run_date)


def compare_folders(
    spark: SparkSession,
    ledger_dir: str,
    invoice_dir: str,
    layout: Layout,
    output_dir: str,
    run_date: date,
) -> Comparison:
    """Compare the union of valid ledgers under `ledger_dir` with all workbooks of one `layout` under `invoice_dir`.

    The dated report contains `matched` and `invoice_only`, and `set_aside` lists each rejected file and its reason.
    """
    with scratch_scope():
        ledgers, workbooks = _decode_inputs(spark, ledger_dir, invoice_dir)
        rejected_files = materialize(_set_aside(ledgers, workbooks, layout))

        def drop_rejected(blocks: DataFrame, file_kind: str) -> DataFrame:
            return uploads.exclude_files(
                blocks, rejected_files.where(col("file_kind") == file_kind), PATH_COLUMN
            )

        lines = uploads.workbook_lines(drop_rejected(workbooks, "invoice"), PATH_COLUMN)
        comparison = compare_lines(
            uploads.ledger_rows(drop_rejected(ledgers, "ledger"), PATH_COLUMN),
            lines,
            layout,
        )
        return write_report(
            comparison,
            report_folder(output_dir, run_date),
            attachments={"set_aside": rejected_files},
        )


def _decode_inputs(
    spark: SparkSession, ledger_path: str, invoice_path: str
) -> list[DataFrame]:
    return materialize_all(
        decode_ledgers(read_files(spark, ledger_path)),
        decode_workbooks(read_files(spark, invoice_path)),
    )


def _set_aside(ledgers: DataFrame, workbooks: DataFrame, layout: Layout) -> DataFrame:
    is_layout_mismatch = col("layout") != layout.name
    error_message = format_string(
        f"The invoice has the %s layout, not {layout.name}", "layout"
    )
    workbook_checks = uploads.validate_workbooks(workbooks, PATH_COLUMN).withColumns(
        {
            "reason": when(is_layout_mismatch, "other_layout").otherwise(col("reason")),
            "message": when(is_layout_mismatch, error_message).otherwise(
                col("message")
            ),
        }
    )
    rejected_ledgers = uploads.rejected(
        uploads.validate_ledgers(ledgers, PATH_COLUMN), PATH_COLUMN
    )
    rejected_workbooks = uploads.rejected(workbook_checks, PATH_COLUMN)
    return rejected_ledgers.withColumn("file_kind", lit("ledger")).unionByName(
        rejected_workbooks.withColumn("file_kind", lit("invoice"))
    )
