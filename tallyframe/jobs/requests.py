"""Process requests to compare one uploaded ledger with one uploaded invoice."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, regexp_extract, when

from tallyframe.functions.dates import utc_day
from tallyframe.operators.joins import lookup_join, prefilter_by_keys
from tallyframe.operators.uploads import (
    OK,
    compare_requests,
    report_date,
    request_outcomes,
)
from tallyframe.sinks.files import supersede_files
from tallyframe.sinks.reports import REPORT_PREFIX
from tallyframe.sinks.workbooks import write_workbooks
from tallyframe.sources.folders import list_files
from tallyframe.sources.ledger_csv import decode_ledgers
from tallyframe.sources.xlsx import MAX_ROWS, decode_workbooks
from tallyframe.storage.filesystem import FileSystemClient
from tallyframe.storage.publishing import publish_table, publishing, write_table
from tallyframe.storage.workspace import materialize_all, scratch_scope

# A workbook's file name is built from the request day, request id and report date.
FILE_NAME_TEMPLATE = f"%s/{REPORT_PREFIX}_%d_%s.xlsx"
FILE_NAME_PATTERN = rf"/([\d-]+/{REPORT_PREFIX}_-?\d+_\w+\.xlsx)\z"


def decode_requested_files(
    requests: DataFrame, ledger_files: DataFrame, workbook_files: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Decode the ledgers and workbooks referenced by `requests` into blocks. The result may include other files.

    Files are decoded in the scan stage. Unreferenced files are filtered out only if that shuffles no file contents.
    """

    def prefilter_requested(files: DataFrame, key: str) -> DataFrame:
        return prefilter_by_keys(files, requests.select(key), [key])

    ledgers = decode_ledgers(prefilter_requested(ledger_files, "ledger_file_id"))
    return ledgers, decode_workbooks(prefilter_requested(workbook_files, "workbook_id"))


def process_requests(
    requests: DataFrame,
    ledger_files: DataFrame,
    workbook_files: DataFrame,
    output_dir: str,
    max_rows: int = MAX_ROWS,
    compare: Callable[[DataFrame, DataFrame, DataFrame], DataFrame] = compare_requests,
) -> DataFrame:
    """Compare each request's ledger and invoice, and return the report rows of all successful requests.

    Under `output_dir`, `reports/<day>` holds one workbook per successful request, `report_rows` the same rows as
    a table, and `run_log` each request's outcome and workbook name. Invalid files do not fail the batch. Pass
    `trace_requests` as `compare` to preserve the source files' row order in the reports.

    A rerun writes only missing or stale workbooks. Replaced workbooks, and those of requests that now fail or
    no longer exist, are moved to `_superseded`.
    """
    spark = requests.sparkSession
    reports_dir = f"{output_dir}/reports"
    file_name = format_string(
        FILE_NAME_TEMPLATE,
        utc_day("requested_at").cast("string"),
        "request_id",
        report_date(),
    )
    # The run log references the workbooks, so it is published only after they have all been written.
    with scratch_scope(), publishing(spark, f"{output_dir}/run_log") as staging_path:
        ledgers, workbooks = materialize_all(
            *decode_requested_files(requests, ledger_files, workbook_files)
        )
        outcomes = request_outcomes(requests, ledgers, workbooks)
        run_log = write_table(
            outcomes.withColumn("file_name", when(col("outcome") == OK, file_name)),
            staging_path,
        )
        successful_requests = run_log.where(col("outcome") == OK)
        report_rows = publish_table(
            compare(successful_requests, ledgers, workbooks),
            f"{output_dir}/report_rows",
        )

        expected_files = successful_requests.select("request_id", "file_name")
        if FileSystemClient(spark, reports_dir).exists(reports_dir):
            file_names = list_files(spark, reports_dir).select(
                regexp_extract("file_path", FILE_NAME_PATTERN, 1)
            )
            existing_files = file_names.toDF("file_name").where(col("file_name") != "")
            supersede_files(
                existing_files.join(expected_files, "file_name", "left_anti"),
                reports_dir,
            )
        workbook_rows = lookup_join(
            report_rows, expected_files, ["request_id"]
        ).unionByName(expected_files, allowMissingColumns=True)
        write_workbooks(workbook_rows, reports_dir, max_rows)
    return report_rows
