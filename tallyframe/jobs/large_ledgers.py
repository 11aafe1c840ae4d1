"""Load and compare ledger exports of any size. The month comes from the file path, e.g. `exports/2024-03/north.csv`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    regexp_extract,
)

from tallyframe.errors import UnreadableFileError, raised_by_tasks
from tallyframe.functions.cells import null_if_missing
from tallyframe.functions.quantities import parse_number, require_number
from tallyframe.layouts import ACCOUNT_NAME, CCD_QUANTITY, ENTRY, Layout
from tallyframe.operators.comparison import Comparison, compare_lines
from tallyframe.sources.large_csv import CHUNK_BYTES, read_ledger_export
from tallyframe.storage.publishing import publish_table
from tallyframe.storage.workspace import scratch_folder

PATH_MONTH_PATTERN = r"(?s).*(?<![0-9A-Za-z])(\d{4}-(?:0[1-9]|1[0-2]))(?![0-9A-Za-z])"


def load_ledgers(
    spark: SparkSession,
    paths: Sequence[str],
    output_path: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Load the CSV files at or under `paths` into a ledger table at `output_path` and return the table.

    Each row keeps its `file_path` and `record_no`. `billing_month` is null if the path contains no month, `entry_id`
    if the file has no `Entry` column, and `ccd_quantity` if `quantity_text` is not numeric. An unreadable file
    raises an `InputError` that identifies it, and nothing is written.
    """
    records = read_ledger_export(
        spark, *paths, optional_headers=[ENTRY], chunk_bytes=chunk_bytes
    )
    ledger = records.select(
        _extract_month(col("file_path")).alias("billing_month"),
        "record_no",
        col(ENTRY).try_cast("bigint").alias("entry_id"),
        col(ACCOUNT_NAME).alias("account_name"),
        parse_number(col(CCD_QUANTITY)).alias("ccd_quantity"),
        col(CCD_QUANTITY).alias("quantity_text"),
        "file_path",
    )
    with raised_by_tasks(UnreadableFileError):
        return publish_table(ledger, output_path)


def compare_export(
    paths: Sequence[str],
    lines: DataFrame,
    layout: Layout,
    chunk_bytes: int = CHUNK_BYTES,
) -> Comparison:
    """Compare the exported ledger with the invoice `lines` of one layout, month by month.

    In a file, a name like `NA` is indistinguishable from a missing value, so it is treated as null in `lines` too.
    """
    spark = lines.sparkSession
    ledger = load_ledgers(spark, paths, f"{scratch_folder(spark)}/ledger", chunk_bytes)
    missing_month_error = raise_error(
        concat(lit("No month like 2024-03 is in the path "), "file_path")
    )
    entries = ledger.withColumns(
        {
            "billing_month": coalesce("billing_month", missing_month_error),
            "ccd_quantity": require_number(col("quantity_text"), CCD_QUANTITY),
        }
    )
    normalized_lines = lines.withColumn(
        "account_name", null_if_missing(col("account_name"))
    )
    return compare_lines(entries, normalized_lines, layout, ["billing_month"])


def _extract_month(path: Column) -> Column:
    return regexp_extract(path, PATH_MONTH_PATTERN, 1).try_cast("date")
