"""Validation and comparison of uploaded files that have been decoded into row blocks.

`ledgers` and `workbooks` are the blocks from `decode_ledgers` and `decode_workbooks`. `key_col` names the column
that identifies a file: an id for files in a table, the path for files in a folder.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    first,
    get,
    lit,
    min_by,
    nullif,
    size,
    transform,
    when,
)

from tallyframe.functions.cells import cell_at, null_if_missing
from tallyframe.functions.dates import format_report_date, utc_day
from tallyframe.functions.headers import (
    label_headers,
    missing_columns_message,
    missing_ledger_headers,
    header_index,
    unknown_layout_message,
)
from tallyframe.functions.quantities import is_non_number
from tallyframe.layouts import ACCOUNT_NAME, CCD_QUANTITY, TOTALLED_LAYOUTS
from tallyframe.operators.comparison import comparable_rows, compare
from tallyframe.operators.joins import many_to_many_join, lookup_join
from tallyframe.operators.sheets import extract_line_fields, with_layout
from tallyframe.sources.blocks import explode_rows, first_blocks
from tallyframe.storage.workspace import materialize

# Request failures in order of precedence: (side, file rejection reason, request outcome).
OUTCOMES = [
    ("ledger", "absent", "file_absent"),
    ("invoice", "absent", "file_absent"),
    ("ledger", "unreadable", "ledger_unreadable"),
    ("invoice", "unreadable", "invoice_unreadable"),
    ("invoice", "unknown_layout", "unknown_layout"),
    ("ledger", "missing_columns", "missing_ledger_columns"),
    ("ledger", "bad_quantity", "bad_quantity"),
    ("invoice", "bad_quantity", "bad_quantity"),
]
OK = "ok"


def _with_ledger_columns(ledgers: DataFrame) -> DataFrame:
    header = col("header")
    return ledgers.withColumns(
        {
            "name_col": header_index(header, ACCOUNT_NAME),
            "quantity_col": header_index(header, CCD_QUANTITY),
            "missing_columns": missing_ledger_headers(header),
        }
    )


def _ledger_status() -> Column:
    return when(col("error").isNotNull(), "unreadable").when(
        size("missing_columns") > 0, "missing_columns"
    )


def ledger_columns(ledgers: DataFrame, key_col: str) -> DataFrame:
    """Return each ledger file's status, missing required columns, found columns and row count."""
    return _with_ledger_columns(first_blocks(ledgers)).select(
        key_col,
        _ledger_status().otherwise(OK).alias("status"),
        "missing_columns",
        label_headers(col("header")).alias("found_columns"),
        "data_rows",
    )


def ledger_rows(ledgers: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the records of readable ledger files that have both required columns, keeping `passthrough_cols`."""
    valid_blocks = _with_ledger_columns(ledgers).where(size("missing_columns") == 0)
    return extract_line_fields(
        explode_rows(valid_blocks), *passthrough_cols
    ).withColumnRenamed("quantity", "ccd_quantity")


def find_rejected_ledgers(ledgers: DataFrame, key_col: str) -> DataFrame:
    """Return the files that `ledger_rows` excludes, each with a `reason` and `message`. No data rows are read."""
    headers = _with_ledger_columns(first_blocks(ledgers))
    files = headers.withColumns({"reason": _ledger_status(), "bad_text": lit(None)})
    return rejected(
        files.select(
            key_col,
            "reason",
            _rejection_message("ledger", missing_columns_message(col("header"))),
        ),
        key_col,
    )


def workbook_rows(workbooks: DataFrame, key_col: str) -> DataFrame:
    """Return the header and data rows of readable workbooks, padded to the sheet width."""
    header = transform("header", lambda cell: nullif(cell, lit("")))
    is_first_block = col("first_row_no") == 1
    with_header = workbooks.where(size("header") > 0).withColumns(
        {
            "rows": when(is_first_block, concat(array(header), "rows")).otherwise(
                col("rows")
            ),
            "first_row_no": when(is_first_block, 0).otherwise(col("first_row_no")),
        }
    )
    padded_cells = transform(
        "header", lambda _, index: null_if_missing(get("cells", index))
    )
    cells = when(col("row_no") == 0, col("cells")).otherwise(padded_cells)
    return explode_rows(with_header).select(key_col, "row_no", cells.alias("cells"))


def workbook_lines(workbooks: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Extract invoice lines from workbooks with a recognised layout, keeping `passthrough_cols`."""
    return extract_line_fields(
        explode_rows(with_layout(workbooks).where(col("layout").isNotNull())),
        *passthrough_cols,
        "layout",
    )


def validate_ledgers(ledgers: DataFrame, key_col: str) -> DataFrame:
    """Return one row per ledger file with its rejection `reason` and `message`, both null if it is valid."""
    files = _aggregate_by_file(
        _with_ledger_columns(ledgers), key_col, lit(True), "missing_columns"
    )
    files = files.withColumn(
        "reason", _ledger_status().when(col("bad_text").isNotNull(), "bad_quantity")
    )
    message = _rejection_message("ledger", missing_columns_message(col("header")))
    return files.select(key_col, "reason", message, "missing_columns")


def validate_workbooks(workbooks: DataFrame, key_col: str) -> DataFrame:
    """Return one row per workbook with its rejection `reason` and `message`, both null if it is valid."""
    files = _aggregate_by_file(
        with_layout(workbooks), key_col, ~col("layout").isin(TOTALLED_LAYOUTS), "layout"
    )
    reason = (
        when(col("error").isNotNull(), "unreadable")
        .when(col("layout").isNull(), "unknown_layout")
        .when(col("bad_text").isNotNull(), "bad_quantity")
    )
    message = _rejection_message("invoice", unknown_layout_message(col("header")))
    return files.withColumn("reason", reason).select(
        key_col, "reason", message, "layout"
    )


def _aggregate_by_file(
    blocks: DataFrame, key_col: str, requires_numeric: Column, *passthrough_cols: str
) -> DataFrame:
    """Aggregate blocks to one row per file. `bad_text` is the first non-numeric quantity where `requires_numeric`."""
    quantities = transform("rows", lambda cells: cell_at(cells, "quantity_col"))
    validated_blocks = blocks.withColumn(
        "bad_text", when(requires_numeric, get(F.filter(quantities, is_non_number), 0))
    )
    first_bad_text = min_by(
        "bad_text", when(col("bad_text").isNotNull(), col("first_row_no"))
    )
    metadata_aggs = [
        first(column).alias(column) for column in ("error", "header", *passthrough_cols)
    ]
    return validated_blocks.groupBy(key_col).agg(
        first_bad_text.alias("bad_text"), *metadata_aggs
    )


def _rejection_message(side: str, header_error_message: Column) -> Column:
    reason = col("reason")
    return (
        when(
            reason == "unreadable", concat(lit(f"The {side} cannot be read: "), "error")
        )
        .when(
            reason == "bad_quantity",
            concat(lit(f"A quantity in the {side} is not a number: "), "bad_text"),
        )
        .when(reason.isNotNull(), header_error_message)
        .alias("message")
    )


def rejected(validation_results: DataFrame, key_col: str) -> DataFrame:
    """Return the files that failed `validate_ledgers` or `validate_workbooks`."""
    return validation_results.where(col("reason").isNotNull()).select(
        key_col, "reason", "message"
    )


def exclude_files(
    blocks: DataFrame, excluded_files: DataFrame, key_col: str
) -> DataFrame:
    """Filter out the `blocks` that belong to `excluded_files`."""
    return lookup_join(blocks, excluded_files.select(key_col), [key_col], "left_anti")


def request_outcomes(
    requests: DataFrame, ledgers: DataFrame, workbooks: DataFrame
) -> DataFrame:
    """Add `outcome`, `layout`, `missing_columns` and `message` to each request. Each file is validated only once."""
    validated_requests = requests
    for side, join_key, validation_results in [
        ("ledger", "ledger_file_id", validate_ledgers(ledgers, "ledger_file_id")),
        ("invoice", "workbook_id", validate_workbooks(workbooks, "workbook_id")),
    ]:
        is_absent = col("found").isNull()
        status_cols = {
            f"{side}_reason": when(is_absent, "absent").otherwise(col("reason")),
            f"{side}_message": when(
                is_absent, f"The {side} file was not found"
            ).otherwise(col("message")),
        }
        joined = lookup_join(
            validated_requests,
            validation_results.withColumn("found", lit(True)),
            [join_key],
            "left",
            skewed_like=requests,
        )
        validated_requests = joined.withColumns(status_cols).drop(
            "found", "reason", "message"
        )
    failure_exprs = [
        when(
            col(f"{side}_reason") == reason, array(lit(outcome), col(f"{side}_message"))
        )
        for side, reason, outcome in OUTCOMES
    ]
    with_outcome = validated_requests.withColumn(
        "stop", coalesce(*failure_exprs, array(lit(OK), lit(None)))
    )
    outcome = col("stop")[0]
    return with_outcome.select(
        *requests.columns,
        outcome.alias("outcome"),
        when(~outcome.isin("file_absent", "ledger_unreadable"), col("layout")).alias(
            "layout"
        ),
        when(
            outcome == "missing_ledger_columns", concat_ws(", ", "missing_columns")
        ).alias("missing_columns"),
        col("stop")[1].alias("message"),
    )


def compare_requests(
    requests: DataFrame, ledgers: DataFrame, workbooks: DataFrame
) -> DataFrame:
    """Build the report rows, with `request_id` and `report_date`, for `requests` that already passed validation.

    Each workbook is aggregated once however often it is requested, and ledgers are never duplicated per request.
    """
    invoice_rows = comparable_rows(
        workbook_lines(workbooks, "workbook_id"), ["workbook_id"]
    ).drop("layout")
    request_invoice_rows = join_requests(requests, invoice_rows)
    return compare(
        ledger_rows(ledgers, "ledger_file_id"), request_invoice_rows, ["ledger_file_id"]
    ).drop("ledger_file_id")


def join_requests(requests: DataFrame, invoice_rows: DataFrame) -> DataFrame:
    """Join `invoice_rows` to `requests` on `workbook_id`, adding `request_id`, `report_date` and `ledger_file_id`."""
    request_metadata = requests.select(
        "request_id",
        report_date().alias("report_date"),
        "ledger_file_id",
        "workbook_id",
    )
    return materialize(
        many_to_many_join(
            request_metadata, materialize(invoice_rows), ["workbook_id"]
        ).drop("workbook_id")
    )


def report_date() -> Column:
    """Return the UTC date of `requested_at`, formatted for the report."""
    return format_report_date(utc_day("requested_at"))
