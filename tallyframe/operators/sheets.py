"""Layout detection and invoice line parsing for the archive of invoice sheets.

`sheets` lists the sheets (sheet_id, file_path, billing_month, received_at). `rows` holds their cells
(sheet_id, row_no, cells), with the header in row 0.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    format_string,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from tallyframe.functions.cells import cell_at
from tallyframe.functions.headers import (
    clean_header,
    clean_invoice_headers,
    match_layout,
    unknown_layout_message,
)
from tallyframe.functions.quantities import zero_if_missing, parse_number
from tallyframe.layouts import TOTALLED_LAYOUTS, UNKNOWN_LAYOUT
from tallyframe.operators.comparison import Comparison, comparable_rows, compare
from tallyframe.operators.joins import lookup_join
from tallyframe.storage.workspace import materialize


def header_rows(rows: DataFrame) -> DataFrame:
    """Return the `header` of each sheet that has a row 0."""
    return rows.where(col("row_no") == 0).select(
        "sheet_id", col("cells").alias("header")
    )


def with_layout(headers: DataFrame) -> DataFrame:
    """Add the `layout`, `name_col` and `quantity_col` detected from `header`, or nulls if no layout matches."""
    cleaned = headers.withColumn("cleaned", transform("header", clean_header))
    # Use a generator so the match is evaluated once per row, however often downstream filters reference it.
    return cleaned.select(*headers.columns, inline(array(match_layout(col("cleaned")))))


def extract_line_fields(
    rows_with_layout: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Extract `account_name`, `quantity_text` and `quantity` from the `cells` at `name_col` and `quantity_col`."""
    return rows_with_layout.select(
        *passthrough_cols,
        cell_at("cells", "name_col").alias("account_name"),
        cell_at("cells", "quantity_col").alias("quantity_text"),
    ).withColumn("quantity", parse_number(col("quantity_text")))


def is_unreadable() -> Column:
    """Return whether a line from `extract_line_fields` has quantity text that cannot be parsed as a number."""
    return col("quantity_text").isNotNull() & col("quantity").isNull()


def blocks_comparison() -> Column:
    """Return whether a line invalidates its whole invoice. Only totalled layouts tolerate unparseable quantities."""
    return ~col("layout").isin(TOTALLED_LAYOUTS) & is_unreadable()


def sheet_layouts(rows: DataFrame) -> DataFrame:
    """Return the `layout`, `name_col` and `quantity_col` of each sheet with a known layout."""
    return (
        with_layout(header_rows(rows)).where(col("layout").isNotNull()).drop("header")
    )


def sheet_lines(rows: DataFrame, layouts: DataFrame | None = None) -> DataFrame:
    """Parse the data rows of all sheets with a known layout into invoice lines.

    Pass a subset of `sheet_layouts` as `layouts` to parse only those sheets; its extra columns are preserved.
    """
    layouts = sheet_layouts(rows) if layouts is None else layouts
    rows_with_layout = lookup_join(rows.where(col("row_no") > 0), layouts, ["sheet_id"])
    return extract_line_fields(
        rows_with_layout, "row_no", *layouts.drop("name_col", "quantity_col").columns
    )


def mapped_lines(rows: DataFrame) -> DataFrame:
    """Return `sheet_lines` with the quantity the comparison would use and a flag for lines that would block it."""
    effective_quantity = when(
        col("layout").isin(TOTALLED_LAYOUTS), zero_if_missing("quantity")
    ).otherwise(col("quantity"))
    return sheet_lines(rows).select(
        "sheet_id",
        "row_no",
        "layout",
        "account_name",
        "quantity_text",
        effective_quantity.alias("total_quantity"),
        blocks_comparison().alias("blocks_comparison"),
    )


def normalized_headers(rows: DataFrame) -> DataFrame:
    """Return one row per header cell, with its raw text and the normalized form used by the comparison."""
    header_pairs = arrays_zip(
        col("header").alias("raw_header"),
        clean_invoice_headers(col("header")).alias("header"),
    )
    header_cells = header_rows(rows).select(
        "sheet_id", posexplode(header_pairs).alias("col_no", "both")
    )
    return header_cells.select("sheet_id", "col_no", "both.*")


def classify_sheets(sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Return each listed sheet's layout (or `unknown`), name and quantity column positions, and data row count."""
    row_counts = (
        rows.where(col("row_no") > 0)
        .groupBy("sheet_id")
        .agg(count("*").alias("data_rows"))
    )
    classified = (
        sheets.select("sheet_id")
        .join(sheet_layouts(rows), "sheet_id", "left")
        .join(row_counts, "sheet_id", "left")
    )
    return classified.fillna({"layout": UNKNOWN_LAYOUT, "data_rows": 0})


def unknown_sheets(sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the listed sheets that match no layout, with their headers and a message naming the expected layouts."""
    return _without_layout(_listed_headers(sheets, rows))


def compare_archive(
    entries: DataFrame, sheets: DataFrame, rows: DataFrame
) -> tuple[Comparison, DataFrame]:
    """Compare each listed sheet with the ledger for its month. Return the comparison and the rejected sheets."""
    sheet_headers = materialize(_listed_headers(sheets, rows))
    layouts = sheet_headers.dropna(subset="layout").select(
        "sheet_id", "layout", "name_col", "quantity_col", "billing_month"
    )
    lines = materialize(sheet_lines(rows, layouts))
    first_error = F.min(struct("row_no", "quantity_text")).alias("fault")
    parse_errors = materialize(
        lines.where(blocks_comparison()).groupBy("sheet_id").agg(first_error)
    )
    invoice_rows = comparable_rows(
        lookup_join(lines, parse_errors, ["sheet_id"], "left_anti"),
        ["sheet_id", "billing_month"],
    )
    report = compare(entries, materialize(invoice_rows), ["billing_month"]).drop(
        "billing_month"
    )

    error_message = format_string(
        "The quantity in row %d is not a number: %s",
        "fault.row_no",
        "fault.quantity_text",
    )
    quantity_rejections = _to_rejections(
        sheet_headers.join(parse_errors, "sheet_id"), lit("bad_quantity"), error_message
    )
    return Comparison(report, ("sheet_id", "layout")), _without_layout(
        sheet_headers
    ).unionByName(quantity_rejections)


def _without_layout(sheet_headers: DataFrame) -> DataFrame:
    unmatched_sheets = sheet_headers.where(col("layout").isNull())
    return _to_rejections(
        unmatched_sheets, lit("unknown_layout"), unknown_layout_message(col("header"))
    )


def _listed_headers(sheets: DataFrame, rows: DataFrame) -> DataFrame:
    sheet_headers = sheets.join(with_layout(header_rows(rows)), "sheet_id", "left")
    return sheet_headers.withColumn("header", coalesce("header", array()))


def _to_rejections(sheets: DataFrame, reason: Column, message: Column) -> DataFrame:
    headers_found = clean_invoice_headers(col("header")).alias("headers_found")
    return sheets.select(
        "sheet_id",
        "file_path",
        reason.alias("reason"),
        headers_found,
        message.alias("message"),
    )
