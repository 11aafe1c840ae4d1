"""Audits of the sheet archive: near-miss headers, header drift, footer totals and reissued invoices."""

import re
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    col,
    concat_ws,
    count_distinct,
    count_if,
    get,
    inline,
    lower,
    max_by,
    posexplode,
    regexp_replace,
    struct,
    transform,
    when,
)

from tallyframe.functions.evaluation import pushdown_barrier
from tallyframe.functions.headers import clean_header, match_layout
from tallyframe.functions.quantities import six_decimals, sum_units
from tallyframe.layouts import FOOTER_NAME, LAYOUTS, UNKNOWN_LAYOUT
from tallyframe.operators.running import (
    OrderedScan,
    with_running_aggregates,
    running_last,
)
from tallyframe.operators.sheets import (
    header_rows,
    is_unreadable,
    sheet_layouts,
    sheet_lines,
    with_layout,
)
from tallyframe.storage.workspace import materialize

NOT_ASCII_ALPHANUMERIC = "[^A-Za-z0-9]"


def _canonicalize_header(header: str) -> str:
    return re.sub(NOT_ASCII_ALPHANUMERIC, "", header).lower()


def find_header_near_misses(sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """For each listed sheet with no layout, find the first row that matches a layout after canonicalization."""
    header_row = col("header_row")
    cause = (
        when(header_row == 0, "spelling")
        .when(header_row > 0, "rows_above_header")
        .otherwise("unrecognised")
    )
    return _fuzzy_match_layouts(sheets, rows).select(
        "sheet_id",
        cause.alias("cause"),
        "header_row",
        col("layout").alias("likely_layout"),
    )


def recover_near_miss_lines(sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Extract the invoice lines below each header row detected by `find_header_near_misses`."""
    layouts = materialize(
        _fuzzy_match_layouts(sheets, rows).where(col("layout").isNotNull())
    )
    lines = sheet_lines(rows, layouts).where(col("row_no") > col("header_row"))
    return lines.select(
        "sheet_id", "row_no", "layout", "account_name", "quantity_text", "quantity"
    )


def _fuzzy_match_layouts(sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the listed sheets with no layout, each with its first fuzzy-matched `header_row`, or nulls if none."""
    # Prefilter with one regex search per row to discard most data rows before canonicalizing every cell.
    common_prefix = commonprefix(
        [_canonicalize_header(layout.name_header) for layout in LAYOUTS]
    )
    prefix_pattern = "(?i)" + f"{NOT_ASCII_ALPHANUMERIC}*+".join(common_prefix)
    candidates = rows.where(concat_ws("", "cells").rlike(prefix_pattern)).withColumn(
        "loose",
        transform(
            "cells",
            lambda cell: lower(regexp_replace(cell, NOT_ASCII_ALPHANUMERIC, "")),
        ),
    )
    matches = candidates.withColumn(
        "fit", pushdown_barrier(match_layout(col("loose"), _canonicalize_header))
    )
    first_match = F.min(struct(col("row_no").alias("header_row"), "fit")).alias("first")
    first_matches = (
        matches.where(col("fit").isNotNull()).groupBy("sheet_id").agg(first_match)
    )
    unmatched_sheets = sheets.join(sheet_layouts(rows), "sheet_id", "left_anti")
    return unmatched_sheets.join(first_matches, "sheet_id", "left").select(
        "sheet_id", "first.header_row", "first.fit.*"
    )


def header_usage(sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Return sheet counts, distinct spelling counts and month coverage per layout and cleaned header."""
    sheet_headers = (
        with_layout(header_rows(rows))
        .join(sheets, "sheet_id")
        .fillna({"layout": UNKNOWN_LAYOUT})
    )
    header_cells = sheet_headers.withColumn(
        "cleaned", transform("header", clean_header)
    ).select(
        "layout",
        "billing_month",
        "cleaned",
        posexplode("header").alias("col_no", "raw_header"),
    )
    header = get("cleaned", col("col_no"))
    # Count only each header's leftmost occurrence to get distinct sheet counts without shuffling sheet IDs.
    is_leftmost = array_position("cleaned", header) == col("col_no") + 1
    spelling_counts = (
        header_cells.where(header != "")
        .groupBy("layout", header.alias("header"), "raw_header", "billing_month")
        .agg(count_if(is_leftmost).alias("sheets"))
    )
    return spelling_counts.groupBy("layout", "header").agg(
        F.sum("sheets").alias("sheet_count"),
        count_distinct("raw_header").alias("raw_spellings"),
        F.min("billing_month").alias("first_month"),
        F.max("billing_month").alias("last_month"),
        count_distinct("billing_month").alias("month_count"),
    )


def check_footer_totals(rows: DataFrame) -> DataFrame:
    """Compare the last stated total with the sum of the lines, for each sheet with a layout and a `Total` row."""
    is_footer = col("account_name").eqNullSafe(FOOTER_NAME)
    footer_row = when(is_footer, col("row_no"))
    totals = (
        sheet_lines(rows)
        .groupBy("sheet_id")
        .agg(
            F.max(footer_row).alias("footer_row"),
            max_by("quantity", footer_row).alias("stated_total"),
            sum_units("quantity", where=~is_footer).alias("line_total"),
            count_if(~is_footer & is_unreadable()).alias("unreadable_lines"),
        )
    )
    return (
        totals.where(col("footer_row").isNotNull())
        .withColumn("gap", six_decimals(col("stated_total") - col("line_total")))
        .withColumn("agrees", col("gap").eqNullSafe(0))
    )


def reissue_changes(sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the accounts whose total was added, removed or changed between consecutive versions of an invoice."""
    lines = sheet_lines(rows, _version_pairs(sheets, rows)).where(
        col("account_name").isNotNull()
    )

    def sum_version_units(sheet_id_col: str) -> Column:
        in_version = col("sheet_id") == col(sheet_id_col)
        return when(
            bool_or(in_version),
            struct(sum_units("quantity", where=in_version).alias("units")),
        )

    totals = lines.groupBy("later_id", "earlier_id", "account_name").agg(
        sum_version_units("earlier_id").alias("old"),
        sum_version_units("later_id").alias("new"),
    )
    change_kind = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(
            six_decimals(col("old.units")) != six_decimals(col("new.units")), "changed"
        )
    )
    return totals.select(
        col("later_id").alias("sheet_id"),
        "account_name",
        col("earlier_id").alias("previous_sheet_id"),
        change_kind.alias("change_kind"),
        col("old.units").alias("old_quantity"),
        col("new.units").alias("new_quantity"),
    ).where(col("change_kind").isNotNull())


def _version_pairs(sheets: DataFrame, rows: DataFrame) -> DataFrame:
    """Return both `sheet_layouts` rows for each pair of consecutive versions, with `earlier_id` and `later_id`."""
    layouts = sheet_layouts(rows)
    version = struct("received_at", *layouts.columns).alias("later")
    versions = materialize(
        sheets.join(layouts, "sheet_id").select("file_path", version)
    )
    lag_scan = OrderedScan(
        ["later"], {"earlier": running_last(col("later"))}, include_current=False
    )
    pairs = with_running_aggregates(versions, ["file_path"], lag_scan).where(
        col("earlier").isNotNull()
    )
    return pairs.select(
        col("earlier.sheet_id").alias("earlier_id"),
        col("later.sheet_id").alias("later_id"),
        inline(array("earlier", "later")),
    ).drop("received_at")
