"""Comparison reports in source file order, with row-level lineage to the ledger record and invoice rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_list, lit, sort_array

from tallyframe.layouts import TOTALLED_LAYOUTS
from tallyframe.operators.comparison import account_totals, compare, line_level_rows
from tallyframe.operators.running import (
    OrderedScan,
    with_running_aggregates,
    running_sum,
)
from tallyframe.operators.uploads import join_requests, ledger_rows, workbook_lines
from tallyframe.storage.workspace import materialize


def trace_requests(
    requests: DataFrame, ledgers: DataFrame, workbooks: DataFrame
) -> DataFrame:
    """Return the `compare_requests` rows with lineage (`ledger_row`, `invoice_rows`) and a row number (`report_row`).

    Data rows are numbered from 1 in each file. Matched rows are ordered by ledger row, then invoice row. Invoice-only
    rows are ordered by invoice row for line-level layouts and by account name for totalled layouts.
    """
    lines = workbook_lines(workbooks, "workbook_id", "row_no")
    is_totalled = col("layout").isin(TOTALLED_LAYOUTS)
    # The collected lists are bounded by the row limit of a sheet.
    source_row_numbers = sort_array(collect_list("row_no")).alias("invoice_rows")
    totals = account_totals(
        lines.where(is_totalled), ["workbook_id"], source_row_numbers
    )
    line_items = line_level_rows(lines.where(~is_totalled), ["workbook_id", "row_no"])
    invoice_items = totals.unionByName(
        line_items.withColumn("invoice_rows", array("row_no")), allowMissingColumns=True
    )

    entries = ledger_rows(ledgers, "ledger_file_id", "row_no").withColumnRenamed(
        "row_no", "ledger_row"
    )
    report = materialize(
        compare(
            entries,
            join_requests(requests, invoice_items),
            ["ledger_file_id"],
            kept=["ledger_row"],
        )
    )
    row_number_scan = OrderedScan(
        ["ledger_row", "row_no", "account_name"], {"report_row": running_sum(lit(1))}
    )
    return with_running_aggregates(
        report, ["request_id", "row_kind"], row_number_scan
    ).drop("ledger_file_id", "row_no")
