"""Core reconciliation: match invoiced accounts to the ledger and compute the quantity differences.

Names are joined on exact, null-safe equality. The ledger is never aggregated or deduplicated, so m entries
and n invoice rows for one account produce m times n matched rows. The comparison is a left join from the
invoice side: ledger-only accounts do not appear.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import BooleanType, NumericType

from tallyframe.functions.quantities import (
    nan_to_null,
    parse_number,
    require_number,
    sum_units,
)
from tallyframe.layouts import (
    INVOICE_ONLY,
    LEDGER_HEADERS,
    MATCHED,
    TOTALLED_LAYOUTS,
    Layout,
    ReportPart,
    clean_header,
    column_name,
    detect_layout,
    require_columns,
)
from tallyframe.operators.joins import many_to_many_join, left_join_totals


@dataclass(frozen=True)
class Comparison:
    """The result of a comparison, computed separately for each value of the `by` columns.

    `rows` holds both parts of the report, distinguished by `row_kind`. `matched` and `invoice_only` return
    each part with the spreadsheet headers as column names.
    """

    rows: DataFrame
    by: tuple[str, ...] = ()

    @property
    def matched(self) -> DataFrame:
        return self.part(MATCHED)

    @property
    def invoice_only(self) -> DataFrame:
        return self.part(INVOICE_ONLY)

    def part(self, part: ReportPart) -> DataFrame:
        report_columns = [
            col(column_name(header)).alias(header) for header in part.headers
        ]
        return self.rows.where(col("row_kind") == part.kind).select(
            *self.by, *report_columns
        )


def reconcile(
    ledger: DataFrame, invoice: DataFrame, by: Sequence[str] = ()
) -> Comparison:
    """Compare a ledger with an invoice in any known layout, both with spreadsheet headers as column names.

    Columns in `by`, such as a billing month, must exist on both sides; a row with a null in them never matches.
    The invoice layout is validated first and the ledger columns second, before any data is read. Names are then
    sampled to detect hot accounts; the rest is lazy. Non-numeric text in `CCD Quantity` or `Shipped`
    fails the job at execution time.
    """
    headers = [clean_header(header) for header in invoice.columns]
    layout = detect_layout(headers)
    require_columns("ledger", ledger.columns, [*LEDGER_HEADERS, *by])
    require_columns("invoice", headers, by)

    entries = _select_names_and_quantities(
        ledger, ledger.columns, LEDGER_HEADERS, by, strict=True
    )
    lines = _select_names_and_quantities(
        invoice, headers, layout.headers, by, strict=not layout.totalled
    )
    return compare_lines(
        entries.withColumnRenamed("quantity", "ccd_quantity"), lines, layout, by
    )


def compare_lines(
    entries: DataFrame, lines: DataFrame, layout: Layout, by: Sequence[str] = ()
) -> Comparison:
    """Compare `entries` (account_name, ccd_quantity) with `lines` (account_name, quantity) of one layout."""
    invoiced = (
        account_totals(lines, by) if layout.totalled else line_level_rows(lines, by)
    )
    return Comparison(compare(entries, invoiced, by, layout.totalled), tuple(by))


def _select_names_and_quantities(
    df: DataFrame,
    headers: list[str],
    required_headers: tuple[str, str],
    by: Sequence[str],
    strict: bool,
) -> DataFrame:
    # Select by position to handle duplicate headers, dots in headers and Spark's case-insensitive column resolution.
    positional = df.toDF(*(f"_{position}" for position in range(len(headers))))
    name_column, quantity_column = (
        f"_{headers.index(header)}" for header in required_headers
    )
    if isinstance(
        positional.schema[quantity_column].dataType, NumericType | BooleanType
    ):
        quantity = nan_to_null(col(quantity_column).cast("double"))
    else:
        text = col(quantity_column).cast("string")
        quantity = (
            require_number(text, required_headers[1]) if strict else parse_number(text)
        )
    return positional.select(
        *(col(f"_{headers.index(column)}").alias(column) for column in by),
        col(name_column).cast("string").alias("account_name"),
        quantity.alias("quantity"),
    )


def account_totals(
    lines: DataFrame, by: Sequence[str] = (), *measures: Column
) -> DataFrame:
    """Aggregate `total_quantity`, plus any additional `measures`, per non-null account name and `by` columns."""
    named = lines.where(col("account_name").isNotNull())
    return named.groupBy("account_name", *by).agg(
        sum_units("quantity").alias("total_quantity"), *measures
    )


def line_level_rows(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one invoice row per line, including lines with a null name or quantity."""
    return lines.select(*by, "account_name", col("quantity").alias("total_quantity"))


def comparable_rows(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return invoice rows for mixed-layout `lines` at each layout's grain: account totals or individual lines."""
    is_totalled = col("layout").isin(TOTALLED_LAYOUTS)
    grain = [*by, "layout"]
    return account_totals(lines.where(is_totalled), grain).unionByName(
        line_level_rows(lines.where(~is_totalled), grain)
    )


def match_entries(
    entries: DataFrame,
    invoiced: DataFrame,
    by: Sequence[str] = (),
    totalled: bool = False,
) -> DataFrame:
    """Join each invoice row to the ledger entries of its account, adding `row_kind` and `difference`.

    One left join yields both parts of the report. All columns from both sides are kept. `totalled` indicates that
    `invoiced` comes from `account_totals`, so only the ledger side can be skewed.
    """
    flagged = entries.dropna(subset=list(by)).withColumn("row_kind", lit(MATCHED.kind))
    keys = ["account_name", *by]
    joined = (
        left_join_totals(invoiced, flagged, keys)
        if totalled
        else many_to_many_join(invoiced, flagged, keys, "left")
    )
    return joined.fillna({"row_kind": INVOICE_ONLY.kind}).withColumn(
        "difference", difference()
    )


def difference() -> Column:
    """Return the ledger quantity minus the invoice quantity, or null if either is missing."""
    return nan_to_null(col("ccd_quantity") - col("total_quantity"))


def compare(
    entries: DataFrame,
    invoiced: DataFrame,
    by: Sequence[str] = (),
    totalled: bool = False,
    kept: Sequence[str] = (),
) -> DataFrame:
    """Format `match_entries` output as report rows. Extra invoice columns and the `kept` ledger columns come first."""
    entries = entries.select(*by, *kept, "account_name", "ccd_quantity")
    is_matched = col("row_kind") == MATCHED.kind
    return match_entries(entries, invoiced, by, totalled).select(
        *invoiced.drop("account_name", "total_quantity").columns,
        *kept,
        "row_kind",
        "account_name",
        "ccd_quantity",
        when(is_matched, col("total_quantity")).alias("total_quantity"),
        "difference",
        when(~is_matched, col("total_quantity")).alias("total_ccd_value"),
    )
