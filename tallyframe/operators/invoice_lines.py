"""Normalize invoice lines from all layouts to a common schema and run row-level data quality checks."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tallyframe.functions.cells import is_blank
from tallyframe.functions.quantities import (
    nan_to_null,
    zero_if_missing,
    parse_number,
    recover_number,
    sum_units,
)
from tallyframe.layouts import FOOTER_NAME, Layout, column_name


def normalize_lines(invoice: DataFrame, layout: Layout) -> DataFrame:
    """Map one layout's table or stream to the common schema, including `layout`, `account_name` and `quantity`.

    `quantity` is null if the value is missing or not a number. `new_unit` preserves the raw text, and
    is null for layouts that store numeric quantities.
    """
    name, quantity = (col(column_name(header)) for header in layout.headers)
    return invoice.select(
        lit(layout.name).alias("layout"),
        "line_id",
        "billing_month",
        name.alias("account_name"),
        (quantity if layout.totalled else lit(None).cast("string")).alias("new_unit"),
        (parse_number(quantity) if layout.totalled else nan_to_null(quantity)).alias(
            "quantity"
        ),
        "price_cents",
        "shipment_ref",
        "shipped_at",
        "received_at",
        "remark",
    )


def union_lines(invoices: Mapping[Layout, DataFrame]) -> DataFrame:
    """Normalize and union the lines of multiple layouts. `layout` and `line_id` form a line's composite key."""
    return reduce(
        DataFrame.unionByName,
        (normalize_lines(invoice, layout) for layout, invoice in invoices.items()),
    )


def coerced_quantities(lines: DataFrame) -> DataFrame:
    """Return each raw quantity with its parsed value, if any, and the value used in totals."""
    return lines.select(
        "layout",
        "line_id",
        "new_unit",
        col("quantity").alias("parsed_quantity"),
        zero_if_missing("quantity").alias("total_quantity"),
    )


def with_quarantine_reason(lines: DataFrame) -> DataFrame:
    """Add `reason`: the first failed check that makes a line invalid for comparison, or null for a valid line."""
    name = col("account_name")
    quantity_reason = when(col("new_unit").isNull(), "no_quantity").otherwise(
        "not_a_number"
    )
    reason = (
        when(name.isNull(), "no_name")
        .when(is_blank(name), "blank_name")
        .when(name == FOOTER_NAME, "footer")
        .when(col("quantity").isNull(), quantity_reason)
    )
    return lines.withColumn("reason", reason)


def with_recovered_quantity(lines: DataFrame) -> DataFrame:
    """Add `recovered`: the quantity inferred from raw text that failed to parse, if it is unambiguous."""
    return lines.withColumn(
        "recovered", when(col("quantity").isNull(), recover_number(col("new_unit")))
    )


def recovered_totals(lines: DataFrame) -> DataFrame:
    """Return the totals before and after recovery for each month and account with recoverable lines."""
    account_lines = with_recovered_quantity(
        lines.where(col("account_name").isNotNull())
    )
    totals = account_lines.groupBy("billing_month", "account_name").agg(
        sum_units("quantity").alias("counted_units"),
        count("recovered").alias("recovered_lines"),
        sum_units("recovered").alias("recovered_units"),
        nan_to_null(sum_units("quantity") + sum_units("recovered")).alias(
            "corrected_units"
        ),
        count_if(
            col("new_unit").isNotNull() & coalesce("quantity", "recovered").isNull()
        ).alias("unreadable_lines"),
    )
    return totals.where(col("recovered_lines") > 0)
