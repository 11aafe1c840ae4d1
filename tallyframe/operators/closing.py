"""Month-end close: data received by the cutoff, and restatements caused by late-arriving data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    date_add,
    datediff,
    equal_null,
    greatest,
    last_day,
    lit,
    when,
)

from tallyframe.functions.dates import utc_day
from tallyframe.functions.quantities import six_decimals, sum_units
from tallyframe.operators.balances import (
    account_balances,
    balance_status,
    union_entries_and_lines,
)

CLOSING_DAY = 6


def is_late() -> Column:
    """Return whether a row arrived on or after the closing day of the month after its billing month, in UTC."""
    return utc_day("received_at") >= date_add(
        add_months("billing_month", 1), CLOSING_DAY - 1
    )


def restatements(entries: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the account-months whose status or difference has changed since the close."""
    late = col("is_late")
    is_entry = col("is_entry")
    on_time_difference = sum_units("ccd_quantity", where=~late) - sum_units(
        "quantity", where=~late
    )
    balances = account_balances(
        entries.withColumn("is_late", is_late()),
        lines.withColumn("is_late", is_late()),
        count_if(late & is_entry).alias("late_entries"),
        count_if(late & ~is_entry).alias("late_lines"),
        six_decimals(on_time_difference).alias("closed_difference"),
    )
    closed_status = balance_status(
        col("entry_count") - col("late_entries"),
        col("line_count") - col("late_lines"),
        col("closed_difference"),
    )
    is_unchanged = closed_status.eqNullSafe(col("status")) & equal_null(
        "closed_difference", "difference"
    )
    return balances.where(~is_unchanged).select(
        "billing_month",
        "account_name",
        closed_status.alias("closed_status"),
        "status",
        "closed_difference",
        "difference",
        "late_entries",
        "late_lines",
    )


def arrival_curves(entries: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the cumulative share of rows received by each day after month end, per month and source.

    The `source` is `ledger` or a layout. Day 0 covers the month itself, and days without arrivals are omitted.
    """
    source = when(col("is_entry"), "ledger").otherwise(col("layout"))
    delay = greatest(
        datediff(utc_day("received_at"), last_day("billing_month")), lit(0)
    )
    daily_counts = (
        union_entries_and_lines(entries, lines)
        .groupBy(
            "billing_month", source.alias("source"), delay.alias("days_after_month")
        )
        .agg(count("*").alias("arrived_rows"))
    )
    window = Window.partitionBy("billing_month", "source")
    cumulative, total = (
        F.sum("arrived_rows").over(spec)
        for spec in (window.orderBy("days_after_month"), window)
    )
    return daily_counts.withColumn("share_arrived", cumulative / total)
