"""First-in, first-out (FIFO) allocation of invoiced units to booked units."""

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log10,
    rint,
    struct,
    when,
)

from tallyframe.functions.quantities import is_finite, six_decimals, sum_units
from tallyframe.operators.joins import lookup_join
from tallyframe.operators.running import (
    OrderedScan,
    with_running_aggregates,
    running_last,
    running_sum,
)
from tallyframe.storage.workspace import materialize

# Amounts are fixed-point (integer millionths), as summing doubles would accumulate rounding error on large accounts.
DECIMALS = 6
AMOUNT_TYPE, AMOUNT_DIGITS = "decimal(38, 0)", 37


def allocate(entries: DataFrame, lines: DataFrame) -> DataFrame:
    """Allocate each account's `lines` of a single layout to its `entries`, both oldest first.

    Returns the `units` allocated per line and entry, with a null `entry_id` for any unallocated remainder.

    An account's lines form consecutive intervals of cumulative quantity, as do its entries. Every overlap
    begins at the start of a line or an entry. One scan computes these start offsets, and a second finds the line
    and entry active at each offset. This avoids a many-to-many join of the account's lines and entries.
    """
    booked = _filter_allocatable(entries, "entry_id", "ccd_quantity").withColumn(
        "is_line", lit(False)
    )
    billed = (
        _filter_allocatable(lines, "line_id", "quantity")
        .distinct()
        .withColumn("is_line", lit(True))
    )
    intervals = materialize(
        _with_allocation_amounts(materialize(billed.unionByName(booked)))
    )

    is_line = col("is_line")
    amount = col("amount")
    offset_scan = OrderedScan(
        [asc_nulls_last("billing_month"), "id", "is_line"],
        {
            "billed": running_sum(when(is_line, amount)),
            "booked": running_sum(when(~is_line, amount)),
        },
        include_current=False,
    )
    start = coalesce(when(is_line, col("billed")).otherwise(col("booked")), lit(0))
    interval = struct(
        "id", start.alias("start"), (start + amount).alias("end"), "in_full"
    )
    sides = {"line": is_line, "entry": ~is_line}
    overlap_scan = OrderedScan(
        [start, "is_line"],
        {
            side: running_last(when(is_side, interval))
            for side, is_side in sides.items()
        },
    )

    is_allocated = col("entry.end") > start
    end = least("line.end", when(is_allocated, col("entry.end")))
    line_remainder = when(
        end == col("line.end"),
        col("line.in_full") - _to_units(start - col("line.start")),
    )
    boundaries = with_running_aggregates(
        intervals, ["account_name"], offset_scan, overlap_scan
    )
    return boundaries.where(col("line.end") > start).select(
        col("line.id").alias("line_id"),
        when(is_allocated, col("entry.id")).alias("entry_id"),
        "account_name",
        coalesce(six_decimals(line_remainder), _to_units(end - start)).alias("units"),
    )


def _filter_allocatable(
    df: DataFrame, id_column: str, quantity_column: str
) -> DataFrame:
    """Keep rows with a non-null account name and a finite quantity that is positive when rounded to six decimals."""
    quantity = col(quantity_column)
    allocatable = df.where(
        col("account_name").isNotNull()
        & (quantity >= 0.5 / 10**DECIMALS)
        & is_finite(quantity)
    )
    return allocatable.select(
        "account_name",
        "billing_month",
        col(id_column).alias("id"),
        quantity.alias("quantity"),
    )


def _with_allocation_amounts(df: DataFrame) -> DataFrame:
    """Convert `quantity` to a fixed-point `amount` for the running sums, keeping the original in `in_full` if lossy.

    Allocation never exceeds the smaller of an account's two totals, so amounts are capped at a bound (`reach`)
    above that total. This stops one outlier from reducing the precision of the other quantities; the part of a line
    above the cap is added back in its last row. An account uses a coarser scale only if both totals, in millionths,
    would overflow `AMOUNT_DIGITS`.
    """
    is_line = col("is_line")
    quantity = col("quantity")
    allocatable_total = least(
        sum_units(quantity, where=is_line), sum_units(quantity, where=~is_line)
    )
    cap = least(2 * allocatable_total + count("*"), lit(sys.float_info.max))
    decimals = least(
        floor(AMOUNT_DIGITS - log10(cap) - log10(count("*"))), lit(DECIMALS)
    )
    accounts = materialize(
        df.groupBy("account_name").agg(
            cap.alias("reach"), F.pow(10.0, decimals).alias("steps")
        )
    )

    scaled = rint(least(six_decimals(quantity), col("reach")) * col("steps"))
    amounts = lookup_join(df, accounts, ["account_name"]).withColumn(
        "amount", greatest(scaled, lit(1)).cast(AMOUNT_TYPE)
    )
    is_lossless = (quantity <= col("reach")) & (col("steps") == 10**DECIMALS)
    amounts = amounts.withColumn("in_full", when(~is_lossless, quantity))
    # A sentinel row with a null amount follows each account's last entry and starts the unallocated remainder.
    sentinels = accounts.withColumn("is_line", lit(False))
    return amounts.unionByName(sentinels, allowMissingColumns=True).drop(
        "quantity", "reach"
    )


def _to_units(amount: Column) -> Column:
    return amount.cast("double") / col("steps")
