"""Ledger-versus-invoice balances per account and month, and the monthly views derived from them.

`entries` are ledger entries and `lines` are invoice lines from `union_lines`. Both are aggregated before they are
compared, which avoids join fan-out and reduces a hot account to one row per month in each scan task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    grouping,
    inline,
    lit,
    min_by,
    negate,
    row_number,
    struct,
    try_divide,
    when,
)

from tallyframe.functions.quantities import nan_to_null, six_decimals, sum_units
from tallyframe.layouts import LAYOUTS, TOTALLED_LAYOUTS
from tallyframe.operators.joins import lookup_join
from tallyframe.storage.workspace import materialize

ACCOUNT_MONTH = ["account_name", "billing_month"]
ABSENT = "absent"


def union_entries_and_lines(entries: DataFrame, lines: DataFrame) -> DataFrame:
    """Union entries and lines with an `is_entry` flag, so that a single aggregation can sum both."""
    return entries.withColumn("is_entry", lit(True)).unionByName(
        lines.withColumn("is_entry", lit(False)), allowMissingColumns=True
    )


def account_balances(
    entries: DataFrame, lines: DataFrame, *measures: Column
) -> DataFrame:
    """Aggregate booked and billed units, plus any additional `measures`, per month and non-null account name."""
    named = union_entries_and_lines(entries, lines).where(
        col("account_name").isNotNull()
    )
    totals = named.groupBy("billing_month", "account_name").agg(
        count_if("is_entry").alias("entry_count"),
        count_if(~col("is_entry")).alias("line_count"),
        sum_units("ccd_quantity").alias("booked"),
        sum_units("quantity").alias("billed"),
        *measures,
    )
    status = balance_status(col("entry_count"), col("line_count"), col("difference"))
    return totals.withColumn("difference", booked_minus_billed()).withColumn(
        "status", status
    )


def balance_status(
    entry_count: Column, line_count: Column, difference: Column
) -> Column:
    """Classify an account-month by which sides are present and, if both are, by the sign of the difference."""
    return (
        when(entry_count + line_count == 0, ABSENT)
        .when(entry_count == 0, "invoice_only")
        .when(line_count == 0, "ledger_only")
        .when(difference == 0, "balanced")
        .when(difference < 0, "overbilled")
        .when(difference > 0, "underbilled")
    )


def booked_minus_billed() -> Column:
    """Return `booked` minus `billed`, rounded to six decimals."""
    return six_decimals(col("booked") - col("billed"))


def billed_months(lines: DataFrame) -> DataFrame:
    """Aggregate invoice lines into `line_count` and `billed` per month and non-null account name."""
    named = lines.where(col("account_name").isNotNull())
    return named.groupBy("billing_month", "account_name").agg(
        count("*").alias("line_count"), sum_units("quantity").alias("billed")
    )


def find_uninvoiced_entries(entries: DataFrame, lines: DataFrame) -> DataFrame:
    """Return entries with no invoice line for their account and month, with the account's last billed month."""
    comparable = lines.where(
        col("account_name").isNotNull() | ~col("layout").isin(TOTALLED_LAYOUTS)
    )
    months = (
        union_entries_and_lines(entries, comparable)
        .groupBy(*ACCOUNT_MONTH)
        .agg(bool_and("is_entry").alias("unbilled"))
    )
    account_window = Window.partitionBy("account_name").orderBy("billing_month")
    billed_month = when(
        ~col("unbilled") & col("account_name").isNotNull(), col("billing_month")
    )
    unbilled_months = months.withColumn(
        "last_billed_month", F.max(billed_month).over(account_window)
    ).where("unbilled")
    entry_details = entries.select(
        "entry_id", "billing_month", "account_name", "ccd_quantity"
    )
    return lookup_join(entry_details, unbilled_months.drop("unbilled"), ACCOUNT_MONTH)


def summarize_line_classes(entries: DataFrame, lines: DataFrame) -> DataFrame:
    """Total the matched, invoice-only and dropped lines and units per month and layout."""
    per_layout = [
        struct(
            lit(layout.name).alias("layout"),
            count_if(col("layout") == layout.name).alias("lines"),
            sum_units("quantity", where=col("layout") == layout.name).alias("units"),
        )
        for layout in LAYOUTS
    ]
    accounts = (
        union_entries_and_lines(entries, lines)
        .groupBy(*ACCOUNT_MONTH)
        .agg(
            bool_or("is_entry").alias("is_booked"), array(*per_layout).alias("layouts")
        )
        .select(*ACCOUNT_MONTH, "is_booked", inline("layouts"))
        .where(col("lines") > 0)
    )
    is_dropped = col("account_name").isNull() & col("layout").isin(TOTALLED_LAYOUTS)
    class_conditions = {
        "matched": ~is_dropped & col("is_booked"),
        "invoice_only": ~is_dropped & ~col("is_booked"),
        "dropped": is_dropped,
    }
    measures = [
        F.sum("lines").alias("line_count"),
        sum_units("units").alias("invoiced_units"),
    ]
    for name, condition in class_conditions.items():
        measures.append(
            F.sum(when(condition, col("lines")).otherwise(0)).alias(f"{name}_lines")
        )
        measures.append(sum_units("units", where=condition).alias(f"{name}_units"))
    return accounts.groupBy("billing_month", "layout").agg(*measures)


def scorecard(entries: DataFrame, lines: DataFrame) -> DataFrame:
    """Roll up reconciliation metrics by month and territory (`total_level` 0), by month (1) and overall (2)."""
    # Aggregating a string value forces a sort-based aggregation, so invoice lines are aggregated separately.
    booked = (
        entries.where(col("account_name").isNotNull())
        .groupBy("billing_month", "account_name")
        .agg(
            count("*").alias("entry_count"),
            sum_units("ccd_quantity").alias("booked"),
            min_by("territory", "entry_id").alias("territory"),
        )
    )
    balances = booked.join(
        billed_months(lines), ["billing_month", "account_name"], "full"
    ).fillna(0)
    is_unbooked = col("entry_count") == 0
    is_unbilled = col("line_count") == 0
    totals = (
        balances.withColumn("difference", booked_minus_billed())
        .rollup("billing_month", "territory")
        .agg(
            (grouping("billing_month") + grouping("territory"))
            .cast("int")
            .alias("total_level"),
            count("*").alias("account_months"),
            count_if(~is_unbooked & ~is_unbilled & (col("difference") == 0)).alias(
                "balanced_count"
            ),
            count_if(is_unbooked).alias("invoice_only_count"),
            count_if(is_unbilled).alias("ledger_only_count"),
            sum_units("difference").alias("net_difference"),
            sum_units(F.abs("difference")).alias("gross_difference"),
        )
    )
    return totals.where(col("account_months") > 0).select(
        "total_level", *totals.drop("total_level").columns
    )


def largest_differences(balances: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each month's top over- or underbilled accounts by absolute difference, with their share of its total."""
    candidates = balances.where(col("status").isin("overbilled", "underbilled"))
    # Spark keeps only the first `top_n` rows per month in each task before it shuffles by month.
    rank_window = Window.partitionBy("billing_month").orderBy(
        F.abs("difference").desc(), "account_name"
    )
    top_accounts = candidates.withColumn(
        "rank_no", row_number().over(rank_window)
    ).where(col("rank_no") <= top_n)
    month_totals = candidates.groupBy("billing_month").agg(
        F.sum(F.abs("difference")).alias("month_total")
    )
    share = nan_to_null(F.abs("difference") / col("month_total")).alias("month_share")
    return top_accounts.join(month_totals, "billing_month").select(
        "billing_month",
        "rank_no",
        "account_name",
        "booked",
        "billed",
        "difference",
        share,
    )


def compute_overbilling_claims(entries: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the credit to claim per account, valuing each overbilled month's excess at that month's mean price."""
    is_priced = (col("quantity") > 0) & col("price_cents").isNotNull()
    mean_price = try_divide(
        sum_units(col("quantity") * col("price_cents"), where=is_priced),
        sum_units("quantity", where=is_priced),
    )
    overbilled = account_balances(entries, lines, mean_price.alias("price")).where(
        col("status") == "overbilled"
    )
    excess = -col("difference")
    return overbilled.groupBy("account_name").agg(
        count("*").alias("month_count"),
        sum_units(excess).alias("excess_units"),
        sum_units(excess, where=col("price").isNull()).alias("unpriced_units"),
        sum_units(excess * col("price")).alias("claim_cents"),
    )


def find_excess_candidates(entries: DataFrame, lines: DataFrame) -> DataFrame:
    """For each overbilled account-month, count the lines equal to the excess and return the last one received."""
    overbilled = account_balances(entries, lines).where(col("status") == "overbilled")
    excess = negate("difference").alias("excess_units")
    excesses = materialize(overbilled.select("billing_month", "account_name", excess))
    keyed_lines = lines.select(
        *ACCOUNT_MONTH,
        six_decimals(col("quantity")).alias("excess_units"),
        "layout",
        "line_id",
        "received_at",
    )
    candidates = lookup_join(
        keyed_lines, excesses, [*ACCOUNT_MONTH, "excess_units"], "left_semi"
    ).distinct()
    layout_rank = array_position(
        lit(sorted(layout.name for layout in LAYOUTS)), col("layout")
    )
    candidate_summary = candidates.groupBy("billing_month", "account_name").agg(
        count("*").alias("candidate_count"),
        F.max(struct("received_at", "line_id", -layout_rank, "layout")).alias("latest"),
    )
    joined = excesses.join(
        candidate_summary, ["billing_month", "account_name"], "left"
    ).fillna({"candidate_count": 0})
    return joined.select(
        *excesses.columns, "candidate_count", "latest.layout", "latest.line_id"
    )
