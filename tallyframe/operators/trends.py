"""Month-over-month trends in account balances.

These operators work on one row per account and month, such as `account_balances` or `billed_months`. An account's
window partition is therefore bounded by the number of months, regardless of how many lines the account has.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    greatest,
    inline,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    size,
    struct,
    transform,
    when,
)

from tallyframe.functions.dates import month_index
from tallyframe.functions.quantities import (
    array_median,
    nan_to_null,
    six_decimals,
    sum_units,
)
from tallyframe.layouts import LAYOUTS
from tallyframe.operators.balances import ABSENT


def account_history_window() -> WindowSpec:
    """Return a window partitioned by account and ordered by ascending billing month."""
    return Window.partitionBy("account_name").orderBy("billing_month")


def adjacent_month_value(column: str, offset: int) -> Column:
    """Return the account's `column` in the previous (-1) or next (1) calendar month, or null if it has no such row."""
    adjacent_row = lead(
        struct("billing_month", col(column).alias("value")), offset
    ).over(account_history_window())
    return when(
        adjacent_row["billing_month"] == add_months("billing_month", offset),
        adjacent_row["value"],
    )


def running_balances(balances: DataFrame) -> DataFrame:
    """Compute each account's cumulative difference and the month since which it has been non-zero."""
    window = account_history_window()
    cumulative = balances.withColumn(
        "running_difference", six_decimals(F.sum("difference").over(window))
    )
    previous_is_zero = lag("running_difference", 1, 0.0).over(window) == 0
    open_since = F.max(when(col("opens"), col("billing_month"))).over(window)
    return cumulative.withColumn("opens", previous_is_zero).select(
        "account_name",
        "billing_month",
        "difference",
        "running_difference",
        when(col("running_difference") != 0, open_since).alias("open_since"),
    )


def aged_balances(balances: DataFrame) -> DataFrame:
    """Aggregate the accounts whose latest running balance is non-zero by `direction` and `open_since`."""
    latest = (
        running_balances(balances)
        .groupBy("account_name")
        .agg(
            *(
                max_by(column, "billing_month").alias(column)
                for column in ("running_difference", "open_since")
            )
        )
    )
    balance = col("running_difference")
    direction = (
        when(balance < 0, "overbilled").otherwise("underbilled").alias("direction")
    )
    return (
        latest.where(balance != 0)
        .groupBy("open_since", direction)
        .agg(
            count("*").alias("account_count"),
            F.sum(F.abs(balance)).alias("open_units"),
            F.max(F.abs(balance)).alias("largest_units"),
        )
    )


def layout_changes(lines: DataFrame) -> DataFrame:
    """The months in which an account was billed in other `layouts`, like `legacy+summary`, than the time before."""
    used_layouts = [
        when(bool_or(col("layout") == layout.name), layout.name) for layout in LAYOUTS
    ]
    named_lines = lines.where(col("account_name").isNotNull())
    monthly_layouts = named_lines.groupBy("account_name", "billing_month").agg(
        concat_ws("+", *used_layouts).alias("layouts")
    )
    with_previous = monthly_layouts.withColumns(
        {
            "previous_month": lag("billing_month").over(account_history_window()),
            "previous_layouts": lag("layouts").over(account_history_window()),
        }
    )
    return with_previous.where(col("layouts") != col("previous_layouts"))


def offsetting_months(balances: DataFrame) -> DataFrame:
    """Return non-overlapping pairs of consecutive months whose differences net to zero, pairing the earliest first."""

    def cancels_adjacent_month(offset: int) -> Column:
        return (-adjacent_month_value("difference", offset)).eqNullSafe(
            col("difference")
        )

    flagged = balances.where(col("difference") != 0).withColumns(
        {
            "cancels_previous": cancels_adjacent_month(-1),
            "cancels_next": cancels_adjacent_month(1),
        }
    )
    # In a run of alternating differences, start a pair at every second month so that pairs do not overlap.
    run_start = F.max(when(~col("cancels_previous"), col("billing_month"))).over(
        account_history_window()
    )
    with_run_position = flagged.withColumn(
        "place_in_run", month_index("billing_month") - month_index(run_start)
    )
    return with_run_position.where(
        col("cancels_next") & (col("place_in_run") % 2 == 0)
    ).select(
        "account_name",
        col("billing_month").alias("first_month"),
        add_months("billing_month", 1).alias("second_month"),
        col("difference").alias("first_difference"),
    )


def unbooked_streaks(balances: DataFrame) -> DataFrame:
    """Return each account's streaks of consecutive months with lines but no ledger entry, and the next booked month."""
    is_booked = col("entry_count") > 0
    following_window = account_history_window().rowsBetween(
        1, Window.unboundedFollowing
    )
    next_booked_month = F.min(when(is_booked, col("billing_month"))).over(
        following_window
    )
    unbooked = balances.withColumn("next_booked_month", next_booked_month).where(
        ~is_booked
    )
    streak_id = month_index("billing_month") - row_number().over(
        account_history_window()
    )
    streaks = (
        unbooked.withColumn("streak", streak_id)
        .groupBy("account_name", "streak")
        .agg(
            F.min("billing_month").alias("first_month"),
            F.max("billing_month").alias("last_month"),
            count("*").cast("int").alias("month_count"),
            sum_units("billed").alias("billed_units"),
            F.min("next_booked_month").alias("next_booked_month"),
        )
    )
    return streaks.drop("streak")


def transition_counts(balances: DataFrame) -> DataFrame:
    """Count accounts per status transition for each month with any activity."""

    def build_transition(
        month: Column, previous_status: Column, current_status: Column
    ) -> Column:
        return struct(
            month.alias("billing_month"),
            previous_status.alias("previous_status"),
            current_status.alias("status"),
        )

    month = col("billing_month")
    status = col("status")
    absent = lit(ABSENT)
    incoming_transition = build_transition(
        month, coalesce(adjacent_month_value("status", -1), absent), status
    )
    exit_transition = when(
        adjacent_month_value("status", 1).isNull(),
        build_transition(add_months(month, 1), status, absent),
    )
    transitions = balances.select(
        array(incoming_transition, exit_transition).alias("moves")
    ).select(inline("moves"))
    counts = (
        transitions.where(month.isNotNull())
        .groupBy(*transitions.columns)
        .agg(count("*").alias("account_count"))
    )
    is_active = bool_or(status != ABSENT).over(Window.partitionBy("billing_month"))
    return (
        counts.withColumn("is_active", is_active).where("is_active").drop("is_active")
    )


def find_outlier_months(
    monthly_billed: DataFrame, min_months: int = 6, min_score: float = 6.0
) -> DataFrame:
    """Return the months that are more than `min_score` median absolute deviations from their account's median."""
    months = collect_list(struct("billing_month", "billed")).alias("months")
    accounts = (
        monthly_billed.groupBy("account_name")
        .agg(months)
        .where(size("months") >= min_months)
    )
    abs_deviations = transform(
        "months.billed", lambda units: F.abs(units - col("usual_units"))
    )
    account_stats = accounts.withColumn(
        "usual_units", array_median(col("months.billed"))
    ).withColumn("usual_deviation", array_median(abs_deviations))
    score = nan_to_null(
        (col("billed") - col("usual_units")) / greatest("usual_deviation", lit(1.0))
    )
    return (
        account_stats.select(
            "account_name", inline("months"), "usual_units", "usual_deviation"
        )
        .withColumn("outlier_score", score)
        .where(six_decimals(F.abs("outlier_score")) > min_score)
    )
