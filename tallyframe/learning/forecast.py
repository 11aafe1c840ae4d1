"""Forecast each account's invoiced units for a month, so that costs can be accrued early."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    map_contains_key,
    map_from_entries,
    map_keys,
    sequence,
    size,
    struct,
    transform,
    when,
)

from tallyframe.functions.dates import month_index
from tallyframe.functions.quantities import finite_or_zero, array_median
from tallyframe.storage.workspace import materialize

# Accounts are grouped by their number of billed months, capped at this value.
SETTLED_AFTER = 4
FACTORS = [1.0, 0.95, 1.05, 0.9, 1.1, 0.8, 1.2, 0.65, 0.5, 0.25, 0.0]


def forecast_month(
    billed: DataFrame, target_month: date | None, backtest_months: int = 3
) -> DataFrame:
    """Forecast `target_month` for accounts billed in the previous month, using all earlier `billed_months`.

    The forecast is the account's monthly median, which minimizes absolute error and is robust to bulk orders, times
    a scaling factor. The factor minimizes the error over the last `backtest_months` for accounts with the same history
    length, which matters because a name seen only once is often a typo that never recurs.
    """
    lag = month_index(lit(target_month).cast("date")) - month_index("billing_month")
    # The map has at most one entry per calendar month, so its size is bounded.
    billed_by_lag = map_from_entries(collect_list(struct(lag, "billed"))).alias(
        "by_age"
    )
    accounts = materialize(
        billed.where(lag >= 0).groupBy("account_name").agg(billed_by_lag)
    )

    errors = [
        F.sum(F.abs(finite_or_zero(col("actual_units")) - col("median") * factor))
        for factor in FACTORS
    ]
    backtest = (
        _build_as_of_snapshots(accounts, range(1, backtest_months + 1))
        .groupBy("months_seen")
        .agg(array(*errors))
    )
    factor = lit(1.0)
    # Safe to collect: there are at most `SETTLED_AFTER` rows.
    for months_seen, total_errors in backtest.collect():
        best_index = min(
            range(len(FACTORS)), key=lambda index: round(total_errors[index], 3)
        )
        factor = when(col("months_seen") == months_seen, FACTORS[best_index]).otherwise(
            factor
        )

    return _build_as_of_snapshots(accounts, range(1)).select(
        "account_name",
        lit(target_month).cast("date").alias("billing_month"),
        "previous_units",
        "actual_units",
        finite_or_zero(col("median") * factor).alias("forecast_units"),
    )


def _build_as_of_snapshots(accounts: DataFrame, lags: range) -> DataFrame:
    """Return a point-in-time snapshot for each month offset in `lags`, covering accounts billed the month before."""
    lag = col("age")
    active_accounts = accounts.withColumn("age", explode(lit(list(lags)))).where(
        map_contains_key("by_age", lag + 1)
    )
    prior_lags = F.filter(map_keys("by_age"), lambda prior_lag: prior_lag > lag)
    snapshots = active_accounts.withColumn("seen", prior_lags)
    # Zero-fill months with no invoice lines, but only from the account's first month onwards.
    history = transform(
        sequence(lag + 1, array_max("seen")),
        lambda prior_lag: finite_or_zero(col("by_age")[prior_lag]),
    )
    return snapshots.withColumn("history", history).select(
        "account_name",
        col("by_age")[lag + 1].alias("previous_units"),
        when(map_contains_key("by_age", lag), col("by_age")[lag])
        .otherwise(0.0)
        .alias("actual_units"),
        least(size("seen"), lit(SETTLED_AFTER)).alias("months_seen"),
        greatest(array_median(col("history")), lit(0.0)).alias("median"),
    )
