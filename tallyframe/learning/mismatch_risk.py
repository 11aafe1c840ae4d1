"""Score a month's booked accounts by the risk of a mismatch between their invoices and the ledger."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lag,
    least,
    lit,
    log1p,
    rint,
    when,
)

from tallyframe.learning import classifier
from tallyframe.operators.balances import account_balances
from tallyframe.operators.trends import account_history_window
from tallyframe.storage.workspace import materialize

MISMATCH_TYPES = ["ledger_only", "invoice_only", "overbilled", "underbilled"]


def mismatch_risks(
    entries: DataFrame, lines: DataFrame, target_month: date | None
) -> DataFrame:
    """Return each account booked in `target_month` with its `risk_score` and actual `mismatched` label.

    Each booked month before `target_month` is a training example. Features use only that month's ledger entries and
    the account's earlier months, so a month's invoice lines cannot leak into its own score.
    """
    month = col("billing_month")
    target_month = lit(target_month).cast("date")
    balances = account_balances(
        entries.where(month <= target_month),
        lines.where(month <= target_month),
        count("ccd_quantity").alias("filled_entries"),
        count("quantity").alias("filled_lines"),
        count_if(col("entry_kind") == "Replace").alias("replacements"),
        (F.min("ccd_quantity") == F.max("ccd_quantity")).alias("entries_alike"),
    ).withColumn("label", ~col("difference").eqNullSafe(0))
    features = _history_features() | _booking_features()
    booked = balances.withColumns(features).where(col("entry_count") > 0)
    feature_table = materialize(
        booked.select("account_name", "billing_month", "label", *features)
    )
    examples = classifier.with_features(feature_table, [col(name) for name in features])

    model = classifier.fit(examples.where(month < target_month), len(features))
    scored = classifier.score(
        model, examples.where(month == target_month), "risk_score"
    )
    return scored.select("account_name", col("label").alias("mismatched"), "risk_score")


def _history_features() -> dict[str, Column]:
    """Return features that summarize the account's earlier months and compare them with the current booking."""
    history_window = account_history_window().rowsBetween(Window.unboundedPreceding, -1)
    month_count = count("*").over(history_window)
    status = col("status")

    def smoothed_rate(condition: Column) -> Column:
        """Return the historical rate of `condition`, smoothed towards a prior of 1/4 when the history is short."""
        return (count_if(condition).over(history_window) + 0.5) / (month_count + 2)

    growth = _log_magnitude("booked") - avg(
        when(col("line_count") > 0, _log_magnitude("billed"))
    ).over(history_window)
    lines_per_unit = (F.sum("line_count").over(history_window) + 1) / (
        F.sum(F.abs("billed")).over(history_window) + 3
    )
    return {
        "mismatch_rate": smoothed_rate(col("label")),
        "mismatch_rate_squared": smoothed_rate(col("label")) ** 2,
        "unreadable_rate": smoothed_rate(col("filled_lines") < col("line_count")),
        **{f"{kind}_rate": smoothed_rate(status == kind) for kind in MISMATCH_TYPES},
        **{
            f"was_{kind}": lag(status).over(account_history_window()) == kind
            for kind in MISMATCH_TYPES
        },
        "is_new": month_count == 0,
        "newness": 1 / (month_count + 1),
        "usual_lines": log1p(avg("line_count").over(history_window)),
        # Each additional invoice line increases the risk of a data entry error.
        "expected_lines": log1p(F.abs("booked") * lines_per_unit),
        "above_usual": greatest(growth, lit(0)),
        "below_usual": least(growth, lit(0)),
    }


def _booking_features() -> dict[str, Column]:
    """Return features derived only from the current month's ledger entries."""
    booked = col("booked")
    entry_count = col("entry_count")
    non_null_count = col("filled_entries")
    return {
        "booked_size": _log_magnitude("booked"),
        "is_zero": booked == 0,
        "is_negative": booked < 0,
        "is_fraction": booked != rint(booked),
        "has_blank_entry": non_null_count < entry_count,
        "has_several_entries": entry_count > 1,
        "looks_keyed_twice": (non_null_count > 1) & col("entries_alike"),
        "has_replacement": col("replacements") > 0,
        "has_only_replacements": col("replacements") == entry_count,
    }


def _log_magnitude(quantity_col: str) -> Column:
    return log1p(F.abs(quantity_col))
