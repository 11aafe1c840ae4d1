"""Apply corrections to ledger entries to derive each entry's latest state and full version history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, struct

from tallyframe.functions.quantities import nan_to_null
from tallyframe.operators.running import (
    OrderedScan,
    with_running_aggregates,
    running_last,
)

APPLIED_KINDS = ["add", "replace", "void"]
ENTRY_VALUES = ["billing_month", "account_name", "ccd_quantity"]


def is_applied() -> Column:
    """Return whether a correction's `change_kind` modifies the ledger. The result is never null."""
    return col("change_kind").isin(APPLIED_KINDS).eqNullSafe(True)


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest add, replace or void correction for each entry, regardless of arrival order."""
    change = struct(
        "changed_at",
        "correction_id",
        (col("change_kind") == "void").alias("voided"),
        *ENTRY_VALUES
    )
    return (
        _filter_applied(corrections)
        .groupBy("entry_id")
        .agg(F.max(change).alias("winner"))
        .select("entry_id", "winner.*")
    )


def entry_versions(entries: DataFrame, corrections: DataFrame) -> DataFrame:
    """Build each entry's SCD Type 2 history, with `valid_from` inclusive and `valid_to` exclusive.

    The originally booked version has a null `valid_from` and `correction_id`; a current version has a null `valid_to`.
    A void closes a version without opening a new one. If changes share a timestamp, only the last takes effect.
    """
    changes = _filter_applied(corrections).select(
        "entry_id",
        *ENTRY_VALUES,
        "correction_id",
        "change_kind",
        col("changed_at").alias("valid_from")
    )
    states = entries.select("entry_id", *ENTRY_VALUES).unionByName(
        changes.distinct(), allowMissingColumns=True
    )
    newest_first = OrderedScan(
        [desc_nulls_last("valid_from"), desc("correction_id")],
        {"valid_to": running_last(col("valid_from"))},
        include_current=False,
    )
    versions = with_running_aggregates(
        states, ["entry_id"], newest_first, skewed_like=corrections
    )
    was_never_effective = (col("change_kind") == "void") | (
        col("valid_from") == col("valid_to")
    )
    return versions.where(~was_never_effective.eqNullSafe(True)).drop("change_kind")


def _filter_applied(corrections: DataFrame) -> DataFrame:
    return corrections.where(is_applied()).withColumn(
        "ccd_quantity", nan_to_null("ccd_quantity")
    )
