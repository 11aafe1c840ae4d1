"""Persisted account totals, updated incrementally with invoice lines that arrive after month-end close."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from tallyframe.functions.quantities import nan_to_null
from tallyframe.operators.comparison import account_totals
from tallyframe.operators.joins import prefilter_by_keys
from tallyframe.storage.tables import KeyedTable
from tallyframe.storage.workspace import materialize, scratch_scope

KEYS = ["billing_month", "account_name"]
SCHEMA = (
    "billing_month date, account_name string, closed_quantity double, total_quantity double, "
    "late_lines bigint, change_kind string"
)


class StoredTotals:
    """Invoiced totals per month and account, both at close and to date.

    Duplicate lines count towards the totals, so batches are identified by name rather than by content: reapplying
    a batch name is a no-op. An interrupted merge leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, SCHEMA, KEYS)

    def read(self) -> DataFrame:
        return self._table.read()

    def close(self, batch_name: str, on_time_lines: DataFrame) -> None:
        """Add lines that arrived before the close of their month."""
        self._add(batch_name, on_time_lines, is_late=False)

    def merge(self, batch_name: str, late_lines: DataFrame) -> None:
        """Add late-arriving lines to the totals, upserting only the affected accounts."""
        self._add(batch_name, late_lines, is_late=True)

    def _add(self, batch_name: str, lines: DataFrame, is_late: bool) -> None:
        if batch_name in self._table.batch_names():
            return
        with scratch_scope():
            batch_totals = materialize(
                account_totals(lines, ["billing_month"], count("*").alias("lines"))
            )
            existing_totals = prefilter_by_keys(self.read(), batch_totals, KEYS)
            merged = batch_totals.withColumnRenamed("total_quantity", "units").join(
                existing_totals, KEYS, "left"
            )
            self._table.upsert(
                batch_name, merged.withColumns(_build_merge_updates(lit(is_late)))
            )


def _build_merge_updates(is_late: Column) -> dict[str, Column]:
    def add_units(quantity_col: str, has_prior_total: Column) -> Column:
        return nan_to_null(
            col("units") + when(has_prior_total, col(quantity_col)).otherwise(0.0)
        )

    was_closed = col("change_kind").isin("unchanged", "updated").eqNullSafe(True)
    closed_quantity = when(is_late, col("closed_quantity")).otherwise(
        add_units("closed_quantity", was_closed)
    )
    late_line_count = coalesce("late_lines", lit(0)) + when(
        is_late, col("lines")
    ).otherwise(0)
    return {
        "closed_quantity": closed_quantity,
        "total_quantity": add_units("total_quantity", col("change_kind").isNotNull()),
        "late_lines": late_line_count,
        "change_kind": when(is_late & ~was_closed, "inserted")
        .when(late_line_count > 0, "updated")
        .otherwise("unchanged"),
    }
