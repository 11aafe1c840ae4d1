"""Alerts for invoiced accounts that have no ledger entry by their deadline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, struct, when
from pyspark.sql.streaming import DataStreamWriter

from tallyframe.functions.dates import add_days
from tallyframe.operators.balances import ACCOUNT_MONTH, union_entries_and_lines
from tallyframe.storage.tables import AppendTable, SnapshotTable
from tallyframe.streaming.batches import collect_distinct_dates, for_each_update

DEADLINE_SCHEMA = (
    "billing_month date, account_name string, first_line_id bigint, due_at timestamp"
)


class UnbookedAlerts:
    """Appends to `alerts` each account-month with no ledger entry `grace_days` after its first invoice line.

    The state store holds each account's first line and first entry. Event time is `received_at`, and each
    stream has its own high-water mark (its clock column), so a lagging ledger feed raises no false alerts.
    Pending deadlines and both high-water marks are persisted with every batch.
    """

    def __init__(self, spark: SparkSession, folder: str, grace_days: int = 30):
        self.folder = folder
        self.grace_days = grace_days
        self.alerts = AppendTable(
            spark, f"{folder}/alerts", DEADLINE_SCHEMA, dated_by="billing_month"
        )
        # The single row with a null account name stores the high-water marks.
        self._agenda = SnapshotTable(
            spark,
            f"{folder}/agenda",
            f"{DEADLINE_SCHEMA}, ledger_clock timestamp, invoice_clock timestamp",
        )

    def writer(self, entries_df: DataFrame, lines_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer. Each input stream must arrive in `received_at` order."""
        is_entry = col("is_entry")
        received_at = col("received_at")
        accounts_df = (
            union_entries_and_lines(entries_df, lines_df)
            .groupBy(*ACCOUNT_MONTH)
            .agg(
                F.min(when(~is_entry, struct("received_at", "line_id"))).alias(
                    "first_line"
                ),
                F.min(when(is_entry, received_at)).alias("booked_at"),
                F.max(when(is_entry, received_at)).alias("ledger_clock"),
                F.max(when(~is_entry, received_at)).alias("invoice_clock"),
            )
        )
        return for_each_update(accounts_df, self._handle, self)

    def pending(self) -> DataFrame:
        """Return the deadlines that have not yet been met or raised an alert."""
        return self._without_alert(self._deadlines())

    def close(self) -> None:
        """Raise alerts for all pending deadlines. Call this after the streams have ended and the job has stopped."""
        self.alerts.append(f"close-{len(self._agenda.batch_names())}", self.pending())

    def _handle(self, updates_df: DataFrame, batch_name: str) -> None:
        due_at = add_days("first_line.received_at", self.grace_days)
        is_booked_on_time = (col("booked_at") <= due_at).eqNullSafe(True)
        unmet_df = updates_df.where(
            col("account_name").isNotNull() & due_at.isNotNull() & ~is_booked_on_time
        ).select(
            *ACCOUNT_MONTH,
            col("first_line.line_id").alias("first_line_id"),
            due_at.alias("due_at"),
        )
        unchanged_df = (
            self._deadlines()
            .where(~self._has_passed())
            .join(updates_df, ACCOUNT_MONTH, "left_anti")
        )
        pending_df = self._without_alert(unchanged_df.unionByName(unmet_df))
        high_water_marks_df = (
            self._agenda.read()
            .unionByName(updates_df, allowMissingColumns=True)
            .agg(
                *(
                    F.max(column).alias(column)
                    for column in ("ledger_clock", "invoice_clock")
                )
            )
        )
        self._agenda.replace(
            batch_name,
            pending_df.unionByName(high_water_marks_df, allowMissingColumns=True),
        )
        self.alerts.append(batch_name, self._deadlines().where(self._has_passed()))

    def _deadlines(self) -> DataFrame:
        """Return the deadlines that were pending before the latest batch raised its alerts."""
        return (
            self._agenda.read()
            .where(col("account_name").isNotNull())
            .select(*self.alerts.columns)
        )

    def _without_alert(self, deadlines_df: DataFrame) -> DataFrame:
        return deadlines_df.join(
            self.alerts.read(collect_distinct_dates(deadlines_df)),
            ACCOUNT_MONTH,
            "left_anti",
        )

    def _has_passed(self) -> Column:
        """Return the expiry condition: no future entry can meet the deadline and no earlier line can still arrive."""
        ledger_cutoff = col("ledger_clock")
        invoice_cutoff = add_days("invoice_clock", self.grace_days)
        high_water_marks_df = self._agenda.read().where(
            ledger_cutoff.isNotNull() & invoice_cutoff.isNotNull()
        )
        return (
            col("due_at")
            < high_water_marks_df.select(least(ledger_cutoff, invoice_cutoff)).scalar()
        ).eqNullSafe(True)
