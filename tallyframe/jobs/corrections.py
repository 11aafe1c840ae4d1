"""Persisted ledger and report tables, updated incrementally from corrections to ledger entries."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, coalesce, col, count, lit, struct, when

from tallyframe.operators.balances import ACCOUNT_MONTH
from tallyframe.operators.comparison import match_entries
from tallyframe.operators.entry_history import is_applied, get_latest_corrections
from tallyframe.operators.joins import lookup_join, prefilter_by_keys, null_safe_join
from tallyframe.sources.books import SCHEMAS
from tallyframe.storage.tables import AppendTable, KeyedTable
from tallyframe.storage.workspace import materialize, scratch_scope

LEDGER_SCHEMA = (
    "entry_id bigint, billing_month date, account_name string, ccd_quantity double, territory string, "
    "correction_id bigint, changed_at timestamp, voided boolean"
)
INITIAL_BATCH = "load"
REPORT_KEYS = ["billing_month", "account_name", "entry_id"]
REPORT_COLUMNS = [
    *REPORT_KEYS,
    "row_kind",
    "ccd_quantity",
    "total_quantity",
    "difference",
]
REPORT_SCHEMA = (
    "billing_month date, account_name string, entry_id bigint, row_kind string, ccd_quantity double, "
    "total_quantity double, difference double"
)


class StoredLedger:
    """The ledger with its corrections applied.

    Each entry records the correction that last changed it, and a voided entry is kept as a tombstone. A stale,
    late-arriving correction therefore cannot overwrite or restore an entry, and a replayed one is a no-op.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._entries = KeyedTable(
            spark, f"{folder}/ledger", LEDGER_SCHEMA, ["entry_id"]
        )
        self._set_aside = AppendTable(
            spark, f"{folder}/set_aside", SCHEMAS["ledger_corrections"]
        )

    def read(self) -> DataFrame:
        return self._entries.read().where(~col("voided")).drop("changed_at", "voided")

    def corrected_entries(self) -> DataFrame:
        """Return the latest correction per entry across all merged batches, for `StoredReport.refresh`."""
        return self._entries.read().where(col("correction_id").isNotNull())

    def set_aside(self) -> DataFrame:
        """Return the deduplicated corrections that were quarantined because their kind is unknown."""
        return self._set_aside.read()

    def load(self, batch_name: str, entries: DataFrame) -> None:
        """Upsert new `entries`, unless a batch with this name was already loaded.

        A correction that arrived before its entry takes precedence, and only the territory comes from the entry.
        """
        value_cols = [
            "billing_month",
            "account_name",
            "ccd_quantity",
            "correction_id",
            "changed_at",
            "voided",
        ]
        defaults = {
            "correction_id": lit(None).cast("bigint"),
            "changed_at": lit(None).cast("timestamp"),
            "voided": lit(False),
        }
        prior_corrections = self.corrected_entries().select(
            "entry_id", struct(*value_cols).alias("corrected")
        )
        joined = entries.withColumns(defaults).join(
            prior_corrections, "entry_id", "left"
        )
        merged = joined.select(
            "entry_id",
            "territory",
            coalesce("corrected", struct(*value_cols)).alias("values"),
        )
        self._entries.upsert(
            batch_name, merged.select("entry_id", "territory", "values.*")
        )

    def merge(self, batch_name: str, corrections: DataFrame) -> None:
        """Apply `corrections`, unless a batch with this name was already merged. Only changed entries are written."""
        if batch_name in self._set_aside.batch_names():
            return
        existing = self._entries.read().select(
            "entry_id",
            "territory",
            struct("changed_at", "correction_id").alias("applied"),
        )
        is_newer = col("applied").isNull() | (
            struct("changed_at", "correction_id") > col("applied")
        )
        with scratch_scope():
            latest = materialize(get_latest_corrections(corrections))
            joined = latest.join(
                prefilter_by_keys(existing, latest, ["entry_id"]), "entry_id", "left"
            )
            self._entries.upsert(batch_name, joined.where(is_newer))

        rejected = corrections.where(~is_applied()).distinct()
        self._set_aside.append(
            batch_name, rejected.join(self.set_aside(), "correction_id", "left_anti")
        )


class StoredReport:
    """A comparison of ledger entries with invoice totals, maintained incrementally without rereading invoices.

    Every total is stored on matched rows or on an invoice-only row, so a corrected account can be recomputed
    from the report alone.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark, path, f"{REPORT_SCHEMA}, removed boolean", REPORT_KEYS
        )

    def read(self) -> DataFrame:
        return self._table.read().where(~col("removed")).drop("removed")

    def load(self, entries: DataFrame, totals: DataFrame) -> None:
        """Store the initial comparison of the uncorrected ledger. Does nothing if it was already loaded."""
        self._table.upsert(
            INITIAL_BATCH,
            build_entry_report(entries, totals).withColumn("removed", lit(False)),
        )

    def refresh(self, corrections: DataFrame) -> DataFrame:
        """Apply `corrections`, as produced by `get_latest_corrections`, and return the `removed` and `added` rows."""
        report = self.read()
        corrections = materialize(corrections)
        entries = report.where(col("entry_id").isNotNull())
        upserts = corrections.where(~col("voided"))
        superseded = entries.join(corrections, "entry_id", "left_semi")
        affected_keys = (
            superseded.select(*ACCOUNT_MONTH)
            .union(upserts.select(*ACCOUNT_MONTH))
            .distinct()
        )

        before = materialize(
            lookup_join(report, affected_keys, ACCOUNT_MONTH, "left_semi")
        )
        unchanged = before.where(col("entry_id").isNotNull()).join(
            corrections, "entry_id", "left_anti"
        )
        totals = before.select(*ACCOUNT_MONTH, "total_quantity").distinct()
        after = build_entry_report(
            unchanged.unionByName(upserts, allowMissingColumns=True), totals
        )

        changes = materialize(_diff_reports(before, after))
        if not changes.isEmpty():
            added = changes.where(~col("removed"))
            tombstones = null_safe_join(
                changes.where("removed"),
                added.select(*REPORT_KEYS),
                REPORT_KEYS,
                "left_anti",
            )
            self._table.upsert(
                f"refresh-{len(self._table.batch_names())}",
                added.unionByName(tombstones),
            )
        return _to_changelog(changes)

    def changes_since_load(self) -> DataFrame:
        """Return the net `removed` and `added` rows across all refreshes since the initial load."""
        initial = self._table.read_batch(INITIAL_BATCH)
        batches = (
            self._table.read_batch(name)
            for name in self._table.batch_names()
            if name.startswith("refresh-")
        )
        affected_keys = reduce(DataFrame.union, batches, initial.limit(0)).select(
            *REPORT_KEYS
        )
        before, after = (
            null_safe_join(df, affected_keys, REPORT_KEYS, "left_semi")
            for df in (initial, self.read())
        )
        return _to_changelog(_diff_reports(before, after))


def _diff_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the symmetric difference of two report versions, flagging rows found only in `before` as `removed`."""
    versions = before.withColumn("removed", lit(True)).unionByName(
        after.withColumn("removed", lit(False))
    )
    counts = versions.groupBy(*REPORT_COLUMNS).agg(
        count("*").alias("times"), bool_and("removed").alias("removed")
    )
    return counts.where(col("times") == 1).drop("times")


def _to_changelog(changes: DataFrame) -> DataFrame:
    change_kind = when(col("removed"), "removed").otherwise("added")
    return changes.select(change_kind.alias("change_kind"), *REPORT_COLUMNS)


def build_entry_report(entries: DataFrame, totals: DataFrame) -> DataFrame:
    """Compare monthly `totals` with `entries`, keeping the `entry_id` on each matched row."""
    return match_entries(
        entries.select(*REPORT_KEYS, "ccd_quantity"),
        totals,
        ["billing_month"],
        totalled=True,
    )
