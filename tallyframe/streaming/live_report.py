"""Incrementally update the matched and invoice-only report from a totalled layout's invoice line stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tallyframe.jobs.corrections import REPORT_KEYS, REPORT_SCHEMA, build_entry_report
from tallyframe.operators.comparison import account_totals
from tallyframe.storage.tables import KeyedTable
from tallyframe.streaming.batches import collect_distinct_dates, for_each_update


class LiveReport:
    """Maintains a running total per month and account, and upserts `report` rows for the totals that change.

    There is no watermark, because lines are accepted however late they arrive. Partial aggregation before the
    shuffle means a hot account sends only one row per task to the state store.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.report = KeyedTable(
            spark,
            f"{folder}/report",
            f"{REPORT_SCHEMA}, last_received_at timestamp",
            REPORT_KEYS,
        )

    def writer(self, entries_df: DataFrame, lines_df: DataFrame) -> DataStreamWriter:
        """Build a writer that compares the `lines_df` stream with the static ledger `entries_df`."""

        def process_batch(updated_totals_df: DataFrame, batch_name: str) -> None:
            month_entries_df = entries_df.where(
                col("billing_month").isin(collect_distinct_dates(updated_totals_df))
            )
            self.report.upsert(
                batch_name, build_entry_report(month_entries_df, updated_totals_df)
            )

        totals_df = account_totals(
            lines_df, ["billing_month"], F.max("received_at").alias("last_received_at")
        )
        return for_each_update(totals_df, process_batch, self)
