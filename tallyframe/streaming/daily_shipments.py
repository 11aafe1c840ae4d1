"""Streaming aggregation of invoice lines into invoiced units per shipping day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tallyframe.functions.dates import add_days, utc_day
from tallyframe.functions.quantities import sum_units
from tallyframe.storage.tables import SnapshotTable
from tallyframe.streaming.batches import for_each_batch
from tallyframe.streaming.seen_lines import LineDeduplicator

SCHEMA = "layout string, ship_day date, line_count bigint, units double, late_lines bigint, late_units double"


class DailyShipments:
    """Maintains `totals` of deduplicated lines per layout and UTC shipping day, with subtotals for late lines.

    Daily totals are never finalized, because a watermark would drop the late lines this job needs to count.
    """

    def __init__(self, spark: SparkSession, folder: str, late_after_days: int = 14):
        self.folder = folder
        self.late_after_days = late_after_days
        self.totals = SnapshotTable(spark, f"{folder}/totals", SCHEMA)
        self._seen = LineDeduplicator(
            spark, f"{folder}/seen", "ship_day date, quantity double, is_late boolean"
        )

    def writer(self, lines_df: DataFrame) -> DataStreamWriter:
        """Build a writer that aggregates the `lines_df` stream, which may mix layouts and arrive out of order."""
        is_late = col("received_at") > add_days("shipped_at", self.late_after_days)
        enriched_df = lines_df.withColumns(
            {"ship_day": utc_day("shipped_at"), "is_late": is_late.eqNullSafe(True)}
        )
        return for_each_batch(enriched_df, self._handle, self)

    def _handle(self, batch_df: DataFrame, batch_name: str) -> None:
        new_lines_df = self._seen.admit(batch_name, batch_df).select(
            "layout",
            "ship_day",
            lit(1).alias("line_count"),
            col("quantity").alias("units"),
            col("is_late").cast("int").alias("late_lines"),
            when(col("is_late"), col("quantity")).alias("late_units"),
        )
        totals_df = (
            self.totals.read()
            .unionByName(new_lines_df)
            .groupBy("layout", "ship_day")
            .agg(
                *(
                    F.sum(column).alias(column)
                    for column in ("line_count", "late_lines")
                ),
                *(
                    sum_units(column).alias(column)
                    for column in ("units", "late_units")
                ),
            )
        )
        self.totals.replace(batch_name, totals_df)
