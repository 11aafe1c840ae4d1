"""Deduplicate invoice lines across micro-batches, no matter how late a duplicate arrives."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.functions.dates import utc_day
from tallyframe.storage.tables import AppendTable
from tallyframe.streaming.batches import collect_distinct_dates

LINE_KEY = ["line_id", "layout"]


class LineDeduplicator:
    """Maintains a deduplicated table of all lines seen so far, with the additional columns in `schema`.

    A watermark would drop late lines, and deduplicating without one keeps every id ever seen in the state store.
    A duplicate matches its original in every column, including `received_at`, so each batch is only checked
    against stored lines from the same dates and reads no files from other months.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        schema = f"line_id bigint, layout string, received_day date, {schema}"
        self._table = AppendTable(spark, path, schema, dated_by="received_day")

    def admit(self, batch_name: str, lines_df: DataFrame) -> DataFrame:
        """Store and return the lines not seen in earlier batches. Replaying a batch returns the same rows."""
        incoming_df = lines_df.withColumn(
            "received_day", utc_day("received_at")
        ).select(*self._table.columns)
        existing_df = self._table.read(
            collect_distinct_dates(incoming_df, "received_day")
        )
        self._table.append(
            batch_name,
            incoming_df.distinct().join(
                existing_df.select(*LINE_KEY), LINE_KEY, "left_anti"
            ),
        )
        return self._table.read_batch(batch_name)
