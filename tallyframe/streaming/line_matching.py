"""Line-level matching between a stream of ledger entries and a stream of invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest
from pyspark.sql.streaming import DataStreamWriter

from tallyframe.operators.balances import ACCOUNT_MONTH, union_entries_and_lines
from tallyframe.operators.comparison import difference
from tallyframe.operators.joins import many_to_many_join
from tallyframe.storage.tables import AppendTable
from tallyframe.streaming.batches import collect_distinct_dates, for_each_batch

ARRIVAL_SCHEMA = (
    "is_entry boolean, billing_month date, account_name string, entry_id bigint, ccd_quantity double, "
    "line_id bigint, quantity double, received_at timestamp"
)
PAIR_SCHEMA = (
    "entry_id bigint, line_id bigint, billing_month date, account_name string, ccd_quantity double, "
    "total_quantity double, difference double, matched_at timestamp"
)


class LineMatching:
    """Appends each matching entry-line pair to `pairs` as soon as both sides have arrived.

    A match can arrive arbitrarily late, so no history can be evicted. A stream-stream join would keep all history
    in the state store, with all rows of a hot account in one partition. Instead, history is stored in a Parquet
    table, and each micro-batch is joined with the history for its own billing months only.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.pairs = AppendTable(spark, f"{folder}/pairs", PAIR_SCHEMA)
        self._arrivals = AppendTable(
            spark, f"{folder}/arrivals", ARRIVAL_SCHEMA, dated_by="billing_month"
        )

    def writer(self, entries_df: DataFrame, lines_df: DataFrame) -> DataStreamWriter:
        """Build a writer that matches the `entries_df` and `lines_df` streams, which may arrive in any order."""
        combined_df = union_entries_and_lines(entries_df, lines_df).select(
            *self._arrivals.columns
        )
        return for_each_batch(combined_df, self._handle, self)

    def _handle(self, batch_df: DataFrame, batch_name: str) -> None:
        self._arrivals.append(batch_name, batch_df)
        new_df = self._arrivals.read_batch(batch_name)
        old_df = self._arrivals.read(
            collect_distinct_dates(new_df), without_batch=batch_name
        )
        self.pairs.append(
            batch_name,
            _pairs(old_df.unionByName(new_df), new_df).unionByName(
                _pairs(new_df, old_df)
            ),
        )


def _pairs(entry_source_df: DataFrame, line_source_df: DataFrame) -> DataFrame:
    entries_df = entry_source_df.where("is_entry").select(
        *ACCOUNT_MONTH,
        "entry_id",
        "ccd_quantity",
        col("received_at").alias("booked_at"),
    )
    lines_df = line_source_df.where(~col("is_entry")).select(
        *ACCOUNT_MONTH,
        "line_id",
        col("quantity").alias("total_quantity"),
        "received_at",
    )
    return many_to_many_join(lines_df, entries_df, ACCOUNT_MONTH).withColumns(
        {"difference": difference(), "matched_at": greatest("received_at", "booked_at")}
    )
