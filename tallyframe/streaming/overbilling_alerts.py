"""Alert on the first invoice line at which an account's monthly billed quantity exceeds its booked quantity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from tallyframe.functions.quantities import zero_if_missing, six_decimals, sum_units
from tallyframe.operators.balances import ACCOUNT_MONTH, union_entries_and_lines
from tallyframe.operators.joins import lookup_join, prefilter_by_keys
from tallyframe.operators.running import (
    OrderedScan,
    with_running_aggregates,
    running_sum,
)
from tallyframe.storage.tables import AppendTable, KeyedTable
from tallyframe.streaming.batches import collect_distinct_dates, for_each_batch
from tallyframe.streaming.seen_lines import LineDeduplicator

ALERT_SCHEMA = (
    "billing_month date, account_name string, line_id bigint, received_at timestamp, booked double, "
    "billed_so_far double"
)
LINE_SCHEMA = (
    "billing_month date, account_name string, received_at timestamp, quantity double"
)
# An account's billed total before and after the last batch that updated it, and its upper bound within that batch.
ACCOUNT_SCHEMA = "billing_month date, account_name string, booked double, before double, after double, at_most double"


class OverbillingAlerts:
    """Appends the first line that exceeds the booked quantity to `alerts`, once per booked month and account.

    A per-key stateful operator would process all of a hot account's lines in one task. Instead, only totals are
    carried between batches, and each batch uses a skew-aware running sum that splits hot accounts across tasks.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.alerts = AppendTable(
            spark, f"{folder}/alerts", ALERT_SCHEMA, dated_by="billing_month"
        )
        self._seen = LineDeduplicator(spark, f"{folder}/seen", LINE_SCHEMA)
        self._accounts = KeyedTable(
            spark,
            f"{folder}/accounts",
            ACCOUNT_SCHEMA,
            ACCOUNT_MONTH,
            dated_by="billing_month",
        )

    def writer(self, entries_df: DataFrame, lines_df: DataFrame) -> DataStreamWriter:
        """Build a writer that checks the `lines_df` stream against the static ledger `entries_df`.

        The lines must belong to a single layout and arrive in `received_at` order.
        """

        def process_batch(batch_df: DataFrame, batch_name: str) -> None:
            new_df = self._seen.admit(batch_name, batch_df)
            self._accounts.upsert(
                batch_name, self._watched_accounts(entries_df, new_df)
            )
            self.alerts.append(
                batch_name,
                _find_first_overbilled_lines(
                    new_df, self._accounts.read_batch(batch_name)
                ),
            )

        valid_df = lines_df.where(col("account_name").isNotNull()).withColumn(
            "quantity", zero_if_missing("quantity")
        )
        return for_each_batch(valid_df, process_batch, self)

    def _watched_accounts(
        self, entries_df: DataFrame, lines_df: DataFrame
    ) -> DataFrame:
        """Compute the `ACCOUNT_SCHEMA` totals for booked accounts in `lines_df` that have no alert yet."""
        months = collect_distinct_dates(lines_df)
        month_entries_df = entries_df.where(col("billing_month").isin(months))
        booked_df, billed_df, alerts_df = (
            prefilter_by_keys(df, lines_df, ACCOUNT_MONTH)
            for df in (
                month_entries_df,
                self._accounts.read(months),
                self.alerts.read(months),
            )
        )
        combined_df = (
            union_entries_and_lines(booked_df, lines_df)
            .unionByName(
                billed_df.select(*ACCOUNT_MONTH, col("after").alias("carried")),
                allowMissingColumns=True,
            )
            .unionByName(
                alerts_df.select(*ACCOUNT_MONTH, lit(True).alias("has_alert")),
                allowMissingColumns=True,
            )
        )
        previous_total = sum_units("carried")
        is_monitored = (
            bool_or("is_entry") & ~bool_and("is_entry") & (count("has_alert") == 0)
        )
        accounts_df = combined_df.groupBy(*ACCOUNT_MONTH).agg(
            is_monitored.alias("is_watched"),
            sum_units("ccd_quantity").alias("booked"),
            previous_total.alias("before"),
            (previous_total + sum_units("quantity")).alias("after"),
            (previous_total + sum_units("quantity", where=col("quantity") > 0)).alias(
                "at_most"
            ),
        )
        return accounts_df.where("is_watched")


def _find_first_overbilled_lines(
    lines_df: DataFrame, accounts_df: DataFrame
) -> DataFrame:
    def exceeds_booked(billed: Column) -> Column:
        return six_decimals(billed) > six_decimals(col("booked"))

    # Only sort lines for accounts that exceed the booked quantity in the worst case, where all returns come last.
    at_risk_df = accounts_df.where(exceeds_booked(col("at_most"))).select(
        *ACCOUNT_MONTH, "booked", "before"
    )
    scan = OrderedScan(
        ["received_at", "line_id"], {"in_batch": running_sum(col("quantity"))}
    )
    running_df = with_running_aggregates(
        lookup_join(lines_df, at_risk_df, ACCOUNT_MONTH),
        ACCOUNT_MONTH,
        scan,
        skewed_like=lines_df,
    )
    cumulative_billed = col("before") + col("in_batch")
    overbilled_df = running_df.where(exceeds_booked(cumulative_billed)).withColumn(
        "billed_so_far", cumulative_billed
    )
    first_line = F.min(
        struct("received_at", "line_id", "booked", "billed_so_far")
    ).alias("first")
    return (
        overbilled_df.groupBy(*ACCOUNT_MONTH)
        .agg(first_line)
        .select(*ACCOUNT_MONTH, "first.*")
    )
