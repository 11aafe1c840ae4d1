"""Fuzzy matching of account names that differ only in case, punctuation or a few typos."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower, when

from tallyframe.functions.evaluation import pushdown_barrier
from tallyframe.functions.names import fold
from tallyframe.functions.quantities import sum_units
from tallyframe.operators.balances import booked_minus_billed, union_entries_and_lines
from tallyframe.operators.edit_join import edit_distance_join
from tallyframe.operators.graphs import greedy_matching
from tallyframe.operators.joins import many_to_many_join, lookup_join
from tallyframe.storage.workspace import materialize, materialize_all


def normalized_name_balances(balances: DataFrame) -> DataFrame:
    """Regroup `balances` by normalized name, keeping invoiced groups and counting lines that gain a ledger match."""
    normalized = balances.withColumn(
        "folded_name", pushdown_barrier(fold("account_name"))
    )
    is_booked = F.sum("entry_count") > 0
    unbooked_line_count = F.sum(
        when(col("entry_count") == 0, col("line_count")).otherwise(0)
    )
    totals = (
        normalized.where(col("folded_name") != "")
        .groupBy("billing_month", "folded_name")
        .agg(
            when(is_booked, sum_units("booked")).alias("booked"),
            sum_units("billed").alias("billed"),
            count("*").alias("spelling_count"),
            when(is_booked, unbooked_line_count).otherwise(0).alias("rescued_lines"),
            F.sum("line_count").alias("line_count"),
        )
    )
    return totals.where(col("line_count") > 0).select(
        "billing_month",
        "folded_name",
        "booked",
        "billed",
        booked_minus_billed().alias("difference"),
        "spelling_count",
        "rescued_lines",
    )


def split_distinct_names(
    rows: DataFrame, entry_count: Column
) -> tuple[DataFrame, DataFrame]:
    """Split the distinct names in `rows` in a single scan. Each row represents `entry_count` ledger entries.

    Returns each `invoice_name` that has no entry in any month, and each `ledger_name` with its `entries` count.
    """
    named_rows = rows.where(col("account_name").isNotNull())
    name_counts = materialize(
        named_rows.groupBy("account_name").agg(
            F.sum(entry_count.cast("bigint")).alias("entries")
        )
    )
    unknown_names = name_counts.where(col("entries") == 0).select(
        col("account_name").alias("invoice_name")
    )
    return unknown_names, name_counts.where(col("entries") > 0).withColumnRenamed(
        "account_name", "ledger_name"
    )


def unknown_and_known_names(
    entries: DataFrame, lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply `split_distinct_names` to the union of ledger entries and invoice lines."""
    return split_distinct_names(
        union_entries_and_lines(entries, lines), col("is_entry")
    )


def find_nearest_names(
    unknown_names: DataFrame,
    known_names: DataFrame,
    compared_as: Callable[[str], Column] = lower,
    max_distance: int = 2,
) -> DataFrame:
    """For each unknown invoice name, find the nearest ledger name by edit distance and the number of tied names.

    The distance threshold increases by one edit at a time, and only for names that are still unmatched, so only
    pairs at the minimum distance are generated.
    """
    unknown_names = unknown_names.withColumn("probe", compared_as("invoice_name"))
    known_names = known_names.groupBy(compared_as("ledger_name").alias("target")).agg(
        F.min("ledger_name").alias("ledger_name"), count("*").alias("tied_names")
    )
    probes, known_names = materialize_all(
        unknown_names.select("probe").distinct(), known_names
    )
    nearest = probes.join(
        known_names.withColumnRenamed("target", "probe"), "probe"
    ).withColumn("edit_distance", lit(0))
    for distance in range(1, max_distance + 1):
        pairs = edit_distance_join(
            probes.join(nearest, "probe", "left_anti"), known_names, distance
        )
        pairs_by_probe = lookup_join(pairs, known_names, ["target"]).groupBy(
            "probe", "edit_distance"
        )
        new_matches = pairs_by_probe.agg(
            F.min("ledger_name").alias("ledger_name"),
            F.sum("tied_names").alias("tied_names"),
        )
        nearest = nearest.unionByName(new_matches)
    suggestions = lookup_join(unknown_names, nearest, ["probe"], "left").fillna(
        {"tied_names": 0}
    )
    return suggestions.select(
        "invoice_name", "ledger_name", "edit_distance", "tied_names"
    )


def match_one_sided_accounts(balances: DataFrame, max_distance: int = 3) -> DataFrame:
    """Greedily match each month's invoice-only and ledger-only accounts with similar names, closest quantities first."""
    one_sided = materialize(
        balances.where(col("status").isin("invoice_only", "ledger_only"))
    )
    name = col("account_name")
    invoice_only = one_sided.where(col("status") == "invoice_only").select(
        "billing_month",
        name.alias("invoice_name"),
        lower(name).alias("probe"),
        "billed",
    )
    ledger_only = one_sided.where(col("status") == "ledger_only").select(
        "billing_month",
        name.alias("ledger_name"),
        lower(name).alias("target"),
        "booked",
    )
    probe_key = ["probe", "billing_month"]
    target_key = ["target", "billing_month"]
    similar_pairs = edit_distance_join(
        invoice_only.select(*probe_key).distinct(),
        ledger_only.select(*target_key).distinct(),
        max_distance,
        ["billing_month"],
    )
    candidates = many_to_many_join(
        materialize(many_to_many_join(similar_pairs, invoice_only, probe_key)),
        ledger_only,
        target_key,
    ).select(
        "billing_month",
        "invoice_name",
        "ledger_name",
        "edit_distance",
        "booked",
        "billed",
    )
    abs_difference = coalesce(F.abs("difference"), lit(float("inf")))
    candidates = candidates.withColumn("difference", booked_minus_billed()).withColumn(
        "gap", abs_difference
    )
    order_by = ["gap", "edit_distance", "invoice_name", "ledger_name"]
    return greedy_matching(
        candidates, "invoice_name", "ledger_name", order_by, ["billing_month"]
    ).drop("gap")
