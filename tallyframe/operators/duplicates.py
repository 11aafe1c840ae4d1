"""Duplicate detection for ledger entries, shipments and uploaded files, and the join fan-out that duplicates cause."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from tallyframe.functions.quantities import nan_to_null, six_decimals, sum_units
from tallyframe.operators.balances import union_entries_and_lines
from tallyframe.operators.joins import lookup_join
from tallyframe.storage.workspace import materialize

# Invoice line columns required by `find_duplicate_lines`.
BILLING_COLUMNS = [
    "layout",
    "line_id",
    "shipment_ref",
    "billing_month",
    "received_at",
    "account_name",
]


def find_duplicate_entries(entries: DataFrame) -> DataFrame:
    """Return accounts with multiple entries in a month, counting those that look duplicated rather than split."""
    entry_groups = entries.groupBy(
        "billing_month", "account_name", "ccd_quantity", "entry_kind"
    ).agg(F.count("*").alias("entries"), F.min("entry_id").alias("entry_id"))
    accounts = entry_groups.groupBy("billing_month", "account_name").agg(
        F.sum("entries").alias("entry_count"),
        F.min("entry_id").alias("first_entry_id"),
        sum_units(col("ccd_quantity") * col("entries")).alias("booked"),
        F.sum(col("entries") - 1).alias("copy_count"),
        sum_units("ccd_quantity").alias("booked_without_copies"),
    )
    return accounts.where(col("entry_count") > 1)


def measure_join_fanout(entries: DataFrame, lines: DataFrame) -> DataFrame:
    """Return accounts where joining entries to lines fans out, with their reported and true differences.

    The join is never executed. With m non-null entry quantities and n non-null line quantities, the pairwise
    differences sum to n * booked - m * billed. Matching pairs are counted per distinct quantity.
    """
    combined = union_entries_and_lines(
        entries.withColumnRenamed("ccd_quantity", "quantity"), lines
    )
    by_quantity = combined.groupBy("billing_month", "account_name", "quantity").agg(
        count_if("is_entry").alias("entries"), count_if(~col("is_entry")).alias("lines")
    )

    def count_with_quantity(count: Column) -> Column:
        return F.sum(when(col("quantity").isNotNull(), count).otherwise(0))

    entry_count = col("entries")
    line_count = col("lines")
    booked = sum_units(col("quantity") * entry_count)
    billed = sum_units(col("quantity") * line_count)
    non_null_pairs = count_with_quantity(entry_count) * count_with_quantity(line_count)
    reported_diff = nan_to_null(
        count_with_quantity(line_count) * booked
        - count_with_quantity(entry_count) * billed
    )
    accounts = by_quantity.groupBy("billing_month", "account_name").agg(
        F.sum(entry_count).alias("entry_count"),
        F.sum(line_count).alias("line_count"),
        (F.sum(entry_count) * F.sum(line_count)).alias("pair_count"),
        (non_null_pairs - count_with_quantity(entry_count * line_count)).alias(
            "nonzero_pairs"
        ),
        when(non_null_pairs > 0, reported_diff)
        .otherwise(0.0)
        .alias("reported_difference"),
        six_decimals(booked - billed).alias("true_difference"),
    )
    is_false_positive = col("true_difference").eqNullSafe(0) & (
        col("nonzero_pairs") > 0
    )
    return accounts.where(col("pair_count") > 1).withColumn(
        "false_alarm", is_false_positive
    )


def find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return each distinct line that duplicates a charge, with its number of duplicate rows in `surplus`.

    `is_rebilled` is true if an `original` line billed the same shipment first, in which case all of the line's rows
    are duplicates. For any other line, only the redelivered copies are counted.
    """
    # Nearly all shipments have a single row. Counting by hash filters those out, so only the few remaining rows
    # are grouped by all columns. A hash collision only adds a candidate that is filtered out later.
    dedup_key = coalesce(
        "shipment_ref", concat("layout", col("line_id").cast("string"))
    )
    hashed = lines.withColumn("billed_hash", xxhash64(dedup_key))
    duplicate_hashes = materialize(
        hashed.groupBy("billed_hash").count().where(col("count") > 1).drop("count")
    )
    candidates = materialize(
        lookup_join(hashed, duplicate_hashes, ["billed_hash"], "left_semi")
        .groupBy(*lines.columns)
        .count()
    )

    billing_order = struct(
        "billing_month", "received_at", "layout", "line_id", "account_name"
    )
    originals = (
        candidates.dropna(subset="shipment_ref")
        .groupBy("shipment_ref")
        .agg(F.min(billing_order).alias("original"))
    )
    flagged = (
        lookup_join(candidates, originals, ["shipment_ref"], "left")
        .withColumn("is_rebilled", (billing_order != col("original")).eqNullSafe(True))
        .withColumn(
            "surplus",
            when(col("is_rebilled"), col("count")).otherwise(col("count") - 1),
        )
    )
    return flagged.where(col("surplus") > 0).drop("count")


def find_rebilled_shipments(lines: DataFrame) -> DataFrame:
    """Return shipments billed on multiple lines, with the units and cents billed beyond the first line."""
    shipment_lines = lines.dropna(subset="shipment_ref").select(
        *BILLING_COLUMNS, "quantity", "price_cents"
    )
    rebilled_lines = find_duplicate_lines(shipment_lines).where("is_rebilled")
    return rebilled_lines.groupBy("shipment_ref", "original.account_name").agg(
        (F.count("*") + 1).alias("line_count"),
        F.min("original.billing_month").alias("first_month"),
        F.max("billing_month").alias("last_month"),
        sum_units("quantity").alias("extra_units"),
        sum_units(col("quantity") * col("price_cents")).alias("extra_cents"),
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return files whose `content` duplicates an earlier upload of the same `file_kind`.

    Contents are compared by their SHA-256 digest, so they are read once and never shuffled.
    """
    digest = unhex(sha2("content", 256)).alias("digest")
    file_digests = materialize(
        files.select("file_kind", digest, "uploaded_at", "file_id", "file_path")
    )
    groups = file_digests.groupBy("digest", "file_kind").agg(
        F.min(struct("uploaded_at", "file_id", "file_path")).alias("original"),
        F.count("*").alias("group_size"),
    )
    group_members = lookup_join(
        file_digests, groups.where(col("group_size") > 1), ["digest", "file_kind"]
    )
    return group_members.where(col("file_id") != col("original.file_id")).select(
        "file_kind",
        "file_id",
        col("original.file_id").alias("original_id"),
        (col("file_path") == col("original.file_path")).alias("same_path"),
        "group_size",
    )
