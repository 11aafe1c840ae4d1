"""An exact set similarity join that matches each workbook to the ledger file with the most similar accounts.

Files are joined directly only on rare accounts. Joining on a common account, like a `Total` footer, would produce
nearly a cross join. Instead, files with the same common accounts are grouped into a family, and common accounts are
joined at the family level. If a workbook shares only common accounts with a ledger family, only the family's smallest
files can be the best match. Among those, only the uploads just before and after the workbook can win the tie-break.
"""

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_last,
    explode,
    first,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    unix_micros,
    when,
)

from tallyframe.operators.joins import many_to_many_join, lookup_join
from tallyframe.operators.running import (
    OrderedScan,
    with_running_aggregates,
    running_last,
)
from tallyframe.session import rows_per_task
from tallyframe.storage.workspace import materialize, materialize_all

PAIR_KEYS = ["workbook_id", "ledger_id"]


def most_similar_ledgers(ledgers: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Match each workbook to the ledger file whose accounts have the highest Jaccard `similarity` to its own.

    Both inputs have `file_id`, `uploaded_at` and `account_name`; a file without accounts has a row with a null name.
    Ties are broken by closest upload time, then by lowest id. Returns `workbook_id`, `ledger_file_id`,
    `invoice_accounts`, `shared_accounts` and `similarity`; `ledger_file_id` is null if no ledger shares an account.
    """
    ledger_accounts, workbook_accounts = materialize_all(
        ledgers.distinct(), workbooks.distinct()
    )
    frequencies = (
        ledger_accounts.dropna(subset="account_name")
        .groupBy("account_name")
        .agg(count("*").alias("holders"))
    )
    common_accounts = materialize(
        frequencies.where(
            col("holders") > isqrt(rows_per_task(ledgers.sparkSession)) // 4
        )
    )
    ledger_accounts, workbook_accounts = (
        lookup_join(df, common_accounts, ["account_name"], "left")
        for df in (ledger_accounts, workbook_accounts)
    )
    ledger_files, workbook_files = materialize_all(
        _build_file_profiles(ledger_accounts, "ledger"),
        _build_file_profiles(workbook_accounts, "workbook"),
    )

    family_pairs = _common_account_candidates(ledger_files, workbook_files).withColumn(
        "rare", lit(0)
    )
    account_pairs = many_to_many_join(
        _rare_accounts(workbook_accounts, "workbook"),
        _rare_accounts(ledger_accounts, "ledger"),
        ["account_name"],
    )
    pairs = account_pairs.select(*PAIR_KEYS, lit(1).alias("rare")).unionByName(
        family_pairs
    )
    candidates = materialize(pairs.groupBy(*PAIR_KEYS).agg(F.sum("rare").alias("rare")))

    enriched = lookup_join(candidates, ledger_files, ["ledger_id"])
    enriched = lookup_join(
        enriched, workbook_files, ["workbook_id"], skewed_like=candidates
    )
    shared_count = col("rare") + size(
        array_intersect("workbook_common", "ledger_common")
    )
    time_diff = F.abs(col("workbook_time") - col("ledger_time"))
    similarity = _jaccard_similarity(shared_count)
    sort_key = struct(
        -similarity,
        time_diff,
        "ledger_id",
        shared_count.alias("shared"),
        similarity.alias("share"),
    )
    best_matches = enriched.groupBy("workbook_id").agg(F.min(sort_key).alias("best"))
    return workbook_files.join(best_matches, "workbook_id", "left").select(
        "workbook_id",
        col("best.ledger_id").alias("ledger_file_id"),
        col("workbook_size").alias("invoice_accounts"),
        coalesce("best.shared", lit(0)).alias("shared_accounts"),
        coalesce("best.share", lit(0.0)).alias("similarity"),
    )


def _jaccard_similarity(shared_count: Column) -> Column:
    return shared_count / (col("workbook_size") + col("ledger_size") - shared_count)


def _build_file_profiles(accounts: DataFrame, side: str) -> DataFrame:
    """Return each file's id, upload time, account count, common accounts and family, prefixed with `side`."""
    common_accounts = sort_array(
        collect_list(when(col("holders").isNotNull(), col("account_name")))
    )
    files = accounts.groupBy("file_id").agg(
        unix_micros(F.max("uploaded_at")),
        count("account_name"),
        common_accounts,
        sha2(to_json(common_accounts), 256),
    )
    return files.toDF(
        *(f"{side}_{suffix}" for suffix in ("id", "time", "size", "common", "family"))
    )


def _rare_accounts(accounts: DataFrame, side: str) -> DataFrame:
    rare_accounts = accounts.where(
        col("holders").isNull() & col("account_name").isNotNull()
    )
    return rare_accounts.select("account_name", col("file_id").alias(f"{side}_id"))


def _common_account_candidates(
    ledger_files: DataFrame, workbook_files: DataFrame
) -> DataFrame:
    """Return the workbook-ledger pairs that could be the best match based on common accounts alone."""

    def explode_family_accounts(
        files: DataFrame, side: str, *aggregates: Column
    ) -> DataFrame:
        families = files.groupBy(f"{side}_family").agg(
            first(f"{side}_common").alias("account_name"), *aggregates
        )
        return families.withColumn("account_name", explode("account_name"))

    min_size = F.min("ledger_size").alias("ledger_size")
    sides = explode_family_accounts(
        workbook_files, "workbook"
    ), explode_family_accounts(ledger_files, "ledger", min_size)
    account_matches = many_to_many_join(*sides, ["account_name"])
    overlaps = materialize(
        account_matches.groupBy(
            "workbook_family", "ledger_family", "ledger_size"
        ).count()
    )
    if overlaps.isEmpty():
        return workbook_files.select(
            "workbook_id", col("workbook_id").alias("ledger_id")
        ).limit(0)

    workbook_keys = ["workbook_family", "workbook_size"]
    ledger_keys = ["ledger_family", "ledger_size"]
    rank = F.rank().over(
        Window.partitionBy(*workbook_keys).orderBy(
            _jaccard_similarity(col("count")).desc()
        )
    )
    ranked = many_to_many_join(
        workbook_files.select(*workbook_keys).distinct(), overlaps, ["workbook_family"]
    ).withColumn("rank", rank)
    best_families = many_to_many_join(
        workbook_files, materialize(ranked.where(col("rank") == 1)), workbook_keys
    )

    timeline = best_families.select(
        *ledger_keys, col("workbook_time").alias("time"), "workbook_id"
    ).unionByName(
        ledger_files.select(
            *ledger_keys, col("ledger_time").alias("time"), "ledger_id"
        ),
        allowMissingColumns=True,
    )
    last_ledger = running_last(col("ledger_id"))
    # On equal timestamps, ledgers sort before workbooks and by descending id, so `running_last` picks the lowest id.
    scans = (
        OrderedScan(
            [direction("time"), desc_nulls_last("ledger_id"), "workbook_id"],
            {name: last_ledger},
        )
        for name, direction in [("before", asc), ("after", desc)]
    )
    nearest_ledgers = with_running_aggregates(
        materialize(timeline), ledger_keys, *scans
    )
    return nearest_ledgers.select(
        "workbook_id", explode(array("before", "after")).alias("ledger_id")
    ).dropna()
