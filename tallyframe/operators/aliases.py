"""Entity resolution from manually reviewed name pairs: account aliases and clusters of name variants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tallyframe.functions.quantities import sum_units
from tallyframe.operators.balances import booked_minus_billed
from tallyframe.operators.graphs import connected_components
from tallyframe.operators.joins import lookup_join
from tallyframe.storage.workspace import materialize


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest complete review for each pair of invoice name and ledger name."""
    complete = reviews.dropna(subset=["invoice_name", "ledger_name", "same_account"])
    latest = F.max(struct("reviewed_at", "review_id", "same_account")).alias("latest")
    return (
        complete.groupBy("invoice_name", "ledger_name")
        .agg(latest)
        .select("invoice_name", "ledger_name", "latest.*")
    )


def confirmed_aliases(reviews: DataFrame) -> DataFrame:
    """Map each invoice name (`account_name`) to its most recently confirmed ledger name (`alias`)."""
    confirmed = get_latest_reviews(reviews).where("same_account")
    latest = max_by("ledger_name", struct("reviewed_at", "review_id")).alias("alias")
    return confirmed.groupBy(col("invoice_name").alias("account_name")).agg(latest)


def find_alias_candidates(balances: DataFrame, aliases: DataFrame) -> DataFrame:
    """Join unbooked `balances` to each `alias` booked in the same month. Assumes few aliases per account."""
    unbooked = materialize(
        balances.where(col("entry_count") == 0).join(aliases, "account_name")
    )
    booked = balances.where(col("entry_count") > 0).select(
        col("account_name").alias("alias"), "billing_month"
    )
    return lookup_join(unbooked, booked, booked.columns, "left_semi")


def apply_aliases(balances: DataFrame, reviews: DataFrame) -> DataFrame:
    """Transfer unbooked accounts' lines to their confirmed ledger accounts and return the invoiced `balances`."""
    balances = materialize(balances.drop("difference", "status"))

    def build_transfer(account_column: str, sign: int) -> Column:
        line_delta = col("line_count") * sign
        return struct(
            col(account_column).alias("account_name"),
            "billed",
            line_delta.alias("moved_lines"),
        )

    # A transfer adds all lines to the alias and subtracts them from the unbooked account, which is then filtered out.
    legs = array(build_transfer("alias", 1), build_transfer("account_name", -1))
    transfers = find_alias_candidates(balances, confirmed_aliases(reviews)).select(
        "billing_month", inline(legs)
    )
    combined = balances.unionByName(transfers, allowMissingColumns=True).fillna(
        0, ["line_count", "moved_lines"]
    )
    totals = combined.groupBy("billing_month", "account_name").agg(
        when(F.sum("entry_count") > 0, sum_units("booked")).alias("booked"),
        sum_units("billed").alias("billed"),
        F.sum("moved_lines").alias("moved_lines"),
        F.sum("line_count").alias("own_lines"),
    )
    invoiced = totals.where(col("own_lines") + col("moved_lines") > 0)
    difference = booked_minus_billed().alias("difference")
    return invoiced.select(
        "billing_month", "account_name", "booked", "billed", difference, "moved_lines"
    )


def identity_clusters(reviews: DataFrame, entries: DataFrame) -> DataFrame:
    """Assign each reviewed name to a cluster, using the connected components of confirmed matches.

    A cluster is named after the spelling with the most ledger entries. It has a conflict if a reviewer marked two
    of its names as different accounts.
    """
    latest = get_latest_reviews(reviews).drop("reviewed_at", "review_id")
    decisions = materialize(
        latest.withColumnsRenamed({"invoice_name": "a", "ledger_name": "b"})
    )
    names = decisions.select(explode(array("a", "b")).alias("node")).distinct()
    members = materialize(
        names.join(
            connected_components(decisions.where("same_account")), "node", "left"
        ).select(
            col("node").alias("account_name"),
            coalesce("component", "node").alias("cluster"),
        )
    )
    non_matches = decisions.where(~col("same_account"))
    for side in ("a", "b"):
        non_matches = lookup_join(
            non_matches,
            members.toDF(side, f"cluster_{side}"),
            [side],
            skewed_like=decisions,
        )
    conflicts = non_matches.where(col("cluster_a") == col("cluster_b")).select(
        col("cluster_a").alias("cluster"), lit(True).alias("has_conflict")
    )

    entry_counts = members.join(
        entries.groupBy("account_name").count(), "account_name", "left"
    ).fillna({"count": 0})
    clusters = entry_counts.groupBy("cluster").agg(
        min_by("account_name", struct(-col("count"), "account_name")).alias(
            "cluster_name"
        ),
        count("*").alias("cluster_size"),
    )
    cluster_summary = clusters.join(conflicts.distinct(), "cluster", "left").fillna(
        {"has_conflict": False}
    )
    return lookup_join(members, cluster_summary, ["cluster"]).drop("cluster")
