"""Tests that skew handling distributes hot keys across partitions without changing results."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, last, lit, spark_partition_id, when

from tallyframe.operators import running
from tallyframe.operators.hot_keys import find_hot_keys
from tallyframe.operators.joins import (
    many_to_many_join,
    left_join_totals,
    lookup_join,
    null_safe_join,
)
from tallyframe.operators.running import (
    OrderedScan,
    with_running_aggregates,
    running_last,
    running_sum,
)
from tallyframe.session import ROWS_PER_TASK_SETTING
from tallyframe.storage.workspace import materialize
from tests.helpers import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session that simulates cluster-scale execution by disabling auto-broadcast and AQE coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set(ROWS_PER_TASK_SETTING, "50")
    return session


def create_skewed_df(
    session, row_count: int, value_column: str, hot_key: int | None = 0
):
    """Create a DataFrame where a third of the rows share `hot_key` and the rest are keyed by row ID."""
    key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id"))
    return session.range(row_count, numPartitions=16).select(
        key.alias("key"), col("id").alias(value_column)
    )


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        row[-1] for row in collect_rows(df.withColumn("task", spark_partition_id()))
    ).values()
    return max(partition_sizes) / sum(partition_sizes)


def test_sampling_detects_hot_key_with_default_settings(spark):
    ((key, estimated_rows),) = collect_rows(
        find_hot_keys(create_skewed_df(spark, 3_000_000, "value"), ["key"])
    )
    assert key == 0 and estimated_rows == pytest.approx(1_000_000, rel=0.1)
    assert find_hot_keys(spark.range(3_000_000), ["id"]) is None


@pytest.mark.parametrize("few_on_the_left", [True, False])
def test_detects_hot_keys_in_asymmetric_join_with_default_settings(
    spark, caplog, few_on_the_left
):
    entries_df, lines_df = (
        spark.range(20 * rows_per_key).select((col("id") % 20).alias("key"))
        for rows_per_key in (100, 200_000)
    )
    with caplog.at_level("INFO", "tallyframe"):
        many_to_many_join(
            *((entries_df, lines_df) if few_on_the_left else (lines_df, entries_df)),
            ["key"],
        )
    assert "Splitting 20 hot keys; the largest has about 20000000 rows" in caplog.text


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "hot_key", [None, -1], ids=["null with facts", "without facts"]
)
def test_lookup_join_matches_null_safe_join(cluster, how, hot_key):
    df = create_skewed_df(cluster, 900, "value", hot_key)
    lookup_df = (
        create_skewed_df(cluster, 300, "fact", None)
        .groupBy("key")
        .agg(F.max("fact").alias("fact"))
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how),
        null_safe_join(df, lookup_df, ["key"], how),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    ("left_key", "right_key"),
    [(None, None), (1, 2), (-1, -2)],
    ids=["both", "either", "unmatched"],
)
def test_many_to_many_join_matches_null_safe_join(cluster, how, left_key, right_key):
    left = create_skewed_df(cluster, 300, "a", left_key)
    right = create_skewed_df(cluster, 240, "b", right_key).withColumn("b", lit(1))
    assert_same_rows(
        many_to_many_join(left, right, ["key"], how),
        null_safe_join(left, right, ["key"], how),
    )


@pytest.mark.parametrize(
    "hot_key", [None, 1, -1], ids=["null", "with a total", "without a total"]
)
def test_left_join_totals_matches_standard_left_join(cluster, hot_key):
    df = create_skewed_df(cluster, 900, "value", hot_key)
    totals_df = (
        create_skewed_df(cluster, 1200, "units", None)
        .groupBy("key")
        .agg(F.sum("units").alias("units"))
    )
    assert_same_rows(
        left_join_totals(totals_df, df, ["key"]), totals_df.join(df, "key", "left")
    )


def test_left_join_totals_distributes_hot_key(cluster):
    df = create_skewed_df(cluster, 30_000, "value")
    totals_df = cluster.range(30_000).toDF("key")
    assert largest_task_share(left_join_totals(totals_df, df, ["key"])) < 0.17


def test_lookup_join_distributes_hot_key_with_identical_rows(cluster):
    df = create_skewed_df(cluster, 30_000, "value").drop("value")
    lookup_df = cluster.range(30_000).toDF("key")
    assert largest_task_share(null_safe_join(df, lookup_df, ["key"])) > 0.33
    assert largest_task_share(lookup_join(df, lookup_df, ["key"])) < 0.17


def test_many_to_many_join_distributes_key_skewed_on_both_sides(cluster):
    left = create_skewed_df(cluster, 1500, "a")
    right = create_skewed_df(cluster, 900, "b")
    assert largest_task_share(null_safe_join(left, right, ["key"], "left")) > 0.99
    assert largest_task_share(many_to_many_join(left, right, ["key"], "left")) < 0.2


@pytest.mark.parametrize("include_current", [True, False])
def test_running_aggregates_match_window_functions(cluster, include_current):
    df = create_skewed_df(cluster, 3000, "place", None).withColumn(
        "units", when(col("place") > 900, F.hash("place") % 9)
    )
    units = col("units")
    aggregates = {"total": running_sum(units), "latest": running_last(units)}
    scan = OrderedScan([desc("place")], aggregates, include_current)
    ordered_window = Window.partitionBy("key").orderBy(desc("place"))
    window = ordered_window.rowsBetween(Window.unboundedPreceding, include_current - 1)

    result = with_running_aggregates(df, ["key"], scan)

    builtin_aggregates = [F.sum(units), last(units, ignorenulls=True)]
    assert_same_rows(
        result,
        df.select("*", *(aggregate.over(window) for aggregate in builtin_aggregates)),
    )
    assert largest_task_share(result) < 0.17


def test_running_aggregates_keep_partitions_balanced_for_compressible_data(
    spark, monkeypatch
):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "200")
    task_shares = []

    def materialize_spy(slices_df):
        task_shares.append(largest_task_share(slices_df))
        return materialize(slices_df)

    monkeypatch.setattr(running, "materialize", materialize_spy)
    result = with_running_aggregates(
        create_skewed_df(session, 6000, "place"),
        ["key"],
        OrderedScan(["place"], {"rank": running_sum(lit(1))}),
    )

    assert_same_rows(
        result,
        [
            (
                (position, position, 1)
                if position % 3
                else (0, position, position // 3 + 1)
            )
            for position in range(6000)
        ],
    )
    assert max(task_shares) < 0.2
    assert largest_task_share(result.where("key > 0")) < 0.05
