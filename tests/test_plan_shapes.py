"""Tests that the core jobs' physical plans prune columns, minimize shuffles and run entirely in the JVM."""

import re
from itertools import count, takewhile

import pytest
from pyspark.sql.functions import col

from tallyframe.jobs.requests import decode_requested_files
from tallyframe.layouts import CUSTOMER, LEGACY, SUMMARY
from tallyframe.operators import hot_keys
from tallyframe.operators.joins import left_join_totals
from tallyframe.plans import archive, balances, history, quality
from tallyframe.plans.reports import monthly_comparison
from tallyframe.sources.books import Books
from tallyframe.sources.folders import read_files
from tallyframe.sources.ledger_csv import decode_ledgers
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with auto-broadcast disabled, so small tables are planned like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        plan = capsys.readouterr().out
        assert not re.search("Python|Arrow|NestedLoop|Cartesian|SinglePartition", plan)
        return plan

    return explain


def scan_column_counts(plan: str) -> list[int]:
    return [
        len(schema.split(","))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.mark.parametrize(
    "layout", [LEGACY, SUMMARY, CUSTOMER], ids=lambda layout: layout.name
)
def test_comparison_scans_and_shuffles_each_side_once(
    cluster, sample_dir, plan_of, layout
):
    plan = plan_of(monthly_comparison(Books(cluster, sample_dir), layout).rows)
    assert scan_column_counts(plan) == [3, 3]
    assert plan.count("Exchange ") == 2
    assert ("partial_sum" in plan) == layout.totalled


def test_balances_month_filter_is_pushed_down_to_every_scan(
    cluster, sample_dir, plan_of
):
    plan = plan_of(
        balances.monthly_balances(Books(cluster, sample_dir)).where(
            "billing_month = '2024-03-01'"
        )
    )
    assert plan.count("EqualTo(billing_month,2024-03-01)") == 4
    assert scan_column_counts(plan) == [3] * 4 and plan.count("Exchange ") == 1


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (quality.coerce_quantities, 0),
        (archive.normalize_headers, 0),
        (quality.recover_text_quantities, 1),
        (history.close_restatements, 1),
        (quality.control_totals, 2),
        (quality.legacy_fanout_audit, 2),
        (balances.running_account_balance, 2),
        (balances.invoice_only_streaks, 2),
        (balances.timing_offsets, 2),
    ],
)
def test_jobs_without_joins_shuffle_only_to_group(
    cluster, sample_dir, plan_of, job, shuffles
):
    plan = plan_of(job(cluster, sample_dir))
    assert plan.count("Exchange ") == shuffles and "Join" not in plan


def test_top_discrepancies_applies_window_group_limit_before_shuffle(
    cluster, sample_dir, plan_of
):
    assert re.search(
        r"WindowGroupLimit .* 20, Partial",
        plan_of(balances.top_discrepancies(cluster, sample_dir)),
    )


def test_small_totals_prefilter_large_ledger_with_broadcast_semi_join(spark, plan_of):
    ledger_df = spark.range(5_000_000).select(
        (col("id") % 2_500_000).alias("key"), "id"
    )
    joined_df = left_join_totals(spark.range(-1, 1).toDF("key"), ledger_df, ["key"])
    assert re.search(r"BroadcastHashJoin .* LeftSemi", plan_of(joined_df))
    assert_same_rows(joined_df, [(-1, None), (0, 0), (0, 2_500_000)])


def is_content_shuffled(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().initialPlan()
    nodes = takewhile(lambda node: node is not None, map(plan.apply, count()))
    return any(
        node.nodeName() == "Exchange" and "content" in node.output().toString()
        for node in nodes
    )


def test_content_is_not_shuffled_for_large_uploads_or_folder_reads(
    cluster, sample_dir, monkeypatch
):
    books = Books(cluster, sample_dir)
    assert is_content_shuffled(decode_ledgers(books.uploads("ledger_files")))

    monkeypatch.setattr(hot_keys, "ROW_GROUP_BYTES", 1)
    uploads = books.uploads("ledger_files"), books.uploads("invoice_workbooks")
    folder_blocks_df = decode_ledgers(read_files(cluster, sample_dir))
    for blocks_df in [
        *decode_requested_files(books.table("run_requests"), *uploads),
        folder_blocks_df,
    ]:
        assert not is_content_shuffled(blocks_df.groupBy("error").count())
