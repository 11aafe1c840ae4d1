"""Tests for incremental merges with out-of-order and replayed batches."""

from pyspark.sql.functions import col

from tallyframe.jobs.corrections import (
    REPORT_COLUMNS,
    StoredLedger,
    StoredReport,
    build_entry_report,
)
from tallyframe.jobs.late_lines import StoredTotals
from tallyframe.layouts import SUMMARY
from tallyframe.operators.closing import is_late
from tallyframe.operators.comparison import account_totals
from tallyframe.plans import merges_sql
from tallyframe.sources.books import Books
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    timestamp_at_day,
    run_sql,
    list_visible_names,
)


def test_late_line_batch_merges_are_idempotent(spark, awkward_dir, tmp_path):
    lines_df = Books(spark, awkward_dir).lines(SUMMARY)
    late_df = lines_df.where(is_late())
    is_spring = col("received_at") < timestamp_at_day(125)
    totals = StoredTotals(spark, str(tmp_path))

    totals.close("on-time", lines_df.where(~is_late()))
    totals.merge("spring", late_df.where(is_spring))
    totals.merge("summer", late_df.where(~is_spring))
    totals.merge("spring", late_df.where(is_spring))

    assert_matches_sql(totals.read(), awkward_dir, merges_sql.MERGED_TOTALS)


def test_ledger_and_report_handle_out_of_order_corrections(
    spark, awkward_dir, tmp_path
):
    books = Books(spark, awkward_dir)
    corrections_df = books.table("ledger_corrections")
    totals_df = account_totals(books.lines(SUMMARY), ["billing_month"])
    ledger = StoredLedger(spark, str(tmp_path))
    report = StoredReport(spark, f"{tmp_path}/report")
    ledger.load("entries", books.ledger())
    report.load(books.ledger(), totals_df)

    for day in (3, 1, 2):
        ledger.merge(
            f"day-{day}",
            corrections_df.where(col("changed_at") == timestamp_at_day(day)),
        )
        report.refresh(ledger.corrected_entries())
    batches_before_replay = list_visible_names(tmp_path / "report")
    ledger.merge("again", corrections_df)

    assert report.refresh(ledger.corrected_entries()).count() == 0
    assert list_visible_names(tmp_path / "report") == batches_before_replay
    assert_matches_sql(ledger.read(), awkward_dir, merges_sql.CORRECTED_LEDGER)
    assert_same_rows(
        report.read(),
        build_entry_report(ledger.read(), totals_df).select(*REPORT_COLUMNS),
    )
    invalid_kinds_query = """
        SELECT DISTINCT * FROM ledger_corrections WHERE coalesce(change_kind, '') NOT IN ('add', 'replace', 'void')
    """
    assert_same_rows(
        ledger.set_aside().select("correction_id"),
        run_sql(awkward_dir, invalid_kinds_query).select([0]),
    )


def test_initial_load_can_follow_incremental_merges(spark, awkward_dir, tmp_path):
    books = Books(spark, awkward_dir)
    ledger = StoredLedger(spark, str(tmp_path))
    totals = StoredTotals(spark, f"{tmp_path}/totals")
    ledger.merge("corrections", books.table("ledger_corrections"))
    ledger.load("entries", books.ledger())
    totals.merge("late", books.lines(SUMMARY).where(is_late()))
    totals.close("on-time", books.lines(SUMMARY).where(~is_late()))

    assert_matches_sql(ledger.read(), awkward_dir, merges_sql.CORRECTED_LEDGER)
    assert_matches_sql(totals.read(), awkward_dir, merges_sql.MERGED_TOTALS)
