"""Tests that every job expressible in SQL exactly matches its DuckDB reference query on the same tables."""

import pytest

from tallyframe.plans import (
    archive,
    archive_sql,
    balances,
    balances_sql,
    history,
    history_sql,
    merges,
    merges_sql,
    names,
    names_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
    uploads,
    uploads_sql,
)
from tests.helpers import assert_matches_sql

STATEMENTS = {
    reports.reconcile_legacy: reports_sql.LEGACY_REPORT,
    reports.reconcile_summary: reports_sql.SUMMARY_REPORT,
    reports.reconcile_customer: reports_sql.CUSTOMER_REPORT,
    reports.sorted_account_totals: reports_sql.SORTED_ACCOUNT_TOTALS,
    reports.backfill_monthly_reports: reports_sql.BACKFILL_MANIFEST,
    uploads.duplicate_uploads: uploads_sql.DUPLICATE_UPLOADS,
    archive.reconcile_sheet_archive: archive_sql.ARCHIVE_REPORT,
    archive.normalize_headers: archive_sql.NORMALIZED_HEADERS,
    archive.classify_layouts: archive_sql.SHEET_LAYOUTS,
    archive.map_invoice_columns: archive_sql.MAPPED_LINES,
    archive.header_near_misses: archive_sql.HEADER_NEAR_MISSES,
    archive.header_drift: archive_sql.HEADER_DRIFT,
    archive.footer_total_check: archive_sql.FOOTER_CHECKS,
    archive.reissued_sheet_diff: archive_sql.REISSUE_CHANGES,
    quality.coerce_quantities: quality_sql.COERCED_QUANTITIES,
    quality.quarantine_invoice_lines: quality_sql.QUARANTINED_LINES,
    quality.recover_text_quantities: quality_sql.RECOVERED_TOTALS,
    quality.duplicate_ledger_accounts: quality_sql.REPEATED_ENTRIES,
    quality.legacy_fanout_audit: quality_sql.LEGACY_FANOUT,
    quality.double_billed_shipments: quality_sql.REBILLED_SHIPMENTS,
    quality.control_totals: quality_sql.CONTROL_TOTALS,
    balances.account_month_balances: balances_sql.ACCOUNT_MONTH_BALANCES,
    balances.ledger_only_entries: balances_sql.LEDGER_ONLY_ENTRIES,
    balances.territory_scorecard: balances_sql.TERRITORY_SCORECARD,
    balances.top_discrepancies: balances_sql.TOP_DISCREPANCIES,
    balances.running_account_balance: balances_sql.RUNNING_BALANCES,
    balances.timing_offsets: balances_sql.TIMING_OFFSETS,
    balances.invoice_only_streaks: balances_sql.INVOICE_ONLY_STREAKS,
    balances.status_transitions: balances_sql.STATUS_TRANSITIONS,
    balances.unusual_billed_months: balances_sql.UNUSUAL_MONTHS,
    balances.overbilling_claims: balances_sql.OVERBILLING_CLAIMS,
    balances.allocate_lines_to_entries: balances_sql.ALLOCATIONS,
    balances.explain_excess_by_line: balances_sql.EXCESS_CANDIDATES,
    merges.merge_late_invoice_lines: merges_sql.MERGED_TOTALS,
    merges.merge_ledger_corrections: merges_sql.CORRECTED_LEDGER,
    merges.refresh_after_corrections: merges_sql.REPORT_CHANGES,
    streams.stream_summary_reconciliation: streams_sql.LIVE_REPORT,
    streams.stream_legacy_matching: streams_sql.MATCHED_PAIRS,
    streams.stream_invoice_only_alerts: streams_sql.UNBOOKED_ALERTS,
    streams.stream_overbilling_alerts: streams_sql.OVERBILLING_ALERTS,
    streams.stream_daily_shipments: streams_sql.DAILY_SHIPMENTS,
    names.reconcile_folded_names: names_sql.NORMALIZED_NAME_BALANCES,
    names.reconcile_reviewed_aliases: names_sql.ALIASED_BALANCES,
    names.account_identity_clusters: names_sql.IDENTITY_CLUSTERS,
    history.close_restatements: history_sql.CLOSE_RESTATEMENTS,
    history.arrival_completeness: history_sql.ARRIVAL_COMPLETENESS,
    history.open_balance_aging: history_sql.OPEN_BALANCE_AGING,
    history.layout_migrations: history_sql.LAYOUT_MIGRATIONS,
    history.ledger_entry_history: history_sql.ENTRY_VERSIONS,
    archive.salvage_rejected_sheets: archive_sql.SALVAGED_LINES,
}


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), data_dir, STATEMENTS[job])
