"""DuckDB SQL equivalents of `tallyframe.plans.reports`."""

from tallyframe.plans.common_sql import BOOKS_CTES, REPORT_CTES, REPORT_QUANTITIES

MONTHLY_REPORT = f"WITH {REPORT_CTES} SELECT billing_month, row_kind, account_name, {REPORT_QUANTITIES} FROM report"

LEGACY_REPORT = f"{MONTHLY_REPORT} WHERE layout = 'legacy'"
SUMMARY_REPORT = f"{MONTHLY_REPORT} WHERE layout = 'summary'"
CUSTOMER_REPORT = f"{MONTHLY_REPORT} WHERE layout = 'customer'"

SORTED_ACCOUNT_TOTALS = f"""
WITH {BOOKS_CTES}
SELECT account_name, row_number() OVER (ORDER BY account_name) AS sort_no,
       sum(coalesce(quantity, 0)) AS total_quantity, count(*) AS line_count
FROM lines WHERE layout = 'summary' AND account_name IS NOT NULL GROUP BY account_name
"""

# Omits `file_name` because the distribution of rows across files is not part of the result.
EXPORTED_ROWS = f"""
WITH {REPORT_CTES}
SELECT billing_month, if(row_kind = 'matched', 'Matched Accounts', 'XLSX Only Accounts') AS sheet_name,
       account_name, {REPORT_QUANTITIES}
FROM report WHERE layout = 'summary'
"""

BACKFILL_MANIFEST = f"""
WITH {REPORT_CTES}
SELECT billing_month, layout, strftime(last_day(billing_month), '%b_%d_%Y') AS report_date,
       count(*) FILTER (row_kind = 'matched') AS matched_rows,
       count(*) FILTER (row_kind = 'invoice_only') AS invoice_only_rows,
       coalesce(sum(difference), 0) AS difference_sum,
       coalesce(sum(total_quantity) FILTER (row_kind = 'invoice_only'), 0) AS invoice_only_sum
FROM (SELECT DISTINCT billing_month, layout FROM lines) LEFT JOIN report USING (billing_month, layout)
GROUP BY billing_month, layout
"""
