"""DuckDB SQL equivalents of `tallyframe.plans.merges`, using full recomputation instead of incremental merges."""

from tallyframe.plans.common_sql import BOOKS_CTES, REPORT_CTES, nan_to_null, to_utc

MERGED_TOTALS = f"""
WITH {BOOKS_CTES},
timed AS (
    SELECT *, {to_utc("received_at")} >= billing_month + INTERVAL 1 MONTH + INTERVAL 5 DAY AS is_late
    FROM lines WHERE layout = 'summary' AND account_name IS NOT NULL
)
SELECT billing_month, account_name, sum(coalesce(quantity, 0)) FILTER (NOT is_late) AS closed_quantity,
       sum(coalesce(quantity, 0)) AS total_quantity, count(*) FILTER (is_late) AS late_lines,
       CASE WHEN bool_and(is_late) THEN 'inserted' WHEN bool_or(is_late) THEN 'updated' ELSE 'unchanged' END
           AS change_kind
FROM timed GROUP BY billing_month, account_name
"""

# Defines the `corrected` CTE. Requires `entries`.
CORRECTED_CTES = f"""
winners AS (
    SELECT DISTINCT ON (entry_id) * FROM ledger_corrections WHERE change_kind IN ('add', 'replace', 'void')
    ORDER BY entry_id, changed_at DESC, correction_id DESC
),
corrected AS (
    SELECT entry_id, w.billing_month, w.account_name, {nan_to_null("w.ccd_quantity")} AS ccd_quantity, e.territory,
           w.correction_id
    FROM winners w LEFT JOIN entries e USING (entry_id) WHERE w.change_kind <> 'void'
    UNION ALL
    SELECT entry_id, billing_month, account_name, ccd_quantity, territory, NULL
    FROM entries ANTI JOIN winners USING (entry_id)
)"""

CORRECTED_LEDGER = f"WITH {BOOKS_CTES}, {CORRECTED_CTES} SELECT * FROM corrected"

REPORT_CHANGES = f"""
WITH {REPORT_CTES}, {CORRECTED_CTES},
old_rows AS (
    SELECT billing_month, account_name, entry_id, row_kind, ccd_quantity, total_quantity, difference
    FROM report WHERE layout = 'summary'
),
new_rows AS (
    SELECT billing_month, account_name, entry_id, if(entry_id IS NULL, 'invoice_only', 'matched'),
           ccd_quantity, total_quantity, {nan_to_null("ccd_quantity - total_quantity")}
    FROM invoiced LEFT JOIN corrected USING (billing_month, account_name) WHERE layout = 'summary'
)
SELECT 'removed' AS change_kind, * FROM (FROM old_rows EXCEPT FROM new_rows)
UNION ALL
SELECT 'added', * FROM (FROM new_rows EXCEPT FROM old_rows)
"""
