"""DuckDB reference queries for `tallyframe.plans.history`."""

from tallyframe.plans.balances_sql import RUNNING_BALANCES
from tallyframe.plans.common_sql import BALANCES_CTES, BOOKS_CTES, nan_to_null, to_utc

CLOSE_RESTATEMENTS = f"""
WITH {BALANCES_CTES},
on_time AS (
    SELECT billing_month, account_name, count(*) FILTER (is_entry) AS entries, count(*) FILTER (NOT is_entry) AS lines,
           round(coalesce(sum(units), 0), 6) AS gap
    FROM (SELECT billing_month, account_name, received_at, true AS is_entry, ccd_quantity AS units FROM entries
          UNION ALL SELECT billing_month, account_name, received_at, false, -quantity FROM lines)
    WHERE {to_utc("received_at")} < billing_month + INTERVAL 1 MONTH + INTERVAL 5 DAY
    GROUP BY 1, 2
)
SELECT billing_month, account_name,
       CASE WHEN gap IS NULL THEN 'absent' WHEN entries = 0 THEN 'invoice_only' WHEN lines = 0 THEN 'ledger_only'
            WHEN gap = 0 THEN 'balanced' WHEN gap < 0 THEN 'overbilled' ELSE 'underbilled' END AS closed_status,
       status, coalesce(gap, 0) AS closed_difference, difference,
       entry_count - coalesce(entries, 0) AS late_entries, line_count - coalesce(lines, 0) AS late_lines
FROM balances LEFT JOIN on_time USING (billing_month, account_name)
WHERE closed_status <> status OR closed_difference <> difference
"""

ARRIVAL_COMPLETENESS = f"""
WITH {BOOKS_CTES},
days AS (
    SELECT billing_month, source,
           greatest({to_utc("received_at")}::DATE - last_day(billing_month), 0)::INT AS days_after_month,
           count(*) AS arrived_rows
    FROM (SELECT billing_month, 'ledger' AS source, received_at FROM entries
          UNION ALL SELECT billing_month, layout, received_at FROM lines)
    GROUP BY ALL
)
SELECT *, (SELECT sum(arrived_rows) FILTER (o.days_after_month <= d.days_after_month) / sum(arrived_rows)
           FROM days o WHERE o.billing_month = d.billing_month AND o.source = d.source) AS share_arrived
FROM days d
"""

OPEN_BALANCE_AGING = f"""
WITH running AS ({RUNNING_BALANCES}),
latest AS (SELECT DISTINCT ON (account_name) * FROM running ORDER BY account_name, billing_month DESC)
SELECT open_since, if(running_difference < 0, 'overbilled', 'underbilled') AS direction,
       count(*) AS account_count, sum(abs(running_difference)) AS open_units,
       max(abs(running_difference)) AS largest_units
FROM latest WHERE running_difference <> 0 GROUP BY 1, 2
"""

LAYOUT_MIGRATIONS = f"""
WITH {BOOKS_CTES},
months AS (
    SELECT account_name, billing_month,
           list_filter(['legacy', 'summary', 'customer'], lambda name: name IN list(DISTINCT layout)) AS used
    FROM lines WHERE account_name IS NOT NULL GROUP BY 1, 2
)
SELECT m.account_name, m.billing_month, array_to_string(m.used, '+') AS layouts,
       p.billing_month AS previous_month, array_to_string(p.used, '+') AS previous_layouts
FROM months m ASOF JOIN months p ON m.account_name = p.account_name AND m.billing_month > p.billing_month
WHERE m.used <> p.used
"""

ENTRY_VERSIONS = f"""
WITH {BOOKS_CTES},
changes AS (SELECT DISTINCT * FROM ledger_corrections WHERE change_kind IN ('add', 'replace', 'void')),
states AS (
    SELECT entry_id, billing_month, account_name, ccd_quantity, NULL AS correction_id, NULL AS changed_at FROM entries
    UNION ALL
    SELECT entry_id, billing_month, account_name, {nan_to_null("ccd_quantity")}, correction_id, changed_at
    FROM (SELECT DISTINCT ON (entry_id, changed_at) * FROM changes ORDER BY entry_id, changed_at, correction_id DESC)
    WHERE change_kind <> 'void'
)
SELECT * EXCLUDE (changed_at), {to_utc("changed_at")} AS valid_from,
       (SELECT {to_utc("min(c.changed_at)")} FROM changes c
        WHERE c.entry_id = s.entry_id AND (s.changed_at IS NULL OR c.changed_at > s.changed_at)) AS valid_to
FROM states s
"""
