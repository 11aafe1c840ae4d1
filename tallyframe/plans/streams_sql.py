"""DuckDB SQL batch queries that compute the final results of `tallyframe.plans.streams`."""

from tallyframe.plans.common_sql import BOOKS_CTES, REPORT_CTES, to_utc

LIVE_REPORT = f"""
WITH {REPORT_CTES}
SELECT billing_month, account_name, entry_id, row_kind, ccd_quantity, total_quantity, difference,
       {to_utc("received_at")} AS last_received_at
FROM report WHERE layout = 'summary'
"""

MATCHED_PAIRS = f"""
WITH {REPORT_CTES}
SELECT entry_id, line_id, billing_month, account_name, ccd_quantity, total_quantity, difference,
       {to_utc("greatest(received_at, booked_at)")} AS matched_at
FROM report WHERE layout = 'legacy' AND row_kind = 'matched'
"""

UNBOOKED_ALERTS = f"""
WITH {BOOKS_CTES},
deadlines AS (
    SELECT DISTINCT ON (billing_month, account_name) billing_month, account_name, line_id AS first_line_id,
           {to_utc("received_at")} + INTERVAL 30 DAY AS due_at
    FROM lines WHERE layout = 'customer' AND account_name IS NOT NULL
    ORDER BY billing_month, account_name, received_at, line_id
)
SELECT * FROM deadlines d WHERE NOT EXISTS (
    SELECT 1 FROM entries e WHERE e.billing_month = d.billing_month AND e.account_name = d.account_name
    AND {to_utc("e.received_at")} <= d.due_at
)
"""

OVERBILLING_ALERTS = f"""
WITH {BOOKS_CTES},
running AS (
    SELECT *, sum(coalesce(quantity, 0)) OVER (
                  PARTITION BY billing_month, account_name ORDER BY received_at, line_id) AS billed_so_far
    FROM (SELECT DISTINCT * FROM lines WHERE layout = 'summary')
),
limits AS (
    SELECT billing_month, account_name, coalesce(sum(ccd_quantity), 0) AS booked FROM entries GROUP BY ALL
)
SELECT DISTINCT ON (billing_month, account_name) billing_month, account_name, line_id,
       {to_utc("r.received_at")} AS received_at, booked, billed_so_far
FROM running r JOIN limits USING (billing_month, account_name)
WHERE round(billed_so_far, 6) > round(booked, 6)
ORDER BY billing_month, account_name, r.received_at, line_id
"""

DAILY_SHIPMENTS = f"""
WITH {BOOKS_CTES},
once AS (
    SELECT DISTINCT *, {to_utc("received_at")} > {to_utc("shipped_at")} + INTERVAL 14 DAY AS is_late FROM lines
)
SELECT layout, {to_utc("shipped_at")}::DATE AS ship_day, count(*) AS line_count,
       coalesce(sum(quantity), 0) AS units, count(*) FILTER (is_late) AS late_lines,
       coalesce(sum(quantity) FILTER (is_late), 0) AS late_units
FROM once GROUP BY 1, 2
"""
