"""DuckDB reference queries for `tallyframe.plans.balances`."""

from tallyframe.plans.common_sql import BALANCES_CTES, BOOKS_CTES

ACCOUNT_MONTH_BALANCES = f"WITH {BALANCES_CTES} SELECT * FROM balances"

LEDGER_ONLY_ENTRIES = f"""
WITH {BOOKS_CTES}
SELECT entry_id, billing_month, account_name, ccd_quantity,
       (SELECT max(l.billing_month) FROM lines l
        WHERE l.account_name = e.account_name AND l.billing_month < e.billing_month) AS last_billed_month
FROM entries e
WHERE NOT EXISTS (
    SELECT 1 FROM lines l
    WHERE l.billing_month = e.billing_month AND l.account_name IS NOT DISTINCT FROM e.account_name
      AND (l.account_name IS NOT NULL OR l.layout = 'legacy')
)
"""

TERRITORY_SCORECARD = f"""
WITH {BALANCES_CTES},
territories AS (
    SELECT DISTINCT ON (billing_month, account_name) billing_month, account_name, territory
    FROM entries ORDER BY billing_month, account_name, entry_id
)
SELECT (grouping(billing_month) + grouping(territory))::INT AS total_level, billing_month, territory,
       count(*) AS account_months, count(*) FILTER (status = 'balanced') AS balanced_count,
       count(*) FILTER (status = 'invoice_only') AS invoice_only_count,
       count(*) FILTER (status = 'ledger_only') AS ledger_only_count,
       sum(difference) AS net_difference, sum(abs(difference)) AS gross_difference
FROM balances LEFT JOIN territories USING (billing_month, account_name)
GROUP BY ROLLUP (billing_month, territory) HAVING count(*) > 0
"""

TOP_DISCREPANCIES = f"""
WITH {BALANCES_CTES}
SELECT billing_month,
       row_number() OVER (PARTITION BY billing_month ORDER BY abs(difference) DESC, account_name)::INT
           AS rank_no,
       account_name, booked, billed, difference,
       abs(difference) / sum(abs(difference)) OVER (PARTITION BY billing_month) AS month_share
FROM balances WHERE entry_count > 0 AND line_count > 0 AND difference <> 0 QUALIFY rank_no <= 20
"""

RUNNING_BALANCES = f"""
WITH {BALANCES_CTES},
running AS (
    SELECT account_name, billing_month, difference,
           round(sum(difference) OVER (PARTITION BY account_name ORDER BY billing_month), 6)
               AS running_difference
    FROM balances
),
settled AS (
    SELECT *, (SELECT max(z.billing_month) FROM running z WHERE z.account_name = r.account_name
               AND z.billing_month < r.billing_month AND z.running_difference = 0) AS last_settled
    FROM running r
)
SELECT account_name, billing_month, difference, running_difference,
       (SELECT min(o.billing_month) FROM running o
        WHERE s.running_difference <> 0 AND o.account_name = s.account_name
          AND (s.last_settled IS NULL OR o.billing_month > s.last_settled)) AS open_since
FROM settled s
"""

TIMING_OFFSETS = f"""
WITH RECURSIVE {BALANCES_CTES},
links AS (
    SELECT a.account_name, a.billing_month AS first_month, b.billing_month AS second_month,
           a.difference AS first_difference
    FROM balances a JOIN balances b
      ON b.account_name = a.account_name AND b.billing_month = a.billing_month + INTERVAL 1 MONTH
    WHERE a.difference <> 0 AND a.difference = -b.difference
),
pairs AS (
    SELECT * FROM links l WHERE NOT EXISTS (
        SELECT 1 FROM links e WHERE e.account_name = l.account_name AND e.second_month = l.first_month)
    UNION ALL
    SELECT l.* FROM pairs p JOIN links l
      ON l.account_name = p.account_name AND l.first_month = p.second_month + INTERVAL 1 MONTH
    SEMI JOIN links skipped ON skipped.account_name = p.account_name AND skipped.first_month = p.second_month
)
SELECT * FROM pairs
"""

INVOICE_ONLY_STREAKS = f"""
WITH {BALANCES_CTES},
unbooked AS (SELECT * FROM balances WHERE entry_count = 0),
starts AS (
    SELECT account_name, billing_month AS first_month FROM unbooked u WHERE NOT EXISTS (
        SELECT 1 FROM unbooked p
        WHERE p.account_name = u.account_name AND p.billing_month = u.billing_month - INTERVAL 1 MONTH)
),
streaks AS (
    SELECT u.account_name, first_month, max(billing_month) AS last_month, count(*)::INT AS month_count,
           sum(billed) AS billed_units
    FROM unbooked u ASOF JOIN starts s ON s.account_name = u.account_name AND u.billing_month >= s.first_month
    GROUP BY 1, 2
)
SELECT *, (SELECT min(e.billing_month) FROM entries e
           WHERE e.account_name = s.account_name AND e.billing_month > s.last_month) AS next_booked_month
FROM streaks s
"""

STATUS_TRANSITIONS = f"""
WITH {BALANCES_CTES},
shifted AS (
    SELECT (billing_month + INTERVAL 1 MONTH)::DATE AS billing_month, account_name, status FROM balances
)
SELECT billing_month, coalesce(p.status, 'absent') AS previous_status, coalesce(c.status, 'absent') AS status,
       count(*) AS account_count
FROM balances c FULL JOIN shifted p USING (billing_month, account_name)
WHERE billing_month IN (SELECT billing_month FROM balances) GROUP BY 1, 2, 3
"""

UNUSUAL_MONTHS = f"""
WITH {BALANCES_CTES},
centred AS (
    SELECT account_name, billing_month, billed, median(billed) OVER account AS usual_units
    FROM balances WHERE line_count > 0
    WINDOW account AS (PARTITION BY account_name) QUALIFY count(*) OVER account >= 6
),
spread AS (
    SELECT *, median(abs(billed - usual_units)) OVER (PARTITION BY account_name) AS usual_deviation
    FROM centred
)
SELECT *, (billed - usual_units) / greatest(usual_deviation, 1) AS outlier_score
FROM spread WHERE round(abs(outlier_score), 6) > 6
"""

OVERBILLING_CLAIMS = f"""
WITH {BALANCES_CTES},
prices AS (
    SELECT billing_month, account_name, sum(quantity * price_cents) / sum(quantity) AS price
    FROM lines WHERE quantity > 0 AND price_cents IS NOT NULL GROUP BY ALL
)
SELECT account_name, count(*) AS month_count, sum(-difference) AS excess_units,
       sum(if(price IS NULL, -difference, 0)) AS unpriced_units,
       coalesce(sum(-difference * price), 0) AS claim_cents
FROM balances LEFT JOIN prices USING (billing_month, account_name)
WHERE status = 'overbilled' GROUP BY account_name
"""

ALLOCATIONS = f"""
WITH {BOOKS_CTES},
supply AS (
    SELECT account_name, entry_id, ccd_quantity AS size,
           sum(ccd_quantity) OVER (PARTITION BY account_name ORDER BY billing_month, entry_id) AS reach
    FROM entries WHERE account_name IS NOT NULL AND ccd_quantity > 0 AND isfinite(ccd_quantity)
),
demand AS (
    SELECT account_name, line_id, quantity AS size,
           sum(quantity) OVER (PARTITION BY account_name ORDER BY billing_month, line_id) AS reach
    FROM (SELECT DISTINCT * FROM lines WHERE layout = 'summary')
    WHERE account_name IS NOT NULL AND quantity > 0 AND isfinite(quantity)
),
shares AS (
    SELECT line_id, entry_id, account_name,
           least(d.reach, s.reach) - greatest(d.reach - d.size, s.reach - s.size) AS share
    FROM demand d JOIN supply s USING (account_name)
    UNION ALL
    SELECT line_id, NULL, account_name, least(size, reach - coalesce(booked, 0))
    FROM demand
    LEFT JOIN (SELECT account_name, sum(size) AS booked FROM supply GROUP BY ALL) USING (account_name)
)
SELECT line_id, entry_id, account_name, round(share, 6) AS units FROM shares WHERE units > 0
"""

EXCESS_CANDIDATES = f"""
WITH {BALANCES_CTES},
candidates AS (
    SELECT b.billing_month, b.account_name, -b.difference AS excess_units, l.layout, l.line_id, l.received_at
    FROM balances b LEFT JOIN (SELECT DISTINCT * FROM lines) l
      ON l.billing_month = b.billing_month AND l.account_name = b.account_name
     AND round(l.quantity, 6) = -b.difference
    WHERE b.status = 'overbilled'
)
SELECT billing_month, account_name, excess_units, count(line_id) OVER account AS candidate_count,
       layout, line_id
FROM candidates WINDOW account AS (PARTITION BY billing_month, account_name)
QUALIFY row_number() OVER (account ORDER BY received_at DESC, line_id DESC, layout) = 1
"""
