"""DuckDB SQL equivalents of `tallyframe.plans.quality`."""

from tallyframe.plans.common_sql import BOOKS_CTES, REPORT_CTES, WHITE_SPACE

COERCED_QUANTITIES = f"""
WITH {BOOKS_CTES}
SELECT layout, line_id, new_unit, quantity AS parsed_quantity, coalesce(quantity, 0) AS total_quantity
FROM lines WHERE layout <> 'legacy'
"""

QUARANTINED_LINES = f"""
WITH {BOOKS_CTES}
SELECT layout, line_id, billing_month, account_name, new_unit,
       CASE WHEN account_name IS NULL THEN 'no_name'
            WHEN regexp_full_match(account_name, '{WHITE_SPACE}*') THEN 'blank_name'
            WHEN account_name = 'Total' THEN 'footer'
            WHEN if(layout = 'legacy', quantity IS NULL, new_unit IS NULL) THEN 'no_quantity'
            WHEN quantity IS NULL THEN 'not_a_number' END AS reason
FROM lines WHERE reason IS NOT NULL
"""

RECOVERED_TOTALS = rf"""
WITH {BOOKS_CTES},
typed AS (
    SELECT *, trim(new_unit, ' ') AS t,
           CASE WHEN regexp_full_match(t, '\d\d?\d?(,\d\d\d)+') THEN TRY_CAST(replace(t, ',', '') AS DOUBLE)
                WHEN regexp_full_match(t, '\(\d+(\.\d+)?\)') THEN -TRY_CAST(t[2:-2] AS DOUBLE)
                WHEN regexp_full_match(lower(t), '\d+(\.\d+)? (ea|units)')
                THEN TRY_CAST(split_part(t, ' ', 1) AS DOUBLE) END AS meant
    FROM lines WHERE layout <> 'legacy' AND account_name IS NOT NULL
)
SELECT billing_month, account_name, coalesce(sum(quantity), 0) AS counted_units,
       count(meant) AS recovered_lines, sum(meant) AS recovered_units,
       counted_units + recovered_units AS corrected_units,
       count(new_unit) - count(quantity) - count(meant) AS unreadable_lines
FROM typed GROUP BY billing_month, account_name HAVING count(meant) > 0
"""

REPEATED_ENTRIES = f"""
WITH {BOOKS_CTES},
marked AS (
    SELECT *, row_number() OVER (PARTITION BY billing_month, account_name, ccd_quantity, entry_kind) > 1
                  AS is_copy
    FROM entries
)
SELECT billing_month, account_name, count(*) AS entry_count, min(entry_id) AS first_entry_id,
       coalesce(sum(ccd_quantity), 0) AS booked, count(*) FILTER (is_copy) AS copy_count,
       coalesce(sum(ccd_quantity) FILTER (NOT is_copy), 0) AS booked_without_copies
FROM marked GROUP BY billing_month, account_name HAVING count(*) > 1
"""

LEGACY_FANOUT = f"""
WITH {REPORT_CTES},
pairs AS (
    SELECT billing_month, account_name, count(*) AS pair_count,
           count(*) FILTER (difference <> 0) AS nonzero_pairs,
           coalesce(sum(difference), 0) AS reported_difference
    FROM report WHERE layout = 'legacy' AND row_kind = 'matched' GROUP BY 1, 2 HAVING count(*) > 1
),
booked AS (SELECT billing_month m, account_name a, count(*) n, sum(ccd_quantity) q FROM entries GROUP BY ALL),
billed AS (
    SELECT billing_month m, account_name a, count(*) n, sum(quantity) q FROM lines
    WHERE layout = 'legacy' GROUP BY ALL
)
SELECT billing_month, account_name, e.n AS entry_count, l.n AS line_count, pair_count, nonzero_pairs,
       reported_difference, round(coalesce(e.q, 0) - coalesce(l.q, 0), 6) AS true_difference,
       true_difference = 0 AND nonzero_pairs > 0 AS false_alarm
FROM pairs
JOIN booked e ON e.m = billing_month AND e.a IS NOT DISTINCT FROM account_name
JOIN billed l ON l.m = billing_month AND l.a IS NOT DISTINCT FROM account_name
"""

REBILLED_SHIPMENTS = f"""
WITH {BOOKS_CTES},
billings AS (
    SELECT *, row_number() OVER (
                  PARTITION BY shipment_ref ORDER BY billing_month, received_at, layout, line_id) AS place
    FROM (SELECT DISTINCT * FROM lines WHERE shipment_ref IS NOT NULL)
)
SELECT shipment_ref, max(account_name) FILTER (place = 1) AS account_name, count(*) AS line_count,
       min(billing_month) AS first_month, max(billing_month) AS last_month,
       coalesce(sum(quantity) FILTER (place > 1), 0) AS extra_units,
       coalesce(sum(quantity * price_cents) FILTER (place > 1), 0) AS extra_cents
FROM billings GROUP BY shipment_ref HAVING count(*) > 1
"""

CONTROL_TOTALS = f"""
WITH {BOOKS_CTES},
classed AS (
    SELECT billing_month, layout, coalesce(quantity, 0) AS units,
           CASE WHEN account_name IS NULL AND layout <> 'legacy' THEN 'dropped'
                WHEN EXISTS (SELECT 1 FROM entries e WHERE e.billing_month = l.billing_month
                             AND e.account_name IS NOT DISTINCT FROM l.account_name) THEN 'matched'
                ELSE 'invoice_only' END AS kind
    FROM lines l
)
SELECT billing_month, layout, count(*) AS line_count, sum(units) AS invoiced_units,
       count(*) FILTER (kind = 'matched') AS matched_lines,
       sum(if(kind = 'matched', units, 0)) AS matched_units,
       count(*) FILTER (kind = 'invoice_only') AS invoice_only_lines,
       sum(if(kind = 'invoice_only', units, 0)) AS invoice_only_units,
       count(*) FILTER (kind = 'dropped') AS dropped_lines,
       sum(if(kind = 'dropped', units, 0)) AS dropped_units
FROM classed GROUP BY billing_month, layout
"""
