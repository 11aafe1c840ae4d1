"""DuckDB SQL equivalents of the `tallyframe.plans.names` jobs that can be expressed in SQL."""

from tallyframe.plans.common_sql import BOOKS_CTES, normalize_name

NORMALIZED_NAME_BALANCES = f"""
WITH {BOOKS_CTES},
sides AS (
    SELECT billing_month, account_name, true AS is_entry, coalesce(ccd_quantity, 0) AS units, true AS is_exact
    FROM entries
    UNION ALL
    SELECT billing_month, account_name, false, coalesce(quantity, 0),
           EXISTS (SELECT 1 FROM entries e
                   WHERE e.billing_month = l.billing_month AND e.account_name = l.account_name)
    FROM lines l
)
SELECT billing_month, {normalize_name("account_name")} AS folded_name, sum(units) FILTER (is_entry) AS booked,
       sum(units) FILTER (NOT is_entry) AS billed, round(booked - billed, 6) AS difference,
       count(DISTINCT account_name) AS spelling_count,
       if(bool_or(is_entry), count(*) FILTER (NOT is_exact), 0) AS rescued_lines
FROM sides WHERE folded_name <> '' GROUP BY 1, 2 HAVING NOT bool_and(is_entry)
"""

# Defines the `decisions` CTE.
DECISIONS_CTE = """
decisions AS (
    SELECT DISTINCT ON (invoice_name, ledger_name) * FROM name_reviews
    WHERE invoice_name IS NOT NULL AND ledger_name IS NOT NULL AND same_account IS NOT NULL
    ORDER BY invoice_name, ledger_name, reviewed_at DESC, review_id DESC
)"""

ALIASED_BALANCES = f"""
WITH {BOOKS_CTES}, {DECISIONS_CTE},
aliases AS (
    SELECT DISTINCT ON (invoice_name) invoice_name, ledger_name FROM decisions WHERE same_account
    ORDER BY invoice_name, reviewed_at DESC, review_id DESC
),
bookings AS (
    SELECT billing_month, account_name, coalesce(sum(ccd_quantity), 0) AS booked FROM entries GROUP BY ALL
),
renamed AS (
    SELECT l.billing_month, coalesce(other.account_name, l.account_name) AS account_name, l.quantity,
           other.account_name IS NOT NULL AS is_moved
    FROM lines l
    LEFT JOIN bookings own ON own.billing_month = l.billing_month AND own.account_name = l.account_name
    LEFT JOIN aliases ON invoice_name = if(own.account_name IS NULL, l.account_name, NULL)
    LEFT JOIN bookings other ON other.billing_month = l.billing_month AND other.account_name = ledger_name
    WHERE l.account_name IS NOT NULL
)
SELECT billing_month, account_name, booked, coalesce(sum(quantity), 0) AS billed,
       round(booked - billed, 6) AS difference, count(*) FILTER (is_moved) AS moved_lines
FROM renamed LEFT JOIN bookings USING (billing_month, account_name) GROUP BY 1, 2, 3
"""

IDENTITY_CLUSTERS = f"""
WITH RECURSIVE {DECISIONS_CTE},
links AS (
    SELECT invoice_name AS a, ledger_name AS b, same_account FROM decisions
    UNION SELECT ledger_name, invoice_name, same_account FROM decisions
),
reach AS (
    SELECT a AS origin, a AS member FROM links
    UNION SELECT origin, b FROM reach JOIN links ON a = member WHERE same_account
),
usage AS (SELECT account_name AS member, count(*) AS entry_count FROM ledger_entries GROUP BY ALL),
clusters AS (
    SELECT origin AS account_name, first(member ORDER BY entry_count DESC NULLS LAST, member) AS cluster_name,
           count(*) AS cluster_size
    FROM reach LEFT JOIN usage USING (member) GROUP BY origin
)
SELECT *, cluster_name IN (
    SELECT x.cluster_name FROM links
    JOIN clusters x ON x.account_name = a JOIN clusters y ON y.account_name = b
    WHERE NOT same_account AND x.cluster_name = y.cluster_name
) AS has_conflict
FROM clusters
"""
