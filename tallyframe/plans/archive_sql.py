"""DuckDB reference queries for `tallyframe.plans.archive`."""

from tallyframe.plans.common_sql import (
    MISSING_MARKERS,
    REPORT_QUANTITIES,
    clean_header,
    nan_to_null,
    number,
)

# Defines `layouts`, `located` (sheets with a recognised layout) and `sheet_lines`.
ARCHIVE_CTES = f"""
layouts (precedence, layout, name_header, quantity_header) AS (
    VALUES (1, 'legacy', 'Ship To Dealer', 'Shipped'), (2, 'summary', 'Ship To', 'New Unit'),
           (3, 'customer', 'Ship to Customer Name', 'New Unit')
),
cleaned AS (
    SELECT sheet_id, list_transform(cells, lambda h: {clean_header("h")}) AS headers
    FROM sheet_rows WHERE row_no = 0
),
located AS (
    SELECT DISTINCT ON (sheet_id) sheet_id, layout, list_position(headers, name_header) - 1 AS name_col,
           list_position(headers, quantity_header) - 1 AS quantity_col
    FROM cleaned JOIN layouts ON list_has_all(headers, [name_header, quantity_header])
    ORDER BY sheet_id, precedence
),
sheet_lines AS (
    SELECT *, {number("quantity_text")} AS quantity
    FROM (
        SELECT sheet_id, row_no, layout,
               if(cells[name_col + 1] IN ({MISSING_MARKERS}), NULL, cells[name_col + 1]) AS account_name,
               if(cells[quantity_col + 1] IN ({MISSING_MARKERS}), NULL, cells[quantity_col + 1])
                   AS quantity_text
        FROM sheet_rows JOIN located USING (sheet_id) WHERE row_no > 0
    )
)"""

ARCHIVE_REPORT = f"""
WITH {ARCHIVE_CTES},
invoiced AS (
    SELECT sheet_id, layout, account_name, quantity AS total_quantity FROM sheet_lines
    WHERE layout = 'legacy'
      AND sheet_id NOT IN (SELECT sheet_id FROM sheet_lines WHERE quantity_text NOTNULL AND quantity ISNULL)
    UNION ALL
    SELECT sheet_id, layout, account_name, sum(coalesce(quantity, 0)) FROM sheet_lines
    WHERE layout <> 'legacy' AND account_name IS NOT NULL GROUP BY ALL
),
report AS (
    SELECT i.*, if(e.entry_id IS NULL, 'invoice_only', 'matched') AS row_kind,
           {nan_to_null("e.ccd_quantity")} AS ccd_quantity,
           {nan_to_null("e.ccd_quantity - total_quantity")} AS difference
    FROM invoiced i JOIN invoice_sheets s USING (sheet_id)
    LEFT JOIN ledger_entries e
      ON e.billing_month = s.billing_month AND e.account_name IS NOT DISTINCT FROM i.account_name
)
SELECT sheet_id, layout, row_kind, account_name, {REPORT_QUANTITIES} FROM report
"""

NORMALIZED_HEADERS = f"""
WITH headers AS (
    SELECT sheet_id, (generate_subscripts(cells, 1) - 1)::INT AS col_no, unnest(cells) AS raw_header
    FROM sheet_rows WHERE row_no = 0
),
labelled AS (
    SELECT *, row_number() OVER (PARTITION BY sheet_id, raw_header ORDER BY col_no) - 1 AS repeats,
           CASE WHEN coalesce(raw_header, '') = '' THEN 'Unnamed: ' || col_no
                WHEN repeats > 0 THEN raw_header || '.' || repeats ELSE raw_header END AS shown
    FROM headers
)
SELECT sheet_id, col_no, raw_header, {clean_header("shown")} AS header FROM labelled
"""

SHEET_LAYOUTS = f"""
WITH {ARCHIVE_CTES}
SELECT sheet_id, coalesce(layout, 'unknown') AS layout, name_col, quantity_col,
       (SELECT count(*) FROM sheet_rows r WHERE r.sheet_id = s.sheet_id AND row_no > 0) AS data_rows
FROM invoice_sheets s LEFT JOIN located USING (sheet_id)
"""

MAPPED_LINES = f"""
WITH {ARCHIVE_CTES}
SELECT sheet_id, row_no, layout, account_name, quantity_text,
       if(layout = 'legacy', quantity, coalesce(quantity, 0)) AS total_quantity,
       layout = 'legacy' AND quantity_text IS NOT NULL AND quantity IS NULL AS blocks_comparison
FROM sheet_lines
"""

# Adds `first_fits`: each sheet's first row that matches a layout, ignoring case and non-alphanumeric characters.
FUZZY_LAYOUT_CTES = f"""{ARCHIVE_CTES},
loosened AS (
    SELECT *, list_transform(cells, lambda c: lower(regexp_replace(c, '[^A-Za-z0-9]', '', 'g'))) AS loose
    FROM sheet_rows
),
first_fits AS (
    SELECT DISTINCT ON (sheet_id) sheet_id, row_no AS header_row, loose,
           CASE WHEN list_has_all(loose, ['shiptodealer', 'shipped']) THEN 'legacy'
                WHEN list_has_all(loose, ['shipto', 'newunit']) THEN 'summary'
                WHEN list_has_all(loose, ['shiptocustomername', 'newunit']) THEN 'customer'
           END AS likely_layout
    FROM loosened WHERE likely_layout IS NOT NULL ORDER BY sheet_id, row_no
)"""

HEADER_NEAR_MISSES = f"""
WITH {FUZZY_LAYOUT_CTES}
SELECT sheet_id,
       CASE WHEN header_row = 0 THEN 'spelling' WHEN header_row > 0 THEN 'rows_above_header'
            ELSE 'unrecognised' END AS cause,
       header_row, likely_layout
FROM invoice_sheets ANTI JOIN located USING (sheet_id) LEFT JOIN first_fits USING (sheet_id)
"""

SALVAGED_LINES = f"""
WITH {FUZZY_LAYOUT_CTES},
picked AS (
    SELECT sheet_id, row_no, layout,
           cells[list_position(loose, lower(replace(name_header, ' ', '')))] AS name_cell,
           cells[list_position(loose, lower(replace(quantity_header, ' ', '')))] AS quantity_cell
    FROM invoice_sheets ANTI JOIN located USING (sheet_id) JOIN first_fits USING (sheet_id)
    JOIN layouts ON layout = likely_layout JOIN sheet_rows USING (sheet_id)
    WHERE row_no > header_row
)
SELECT sheet_id, row_no, layout, if(name_cell IN ({MISSING_MARKERS}), NULL, name_cell) AS account_name,
       if(quantity_cell IN ({MISSING_MARKERS}), NULL, quantity_cell) AS quantity_text,
       {number("quantity_text")} AS quantity
FROM picked
"""

HEADER_DRIFT = f"""
WITH {ARCHIVE_CTES},
headers AS (SELECT sheet_id, unnest(cells) AS raw_header FROM sheet_rows WHERE row_no = 0)
SELECT coalesce(layout, 'unknown') AS layout, {clean_header("raw_header")} AS header,
       count(DISTINCT sheet_id) AS sheet_count, count(DISTINCT raw_header) AS raw_spellings,
       min(billing_month) AS first_month, max(billing_month) AS last_month,
       count(DISTINCT billing_month) AS month_count
FROM headers JOIN invoice_sheets USING (sheet_id) LEFT JOIN located USING (sheet_id)
WHERE header <> '' GROUP BY 1, 2
"""

FOOTER_CHECKS = f"""
WITH {ARCHIVE_CTES},
footers AS (
    SELECT DISTINCT ON (sheet_id) sheet_id, row_no AS footer_row, quantity AS stated_total
    FROM sheet_lines WHERE account_name = 'Total' ORDER BY sheet_id, row_no DESC
),
bodies AS (
    SELECT sheet_id, sum(quantity) AS units, count(quantity_text) - count(quantity) AS unreadable
    FROM sheet_lines WHERE account_name IS DISTINCT FROM 'Total' GROUP BY sheet_id
)
SELECT sheet_id, footer_row, stated_total, coalesce(units, 0) AS line_total,
       coalesce(unreadable, 0) AS unreadable_lines, round(stated_total - line_total, 6) AS gap,
       coalesce(gap = 0, false) AS agrees
FROM footers LEFT JOIN bodies USING (sheet_id)
"""

REISSUE_CHANGES = f"""
WITH {ARCHIVE_CTES},
versions AS (
    SELECT sheet_id, lag(sheet_id) OVER (PARTITION BY file_path ORDER BY received_at, sheet_id)
               AS previous_sheet_id
    FROM invoice_sheets SEMI JOIN located USING (sheet_id) QUALIFY previous_sheet_id IS NOT NULL
),
totals AS (
    SELECT sheet_id AS id, account_name, sum(coalesce(quantity, 0)) AS units
    FROM sheet_lines WHERE account_name IS NOT NULL GROUP BY ALL
)
SELECT sheet_id, account_name, previous_sheet_id,
       CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       o.units AS old_quantity, n.units AS new_quantity
FROM (SELECT * FROM versions JOIN totals ON id = previous_sheet_id) o
FULL JOIN (SELECT * FROM versions JOIN totals ON id = sheet_id) n
USING (sheet_id, previous_sheet_id, account_name)
WHERE round(o.units, 6) IS DISTINCT FROM round(n.units, 6)
"""
