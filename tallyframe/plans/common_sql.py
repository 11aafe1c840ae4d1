"""DuckDB SQL fragments shared by the reference queries.

The queries favour readability over performance and share no constants with the Spark code they verify.
"""

WHITE_SPACE = r"[\t-\r\x1c-\x20\x85\p{Z}]"
# Cell values that are treated as null.
MISSING_MARKERS = (
    "'', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', "
    "'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"
)


def number(text: str) -> str:
    pattern = r"^[\t-\r ]*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf(inity)?)))[\t-\r ]*$"
    return f"TRY_CAST(regexp_extract({text}, '{pattern}', 1) AS DOUBLE)"


def nan_to_null(value: str) -> str:
    return f"if(isnan({value}), NULL, {value})"


def normalize_name(name: str) -> str:
    return rf"regexp_replace(lower({name}), '[^\p{{L}}\p{{N}}]', '', 'g')"


def clean_header(header: str) -> str:
    return f"regexp_replace(replace({header}, chr(10), ' '), '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


LINE_COLUMNS = (
    "line_id, billing_month, price_cents, shipment_ref, shipped_at, received_at"
)

# Defines `entries` and `lines`.
BOOKS_CTES = f"""
entries AS (SELECT * REPLACE ({nan_to_null("ccd_quantity")} AS ccd_quantity) FROM ledger_entries),
lines AS (
    SELECT 'legacy' AS layout, ship_to_dealer AS account_name, NULL::VARCHAR AS new_unit,
           {nan_to_null("shipped")} AS quantity, {LINE_COLUMNS}
    FROM invoice_legacy
    UNION ALL
    SELECT 'summary', ship_to, new_unit, {number("new_unit")}, {LINE_COLUMNS} FROM invoice_summary
    UNION ALL
    SELECT 'customer', ship_to_customer_name, new_unit, {number("new_unit")}, {LINE_COLUMNS}
    FROM invoice_customer
)"""

# Adds `invoiced` (the invoice rows to compare) and `report` (the comparison for all layouts).
REPORT_CTES = f"""{BOOKS_CTES},
invoiced AS (
    SELECT layout, billing_month, account_name, quantity AS total_quantity, received_at, line_id
    FROM lines WHERE layout = 'legacy'
    UNION ALL
    SELECT layout, billing_month, account_name, {nan_to_null("sum(coalesce(quantity, 0))")}, max(received_at), NULL
    FROM lines WHERE layout <> 'legacy' AND account_name IS NOT NULL GROUP BY 1, 2, 3
),
report AS (
    SELECT i.*, e.entry_id, e.ccd_quantity, e.received_at AS booked_at,
           if(e.entry_id IS NULL, 'invoice_only', 'matched') AS row_kind,
           {nan_to_null("e.ccd_quantity - i.total_quantity")} AS difference
    FROM invoiced i LEFT JOIN entries e
      ON e.billing_month = i.billing_month AND e.account_name IS NOT DISTINCT FROM i.account_name
)"""

REPORT_QUANTITIES = """ccd_quantity, if(row_kind = 'matched', total_quantity, NULL) AS total_quantity,
       difference, if(row_kind = 'matched', NULL, total_quantity) AS total_ccd_value"""

# Adds `balances`.
BALANCES_CTES = f"""{BOOKS_CTES},
sums AS (
    SELECT billing_month, account_name, coalesce(e.n, 0) AS entry_count, coalesce(l.n, 0) AS line_count,
           coalesce(e.units, 0) AS booked, coalesce(l.units, 0) AS billed
    FROM (SELECT billing_month, account_name, count(*) n, sum(ccd_quantity) units FROM entries GROUP BY ALL) e
    FULL JOIN (SELECT billing_month, account_name, count(*) n, sum(quantity) units FROM lines GROUP BY ALL) l
    USING (billing_month, account_name)
    WHERE account_name IS NOT NULL
),
balances AS (
    SELECT *, round(booked - billed, 6) AS difference,
           CASE WHEN entry_count = 0 THEN 'invoice_only' WHEN line_count = 0 THEN 'ledger_only'
                WHEN difference = 0 THEN 'balanced' WHEN difference < 0 THEN 'overbilled'
                ELSE 'underbilled' END AS status
    FROM sums
)"""
