"""DuckDB SQL equivalent of the only `tallyframe.plans.uploads` job that needs no file decoding."""

DUPLICATE_UPLOADS = """
WITH files AS (
    SELECT 'ledger' AS file_kind, ledger_file_id AS file_id, file_path, uploaded_at, content FROM ledger_files
    UNION ALL
    SELECT 'invoice', workbook_id, file_path, uploaded_at, content FROM invoice_workbooks
)
SELECT file_kind, file_id, first_value(file_id) OVER copies AS original_id,
       file_path = first_value(file_path) OVER copies AS same_path,
       count(*) OVER (PARTITION BY file_kind, content) AS group_size
FROM files
WINDOW copies AS (PARTITION BY file_kind, content ORDER BY uploaded_at, file_id)
QUALIFY file_id <> original_id
"""
