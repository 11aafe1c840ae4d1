"""Schemas and readers for the company's source tables: one Parquet dataset per table, all in one folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyframe.functions.quantities import nan_to_null
from tallyframe.layouts import LAYOUTS, Layout, column_name
from tallyframe.operators.hot_keys import repartition_for_parallelism
from tallyframe.operators.invoice_lines import union_lines
from tallyframe.session import MAX_BYTES_PER_BATCH


def invoice_schema(layout: Layout) -> str:
    """Return the DDL schema of a layout's invoice table. Manually entered quantities are kept as strings."""
    name_column, quantity_column = map(column_name, layout.headers)
    quantity_type = "string" if layout.totalled else "double"
    return (
        f"line_id bigint, billing_month date, {name_column} string, {quantity_column} {quantity_type}, price_cents int, "
        "shipment_ref string, shipped_at timestamp, received_at timestamp, remark string"
    )


SCHEMAS = {
    "ledger_entries": (
        "entry_id bigint, billing_month date, account_name string, ccd_quantity double, "
        "entry_kind string, territory string, received_at timestamp"
    ),
    "ledger_corrections": (
        "correction_id bigint, entry_id bigint, change_kind string, billing_month date, "
        "account_name string, ccd_quantity double, changed_at timestamp, received_at timestamp"
    ),
    **{layout.table: invoice_schema(layout) for layout in LAYOUTS},
    "invoice_sheets": "sheet_id bigint, file_path string, billing_month date, received_at timestamp",
    "sheet_rows": "sheet_id bigint, row_no bigint, cells array<string>",
    "ledger_files": "ledger_file_id bigint, file_path string, uploaded_at timestamp, content binary",
    "invoice_workbooks": "workbook_id bigint, file_path string, uploaded_at timestamp, content binary",
    "run_requests": "request_id bigint, ledger_file_id bigint, workbook_id bigint, requested_at timestamp",
    "name_reviews": (
        "review_id bigint, invoice_name string, ledger_name string, same_account boolean, "
        "reviewed_at timestamp"
    ),
}


@dataclass(frozen=True)
class Books:
    """Lazy reader for the tables in `folder`. Schemas are explicit, so opening a table triggers no Spark job."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def table(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table_name]).parquet(
            self.path(table_name)
        )

    def ledger(self) -> DataFrame:
        """Return the ledger entries, with NaN quantities converted to null."""
        return self.table("ledger_entries").withColumn(
            "ccd_quantity", nan_to_null("ccd_quantity")
        )

    def lines(self, *layouts: Layout) -> DataFrame:
        """Union the invoice lines of the given layouts (all by default) under common column names."""
        return union_lines(
            {layout: self.table(layout.table) for layout in layouts or LAYOUTS}
        )

    def uploads(self, table_name: str) -> DataFrame:
        """Return file IDs and `content` from `ledger_files` or `invoice_workbooks`, repartitioned for decoding."""
        files_df = self.table(table_name).drop("file_path", "uploaded_at")
        return repartition_for_parallelism(files_df, files_df.columns[0])


@dataclass(frozen=True)
class StreamingBooks(Books):
    """Streaming reader for the same tables. `folder` has one subfolder of incoming Parquet files per table.

    Each micro-batch reads the oldest files first, up to `bytes_per_batch` bytes, or all files if that is None.
    """

    bytes_per_batch: int | None = MAX_BYTES_PER_BATCH

    def table(self, table_name: str) -> DataFrame:
        rate_limit = (
            {"maxBytesPerTrigger": self.bytes_per_batch} if self.bytes_per_batch else {}
        )
        reader = self.spark.readStream.schema(SCHEMAS[table_name]).options(
            recursiveFileLookup=True, **rate_limit
        )
        return reader.parquet(f"{self.folder}/{table_name}")
