"""Stream workbooks from an inbox folder into an invoice table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyframe.operators import uploads
from tallyframe.operators.comparison import comparable_rows
from tallyframe.sources.folders import (
    load_file_contents,
    list_skipped_files,
    stream_files,
)
from tallyframe.sources.xlsx import decode_workbooks
from tallyframe.storage.tables import AppendTable
from tallyframe.storage.workspace import materialize, scratch_scope
from tallyframe.streaming.batches import for_each_batch

PATH_COLUMN = "file_path"
ROW_SCHEMA = (
    "file_path string, layout string, account_name string, total_quantity double"
)


class WorkbookInbox:
    """Appends the comparable rows of valid workbooks to `invoice_rows` and records invalid workbooks in `rejected`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.invoice_rows = AppendTable(spark, f"{folder}/invoice_rows", ROW_SCHEMA)
        self.rejected = AppendTable(
            spark,
            f"{folder}/rejected",
            "file_path string, reason string, message string",
        )
        self._swept = AppendTable(spark, f"{folder}/swept", "file_path string")

    def writer(self, inbox_path: str) -> DataStreamWriter:
        """Build the stream writer for `inbox_path`. Files must arrive atomically, by rename or object store upload."""
        return for_each_batch(
            decode_workbooks(stream_files(self.spark, inbox_path)), self._handle, self
        )

    def sweep(self, inbox_path: str) -> None:
        """Ingest, exactly once, the files that the stream skips: empty files and names starting with `_` or `.`.

        This lists the entire inbox, so run it periodically while the stream is stopped rather than on every batch.
        """
        with scratch_scope():
            for possibly_incomplete_batch in self._swept.batch_names()[-1:]:
                self._handle_swept(possibly_incomplete_batch)
            new_files_df = materialize(
                list_skipped_files(self.spark, inbox_path).join(
                    self._swept.read(), PATH_COLUMN, "left_anti"
                )
            )
            if not new_files_df.isEmpty():
                batch_name = f"sweep-{len(self._swept.batch_names())}"
                self._swept.append(batch_name, new_files_df)
                self._handle_swept(batch_name)

    def _handle_swept(self, batch_name: str) -> None:
        if batch_name not in self.invoice_rows.batch_names():
            self._handle(
                decode_workbooks(
                    load_file_contents(self._swept.read_batch(batch_name))
                ),
                batch_name,
            )

    def _handle(self, decoded_df: DataFrame, batch_name: str) -> None:
        workbooks_df = materialize(decoded_df)
        self.rejected.append(
            batch_name,
            uploads.rejected(
                uploads.validate_workbooks(workbooks_df, PATH_COLUMN), PATH_COLUMN
            ),
        )
        valid_df = uploads.exclude_files(
            workbooks_df, self.rejected.read_batch(batch_name), PATH_COLUMN
        )
        self.invoice_rows.append(
            batch_name,
            comparable_rows(
                uploads.workbook_lines(valid_df, PATH_COLUMN), [PATH_COLUMN]
            ),
        )
