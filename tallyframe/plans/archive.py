"""Jobs over the archive of decoded invoice sheets."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators import sheet_audits, sheets
from tallyframe.sinks.reports import write_report
from tallyframe.sources.books import Books
from tallyframe.storage.publishing import publish_table
from tallyframe.storage.workspace import output_folder, scratch_scope


def _load_archive(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    books = Books(spark, data_dir)
    return books.table("invoice_sheets"), books.table("sheet_rows")


def reconcile_sheet_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile every archived sheet with its month's ledger, and write the report and the rejected sheets."""
    report_dir = f"{output_folder(spark, output_dir, 'archive')}/archive_report"
    with scratch_scope():
        comparison, rejected_sheets = sheets.compare_archive(
            Books(spark, data_dir).ledger(), *_load_archive(spark, data_dir)
        )
        return write_report(
            comparison,
            report_dir,
            split=False,
            attachments={"rejected": rejected_sheets},
        ).rows


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every archived header in its raw form and in the normalized form used for comparison."""
    return sheets.normalized_headers(Books(spark, data_dir).table("sheet_rows"))


def classify_layouts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect each sheet's layout and its name and quantity columns, and write a table of unrecognised sheets."""
    archive = _load_archive(spark, data_dir)
    publish_table(
        sheets.unknown_sheets(*archive),
        f"{output_folder(spark, output_dir, 'layouts')}/unknown_sheets",
    )
    return sheets.classify_sheets(*archive)


def map_invoice_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map sheet rows of all layouts to a common invoice line schema and write them partitioned by layout."""
    lines = sheets.mapped_lines(Books(spark, data_dir).table("sheet_rows"))
    return publish_table(
        lines,
        f"{output_folder(spark, output_dir, 'sheet_lines')}/invoice_lines",
        ["layout"],
    )


def header_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify which sheets were rejected only because of misspelt headers or title rows above the header."""
    return sheet_audits.find_header_near_misses(*_load_archive(spark, data_dir))


def salvage_rejected_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover invoice lines from sheets rejected only because of misspelt headers or title rows above the header."""
    return sheet_audits.recover_near_miss_lines(*_load_archive(spark, data_dir))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which columns the supplier uses in each layout, and when each was first and last seen."""
    return sheet_audits.header_usage(*_load_archive(spark, data_dir))


def footer_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each sheet's `Total` row against the sum of its lines."""
    return sheet_audits.check_footer_totals(Books(spark, data_dir).table("sheet_rows"))


def reissued_sheet_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account totals that changed between consecutive versions of a reissued invoice."""
    return sheet_audits.reissue_changes(*_load_archive(spark, data_dir))
