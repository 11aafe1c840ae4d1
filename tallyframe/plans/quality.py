"""Data quality jobs that show where dirty invoice lines and ledger entries distort the reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyframe.layouts import CUSTOMER, LEGACY, SUMMARY
from tallyframe.operators import duplicates, invoice_lines
from tallyframe.operators.balances import summarize_line_classes
from tallyframe.sources.books import Books
from tallyframe.storage.publishing import publishing, write_tables_by_column
from tallyframe.storage.workspace import output_folder


def coerce_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every free-text quantity to a number, showing which ones fall back to zero."""
    return invoice_lines.coerced_quantities(
        Books(spark, data_dir).lines(SUMMARY, CUSTOMER)
    )


def quarantine_invoice_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every line to either the `clean` or the `quarantine` table, and return the quarantined lines."""
    lines = invoice_lines.with_quarantine_reason(Books(spark, data_dir).lines())
    folder = f"{output_folder(spark, output_dir, 'quarantine')}/invoice_lines"
    routed = lines.withColumn(
        "table", when(col("reason").isNull(), "clean").otherwise("quarantine")
    )
    with publishing(spark, folder) as staging_dir:
        write_tables_by_column(
            routed,
            "table",
            {table: f"{staging_dir}/{table}" for table in ("clean", "quarantine")},
        )
    quarantined = spark.read.schema(lines.schema).parquet(f"{folder}/quarantine")
    return quarantined.select(
        "layout", "line_id", "billing_month", "account_name", "new_unit", "reason"
    )


def recover_text_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error in totals caused by coercing quantities such as `1,200` or `(3)` to zero."""
    return invoice_lines.recovered_totals(
        Books(spark, data_dir).lines(SUMMARY, CUSTOMER)
    )


def duplicate_ledger_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts booked more than once in a month; each such entry is compared with the full invoice."""
    return duplicates.find_duplicate_entries(Books(spark, data_dir).ledger())


def legacy_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report join fan-out in the line-level comparison, and the false positives it causes when totals match."""
    books = Books(spark, data_dir)
    return duplicates.measure_join_fanout(books.ledger(), books.lines(LEGACY))


def double_billed_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments billed on more than one line, including across months and layouts."""
    return duplicates.find_rebilled_shipments(Books(spark, data_dir).lines())


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account for every line and unit as matched, invoice-only or dropped, per month and layout."""
    books = Books(spark, data_dir)
    return summarize_line_classes(books.ledger(), books.lines())
