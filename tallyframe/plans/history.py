"""Jobs that track history: row arrival times, post-close restatements, and changes to accounts and entries."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators import closing, trends
from tallyframe.operators.entry_history import entry_versions
from tallyframe.plans.balances import monthly_balances
from tallyframe.sources.books import Books
from tallyframe.storage.publishing import publish_table
from tallyframe.storage.workspace import output_folder, scratch_scope


def close_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the account balances changed by entries and lines that arrived after the month-end close."""
    books = Books(spark, data_dir)
    return closing.restatements(books.ledger(), books.lines())


def arrival_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily completeness of each month's ledger and invoices, to help choose the closing day."""
    books = Books(spark, data_dir)
    return closing.arrival_curves(books.ledger(), books.lines())


def open_balance_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate open balances by the month they opened and by direction (overbilled or underbilled)."""
    return trends.aged_balances(monthly_balances(Books(spark, data_dir)))


def layout_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show when each account changed invoice layout and therefore moved to a different report."""
    return trends.layout_changes(Books(spark, data_dir).lines())


def ledger_entry_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every ledger entry version with its validity interval (SCD Type 2), so past reports can be reproduced."""
    books = Books(spark, data_dir)
    with scratch_scope():
        versions = entry_versions(books.ledger(), books.table("ledger_corrections"))
        return publish_table(
            versions,
            f"{output_folder(spark, output_dir, 'entry_history')}/entry_versions",
        )
