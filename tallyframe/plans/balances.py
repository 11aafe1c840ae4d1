"""Jobs that reconcile each account's ledger entries with its invoices of all layouts and analyse the differences."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.layouts import SUMMARY
from tallyframe.operators import balances, trends
from tallyframe.operators.allocation import allocate
from tallyframe.operators.causes import attribute_differences
from tallyframe.sources.books import Books
from tallyframe.storage.publishing import publish_table
from tallyframe.storage.workspace import output_folder


def monthly_balances(books: Books) -> DataFrame:
    """Compute `account_balances` over the full ledger and the invoices of all layouts."""
    return balances.account_balances(books.ledger(), books.lines())


def account_month_balances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one booked-versus-billed balance per account and month, partitioned by month."""
    output_path = f"{output_folder(spark, output_dir, 'balances')}/balances"
    # Rebalance to split large partitions into several files and avoid one file per task for small ones.
    rebalanced = monthly_balances(Books(spark, data_dir)).hint(
        "rebalance", "billing_month"
    )
    return publish_table(rebalanced, output_path, ["billing_month"])


def ledger_only_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ledger entries that were not invoiced in their month. The comparison report omits these."""
    books = Books(spark, data_dir)
    return balances.find_uninvoiced_entries(books.ledger(), books.lines())


def territory_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise reconciliation results by month and territory, with monthly and grand totals."""
    books = Books(spark, data_dir)
    return balances.scorecard(books.ledger(), books.lines())


def top_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each month's top 20 accounts by absolute difference, among those both booked and invoiced."""
    return balances.largest_differences(monthly_balances(Books(spark, data_dir)))


def running_account_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's running total of differences and the month since which its balance has been open."""
    return trends.running_balances(monthly_balances(Books(spark, data_dir)))


def timing_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find differences that are offset in the next month, as when a month-end shipment is billed late."""
    return trends.offsetting_months(monthly_balances(Books(spark, data_dir)))


def invoice_only_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's runs of consecutive invoice-only months and the next month it was booked, if any."""
    return trends.unbooked_streaks(monthly_balances(Books(spark, data_dir)))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month status transitions to track new, continuing and resolved exceptions."""
    return trends.transition_counts(monthly_balances(Books(spark, data_dir)))


def unusual_billed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months in which the billed quantity is an outlier for the account, even if it matches the ledger."""
    return trends.find_outlier_months(
        balances.billed_months(Books(spark, data_dir).lines())
    )


def overbilling_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the credit to claim per account by pricing the units billed in excess of the ledger."""
    books = Books(spark, data_dir)
    return balances.compute_overbilling_claims(books.ledger(), books.lines())


def allocate_lines_to_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each account's booked units to its summary-layout lines in FIFO order, and report any shortfall."""
    books = Books(spark, data_dir)
    return allocate(books.ledger(), books.lines(SUMMARY))


def explain_excess_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a possibly unbooked invoice line whose quantity equals the excess of each overbilled account-month."""
    books = Books(spark, data_dir)
    return balances.find_excess_candidates(books.ledger(), books.lines())


def attribute_difference_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each account's monthly difference into five causes and an unexplained residual."""
    books = Books(spark, data_dir)
    return attribute_differences(
        books.ledger(), books.lines(), books.table("name_reviews")
    )
