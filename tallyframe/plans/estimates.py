"""Jobs that compute approximate results from compact sketches with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.layouts import LEGACY
from tallyframe.operators import sketches
from tallyframe.sources.books import Books
from tallyframe.storage.publishing import publish_table
from tallyframe.storage.workspace import output_folder


def approx_account_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a sketch of the account names per month and side, and estimate distinct accounts from the sketches."""
    books = Books(spark, data_dir)
    output_path = f"{output_folder(spark, output_dir, 'coverage')}/account_sketches"
    return sketches.estimate_coverage(
        publish_table(
            sketches.account_sketches(books.ledger(), books.lines()), output_path
        )
    )


def approx_difference_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each month's line-level legacy differences, to help choose review thresholds."""
    books = Books(spark, data_dir)
    return sketches.difference_quantiles(books.ledger(), books.lines(LEGACY))


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each layout's heavy hitters: the accounts with a large share of its invoice lines."""
    return sketches.find_heavy_hitters(Books(spark, data_dir).lines())


def prescreen_invoice_only(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a Bloom filter of the ledger, which stores no account names, and list definitely unbooked accounts."""
    books = Books(spark, data_dir)
    output_path = f"{output_folder(spark, output_dir, 'prescreen')}/ledger_filter"
    return sketches.find_definitely_unbooked(
        books.lines(),
        publish_table(sketches.build_ledger_bloom_filter(books.ledger()), output_path),
    )
