"""Entity resolution jobs that match different spellings of the same account name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyframe.operators import aliases, spellings
from tallyframe.operators.trigram_join import find_similar_names
from tallyframe.plans.balances import monthly_balances
from tallyframe.sources.books import Books
from tallyframe.storage.publishing import publish_table
from tallyframe.storage.workspace import output_folder, scratch_scope


def reconcile_folded_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile on names normalized for case, whitespace and punctuation, and count the newly matched lines."""
    return spellings.normalized_name_balances(monthly_balances(Books(spark, data_dir)))


def nearest_ledger_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest ledger account within edit distance 2 for each misspelled invoice name."""
    books = Books(spark, data_dir)
    return spellings.find_nearest_names(
        *spellings.unknown_and_known_names(books.ledger(), books.lines())
    )


def pair_unmatched_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each month's invoice-only accounts one-to-one with ledger-only accounts within edit distance 3."""
    return spellings.match_one_sided_accounts(monthly_balances(Books(spark, data_dir)))


def similar_ledger_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential duplicate ledger accounts by name similarity."""
    return find_similar_names(
        Books(spark, data_dir)
        .ledger()
        .select(col("account_name").alias("name"))
        .distinct()
    )


def reconcile_reviewed_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile after remapping invoice-only lines to the accounts confirmed by reviewers."""
    books = Books(spark, data_dir)
    return aliases.apply_aliases(monthly_balances(books), books.table("name_reviews"))


def account_identity_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a mapping from every reviewed spelling to its account, flagging accounts with conflicting reviews."""
    books = Books(spark, data_dir)
    with scratch_scope():
        clusters = aliases.identity_clusters(
            books.table("name_reviews"), books.ledger()
        )
        return publish_table(
            clusters, f"{output_folder(spark, output_dir, 'clusters')}/name_clusters"
        )
