"""Jobs that train on earlier data and predict on later data, returning the ground truth with each prediction."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyframe.learning.account_linker import propose_accounts
from tallyframe.learning.column_guesser import infer_columns
from tallyframe.learning.forecast import forecast_month
from tallyframe.learning.mismatch_risk import mismatch_risks
from tallyframe.learning.name_matcher import NameMatcher
from tallyframe.operators.balances import billed_months
from tallyframe.operators.spellings import unknown_and_known_names
from tallyframe.sources.books import Books
from tallyframe.storage.publishing import publish_table
from tallyframe.storage.workspace import output_folder, scratch_scope

# By default, models train on the reviews and sheets before this timestamp.
TRAINING_CUTOFF = datetime(2024, 7, 1, tzinfo=UTC)


def _latest_month(rows: DataFrame) -> date | None:
    return rows.agg(F.max("billing_month")).first()[0]


def learn_name_matcher(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learn_until: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train and save a model that predicts whether two names refer to the same account, then score later reviews."""
    reviews = Books(spark, data_dir).table("name_reviews")
    is_training = col("reviewed_at") < learn_until
    matcher = NameMatcher.learn(reviews.where(is_training))
    matcher.save(spark, f"{output_folder(spark, output_dir, 'name_matcher')}/model")
    scored = matcher.score(
        reviews.where(~is_training).dropna(subset=["invoice_name", "ledger_name"])
    )
    predicted_same = (col("match_score") >= 0.5).alias("predicted_same")
    return scored.select("review_id", "same_account", "match_score", predicted_same)


def link_unmatched_accounts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learn_until: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Publish a review queue that proposes a ledger account for every unknown invoice name."""
    books = Books(spark, data_dir)
    reviews = books.table("name_reviews").where(col("reviewed_at") < learn_until)
    with scratch_scope():
        proposals = propose_accounts(
            *unknown_and_known_names(books.ledger(), books.lines()), reviews
        )
        return publish_table(
            proposals, f"{output_folder(spark, output_dir, 'proposals')}/review_queue"
        )


def forecast_billed_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each account's invoiced units for the latest month from the preceding months."""
    lines = Books(spark, data_dir).lines()
    return forecast_month(billed_months(lines), _latest_month(lines))


def predict_mismatch_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the risk of an invoice mismatch for each account booked in the latest month."""
    books = Books(spark, data_dir)
    return mismatch_risks(books.ledger(), books.lines(), _latest_month(books.ledger()))


def guess_layout_columns(
    spark: SparkSession, data_dir: str, learn_until: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Infer the name and quantity columns of the held-out sheets to propose mappings for unknown layouts."""
    books = Books(spark, data_dir)
    sheets = books.table("invoice_sheets")
    is_training = col("received_at") < learn_until
    return infer_columns(
        sheets.where(is_training), sheets.where(~is_training), books.table("sheet_rows")
    )
