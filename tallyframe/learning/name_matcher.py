"""Learn from manual review labels whether two names refer to the same account.

String similarity is not enough: an `Inc` suffix is irrelevant, while `East` indicates a separate, affiliated
dealer. So in addition to similarity metrics, the model uses the words that appear in only one of the names.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_union,
    col,
    concat_ws,
    contains,
    exists,
    get,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    log1p,
    regexp_replace,
    size,
    try_divide,
)

from tallyframe.functions.names import is_abbreviation, jaccard, trigrams, tokenize_name
from tallyframe.learning import classifier
from tallyframe.operators.hot_keys import repartition_for_parallelism
from tallyframe.storage.publishing import publishing
from tallyframe.storage.workspace import materialize, scratch_scope

WORD_BUCKETS = 512


@dataclass(frozen=True)
class NameMatcher:
    """Scores (`invoice_name`, `ledger_name`) pairs using only the two names."""

    model: LogisticRegressionModel

    @classmethod
    def learn(cls, reviews: DataFrame) -> "NameMatcher":
        """Train on the `reviews` that have both names and a label."""
        labeled_pairs = reviews.select(
            "invoice_name", "ledger_name", col("same_account").alias("label")
        ).dropna()
        with scratch_scope():
            examples = materialize(
                _with_features(labeled_pairs).select("features", "label")
            )
            return cls(
                classifier.fit(
                    examples, len(_similarity_features()) + WORD_BUCKETS, penalty=0.02
                )
            )

    @classmethod
    def load(cls, path: str) -> "NameMatcher":
        return cls(LogisticRegressionModel.load(path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model so that a later run can `load` it and score without retraining."""
        with publishing(spark, path) as staging_path:
            self.model.save(staging_path)

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add `match_score`, the probability that both names refer to the same account."""
        return classifier.score(self.model, _with_features(pairs), "match_score").drop(
            "features"
        )


def _with_features(pairs: DataFrame) -> DataFrame:
    tokenized = repartition_for_parallelism(pairs).withColumns(
        {
            "words_a": tokenize_name("invoice_name"),
            "words_b": tokenize_name("ledger_name"),
        }
    )
    concatenated = tokenized.withColumns(
        {"text_a": concat_ws("", "words_a"), "text_b": concat_ws("", "words_b")}
    )
    feature_inputs = concatenated.withColumns(
        {
            "odd_a": _unmatched_words("words_a", "words_b", "text_b"),
            "odd_b": _unmatched_words("words_b", "words_a", "text_a"),
            "edits": levenshtein("text_a", "text_b"),
            "trigrams_a": trigrams("text_a"),
            "trigrams_b": trigrams("text_b"),
        }
    )
    hashing_tf = HashingTF(
        inputCol="odd", outputCol="odd_words", numFeatures=WORD_BUCKETS, binary=True
    )
    hashed = hashing_tf.transform(
        feature_inputs.withColumn("odd", array_union("odd_a", "odd_b"))
    )
    return classifier.with_features(hashed, _similarity_features(), "odd_words").select(
        *pairs.columns, "features"
    )


def _unmatched_words(own_words: str, other_words: str, other_text: str) -> Column:
    """Return the words with no exact, substring, fuzzy, abbreviated or expanded match in the other name."""

    def is_unmatched(word: Column) -> Column:
        def is_variant(other_word: Column) -> Column:
            is_fuzzy_match = levenshtein(word, other_word) <= least(
                length(word) / 3, lit(2)
            )
            return (
                is_fuzzy_match
                | is_abbreviation(word, other_word)
                | is_abbreviation(other_word, word)
            )

        is_substring_match = (length(word) > 3) & contains(other_text, word)
        return ~is_substring_match & ~exists(
            array_except(other_words, own_words), is_variant
        )

    return F.filter(array_except(own_words, other_words), is_unmatched)


def _similarity_features() -> list[Column]:
    edit_distance = col("edits")
    num_unmatched_a = size("odd_a")
    num_unmatched_b = size("odd_b")
    digits_a, digits_b = (
        regexp_replace(text_col, r"\D", "") for text_col in ("text_a", "text_b")
    )
    return [
        *(edit_distance <= threshold for threshold in (0, 1, 2, 4)),
        try_divide(edit_distance, greatest(length("text_a"), length("text_b"))),
        jaccard("trigrams_a", "trigrams_b"),
        jaccard(array_distinct("words_a"), array_distinct("words_b")),
        num_unmatched_a == 0,
        num_unmatched_b == 0,
        num_unmatched_a + num_unmatched_b == 0,
        num_unmatched_a * num_unmatched_b > 0,
        log1p(num_unmatched_a + num_unmatched_b),
        exists("odd_b", lambda word: length(word) <= 5),
        array_contains("odd_a", get("words_a", 0)),
        array_contains("odd_b", get("words_b", 0)),
        digits_a != digits_b,
    ]
