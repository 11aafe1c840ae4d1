"""Record linkage: propose a ledger account for invoice names that have no match in the ledger.

Rewrite rules for abbreviations and ignorable words are learned from reviews and applied to the names. Two names form
a candidate pair if their normalized forms, original or rewritten, are within an edit distance of two, or if their
rewritten word sets are equal apart from at most one extra word on one side. Each blocking rule matches only
near-duplicates, so the number of candidates needs no cap. Ledger names with the same normalized form are treated as
one account, and the spelling with the most entries is canonical. The name matcher then ranks the candidates.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_remove,
    array_sort,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    get,
    greatest,
    inline,
    length,
    levenshtein,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyframe.functions.names import fold, is_abbreviation, tokenize_name
from tallyframe.learning.name_matcher import NameMatcher
from tallyframe.operators.aliases import get_latest_reviews
from tallyframe.operators.edit_join import edit_distance_join
from tallyframe.operators.hot_keys import repartition_for_parallelism
from tallyframe.operators.joins import many_to_many_join, lookup_join
from tallyframe.session import run_concurrently
from tallyframe.storage.workspace import materialize, materialize_all

PAIR = ["invoice_name", "ledger_name"]
MAX_EDITS = 2
# Minimum count and fraction of confirming reviews among those in which a rewrite is observed.
MIN_SUPPORT = 3
MIN_AGREEMENT = 0.7
# About 1% of review labels are wrong.
CONFIRMED_SCORE = 0.99


def propose_accounts(
    unknown: DataFrame, known: DataFrame, reviews: DataFrame, min_score: float = 0.5
) -> DataFrame:
    """Return the best `ledger_name` in `known` and its `match_score` for each `invoice_name` in `unknown`, or nulls.

    A manual review of a pair overrides the model.
    """
    train_matcher = partial(NameMatcher.learn, reviews)
    find_candidates = partial(_candidates_with_reviews, unknown, known, reviews)
    matcher, candidates = run_concurrently(
        reviews.sparkSession, train_matcher, find_candidates
    )
    scored = matcher.score(candidates)
    label = col("same_account")
    score = F.round("match_score", 6)
    adjusted = scored.withColumn(
        "match_score",
        when(label, greatest(score, lit(CONFIRMED_SCORE)))
        .when(~label, 0.0)
        .otherwise(score),
    )
    sort_key = struct(
        -col("match_score"), levenshtein(*PAIR), "ledger_name", "match_score"
    )
    best_matches = (
        adjusted.groupBy("invoice_name")
        .agg(F.min(sort_key).alias("best"))
        .where(col("best.match_score") > min_score)
    )
    return unknown.join(best_matches, "invoice_name", "left").select(
        "invoice_name", "best.ledger_name", "best.match_score"
    )


def _candidates_with_reviews(
    unknown: DataFrame, known: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return similar or manually confirmed name pairs, with their review label, if any, in `same_account`."""
    labels = materialize(get_latest_reviews(reviews).select(*PAIR, "same_account"))
    rewrites, canonical_names = materialize_all(
        learn_rewrites(labels), _canonical_spellings(known)
    )
    rewritten = materialize_all(
        _apply_rewrites(unknown, "invoice_name", rewrites),
        _apply_rewrites(canonical_names, "ledger_name", rewrites),
    )
    confirmed = lookup_join(
        labels.where("same_account").select(*PAIR), known, ["ledger_name"], "left_semi"
    )
    confirmed = lookup_join(
        confirmed, unknown, ["invoice_name"], "left_semi", skewed_like=labels
    )
    return materialize(
        _generate_candidate_pairs(*rewritten)
        .unionByName(confirmed)
        .distinct()
        .join(labels, PAIR, "left")
    )


def learn_rewrites(labels: DataFrame) -> DataFrame:
    """Learn `word` to `rewrite` rules from reviews: abbreviations map to expansions, ignorable words to `""`."""
    tokenized = repartition_for_parallelism(labels).withColumns(
        {name: tokenize_name(name) for name in PAIR}
    )
    word_diffs = tokenized.select(
        "same_account",
        array_except("invoice_name", "ledger_name").alias("invoice_only"),
        array_except("ledger_name", "invoice_name").alias("ledger_only"),
    )
    sides = array(
        struct(col("invoice_only").alias("own"), col("ledger_only").alias("other")),
        struct(col("ledger_only").alias("own"), col("invoice_only").alias("other")),
    )
    occurrences = word_diffs.select("same_account", inline(sides)).withColumn(
        "word", explode("own")
    )

    # A pair is evidence for a rewrite only if the word is the sole difference, or the other side adds just its expansion.
    other_word = when(size("other") == 1, get("other", 0))
    is_abbreviated = (length(other_word) > length("word") + 1) & is_abbreviation(
        col("word"), other_word
    )
    rewrite = when(is_abbreviated, other_word).when(
        (size("other") == 0) & (size("own") == 1), ""
    )
    rule_stats = occurrences.groupBy("word", rewrite.alias("rewrite")).agg(
        count_if("same_account").alias("support"),
        avg(col("same_account").cast("int")).alias("agreement"),
    )
    accepted_rules = rule_stats.dropna().where(
        (col("support") >= MIN_SUPPORT) & (col("agreement") >= MIN_AGREEMENT)
    )
    return accepted_rules.groupBy("word").agg(
        max_by("rewrite", struct("support", "rewrite")).alias("rewrite")
    )


def _apply_rewrites(names: DataFrame, column: str, rewrites: DataFrame) -> DataFrame:
    """Return each name with its rewritten `words`. Names with no remaining words are dropped."""
    tokens = repartition_for_parallelism(names).select(
        column, posexplode(tokenize_name(column)).alias("place", "word")
    )
    rewritten = lookup_join(tokens, rewrites, ["word"], "left").withColumn(
        "word", coalesce("rewrite", "word")
    )
    ordered_words = sort_array(collect_list(struct("place", "word")))["word"]
    return (
        rewritten.where(col("word") != "")
        .groupBy(column)
        .agg(ordered_words.alias("words"))
    )


def _canonical_spellings(known: DataFrame) -> DataFrame:
    canonical_name = min_by(
        "ledger_name", struct(-col("entries"), "ledger_name")
    ).alias("ledger_name")
    return (
        repartition_for_parallelism(known)
        .groupBy(fold("ledger_name"))
        .agg(canonical_name)
        .select("ledger_name")
    )


def _generate_candidate_pairs(unknown: DataFrame, known: DataFrame) -> DataFrame:
    def explode_normalized_forms(name_col: str) -> Column:
        return explode(array_distinct(array(fold(name_col), concat_ws("", "words"))))

    probes, targets = materialize_all(
        unknown.select(
            "invoice_name", explode_normalized_forms("invoice_name").alias("probe")
        ),
        known.select(
            "ledger_name", explode_normalized_forms("ledger_name").alias("target")
        ),
    )
    similar_forms = edit_distance_join(
        probes.select("probe").distinct(),
        targets.select("target").distinct(),
        MAX_EDITS,
    )
    fuzzy_matches = many_to_many_join(similar_forms, probes, ["probe"])

    def build_blocking_keys(
        names: DataFrame, own_side: int, other_side: int
    ) -> DataFrame:
        """Emit blocking keys for each name's full word set and for each of its leave-one-out subsets."""
        all_words = array_sort(array_distinct("words"))

        def hash_word_set(side_with_extra_word: int, word_set: Column) -> Column:
            return xxhash64(lit(side_with_extra_word), word_set)

        subset_keys = transform(
            all_words,
            lambda word: hash_word_set(own_side, array_remove(all_words, word)),
        )
        keys = concat(
            array(hash_word_set(0, all_words), hash_word_set(other_side, all_words)),
            subset_keys,
        )
        return names.withColumn("key", explode(keys)).drop("words")

    # One join covers both blocking rules: the join key hashes either a word set or the normalized ledger name.
    invoice_keys = build_blocking_keys(unknown, 1, 2).union(
        fuzzy_matches.select("invoice_name", xxhash64("target"))
    )
    ledger_keys = build_blocking_keys(known, 2, 1).union(
        targets.select("ledger_name", xxhash64("target"))
    )
    return many_to_many_join(invoice_keys, ledger_keys, ["key"]).select(*PAIR)
