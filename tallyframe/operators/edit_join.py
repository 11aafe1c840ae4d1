"""An exact edit distance join that avoids a cross join.

If a string is split into any k + 1 segments, k edits leave at least one segment intact and only slightly shifted.
Strings are therefore bucketed by segment and compared only within a bucket (Li, Deng, Wang and Feng, "Pass-Join",
2011). One side is indexed by its segments, and the search side looks them up at every possible offset.

Names share substrings like "Auto Group of", so some buckets grow with the data. These oversized buckets are split
further. Matching strings must still be within k edits once the shared segment is removed, so the remainder (`rest`)
is segmented again, with boundaries chosen so that every segment is selective within the bucket.

Numbered names differ in too few positions to fill k + 1 segments. For the window in which they differ, any two
strings within k edits have substrings that become equal when k characters are deleted from each. Such buckets
are split by these deletion keys (Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007).
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    log,
    posexplode_outer,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyframe.functions.bits import hamming_distance, set_bitmap
from tallyframe.operators.hot_keys import repartition_for_parallelism
from tallyframe.operators.joins import many_to_many_join, lookup_join
from tallyframe.session import rows_per_task, shuffle_partitions
from tallyframe.storage.workspace import materialize

# Entropy cap per position when choosing segment boundaries, in nats. Roughly a uniform choice among 20 letters.
MAX_POSITION_ENTROPY = 3.0
# A bucket is segmented again only if at most this fraction of its pairs will share a segment.
MAX_SURVIVING_SHARE = 0.5
# Maximum number of characters that a deletion key keeps from its window.
KEY_CHARACTERS = 6


def edit_distance_join(
    probes: DataFrame, targets: DataFrame, max_edits: int, scope: Sequence[str] = ()
) -> DataFrame:
    """Return all `probe` and `target` pairs with equal `scope` columns and `edit_distance` <= `max_edits`.

    Both inputs must be deduplicated. The result is materialized, so it is cheap to reuse.
    """
    texts = _bucket_by_length(_union_sides(probes, targets, scope), max_edits, scope)
    small_buckets, dense_buckets = [], []
    while True:
        segments = _explode_segments(texts, max_edits)
        oversized_buckets = materialize(_find_oversized_buckets(segments))
        if oversized_buckets.isEmpty():
            small_buckets.append(segments)
            break
        small_buckets.append(
            lookup_join(segments, oversized_buckets, ["bucket"], "left_anti")
        )
        bucket_rows = materialize(
            lookup_join(
                segments, oversized_buckets.where("has_pairs"), ["bucket"], "left_semi"
            )
        )
        plans = materialize(_plan_bucket_splits(bucket_rows, max_edits))
        dense_buckets.append(
            lookup_join(
                bucket_rows,
                plans.where("is_dense").select("bucket", "stretch"),
                ["bucket"],
            )
        )
        boundaries = plans.where(~col("is_dense")).select("bucket", "cuts")
        if boundaries.isEmpty():
            break
        texts = lookup_join(bucket_rows, boundaries, ["bucket"])

    join_keys = ["bucket", *scope]
    # A fixed partition count prevents coalescing of buckets with few input rows but many candidate pairs.
    probe_side, target_side = (
        side.repartition(shuffle_partitions(side.sparkSession), *join_keys)
        for side in _split_sides(small_buckets, join_keys)
    )
    pairs = probe_side.join(target_side.hint("merge"), join_keys)
    if dense_buckets:
        deletion_buckets = materialize(
            _explode_deletion_keys(
                reduce(DataFrame.unionByName, dense_buckets), max_edits
            )
        )
        pairs = pairs.unionByName(
            many_to_many_join(*_split_sides([deletion_buckets], join_keys), join_keys)
        )
    return materialize(_filter_by_distance(pairs, max_edits, scope).distinct())


def _union_sides(
    probes: DataFrame, targets: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Union both sides and add a character bitmap (`digest`) for each `text`.

    Searching costs more than indexing, so `searches` marks the smaller side as the search side.
    """
    texts = probes.select(
        *scope, col("probe").alias("text"), lit(True).alias("is_probe")
    ).unionByName(
        targets.select(
            *scope, col("target").alias("text"), lit(False).alias("is_probe")
        )
    )
    # Hash each character with its occurrence number so that repeated characters count as distinct items.
    char_hashes = transform(
        "sorted",
        lambda char, index: F.hash(char, index - array_position("sorted", char)),
    )
    with_chars = repartition_for_parallelism(texts).withColumn(
        "sorted", sort_array(_split_characters("text"))
    )
    with_digest = materialize(
        with_chars.select(*texts.columns, set_bitmap(char_hashes).alias("digest"))
    )
    is_probe = col("is_probe")
    has_fewer_probes = with_digest.agg(
        count_if(is_probe) <= count_if(~is_probe)
    ).first()[0]
    return with_digest.withColumn("searches", is_probe == has_fewer_probes)


def _bucket_by_length(
    texts: DataFrame, max_edits: int, scope: Sequence[str]
) -> DataFrame:
    """Bucket strings by length, replicating search-side strings to every length that a match could have.

    `growth` is the string's length minus the bucket's length.
    """
    exploded = texts.withColumn(
        "growth", _explode_search_range(lit(-max_edits), lit(max_edits))
    )
    with_length = exploded.withColumn("length", F.length("text") - col("growth")).where(
        col("length") >= 0
    )
    boundaries = array(
        *(
            floor(col("length") * i / (max_edits + 1)).cast("int")
            for i in range(max_edits + 2)
        )
    )
    bucketed = with_length.withColumns(
        {"bucket": xxhash64("length", *scope), "rest": col("text"), "cuts": boundaries}
    )
    return bucketed.drop("length")


def _explode_segments(texts: DataFrame, max_edits: int) -> DataFrame:
    """Explode strings into the segments defined by `cuts`, hashing each into `bucket` and removing it from `rest`.

    Some intact segment i has at most i edits before it and at most `max_edits` - i after it, which bounds its `shift`.
    """
    segment = col("segment")
    length_diff = col("growth")
    shift = col("shift")
    min_shift = greatest(-segment, length_diff - (max_edits - segment))
    max_shift = least(segment, length_diff + (max_edits - segment))
    with_offsets = (
        texts.withColumn("segment", explode(lit(list(range(max_edits + 1)))))
        .withColumn("shift", _explode_search_range(min_shift, max_shift))
        .withColumns(
            {
                "start": get("cuts", segment) + shift,
                "end": get("cuts", segment + 1) + shift,
            }
        )
    )
    start, end = col("start"), col("end")
    segmented = with_offsets.where(
        (start >= 0) & (end <= F.length("rest"))
    ).withColumns(
        {
            "bucket": xxhash64(
                "bucket", segment, substr("rest", start + 1, end - start)
            ),
            "rest": concat(left("rest", start), substr("rest", end + 1)),
        }
    )
    return segmented.select(*texts.drop("cuts").columns)


def _find_oversized_buckets(segments: DataFrame) -> DataFrame:
    """Return buckets with too many rows for one task, or so many pairs that splitting is cheaper than comparing."""
    max_rows = rows_per_task(segments.sparkSession)
    counts = count_if("is_probe"), count_if(~col("is_probe"))
    sizes = segments.groupBy("bucket").agg(
        least(*counts).alias("smaller"), greatest(*counts).alias("larger")
    )
    is_oversized = (col("smaller") > max(1, isqrt(max_rows) // 4)) | (
        col("larger") > max_rows
    )
    return sizes.where(is_oversized).select(
        "bucket", (col("smaller") > 0).alias("has_pairs")
    )


def _plan_bucket_splits(bucket_rows: DataFrame, max_edits: int) -> DataFrame:
    """Compute equal-entropy segment boundaries (`cuts`) and the highest-entropy window (`stretch`) per `bucket`.

    `is_dense` is true if the segments would not be selective enough, or if the strings differ only within one window.
    All indexed strings in a bucket have the same length. Each position is scored by its characters' collision entropy.
    """
    indexed = repartition_for_parallelism(
        bucket_rows.where(~col("searches")).select("bucket", "rest")
    )
    characters = indexed.select(
        "bucket",
        posexplode_outer(_split_characters("rest")).alias("position", "character"),
    )
    collision_probability = F.sum(F.pow("count", 2)) / F.pow(F.sum("count"), 2)
    positions = (
        characters.groupBy(*characters.columns)
        .count()
        .groupBy("bucket", "position")
        .agg(
            least(-log(collision_probability), lit(MAX_POSITION_ENTROPY)).alias(
                "entropy"
            )
        )
    )
    bucket_window = Window.partitionBy("bucket")
    entropy_to_midpoint = (
        F.sum("entropy").over(bucket_window.orderBy("position")) - col("entropy") / 2
    )
    cumulative_fraction = try_divide(
        entropy_to_midpoint, F.sum("entropy").over(bucket_window)
    )
    max_length = max_edits + KEY_CHARACTERS
    varying_pos = when(col("entropy") > 0, col("position"))
    lookahead = bucket_window.orderBy("position").rowsBetween(0, max_length - 1)
    length = F.max(varying_pos).over(lookahead) - varying_pos + 1
    segmented = positions.withColumns(
        {
            "segment": least(
                floor(cumulative_fraction * (max_edits + 1)), lit(max_edits)
            ),
            "stretch": struct(
                F.sum("entropy").over(lookahead),
                varying_pos.alias("start"),
                length.alias("length"),
            ),
        }
    )

    def segment_collision_probability(index: int) -> Column:
        return exp(-F.sum(when(col("segment") == index, col("entropy")).otherwise(0.0)))

    candidate_fraction = sum(map(segment_collision_probability, range(max_edits + 1)))
    return segmented.groupBy("bucket").agg(
        array(
            *(count_if(col("segment") < i).cast("int") for i in range(max_edits + 2))
        ).alias("cuts"),
        F.max(when(varying_pos.isNotNull(), col("stretch"))).alias("stretch"),
        (
            (candidate_fraction > MAX_SURVIVING_SHARE)
            | (F.max(varying_pos) - F.min(varying_pos) < max_length)
        ).alias("is_dense"),
    )


def _explode_deletion_keys(bucket_rows: DataFrame, max_edits: int) -> DataFrame:
    """Emit one row per deletion key and hash the key into `bucket`.

    A deletion key is the string's `stretch` window with `max_edits` characters deleted.
    """
    max_length = max_edits + KEY_CHARACTERS
    # For each window length, regex replacements like `$1$2$4` that keep all but `max_edits` characters.
    replacements = [
        " ".join(
            "".join(groups)
            for groups in combinations(
                [f"${n + 1}" for n in range(length)], max(length - max_edits, 0)
            )
        )
        for length in range(max_length + 1)
    ]
    start, length = (
        coalesce(f"stretch.{field}", lit(0)) for field in ("start", "length")
    )
    substrings = bucket_rows.withColumns(
        {"rest": substr("rest", start + 1, length), "length": length}
    )
    repartitioned = substrings.repartition(
        shuffle_partitions(bucket_rows.sparkSession), "text"
    )
    deletion_keys = transform(
        split(get(lit(replacements), "length"), " "),
        lambda replacement: regexp_replace(
            "rest", lit(r"(?s)\A" + "(.?)" * max_length), replacement
        ),
    )
    keyed = repartitioned.withColumn("key", explode(array_distinct(deletion_keys)))
    return keyed.withColumn("bucket", xxhash64("bucket", "key")).drop(
        "stretch", "rest", "length", "key", "growth"
    )


def _split_sides(dfs: Sequence[DataFrame], keys: Sequence[str]) -> list[DataFrame]:
    """Union `dfs` and split the rows into probes and targets, with columns named after their side."""
    texts = reduce(DataFrame.unionByName, dfs)
    return [
        texts.where(condition).select(
            *keys, col("text").alias(side), col("digest").alias(f"{side}_digest")
        )
        for side, condition in [
            ("probe", col("is_probe")),
            ("target", ~col("is_probe")),
        ]
    ]


def _filter_by_distance(
    pairs: DataFrame, max_edits: int, scope: Sequence[str]
) -> DataFrame:
    # An edit removes at most one character and adds at most one, so a cheap bitmap check prunes most pairs.
    passes_prefilter = (
        hamming_distance(col("probe_digest"), col("target_digest")) <= 2 * max_edits
    )
    distance = levenshtein("probe", "target", max_edits)
    matches = pairs.where(passes_prefilter & (distance >= 0))
    return matches.select(*scope, "probe", "target", distance.alias("edit_distance"))


def _explode_search_range(lower: Column, upper: Column) -> Column:
    """Explode the inclusive range from `lower` to `upper` for search-side rows, and emit only 0 for indexed rows."""
    return explode(when(col("searches"), sequence(lower, upper)).otherwise(lit([0])))


def _split_characters(text_col: str) -> Column:
    return array_remove(split(text_col, ""), "")
