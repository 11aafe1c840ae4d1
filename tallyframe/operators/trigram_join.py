"""A trigram similarity self-join that avoids an all-pairs comparison.

MinHash LSH banding assigns similar names to shared buckets (Broder, 1997). Oversized buckets caused by a common
substring are pruned with a prefix filter: two names must also share one of their rarest trigrams, which holds for
every qualifying pair (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate
Detection", 2008). A 64-bit bitmap of each trigram set eliminates most candidates with no false negatives,
and exact Jaccard similarity is computed for the rest.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tallyframe.functions.bits import hamming_distance, set_bitmap
from tallyframe.functions.evaluation import pushdown_barrier
from tallyframe.functions.names import fold, jaccard, trigrams
from tallyframe.operators.hot_keys import repartition_for_parallelism
from tallyframe.operators.joins import many_to_many_join, lookup_join
from tallyframe.session import rows_per_task
from tallyframe.storage.workspace import materialize

HASHES_PER_BAND = 8
# False negative rate for a pair exactly at the threshold. It drops quickly above it and is 0 for identical sets.
MISS_RATE = 0.003
# Guards against floating-point error in bounds that are mathematically exact integers.
ROUNDING_TOLERANCE = 1e-9


def find_similar_names(names: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find pairs among the distinct `name` values whose normalized forms have a `similarity` >= `threshold`."""
    if not 0.5 <= threshold < 1:
        raise ValueError("The threshold must be at least 0.5 and below 1")
    num_bands = math.ceil(
        math.log(MISS_RATE) / math.log1p(-(threshold**HASHES_PER_BAND))
    )
    hashes = transform(_name_trigrams("name"), lambda trigram: xxhash64(trigram))
    hashed = (
        repartition_for_parallelism(names)
        .withColumn("hashes", pushdown_barrier(hashes))
        .where(F.size("hashes") > 0)
    )
    item = struct(
        F.size("hashes").alias("size"), "name", set_bitmap("hashes").alias("digest")
    ).alias("item")
    signatures = materialize(
        hashed.select(item, _band_buckets(col("hashes"), num_bands).alias("buckets"))
    )
    bucket_members = signatures.select("item", explode("buckets").alias("bucket"))

    shared_buckets = materialize(
        bucket_members.groupBy("bucket").count().where(col("count") > 1)
    )
    is_oversized = col("count") > max(
        2, math.isqrt(rows_per_task(names.sparkSession)) // 8
    )
    small_bucket_members = lookup_join(
        bucket_members, shared_buckets.where(~is_oversized), ["bucket"], "left_semi"
    )
    candidates = small_bucket_members.join(
        small_bucket_members.withColumnRenamed("item", "other"), "bucket"
    ).drop("bucket")
    if not shared_buckets.where(is_oversized).isEmpty():
        large_bucket_members = lookup_join(
            bucket_members, shared_buckets.where(is_oversized), ["bucket"], "left_semi"
        )
        candidates = candidates.unionByName(
            _prefix_filter_pairs(large_bucket_members, threshold)
        )

    bitmap_distance = hamming_distance(col("item.digest"), col("other.digest"))
    max_distance = (col("item.size") + col("other.size")) * (
        (1 - threshold) / (1 + threshold)
    ) + ROUNDING_TOLERANCE
    filtered_candidates = candidates.where(
        (bitmap_distance <= max_distance) & (col("item") < col("other"))
    )
    name_cols = "item.name", "other.name"
    pairs = filtered_candidates.select(
        least(*name_cols).alias("name_a"), greatest(*name_cols).alias("name_b")
    )
    with_trigrams = pairs.distinct().withColumns(
        {"set_a": _name_trigrams("name_a"), "set_b": _name_trigrams("name_b")}
    )
    scored_pairs = with_trigrams.select(
        "name_a",
        "name_b",
        pushdown_barrier(jaccard("set_a", "set_b")).alias("similarity"),
    )
    return scored_pairs.where(col("similarity") >= threshold)


def _name_trigrams(name_col: str) -> Column:
    return trigrams(fold(name_col))


def _band_buckets(hashes: Column, num_bands: int) -> Column:
    """Compute one MinHash LSH bucket per band for a non-empty array of hashes."""
    seeds = (
        np.random.default_rng(0).integers(
            2**63, size=(num_bands, HASHES_PER_BAND), dtype=np.uint64
        )
        * 2
        + 1
    )

    @arrow_udf("array<bigint>")
    def compute_buckets(hash_sets: pa.Array) -> pa.Array:
        flat_hashes = hash_sets.flatten().to_numpy().view(np.uint64)
        start_offsets = hash_sets.offsets.to_numpy()[:-1] - hash_sets.offsets[0].as_py()
        bucket_ids = np.zeros((num_bands, len(hash_sets)), np.uint64)
        for band, multipliers in zip(bucket_ids, seeds):
            for multiplier in multipliers:
                band += np.minimum.reduceat(flat_hashes * multiplier, start_offsets)
        offsets = np.arange(len(hash_sets) + 1, dtype=np.int32) * num_bands
        return pa.ListArray.from_arrays(offsets, bucket_ids.T.ravel().view(np.int64))

    return compute_buckets(hashes)


def _prefix_filter_pairs(bucket_members: DataFrame, threshold: float) -> DataFrame:
    """Return same-bucket (`item`, `other`) pairs that pass the prefix filter, treating `item` as the smaller set."""
    items = materialize(
        bucket_members.groupBy("item").agg(collect_list("bucket").alias("buckets"))
    )
    item_trigrams = items.select(
        "item", explode(_name_trigrams("item.name")).alias("trigram")
    )
    with_frequencies = lookup_join(
        item_trigrams,
        materialize(item_trigrams.groupBy("trigram").count()),
        ["trigram"],
    )
    trigrams_by_frequency = sort_array(collect_list(struct("count", "trigram")))[
        "trigram"
    ].alias("trigrams")
    with_sorted_trigrams = materialize(
        with_frequencies.groupBy("item").agg(trigrams_by_frequency).join(items, "item")
    )

    def explode_prefixes(min_overlap_ratio: float) -> DataFrame:
        size = col("item.size")
        prefix_length = (
            size - ceil(size * min_overlap_ratio - ROUNDING_TOLERANCE).cast("int") + 1
        )
        item_buckets = with_sorted_trigrams.withColumn("bucket", explode("buckets"))
        return item_buckets.select(
            "item",
            "bucket",
            explode(F.slice("trigrams", 1, prefix_length)).alias("trigram"),
        )

    # The smaller set in a pair requires a higher overlap ratio, so a shorter prefix is sufficient.
    short_prefixes = explode_prefixes(2 * threshold / (1 + threshold))
    long_prefixes = explode_prefixes(threshold)
    return many_to_many_join(
        short_prefixes,
        long_prefixes.withColumnRenamed("item", "other"),
        ["bucket", "trigram"],
    ).select("item", "other")
