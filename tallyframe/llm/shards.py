"""Compute the document frequency of each text's keys without creating a row per (key, text) pair.

Distinct texts are hash-partitioned into shards of a few megabytes. Each shard pre-aggregates its key counts and
sends one row of arrays to each key bucket. Each bucket sums the counts and returns only the keys that occur more
than once. A hot key found in a third of all texts therefore costs one entry per shard, and exact duplicates count
as one text.

Keys are truncated to their bucket ID plus 32 bits for the shuffle. Keys that collide share a count, so frequencies
can be overestimated but never underestimated, and all texts see the same count for a given key.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tallyframe.llm.arrays import Ragged, lookup_sorted
from tallyframe.llm.corpus import select_keyed_texts, total_text_bytes
from tallyframe.llm.words import SLICE_BYTES, to_utf8_bytes
from tallyframe.session import shuffle_partitions

COUNTS_SCHEMA = "shard int, bucket int, keys array<int>, counts array<long>"

FrequencyLookup = Callable[[np.ndarray], np.ndarray]


def map_with_frequencies(
    docs: DataFrame,
    extract_keys: Callable[[list[bytes]], np.ndarray],
    process_shard: Callable[[pa.Table, FrequencyLookup], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `process_shard` to each shard of the distinct texts in `docs`.

    `extract_keys` returns the 64-bit keys of a list of texts, deduplicated within each text. `process_shard`
    receives a table of each `text` in the shard with the `place` and `variant` of the first document that has it,
    and a function that maps keys to their document frequencies.
    """
    num_shards = max(
        math.ceil(total_text_bytes(docs) / SLICE_BYTES),
        shuffle_partitions(docs.sparkSession),
    )
    shards = _distinct_texts(docs, num_shards)

    def count_shard_keys(shard: pa.Table) -> pa.Table:
        packed_keys, counts = np.unique(
            _pack_bucket_keys(extract_keys(to_utf8_bytes(shard["text"])), num_shards),
            return_counts=True,
        )
        starts = np.flatnonzero(np.diff(packed_keys >> 32, prepend=-1))
        offsets = np.append(starts, len(packed_keys))
        return pa.table(
            {
                "shard": pa.repeat(shard["shard"][0], len(starts)),
                "bucket": (packed_keys[starts] >> 32).astype(np.int32),
                "keys": Ragged(packed_keys.astype(np.int32), offsets).to_arrow(),
                "counts": Ragged(counts, offsets).to_arrow(),
            }
        )

    def process_with_frequencies(shard: pa.Table, frequencies: pa.Table) -> pa.Table:
        frequencies = frequencies.sort_by("bucket")
        keys = Ragged.from_arrow(frequencies["keys"])
        counts = Ragged.from_arrow(frequencies["counts"]).values
        packed_keys = frequencies["bucket"].to_numpy().astype(np.int64)[
            keys.owners
        ] << 32 | keys.values.view(np.uint32)
        return process_shard(
            shard,
            lambda query_keys: lookup_sorted(
                packed_keys,
                counts,
                _pack_bucket_keys(query_keys, num_shards),
                default=1,
            ),
        )

    frequencies = (
        shards.groupBy("shard")
        .applyInArrow(count_shard_keys, COUNTS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_aggregate_key_counts, COUNTS_SCHEMA)
    )
    # Re-alias the columns so Spark does not treat this as an ambiguous self-join. The shuffle is still reused.
    aliased_shards = shards.toDF(*shards.columns)
    return (
        aliased_shards.groupBy("shard")
        .cogroup(frequencies.groupBy("shard"))
        .applyInArrow(process_with_frequencies, schema)
    )


def _distinct_texts(docs: DataFrame, num_shards: int) -> DataFrame:
    """Deduplicate and shard the texts in a single shuffle, after a map-side deduplication of each batch."""
    texts = select_keyed_texts(docs)
    deduplicated = texts.mapInArrow(_deduplicate_batches, texts.schema)
    sharded = deduplicated.withColumn(
        "shard", pmod("variant", lit(num_shards)).cast("int")
    ).repartition("shard")
    return sharded.groupBy("shard", "variant", "text").agg(
        F.min("place").alias("place")
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        latest_first = np.argsort(batch["place"].to_numpy())[::-1].tolist()
        texts = to_utf8_bytes(batch["text"])
        earliest_row_by_text = {texts[row]: row for row in latest_first}
        yield batch.take(np.fromiter(earliest_row_by_text.values(), np.int64))


def _pack_bucket_keys(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Replace the upper 32 bits of each key with its bucket ID, keeping the lower 32 bits."""
    return ((keys >> 32) * np.uint64(num_buckets) >> 32 << 32 | keys & 0xFFFFFFFF).view(
        np.int64
    )


def _aggregate_key_counts(asked: pa.Table) -> pa.Table:
    keys = Ragged.from_arrow(asked["keys"])
    _, key_ids = np.unique(keys.values, return_inverse=True)
    totals = np.bincount(key_ids, Ragged.from_arrow(asked["counts"]).values).astype(
        np.int64
    )[key_ids]
    shared_keys = keys.where(totals > 1)
    result = asked.select(["shard", "bucket"]).append_column(
        "keys", shared_keys.to_arrow()
    )
    counts = Ragged(totals[totals > 1], shared_keys.bounds)
    return result.append_column("counts", counts.to_arrow()).filter(
        shared_keys.sizes > 0
    )
