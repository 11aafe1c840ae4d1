"""Remove byte substrings that also occur in an earlier document, using a distributed sparse suffix array.

1. Only suffixes that start at a minimiser are indexed. Every substring of the target length contains one, at the
   same offset in every occurrence, so no match is lost (Grabowski and Raniszewski, "Sampled suffix array with
   minimizers", 2017). A suffix whose leading bytes occur in no other text cannot match and is not shuffled.
2. Suffixes are range-partitioned by their leading bytes, using sampled boundaries. Document and position break
   ties, so even a passage found in a third of the corpus is split across buckets without causing skew.
3. Each bucket sorts its suffixes with multikey quicksort and finds matches from the longest common prefix (LCP) of
   adjacent suffixes.
4. Only the first and last run of a bucket can continue into an adjacent bucket. The earliest occurrences of their
   substrings are compared across bucket boundaries.

Raw bytes are compared directly, so hash collisions cannot cause false substring matches.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit, octet_length, substring

from tallyframe.llm.arrays import (
    Ragged,
    Runs,
    duplicate_mask,
    sizes_to_offsets,
    find_minimiser_runs,
    concat_ranges,
)
from tallyframe.llm.corpus import KEY, select_keyed_texts, working_tables
from tallyframe.llm.shards import FrequencyLookup, map_with_frequencies
from tallyframe.llm.spans import (
    FINDINGS_SCHEMA,
    build_findings_batch,
    retained_segments,
    resolve_duplicate_spans,
    with_spans,
)
from tallyframe.llm.words import (
    to_utf8_bytes,
    text_digest,
    sort_and_deduplicate,
    extract_byte_ranges,
)
from tallyframe.operators.joins import lookup_join
from tallyframe.session import rows_per_task, shuffle_partitions
from tallyframe.storage.workspace import materialize

# `suffix` is truncated at the end of the last substring anchored at `position`. `before` is the reversed left
# context, from `position` back to the start of the first such substring.
SUFFIXES_SCHEMA = "place long, variant long, position int, suffix binary, before binary"


def remove_repeated_bytes(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every byte covered by a `length`-byte substring that also occurs in a document with a smaller `doc_id`.

    Texts are treated as UTF-8. Returns each row's `doc_id`, `n_bytes`, `n_removed`, the `removed` spans (maximal
    runs; 0-based offsets, end-exclusive) and the `kept` bytes, which may contain partial multi-byte characters.

    Null and empty texts have no bytes, and nothing is removed from a text shorter than `length`. Long texts are not
    truncated. Rows with the same ID are never deduplicated against each other, and null IDs sort last. Other columns
    are ignored. Empty input gives an empty result.
    """
    spark = docs.sparkSession
    with working_tables(spark) as store:
        extract_keys = partial(_minimiser_keys, length)
        extract_suffixes = partial(_shared_suffixes, length)
        suffixes = materialize(
            map_with_frequencies(docs, extract_keys, extract_suffixes, SUFFIXES_SCHEMA)
        )
        num_buckets = max(
            math.ceil(suffixes.count() / rows_per_task(spark)),
            shuffle_partitions(spark),
        )
        partitioned = suffixes.repartitionByRange(
            num_buckets, "suffix", *KEY, "position"
        )
        findings = partitioned.mapInArrow(
            partial(_match_bucket, length), FINDINGS_SCHEMA
        )
        findings = findings.unionByName(
            _exact_duplicate_spans(docs, length), allowMissingColumns=True
        )
        spans = store(resolve_duplicate_spans(findings, ["place"]))

    annotated = with_spans(docs, spans).withColumn("bytes", col("text").cast("binary"))
    n_bytes = octet_length("bytes")
    # array_join only accepts strings. Casts between string and binary neither validate nor modify the bytes.
    segments = retained_segments(
        n_bytes,
        lambda position, size: substring("bytes", position, size).cast("string"),
    )
    retained_bytes = array_join(segments, "").cast("binary").alias("kept")
    return annotated.select(
        "doc_id",
        n_bytes.cast("long").alias("n_bytes"),
        "n_removed",
        "removed",
        retained_bytes,
    )


def _exact_duplicate_spans(docs: DataFrame, length: int) -> DataFrame:
    """Return a full-length span for each exact duplicate text, since only the first occurrence is indexed."""
    texts = (
        select_keyed_texts(docs)
        .withColumn("end", octet_length("text"))
        .where(col("end") >= length)
    )
    digests = materialize(
        texts.select(*KEY, "end", text_digest(col("text")).alias("digest"))
    )
    groups = digests.groupBy("digest").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    duplicates = lookup_join(digests, groups.where("first < last"), ["digest"]).where(
        "place > first"
    )
    return duplicates.select(*KEY, lit(0).alias("start"), "end")


def _find_anchors(texts: list[bytes], length: int) -> tuple[bytes, np.ndarray, Runs]:
    data = b"".join(texts)
    offsets = sizes_to_offsets([len(text) for text in texts])
    return (
        data,
        offsets,
        find_minimiser_runs(
            Ragged(np.frombuffer(data, np.uint8), offsets), length, (length + 1) // 2
        ),
    )


def _minimiser_keys(length: int, texts: list[bytes]) -> np.ndarray:
    _, offsets, runs = _find_anchors(texts, length)
    return sort_and_deduplicate(
        Ragged(runs.minimiser, np.searchsorted(runs.first, offsets))
    ).values


def _shared_suffixes(
    length: int, shard: pa.Table, frequency: FrequencyLookup
) -> pa.Table:
    data, offsets, runs = _find_anchors(to_utf8_bytes(shard["text"]), length)
    runs = runs.where(frequency(runs.minimiser) > 1)
    return pa.table(
        {
            **{name: shard[name].take(runs.owner) for name in KEY},
            "position": (runs.anchor - offsets[runs.owner]).astype(np.int32),
            "suffix": extract_byte_ranges(
                data, runs.anchor, runs.first + runs.count + length - 1
            ),
            "before": pc.binary_reverse(
                extract_byte_ranges(data, runs.first, runs.anchor)
            ),
        }
    )


def _match_bucket(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate and undecided spans in one bucket.

    Two substrings that start `shift` bytes before their anchors are equal if they match on both sides of the anchor.
    """
    if not (batches := [batch for batch in batches if len(batch)]):
        return
    bucket = pa.Table.from_batches(batches).combine_chunks()
    after = _SortedStrings(bucket["suffix"], length)
    before = _SortedStrings(bucket["before"], length // 2)
    place = bucket["place"].to_numpy()
    position = bucket["position"].to_numpy()

    min_shift = np.full(len(bucket), length)
    max_shift = np.full(len(bucket), -1)
    for shift in range(length // 2 + 1):
        rows = np.flatnonzero(
            (before.lengths >= shift) & (after.lengths >= length - shift)
        )
        run_ids = after.runs(length - shift)
        _, substring_ids = np.unique(
            run_ids[rows] * len(bucket) + before.runs(shift)[rows], return_inverse=True
        )
        is_duplicate = duplicate_mask(substring_ids, place[rows])
        matched = rows[is_duplicate]
        min_shift[matched], max_shift[matched] = (
            np.minimum(min_shift[matched], shift),
            shift,
        )

        at_boundary = ~is_duplicate & (
            (run_ids[rows] == 0) | (run_ids[rows] == run_ids.max())
        )
        first, last = _find_overlap_chains(
            bucket, rows[at_boundary], substring_ids[at_boundary], length
        )
        substrings = np.hstack(
            [
                before.padded[first, :shift][:, ::-1],
                after.padded[first, : length - shift],
            ]
        )
        undecided = pa.array(map(bytes, substrings), pa.binary())
        yield build_findings_batch(
            bucket,
            first,
            position[first] - shift,
            position[last] - shift + length,
            undecided,
        )

    # All substrings anchored at one suffix overlap in its leading bytes, so their matches merge into a single span.
    rows = np.flatnonzero(max_shift >= 0)
    yield build_findings_batch(
        bucket,
        rows,
        (position - max_shift)[rows],
        (position - min_shift + length)[rows],
    )


def _find_overlap_chains(
    bucket: pa.Table, rows: np.ndarray, substring_ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last row of each chain in which a substring overlaps itself in one text, e.g. `ha ha ha`."""
    sort_keys = np.stack(
        [substring_ids, *(bucket[name].to_numpy()[rows] for name in [*KEY, "position"])]
    )
    order = np.lexsort(sort_keys[::-1])
    deltas = np.diff(sort_keys[:, order])
    is_chain_start = np.ones(len(rows), bool)
    is_chain_start[1:] = deltas[:-1].any(axis=0) | (deltas[-1] > length)
    return rows[order][is_chain_start], rows[order][np.roll(is_chain_start, -1)]


class _SortedStrings:
    """Sort order and longest common prefix (LCP) array for strings of up to `max_length` bytes."""

    def __init__(self, strings: pa.ChunkedArray, max_length: int):
        width = 8 * (max_length // 8 + 1)
        self.lengths = pc.binary_length(strings).to_numpy()
        self.padded = (
            np.array(to_utf8_bytes(strings), f"S{width}")
            .view(np.uint8)
            .reshape(-1, width)
        )
        order = multikey_quicksort(self.padded.view(">u8").astype(np.uint64))
        mismatches = np.diff(self.padded[order], axis=0) != 0
        mismatches[:, -1] = True
        self._common = np.append(width, mismatches.argmax(axis=1))
        self._rank = np.empty_like(order)
        self._rank[order] = np.arange(len(order))

    def runs(self, prefix_length: int) -> np.ndarray:
        """Return each string's run ID, where a run is adjacent sorted strings sharing a `prefix_length`-byte prefix."""
        return np.cumsum(self._common < prefix_length)[self._rank]


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of `keys` lexicographically (Bentley and Sedgewick, 1997).

    Each segment is partitioned three ways around a pivot in one column, and only the rows equal to the pivot advance
    to the next column. Instead of recursing, each pass partitions all unsorted segments at once.
    """
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([len(keys)])
    columns = np.array([0])
    while (unsorted := (sizes > 1) & (columns < keys.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        columns = columns[unsorted]
        rows = order[concat_ranges(starts, sizes)]
        values = keys[rows, np.repeat(columns, sizes)]
        pivots = np.repeat(keys[order[starts + rng.integers(sizes)], columns], sizes)
        side = (values >= pivots).view(np.int8) + (values > pivots)

        partition_ids = np.repeat(3 * np.arange(len(sizes)), sizes) + side
        sizes = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(-1, 3)
        starts = starts[:, None] + np.cumsum(sizes, axis=1) - sizes
        for partition in range(3):
            order[concat_ranges(starts[:, partition], sizes[:, partition])] = rows[
                side == partition
            ]
        starts = starts.ravel()
        sizes = sizes.ravel()
        columns = (columns[:, None] + [0, 1, 0]).ravel()
    return order
