"""Benchmark contamination detection using size-partitioned MinHash containment search and exact verification.

MinHash finds sets with high Jaccard similarity, which is near zero for a short item inside a long document. Items are
therefore partitioned by size (Zhu et al., "LSH Ensemble: Internet-Scale Domain Search", 2016), and for each partition
every document's shingles are split into chunks of about the item size. An item of `q` shingles, `c` of which occur in
a document, then shares a min-hash with one of its `p`-shingle chunks with probability at least c / (q + p),
regardless of document length or shingle positions. Each partition derives its number of hash functions from that
bound. Candidates are verified against the full document, so there are no false positives.

The corpus is never shuffled. The benchmark is indexed in blocks of bounded size, with one corpus scan per block.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from tallyframe.llm.arrays import Ragged, concat_ranges
from tallyframe.llm.corpus import (
    KEY,
    sort_key_to_doc_id,
    key_columns,
    select_keyed_texts,
    text_or_empty,
    unwrap_rows,
    wrap_rows,
)
from tallyframe.llm.words import (
    SHINGLE_WIDTH,
    to_utf8_bytes,
    folded,
    rebatch_by_size,
    shingle_sets,
)
from tallyframe.storage.workspace import materialize

# Approximate size of an item's MinHash signature in the index, excluding its shingles.
SIGNATURE_BYTES = 512
LEAKS_SCHEMA = (
    "place long, variant long, item_id long, n_shared long, n_item_shingles long"
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    width: int = SHINGLE_WIDTH,
    false_negative_rate: float = 1e-6,
    block_bytes: int = 32 * 1024**2,
) -> DataFrame:
    """Find each pair of a document and a benchmark item (`item_id`, `text`) with containment of at least `threshold`.

    Returns `doc_id`, `item_id`, `n_shared`, `n_item_shingles` and their ratio, `containment`. Shingles have `width`
    words and ignore ASCII case and punctuation. A pair exactly at the threshold is missed with probability at most
    `false_negative_rate`, and pairs above it less often. Each index holds about `block_bytes` of the benchmark.

    Null and empty texts never match, and texts are never truncated. An item shorter than a shingle only matches a
    document consisting of exactly those words. Duplicate rows in either input are reported once, and null ids are
    preserved. Other columns are ignored. If either input is empty, the result is empty.
    """
    leaks = _compute_leaks(
        docs, benchmark, threshold, width, false_negative_rate, block_bytes
    ).distinct()
    containment = (col("n_shared") / col("n_item_shingles")).alias("containment")
    return leaks.select(
        sort_key_to_doc_id(col("place")).alias("doc_id"),
        "item_id",
        "n_shared",
        "n_item_shingles",
        containment,
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    width: int = SHINGLE_WIDTH,
    false_negative_rate: float = 1e-6,
    block_bytes: int = 32 * 1024**2,
) -> DataFrame:
    """Drop the documents flagged by `find_leaks` and return the remaining rows unchanged."""
    leak_keys = (
        _compute_leaks(
            docs, benchmark, threshold, width, false_negative_rate, block_bytes
        )
        .select(*KEY)
        .distinct()
    )
    return unwrap_rows(
        wrap_rows(docs, *key_columns()).join(leak_keys, KEY, "left_anti")
    )


def _compute_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float,
    width: int,
    false_negative_rate: float,
    block_bytes: int,
) -> DataFrame:
    if not (0 < threshold <= 1 and 0 < false_negative_rate < 1):
        raise ValueError("The threshold and the miss rate must lie between 0 and 1")
    items = benchmark.select(col("item_id").cast("long"), text_or_empty()).distinct()
    num_blocks = math.ceil(
        (items.agg(F.sum(octet_length("text") + SIGNATURE_BYTES)).first()[0] or 1)
        / block_bytes
    )
    block_results = []
    for block in range(num_blocks):
        block_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        ).toArrow()
        index = _BenchmarkIndex(block_items, threshold, width, false_negative_rate)
        block_results.append(
            materialize(
                select_keyed_texts(docs).mapInArrow(
                    partial(_search_index, index), LEAKS_SCHEMA
                )
            )
        )
    return reduce(DataFrame.union, block_results)


class _SizePartition:
    """MinHash signatures of similarly sized items, sorted per hash function."""

    def __init__(
        self,
        sets: Ragged,
        item_indices: np.ndarray,
        threshold: float,
        false_negative_rate: float,
    ):
        sizes = sets.sizes[item_indices]
        self.piece = int(sizes.max())
        collision_probability = threshold * sizes.min() / (sizes.min() + self.piece)
        num_hashes = math.ceil(
            math.log(false_negative_rate) / math.log1p(-collision_probability)
        )
        self.multipliers = (
            np.random.default_rng(self.piece).integers(
                2**32, size=num_hashes, dtype=np.uint32
            )
            | 1
        )

        item_chunks, _ = _chunk_sets(sets.take(item_indices), self.piece)
        signatures = np.array(list(self._min_hashes(item_chunks)))
        order = np.argsort(signatures, axis=1)
        self.signatures = np.take_along_axis(signatures, order, axis=1)
        self.items = item_indices[order]

    def _min_hashes(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        return ((chunks * multiplier).min(axis=0) for multiplier in self.multipliers)

    def collisions(self, documents: Ragged) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (document index, item indices) for items that share a min-hash with a chunk of the document."""
        chunks, doc_indices = _chunk_sets(documents, self.piece)
        for min_hashes, signatures, items in zip(
            self._min_hashes(chunks), self.signatures, self.items
        ):
            starts = np.searchsorted(signatures, min_hashes)
            hits = np.flatnonzero(signatures.take(starts, mode="clip") == min_hashes)
            ends = np.searchsorted(signatures, min_hashes[hits], "right")
            for doc_index, start, end in zip(
                doc_indices[hits].tolist(), starts[hits].tolist(), ends.tolist()
            ):
                yield doc_index, items[start:end]


def _chunk_sets(sets: Ragged, chunk_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Split `sets` into chunks of `chunk_size` shingles, padding partial chunks with their last shingle.

    Returns a matrix with one chunk per column, and the set index of each column.
    """
    chunk_counts = -(-sets.sizes // chunk_size)
    set_indices = np.repeat(np.arange(len(sets)), chunk_counts)
    starts = sets.bounds[set_indices] + chunk_size * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    positions = np.minimum(
        starts + np.arange(chunk_size)[:, None], sets.bounds[set_indices + 1] - 1
    )
    return sets.values.astype(np.uint32)[positions], set_indices


class _BenchmarkIndex:
    """An index of one benchmark block, partitioned so that item sizes in a partition differ by less than 2x."""

    def __init__(
        self, items: pa.Table, threshold: float, width: int, false_negative_rate: float
    ):
        self.threshold, self.width = threshold, width
        self.item_ids, self.sets = items["item_id"].combine_chunks(), self.shingles(
            items["text"]
        )
        self.sizes = self.sets.sizes
        bit_lengths = np.frexp(self.sizes)[1]
        self.partitions = [
            _SizePartition(
                self.sets,
                np.flatnonzero(bit_lengths == bit_length),
                threshold,
                false_negative_rate,
            )
            for bit_length in np.unique(bit_lengths[self.sizes > 0])
        ]

    def shingles(self, texts: pa.Array) -> Ragged:
        return shingle_sets(map(folded, to_utf8_bytes(texts)), self.width)

    def contained(self, documents: Ragged) -> Iterator[tuple[int, int, int]]:
        """Yield (document index, item index, shared shingle count) for pairs that meet the containment threshold."""
        candidates = {}
        for partition in self.partitions:
            for doc_index, items in partition.collisions(documents):
                candidates.setdefault(doc_index, []).append(items)
        for doc_index, candidate_items in candidates.items():
            items, doc_set = (
                np.unique(np.concatenate(candidate_items)),
                documents[doc_index],
            )
            item_sets = self.sets.take(items)
            overlaps = item_sets.sums(
                doc_set.take(np.searchsorted(doc_set, item_sets.values), mode="clip")
                == item_sets.values
            )
            is_match = overlaps / item_sets.sizes >= self.threshold
            yield from (
                (doc_index, item, count)
                for item, count in zip(items[is_match], overlaps[is_match])
            )


def _search_index(
    index: _BenchmarkIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches):
        matches = np.fromiter(
            index.contained(index.shingles(batch["text"])), (np.int64, 3)
        )
        rows, items, overlaps = np.ascontiguousarray(matches.T)
        columns = {name: batch[name].take(rows) for name in KEY} | {
            "item_id": index.item_ids.take(items)
        }
        yield pa.record_batch(
            columns | {"n_shared": overlaps, "n_item_shingles": index.sizes[items]}
        )
