"""Remove word sequences that occur earlier in the corpus, using super-k-mer partitioning.

Identical windows have the same minimiser, so partitioning by minimiser co-locates them in one bucket. Consecutive
windows usually share a minimiser and are shuffled as a single string, a super-k-mer. Each word is then shuffled
about three times instead of once per window (Li et al., "Memory Efficient Minimum Substring Partitioning", 2013).
Each bucket unpacks its windows and sorts them by their text, so hash collisions cannot cause false matches.

Hot minimisers are salted across several buckets to avoid skew. Each of those buckets emits its earliest occurrence
of every window for a final comparison across buckets.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, ceil, col, desc, flatten

from tallyframe.llm.arrays import (
    Ragged,
    duplicate_mask,
    lookup_sorted,
    find_minimiser_runs,
    concat_ranges,
    mix64,
)
from tallyframe.llm.corpus import (
    KEY,
    select_keyed_texts,
    total_text_bytes,
    working_tables,
)
from tallyframe.llm.spans import (
    FINDINGS_SCHEMA,
    build_findings_batch,
    retained_segments,
    resolve_duplicate_spans,
    with_spans,
)
from tallyframe.llm.words import (
    to_utf8_bytes,
    encode_words,
    rebatch_by_size,
    extract_byte_ranges,
    tokenize,
)
from tallyframe.operators.hot_keys import MAX_HOT_KEYS
from tallyframe.session import shuffle_partitions
from tallyframe.storage.workspace import materialize

MINIMISER_WORDS = 4
SAMPLED_BYTES_PER_BUCKET = 100_000
SUPER_KMERS_PER_SORT = 10_000
# A bucket typically receives about three times its share of the text. Above this multiple it is processed in chunks.
BUCKET_OVERLOAD = 6

# Metadata stored with each super-k-mer's words. A packed row holds one input batch's super-k-mers for one bucket.
SUPER_KMER_FIELDS = {
    "place": "long",
    "variant": "long",
    "start": "int",
    "windows": "int",
    "minimiser": "int",
    "spread": "boolean",
}
PACKED_SCHEMA = ", ".join(
    [
        "bucket int, size long, packed binary",
        *(
            f"{name} array<{data_type}>"
            for name, data_type in SUPER_KMER_FIELDS.items()
        ),
    ]
)


def remove_repeated_windows(
    docs: DataFrame, window: int = 20, bucket_bytes: int = 8 * 1024**2
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller `doc_id`, or at a smaller offset in the same document. Returns each
    row's `doc_id`, `n_words`, `n_removed`, the `removed` spans (0-based word positions, end-exclusive) and the `kept`
    words joined by single spaces. Each bucket's share of the input text is at most `bucket_bytes`.

    Null and empty texts have no words, and nothing is removed from a text shorter than a window. Long texts are not
    truncated. Duplicate rows count as one document and are not deduplicated against each other; different texts with
    the same ID are ordered by hash, and null IDs sort last. Other columns are ignored. Empty input gives an empty
    result.
    """
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)
    with working_tables(spark) as store:
        total_bytes = max(total_text_bytes(docs), 1)
        num_partitions = shuffle_partitions(spark)
        packer = _SuperKmerPacker(
            window,
            buckets=num_partitions
            * math.ceil(total_bytes / bucket_bytes / num_partitions),
        )
        sample = texts.sample(
            min(1.0, SAMPLED_BYTES_PER_BUCKET * packer.buckets / total_bytes), seed=0
        )
        # A super-k-mer's bucket depends on its batch, so a retried task must see its rows in the same order.
        packed = texts.sortWithinPartitions(*KEY).mapInArrow(
            _salt_hot_minimisers(packer, sample).parcels, PACKED_SCHEMA
        )

        def find_bucket_duplicates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for super_kmers, is_whole_bucket in _unpack(
                batches, BUCKET_OVERLOAD * bucket_bytes
            ):
                yield from _find_duplicate_windows(super_kmers, is_whole_bucket, window)

        # Partition by ID because hash partitioning would give some tasks several times as many buckets as others.
        findings = (
            packed.repartitionById(num_partitions, "bucket")
            .groupBy("bucket")
            .applyInArrow(find_bucket_duplicates, FINDINGS_SCHEMA)
        )
        spans = store(resolve_duplicate_spans(findings, [*KEY, "start"]))

    annotated = with_spans(docs, spans).withColumn("words", tokenize(col("text")))
    segments = retained_segments(
        F.size("words"), lambda position, size: F.slice("words", position, size)
    )
    retained_text = array_join(flatten(segments), " ").alias("kept")
    return annotated.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        "n_removed",
        "removed",
        retained_text,
    )


@dataclass(frozen=True)
class _SuperKmerPacker:
    """Splits texts into super-k-mers and packs them by bucket.

    `hot` holds the sorted hot minimisers, and `shares` the number of buckets each is salted across.
    """

    window: int
    buckets: int
    hot: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    shares: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def super_kmers(self, batch: pa.RecordBatch) -> pa.Table:
        """Extract super-k-mers. Those with an earlier occurrence in the batch are duplicates and get empty `words`."""
        texts = to_utf8_bytes(batch["text"])
        words = encode_words(texts)
        runs = find_minimiser_runs(
            words, self.window, min(MINIMISER_WORDS, self.window)
        )
        columns = {name: batch[name].take(runs.owner) for name in KEY}
        columns["start"] = (runs.first - words.bounds[runs.owner]).astype(np.int32)
        metadata = pa.table(
            columns
            | {
                "windows": runs.count.astype(np.int32),
                "minimiser": runs.minimiser.view(np.int64),
            }
        )

        line = b" ".join(filter(None, (b" ".join(text.split()) for text in texts)))
        passages = _slice_passages(line, runs.first, runs.count + self.window - 1)
        is_duplicate = duplicate_mask(
            passages.dictionary_encode().indices.to_numpy(), _corpus_sort_keys(metadata)
        )
        return metadata.append_column("words", pc.if_else(is_duplicate, b"", passages))

    def parcels(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            super_kmers = self.super_kmers(batch)
            fields = {
                name: super_kmers[name].to_numpy()
                for name in super_kmers.drop_columns("words").column_names
            }
            salt_factors = lookup_sorted(
                self.hot, self.shares, fields["minimiser"], default=1
            )
            salt_factors[_is_known_duplicate(super_kmers)] = self.buckets
            salt = mix64(
                (fields["place"] ^ fields["variant"] ^ fields["start"]).view(np.uint64)
            )
            bucket = (
                fields["minimiser"].view(np.uint64)
                + salt % salt_factors.view(np.uint64)
            ) % self.buckets
            fields |= {
                "minimiser": (fields["minimiser"] >> 32).astype(np.int32),
                "spread": salt_factors > 1,
            }
            yield _pack(
                bucket.astype(np.int32), super_kmers["words"].combine_chunks(), fields
            )


def _salt_hot_minimisers(
    packer: _SuperKmerPacker, sample: DataFrame
) -> _SuperKmerPacker:
    """Return a packer that salts any minimiser filling over half a bucket. Sampling affects only load balancing."""

    def count_minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count the minimisers that repeat within each batch. Singletons are totalled under a null minimiser."""
        for super_kmers in map(packer.super_kmers, rebatch_by_size(batches)):
            minimisers, counts = np.unique(
                super_kmers["minimiser"].to_numpy(), return_counts=True
            )
            keys = pa.array([*minimisers[counts > 1], None], pa.int64())
            yield pa.record_batch(
                {
                    "minimiser": keys,
                    "count": np.append(counts[counts > 1], (counts == 1).sum()),
                }
            )

    sample_counts = materialize(
        sample.mapInArrow(count_minimisers, "minimiser long, count long")
    )
    salt_factor = ceil(
        2
        * packer.buckets
        * F.sum("count")
        / (sample_counts.agg(F.sum("count")).first()[0] or 1)
    )
    skewed_keys = (
        sample_counts.dropna()
        .groupBy("minimiser")
        .agg(salt_factor.alias("shares"))
        .where(col("shares") > 1)
    )
    hot_keys = (
        skewed_keys.orderBy(desc("shares"))
        .limit(MAX_HOT_KEYS)
        .toArrow()
        .sort_by("minimiser")
    )
    return replace(
        packer,
        hot=hot_keys["minimiser"].to_numpy(),
        shares=hot_keys["shares"].to_numpy(),
    )


def _slice_passages(
    line: bytes, first: np.ndarray, length: np.ndarray | int
) -> pa.BinaryArray:
    """Extract `length` words at each word index in `first`. Words in `line` must be separated by single spaces."""
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == ord(" "))
    starts = np.concatenate([[0], spaces + 1, [len(line) + 1]])
    return extract_byte_ranges(line, starts[first], starts[first + length] - 1)


def _corpus_sort_keys(super_kmers: pa.Table) -> np.ndarray:
    """Return integer keys that sort by document and start position, leaving room to add a window offset."""
    place_rank, variant_rank = (
        np.unique(super_kmers[name].to_numpy(), return_inverse=True)[1] for name in KEY
    )
    doc_rank = np.unique(place_rank << 32 | variant_rank, return_inverse=True)[1]
    return doc_rank << 32 | super_kmers["start"].to_numpy()


def _is_known_duplicate(super_kmers: pa.Table) -> np.ndarray:
    return pc.binary_length(super_kmers["words"]).to_numpy() == 0


def _pack(
    bucket: np.ndarray, words: pa.BinaryArray, fields: dict[str, np.ndarray]
) -> pa.RecordBatch:
    order = np.argsort(bucket, kind="stable")
    bucket_ids, starts = np.unique(bucket[order], return_index=True)
    offsets = np.append(starts, len(order))
    payloads = pc.binary_join(
        pa.ListArray.from_arrays(offsets.astype(np.int32), words.take(order)), b"\n"
    )
    compressed = pa.array(
        [
            pa.compress(payload.as_buffer(), "zstd", asbytes=True)
            for payload in payloads
        ],
        pa.binary(),
    )
    columns = {
        "bucket": bucket_ids,
        "size": pc.binary_length(payloads).cast(pa.int64()),
        "packed": compressed,
    }
    return pa.record_batch(
        columns
        | {
            name: Ragged(fields[name][order], offsets).to_arrow()
            for name in SUPER_KMER_FIELDS
        }
    )


def _unpack(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[tuple[pa.Table, bool]]:
    """Unpack a bucket in chunks of about `chunk_bytes`, yielding `(super_kmers, is_whole_bucket)` for each."""
    buffer = []
    buffered_bytes = 0
    is_whole_bucket = True
    for batch in batches:
        slice_ids = np.cumsum(batch["size"].to_numpy()) * 16 // chunk_bytes
        for rows in np.split(
            np.arange(len(batch)), np.flatnonzero(np.diff(slice_ids)) + 1
        ):
            if buffered_bytes > chunk_bytes:
                yield pa.concat_tables(buffer), (is_whole_bucket := False)
                buffer, buffered_bytes = [], 0
            buffer.append(_decode_packed_rows(batch.take(rows)))
            buffered_bytes += buffer[-1].nbytes
    yield pa.concat_tables(buffer), is_whole_bucket


def _decode_packed_rows(batch: pa.RecordBatch) -> pa.Table:
    words = []
    for compressed, size in zip(
        to_utf8_bytes(batch["packed"]), batch["size"].to_pylist()
    ):
        words += pa.decompress(compressed, size, "zstd", asbytes=True).split(b"\n")
    return pa.table(
        {name: batch[name].flatten() for name in SUPER_KMER_FIELDS}
        | {"words": pa.array(words, pa.binary())}
    )


def _find_duplicate_windows(
    super_kmers: pa.Table, is_whole_bucket: bool, window: int
) -> Iterator[pa.RecordBatch]:
    is_duplicate = _is_known_duplicate(super_kmers)
    starts, window_counts = (
        super_kmers[name].to_numpy()[is_duplicate] for name in ("start", "windows")
    )
    yield build_findings_batch(
        super_kmers,
        np.flatnonzero(is_duplicate),
        starts,
        starts + window_counts + window - 1,
    )

    minimisers = super_kmers["minimiser"].to_numpy()
    needs_global_check = super_kmers["spread"].to_numpy() | (not is_whole_bucket)
    _, group_ids, group_sizes = np.unique(
        minimisers, return_inverse=True, return_counts=True
    )
    # A super-k-mer with a unique minimiser cannot share a window with any other.
    rows = np.flatnonzero(
        ~is_duplicate & (needs_global_check | (group_sizes[group_ids] > 1))
    )
    rows = rows[np.argsort(minimisers[rows])]
    needs_global_check |= np.isin(
        minimisers, minimisers[rows[SUPER_KMERS_PER_SORT::SUPER_KMERS_PER_SORT]]
    )
    for start in range(0, len(rows), SUPER_KMERS_PER_SORT):
        chunk_mask = np.zeros(len(super_kmers), bool)
        chunk_mask[rows[start : start + SUPER_KMERS_PER_SORT]] = True
        yield from _sort_and_match_windows(
            super_kmers.filter(chunk_mask), needs_global_check[chunk_mask], window
        )


def _sort_and_match_windows(
    super_kmers: pa.Table, needs_global_check: np.ndarray, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans within `super_kmers`, then undecided windows that may occur in other chunks or buckets."""
    window_counts = super_kmers["windows"].to_numpy()
    rows = np.repeat(np.arange(len(window_counts)), window_counts)
    offsets = concat_ranges(np.zeros_like(window_counts), window_counts)
    windows = _slice_passages(
        b" ".join(to_utf8_bytes(super_kmers["words"])),
        np.arange(len(rows)) + rows * (window - 1),
        window,
    )
    is_duplicate = duplicate_mask(
        pc.rank(windows, tiebreaker="dense").to_numpy(),
        _corpus_sort_keys(super_kmers)[rows] + offsets,
    )

    starts = super_kmers["start"].to_numpy()[rows] + offsets
    is_span_start = is_duplicate & ~(np.roll(is_duplicate, 1) & (offsets > 0))
    is_span_end = is_duplicate & ~np.roll(is_duplicate & (offsets > 0), -1)
    yield build_findings_batch(
        super_kmers,
        rows[is_span_start],
        starts[is_span_start],
        starts[is_span_end] + window,
    )
    is_undecided = ~is_duplicate & needs_global_check[rows]
    yield build_findings_batch(
        super_kmers,
        rows[is_undecided],
        starts[is_undecided],
        starts[is_undecided] + window,
        windows.filter(is_undecided),
    )
