"""Word vectors by random indexing (Kanerva, Kristofersson and Holst, 2000), with per-text pooling.

Each word has a sparse random index vector of +1 and -1 for every context offset. A word's vector is the sum of
the index vectors of all its neighbours in the corpus. Index vectors are derived from a word's hash and words are
hashed into a fixed number of slots, so no vocabulary is needed and the table has a fixed size.

Most words are too rare to learn a reliable vector for. Suffixes (the last two bytes) therefore get vectors in the
same way, and a word is represented by its own vector plus its suffix vector.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id

from tallyframe.llm.arrays import Ragged, mix64
from tallyframe.llm.corpus import text_or_empty
from tallyframe.llm.words import to_utf8_bytes, encode_words, rebatch_by_size

CONTEXT_OFFSETS = (-2, -1, 1, 2)
ENTRIES_PER_INDEX_VECTOR = 2
# Seven bits from each of two bytes, so ASCII suffixes never collide.
SUFFIX_SLOTS = 2**14
WORDS_PER_BATCH = 4096
# Tasks emit partial sums in bands of slots, which are aggregated in two stages: per group of tasks, then globally.
SLOTS_PER_BAND = 128
TASKS_PER_SUM = 512
BAND_SCHEMA = "band int, sums array<long>"

_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")


def learn_word_vectors(
    docs: DataFrame, word_slots: int = 2**15, dimensions: int = 32
) -> np.ndarray:
    """Learn a unit vector per slot from the corpus. Integer sums make the result independent of partitioning."""
    slots = SUFFIX_SLOTS + word_slots
    sums = docs.select(text_or_empty()).mapInArrow(
        partial(_context_sums, slots, dimensions), BAND_SCHEMA
    )
    sums = sums.withColumn("team", floor(spark_partition_id() / TASKS_PER_SUM))
    for keys in (["band", "team"], ["band"]):
        sums = sums.groupBy(*keys).applyInArrow(_sum_band, BAND_SCHEMA)
    table = Ragged.from_arrow(sums.toArrow().sort_by("band")["sums"]).values
    if not table.any():
        return np.zeros((slots, dimensions), np.float32)

    contexts, counts = np.hsplit(table.reshape(slots, dimensions + 1), [dimensions])
    # Subtract the mean context: the most frequent words co-occur with every word and would otherwise dominate.
    vectors = contexts - counts * (contexts.sum(axis=0) / counts.sum())
    return (
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1e-9)
    ).astype(np.float32)


def _context_sums(
    slots: int, dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute one task's partial context sums. An extra final column holds the word count of each slot."""
    width = dimensions + 1
    table = np.zeros(slots * width, np.int64)
    for batch in rebatch_by_size(batches):
        words, suffixes = _hash_words_and_suffixes(to_utf8_bytes(batch["text"]))
        _add_contexts(
            table,
            _word_slot_indices(words, slots) * width,
            words.values,
            words.owners,
            dimensions,
        )
        _add_contexts(
            table,
            suffixes * width,
            mix64(suffixes.view(np.uint64)),
            words.owners,
            dimensions,
        )
    if table.any():
        bounds = np.append(np.arange(0, slots, SLOTS_PER_BAND), slots) * width
        bands = np.arange(len(bounds) - 1, dtype=np.int32)
        yield pa.record_batch({"band": bands, "sums": Ragged(table, bounds).to_arrow()})


def _add_contexts(
    table: np.ndarray,
    rows: np.ndarray,
    hashes: np.ndarray,
    text_ids: np.ndarray,
    dimensions: int,
) -> None:
    """Add the index vectors of neighbouring words, derived from their `hashes`, to the `rows` of `table` in place."""
    np.add.at(table, rows + dimensions, 1)
    for offset in CONTEXT_OFFSETS:
        left = slice(None, -abs(offset))
        right = slice(abs(offset), None)
        target, context = (left, right) if offset > 0 else (right, left)
        is_same_text = text_ids[left] == text_ids[right]
        hashes = mix64(hashes)
        for entry in range(ENTRIES_PER_INDEX_VECTOR):
            bits = hashes.view(np.uint16)[entry::4][context]
            np.add.at(
                table,
                rows[target] + bits % dimensions,
                np.where(bits >> 15, 1, -1) * is_same_text,
            )


def _sum_band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        total += (
            Ragged.from_arrow(batch["sums"]).values.reshape(len(batch), -1).sum(axis=0)
        )
    yield pa.record_batch({"band": batch["band"][:1], "sums": pa.array([total])})


def _hash_words_and_suffixes(texts: list[bytes]) -> tuple[Ragged, np.ndarray]:
    """Return the hash and the suffix slot of each word."""
    data = np.frombuffer(
        b" ".join([b"", *texts, b""]).translate(_WHITESPACE_TO_SPACE), np.uint8
    )
    is_space = data == ord(" ")
    word_ends = np.flatnonzero(~is_space[:-1] & is_space[1:])
    return (
        encode_words(texts),
        (data[word_ends - 1] & 127).astype(np.int64) << 7 | data[word_ends] & 127,
    )


def _word_slot_indices(words: Ragged, slots: int) -> np.ndarray:
    """Map word hashes to table slots. The first `SUFFIX_SLOTS` slots are reserved for suffixes."""
    return (words.values % (slots - SUFFIX_SLOTS)).view(np.int64) + SUFFIX_SLOTS


def pool_word_vectors(texts: list[bytes], vectors: np.ndarray) -> np.ndarray:
    """Return one row per text: the mean word vector, the mean similarity to the previous word, and the word count.

    The mean vector captures the kind of words in a text, and the similarity measures how repetitive it is.
    """
    words, suffixes = _hash_words_and_suffixes(texts)
    slots = _word_slot_indices(words, len(vectors))
    text_ids = words.owners
    prev_slots = np.roll(slots, 1)
    prev_slots[words.bounds[:-1][words.sizes > 0]] = len(vectors)
    table = np.vstack([vectors, np.zeros_like(vectors[0])])

    sums = np.zeros((len(texts), vectors.shape[1] + 1))
    # Chunk boundaries are relative to the start of each text, so its row is bit-identical regardless of batching.
    chunk_starts = np.flatnonzero(
        (np.arange(len(slots)) - words.bounds[text_ids]) % WORDS_PER_BATCH == 0
    ).tolist()
    for start, end in zip(chunk_starts, [*chunk_starts[1:], len(slots)]):
        word_vecs, suffix_vecs, prev_vecs = (
            table.take(idx[start:end], axis=0) for idx in (slots, suffixes, prev_slots)
        )
        sums[text_ids[start]] += np.append(
            (word_vecs + suffix_vecs).sum(axis=0), (word_vecs * prev_vecs).sum()
        )
    return np.column_stack([sums / words.sizes.clip(min=1)[:, None], words.sizes])
