"""Tokenization and shingling. Words are delimited by ASCII whitespace; tasks process texts as UTF-8 bytes."""

import hashlib
import string
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract_all,
    sha2,
    size,
    substring,
    unhex,
)
from xxhash import xxh3_64_intdigest

from tallyframe.llm.arrays import Ragged, sizes_to_offsets, concat_ranges, window_hashes

WORD = r"[^\x20\x09-\x0D]+"
SHINGLE_WIDTH = 5
DIGEST_BYTES = 16
# Target amount of text a task processes at a time. A longer text is processed whole.
SLICE_BYTES = 4 * 1024**2

_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)


def tokenize(text: Column) -> Column:
    """Split `text` into words. Null yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD), 0)


def word_count(text: Column) -> Column:
    """Return the number of words in `text`, or 0 if it is null."""
    return size(tokenize(text)).cast("long")


def text_digest(text: Column) -> Column:
    """Return the truncated SHA-256 digest of `text`, for use as a content ID."""
    return unhex(substring(sha2(text, 256), 1, 2 * DIGEST_BYTES))


def digest(text: bytes) -> bytes:
    """Compute the same digest as `text_digest` in Python, for use inside a task."""
    return hashlib.sha256(text).digest()[:DIGEST_BYTES]


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert Arrow strings to UTF-8 bytes, treating null as empty."""
    return (
        texts.cast(pa.binary()).fill_null(b"").to_numpy(zero_copy_only=False).tolist()
    )


def slice_by_size(texts: pa.Array) -> Iterator[slice]:
    """Return slices that split `texts` into chunks of about `SLICE_BYTES`."""
    byte_offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0))[:-1]
    slice_starts = np.flatnonzero(
        np.diff(byte_offsets // SLICE_BYTES, prepend=-1)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*slice_starts, len(texts)]))


def rebatch_by_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split `batches` so that each holds about `SLICE_BYTES` of the `text` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_size(batch["text"])
    )


def folded(text: bytes) -> bytes:
    """Lowercase the ASCII letters in `text` and replace ASCII punctuation with spaces."""
    return text.translate(_NORMALIZATION_TABLE)


def encode_words(
    texts: Iterable[bytes], encoder: Callable[[bytes], int] = xxh3_64_intdigest
) -> Ragged:
    """Encode the words of each text as unsigned 64-bit integers. The default `encoder` hashes them."""
    sizes = []

    def split_and_count(text: bytes) -> list[bytes]:
        words = text.split()
        sizes.append(len(words))
        return words

    codes = np.fromiter(
        map(encoder, chain.from_iterable(map(split_and_count, texts))), np.uint64
    )
    return Ragged(codes, sizes_to_offsets(sizes))


def shingle_sets(texts: Iterable[bytes], width: int) -> Ragged:
    """Return the sorted 64-bit hashes of each text's distinct shingles of `width` words.

    A text with fewer words yields one shingle containing all of them. A text without words yields none.
    """
    words = encode_words(texts)
    starts = words.bounds[:-1] + (width - 1) * np.arange(len(words))
    padded = np.zeros(len(words.values) + (width - 1) * len(words), np.uint64)
    padded[concat_ranges(starts, words.sizes)] = words.values
    counts = np.maximum(words.sizes - width + 1, np.minimum(words.sizes, 1))
    return sort_and_deduplicate(
        Ragged(
            window_hashes(padded, width)[concat_ranges(starts, counts)],
            sizes_to_offsets(counts),
        )
    )


def sort_and_deduplicate(sequences: Ragged) -> Ragged:
    """Sort each sequence in ascending order and remove its duplicates."""
    ordered = Ragged(sequences.values.copy(), sequences.bounds)
    for start, end in pairwise(ordered.bounds.tolist()):
        ordered.values[start:end].sort()
    is_first_occurrence = np.ones(len(ordered.values) + 1, bool)
    is_first_occurrence[1:-1] = ordered.values[1:] != ordered.values[:-1]
    is_first_occurrence[ordered.bounds] = True
    return ordered.where(is_first_occurrence[:-1])


def extract_byte_ranges(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    """Return `data[start:end]` for each pair of start and end offsets."""
    return pa.array(
        [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )
