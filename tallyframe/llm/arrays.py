"""NumPy helpers for executor-side processing of many short sequences stored in one flat array."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio, the standard odd multiplier for bit mixing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
# Hash windows in batches so that the temporary arrays fit in the CPU cache.
WINDOWS_PER_BATCH = 2**15
POSITION_BITS = 20


@dataclass(frozen=True)
class Ragged:
    """A ragged array stored contiguously: sequence `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ListArray | pa.ChunkedArray) -> "Ragged":
        if isinstance(lists, pa.ChunkedArray):
            lists = lists.combine_chunks()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False),
            sizes_to_offsets(lists.value_lengths().fill_null(0)),
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values of each sequence by a boolean `mask`."""
        return Ragged(self.values[mask], sizes_to_offsets(mask)[self.bounds])

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the sequences at `indices`."""
        starts = self.bounds[indices]
        sizes = self.bounds[indices + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum `terms` by sequence. `terms` holds one scalar or row per value."""
        non_empty = self.sizes > 0
        totals = np.zeros(
            (len(self), *terms.shape[1:]), np.result_type(terms, np.int64)
        )
        totals[non_empty] = np.add.reduceat(terms, self.bounds[:-1][non_empty])
        return totals


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert sequence `sizes` to start offsets, followed by the end offset of the last sequence."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    offsets[1:] = np.cumsum(sizes)
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: int
) -> np.ndarray:
    """Return the value for each of `query_keys`, or `default` if it is missing. `keys` must be sorted."""
    if not len(keys):
        return np.full(len(query_keys), default)
    indices = np.searchsorted(keys, query_keys).clip(max=len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def duplicate_mask(group_ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Flag entries whose rank exceeds the minimum in their group. `group_ids` must be densely numbered."""
    min_ranks = np.full(len(group_ids) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_ranks, group_ids, ranks)
    return ranks > min_ranks[group_ids]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit `values`."""
    mixed = values * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    return mixed


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of `width` symbols."""
    hashes = symbols.astype(np.uint64, copy=False)
    for step in _doubling_steps(width):
        hashes = mix64(hashes[:-step]) + hashes[step:]
    return mix64(hashes)


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the increments that grow a window from 1 to `width`, at most doubling it each time."""
    current_width = 1
    while current_width < width:
        yield (step := min(current_width, width - current_width))
        current_width += step


class Runs(NamedTuple):
    """Runs of `count` consecutive windows starting at `first` that share a `minimiser` hash at position `anchor`."""

    first: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    minimiser: np.ndarray
    owner: np.ndarray

    def where(self, mask: np.ndarray) -> "Runs":
        return Runs(*(column[mask] for column in self))


def find_minimiser_runs(texts: Ragged, window: int, width: int) -> Runs:
    """Group the sliding windows of `texts` into runs that share a minimiser. Positions index into `texts.values`.

    A window's minimiser is its substring of `width` symbols with the lowest hash, taking the leftmost on ties.
    It depends only on the window's content, so identical windows have the same minimiser at the same offset wherever
    they occur (Roberts et al., "Reducing storage requirements for biological sequence comparison", 2004).
    """
    crosses_boundary = np.zeros(len(texts.values), bool)
    tail_sizes = np.minimum(texts.sizes, window - 1)
    crosses_boundary[concat_ranges(texts.bounds[1:] - tail_sizes, tail_sizes)] = True
    position_mask = np.uint64(2**POSITION_BITS - 1)

    run_batches = [(np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)]
    for offset in range(0, len(texts.values) - window + 1, WINDOWS_PER_BATCH):
        hashes = window_hashes(
            texts.values[offset : offset + WINDOWS_PER_BATCH + window - 1], width
        )
        minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        for step in _doubling_steps(window - width + 1):
            minima = np.minimum(minima[:-step], minima[step:])
        anchors = (minima & position_mask).astype(np.int32)
        anchors[crosses_boundary[offset : offset + len(anchors)]] = -1
        starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
        counts = np.diff(starts, append=len(anchors))
        valid = anchors[starts] >= 0
        run_anchors = anchors[starts[valid]].astype(np.int64)
        run_batches.append(
            (
                starts[valid] + offset,
                counts[valid],
                run_anchors + offset,
                mix64(hashes[run_anchors]),
            )
        )
    first, count, anchor, minimiser = map(np.concatenate, zip(*run_batches))
    return Runs(
        first,
        count,
        anchor,
        minimiser,
        np.searchsorted(texts.bounds, first, "right") - 1,
    )
