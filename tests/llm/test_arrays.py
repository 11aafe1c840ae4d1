"""Test the array helpers against pure Python reference implementations."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyframe.llm.arrays import Ragged, sizes_to_offsets, find_minimiser_runs
from tallyframe.llm.prefix_tree import TokenSets, find_similar_sets
from tallyframe.llm.suffix_dedup import multikey_quicksort
from tallyframe.llm.words import SLICE_BYTES, shingle_sets, slice_by_size
from tests.llm.corpora import shingles

no_deadline = settings(deadline=None, database=None)


def make_ragged(sequences) -> Ragged:
    values = np.array([value for sequence in sequences for value in sequence], np.int64)
    return Ragged(values, sizes_to_offsets([len(sequence) for sequence in sequences]))


@no_deadline
@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 2, 2**64 - 1])] * 3), max_size=60))
def test_multikey_quicksort_matches_builtin_sort(rows):
    order = multikey_quicksort(np.array(rows, np.uint64).reshape(-1, 3))
    assert sorted(order) == list(range(len(rows)))
    assert [rows[index] for index in order] == sorted(rows)


@no_deadline
@given(st.lists(st.lists(st.integers(0, 1), max_size=40), max_size=5))
def test_runs_cover_each_window_once_and_equal_windows_share_minimiser(texts):
    ragged = make_ragged(texts)
    selection_by_window = {}
    starts = []
    for run_start, run_length, anchor, minimiser, text_index in zip(
        *find_minimiser_runs(ragged, window=7, width=3)
    ):
        for start in range(run_start, run_start + run_length):
            selection = anchor - start, minimiser
            assert 0 <= anchor - start <= 4
            assert (
                selection_by_window.setdefault(
                    tuple(ragged.values[start : start + 7]), selection
                )
                == selection
            )
            starts.append((text_index, start - ragged.bounds[text_index]))
    assert starts == [
        (text_index, start)
        for text_index, text in enumerate(texts)
        for start in range(len(text) - 6)
    ]


@no_deadline
@given(st.lists(st.text("ab \n", max_size=40).map(str.encode), max_size=6))
def test_hashed_shingle_sets_preserve_sizes_and_overlaps(texts):
    hashed = [set(values) for values in shingle_sets(texts, 5)]
    expected = [shingles(text) for text in texts]
    assert list(shingle_sets(texts, 5).sizes) == [len(values) for values in expected]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in expected for b in expected
    ]


@no_deadline
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 1)),
        min_size=1,
        max_size=12,
    ),
    st.sampled_from([Fraction(1, 3), Fraction(4, 5), Fraction(1)]),
)
def test_prefix_tree_does_not_prune_similar_pairs(rows, threshold):
    sets = TokenSets(
        make_ragged([sorted(tokens) for tokens, _ in rows]),
        np.array([len(tokens) + num_unshared for tokens, num_unshared in rows]),
    )
    actual = {
        (a, b, n)
        for a, probes, overlaps in find_similar_sets(sets, sets, threshold)
        for b, n in zip(probes, overlaps)
    }
    pairs = (
        (a, b, len(rows[a][0] & rows[b][0]))
        for a in range(len(rows))
        for b in range(len(rows))
    )
    assert actual == {
        (a, b, n)
        for a, b, n in pairs
        if n >= threshold * int(sets.sizes[a] + sets.sizes[b] - n)
    }


def test_slice_by_size_covers_all_texts_and_splits_after_oversized_text():
    texts = pa.array([None, "a", "b" * 2 * SLICE_BYTES, "", "c"])
    assert list(slice_by_size(texts)) == [slice(0, 3), slice(3, 5)]
    assert list(slice_by_size(texts[:0])) == []
