"""Prefix tree over sorted token sets, used within one task to match a block of indexed sets against a block of probes."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import groupby
from typing import NamedTuple

import numpy as np

from tallyframe.llm.arrays import Ragged


class TokenSets(NamedTuple):
    """Sets stored as ascending `tokens`. Tokens unique to one set are omitted, but still counted in `sizes`."""

    tokens: Ragged
    sizes: np.ndarray


@dataclass
class _Node:
    """Tree node whose `edge` holds the next tokens shared by all sets in its subtree. `smallest` is their minimum set
    size, and `longest_rest` is their maximum suffix length after the edge."""

    edge: np.ndarray
    smallest: int
    longest_rest: int
    ending_here: list[int]
    children: list["_Node"] = field(default_factory=list)


def find_similar_sets(
    indexed: TokenSets, probes: TokenSets, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (set id, probe ids, overlaps) for each indexed set that matches probes at Jaccard similarity >= `threshold`.

    All probes traverse the tree together. The overlap with an edge is computed once for its whole subtree, and a
    probe is pruned from a subtree when the remaining tokens on either side cannot reach the required overlap.
    """
    vocabulary, ranks = np.unique(
        np.concatenate([indexed.tokens.values, probes.tokens.values]),
        return_inverse=True,
    )
    indexed_ranks, probe_ranks = np.split(ranks, [len(indexed.tokens.values)])
    probe_ids = probes.tokens.owners
    has_token = np.zeros((len(vocabulary), len(probes.sizes)), bool)
    has_token[probe_ranks, probe_ids] = True
    sorted_keys = probe_ids * len(vocabulary) + probe_ranks

    def meets_threshold(overlap: np.ndarray, combined_sizes: np.ndarray) -> np.ndarray:
        return (
            overlap * threshold.denominator
            >= (combined_sizes - overlap) * threshold.numerator
        )

    all_probes = np.arange(len(probes.sizes))
    stack = [
        (
            _build_tree(Ragged(indexed_ranks, indexed.tokens.bounds), indexed.sizes),
            all_probes,
            np.zeros_like(all_probes),
        )
    ]
    while stack:
        node, candidates, overlap = stack.pop()
        if len(node.edge):
            overlap = (
                overlap + has_token[node.edge].sum(axis=0, dtype=np.int32)[candidates]
            )
            suffix_start = np.searchsorted(
                sorted_keys, candidates * len(vocabulary) + node.edge[-1], "right"
            )
            max_overlap = overlap + np.minimum(
                probes.tokens.bounds[candidates + 1] - suffix_start, node.longest_rest
            )
            can_match = meets_threshold(
                max_overlap, probes.sizes[candidates] + node.smallest
            )
            candidates, overlap = candidates[can_match], overlap[can_match]
        if not len(candidates):
            continue
        for set_id in node.ending_here:
            if (
                is_match := meets_threshold(
                    overlap, probes.sizes[candidates] + indexed.sizes[set_id]
                )
            ).any():
                yield set_id, candidates[is_match], overlap[is_match]
        stack += [(child, candidates, overlap) for child in node.children]


def _build_tree(sets: Ragged, sizes: np.ndarray) -> _Node:
    """Build a compressed prefix tree and return its root.

    Once sorted, the sets in a subtree are contiguous, so their common prefix is that of the first and last set.
    """
    roots, lengths = [], sets.sizes
    stack = [
        (
            roots,
            sorted(
                range(len(sets)),
                key=lambda set_id: sets[set_id].astype(">u4").tobytes(),
            ),
            0,
        )
    ]
    while stack:
        siblings, set_ids, start = stack.pop()
        first, last = sets[set_ids[0]], sets[set_ids[-1]]
        min_length = min(len(first), len(last))
        mismatches = np.flatnonzero(first[start:min_length] != last[start:min_length])
        depth = start + mismatches[0] if len(mismatches) else min_length
        terminal_ids = [set_id for set_id in set_ids if lengths[set_id] == depth]
        node = _Node(
            first[start:depth],
            sizes[set_ids].min(),
            lengths[set_ids].max() - depth,
            terminal_ids,
        )
        siblings.append(node)
        for _, branch in groupby(
            set_ids[len(terminal_ids) :], key=lambda set_id: sets[set_id][depth]
        ):
            stack.append((node.children, list(branch), depth))
    return roots[0]
