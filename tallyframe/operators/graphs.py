"""Connected components and greedy one-to-one matching, implemented as iterative joins.

Both algorithms shrink the graph and materialize it on each iteration. Once at most `rows_per_task` edges remain,
a single task processes them, which avoids a long tail of nearly empty iterations.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from tallyframe.operators.joins import lookup_join
from tallyframe.operators.running import (
    OrderedScan,
    with_running_aggregates,
    running_sum,
)
from tallyframe.session import rows_per_task
from tallyframe.storage.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edges (`a`, `b`) with a representative node of its `component`, ignoring self-loops.

    Each iteration contracts every node into its neighbour with the lowest hash. Reseeding the hash each time makes
    the number of iterations logarithmic for any graph topology (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020).
    """
    edges = edges.select("a", "b").where(col("a") != col("b"))
    contractions = []
    for seed in count():
        contractions.append(materialize(_find_min_neighbours(edges, seed)))
        contracted = edges
        for endpoint in ("a", "b"):
            contracted = lookup_join(
                contracted,
                contractions[-1].withColumnRenamed("node", endpoint),
                [endpoint],
                skewed_like=edges,
            )
            contracted = contracted.withColumn(endpoint, col("component")).drop(
                "component"
            )
        edges = materialize(contracted.where(col("a") != col("b")).distinct())
        if edges.count() <= rows_per_task(edges.sparkSession):
            break

    # The count above guarantees that the remaining edges fit in one task.
    components = edges.coalesce(1).mapInArrow(_union_find, contractions[-1].schema)
    for contraction in reversed(contractions):
        final_labels = components.toDF("component", "final")
        components = lookup_join(
            contraction, final_labels, ["component"], "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return components


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node"))
        for endpoint in ("a", "b")
    ]
    neighbours = edges.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("offer")
    )
    return neighbours.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            parent[find_root(a)] = find_root(b)
    if parent:
        node_type = batch.schema.field("a").type
        nodes = list(parent)
        yield pa.record_batch(
            {
                "node": pa.array(nodes, node_type),
                "component": pa.array(map(find_root, nodes), node_type),
            }
        )


def greedy_matching(
    candidates: DataFrame,
    left_col: str,
    right_col: str,
    order_by: Sequence[str],
    scope: Sequence[str],
) -> DataFrame:
    """Greedily accept candidates sorted by `order_by`, skipping any with an already matched endpoint.

    Each `scope` group is matched independently, and `order_by` must have no ties. Two steps alternate, and each
    accepts only what the sequential algorithm would (Blelloch, Fineman and Shun, "Greedy Sequential Maximal
    Independent Set and Matching are Parallel on Average", 2012). The first accepts every candidate that ranks
    first for both endpoints, which usually resolves nearly all of them. The second sequentially matches as many of
    the top remaining candidates as fit in one task, so heavily contended endpoints do not need an iteration per pair.
    """
    ends = (left_col, right_col)
    max_rows = rows_per_task(candidates.sparkSession)
    remaining = materialize(
        candidates.select(*order_by, *candidates.drop(*order_by).columns)
    )
    matches = []
    while True:
        matches.append(materialize(_first_for_both_ends(remaining, ends, scope)))
        remaining = _filter_unmatched_candidates(remaining, matches[-1], ends, scope)
        if remaining.groupBy(*scope).count().where(col("count") > max_rows).isEmpty():
            break
        ranked = with_running_aggregates(
            remaining, scope, OrderedScan(order_by, {"place": running_sum(lit(1))})
        )
        top_candidates = ranked.where(col("place") <= max_rows).drop("place")
        matches.append(
            materialize(_match_sequentially(top_candidates, ends, order_by, scope))
        )
        remaining = _filter_unmatched_candidates(remaining, matches[-1], ends, scope)
    return reduce(
        DataFrame.unionByName,
        matches,
        _match_sequentially(remaining, ends, order_by, scope),
    ).select(*candidates.columns)


def _first_for_both_ends(
    candidates: DataFrame, ends: Sequence[str], scope: Sequence[str]
) -> DataFrame:
    """Return the `candidates` that rank first for both endpoints, ordering by their columns from left to right."""
    first = F.min(struct(*candidates.columns)).alias("first")
    left_best, right_best = (
        candidates.groupBy(*scope, endpoint).agg(first).select("first.*")
        for endpoint in ends
    )
    return left_best.join(right_best, [*scope, *ends], "left_semi")


def _filter_unmatched_candidates(
    candidates: DataFrame, matches: DataFrame, ends: Sequence[str], scope: Sequence[str]
) -> DataFrame:
    unmatched = candidates
    for endpoint in ends:
        unmatched = lookup_join(
            unmatched,
            matches.select(endpoint, *scope),
            [endpoint, *scope],
            "left_anti",
            skewed_like=candidates,
        )
    return materialize(unmatched)


def _match_sequentially(
    candidates: DataFrame,
    ends: Sequence[str],
    order_by: Sequence[str],
    scope: Sequence[str],
) -> DataFrame:
    """Run sequential greedy matching per `scope` group. Each group's `candidates` must fit in one task."""

    def match_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([(column, "ascending") for column in order_by])
        matched_left = set()
        matched_right = set()
        mask = []
        for a, b in zip(*(group[endpoint].to_pylist() for endpoint in ends)):
            mask.append(a not in matched_left and b not in matched_right)
            if mask[-1]:
                matched_left.add(a)
                matched_right.add(b)
        return group.filter(mask)

    return candidates.groupBy(*scope).applyInArrow(match_group, candidates.schema)
