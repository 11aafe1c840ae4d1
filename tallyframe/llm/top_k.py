"""Exact top-k inner product search using term-at-a-time accumulation over posting lists.

Queries and candidates are each partitioned into blocks of bounded size, and every pair of blocks forms a tile. Each
task builds an inverted index of its candidates, accumulates each query term's weighted postings into a dense score
array, and finds each query's top hits by partition selection. The per-tile results are then merged. Nothing is
broadcast, so both sides can be arbitrarily large; the cost is proportional to the product of their sizes.

The total size of the tiles grows the same way, so they are shuffled in passes of a few query blocks. Only one pass
is on disk at a time: about twice the size of the candidates, or a few tiles per task, whichever is larger.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyframe.llm.arrays import Ragged
from tallyframe.llm.corpus import working_tables
from tallyframe.session import shuffle_partitions
from tallyframe.storage.workspace import materialize, materialize_all

# Queries are scored in batches whose score array fits in the CPU cache.
SCORES_PER_BATCH = 2**16
# A posting list that covers more than this fraction of a block is faster to accumulate as a dense row.
DENSITY_THRESHOLD = 0.1
# Blocks are split to increase parallelism. The split is capped because each block emits k hits for every query.
MAX_BLOCK_SPLIT = 8
# Each pass uses the fewest query blocks that give every task this many tiles.
TILES_PER_TASK = 4
HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)
INT64_INFO = np.iinfo(np.int64)


def quantise_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Quantise the dense `embedding` of each `vec_id` into sparse `terms` and `weights`, using floor(scale * x).

    Vectors that are null or have a null, NaN or infinite component are dropped. Weights are clamped to the int64 range.
    """
    embedding = col("embedding").cast("array<double>")
    finite = vectors.where(forall(embedding, lambda x: F.abs(x) < math.inf))
    dense = finite.select(
        "vec_id", transform(embedding, lambda x: floor(x * scale)).alias("dense")
    )
    terms = array_compact(
        transform("dense", lambda weight, term: when(weight != 0, term))
    )
    return dense.select(
        "vec_id", terms.alias("terms"), array_remove("dense", 0).alias("weights")
    )


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_entries: int = 2**20
) -> DataFrame:
    """Return each query's top `k` candidates (all if fewer) as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id`, distinct integer `terms` and integer `weights`; other columns are ignored. Missing
    terms count as 0, so vectors may differ in length or be empty. A query never matches its own ID, and ties go to
    the smaller ID. Scores are exact and clamped to the int64 range. Rows with a null are dropped, and rows are
    deduplicated by ID, keeping the one with the greatest terms and weights. If either input is empty, so is the result.

    Each block holds about `block_entries` weights.
    """
    num_partitions = shuffle_partitions(queries.sparkSession)
    with working_tables(queries.sparkSession) as store:
        queries, candidates = materialize_all(
            _deduplicate_by_id(queries), _deduplicate_by_id(candidates)
        )
        query_blocks = _block_count(queries, block_entries)
        candidate_blocks = _block_count(candidates, block_entries)
        grid_rows = min(
            query_blocks, math.ceil(TILES_PER_TASK * num_partitions / candidate_blocks)
        )
        grid_columns = candidate_blocks * min(
            math.ceil(num_partitions / (grid_rows * candidate_blocks)), MAX_BLOCK_SPLIT
        )
        num_passes = math.ceil(query_blocks / grid_rows)
        pass_id = floor(_assign_block(num_passes * grid_rows) / grid_rows)
        queries_by_pass = (queries.where(pass_id == i) for i in range(num_passes))
        results = [
            materialize(
                _search_grid(pass_queries, candidates, grid_rows, grid_columns, k)
            )
            for pass_queries in queries_by_pass
        ]
        return store(reduce(DataFrame.union, results))


def _search_grid(
    queries: DataFrame, candidates: DataFrame, lines: int, columns: int, k: int
) -> DataFrame:
    """Run one search pass over a tile grid of `lines` query blocks by `columns` candidate blocks."""
    tiled_queries = queries.withColumns(
        {"line": _assign_block(lines), "column": _explode_blocks(columns)}
    )
    tiled_candidates = candidates.withColumns(
        {"line": _explode_blocks(lines), "column": _assign_block(columns)}
    )
    num_partitions = shuffle_partitions(queries.sparkSession)
    # A fixed partition count prevents small but compute-heavy tiles from being coalesced.
    left, right = (
        df.repartition(num_partitions, "line", "column").groupBy("line", "column")
        for df in (tiled_queries, tiled_candidates)
    )
    hits = left.cogroup(right).applyInArrow(
        lambda query_block, candidate_block: pa.Table.from_batches(
            _search_tile(query_block, candidate_block, k), HITS_SCHEMA
        ),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _block_count(vectors: DataFrame, block_entries: int) -> int:
    return math.ceil(
        (vectors.agg(F.sum(size("terms") + 1)).first()[0] or 1) / block_entries
    )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long").alias("id"),
        "terms",
        col("weights").cast("array<long>"),
    )
    return (
        typed.dropna()
        .groupBy("id")
        .agg(F.max(struct("terms", "weights")).alias("row"))
        .select("id", "row.*")
    )


def _assign_block(num_blocks: int) -> Column:
    return pmod(xxhash64("id"), lit(num_blocks)).cast("int")


def _explode_blocks(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    if not len(queries) or not len(candidates):
        return
    candidates = candidates.sort_by("id")
    candidate_ids = candidates["id"].to_numpy()
    dtype = _accumulator_type(queries, candidates)
    postings = {
        term: _posting_list(*entries, len(candidate_ids))
        for term, *entries in _group_by_term(candidates, dtype)
    }

    for batch in queries.to_batches(max(1, SCORES_PER_BATCH // len(candidate_ids))):
        scores = np.zeros((len(batch), len(candidate_ids)), dtype)
        for term, rows, weights in _group_by_term(batch, dtype):
            if term in postings:
                posting_rows, posting_weights = postings[term]
                scores[
                    rows if posting_rows is None else np.ix_(rows, posting_rows)
                ] += (weights[:, None] * posting_weights)
        if dtype is object:
            scores = scores.clip(INT64_INFO.min, INT64_INFO.max).astype(np.int64)
        # Select one extra hit, since the query may match itself.
        rows, columns = _top_k_indices(scores, k + 1)
        hits = [
            batch["id"].to_numpy()[rows],
            candidate_ids[columns],
            scores[rows, columns].astype(np.int64),
        ]
        yield pa.record_batch(hits, schema=HITS_SCHEMA).filter(hits[0] != hits[1])


def _accumulator_type(queries: pa.Table, candidates: pa.Table) -> type:
    """Return the narrowest integer type in which no inner product can overflow, using the Cauchy-Schwarz bound."""
    weight_arrays = (
        Ragged.from_arrow(table["weights"]) for table in (queries, candidates)
    )
    bound = math.prod(
        math.sqrt(weights.sums(weights.values.astype(float) ** 2).max() + 1)
        for weights in weight_arrays
    )
    return np.int32 if bound < 2**30 else np.int64 if bound < 2**62 else object


def _group_by_term(
    vectors: pa.Table | pa.RecordBatch, kind: type
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each term with the indices of the rows that contain it and their weights, cast to dtype `kind`."""
    terms = Ragged.from_arrow(vectors["terms"])
    order = np.argsort(terms.values, kind="stable")
    rows = terms.owners[order]
    weights = Ragged.from_arrow(vectors["weights"]).values[order].astype(kind)
    distinct_terms, starts = np.unique(terms.values[order], return_index=True)
    for term, (start, end) in zip(
        distinct_terms.tolist(), pairwise([*starts.tolist(), len(order)])
    ):
        yield term, rows[start:end], weights[start:end]


def _posting_list(
    rows: np.ndarray, weights: np.ndarray, block_rows: int
) -> tuple[np.ndarray | None, np.ndarray]:
    """Return a sparse `(rows, weights)` posting list, or `(None, dense_weights)` above `DENSITY_THRESHOLD`."""
    if len(rows) <= DENSITY_THRESHOLD * block_rows:
        return rows, weights
    dense_weights = np.zeros(block_rows, weights.dtype)
    dense_weights[rows] = weights
    return None, dense_weights


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the `k` highest scores in each row. Ties go to the lowest column index."""
    kth_index = max(scores.shape[1] - k, 0)
    threshold = np.partition(scores, kth_index, axis=1)[:, kth_index, None]
    is_above = scores > threshold
    is_tied = scores == threshold
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(
        is_above | is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
    )
