"""Mix sources to target weights using entropy balancing (Hainmueller, 2012).

Finds the sampling rates, between 0 and a cap, that meet each source's token target while minimising relative entropy
to using every document once. The rates have the form min(cap, exp(tilt * size)), with one tilt parameter per source
that minimises the convex dual. Upsampling therefore repeats long documents the most and downsampling drops them
first, which affects the fewest documents.

Documents with the same source and size share a rate, so Newton's method runs on a histogram with one row per
(source, size) cell. The gradient and Hessian are Spark aggregations, and neither sources nor tilts are collected to
the driver. Rates are then rounded to integer copy counts, carrying the rounding error over to shorter documents.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    log,
    nullif,
    row_number,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from tallyframe.llm.corpus import unwrap_rows, working_tables, wrap_rows
from tallyframe.operators.joins import lookup_join, null_safe_join
from tallyframe.operators.running import (
    OrderedScan,
    with_running_aggregates,
    running_sum,
)
from tallyframe.session import shuffle_partitions
from tallyframe.storage.workspace import materialize

NEWTON_STEPS_PER_JOB = 6
MAX_NEWTON_JOBS = 20
# A source has converged when its expected token count is within this relative tolerance of its target.
TOLERANCE = 1e-9


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` in `docs` a `weight` from `weights` round-robin, ordered by source name with nulls last."""
    sources = materialize(docs.select("source").distinct().withColumn("all", lit(0)))
    numbered = with_running_aggregates(
        sources,
        ["all"],
        OrderedScan([asc_nulls_last("source")], {"number": running_sum(lit(1))}),
    )
    weight_idx = ((col("number") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source", lit([float(weight) for weight in weights])[weight_idx].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    volume: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute the `copies` of each document (`doc_id`, `source`) for a mix of `volume` times the total token count.

    `size` is a document's token count. Tokens are allocated to sources in proportion to their `weight` in `weights`.
    Each target is capped at `max_copies` times the source's size, and the excess is redistributed to the other
    sources by weight. Returns all rows and columns with `size`, `source_size`, `target`, `rate`, `copies` and `taken`
    (size times copies); existing columns with these names are overwritten. A source deviates from its target by at
    most half the size of its longest document, and typically by a few tokens.

    A null source is treated as a regular source, and sources without a positive weight are excluded from the mix. A
    null size is treated as 0, and such documents get no copies. Duplicate rows are counted separately. Ties between
    documents of the same source and size are broken deterministically by a hash of `seed` and `doc_id`. Empty input
    returns no rows.
    """
    spark = docs.sparkSession
    doc_hash = xxhash64(lit(seed), "doc_id")
    cell_key = struct("source", greatest(size.cast("long"), lit(0)).alias("size"))
    # Duplicates can make a cell very large, so split each cell into roughly one bucket per shuffle partition.
    # Buckets are hash ranges, so the bucket count does not affect a document's rank within its cell.
    bucket = shiftright(doc_hash, 64 - shuffle_partitions(spark).bit_length())
    wrapped = materialize(
        wrap_rows(
            docs, cell_key.alias("cell"), bucket.alias("slice"), doc_hash.alias("draw")
        )
    )
    with working_tables(spark) as store:
        bucket_counts = materialize(wrapped.groupBy("cell", "slice").count())
        cells = materialize(
            bucket_counts.groupBy("cell.source", "cell.size").agg(
                F.sum("count").alias("documents")
            )
        )
        cell_rates = _solve_sampling_rates(
            lookup_join(
                cells,
                _compute_token_targets(cells, weights, volume, max_copies),
                ["source"],
            ),
            max_copies,
        )
        # A source with n tokens has at most sqrt(2n) distinct document sizes, which bounds the group size.
        output_schema = StructType(
            [*cell_rates.schema, StructField("cell_copies", LongType())]
        )
        copy_counts = cell_rates.groupBy("source").applyInArrow(
            _round_copy_counts, output_schema
        )
        copy_counts = copy_counts.withColumn("cell", struct("source", "size"))
        bucket_offset = F.sum("count").over(
            Window.partitionBy("cell").orderBy("slice")
        ) - col("count")
        allocation = store(
            bucket_counts.withColumn("ahead", bucket_offset).join(copy_counts, "cell")
        )

    rank_in_cell = col("ahead") + row_number().over(
        Window.partitionBy("cell", "slice").orderBy("draw")
    )
    ranked = wrapped.join(allocation, ["cell", "slice"]).withColumn(
        "turn", rank_in_cell
    )
    copies = expr("cell_copies div documents + int(turn <= cell_copies % documents)")
    output_cols = {
        name: col(name) for name in ("size", "source_size", "target", "rate")
    }
    return unwrap_rows(
        ranked, **output_cols, copies=copies.cast("int"), taken=copies * col("size")
    )


def explode_copies(mix: DataFrame) -> DataFrame:
    """Repeat each row of the `mix_sources` output `copies` times, adding a one-based `copy` index."""
    return mix.where(col("copies") > 0).withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )


def _compute_token_targets(
    cells: DataFrame, weights: DataFrame, volume: float, max_copies: int
) -> DataFrame:
    """Compute targets by water-filling: raise tokens per unit weight until uncapped sources use the remaining budget."""
    sizes = cells.groupBy("source").agg(
        F.sum(col("size") * col("documents")).alias("source_size")
    )
    weighted = null_safe_join(
        sizes,
        weights.groupBy("source").agg(F.max("weight").alias("weight")),
        ["source"],
        "left",
    )
    sources = materialize(
        weighted.withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
    )
    weight = col("weight")
    capacity = col("source_size") * float(max_copies)
    scale = 0.0
    while True:
        is_capped = weight * scale >= capacity
        remaining_tokens = volume * F.sum("source_size") - F.sum(
            when(is_capped, capacity).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining_tokens, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.select(
                "source", "source_size", least(capacity, weight * scale).alias("target")
            )
        scale = next_scale


def _solve_sampling_rates(cells: DataFrame, max_copies: int) -> DataFrame:
    """Add the per-document sampling `rate` to `cells`, solved with Newton's method."""
    size = col("size")
    tilt = col("tilt")
    target = col("target")
    ratio = try_divide(target, "source_size")
    rate = (
        when((size == 0) | (target == 0), 0.0)
        .when(
            (ratio >= max_copies) | (tilt * size >= math.log(max_copies)),
            float(max_copies),
        )
        .otherwise(exp(tilt * size))
    )
    # Bracket the tilt between the solutions obtained if all documents had the minimum or the maximum size.
    source_window = Window.partitionBy("source")
    bounds = [
        log(ratio) / agg_fn(nullif(size, lit(0))).over(source_window)
        for agg_fn in (F.min, F.max)
    ]
    weighted_mean_size = try_divide(
        F.sum(col("documents") * F.pow(size, 2)).over(source_window), "source_size"
    )
    state = cells.withColumns(
        {
            "low": least(*bounds),
            "high": greatest(*bounds),
            "tilt": log(ratio) / weighted_mean_size,
        }
    )

    for _ in range(MAX_NEWTON_JOBS):
        for _ in range(NEWTON_STEPS_PER_JOB):
            state = _newton_step(state, rate, max_copies)
        state = materialize(state)
        if state.where(~col("balanced")).isEmpty():
            return state.select(*cells.columns, rate.alias("rate"))
    raise ArithmeticError("The rates did not converge")


def _newton_step(state: DataFrame, rate: Column, max_copies: int) -> DataFrame:
    """Apply one Newton step to each `tilt`, falling back to bisection if it would leave the (`low`, `high`) bracket."""
    source_window = Window.partitionBy("source")
    tokens = col("documents") * col("size") * col("rate")
    derivatives = {
        "gradient": F.sum(tokens).over(source_window) - col("target"),
        "hessian": F.sum(when(col("rate") < max_copies, tokens * col("size"))).over(
            source_window
        ),
    }
    tilt, gradient = col("tilt"), col("gradient")
    low = when(gradient < 0, tilt).otherwise(col("low"))
    high = when(gradient > 0, tilt).otherwise(col("high"))
    candidate = tilt - try_divide(gradient, "hessian")
    converged = F.abs(gradient) <= TOLERANCE * col("target")
    next_tilt = (
        when(converged, tilt)
        .when((low < candidate) & (candidate < high), candidate)
        .otherwise((low + high) / 2)
    )
    next_state = state.withColumn("rate", rate).withColumns(derivatives)
    next_state = next_state.withColumns(
        {"low": low, "high": high, "tilt": next_tilt, "balanced": converged}
    )
    return next_state.drop("rate", *derivatives)


def _round_copy_counts(cells: pa.Table) -> pa.Table:
    """Add `cell_copies`, the total copy count per cell, to the cells of one source in descending size order.

    Each document's rate is rounded up or down. Of the two integers nearest a cell's ideal total, choose the one
    that leaves a remaining token target the shorter documents can still meet.
    """
    cells = cells.sort_by([("size", "descending")])
    sizes, doc_counts, rates = (
        cells[name].to_numpy() for name in ("size", "documents", "rate")
    )
    lower = doc_counts * np.floor(rates)
    expected = doc_counts * rates
    upper = doc_counts * np.ceil(rates)
    min_tokens_after, expected_tokens_after, max_tokens_after = (
        np.append(np.cumsum((copies * sizes)[::-1])[::-1][1:], 0)
        for copies in (lower, expected, upper)
    )
    copies = np.zeros(len(cells), np.int64)
    remaining_tokens = cells["target"][0].as_py()
    for i in np.flatnonzero(sizes):
        ideal = min(
            max((remaining_tokens - expected_tokens_after[i]) / sizes[i], lower[i]),
            upper[i],
        )
        candidates = []
        for total in (math.floor(ideal), math.ceil(ideal)):
            residual = remaining_tokens - total * sizes[i]
            candidates.append(
                (
                    max(
                        min_tokens_after[i] - residual,
                        residual - max_tokens_after[i],
                        0,
                    ),
                    abs(total - ideal),
                    total,
                )
            )
        copies[i] = min(candidates)[-1]
        remaining_tokens -= copies[i] * sizes[i]
    return cells.append_column("cell_copies", pa.array(copies))
