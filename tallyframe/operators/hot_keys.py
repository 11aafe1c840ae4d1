"""Helpers for balancing work across tasks: detecting hot keys and repartitioning tables with low parallelism.

Samples and size estimates only affect how work is distributed. They never affect which rows are in a result.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit

from tallyframe.session import broadcast_threshold, rows_per_task

logger = logging.getLogger(__name__)

# Limits how many keys are collected and broadcast. Any further key accounts for under 1/10,000 of the work.
MAX_HOT_KEYS = 10_000
SAMPLED_ROWS_PER_TASK = 2_500
STORED_BYTES_PER_ROW = 16
ROW_GROUP_BYTES = 128 * 1024**2


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows`. For a stored table, it is based on file sizes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark will broadcast `rows` in a join, avoiding a shuffle of the other side."""
    return estimated_bytes(rows) <= broadcast_threshold(rows.sparkSession)


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether all of `rows` fit in a single task, based only on estimated size."""
    return (
        estimated_bytes(rows) <= rows_per_task(rows.sparkSession) * STORED_BYTES_PER_ROW
    )


def repartition_for_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition `rows` ahead of work that costs far more than the scan.

    A table that may have fewer row groups than there are cores is repartitioned, by `keys` if given. A larger
    table is returned unchanged.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores, *keys)
        if estimated_bytes(rows) < cores * ROW_GROUP_BYTES
        else rows
    )


def sample_keys(rows: DataFrame, keys: Sequence[str], weight_col: str) -> DataFrame:
    """Sample the `keys` of `rows`, storing the number of rows that each sampled row represents in `weight_col`."""
    fraction = min(1.0, SAMPLED_ROWS_PER_TASK / rows_per_task(rows.sparkSession))
    return (
        rows.select(*keys)
        .sample(fraction=fraction, seed=0)
        .withColumn(weight_col, lit(1 / fraction))
    )


def estimate_row_count(weight_col: str) -> Column:
    """Return an aggregate over `sample_keys` output that estimates a key's row count, or 1 if it was not sampled.

    The first sampled row counts as 1, since among many rare keys some are always sampled once by chance.
    """
    return coalesce(F.sum(weight_col) - F.max(weight_col), lit(0)) + 1


def select_hot_keys(key_loads: DataFrame) -> DataFrame | None:
    """Return the rows of `key_loads` whose `load` exceeds `rows_per_task`, or None if there are none.

    The rows are collected into a small local table, so both sides of a join and every retried task see the same keys.
    """
    spark = key_loads.sparkSession
    overloaded = key_loads.where(col("load") > rows_per_task(spark))
    hot_keys = overloaded.orderBy(desc("load")).limit(MAX_HOT_KEYS).toArrow()
    if not hot_keys.num_rows:
        return None
    logger.info(
        "Splitting %d hot keys; the largest has about %d rows",
        hot_keys.num_rows,
        hot_keys["load"][0].as_py(),
    )
    return spark.createDataFrame(hot_keys, key_loads.schema)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hot `keys` of `rows` with their estimated row count as `load`, or None if there are none.

    A table that fits in a single task is not scanned.
    """
    if fits_one_task(rows):
        return None
    return select_hot_keys(
        sample_keys(rows, keys, "load")
        .groupBy(*keys)
        .agg(estimate_row_count("load").alias("load"))
    )
