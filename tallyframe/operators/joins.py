"""Skew-resistant equi-joins that keep any single key from overloading a task.

Adaptive query execution only detects skew from byte sizes in the shuffle statistics, which are averaged beyond
2,000 partitions, and it cannot see the fan-out of a many-to-many key. Hot keys are therefore detected up front,
from the key columns alone. When there are none, these are plain joins and Spark picks the strategy.

Each hot key's pairs are partitioned into a grid. A left record is assigned to one grid row and a right record to one
grid column, so each pair is joined in exactly one cell (Okcan and Riedewald, "Processing Theta-Joins using MapReduce",
2011). With a single grid row or column, this is ordinary salting.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    xxhash64,
)

from tallyframe.operators.hot_keys import (
    find_hot_keys,
    select_hot_keys,
    is_broadcastable,
)
from tallyframe.session import rows_per_task, shuffle_partitions

# Cells are hash-partitioned across tasks. Many small cells balance the load and offset sampling underestimates.
CELLS_PER_TASK = 16


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on `keys` with null-safe equality, keeping one copy of each key."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        (col(key).eqNullSafe(col(alias)) for key, alias in right_keys.items()),
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def prefilter_by_keys(
    df: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `df` to rows whose non-null `keys` appear in `changes` if that is cheap; otherwise return it unchanged.

    A left join cannot broadcast its left side, however small. This semi join can broadcast `changes`, which avoids
    shuffling a large stored table for a few changed rows.
    """
    if is_broadcastable(df) or not is_broadcastable(changes):
        return df
    return df.join(changes.select(*keys), list(keys), "left_semi")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Perform a `null_safe_join` of `df`, which may be skewed, to `lookup`, which has only a few rows per key.

    If `df` is expensive to compute, pass a DataFrame with the same keys as `skewed_like` to sample instead.
    """
    hot_keys = (
        None if is_broadcastable(lookup) else find_hot_keys(skewed_like or df, keys)
    )
    if hot_keys is None:
        return null_safe_join(df, lookup, keys, how)
    return _grid_join(
        df, lookup, keys, how, _grid_dimensions(hot_keys, keys, columns=lit(1))
    )


def left_join_totals(
    totals: DataFrame, details: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join `totals`, which has only a few rows per key, to `details`, which may be skewed.

    Null keys never match, which lets the join reuse the shuffle from the aggregation of `totals`.
    """
    filtered = prefilter_by_keys(details.dropna(subset=list(keys)), totals, keys)
    hot_keys = find_hot_keys(filtered, keys)
    if hot_keys is None:
        return totals.join(filtered, list(keys), "left").select(
            *totals.columns, *details.drop(*keys).columns
        )
    return _grid_join(
        totals,
        filtered,
        keys,
        "left",
        _grid_dimensions(hot_keys, keys, columns=_grid_cell_count(hot_keys)),
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left `null_safe_join` where either or both sides may be skewed.

    Keys are counted exactly, because a few rows missed by a sample can fan out the other side a hundredfold.
    """
    all_keys = left.select(*keys, lit(True).alias("_is_left")).union(
        right.select(*keys, lit(False))
    )
    side_conditions = {"_left": col("_is_left"), "_right": ~col("_is_left")}
    counts = (
        greatest(count_if(condition), lit(1)).alias(side)
        for side, condition in side_conditions.items()
    )
    key_counts = all_keys.groupBy(*keys).agg(*counts)
    left_count = col("_left").cast("double")
    right_count = col("_right")
    hot_keys = select_hot_keys(key_counts.withColumn("load", left_count * right_count))
    if hot_keys is None:
        return null_safe_join(left, right, keys, how)
    # Square cells minimize row replication.
    ideal_columns = F.round(sqrt(_grid_cell_count(hot_keys) * right_count / left_count))
    columns = greatest(
        least(ideal_columns, _grid_cell_count(hot_keys), right_count), lit(1)
    )
    # A fixed partition count prevents coalescing of cells with few input rows but many output pairs.
    return _grid_join(
        left,
        right,
        keys,
        how,
        _grid_dimensions(hot_keys, keys, columns),
        shuffle_partitions(left.sparkSession),
    )


def _grid_cell_count(hot_keys: DataFrame) -> Column:
    spark = hot_keys.sparkSession
    num_tasks = least(
        col("load") / rows_per_task(spark), lit(shuffle_partitions(spark))
    )
    return ceil(num_tasks * CELLS_PER_TASK)


def _grid_dimensions(
    hot_keys: DataFrame, keys: Sequence[str], columns: Column
) -> DataFrame:
    grid_rows = ceil(_grid_cell_count(hot_keys) / columns)
    return hot_keys.select(
        *keys,
        grid_rows.cast("int").alias("_lines"),
        columns.cast("int").alias("_columns"),
    )


def _grid_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    grids: DataFrame,
    num_partitions: int | None = None,
) -> DataFrame:
    """Join on `keys` salted by grid cell. `grids` has at most `MAX_HOT_KEYS` rows; other keys use a single cell."""
    # Nulls inside a struct compare as equal, and the leading hash gives the join a numeric sort key.
    cell_keys = {
        "_hash": xxhash64(*keys, "_line", "_column"),
        "_cell": struct(*keys, "_line", "_column"),
    }

    def assign_cells(
        df: DataFrame, row_salt: Column, column_salt: Column, *extra_cols: str
    ) -> DataFrame:
        salted = null_safe_join(df, broadcast(grids), keys, "left").fillna(
            1, ["_lines", "_columns"]
        )
        salted = (
            salted.withColumn("_line", row_salt)
            .withColumn("_column", column_salt)
            .withColumns(cell_keys)
        )
        cells = salted.select(*cell_keys, *df.drop(*keys).columns, *extra_cols)
        return (
            cells.repartition(num_partitions, *cell_keys) if num_partitions else cells
        )

    left_cells = assign_cells(
        left,
        _deterministic_salt("_lines", left),
        _explode_salts("_columns"),
        "_columns",
    )
    right_cells = assign_cells(
        right, _explode_salts("_lines"), _deterministic_salt("_columns", right)
    )
    joined = left_cells.join(
        right_cells.withColumn("_found", lit(True)), list(cell_keys), how
    )
    if how == "left":
        # A key with multiple grid columns always has a match, so an empty cell must not produce an unmatched row.
        joined = joined.where(col("_found") | (col("_columns") == 1))
    left_columns = [f"_cell.{name}" if name in keys else name for name in left.columns]
    return joined.select(
        *left_columns, *(right.drop(*keys).columns if how in ("inner", "left") else ())
    )


def _deterministic_salt(salt_count_col: str, df: DataFrame) -> Column:
    """Return a per-row salt that is stable across task retries. Hashing the partition id spreads duplicate rows."""
    return pmod(F.hash(*df.columns, spark_partition_id()), col(salt_count_col))


def _explode_salts(salt_count_col: str) -> Column:
    return explode(sequence(lit(0), col(salt_count_col) - 1))
