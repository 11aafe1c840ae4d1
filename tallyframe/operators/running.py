"""Skew-resistant running aggregates that avoid processing all rows of a hot key in a single task.

Non-hot keys use a regular window. Rows of hot keys are range-partitioned into ordered slices; each slice is
aggregated in its own window and then combined with the aggregate of all preceding slices.

Partition counts are derived from row counts. Adaptive query execution sizes partitions by compressed bytes, which
can assign millions of rows to one task, where they are held uncompressed once per sort order.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    lead,
    lit,
    spark_partition_id,
)

from tallyframe.operators.hot_keys import find_hot_keys, fits_one_task
from tallyframe.operators.joins import null_safe_join
from tallyframe.session import rows_per_task, shuffle_partitions
from tallyframe.storage.workspace import materialize

# Slices are hash-partitioned across tasks, so several small slices per task balance the load.
SLICES_PER_TASK = 4


class RunningAggregate(NamedTuple):
    """An `aggregate` over `value`, with a `combine` function that merges the results of two adjacent row ranges."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define a cumulative sum of `value`, which is null until the first non-null value."""
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def running_last(value: Column) -> RunningAggregate:
    """Define a forward fill that returns the last non-null `value`."""
    return RunningAggregate(
        value,
        partial(last, ignorenulls=True),
        lambda left, right: coalesce(right, left),
    )


class OrderedScan(NamedTuple):
    """An ordered pass over each key's rows that adds `columns`. The `order` must have no ties within a key."""

    order: Sequence[Column | str]
    columns: Mapping[str, RunningAggregate]
    include_current: bool = True

    def window(self, *keys: str) -> WindowSpec:
        frame_end = Window.currentRow if self.include_current else -1
        return (
            Window.partitionBy(*keys)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    *scans: OrderedScan,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Add the running aggregates in `scans` to `rows`, per key. A scan may reference columns from earlier scans.

    If `rows` is expensive to compute, pass a DataFrame with the same keys as `skewed_like` to sample it for hot
    keys instead.
    """
    if fits_one_task(skewed_like or rows):
        return _scan_whole_keys(rows, keys, scans)
    hot_keys = find_hot_keys(skewed_like or rows, keys)
    if hot_keys is None:
        return _scan_whole_keys(
            rows.repartition(_compute_partition_count(rows), *keys), keys, scans
        )
    if skewed_like:
        rows = materialize(rows)
    num_slices = math.ceil(
        hot_keys.agg(F.sum("load")).first()[0]
        / rows_per_task(rows.sparkSession)
        * SLICES_PER_TASK
    )
    # Safe to broadcast: there are at most `MAX_HOT_KEYS` rows.
    hot_keys = broadcast(hot_keys.select(*keys))
    hot_rows = null_safe_join(rows, hot_keys, keys, "left_semi")
    for scan in scans:
        hot_rows = _scan_in_slices(hot_rows, keys, scan, num_slices)
    other_rows = null_safe_join(rows, hot_keys, keys, "left_anti").repartition(
        _compute_partition_count(rows), *keys
    )
    return _scan_whole_keys(other_rows, keys, scans).unionByName(hot_rows)


def _compute_partition_count(rows: DataFrame) -> int:
    spark = rows.sparkSession
    return max(
        math.ceil(rows.count() / rows_per_task(spark)), shuffle_partitions(spark)
    )


def _scan_whole_keys(
    rows: DataFrame, keys: Sequence[str], scans: Sequence[OrderedScan]
) -> DataFrame:
    for scan in scans:
        window = scan.window(*keys)
        rows = rows.withColumns(
            {
                name: spec.aggregate(spec.value).over(window)
                for name, spec in scan.columns.items()
            }
        )
    return rows


def _scan_in_slices(
    rows: DataFrame, keys: Sequence[str], scan: OrderedScan, num_slices: int
) -> DataFrame:
    slice_keys = [*keys, "_slice"]
    aggregates = scan.columns.items()
    range_partitioned = rows.repartitionByRange(
        num_slices, *keys, *scan.order
    ).withColumn("_slice", spark_partition_id())
    is_last_in_slice = lead(lit(False), 1, True).over(
        Window.partitionBy(*slice_keys).orderBy(*scan.order)
    )
    flagged = range_partitioned.repartition(num_slices, *slice_keys).withColumn(
        "_ends_slice", is_last_in_slice
    )
    # Range boundaries are sampled, so materialize to ensure both downstream branches see the same slices.
    slice_results = materialize(_scan_whole_keys(flagged, slice_keys, [scan]))

    def aggregate_preceding_slices(name: str, spec: RunningAggregate) -> Column:
        subtotal = (
            col(name) if scan.include_current else spec.combine(col(name), spec.value)
        )
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return spec.aggregate(subtotal).over(preceding_window).alias(f"_carried_{name}")

    carryovers = slice_results.where("_ends_slice").select(
        *slice_keys,
        *(aggregate_preceding_slices(name, spec) for name, spec in aggregates),
    )
    # Safe to broadcast: `carryovers` has at most one row per hot key plus one per slice.
    joined = null_safe_join(slice_results, broadcast(carryovers), slice_keys)
    return joined.select(
        *rows.columns,
        *(
            spec.combine(col(f"_carried_{name}"), col(name)).alias(name)
            for name, spec in aggregates
        ),
    )
