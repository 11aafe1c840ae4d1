"""Track which input a job's stored output covers, so that reruns process only new rows."""

import re
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from tallyframe.storage.filesystem import FileSystemClient
from tallyframe.storage.publishing import supersede

INCREMENT_MARKER_PATTERN = re.compile(
    r"(?P<number>\d+)_(?P<first>-?\d+)_(?P<last>-?\d+)_(?P<digest>.+)"
)


class Increment(NamedTuple):
    """A range of input rows by arrival time, from `first` to `last` inclusive, in epoch microseconds."""

    number: int
    first: int
    last: int

    def of(self, df: DataFrame, arrival_col: str = "received_at") -> DataFrame:
        return df.where(
            col(arrival_col).between(
                *(timestamp_micros(lit(ts)) for ts in (self.first, self.last))
            )
        )


def split_into_increments(
    state_dir: str,
    append_only: Sequence[DataFrame],
    fixed: Sequence[DataFrame] = (),
    arrival_col: str = "received_at",
) -> list[Increment]:
    """Split the `append_only` tables into the increments recorded in `state_dir`, plus one for any new rows.

    Jobs name their batches after the increments, so they can skip completed batches and resume interrupted runs.
    Each run records a checksum of its input in `state_dir`. If previously seen rows or a `fixed` table have changed,
    the stored state is invalid: `state_dir` is moved to `_superseded` and all rows are treated as new.
    """
    fs = FileSystemClient(append_only[0].sparkSession, state_dir)
    markers = [
        INCREMENT_MARKER_PATTERN.fullmatch(name)
        for name in fs.children(f"{state_dir}/_intake")
    ]
    increments = [
        Increment(*map(int, marker.group(*Increment._fields))) for marker in markers
    ]

    arrival_ts = col("instant")
    is_new = arrival_ts > increments[-1].last if increments else arrival_ts.isNotNull()
    arrival_exprs = [unix_micros(arrival_col)] * len(append_only) + [
        lit(None).cast("bigint")
    ] * len(fixed)
    hashed_dfs = (
        df.select(
            arrival_expr.alias("instant"), _row_hash(df, table_index).alias("hash")
        )
        for table_index, (df, arrival_expr) in enumerate(
            zip([*append_only, *fixed], arrival_exprs)
        )
    )
    bounds = F.min(arrival_ts), F.min(when(is_new, arrival_ts)), F.max(arrival_ts)
    checksums = _checksum(~is_new.eqNullSafe(True)), _checksum(lit(True))
    first, first_new, last, old_checksum, checksum = (
        reduce(DataFrame.union, hashed_dfs).agg(*bounds, *checksums).first()
    )

    if markers and markers[-1]["digest"] != old_checksum:
        supersede(fs, state_dir)
        increments, first_new = [], first
    if first_new is not None or not increments:
        increments.append(Increment(len(increments), first_new or 0, last or 0))
        fs.create(
            "{}/_intake/{:08d}_{}_{}_{}".format(state_dir, *increments[-1], checksum)
        )
    return increments


def _row_hash(df: DataFrame, table_index: int) -> Column:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return xxhash64(lit(table_index), *df.columns, *map(isnull, df.columns))


def _checksum(condition: Column) -> Column:
    """Aggregate the rows matching `condition`, including duplicates, into an order-independent checksum string."""
    return concat_ws(
        "_",
        count_if(condition),
        F.sum(when(condition, col("hash").cast("decimal(28, 0)"))),
    )
