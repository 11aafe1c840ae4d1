"""Final stages of passage deduplication: resolve duplicates across buckets and merge overlapping spans."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    rank,
    sort_array,
    struct,
    zip_with,
)

from tallyframe.llm.corpus import KEY, key_columns, text_or_empty
from tallyframe.storage.workspace import materialize

# Each row is a document span. If `undecided` is null, the span is a confirmed duplicate. Otherwise `undecided`
# holds its text, and it is a duplicate only if another bucket has an earlier occurrence of that text.
FINDINGS_SCHEMA = "place long, variant long, start int, end int, undecided binary"


def build_findings_batch(
    source: pa.Table,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    undecided: pa.Array | None = None,
) -> pa.RecordBatch:
    """Build a `FINDINGS_SCHEMA` batch, taking the document keys from the given `rows` of `source`."""
    columns = {name: source[name].to_numpy()[rows] for name in KEY}
    columns |= {"start": starts.astype(np.int32), "end": ends.astype(np.int32)}
    return pa.record_batch(
        columns | {"undecided": undecided or pa.nulls(len(rows), pa.binary())}
    )


def resolve_duplicate_spans(findings: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Merge `findings` into maximal duplicate spans and return their `starts` and `ends` per document `KEY`.

    Among undecided spans with the same text, those ranked first by `order_by` are not duplicates. Each bucket emits
    only its earliest span for a text, so the window partitions stay small even for very frequent texts.
    """
    findings = materialize(findings)
    undecided = findings.where(col("undecided").isNotNull())
    ranked = undecided.withColumn(
        "rank", rank().over(Window.partitionBy("undecided").orderBy(*order_by))
    )
    spans = findings.where(col("undecided").isNull()).unionByName(
        ranked.where(col("rank") > 1).drop("rank")
    )
    # Collect a set so that its size is bounded by the text length, however many duplicate rows there are.
    distinct_spans = collect_set(struct("start", "end"))
    endpoints = spans.groupBy(*KEY).agg(
        *(sort_array(distinct_spans[name]).alias(name) for name in ("start", "end"))
    )
    # With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
    starts = F.filter(
        "start", lambda start, i: coalesce(start > get("end", i - 1), lit(True))
    )
    ends = F.filter(
        "end", lambda end, i: coalesce(get("start", i + 1) > end, lit(True))
    )
    return endpoints.select(*KEY, starts.alias("starts"), ends.alias("ends"))


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Left-join `docs` to the `spans` from `resolve_duplicate_spans`.

    Returns `doc_id`, `text`, `starts`, `ends`, `removed` and `n_removed` for every row.
    """
    joined = docs.select("doc_id", text_or_empty(), *key_columns()).join(
        spans, KEY, "left"
    )
    empty_array = array().cast("array<int>")
    joined = joined.select(
        "doc_id",
        "text",
        *(coalesce(name, empty_array).alias(name) for name in ("starts", "ends"))
    )
    removed = arrays_zip(col("starts").alias("start"), col("ends").alias("end"))
    n_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return joined.withColumn("removed", removed).withColumn("n_removed", n_removed)


def retained_segments(
    length: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Apply `slice_fn(position, size)` to each retained segment of a `with_spans` row. Positions are 1-based."""
    starts = array_prepend("ends", 0)
    ends = array_append("starts", length)
    return zip_with(starts, ends, lambda start, end: slice_fn(start + 1, end - start))
