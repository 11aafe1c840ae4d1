"""Shared helpers for document tables: row keys, column passthrough and intermediate storage.

A document is a row with a `doc_id` and a `text`. Ids should be unique, but duplicates and nulls are handled:

- Rows with the same id and text are treated as one document, and all receive the same result.
- Rows with the same id and different texts are different documents.
- Null ids sort last, and null texts are treated as empty.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tallyframe.storage.publishing import write_table
from tallyframe.storage.workspace import scratch_folder, scratch_scope

KEY = ["place", "variant"]
MAX_SORT_KEY = 2**63 - 1

# Clean up shuffle files once a step's output is written, so the disk only holds them for one step at a time.
LOW_DISK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def key_columns() -> list[Column]:
    """Return the non-null `KEY` columns: `place`, a sort key derived from the id, and `variant`, a text hash."""
    sort_key = coalesce(col("doc_id").cast("long"), lit(MAX_SORT_KEY))
    return [sort_key.alias("place"), xxhash64(text_or_empty()).alias("variant")]


def sort_key_to_doc_id(sort_key: Column) -> Column:
    """Convert `sort_key` back to its nullable `doc_id`."""
    return nullif(sort_key, lit(MAX_SORT_KEY))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `KEY` columns and `text`, replacing null texts with empty strings."""
    return docs.select(*key_columns(), text_or_empty())


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, which operators use to choose a bucket count."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def bounded_sample(rows: DataFrame, max_rows: int, population_size: int) -> DataFrame:
    """Sample up to `max_rows` of roughly `population_size` distinct rows, using the hash column `draw`."""
    # Downsample first so that the final limit does not have to merge `max_rows` rows from every partition.
    downsampled = rows.where(
        pmod(F.hash("draw"), lit(max(1, population_size // (4 * max_rows)))) == 0
    )
    return downsampled.distinct().orderBy("draw").limit(max_rows)


def wrap_rows(rows: DataFrame, *extra_columns: Column) -> DataFrame:
    """Pack each row into a `row` struct to avoid name collisions between input and internal columns."""
    return rows.select(struct("*").alias("row"), *extra_columns)


def unwrap_rows(rows: DataFrame, **result_columns: Column) -> DataFrame:
    """Unpack the `row` struct. Each of `result_columns` replaces the column of the same name or is appended."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(
            columns
            | {name: value.alias(name) for name, value in result_columns.items()}
        ).values()
    )


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes a single final result, and delete the block's intermediate tables on exit."""
    result_path = f"{scratch_folder(spark)}/rows"
    with _temporary_conf(spark, LOW_DISK_CONF), scratch_scope():
        yield lambda result: write_table(result, result_path)


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the `settings` that are not already set on the session."""
    overrides = {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in overrides:
            spark.conf.unset(name)
