"""Decode files into blocks of text rows on the executors.

Python only extracts cell values from the raw bytes. Every block repeats its file's header, so Spark can resolve
columns, parse numbers and validate the file without joining rows to headers.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tallyframe.errors import UnreadableFileError

# Keep blocks small, because a scan of stored blocks loads thousands of them into memory at once.
ROWS_PER_BLOCK = 128
ROWS_PER_BATCH = 8192

BLOCK_SCHEMA = pa.schema(
    [
        ("error", pa.string()),
        ("header", pa.list_(pa.string())),
        ("data_rows", pa.int64()),
        ("first_row_no", pa.int64()),
        ("rows", pa.list_(pa.list_(pa.string()))),
    ]
)


class Grid(NamedTuple):
    """The decoded cells of one file. `data_rows` is the row count, and rows may be shorter than the header."""

    header: list[str | None]
    data_rows: int
    rows: Iterable[list[str | None]]


def decode_files(files_df: DataFrame, decode: Callable[[bytes], Grid]) -> DataFrame:
    """Replace each file's `content` with one or more blocks that follow `BLOCK_SCHEMA`.

    Every file produces a block with `first_row_no` 1, even if it has no data rows. An unreadable file produces
    only that block, with the reason in `error`.
    """
    passthrough_schema = files_df.drop("content").schema

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_indices, blocks, buffered_rows = [], [], 0
            for file_index, content in enumerate(batch.column("content")):
                for block in _iter_blocks(content.as_py() or b"", decode):
                    file_indices.append(file_index)
                    blocks.append(block)
                    buffered_rows += len(block["rows"])
                    if buffered_rows >= ROWS_PER_BATCH:
                        yield _to_arrow(batch, file_indices, blocks)
                        file_indices, blocks, buffered_rows = [], [], 0
            if blocks:
                yield _to_arrow(batch, file_indices, blocks)

    return files_df.mapInArrow(
        decode_batches,
        StructType(passthrough_schema.fields + from_arrow_schema(BLOCK_SCHEMA).fields),
    )


def first_blocks(blocks_df: DataFrame) -> DataFrame:
    """Return one row of metadata per file, without its data rows."""
    return blocks_df.where(col("first_row_no") == 1).drop("first_row_no", "rows")


def explode_rows(blocks_df: DataFrame) -> DataFrame:
    """Explode blocks into individual data rows, each with its `cells` and a 1-based `row_no`."""
    exploded_df = blocks_df.select(
        *blocks_df.drop("rows").columns, posexplode("rows").alias("offset", "cells")
    )
    return exploded_df.withColumn("row_no", col("first_row_no") + col("offset")).drop(
        "first_row_no", "offset"
    )


def _iter_blocks(content: bytes, decode: Callable[[bytes], Grid]) -> Iterator[dict]:
    try:
        grid = decode(content)
    except UnreadableFileError as error:
        yield {"error": str(error), "first_row_no": 1, "rows": []}
        return
    blocks = batched(grid.rows, ROWS_PER_BLOCK)
    for block_index, rows in enumerate(chain([next(blocks, ())], blocks)):
        first_row_no = 1 + block_index * ROWS_PER_BLOCK
        yield {
            "header": grid.header,
            "data_rows": grid.data_rows,
            "first_row_no": first_row_no,
            "rows": rows,
        }


def _to_arrow(
    file_batch: pa.RecordBatch, file_indices: list[int], blocks: list[dict]
) -> pa.RecordBatch:
    passthrough = file_batch.drop_columns("content").take(file_indices)
    decoded = pa.RecordBatch.from_pylist(blocks, schema=BLOCK_SCHEMA)
    return pa.record_batch(
        passthrough.columns + decoded.columns,
        names=passthrough.column_names + decoded.column_names,
    )
