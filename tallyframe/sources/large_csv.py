"""Read ledger CSV files that are too large for one task, with the same lenient parsing as small uploads.

Spark's reader cannot split a file with multiline quoted fields, because a task cannot tell whether its chunk begins
inside quotes. The first pass therefore computes stats for each chunk under both assumptions. Combining the stats in
file order resolves each chunk's quote state and record offset. A second pass then reads the records (Ge et al.,
"Speculative Distributed CSV Data Parsing for Big Data Analytics", 2019).
"""

import codecs
import io
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, greatest, lit, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from tallyframe.errors import MissingColumnsError, UnreadableFileError, raised_by_tasks
from tallyframe.functions.cells import null_if_missing
from tallyframe.layouts import LEDGER_HEADERS, require_columns
from tallyframe.session import shuffle_partitions
from tallyframe.sources.blocks import ROWS_PER_BATCH
from tallyframe.sources.folders import list_files
from tallyframe.sources.ledger_csv import parse_lines
from tallyframe.storage.filesystem import get_executor_filesystem
from tallyframe.storage.workspace import materialize

CHUNK_BYTES = 64 * 1024**2
# In each array, index 0 assumes the chunk begins outside quotes, and index 1 assumes it begins inside.
CHUNK_STATS_SCHEMA = (
    "file_path string, start long, records array<long>, ends_quoted array<boolean>"
)
CHUNK_SCHEMA = "file_path string, start long, begins_quoted boolean, records_before long, records long"


def read_ledger_export(
    spark: SparkSession,
    *paths: str,
    optional_headers: Sequence[str] = (),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Read the data records of the CSV files at or under `paths`, with `file_path` and a 1-based `record_no`.

    `Account Name`, `CCD Quantity` and any `optional_headers` are read as strings from the first matching column in
    each file's header. Short records are padded, and missing cells are null. An `InputError` is raised eagerly if a
    file lacks a required column, is not UTF-8 or ends inside quotes. A record with more fields than its header
    fails the job that reads it.
    """
    num_partitions = shuffle_partitions(spark)
    headers = [*LEDGER_HEADERS, *optional_headers]
    start_offsets = sequence(
        lit(0), greatest(col("size") - 1, lit(0)), lit(chunk_bytes)
    )
    offsets_df = list_files(spark, *paths).select(
        "file_path", explode(start_offsets).alias("start")
    )
    stats_df = offsets_df.repartition(num_partitions, "file_path", "start").mapInArrow(
        partial(_compute_chunk_stats, chunk_bytes), CHUNK_STATS_SCHEMA
    )
    with raised_by_tasks(UnreadableFileError, MissingColumnsError):
        chunks_df = materialize(
            stats_df.groupBy("file_path").applyInArrow(_resolve_chunks, CHUNK_SCHEMA)
        )

    schema = pa.schema(
        {"file_path": pa.string(), "record_no": pa.int64()}
        | dict.fromkeys(headers, pa.string())
    )
    partitioned_df = chunks_df.where(col("records") > 0).repartition(
        num_partitions, "file_path", "start"
    )
    records_df = partitioned_df.mapInArrow(
        partial(_read_chunks, schema), from_arrow_schema(schema)
    )
    return records_df.withColumns(
        {header: null_if_missing(col(f"`{header}`")) for header in headers}
    )


def _read_lines(path: str, start: int, end: float = float("inf")) -> Iterator[str]:
    """Yield the lines of a file that begin in the byte range [`start`, `end`)."""
    fs, fs_path = get_executor_filesystem(path)
    with io.BufferedReader(fs.open_input_file(fs_path), 256 * 1024) as stream:
        offset = stream.seek(start - 1) + len(stream.readline()) if start else 0
        while offset < end and (line := stream.readline()):
            try:
                text = (line if offset else line.removeprefix(codecs.BOM_UTF8)).decode()
            except UnicodeDecodeError:
                raise UnreadableFileError(f"{path} is not UTF-8") from None
            offset += len(line)
            # A bare carriage return is also a line terminator.
            yield from (
                io.StringIO(text, newline="")
                if text.count("\r") > text.endswith("\r\n")
                else (text,)
            )


def _parse_records(lines: Iterator[str], begins_quoted: bool) -> Iterator[list[str]]:
    """`parse_lines`. If they begin inside quotes, the first record is the rest of one that began earlier."""
    return parse_lines(chain(['"\n'], lines) if begins_quoted else lines)


def _read_header(path: str) -> list[str]:
    if not (header := next(filter(None, parse_lines(_read_lines(path, 0))), None)):
        raise UnreadableFileError(f"{path} has no record")
    require_columns(f"ledger {path}", header, LEDGER_HEADERS)
    return header


def _compute_chunk_stats(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chain.from_iterable(batch.to_pylist() for batch in batches):
        stats = {"records": [], "ends_quoted": []}
        for begins_quoted in (False, True):
            record_count = 0
            lines = _read_lines(
                chunk["file_path"], chunk["start"], chunk["start"] + chunk_bytes
            )
            for last_record in _parse_records(lines, begins_quoted):
                record_count += bool(last_record)
            stats["records"].append(record_count - begins_quoted)
            stats["ends_quoted"].append(bool(last_record))
        yield pa.RecordBatch.from_pylist([chunk | stats])


def _resolve_chunks(surveys: pa.Table) -> pa.Table:
    """Resolve quote states and record offsets from one file's chunk stats, returning `CHUNK_SCHEMA` rows."""
    path = surveys["file_path"][0].as_py()
    chunks = []
    in_quotes = False
    records_before = 0
    for stats in surveys.sort_by("start").to_pylist():
        resolved = {
            "begins_quoted": in_quotes,
            "records_before": records_before,
            "records": stats["records"][in_quotes],
        }
        chunks.append({"file_path": path, "start": stats["start"], **resolved})
        in_quotes = stats["ends_quoted"][in_quotes]
        records_before = records_before + resolved["records"]
    if in_quotes:
        raise UnreadableFileError(f"{path} ends inside quotes")
    _read_header(path)
    return pa.Table.from_pylist(chunks)


def _read_chunks(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chain.from_iterable(batch.to_pylist() for batch in batches):
        for rows in batched(_read_chunk(schema.names[2:], **chunk), ROWS_PER_BATCH):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)


def _read_chunk(
    columns: Sequence[str],
    file_path: str,
    start: int,
    begins_quoted: bool,
    records_before: int,
    records: int,
) -> Iterator[tuple]:
    """Yield the data records that begin in a chunk. The last may extend past its end. The header is record 0."""
    header = _read_header(file_path)
    column_indices = [
        header.index(name) if name in header else len(header) for name in columns
    ]
    parsed_records = filter(
        None, _parse_records(_read_lines(file_path, start), begins_quoted)
    )
    for record_no, record in enumerate(
        islice(parsed_records, begins_quoted, begins_quoted + records), records_before
    ):
        if len(record) > len(header):
            message = f"record {record_no} has {len(record)} fields, but the header has {len(header)}"
            raise UnreadableFileError(f"{file_path}: {message}")
        if record_no:
            yield file_path, record_no, *[
                record[index] if index < len(record) else None
                for index in column_indices
            ]
