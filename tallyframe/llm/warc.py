"""Split WARC files (ISO 28500) into records. Handles uncompressed, per-record gzipped and corrupt files."""

import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr
from pyspark.sql.pandas.types import from_arrow_schema

from tallyframe.storage.filesystem import FileSystemClient

RECORD_START = re.compile(rb"WARC/\d\.\d+\r\n|\x1f\x8b\x08")
HEADER_FIELD = re.compile(rb"\r\n([A-Za-z-]+):[ \t]*([^\r\n]*)")
BLANK_LINE = b"\r\n\r\n"
MAX_HEADER_BYTES = 64 * 1024
GZIP_CHUNK_BYTES = 8 * 1024
RECORDS_PER_BATCH = 10_000
RECORDS_SCHEMA = pa.schema(
    {
        "replica": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_id": pa.string(),
        "url": pa.string(),
        "digest": pa.string(),
    }
)


def read_replicas(spark: SparkSession, replica_dirs: Mapping[str, str]) -> DataFrame:
    """Read the WARC files under each replica's directory as `replica`, `archive` (relative path) and `content`.

    Each file is read in full by one task, so it must be under 2 GB. Spark skips zero-byte files.
    """

    def read_replica(replica: str, directory: str) -> DataFrame:
        files = spark.read.load(
            directory,
            "binaryFile",
            recursiveFileLookup=True,
            pathGlobFilter="*.{warc,warc.gz}",
        )
        relative_path = substr(
            "path", lit(len(FileSystemClient(spark, directory).absolute(directory)) + 2)
        )
        return files.select(
            lit(replica).alias("replica"), relative_path.alias("archive"), "content"
        )

    return reduce(
        DataFrame.union,
        (
            read_replica(replica, directory)
            for replica, directory in replica_dirs.items()
        ),
    )


def hash_records(files: DataFrame) -> DataFrame:
    """Return one row per WARC record with its location, ID, URL and the SHA-256 `digest` of its bytes.

    Every byte belongs to exactly one row: a byte range that is not a valid record produces a row with a null ID and
    URL, as does an empty file. Files with null `content` produce no rows.
    """
    non_null_files = files.select("replica", "archive", "content").where(
        col("content").isNotNull()
    )
    return non_null_files.mapInArrow(_hash_files, from_arrow_schema(RECORDS_SCHEMA))


def _hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    files = (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )
    for rows in batched(
        (row for file in files for row in _hash_file(*file)), RECORDS_PER_BATCH
    ):
        yield pa.record_batch(list(map(list, zip(*rows))), schema=RECORDS_SCHEMA)


def _hash_file(replica: str, archive: str, content: bytes) -> Iterator[tuple]:
    for start, end, fields in _iter_segments(content):
        header_values = (
            fields.get(name, b"") for name in (b"warc-record-id", b"warc-target-uri")
        )
        record_id, url = (
            value.decode(errors="replace") or None for value in header_values
        )
        digest = hashlib.sha256(memoryview(content)[start:end]).hexdigest()
        yield replica, archive, start, end - start, record_id, url, digest


def _iter_segments(content: bytes) -> Iterator[tuple[int, int, dict[bytes, bytes]]]:
    """Yield the start, end and header fields of each record or corrupt range, resuming at the next valid record."""
    last_end = position = 0
    while match := RECORD_START.search(content, position):
        start = match.start()
        record = (
            _parse_plain_record(content, start)
            if match[0].startswith(b"WARC")
            else _parse_gzip_record(content, start)
        )
        if record is None:
            position = start + 1
            continue
        if start > last_end:
            yield last_end, start, {}
        yield start, *record
        last_end = position = record[0]
    if last_end < len(content) or not content:
        yield last_end, len(content), {}


def _fields(header: bytes) -> dict[bytes, bytes]:
    return {name.lower(): value.strip() for name, value in HEADER_FIELD.findall(header)}


def _parse_plain_record(
    content: bytes, start: int
) -> tuple[int, dict[bytes, bytes]] | None:
    header_end = content.find(BLANK_LINE, start, start + MAX_HEADER_BYTES)
    fields = _fields(content[start : max(header_end, start)])
    if not re.fullmatch(rb"\d{1,12}", length := fields.get(b"content-length", b"")):
        return None
    body_end = header_end + len(BLANK_LINE) + int(length)
    return (
        (body_end + len(BLANK_LINE), fields)
        if content.startswith(BLANK_LINE, body_end)
        else None
    )


def _parse_gzip_record(
    content: bytes, start: int
) -> tuple[int, dict[bytes, bytes]] | None:
    """Decompress a gzip member in chunks, keeping only the WARC header so memory stays bounded for any record size."""
    decompressor = zlib.decompressobj(wbits=31)
    header = b""
    for position in range(start, len(content), GZIP_CHUNK_BYTES):
        chunk = content[position : position + GZIP_CHUNK_BYTES]
        try:
            header += decompressor.decompress(chunk)[: MAX_HEADER_BYTES - len(header)]
        except zlib.error:
            return None
        if decompressor.eof:
            return position + len(chunk) - len(decompressor.unused_data), _fields(
                header.partition(BLANK_LINE)[0]
            )
    return None
