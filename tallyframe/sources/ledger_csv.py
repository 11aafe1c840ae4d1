"""Read uploaded ledger CSV files, each with its own header. See `large_csv` for files too large for one task."""

import csv
import io
import re
import sys
from collections.abc import Iterable, Iterator
from itertools import chain, islice

from pyspark.sql import DataFrame

from tallyframe.errors import UnreadableFileError
from tallyframe.sources.blocks import Grid, decode_files

# Maximum number of records buffered during validation. Longer files are parsed again to bound memory usage.
MAX_BUFFERED_RECORDS = 100_000


def decode_ledgers(files_df: DataFrame) -> DataFrame:
    """Decode the `content` of uploaded CSV files into blocks of rows; see `decode_files`.

    Spark's CSV reader cannot do this: it reads paths rather than a binary column, expects the same header in
    all files, and cannot report which file is malformed.
    """
    return decode_files(files_df, read_records)


def decode_ledger_headers(files_df: DataFrame) -> DataFrame:
    """Like `decode_ledgers`, but return one block per file, with the header and row count but no data rows."""
    return decode_files(
        files_df, lambda content: read_records(content)._replace(rows=())
    )


def read_records(content: bytes) -> Grid:
    """Parse the records of a CSV file. The whole file is validated first, so a malformed file yields no rows."""
    buffer, record_count, record = [], 0, None
    try:
        for record in _parse(content):
            if record:
                record_count += 1
                if record_count <= MAX_BUFFERED_RECORDS:
                    buffer.append(record)
                if len(record) > len(buffer[0]):
                    raise UnreadableFileError(
                        f"record {record_count} has {len(record)} fields, but the header has {len(buffer[0])}"
                    )
    except UnicodeDecodeError as error:
        raise UnreadableFileError("the text is not UTF-8") from error
    if record:
        raise UnreadableFileError("the file ends inside quotes")
    if not buffer:
        raise UnreadableFileError("the file has no record")
    return Grid(
        buffer[0],
        record_count - 1,
        islice(
            buffer if record_count == len(buffer) else filter(None, _parse(content)),
            1,
            None,
        ),
    )


def reread_records(content: bytes) -> Grid:
    """Leniently parse a file rejected by `read_records` or the comparison, keeping records with extra fields.

    Falls back to Latin-1 if the text is not UTF-8. The delimiter is a semicolon if the first line has one and no comma.
    A final record with an unterminated quote is returned with no fields.
    """
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        text = content.decode("latin-1")
    first_line = re.match(r"[\r\n]*(.*)", text)[1]
    delimiter = ";" if ";" in first_line and "," not in first_line else ","
    *complete_records, unterminated_record = parse_lines(
        io.StringIO(text, newline=""), delimiter
    )
    if not any(complete_records):
        raise UnreadableFileError("the file has no complete record")
    header, *records = filter(None, complete_records)
    records += [[]] if unterminated_record else []
    return Grid(header, len(records), records)


def parse_lines(lines: Iterable[str], delimiter: str = ",") -> Iterator[list[str]]:
    """Parse `lines` as CSV, yielding an empty record for each blank line.

    A final empty record is appended as a sentinel, unless the input ends inside quotes.
    """
    csv.field_size_limit(sys.maxsize)
    return csv.reader(chain(lines, ["\n"]), delimiter=delimiter)


def _parse(content: bytes) -> Iterator[list[str]]:
    return parse_lines(
        io.TextIOWrapper(io.BytesIO(content), encoding="utf-8-sig", newline="")
    )
