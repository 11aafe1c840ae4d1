"""Read worksheet cell values as strings from XLSX files (ECMA-376)."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame

from tallyframe.errors import UnreadableFileError
from tallyframe.sources.blocks import Grid, decode_files

# IDs of the built-in date and time number formats.
DATE_FORMAT_IDS = {*range(14, 23), 45, 46, 47}
# Parts of a format code whose letters are not date fields: quoted, escaped or padded text, and brackets.
FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')
ESCAPED_CHARACTER = re.compile(r"_x((?![dD][89a-fA-F])[0-9a-fA-F]{4})_")

# Exceptions raised by the zip, deflate and XML readers for corrupt, encrypted or non-XLSX content.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384
CHUNK_BYTES = 32 * 1024


def decode_workbooks(files_df: DataFrame) -> DataFrame:
    """Decode the first sheet in tab order into blocks of rows; see `decode_files`."""
    return decode_files(files_df, read_sheet)


def read_sheet(content: bytes, sheet_name: str | None = None) -> Grid:
    """Read the cells from A1 to the last non-empty row and column, padding the header to the full width."""
    with _open_workbook(content) as workbook:
        return workbook.grid(sheet_name)


def read_all_sheets(content: bytes) -> Grid:
    """Read the data rows of every sheet in tab order, prepending the sheet name to each row."""
    with _open_workbook(content) as workbook:
        grids = {name: workbook.grid(name) for name, _ in workbook.tabs}
    rows = ([name, *row] for name, grid in grids.items() for row in grid.rows)
    return Grid([], sum(grid.data_rows for grid in grids.values()), rows)


@contextmanager
def _open_workbook(content: bytes) -> Iterator["_Workbook"]:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as package:
            yield _Workbook(package)
    except CORRUPT_FILE_ERRORS as error:
        raise UnreadableFileError(f"not a complete XLSX workbook ({error})") from error


class _Workbook:
    def __init__(self, package: zipfile.ZipFile):
        self.package = package
        workbook_path = {rel_type: path for _, rel_type, path in self._links("")}[
            "officeDocument"
        ]
        relationships = list(self._links(workbook_path))
        parts = {rel_type: path for _, rel_type, path in relationships}
        worksheets = {
            rel_id: path
            for rel_id, rel_type, path in relationships
            if rel_type == "worksheet"
        }

        workbook = ElementTree.fromstring(package.read(workbook_path))
        self.tags = {
            name: workbook.tag.removesuffix("workbook") + name
            for name in ("is", "r", "t", "v")
        }
        self.tabs = [
            (sheet.get("name"), worksheets[rel_id])
            for sheet in workbook.iterfind("{*}sheets/{*}sheet")
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id") and rel_id in worksheets
        ]
        uses_1904_epoch = any(
            item.get("date1904") in ("1", "true")
            for item in workbook.iterfind("{*}workbookPr")
        )
        self.epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        self.date_styles = (
            self._date_styles(parts["styles"]) if "styles" in parts else set()
        )
        self.strings = []
        if "sharedStrings" in parts:
            self.strings = [
                self._joined_runs(item)
                for item in self._stream(parts["sharedStrings"], "{*}sst")
            ]

    def grid(self, sheet_name: str | None) -> Grid:
        path = self.tabs[0][1] if sheet_name is None else dict(self.tabs)[sheet_name]
        rows, row_index, last_row, width = {}, -1, 0, 0
        column_index_cache = {}
        for row in self._stream(path, "*/{*}sheetData"):
            row_index = int(row.get("r", row_index + 2)) - 1
            if not 0 <= row_index < MAX_ROWS:
                raise ValueError(f"row {row_index + 1} lies outside the sheet")
            cells, column_index = [], -1
            for cell in row:
                if letters := cell.get("r", "").rstrip("0123456789"):
                    if letters not in column_index_cache:
                        column_index_cache[letters] = _column_index(letters)
                    column_index = column_index_cache[letters]
                else:
                    column_index += 1
                if (text := self._text(cell)) is None:
                    continue
                cells += [None] * (column_index + 1 - len(cells))
                cells[column_index] = None if cell.get("t") == "e" else text
                if text and (row_index > last_row or column_index >= width):
                    last_row, width = max(last_row, row_index), max(
                        width, column_index + 1
                    )
            if cells:
                rows[row_index] = cells
        header = (rows.get(0, []) + [None] * width)[:width]
        return Grid(
            header, last_row, (rows.get(index, []) for index in range(1, last_row + 1))
        )

    def _text(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            inline_string = cell.find(self.tags["is"])
            return None if inline_string is None else self._joined_runs(inline_string)
        raw_value = cell.findtext(self.tags["v"])
        if not raw_value:
            return None
        if cell_type == "s":
            return self.strings[int(raw_value)]
        if cell_type == "n":
            is_date = cell.get("s", "0") in self.date_styles
            return (
                _format_date(raw_value, self.epoch)
                if is_date
                else _format_number(raw_value)
            )
        if cell_type == "b":
            return "1" if raw_value in ("1", "true") else "0"
        return _unescape(raw_value)

    def _joined_runs(self, element: Element) -> str:
        """Return the text of a plain or rich-text string, excluding phonetic hints."""
        text = element.findtext(self.tags["t"], "")
        for run in element.findall(self.tags["r"]):
            text += run.findtext(self.tags["t"], "")
        return _unescape(text)

    def _links(self, part: str) -> Iterator[tuple[str, str, str]]:
        """Yield the ID, type and target path of each relationship of `part`."""
        directory, name = posixpath.split(part)
        for rel in ElementTree.fromstring(
            self.package.read(posixpath.join(directory, "_rels", f"{name}.rels"))
        ):
            path = posixpath.normpath(
                posixpath.join(directory, rel.attrib["Target"])
            ).lstrip("/")
            yield rel.attrib["Id"], rel.attrib["Type"].rpartition("/")[2], path

    def _stream(self, part: str, parent_path: str) -> Iterator[Element]:
        """Yield the children of `parent_path`, parsing incrementally because `part` may not fit in memory."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        with self.package.open(part) as stream:
            while chunk := stream.read(CHUNK_BYTES):
                parser.feed(chunk)
                for parent in document.findall(parent_path):
                    # The last child may not be fully parsed yet.
                    yield from parent[:-1]
                    del parent[:-1]
        parser.close()
        yield from document.findall(f"{parent_path}/*")

    def _date_styles(self, part: str) -> set[str]:
        styles = ElementTree.fromstring(self.package.read(part))
        is_date = dict.fromkeys(DATE_FORMAT_IDS, True)
        for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
            format_code = FORMAT_LITERALS.sub(
                "", custom_format.attrib["formatCode"]
            ).split(";")[0]
            is_date[int(custom_format.attrib["numFmtId"])] = bool(
                re.search("[dmyhs]", format_code, re.IGNORECASE)
            )
        cell_formats = styles.iterfind("{*}cellXfs/{*}xf")
        return {
            str(index)
            for index, style in enumerate(cell_formats)
            if is_date.get(int(style.get("numFmtId", 0)))
        }


def _unescape(text: str) -> str:
    return (
        ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _column_index(letters: str) -> int:
    number = 0
    for letter in letters.upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 0 < number <= MAX_COLUMNS:
        raise ValueError(f"column {letters} lies outside the sheet")
    return number - 1


def _format_number(raw_value: str) -> str:
    if raw_value.isdigit():
        return str(int(raw_value))
    number = float(raw_value)
    return (
        str(int(number)) if number.is_integer() else format(Decimal(repr(number)), "f")
    )


def _format_date(raw_value: str, epoch: datetime) -> str:
    days = float(raw_value)
    # Excel's 1900 date system incorrectly treats 1900 as a leap year.
    if epoch.year == 1899 and 0 < days < 60:
        days += 1
    try:
        return (epoch + timedelta(seconds=round(days * 86_400))).isoformat()
    except OverflowError:
        return _format_number(raw_value)
