"""Naive reference implementation of ledger-invoice reconciliation, independent of Spark and the library code."""

import io
import re
import zipfile
from datetime import datetime, timedelta
from string import ascii_uppercase
from typing import NamedTuple
from xml.dom import minidom

# Cell values that are treated as null.
NULL_MARKERS = {
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
}
LAYOUTS = {
    "legacy": ["Ship To Dealer", "Shipped"],
    "summary": ["Ship To", "New Unit"],
    "customer": ["Ship to Customer Name", "New Unit"],
}
LEDGER_HEADERS = ["Account Name", "CCD Quantity"]
COLUMN_LETTERS = [
    first + second for first in ["", *ascii_uppercase] for second in ascii_uppercase
]


class ParsedFile(NamedTuple):
    """The result of parsing a file: its error code, if any, and its (name, raw quantity) rows."""

    fault: str | None
    rows: list[tuple] = []
    layout: str | None = None
    missing: list[str] = []


def number(text: str | None) -> float | None:
    if (
        text is None
        or not re.fullmatch(r"\s*[-+.\w]+\s*", text, re.ASCII)
        or "_" in text
        or "nan" in text.lower()
    ):
        return None
    try:
        return float(text)
    except ValueError:
        return None


def csv_records(content: bytes) -> list[list[str]] | None:
    try:
        text = content.decode().removeprefix("\ufeff")
    except UnicodeDecodeError:
        return None
    field_pattern = re.compile(r'(?:"((?:[^"]|"")*+)"|(?!")([^,\r\n]*))(,|\r?\n)')
    text = text + "\n"
    records = []
    record = []
    position = 0
    while position < len(text):
        if not (match := field_pattern.match(text, position)):
            return None
        record.append(match[2] if match[1] is None else match[1].replace('""', '"'))
        if match[3] != ",":
            records += [record] if len(record) > 1 or match[2] != "" else []
            record = []
        position = match.end()
    return records if records and max(map(len, records)) == len(records[0]) else None


def sheet_grid(content: bytes) -> list[list[str | None]] | None:
    """Read the first worksheet as a dense grid, converting null markers below the header row to None."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None

    def read_elements(part: str, tag: str) -> list:
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def extract_text(node, tag: str) -> str:
        return "".join(
            child.data
            for item in node.getElementsByTagName(tag)
            for child in item.childNodes
        )

    relationships = read_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target").removeprefix("/xl/")
        for rel in relationships
    }
    first_sheet_path = targets[
        read_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    ]
    shared_strings = [
        extract_text(item, "t") for item in read_elements("xl/sharedStrings.xml", "si")
    ]
    number_formats = read_elements("xl/styles.xml", "numFmt")
    date_format_ids = [
        "14",
        *(
            item.getAttribute("numFmtId")
            for item in number_formats
            if "yy" in item.getAttribute("formatCode")
        ),
    ]
    styles = [
        style
        for group in read_elements("xl/styles.xml", "cellXfs")
        for style in group.childNodes
    ]

    values = {}
    for cell in read_elements(f"xl/{first_sheet_path}", "c"):
        cell_type = cell.getAttribute("t")
        style_index = cell.getAttribute("s")
        text = extract_text(cell, "v") + extract_text(cell, "t")
        if text and cell_type == "s":
            text = shared_strings[int(text)]
        elif (
            text
            and not cell_type
            and style_index
            and styles[int(style_index)].getAttribute("numFmtId") in date_format_ids
        ):
            text = (datetime(1899, 12, 30) + timedelta(days=float(text))).isoformat()
        elif text and not cell_type:
            text = repr(float(text)).removesuffix(".0")
        letters, digits = re.fullmatch(r"(\D+)(\d+)", cell.getAttribute("r")).groups()
        row, column = int(digits) - 1, COLUMN_LETTERS.index(letters)
        if text:
            values[row, column] = (
                None if cell_type == "e" or (row and text in NULL_MARKERS) else text
            )
    height, width = (
        max((position[axis] + 1 for position in values), default=0) for axis in (0, 1)
    )
    return [
        [values.get((row, column)) for column in range(width)] for row in range(height)
    ]


def _select_columns(
    headers: list[str], selected_headers: list[str], rows: list[list]
) -> list[tuple]:
    padded_rows = [row + [None] * len(headers) for row in rows]
    cells = [
        [row[headers.index(header)] for header in selected_headers]
        for row in padded_rows
    ]
    return [
        tuple(None if cell in NULL_MARKERS else cell for cell in pair) for pair in cells
    ]


def _check_quantities(rows: list[tuple]) -> str | None:
    return (
        "bad_quantity"
        if any(text is not None and number(text) is None for _, text in rows)
        else None
    )


def read_ledger(content: bytes) -> ParsedFile:
    if (records := csv_records(content)) is None:
        return ParsedFile("unreadable")
    if missing_headers := [
        header for header in LEDGER_HEADERS if header not in records[0]
    ]:
        return ParsedFile("missing_columns", missing=missing_headers)
    rows = _select_columns(records[0], LEDGER_HEADERS, records[1:])
    return ParsedFile(_check_quantities(rows), rows)


def read_invoice(content: bytes) -> ParsedFile:
    if (grid := sheet_grid(content)) is None:
        return ParsedFile("unreadable")
    headers = [
        (header or "").replace("\n", " ").strip()
        for header in (grid[0] if grid else [])
    ]
    for layout, required_headers in LAYOUTS.items():
        if set(required_headers) <= set(headers):
            rows = _select_columns(headers, required_headers, grid[1:])
            return ParsedFile(
                _check_quantities(rows) if layout == "legacy" else None, rows, layout
            )
    return ParsedFile("unknown_layout")


def outcome(ledger: ParsedFile | None, invoice: ParsedFile | None) -> tuple:
    """Return the outcome, invoice layout and missing ledger columns for a comparison request."""
    if ledger is None or invoice is None:
        return "file_absent", None, None
    if ledger.fault == "unreadable":
        return "ledger_unreadable", None, None
    if invoice.layout is None:
        return (
            "invoice_unreadable" if invoice.fault == "unreadable" else "unknown_layout",
            None,
            None,
        )
    if ledger.missing:
        return "missing_ledger_columns", invoice.layout, ", ".join(ledger.missing)
    return ledger.fault or invoice.fault or "ok", invoice.layout, None


def invoice_rows(rows: list[tuple], layout: str) -> list[tuple]:
    if layout == "legacy":
        return [(name, number(text)) for name, text in rows]
    totals = {}
    for name, text in rows:
        totals[name] = totals.get(name, 0.0) + (number(text) or 0.0)
    return [(name, total) for name, total in totals.items() if name is not None]


def report_rows(ledger_rows: list[tuple], invoice_items: list[tuple]) -> list[tuple]:
    report = []
    for name, invoice_quantity in invoice_items:
        ledger_quantities = [
            number(text) for ledger_name, text in ledger_rows if ledger_name == name
        ]
        for ledger_quantity in ledger_quantities:
            difference = (
                None
                if None in (ledger_quantity, invoice_quantity)
                else ledger_quantity - invoice_quantity
            )
            report.append(
                ("matched", name, ledger_quantity, invoice_quantity, difference, None)
            )
        if not ledger_quantities:
            report.append(("invoice_only", name, None, None, None, invoice_quantity))
    return report


def report_rows_with_lineage(ledger: ParsedFile, invoice: ParsedFile) -> list[tuple]:
    """Return report rows in source file order as (kind, row number, name, ledger row, invoice rows)."""
    invoice_names = [name for name, _ in invoice.rows]
    invoice_items = [(name, [row]) for row, name in enumerate(invoice_names, 1)]
    if invoice.layout != "legacy":
        invoice_items = [
            (
                account_name,
                [
                    row
                    for row, name in enumerate(invoice_names, 1)
                    if name == account_name
                ],
            )
            for account_name in sorted({*invoice_names} - {None})
        ]
    ledger_names = [name for name, _ in ledger.rows]
    rows_by_kind = {
        "matched": [
            (name, row, rows)
            for row, ledger_name in enumerate(ledger_names, 1)
            for name, rows in invoice_items
            if name == ledger_name
        ],
        "invoice_only": [
            (name, None, rows)
            for name, rows in invoice_items
            if name not in ledger_names
        ],
    }
    return [
        (kind, row_number, *row)
        for kind, rows in rows_by_kind.items()
        for row_number, row in enumerate(rows, 1)
    ]


def find_best_matching_ledgers(
    ledgers: dict[int, tuple], workbooks: dict[int, tuple]
) -> list[tuple]:
    """Return each workbook's best ledger by Jaccard similarity. Both inputs map file ID to (upload time, account set)."""
    result = []
    for workbook_id, (workbook_time, workbook_accounts) in workbooks.items():
        candidates = [
            (
                -len(workbook_accounts & ledger_accounts)
                / len(workbook_accounts | ledger_accounts),
                abs(workbook_time - ledger_time),
                ledger_id,
                len(workbook_accounts & ledger_accounts),
            )
            for ledger_id, (ledger_time, ledger_accounts) in ledgers.items()
            if workbook_accounts & ledger_accounts
        ]
        negated_similarity, _, ledger_id, n_shared = min(
            candidates, default=(0.0, None, None, 0)
        )
        result.append(
            (
                workbook_id,
                ledger_id,
                len(workbook_accounts),
                n_shared,
                -negated_similarity,
            )
        )
    return result
