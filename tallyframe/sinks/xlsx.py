"""XLSX (ECMA-376) writer. Spark expressions generate the row XML; Python only zips it into a package."""

import io
import zipfile
from collections.abc import Iterable, Sequence
from itertools import batched, chain
from string import ascii_uppercase
from xml.sax.saxutils import escape, quoteattr

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    format_string,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

from tallyframe.functions.quantities import is_finite

# Sheet name, headers, and data rows serialized by `row_xml`.
Sheet = tuple[str, Sequence[str], Iterable[str]]

# Namespaces and content types required by ECMA-376.
SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
CONTENT_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml.{}+xml"
RELATIONSHIPS_CONTENT_TYPE = "application/vnd.openxmlformats-package.relationships+xml"
XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'

# Style 0 is plain and style 1 is bold, for headers.
STYLES_XML = (
    f'<styleSheet xmlns="{SPREADSHEET_NS}"><fonts count="2"><font><sz val="11"/><name val="Calibri"/></font>'
    '<font><b/><sz val="11"/><name val="Calibri"/></font></fonts><fills count="2">'
    '<fill><patternFill patternType="none"/></fill><fill><patternFill patternType="gray125"/></fill></fills>'
    '<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>'
    '<cellXfs count="2"><xf/><xf fontId="1" applyFont="1"/></cellXfs>'
    '<cellStyles count="1"><cellStyle name="Normal" xfId="0" builtinId="0"/></cellStyles></styleSheet>'
)

XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
# Characters that are invalid in XML. They are written as escape sequences such as `_x001F_`.
INVALID_XML_CHAR_PATTERN = r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]"
ESCAPE_PREFIX_PATTERN = r"_(?=x\p{XDigit}{4})"


def row_xml(row_no: Column, name: Column, quantities: Sequence[Column]) -> Column:
    """Build the XML for one sheet row: `name` as text in column A, followed by `quantities` as numbers.

    Null and NaN cells are omitted, and infinity is written as the text `inf`.
    """
    row_ref = row_no.cast("string")
    contents = [_text_cell_xml(_escape_xml(name)), *map(_number_cell_xml, quantities)]
    cells = [
        _concat(f'<c r="{letter}', row_ref, '"', content)
        for letter, content in zip(ascii_uppercase, contents)
    ]
    return _concat('<row r="', row_ref, '">', concat_ws("", *cells), "</row>")


def _concat(*fragments: Column | str) -> Column:
    return concat(*map(lit, fragments))


def _text_cell_xml(text: Column) -> Column:
    # Inline strings are never evaluated, so a name that starts with `=` is not treated as a formula.
    return _concat(' t="inlineStr"><is><t xml:space="preserve">', text, "</t></is></c>")


def _number_cell_xml(value: Column) -> Column:
    infinity_text = when(value == float("inf"), "inf").when(
        value == float("-inf"), "-inf"
    )
    return when(
        is_finite(value), _concat("><v>", value.cast("string"), "</v></c>")
    ).otherwise(_text_cell_xml(infinity_text))


def _escape_xml(text: Column) -> Column:
    def escape_invalid_char(char: Column) -> Column:
        return when(
            char.rlike(INVALID_XML_CHAR_PATTERN),
            format_string("_x%04X_", F.ascii(char)),
        ).otherwise(char)

    escaped = regexp_replace(text, ESCAPE_PREFIX_PATTERN, "_x005F_")
    for char, entity in XML_ENTITIES.items():
        escaped = replace(escaped, lit(char), lit(entity))
    fully_escaped = array_join(
        transform(regexp_extract_all(escaped, lit("(?s)."), 0), escape_invalid_char), ""
    )
    return when(text.rlike(INVALID_XML_CHAR_PATTERN), fully_escaped).otherwise(escaped)


def encode_workbook(sheets: Iterable[Sheet]) -> bytes:
    """Serialize `sheets` to XLSX bytes. Rows are compressed incrementally, and the output is deterministic."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as package:
        sheet_names = []
        for name, headers, rows in sheets:
            sheet_names.append(name)
            open_tags, close_tags = (
                f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>',
                "</sheetData></worksheet>",
            )
            _add(
                package,
                f"xl/worksheets/sheet{len(sheet_names)}.xml",
                chain([open_tags, _header_row_xml(headers)], rows, [close_tags]),
            )
        for path, xml in _build_metadata_parts(sheet_names).items():
            _add(package, path, [xml])
    return buffer.getvalue()


def _add(package: zipfile.ZipFile, path: str, fragments: Iterable[str]) -> None:
    with package.open(path, "w") as part:
        for batch in batched(chain([XML_DECLARATION], fragments), 1024):
            part.write("".join(batch).encode())


def _header_row_xml(headers: Sequence[str]) -> str:
    cells = "".join(
        f'<c r="{letter}1" s="1" t="inlineStr"><is><t>{escape(header)}</t></is></c>'
        for letter, header in zip(ascii_uppercase, headers)
    )
    return f'<row r="1">{cells}</row>'


def _build_metadata_parts(sheet_names: Sequence[str]) -> dict[str, str]:
    """Return the content types, relationships, workbook and styles XML, keyed by package path."""
    parts = [
        ("worksheet", f"worksheets/sheet{index + 1}.xml")
        for index in range(len(sheet_names))
    ]
    parts.append(("styles", "styles.xml"))
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="rId{sheet_id}"/>'
        for sheet_id, name in enumerate(sheet_names, start=1)
    )
    overrides_xml = "".join(
        f'<Override PartName="/xl/{path}" ContentType="{CONTENT_TYPE.format(part_type)}"/>'
        for part_type, path in [("sheet.main", "workbook.xml"), *parts]
    )
    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{PACKAGE_NS}/content-types"><Default Extension="xml" ContentType="application/xml"/>'
            f'<Default Extension="rels" ContentType="{RELATIONSHIPS_CONTENT_TYPE}"/>{overrides_xml}</Types>'
        ),
        "_rels/.rels": _links([("officeDocument", "xl/workbook.xml")]),
        "xl/_rels/workbook.xml.rels": _links(parts),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/styles.xml": STYLES_XML,
    }


def _links(parts: Sequence[tuple[str, str]]) -> str:
    relationships_xml = "".join(
        f'<Relationship Id="rId{rel_id}" Type="{RELATIONSHIPS_NS}/{part_type}" Target="{path}"/>'
        for rel_id, (part_type, path) in enumerate(parts, start=1)
    )
    return f'<Relationships xmlns="{PACKAGE_NS}/relationships">{relationships_xml}</Relationships>'
