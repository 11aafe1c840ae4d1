"""Build and parse XLSX files independently of the library, so reader and writer bugs cannot mask each other."""

import io
import zipfile
from xml.etree import ElementTree
from xml.sax.saxutils import escape

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)


def build_relationships_xml(*targets: tuple[str, str]) -> str:
    relationships = "".join(
        f'<Relationship Id="id{i}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for i, (rel_type, target) in enumerate(targets)
    )
    return f'<Relationships xmlns="{PACKAGE_RELATIONSHIPS_NS}">{relationships}</Relationships>'


def package(
    rows_xml: str,
    strings_xml: str = "",
    styles_xml: str = "",
    settings_xml: str = "",
    without: str = "",
) -> bytes:
    """Build a workbook with `rows_xml` in its first tab. A dummy sheet precedes it in the archive as sheet1.xml."""
    dummy_row = '<row r="1"><c r="A1"><v>999</v></c></row>'
    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{dummy_row}</sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{settings_xml}<sheets>'
            '<sheet name="Invoice" sheetId="2" r:id="id1"/><sheet name="Notes" sheetId="1" r:id="id0"/>'
            "</sheets></workbook>"
        ),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
            ("styles", "styles.xml"),
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{strings_xml}</sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{SPREADSHEET_NS}">{styles_xml}</styleSheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, xml in parts.items():
            if path != without:
                archive.writestr(zipfile.ZipInfo(path), xml, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def build_workbook(*rows: list) -> bytes:
    """Build a workbook from rows of strings and numbers, omitting cells whose value is None."""

    def build_cell_xml(address: str, value) -> str:
        if isinstance(value, str):
            text = escape(value, {"\r": "&#13;"})
            return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def build_row_xml(row_number: int, values: list) -> str:
        cells = "".join(
            build_cell_xml(f"{chr(ord('A') + column)}{row_number}", value)
            for column, value in enumerate(values)
        )
        return f'<row r="{row_number}">{cells}</row>'

    return package(
        "".join(
            build_row_xml(row_number, values)
            for row_number, values in enumerate(rows, start=1)
        )
    )


def read_report_rows(content: bytes) -> list[tuple]:
    """Validate a report workbook's sheet names and headers, then return its data rows, including blank ones."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def iter_elements(part: str, tag: str):
        return ElementTree.fromstring(archive.read(part)).iter(
            f"{{{SPREADSHEET_NS}}}{tag}"
        )

    def parse_row(row) -> list:
        cells = {
            cell.get("r")[0]: (str if cell.get("t") else float)(
                "".join(cell.itertext())
            )
            for cell in row
        }
        return [cells.get(letter) for letter in "ABCD"]

    sheet_names = [
        sheet.get("name") for sheet in iter_elements("xl/workbook.xml", "sheet")
    ]
    assert sheet_names == ["Matched Accounts", "XLSX Only Accounts"]
    matched, invoice_only = (
        list(map(parse_row, iter_elements(f"xl/worksheets/sheet{i}.xml", "row")))
        for i in (1, 2)
    )
    assert matched[0] == [
        "Account Name",
        "CCD Quantity",
        "Total Quantity",
        "Difference",
    ]
    assert invoice_only[0] == ["Account Name", "TOTAL CCD Value", None, None]
    return [("matched", *row, None) for row in matched[1:]] + [
        ("invoice_only", name, None, None, None, units)
        for name, units, _, _ in invoice_only[1:]
    ]
