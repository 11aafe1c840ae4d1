"""Tests for parsing CSV and XLSX bytes and writing XLSX. The corrupt files are synthetic."""

import io
import zipfile
from pathlib import Path

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyframe.errors import UnreadableFileError
from tallyframe.sinks.workbooks import write_workbooks
from tallyframe.sources.blocks import ROWS_PER_BATCH, ROWS_PER_BLOCK, explode_rows
from tallyframe.sources.ledger_csv import (
    MAX_BUFFERED_RECORDS,
    decode_ledgers,
    read_records,
)
from tallyframe.sources.xlsx import MAX_ROWS, read_all_sheets, read_sheet
from tests.helpers import INF, NAN, assert_same_rows, create_df
from tests.plain_comparison import sheet_grid
from tests.workbooks import package, build_workbook


def grid_to_rows(grid) -> list[list]:
    rows = list(grid.rows)
    assert len(rows) == grid.data_rows
    return [grid.header, *rows]


def test_csv_handles_quoting_line_endings_and_short_records():
    content = '\ufeff"a",b\r\n\r\n"A ""x"", Inc", 5 \n"two\r\nlines",back\\\n""\n \nshort'.encode()
    assert grid_to_rows(read_records(content)) == [
        ["a", "b"],
        ['A "x", Inc', " 5 "],
        ["two\r\nlines", "back\\"],
        [""],
        [" "],
        ["short"],
    ]


def test_csv_supports_long_fields():
    assert grid_to_rows(read_records(b"a\n" + b"x" * 300_000))[1] == ["x" * 300_000]


@pytest.mark.parametrize(
    ("content", "reason"),
    [
        (b"", "no record"),
        (b"\xef\xbb\xbf\n\r\n", "no record"),
        (b"a,b\n" + b"1,2\n" * 9000 + b"\xc9,1", "not UTF-8"),
        (b'a,b\n1,"open\n', "inside quotes"),
        (b'a,b\n1,"', "inside quotes"),
        (b"a,b\n1,2\n1,2,\n", "record 3 has 3 fields"),
    ],
    ids=["empty", "blank", "latin-1", "open quote", "last quote", "long record"],
)
def test_rejects_unreadable_csv(content, reason):
    with pytest.raises(UnreadableFileError, match=reason):
        read_records(content)


def test_large_file_is_split_into_blocks_with_contiguous_row_numbers(spark):
    row_count = ROWS_PER_BATCH + 1
    content = "\n".join(map(str, range(row_count + 1))).encode()
    blocks_df = decode_ledgers(
        create_df(
            spark, "id bigint, content binary", [(1, content), (2, b"only header")]
        )
    )
    assert blocks_df.count() == ROWS_PER_BATCH // ROWS_PER_BLOCK + 2
    assert_same_rows(
        explode_rows(blocks_df).select("row_no", "cells"),
        [(n, [str(n)]) for n in range(1, row_count + 1)],
    )


def test_reads_all_xlsx_cell_types():
    shared_strings = (
        "<si><t>plain</t></si>"
        '<si><r><rPr><b/></rPr><t xml:space="preserve">two </t></r><r><t>runs</t></r><rPh><t>hint</t></rPh></si>'
    )
    styles = (
        '<numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>'
        '<numFmt numFmtId="165" formatCode="0.00&quot; days&quot;;[Red]0"/></numFmts>'
        '<cellXfs><xf/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
    )
    expected = {
        '<c t="s"><v>0</v></c>': "plain",
        '<c t="s"><v>1</v></c>': "two runs",
        '<c t="inlineStr"><is><t>a_x000D_&amp;b</t></is></c>': "a\r&b",
        '<c t="str"><f>A1</f><v>result</v></c>': "result",
        "<c><f>1+1</f><v>2</v></c>": "2",
        "<c><v>3.0</v></c>": "3",
        "<c><v>1E+3</v></c>": "1000",
        "<c><v>0.10000000000000001</v></c>": "0.1",
        "<c><v>-2.5E-7</v></c>": "-0.00000025",
        '<c t="b"><v>1</v></c>': "1",
        '<c t="b"><v>0</v></c>': "0",
        '<c t="e"><v>#DIV/0!</v></c>': None,
        '<c s="1"/>': None,
        '<c s="1"><v>45356</v></c>': "2024-03-05T00:00:00",
        '<c s="2"><v>45356.75</v></c>': "2024-03-05T18:00:00",
        '<c s="1"><v>1</v></c>': "1900-01-01T00:00:00",
        '<c s="3"><v>45356</v></c>': "45356",
    }
    assert grid_to_rows(
        read_sheet(package(f"<row>{''.join(expected)}</row>", shared_strings, styles))
    ) == [list(expected.values())]

    date1904_workbook = package(
        '<row><c s="1"><v>1</v></c></row>', "", styles, '<workbookPr date1904="1"/>'
    )
    assert read_sheet(date1904_workbook).header == ["1904-01-02T00:00:00"]


def test_sheet_range_ends_at_last_non_empty_cell():
    rows_xml = (
        '<row r="2"><c r="B2"><v>1</v></c></row>'
        '<row r="4"><c r="AA4" t="e"><v>#REF!</v></c></row>'
        '<row r="9"><c r="A9" t="inlineStr"><is><t></t></is></c><c r="AZ9" s="0"/></row>'
    )
    assert grid_to_rows(read_sheet(package(rows_xml))) == [
        [None] * 27,
        [None, "1"],
        [],
        [None] * 27,
    ]
    assert grid_to_rows(read_sheet(package(""))) == [[]]


DAMAGED_WORKBOOKS = {
    "empty": b"",
    "text": b"Ship To\tNew Unit",
    "cut off": build_workbook(["a"])[:-40],
    "scrambled": build_workbook(["a"])[:60] + b"\0" * 40 + build_workbook(["a"])[100:],
    "no sheet": package("", without="xl/worksheets/sheet2.xml"),
    "no workbook": package("", without="xl/workbook.xml"),
    "bad xml": package("<row>"),
    "unknown string": package('<row><c t="s"><v>7</v></c></row>'),
    "row too far": package('<row r="99999999999"><c><v>1</v></c></row>'),
}


@pytest.mark.parametrize("damage", DAMAGED_WORKBOOKS)
def test_rejects_unreadable_workbooks(damage):
    with pytest.raises(UnreadableFileError):
        read_sheet(DAMAGED_WORKBOOKS[damage])


def write_report_workbook(
    spark, output_dir: Path, rows: list[tuple], max_rows: int = MAX_ROWS
) -> bytes:
    """Write (account name, booked quantity) rows to a workbook's first sheet and return the file's bytes."""
    null_columns = dict.fromkeys(
        ["total_quantity", "difference", "total_ccd_value"], lit(None).cast("double")
    )
    routing_columns = {"file_name": lit("report.xlsx"), "row_kind": lit("matched")}
    report_df = create_df(
        spark, "account_name string, ccd_quantity double", rows
    ).withColumns(routing_columns | null_columns)
    write_workbooks(report_df, str(output_dir), max_rows)
    return (output_dir / "report.xlsx").read_bytes()


def test_writes_correct_cell_types(spark, tmp_path):
    content = write_report_workbook(
        spark,
        tmp_path,
        [("=1+1", 2.5), ("007", None), (" a\nb ", NAN), ("x", INF), ("y", -INF)],
    )
    assert [row[:2] for row in sheet_grid(content)] == [
        ["Account Name", "CCD Quantity"],
        [" a\nb ", None],
        ["007", None],
        ["=1+1", "2.5"],
        ["x", "inf"],
        ["y", "-inf"],
    ]
    xml = zipfile.ZipFile(io.BytesIO(content)).read("xl/worksheets/sheet1.xml").decode()
    assert (
        '<c r="B4"><v>2.5</v></c>' in xml
        and '<c r="A3" t="inlineStr">' in xml
        and "<f>" not in xml
    )
    assert grid_to_rows(read_sheet(content, "XLSX Only Accounts")) == [
        ["Account Name", "TOTAL CCD Value"]
    ]


ESCAPE_EDGE_CASES = [
    "_x000D_",
    "_x005F",
    "_",
    "\r",
    "\0",
    "\uffff",
    "&amp;",
    "]]>",
    "🚗",
]
name_strategy = st.lists(
    st.characters(codec="utf-8") | st.sampled_from(ESCAPE_EDGE_CASES)
).map("".join)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(rows=st.lists(st.tuples(name_strategy, st.floats(allow_nan=False)), min_size=40))
@example(
    rows=[
        (first + second, 1.0)
        for first in ESCAPE_EDGE_CASES
        for second in ESCAPE_EDGE_CASES
    ]
    * 20
)
def test_xlsx_round_trip_preserves_names_and_numbers(spark, tmp_path_factory, rows):
    _, *actual_rows = grid_to_rows(
        read_sheet(
            write_report_workbook(spark, tmp_path_factory.mktemp("workbook"), rows)
        )
    )
    assert sorted((name, float(units)) for name, units in actual_rows) == sorted(rows)


@pytest.mark.parametrize(
    ("count", "sheets"), [(2, ["", ""]), (5, ["", "", " (2)", " (2)", " (3)"])]
)
def test_rolls_over_to_new_sheet_at_row_limit(spark, tmp_path, count, sheets):
    content = write_report_workbook(
        spark, tmp_path, [("A", i) for i in range(count)], max_rows=3
    )
    actual = [(sheet, units) for sheet, _, units, *_ in read_all_sheets(content).rows]
    assert actual == [
        (f"Matched Accounts{suffix}", str(i)) for i, suffix in enumerate(sheets)
    ]


def test_reparses_csv_exceeding_buffer_limit():
    grid = read_records(b"a,b\n" + b"1,2\n" * MAX_BUFFERED_RECORDS + b"last")
    assert grid.data_rows == MAX_BUFFERED_RECORDS + 1 and list(grid.rows) == [
        ["1", "2"]
    ] * MAX_BUFFERED_RECORDS + [["last"]]
