"""Tests for reading ledger exports in parallel. The malformed files are synthetic."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyframe.cli import main
from tallyframe.errors import InputError
from tallyframe.jobs.large_ledgers import compare_export, load_ledgers
from tallyframe.layouts import SUMMARY
from tallyframe.sources.large_csv import read_ledger_export
from tests.helpers import (
    assert_same_rows,
    create_books,
    make_line,
    month,
    list_visible_names,
)

EDGE_CASE_CSV = (
    '\ufeff\n"CCD Quantity","Two\nlines",Account Name,Account Name,\r\n'
    '5,Add,"A ""x"",\nInc",not this one\n'
    "\n\r\n"
    "N/A,, 007\\ \r\n"
    '1,5" pipe,Šťáva 🚗\n'
    '2,"\n\n3,looks like,a record\n""\n","\r\n"\n'
    "3\r"
    "\ufeff4,,NA,,"
)
EXPECTED_RECORDS = [
    ('A "x",\nInc', "5"),
    (" 007\\ ", None),
    ("Šťáva 🚗", "1"),
    ("\r\n", "2"),
    (None, "3"),
    (None, "\ufeff4"),
]


@pytest.mark.parametrize("chunk_bytes", [1, 7, 23, 60, 10_000])
def test_parsed_records_are_independent_of_chunk_size(spark, tmp_path, chunk_bytes):
    (tmp_path / "_march[1].csv").write_bytes(EDGE_CASE_CSV.encode())
    records_df = read_ledger_export(
        spark, f"{tmp_path}/_march[1].csv", chunk_bytes=chunk_bytes
    )
    assert_same_rows(
        records_df.drop("file_path"),
        [(record_no, *record) for record_no, record in enumerate(EXPECTED_RECORDS, 1)],
    )


def test_multiline_csv_is_read_in_multiple_partitions(spark, tmp_path):
    names = [f"Dealer\n{i}, Inc" for i in range(20_000)]
    (tmp_path / "ledger.csv").write_text(
        "Account Name,CCD Quantity\n" + "".join(f'"{name}",1\n' for name in names)
    )
    records_df = read_ledger_export(spark, str(tmp_path), chunk_bytes=10_000)
    assert_same_rows(
        records_df.select("record_no", "Account Name"), enumerate(names, 1)
    )
    assert records_df.select(spark_partition_id()).distinct().count() > 4


def test_files_with_different_headers_load_into_one_table(spark, tmp_path):
    files = {
        "2024-03.csv": "CCD Quantity,Entry,Account Name\n2.5,7,A\nsome,,B\n",
        "more.csv": "Account Name,CCD Quantity\nC",
        "none.csv": "Account Name,CCD Quantity\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    assert (
        main(["load", *map(str, tmp_path.iterdir()), "--output", f"{tmp_path}/out"])
        == 0
    )
    expected = [
        (month(3), 1, 7, "A", 2.5, "2.5"),
        (month(3), 2, None, "B", None, "some"),
        (None, 1, None, "C", None, None),
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/ledger").drop("file_path"), expected
    )


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (
            b"Account Name,CCD Quantity\nA,1\nAlder, Inc,5\n",
            "record 2 has 3 fields, but the header has 2",
        ),
        (
            b"account name,CCD Quantity\nA,1\n",
            "lacks these columns: Account Name. Headers found: account name, CCD",
        ),
        (b'Account Name,CCD Quantity\n"A,1\nB,2\n', "ends inside quotes"),
        (b"Account Name,CCD Quantity\n\xe9,1\n", "is not UTF-8"),
        (b"", "has no record"),
    ],
    ids=["long", "columns", "quotes", "encoding", "empty"],
)
def test_malformed_file_raises_with_file_name_and_writes_no_table(
    spark, tmp_path, content, complaint
):
    (tmp_path / "bad.csv").write_bytes(content)
    with pytest.raises(InputError, match=f"bad.csv.* {complaint}"):
        load_ledgers(
            spark, [f"{tmp_path}/bad.csv"], f"{tmp_path}/ledger", chunk_bytes=8
        )
    assert list_visible_names(tmp_path) == ["bad.csv"]


def test_export_is_compared_by_month_with_consistent_null_name_handling(
    spark, tmp_path
):
    (tmp_path / "export").mkdir()
    for name in ("2024-01.csv", "2024-02.csv"):
        (tmp_path / "export" / name).write_text(
            "Account Name,CCD Quantity\nA,5\nNA,1\n"
        )
    lines = [
        make_line("A", 5, 1),
        make_line("A", 5, 2),
        make_line("A", 2, 3),
        make_line("NA", 1, 1),
    ]
    invoice_df = create_books(spark, tmp_path, invoice_summary=lines).lines(SUMMARY)
    report = compare_export([f"{tmp_path}/export"], invoice_df, SUMMARY)
    assert_same_rows(
        report.matched, [(month(1), "A", 5, 5, 0), (month(2), "A", 5, 5, 0)]
    )
    assert_same_rows(report.invoice_only, [(month(3), "A", 2)])
