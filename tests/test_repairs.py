"""Tests for repairing rejected ledger files. The malformed files are synthetic."""

from tallyframe.plans.uploads import repair_rejected_ledgers
from tests import plain_comparison as plain
from tests.helpers import assert_same_rows, read_table, collect_rows, write_books

FILES = [
    b"Account Name,CCD Quantity\nsound,1\n",
    b'\r\nccd_quantity ; ACCOUNT-NAME;Account Name\r\n2;"Caf\xe9; ""Bar"", Inc";no\r\n\r\n1,5;B\r\nN/A\r\n',
    b'Account Name,CCD Quantity\nAlder, Inc,5\nA,1\nA,1\n"Birch,2\nCedar,3\n',
    b"account name,ccd quantity\n",
    b"Dealer,CCD Quantity\nA,1\n",
    b"",
]


def read_repaired_files(output_dir) -> dict[int, plain.ParsedFile]:
    return {
        int(path.stem): plain.read_ledger(path.read_bytes())
        for path in output_dir.glob("ledgers/*/*.csv")
    }


def test_repairs_recoverable_errors_and_reports_unrecoverable_ones(spark, tmp_path):
    data_dir = write_books(
        tmp_path / "books", ledger_files=[{"content": content} for content in FILES]
    )
    expected_records = [
        (2, 1, 'Café; "Bar", Inc', "2", 2, None),
        (2, 2, "B", "1,5", None, "bad_quantity"),
        (2, 3, None, None, None, None),
        (3, 1, None, None, None, "too_long"),
        (3, 2, "A", "1", 1, None),
        (3, 3, "A", "1", 1, None),
        (3, 4, None, None, None, "open_quote"),
    ]
    assert_same_rows(
        repair_rejected_ledgers(spark, data_dir, str(tmp_path)), expected_records
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/to_retype"),
        [record for record in expected_records if record[-1]],
    )
    unrecoverable_df = spark.read.parquet(f"{tmp_path}/beyond_repair").drop("message")
    assert_same_rows(unrecoverable_df, [(5, "missing_columns"), (6, "unreadable")])
    expected_files = {
        2: [('Café; "Bar", Inc', "2"), (None, None)],
        3: [("A", "1"), ("A", "1")],
        4: [],
    }
    assert read_repaired_files(tmp_path) == {
        file_id: plain.ParsedFile(None, rows)
        for file_id, rows in expected_files.items()
    }


def test_every_rejected_file_is_repaired_or_listed_as_unrecoverable(
    spark, large_dir, tmp_path
):
    records = sorted(
        collect_rows(repair_rejected_ledgers(spark, large_dir, str(tmp_path)))
    )
    repaired_files = read_repaired_files(tmp_path)
    unrecoverable_ids = [
        row.ledger_file_id
        for row in spark.read.parquet(f"{tmp_path}/beyond_repair").collect()
    ]
    uploads = read_table(large_dir, "ledger_files")
    rejected_ids = [
        row["ledger_file_id"]
        for row in uploads
        if plain.read_ledger(row["content"]).fault
    ]
    assert (
        repaired_files
        and unrecoverable_ids
        and sorted([*repaired_files, *unrecoverable_ids]) == sorted(rejected_ids)
    )
    for file_id, file in repaired_files.items():
        assert file == plain.ParsedFile(
            None, [row[2:4] for row in records if row[0] == file_id and not row[-1]]
        )
