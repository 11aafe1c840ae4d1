"""Tests for the CLI and for behaviour shared by all registered jobs."""

import pytest

from tallyframe.cli import main
from tallyframe.plans.catalogue import JOBS
from tests.helpers import assert_same_rows, list_visible_names
from tests.workbooks import read_report_rows, build_workbook

LEDGER = b"Account Name,CCD Quantity\nAlder,10\nBirch,1\n"
INVOICE = build_workbook(
    ["Ship To", "New\nUnit"],
    ["Zelkova", 1],
    ["Alder", 4],
    ["Alder", "2"],
    ["Cedar", "pending"],
)


def run_files_command(tmp_path, ledger: bytes, invoice: bytes) -> int:
    (tmp_path / "_ledger.csv").write_bytes(ledger)
    (tmp_path / "invoice[1].xlsx").write_bytes(invoice)
    input_paths = [f"{tmp_path}/_ledger.csv", f"{tmp_path}/invoice[1].xlsx"]
    return main(
        [
            "files",
            *input_paths,
            "--output",
            f"{tmp_path}/out",
            "--run-date",
            "2024-03-05",
        ]
    )


def read_output_report(tmp_path) -> list[tuple]:
    return read_report_rows(
        (tmp_path / "out/reconciliation_Mar_05_2024.xlsx").read_bytes()
    )


def test_files_command_writes_dated_workbook(spark, tmp_path):
    assert run_files_command(tmp_path, LEDGER, INVOICE) == 0
    assert read_output_report(tmp_path) == [
        ("matched", "Alder", 10, 6, 4, None),
        ("invoice_only", "Cedar", None, None, None, 0),
        ("invoice_only", "Zelkova", None, None, None, 1),
    ]


def test_files_command_preserves_input_row_order(spark, tmp_path):
    invoice = build_workbook(
        ["Ship To Dealer", "Shipped"], ["Z", 1], ["A", 9], ["A", 2], ["B", 3], ["C", 4]
    )
    assert (
        run_files_command(tmp_path, b"Account Name,CCD Quantity\nB,1\nA,1\n", invoice)
        == 0
    )
    expected = [("B", 3), ("A", 9), ("A", 2), ("Z", 1), ("C", 4)]
    assert [
        (name, billed or unbooked)
        for _, name, _, billed, _, unbooked in read_output_report(tmp_path)
    ] == expected


def test_empty_invoice_produces_header_only_workbook(spark, tmp_path):
    assert (
        run_files_command(
            tmp_path, LEDGER, build_workbook(["Ship To Dealer", "Shipped"])
        )
        == 0
    )
    assert read_output_report(tmp_path) == []


@pytest.mark.parametrize(
    ("ledger", "invoice", "complaint"),
    [
        (b"", build_workbook(["x"]), "The ledger cannot be read"),
        (b"a,b\n", build_workbook(["x", "y"]), "Headers found: x, y"),
        (
            b"a,CCD Quantity\n",
            INVOICE,
            "lacks these columns: Account Name. Headers found: a, CCD Quantity",
        ),
    ],
    ids=["unreadable", "layout", "columns"],
)
def test_reports_first_validation_error(
    spark, tmp_path, capsys, ledger, invoice, complaint
):
    assert run_files_command(tmp_path, ledger, invoice) == 1
    assert complaint in capsys.readouterr().err
    assert "out" not in list_visible_names(tmp_path)


def test_reports_missing_input_path(spark, tmp_path, capsys):
    assert (
        main(
            [
                "folders",
                f"{tmp_path}/nowhere",
                str(tmp_path),
                "--layout",
                "legacy",
                "--output",
                str(tmp_path),
            ]
        )
        == 1
    )
    assert f"no file or folder {tmp_path}/nowhere" in capsys.readouterr().err


def test_tables_command_writes_dated_report(spark, awkward_dir, tmp_path):
    table_paths = [
        f"{awkward_dir}/{name}.parquet"
        for name in ("ledger_entries", "invoice_customer")
    ]
    assert (
        main(
            [
                "tables",
                *table_paths,
                "--output",
                str(tmp_path),
                "--run-date",
                "2024-03-05",
            ]
        )
        == 0
    )
    assert list_visible_names(tmp_path / "reconciliation_Mar_05_2024") == [
        "invoice_only",
        "matched",
    ]


def test_runs_job_by_name(spark, awkward_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0 and "control_totals" in capsys.readouterr().out
    assert main(["run", "control_totals", awkward_dir, "--output", str(tmp_path)]) == 0
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/control_totals"),
        JOBS["control_totals"](spark, awkward_dir),
    )


@pytest.mark.parametrize("name", JOBS)
def test_every_job_handles_empty_tables(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() in ([], [(None, 0, 0, 0)])
