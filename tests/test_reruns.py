"""Tests that rerunning a job into the same output directory matches a fresh run, even if the input has changed."""

from pathlib import Path

import pytest

from tallyframe.cli import main
from tallyframe.plans import merges, streams
from tallyframe.sources.books import SCHEMAS
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    timestamp_at_day,
    read_table,
    write_books,
)
from tests.test_plans_against_sql import STATEMENTS
from tests.workbooks import build_workbook

# Maps each job to the tables whose new rows it can process incrementally, without a full rebuild.
INCREMENTAL_INPUTS = {
    merges.merge_late_invoice_lines: ["invoice_summary"],
    merges.merge_ledger_corrections: ["ledger_entries", "ledger_corrections"],
    merges.refresh_after_corrections: ["ledger_corrections"],
    streams.stream_summary_reconciliation: ["invoice_summary"],
    streams.stream_legacy_matching: ["ledger_entries", "invoice_legacy"],
    streams.stream_invoice_only_alerts: [],
    streams.stream_overbilling_alerts: ["invoice_summary"],
    streams.stream_daily_shipments: [
        "invoice_legacy",
        "invoice_summary",
        "invoice_customer",
    ],
}


@pytest.fixture(scope="module")
def output(tmp_path_factory) -> Path:
    """Return an output directory shared by all jobs."""
    return tmp_path_factory.mktemp("results")


def run(spark, job, data_dir: str, output_dir: Path):
    assert main(["run", job.__name__, data_dir, "--output", str(output_dir)]) == 0
    return spark.read.parquet(f"{output_dir}/{job.__name__}")


def list_state_files(job, output_dir: Path) -> set[Path]:
    return set((output_dir / f"{job.__name__}_files").rglob("*.parquet"))


@pytest.mark.parametrize("job", INCREMENTAL_INPUTS, ids=lambda job: job.__name__)
def test_rerun_handles_modified_appended_and_unchanged_input(
    spark, awkward_dir, tmp_path, output, job
):
    full_tables = {name: read_table(awkward_dir, name) for name in SCHEMAS}
    arrival_times = sorted(
        row["received_at"]
        for name in INCREMENTAL_INPUTS[job]
        for row in full_tables[name]
    )
    early_tables = full_tables | {
        name: [
            row
            for row in full_tables[name]
            if row["received_at"] < arrival_times[len(arrival_times) // 2]
        ]
        for name in INCREMENTAL_INPUTS[job]
    }
    run(
        spark,
        job,
        write_books(
            tmp_path / "other",
            **{name: rows[::2] for name, rows in early_tables.items()},
        ),
        output,
    )
    run(spark, job, write_books(tmp_path / "early", **early_tables), output)
    files_before = list_state_files(job, output)

    assert_matches_sql(
        run(spark, job, awkward_dir, output), awkward_dir, STATEMENTS[job]
    )
    files_after = list_state_files(job, output)
    assert (
        files_before < files_after
        if INCREMENTAL_INPUTS[job]
        else files_before == files_after
    )

    assert_matches_sql(
        run(spark, job, awkward_dir, output), awkward_dir, STATEMENTS[job]
    )
    assert list_state_files(job, output) == files_after


def test_rerun_handles_added_and_corrected_workbooks(spark, tmp_path, output):
    def compute_totals(*quantities: int):
        files = [
            {
                "content": build_workbook(["Ship To", "New Unit"], ["A", units]),
                "uploaded_at": timestamp_at_day(day),
            }
            for day, units in enumerate(quantities)
        ]
        data_dir = write_books(tmp_path, invoice_workbooks=files)
        return run(spark, streams.stream_workbook_inbox, data_dir, output).select(
            "workbook_id", "total_quantity"
        )

    assert_same_rows(compute_totals(3), [(1, 3)])
    assert_same_rows(compute_totals(3, 10), [(1, 3), (2, 10)])
    assert_same_rows(compute_totals(4, 10), [(1, 4), (2, 10)])
