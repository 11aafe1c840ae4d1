"""Tests for the file upload jobs, checked against a pure-Python reference implementation."""

from datetime import date
from functools import cache
from pathlib import Path

from tallyframe.jobs.files import compare_folders
from tallyframe.jobs.requests import process_requests
from tallyframe.layouts import LEGACY
from tallyframe.plans import streams, uploads
from tallyframe.session import shuffle_partitions
from tallyframe.sources.folders import list_files, stream_files
from tallyframe.sources.xlsx import read_all_sheets
from tallyframe.streaming.batches import run_available_now, running
from tallyframe.streaming.workbook_inbox import WorkbookInbox
from tests import plain_comparison as plain
from tests.helpers import (
    assert_same_rows,
    create_books,
    read_table,
    collect_rows,
    list_visible_names,
)
from tests.workbooks import read_report_rows, build_workbook


@cache
def ledgers(data_dir: str) -> dict[int, plain.ParsedFile]:
    return {
        row["ledger_file_id"]: plain.read_ledger(row["content"])
        for row in read_table(data_dir, "ledger_files")
    }


@cache
def invoices(data_dir: str) -> dict[int, plain.ParsedFile]:
    return {
        row["workbook_id"]: plain.read_invoice(row["content"])
        for row in read_table(data_dir, "invoice_workbooks")
    }


def requests_with_files(data_dir: str):
    for request in read_table(data_dir, "run_requests"):
        yield request, ledgers(data_dir).get(request["ledger_file_id"]), invoices(
            data_dir
        ).get(request["workbook_id"])


def parse_file_id(path: str) -> int:
    return int(path.rsplit("/", 1)[1].split(".")[0])


def list_workbooks(output_dir: Path) -> list[Path]:
    date_dirs = (
        output_dir / "reports" / day
        for day in list_visible_names(output_dir / "reports")
    )
    return [
        date_dir / name
        for date_dir in date_dirs
        for name in list_visible_names(date_dir)
    ]


def test_each_valid_request_produces_report_rows_and_workbook(
    spark, data_dir, tmp_path
):
    expected = {
        (
            request["request_id"],
            f"{request['requested_at']:%b_%d_%Y}",
        ): plain.report_rows(
            ledger.rows, plain.invoice_rows(invoice.rows, invoice.layout)
        )
        for request, ledger, invoice in requests_with_files(data_dir)
        if plain.outcome(ledger, invoice)[0] == "ok"
    }
    result_df = uploads.reconcile_uploads(spark, data_dir, str(tmp_path))

    assert len(expected) > 10
    assert_same_rows(
        result_df,
        [(*request, *row) for request, rows in expected.items() for row in rows],
    )
    reports = {path.name: path.read_bytes() for path in list_workbooks(tmp_path)}
    assert len(list_workbooks(tmp_path)) == len(expected)
    for (request_id, date_suffix), rows in expected.items():
        assert_same_rows(
            read_report_rows(
                reports[f"reconciliation_{request_id}_{date_suffix}.xlsx"]
            ),
            rows,
        )
    assert spark.read.parquet(f"{tmp_path}/run_log").count() == len(
        read_table(data_dir, "run_requests")
    )


def test_request_outcome_reports_first_validation_failure(spark, data_dir):
    log_df = uploads.upload_run_outcomes(spark, data_dir)
    expected = [
        (request["request_id"], *plain.outcome(*files))
        for request, *files in requests_with_files(data_dir)
    ]
    assert_same_rows(log_df.drop("message"), expected)
    for outcome, message in collect_rows(log_df.select("outcome", "message")):
        assert (message is None) == (outcome == "ok")
        assert ("Headers found" in (message or "")) == (
            outcome in ("unknown_layout", "missing_ledger_columns")
        )


def run_comparison_requests(
    spark, folder: Path, ledger_rows: bytes, workbooks: list[bytes], **options
):
    """Create and process requests comparing a single ledger with each invoice workbook."""
    books = create_books(
        spark,
        folder / "books",
        ledger_files=[{"content": b"Account Name,CCD Quantity\n" + ledger_rows}],
        invoice_workbooks=[{"content": content} for content in workbooks],
        run_requests=[
            {"ledger_file_id": 1, "workbook_id": i + 1} for i in range(len(workbooks))
        ],
    )
    inputs = (
        books.table("run_requests"),
        books.uploads("ledger_files"),
        books.uploads("invoice_workbooks"),
    )
    return process_requests(*inputs, str(folder), **options)


def legacy_invoice(*rows: list) -> bytes:
    return build_workbook(["Ship To Dealer", "Shipped"], *rows)


def test_rerun_writes_only_missing_reports(spark, tmp_path):
    workbooks = [legacy_invoice(), legacy_invoice(["A", 1], ["A", 1])]
    run_comparison_requests(spark, tmp_path, b"A,5", workbooks)
    existing_path, missing_path = list_workbooks(tmp_path)
    original_mtime = existing_path.stat().st_mtime_ns
    original_content = missing_path.read_bytes()
    missing_path.rename(missing_path.with_name(".unfinished-by-a-stopped-task"))

    assert run_comparison_requests(spark, tmp_path, b"A,5", workbooks).count() == 2

    assert list_workbooks(tmp_path) == [existing_path, missing_path]
    assert (existing_path.stat().st_mtime_ns, missing_path.read_bytes()) == (
        original_mtime,
        original_content,
    )
    assert read_report_rows(existing_path.read_bytes()) == []
    log_df = spark.read.parquet(f"{tmp_path}/run_log").select(
        "request_id", "outcome", "file_name"
    )
    assert_same_rows(
        log_df,
        [
            (1, "ok", f"2024-01-01/{existing_path.name}"),
            (2, "ok", f"2024-01-01/{missing_path.name}"),
        ],
    )


def test_rerun_supersedes_stale_reports(spark, tmp_path):
    run_comparison_requests(spark, tmp_path, b"A,5", [legacy_invoice(["A", 1])] * 3)
    report_path, *_ = list_workbooks(tmp_path)
    (unrelated_path := report_path.with_name("somebody's notes.xlsx")).write_bytes(b"")

    run_comparison_requests(
        spark, tmp_path, b"A,9", [legacy_invoice(["A", 1]), b"broken now"]
    )

    assert list_workbooks(tmp_path) == [report_path, unrelated_path]
    assert read_report_rows(report_path.read_bytes()) == [
        ("matched", "A", 9, 1, 8, None)
    ]
    superseded = [
        read_report_rows(path.read_bytes())
        for path in (report_path.parent / "_superseded").iterdir()
    ]
    assert superseded == [[("matched", "A", 5, 1, 4, None)]] * 3


def test_report_exceeding_max_rows_is_split_across_sheets_in_one_workbook(
    spark, tmp_path
):
    run_comparison_requests(
        spark,
        tmp_path,
        b"A,5",
        [legacy_invoice(*zip("AAABBBBB", range(8)))],
        max_rows=3,
    )
    [report_path] = list_workbooks(tmp_path)
    matched = "Matched Accounts"
    invoice_only = "XLSX Only Accounts"
    sheets = {
        matched: "01",
        invoice_only: "34",
        f"{matched} (2)": "2",
        f"{invoice_only} (2)": "56",
        f"{invoice_only} (3)": "7",
    }
    actual = [
        (row[0], row[3 if row[1] == "A" else 2])
        for row in read_all_sheets(report_path.read_bytes()).rows
    ]
    assert actual == [
        (sheet, units) for sheet, all_units in sheets.items() for units in all_units
    ]
    assert spark.read.parquet(f"{tmp_path}/run_log").first().outcome == "ok"


def test_reports_preserve_source_order_and_row_lineage(spark, data_dir, tmp_path):
    expected = {
        request["request_id"]: plain.report_rows_with_lineage(ledger, invoice)
        for request, ledger, invoice in requests_with_files(data_dir)
        if plain.outcome(ledger, invoice)[0] == "ok"
    }
    result_df = uploads.trace_report_rows(spark, data_dir, str(tmp_path))

    assert_same_rows(
        result_df,
        [(request_id, *row) for request_id, rows in expected.items() for row in rows],
    )
    reports = {
        int(path.name.split("_")[1]): read_report_rows(path.read_bytes())
        for path in list_workbooks(tmp_path)
    }
    assert reports.keys() == expected.keys()
    for request_id, rows in expected.items():
        assert [row[:2] for row in reports[request_id]] == [
            (kind, name) for kind, _, name, *_ in rows
        ]


def test_reconcile_folders_combines_valid_files_and_logs_skipped_files(
    spark, data_dir, tmp_path
):
    result_df = uploads.reconcile_folders(spark, data_dir, str(tmp_path))

    ledger_rows = [
        row
        for ledger in ledgers(data_dir).values()
        if not ledger.fault
        for row in ledger.rows
    ]
    invoice_rows = [
        row
        for invoice in invoices(data_dir).values()
        if invoice.layout == "summary"
        for row in invoice.rows
    ]
    assert_same_rows(
        result_df,
        plain.report_rows(ledger_rows, plain.invoice_rows(invoice_rows, "summary")),
    )

    skipped_files = spark.read.parquet(
        f"{tmp_path}/reconciliation_Nov_15_2024/set_aside"
    ).collect()
    expected = [
        ("ledger", file_id, ledger.fault)
        for file_id, ledger in ledgers(data_dir).items()
        if ledger.fault
    ] + [
        ("invoice", file_id, "other_layout" if invoice.layout else invoice.fault)
        for file_id, invoice in invoices(data_dir).items()
        if invoice.layout != "summary"
    ]
    assert_same_rows(
        [
            (row.file_kind, parse_file_id(row.file_path), row.reason)
            for row in skipped_files
        ],
        expected,
    )


def test_compare_folders_handles_nested_paths_and_special_characters(spark, tmp_path):
    files = {
        "in box/ledgers/é 100%/deep/one.csv": b"Account Name,CCD Quantity\nA,5\n,1\n",
        "in box/ledgers/é 100%/deep/empty.csv": b"",
        "in box/ledgers/top.csv": b"",
        "in box/ledgers/_SUCCESS": b"",
        "in box/ledgers/.top.csv.crc": b"crc",
        "in box/ledgers/_old/_march.csv": b"Account Name,CCD Quantity\nB,4\n",
        "in box/invoices/invoice[1].xlsx": build_workbook(
            ["Shipped", "Ship To Dealer"], [2, "A"], [], [1, "B"]
        ),
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    input_dir = f"{tmp_path}/in box"
    output_dir = f"{tmp_path}/out box"

    report = compare_folders(
        spark,
        f"{input_dir}/ledgers",
        f"{input_dir}/invoices/",
        LEGACY,
        output_dir,
        date(2024, 3, 5),
    )

    assert_same_rows(
        report.matched, [("A", 5, 2, 3), ("B", 4, 1, 3), (None, 1, None, None)]
    )
    skipped_df = spark.read.parquet(
        f"{output_dir}/reconciliation_Mar_05_2024/set_aside"
    ).select("file_path")
    empty_files = [name for name in files if name.endswith(("empty.csv", "top.csv"))]
    assert_same_rows(skipped_df, [(f"file:{tmp_path}/{name}",) for name in empty_files])


def test_list_files_recurses_with_single_partition_and_non_utc_time_zone(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    (tmp_path / "deep").mkdir()
    paths = [tmp_path / "top.csv", tmp_path / "deep" / "one.csv"]
    for path in paths:
        path.write_bytes(b"A,5")

    assert_same_rows(
        list_files(session, str(tmp_path)).drop("modified_at"),
        [(f"file:{path}", 3) for path in paths],
    )


def test_ledger_files_load_into_one_table(spark, data_dir, tmp_path):
    result_df = uploads.scan_ledger_files(spark, data_dir, str(tmp_path))
    files = ledgers(data_dir).items()
    assert_same_rows(
        result_df,
        [
            (file_id, *row, plain.number(row[1]))
            for file_id, file in files
            for row in file.rows
        ],
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected").select(
        "ledger_file_id", "reason"
    )
    assert_same_rows(
        rejected_df,
        [
            (file_id, file.fault)
            for file_id, file in files
            if file.fault not in (None, "bad_quantity")
        ],
    )


def test_ledger_column_validation_matches_reference(spark, data_dir):
    def get_expected_result(content: bytes) -> tuple:
        if (records := plain.csv_records(content)) is None:
            return "unreadable", None, None, None
        header = records[0]
        missing_columns = plain.read_ledger(content).missing
        duplicate_counts = [header[:i].count(name) for i, name in enumerate(header)]
        found_columns = [
            (
                f"{name}.{duplicate_counts[i]}"
                if name and duplicate_counts[i]
                else name or f"Unnamed: {i}"
            )
            for i, name in enumerate(header)
        ]
        return (
            "missing_columns" if missing_columns else "ok",
            missing_columns,
            found_columns,
            len(records) - 1,
        )

    expected = [
        (row["ledger_file_id"], *get_expected_result(row["content"]))
        for row in read_table(data_dir, "ledger_files")
    ]
    assert_same_rows(uploads.check_ledger_columns(spark, data_dir), expected)


def test_ingest_workbooks_parses_rows_and_logs_unreadable_files(
    spark, data_dir, tmp_path
):
    grids = {
        row["workbook_id"]: plain.sheet_grid(row["content"])
        for row in read_table(data_dir, "invoice_workbooks")
    }
    result_df = uploads.ingest_workbooks(spark, data_dir, str(tmp_path))
    assert_same_rows(
        result_df,
        [
            (file_id, *row)
            for file_id, grid in grids.items()
            for row in enumerate(grid or [])
        ],
    )
    unreadable_df = spark.read.parquet(f"{tmp_path}/unreadable").select("workbook_id")
    assert_same_rows(
        unreadable_df, [(file_id,) for file_id, grid in grids.items() if grid is None]
    )


def test_inbox_ingests_each_workbook_exactly_once(spark, data_dir, tmp_path):
    streams.stream_workbook_inbox(spark, data_dir, str(tmp_path))
    rerun_df = streams.stream_workbook_inbox(spark, data_dir, str(tmp_path))

    files = invoices(data_dir).items()
    valid_files = [
        (file_id, file.layout, plain.invoice_rows(file.rows, file.layout))
        for file_id, file in files
        if not file.fault
    ]
    assert_same_rows(
        rerun_df,
        [
            (file_id, layout, *row)
            for file_id, layout, rows in valid_files
            for row in rows
        ],
    )
    rejected_files = (
        WorkbookInbox(spark, f"{tmp_path}/workbook_inbox").rejected.read().collect()
    )
    expected_errors = [(file_id, file.fault) for file_id, file in files if file.fault]
    assert_same_rows(
        [(parse_file_id(row.file_path), row.reason) for row in rejected_files],
        expected_errors,
    )


def test_sweep_ingests_files_skipped_by_stream(spark, tmp_path):
    (input_dir := tmp_path / "in [box]").mkdir()
    files = {
        "invoice[1].xlsx": legacy_invoice(["A", 1]),
        "_march.xlsx": legacy_invoice(["B", 2]),
        "empty.xlsx": b"",
    }
    for name, content in files.items():
        (input_dir / name).write_bytes(content)
    job = WorkbookInbox(spark, f"{tmp_path}/job")
    for _ in range(2):
        run_available_now(spark, job.writer(str(input_dir)))
        job.sweep(str(input_dir))

    assert_same_rows(
        job.invoice_rows.read().select("account_name", "total_quantity"),
        [("A", 1), ("B", 2)],
    )
    assert_same_rows(
        job.rejected.read().drop("message"),
        [(f"file:{input_dir}/empty.xlsx", "unreadable")],
    )


def test_stream_files_limits_task_count_for_many_small_files(spark, tmp_path):
    max_tasks = max(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
    (input_dir := tmp_path / "inbox").mkdir()
    files = {input_dir / f"{i}.txt": str(i).encode() for i in range(100 * max_tasks)}
    for path, content in files.items():
        path.write_bytes(content)
    actual = []
    writer = stream_files(spark, str(input_dir)).writeStream.foreachBatch(
        lambda batch_df, _: actual.extend(collect_rows(batch_df))
    )

    with running(
        spark,
        writer.option("checkpointLocation", f"{tmp_path}/job").trigger(
            availableNow=True
        ),
    ) as query:
        query.awaitTermination()

    assert_same_rows(
        actual, [(f"file:{path}", content) for path, content in files.items()]
    )
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    assert (
        max(
            tracker.getStageInfo(stage_id).numTasks
            for job in jobs
            for stage_id in job.stageIds
        )
        <= max_tasks
    )
