"""Tests for micro-batch processing and mid-batch crash recovery in the streaming jobs."""

from dataclasses import replace
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyframe.errors import FolderInUseError
from tallyframe.layouts import CUSTOMER, SUMMARY
from tallyframe.plans import streams, streams_sql
from tallyframe.sources.books import SCHEMAS, StreamingBooks
from tallyframe.storage.tables import BatchedTable
from tallyframe.streaming.batches import run_available_now, running
from tallyframe.streaming.daily_shipments import DailyShipments
from tallyframe.streaming.line_matching import LineMatching
from tallyframe.streaming.overbilling_alerts import OverbillingAlerts
from tallyframe.streaming.unbooked_alerts import UnbookedAlerts
from tests.helpers import (
    arrow_table,
    assert_matches_sql,
    assert_same_rows,
    create_books,
    make_entry,
    timestamp_at_day,
    make_line,
)


class Inbox:
    """Input directories for test data and the streaming sources that read them."""

    def __init__(self, spark, folder: Path):
        self._folder, self._numbers = folder, count()
        for name in SCHEMAS:
            (folder / name).mkdir(parents=True)
        self.books = StreamingBooks(spark, str(folder))

    def drop(self, **tables: list[dict]) -> None:
        for name, rows in tables.items():
            pq.write_table(arrow_table(name, rows), self._folder / "unfinished")
            (self._folder / "unfinished").rename(
                self._folder / name / f"{next(self._numbers)}.parquet"
            )

    def deliver(self, writer, **tables: list[dict]) -> None:
        self.drop(**tables)
        run_available_now(self.books.spark, writer)


@pytest.fixture
def inbox(spark, tmp_path) -> Inbox:
    return Inbox(spark, tmp_path / "inbox")


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (streams.stream_summary_reconciliation, streams_sql.LIVE_REPORT),
        (streams.stream_legacy_matching, streams_sql.MATCHED_PAIRS),
        (streams.stream_invoice_only_alerts, streams_sql.UNBOOKED_ALERTS),
        (streams.stream_overbilling_alerts, streams_sql.OVERBILLING_ALERTS),
        (streams.stream_daily_shipments, streams_sql.DAILY_SHIPMENTS),
    ],
    ids=["report", "matching", "unbooked", "overbilling", "shipments"],
)
def test_exactly_once_output_after_crash_at_each_write(
    spark, awkward_dir, tmp_path, monkeypatch, job, statement
):
    original_add_batch = BatchedTable.add_batch
    crashed_paths = set()

    def write_then_crash(table, batch_name, df):
        original_add_batch(table, batch_name, df)
        if batch_name == "batch-1" and table.path not in crashed_paths:
            crashed_paths.add(table.path)
            raise RuntimeError("made-up crash")

    monkeypatch.setattr(BatchedTable, "add_batch", write_then_crash)
    for attempt in count():
        assert attempt == len(crashed_paths)
        try:
            result_df = job(spark, awkward_dir, str(tmp_path))
            break
        except StreamingQueryException as error:
            assert "made-up crash" in str(error)
    assert crashed_paths
    assert_matches_sql(result_df, awkward_dir, statement)


def test_unbooked_alert_waits_for_ledger_watermark_and_is_never_retracted(
    spark, inbox, tmp_path
):
    job = UnbookedAlerts(spark, str(tmp_path))
    writer = job.writer(inbox.books.ledger(), inbox.books.lines(CUSTOMER))

    def get_alerted_and_pending() -> tuple[set, set]:
        return tuple(
            {row.account_name for row in df.collect()}
            for df in (job.alerts.read(), job.pending())
        )

    days = {"met": 0, "missed": 0, "open": 40}
    inbox.deliver(
        writer,
        invoice_customer=[
            make_line(name, 1, received_at=timestamp_at_day(day))
            for name, day in days.items()
        ],
    )
    assert get_alerted_and_pending() == (set(), {"met", "missed", "open"})

    inbox.deliver(
        writer, ledger_entries=[make_entry("met", 1, received_at=timestamp_at_day(30))]
    )
    assert get_alerted_and_pending() == (set(), {"missed", "open"})

    inbox.deliver(
        writer, ledger_entries=[make_entry(None, 1, received_at=timestamp_at_day(30.1))]
    )
    assert get_alerted_and_pending() == ({"missed"}, {"open"})

    inbox.deliver(
        writer,
        ledger_entries=[make_entry("missed", 1, received_at=timestamp_at_day(31))],
    )
    job.close()
    job.close()
    deadlines_df = job.alerts.read().select("account_name", "due_at")
    assert_same_rows(
        deadlines_df, [("missed", timestamp_at_day(30)), ("open", timestamp_at_day(70))]
    )


def test_overbilling_alert_fires_once_and_ignores_duplicate_lines(
    spark, inbox, tmp_path
):
    job = OverbillingAlerts(spark, str(tmp_path))
    ledger_df = create_books(
        spark, tmp_path / "books", ledger_entries=[make_entry("A", 5)]
    ).ledger()
    writer = job.writer(ledger_df, inbox.books.lines(SUMMARY))
    lines = [
        make_line("A", units, line_id=day, received_at=timestamp_at_day(day))
        for day, units in enumerate([4, 1, 2, -7, 9])
    ]

    inbox.deliver(writer, invoice_summary=lines[:1])
    inbox.deliver(writer, invoice_summary=lines[:4])
    inbox.deliver(writer, invoice_summary=lines[4:])

    assert_same_rows(
        job.alerts.read().select("line_id", "booked", "billed_so_far"), [(2, 5, 7)]
    )


def test_daily_shipments_deduplicates_lines_regardless_of_lateness(
    spark, inbox, tmp_path
):
    job = DailyShipments(spark, str(tmp_path))
    writer = job.writer(inbox.books.lines())
    first_line, late_line = (
        make_line(
            "A",
            2,
            line_id=day,
            shipped_at=timestamp_at_day(0),
            received_at=timestamp_at_day(day),
        )
        for day in (14, 900)
    )

    inbox.deliver(writer, invoice_legacy=[first_line, late_line])
    inbox.deliver(writer, invoice_legacy=[first_line], invoice_summary=[first_line])

    assert_same_rows(
        job.totals.read().drop("ship_day"),
        [("legacy", 2, 4, 1, 2), ("summary", 1, 2, 0, 0)],
    )


def test_running_query_processes_new_files_and_preserves_session_config(
    spark, inbox, tmp_path
):
    job = DailyShipments(spark, str(tmp_path))
    original_conf = spark.conf.getAll

    with running(spark, job.writer(inbox.books.lines())) as query:
        for line_id in (1, 2):
            inbox.drop(invoice_summary=[make_line("A", 3, line_id=line_id)])
            # Wait twice: the first call may return after a file listing that started before the file was written.
            query.processAllAvailable()
            query.processAllAvailable()
            assert_same_rows(
                job.totals.read().select("line_count", "units"),
                [(line_id, 3 * line_id)],
            )

    assert not query.isActive and spark.conf.getAll == original_conf


def test_job_rejects_checkpoint_from_different_job(spark, inbox, tmp_path):
    DailyShipments(spark, str(tmp_path)).writer(inbox.books.lines())
    with pytest.raises(FolderInUseError, match="DailyShipments"):
        UnbookedAlerts(spark, str(tmp_path)).writer(
            inbox.books.ledger(), inbox.books.lines()
        )


@pytest.mark.parametrize(
    "kind", [DailyShipments, LineMatching, OverbillingAlerts, UnbookedAlerts]
)
def test_single_month_batch_scans_only_matching_partition(
    spark, inbox, tmp_path, monkeypatch, kind
):
    monthly_arrivals = [
        (month, {"received_at": timestamp_at_day(30.5 * month - 15)})
        for month in range(1, 13)
    ]
    entries = [
        make_entry("A", 1, month, **arrival) for month, arrival in monthly_arrivals
    ]
    lines = [
        make_line(name, 2, month, **arrival)
        for month, arrival in monthly_arrivals
        for name in "AB"
    ]
    static_books = create_books(spark, tmp_path / "books", ledger_entries=entries)
    ledger_args = {DailyShipments: [], OverbillingAlerts: [static_books.ledger()]}.get(
        kind, [inbox.books.ledger()]
    )
    writer = kind(spark, f"{tmp_path}/job").writer(
        *ledger_args, inbox.books.lines(SUMMARY)
    )
    inbox.deliver(writer, ledger_entries=entries, invoice_summary=lines)

    original_scan = BatchedTable._scan
    scanned_partitions = set()

    def scan_spy(table, *args):
        df = original_scan(table, *args)
        scanned_partitions.update(
            Path(path).parent.name for path in df.inputFiles() if table.dated_by
        )
        return df

    monkeypatch.setattr(BatchedTable, "_scan", scan_spy)
    inbox.deliver(
        writer,
        invoice_summary=[
            make_line("A", 1, 12, line_id=99, received_at=timestamp_at_day(360))
        ],
    )
    assert scanned_partitions == {"month=2024-12-01"} or (
        kind is UnbookedAlerts and not scanned_partitions
    )


def test_backlog_is_processed_in_size_limited_batches(spark, inbox, tmp_path):
    for line_id in range(3):
        inbox.drop(invoice_summary=[make_line("A", 2, line_id=line_id)])
    job = DailyShipments(spark, f"{tmp_path}/job")
    run_available_now(
        spark, job.writer(replace(inbox.books, bytes_per_batch=1).lines())
    )
    assert len(job.totals.batch_names()) == 3
    assert_same_rows(job.totals.read().select("line_count", "units"), [(3, 6)])
