"""Resumable backfill that writes one dated CSV report per historical month and layout."""

import calendar
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    element_at,
    format_string,
    last_day,
    lit,
    raise_error,
    split,
    when,
)

from tallyframe.functions.dates import format_report_date, format_python_report_date
from tallyframe.functions.quantities import sum_units
from tallyframe.layouts import (
    ACCOUNT_NAME,
    DIFFERENCE,
    INVOICE_ONLY,
    MATCHED,
    REPORT_PARTS,
    TOTAL_CCD_VALUE,
    TOTALLED_LAYOUTS,
    ReportPart,
)
from tallyframe.operators.comparison import (
    Comparison,
    account_totals,
    compare,
    line_level_rows,
)
from tallyframe.session import run_concurrently
from tallyframe.sources.xlsx import MAX_ROWS
from tallyframe.storage.filesystem import FileSystemClient
from tallyframe.storage.publishing import publish_table, replace_folder
from tallyframe.storage.workspace import materialize, scratch_scope

logger = logging.getLogger(__name__)

# These options preserve commas, quotes, backslashes, line breaks and leading or trailing spaces in names.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
COMMIT_MARKER = "finished.json"
COMMIT_MARKER_SCHEMA = "billing_month date, layout string, report_date string, matched bigint, invoice_only bigint"
# Manifest aggregates as (report part, column to sum, output column).
MANIFEST_SUMS = [
    (MATCHED, DIFFERENCE, "difference_sum"),
    (INVOICE_ONLY, TOTAL_CCD_VALUE, "invoice_only_sum"),
]


class Report(NamedTuple):
    """The report for one month and layout, dated the last day of the month."""

    billing_month: date
    layout: str

    @property
    def report_date(self) -> str:
        month = self.billing_month
        return format_python_report_date(
            month.replace(day=calendar.monthrange(month.year, month.month)[1])
        )

    @property
    def name(self) -> str:
        return f"{self.layout}_{self.report_date}"


def _report_name() -> Column:
    return concat_ws("_", "layout", format_report_date(last_day("billing_month")))


def list_expected_reports(lines: DataFrame) -> list[Report]:
    """List one report per month and layout in `lines`, oldest first. The number of months bounds the collect."""
    return sorted(
        Report(*row)
        for row in lines.select("billing_month", "layout").distinct().collect()
    )


def backfill(
    entries: DataFrame,
    lines: DataFrame,
    reports: Sequence[Report],
    output_dir: str,
    max_reports: int | None = None,
) -> list[Report]:
    """Write up to `max_reports` of the uncommitted `reports` and return those written.

    A report is a `<layout>_<date>` directory containing `matched` and `invoice_only`. It is committed once its
    commit marker, which is written last, exists. All reports in a run share one comparison, which reads only
    their months.
    """
    spark = entries.sparkSession
    fs = FileSystemClient(spark, output_dir)
    pending = [
        report
        for report in reports
        if not fs.exists(f"{output_dir}/{report.name}/{COMMIT_MARKER}")
    ]
    logger.info("%d of %d reports are not finished", len(pending), len(reports))
    pending = pending[:max_reports]
    if not pending:
        return []

    with fs.temporary(output_dir, "_staging") as staging_dir, scratch_scope():
        row_counts = _write_csv(
            materialize(_reconcile_reports(entries, lines, pending)), staging_dir
        )
        for report in pending:
            counts = {
                part.kind: row_counts.get((report.name, part.kind), 0)
                for part in REPORT_PARTS
            }
            _commit_report(fs, report, counts, staging_dir, output_dir)
    return pending


def _reconcile_reports(
    entries: DataFrame, lines: DataFrame, reports: Sequence[Report]
) -> DataFrame:
    month = col("billing_month")
    in_scope = lit(False)
    for layout in sorted({report.layout for report in reports}):
        months = [report.billing_month for report in reports if report.layout == layout]
        in_scope |= (col("layout") == layout) & month.isin(months)
    ledger = entries.where(
        month.isin(sorted({report.billing_month for report in reports}))
    )
    is_totalled = col("layout").isin(TOTALLED_LAYOUTS)
    grain = ["billing_month", "layout"]
    account_level = compare(
        ledger,
        account_totals(lines.where(in_scope & is_totalled), grain),
        ["billing_month"],
        totalled=True,
    )
    line_level = compare(
        ledger,
        line_level_rows(lines.where(in_scope & ~is_totalled), grain),
        ["billing_month"],
    )
    return account_level.unionByName(line_level).withColumn("report", _report_name())


def _write_csv(df: DataFrame, staging_dir: str) -> dict[tuple[str, str], int]:
    """Write both parts of every report in `df` and return the row counts keyed by report and part."""

    def write_part(part: ReportPart) -> None:
        writer = Comparison(df, ("report",)).part(part).write.partitionBy("report")
        # Line breaks in names make a CSV file unsplittable, so cap each file at the spreadsheet row limit.
        writer.options(**CSV_OPTIONS, maxRecordsPerFile=MAX_ROWS - 1).csv(
            f"{staging_dir}/{part.kind}"
        )

    collect_counts = df.groupBy("report", "row_kind").count().collect
    row_counts, *_ = run_concurrently(
        df.sparkSession,
        collect_counts,
        *(partial(write_part, part) for part in REPORT_PARTS),
    )
    return {(name, kind): count for name, kind, count in row_counts}


def _commit_report(
    fs: FileSystemClient,
    report: Report,
    counts: Mapping[str, int],
    staging_dir: str,
    output_dir: str,
) -> None:
    """Move one report's files from `staging_dir` to `output_dir`, then publish its commit marker."""
    for part in REPORT_PARTS:
        part_dir = f"{staging_dir}/{report.name}/{part.kind}"
        if counts[part.kind]:
            fs.rename(f"{staging_dir}/{part.kind}/report={report.name}", part_dir)
        else:
            fs.write_text(f"{part_dir}/part-00000.csv", ",".join(part.headers) + "\n")
    replace_folder(fs, f"{staging_dir}/{report.name}", f"{output_dir}/{report.name}")
    commit_metadata = {**report._asdict(), "report_date": report.report_date, **counts}
    fs.write_text(
        f"{staging_dir}/{COMMIT_MARKER}", json.dumps(commit_metadata, default=str)
    )
    fs.rename(
        f"{staging_dir}/{COMMIT_MARKER}", f"{output_dir}/{report.name}/{COMMIT_MARKER}"
    )


def write_manifest(
    spark: SparkSession, reports: Sequence[Report], output_dir: str
) -> DataFrame:
    """Read back the committed `reports`, then publish and return their row counts and sums as `manifest`.

    Fails if a report's row counts do not match its commit marker.
    """

    def build_paths(name: str) -> list[str]:
        return [f"{output_dir}/{report.name}/{name}" for report in reports]

    def extract_report_name(levels_up: int) -> Column:
        return element_at(split("_metadata.file_path", "/"), -1 - levels_up).alias(
            "report"
        )

    manifest = (
        spark.read.schema(COMMIT_MARKER_SCHEMA)
        .json(build_paths(COMMIT_MARKER))
        .select("*", extract_report_name(1))
    )
    for part, header, sum_col in MANIFEST_SUMS:
        schema = ", ".join(
            f"`{name}` {'string' if name == ACCOUNT_NAME else 'double'}"
            for name in part.headers
        )
        reader = spark.read.schema(schema).options(
            **CSV_OPTIONS, positiveInf="Infinity", negativeInf="-Infinity"
        )
        records = reader.csv(
            build_paths(part.kind), multiLine=True, mode="FAILFAST"
        ).select(extract_report_name(2), header)
        count_col = f"{part.kind}_rows"
        stats = records.groupBy("report").agg(
            F.count("*").alias(count_col), sum_units(header).alias(sum_col)
        )
        manifest = manifest.join(stats, "report", "left").withColumns(
            {
                count_col: coalesce(count_col, lit(0)),
                sum_col: when(col(count_col).isNull(), 0.0).otherwise(col(sum_col)),
            }
        )
    counts_match = (col("matched_rows") == col("matched")) & (
        col("invoice_only_rows") == col("invoice_only")
    )
    mismatch_error = raise_error(
        format_string(
            "The files of %s do not hold the rows that were written", "report"
        )
    )
    validated = manifest.select(
        "billing_month",
        "layout",
        when(counts_match, col("report_date"))
        .otherwise(mismatch_error)
        .alias("report_date"),
        "matched_rows",
        "invoice_only_rows",
        "difference_sum",
        "invoice_only_sum",
    )
    return publish_table(validated, f"{output_dir}/manifest")
