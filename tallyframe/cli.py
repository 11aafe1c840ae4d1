"""Command-line interface: compare files, folders or tables, load or pair files, or run a job on stored tables."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tallyframe.errors import FolderInUseError, InputError, SheetTooLongError
from tallyframe.jobs.drop_folder import pair_folder_files
from tallyframe.jobs.files import compare_files, compare_folders
from tallyframe.jobs.large_ledgers import load_ledgers
from tallyframe.jobs.monthly_report import write_monthly_report
from tallyframe.layouts import LAYOUTS_BY_NAME
from tallyframe.plans.catalogue import JOBS
from tallyframe.session import build_session
from tallyframe.sinks.reports import report_folder
from tallyframe.storage.publishing import publish_table


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its output path and return the exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:31}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        print(
            options.action(SparkSession.getActiveSession() or build_session(), options)
        )
    except (
        AnalysisException,
        FolderInUseError,
        InputError,
        SheetTooLongError,
    ) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyframe", description="Reconcile a ledger against invoices."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs that `run` knows")

    files = subparsers.add_parser(
        "files", help="compare one ledger CSV with one invoice workbook"
    )
    files.add_argument("ledger", help="a CSV file with Account Name and CCD Quantity")
    files.add_argument("invoice", help="an XLSX file in any known layout")
    files.set_defaults(action=_compare_files)

    folders = subparsers.add_parser(
        "folders", help="compare a folder of ledgers with a folder of workbooks"
    )
    folders.add_argument("ledgers")
    folders.add_argument("invoices")
    folders.add_argument("--layout", choices=LAYOUTS_BY_NAME, required=True)
    folders.set_defaults(action=_compare_folders)

    tables = subparsers.add_parser(
        "tables", help="compare a ledger table with an invoice table, month by month"
    )
    tables.add_argument(
        "ledger",
        help="a Parquet table with billing_month, account_name and ccd_quantity",
    )
    tables.add_argument(
        "invoice",
        help="a Parquet table with billing_month and the columns of any known layout",
    )
    tables.set_defaults(action=_compare_tables)

    load = subparsers.add_parser(
        "load", help="load ledger CSV files of any size as a table"
    )
    load.add_argument(
        "ledgers",
        nargs="+",
        help="files or folders; a path like 2024-03.csv tells the billing month",
    )
    load.set_defaults(action=_load_ledgers)

    pair = subparsers.add_parser(
        "pair",
        help="find the ledger CSV that each invoice workbook in a folder belongs with",
    )
    pair.add_argument("folder")
    pair.set_defaults(action=_pair_folder)

    run = subparsers.add_parser("run", help="run a job over the stored tables")
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("tables", help="the folder that holds <table>.parquet")
    run.set_defaults(action=_run_job)

    for subparser in (files, folders, tables, load, pair, run):
        subparser.add_argument("--output", required=True, help="the folder to write to")
    for subparser in (files, folders, tables, run):
        subparser.add_argument(
            "--run-date",
            type=date.fromisoformat,
            default=date.today(),
            help="the date in report names (today)",
        )
    return parser


def _compare_files(spark: SparkSession, options: argparse.Namespace) -> str:
    return compare_files(
        spark, options.ledger, options.invoice, options.output, options.run_date
    )


def _compare_folders(spark: SparkSession, options: argparse.Namespace) -> str:
    layout = LAYOUTS_BY_NAME[options.layout]
    compare_folders(
        spark,
        options.ledgers,
        options.invoices,
        layout,
        options.output,
        options.run_date,
    )
    return report_folder(options.output, options.run_date)


def _compare_tables(spark: SparkSession, options: argparse.Namespace) -> str:
    ledger, invoice = (
        spark.read.parquet(path) for path in (options.ledger, options.invoice)
    )
    write_monthly_report(ledger, invoice, options.output, options.run_date)
    return report_folder(options.output, options.run_date)


def _load_ledgers(spark: SparkSession, options: argparse.Namespace) -> str:
    load_ledgers(spark, options.ledgers, target := f"{options.output}/ledger")
    return target


def _pair_folder(spark: SparkSession, options: argparse.Namespace) -> str:
    pair_folder_files(spark, options.folder, options.output)
    return f"{options.output}/requests"


def _run_job(spark: SparkSession, options: argparse.Namespace) -> str:
    job = JOBS[options.job]
    target = f"{options.output}/{options.job}"
    available_kwargs = {"output_dir": f"{target}_files", "run_date": options.run_date}
    job_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in inspect.signature(job).parameters
    }
    publish_table(job(spark, options.tables, **job_kwargs), target)
    return target
