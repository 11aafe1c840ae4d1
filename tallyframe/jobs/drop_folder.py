"""Pair the ledgers and invoices in a shared drop folder that has no pairing metadata."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    lower,
    substring_index,
    xxhash64,
)

from tallyframe.operators import uploads
from tallyframe.operators.file_pairs import most_similar_ledgers
from tallyframe.operators.joins import left_join_totals, lookup_join
from tallyframe.sources.folders import list_files, load_file_contents
from tallyframe.sources.ledger_csv import decode_ledgers
from tallyframe.sources.xlsx import decode_workbooks
from tallyframe.storage.publishing import publish_tables
from tallyframe.storage.workspace import materialize, materialize_all, scratch_scope

PATH_COLUMN = "file_path"


def pair_folder_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    upload_log: DataFrame | None = None,
) -> DataFrame:
    """Match each workbook under `input_dir` to its ledger file; see `most_similar_ledgers`.

    `upload_log` optionally provides the `file_id` and `uploaded_at` of each `file_path`. They default to a hash of
    the path and the file's modification time. Writes three tables under `output_dir`: `pairs` (the result),
    `requests` (a comparison request per pair) and `unusable` (each rejected file and its reason). Quantities are
    ignored.
    """
    with scratch_scope():
        files = materialize(
            _with_file_metadata(list_files(spark, input_dir), upload_log)
        )
        csv_files, xlsx_files = (
            files.where(col("ending") == extension) for extension in ("csv", "xlsx")
        )
        ledgers, workbooks = materialize_all(
            decode_ledgers(load_file_contents(csv_files.select(PATH_COLUMN))),
            decode_workbooks(load_file_contents(xlsx_files.select(PATH_COLUMN))),
        )
        invalid_files = materialize(_find_invalid_files(files, ledgers, workbooks))

        def get_file_accounts(source_files: DataFrame, rows: DataFrame) -> DataFrame:
            valid_files = source_files.join(invalid_files, PATH_COLUMN, "left_anti")
            joined = left_join_totals(
                valid_files, rows.select(PATH_COLUMN, "account_name"), [PATH_COLUMN]
            )
            return joined.select("file_id", "uploaded_at", "account_name")

        ledger_accounts = get_file_accounts(
            csv_files, uploads.ledger_rows(ledgers, PATH_COLUMN)
        )
        pairs = materialize(
            most_similar_ledgers(
                ledger_accounts,
                get_file_accounts(
                    xlsx_files, uploads.workbook_lines(workbooks, PATH_COLUMN)
                ),
            )
        )
        tables = {
            "pairs": pairs,
            "requests": _build_requests(pairs, csv_files, xlsx_files),
            "unusable": invalid_files,
        }
        return publish_tables(tables, output_dir)["pairs"]


def _with_file_metadata(files: DataFrame, upload_log: DataFrame | None) -> DataFrame:
    metadata = {"file_id": xxhash64(PATH_COLUMN), "uploaded_at": col("modified_at")}
    if upload_log is not None:
        files = files.join(
            upload_log.select(PATH_COLUMN, *metadata), PATH_COLUMN, "left"
        )
        metadata = {name: coalesce(name, default) for name, default in metadata.items()}
    return files.withColumns(
        {**metadata, "ending": lower(substring_index(PATH_COLUMN, ".", -1))}
    )


def _find_invalid_files(
    files: DataFrame, ledgers: DataFrame, workbooks: DataFrame
) -> DataFrame:
    unsupported_files = files.where(~col("ending").isin("csv", "xlsx")).select(
        PATH_COLUMN,
        lit("unknown_kind").alias("reason"),
        lit("The name ends with neither .csv nor .xlsx").alias("message"),
    )
    rejected_workbooks = uploads.rejected(
        uploads.validate_workbooks(workbooks, PATH_COLUMN), PATH_COLUMN
    ).where("reason != 'bad_quantity'")
    return (
        uploads.find_rejected_ledgers(ledgers, PATH_COLUMN)
        .unionByName(rejected_workbooks)
        .unionByName(unsupported_files)
    )


def _build_requests(
    pairs: DataFrame, csv_files: DataFrame, xlsx_files: DataFrame
) -> DataFrame:
    """Build `run_requests` rows plus both file paths. Each request uses its workbook's id and the later upload time."""
    metadata_cols = ["file_id", PATH_COLUMN, "uploaded_at"]
    enriched_pairs = pairs.join(
        xlsx_files.select(*metadata_cols).toDF(
            "workbook_id", "workbook_path", "billed_at"
        ),
        "workbook_id",
    )
    ledger_metadata = csv_files.select(*metadata_cols).toDF(
        "ledger_file_id", "ledger_path", "booked_at"
    )
    return lookup_join(
        enriched_pairs, ledger_metadata, ["ledger_file_id"], skewed_like=pairs
    ).select(
        col("workbook_id").alias("request_id"),
        "ledger_file_id",
        "workbook_id",
        greatest("booked_at", "billed_at").alias("requested_at"),
        "ledger_path",
        "workbook_path",
    )
