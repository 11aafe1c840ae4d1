"""Recover ledger files that were rejected for their encoding, delimiter, header spelling or a few invalid records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    least,
    lit,
    lower,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyframe.functions.cells import format_csv_field
from tallyframe.functions.headers import missing_columns_message, header_index
from tallyframe.layouts import ACCOUNT_NAME, CCD_QUANTITY, LEDGER_HEADERS
from tallyframe.operators import uploads
from tallyframe.operators.joins import lookup_join, prefilter_by_keys
from tallyframe.operators.sheets import is_unreadable, extract_line_fields
from tallyframe.sinks.files import upload_file_name, write_files
from tallyframe.sources.blocks import decode_files, explode_rows, first_blocks
from tallyframe.sources.ledger_csv import decode_ledgers, reread_records
from tallyframe.storage.publishing import publish_table, publish_tables, publishing
from tallyframe.storage.workspace import materialize, scratch_scope

KEY = "ledger_file_id"


def repair_ledgers(files: DataFrame, output_dir: str) -> DataFrame:
    """Reparse the `files` that fail validation and return each of their data records with its `fault`, if any.

    Decoding falls back from UTF-8 to Latin-1, semicolon delimiters are accepted, and headers are matched
    case-insensitively on ASCII letters and digits only. Under `output_dir`, `ledgers` holds one CSV of valid
    records per recovered file, `records` the returned table, `to_retype` the invalid records, and `beyond_repair`
    the files that still lack a required column or have no header at all.
    """
    with scratch_scope():
        rejected_ids = materialize(
            uploads.rejected(
                uploads.validate_ledgers(decode_ledgers(files), KEY), KEY
            ).select(KEY)
        )
        reparsed = materialize(
            decode_files(prefilter_by_keys(files, rejected_ids, [KEY]), reread_records)
        )
        blocks = _normalize_headers(
            lookup_join(reparsed, rejected_ids, [KEY], "left_semi")
        )
        is_recovered = (least("name_col", "quantity_col") >= 0).eqNullSafe(True)
        records = publish_table(
            _validate_records(blocks.where(is_recovered)), f"{output_dir}/records"
        )

        with publishing(files.sparkSession, f"{output_dir}/ledgers") as staging_path:
            write_files(
                _build_csv_files(
                    first_blocks(blocks).where(is_recovered),
                    records.where("fault IS NULL"),
                ),
                staging_path,
            )
        unrecoverable = (
            first_blocks(blocks)
            .where(~is_recovered)
            .select(
                KEY,
                when(col("error").isNull(), "missing_columns")
                .otherwise("unreadable")
                .alias("reason"),
                coalesce("error", missing_columns_message(col("header"))).alias(
                    "message"
                ),
            )
        )
        publish_tables(
            {
                "to_retype": records.where("fault IS NOT NULL"),
                "beyond_repair": unrecoverable,
            },
            output_dir,
        )
    return records


def _normalize_headers(blocks: DataFrame) -> DataFrame:
    """Canonicalize the required headers, ignoring case and punctuation, and add their column indexes."""

    def normalize(header: Column) -> Column:
        return lower(regexp_replace(header, "[^A-Za-z0-9]", ""))

    def canonicalize(header: Column) -> Column:
        return coalesce(
            *(
                when(normalize(header) == normalize(lit(required)), required)
                for required in LEDGER_HEADERS
            ),
            header,
        )

    header = col("header")
    column_indexes = {
        "name_col": header_index(header, ACCOUNT_NAME),
        "quantity_col": header_index(header, CCD_QUANTITY),
    }
    return blocks.withColumn("header", transform(header, canonicalize)).withColumns(
        column_indexes
    )


def _validate_records(blocks: DataFrame) -> DataFrame:
    field_count = size("cells")
    parse_error = when(field_count == 0, "open_quote").when(
        field_count > size("header"), "too_long"
    )
    rows = explode_rows(blocks).withColumns(
        {"fault": parse_error, "cells": when(parse_error.isNull(), col("cells"))}
    )
    return extract_line_fields(rows, KEY, "row_no", "fault").select(
        KEY,
        col("row_no").alias("record_no"),
        "account_name",
        "quantity_text",
        col("quantity").alias("ccd_quantity"),
        coalesce("fault", when(is_unreadable(), "bad_quantity")).alias("fault"),
    )


def _build_csv_files(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return each CSV's `file_name` and `content`. A file's lines came from a single value, so they fit in one row."""
    line = concat(
        format_csv_field(col("account_name")),
        lit(","),
        format_csv_field(col("quantity_text")),
        lit("\n"),
    )
    sorted_lines = sort_array(collect_list(struct("record_no", line.alias("line"))))[
        "line"
    ]
    files_with_lines = files.select(KEY).join(
        records.groupBy(KEY).agg(sorted_lines.alias("lines")), KEY, "left"
    )
    content = concat_ws("", lit(",".join(LEDGER_HEADERS) + "\n"), "lines").cast(
        "binary"
    )
    return files_with_lines.select(
        upload_file_name(KEY, "csv").alias("file_name"), content.alias("content")
    )
