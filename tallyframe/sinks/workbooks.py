"""Export reports as two-sheet workbooks, built and written on the executors."""

from collections.abc import Iterable, Iterator
from datetime import date
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    get,
    lit,
    pmod,
    raise_error,
    row_number,
    substring_index,
    url_encode,
    when,
    xxhash64,
)

from tallyframe.errors import SheetTooLongError
from tallyframe.functions.dates import format_python_report_date
from tallyframe.layouts import MATCHED, REPORT_PARTS
from tallyframe.operators.comparison import Comparison
from tallyframe.operators.joins import lookup_join
from tallyframe.session import shuffle_partitions
from tallyframe.sinks.files import FolderWriter, write_partitions
from tallyframe.sinks.reports import REPORT_PREFIX, report_folder
from tallyframe.sinks.xlsx import Sheet, encode_workbook, row_xml
from tallyframe.sources.blocks import decode_files, explode_rows
from tallyframe.sources.folders import read_output_files
from tallyframe.sources.xlsx import MAX_ROWS, read_all_sheets
from tallyframe.storage.publishing import publishing
from tallyframe.storage.workspace import materialize, scratch_scope

ROWS_PER_WORKBOOK = 100_000
NO_TAB = -1


def write_workbooks(
    report_df: DataFrame, folder: str, max_rows: int = MAX_ROWS
) -> None:
    """Write one workbook per `file_name` in `report_df`, ordered by `report_row` if that column is present.

    A row with a null `row_kind` is a placeholder that ensures its workbook is created. Rows beyond a sheet's
    `max_rows` overflow to sheets after the first two, e.g. `Matched Accounts (2)`. An existing workbook in `folder`
    is left untouched if its content is identical, and superseded otherwise. Each task streams its sorted rows and
    keeps at most one compressed workbook in memory.
    """

    def write_partition(writer: FolderWriter, records: Iterator[tuple]) -> None:
        for file_name, workbook_records in groupby(records, itemgetter(0)):
            writer.update(file_name, encode_workbook(_iter_sheets(workbook_records)))

    write_partitions(_sheet_rows(report_df, max_rows), folder, write_partition)


def _sheet_rows(report_df: DataFrame, max_rows: int) -> DataFrame:
    """Return each row's `file_name`, 0-based `tab` and `xml`, partitioned by workbook and sorted for writing."""
    cell_columns = ["account_name", "first_quantity", "total_quantity", "difference"]
    partitioned_df = report_df.withColumns(
        {
            "part_no": (col("row_kind") != MATCHED.kind).cast("int"),
            "first_quantity": coalesce("ccd_quantity", "total_ccd_value"),
        }
    ).repartition(shuffle_partitions(report_df.sparkSession), "file_name")
    sort_keys = map(
        asc_nulls_last,
        ["report_row"] if "report_row" in report_df.columns else cell_columns,
    )
    row_index = (
        row_number().over(
            Window.partitionBy("file_name", "part_no").orderBy(*sort_keys)
        )
        - 1
    )
    tab = floor(col("place") / (max_rows - 1)) * len(REPORT_PARTS) + col("part_no")
    numbered_df = partitioned_df.withColumn("place", row_index).withColumn(
        "tab", coalesce(tab, lit(NO_TAB))
    )

    name, *quantities = map(col, cell_columns)
    xml = row_xml(col("place") % (max_rows - 1) + 2, name, quantities)
    return numbered_df.sortWithinPartitions("file_name", "tab", "place").select(
        "file_name", "tab", xml.alias("xml")
    )


def _iter_sheets(records: Iterable[tuple]) -> Iterator[Sheet]:
    """Yield one workbook's sheets from its `_sheet_rows` records. Every report part gets a sheet, even if empty."""

    def build_sheet(tab: int, rows: Iterable[str] = ()) -> Sheet:
        overflow_no, part_no = divmod(tab, len(REPORT_PARTS))
        part = REPORT_PARTS[part_no]
        return (
            (
                f"{part.sheet_name} ({overflow_no + 1})"
                if overflow_no
                else part.sheet_name
            ),
            part.headers,
            rows,
        )

    next_tab = 0
    for tab, sheet_records in groupby(
        (record for record in records if record[1] != NO_TAB), itemgetter(1)
    ):
        yield from map(build_sheet, range(next_tab, min(tab, len(REPORT_PARTS))))
        yield build_sheet(tab, map(itemgetter(2), sheet_records))
        next_tab = tab + 1
    yield from map(build_sheet, range(next_tab, len(REPORT_PARTS)))


def export_workbook(report_df: DataFrame, output_dir: str, run_date: date) -> str:
    """Export a report as a single dated workbook and return its path. An empty report still gets headers."""
    spark = report_df.sparkSession
    path = f"{report_folder(output_dir, run_date)}.xlsx"
    with publishing(spark, path) as staging_path:
        folder, _, file_name = staging_path.rpartition("/")
        with_placeholder_df = report_df.unionByName(
            spark.range(1), allowMissingColumns=True
        )
        write_workbooks(
            with_placeholder_df.withColumn("file_name", lit(file_name)), folder
        )
    return path


def export_workbooks(
    comparison: Comparison,
    output_dir: str,
    run_date: date,
    rows_per_workbook: int = ROWS_PER_WORKBOOK,
    max_rows: int = MAX_ROWS,
) -> str:
    """Export a report of any size as workbooks in a dated folder, and return that folder.

    Each workbook covers one comparison group, and an account's rows in a group are never split across workbooks.
    Files are named like `reconciliation_2024-03-01_part2_Nov_15_2024.xlsx`; the part label is omitted if the group
    fits in one workbook. If a single account exceeds the sheet row limit, nothing is published.
    """
    spark = comparison.rows.sparkSession
    folder = report_folder(output_dir, run_date)
    suffix = lit(f"{format_python_report_date(run_date)}.xlsx")
    labels = [
        coalesce(url_encode(col(column).cast("string")), lit("none"))
        for column in comparison.by
    ]
    with publishing(spark, folder) as staging_dir, scratch_scope():
        report_df = materialize(
            comparison.rows.withColumn(
                "report", concat_ws("_", lit(REPORT_PREFIX), *labels)
            )
        )
        with_parts_df = _with_parts(report_df, rows_per_workbook, max_rows)
        write_workbooks(
            with_parts_df.withColumn(
                "file_name", concat_ws("_", "report", "part", suffix)
            ),
            staging_dir,
            max_rows,
        )
    return folder


def _with_parts(
    report_df: DataFrame, rows_per_workbook: int, max_rows: int
) -> DataFrame:
    """Assign each row to a `part` of its `report` by account hash. Large accounts get a dedicated part."""
    account_keys = ["account_name", "report"]
    account_sizes_df = (
        report_df.groupBy(*account_keys)
        .count()
        .withColumn("is_large", col("count") > rows_per_workbook / 10)
    )
    # Null out the names of regular-sized accounts so they aggregate into one row per report.
    large_account_name = when(col("is_large"), col("account_name")).alias(
        "account_name"
    )
    group_sizes_df = materialize(
        account_sizes_df.groupBy("report", "is_large", large_account_name).agg(
            F.sum("count").alias("size")
        )
    )
    large_accounts_df = group_sizes_df.where("is_large")
    if overflow := large_accounts_df.where(col("size") >= max_rows).first():
        raise SheetTooLongError(
            f"The account {overflow.account_name!r} has {overflow.size:,} rows in {overflow.report}, "
            f"but a sheet holds {max_rows - 1:,} below its header"
        )
    part_counts_df = group_sizes_df.where(~col("is_large")).select(
        "report", ceil(col("size") / rows_per_workbook).alias("parts")
    )
    joined_df = lookup_join(
        lookup_join(report_df, large_accounts_df, account_keys, "left"),
        part_counts_df,
        ["report"],
        "left",
        skewed_like=report_df,
    )

    account_hash = xxhash64("account_name")
    dedicated_part = concat(lit("account"), F.hex(account_hash))
    shared_part = concat(
        lit("part"), (pmod(account_hash, col("parts")) + 1).cast("string")
    )
    return joined_df.withColumn(
        "part",
        when(col("is_large"), dedicated_part).when(col("parts") > 1, shared_part),
    )


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the data rows of all report workbooks in `folder`, with their `file_name` and `sheet_name`."""
    files_df = read_output_files(spark, folder).select(
        substring_index("file_path", "/", -1).alias("file_name"), "content"
    )
    error_expr = raise_error(concat_ws(": ", "file_name", "error"))
    blocks_df = decode_files(files_df, read_all_sheets)
    rows_df = explode_rows(
        blocks_df.withColumn(
            "rows", when(col("error").isNull(), col("rows")).otherwise(error_expr)
        )
    )

    sheet_name, text_columns = get("cells", 0), {}
    for part in REPORT_PARTS:
        for position, column in enumerate(part.columns, start=1):
            cell_text = when(
                sheet_name.startswith(part.sheet_name), get("cells", position)
            )
            text_columns[column] = cell_text.otherwise(text_columns.get(column))
    typed_columns = (
        text.cast("string" if name == "account_name" else "double").alias(name)
        for name, text in text_columns.items()
    )
    return rows_df.select("file_name", sheet_name.alias("sheet_name"), *typed_columns)
