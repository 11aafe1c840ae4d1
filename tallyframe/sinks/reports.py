"""Write the dated report, publishing the matched and invoice-only tables atomically."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tallyframe.functions.dates import format_python_report_date
from tallyframe.layouts import (
    ACCOUNT_NAME,
    INVOICE_ONLY,
    MATCHED,
    REPORT_PARTS,
    TOTAL_CCD_VALUE,
    TOTAL_QUANTITY,
    column_name,
)
from tallyframe.operators.comparison import Comparison
from tallyframe.session import run_concurrently
from tallyframe.storage.filesystem import FileSystemClient
from tallyframe.storage.publishing import publishing, write_tables_by_column

REPORT_PREFIX = "reconciliation"


def report_folder(output_dir: str, run_date: date) -> str:
    """Return the report path for `run_date`, e.g. `<output_dir>/reconciliation_Nov_15_2024`."""
    return f"{output_dir}/{REPORT_PREFIX}_{format_python_report_date(run_date)}"


def write_report(
    comparison: Comparison,
    folder: str,
    split: bool = True,
    attachments: Mapping[str, DataFrame] | None = None,
) -> Comparison:
    """Write `matched`, `invoice_only` and any `attachments` under `folder`, and return the stored report.

    With `split`, the output is partitioned by the comparison's grouping columns. Within a group, `invoice_only` is
    sorted by account across files, and `matched` only within each file. A failed run leaves an existing report
    in place; a successful run overwrites it.
    """
    spark = comparison.rows.sparkSession
    with publishing(spark, folder) as staging_dir:
        run_concurrently(
            spark,
            partial(
                _write_parts, comparison, staging_dir, comparison.by if split else ()
            ),
            *(
                partial(df.write.parquet, f"{staging_dir}/{name}")
                for name, df in (attachments or {}).items()
            ),
        )

    matched_df, invoice_only_df = (
        spark.read.schema(comparison.part(part).schema)
        .parquet(f"{folder}/{part.kind}")
        .withColumnsRenamed({header: column_name(header) for header in part.headers})
        .withColumn("row_kind", lit(part.kind))
        for part in REPORT_PARTS
    )
    stored_df = matched_df.unionByName(invoice_only_df, allowMissingColumns=True)
    return Comparison(stored_df.select(*comparison.rows.columns), comparison.by)


def _write_parts(comparison: Comparison, folder: str, split_by: Sequence[str]) -> None:
    """Write both tables, evaluating the comparison once. Only the invoice-only rows need another shuffle."""
    spark = comparison.rows.sparkSession
    report_df = comparison.rows.withColumn(
        "total_quantity", coalesce("total_quantity", "total_ccd_value")
    ).select(
        "row_kind",
        *comparison.by,
        *(col(column_name(header)).alias(header) for header in MATCHED.headers),
    )
    with FileSystemClient(spark, folder).temporary(folder, "_unsorted") as unsorted_dir:
        target_paths = {
            MATCHED.kind: f"{folder}/{MATCHED.kind}",
            INVOICE_ONLY.kind: f"{unsorted_dir}/rows",
        }
        write_tables_by_column(
            report_df.sortWithinPartitions("row_kind", *comparison.by, ACCOUNT_NAME),
            "row_kind",
            target_paths,
            split_by,
        )
        unsorted_df = spark.read.schema(report_df.drop("row_kind").schema).parquet(
            target_paths[INVOICE_ONLY.kind]
        )
        # A sort sends equal keys to one partition. Adding the row index spreads a skewed account across partitions.
        sorted_df = unsorted_df.orderBy(
            *comparison.by, ACCOUNT_NAME, TOTAL_QUANTITY, "_metadata.row_index"
        )
        invoice_only_df = sorted_df.select(
            *comparison.by, ACCOUNT_NAME, col(TOTAL_QUANTITY).alias(TOTAL_CCD_VALUE)
        )
        invoice_only_df.write.partitionBy(*split_by).parquet(
            f"{folder}/{INVOICE_ONLY.kind}"
        )
