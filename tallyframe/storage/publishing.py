"""Publish output atomically by writing to a staging directory and renaming it into place."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyframe.session import run_concurrently
from tallyframe.storage.filesystem import FileSystemClient, superseded_path

logger = logging.getLogger(__name__)


@contextmanager
def publishing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging path that is renamed to `target` if the context exits without an error.

    An existing `target` stays in place until then. It is never deleted: it is archived in a sibling
    `_superseded` directory, which Spark's readers ignore. Retention is left to the data owner.
    """
    fs = FileSystemClient(spark, target)
    parent = fs.absolute(target).rpartition("/")[0]
    with fs.temporary(parent, "_staging") as staging_dir:
        yield f"{staging_dir}/output"
        replace_folder(fs, f"{staging_dir}/output", target)
    logger.info("Published %s", target)


def replace_folder(fs: FileSystemClient, source: str, target: str) -> None:
    """Rename `source` to `target`, archiving any existing `target` under `_superseded`."""
    if not fs.exists(target):
        fs.rename(source, target)
        return
    archive_path = supersede(fs, target)
    try:
        fs.rename(source, target)
    except Exception:
        fs.rename(archive_path, target)
        raise


def supersede(fs: FileSystemClient, target: str) -> str:
    """Move `target` into a sibling `_superseded` directory and return its new path."""
    archive_path = superseded_path(fs.absolute(target))
    fs.rename(target, archive_path)
    logger.info("The earlier %s is now %s", target, archive_path)
    return archive_path


def publish_table(
    rows: DataFrame, target: str, split_by: Sequence[str] = ()
) -> DataFrame:
    """Publish `rows` as a Parquet table partitioned by `split_by` and read it back."""
    spark = rows.sparkSession
    with publishing(spark, target) as staging_path:
        rows.write.partitionBy(*split_by).parquet(staging_path)
    return spark.read.schema(rows.schema).parquet(target).select(*rows.columns)


def publish_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Publish `tables` concurrently with `publish_table`, each under its own name in `output_dir`."""
    spark = next(iter(tables.values())).sparkSession
    writes = (
        partial(publish_table, df, f"{output_dir}/{name}")
        for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *writes)))


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as a Parquet table to a new directory at `path` and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables_by_column(
    rows: DataFrame,
    column: str,
    targets: Mapping[str, str],
    split_by: Sequence[str] = (),
) -> None:
    """Write several Parquet tables in one pass, routing each row to the path in `targets` for its `column` value.

    The targets must be new directories on the same file system. A target with no rows gets an empty table.
    """
    parent = next(iter(targets.values())).rpartition("/")[0]
    fs = FileSystemClient(rows.sparkSession, parent)
    with fs.temporary(parent, "_together") as staging_dir:
        rows.write.partitionBy(column, *split_by).parquet(f"{staging_dir}/rows")
        for value, target in targets.items():
            if fs.exists(partition_path := f"{staging_dir}/rows/{column}={value}"):
                fs.rename(partition_path, target)
                fs.write_text(f"{target}/_SUCCESS", "")
            else:
                rows.drop(column).limit(0).write.parquet(target)
