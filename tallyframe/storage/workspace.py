"""Scratch space in the folder that the cluster shares as `spark.checkpoint.dir`."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyframe.session import run_concurrently, is_local
from tallyframe.storage.filesystem import FileSystemClient
from tallyframe.storage.publishing import write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Local sessions fall back to the warehouse directory."""
    if configured_dir := _configured_folder(spark):
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return spark.conf.get("spark.sql.warehouse.dir")


def _configured_folder(spark: SparkSession) -> str | None:
    return (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )


def _workspace(spark: SparkSession) -> str:
    return f"{shared_folder(spark).rstrip('/')}/tallyframe"


def output_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return `output_dir` if given, otherwise a unique path in the shared directory for this job run.

    If neither `output_dir` nor a shared directory is set, the output is deleted when the application exits.
    """
    if output_dir:
        return output_dir.rstrip("/")
    parent = _workspace(spark)
    if _configured_folder(spark):
        return f"{parent}/{job_name}-{uuid4().hex[:12]}"
    return FileSystemClient(spark, parent).create_until_exit(parent, job_name)


def state_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return a job-specific subdirectory of `output_folder` for state that persists between runs."""
    return f"{output_folder(spark, output_dir, job_name)}/{job_name}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in this context on exit, so long-running streams do not accumulate them."""
    with ExitStack() as stack:
        token = _scope.set(stack)
        try:
            yield
        finally:
            _scope.reset(token)


def scratch_folder(spark: SparkSession) -> str:
    """Create a shared directory that is deleted when the enclosing `scratch_scope`, or else the application, exits."""
    parent = _workspace(spark)
    fs = FileSystemClient(spark, parent)
    if (scope := _scope.get()) is not None:
        return scope.enter_context(fs.temporary(parent, "scratch"))
    return fs.create_until_exit(parent, "scratch")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once by writing it to a scratch table and reading it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, it also allows downstream
    column pruning and gives the optimizer accurate size statistics.
    """
    return write_table(rows, f"{scratch_folder(rows.sparkSession)}/rows")


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently; see `materialize`."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )
