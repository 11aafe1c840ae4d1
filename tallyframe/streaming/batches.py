"""Helpers for running streaming queries that write micro-batches to tables."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from datetime import date
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyframe.errors import FolderInUseError
from tallyframe.session import shuffle_partitions
from tallyframe.storage.filesystem import FileSystemClient
from tallyframe.storage.workspace import materialize, scratch_scope

BatchHandler = Callable[[DataFrame, str], None]


class StreamingJob(Protocol):
    """A job that stores its checkpoint and tables in a dedicated `folder`."""

    folder: str


def for_each_batch(
    df: DataFrame, handler: BatchHandler, job: StreamingJob
) -> DataStreamWriter:
    """Build a writer that calls `handler` with each micro-batch and a batch name that is stable across replays."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, f"batch-{batch_id}")

    return df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", _checkpoint_path(df.sparkSession, job)
    )


def _checkpoint_path(spark: SparkSession, job: StreamingJob) -> str:
    """Get or create the checkpoint named after `job`. Reusing another job's would skip rows that job has processed."""
    fs = FileSystemClient(spark, job.folder)
    prefix = f"checkpoint-{type(job).__name__}-"
    checkpoints = [
        name for name in fs.children(job.folder) if name.startswith("checkpoint")
    ]
    if conflicts := [name for name in checkpoints if not name.startswith(prefix)]:
        raise FolderInUseError(
            f"{job.folder} belongs to another job: it holds {conflicts[0]}"
        )
    # Give each new checkpoint a unique name, since a stopped query may still be cleaning up the old location.
    path = (
        f"{job.folder}/{checkpoints[0] if checkpoints else prefix + uuid4().hex[:12]}"
    )
    fs.create(path)
    return path


def for_each_update(
    aggregated_df: DataFrame, handler: BatchHandler, job: StreamingJob
) -> DataStreamWriter:
    """Apply `for_each_batch` to a streaming aggregation in update mode, passing `handler` the changed groups.

    Each micro-batch is materialized first, so the streaming state is updated exactly once, even if `handler`
    reads the rows several times or skips an already committed batch without reading them.
    """
    writer = for_each_batch(
        aggregated_df,
        lambda batch_df, batch_name: handler(materialize(batch_df), batch_name),
        job,
    )
    return writer.outputMode("update")


def stream_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the default Spark configuration for streaming jobs, used for keys the session has not set."""
    num_partitions = str(shuffle_partitions(spark))
    return {
        # State grows with the number of accounts, so store it on disk rather than on the heap.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Tracking the state row count would add a read for every write.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.shuffle.partitions": num_partitions,
        # Without this limit, every batch starts one task per input file just to look up its size.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_partitions,
        # Batches never look up files from earlier batches, so the file status cache would only waste time and heap.
        "spark.sql.hive.filesourcePartitionFileCacheSize": "0",
    }


@contextmanager
def running(spark: SparkSession, writer: DataStreamWriter) -> Iterator[StreamingQuery]:
    """Run a job from its checkpoint until the context exits, temporarily applying `stream_defaults` to the session."""
    missing_conf = {
        key: value
        for key, value in stream_defaults(spark).items()
        if spark.conf.get(key, None) is None
    }
    with ExitStack() as stack:
        for key, value in missing_conf.items():
            spark.conf.set(key, value)
            stack.callback(spark.conf.unset, key)
        query = writer.start()
        stack.callback(query.stop)
        yield query


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Start a job from its checkpoint, process all available data, and stop."""
    with running(spark, writer.trigger(availableNow=True)) as query:
        query.awaitTermination()


def collect_distinct_dates(
    batch_df: DataFrame, date_col: str = "billing_month"
) -> list[date]:
    """Collect the distinct non-null dates in `batch_df`, for partition pruning when reading history.

    The result is small enough to collect because it has at most one value per calendar day.
    """
    return [day for (day,) in batch_df.select(date_col).dropna().distinct().collect()]
