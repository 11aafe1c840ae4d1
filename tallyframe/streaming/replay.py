"""Replay historical data through a streaming job to backfill its tables and state before it goes live."""

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, format_string, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from tallyframe.operators.hot_keys import estimated_bytes, repartition_for_parallelism
from tallyframe.session import MAX_BYTES_PER_BATCH, run_concurrently
from tallyframe.sinks.files import write_files
from tallyframe.sources.books import StreamingBooks, Books
from tallyframe.storage.filesystem import FileSystemClient
from tallyframe.storage.intake import Increment, split_into_increments
from tallyframe.storage.publishing import publishing
from tallyframe.streaming.batches import run_available_now

# No streaming job reads these columns, and they account for most of a table's size.
UNUSED_COLUMNS = ["remark", "shipment_ref", "price_cents", "entry_kind", "territory"]

WaveWriter = Callable[[DataFrame, str], object]


class Replay:
    """Replays stored rows or files into inbox folders in waves, which are partitions by arrival time.

    The input is split into at least `waves` waves, or more if needed to keep each near the batch size limit. The job
    stops after each wave and restarts from its checkpoint for the next. Rerunning with the same `folder` resumes
    the replay and adds newly arrived data. If earlier rows have changed, the replay restarts from scratch.
    """

    def __init__(self, spark: SparkSession, folder: str, waves: int = 3):
        self.spark = spark
        self.folder = folder
        self.waves = waves
        self._folders = FileSystemClient(spark, folder)
        self._inbox = f"{folder}/inbox"
        self._deliveries: list[Increment] = []

    def tables(
        self, books: Books, *table_names: str, fixed: Sequence[str] = ()
    ) -> StreamingBooks:
        """Stage the named tables in waves with shared `received_at` boundaries and return them as streams.

        `fixed` lists static tables that the job depends on in full. Any change, even a new row, restarts the replay.
        """
        incremental_dfs, static_dfs = (
            {name: books.table(name).drop(*UNUSED_COLUMNS) for name in names}
            for names in (table_names, fixed)
        )
        self._line_up(
            incremental_dfs, list(static_dfs.values()), "received_at", _write_rows
        )
        # Files within a wave are unordered, so each wave must be processed as a single micro-batch.
        return StreamingBooks(self.spark, self._inbox, bytes_per_batch=None)

    def files(self, name: str, files: DataFrame) -> str:
        """Stage `files` (file_name, content) in waves by `uploaded_at` and return their inbox path."""
        self._line_up({name: files}, [], "uploaded_at", _write_files)
        return f"{self._inbox}/{name}"

    def run(self, writer: DataStreamWriter) -> None:
        """Move the waves into the inbox in order, processing all available data after each one."""
        names = self._folders.children(self._inbox)
        if any(self._folders.children(f"{self._inbox}/{name}") for name in names):
            run_available_now(self.spark, writer)
        for increment in self._deliveries:
            pending_waves = {
                name: self._folders.children(self._waiting(increment, name))
                for name in names
            }
            for wave in sorted(
                {
                    wave
                    for waves in pending_waves.values()
                    for wave in waves
                    if wave.startswith("wave=")
                }
            ):
                for name in (name for name in names if wave in pending_waves[name]):
                    target_path = f"{self._inbox}/{name}/{increment.number}-{wave.removeprefix('wave=')}"
                    self._folders.rename(
                        f"{self._waiting(increment, name)}/{wave}", target_path
                    )
                run_available_now(self.spark, writer)

    def _waiting(self, increment: Increment, name: str) -> str:
        return f"{self.folder}/waiting/{increment.number}/{name}"

    def _line_up(
        self,
        tables: dict[str, DataFrame],
        fixed: list[DataFrame],
        arrival_col: str,
        write_waves: WaveWriter,
    ) -> None:
        self._deliveries = split_into_increments(
            self.folder, list(tables.values()), fixed, arrival_col
        )
        total_micros = self._deliveries[-1].last - self._deliveries[0].first + 1
        estimated_batches = (
            sum(map(estimated_bytes, tables.values())) / MAX_BYTES_PER_BATCH
        )

        def stage_table(name: str) -> None:
            for increment in self._deliveries:
                if not self._folders.exists(self._waiting(increment, name)):
                    increment_micros = increment.last - increment.first + 1
                    wave_micros = math.ceil(
                        increment_micros
                        / max(
                            self.waves,
                            estimated_batches * increment_micros / total_micros,
                        )
                    )
                    wave = format_string(
                        "%06d",
                        floor(
                            (unix_micros(arrival_col) - increment.first) / wave_micros
                        ),
                    )
                    with publishing(
                        self.spark, self._waiting(increment, name)
                    ) as staging_path:
                        write_waves(
                            increment.of(tables[name], arrival_col).withColumn(
                                "wave", wave
                            ),
                            staging_path,
                        )
            self._folders.create(f"{self._inbox}/{name}")

        run_concurrently(self.spark, *(partial(stage_table, name) for name in tables))


def _write_rows(rows: DataFrame, folder: str) -> None:
    rows.write.partitionBy("wave").parquet(folder)


def _write_files(files: DataFrame, folder: str) -> None:
    prefixed_df = files.withColumn(
        "file_name", format_string("wave=%s/%s", "wave", "file_name")
    )
    write_files(repartition_for_parallelism(prefixed_df, "file_name"), folder)
