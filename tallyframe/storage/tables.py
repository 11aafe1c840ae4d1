"""Parquet tables updated in named batches, for merges and streaming jobs.

A table is a directory with one numbered subdirectory per batch. Each batch is committed atomically by a single
rename. Writes are idempotent: a batch whose name already exists is skipped. Only one job may write to a
table at a time. A DataFrame returned by `read` is a snapshot and is not affected by later batches.
"""

import logging
import re
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct, trunc
from pyspark.sql.types import StructType

from tallyframe.operators.joins import null_safe_join
from tallyframe.storage.filesystem import FileSystemClient
from tallyframe.storage.publishing import publishing

logger = logging.getLogger(__name__)

BATCH_FOLDER_PATTERN = re.compile(r"\d{8}-(?P<name>[\w.-]+)")
BATCH_NO = "batch_no"
MONTH_PARTITION_COLUMN = "month"
# A compacted batch replaces the preceding `count` live batches, which are all one `level` lower.
COMPACTED_BATCH_PATTERN = re.compile(
    r"compacted-(?P<count>\d+)-to-level-(?P<level>\d+)-at-\d+"
)


class BatchedTable:
    """Base class for tables stored as batches. Subclasses define how the batches are combined.

    If `dated_by` names a date column, each batch is partitioned by month, and reads filtered by date scan only
    the matching partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, dated_by: str | None = None
    ):
        self.spark = spark
        self.path = path
        self.dated_by = dated_by
        self.columns = StructType.fromDDL(schema).names
        self._schema = StructType.fromDDL(f"{schema}, {BATCH_NO} int")
        self._folders = FileSystemClient(spark, path)

    def batch_names(self) -> list[str]:
        """Return the table's batch names, oldest first."""
        return list(self._batches())

    def add_batch(self, name: str, df: DataFrame) -> None:
        """Write `df` as batch `name`, unless that batch already exists."""
        batches = self._batches()
        if name in batches:
            logger.info("%s has the batch %s already", self.path, name)
            return
        if not BATCH_FOLDER_PATTERN.fullmatch(
            batch_dir := f"{len(batches):08d}-{name}"
        ):
            raise ValueError(
                f"A batch name holds only letters, digits, '.', '_' and '-', unlike {name!r}"
            )
        partition_cols = (
            {MONTH_PARTITION_COLUMN: trunc(self.dated_by, "month")}
            if self.dated_by
            else {}
        )
        batch_df = df.select(*self.columns, lit(len(batches)).alias(BATCH_NO))
        with publishing(self.spark, f"{self.path}/{batch_dir}") as staging_path:
            batch_df.withColumns(partition_cols).write.partitionBy(
                *partition_cols
            ).parquet(staging_path)

    def read_batch(self, name: str) -> DataFrame:
        """Read the rows of a single batch."""
        return self._scan([self._batches()[name]]).drop(BATCH_NO)

    def _batches(self) -> dict[str, str]:
        """Return a mapping of batch name to path, oldest first."""
        matches = filter(
            None, map(BATCH_FOLDER_PATTERN.fullmatch, self._folders.children(self.path))
        )
        return {match["name"]: f"{self.path}/{match[0]}" for match in matches}

    def _scan(
        self, paths: Sequence[str], dates: Collection[date] | None = None
    ) -> DataFrame:
        if dates is not None:
            months = {f"{MONTH_PARTITION_COLUMN}={day.replace(day=1)}" for day in dates}
            paths = [
                f"{path}/{month}"
                for path in paths
                for month in self._folders.children(path)
                if month in months
            ]
        df = (
            self.spark.read.schema(self._schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )
        if not paths:
            # limit(0) marks the relation as empty, so the optimizer can eliminate joins with this table.
            return df.limit(0)
        return df if dates is None else df.where(col(self.dated_by).isin(list(dates)))


class SnapshotTable(BatchedTable):
    """A table where each batch is a full snapshot that replaces the previous one."""

    def replace(self, name: str, df: DataFrame) -> None:
        self.add_batch(name, df)

    def read(self) -> DataFrame:
        return self._scan(list(self._batches().values())[-1:]).drop(BATCH_NO)


class CompactingTable(BatchedTable):
    """A table that combines its batches on read and applies tiered compaction.

    Every `max_batches` batches at one level are compacted into a single batch at the next level. Read and write
    amplification both grow logarithmically with the number of batches written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        dated_by: str | None = None,
        max_batches: int = 16,
    ):
        super().__init__(spark, path, schema, dated_by)
        self.max_batches = max_batches

    def read(
        self, dates: Collection[date] | None = None, without_batch: str | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to `dates`. `without_batch` may name the latest batch to exclude it."""
        return self._combined(
            [path for _, name, path in self._live_batches() if name != without_batch],
            dates,
        )

    def _combined(
        self, paths: Sequence[str], dates: Collection[date] | None = None
    ) -> DataFrame:
        return self._scan(paths, dates).drop(BATCH_NO)

    def _compact_and_add(self, name: str, df: DataFrame) -> None:
        while (
            len(candidates := self._live_batches()[-self.max_batches :])
            == self.max_batches
        ):
            levels, _, paths = zip(*candidates)
            if levels[0] != levels[-1] or name in (batches := self._batches()):
                break
            self.add_batch(
                f"compacted-{len(paths)}-to-level-{levels[0] + 1}-at-{len(batches)}",
                self._combined(paths),
            )
        self.add_batch(name, df)

    def _live_batches(self) -> list[tuple[int, str, str]]:
        """Return the level, name and path of each batch not yet replaced by compaction, oldest first."""
        live_batches = []
        for name, path in self._batches().items():
            if compacted_match := COMPACTED_BATCH_PATTERN.fullmatch(name):
                del live_batches[-int(compacted_match["count"]) :]
            live_batches.append(
                (int(compacted_match["level"]) if compacted_match else 0, name, path)
            )
        return live_batches


class AppendTable(CompactingTable):
    """An append-only table."""

    def append(self, name: str, df: DataFrame) -> None:
        """Append `df` as batch `name`, unless that batch already exists."""
        self._compact_and_add(name, df)


class KeyedTable(CompactingTable):
    """A merge-on-read table with one row per key. Batches hold only changed rows; reads return the latest per key.

    If set, `dated_by` must be one of the `keys`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        **options,
    ):
        super().__init__(spark, path, schema, **options)
        self.keys = list(keys)

    def upsert(self, name: str, df: DataFrame) -> None:
        """Upsert `df` as batch `name`, unless that batch already exists. `df` must have at most one row per key."""
        self._compact_and_add(name, df)

    def _combined(
        self, paths: Sequence[str], dates: Collection[date] | None = None
    ) -> DataFrame:
        base_df = self._scan(paths[:1], dates).drop(BATCH_NO)
        if len(paths) <= 1:
            return base_df
        changes_df = self._scan(paths[1:], dates)
        unchanged_df = null_safe_join(
            base_df, changes_df.select(*self.keys), self.keys, "left_anti"
        )
        if len(paths) > 2:
            latest_record = max_by(
                struct(*changes_df.drop(*self.keys).columns), BATCH_NO
            ).alias("newest")
            changes_df = (
                changes_df.groupBy(*self.keys)
                .agg(latest_record)
                .select(*self.keys, "newest.*")
            )
        return unchanged_df.unionByName(changes_df.select(*self.columns))
