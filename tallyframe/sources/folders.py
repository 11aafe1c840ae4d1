"""Read folders recursively into rows of `file_path` and `content`, regardless of how the files are named.

Spark's built-in file sources treat `invoice[1].xlsx` as a glob, and silently skip `_march.csv` and empty files, so
this module lists folders on the executors. Only paths are shuffled; each file is opened by the task that decodes it.
"""

import os
import re
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, substr
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from tallyframe.errors import InputError
from tallyframe.functions.evaluation import pushdown_barrier
from tallyframe.session import MAX_BYTES_PER_BATCH, shuffle_partitions
from tallyframe.storage.filesystem import FileSystemClient, get_executor_filesystem

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "size": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)
CONTENT_BYTES_PER_BATCH = 16 * 1024**2

# Artifacts written by Hadoop, Spark and this library: markers, checksums, and uncommitted or superseded output.
IGNORED_NAME_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_superseded|(_staging|\.unfinished)-\w+|\..+\.crc"
)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the file at `path`, or every file under it, including empty files."""
    return load_file_contents(list_files(spark, path).select("file_path"))


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """List `file_path`, `size` and `modified_at` for files at or under `paths`, excluding `IGNORED_NAME_PATTERN`.

    A single task lists the top level of each path, and the subfolders are then listed in parallel.
    """
    roots = []
    for path in paths:
        fs = FileSystemClient(spark, path)
        if not fs.exists(path):
            raise InputError(f"There is no file or folder {path}")
        roots.append(fs.absolute(path))

    def expand_folders(listing_df: DataFrame, recursive: bool) -> DataFrame:
        return listing_df.mapInArrow(
            lambda batches: _list_folders(batches, recursive),
            from_arrow_schema(LISTING_SCHEMA),
        )

    root_path = explode(lit(sorted(set(roots))).cast("array<string>")).alias(
        "file_path"
    )
    roots_df = spark.range(1, numPartitions=1).select(
        root_path, lit(None).cast("long").alias("size")
    )
    top_level_df = expand_folders(roots_df, False)
    return expand_folders(
        top_level_df.repartition(shuffle_partitions(spark), "file_path"), True
    )


def load_file_contents(files_df: DataFrame) -> DataFrame:
    """Repartition `files_df` by `file_path` to balance the tasks, then load each file's `content`."""
    partitioned_df = files_df.repartition(
        shuffle_partitions(files_df.sparkSession), "file_path"
    )
    return partitioned_df.mapInArrow(
        _with_contents,
        StructType([*files_df.schema, StructField("content", BinaryType())]),
    )


def read_output_files(spark: SparkSession, folder: str) -> DataFrame:
    """Like `read_files`, but use Spark's file source. Meant for this library's output, whose file names are safe."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(_escape_glob(folder))
    )
    return files_df.select(col("path").alias("file_path"), "content")


def stream_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the files under `folder`, except those reported by `list_skipped_files`."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    files_df = reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=MAX_BYTES_PER_BATCH
    ).load(_escape_glob(folder))
    # Without the coalesce, Spark starts a task for every 32 files, however small, even though only paths are read.
    paths_df = files_df.select("path").coalesce(spark.sparkContext.defaultParallelism)
    # The barrier is needed because the optimizer removes a coalesce that is directly followed by a shuffle.
    return load_file_contents(
        paths_df.select(pushdown_barrier(col("path")).alias("file_path"))
    )


def list_skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the `file_path` of the empty or hidden files under `folder`, which Spark's file sources skip."""
    relative_path = substr(
        "file_path", lit(len(FileSystemClient(spark, folder).absolute(folder)) + 1)
    )
    is_hidden = relative_path.rlike(r"/(\.|_[^/=]*(/|\z))")
    return (
        list_files(spark, folder)
        .where((col("size") == 0) | is_hidden)
        .select("file_path")
    )


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _list_folders(
    batches: Iterator[pa.RecordBatch], recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each row whose size is null with a listing of its path. Subfolders not yet listed get a null size."""
    for batch in batches:
        if len(files := batch.filter(batch["size"].is_valid())):
            # Spark passes timestamps in the session time zone, and all batches of a task must share one schema.
            yield files.cast(LISTING_SCHEMA)
        pending_paths = batch["file_path"].filter(batch["size"].is_null()).to_pylist()
        for rows in batched(
            (row for path in pending_paths for row in _walk(path, recursive)), 10_000
        ):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=LISTING_SCHEMA)


def _walk(path: str, recursive: bool) -> Iterator[tuple]:
    fs, fs_path = get_executor_filesystem(path)
    if (file_info := fs.get_file_info(fs_path)).is_file:
        yield path, file_info.size, file_info.mtime
        return
    for entry in _entries(fs, fs_path):
        if IGNORED_NAME_PATTERN.fullmatch(entry.base_name) or entry.type not in (
            FileType.File,
            FileType.Directory,
        ):
            continue
        if entry.is_file or not recursive:
            yield f"{path}/{entry.base_name}", (
                entry.size if entry.is_file else None
            ), entry.mtime
        else:
            yield from _walk(f"{path}/{entry.base_name}", recursive)


def _entries(fs: FileSystem, folder: str) -> Iterator[FileInfo]:
    """Iterate over the direct children of `folder`. Local file systems are listed lazily to handle large folders."""
    if isinstance(fs, LocalFileSystem):
        return (fs.get_file_info(entry.path) for entry in os.scandir(folder))
    return iter(fs.get_file_info(FileSelector(folder)))


def _with_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, path in enumerate(batch["file_path"].to_pylist(), start=1):
            fs, fs_path = get_executor_filesystem(path)
            with fs.open_input_file(fs_path) as stream:
                contents.append(stream.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= CONTENT_BYTES_PER_BATCH or end == len(batch):
                yield batch[end - len(contents) : end].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0
