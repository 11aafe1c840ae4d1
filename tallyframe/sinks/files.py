"""Writing single files from the executors."""

import posixpath
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import lru_cache
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    format_string,
    left,
    lit,
    md5,
    regexp_extract,
    substring_index,
)

from tallyframe.storage.filesystem import (
    FileSystemClient,
    get_executor_filesystem,
    superseded_path,
)


class FolderWriter:
    """Puts files into a shared folder from inside a task.

    A file is written under a hidden name and then renamed, so a lost, retried or speculative task never
    leaves half a file under the real name.
    """

    def __init__(self, folder: str):
        self._system, self._root = get_executor_filesystem(folder)
        self._create_folder = lru_cache(maxsize=1024)(self._system.create_dir)

    def update(self, name: str, content: bytes) -> None:
        """Make the file `name` hold `content`. One that does already is left alone, and any other is superseded."""
        if self._system.get_file_info(self._resolve(name)).is_file:
            with self._system.open_input_file(self._resolve(name)) as stream:
                if stream.read() == content:
                    return
            self.supersede(name)
        self.put(name, content)

    def supersede(self, name: str) -> None:
        """Move the file `name` to `_superseded` beside it, unless an earlier attempt of the task has."""
        kept = superseded_path(self._resolve(name))
        self._system.create_dir(posixpath.dirname(kept))
        with suppress(FileNotFoundError):
            self._system.move(self._resolve(name), kept)

    def put(self, name: str, content: bytes) -> None:
        """Write the file `name`, which may lie in a subfolder."""
        path = self._resolve(name)
        folder = posixpath.dirname(path)
        unfinished = f"{folder}/.unfinished-{uuid4().hex}"
        self._create_folder(folder)
        with self._system.open_output_stream(unfinished) as stream:
            stream.write(content)
        self._system.move(unfinished, path)

    def _resolve(self, name: str) -> str:
        if name.startswith("/") or ".." in name.split("/"):
            raise ValueError(f"{name!r} does not name a file inside the output folder")
        return posixpath.join(self._root, name)


def upload_file_name(id_column: str, ending: str) -> Column:
    """A unique name for an upload, like `c/1042.csv`. The subfolders let a large folder be listed in parallel."""
    subfolder = left(md5(col(id_column).cast("string")), lit(1))
    return format_string(f"%s/%d.{ending}", subfolder, id_column)


def upload_id(path_column: str) -> Column:
    """The id in a path that ends with an `upload_file_name`."""
    file_name = substring_index(path_column, "/", -1)
    return regexp_extract(file_name, r"(-?\d+)\.\w+$", 1).try_cast("bigint")


def write_files(files: DataFrame, folder: str) -> None:
    """Write each row's `content` to its `file_name` below `folder`."""

    def write(writer: FolderWriter, rows: Iterator[tuple]) -> None:
        for name, content in rows:
            writer.put(name, content)

    write_partitions(files.select("file_name", "content"), folder, write)


def supersede_files(files: DataFrame, folder: str) -> None:
    """Move each `file_name` below `folder` to `_superseded` beside it."""

    def move(writer: FolderWriter, rows: Iterator[tuple]) -> None:
        for (name,) in rows:
            writer.supersede(name)

    write_partitions(files.select("file_name"), folder, move)


def write_partitions(
    rows: DataFrame, folder: str, write: Callable[[FolderWriter, Iterator[tuple]], None]
) -> None:
    """Have each task `write` its share of `rows`, in their order, into `folder`."""
    folders = FileSystemClient(rows.sparkSession, folder)
    folders.create(folder)
    absolute = folders.absolute(folder)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            for batch in batches
        )
        write(FolderWriter(absolute), (row for some in columns for row in zip(*some)))
        return iter(())

    rows.mapInArrow(task, "file_name string").write.format("noop").mode("append").save()
