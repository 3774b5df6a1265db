"""Hadoop file system paths and shared storage for intermediate tables."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_FILES_PER_TASK = 32

_temporary_tables: ContextVar[list[OwnedPath]] = ContextVar("temporary_tables")
_local_folders: dict[str, str] = {}


class StoragePath:
    """A file or folder accessed using the Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike | StoragePath):
        if path is None or not str(path).strip():
            raise ValueError("A path must not be empty")
        self.spark = spark
        self._text = str(path)

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self._text.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self._text.rstrip("/").rpartition("/")[2]

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def modified_at(self) -> int:
        return self._fs.getFileStatus(self._path).getModificationTime()

    def child_names(self) -> list[str]:
        """Return the sorted names of this folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: str | bytes = "") -> None:
        """Create this file atomically, failing if it already exists."""
        temp_file = StoragePath(
            self.spark, self._path.getParent().toString()
        ).new_child("_draft")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: StoragePath) -> None:
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def new_child(self, prefix: str) -> OwnedPath:
        return OwnedPath(self, prefix)


class OwnedPath(StoragePath):
    """A newly generated, unique path. Only these paths can be deleted, as they cannot hold pre-existing data."""

    def __init__(self, parent: StoragePath, prefix: str):
        super().__init__(parent.spark, parent / f"{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)

    def remove_at_exit(self) -> None:
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)


def get_checkpoint_folder(spark: SparkSession) -> StoragePath:
    """The folder named by ``spark.checkpoint.dir``. A one-process session without it gets a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return StoragePath(spark, checkpoint_dir)
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    if sc.applicationId not in _local_folders:
        folder = StoragePath(spark, f"file:{tempfile.gettempdir()}").new_child(
            "hiremarts"
        )
        folder.remove_at_exit()
        _local_folders.setdefault(sc.applicationId, str(folder))
    return StoragePath(spark, _local_folders[sc.applicationId])


def create_scratch_folder(spark: SparkSession, label: str) -> OwnedPath:
    """Create a folder on shared storage, deleted when the application or enclosing ``temporary_tables`` block exits."""
    folder = get_checkpoint_folder(spark).new_child(f"hiremarts-{label}")
    folder.remove_at_exit()
    _temporary_tables.get([]).append(folder)
    return folder


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete the scratch folders created in the block so they do not accumulate in long-running jobs."""
    scratch_folders = []
    token = _temporary_tables.set(scratch_folders)
    try:
        yield
    finally:
        _temporary_tables.reset(token)
        for folder in scratch_folders:
            folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and return a DataFrame that reads it back.

    Use this for an expensive result that is read several times, or to truncate lineage in a loop. Unlike a
    cache, the files survive executor loss and give the planner accurate size statistics.
    """
    spark = df.sparkSession
    path = str(create_scratch_folder(spark, "step"))
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_partitioned(
    df: DataFrame, partition_col: str, num_partitions: int, folder: OwnedPath
) -> DataFrame:
    """Write ``df`` partitioned by ``partition_col`` and return a DataFrame that reads all partitions back.

    ``num_partitions`` is the column's number of distinct values. Each task writes one file per value it sees, so
    with many values the data is first rebalanced by the column. That shuffle still splits skewed values across tasks.
    """
    output_df = (
        df.hint("rebalance", partition_col) if num_partitions > _FILES_PER_TASK else df
    )
    output_df.write.mode("append").partitionBy(partition_col).parquet(str(folder))
    return df.sparkSession.read.schema(df.schema).parquet(str(folder))
