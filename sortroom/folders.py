"""Hadoop FileSystem helpers and shared scratch storage for intermediate data."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_active_scratch_folders: ContextVar[list[Folder]] = ContextVar("scratch_of_block")


@dataclass(frozen=True)
class Folder:
    """A folder accessible to all executors. It may not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        depth = pattern.count("/") + 1
        statuses = self._files.globStatus(self._locate(pattern))
        if not statuses:
            return []
        # Fetch all paths as a single string to avoid one JVM call per path.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        lines = (
            self._java("scala.Predef")
            .genericWrapArray(paths)
            .mkString("\n")
            .split("\n")
        )
        return sorted("/".join(line.split("/")[-depth:]) for line in lines)

    def touch(self, name: str) -> None:
        """Create an empty file."""
        self._files.create(self._locate(name), False).close()

    def has(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._files.exists(self._locate(name))

    def is_file(self) -> bool:
        """Return whether the path points to a file."""
        return self._files.isFile(self._hadoop_path(self.path))

    def write_note(self, name: str, text: str) -> None:
        """Create or overwrite a small text file."""
        with closing(self._files.create(self._locate(name), True)) as stream:
            stream.write(text.encode())

    def read_note(self, name: str) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        if not self.has(name):
            return ""
        with closing(self._files.open(self._locate(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    @cached_property
    def uri(self) -> str:
        """The folder's URI or local path in a form that PyArrow file systems accept."""
        uri = self._files.makeQualified(self._hadoop_path(self.path)).toUri()
        is_local = uri.getScheme() == "file"
        return uri.getPath() if is_local else re.sub("^s3a:", "s3:", uri.toString())

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")

    @cached_property
    def _files(self):
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


def new_shared_folder(spark: SparkSession, purpose: str) -> Folder:
    """A fresh folder below ``spark.checkpoint.dir``, grouped by Spark application.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sortroom-"))
        root = sc.getCheckpointDir()
    name = f"sortroom-{sc.applicationId}/{purpose}-{uuid.uuid4().hex}"
    return Folder(spark, root.rstrip("/")) / name


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a shared scratch folder as Parquet and read it back.

    The result is computed once, has truncated lineage and survives executor loss. Unlike a
    checkpoint, it also supports column pruning and gives the planner accurate size statistics. The
    folder is deleted when the application or the enclosing ``short_lived_scratch`` block exits.
    """
    scratch = new_shared_folder(rows.sparkSession, "scratch")
    rows.write.parquet(scratch.path, mode="errorifexists")
    scratch._files.deleteOnExit(scratch._hadoop_path(scratch.path))
    _active_scratch_folders.get([]).append(scratch)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch.path)


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """On exit, delete the scratch folders that ``materialize`` created within this context."""
    scratch_folders: list[Folder] = []
    reset_token = _active_scratch_folders.set(scratch_folders)
    try:
        yield
    finally:
        _active_scratch_folders.reset(reset_token)
        for scratch in scratch_folders:
            path = scratch._hadoop_path(scratch.path)
            scratch._files.delete(path, True)
            scratch._files.cancelDeleteOnExit(path)
