"""Hadoop file system helpers and temporary folders under the shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import unquote

from pyspark.sql import SparkSession

_temp_folders: ContextVar[list[Folder] | None] = ContextVar("scratch", default=None)


class Folder:
    """A path on any Hadoop-compatible file system available to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    @classmethod
    def of_uri(cls, spark: SparkSession, uri: str) -> Folder:
        """Build a `Folder` from a percent-encoded URI, as returned by `DataFrame.inputFiles`."""
        return cls(spark, unquote(uri))

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def stream_path(self) -> str:
        """Return this path as a directory or glob, since file streams reject plain file paths."""
        parent, slash, name = self.path.rpartition("/")
        return (
            f"{parent}{slash}{{{name}}}"
            if self._files.isFile(self._handle)
            else self.path
        )

    def uri(self) -> str:
        return self._files.makeQualified(self._handle).toUri().toASCIIString()

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self._files.getContentSummary(self._handle).getLength()

    def numbered(self, prefix: str = "") -> list[int]:
        """Return the numeric suffixes of entries named ``<prefix><number>``, in ascending order."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._handle)
        )
        suffixes = (
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )
        return sorted(int(suffix) for suffix in suffixes if suffix.isdigit())

    def create(self) -> None:
        self._files.mkdirs(self._handle)

    def move_to(self, target: Folder) -> None:
        """Rename this folder to ``target``, which must not already exist."""
        if target.exists() or not self._files.rename(self._handle, target._handle):
            raise OSError(f"cannot move {self.path} to {target.path}")

    @contextmanager
    def staged(self) -> Iterator[str]:
        """Yield a staging path and rename it to this folder if the block succeeds.

        Requires atomic renames, as streaming checkpoints do. Spark ignores names that start
        with an underscore, so readers never see the output of a failed write.
        """
        staging = (
            Folder(self.spark, self._handle.getParent().toString()) / f"_{uuid.uuid4()}"
        )
        yield staging.path
        staging.move_to(self)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Folder:
        """Create a shared temp folder, deleted on `scratch_scope` exit or else at shutdown."""
        folder = cls(spark, _get_shared_temp_root(spark)) / f"logweir-{uuid.uuid4()}"
        folder.create()
        if (scoped_folders := _temp_folders.get()) is None:
            folder._files.deleteOnExit(folder._handle)
        else:
            scoped_folders.append(folder)
        return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the temporary folders this thread creates in the block and delete them on exit."""
    scoped_folders: list[Folder] = []
    token = _temp_folders.set(scoped_folders)
    try:
        yield
    finally:
        _temp_folders.reset(token)
        for folder in scoped_folders:
            folder._files.delete(folder._handle, True)


def new_temp_path(spark: SparkSession) -> str:
    """Return an unused path in a new `Folder.temporary`, accessible to all executors."""
    return f"{Folder.temporary(spark).path}/data"


def _get_shared_temp_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"
