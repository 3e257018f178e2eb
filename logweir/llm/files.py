"""Read and write binary files directly from Spark tasks, on any file system PyArrow supports.

File names include a content hash, so a retried task either rewrites an identical file or creates a
new one. An output's index, a Parquet table committed by Spark, determines which files belong to it.
"""

import os
import uuid
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from logweir.sources.folders import Folder


@dataclass(frozen=True)
class BinaryFolder:
    """A directory identified by a URI that resolves to the same location on every node."""

    uri: str

    def add(self, suffix: str, content: bytes, number: int = 0) -> str:
        """Atomically write this task's file with the given sequence number and return its name."""
        context = TaskContext.get()
        prefix = f"{context.partitionId():06d}-{number:05d}-" if context else ""
        name = f"{prefix}{xxhash.xxh3_64_hexdigest(content)}{suffix}"
        fs, base_path = FileSystem.from_uri(self.uri)
        staging_path = os.path.join(base_path, f"_{uuid.uuid4()}")
        with fs.open_output_stream(staging_path, compression=None) as stream:
            stream.write(content)
        fs.move(staging_path, os.path.join(base_path, name))
        return name

    def open(self, name: str) -> pa.NativeFile:
        fs, base_path = FileSystem.from_uri(self.uri)
        return fs.open_input_file(os.path.join(base_path, name))


def binary_folder(spark: SparkSession, path: str) -> BinaryFolder:
    return BinaryFolder(Folder(spark, path).uri())


def create_output_folder(spark: SparkSession, path: str) -> BinaryFolder:
    """Create the output directory, raising if it already contains a committed output.

    Files left over from a failed run are harmless.
    """
    if Folder(spark, index_path(path)).exists():
        raise FileExistsError(f"{path} already holds an output")
    Folder(spark, path).create()
    return binary_folder(spark, path)


def index_path(folder: str) -> str:
    return f"{folder}/index"
