"""Helpers for operators that process Arrow batches inside Spark tasks."""

import pickle
from collections.abc import Callable
from itertools import pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, inline, lit, make_valid_utf8

T = TypeVar("T")

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class WorkerSingleton(Generic[T]):
    """An object initialised lazily, once per Python worker, and reused across tasks.

    ``build`` and its closure are broadcast, so their size must be bounded. To leave enough worker
    memory for the object, Arrow batches are capped at 4 MiB unless the session already sets a
    limit. Several copies of each text batch are held in Python and in JVM off-heap memory.
    """

    def __init__(self, spark: SparkSession, build: Callable[[], T]):
        if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
            spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")
        self._slot = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self) -> T:
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["build"])()
        return cache["built"]


def sanitize_text(column: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into columns, replacing existing columns with the same names.

    The generator prevents Catalyst from re-evaluating the struct for a downstream filter.
    """
    fields = inline(array(struct))
    return df.drop(*df.select(fields).columns).select("*", fields)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at ``offsets``, given in elements, not bytes."""
    byte_offsets = pa.array(offsets * data.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, treating null lists as empty."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the offsets of a numeric list array."""
    return lists.flatten().to_numpy(), lengths_to_offsets(list_lengths(lists))


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal keys."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


def chunk_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into contiguous chunks, each smaller than ``limit`` plus the size of one row."""
    starts = find_run_starts(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    return [slice(start, end) for start, end in pairwise([0, *starts[1:], len(sizes)])]


def chunk_texts(texts: pa.Array, limit: int) -> list[slice]:
    """Apply `chunk_by_size` to byte lengths, bounding task memory for any Spark batch size."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), limit)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    mixed = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)
