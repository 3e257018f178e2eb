"""32-bit MurmurHash2 for partitioning by key. Spark has no built-in implementation."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# MurmurHash2's multiplier, and the seed and sign mask that log producers use with it.
_MULTIPLIER = np.uint32(0x5BD1E995)
_SEED = np.uint32(0x9747B28C)
_SIGN_MASK = np.uint32(0x7FFFFFFF)


def key_hash(key: Column) -> Column:
    """Return a non-negative hash of the key's UTF-8 bytes, or null for a null key."""
    return arrow_udf(_hash_keys, "int")(key.cast("binary"))


def _hash_keys(keys: pa.Array) -> pa.Array:
    """Hash a batch of keys with vectorized MurmurHash2, consuming four bytes per key per step."""
    binary_keys = keys.fill_null(b"").cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary_keys.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_keys) + 1, 8 * binary_keys.offset
    )
    padded_data = data_buffer.to_pybytes() + bytes(4)
    word_view = np.ndarray(len(padded_data) - 3, "<u4", padded_data, strides=(1,))

    cursor, end = offsets[:-1].copy(), offsets[1:]
    state = _SEED ^ (end - cursor).astype(np.uint32)
    active = np.arange(len(binary_keys))
    while len(active := active[cursor[active] + 4 <= end[active]]):
        word = word_view[cursor[active]] * _MULTIPLIER
        state[active] = (state[active] * _MULTIPLIER) ^ (
            (word ^ (word >> 24)) * _MULTIPLIER
        )
        cursor[active] += 4

    tail = word_view[cursor] & ((1 << 8 * (end - cursor)) - 1).astype(np.uint32)
    state = np.where(cursor < end, (state ^ tail) * _MULTIPLIER, state)
    state = (state ^ (state >> 13)) * _MULTIPLIER
    hashes = ((state ^ (state >> 15)) & _SIGN_MASK).astype(np.int32)
    return pa.array(hashes, mask=keys.is_null().to_numpy(zero_copy_only=False))
