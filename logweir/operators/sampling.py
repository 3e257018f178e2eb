"""Sample rows to detect hot keys. Sampling affects only partitioning, never query results."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from logweir.session import CHUNK_ROWS, KEYS_PER_TASK

_SAMPLES_PER_CHUNK = 16
# When sizing chunks, one wide row counts as this many regular rows.
_WIDE_ROW_THRESHOLD = 128
_PARTITION_COUNT_CONF_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


@dataclass(frozen=True)
class KeySample:
    """A small sample for skew detection. A key is hot if its rows fill both a chunk and a split.

    Attributes:
        rows: The sampled rows.
        per_chunk: Number of sampled rows representing one chunk, the smallest unit worth
            splitting off.
        pieces: Number of equal-sized splits of the input needed to keep shuffle tasks balanced.
    """

    rows: DataFrame
    per_chunk: int
    pieces: int

    @classmethod
    def of(cls, df: DataFrame, wide: bool = False) -> Self:
        spark = df.sparkSession
        chunk_rows = math.ceil(
            CHUNK_ROWS.of(spark) / (_WIDE_ROW_THRESHOLD if wide else 1)
        )
        samples_per_chunk = min(_SAMPLES_PER_CHUNK, chunk_rows)
        num_tasks = max(
            int(spark.conf.get(key) or 0) for key in _PARTITION_COUNT_CONF_KEYS
        )
        sampled = df.sample(samples_per_chunk / chunk_rows, seed=0)
        return cls(sampled, samples_per_chunk, num_tasks * KEYS_PER_TASK.of(spark))
