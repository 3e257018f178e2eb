"""Monitor consumer group lag from streams of records and offset commits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from logweir.operators.basics import union_all
from logweir.operators.lag import compute_lag_from_offsets
from logweir.operators.offsets import GROUP_PARTITION_KEY, offset_range_aggs
from logweir.operators.records import PARTITION_COLUMNS, RECORD_ID_COLUMNS
from logweir.sources.incremental import KeyedTable
from logweir.streaming.sink import Sink

_POSITION_SCHEMA = """
    group_id string, topic string, partition_no int, start_offset bigint, end_offset bigint,
    next_offset bigint"""


def monitor_lag(
    topic_log: DataFrame, offset_commits: DataFrame, sink: Sink
) -> StreamingQuery:
    """Track each partition's end offset and each group's committed offsets. See `read_lag`.

    Both streams may arrive in any order. The state holds one row per partition and one per
    group and partition, so querying the lag never rescans the log.
    """
    committed_offset = max_by("next_offset", struct("committed_at", "next_offset"))
    # Log rows have a null group ID, so each partition's offset range aggregates into its own row.
    positions = (
        union_all(offset_commits, topic_log.select(*RECORD_ID_COLUMNS))
        .groupBy(*GROUP_PARTITION_KEY)
        .agg(*offset_range_aggs(), committed_offset.alias("next_offset"))
    )
    table = _position_table(topic_log.sparkSession, sink.output)
    return sink.for_each_batch(positions, table.upsert, mode="update")


def read_lag(spark: SparkSession, output: str) -> DataFrame:
    """Return each group's lag per partition as of the last batch of `monitor_lag`."""
    positions = _position_table(spark, output).read()
    is_commit = col("group_id").isNotNull()
    return compute_lag_from_offsets(
        positions.filter(is_commit).select(*GROUP_PARTITION_KEY, "next_offset"),
        positions.filter(~is_commit).select(
            *PARTITION_COLUMNS, "start_offset", "end_offset"
        ),
    )


def _position_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, output, _POSITION_SCHEMA, keys=GROUP_PARTITION_KEY)
