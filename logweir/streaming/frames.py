"""Streaming consumer for records written with multiple schema versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from logweir.operators.frames import decode
from logweir.operators.records import topic_or_dead_letter
from logweir.sources.schemas import USER_VERSIONS, USERS_V2, RecordSchema
from logweir.sources.topics import read_topics
from logweir.streaming.sink import Sink


def consume_frames(
    user_frames: DataFrame,
    sink: Sink,
    topic: str = "users",
    reader: RecordSchema = USERS_V2,
    writers: Sequence[RecordSchema] = USER_VERSIONS,
) -> StreamingQuery:
    """Decode frames into one table in the reader schema, and dead-letter invalid frames unchanged."""
    is_valid = col("reason").isNull()
    records = decode(user_frames, reader, writers).withColumns(
        {
            "topic": topic_or_dead_letter(topic, is_valid),
            "frame_bytes": when(~is_valid, col("frame_bytes")),
        }
    )
    return sink.append(records)


def read_consumed(
    spark: SparkSession,
    output: str,
    topic: str = "users",
    reader: RecordSchema = USERS_V2,
) -> DataFrame:
    """Read the valid records written by `consume_frames`."""
    schema = f"topic string, record_id bigint, schema_id int, {reader.ddl()}"
    return read_topics(spark, output, topic, schema=schema).drop("topic")
