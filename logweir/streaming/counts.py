"""Streaming running counts. Partial aggregation reduces hot keys before the shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline
from pyspark.sql.streaming import StreamingQuery

from logweir.operators.parking import (
    PARKED_SPEED_THRESHOLD,
    compute_parking_counts,
    parse_positions,
)
from logweir.operators.records import to_topic_records
from logweir.operators.traffic import find_hot_keys
from logweir.operators.words import word_counts
from logweir.sources.incremental import KeyedTable
from logweir.streaming.sink import Sink

_HOT_KEYS_SCHEMA = """
    topic string, topic_records bigint,
    hot array<struct<msg_key: string, estimated_records: bigint>>"""


def count_words(
    documents: DataFrame, sink: Sink, topic: str = "stream-output"
) -> StreamingQuery:
    """Publish updates to each word's running count, keyed by word."""
    df = word_counts(documents)
    return sink.update(to_topic_records(df, topic, col("word"), col("occurrences")))


def count_parking(
    gps_lines: DataFrame,
    sink: Sink,
    topic: str = "frequent-parking",
    parked_below: float = PARKED_SPEED_THRESHOLD,
    precision: int = 7,
) -> StreamingQuery:
    """Publish counts of parked readings per vehicle and cell, keyed by ``vehicle@geohash``."""
    df = compute_parking_counts(parse_positions(gps_lines), parked_below, precision)
    return sink.update(
        to_topic_records(df, topic, col("location_key"), col("parked_count"))
    )


def track_hot_keys(
    topic_log: DataFrame, sink: Sink, share: float = 0.01
) -> StreamingQuery:
    """Maintain a table of each topic's hot keys, using fixed-size state per topic."""
    table = _open_hot_key_table(topic_log.sparkSession, sink.output)
    return sink.for_each_batch(
        find_hot_keys(topic_log, share), table.upsert, mode="update"
    )


def read_hot_keys(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the current output of `track_hot_keys`, with one row per topic and key."""
    topics_df = _open_hot_key_table(spark, output_path).read()
    return topics_df.select("topic", inline("hot"), "topic_records")


def _open_hot_key_table(spark: SparkSession, output_path: str) -> KeyedTable:
    return KeyedTable(spark, output_path, _HOT_KEYS_SCHEMA, keys=["topic"])
