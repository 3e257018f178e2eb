"""Detect missed delivery deadlines by correlating the record and delivery streams.

A stream-stream join would buffer every delivery of a record under one state key. Instead, the
streams are unioned and aggregated, which reduces redeliveries before the shuffle. The sliding
windows are twice the deadline in length and overlap by half. A record created in the first half
of a window is due in the second, so only two deliveries need checking: the latest in the first
half and the earliest in the second.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.times import (
    to_event_time,
    from_micros,
    interval_literal,
    to_millis,
)
from logweir.operators.basics import union_all
from logweir.operators.records import data_records, filter_topics
from logweir.sources.folders import Folder
from logweir.sources.topics import read_topics
from logweir.streaming.checkpoints import has_readable_state, read_state
from logweir.streaming.sink import Sink

_POSITION_COLUMNS = ("log_offset", "partition_no")
_OVERDUE_SCHEMA = """
    topic string, partition_no int, log_offset bigint, msg_value string, due_at timestamp_ntz"""
# Must match the order of the aggregates in `_overdue`: the state store does not keep their aliases.
_PENDING_SCHEMA = (
    "struct<created: timestamp, msg_value: string, early: timestamp, late: timestamp>"
)
_PROGRESS_SCHEMA = "records_until timestamp, deliveries_until timestamp"


def flag_overdue(
    topic_log: DataFrame,
    deliveries: DataFrame,
    sink: Sink,
    clock_ticks: DataFrame | None = None,
    topic: str = "tasks",
    group_id: str = "workers",
    deadline: timedelta = timedelta(seconds=5),
    lateness: timedelta = timedelta(seconds=1),
) -> StreamingQuery:
    """Publish the records of a topic that a consumer group did not receive within ``deadline``.

    A record's result is final by the time both streams are ``2 * deadline + lateness`` past its
    creation. An idle or finished stream stalls the watermark, so ``clock_ticks`` can be used to
    advance it: each ``tick_at`` asserts that both streams are complete up to that time.
    """
    progress_df = _restore_watermark_stream(topic_log.sparkSession, sink.checkpoint)
    if clock_ticks is not None:
        tick = to_event_time(col("tick_at"))
        progress_df = union_all(
            progress_df, clock_ticks.select(tick, tick).toDF(*progress_df.columns)
        )

    def add_watermark(df: DataFrame, time_col: str, progress_col: str) -> DataFrame:
        """Apply a watermark, adding timestamp-only progress rows to advance it."""
        timed_df = df.withColumn("at", to_event_time(col(time_col)))
        ticks_df = progress_df.select(col(progress_col).alias("at")).dropna()
        return union_all(timed_df, ticks_df).withWatermark(
            "at", f"{to_millis(lateness) + 1} milliseconds"
        )

    records_df = data_records(topic_log, topic).select(
        *_POSITION_COLUMNS, "msg_value", "created_at"
    )
    group_df = filter_topics(deliveries, topic).filter(col("group_id") == group_id)
    events_df = union_all(
        add_watermark(records_df, "created_at", "records_until"),
        add_watermark(
            group_df.select(*_POSITION_COLUMNS, "received_at"),
            "received_at",
            "deliveries_until",
        ),
    )
    return sink.append(
        _overdue(events_df, deadline).withColumn("topic", lit(f"{topic}-overdue"))
    )


def read_overdue(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the records published by `flag_overdue`."""
    return read_topics(spark, output_path, schema=_OVERDUE_SCHEMA)


def _overdue(events_df: DataFrame, deadline: timedelta) -> DataFrame:
    event_time = col("at")
    deadline_ms = to_millis(deadline)
    window = F.window(
        event_time, f"{2 * deadline_ms} milliseconds", f"{deadline_ms} milliseconds"
    )
    in_first_half = event_time < col("window.start") + interval_literal(deadline)
    is_record = col("created_at").isNotNull()
    is_delivery = col("received_at").isNotNull()
    created = col("created")
    on_time = (col("early") >= created) | (
        col("late") <= created + interval_literal(deadline)
    )
    return (
        events_df.withColumn("window", window)
        .filter(in_first_half | is_delivery)
        .groupBy(*_POSITION_COLUMNS, "window")
        .agg(
            F.max(when(is_record, event_time)).alias("created"),
            F.max("msg_value").alias("msg_value"),
            F.max(when(is_delivery & in_first_half, event_time)).alias("early"),
            F.min(when(is_delivery & ~in_first_half, event_time)).alias("late"),
        )
        .filter(created.isNotNull() & ~coalesce(on_time, lit(False)))
        .withColumn(
            "due_at", from_micros(unix_micros(created)) + interval_literal(deadline)
        )
        .select(*_POSITION_COLUMNS, "msg_value", "due_at")
    )


def _restore_watermark_stream(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return a stream that restores each input's event-time progress after a restart.

    Spark checkpoints only the minimum of the two watermarks. Without this stream, an input that
    was ahead but is now idle would stall the global watermark and block all output.
    """
    folder = Folder(spark, checkpoint) / "progress"
    folder.create()
    if has_readable_state(spark, checkpoint):
        state = col("value").cast(_PENDING_SCHEMA)
        progress_df = read_state(spark, checkpoint).select(
            F.max(state["created"]).alias("records_until"),
            F.max(state["early"]).alias("deliveries_until"),
        )
        progress_df.write.mode("append").parquet(folder.path)
    return spark.readStream.schema(_PROGRESS_SCHEMA).parquet(folder.path)
