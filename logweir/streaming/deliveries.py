"""Streaming consumers that deduplicate deliveries so each record is processed once."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.times import to_event_time, interval_literal, to_millis
from logweir.operators.basics import latest, union_all
from logweir.operators.deliveries import GROUP_RECORD_KEY
from logweir.operators.records import dead_letter_topic
from logweir.sources.incremental import BatchTable
from logweir.sources.intermediate import materialize
from logweir.sources.tables import SCHEMAS
from logweir.sources.topics import read_topics
from logweir.streaming.sink import Sink

_NUM_SALT_BUCKETS = 1024
_CLOCK_SCHEMA = "received_at timestamp_ntz"


def process_once(deliveries: DataFrame, sink: Sink) -> StreamingQuery:
    """Emit only the first delivery per consumer group and record, however late duplicates arrive.

    State is a running delivery count per record. A record is new if its count in the current
    batch equals its running count. Unlike ``dropDuplicates``, this selects the earliest delivery
    in a batch and partially aggregates heavily redelivered records before the shuffle. Each
    batch updates state only for its own keys, and the state holds no message payloads.
    """
    counts_df = deliveries.groupBy(*GROUP_RECORD_KEY).agg(
        count("*").alias("times_ever")
    )
    value_cols = [name for name in deliveries.columns if name not in GROUP_RECORD_KEY]
    arrival_order = when(
        col("times_ever").isNull(), struct("received_at", "delivery_id")
    )

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        records_df = batch_df.groupBy(*reversed(GROUP_RECORD_KEY)).agg(
            (F.max("times_ever") == count("delivery_id")).alias("is_new"),
            min_by(struct(*value_cols), arrival_order).alias("first"),
        )
        sink.store(
            records_df.filter("is_new").select(*GROUP_RECORD_KEY, "first.*"), batch_no
        )

    return sink.for_each_batch(
        union_all(counts_df, deliveries), write_batch, mode="update"
    )


def read_processed(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the deduplicated deliveries written by `process_once` or `drop_redeliveries`."""
    return (
        _read_output(spark, output_path).filter(col("reason").isNull()).drop("reason")
    )


def read_late_deliveries(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the late deliveries that `drop_redeliveries` routed to dead-letter topics."""
    return _read_output(spark, output_path).filter(col("reason").isNotNull())


def drop_redeliveries(
    deliveries: DataFrame,
    sink: Sink,
    horizon: timedelta,
    ids: Sequence[str] = GROUP_RECORD_KEY,
) -> StreamingQuery:
    """Deduplicate deliveries on ``ids``, expiring each key's state after ``horizon``.

    A delivery that lags earlier batches by ``horizon`` or more cannot be reliably deduplicated.
    It is routed to the corresponding dead-letter topic with reason ``too_late``.
    """
    temp_cols = {
        "_time": to_event_time(col("received_at")),
        "_salt": F.hash("delivery_id") % _NUM_SALT_BUCKETS,
    }
    # Streaming deduplication has no map-side combine, so run a salted pass first to reduce skew.
    deduplicated_df = (
        deliveries.withColumns(temp_cols)
        .withWatermark("_time", f"{to_millis(horizon)} milliseconds")
        .dropDuplicatesWithinWatermark([*ids, "_salt"])
        .dropDuplicatesWithinWatermark(list(ids))
        .select(*deliveries.columns, lit(True).alias("_passed"))
    )

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        clock_table = BatchTable(
            batch_df.sparkSession, f"{sink.checkpoint}/clock", _CLOCK_SCHEMA
        )
        previous_clock_df = clock_table.read([batch_no - 1])
        batch_df = materialize(batch_df)
        watermark = latest(previous_clock_df, "received_at") - interval_literal(horizon)
        is_late = coalesce(col("received_at") <= watermark, lit(False))
        dlq_topic = format_string(dead_letter_topic("%s"), "topic")
        dlq_cols = {"topic": dlq_topic, "reason": lit("too_late")}
        late_df = batch_df.filter(col("_passed").isNull() & is_late).withColumns(
            dlq_cols
        )
        accepted_df = batch_df.filter(col("_passed") & ~is_late)
        sink.store(union_all(accepted_df, late_df).drop("_passed"), batch_no)
        max_received_at = F.max("received_at").alias("received_at")
        clock_table.append(
            union_all(previous_clock_df, batch_df).select(max_received_at), batch_no
        )

    return sink.for_each_batch(union_all(deduplicated_df, deliveries), write_batch)


def _read_output(spark: SparkSession, output_path: str) -> DataFrame:
    return read_topics(
        spark, output_path, schema=f"{SCHEMAS['deliveries']}, reason string"
    )
