"""Reports on ``topic_log`` traffic and its producers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logweir.operators import producers, traffic
from logweir.operators.records import RECORD_ID_COLUMNS, filter_topics
from logweir.plans.scenario import create_temp_sink
from logweir.sources.tables import read_table, read_tables, stream_table
from logweir.streaming.counts import read_hot_keys, track_hot_keys
from logweir.streaming.sink import await_termination


def key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's share of topic traffic and its hottest key."""
    return traffic.key_skew(read_table(spark, data_dir, "topic_log"))


def partition_sizing(
    spark: SparkSession,
    data_dir: str,
    capacities: Sequence[int] = (10_000, 10),
    headroom: int = 5,
) -> DataFrame:
    """Estimate required partitions per topic for each partition capacity (records per second)."""
    return traffic.estimate_required_partitions(
        read_table(spark, data_dir, "topic_log"), capacities, headroom
    )


def order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether per-sensor ordering is preserved in the keyed and unkeyed topics."""
    log_df = read_table(spark, data_dir, "topic_log")
    return traffic.order_audit(filter_topics(log_df, "sensor-events", "sensor-rr"))


def distinct_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct key counts per topic."""
    return traffic.estimate_distinct_keys(read_table(spark, data_dir, "topic_log"))


def hot_keys_approx(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Use a streaming sketch to find keys whose fraction of topic traffic reaches ``share``."""
    sink = create_temp_sink(spark)
    await_termination(
        track_hot_keys(stream_table(spark, data_dir, "topic_log"), sink, share)
    )
    return read_hot_keys(spark, sink.output)


def ack_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each producer's sends and acknowledgements against the log."""
    return producers.reconcile_acks(
        *read_tables(spark, data_dir, "producer_sends", "topic_log")
    )


def drop_producer_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate log records caused by producer retries."""
    deduplicated_df = producers.deduplicate_retries(
        read_table(spark, data_dir, "topic_log")
    )
    return deduplicated_df.select(*RECORD_ID_COLUMNS, "msg_key", "msg_value", "copies")


def throughput_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare throughput and latency across producer configurations."""
    return producers.throughput_report(read_table(spark, data_dir, "producer_sends"))


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily latency percentiles per topic and acknowledgement level."""
    return producers.estimate_daily_latency_percentiles(
        read_table(spark, data_dir, "producer_sends")
    )
