"""Consumer activity queries over ``deliveries`` and ``group_members``."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logweir.jobs import recovery
from logweir.operators import consumers, deliveries, tracing
from logweir.operators.deliveries import GROUP_RECORD_KEY
from logweir.plans.scenario import CUTOVER, is_after_cutover, create_temp_sink
from logweir.sources.folders import new_temp_path
from logweir.sources.tables import Table, read_table, read_tables
from logweir.streaming import deliveries as live
from logweir.streaming.deadlines import flag_overdue, read_overdue
from logweir.streaming.replay import EndOfInput, Replay


def duplicate_report(
    spark: SparkSession, data_dir: str, other_runs: Sequence[str] = ()
) -> DataFrame:
    """Return the records that a consumer group processed more than once.

    ``other_runs`` lists paths to additional deliveries, which are unioned without deduplication.
    """
    other_deliveries = (Table(spark, "deliveries", path).read() for path in other_runs)
    return deliveries.build_duplicate_report(
        read_table(spark, data_dir, "deliveries"), *other_deliveries
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored records that each group processed once, more than once or never."""
    tables = read_tables(spark, data_dir, "topic_log", "deliveries", "offset_commits")
    return deliveries.delivery_audit(*tables)


def commit_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the uncommitted work that each group risks reprocessing after a crash."""
    tables = read_tables(spark, data_dir, "deliveries", "offset_commits")
    return deliveries.compute_worst_case_replay(*tables)


def rebalance_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition handoff between consumers, with its pause and reprocessed count."""
    return deliveries.find_partition_handoffs(read_table(spark, data_dir, "deliveries"))


def reprocessed_by_both(
    spark: SparkSession, data_dir: str, group_id: str = "workers"
) -> DataFrame:
    """Return tasks processed by multiple consumers, with one row per task and consumer pair."""
    deliveries_df = read_table(spark, data_dir, "deliveries")
    return deliveries.find_task_consumer_pairs(
        deliveries_df.filter(col("group_id") == group_id)
    )


def shared_task_handlers(
    spark: SparkSession, data_dir: str, group_id: str = "workers"
) -> DataFrame:
    """Return tasks processed by multiple consumers, with one row per task and consumer.

    Unlike `reprocessed_by_both`, the output grows only linearly with the consumers per task.
    """
    deliveries_df = read_table(spark, data_dir, "deliveries")
    return deliveries.find_shared_task_consumers(
        deliveries_df.filter(col("group_id") == group_id)
    )


def message_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each sent message to each group, reporting loss, duplication and latency."""
    table_names = ("producer_sends", "topic_log", "deliveries", "offset_commits")
    return tracing.trace_messages(*read_tables(spark, data_dir, *table_names))


def stalled_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polls that exceeded the max poll interval or restarted from the same offset."""
    return consumers.find_stalled_polls(
        *read_tables(spark, data_dir, "deliveries", "group_members")
    )


def poll_size_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a poll size or max poll interval for each group that avoids consumer eviction."""
    return consumers.recommend_poll_settings(
        *read_tables(spark, data_dir, "deliveries", "group_members")
    )


def consumer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the partitions and records per consumer, including idle members."""
    return consumers.compute_consumer_load(
        *read_tables(spark, data_dir, "deliveries", "group_members")
    )


def fetch_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of records in each fetch and how long they waited to be fetched."""
    return consumers.compute_fetch_delays(
        *read_tables(spark, data_dir, "deliveries", "group_members")
    )


def skip_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the ledger with records delivered before the cutover, then process only new records."""
    deliveries_df = read_table(spark, data_dir, "deliveries")
    output_path = new_temp_path(spark)
    after_cutover = is_after_cutover("received_at")
    processed_keys = (
        deliveries_df.filter(~after_cutover).select(*GROUP_RECORD_KEY).distinct()
    )
    recovery.ledger_table(spark, output_path).append(processed_keys, batch_no=0)
    processed = recovery.process_new(deliveries_df.filter(after_cutover), output_path)
    return processed.select(
        *GROUP_RECORD_KEY, "delivery_id", "consumer_id", "msg_value"
    )


def idempotent_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each record once per group, with a stop and restart at the cutover."""
    replay = Replay(Table.within(spark, data_dir, "deliveries"), stops=[CUTOVER])
    sink = create_temp_sink(spark)
    replay.run(live.process_once, sink)
    replay.run(live.process_once, sink)
    processed = live.read_processed(spark, sink.output)
    return processed.select(
        *GROUP_RECORD_KEY, "delivery_id", "consumer_id", "received_at", "msg_value"
    )


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the delivery stream with 30 days of state, and return the record keys."""
    sink = create_temp_sink(spark)
    job = partial(live.drop_redeliveries, horizon=timedelta(days=30))
    Replay(Table.within(spark, data_dir, "deliveries")).run(job, sink)
    return live.read_processed(spark, sink.output).select(*GROUP_RECORD_KEY)


def stream_overdue_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the task and delivery streams, and return the tasks not received by their deadline."""
    sink = create_temp_sink(spark)
    end_of_input = EndOfInput(spark)
    tables = (
        Table.within(spark, data_dir, name) for name in ("topic_log", "deliveries")
    )
    replay = Replay(*tables, topics=["tasks"])
    replay.run(
        partial(flag_overdue, clock_ticks=end_of_input.stream()),
        sink,
        at_end=end_of_input.announce,
    )
    return read_overdue(spark, sink.output).drop("topic")
