"""Processing, error handling and crash recovery for the ``payments`` topic of ``topic_log``."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from logweir.jobs import publishing, recovery
from logweir.operators import payments
from logweir.operators.joins import skew_safe_join
from logweir.operators.records import PARTITION_COLUMNS, data_records, filter_topics
from logweir.plans.scenario import is_after_cutover, crash_drill, create_temp_sink
from logweir.sources.folders import Folder, new_temp_path
from logweir.sources.tables import SCHEMAS, read_table, read_tables, stream_table
from logweir.sources.topics import ROUTED_RECORD_SCHEMA, read_topics, write_topics
from logweir.streaming.payments import (
    account_totals_table,
    settle_payments,
    split_payments,
)
from logweir.streaming.replay import Feed
from logweir.streaming.sink import await_termination


def dead_letter_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream payments to the valid or dead-letter topic and return the records from both."""
    sink = create_temp_sink(spark)
    await_termination(split_payments(stream_table(spark, data_dir, "topic_log"), sink))
    target_topic = col("topic").alias("target_topic")
    routed_df = read_topics(spark, sink.output, schema=ROUTED_RECORD_SCHEMA)
    return routed_df.select(
        "partition_no", "log_offset", target_topic, "reason", "msg_key", "msg_value"
    )


def dead_letter_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redrive dead letters with pre-cutover corrections, then twice with all corrections."""
    log_df, corrections_df = read_tables(
        spark, data_dir, "topic_log", "payment_corrections"
    )
    source_path = new_temp_path(spark)
    output_path = new_temp_path(spark)
    invalid_df = payments.validate_payments(data_records(log_df, "payments")).filter(
        col("reason").isNotNull()
    )
    write_topics(payments.route_dead_letters(invalid_df, "payments"), source_path)
    for batch_df in (
        corrections_df.filter(~is_after_cutover("corrected_at")),
        corrections_df,
        corrections_df,
    ):
        report_df = recovery.redrive_corrected(batch_df, source_path, output_path)
    return report_df


def poison_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the next poison pill and blocked valid payments per consumer group and partition."""
    log_df, commits_df = read_tables(spark, data_dir, "topic_log", "offset_commits")
    validated_df = payments.validate_payments(data_records(log_df, "payments"))
    return payments.compute_poison_pill_backlog(
        validated_df, filter_topics(commits_df, "payments")
    ).drop("topic")


def poison_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unblock the settlement consumer group and return a per-partition recovery report."""
    tables = read_tables(spark, data_dir, "topic_log", "offset_commits")
    return recovery.recover_group(*tables, new_temp_path(spark), group_id="settlement")


def transactional_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish batches with a simulated crash, rerun twice and return the committed payments."""
    log_df = read_table(spark, data_dir, "topic_log")
    output_path = new_temp_path(spark)
    with crash_drill() as crash_hook:
        publishing.publish_payment_batches(
            log_df, output_path, before_commit=crash_hook
        )
    for _ in range(2):
        publishing.publish_payment_batches(log_df, output_path)
    return publishing.read_committed_payments(spark, output_path)


def exactly_once_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle payments in two batches with a simulated crash and return the account totals.

    The crash occurs after the first batch writes its totals but before it is checkpointed,
    which is when a restart could double-count the batch.
    """
    log_df = filter_topics(read_table(spark, data_dir, "topic_log"), "payments")
    mean_offsets_df = log_df.groupBy(*PARTITION_COLUMNS).agg(
        avg("log_offset").alias("middle")
    )
    feed = Feed(Folder.temporary(spark), SCHEMAS["topic_log"])
    is_second_batch = col("log_offset") > col("middle")
    feed.fill(
        skew_safe_join(
            log_df, mean_offsets_df, PARTITION_COLUMNS, spread_by="log_offset"
        ),
        is_second_batch,
    )

    sink = create_temp_sink(spark)
    feed.release(0)
    with crash_drill() as crash_hook:
        await_termination(
            settle_payments(feed.stream(), replace(sink, before_commit=crash_hook))
        )
    feed.release(1)
    await_termination(settle_payments(feed.stream(), sink))
    return account_totals_table(spark, sink.output).read()
