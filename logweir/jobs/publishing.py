"""Jobs that publish messages to topics."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, when
from pyspark.sql.types import StructType

from logweir.functions.times import timestamp_literal
from logweir.operators import frames
from logweir.operators.basics import empty_dataframe
from logweir.operators.joins import skew_safe_join
from logweir.operators.offsets import get_appended_records, get_end_offsets
from logweir.operators.payments import compute_batch_outcomes, validate_payments
from logweir.operators.placement import assign_partitions_and_offsets
from logweir.operators.records import (
    SEND_ORDER_COLUMNS,
    to_outgoing_messages,
    data_records,
    split_key_value,
    topic_or_dead_letter,
)
from logweir.sources.folders import Folder
from logweir.sources.schemas import USERS_V1, RecordSchema, SchemaHistory
from logweir.sources.topics import END_OFFSET_SCHEMA, read_topics, write_topics

_PUBLISHED_SCHEMA = """
    source_partition int, source_offset bigint, producer_id bigint, msg_key string,
    msg_value string"""
_OUTCOMES_SCHEMA = "producer_id bigint, records bigint, invalid bigint, outcome string"


def publish(
    messages: DataFrame,
    output: str,
    partitions: int,
    order: Sequence[str],
    producer_id: int | None = None,
    sent_at: datetime | None = None,
) -> None:
    """Append messages to a log in the given order, continuing from each partition's end offset.

    Messages need a ``topic`` column, and the ``order`` columns must uniquely identify them. Keyed
    messages are partitioned by key, and unkeyed messages round-robin. A missing ``created_at`` is
    set to ``sent_at`` (default: now). With a ``producer_id``, retries are idempotent and append
    only the messages not already written.
    """
    spark = messages.sparkSession
    created_at = col("created_at") if "created_at" in messages.columns else lit(None)
    metadata_cols = {
        "created_at": coalesce(
            created_at, timestamp_literal(sent_at or datetime.now(UTC))
        ),
        "producer_id": lit(producer_id).cast("bigint"),
        "in_txn": lit(False),
    }
    messages = messages.withColumns(metadata_cols)
    existing_log = None
    if Folder(spark, output).exists():
        schema = f"{messages.schema.toNullable().toDDL()}, partition_no int, log_offset bigint"
        existing_log = read_topics(spark, output, schema=schema)
    write_topics(
        assign_partitions_and_offsets(messages, partitions, order, existing_log),
        output,
        append=True,
    )


def republish(
    topic_log: DataFrame, output: str, topics: Sequence[str], partitions: int = 50
) -> None:
    """Publish records from the given topics to another log in creation order."""
    records = to_outgoing_messages(data_records(topic_log, *topics))
    messages = records.select("topic", "msg_key", "msg_value", *SEND_ORDER_COLUMNS)
    publish(messages, output, partitions, SEND_ORDER_COLUMNS)


def ingest_key_values(
    price_lines: DataFrame,
    output: str,
    topic: str = "catalog",
    separator: str = ":",
    null_marker: str = "NULL",
) -> None:
    """Load ``key:value`` lines into a topic, routing lines with no key to its dead-letter topic."""
    records = split_key_value(price_lines, topic, separator, null_marker)
    write_topics(records.drop("raw_line"), output)


def publish_frames(
    df: DataFrame,
    output: str,
    schema: RecordSchema,
    topic: str = "users",
    compatibility: str = "BACKWARD",
) -> None:
    """Append rows to a topic as frames. Rows that violate the schema are dead-lettered as JSON.

    The schema is first registered in the topic's `SchemaHistory`. If it fails the compatibility
    check against the registered schemas, it is rejected and nothing is written.
    """
    SchemaHistory(df.sparkSession, output, topic).register(schema, compatibility)
    is_valid = col("reason").isNull()
    records = frames.encode(df, schema).select(
        topic_or_dead_letter(topic, is_valid).alias("topic"),
        "frame_bytes",
        "reason",
        when(~is_valid, to_json(struct(*df.columns))).alias("msg_value"),
    )
    write_topics(records, output, append=True)


def publish_customers(
    customer: DataFrame,
    output: str,
    schema: RecordSchema = USERS_V1,
    topic: str = "users",
    compatibility: str = "BACKWARD",
) -> None:
    """Publish each customer as a user record, rejecting incompatible schemas."""
    users = customer.select(col("c_custkey").alias("id"), col("c_name").alias("name"))
    publish_frames(users, output, schema, topic, compatibility)


def publish_payment_batches(
    topic_log: DataFrame,
    output: str,
    topic: str = "payments",
    before_commit: Callable[[int], None] | None = None,
) -> DataFrame:
    """Publish each producer's payments atomically and return the aborted batches.

    Records, outcomes and end offsets are committed together in a single rename. Later runs are
    incremental and treat newly appended records as each producer's next batch. Once a producer
    has aborted, its later payments are counted but never published. ``before_commit`` is called
    with the commit number after all data is staged; if it raises, nothing is published.
    """
    spark = topic_log.sparkSession
    commits = Folder(spark, output).numbered("commit=")
    committed_offsets = _read_commits(
        spark, output, "ends", END_OFFSET_SCHEMA, commits[-1:]
    )
    # Wrap producer_id in a struct to make the join key null-safe.
    batch_key = struct("producer_id").alias("batch")
    payments = get_appended_records(
        data_records(topic_log, topic), committed_offsets
    ).select("*", batch_key)

    if not commits or not payments.isEmpty():
        with Folder(spark, f"{output}/commit={len(commits)}").staged() as staging_path:
            cumulative_outcomes = compute_batch_outcomes(
                validate_payments(payments), read_payment_outcomes(spark, output)
            )
            cumulative_outcomes.write.parquet(f"{staging_path}/verdicts")
            outcomes = spark.read.schema(_OUTCOMES_SCHEMA).parquet(
                f"{staging_path}/verdicts"
            )
            aborted = outcomes.filter(col("outcome") == "aborted").select(batch_key)
            accepted = skew_safe_join(
                payments, aborted, ["batch"], spread_by="log_offset", how="left_anti"
            )
            records = to_outgoing_messages(accepted).to(
                StructType.fromDDL(_PUBLISHED_SCHEMA)
            )
            records.write.parquet(f"{staging_path}/records")
            get_end_offsets(payments, committed_offsets).write.parquet(
                f"{staging_path}/ends"
            )
            if before_commit:
                before_commit(len(commits))
    return read_payment_outcomes(spark, output).filter(col("outcome") == "aborted")


def read_committed_payments(spark: SparkSession, output: str) -> DataFrame:
    """Read all payment records committed by `publish_payment_batches`."""
    commits = Folder(spark, output).numbered("commit=")
    return _read_commits(spark, output, "records", _PUBLISHED_SCHEMA, commits)


def read_payment_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """Read each producer's cumulative payment counts and outcome from `publish_payment_batches`."""
    commits = Folder(spark, output).numbered("commit=")
    return _read_commits(spark, output, "verdicts", _OUTCOMES_SCHEMA, commits[-1:])


def _read_commits(
    spark: SparkSession, output: str, subdir: str, schema: str, commits: Sequence[int]
) -> DataFrame:
    paths = [f"{output}/commit={commit_no}/{subdir}" for commit_no in commits]
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_dataframe(spark, schema)
    )
