"""Streaming payment consumers that dead-letter invalid records instead of failing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from logweir.operators.basics import union_all
from logweir.operators.joins import skew_safe_join
from logweir.operators.payments import route_dead_letters, validate_payments
from logweir.operators.records import PARTITION_COLUMNS, data_records, filter_topics
from logweir.operators.transactions import (
    split_at_stable_offset,
    find_uncommitted_offsets,
)
from logweir.sources.incremental import BatchTable, KeyedTable
from logweir.sources.intermediate import materialize
from logweir.sources.topics import ROUTED_RECORD_SCHEMA
from logweir.streaming.sink import Sink

_PENDING_SCHEMA = """
    topic string, partition_no int, log_offset bigint, producer_id bigint, in_txn boolean,
    marker string, msg_key string, amount_cents bigint"""
# Producer, offset and arrival batch of each partition's first record in an open transaction.
_BLOCKING_TXN_SCHEMA = (
    "topic string, partition_no int, producer_id bigint, stable bigint, since bigint"
)
_SUM_COLUMNS = ("payments", "total_cents")
_TOTALS_SCHEMA = "account string, payments bigint, total_cents bigint"


def split_payments(
    topic_log: DataFrame, sink: Sink, topic: str = "payments"
) -> StreamingQuery:
    """Forward valid payments, and route invalid ones to the dead-letter topic with a reason."""
    return sink.append(
        route_dead_letters(validate_payments(data_records(topic_log, topic)), topic)
    )


def settle_payments(
    topic_log: DataFrame, sink: Sink, topic: str = "payments"
) -> StreamingQuery:
    """Sum the committed, valid payments per account with exactly-once semantics.

    Each partition must arrive in offset order. Rows from its first open transaction onward are
    buffered once and reread only when that transaction ends. Retries are idempotent because a
    batch depends only on state from earlier batches and writes its totals last, atomically.
    """

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        spark = batch.sparkSession
        totals_table = account_totals_table(spark, sink.output)
        if totals_table.changes.has(batch_no):
            return
        batch = materialize(batch)
        invalid = data_records(batch).filter(col("reason").isNotNull())
        invalid_payments_table(spark, sink.output).append(
            route_dead_letters(invalid, topic), batch_no
        )
        committed = _resolve_transactions(batch, batch_no, sink.checkpoint).filter(
            col("amount_cents").isNotNull()
        )
        increments = committed.select("msg_key", lit(1), "amount_cents").toDF(
            "account", *_SUM_COLUMNS
        )
        sum_exprs = [F.sum(name).alias(name) for name in _SUM_COLUMNS]
        totals_table.accumulate(
            materialize(increments.groupBy("account").agg(*sum_exprs)),
            batch_no,
            sum_exprs,
        )

    validated = validate_payments(filter_topics(topic_log, topic)).drop(
        "created_at", "message_id"
    )
    # Only dead-letter records need the raw payload.
    rejected_payload = when(col("reason").isNotNull(), col("msg_value"))
    return sink.for_each_batch(
        validated.withColumn("msg_value", rejected_payload), process_batch
    )


def account_totals_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of account totals maintained by `settle_payments`."""
    return KeyedTable(spark, f"{output}/totals", _TOTALS_SCHEMA, keys=["account"])


def invalid_payments_table(spark: SparkSession, output: str) -> BatchTable:
    """Return the table of records rejected by `settle_payments`."""
    return BatchTable(spark, f"{output}/invalid", ROUTED_RECORD_SCHEMA)


def _resolve_transactions(
    batch: DataFrame, batch_no: int, checkpoint: str
) -> DataFrame:
    """Return newly visible records, and store blocked records and the transactions blocking them."""
    spark = batch.sparkSession
    buffer_table = BatchTable(spark, f"{checkpoint}/held", _PENDING_SCHEMA)
    blocking_txns_table = BatchTable(
        spark, f"{checkpoint}/blockers", _BLOCKING_TXN_SCHEMA
    )
    incoming = batch.drop("reason", "msg_value").withColumn("batch_no", lit(batch_no))

    # Use a struct as a null-safe join key, so null producer IDs match each other.
    producer_key = struct(*PARTITION_COLUMNS, "producer_id").alias("producer")
    markers = incoming.filter(col("marker").isNotNull()).select(producer_key).distinct()
    previous_txns = (
        blocking_txns_table.read([batch_no - 1])
        .drop("batch_no")
        .select("*", producer_key)
    )
    ended_txns = previous_txns.join(markers, "producer", "left_semi").select(
        *PARTITION_COLUMNS, "stable", "since"
    )
    open_txns = previous_txns.join(markers, "producer", "left_anti").drop("producer")

    pending = skew_safe_join(
        incoming, open_txns, PARTITION_COLUMNS, spread_by="log_offset", how="left_anti"
    )
    first_batch_no = ended_txns.select(F.min("since")).first()[0]
    if first_batch_no is not None:
        pending = union_all(
            _filter_blocked_records(
                buffer_table.read(range(first_batch_no, batch_no)), ended_txns
            ),
            pending,
        )
    visible, blocked = split_at_stable_offset(
        pending, materialize(find_uncommitted_offsets(pending))
    )

    new_open_txns = blocked.groupBy(*PARTITION_COLUMNS).agg(
        min_by("producer_id", "log_offset").alias("producer_id"),
        F.min("log_offset").alias("stable"),
        F.min("batch_no").alias("since"),
    )
    blocking_txns_table.append(union_all(open_txns, new_open_txns), batch_no)
    buffer_table.append(
        _filter_blocked_records(incoming, blocking_txns_table.read([batch_no])).drop(
            "batch_no"
        ),
        batch_no,
    )
    return visible


def _filter_blocked_records(records: DataFrame, blocking_txns: DataFrame) -> DataFrame:
    joined = skew_safe_join(
        records,
        blocking_txns.select(*PARTITION_COLUMNS, "stable"),
        PARTITION_COLUMNS,
        spread_by="log_offset",
    )
    return joined.filter(col("log_offset") >= col("stable")).drop("stable")
