"""Retain the per-key value history of a topic, which log compaction would discard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from logweir.operators.basics import last_per_group, union_all
from logweir.operators.offsets import get_appended_records, get_end_offsets
from logweir.operators.ordered import group_ordered, last_non_null, previous_row
from logweir.operators.records import PARTITION_COLUMNS, RECORD_ID_COLUMNS, data_records
from logweir.sources.incremental import BatchTable, KeyedTable
from logweir.sources.intermediate import materialize
from logweir.sources.topics import END_OFFSET_SCHEMA, STORED_RECORD_SCHEMA
from logweir.streaming.sink import Sink

_KEY = ("msg_key", *PARTITION_COLUMNS)
_VERSION_SCHEMA = """
    partition_no int, msg_key string, msg_value string, from_offset bigint, to_offset bigint,
    valid_from timestamp_ntz, valid_to timestamp_ntz, status string"""


def keep_history(
    topic_log: DataFrame, sink: Sink, topic: str = "catalog"
) -> StreamingQuery:
    """Store every version of each key with its validity interval (SCD Type 2). See `read_history`.

    A version is a run of a key's records with the same value. A null value is a tombstone that
    deletes the key. Each partition must arrive in offset order, and redelivered records are
    skipped. A version is written once on closing, so a batch reads only its keys' open versions.
    """

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        spark = batch.sparkSession
        end_offsets_table = BatchTable(
            spark, f"{sink.checkpoint}/ends", END_OFFSET_SCHEMA
        )
        previous_offsets = end_offsets_table.read([batch_no - 1])
        records = get_appended_records(batch, previous_offsets)
        latest_table = _latest_changes_table(spark, sink.output)
        timeline = union_all(latest_table.read(before=batch_no, only=records), records)
        changes = materialize(_detect_changes(timeline))
        _closed_versions_table(spark, sink.output).append(
            _close_previous_versions(changes), batch_no
        )
        latest_table.upsert(
            last_per_group(changes.drop("earlier"), _KEY, ["log_offset"]), batch_no
        )
        end_offsets_table.append(get_end_offsets(batch, previous_offsets), batch_no)

    keyed = data_records(topic_log, topic).filter(col("msg_key").isNotNull())
    return sink.for_each_batch(
        keyed.select(*RECORD_ID_COLUMNS, "msg_key", "msg_value", "created_at"),
        process_batch,
    )


def read_history(spark: SparkSession, output: str) -> DataFrame:
    """Read the output of `keep_history`, with one row per current, replaced or deleted version."""
    latest_table = _latest_changes_table(spark, output)
    next_batch_no = latest_table.changes.next_batch_no()
    closed = (
        _closed_versions_table(spark, output)
        .read()
        .filter(col("batch_no") < next_batch_no)
    )
    current = latest_table.read(before=next_batch_no).filter(
        col("msg_value").isNotNull()
    )
    column_renames = {"log_offset": "from_offset", "created_at": "valid_from"}
    current = current.withColumnsRenamed(column_renames).withColumn(
        "status", lit("current")
    )
    return union_all(closed.drop("batch_no"), current.drop("topic"))


def _latest_changes_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/latest", STORED_RECORD_SCHEMA, keys=_KEY)


def _closed_versions_table(spark: SparkSession, output: str) -> BatchTable:
    return BatchTable(spark, f"{output}/ended", _VERSION_SCHEMA)


def _detect_changes(records: DataFrame) -> DataFrame:
    """Return records that change their key's value, with the previous change in ``earlier``."""
    is_change = col("before").isNull() | ~col("msg_value").eqNullSafe(
        col("before.msg_value")
    )
    change = when(is_change, struct("log_offset", "created_at", "msg_value"))
    ordered = group_ordered(records, _KEY, ["log_offset"]).add(
        before=previous_row("msg_value")
    )
    with_previous_change = ordered.add(
        earlier=last_non_null(change, inclusive=False)
    ).rows()
    return with_previous_change.filter(is_change).drop("before")


def _close_previous_versions(changes: DataFrame) -> DataFrame:
    return changes.filter(col("earlier.msg_value").isNotNull()).select(
        "partition_no",
        "msg_key",
        "earlier.msg_value",
        col("earlier.log_offset").alias("from_offset"),
        col("log_offset").alias("to_offset"),
        col("earlier.created_at").alias("valid_from"),
        col("created_at").alias("valid_to"),
        when(changes["msg_value"].isNull(), "deleted")
        .otherwise("replaced")
        .alias("status"),
    )
