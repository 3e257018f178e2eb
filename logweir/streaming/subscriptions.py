"""Consume log topics from a starting offset, in size-limited batches, or into a table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.text import format_nullable
from logweir.functions.times import floor_div
from logweir.operators.changelog import get_latest_records
from logweir.operators.offsets import get_appended_records, get_partition_bounds
from logweir.operators.ordered import group_ordered, row_number
from logweir.operators.records import (
    PARTITION_COLUMNS,
    RECORD_ID_COLUMNS,
    data_records,
    filter_topics,
    apply_topic_handlers,
)
from logweir.sources.folders import Folder
from logweir.sources.incremental import BatchTable, KeyedTable
from logweir.sources.intermediate import materialize_if_needed
from logweir.sources.topics import END_OFFSET_SCHEMA, STORED_RECORD_SCHEMA
from logweir.streaming.replay import Feed
from logweir.streaming.sink import Sink, running

_COLUMNS = (*RECORD_ID_COLUMNS, "msg_key", "msg_value", "created_at")


def event_handlers() -> dict[str, Column]:
    """Return handlers that format messages for keyed user events and unkeyed global events."""
    key = format_nullable(col("msg_key"))
    value = format_nullable(col("msg_value"))
    user_message = format_string(
        "Received user-events message - key: %s value: %s", key, value
    )
    global_message = format_string("Received global-events message - value: %s", value)
    return {"user-events": user_message, "global-events": global_message}


def subscribe(
    topic_log: DataFrame,
    sink: Sink,
    topics: Sequence[str],
    start_after: DataFrame | None = None,
    handlers: Mapping[str, Column] | None = None,
) -> StreamingQuery:
    """Consume the given topics from the earliest or the latest offsets.

    To start from the latest, pass the currently stored log as ``start_after``. Its end offsets
    are saved on the first start and reused across restarts. With ``handlers``, each record also
    gets a ``message`` column computed by its topic's handler.
    """
    if handlers is None:
        records_df = data_records(topic_log, *topics).select(*_COLUMNS)
    else:
        records_df = apply_topic_handlers(topic_log, topics, handlers).select(
            *_COLUMNS, "message"
        )
    start_offsets = BatchTable(
        topic_log.sparkSession, f"{sink.checkpoint}/start", END_OFFSET_SCHEMA
    )
    if start_after is not None:
        start_offsets.append(
            get_partition_bounds(filter_topics(start_after, *topics)), batch_no=0
        )
    if start_offsets.has(0):
        records_df = get_appended_records(records_df, start_offsets.read())
    return sink.append(records_df)


def handle_events(
    topic_log: DataFrame,
    sink: Sink,
    topics: Sequence[str] = ("user-events", "global-events"),
    start_after: DataFrame | None = None,
) -> StreamingQuery:
    """Format a message for each user and global event. Any other topic raises an error naming it."""
    return subscribe(topic_log, sink, topics, start_after, event_handlers())


def drain_backlog(
    topic_log: DataFrame,
    sink: Sink,
    topic: str,
    batch_limit: int,
    max_batches: int | None = None,
) -> DataFrame:
    """Consume a stored topic in offset order, at most ``batch_limit`` records per batch.

    A file stream can limit files but not records per batch, so the backlog is first staged in the
    checkpoint directory in slices of that size. A run ends after ``max_batches`` or when the staged
    backlog is drained. The next run resumes that backlog or, if none is left, picks up newly
    appended records. Returns the record count of each batch so far and the running total.
    """
    if batch_limit < 1 or sink.every is not None:
        raise ValueError(
            "a drain needs a positive batch limit and a sink without `every`"
        )
    spark = topic_log.sparkSession
    feed = Feed(Folder(spark, f"{sink.checkpoint}/backlog"), STORED_RECORD_SCHEMA)
    with running(
        sink.kept_running().for_each_batch(feed.stream(), sink.store)
    ) as process_available:
        # The previous run may have stopped between releasing a slice and committing its batch.
        process_available()
        if not feed.waiting():
            consumed_offsets_df = materialize_if_needed(
                get_partition_bounds(feed.read())
            )
            backlog_df = get_appended_records(
                data_records(topic_log, topic), consumed_offsets_df
            )
            numbered = group_ordered(
                backlog_df, [], ["log_offset", "partition_no"]
            ).add(n=row_number())
            feed.fill(numbered.rows(), floor_div(col("n") - 1, batch_limit))
        for slice_no in feed.waiting()[:max_batches]:
            feed.release(slice_no)
            process_available()

    batch_counts_df = (
        read_drained(spark, sink.output)
        .groupBy("batch_no")
        .agg(count("*").alias("records"))
    )
    return batch_counts_df.withColumn(
        "total", F.sum("records").over(Window.orderBy("batch_no"))
    )


def read_drained(spark: SparkSession, output: str) -> DataFrame:
    """Read the records written by `drain_backlog`, with their ``batch_no``."""
    return BatchTable(spark, output, STORED_RECORD_SCHEMA).read()


def mirror_topic(topic_log: DataFrame, sink: Sink, topic: str) -> StreamingQuery:
    """Apply a keyed topic's upserts and deletes to a table. See `mirror_table`."""
    changes_df = get_latest_records(filter_topics(topic_log, topic))
    flagged_df = changes_df.withColumn("deleted", col("msg_value").isNull())
    table = mirror_table(topic_log.sparkSession, sink.output)
    return sink.for_each_batch(flagged_df, table.upsert, mode="update")


def mirror_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the target table of `mirror_topic`. Its rows and ``changes`` have a ``deleted`` flag."""
    schema = f"{STORED_RECORD_SCHEMA}, deleted boolean"
    return KeyedTable(
        spark,
        output,
        schema,
        keys=["msg_key", *PARTITION_COLUMNS],
        version=["log_offset"],
    )
