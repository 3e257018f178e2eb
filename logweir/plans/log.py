"""Queries that read, write and maintain ``topic_log``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from logweir.jobs import maintenance, publishing
from logweir.operators import changelog, offsets, placement, records, transactions
from logweir.operators.joins import skew_safe_join
from logweir.operators.records import PARTITION_COLUMNS, RECORD_ID_COLUMNS
from logweir.plans.scenario import is_after_cutover, create_temp_sink
from logweir.sources.folders import Folder, new_temp_path
from logweir.sources.tables import SCHEMAS, read_table, stream_table
from logweir.sources.topics import STORED_RECORD_SCHEMA, read_topics, write_topics
from logweir.streaming import subscriptions
from logweir.streaming.replay import Feed
from logweir.streaming.sink import await_termination

_EVENT_TOPICS = ("user-events", "global-events")
_SENSOR_TOPICS = ("sensor-events", "sensor-rr")
_KEY_VALUE_COLUMNS = ("msg_key", "msg_value")


def log_scan(
    spark: SparkSession, data_dir: str, topics: Sequence[str] = _EVENT_TOPICS
) -> DataFrame:
    """Read all data records of the given topics as a batch."""
    events = records.data_records(_read_topic_log(spark, data_dir), *topics)
    return events.select(*RECORD_ID_COLUMNS, *_KEY_VALUE_COLUMNS, "created_at")


def log_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the whole log partitioned by topic, and read it back."""
    output_path = new_temp_path(spark)
    write_topics(_read_topic_log(spark, data_dir), output_path)
    return read_topics(spark, output_path, schema=SCHEMAS["topic_log"])


def log_range_read(
    spark: SparkSession,
    data_dir: str,
    topic: str = "catalog",
    partition_no: int = 0,
    start_offset: int = 20,
    max_records: int = 50,
) -> DataFrame:
    """Read up to ``max_records`` records from one partition, starting at ``start_offset``."""
    range_records = records.read_range(
        _read_topic_log(spark, data_dir), topic, partition_no, start_offset, max_records
    )
    return range_records.select(
        "position_no", "log_offset", *_KEY_VALUE_COLUMNS, "created_at"
    )


def take_records(
    spark: SparkSession, data_dir: str, max_records: int = 200
) -> DataFrame:
    """Return the first ``max_records`` records of the log, taking a prefix of each partition."""
    first_records = records.take_first(_read_topic_log(spark, data_dir), max_records)
    return first_records.select("position_no", *RECORD_ID_COLUMNS, *_KEY_VALUE_COLUMNS)


def record_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the log as text files, and return the line written for each record."""
    return maintenance.export_text(
        _read_topic_log(spark, data_dir), new_temp_path(spark)
    )


def end_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's start and end offsets, with its record and marker counts."""
    return offsets.summarize_partitions(_read_topic_log(spark, data_dir))


def ordered_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log in offset order, and return each record's position by offset and by time."""
    output_path = new_temp_path(spark)
    maintenance.write_in_order(_read_topic_log(spark, data_dir), output_path)
    schema = (
        f"{STORED_RECORD_SCHEMA}, partition_position bigint, overall_position bigint"
    )
    written_records = read_topics(spark, output_path, schema=schema)
    return written_records.select(
        *RECORD_ID_COLUMNS,
        "partition_position",
        "overall_position",
        *_KEY_VALUE_COLUMNS,
    )


def read_committed(
    spark: SparkSession, data_dir: str, isolation_level: str = "read_committed"
) -> DataFrame:
    """Read the log at the given isolation level.

    The default excludes aborted records and stops at each partition's first open transaction.
    """
    return transactions.read_with_isolation(
        _read_topic_log(spark, data_dir), isolation_level
    ).select(*RECORD_ID_COLUMNS, *_KEY_VALUE_COLUMNS)


def transaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every transaction with its outcome, to identify aborted and hanging transactions."""
    return transactions.transaction_report(_read_topic_log(spark, data_dir))


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value per key in each topic partition, excluding deleted keys."""
    live_records = changelog.get_live_records(_read_topic_log(spark, data_dir))
    return live_records.select(
        *PARTITION_COLUMNS, *_KEY_VALUE_COLUMNS, "log_offset", "created_at"
    )


def compaction_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-partition savings from compacting superseded and deleted keyed records."""
    return changelog.estimate_compaction_savings(_read_topic_log(spark, data_dir))


def log_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the ``catalog`` and ``user-events`` topics, and return the retained records."""
    output_path = new_temp_path(spark)
    maintenance.compact_topics(
        _read_topic_log(spark, data_dir), output_path, ["catalog", "user-events"]
    )
    return read_topics(spark, output_path, schema=STORED_RECORD_SCHEMA)


def retention_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows retained after limiting each partition to seven days and the average size."""
    output_path = new_temp_path(spark)
    maintenance.apply_retention(_read_topic_log(spark, data_dir), output_path)
    schema = f"{STORED_RECORD_SCHEMA}, size_bytes bigint, bytes_to_end bigint"
    return read_topics(spark, output_path, schema=schema).drop(*_KEY_VALUE_COLUMNS)


def publish_events(
    spark: SparkSession, data_dir: str, num_partitions: int = 50
) -> DataFrame:
    """Publish the user and global events to a new log, and return that log."""
    output_path = new_temp_path(spark)
    publishing.republish(
        _read_topic_log(spark, data_dir), output_path, _EVENT_TOPICS, num_partitions
    )
    return read_topics(spark, output_path, schema=STORED_RECORD_SCHEMA)


def key_partition(
    spark: SparkSession,
    data_dir: str,
    old_num_partitions: int = 10,
    new_num_partitions: int = 50,
) -> DataFrame:
    """Report which keys would be reassigned if the partition count changed."""
    return placement.compare_key_partitions(
        _read_topic_log(spark, data_dir), old_num_partitions, new_num_partitions
    )


def round_robin_partition(
    spark: SparkSession, data_dir: str, num_partitions: int = 3
) -> DataFrame:
    """Return each record's target partition under round-robin assignment within its topic."""
    messages = records.to_outgoing_messages(
        records.data_records(_read_topic_log(spark, data_dir))
    )
    assigned_messages = placement.assign_partitions_round_robin(
        messages, num_partitions, records.SEND_ORDER_COLUMNS
    )
    return assigned_messages.select(
        "topic", "source_partition", "source_offset", "partition_no"
    )


def subscribe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to the two event topics, and return the handler output for each record."""
    sink = create_temp_sink(spark)
    await_termination(
        subscriptions.handle_events(stream_table(spark, data_dir, "topic_log"), sink)
    )
    handled_events = read_topics(
        spark, sink.output, schema=f"{STORED_RECORD_SCHEMA}, message string"
    )
    return handled_events.select(*RECORD_ID_COLUMNS, "message")


def subscribe_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to the sensor topics at the cutover, stop, and resume once all records arrive."""
    sensor_log = records.filter_topics(
        _read_topic_log(spark, data_dir), *_SENSOR_TOPICS
    )
    cutover_bounds = offsets.get_partition_bounds(
        sensor_log.filter(~is_after_cutover("created_at"))
    )
    is_new_record = coalesce(col("log_offset") >= col("end_offset"), lit(True))
    feed = Feed(Folder.temporary(spark), SCHEMAS["topic_log"])
    feed.fill(
        skew_safe_join(
            sensor_log,
            cutover_bounds,
            PARTITION_COLUMNS,
            spread_by="log_offset",
            how="left",
        ),
        is_new_record,
    )

    sink = create_temp_sink(spark)
    for batch_index in (0, 1):
        feed.release(batch_index)
        await_termination(
            subscriptions.subscribe(
                feed.stream(), sink, _SENSOR_TOPICS, start_after=feed.read()
            )
        )
    return read_topics(spark, sink.output, schema=STORED_RECORD_SCHEMA).drop(
        "created_at"
    )


def stream_bounded_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain a quarter of the ``tasks`` backlog per batch, restarting after the first batch."""
    log = _read_topic_log(spark, data_dir)
    sink = create_temp_sink(spark)
    batch_size = max((records.data_records(log, "tasks").count() + 3) // 4, 1)
    subscriptions.drain_backlog(log, sink, "tasks", batch_size, max_batches=1)
    subscriptions.drain_backlog(log, sink, "tasks", batch_size)
    drained_records = subscriptions.read_drained(spark, sink.output)
    return drained_records.select("partition_no", "log_offset", "msg_value", "batch_no")


def _read_topic_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_log")
