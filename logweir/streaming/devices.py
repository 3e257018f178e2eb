"""Streaming device monitors that raise alarms on missed heartbeats and keep state across restarts.

With ``start="latest"``, input that already exists when a monitor first starts is ignored.
A heartbeat that arrives after alarms were evaluated for its timestamp is still processed, and is
also copied to the ``device-heartbeat-late`` topic.
"""

import logging
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, unix_micros, unix_millis
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.times import from_micros, from_millis
from logweir.operators import liveness
from logweir.operators.basics import union_all
from logweir.operators.liveness import LivenessRules
from logweir.operators.records import to_topic_records, json_value
from logweir.sources.intermediate import materialize
from logweir.sources.topics import MESSAGE_SCHEMA, read_topics
from logweir.streaming.checkpoints import list_committed_batches
from logweir.streaming.silence import (
    Clock,
    advance_states,
    device_states_table,
    status_changes_table,
)
from logweir.streaming.sink import Sink, await_termination

_log = logging.getLogger(__name__)

LATE_TOPIC = "device-heartbeat-late"
_ARRIVAL_CLOCK = Clock()
_EVENT_SCHEMA = (
    f"{MESSAGE_SCHEMA}, event_at timestamp_ntz, status string, last_seen timestamp_ntz"
)


def monitor_devices(
    heartbeats: DataFrame,
    sink: Sink,
    timeout: timedelta = timedelta(seconds=60),
    check_every: timedelta = timedelta(seconds=5),
    topic: str = "device-event",
    clock: Clock = _ARRIVAL_CLOCK,
    start: str = "earliest",
) -> StreamingQuery:
    """Publish one timestamped message when a device first appears, goes offline or recovers."""
    rules = liveness.build_offline_rules(timeout, check_every, announce_new=True)
    return _start_monitor(
        heartbeats, sink, rules, topic, liveness.dated_message(), clock, start
    )


def monitor_heartbeats(
    heartbeats: DataFrame,
    sink: Sink,
    timeout: timedelta = timedelta(seconds=20),
    check_every: timedelta = timedelta(seconds=5),
    topic: str = "device-event",
    clock: Clock = _ARRIVAL_CLOCK,
    start: str = "earliest",
) -> StreamingQuery:
    """Publish an event when a device goes offline or recovers. New devices emit no event."""
    rules = liveness.build_offline_rules(timeout, check_every)
    return _start_monitor(
        heartbeats, sink, rules, topic, liveness.elapsed_message(), clock, start
    )


def escalate_silence(
    heartbeats: DataFrame,
    sink: Sink,
    warn_after: timedelta = timedelta(hours=2),
    fail_after: timedelta = timedelta(hours=3),
    topic: str = "device-status",
    clock: Clock = _ARRIVAL_CLOCK,
    start: str = "earliest",
) -> StreamingQuery:
    """Notify technicians of an inactive device with warning, failure and recovery events."""
    rules = liveness.build_escalation_rules(warn_after, fail_after)
    message = json_value("device_id", "event_at", "status", "last_seen")
    return _start_monitor(heartbeats, sink, rules, topic, message, clock, start)


def read_events(spark: SparkSession, output: str) -> DataFrame:
    """Read the events published by a monitor, excluding late heartbeats."""
    records = read_topics(spark, output, schema=_EVENT_SCHEMA).filter(
        col("topic") != LATE_TOPIC
    )
    return records.withColumnsRenamed({"msg_key": "device_id", "msg_value": "message"})


def saved_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return each device's ``last_seen`` and ``status`` as of the monitor's last batch."""
    last_seen = from_millis(col("last_ms")).alias("last_seen")
    return (
        device_states_table(spark, checkpoint)
        .read()
        .select("device_id", last_seen, "status")
    )


def state_changes(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Return all device status changes saved since the monitor first started.

    Apart from ``batch_no``, the rows are independent of batch boundaries.
    ``last_seen`` is the heartbeat before the change, or null when a device is first tracked.
    """
    return (
        status_changes_table(spark, checkpoint)
        .read()
        .withColumnRenamed("event_at", "changed_at")
    )


def stop_after(query: StreamingQuery, duration: timedelta) -> None:
    """Stop the query once it completes a non-empty batch that started after ``duration`` elapsed."""
    deadline = datetime.now(UTC) + duration
    try:
        while not query.awaitTermination(0.1):
            progress = query.lastProgress
            if (
                progress
                and progress.numInputRows
                and datetime.fromisoformat(progress.timestamp) > deadline
            ):
                return
    finally:
        query.stop()


def _start_monitor(
    heartbeats: DataFrame,
    sink: Sink,
    rules: LivenessRules,
    topic: str,
    message: Column,
    clock: Clock,
    start: str,
) -> StreamingQuery:
    if clock.wall_clock and sink.every is None:
        raise ValueError(
            "a monitor on the wall clock never ends, so its sink needs `every`"
        )
    spark = heartbeats.sparkSession
    if list_committed_batches(spark, sink.checkpoint):
        _log_state_count(spark, sink, "restored the state of %d devices")

    def process_batch(
        beats: DataFrame, batch_no: int, defer_alarms: bool = False
    ) -> None:
        state_table = device_states_table(beats.sparkSession, sink.checkpoint)
        states = state_table.read(before=batch_no)
        buckets = materialize(liveness.bucket_heartbeats(beats, rules))
        timestamps = union_all(buckets, states.withColumn("known_ms", col("last_ms")))
        bounds = timestamps.select(
            F.min("first_ms"), F.max("last_ms"), F.max("known_ms")
        )
        min_ms, max_ms, previous_max_ms = bounds.first()

        watermark_ms = None if defer_alarms else clock.decided_ms(max_ms)
        device_buckets = buckets.filter(col("device_id").isNotNull())
        changes, new_states = advance_states(
            states, device_buckets, rules, watermark_ms, clock.wall_clock
        )
        changes_table = status_changes_table(beats.sparkSession, sink.checkpoint)
        changes_table.append(changes, batch_no)

        events = changes_table.read([batch_no]).filter(
            col("last_seen").isNotNull() | rules.announce_new
        )
        extra_columns = ("event_at", "status", "last_seen")
        records = to_topic_records(
            events, topic, col("device_id"), message, *extra_columns
        )
        if None not in (min_ms, previous_max_ms) and min_ms < clock.decided_ms(
            previous_max_ms
        ):
            records = union_all(
                records, _build_late_records(beats, clock.decided_ms(previous_max_ms))
            )
        sink.store(records, batch_no)
        state_table.upsert(new_states, batch_no)
        _log_state_count(spark, sink, "tracking %d devices")

    beats = _to_timed_beats(heartbeats, clock)
    sink.start_at(beats, start)
    if clock.wall_clock:
        await_termination(
            sink.until_done().for_each_batch(
                beats, partial(process_batch, defer_alarms=True)
            )
        )
    return sink.for_each_batch(beats, process_batch)


def _to_timed_beats(heartbeats: DataFrame, clock: Clock) -> DataFrame:
    """Convert the stream with `liveness.beats`. Wall-clock mode adds tick rows with no device ID."""
    if not clock.wall_clock:
        return liveness.beats(heartbeats, col("arrived_at"))
    ticks = heartbeats.sparkSession.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1
    )
    now = current_timestamp()
    beats = liveness.beats(heartbeats, from_micros(unix_micros(now)))
    return union_all(beats, ticks.select(unix_millis(now).alias("at_ms")))


def _build_late_records(beats: DataFrame, watermark_ms: int) -> DataFrame:
    late_beats = beats.filter(col("at_ms") < watermark_ms)
    timestamped = late_beats.withColumn("arrived_at", from_millis(col("at_ms")))
    return to_topic_records(
        timestamped, LATE_TOPIC, col("device_id"), json_value("arrived_at")
    )


def _log_state_count(spark: SparkSession, sink: Sink, log_format: str) -> None:
    if _log.isEnabledFor(logging.INFO):
        _log.info(log_format, saved_state(spark, sink.checkpoint).count())
