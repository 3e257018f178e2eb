"""Device health queries over ``heartbeats``, ``device_installs`` and ``device_assignments``."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.times import parse_iso
from logweir.jobs.decoding import decode_heartbeats
from logweir.jobs.forecasting import predict_device_failures
from logweir.operators import fleet, installs, liveness
from logweir.plans.scenario import CUTOVER, SCORING_START, SCORING_END, create_temp_sink
from logweir.sources.folders import new_temp_path
from logweir.sources.tables import Table, read_table, read_tables, stream_table
from logweir.streaming import devices
from logweir.streaming.replay import Replay
from logweir.streaming.silence import Clock
from logweir.streaming.sink import Sink

_OFFLINE_AFTER = timedelta(seconds=60)
_WARN_AFTER = timedelta(hours=2)
_FAIL_AFTER = timedelta(hours=3)
_EVENT_COLUMNS = ("device_id", "event_at", "status")


def heartbeat_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the heartbeats as a typed table, and return it."""
    return decode_heartbeats(
        read_table(spark, data_dir, "heartbeats"), new_temp_path(spark)
    )


def last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last heartbeat time for each device."""
    return fleet.last_seen(read_table(spark, data_dir, "heartbeats"))


def fleet_status(
    spark: SparkSession, data_dir: str, timeouts_s: Sequence[int] = (20, 60, 7200)
) -> DataFrame:
    """Count online and offline devices per device type for each timeout."""
    tables = read_tables(spark, data_dir, "heartbeats", "device_assignments")
    return fleet.fleet_status(*tables, timeouts_s)


def fleet_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of devices in the healthy, warning and failed states."""
    return fleet.compute_fleet_history(
        read_table(spark, data_dir, "heartbeats"), _WARN_AFTER, _FAIL_AFTER
    )


def heartbeat_transitions(
    spark: SparkSession,
    data_dir: str,
    timeout: timedelta = _OFFLINE_AFTER,
    check_interval: timedelta | None = None,
    emit_initial_status: bool = True,
) -> DataFrame:
    """Return each device's online/offline transitions in event time."""
    rules = liveness.build_offline_rules(timeout, check_interval, emit_initial_status)
    return liveness.compute_status_transitions(
        _read_event_time_heartbeats(spark, data_dir), rules
    ).select(*_EVENT_COLUMNS)


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return online/offline transitions with alert messages in dated and elapsed-time formats."""
    rules = liveness.build_offline_rules(_OFFLINE_AFTER, announce_new=True)
    return liveness.compute_status_transitions(
        _read_event_time_heartbeats(spark, data_dir), rules
    ).select(
        *_EVENT_COLUMNS,
        liveness.dated_message().alias("dated_message"),
        liveness.elapsed_message().alias("elapsed_message"),
    )


def device_escalation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's warning, failure and recovery transitions in event time."""
    rules = liveness.build_escalation_rules(_WARN_AFTER, _FAIL_AFTER)
    return liveness.compute_status_transitions(
        _read_event_time_heartbeats(spark, data_dir), rules
    )


def technician_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the installed devices that have stopped sending heartbeats."""
    tables = read_tables(spark, data_dir, "heartbeats", "device_installs")
    return installs.technician_worklist(*tables, _WARN_AFTER, _FAIL_AFTER)


def device_failure_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each device's risk of removal as faulty within a day, over the holdout period."""
    tables = read_tables(
        spark, data_dir, "heartbeats", "device_installs", "device_assignments"
    )
    return predict_device_failures(
        *tables, new_temp_path(spark), SCORING_START, SCORING_END
    )


def device_monitor_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming monitor with a one-minute timeout and return its events."""
    return _replay_monitor(spark, data_dir, devices.monitor_devices).select(
        *_EVENT_COLUMNS, "message"
    )


def heartbeat_monitor_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming monitor with a 20-second timeout and return its events."""
    return _replay_monitor(spark, data_dir, devices.monitor_heartbeats).select(
        *_EVENT_COLUMNS, "message"
    )


def device_status_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming escalation job for technicians and return its events."""
    return _replay_monitor(spark, data_dir, devices.escalate_silence).select(
        *_EVENT_COLUMNS, "last_seen"
    )


def monitor_restart_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the monitor at the cutover and return its checkpointed state after each run."""
    sink = create_temp_sink(spark)
    replay = _build_cutover_replay(spark, data_dir)
    replay.run(devices.monitor_heartbeats, sink)
    state_at_stop = devices.saved_state(spark, sink.checkpoint)
    replay.run(devices.monitor_heartbeats, sink)
    last_seen_at_stop = state_at_stop.select(
        "device_id", col("last_seen").alias("seen_at_stop")
    )
    joined_state = devices.saved_state(spark, sink.checkpoint).join(
        last_seen_at_stop, "device_id", "left"
    )
    return joined_state.select("device_id", "seen_at_stop", "last_seen", "status")


def monitor_state_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's status history since its first heartbeat, across a monitor restart."""
    sink = _run_with_restart(spark, data_dir)
    return devices.state_changes(spark, sink.checkpoint).drop("batch_no")


def stream_monitor_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events emitted across a monitor restart, including alerts pending at shutdown."""
    sink = _run_with_restart(spark, data_dir)
    return devices.read_events(spark, sink.output).select(*_EVENT_COLUMNS, "message")


def heartbeat_monitor_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events of a monitor that starts at the cutover and later has a one-day outage."""
    outage_start = CUTOVER + timedelta(days=2)
    stops = [CUTOVER, outage_start, outage_start + timedelta(days=1)]
    sink = create_temp_sink(spark)
    replay = Replay(Table.within(spark, data_dir, "heartbeats"), stops=stops)
    for _ in range(2):
        replay.append()
        replay.run(partial(devices.monitor_heartbeats, start="latest"), sink)
    return devices.read_events(spark, sink.output).select(*_EVENT_COLUMNS, "message")


def wall_clock_silence_alerts(
    spark: SparkSession,
    data_dir: str,
    timeout: timedelta = timedelta(seconds=1),
    check_interval: timedelta = timedelta(milliseconds=250),
) -> DataFrame:
    """Stream all heartbeats to a processing-time monitor, then wait for every device to time out.

    Every device is reported offline once, although no further input arrives.
    """
    sink = replace(create_temp_sink(spark), every=check_interval)
    clock = Clock(wall_clock=True)
    heartbeats = stream_table(spark, data_dir, "heartbeats")
    query = devices.monitor_heartbeats(
        heartbeats, sink, timeout, check_interval, clock=clock
    )
    devices.stop_after(query, timeout + check_interval)
    return devices.read_events(spark, sink.output).select(*_EVENT_COLUMNS, "message")


def _read_event_time_heartbeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return liveness.beats(
        read_table(spark, data_dir, "heartbeats"), parse_iso(col("msg_value"))
    )


def _replay_monitor(
    spark: SparkSession, data_dir: str, monitor: Callable[..., StreamingQuery]
) -> DataFrame:
    sink = create_temp_sink(spark)
    Replay(Table.within(spark, data_dir, "heartbeats")).run(monitor, sink)
    return devices.read_events(spark, sink.output)


def _build_cutover_replay(spark: SparkSession, data_dir: str) -> Replay:
    return Replay(Table.within(spark, data_dir, "heartbeats"), stops=[CUTOVER])


def _run_with_restart(spark: SparkSession, data_dir: str) -> Sink:
    sink = create_temp_sink(spark)
    replay = _build_cutover_replay(spark, data_dir)
    replay.run(devices.monitor_heartbeats, sink)
    replay.run(devices.monitor_heartbeats, sink)
    return sink
