"""Tests for batch and streaming detection of device heartbeat timeouts and recovery."""

import logging
import random
from dataclasses import replace
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from logweir.operators import liveness
from logweir.plans.devices import monitor_state_table, wall_clock_silence_alerts
from logweir.plans.devices_sql import MONITOR_RESTART_STATE
from logweir.session import REPLAY_BYTES_PER_CORE
from logweir.sources.topics import read_topics
from logweir.streaming import devices
from logweir.streaming.silence import Clock
from tests.helpers import START, TableSource, at, crash, frame, collect_rows, run_sql

TIMEOUT = timedelta(seconds=20)
CHECK_INTERVAL = timedelta(seconds=5)


def heard(device_id, *seconds):
    return [(0, device_id, None, at(second)) for second in seconds]


def history(spark, rows, rules, as_of=None):
    heartbeats = liveness.beats(frame(spark, "heartbeats", rows), col("arrived_at"))
    return liveness.compute_status_transitions(heartbeats, rules, as_of)


def collect_status_timeline(events, device_id="d"):
    device_events = events.filter(col("device_id") == device_id)
    return [
        ((event_at - START).total_seconds(), status)
        for event_at, status in collect_rows(device_events, "event_at", "status")
    ]


@pytest.fixture
def inbox(spark, tmp_path):
    return TableSource(spark, tmp_path, "heartbeats")


def test_device_goes_offline_only_when_gap_exceeds_timeout(spark, both_plans):
    events = history(
        spark,
        heard("d", 0, 20, 42, 100),
        liveness.build_offline_rules(TIMEOUT),
        at(130),
    )
    expected = [
        (40, "OFFLINE"),
        (42, "ONLINE"),
        (62, "OFFLINE"),
        (100, "ONLINE"),
        (120, "OFFLINE"),
    ]
    assert collect_status_timeline(events) == expected


def test_outage_between_checks_is_not_reported(spark):
    rules = liveness.build_offline_rules(TIMEOUT, CHECK_INTERVAL, announce_new=True)
    events = history(spark, heard("d", 0, 20, 42, 100), rules, at(130))
    assert collect_status_timeline(events) == [
        (0, "ONLINE"),
        (65, "OFFLINE"),
        (100, "ONLINE"),
        (125, "OFFLINE"),
    ]


def test_heartbeat_gap_escalates_from_warning_to_failure(spark):
    events = history(
        spark, heard("d", 0, 9000, 21600), liveness.build_escalation_rules()
    )
    timeline_hours = [
        (seconds / 3600, status) for seconds, status in collect_status_timeline(events)
    ]
    assert timeline_hours == [
        *[(2, "WARNING"), (2.5, "BACK_ONLINE")],
        *[(4.5, "WARNING"), (5.5, "FAILURE"), (6, "BACK_ONLINE")],
    ]


def test_escalation_thresholds_must_be_ascending():
    with pytest.raises(ValueError, match="ascending"):
        liveness.build_escalation_rules(
            warn_after=timedelta(hours=3), fail_after=timedelta(hours=2)
        )


@pytest.mark.parametrize(
    ("monitor", "rules"),
    [
        (
            partial(devices.monitor_heartbeats),
            liveness.build_offline_rules(TIMEOUT, CHECK_INTERVAL),
        ),
        (
            partial(devices.monitor_devices, timeout=TIMEOUT),
            liveness.build_offline_rules(TIMEOUT, CHECK_INTERVAL, announce_new=True),
        ),
        (
            partial(
                devices.escalate_silence, warn_after=TIMEOUT, fail_after=3 * TIMEOUT
            ),
            liveness.build_escalation_rules(TIMEOUT, 3 * TIMEOUT),
        ),
    ],
)
def test_restarted_monitor_matches_batch_results(spark, inbox, sink, monitor, rules):
    rng = random.Random(1)
    times = sorted(5 * rng.randrange(80) + rng.choice([0, 0, 0.001]) for _ in range(90))
    rows = [(0, rng.choice([*"aaaabcdef", "", None]), None, at(time)) for time in times]
    batches = [rows[start : start + 23] for start in range(0, 90, 23)]
    inbox.run(partial(monitor, sink=sink), *batches)
    expected = history(spark, rows, rules)
    assert collect_rows(
        devices.read_events(spark, sink.output), *expected.columns
    ) == collect_rows(expected)


def test_alert_fires_strictly_after_deadline(spark, inbox, sink):
    monitor = partial(devices.monitor_heartbeats, sink=sink)
    inbox.run(
        monitor,
        heard("d", 0) + heard("saved", 0) + heard("clock", 25),
        heard("saved", 25),
    )
    assert devices.read_events(spark, sink.output).isEmpty()
    inbox.run(monitor, heard("clock", 25.001))
    assert collect_rows(
        devices.read_events(spark, sink.output), "topic", "device_id", "message"
    ) == [("device-event", "d", "d is OFFLINE (last heartbeat 25s ago)")]


def test_heartbeat_within_allowed_lateness_prevents_alert(spark, inbox, sink):
    monitor = partial(
        devices.monitor_heartbeats, sink=sink, clock=Clock(lateness=6 * CHECK_INTERVAL)
    )
    inbox.run(
        monitor, heard("d", 0) + heard("clock", 45), heard("d", 19) + heard("clock", 71)
    )
    assert collect_status_timeline(devices.read_events(spark, sink.output)) == [
        (40, "OFFLINE")
    ]


def test_saved_state_and_state_changes_are_queryable(spark, inbox, sink, caplog):
    assert collect_rows(devices.state_changes(spark, sink.checkpoint)) == []
    with caplog.at_level(logging.INFO, "logweir"):
        monitor = partial(devices.monitor_heartbeats, sink=sink)
        inbox.run(monitor, heard("d", 0) + heard("e", 1), heard("e", 15, 30))
    assert "restored the state of 2 devices" in caplog.text
    assert "tracking 2 devices" in caplog.text
    expected_state = [("d", at(0), "OFFLINE"), ("e", at(30), "ONLINE")]
    assert collect_rows(devices.saved_state(spark, sink.checkpoint)) == expected_state
    assert collect_rows(devices.state_changes(spark, sink.checkpoint)) == [
        ("d", at(0), "ONLINE", None, 0),
        ("d", at(25), "OFFLINE", at(0), 1),
        ("e", at(1), "ONLINE", None, 0),
    ]


@pytest.mark.parametrize("batches", [1, 9])
def test_status_changes_are_retained_regardless_of_batch_boundaries(
    spark, inbox, sink, configure, batches
):
    configure({"spark.sql.streaming.minBatchesToRetain": 2})
    heartbeats = heard("d", 0, 10, 50, 60, 100, 110, 120, 160, 170)
    micro_batches = (
        [heartbeats] if batches == 1 else [[heartbeat] for heartbeat in heartbeats]
    )
    inbox.run(partial(devices.monitor_heartbeats, sink=sink), *micro_batches)
    changes = collect_rows(
        devices.state_changes(spark, sink.checkpoint), "changed_at", "status"
    )
    times = map(at, (0, 35, 50, 85, 100, 145, 160))
    assert changes == list(zip(times, ["ONLINE", "OFFLINE"] * 4))


def test_late_heartbeats_update_state_and_are_reported(spark, inbox, sink, both_plans):
    first_batch = heard("d", 0) + heard("clock", 90, 100)
    late_batch = heard("new", 99) + heard("d", 5, 22) + heard("clock", 50)
    inbox.run(partial(devices.monitor_heartbeats, sink=sink), first_batch, late_batch)
    assert collect_rows(devices.saved_state(spark, sink.checkpoint)) == [
        *[
            ("clock", at(100), "ONLINE"),
            ("d", at(25.001), "OFFLINE"),
            ("new", at(99), "ONLINE"),
        ]
    ]
    events = devices.read_events(spark, sink.output)
    assert collect_status_timeline(events) == [
        (25, "OFFLINE"),
        (25.001, "ONLINE"),
        (50, "OFFLINE"),
    ]
    late_records = read_topics(spark, sink.output, devices.LATE_TOPIC)
    assert collect_rows(late_records, "msg_key") == sorted(
        (heartbeat[1],) for heartbeat in late_batch
    )


def test_retried_batch_does_not_duplicate_events(spark, inbox, sink):
    with pytest.raises(StreamingQueryException, match="crash"):
        failing_sink = replace(sink, before_commit=crash)
        inbox.run(
            partial(devices.monitor_heartbeats, sink=failing_sink), heard("d", 0, 30)
        )
    inbox.run(partial(devices.monitor_heartbeats, sink=sink), heard("d", 40))
    assert collect_status_timeline(devices.read_events(spark, sink.output)) == [
        (25, "OFFLINE"),
        (30, "ONLINE"),
    ]


def test_start_from_latest_skips_backlog_only_on_first_run(spark, inbox, sink):
    monitor = partial(devices.monitor_heartbeats, sink=sink, start="latest")
    inbox.run(
        monitor, heard("dead", 0) + heard("d", 1), heard("d", 100), heard("d", 130)
    )
    assert collect_rows(devices.saved_state(spark, sink.checkpoint)) == [
        ("d", at(130), "ONLINE")
    ]
    assert collect_status_timeline(devices.read_events(spark, sink.output)) == [
        (125, "OFFLINE"),
        (130, "ONLINE"),
    ]


def test_wall_clock_monitor_emits_no_events_for_skipped_backlog(spark, inbox, sink):
    interval = timedelta(milliseconds=100)
    settings = {"clock": Clock(wall_clock=True), "start": "latest"}
    for device_id in ("dead", "d"):
        inbox.add(heard(device_id, 0))
        periodic_sink = replace(sink, every=interval)
        query = devices.monitor_heartbeats(
            inbox.table.stream(), periodic_sink, interval, interval, **settings
        )
        devices.stop_after(query, 2 * interval)
    events = devices.read_events(spark, sink.output)
    assert collect_rows(events, "device_id", "status") == [("d", "OFFLINE")]


def test_multi_batch_backlog_does_not_cause_status_flapping(spark, tmp_path, configure):
    source = TableSource(spark, tmp_path, "heartbeats")
    for device_id in "abab":
        source.add(heard(device_id, 0))
    (tmp_path / "heartbeats.parquet").symlink_to(source.table.path)
    configure({REPLAY_BYTES_PER_CORE.key: 1})
    alerts = wall_clock_silence_alerts(
        spark, str(tmp_path), timeout=timedelta(milliseconds=1)
    )
    assert collect_rows(alerts, "device_id", "status") == [
        ("a", "OFFLINE"),
        ("b", "OFFLINE"),
    ]


def test_monitor_restarts_from_checkpoint_path_containing_space(spark, inbox, sink):
    sink_with_space = replace(sink, checkpoint=f"{sink.checkpoint} one")
    inbox.run(
        partial(devices.monitor_heartbeats, sink=sink_with_space),
        heard("d", 0),
        heard("d", 30),
    )
    assert collect_status_timeline(devices.read_events(spark, sink.output)) == [
        (25, "OFFLINE"),
        (30, "ONLINE"),
    ]


def test_latest_state_changes_match_final_state(spark, awkward_tables):
    changes = collect_rows(monitor_state_table(spark, str(awkward_tables)))
    final_state = {device_id: status for device_id, _, status, _ in changes}
    expected = run_sql(MONITOR_RESTART_STATE, awkward_tables).to_pylist()
    assert final_state == {row["device_id"]: row["status"] for row in expected}


def test_wall_clock_monitor_alerts_when_all_devices_time_out(spark, awkward_tables):
    alerts = wall_clock_silence_alerts(spark, str(awkward_tables))
    device_ids = sorted(
        run_sql(MONITOR_RESTART_STATE, awkward_tables)["device_id"].to_pylist()
    )
    assert collect_rows(alerts, "device_id", "status") == [
        (device_id, "OFFLINE") for device_id in device_ids
    ]


def test_wall_clock_monitor_requires_trigger_interval(inbox, sink):
    with pytest.raises(ValueError, match="every"):
        devices.monitor_heartbeats(
            inbox.table.stream(), sink, clock=Clock(wall_clock=True)
        )
