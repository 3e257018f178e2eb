"""Boundary tests for built-in queries, using small synthetic inputs and hand-computed results."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from logweir import plans
from logweir.jobs import recovery
from logweir.plans.scenario import REWIND_TO
from tests.helpers import make_arrow_table, at, frame, record, collect_rows
from tests.test_deliveries import make_poll_deliveries
from tests.test_devices import heard
from tests.test_patients import pressure, weight

SECONDS_PER_HOUR = 3600


@pytest.fixture
def run(spark, tmp_path, both_plans):
    """Run a query by name over the given tables, and return its sorted rows."""

    def run_query(query_name, **tables):
        for table_name, rows in tables.items():
            pq.write_table(
                make_arrow_table(table_name, rows), tmp_path / f"{table_name}.parquet"
            )
        return collect_rows(
            plans.get_query_registry()[query_name](spark, str(tmp_path))
        )

    return run_query


def moves(*rows):
    """Build install and uninstall events from (device, patient, is_installed, second) tuples."""
    event_types = {True: "installed", False: "uninstalled"}
    return [
        (n, row[0], row[1], event_types[row[2]], None, at(row[3]))
        for n, row in enumerate(rows)
    ]


def positions(*rows):
    """Build GPS lines for one vehicle from (second, speed, longitude) tuples."""
    lines = (
        f"v\t{at(second).isoformat()}Z\t{speed}\t0\t{lon}\t0"
        for second, speed, lon in rows
    )
    return [(n, line, at()) for n, line in enumerate(lines)]


def test_heartbeats_are_deduplicated_and_keys_match_exactly(run):
    heartbeats = [(1, "a", None, at(2)), (1, "a", None, at(2)), (2, "a", "junk", at(1))]
    heartbeats += [
        (3, "", "1970-01-01T01:00:00.0000019+01:00", at(3)),
        (4, None, None, at(4)),
    ]
    assert run("last_seen", heartbeats=heartbeats) == [
        ("", at(3), at(3), 1),
        ("a", at(1), at(2), 2),
    ]
    assert run("heartbeat_decode") == [
        (1, "a", None, at(2)),
        (2, "a", None, at(1)),
        (3, "", datetime(1970, 1, 1, microsecond=1), at(3)),
    ]


def test_device_is_offline_only_when_timeout_is_exceeded(run):
    heartbeats = heard("now", 60) + heard("edge", 40) + heard("over", 39.999)
    assignments = [(device, "cuff", 1, 1, 1) for device in ("edge", "over", "unheard")]
    assert run(
        "fleet_status", heartbeats=heartbeats, device_assignments=assignments
    ) == [
        *[(None, 20, 1, 1, 0), (None, 60, 1, 1, 0), (None, 7200, 1, 1, 0)],
        *[("cuff", 20, 2, 1, 1), ("cuff", 60, 2, 2, 0), ("cuff", 7200, 2, 2, 0)],
    ]


def test_hourly_status_escalates_strictly_after_two_and_three_hours(run):
    heartbeats = heard("quiet", 0) + heard(
        "busy", SECONDS_PER_HOUR, 2 * SECONDS_PER_HOUR, 4 * SECONDS_PER_HOUR
    )
    assert run("fleet_status_history", heartbeats=heartbeats) == [
        *[(at(hours=1), 1, 1, 0, 0), (at(hours=2), 2, 2, 0, 0)],
        *[(at(hours=3), 2, 1, 1, 0), (at(hours=5), 2, 1, 0, 1)],
    ]


def test_technician_worklist_includes_only_unresponsive_installed_devices(run):
    heartbeats = (
        heard("clock", 4 * SECONDS_PER_HOUR)
        + heard("warn", SECONDS_PER_HOUR)
        + heard("fresh", 0)
    )
    installs = moves(
        *[
            ("warn", 1, True, 0),
            ("never", 2, True, 0),
            ("never", 2, False, 5 * SECONDS_PER_HOUR),
        ],
        *[
            ("fresh", 3, True, 2 * SECONDS_PER_HOUR),
            ("gone", 4, True, 0),
            ("gone", 4, False, 0),
        ],
    )
    assert run(
        "technician_worklist", heartbeats=heartbeats, device_installs=installs
    ) == [
        ("never", 2, None, at(0), "FAILURE"),
        ("warn", 1, at(SECONDS_PER_HOUR), at(SECONDS_PER_HOUR), "WARNING"),
    ]


def test_overlapping_install_intervals_are_billed_once(run):
    installs = moves(
        *[("a", 1, True, 0), ("a", 1, True, 2), ("a", 1, False, 6), ("a", 1, False, 7)],
        *[("b", 1, True, 4), ("c", 2, True, 10), ("d", 3, False, 1)],
    )
    assert run("monitored_time", device_installs=installs) == [
        (1, 10_000, 12_000, 2),
        (2, 0, 0, 1),
    ]


def test_install_event_applies_to_reading_with_same_timestamp(run):
    assert run(
        "misrouted_readings",
        device_events=[pressure(n, at(n), 120) for n in range(3)],
        device_installs=moves(
            ("cuff", 7, True, 1), ("cuff", 7, False, 2), ("cuff", 8, True, 2)
        ),
        device_assignments=[("cuff", None, 8, 1, 1)],
    ) == [(0, "cuff", at(0), None, 8), (1, "cuff", at(1), 7, 8)]


def test_current_vitals_use_latest_non_null_value_per_vital(run):
    events = [pressure(1, at(1), 110, pulse=60), pressure(3, at(2), 130, 85)]
    events += [
        pressure(2, at(2), 120),
        weight(4, at(5), 70),
        weight(5, at(4), 71, arrived=at(9)),
    ]
    assignments = [(device, None, 1, 1, 1) for device in ("cuff", "scale")]
    assert run(
        "current_vitals", device_events=events, device_assignments=assignments
    ) == [(1, 70.0, at(5), 60, at(1), 130, 85, at(2))]


def test_record_at_committed_offset_is_pending_not_skipped(run):
    log = [
        *(record(n, topic="tasks") for n in range(5)),
        record(5, topic="tasks", marker="ABORT"),
    ]
    assert run(
        "delivery_audit",
        topic_log=log,
        deliveries=make_poll_deliveries(0, [0, 1, 1, 5, 99]),
        offset_commits=[("workers", "tasks", 0, 3, at())],
    ) == [("workers", "tasks", 0, 1, 1, 1, 2)]


def test_reassignment_to_previous_consumer_counts_as_new_handoff(run):
    polls = (
        make_poll_deliveries(0, [0, 1], "a")
        + make_poll_deliveries(1.0009, [1, 1, 2], "b")
        + make_poll_deliveries(3, [0], "a")
    )
    assert [row[3:] for row in run("rebalance_handoffs", deliveries=polls)] == [
        (1000, "a", "b", 1000, 3, 2),
        (3000, "b", "a", 1999, 1, 1),
    ]


def test_record_exactly_seven_days_old_does_not_expire(run):
    log = [
        record(0),
        record(1),
        record(2),
        record(9, created_at=at(2, days=7), marker="COMMIT"),
    ]
    commits = [
        ("a", "t", 0, 1, at()),
        ("b", "t", 0, None, at()),
        ("c", "gone", 0, 0, at()),
    ]
    assert run("retention_loss", topic_log=log, offset_commits=commits) == [
        ("a", "t", 0, 2, 1, at(1)),
        ("b", "t", 0, 3, 2, at(0)),
        ("c", "gone", 0, 0, 0, None),
    ]


def test_throughput_is_mebibytes_per_active_second(run):
    def make_send(n, acks, second, latency_ms):
        return n, 1, "t", acks, None, None, None, at(second), 2**19, latency_ms, None

    sends = [
        make_send(n, "1", min(n, 2), ms)
        for n, ms in enumerate([1.0, 2.0, 9.0, float("nan")])
    ]
    assert run(
        "throughput_report",
        producer_sends=[*sends, sends[0], make_send(9, "0", 0, None)],
    ) == [
        ("0", None, None, None, 1, *[None] * 8),
        ("1", None, None, None, 4, 2.0, 1.0, 4.0, 9.0, 2.0, 9.0, 9.0, 9.0),
    ]


def test_hottest_key_ignores_nulls_and_breaks_ties_by_smallest_key(run):
    log = [
        *(record(n, key) for n, key in enumerate(["b", "B", None])),
        record(0, partition_no=1),
    ]
    assert run("key_skew", topic_log=log) == [
        ("t", 0, 3, 0.75, "B", 1),
        ("t", 1, 1, 0.25, None, 0),
    ]


def test_order_audit_requires_single_partition_and_non_decreasing_sequence(run):
    def make_readings(topic, *partition_seq_pairs):
        return [
            record(
                offset, None, f"p-reading-{seq_no}", topic=topic, partition_no=partition
            )
            for offset, (partition, seq_no) in enumerate(partition_seq_pairs)
        ]

    keyed_records = make_readings("sensor-events", (0, 9), (0, 9), (0, 10), (1, "x"))
    assert run(
        "order_audit",
        topic_log=keyed_records + make_readings("sensor-rr", (0, 3), (1, 1), (0, 2)),
    ) == [
        ("sensor-events", "p", 3, 1, 0, True),
        ("sensor-rr", "p", 3, 2, 1, False),
    ]


def test_interleaved_transactions_end_at_their_own_markers(run):
    producer_markers = [
        (1, None),
        (None, None),
        (1, None),
        (1, "COMMIT"),
        (None, "commit"),
        (1, "ABORT"),
    ]
    log = [
        record(offset, producer_id=producer, marker=marker, in_txn=True)
        for offset, (producer, marker) in enumerate([*producer_markers, (1, None)])
    ]
    assert [row[2:] for row in run("transaction_report", topic_log=log)] == [
        (None, 1, 1, 1, 4, "aborted"),
        (1, 0, 2, 2, 3, "committed"),
        (1, 6, 6, 1, None, "open"),
    ]


def test_round_robin_assigns_partitions_in_creation_order(run):
    log = [record(n, "same key", created_at=at(-n)) for n in range(4)]
    assert [row[3] for row in run("round_robin_partition", topic_log=log)] == [
        0,
        2,
        1,
        0,
    ]


def test_count_changelog_and_rekey_emit_one_row_per_word_occurrence(run):
    assert run(
        "count_changelog", documents=[(2, "Me too, me!"), (1, " ME"), (3, None)]
    ) == [
        *[(1, 1, "me", 1), (2, 1, "me", 2)],
        *[(2, 2, "too", 1), (2, 3, "me", 3)],
    ]
    rekeyed_rows = [row[1:] for row in run("rekey")]
    assert rekeyed_rows == [("me", "1:1"), ("me", "2:1"), ("me", "2:3"), ("too", "2:2")]


def test_parking_stay_ends_only_at_driving_speed(run):
    lines = positions(
        (0, 0, 0), (1, "n/a", 0), (2.9, 0.99, 45), (3, 1.0, 0), (4, 0, 90)
    )
    assert run("parking_stays", gps_lines=lines) == [
        ("v", 0, "s000000", at(0), at(2.9), 2, 2),
        ("v", 4, "w000000", at(4), at(4), 1, 0),
    ]


def test_top_parking_cell_shares_are_relative_to_all_cells(run):
    lines = positions(*((0, 0, longitude) for longitude in (135, 135, 90, 45, 0)))
    assert run("frequent_parking_top", gps_lines=lines) == [
        ("v", 1, "x000000", 2, 0.4),
        ("v", 2, "s000000", 1, 0.2),
        ("v", 3, "t000000", 1, 0.2),
    ]


def test_replay_from_timestamp_includes_later_offsets_and_is_idempotent(
    spark, run, output
):
    timestamps = [at(), REWIND_TO, at()]
    log = [
        record(n, topic="user-events", created_at=ts) for n, ts in enumerate(timestamps)
    ]
    assert [row[-1] for row in run("replay_from_time", topic_log=log)] == [1, 2, 2]
    for run_no, since in ((1, None), (2, REWIND_TO), (2, REWIND_TO)):
        recovery.process_topic(
            frame(spark, "topic_log", log), output, "user-events", run_no, since
        )
    table = recovery.processed_table(spark, output)
    assert collect_rows(table.read(), "log_offset", "run_no") == [
        (0, 1),
        (1, 2),
        (2, 2),
    ]
    assert table.changes.read().count() == 5
