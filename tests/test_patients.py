"""Tests for blood pressure alarms, vitals and pattern detection. All readings are synthetic."""

import json
from datetime import date
from pathlib import Path

import pytest

from logweir.jobs import decoding
from logweir.operators import observations, patterns, vitals
from logweir.operators.vitals import PressureLimits
from logweir.sources.topics import MESSAGE_SCHEMA, read_topics
from logweir.streaming import device_map, patients
from logweir.streaming.sink import running
from tests.helpers import TableSource, at, frame, collect_rows, collect_values

PRESSURE_SERIES = [(150, 100), (151, 90), (160, 105), (120, 80), (140, 101)]


def make_event(record_id, time, kind, payload, device="cuff", arrived=None):
    message = {
        "device_id": device,
        "observed_at": f"{time.isoformat()}Z",
        "message_type": kind,
    }
    return record_id, device, json.dumps(message | {kind: payload}), arrived or time


def pressure(record_id, time, systolic, diastolic=80, pulse=None, **kwargs):
    payload = {"systolic": systolic, "diastolic": diastolic, "pulse": pulse}
    return make_event(record_id, time, "blood_pressure", payload, **kwargs)


def weight(record_id, time, kg, **kwargs):
    return make_event(record_id, time, "weight", {"kg": kg}, device="scale", **kwargs)


def make_pressure_events():
    return [pressure(n, at(n), *values) for n, values in enumerate(PRESSURE_SERIES, 1)]


def read_published(spark, sink, topic):
    schema = f"{MESSAGE_SCHEMA}, record_id long, reason string"
    return read_topics(spark, sink.output, topic, schema=schema)


@pytest.fixture
def assigned(spark, tmp_path):
    source = TableSource(spark, tmp_path, "device_assignments")
    source.add(
        [
            ("cuff", None, 1, 7, 10),
            ("scale", None, 1, None, 10),
            ("other", None, 1, 7, 20),
        ]
    )
    return source


@pytest.fixture
def assignments(assigned):
    return assigned.table


@pytest.fixture
def readings(spark, assignments):
    def decode(events):
        valid_df = observations.get_valid_observations(
            frame(spark, "device_events", events)
        )
        return observations.with_care_team(valid_df, assignments.read())

    return decode


@pytest.fixture
def inbox(spark, tmp_path):
    return TableSource(spark, tmp_path, "device_events")


def test_detects_high_readings_upward_crossings_and_episodes(readings, both_plans):
    readings_df = readings(make_pressure_events())
    assert collect_values(vitals.high_readings(readings_df), "record_id") == [2, 3, 5]
    assert collect_values(
        vitals.high_readings(readings_df, PressureLimits(155, 110)), "record_id"
    ) == [3]
    assert collect_values(
        vitals.find_threshold_crossings(vitals.build_vitals_history(readings_df)),
        "record_id",
    ) == [2, 5]
    assert collect_rows(vitals.find_high_pressure_episodes(readings_df)) == [
        (1, 2, at(2), 2, 160, 105, at(4)),
        (1, 5, at(5), 1, 140, 101, None),
    ]


def test_invalid_messages_are_quarantined_unchanged_with_a_reason(spark, output):
    invalid_by_reason = {
        "null_value": (2, "cuff", None, at()),
        "malformed": (3, "cuff", '{"device_id": "cu', at()),
        "bad_device_id": pressure(4, at(), 120, device=None),
        "bad_observed_at": (
            5,
            "cuff",
            '{"device_id": "cuff", "observed_at": "now"}',
            at(),
        ),
        "unknown_type": make_event(6, at(), "ecg", {}),
        "bad_systolic": pressure(7, at(), 120.0),
        "bad_weight_kg": weight(8, at(), "70"),
    }
    events_df = frame(
        spark, "device_events", [weight(1, at(), 70), *invalid_by_reason.values()]
    )
    assert collect_values(
        decoding.decode_observations(events_df, output), "record_id"
    ) == [1]
    quarantined_df = spark.read.parquet(f"{output}/status=quarantined")
    expected = [(*row, reason) for reason, row in invalid_by_reason.items()]
    assert collect_rows(quarantined_df, *events_df.columns, "reason") == expected


def test_hospitals_and_nurses_get_only_their_own_readings(spark, assignments, output):
    devices = ["cuff", "scale", "other", "stray"]
    rows = [pressure(n, at(), 120, device=device) for n, device in enumerate(devices)]
    events_df = frame(spark, "device_events", rows)
    decoding.deliver_to_hospitals(events_df, assignments.read(), f"{output}/all")
    for hospital, expected in {10: [0, 1], 20: [2], "unassigned": [3]}.items():
        hospital_df = spark.read.parquet(f"{output}/all/hospital={hospital}")
        assert collect_values(hospital_df, "record_id") == expected
    nurse_df = decoding.deliver_to_nurse(
        events_df, assignments.read(), f"{output}/nurse", 10, nurse_id=7
    )
    assert collect_values(nurse_df, "record_id") == [0, 1]


def test_threshold_alarms_tolerate_restarts_and_malformed_messages(spark, inbox, sink):
    batches = (
        [*make_pressure_events()[:2], (9, "cuff", "junk", at())],
        make_pressure_events()[2:],
        [],
    )
    inbox.run(
        lambda events_df: patients.alarm_on_high_pressure(events_df, sink), *batches
    )
    assert collect_values(
        read_published(spark, sink, "patient-alarm"), "record_id"
    ) == [2, 3, 5]
    rejected_df = read_published(spark, sink, "device-event-dlq")
    assert collect_rows(rejected_df, "msg_value", "reason") == [("junk", "malformed")]


def test_patient_monitor_restores_vitals_state_after_restart(
    spark, inbox, sink, assignments
):
    stale_event = pressure(6, at(0), 110, pulse=66, arrived=at(2.5))
    unassigned_event = pressure(7, at(9), 200, device="stray")
    batches = (
        make_pressure_events()[:2],
        [stale_event, *make_pressure_events()[2:4], unassigned_event],
        [make_pressure_events()[4], weight(8, at(9), 70.5)],
    )
    inbox.run(
        lambda events_df: patients.monitor_patients(events_df, assignments, sink),
        *batches,
    )

    alarms_df = read_published(spark, sink, "patient-alarm")
    assert collect_rows(alarms_df, "record_id", "msg_key") == [(2, "1"), (5, "1")]
    updates = collect_rows(
        read_published(spark, sink, "patient-vitals"), "record_id", "msg_value"
    )
    vitals_by_record = {
        n: list(map(json.loads(value).get, observations.MEASURES))
        for n, value in updates
    }
    assert (vitals_by_record[6], vitals_by_record[8]) == (
        [None, 66, 151, 90],
        [70.5, 66, 140, 101],
    )
    rejected_df = read_published(spark, sink, "device-event-dlq")
    assert collect_rows(rejected_df, "msg_value", "reason") == [
        (unassigned_event[2], "unassigned")
    ]


def test_hourly_aggregates_handle_late_readings_and_clock_skew(
    spark, inbox, sink, assignments
):
    future_dated = pressure(2, at(hours=50), 100, arrived=at(1))
    at_lateness_limit = pressure(3, at(10), 160, arrived=at(10, hours=2))
    past_lateness_limit = pressure(4, at(10), 200, arrived=at(11, hours=2))
    batches = [pressure(1, at(0), 120), future_dated], [
        at_lateness_limit,
        past_lateness_limit,
    ]
    inbox.run(
        lambda events_df: patients.summarise_pressure(events_df, assignments, sink),
        *batches,
        [pressure(5, at(hours=50), 110)],
    )
    assert collect_rows(patients.read_hourly_pressure(spark, sink.output)) == [
        (1, at(0), 2, 140.0, 80.0, 1),
        (1, at(hours=50), 2, 105.0, 80.0, 0),
    ]
    assert collect_values(
        patients.late_readings_table(spark, sink.output).read(), "record_id"
    ) == [4]


@pytest.mark.parametrize(
    ("systolic", "kilograms", "expected"),
    [
        ([130, 135, 128, 138], [70, 70.5, 70.2, 70.8], []),
        ([160, 160, 160, 160, 120, 152], [], [(2, "sustained_high_pressure")]),
        ([160, None, 160, 160], [], []),
        (
            [181, None, 182, 149, 181],
            [70] * 5,
            [(0, "pressure_crisis"), (4, "pressure_crisis")],
        ),
        ([120, 120, 135], [], [(2, "climbing_pressure")]),
        ([], [70.1, 71, 72.1, 73], [(2, "rapid_weight_gain")]),
        ([120, 120, 130], [70, 70, 71], [(2, "weight_gain_with_strain")]),
        ([105, 95], [], [(1, "low_pressure_fast_pulse")]),
    ],
)
def test_pattern_alerts_on_onset_date(readings, systolic, kilograms, expected):
    events = [
        pressure(day, at(days=day), value, pulse=90)
        for day, value in enumerate(systolic)
    ]
    events += [weight(10 + day, at(days=day), kg) for day, kg in enumerate(kilograms)]
    features_df = patterns.compute_daily_features(
        patterns.compute_daily_summaries(
            patterns.compute_daily_totals(readings(events))
        )
    )
    alerts = collect_rows(
        patterns.detect_pattern_onsets(features_df), "emerged_on", "pattern"
    )
    assert alerts == [(at(days=day).date(), name) for day, name in expected]


def test_late_reading_completes_streaming_pattern_and_alerts_once(
    spark, inbox, sink, assignments
):
    daily_events = [
        pressure(day, at(days=day), 160, arrived=at(days=4)) for day in range(4)
    ]
    batches = [daily_events[0], daily_events[2]], [daily_events[1]], [daily_events[3]]
    inbox.run(
        lambda events_df: patients.watch_patterns(events_df, assignments, sink),
        *batches,
    )
    alerts_df = patients.pattern_alerts_table(spark, sink.output).changes.read()
    assert collect_rows(alerts_df, "batch_no", "emerged_on", "pattern", "nurse_id") == [
        (1, date(2025, 3, 5), "sustained_high_pressure", 7)
    ]


@pytest.mark.parametrize("batches", [1, 7])
def test_active_alerts_are_independent_of_batch_boundaries(
    spark, inbox, sink, assignments, batches
):
    # The second day's first weight reading indicates a rapid gain, but the daily mean does not.
    events = [
        weight(0, at(), 70),
        weight(1, at(days=1), 72.5),
        weight(2, at(9, days=1), 70.5),
    ]
    events += [
        pressure(3 + n, at(n, days=2), value)
        for n, value in enumerate([185, 195, 90, 90])
    ]
    micro_batches = [events] if batches == 1 else [[event] for event in events]
    inbox.run(
        lambda events_df: patients.watch_patterns(events_df, assignments, sink),
        *micro_batches,
    )
    active_alerts = collect_rows(
        patients.standing_alerts(spark, sink.output), "pattern", "evidence_value"
    )
    assert active_alerts == [("pressure_crisis", 195.0)]
    withdrawn_df = (
        patients.pattern_alerts_table(spark, sink.output)
        .changes.read()
        .filter("withdrawn")
    )
    assert collect_values(withdrawn_df, "pattern") == ["rapid_weight_gain"] * (
        batches > 1
    )


def test_hourly_aggregates_include_out_of_order_arrivals(
    spark, inbox, sink, assignments
):
    batches = [
        [pressure(0, at(days=day), value)]
        for day, value in ((5, 120), (6, 130), (0, 99))
    ]
    inbox.run(
        lambda events_df: patients.summarise_pressure(events_df, assignments, sink),
        *batches,
    )
    hourly_df = patients.read_hourly_pressure(spark, sink.output)
    assert collect_values(hourly_df, "mean_systolic") == [99.0, 120.0, 130.0]


def test_device_assigned_mid_stream_alerts_its_nurse(spark, inbox, sink, assigned):
    checkpoint_root = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_dirs = set(checkpoint_root.iterdir())
    query = patients.monitor_patients(
        inbox.table.stream(), assigned.table, sink.kept_running()
    )
    with running(query) as process_available:
        inbox.add([pressure(1, at(1), 120)])
        process_available()
        assigned.add([("new", None, 2, 8, 10)])
        inbox.add([pressure(2, at(2), 200, device="new")])
        process_available()
    (alarm,) = collect_values(read_published(spark, sink, "patient-alarm"), "msg_value")
    assert json.loads(alarm)["nurse_id"] == 8
    assert set(checkpoint_root.iterdir()) == initial_dirs


def test_readings_are_routed_by_device_assignment_at_event_time(
    spark, tmp_path, inbox, sink, assigned
):
    assigned.add([("z", None, 2, 9, 20), ("a", None, 2, 8, 30)])
    install_source = TableSource(spark, tmp_path, "device_installs")

    def start_query(events_df):
        return device_map.route_readings(
            install_source.table.stream(), events_df, assigned.table, sink
        )

    install_source.add([(1, "cuff", 1, "installed", None, at(10))])
    inbox.run(
        start_query,
        [pressure(1, at(9), 160), pressure(2, at(10), 160), (3, "x", "junk", at(11))],
    )
    install_source.add([(2, "cuff", 1, "uninstalled", None, at(20))])
    install_source.add([(3, "cuff", 2, "installed", None, at(20))])
    late_event = pressure(4, at(15), 170, arrived=at(30))
    stale_event = pressure(6, at(25), 99, arrived=at(32))
    inbox.run(
        start_query,
        [late_event, pressure(5, at(31), 160), stale_event, pressure(7, at(33), 160)],
    )

    routed_df = device_map.read_routed(spark, sink.output)
    assert collect_rows(routed_df, "record_id", "patient_id", "nurse_id", "alarm") == [
        *[(1, None, None, False), (2, 1, 7, True), (4, 1, 7, False)],
        *[(5, 2, 8, True), (6, 2, 8, False), (7, 2, 8, False)],
    ]
    assert collect_values(read_published(spark, sink, "patient-alarm"), "msg_key") == [
        "1",
        "2",
    ]
    for topic, reason in (
        ("patient-reading-dlq", "no_patient"),
        ("device-event-dlq", "malformed"),
    ):
        assert collect_values(read_published(spark, sink, topic), "reason") == [reason]
