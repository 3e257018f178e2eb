"""Tests for consumer lag history and lag alerts, in batch and streaming."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from logweir.operators import lag
from logweir.streaming.lag_alarms import alarm_on_lag, read_lag_alarms
from tests.helpers import TableSource, at, crash, frame, record, collect_rows


def make_log_end_record(end_offset, minute):
    return record(end_offset - 1, created_at=at(minutes=minute))


def commit(next_offset, minute):
    return "g", "t", 0, next_offset, at(minutes=minute)


def test_catch_up_estimate_includes_commits_after_last_record(spark):
    log = [record(0), make_log_end_record(1_000, 1)]
    commits = [commit(200, 2)]

    def collect_estimates():
        tables = frame(spark, "topic_log", log), frame(spark, "offset_commits", commits)
        return collect_rows(
            lag.estimate_catch_up_times(*tables, timedelta(minutes=1)),
            "offset_lag",
            "trend",
        )

    assert collect_estimates() == [(800, "catching_up")]
    commits.append(commit(1_000, 3))
    assert collect_estimates() == [(0, "caught_up")]
    log.append(make_log_end_record(1_500, 4))
    assert collect_estimates() == [(500, "falling_behind")]


def test_lag_history_uses_log_end_offset_as_of_commit_time(spark, both_plans):
    log = [
        make_log_end_record(10, 1),
        make_log_end_record(8, 2),
        record(19, created_at=at(minutes=3), marker="COMMIT"),
    ]
    commits = map(commit, [0, 2, 4, 50, None, 5], [0, 1, 1, 2, 3, 4])
    tables = frame(spark, "topic_log", log), frame(spark, "offset_commits", commits)
    history_df = lag.lag_history(*tables)
    assert collect_rows(
        history_df, "committed_at", "current_offset", "end_offset", "offset_lag"
    ) == [
        *[
            (at(minutes=1), 4, 10, 6),
            (at(minutes=2), 50, 10, 0),
            (at(minutes=4), 5, 20, 15),
        ]
    ]


def test_alerts_when_lag_exceeds_limit_or_rises_for_full_period(spark, both_plans):
    lag_by_minute = {0: 150, 10: 151, 20: 5, 30: 6, 49: 7, 50: 8, 60: 8}
    samples_df = frame(
        spark, "offset_commits", map(commit, lag_by_minute.values(), lag_by_minute)
    )
    history_df = samples_df.withColumnRenamed("next_offset", "offset_lag")
    alerts_df = lag.find_lag_alerts(history_df, 150, timedelta(minutes=30))
    assert collect_rows(
        alerts_df, "committed_at", "rising_since", "over_limit", "rising_long"
    ) == [
        *[
            (at(minutes=10), at(), True, False),
            (at(minutes=50), at(minutes=20), False, True),
        ]
    ]


def test_inactive_group_raises_each_alarm_once_across_restarts(spark, tmp_path, sink):
    log_source, commit_source, tick_source = (
        TableSource(spark, tmp_path, name)
        for name in ("topic_log", "offset_commits", "clock_ticks")
    )

    def start_query(_, sink=sink):
        return alarm_on_lag(
            log_source.table.stream(),
            commit_source.table.stream(),
            sink,
            tick_source.table.stream(),
        )

    def collect_alarms():
        alarms_df = read_lag_alarms(spark, sink.output)
        return collect_rows(
            alarms_df, "checked_at", "alert_rule", "status", "offset_lag"
        )

    commit_source.add([commit(0, 0), commit(None, 5)])
    log_source.run(
        start_query,
        [
            make_log_end_record(100, 0),
            make_log_end_record(150, 10),
            make_log_end_record(151, 20),
        ],
    )
    assert collect_alarms() == []
    with pytest.raises(StreamingQueryException, match="crash"):
        log_source.run(
            lambda _: start_query(_, replace(sink, before_commit=crash)),
            [make_log_end_record(160, 31)],
        )
    expected_raised = [
        (at(20 * 60), "over_limit", "RAISED", 151),
        (at(40 * 60), "rising", "RAISED", 160),
    ]
    assert collect_alarms() == expected_raised[:1]
    commit_source.run(start_query, [commit(999, 75)])
    assert collect_alarms() == expected_raised
    tick_source.run(start_query, [(at(minutes=80),)])
    assert collect_alarms()[2:] == [
        (at(80 * 60), rule, "CLEARED", 0) for rule in ("over_limit", "rising")
    ]
