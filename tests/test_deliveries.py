"""Tests for redeliveries, slow consumers and overdue tasks."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from logweir.jobs import recovery
from logweir.operators import consumers, deliveries, producers, tracing
from logweir.session import ONE_TASK_BYTES
from logweir.sources.incremental import BatchTable
from logweir.sources.tables import SCHEMAS
from logweir.streaming import deliveries as live
from logweir.streaming.deadlines import flag_overdue, read_overdue
from tests.helpers import (
    TableSource,
    at,
    crash,
    frame,
    record,
    collect_rows,
    collect_shuffles,
    hot_key_settings,
    collect_values,
)


def make_poll_deliveries(received_second, offsets, consumer_id="c", process_ms=0):
    return [
        {
            "delivery_id": int(1000 * received_second) + n,
            "group_id": "workers",
            "consumer_id": consumer_id,
            "topic": "tasks",
            "partition_no": 0,
            "log_offset": offset,
            "msg_value": f"task-{offset}",
            "created_at": at(),
            "received_at": at(received_second),
            "process_ms": process_ms,
        }
        for n, offset in enumerate(offsets)
    ]


def table(spark, *polls):
    return frame(spark, "deliveries", sum(polls, []))


@pytest.fixture
def inbox(spark, tmp_path):
    return TableSource(spark, tmp_path, "deliveries")


def test_duplicate_report_finds_records_delivered_in_both_runs(spark):
    runs = table(spark, make_poll_deliveries(1, range(10))), table(
        spark, make_poll_deliveries(2, range(11), "d")
    )
    report = deliveries.build_duplicate_report(*runs)
    assert collect_rows(report, "log_offset", "times", "consumers") == [
        (n, 2, 2) for n in range(10)
    ]


def test_duplicate_report_handles_nulls_and_identical_rows(spark, both_plans):
    consumers_by_offset = {
        0: "abaab",
        1: [None, "a", "b", None],
        2: [None, None],
        3: "a",
        None: "aab",
    }
    polls = [
        make_poll_deliveries(second, [offset], consumer_id)
        for offset, consumer_ids in consumers_by_offset.items()
        for second, consumer_id in enumerate(consumer_ids)
    ]
    null_timestamp_rows = [
        row | {"received_at": None} for row in make_poll_deliveries(9, [0, 4, 4])
    ]
    report = deliveries.build_duplicate_report(
        table(spark, *polls, null_timestamp_rows, 2 * make_poll_deliveries(7, [5]))
    )
    assert collect_rows(
        report, "log_offset", "times", "consumers", "first_at", "last_at"
    ) == [
        (None, 3, 2, at(0), at(2)),
        (0, 6, 3, at(0), at(4)),
        (1, 4, 2, at(0), at(3)),
        (2, 2, 0, at(0), at(1)),
        (4, 2, 1, None, None),
        (5, 2, 1, at(7), at(7)),
    ]


def test_duplicate_report_shuffles_once_and_preaggregates_hot_key(spark, configure):
    configure(hot_key_settings(100))
    report = deliveries.build_duplicate_report(
        table(
            spark,
            make_poll_deliveries(1, range(500)),
            make_poll_deliveries(2, [0] * 2000),
        )
    )
    assert 450 < sum(row_count for _, row_count in collect_shuffles(report)) < 550
    assert collect_rows(report, "log_offset", "times", "consumers") == [(0, 2001, 1)]


def test_ledger_deduplicates_within_and_across_runs(spark, output):
    duplicated_df = table(
        spark, make_poll_deliveries(1, range(10)), make_poll_deliveries(2, range(10))
    )
    assert (
        collect_values(recovery.process_new(duplicated_df, output), "received_at")
        == [at(1)] * 10
    )
    assert recovery.process_new(duplicated_df, output).isEmpty()
    assert collect_values(
        recovery.ledger_table(spark, output).read(), "log_offset"
    ) == list(range(10))


def test_ledger_recovers_output_written_before_crash(spark, output):
    processed_table = BatchTable(spark, f"{output}/processed", SCHEMAS["deliveries"])
    processed_table.append(table(spark, make_poll_deliveries(1, [0])), batch_no=0)
    recovery.process_new(table(spark, make_poll_deliveries(2, [0, 1])), output)
    assert collect_values(processed_table.read(), "log_offset") == [0, 1]


def test_task_with_many_consumers_yields_each_pair_once(spark, both_plans):
    consumer_ids = [f"c{n:02}" for n in range(11)]
    deliveries_df = table(
        spark,
        *(
            make_poll_deliveries(n, [7, 7], consumer_id)
            for n, consumer_id in enumerate(consumer_ids)
        ),
    )
    expected = [("task-7", a, b) for a in consumer_ids for b in consumer_ids if a < b]
    assert (
        collect_rows(deliveries.find_task_consumer_pairs(deliveries_df, block_size=3))
        == expected
    )


def test_slow_polls_overrun_and_repeat_until_batch_size_is_reduced(spark, both_plans):
    batches = [range(10), range(10), range(3), range(3, 6), range(6, 9)]
    polls = table(
        spark,
        *(
            make_poll_deliveries(n, batch, process_ms=1000)
            for n, batch in enumerate(batches)
        ),
    )
    stalls = consumers.find_stalled_polls(polls, frame(spark, "group_members", []))
    expected = [(at(0), True, False), (at(1), True, True), (at(2), False, True)]
    assert collect_rows(stalls, "received_at", "overran", "repeated") == expected


def test_consumer_without_partitions_is_reported_as_idle(spark):
    members = frame(
        spark,
        "group_members",
        [(consumer_id, "workers", at()) for consumer_id in ("c", "idle")],
    )
    load = consumers.compute_consumer_load(
        table(spark, make_poll_deliveries(1, range(3), process_ms=None)), members
    )
    assert collect_rows(load) == [
        ("workers", "c", 1, 3, 0, True),
        ("workers", "idle", 0, 0, 0, True),
    ]


def test_reconcile_acks_detects_lost_unacknowledged_sends(spark):
    sends = [
        {
            "message_id": n,
            "producer_id": n // 2,
            "topic": "t",
            "acked_offset": acked_offset,
        }
        for n, acked_offset in enumerate([0, 1, -1, -1])
    ]
    log = frame(spark, "topic_log", [record(n, message_id=n % 3) for n in range(4)])
    report = producers.reconcile_acks(frame(spark, "producer_sends", sends * 2), log)
    assert collect_rows(report) == [(0, 2, 2, 0, 0, 0, 0, 1), (1, 2, 0, 2, 0, 1, 0, 0)]


def test_deduplicates_retries_by_non_null_producer_and_message_id(spark, both_plans):
    ids = [(1, 7), (1, 7), (2, 7), (None, 7), (None, 7), (1, None), (1, None), (1, 7)]
    rows = [
        record(n, producer_id=producer_id, message_id=message_id)
        for n, (producer_id, message_id) in enumerate(ids)
    ]
    deduplicated = collect_rows(
        producers.deduplicate_retries(frame(spark, "topic_log", rows)),
        "log_offset",
        "copies",
    )
    assert deduplicated == [(0, 3), (2, 1), (3, 1), (4, 1), (5, 1), (6, 1)]


def test_recommends_smaller_polls_or_longer_timeout_for_slow_records(spark):
    members = frame(spark, "group_members", [("c", "workers", at(), 1, 500, 10, 5000)])
    polls = table(
        spark,
        make_poll_deliveries(0, range(10), process_ms=1500),
        make_poll_deliveries(20, [0], process_ms=1),
    )
    recommendations = consumers.recommend_poll_settings(polls, members)
    assert collect_rows(recommendations) == [
        ("workers", 10, 5000, 2, 1, 1500, 3, 15000)
    ]


@pytest.mark.parametrize(
    ("bookmarks", "mean", "most"),
    [
        (range(1, 11), 1.0, 1),
        ([0] * 10, 5.5, 10),
        ([1, 2, 3, 4, 4, 4, 5, 8, 2, 10], 2.2, 8),
    ],
)
def test_worst_case_replay_starts_from_committed_offset(
    spark, both_plans, bookmarks, mean, most
):
    polls = [make_poll_deliveries(n, [n], process_ms=7) for n in range(10)]
    commits = [
        ("workers", "tasks", 0, offset, at(n + 0.5))
        for n, offset in enumerate(bookmarks)
    ]
    commits = frame(
        spark, "offset_commits", [*commits, ("workers", "tasks", 0, None, at(3))]
    )
    replay_stats = deliveries.compute_worst_case_replay(table(spark, *polls), commits)
    assert collect_rows(replay_stats) == [
        ("workers", "tasks", 0, 10, mean, most, 7 * most)
    ]


def test_shared_task_yields_one_row_per_consumer(spark, both_plans):
    polls = (
        make_poll_deliveries(0, [1, 1, 2], "a"),
        make_poll_deliveries(1, [1, 3, 3], "b"),
        make_poll_deliveries(2, [1], "c"),
    )
    shared_tasks = deliveries.find_shared_task_consumers(table(spark, *polls))
    assert collect_rows(shared_tasks) == [
        ("task-1", consumer_id, 3) for consumer_id in "abc"
    ]


def test_trace_reports_delivery_status_per_message(spark, both_plans):
    sends = [
        {"message_id": n, "topic": "tasks", "sent_at": at(1.0009)}
        for n in (0, 1, 1, 2, 3, 4)
    ]
    sends.append({"message_id": 5, "topic": "unread", "sent_at": at()})
    log_rows = [
        record(n, topic="tasks", message_id=message_id)
        for n, message_id in enumerate([1, 2, 2, 3, 4, 4])
    ]
    log_rows += [record(6, topic="tasks", message_id=0, marker="COMMIT")]
    traces = tracing.trace_messages(
        frame(spark, "producer_sends", sends),
        frame(spark, "topic_log", [*log_rows, record(0, topic="unread", message_id=5)]),
        table(
            spark,
            make_poll_deliveries(0.5, [0]),
            make_poll_deliveries(2, [1]),
            make_poll_deliveries(3, [2]),
        ),
        frame(spark, "offset_commits", [("workers", "tasks", 0, 5, at())]),
    )
    assert collect_rows(traces.drop("topic")) == [
        (0, "workers", 0, 0, None, "lost"),
        (1, "workers", 1, 1, -500, "once"),
        (2, "workers", 2, 2, 1000, "repeated"),
        (3, "workers", 1, 0, None, "skipped"),
        (4, "workers", 2, 0, None, "pending"),
        (5, None, 1, 0, None, "pending"),
    ]


def make_send(message_id, topic="tasks", **overrides):
    return {"message_id": message_id, "topic": topic, "sent_at": at()} | overrides


def run_trace(spark, sends, log_rows, delivery_rows, commits=()):
    return tracing.trace_messages(
        frame(spark, "producer_sends", sends),
        frame(spark, "topic_log", log_rows),
        table(spark, delivery_rows),
        frame(spark, "offset_commits", commits),
    )


def test_trace_does_not_shuffle_topics_without_sends(spark, configure):
    configure({ONE_TASK_BYTES.key: -1, "spark.sql.autoBroadcastJoinThreshold": -1})
    log_rows = [record(0, topic="tasks", message_id=0)]
    log_rows += [record(n, topic="other", message_id=n) for n in range(500)]
    delivery_rows = make_poll_deliveries(1, [0]) + [
        row | {"topic": "other"} for row in make_poll_deliveries(2, range(500))
    ]
    traces = run_trace(spark, [make_send(0)], log_rows, delivery_rows)
    assert 0 < sum(row_count for _, row_count in collect_shuffles(traces)) < 10
    assert collect_rows(traces) == [(0, "workers", "tasks", 1, 1, 1000, "once")]


def test_trace_handles_nulls_and_duplicate_rows(spark, both_plans):
    sends = [
        make_send(1, None),
        make_send(2),
        make_send(2),
        make_send(3, sent_at=None),
        make_send(4),
        make_send(None),
    ]
    log_rows = [
        record(0, topic=None, message_id=1),
        *2 * [record(0, topic="tasks", message_id=2)],
    ]
    log_rows += [record(1, topic="tasks", message_id=3), record(2, topic="tasks")]
    log_rows += [record(3, topic="tasks", message_id=4, log_offset=None)]
    (delivery,) = make_poll_deliveries(1, [0])
    deliveries_with_nulls = [
        delivery | {column: None} for column in ("group_id", "topic", "received_at")
    ]
    commits = [(None, "tasks", 0, 9, at())]
    assert collect_rows(
        run_trace(spark, sends, log_rows, [delivery, *deliveries_with_nulls], commits)
    ) == [
        (None, None, "tasks", 0, 0, None, "lost"),
        (None, "workers", "tasks", 0, 0, None, "lost"),
        (1, None, None, 1, 0, None, "pending"),
        (2, None, "tasks", 2, 0, None, "pending"),
        (2, "workers", "tasks", 2, 4, 1000, "repeated"),
        (4, None, "tasks", 0, 0, None, "lost"),
        (4, "workers", "tasks", 0, 0, None, "lost"),
    ]


def test_streaming_ledger_is_idempotent_across_crash_and_replay(spark, inbox, sink):
    first_batch = make_poll_deliveries(2, [0, 1]) + make_poll_deliveries(1, [1])
    with pytest.raises(StreamingQueryException, match="crash"):
        inbox.run(
            lambda df: live.process_once(df, replace(sink, before_commit=crash)),
            first_batch,
        )
    inbox.run(
        lambda df: live.process_once(df, sink),
        make_poll_deliveries(10**6, [0, 2]),
        first_batch,
    )
    processed = collect_rows(
        live.read_processed(spark, sink.output), "log_offset", "received_at"
    )
    assert processed == [(0, at(2)), (1, at(1)), (2, at(10**6))]


def test_deduplication_state_expires_after_watermark(spark, inbox, sink):
    batches = (
        make_poll_deliveries(0, [0, 0]),
        make_poll_deliveries(30, [0]) + make_poll_deliveries(1000, [1]),
        make_poll_deliveries(1001, [0]),
    )
    inbox.run(
        lambda df: live.drop_redeliveries(df, sink, timedelta(minutes=1)), *batches
    )
    processed = collect_rows(
        live.read_processed(spark, sink.output), "log_offset", "received_at"
    )
    assert processed == [(0, at(0)), (0, at(1001)), (1, at(1000))]


def test_late_first_delivery_is_routed_to_dlq(spark, inbox, sink):
    batches = (
        make_poll_deliveries(1000, [0]),
        make_poll_deliveries(940, [1]) + make_poll_deliveries(941, [2]),
        make_poll_deliveries(5, [3]),
    )
    inbox.run(
        lambda df: live.drop_redeliveries(df, sink, timedelta(minutes=1)), *batches
    )
    assert collect_values(live.read_processed(spark, sink.output), "log_offset") == [
        0,
        2,
    ]
    late_rows = collect_rows(
        live.read_late_deliveries(spark, sink.output), "log_offset", "topic", "reason"
    )
    assert late_rows == [(1, "tasks-dlq", "too_late"), (3, "tasks-dlq", "too_late")]


def test_pending_tasks_survive_restart_and_clock_tick_flags_last_overdue(
    spark, tmp_path, inbox, sink
):
    tasks = TableSource(spark, tmp_path, "topic_log")
    clock = TableSource(spark, tmp_path, "clock_ticks")

    def start_query(_):
        streams = tasks.table.stream(), inbox.table.stream()
        return flag_overdue(*streams, sink, clock_ticks=clock.table.stream())

    def collect_overdue():
        return collect_rows(read_overdue(spark, sink.output), "log_offset", "due_at")

    tasks.add([record(second, topic="tasks") for second in (0, 1, 2, 100)])
    inbox.run(start_query, make_poll_deliveries(1, [2]))
    assert collect_overdue() == []
    inbox.run(
        start_query,
        make_poll_deliveries(5, [0])
        + make_poll_deliveries(6.001, [1])
        + make_poll_deliveries(50, [1]),
    )
    assert collect_overdue() == [(1, at(6)), (2, at(7))]
    clock.run(start_query, [(at(200),)])
    assert collect_overdue() == [(1, at(6)), (2, at(7)), (100, at(105))]
