"""Tests for log appends, topic repartitioning and per-key change history."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from logweir.jobs import publishing, repartitioning
from logweir.operators import retention
from logweir.sources.tables import SCHEMAS
from logweir.sources.topics import MESSAGE_SCHEMA, read_topics
from logweir.streaming.history import keep_history, read_history
from tests.helpers import TableSource, at, crash, frame, record, collect_rows


def test_appended_records_are_retained_and_retry_adds_only_missing_records(
    spark, output, both_plans
):
    messages = [("t", "k", "v", line_id) for line_id in range(3)]
    for batch in (messages[:2], messages):
        messages_df = frame(spark, f"{MESSAGE_SCHEMA}, line_id int", batch)
        publishing.publish(
            messages_df, output, 1, ["line_id"], producer_id=7, sent_at=at(9)
        )
    log_df = read_topics(spark, output, schema=SCHEMAS["topic_log"])
    retained_df = retention.retain(log_df, timedelta(days=1), 1_000)
    record_metadata = collect_rows(retained_df, "log_offset", "created_at", "in_txn")
    assert record_metadata == [(offset, at(9), False) for offset in range(3)]


@pytest.fixture
def in_use(spark):
    """Return a log whose two partitions merge into one, and a group's committed offsets for each."""
    partition_0 = [
        record(0, None, "a", created_at=at(2)),
        record(1, None, "b", created_at=at(0)),
    ]
    partition_0 += [
        record(2, marker="COMMIT", created_at=at(9)),
        record(3, None, "e", created_at=at(4)),
    ]
    partition_2 = [
        record(n, None, value, partition_no=2) for n, value in ((1, "c"), (3, "d"))
    ]
    commits = [
        ("g", "t", 0, 1, at()),
        ("g", "t", 2, 4, at()),
        ("g", "other", 0, 1, at()),
    ]
    return frame(spark, "topic_log", partition_0 + partition_2), frame(
        spark, "offset_commits", commits
    )


def test_repartition_preserves_order_and_skips_no_unconsumed_records(
    spark, in_use, output, both_plans
):
    expected_offsets = [("g", "t", 0, 5, 2, 2, 1), ("g", "t", 1, 0, 0, 0, 0)]
    for dry_run in (True, False, False):
        translated_offsets_df = repartitioning.repartition_topics(
            *in_use, output, ["t"], 2, dry_run
        )
        assert collect_rows(translated_offsets_df) == expected_offsets
        assert Path(output).exists() != dry_run
    log_df = read_topics(spark, f"{output}/log", schema=repartitioning.MOVED_RECORD)
    assert collect_rows(log_df, "log_offset", "msg_value") == list(enumerate("cabde"))


def test_incomplete_repartition_publishes_neither_log_nor_offsets(
    in_use, output, monkeypatch
):
    assign_positions = repartitioning._new_places
    monkeypatch.setattr(
        repartitioning, "_new_places", lambda *args: assign_positions(*args).limit(4)
    )
    with pytest.raises(RuntimeError, match="1 records are missing"):
        repartitioning.repartition_topics(*in_use, output, ["t"], 2)
    assert all(path.name.startswith("_") for path in Path(output).iterdir())


def test_history_is_consistent_after_crash_and_replay(
    spark, tmp_path, sink, both_plans
):
    values = [None, "1", "1", "2", None, None, "2", "2"]
    log = [
        *(record(n, "k", value) for n, value in enumerate(values)),
        record(8, None, "unkeyed"),
    ]
    source = TableSource(spark, tmp_path, "topic_log")
    source.run(lambda log_df: keep_history(log_df, sink, "t"), log[:2])
    with pytest.raises(StreamingQueryException, match="crash"):
        failing_sink = replace(sink, before_commit=crash)
        source.run(lambda log_df: keep_history(log_df, failing_sink, "t"), log[2:5])
    source.run(lambda log_df: keep_history(log_df, sink, "t"), log)
    assert collect_rows(read_history(spark, sink.output)) == [
        (0, "k", "1", 1, 3, at(1), at(3), "replaced"),
        (0, "k", "2", 3, 4, at(3), at(4), "deleted"),
        (0, "k", "2", 6, None, at(6), None, "current"),
    ]
