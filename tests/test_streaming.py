"""Tests for streaming jobs with incremental input, failures and restarts."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from logweir.jobs import merging
from logweir.plans.log import stream_bounded_drain
from logweir.session import REPLAY_BYTES_PER_CORE
from logweir.sources.tables import Table
from logweir.sources.topics import MESSAGE_SCHEMA, STORED_RECORD_SCHEMA, read_topics
from logweir.streaming import broker, subscriptions
from logweir.streaming.counts import count_words
from logweir.streaming.files import ingest_lines
from logweir.streaming.lag import monitor_lag, read_lag
from logweir.streaming.replay import Replay
from logweir.streaming.sink import await_termination, read_latest_updates
from tests.helpers import (
    TableSource,
    at,
    crash,
    frame,
    record,
    collect_rows,
    run_sql,
    collect_values,
)


@pytest.fixture
def log(spark, tmp_path):
    return TableSource(spark, tmp_path, "topic_log")


def test_word_count_is_exactly_once_after_crash_between_write_and_commit(
    spark, tmp_path, sink
):
    source = TableSource(spark, tmp_path, "documents")
    source.run(lambda df: count_words(df, sink), [(1, "To be, or not to be")])
    with pytest.raises(StreamingQueryException, match="crash"):
        source.run(
            lambda df: count_words(df, replace(sink, before_commit=crash)), [(2, "be")]
        )
    source.run(lambda df: count_words(df, sink), [(3, "BE"), (4, None)])

    counts = dict(
        collect_rows(read_latest_updates(spark, sink.output), "msg_key", "msg_value")
    )
    assert counts == {"be": "4", "not": "1", "or": "1", "to": "2"}
    updates_df = read_topics(spark, sink.output, "stream-output").filter(
        "msg_key = 'be'"
    )
    assert collect_values(updates_df, "msg_value") == ["2", "3", "4"]


def test_new_checkpoint_cannot_reuse_existing_output(log, sink):
    log.run(lambda df: subscriptions.subscribe(df, sink, ["t"]), [record(0)])
    new_sink = replace(sink, checkpoint=f"{sink.checkpoint}-new")
    with pytest.raises(ValueError, match="did not write"):
        subscriptions.subscribe(log.table.stream(), new_sink, ["t"])


def test_ingests_each_text_file_once_line_by_line(spark, tmp_path, sink):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    for name, content in {
        "a.tsv": b'1\t"x\r\n\n2\r3',
        "b.tsv": "é\né\n".encode(),
    }.items():
        (input_dir / name).write_bytes(content)
        await_termination(ingest_lines(spark, str(input_dir), sink))
    lines = ["", '1\t"x', "2", "3", "é", "é"]
    assert collect_rows(read_topics(spark, sink.output)) == [
        ("gps-locations", None, line) for line in lines
    ]


def test_separator_splits_ingested_lines_into_key_and_value(spark, tmp_path, sink):
    (tmp_path / "prices.txt").write_text("a=1\nb=NULL\nc\n")
    await_termination(
        ingest_lines(spark, str(tmp_path / "*.txt"), sink, "t", separator="=")
    )
    expected = [("t", "a", "1"), ("t", "b", None), ("t-dlq", None, "c")]
    assert collect_rows(read_topics(spark, sink.output)) == expected


def test_missing_handler_raises_error_naming_the_topic(log, sink):
    with pytest.raises(ValueError, match="no handler for topic audit"):
        subscriptions.handle_events(log.table.stream(), sink, ["user-events", "audit"])


def test_subscription_from_latest_keeps_initial_starting_offsets(spark, log, sink):
    def start_query(df):
        return subscriptions.subscribe(df, sink, ["t"], start_after=log.table.read())

    existing_records = [record(0), record(1, marker="COMMIT")]
    log.run(
        start_query,
        existing_records,
        [record(2), record(3, topic="u")],
        [record(0, partition_no=1)],
    )
    received_df = read_topics(spark, sink.output, schema=STORED_RECORD_SCHEMA)
    assert collect_rows(received_df, "partition_no", "log_offset") == [(0, 2), (1, 0)]


def test_lag_monitor_tracks_records_and_commits_across_restarts(
    spark, tmp_path, log, sink
):
    commits = TableSource(spark, tmp_path, "offset_commits")

    def ingest_and_read_lag(source, rows):
        source.run(
            lambda _: monitor_lag(log.table.stream(), commits.table.stream(), sink),
            rows,
        )
        return collect_values(read_lag(spark, sink.output), "offset_lag")

    log.add([record(999)])
    assert ingest_and_read_lag(commits, [("g", "t", 0, 200, at(1))]) == [800]
    assert ingest_and_read_lag(
        commits, [("g", "t", 0, 1000, at(2)), ("g", "t", 0, 7, at(0))]
    ) == [0]
    assert ingest_and_read_lag(log, [record(1499)]) == [500]


def test_drain_does_not_reprocess_completed_batches_after_crash(spark, sink):
    backlog_df = frame(spark, "topic_log", map(record, range(10)))
    assert collect_rows(
        subscriptions.drain_backlog(backlog_df, sink, "t", 3, max_batches=1)
    ) == [(0, 3, 3)]
    with pytest.raises(StreamingQueryException, match="crash"):
        subscriptions.drain_backlog(
            backlog_df, replace(sink, before_commit=crash), "t", 3
        )
    report_df = subscriptions.drain_backlog(backlog_df, sink, "t", 3)
    assert collect_rows(report_df) == [(0, 3, 3), (1, 3, 6), (2, 3, 9), (3, 1, 10)]
    output_rows = collect_rows(
        subscriptions.read_drained(spark, sink.output), "log_offset", "batch_no"
    )
    assert output_rows == [(offset, offset // 3) for offset in range(10)]


def test_rerunning_completed_drain_processes_new_records(spark, sink):
    for num_records in (2, 2, 5):
        log_df = frame(spark, "topic_log", map(record, range(num_records)))
        report_df = subscriptions.drain_backlog(log_df, sink, "t", 2)
    assert collect_rows(report_df) == [(0, 2, 2), (1, 2, 4), (2, 1, 5)]
    assert collect_values(
        subscriptions.read_drained(spark, sink.output), "log_offset"
    ) == list(range(5))


def test_bounded_drain_preserves_order_and_caps_batches_at_quarter_of_backlog(
    spark, awkward_tables, both_plans
):
    output_rows = collect_rows(stream_bounded_drain(spark, str(awkward_tables)))
    backlog = run_sql(
        """SELECT partition_no, log_offset, msg_value FROM topic_log
           WHERE topic = 'tasks' AND marker IS NULL ORDER BY ALL""",
        awkward_tables,
    )
    assert [row[:3] for row in output_rows] == [
        tuple(row.values()) for row in backlog.to_pylist()
    ]
    partition_batches = [
        (partition, batch_no) for partition, _, _, batch_no in output_rows
    ]
    assert partition_batches == sorted(partition_batches)
    batch_numbers = [batch_no for _, batch_no in partition_batches]
    assert max(map(batch_numbers.count, batch_numbers)) <= (len(output_rows) + 3) // 4


def test_replayed_record_does_not_overwrite_tombstone(spark, log, sink):
    inserts = [record(0, "a", "1"), record(1, "b", "1")]
    tombstones = [record(2, "a", None), record(3, "b", None)]
    batches = inserts, tombstones, [*inserts, record(4, "b", "")]
    log.run(lambda df: subscriptions.mirror_topic(df, sink, "t"), *batches)
    table = subscriptions.mirror_table(spark, sink.output)
    assert collect_rows(table.read().filter("NOT deleted"), "msg_key", "msg_value") == [
        ("b", "")
    ]
    changes = collect_rows(
        table.changes.read().filter("msg_key = 'b'"), "batch_no", "deleted"
    )
    assert changes == [(0, False), (1, True), (2, False)]


def test_price_feed_merge_is_idempotent(spark, output):
    catalog_records = [
        record(n, key, "1", topic="catalog") for n, key in enumerate("abc")
    ]
    merging.load_catalog(frame(spark, "topic_log", catalog_records), output)
    feed_df = frame(
        spark, "price_lines", enumerate(["a:9", "a:2", "b:NULL", "d:4", "e:NULL", "?"])
    )
    initial_outcomes = {
        "a": "updated",
        "b": "deleted",
        "c": "unchanged",
        "d": "inserted",
    }
    for expected in (initial_outcomes, dict.fromkeys("acd", "unchanged")):
        assert (
            dict(
                collect_rows(
                    merging.merge_prices(feed_df, output), "msg_key", "outcome"
                )
            )
            == expected
        )
        catalog_df = merging.catalog_table(spark, output).read().dropna()
        assert collect_rows(catalog_df) == [("a", "2"), ("c", "1"), ("d", "4")]
        assert collect_rows(merging.quarantined_lines_table(spark, output).read()) == [
            (5, "?")
        ]


def test_large_archive_replays_all_rows_in_order(
    spark, awkward_tables, sink, configure
):
    table = Table.within(spark, str(awkward_tables), "heartbeats")
    cores = spark.sparkContext.defaultParallelism
    configure({REPLAY_BYTES_PER_CORE.key: table.size() // (3 * cores)})
    batches = []

    def collect_batch(batch_df, _):
        batches.append(collect_values(batch_df, "arrived_at"))

    Replay(table).run(lambda df, sink: sink.for_each_batch(df, collect_batch), sink)
    assert len(batches) >= 3
    assert sum(batches, []) == collect_values(table.read(), "arrived_at")


def test_stopped_replay_resumes_without_gaps_or_duplicates(spark, tmp_path, sink):
    source = TableSource(spark, tmp_path, "heartbeats")
    source.add((n, "d", None, at(time)) for n, time in enumerate([0, 4.999999, 5, 6]))
    replay = Replay(source.table, stops=[at(5)])
    seen_ids = []

    def collect_batch(batch_df, _):
        seen_ids.extend(collect_values(batch_df, "record_id"))

    for expected in ([0, 1], [0, 1, 2, 3], [0, 1, 2, 3]):
        replay.run(lambda df, sink: sink.for_each_batch(df, collect_batch), sink)
        assert seen_ids == expected


def test_parses_broker_address_into_kafka_options():
    address = "kafka://one.invalid:1,two.invalid:2/a,b?startingOffsets=latest"
    assert broker.is_broker_address(address) and not broker.is_broker_address(
        "/data/log"
    )
    assert broker.build_kafka_options(address) == {
        "kafka.bootstrap.servers": "one.invalid:1,two.invalid:2",
        "subscribe": "a,b",
        "startingOffsets": "latest",
    }


def test_converts_kafka_rows_to_and_from_standard_schemas(spark):
    kafka_df = spark.sql(
        """SELECT 't' AS topic, 1 AS partition, 5L AS offset, binary('k') AS key,
                  binary(NULL) AS value, TIMESTAMP '2025-03-03 00:00:05Z' AS timestamp"""
    )
    log_df = broker.from_kafka_rows(kafka_df, "topic_log")
    assert collect_rows(log_df) == collect_rows(
        frame(spark, "topic_log", [record(5, "k", partition_no=1)])
    )
    assert collect_rows(broker.from_kafka_rows(kafka_df, "heartbeats")) == [
        (2**47 + 5, "k", None, at(5))
    ]
    outgoing_df = broker.to_kafka_rows(frame(spark, MESSAGE_SCHEMA, [("t", "k", None)]))
    assert (outgoing_df.columns, collect_rows(outgoing_df)) == (
        ["topic", "key", "value"],
        [("t", "k", None)],
    )
