"""Example-based tests for reading, writing and maintaining a topic log."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from logweir.jobs import maintenance, publishing, recovery
from logweir.operators import (
    changelog,
    lag,
    offsets,
    records,
    retention,
    traffic,
    transactions,
)
from logweir.operators.offsets import OffsetReset
from logweir.sources.tables import Table
from logweir.sources.topics import STORED_RECORD_SCHEMA, read_topics
from tests.helpers import (
    at,
    frame,
    record,
    collect_rows,
    hot_key_settings,
    collect_values,
)

PRICES = ["a:10", "b:20", "a:11", "a:12", "b:21", "c:30", "c:31", "c:32"]


def make_log_df(spark, rows):
    return frame(spark, "topic_log", rows)


def make_commits_df(spark, *next_offsets):
    rows = [
        ("g", "t", 0, next_offset, at(second))
        for second, next_offset in enumerate(next_offsets)
    ]
    return frame(spark, "offset_commits", rows)


def make_price_log(spark, *extra_records):
    return make_log_df(
        spark,
        [
            *(record(n, *line.split(":")) for n, line in enumerate(PRICES)),
            *extra_records,
        ],
    )


def make_transaction(start, producer_id, values, marker=None):
    txn_fields = {"producer_id": producer_id, "in_txn": True}
    rows = [
        record(start + n, value=value, **txn_fields) for n, value in enumerate(values)
    ]
    return rows + [record(start + len(rows), marker=marker, **txn_fields)] * bool(
        marker
    )


def test_read_range_counts_records_not_offsets(spark):
    log_df = make_log_df(
        spark, [*map(record, (1, 5, 2**33, 9)), record(6, marker="COMMIT")]
    )
    range_df = records.read_range(log_df, "t", 0, offset=2, count=2)
    assert collect_rows(range_df, "position_no", "log_offset") == [(1, 5), (2, 9)]


def test_read_committed_excludes_aborted_records_and_markers_occupy_offsets(
    spark, both_plans
):
    log_df = make_log_df(
        spark,
        make_transaction(0, 1, ["ok"] * 5, "COMMIT")
        + make_transaction(6, 1, ["bad"] * 5, "ABORT"),
    )
    assert collect_rows(offsets.summarize_partitions(log_df)) == [
        ("t", 0, 0, 12, 10, 2)
    ]
    assert transactions.read_with_isolation(log_df, "read_uncommitted").count() == 10
    assert (
        collect_values(transactions.read_with_isolation(log_df), "msg_value")
        == ["ok"] * 5
    )
    with pytest.raises(ValueError, match="isolation"):
        transactions.read_with_isolation(log_df, "snapshot")


def test_read_committed_stops_at_first_open_transaction(spark):
    rows = [
        record(0, value="plain"),
        *make_transaction(1, 1, "x"),
        *make_transaction(2, 2, "y", "COMMIT"),
    ]
    assert collect_values(
        transactions.read_with_isolation(make_log_df(spark, rows)), "msg_value"
    ) == ["plain"]


@pytest.mark.parametrize(
    ("history", "end", "expected"),
    [
        ((200,), 1000, 800),
        ((200, 1000), 1000, 0),
        ((1200, 1000), 1500, 500),
        ((7, None), 50, 40),
    ],
)
def test_lag_is_measured_from_the_latest_commit(spark, history, end, expected):
    log_df = make_log_df(spark, [record(10), record(end - 1)])
    assert collect_values(
        lag.consumer_lag(log_df, make_commits_df(spark, *history)), "offset_lag"
    ) == [expected]


def test_reset_policy_applies_without_committed_offset(spark):
    log_df = make_log_df(
        spark,
        [record(n, partition_no=partition) for n in range(3) for partition in (0, 1)],
    )
    commits_df = make_commits_df(spark, 2)
    position_cols = ("partition_no", "log_offset")
    assert collect_rows(
        offsets.get_unconsumed_records(log_df, commits_df), *position_cols
    ) == [(0, 2), (1, 0), (1, 1), (1, 2)]
    assert collect_rows(
        offsets.get_unconsumed_records(log_df, commits_df, "latest"), *position_cols
    ) == [(0, 2)]


def test_offset_reset_is_written_only_with_output_path(spark, output):
    log_df = make_log_df(spark, map(record, range(5)))
    commits_df = make_commits_df(spark, 2)
    preview_df = recovery.reset_bookmarks(
        log_df, commits_df, OffsetReset(shift=2**63 - 1)
    )
    assert collect_rows(preview_df) == [("g", "t", 0, 2, 5)]
    assert not Path(output).exists()
    recovery.reset_bookmarks(
        log_df, commits_df, OffsetReset("latest", shift=-1), output
    )
    assert collect_rows(spark.read.parquet(output), "group_id", "next_offset") == [
        ("g", 4)
    ]


def test_compaction_preserves_recent_records_and_latest_value_per_key(
    spark, both_plans
):
    log_df = make_price_log(spark)
    compacted_df = changelog.compact(log_df, timedelta(seconds=2), timedelta(hours=1))
    assert collect_values(compacted_df, "log_offset") == [3, 4, 5, 6, 7]
    retained_df = log_df.join(compacted_df, "log_offset", "left_semi")
    assert collect_rows(changelog.get_live_records(retained_df)) == collect_rows(
        changelog.get_live_records(log_df)
    )


def test_tombstone_deletes_key_and_expires_after_retention(spark):
    log_df = make_price_log(spark, record(8, "a", None))
    assert collect_values(changelog.get_live_records(log_df), "msg_value") == [
        "21",
        "32",
    ]
    for now, expected_offsets in ((at(60), [4, 7, 8]), (at(69), [4, 7])):
        compacted_df = changelog.compact(
            log_df, timedelta(0), timedelta(minutes=1), as_of=now
        )
        assert collect_values(compacted_df, "log_offset") == expected_offsets


def test_retention_applies_age_and_size_limits(spark, both_plans):
    log_df = make_log_df(
        spark, [record(n, "é", "xx", created_at=at(n % 4)) for n in range(6)]
    )
    retained_df = retention.retain(log_df, timedelta(seconds=2), max_bytes=12)
    assert collect_rows(retained_df, "log_offset", "bytes_to_end") == [(3, 12), (5, 4)]


def test_partition_estimate_divides_peak_throughput_by_capacity(spark):
    log_df = make_log_df(
        spark, [record(n, created_at=at(n // 101)) for n in range(120)]
    )
    estimates_df = traffic.estimate_required_partitions(log_df, [10], headroom=5)
    assert collect_rows(estimates_df) == [("t", 10, 101, at(0), 11, 55, 1)]


def test_publish_partitions_by_key_and_continues_offsets(spark, output):
    schema = "topic string, msg_key string, msg_value string, n int"
    for run in range(2):
        keys = ["scale-A", "bp-B", "scale-A", None]
        messages = [("t", key, f"{run}.{n}", n) for n, key in enumerate(keys)]
        publishing.publish(
            frame(spark, schema, messages), output, partitions=3, order=["n"]
        )
    published_df = read_topics(spark, output, schema=STORED_RECORD_SCHEMA)
    assert collect_rows(published_df, "partition_no", "log_offset", "msg_value") == [
        *[(0, 0, "0.3"), (0, 1, "1.3"), (1, 0, "0.1"), (1, 1, "1.1")],
        *[(2, 0, "0.0"), (2, 1, "0.2"), (2, 2, "1.0"), (2, 3, "1.2")],
    ]


def test_non_transactional_log_reads_as_committed(spark, output):
    publishing.republish(make_price_log(spark), output, ["t"], partitions=2)
    assert (
        transactions.read_with_isolation(
            Table(spark, "topic_log", output).read()
        ).count()
        == 8
    )


def test_separator_and_null_marker_are_configurable(spark, output):
    lines_df = frame(spark, "price_lines", enumerate(["a.*1.*2", "b.*-", "a:1"]))
    publishing.ingest_key_values(
        lines_df, output, topic="t", separator=".*", null_marker="-"
    )
    expected = [("t", "a", "1.*2"), ("t", "b", None), ("t-dlq", None, "a:1")]
    assert collect_rows(read_topics(spark, output)) == expected


@pytest.mark.parametrize(
    ("show_partition", "show_key", "line"),
    [
        (True, True, "Partition:0\tnull\té"),
        (False, True, "null\té"),
        (False, False, "é"),
    ],
)
def test_text_export_writes_one_directory_per_topic(
    spark, output, show_partition, show_key, line
):
    maintenance.export_text(
        make_log_df(spark, [record(0, None, "é")]), output, show_partition, show_key
    )
    files = Path(output, "topic=t").glob("*.txt")
    assert [path.read_text(encoding="utf-8") for path in files] == [f"{line}\n"]


def test_segments_read_back_in_offset_order(spark, output, configure):
    configure(hot_key_settings(8))
    log_df = make_log_df(
        spark, [record(n * 7 % 30, created_at=at(-n)) for n in range(30)]
    )
    maintenance.write_in_order(log_df, output)
    files = list(Path(output).glob("topic=t/partition_no=0/segment=*/*.parquet"))
    assert len(files) == len({path.parent for path in files}) > 1
    segment_offsets = [
        pq.ParquetFile(path).read()["log_offset"].to_pylist() for path in sorted(files)
    ]
    assert sum(segment_offsets, []) == list(range(30))


@pytest.mark.parametrize(
    ("positions", "expected"),
    [
        ((20, 50), (80, 60, "catching_up", 3.0)),
        ((20, 30), (80, 80, "steady", None)),
        ((None, 5), (100, 105, "falling_behind", None)),
        ((20, 200), (80, 0, "caught_up", 0.0)),
    ],
)
def test_catch_up_time_extrapolates_recent_lag_change(spark, positions, expected):
    log_df = make_log_df(
        spark, [record(0), record(99, created_at=at(0)), record(109, created_at=at(1))]
    )
    estimates_df = lag.estimate_catch_up_times(
        log_df, make_commits_df(spark, *positions), timedelta(seconds=1)
    )
    assert collect_rows(estimates_df) == [("g", "t", 0, *expected)]


def test_compaction_savings_include_superseded_records_and_deleted_keys(spark):
    savings_df = changelog.estimate_compaction_savings(
        make_price_log(spark, record(8, "a", None), record(9))
    )
    assert collect_rows(savings_df) == [("t", 0, 9, 2, 1, 25, 6, 0.76)]


def test_offset_reset_filters_by_group_and_topics(spark):
    log_df = make_log_df(spark, map(record, range(5)))
    commits_df = make_commits_df(spark, 2)
    for filters, expected_count in (
        ({"group_id": "g"}, 1),
        ({"group_id": ""}, 0),
        ({"topics": ["u"]}, 0),
    ):
        assert (
            recovery.reset_bookmarks(
                log_df, commits_df, OffsetReset("latest"), **filters
            ).count()
            == expected_count
        )
