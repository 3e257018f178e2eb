"""Tests for file-backed tables and topics."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from logweir.session import ONE_TASK_BYTES
from logweir.sources.folders import Folder, scratch_scope, new_temp_path
from logweir.sources.incremental import BatchTable, KeyedTable
from logweir.sources.intermediate import materialize, materialize_if_needed
from logweir.sources.tables import SCHEMAS, Table
from logweir.sources.topics import MESSAGE_SCHEMA, read_topics, write_topics
from logweir.streaming.sink import await_termination
from tests.helpers import frame, physical_plan, record, collect_rows, collect_values

ENTRY_SCHEMA = "key string, version int, value string"


def test_topics_round_trip_and_can_be_read_individually(spark, output):
    messages = [("007", None, "a"), ("", "", None), ("a/b=%é", "k", "")]
    write_topics(frame(spark, MESSAGE_SCHEMA, messages), output)
    assert collect_rows(read_topics(spark, output)) == sorted(messages)
    assert collect_rows(read_topics(spark, output, "007")) == messages[:1]
    with pytest.raises(PySparkException, match="already exists"):
        write_topics(frame(spark, MESSAGE_SCHEMA, messages), output)


def test_stream_defined_on_empty_directory_discovers_topic_directories(
    spark, tmp_path, sink
):
    log_dir = tmp_path / "log"
    log_dir.mkdir()
    stream_df = Table(spark, "topic_log", str(log_dir)).stream(bytes_per_batch=1)
    log_df = frame(spark, "topic_log", [record(0, "k", "v"), record(1, topic="u")])
    write_topics(log_df, str(log_dir), append=True)
    await_termination(sink.append(stream_df))
    assert collect_rows(
        read_topics(spark, sink.output, schema=SCHEMAS["topic_log"])
    ) == collect_rows(log_df)
    assert Folder(spark, f"{sink.checkpoint}/commits").numbered() == [0, 1]


def test_batch_append_is_atomic_and_idempotent(spark, output):
    table = BatchTable(spark, output, "id bigint")
    assert collect_rows(table.read()) == []
    failing_col = when(col("id") < 7, col("id")).otherwise(raise_error("lost"))
    with pytest.raises(Exception, match="lost"):
        table.append(spark.range(8).select(failing_col.alias("id")), 0)
    assert (collect_rows(table.read()), table.next_batch_no()) == ([], 0)

    table.append(spark.range(1), 0)
    table.append(spark.range(5), 0)
    assert (collect_rows(table.read()), table.next_batch_no()) == ([(0, 0)], 1)


@pytest.mark.parametrize("snapshot_every", [1, 2, 32])
def test_keyed_table_returns_highest_version_as_of_each_batch(
    spark, output, snapshot_every
):
    table = KeyedTable(
        spark, output, ENTRY_SCHEMA, ["key"], ["version"], snapshot_every
    )
    batches = [
        [("a", 1, "first"), (None, 1, "unnamed")],
        [("a", 3, None)],
        [("a", 2, "stale"), ("b", 1, "new")],
        [],
        [(None, 1, "again")],
    ]
    for batch in batches:
        table.upsert(frame(spark, ENTRY_SCHEMA, batch))
    assert collect_rows(table.read()) == [
        (None, 1, "again"),
        ("a", 3, None),
        ("b", 1, "new"),
    ]
    assert collect_rows(table.read(before=2)) == [(None, 1, "unnamed"), ("a", 3, None)]
    assert collect_rows(table.read(before=0)) == []
    assert collect_values(
        table.read(only=frame(spark, ENTRY_SCHEMA, batches[-1])), "value"
    ) == ["again"]


def test_small_key_lookup_uses_predicate_pushdown(spark, output, configure):
    table = KeyedTable(
        spark, output, ENTRY_SCHEMA, ["key", "version"], snapshot_every=2
    )
    for batch in ([("a", 1, "x"), (None, 1, "y")], [("b", 1, "z")], [("a", 2, "w")]):
        table.upsert(frame(spark, ENTRY_SCHEMA, batch))
    configure({ONE_TASK_BYTES.key: -1})
    matched_df = table.read(only=frame(spark, "key string", [("a",)]))
    assert physical_plan(matched_df).count("EqualTo(key,a)") == 2
    assert collect_values(matched_df, "value") == ["w", "x"]
    assert collect_values(
        table.read(only=frame(spark, "key string", [(None,)])), "value"
    ) == ["y"]


def test_temp_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_scope_df = materialize(spark.range(3))
    with scratch_scope():
        files = materialize(spark.range(3)).inputFiles()
    assert all(spark.conf.get("spark.checkpoint.dir") in path for path in files)
    assert files and not any(Folder.of_uri(spark, path).exists() for path in files)
    assert collect_values(outer_scope_df, "id") == [0, 1, 2]


def test_materializes_only_results_of_large_inputs(spark):
    small_df = spark.range(10)
    large_df = spark.range(10**6)
    assert not materialize_if_needed(small_df.join(small_df, "id")).inputFiles()
    assert materialize_if_needed(small_df.join(large_df, "id")).inputFiles()


def test_temp_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_temp_path(SimpleNamespace(conf={}, sparkContext=context))
