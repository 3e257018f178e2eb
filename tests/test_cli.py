"""Tests for the command-line interface."""

import json
import re
import subprocess
import sys
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from logweir import cli, plans
from logweir.sources.schemas import Field
from logweir.streaming import devices
from logweir.streaming.sink import read_latest_updates
from tests.helpers import TableSource, at, record, collect_rows, collect_values


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_every_job_has_a_command_with_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_query_help_lists_all_registered_queries(capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(["query", "--help"])
    assert (
        set(capsys.readouterr().out.replace("-", "_").split())
        >= plans.get_query_registry().keys()
    )


def test_parses_periods_and_positions():
    assert [cli.period(text) for text in ("250ms", "1.5h")] == [
        timedelta(milliseconds=250),
        timedelta(minutes=90),
    ]
    positions = [cli.position(text) for text in ("latest", "200", "2025-03-12")]
    assert positions == ["latest", 200, datetime(2025, 3, 12)]


def test_streaming_job_applies_cli_options(spark, tmp_path, sink):
    source = TableSource(spark, tmp_path, "heartbeats")
    source.add([(1, "d", None, at(0)), (2, "d", None, at(9))])
    path_args = ["--heartbeats", source.table.path, "--output", sink.output]
    options = [
        "--checkpoint",
        sink.checkpoint,
        "--timeout",
        "3s",
        "--check-every",
        "2s",
    ]
    cli.main(["monitor-heartbeats", *path_args, *options], spark)
    events = collect_rows(devices.read_events(spark, sink.output), "event_at", "status")
    assert events == [(at(4), "OFFLINE"), (at(9), "ONLINE")]


def test_monitor_resumes_from_checkpoint_in_new_process(spark, tmp_path, sink):
    source = TableSource(spark, tmp_path, "heartbeats")
    source.run(lambda df: devices.monitor_heartbeats(df, sink), [(1, "d", None, at(0))])
    source.add([(2, "e", None, at(60))])
    path_args = [f"--{name}={getattr(sink, name)}" for name in ("output", "checkpoint")]
    command = ["monitor-heartbeats", "--heartbeats", source.table.path, *path_args]
    result = subprocess.run(
        [sys.executable, "-m", "logweir", *command],
        cwd=Path(cli.__file__).parents[1],
        capture_output=True,
        check=True,
        timeout=300,
    )
    assert b"restored the state of 1 devices" in result.stderr
    events = collect_rows(
        devices.read_events(spark, sink.output), "device_id", "event_at", "status"
    )
    assert events == [("d", at(25), "OFFLINE")]


def test_count_words_reads_text_file(spark, tmp_path, sink):
    (tmp_path / "poem.txt").write_text("Row, row,\nrow!")
    path_args = ["--output", sink.output, "--checkpoint", sink.checkpoint]
    cli.main(
        ["count-words", "--documents", str(tmp_path / "poem.txt"), *path_args], spark
    )
    assert collect_rows(read_latest_updates(spark, sink.output)) == [
        ("stream-output", "row", "3")
    ]


def test_batch_job_applies_cli_options(spark, tmp_path, output):
    log = TableSource(spark, tmp_path, "topic_log")
    commits = TableSource(spark, tmp_path, "offset_commits")
    log.add(map(record, range(3, 9)))
    commits.add([("g", "t", 0, 8, at())])
    table_args = ["--topic-log", log.table.path, "--offset-commits", commits.table.path]
    cli.main(
        [
            "reset-bookmarks",
            *table_args,
            "--to=earliest",
            "--shift=1",
            "--output",
            output,
        ],
        spark,
    )
    assert collect_values(spark.read.parquet(output), "next_offset") == [4]


def test_registered_query_runs_by_name(spark, awkward_tables, capsys):
    cli.main(["query", "last-seen", "--data-dir", str(awkward_tables)], spark)
    assert "cuff-0" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["query", "nothing", "--data-dir", str(awkward_tables)], spark)
    assert re.search("choose from .*last-seen", capsys.readouterr().err)


def test_registered_query_applies_options_and_saves_result(
    spark, awkward_tables, output
):
    options = ["--data-dir", str(awkward_tables), "--count", "3", "--save", output]
    cli.main(["query", "take-records", *options], spark)
    assert collect_values(spark.read.parquet(output), "position_no") == [1, 2, 3]


def test_loads_avro_schema_with_id_from_filename(tmp_path):
    age_field = {"name": "age", "type": ["null", "int"], "default": 0}
    fields = [{"name": "id", "type": "long"}, age_field]
    (tmp_path / "7.avsc").write_text(json.dumps({"type": "record", "fields": fields}))
    schema = cli.schema_file(str(tmp_path / "7.avsc"))
    assert schema.schema_id == 7
    assert list(schema.fields.values()) == [
        Field("id", "bigint"),
        Field("age", "int", True, 0),
    ]
