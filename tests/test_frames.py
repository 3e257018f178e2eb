"""Tests for writing and reading framed records across schema versions, using synthetic users."""

import json
from contextlib import nullcontext
from pathlib import Path

import pytest

from logweir.jobs import merging, publishing
from logweir.operators import frames
from logweir.plans.users import users_produce
from logweir.sources.schemas import (
    USER_VERSIONS,
    USERS_V1,
    USERS_V2,
    Field,
    IncompatibleSchema,
    RecordSchema,
    SchemaHistory,
    require_compatible,
)
from logweir.sources.tables import read_table
from logweir.sources.topics import read_topics
from logweir.streaming.frames import consume_frames, read_consumed
from tests.helpers import TableSource, at, frame, collect_rows

SCHEMA_WITH_AGE = RecordSchema(3, *USERS_V1.fields.values(), Field("age", "int"))
STORED_SCHEMA = "topic string, frame_bytes binary, reason string, msg_value string"


def make_framed_record(record_id, schema_id, **payload):
    return (
        record_id,
        schema_id.to_bytes(5, "big") + json.dumps(payload).encode(),
        at(record_id),
    )


def test_customers_round_trip_through_frames(spark, awkward_tables):
    customers = collect_rows(
        read_table(spark, str(awkward_tables), "customer").dropna()
    )
    produced = collect_rows(users_produce(spark, str(awkward_tables)))
    assert [row[:3] for row in produced] == [
        (*customer, "0000000001") for customer in customers
    ]
    assert [json.loads(row[3]) for row in produced] == [
        {"id": customer_id, "name": name} for customer_id, name in customers
    ]


def test_adding_field_with_default_is_backward_and_forward_compatible(spark, output):
    v1_df = frame(
        spark, "id string, name string", [("1", "Ann"), ("2", None), ("x", "Bo")]
    )
    v2_df = frame(
        spark, USERS_V2.ddl(), [(3, "Cy", "cy@mail.invalid"), (4, "Di", None)]
    )
    publishing.publish_frames(v1_df, output, USERS_V1)
    publishing.publish_frames(v2_df, output, USERS_V2)

    stored_frames = read_topics(spark, output, "users", schema=STORED_SCHEMA).select(
        "frame_bytes"
    )
    expected_users = [(1, "Ann", ""), (3, "Cy", "cy@mail.invalid"), (4, "Di", None)]
    for reader_schema in USER_VERSIONS:
        decoded = collect_rows(
            frames.decode(stored_frames, reader_schema, USER_VERSIONS),
            *reader_schema.fields
        )
        assert decoded == [user[: len(reader_schema.fields)] for user in expected_users]
    quarantined = read_topics(spark, output, "users-dlq", schema=STORED_SCHEMA)
    assert collect_rows(quarantined, "reason", "msg_value") == [
        ("missing_name", '{"id":"2"}'),
        ("mistyped_id", '{"id":"x","name":"Bo"}'),
    ]


def test_adding_field_without_default_fails_before_writing(spark, tmp_path, sink):
    users = frame(spark, SCHEMA_WITH_AGE.ddl(), [(1, "Ann", 30)])
    log_dir = tmp_path / "log"
    for version in USER_VERSIONS:
        publishing.publish_frames(users, str(log_dir), version)
    paths_before = set(log_dir.rglob("*"))
    with pytest.raises(IncompatibleSchema, match="age"):
        publishing.publish_frames(users, str(log_dir), SCHEMA_WITH_AGE)
    assert set(log_dir.rglob("*")) == paths_before
    with pytest.raises(IncompatibleSchema, match="age"):
        consume_frames(
            TableSource(spark, tmp_path, "user_frames").table.stream(),
            sink,
            reader=SCHEMA_WITH_AGE,
        )
    assert not Path(sink.output).exists()


ID, NAME = USERS_V1.fields.values()


@pytest.mark.parametrize(
    ("fields", "allowed_by"),
    [
        (
            [ID, NAME, Field("age", "int", True, default=None)],
            "BACKWARD FORWARD FULL NONE",
        ),
        ([ID, NAME, Field("age", "int", nullable=True)], "FORWARD NONE"),
        ([ID], "BACKWARD NONE"),
        ([ID, Field("name", "string", nullable=True)], "BACKWARD NONE"),
        ([Field("id", "int"), NAME], "FORWARD NONE"),
        ([Field("id", "string"), NAME], "NONE"),
    ],
)
def test_compatibility_mode_determines_allowed_schema_changes(fields, allowed_by):
    for compatibility in ("BACKWARD", "FORWARD", "FULL", "NONE"):
        raises_incompatible = pytest.raises(IncompatibleSchema)
        with nullcontext() if compatibility in allowed_by else raises_incompatible:
            require_compatible(RecordSchema(2, *fields), [USERS_V1], compatibility)


def test_schema_history_is_per_topic_and_rejects_id_reuse(spark, output):
    history = SchemaHistory(spark, output, "users")
    for version in (*USER_VERSIONS, USERS_V1):
        history.register(version)
    assert [schema.fields for schema in history.versions()] == [
        USERS_V1.fields,
        USERS_V2.fields,
    ]
    assert SchemaHistory(spark, output, "other").versions() == []
    with pytest.raises(IncompatibleSchema, match="already registered"):
        history.register(RecordSchema(2, ID), "NONE")


def test_consumer_quarantines_invalid_frames_and_resumes(spark, tmp_path, sink):
    unknown_schema_record = make_framed_record(2, 9, id=2, name="Bo")
    mistyped_record = make_framed_record(3, 2, id=3, name="Cy", email=5)
    batches = (
        [
            make_framed_record(1, 1, id=1, name="Ann", email="stray"),
            unknown_schema_record,
        ],
        [mistyped_record],
        [],
    )
    TableSource(spark, tmp_path, "user_frames").run(
        lambda df: consume_frames(df, sink), *batches
    )
    assert collect_rows(read_consumed(spark, sink.output)) == [(1, 1, 1, "Ann", "")]
    quarantined = read_topics(spark, sink.output, "users-dlq", schema=STORED_SCHEMA)
    expected = [
        ("mistyped_email", mistyped_record[1]),
        ("unknown_schema", unknown_schema_record[1]),
    ]
    assert collect_rows(quarantined, "reason", "frame_bytes") == expected


def test_upsert_users_is_idempotent_when_old_batch_is_replayed(spark, output):
    first_batch = [make_framed_record(1, 1, id=1, name="Ann"), (2, None, at(2))]
    second_batch = [
        make_framed_record(3, 2, id=1, name="Anna"),
        make_framed_record(4, 1, id=1),
    ]
    for batch in (first_batch, second_batch, first_batch):
        merging.upsert_users(frame(spark, "user_frames", batch), output)
    assert collect_rows(merging.users_table(spark, output).read()) == [
        (1, "Anna", 2, at(3), 3)
    ]
    quarantined = merging.quarantined_frames_table(spark, output).read()
    assert collect_rows(quarantined, "record_id", "reason") == [
        (2, "not_framed"),
        (4, "missing_name"),
    ]
