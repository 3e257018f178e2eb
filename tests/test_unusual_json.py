"""Tests that valid JSON messages are accepted regardless of extra fields. All data is synthetic."""

import pytest

from logweir.operators import frames, observations, payments
from logweir.sources.schemas import USER_VERSIONS, USERS_V1
from tests.helpers import at, frame, record, collect_rows

LONG_NUMBER = "1" * 1_500
READING_JSON_FIELDS = (
    '"device_id": "d", "observed_at": "2025-03-03T00:00:00Z", "message_type": "blood_pressure", '
    '"blood_pressure": {"systolic": 200, "diastolic": 120}'
)


@pytest.mark.parametrize(
    "extra",
    ['"tag": 1, "tag": {"a": 1, "a": 2}', f'"a\\"": [-{LONG_NUMBER}.{LONG_NUMBER}]'],
    ids=["repeated_name", "long_number"],
)
def test_accepts_duplicate_keys_and_long_numbers_but_rejects_trailing_characters(
    spark, extra
):
    def make_payloads(fields):
        return [f"{{{extra}, {fields}}}{suffix}" for suffix in ("", "x")]

    log = [record(0, None, payload) for payload in make_payloads('"amount_cents": 5')]
    validated_df = payments.validate_payments(
        frame(spark.newSession(), "topic_log", log)
    )
    assert collect_rows(validated_df, "reason", "amount_cents") == [
        (None, 5),
        ("malformed", None),
    ]

    events_df = frame(
        spark.newSession(),
        "device_events",
        [(0, "d", p, at()) for p in make_payloads(READING_JSON_FIELDS)],
    )
    assert collect_rows(observations.get_valid_observations(events_df), "systolic") == [
        (200,)
    ]

    user_payloads = make_payloads(f'"id": 1, "name": "{LONG_NUMBER}"')
    encoded_rows = [
        (0, (1).to_bytes(5, "big") + payload.encode(), at())
        for payload in user_payloads
    ]
    users_df = frames.decode(
        frame(spark.newSession(), "user_frames", encoded_rows), USERS_V1, USER_VERSIONS
    )
    assert collect_rows(users_df, "id", "name") == [(None, None), (1, LONG_NUMBER)]
