"""Tests for column functions against known values and pure Python reference implementations."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from logweir.functions import times
from logweir.functions.geohash import GeohashGrid
from logweir.functions.json_fields import (
    has_value,
    is_object,
    parse_json,
    get_typed_field,
)
from logweir.functions.key_hash import key_hash
from logweir.functions.numbers import parse_decimal
from logweir.functions.text import words
from tests.helpers import frame, collect_rows

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


@pytest.fixture(scope="module")
def apply(spark):
    """Return a helper that evaluates a column function on each input value."""

    def evaluate(column_fn, values, data_type="string"):
        df = frame(spark, f"n int, value {data_type}", enumerate(values))
        return [
            result
            for _, result in collect_rows(df.select("n", column_fn(col("value"))))
        ]

    return evaluate


def test_tokenization_preserves_apostrophes_brackets_and_digits(apply):
    texts = [
        '"It\'s up-to-date," (Bo) said 2x.',
        "",
        ' .,;"',
        None,
        "\x01A\x02 \x03 b\x04",
    ]
    assert apply(words, texts) == [
        ["it's", "up", "to", "date", "(bo)", "said", "2x"],
        [],
        [],
        None,
        ["a\x02", "b"],
    ]


def test_tokenization_uses_unicode_lowercasing_and_ascii_whitespace(apply):
    assert apply(words, ["ΟΔΟΣ İ A\u00a0B"]) == [["οδος", "i\u0307", "a\u00a0b"]]


def test_decimals_are_parsed_strictly(apply):
    valid = {" 0.5\r": 0.5, "+1e2": 100.0, "-.5": -0.5, "5.": 5.0}
    invalid = ["NaN", "Infinity", "1e999", "1f", "0x1p3", "", "1 2", None]
    assert apply(parse_decimal, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_iso_timestamps_are_normalized_to_utc(apply):
    valid = {
        "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T08:00:00.1234569+05:30": datetime(2025, 3, 9, 2, 30, 0, 123456),
    }
    invalid = [
        "2025-02-29T00:00:00Z",
        "2025-03-09T02:30:00",
        "2025-03-09T02:30:00Z\n",
        None,
    ]
    assert apply(times.parse_iso, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_time_functions_ignore_session_timezone_and_floor_pre_epoch_values(apply):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 5, 900),
        datetime(1969, 12, 31, 23, 59, 59, 999_500),
    ]
    assert apply(times.epoch_millis, timestamps, "timestamp_ntz") == [
        1_741_487_405_000,
        -1,
    ]
    assert apply(times.format_long, timestamps, "timestamp_ntz") == [
        "Sun Mar 09 02:30:05 UTC 2025",
        "Wed Dec 31 23:59:59 UTC 1969",
    ]


def test_timestamp_literal_converts_aware_datetime_to_utc(apply):
    timestamp = datetime(2025, 3, 9, 4, tzinfo=timezone(timedelta(hours=2)))
    assert apply(lambda _: times.timestamp_literal(timestamp), [None]) == [
        datetime(2025, 3, 9, 2)
    ]


def test_is_object_accepts_only_a_single_well_formed_json_object(spark, apply):
    # The malformed documents are synthetic test data.
    invalid = [
        "{} x",
        "{},{}",
        "{},1]",
        "{'a':1}",
        '{"a":NaN}',
        '{"a":{"b":}}',
        "[{}]",
        "1",
        "",
        None,
    ]
    actual = apply(lambda text: is_object(parse_json(spark, text)), [" {}\n", *invalid])
    assert actual == [True, *[False] * len(invalid)]


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        ("int", [1, None, None, None, None, None, None]),
        ("bigint", [1, None, None, 2**31, None, None, None]),
        ("double", [1.0, 1.0, None, 2.0**31, None, None, None]),
        ("string", [None, None, "1", None, None, None, None]),
        ("boolean", [None, None, None, None, None, True, None]),
    ],
)
def test_json_values_are_never_coerced(spark, apply, data_type, expected):
    values = ["1", "1.0", '"1"', str(2**31), "1e999", "true", "[1]"]
    texts = [f'{{"a": {{"b": {value}}}}}' for value in values]
    actual = apply(
        lambda text: get_typed_field(parse_json(spark, text), "a.b", data_type), texts
    )
    assert actual == expected


def test_has_value_is_false_for_null_and_missing_fields(spark, apply):
    texts = ['{"a": 0}', '{"a": null}', '{"A": 0}']
    actual = apply(lambda text: has_value(parse_json(spark, text), "a"), texts)
    assert actual == [True, False, False]


def compute_geohashes(apply, positions, precision):
    grid = GeohashGrid(precision)
    return apply(
        lambda lat_lon: grid.geohash(grid.x(lat_lon[1]), grid.y(lat_lon[0])),
        positions,
        "array<double>",
    )


def reference_geohash(latitude, longitude, precision):
    ranges, position, code = [[-180.0, 180.0], [-90.0, 90.0]], (longitude, latitude), 0
    for bit in range(5 * precision):
        bounds = ranges[bit % 2]
        in_upper_half = position[bit % 2] >= sum(bounds) / 2
        bounds[not in_upper_half] = sum(bounds) / 2
        code = 2 * code + in_upper_half
    digits = [code >> 5 * i & 31 for i in reversed(range(precision))]
    return "".join("0123456789bcdefghjkmnpqrstuvwxyz"[digit] for digit in digits)


def test_known_geohashes(apply):
    positions = [
        [57.64911, 10.40744],
        [0.0, 0.0],
        [90.0, 180.0],
        [-90.0, -180.0],
        [-1e-30, -1e-30],
    ]
    assert compute_geohashes(apply, positions, 7) == [
        "u4pruyd",
        "s000000",
        "zzzzzzz",
        "0000000",
        "7zzzzzz",
    ]


@pytest.mark.parametrize("precision", [1, 2, 7, 12])
def test_geohashes_match_bisection_reference(apply, precision):
    rng = random.Random(precision)
    positions = [[rng.uniform(-90, 90), rng.uniform(-180, 180)] for _ in range(300)]
    positions += [[90 / 2**step, -180 / 2**step] for step in range(32)]
    expected = [reference_geohash(*position, precision) for position in positions]
    assert compute_geohashes(apply, positions, precision) == expected


def test_geohash_grid_rejects_invalid_precision():
    with pytest.raises(ValueError, match="precision"):
        GeohashGrid(13)


def murmur2(data):
    multiplier = 0x5BD1E995
    state = 0x9747B28C ^ len(data)
    for start in range(0, len(data), 4):
        word = int.from_bytes(data[start : start + 4], "little")
        if start + 4 <= len(data):
            word = word * multiplier % 2**32
            state = (state * multiplier ^ (word ^ word >> 24) * multiplier) % 2**32
        else:
            state = (state ^ word) * multiplier % 2**32
    state = (state ^ state >> 13) * multiplier % 2**32
    return (state ^ state >> 15) % 2**31


def test_known_keys_hash_to_expected_partitions(apply):
    assert apply(lambda key: key_hash(key) % 3, ["scale-A", "bp-B", None]) == [
        2,
        1,
        None,
    ]


@few_examples
@given(st.lists(st.text(max_size=30), min_size=20, max_size=60))
def test_key_hash_matches_murmur2_reference(apply, keys):
    keys = [*keys, "", "é" * 2001]
    assert apply(key_hash, keys) == [murmur2(key.encode()) for key in keys]
