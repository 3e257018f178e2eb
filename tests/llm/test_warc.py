"""Tests for WARC round trips, random access and corruption detection. All pages are synthetic."""

import base64
import hashlib
import io
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard
from pyspark.sql.functions import col

from logweir.llm.seekable import BundleReader, BundleWriter
from logweir.llm.warc import fetch_records, parse_records, read_archive, write_archive
from tests.helpers import frame, collect_rows, collect_values
from tests.llm.corpora import EDGE_CASE_TEXTS, prose

PAGE_SCHEMA = "page_id bigint, url string, html string"
FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"


def make_pages_df(spark, bodies):
    rows = [
        (page_id, f"https://site.test/{page_id}", body)
        for page_id, body in enumerate(bodies)
    ]
    return frame(spark, PAGE_SCHEMA, rows).repartition(3)


def test_archive_round_trips_with_duplicates_as_revisit_records(
    spark, output, both_plans
):
    duplicate_bodies = [prose(90, i % 9) for i in range(40)]
    bodies = [*EDGE_CASE_TEXTS, FAKE_WARC_HEADER, prose(200_000), *duplicate_bodies]
    write_archive(
        make_pages_df(spark, bodies), output, frame_bytes=2_000, bundle_bytes=3_000
    )

    payloads = [(body or "").encode() for body in bodies]
    expected = []
    for page_id, payload in enumerate(payloads):
        original_id = payloads.index(payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest())
        record_fields = (
            ("response", payload, None)
            if original_id == page_id
            else ("revisit", None, original_id)
        )
        expected.append((page_id, len(payload), digest.decode(), *record_fields))
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "payload",
        "refers_to",
    )
    records_df = read_archive(spark, output)
    assert collect_rows(records_df, *columns) == expected
    assert len(list(Path(output).glob("*.warc.zst"))) > 3

    record_ids_df = records_df.select(col("refers_to_record").alias("record_id"))
    original_ids = sorted({row[-1] for row in expected} - {None})
    assert collect_rows(fetch_records(record_ids_df, output), *columns) == [
        expected[page_id] for page_id in original_ids
    ]


def test_standard_zstd_decoder_reads_bundle_as_warc(spark, output):
    pages_df = frame(
        spark, PAGE_SCHEMA, [(7, "http://site.test/é x\r\nInjected: 1", "<p>")]
    )
    write_archive(pages_df, output, captured_at=datetime(2025, 3, 3, tzinfo=UTC))
    (bundle_path,) = Path(output).glob("*.warc.zst")
    stream = io.BytesIO(bundle_path.read_bytes())
    content = (
        zstandard.ZstdDecompressor()
        .stream_reader(stream, read_across_frames=True)
        .read()
    )
    assert content.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert b"WARC-Date: 2025-03-03T00:00:00Z\r\n" in content and content.endswith(
        b"<p>\r\n\r\n"
    )
    (record,) = parse_records(content)
    assert record["url"] == "http://site.test/%C3%A9%20x%0D%0AInjected:%201"


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, output):
    write_archive(
        make_pages_df(spark, ["a", "a", "é", "é"]), output, revisit_from_bytes=2
    )
    assert collect_rows(read_archive(spark, output), "page_id", "refers_to") == [
        *[(0, None), (1, None), (2, None), (3, 2)]
    ]


def test_write_handles_nulls_duplicate_rows_and_conflicting_columns(spark, output):
    rows = [
        (None, None, "a", 1),
        (4, "u", "a", 2),
        (4, "u", "a", 2),
        (4, "v", "a", None),
    ]
    write_archive(frame(spark, f"{PAGE_SCHEMA}, payload int", rows), output)
    assert collect_rows(
        read_archive(spark, output), "page_id", "url", "record_type", "refers_to"
    ) == [
        (None, "about:blank", "revisit", 4),
        *[(4, "u", "response", None)] * 2,
        (4, "v", "revisit", 4),
    ]


def test_empty_input_writes_empty_archive(spark, output):
    write_archive(make_pages_df(spark, []), output)
    assert collect_values(read_archive(spark, output), "page_id") == []


def test_corrupt_frame_is_detected_and_other_frames_remain_readable():
    writer = BundleWriter(frame_bytes=8, level=3)
    assert [writer.add(record) for record in (b"abcd", b"efghi", b"jk")] == [
        (0, 0),
        (0, 4),
        (1, 0),
    ]
    content = writer.finish()
    corrupt_bundle = BundleReader(pa.BufferReader(content.replace(b"abcd", b"abXd")))
    assert (len(corrupt_bundle), corrupt_bundle.frame(1)) == (2, b"jk")
    with pytest.raises(ValueError, match="checksum"):
        corrupt_bundle.frame(0)
    with pytest.raises(ValueError, match="seek table"):
        BundleReader(pa.BufferReader(content[:-1]))
