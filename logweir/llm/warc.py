"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a folder of ``.warc.zst`` bundles and a Parquet ``index``, which maps each record
ID to its bundle, its frame, and its offset and length within that frame.
"""

import base64
import hashlib
import string
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import count, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    length,
    lit,
    make_valid_utf8,
    regexp_replace,
    sha2,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from logweir.llm.batches import chunk_texts
from logweir.llm.files import binary_folder, index_path, create_output_folder
from logweir.llm.seekable import BundleReader, BundleWriter
from logweir.operators.joins import skew_safe_join
from logweir.sources.folders import Folder
from logweir.sources.intermediate import materialize

_BLANK_LINE = b"\r\n\r\n"
_PLACEHOLDER_URL = "about:blank"
_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "bundle": pa.string(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "refers_to": pa.int64(),
    }
)


def write_archive(
    pages: DataFrame,
    folder: str,
    *,
    revisit_from_bytes: int = 0,
    captured_at: datetime | None = None,
    frame_bytes: int = 2**18,
    bundle_bytes: int = 2**26,
    level: int = 3,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html``, plus the archive index.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of at
    least ``revisit_from_bytes`` are deduplicated: the smallest ``page_id`` is stored as a response
    record, and the others as revisit records that refer to it. Null IDs sort last, and ties are
    broken by URL. Duplicate rows are all written, with the same record ID. A null URL becomes
    ``about:blank``, and characters that are invalid in a URI are percent-encoded. Empty input
    produces an empty index, and other columns are ignored.

    Args:
        captured_at: Capture timestamp for all records. Defaults to the current time.
        frame_bytes: Uncompressed frame size. Fetching one record reads its entire frame.
        bundle_bytes: Compressed size at which a task rolls over to a new file.
    """
    spark = pages.sparkSession
    output = create_output_folder(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_bundles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = _rows(batches)
        for bundle_index in count():
            bundle = BundleWriter(frame_bytes, level)
            entries = []
            for capture in captures:
                record = _format_record(capture, date)
                ids = capture["record_id"], capture["page_id"]
                entries.append((*ids, *bundle.add(record), len(record)))
                if bundle.compressed_bytes >= bundle_bytes:
                    break
            if not entries:
                return
            name = output.add(".warc.zst", bundle.finish(), bundle_index)
            yield pa.record_batch(
                [*map(list, zip(*entries)), [name] * len(entries)], _INDEX_SCHEMA
            )

    captures = _with_originals(pages, revisit_from_bytes)
    with Folder(spark, index_path(folder)).staged() as path:
        captures.mapInArrow(
            write_bundles, from_arrow_schema(_INDEX_SCHEMA)
        ).write.parquet(path)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from an archive. A frame or payload checksum mismatch fails the job.

    A revisit record has a null ``payload``. It references the original response by record ID and
    page ID, and carries that response's ``payload_bytes`` and ``payload_digest`` (Base32 SHA-1).
    """
    source = binary_folder(spark, folder)

    def read_bundles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch["bundle"].to_pylist()):
            with source.open(name) as file:
                bundle = BundleReader(file)
                for frame_index in range(len(bundle)):
                    records = list(parse_records(bundle.frame(frame_index)))
                    yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)

    bundles = spark.read.parquet(index_path(folder)).select("bundle").distinct()
    partitioned_bundles = bundles.repartition(max(bundles.count(), 1))
    return partitioned_bundles.mapInArrow(
        read_bundles, from_arrow_schema(_RECORDS_SCHEMA)
    )


def fetch_records(record_ids: DataFrame, folder: str) -> DataFrame:
    """Fetch records by ``record_id``, reading only the frames that contain them."""
    spark = record_ids.sparkSession
    source = binary_folder(spark, folder)

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for name, bundle_entries in groupby(entries, itemgetter("bundle")):
            with source.open(name) as file:
                bundle = BundleReader(file)
                for frame_index, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    frame = memoryview(bundle.frame(frame_index))
                    content = b"".join(
                        frame[e["offset"] :][: e["length"]] for e in frame_entries
                    )
                    yield pa.RecordBatch.from_pylist(
                        list(parse_records(content)), _RECORDS_SCHEMA
                    )

    index = spark.read.parquet(index_path(folder))
    entries = index.join(
        record_ids.select("record_id").distinct(), "record_id", "left_semi"
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_entries = entries.repartition(num_partitions, "bundle").sortWithinPartitions(
        "bundle", "frame"
    )
    return sorted_entries.mapInArrow(
        fetch_partition, from_arrow_schema(_RECORDS_SCHEMA)
    )


def parse_records(content: bytes) -> Iterator[dict]:
    """Parse the concatenated WARC records in ``content``, yielding one dict per record."""
    start = 0
    while start < len(content):
        header_end = content.index(_BLANK_LINE, start)
        _, *lines = content[start:header_end].decode().split("\r\n")
        header = dict(line.split(": ", 1) for line in lines)
        block_start = header_end + len(_BLANK_LINE)
        block_end = block_start + int(header["Content-Length"])
        http_header, _, payload = content[block_start:block_end].partition(_BLANK_LINE)
        digest = header["WARC-Payload-Digest"].removeprefix("sha1:")
        is_response = header["WARC-Type"] == "response"
        if is_response and _sha1(payload) != digest:
            raise ValueError(
                f"record {header['WARC-Record-ID']} fails its payload digest"
            )
        yield {
            "record_id": header["WARC-Record-ID"].strip("<>"),
            "page_id": _number(header.get("Page-ID")),
            "url": header["WARC-Target-URI"],
            "record_type": header["WARC-Type"],
            "payload": payload if is_response else None,
            "payload_bytes": int(http_header.rpartition(b"Content-Length: ")[2]),
            "payload_digest": digest,
            "refers_to_record": header.get("WARC-Refers-To", "").strip("<>") or None,
            "refers_to": _number(header.get("Refers-To-Page-ID")),
        }
        start = block_end + len(_BLANK_LINE)


def _with_originals(pages: DataFrame, revisit_from_bytes: int) -> DataFrame:
    """Add each page's ``record_id`` and, for duplicate payloads, the ``original`` record.

    Finding the originals shuffles digests rather than payloads.
    """
    payload = coalesce("html", lit("")).cast("binary")
    captures = pages.select(
        col("page_id").cast("bigint"),
        coalesce(make_valid_utf8("url"), lit(_PLACEHOLDER_URL)).alias("url"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    captures = captures.withColumn(
        "record_id", _deterministic_uuid("page_id", "url", "content")
    )
    first_capture = F.min(
        struct(isnull("page_id").alias("is_last"), "page_id", "url", "record_id")
    )
    originals = materialize(
        captures.where(length("payload") >= revisit_from_bytes)
        .groupBy("content")
        .agg(first_capture.alias("original"), F.count("*").alias("pages"))
        .where(col("pages") > 1)
        .select("content", "original")
    )
    return skew_safe_join(captures, originals, ["content"], "record_id", "left").drop(
        "content"
    )


def _deterministic_uuid(*columns: str) -> Column:
    """Build a name-based UUIDv8, so record IDs are stable across task retries."""
    digest = sha2(to_json(struct(*columns)), 256)
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return regexp_replace(digest, pattern, "urn:uuid:$1-$2-8$3-8$4-$5")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for chunk in chunk_texts(batch["payload"], 2**22):
            yield from batch[chunk].to_pylist()


def _format_record(capture: dict, date: str) -> bytes:
    payload = capture["payload"]
    original = capture["original"]
    is_revisit = original is not None and original["record_id"] != capture["record_id"]
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n%s" % (len(payload), b"" if is_revisit else payload)
    )
    header = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{capture['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": _quote_url(capture["url"]),
        "WARC-Payload-Digest": f"sha1:{_sha1(payload)}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        header |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": f"<{original['record_id']}>",
            "WARC-Refers-To-Target-URI": _quote_url(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in header.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + _BLANK_LINE


def _quote_url(url: str) -> str:
    return quote(url, safe=string.punctuation)


def _sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _number(text: str | None) -> int | None:
    return None if text is None else int(text)
