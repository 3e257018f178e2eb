"""Stream lines from text files as the files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from logweir.operators.records import to_topic_records, split_key_value
from logweir.sources.folders import Folder
from logweir.streaming.sink import Sink

# Standard tables that can be read from plain text, mapped to their (ID, content) columns.
_LINE_TABLES = {
    "documents": ("doc_id", "text"),
    "gps_lines": ("record_id", "msg_value"),
}


def ingest_lines(
    spark: SparkSession,
    folder: str,
    sink: Sink,
    topic: str = "gps-locations",
    separator: str | None = None,
    null_marker: str = "NULL",
    bytes_per_batch: int | None = None,
) -> StreamingQuery:
    """Append every line of the folder's UTF-8 files to a topic, processing each file once.

    Keys are null unless ``separator`` is set, in which case `split_key_value` parses each line.
    """
    lines = _read_line_stream(spark, folder, bytes_per_batch)
    if separator is None:
        return sink.append(to_topic_records(lines, topic, lit(None), col("raw_line")))
    return sink.append(
        split_key_value(lines, topic, separator, null_marker).drop("raw_line")
    )


def stream(
    spark: SparkSession,
    table_name: str,
    path_pattern: str,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream text files as ``documents`` or ``gps_lines`` for the counting jobs. IDs are null."""
    if table_name not in _LINE_TABLES:
        raise ValueError(f"{table_name} cannot be read from plain text")
    lines = _read_line_stream(spark, path_pattern, bytes_per_batch)
    return lines.select(lit(None).cast("bigint"), "raw_line").toDF(
        *_LINE_TABLES[table_name]
    )


def _read_line_stream(
    spark: SparkSession, path: str, bytes_per_batch: int | None
) -> DataFrame:
    options = {"maxBytesPerTrigger": bytes_per_batch} if bytes_per_batch else {}
    reader = spark.readStream.options(**options)
    return reader.text(Folder(spark, path).stream_path()).toDF("raw_line")
