"""Idempotent upsert jobs that maintain current-state tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logweir.operators import changelog, frames
from logweir.operators.basics import last_per_group
from logweir.operators.records import filter_topics, split_key_value
from logweir.sources.incremental import KeyedTable
from logweir.sources.intermediate import materialize_if_needed
from logweir.sources.schemas import USER_VERSIONS, USERS_V1, RecordSchema

_USER_VERSION_COLUMNS = ("arrived_at", "record_id")


def catalog_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the catalog table. Deleted items have a null value (tombstone)."""
    return KeyedTable(
        spark, f"{output}/table", "msg_key string, msg_value string", ["msg_key"]
    )


def quarantined_lines_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of feed lines quarantined by `merge_prices`."""
    return KeyedTable(
        spark, f"{output}/unusable", "line_id bigint, raw_line string", ["line_id"]
    )


def load_catalog(topic_log: DataFrame, output: str, topic: str = "catalog") -> None:
    """Initialize the catalog table from the current values of a keyed topic."""
    current_values = changelog.get_current_values(filter_topics(topic_log, topic))
    catalog_table(topic_log.sparkSession, output).upsert(
        current_values.drop("topic"), batch_no=0
    )


def merge_prices(
    price_lines: DataFrame, output: str, separator: str = ":", null_marker: str = "NULL"
) -> DataFrame:
    """Merge a feed of ``key:value`` lines into the catalog table and return each key's outcome."""
    spark = price_lines.sparkSession
    catalog = catalog_table(spark, output)
    feed = split_key_value(price_lines, "catalog", separator, null_marker)
    has_key = col("msg_key").isNotNull()
    quarantined_lines_table(spark, output).upsert(
        feed.filter(~has_key).select("line_id", "raw_line")
    )

    outcomes = changelog.compute_merge_outcomes(
        catalog.read(), feed.filter(has_key), order="line_id"
    )
    changes = outcomes.filter(col("outcome") != "unchanged")
    catalog.upsert(changes.select("msg_key", col("new_value").alias("msg_value")))
    return outcomes


def users_table(
    spark: SparkSession, output: str, reader: RecordSchema = USERS_V1
) -> KeyedTable:
    """Return the users table, which holds the latest record per user by arrival time."""
    schema = (
        f"{reader.ddl()}, schema_id int, arrived_at timestamp_ntz, record_id bigint"
    )
    return KeyedTable(spark, f"{output}/table", schema, ["id"], _USER_VERSION_COLUMNS)


def quarantined_frames_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of frames that `upsert_users` failed to decode."""
    schema = "record_id bigint, frame_bytes binary, reason string"
    return KeyedTable(spark, f"{output}/quarantine", schema, ["record_id"])


def upsert_users(
    user_frames: DataFrame,
    output: str,
    reader: RecordSchema = USERS_V1,
    writers: Sequence[RecordSchema] = USER_VERSIONS,
) -> None:
    """Decode a batch of frames with the reader schema and upsert them into the users table."""
    spark = user_frames.sparkSession
    decoded = materialize_if_needed(frames.decode(user_frames, reader, writers))
    is_valid = col("reason").isNull()
    invalid_frames = decoded.filter(~is_valid).select(
        "record_id", "frame_bytes", "reason"
    )
    quarantined_frames_table(spark, output).upsert(invalid_frames)
    users = decoded.filter(is_valid).select(
        *reader.fields, "schema_id", *_USER_VERSION_COLUMNS
    )
    users_table(spark, output, reader).upsert(
        last_per_group(users, ["id"], _USER_VERSION_COLUMNS)
    )
