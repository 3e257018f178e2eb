"""Schema evolution queries for user records in ``user_frames`` and ``customer``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.jobs import merging, publishing
from logweir.operators import frames
from logweir.plans.scenario import is_after_cutover, create_temp_sink
from logweir.sources.folders import new_temp_path
from logweir.sources.schemas import (
    USER_VERSIONS,
    USERS_V1,
    USERS_V2,
    Field,
    RecordSchema,
)
from logweir.sources.tables import read_table, stream_table
from logweir.sources.topics import read_topics
from logweir.streaming.frames import consume_frames, read_consumed
from logweir.streaming.sink import await_termination

_PROPOSED_SCHEMA = RecordSchema(3, *USERS_V1.fields.values(), Field("age", "int"))


def users_produce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish customers as user frames, then read them back and return the decoded records."""
    output_path = new_temp_path(spark)
    publishing.publish_customers(read_table(spark, data_dir, "customer"), output_path)
    published_df = read_topics(
        spark, output_path, "users", schema="topic string, frame_bytes binary"
    )
    return frames.decode(published_df, USERS_V1, [USERS_V1]).select(
        "id",
        "name",
        F.hex(frames.frame_header()).alias("header_hex"),
        frames.frame_body().alias("body"),
    )


def framed_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode stored frames to the latest schema, with an error reason for unreadable frames."""
    decoded_df = frames.decode(
        read_table(spark, data_dir, "user_frames"), USERS_V2, USER_VERSIONS
    )
    return decoded_df.select("record_id", "schema_id", *USERS_V2.fields, "reason")


def users_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream v1 and v2 frames into a single table with the latest schema and return it."""
    sink = create_temp_sink(spark)
    await_termination(
        consume_frames(stream_table(spark, data_dir, "user_frames"), sink)
    )
    return read_consumed(spark, sink.output)


def users_table_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pre- and post-cutover batches and return the current users in the v1 schema."""
    frames_df = read_table(spark, data_dir, "user_frames")
    output_path = new_temp_path(spark)
    is_second_batch = is_after_cutover("arrived_at")
    for batch_df in (
        frames_df.filter(~is_second_batch),
        frames_df.filter(is_second_batch),
    ):
        merging.upsert_users(batch_df, output_path)
    return merging.users_table(spark, output_path).read().drop("arrived_at")


def schema_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check frame compatibility with each reader schema, including a proposal requiring ``age``."""
    frames_df = read_table(spark, data_dir, "user_frames")
    return frames.assess_schema_change_impact(
        frames_df, [*USER_VERSIONS, _PROPOSED_SCHEMA], USER_VERSIONS
    )
