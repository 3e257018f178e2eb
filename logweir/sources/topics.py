"""Topic records stored as Parquet, partitioned by topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

MESSAGE_SCHEMA = "topic string, msg_key string, msg_value string"
END_OFFSET_SCHEMA = "topic string, partition_no int, end_offset bigint"
STORED_RECORD_SCHEMA = """
    topic string, partition_no int, log_offset bigint, msg_key string, msg_value string,
    created_at timestamp_ntz"""
# Routed records keep their source partition and offset. Dead-letter records also have a reason.
ROUTED_RECORD_SCHEMA = """
    topic string, partition_no int, log_offset bigint, reason string, msg_key string,
    msg_value string"""


def write_topics(records_df: DataFrame, path: str, append: bool = False) -> None:
    """Write records partitioned by topic. Existing files are never overwritten."""
    records_df.write.mode("append" if append else "errorifexists").partitionBy(
        "topic"
    ).parquet(path)


def read_topics(
    spark: SparkSession,
    path: str,
    *topics: str,
    schema: str | StructType = MESSAGE_SCHEMA
) -> DataFrame:
    """Read the given topics (default: all) from the output of a batch or streaming job."""
    read_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records_df = spark.read.schema(read_schema).parquet(path).select(*read_schema.names)
    # An empty partition value is read back as null. Topics are never null, so restore it.
    records_df = records_df.withColumn("topic", coalesce("topic", lit("")))
    return records_df.filter(col("topic").isin(*topics)) if topics else records_df
