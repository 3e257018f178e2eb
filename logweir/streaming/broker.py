"""Kafka source and sink. Requires Spark's Kafka connector on the classpath.

Addresses have the form ``kafka://<servers>/<topics>?<options>``, with comma-separated servers and
topics. Options such as ``startingOffsets`` or ``maxOffsetsPerTrigger`` are passed to the connector.
"""

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftleft, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from logweir.functions.times import from_micros
from logweir.sources.tables import SCHEMAS
from logweir.streaming.sink import Sink

_FORMAT = "kafka"
_READ_DEFAULTS = {
    "startingOffsets": "earliest",
    "kafka.isolation.level": "read_committed",
}
_OFFSET_BITS = 47


def is_broker_address(location: str) -> bool:
    """Return whether ``location`` is a Kafka address rather than a file system path."""
    return urlsplit(location).scheme == _FORMAT


def build_kafka_options(address: str) -> dict[str, str]:
    """Parse a broker address into Kafka connector options."""
    parts = urlsplit(address)
    options = {"kafka.bootstrap.servers": parts.netloc}
    if topics := parts.path.strip("/"):
        options["subscribe"] = topics
    return options | dict(parse_qsl(parts.query))


def stream(spark: SparkSession, table_name: str, address: str) -> DataFrame:
    """Stream committed records from Kafka using the schema of a standard message table."""
    options = _READ_DEFAULTS | build_kafka_options(address)
    return from_kafka_rows(spark.readStream.format(_FORMAT).load(**options), table_name)


def from_kafka_rows(kafka_df: DataFrame, table_name: str) -> DataFrame:
    """Convert Kafka rows to a standard table schema. Kafka has already resolved transactions."""
    timestamp = from_micros(unix_micros("timestamp"))
    columns = {
        "partition_no": col("partition"),
        "log_offset": col("offset"),
        "record_id": shiftleft(col("partition").cast("bigint"), _OFFSET_BITS)
        + col("offset"),
        "msg_key": col("key").cast("string"),
        "msg_value": col("value").cast("string"),
        "text": col("value").cast("string"),
        "frame_bytes": col("value"),
        "created_at": timestamp,
        "arrived_at": timestamp,
        "in_txn": lit(False),
        **dict.fromkeys(("producer_id", "message_id", "marker"), lit(None)),
    }
    columns["doc_id"] = columns["record_id"]
    schema = StructType.fromDDL(SCHEMAS[table_name])
    return kafka_df.withColumns(columns).select(*schema.names).to(schema)


def to_kafka_rows(df: DataFrame) -> DataFrame:
    """Select the topic, key and value columns expected by the Kafka connector."""
    return df.select(
        "topic", col("msg_key").alias("key"), col("msg_value").alias("value")
    )


class BrokerSink(Sink):
    """A sink that publishes keyed messages to the Kafka address in ``output``.

    Delivery is at-least-once: a batch retried after a failure is sent again.
    """

    def append(self, df: DataFrame) -> StreamingQuery:
        return self.for_each_batch(df, self.store)

    def update(self, df: DataFrame) -> StreamingQuery:
        return self.for_each_batch(df, self.store, mode="update")

    def store(self, df: DataFrame, batch_no: int) -> None:
        to_kafka_rows(df).write.format(_FORMAT).save(**build_kafka_options(self.output))

    def _claim_output(self, spark: SparkSession) -> None:
        """Do nothing, since Kafka topics are shared and need no exclusive ownership."""
