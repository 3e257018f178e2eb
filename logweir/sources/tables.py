"""Batch and streaming readers for the standard input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logweir.session import replay_batch_bytes
from logweir.sources.folders import Folder

SCHEMAS = {
    "topic_log": """
        topic string, partition_no int, log_offset bigint, msg_key string, msg_value string,
        created_at timestamp_ntz, producer_id bigint, message_id bigint, in_txn boolean,
        marker string""",
    "offset_commits": """
        group_id string, topic string, partition_no int, next_offset bigint,
        committed_at timestamp_ntz""",
    "producer_sends": """
        message_id bigint, producer_id bigint, topic string, acks string, linger_ms int,
        batch_bytes int, codec string, sent_at timestamp_ntz, size_bytes int,
        latency_ms double, acked_offset bigint""",
    "deliveries": """
        delivery_id bigint, group_id string, consumer_id string, topic string,
        partition_no int, log_offset bigint, msg_value string, created_at timestamp_ntz,
        received_at timestamp_ntz, process_ms int""",
    "group_members": """
        consumer_id string, group_id string, joined_at timestamp_ntz, fetch_min_bytes int,
        fetch_max_wait_ms int, max_poll_records int, max_poll_interval_ms int""",
    "price_lines": "line_id bigint, raw_line string",
    "user_frames": "record_id bigint, frame_bytes binary, arrived_at timestamp_ntz",
    "gps_lines": "record_id bigint, msg_value string, arrived_at timestamp_ntz",
    "heartbeats": "record_id bigint, msg_key string, msg_value string, arrived_at timestamp_ntz",
    "device_events": "record_id bigint, msg_key string, msg_value string, arrived_at timestamp_ntz",
    "device_assignments": """
        device_id string, device_type string, patient_id bigint, nurse_id bigint,
        hospital_id bigint""",
    "device_installs": """
        record_id bigint, device_id string, patient_id bigint, event_type string,
        reason string, happened_at timestamp_ntz""",
    "payment_corrections": """
        correction_id bigint, partition_no int, log_offset bigint, corrected_value string,
        corrected_at timestamp_ntz""",
    "clock_ticks": "tick_at timestamp_ntz",
    "documents": "doc_id bigint, text string",
    "customer": "c_custkey bigint, c_name string",
}

# ID and payload columns of the tables that are much more expensive to parse than to read.
_PARSE_HEAVY_TABLES = {
    "documents": ("doc_id", "text"),
    "gps_lines": ("record_id", "msg_value"),
    "device_events": ("record_id", "msg_value"),
    "user_frames": ("record_id", "frame_bytes"),
}
_ROW_GROUP_BYTES = 128 * 2**20


@dataclass(frozen=True)
class Table:
    """A Parquet file or directory containing the standard table ``name``."""

    spark: SparkSession
    name: str
    path: str

    @classmethod
    def within(cls, spark: SparkSession, data_dir: str, name: str) -> Table:
        return cls(spark, name, f"{data_dir}/{name}.parquet")

    def size(self) -> int:
        return Folder(self.spark, self.path).size()

    def read(self) -> DataFrame:
        return self._spread(
            self.spark.read.schema(SCHEMAS[self.name]).parquet(self.path)
        )

    def stream(self, bytes_per_batch: int | None = None) -> DataFrame:
        """Stream existing and newly arriving files, oldest first."""
        schema = StructType.fromDDL(SCHEMAS[self.name])
        # Spark puts partition columns last but cannot discover them in an empty directory.
        # Declare topic last up front, or disable partition discovery if the schema has no topic.
        read_schema = StructType(
            sorted(schema, key=lambda field: field.name == "topic")
        )
        reader = self.spark.readStream.schema(read_schema)
        if "topic" not in schema.names:
            reader = reader.option("recursiveFileLookup", True)
        if bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
        path = Folder(self.spark, self.path).stream_path()
        return self._spread(reader.parquet(path).select(*schema.names))

    def _spread(self, df: DataFrame) -> DataFrame:
        """Repartition a parse-heavy table if its row groups may occupy under half the cores."""
        num_cores = self.spark.sparkContext.defaultParallelism
        if (
            self.name in _PARSE_HEAVY_TABLES
            and self.size() < _ROW_GROUP_BYTES * num_cores / 2
        ):
            return df.repartition(num_cores, *_PARSE_HEAVY_TABLES[self.name])
        return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return Table.within(spark, data_dir, name).read()


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream ``<data_dir>/<name>.parquet`` in bounded micro-batches, with no ordering guarantee."""
    return Table.within(spark, data_dir, name).stream(replay_batch_bytes(spark))
