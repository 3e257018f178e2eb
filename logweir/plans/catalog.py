"""Product catalog queries over the ``catalog`` topic in ``topic_log`` and the ``price_lines`` feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from logweir.jobs import merging, publishing
from logweir.operators.records import filter_topics, split_key_value
from logweir.plans.scenario import create_temp_sink
from logweir.sources.folders import new_temp_path
from logweir.sources.tables import Table, read_table, read_tables, stream_table
from logweir.sources.topics import (
    MESSAGE_SCHEMA,
    STORED_RECORD_SCHEMA,
    read_topics,
    write_topics,
)
from logweir.streaming.history import keep_history, read_history
from logweir.streaming.replay import Replay
from logweir.streaming.sink import await_termination
from logweir.streaming.subscriptions import mirror_table, mirror_topic


def price_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the price feed into the catalog topic and its dead-letter queue, and return both."""
    output_path = new_temp_path(spark)
    publishing.ingest_key_values(
        read_table(spark, data_dir, "price_lines"), output_path
    )
    return read_topics(spark, output_path, schema=f"line_id bigint, {MESSAGE_SCHEMA}")


def sequence_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the price feed to a copy of the catalog topic, and return the new records."""
    log, price_lines = read_tables(spark, data_dir, "topic_log", "price_lines")
    catalog = filter_topics(log, "catalog")
    output_path = new_temp_path(spark)
    write_topics(catalog, output_path)
    num_partitions = catalog.select(
        greatest(F.max("partition_no") + 1, lit(1))
    ).first()[0]
    feed = split_key_value(price_lines, "catalog").filter(col("msg_key").isNotNull())
    publishing.publish(
        feed.drop("raw_line"), output_path, num_partitions, order=["line_id"]
    )
    stored_records = read_topics(
        spark, output_path, schema=f"line_id bigint, {STORED_RECORD_SCHEMA}"
    )
    return stored_records.filter(col("line_id").isNotNull()).drop("topic", "created_at")


def catalog_price_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog into a table, merge in the price feed, and return the outcome per key."""
    log, price_lines = read_tables(spark, data_dir, "topic_log", "price_lines")
    output_path = new_temp_path(spark)
    merging.load_catalog(log, output_path)
    return merging.merge_prices(price_lines, output_path)


def catalog_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the catalog topic into a table, and return its non-deleted entries."""
    entries = stream_latest_per_key(spark, data_dir)
    return entries.filter(~col("deleted")).drop("deleted")


def stream_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the catalog topic into a table, and return each key's latest upsert or delete."""
    sink = create_temp_sink(spark)
    await_termination(
        mirror_topic(stream_table(spark, data_dir, "topic_log"), sink, "catalog")
    )
    entries = mirror_table(spark, sink.output).read()
    return entries.select(
        "partition_no", "msg_key", "msg_value", "log_offset", "deleted"
    )


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the catalog topic into an SCD Type 2 table, and return each key's value history."""
    sink = create_temp_sink(spark)
    log = Table.within(spark, data_dir, "topic_log")
    Replay(log, topics=["catalog"], by_offset=True).run(keep_history, sink)
    return read_history(spark, sink.output)
