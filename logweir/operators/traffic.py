"""Log traffic analysis: skew, peak throughput, key cardinality and ordering."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    min_by,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from logweir.functions.times import (
    epoch_micros,
    floor_div,
    floor_to_multiple,
    from_micros,
)
from logweir.operators.ordered import group_ordered, previous_row
from logweir.operators.records import PARTITION_COLUMNS, RECORD_ID_COLUMNS, data_records

_SENSOR_READING_PATTERN = r"(?s)\A(.+)-reading-([0-9]{1,18})\z"


def key_skew(log: DataFrame) -> DataFrame:
    """Return each partition's share of its topic's records and its most frequent key."""
    key_counts = (
        data_records(log)
        .groupBy(*PARTITION_COLUMNS, "msg_key")
        .agg(count("*").alias("times"))
    )
    has_key = col("msg_key").isNotNull()
    sort_key = when(has_key, struct(-col("times"), "msg_key"))
    partition_stats = key_counts.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("times").alias("records"),
        min_by("msg_key", sort_key).alias("hottest_key"),
        F.max(when(has_key, col("times")).otherwise(0)).alias("hottest_records"),
    )
    share = col("records") / F.sum("records").over(Window.partitionBy("topic"))
    return partition_stats.select(
        *PARTITION_COLUMNS,
        "records",
        share.alias("topic_share"),
        "hottest_key",
        "hottest_records",
    )


def estimate_required_partitions(
    log: DataFrame, capacities: Sequence[int], headroom: int = 5
) -> DataFrame:
    """Estimate how many partitions each topic needs for its peak per-second throughput.

    Each capacity is the number of records per second that one partition's consumer can process.
    """
    records = data_records(log)
    second_bucket = floor_to_multiple(epoch_micros(col("created_at")), 1_000_000)
    peak_rates = (
        records.groupBy("topic", second_bucket.alias("second"))
        .agg(count("*").alias("rate"))
        .groupBy("topic")
        .agg(
            F.max("rate").alias("peak_per_s"),
            from_micros(min_by("second", struct(-col("rate"), "second"))).alias(
                "peak_at"
            ),
        )
    )
    partition_counts = records.groupBy("topic").agg(
        count_distinct("partition_no").alias("current_partitions")
    )
    estimates = (
        struct(
            lit(capacity).alias("capacity"),
            floor_div(col("peak_per_s") + capacity - 1, capacity).alias(
                "min_partitions"
            ),
        )
        for capacity in capacities
    )
    return (
        peak_rates.join(partition_counts, "topic")
        .select("*", inline(array(*estimates)))
        .select(
            "topic",
            "capacity",
            "peak_per_s",
            "peak_at",
            "min_partitions",
            (col("min_partitions") * headroom).alias("suggested_partitions"),
            "current_partitions",
        )
    )


def order_audit(log: DataFrame, pattern: str = _SENSOR_READING_PATTERN) -> DataFrame:
    """Check whether each entity's messages are in a single partition and in sequence order.

    ``pattern`` captures the entity and sequence number from ``msg_value``. Records that do not
    match are ignored.
    """
    readings = (
        data_records(log)
        .filter(col("msg_value").rlike(pattern))
        .select(
            *RECORD_ID_COLUMNS,
            regexp_extract("msg_value", pattern, 1).alias("entity"),
            regexp_extract("msg_value", pattern, 2).try_cast("bigint").alias("number"),
        )
    )
    return (
        group_ordered(readings, ["entity", *PARTITION_COLUMNS], ["log_offset"])
        .add(before=previous_row("number"))
        .rows()
        .groupBy("topic", "entity")
        .agg(
            count("*").alias("records"),
            count_distinct("partition_no").alias("partition_count"),
            count_if(col("number") < col("before.number")).alias("out_of_order"),
        )
        .withColumn(
            "order_kept", (col("partition_count") == 1) & (col("out_of_order") == 0)
        )
    )


def estimate_distinct_keys(log: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate daily and cumulative distinct keys per topic, with about 1% error by default.

    The cumulative count is a union of the daily HyperLogLog sketches, so the log is scanned once.
    """
    # Hash the key because sketches skip empty strings, which are valid keys.
    sketch = hll_sketch_agg(xxhash64("msg_key"), sketch_bits)
    daily_sketches = (
        _filter_keyed_records(log)
        .groupBy("topic", col("created_at").cast("date").alias("created_on"))
        .agg(count("*").alias("records"), sketch.alias("sketch"))
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("topic").orderBy("created_on")
    )
    return daily_sketches.select(
        "topic",
        "created_on",
        "records",
        hll_sketch_estimate("sketch").alias("keys_that_day"),
        hll_sketch_estimate(cumulative_sketch).alias("keys_so_far"),
    )


def find_hot_keys(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return a ``hot`` array per topic of the keys with at least ``min_share`` of its records.

    Uses one frequent-items sketch per topic, with an error below a quarter of ``min_share``. Every
    key that reaches ``min_share`` is therefore included, and no key below half of it is. Supports
    streaming DataFrames.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(16 / min_share)
    top_keys = call_function(
        "approx_top_k", col("msg_key"), lit(top_k), lit(max_items_tracked)
    )
    topic_stats = (
        _filter_keyed_records(log)
        .groupBy("topic")
        .agg(count("*").alias("topic_records"), top_keys.alias("top"))
    )
    min_count = 0.75 * min_share * col("topic_records")
    hot_keys = F.filter("top", lambda entry: entry["count"] >= min_count)
    return topic_stats.select(
        "topic",
        "topic_records",
        hot_keys.cast(
            "array<struct<msg_key: string, estimated_records: bigint>>"
        ).alias("hot"),
    )


def _filter_keyed_records(log: DataFrame) -> DataFrame:
    return data_records(log).filter(col("msg_key").isNotNull())
