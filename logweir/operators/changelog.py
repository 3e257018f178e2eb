"""Treat keyed topics as changelogs: each record is an upsert, and a null value is a tombstone."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    try_divide,
    when,
)

from logweir.functions.times import interval_literal
from logweir.operators.basics import last_per_group, latest
from logweir.operators.joins import skew_safe_join
from logweir.operators.records import (
    PARTITION_COLUMNS,
    RECORD_ID_COLUMNS,
    data_records,
    record_bytes,
)
from logweir.sources.intermediate import materialize_if_needed

_CHANGELOG_COLUMNS = (*RECORD_ID_COLUMNS, "msg_key", "msg_value", "created_at")


def get_latest_records(log: DataFrame) -> DataFrame:
    """Return the highest-offset record per key and partition, including tombstones.

    Also supports streaming DataFrames.
    """
    keyed = (
        data_records(log).filter(col("msg_key").isNotNull()).select(*_CHANGELOG_COLUMNS)
    )
    return last_per_group(keyed, ["msg_key", *PARTITION_COLUMNS], ["log_offset"])


def get_live_records(log: DataFrame) -> DataFrame:
    """Return the latest record per key and partition, excluding deleted keys."""
    return get_latest_records(log).filter(col("msg_value").isNotNull())


def get_current_values(log: DataFrame) -> DataFrame:
    """Return the current value per topic and key, using the latest record across partitions."""
    latest_records = last_per_group(
        get_latest_records(log), ["msg_key", "topic"], ["created_at", "partition_no"]
    )
    return latest_records.filter(col("msg_value").isNotNull()).select(
        "topic", "msg_key", "msg_value"
    )


def compact(
    log: DataFrame,
    compaction_lag: timedelta,
    tombstone_retention: timedelta,
    as_of: datetime | None = None,
) -> DataFrame:
    """Drop superseded records, preserving the original offsets.

    Each partition's tail, starting at its first record newer than ``compaction_lag``, is not
    compacted. Before the tail, only the latest record per key is kept. Tombstones are retained
    for ``tombstone_retention`` so that slow consumers still see them.
    """
    records = data_records(log)
    now = latest(records, "created_at", as_of)
    tail_offsets = (
        records.filter(col("created_at") >= now - interval_literal(compaction_lag))
        .groupBy(*PARTITION_COLUMNS)
        .agg(F.min("log_offset").alias("tail_start"))
    )
    joined = skew_safe_join(
        records,
        materialize_if_needed(tail_offsets),
        PARTITION_COLUMNS,
        spread_by="log_offset",
        how="left",
    )
    in_tail = coalesce(col("log_offset") >= col("tail_start"), lit(False))
    within_retention = col("created_at") >= now - interval_literal(tombstone_retention)
    compacted = get_latest_records(joined.filter(~in_tail)).filter(
        col("msg_value").isNotNull() | within_retention
    )
    return compacted.unionByName(joined.filter(in_tail).select(*_CHANGELOG_COLUMNS))


def estimate_compaction_savings(log: DataFrame) -> DataFrame:
    """Estimate the savings from fully compacting each partition's keyed records.

    This shows which topics are worth compacting. Record sizes are computed before the shuffle.
    """
    bytes_if_live = when(col("msg_value").isNotNull(), record_bytes())
    key_stats = (
        data_records(log)
        .filter(col("msg_key").isNotNull())
        .groupBy(*PARTITION_COLUMNS, "msg_key")
        .agg(
            count("*").alias("versions"),
            F.sum(record_bytes()).alias("all_bytes"),
            max_by(bytes_if_live, "log_offset").alias("last_bytes"),
        )
    )
    partition_stats = key_stats.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("versions").alias("keyed_records"),
        count("last_bytes").alias("live_keys"),
        count_if(col("last_bytes").isNull()).alias("deleted_keys"),
        F.sum("all_bytes").alias("stored_bytes"),
        coalesce(F.sum("last_bytes"), lit(0)).alias("live_bytes"),
    )
    return partition_stats.withColumn(
        "saved_share", 1 - try_divide("live_bytes", "stored_bytes")
    )


def compute_merge_outcomes(
    target: DataFrame, change_feed: DataFrame, order: str
) -> DataFrame:
    """Return the per-key outcome of merging a change feed into a ``msg_key, msg_value`` table."""
    old_value = col("old_value")
    new_value = col("new_value")
    latest_changes = last_per_group(
        change_feed.select("msg_key", "msg_value", order), ["msg_key"], [order]
    )
    outcome = (
        when(old_value.isNull(), "inserted")
        .when(new_value.isNull(), "deleted")
        .when(old_value == new_value, "unchanged")
        .otherwise("updated")
    )
    return (
        target.select("msg_key", col("msg_value").alias("old_value"))
        .join(latest_changes, "msg_key", "full")
        .withColumn(
            "new_value",
            when(col(order).isNull(), old_value).otherwise(col("msg_value")),
        )
        .filter(old_value.isNotNull() | new_value.isNotNull())
        .select("msg_key", old_value, new_value, outcome.alias("outcome"))
    )
