"""Derive device fleet status from received heartbeats."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
)

from logweir.functions.times import (
    epoch_millis,
    floor_to_multiple,
    from_millis,
    to_millis,
    parse_iso,
)
from logweir.operators.basics import latest
from logweir.operators.liveness import beats

_HOUR_MS = to_millis(timedelta(hours=1))


def decode_heartbeats(heartbeats: DataFrame) -> DataFrame:
    """Deduplicate keyed heartbeats and parse the device time as ``sent_at`` (null if invalid)."""
    return (
        _filter_keyed_heartbeats(heartbeats)
        .select(
            "record_id",
            "device_id",
            parse_iso(col("msg_value")).alias("sent_at"),
            "arrived_at",
        )
        .distinct()
    )


def last_seen(heartbeats: DataFrame) -> DataFrame:
    """Return the first and last arrival times and the heartbeat count for each device."""
    return (
        _filter_keyed_heartbeats(heartbeats)
        .groupBy("device_id")
        .agg(
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
            count_distinct("record_id").alias("beats"),
        )
    )


def fleet_status(
    heartbeats: DataFrame,
    assignments: DataFrame,
    timeouts_s: Sequence[int],
    as_of: datetime | None = None,
) -> DataFrame:
    """Count tracked, online and offline devices per device type and timeout."""
    now = latest(_filter_keyed_heartbeats(heartbeats), "arrived_at", as_of)
    heartbeat_age_ms = epoch_millis(now) - epoch_millis(col("last_seen"))
    is_offline = col("silence_ms") > col("timeout_s").cast("bigint") * 1000
    return (
        last_seen(heartbeats)
        .join(assignments, "device_id", "left")
        .select("device_type", heartbeat_age_ms.alias("silence_ms"))
        .withColumn("timeout_s", explode(lit(list(timeouts_s))))
        .groupBy("device_type", "timeout_s")
        .agg(
            count("*").alias("tracked"),
            count_if(~is_offline).alias("online"),
            count_if(is_offline).alias("offline"),
        )
    )


def compute_fleet_history(
    heartbeats: DataFrame, warn_after: timedelta, fail_after: timedelta
) -> DataFrame:
    """Count healthy, warning and failed devices at the end of each hour that had a heartbeat.

    Each device is expanded only to the few hourly checks before its heartbeats expire. The failed
    count is derived by subtraction from all devices seen so far, so long-failed devices add no
    further rows.
    """
    hourly_heartbeats = (
        beats(heartbeats, col("arrived_at"))
        .groupBy(
            "device_id",
            (floor_to_multiple(col("at_ms"), _HOUR_MS) + _HOUR_MS).alias("hour_end"),
        )
        .agg(F.max("at_ms").alias("at_ms"))
    )
    expiry_ms = greatest("hour_end", col("at_ms") + to_millis(fail_after))
    heartbeat_age_ms = col("check_ms") - col("at_ms")
    status_counts = (
        hourly_heartbeats.withColumn(
            "check_ms", explode(sequence("hour_end", expiry_ms, lit(_HOUR_MS)))
        )
        .groupBy("check_ms", "device_id")
        .agg(F.max("at_ms").alias("at_ms"))
        .groupBy("check_ms")
        .agg(
            F.min(heartbeat_age_ms).alias("shortest"),
            count_if(heartbeat_age_ms <= to_millis(warn_after)).alias("healthy"),
            count_if(heartbeat_age_ms <= to_millis(fail_after)).alias("not_failed"),
        )
        .filter(col("shortest") <= _HOUR_MS)
    )
    new_device_counts = (
        hourly_heartbeats.groupBy("device_id")
        .agg(F.min("hour_end").alias("check_ms"))
        .groupBy("check_ms")
        .agg(count("*").alias("new"))
    )
    # This unpartitioned window is safe: it has one row per hour, regardless of fleet size.
    tracked_count = F.sum("new").over(Window.orderBy("check_ms"))
    return status_counts.join(new_device_counts, "check_ms", "left").select(
        from_millis(col("check_ms")).alias("checked_at"),
        tracked_count.alias("tracked"),
        "healthy",
        (col("not_failed") - col("healthy")).alias("warning"),
        (tracked_count - col("not_failed")).alias("failed"),
    )


def _filter_keyed_heartbeats(heartbeats: DataFrame) -> DataFrame:
    return heartbeats.filter(col("msg_key").isNotNull()).withColumnRenamed(
        "msg_key", "device_id"
    )
