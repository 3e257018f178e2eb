"""Consumer group metrics: member load, fetch latency and stalled polls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    when,
)

from logweir.functions.times import epoch_micros
from logweir.operators.joins import skew_safe_join
from logweir.operators.offsets import GROUP_PARTITION_KEY
from logweir.operators.ordered import group_ordered, previous_row
from logweir.operators.records import PARTITION_COLUMNS
from logweir.sources.intermediate import materialize_if_needed

# Time allowed to process one poll when the consumer has no max_poll_interval_ms setting.
DEFAULT_DEADLINE_MS = 5000

_MEMBER_KEY = ("group_id", "consumer_id")
_POLL_KEY = (*_MEMBER_KEY, "received_at")


def compute_consumer_load(deliveries: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the partition count, record count and processing time per consumer.

    Includes idle consumers and consumers missing from ``members``.
    """
    load = deliveries.groupBy(*_MEMBER_KEY).agg(
        count_distinct(*PARTITION_COLUMNS).alias("partition_count"),
        count("*").alias("records"),
        F.sum("process_ms").alias("work_ms"),
    )
    listed_members = members.select(*_MEMBER_KEY, lit(True).alias("listed"))
    return load.join(listed_members, list(_MEMBER_KEY), "full").fillna(0).fillna(False)


def compute_fetch_delays(deliveries: DataFrame, members: DataFrame) -> DataFrame:
    """Compute each fetch's record count and wait times, joined with the fetch settings."""
    wait_ms = (
        epoch_micros(col("received_at")) - epoch_micros(col("created_at"))
    ) / 1000
    fetches = deliveries.groupBy("consumer_id", "received_at").agg(
        count("*").alias("records"),
        avg(wait_ms).alias("mean_wait_ms"),
        F.max(wait_ms).alias("max_wait_ms"),
    )
    settings = members.select("consumer_id", "fetch_min_bytes", "fetch_max_wait_ms")
    return skew_safe_join(
        fetches, settings, ["consumer_id"], spread_by="received_at", how="left"
    )


def find_stalled_polls(
    deliveries: DataFrame,
    members: DataFrame,
    default_deadline_ms: int = DEFAULT_DEADLINE_MS,
) -> DataFrame:
    """Find polls, per partition, that missed their deadline or repeated the previous start offset.

    A consumer that misses the deadline is evicted before it commits, so its records are
    redelivered.
    """
    partition_polls = materialize_if_needed(
        deliveries.groupBy(*_POLL_KEY, *PARTITION_COLUMNS).agg(
            F.min("log_offset").alias("first_offset"),
            count("*").alias("records"),
            coalesce(F.sum("process_ms"), lit(0)).alias("piece_ms"),
        )
    )
    polls = partition_polls.groupBy(*_POLL_KEY).agg(F.sum("piece_ms").alias("work_ms"))
    deadlines = members.select("consumer_id", "max_poll_interval_ms")
    polls = skew_safe_join(
        polls, deadlines, ["consumer_id"], spread_by="received_at", how="left"
    )
    deadline = coalesce("max_poll_interval_ms", lit(default_deadline_ms))
    # A poll has at most one row per partition, so the join on polls has no hot key.
    return (
        group_ordered(
            partition_polls, GROUP_PARTITION_KEY, ["received_at", "consumer_id"]
        )
        .add(before=previous_row("first_offset"))
        .rows()
        .join(polls, list(_POLL_KEY))
        .select(
            *_POLL_KEY,
            *PARTITION_COLUMNS,
            "first_offset",
            "records",
            "work_ms",
            (col("work_ms") > deadline).alias("overran"),
            col("first_offset")
            .eqNullSafe(col("before.first_offset"))
            .alias("repeated"),
        )
        .filter(col("overran") | col("repeated"))
    )


def recommend_poll_settings(
    deliveries: DataFrame,
    members: DataFrame,
    default_deadline_ms: int = DEFAULT_DEADLINE_MS,
) -> DataFrame:
    """Recommend settings that prevent poll timeouts, per group and poll configuration.

    Either fetch at most ``safe_poll_records``, or raise the deadline to ``safe_deadline_ms``.
    Both assume a worst-case poll in which every record is as slow as the slowest one observed.
    If ``safe_poll_records`` is zero, only faster processing can meet the current deadline.
    """
    settings = members.select("consumer_id", "max_poll_records", "max_poll_interval_ms")
    deadline = coalesce("max_poll_interval_ms", lit(default_deadline_ms))
    polls = deliveries.groupBy(*_POLL_KEY).agg(
        F.sum("process_ms").alias("work_ms"), F.max("process_ms").alias("slowest_ms")
    )
    max_process_ms = when(col("slowest_ms") > 0, col("slowest_ms").cast("bigint"))
    return (
        skew_safe_join(
            polls, settings, ["consumer_id"], spread_by="received_at", how="left"
        )
        .groupBy("group_id", "max_poll_records", deadline.alias("deadline_ms"))
        .agg(
            count("*").alias("polls"),
            count_if(col("work_ms") > deadline).alias("overruns"),
            F.max("slowest_ms").alias("slowest_ms"),
        )
        .withColumn("safe_poll_records", floor(col("deadline_ms") / max_process_ms))
        .withColumn("safe_deadline_ms", col("max_poll_records") * max_process_ms)
    )
