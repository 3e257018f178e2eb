"""Apply retention policies and measure the resulting data loss for lagging consumer groups."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from logweir.functions.times import interval_literal
from logweir.operators.basics import latest
from logweir.operators.offsets import GROUP_PARTITION_KEY, bookmarks, unread
from logweir.operators.ordered import group_ordered, running_sum
from logweir.operators.records import PARTITION_COLUMNS, data_records, record_bytes
from logweir.sources.intermediate import materialize_if_needed


def mean_partition_bytes(log: DataFrame) -> int:
    """Return the mean partition size in key and value bytes, rounded down."""
    sizes = log.groupBy(*PARTITION_COLUMNS).agg(F.sum(record_bytes()).alias("size"))
    total_bytes, num_partitions = sizes.select(F.sum("size"), count("*")).first()
    return total_bytes // num_partitions if num_partitions else 0


def retain(
    log: DataFrame, max_age: timedelta, max_bytes: int, as_of: datetime | None = None
) -> DataFrame:
    """Keep rows no older than ``max_age`` and within the last ``max_bytes`` of their partition."""
    within_max_age = col("created_at") >= latest(
        log, "created_at", as_of
    ) - interval_literal(max_age)
    # Expired rows still count towards the size, but their payload is nulled to avoid shuffling it.
    payload_columns = {
        name: when(within_max_age, col(name)) for name in ("msg_key", "msg_value")
    }
    with_sizes = log.withColumns({"size_bytes": record_bytes(), **payload_columns})
    by_offset_desc = group_ordered(with_sizes, PARTITION_COLUMNS, [-col("log_offset")])
    with_cumulative_bytes = by_offset_desc.add(
        bytes_to_end=running_sum(col("size_bytes"))
    ).rows()
    return with_cumulative_bytes.filter(
        within_max_age & (col("bytes_to_end") <= max_bytes)
    )


def retention_loss(
    log: DataFrame,
    commits: DataFrame,
    max_age: timedelta,
    as_of: datetime | None = None,
) -> DataFrame:
    """Count unread records per consumer group and partition, and how many exceed ``max_age``."""
    committed_offsets = materialize_if_needed(bookmarks(commits))
    is_expired = col("created_at") < latest(
        log, "created_at", as_of
    ) - interval_literal(max_age)
    backlog = (
        unread(data_records(log).withColumn("expired", is_expired), committed_offsets)
        .groupBy(*GROUP_PARTITION_KEY)
        .agg(
            count("*").alias("unread"),
            count_if("expired").alias("expiring"),
            F.min("created_at").alias("oldest_unread_at"),
        )
    )
    report = committed_offsets.select(*GROUP_PARTITION_KEY).join(
        backlog, list(GROUP_PARTITION_KEY), "left"
    )
    return report.fillna(0, ["unread", "expiring"])
