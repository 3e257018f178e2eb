"""Compute partition offset ranges and consumer group offsets.

A committed offset (see `bookmarks`) is the ``next_offset`` that a group will read from a
partition. It is null if the group has no position in that partition.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from logweir.functions.times import timestamp_literal
from logweir.operators.basics import last_per_group, union_all
from logweir.operators.joins import skew_safe_join
from logweir.operators.records import PARTITION_COLUMNS, data_records
from logweir.sources.intermediate import materialize_if_needed

GROUP_PARTITION_KEY = ("group_id", *PARTITION_COLUMNS)


def offset_range_aggs() -> tuple[Column, Column]:
    """Return aggregate expressions for a partition's start offset and exclusive end offset."""
    return F.min("log_offset").alias("start_offset"), (F.max("log_offset") + 1).alias(
        "end_offset"
    )


def get_partition_bounds(log: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate each partition with `offset_range_aggs` and any ``extra_aggs``."""
    return log.groupBy(*PARTITION_COLUMNS).agg(*offset_range_aggs(), *extra_aggs)


def get_end_offsets(log: DataFrame, previous_end_offsets: DataFrame) -> DataFrame:
    """Return each partition's ``end_offset`` from new log rows and the previous end offsets."""
    combined = union_all(previous_end_offsets, get_partition_bounds(log))
    return combined.groupBy(*PARTITION_COLUMNS).agg(
        F.max("end_offset").alias("end_offset")
    )


def get_appended_records(records: DataFrame, end_offsets: DataFrame) -> DataFrame:
    """Return each partition's records at or after its ``end_offset``, or all if it has none."""
    end_offsets = end_offsets.select(*PARTITION_COLUMNS, "end_offset")
    joined = skew_safe_join(
        records, end_offsets, PARTITION_COLUMNS, spread_by="log_offset", how="left"
    )
    is_new = col("end_offset").isNull() | (col("log_offset") >= col("end_offset"))
    return joined.filter(is_new).select(*records.columns)


def summarize_partitions(log: DataFrame) -> DataFrame:
    """Return `get_partition_bounds` with data record and marker counts."""
    return get_partition_bounds(
        log,
        count_if(col("marker").isNull()).alias("data_records"),
        count("marker").alias("markers"),
    )


def bookmarks(commits: DataFrame) -> DataFrame:
    """Return the latest committed offset per group and partition, even if it moved backwards."""
    latest = last_per_group(
        commits, GROUP_PARTITION_KEY, ["committed_at", "next_offset"]
    )
    return latest.select(*GROUP_PARTITION_KEY, "next_offset")


def unread(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return each record once for every group in ``offsets`` that has not yet consumed it."""
    is_unread = col("next_offset").isNull() | (col("log_offset") >= col("next_offset"))
    return skew_safe_join(
        records, offsets, PARTITION_COLUMNS, spread_by="log_offset"
    ).filter(is_unread)


def get_unconsumed_records(
    log: DataFrame, commits: DataFrame, reset: str = "earliest"
) -> DataFrame:
    """Return each group's unconsumed records in all partitions of the topics it has commits for.

    ``reset`` sets where a partition with no committed offset starts: ``earliest`` or ``latest``.
    """
    if reset not in ("earliest", "latest"):
        raise ValueError(f"reset must be 'earliest' or 'latest', not {reset!r}")
    offsets = bookmarks(commits)
    if reset == "latest":
        offsets = offsets.filter(col("next_offset").isNotNull())
    else:
        subscriptions = commits.select("group_id", "topic").distinct()
        assignments = (
            log.select(*PARTITION_COLUMNS).distinct().join(subscriptions, "topic")
        )
        offsets = assignments.join(offsets, list(GROUP_PARTITION_KEY), "left")
    return unread(data_records(log), materialize_if_needed(offsets))


@dataclass(frozen=True)
class OffsetReset:
    """An offset reset strategy: seek to the target ``to``, then move by ``shift`` offsets.

    The target is ``current``, ``earliest``, ``latest``, an offset or a timestamp.
    """

    to: str | int | datetime = "current"
    shift: int = 0

    def __post_init__(self) -> None:
        if isinstance(self.to, str) and self.to not in (
            "current",
            "earliest",
            "latest",
        ):
            raise ValueError(f"cannot reset to {self.to!r}")

    def place(self) -> Column:
        """Return the target offset as a per-partition aggregate, or null for ``current``."""
        end = F.max("log_offset") + 1
        if isinstance(self.to, datetime):
            candidate = when(
                col("created_at") >= timestamp_literal(self.to), col("log_offset")
            )
            return coalesce(F.min(candidate), end)
        if isinstance(self.to, int):
            return lit(self.to)
        return {"current": lit(None), "earliest": F.min("log_offset"), "latest": end}[
            self.to
        ]


def reset_offsets(
    log: DataFrame, commits: DataFrame, modes: Mapping[str, OffsetReset]
) -> DataFrame:
    """Compute each group's new offsets under each reset mode, clamped to the partition bounds."""
    options = array(
        *(
            struct(
                lit(name).alias("reset_mode"),
                reset.place().cast("bigint").alias("place"),
                lit(reset.shift).cast("bigint").alias("shift"),
            )
            for name, reset in modes.items()
        )
    )
    target = coalesce("place", "next_offset", "start_offset").cast("decimal(20)") + col(
        "shift"
    )
    clamped_offset = least(greatest(target, "start_offset"), "end_offset").cast(
        "bigint"
    )
    return (
        bookmarks(commits)
        .join(
            get_partition_bounds(log, options.alias("options")), list(PARTITION_COLUMNS)
        )
        .select("*", inline("options"))
        .select(
            *GROUP_PARTITION_KEY,
            "reset_mode",
            col("next_offset").alias("old_offset"),
            clamped_offset.alias("new_offset"),
        )
    )
