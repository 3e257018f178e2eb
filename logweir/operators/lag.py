"""Compute current and historical consumer group lag, measured in offsets rather than records."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when

from logweir.functions.times import interval_literal
from logweir.operators.basics import latest, union_all
from logweir.operators.joins import skew_safe_join
from logweir.operators.offsets import (
    GROUP_PARTITION_KEY,
    bookmarks,
    get_partition_bounds,
)
from logweir.operators.ordered import (
    group_ordered,
    last_non_null,
    previous_row,
    running_max,
)
from logweir.operators.records import PARTITION_COLUMNS, RECORD_ID_COLUMNS
from logweir.sources.intermediate import materialize_if_needed


def consumer_lag(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Return current lag per group and partition, or the full backlog if the offset is null."""
    return compute_lag_from_offsets(bookmarks(commits), get_partition_bounds(log))


def compute_lag_from_offsets(
    committed_offsets: DataFrame, bounds: DataFrame
) -> DataFrame:
    """Compute `consumer_lag` from precomputed `bookmarks` and `get_partition_bounds` results."""
    effective_offset = coalesce("next_offset", "start_offset")
    return committed_offsets.join(bounds, list(PARTITION_COLUMNS), "left").select(
        *GROUP_PARTITION_KEY,
        col("next_offset").alias("current_offset"),
        "end_offset",
        (col("end_offset") - effective_offset).alias("offset_lag"),
    )


def estimate_catch_up_times(
    log: DataFrame,
    commits: DataFrame,
    lookback: timedelta,
    as_of: datetime | None = None,
) -> DataFrame:
    """Estimate each group's time to catch up by extrapolating its recent lag trend.

    ``trend`` compares the lag at ``as_of`` with the lag ``lookback`` earlier. A group with no
    committed offset lags by the full backlog. ``catch_up_s`` is null if a nonzero lag is not
    decreasing. ``as_of`` defaults to the time of the latest record or commit.
    """
    now = greatest(
        latest(log, "created_at", as_of), latest(commits, "committed_at", as_of)
    )
    cutoffs = {"earlier_lag": now - interval_literal(lookback), "offset_lag": now}
    end_offset_aggs, commit_aggs, lags = [], [], {}
    for name, cutoff in cutoffs.items():
        end_offset = when(col("created_at") <= cutoff, col("log_offset") + 1)
        commit = when(
            col("committed_at") <= cutoff, struct("committed_at", "next_offset")
        )
        end_offset_aggs.append(F.max(end_offset).alias(f"{name}_end"))
        commit_aggs.append(F.max(commit)["next_offset"].alias(f"{name}_position"))
        raw_lag = col(f"{name}_end") - coalesce(f"{name}_position", "start_offset")
        lags[name] = greatest(raw_lag, lit(0))

    lag = col("offset_lag")
    lag_decrease = col("earlier_lag") - col("offset_lag")
    trend = (
        when(lag == 0, "caught_up")
        .when(lag_decrease > 0, "catching_up")
        .when(lag_decrease == 0, "steady")
        .otherwise("falling_behind")
    )
    seconds = when(lag == 0, 0.0).when(
        lag_decrease > 0, lag / lag_decrease * lookback.total_seconds()
    )
    return (
        commits.groupBy(*GROUP_PARTITION_KEY)
        .agg(*commit_aggs)
        .join(get_partition_bounds(log, *end_offset_aggs), list(PARTITION_COLUMNS))
        .withColumns(lags)
        .select(
            *GROUP_PARTITION_KEY,
            *lags,
            trend.alias("trend"),
            seconds.alias("catch_up_s"),
        )
    )


def lag_history(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the lag at each commit, relative to the partition's end offset at that time.

    Commits and log rows are unioned into one timeline per partition, where a running maximum
    gives the end offset. Each partition is shuffled once regardless of how many groups consume
    it, and partitions with no consumers are skipped.
    """
    samples = materialize_if_needed(
        commits.filter(col("next_offset").isNotNull())
        .groupBy(*GROUP_PARTITION_KEY, col("committed_at").alias("time"))
        .agg(F.max("next_offset").alias("current_offset"))
    )
    partitions = samples.select(*PARTITION_COLUMNS).distinct()
    records = skew_safe_join(
        log, partitions, PARTITION_COLUMNS, spread_by="log_offset", how="left_semi"
    )
    timeline = union_all(
        samples, records.select(*RECORD_ID_COLUMNS, col("created_at").alias("time"))
    )
    # Log rows have a null group_id, so they sort before commits with the same timestamp.
    with_end_offsets = (
        group_ordered(timeline, PARTITION_COLUMNS, ["time", "group_id", "log_offset"])
        .add(end_offset=running_max(col("log_offset") + 1))
        .rows()
    )
    return with_end_offsets.filter(
        col("group_id").isNotNull() & col("end_offset").isNotNull()
    ).select(
        *GROUP_PARTITION_KEY,
        col("time").alias("committed_at"),
        "current_offset",
        "end_offset",
        greatest(col("end_offset") - col("current_offset"), lit(0)).alias("offset_lag"),
    )


def find_lag_alerts(
    history: DataFrame, max_lag: int, min_duration: timedelta
) -> DataFrame:
    """Return `lag_history` samples above ``max_lag`` or after a sustained increase.

    An increase is sustained if the lag has been strictly increasing for at least ``min_duration``.
    """
    is_rising = coalesce(col("offset_lag") > col("before.offset_lag"), lit(False))
    samples = (
        group_ordered(history, GROUP_PARTITION_KEY, ["committed_at"])
        .add(before=previous_row("offset_lag"))
        .add(last_calm=last_non_null(when(~is_rising, col("committed_at"))))
        .rows()
    )
    is_sustained = is_rising & (
        col("committed_at") - col("last_calm") >= interval_literal(min_duration)
    )
    return samples.select(
        *GROUP_PARTITION_KEY,
        "committed_at",
        "offset_lag",
        when(is_rising, col("last_calm")).alias("rising_since"),
        (col("offset_lag") > max_lag).alias("over_limit"),
        is_sustained.alias("rising_long"),
    ).filter(col("over_limit") | col("rising_long"))
