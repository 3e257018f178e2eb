"""Detect missing heartbeats in a stream, entirely within the JVM.

A device's state is its last heartbeat and its status. Each batch is pre-aggregated into time
buckets before the shuffle and continues every device's history from that state, using the same
rules as `liveness.compute_status_transitions`. State is stored in a table to which each batch
appends the rows it changed.
"""

from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, get, greatest, lit, when

from logweir.functions.times import to_millis
from logweir.operators import liveness
from logweir.operators.basics import union_all
from logweir.operators.liveness import LivenessRules
from logweir.operators.ordered import group_ordered, running_max
from logweir.sources.incremental import BatchTable, KeyedTable
from logweir.sources.intermediate import materialize_if_needed

_STATE_SCHEMA = "device_id string, last_ms bigint, status string"
_STATUS_CHANGE_SCHEMA = (
    "device_id string, event_at timestamp_ntz, status string, last_seen timestamp_ntz"
)


@dataclass(frozen=True)
class Clock:
    """Time semantics for a liveness monitor.

    By default, time is ``arrived_at`` and advances only with the input. This is replayable, but
    no alarm is raised if all devices stop sending heartbeats at once.

    Attributes:
        wall_clock: Use processing time: a heartbeat counts when it is read, and alarms need no
            further input. No alarm is raised until the initial backlog has been read.
        lateness: How long to delay alarms to allow for late heartbeats.
    """

    wall_clock: bool = False
    lateness: timedelta = timedelta(0)

    def decided_ms(self, latest_ms: int | None) -> int | None:
        """Return the watermark up to which alarms are raised once the clock reaches ``latest_ms``."""
        return None if latest_ms is None else latest_ms - to_millis(self.lateness)


def device_states_table(spark: SparkSession, checkpoint: str) -> KeyedTable:
    """Return the state table holding each device's ``last_ms`` and ``status``."""
    return KeyedTable(
        spark,
        f"{checkpoint}/devices",
        _STATE_SCHEMA,
        keys=["device_id"],
        snapshot_every=8,
    )


def status_changes_table(spark: SparkSession, checkpoint: str) -> BatchTable:
    """Return the table of all device status changes and their timestamps."""
    return BatchTable(spark, f"{checkpoint}/statuses", _STATUS_CHANGE_SCHEMA)


def advance_states(
    states_df: DataFrame,
    buckets_df: DataFrame,
    rules: LivenessRules,
    now_ms: int | None,
    wall_clock: bool,
) -> tuple[DataFrame, DataFrame]:
    """Advance device states using new `liveness.bucket_heartbeats` output and the current time.

    Returns the status changes (see `status_changes_table`) and the updated states.

    A late heartbeat is always accepted unless its device already has a newer one. Alarms cannot be
    retracted, so a heartbeat that should have prevented an alarm clears it just after it fired.
    """
    statuses = lit([rules.recovered, *rules.alarms])
    # A device's level is the number of alarms raised during its current heartbeat gap.
    level = (
        (array_position(statuses, col("status")) - 1).cast("int").alias("known_level")
    )
    saved_df = states_df.select(
        "device_id", "last_ms", col("last_ms").alias("known_ms"), level
    )
    timeline_df = union_all(saved_df, buckets_df.withColumn("known_level", lit(0)))

    ended_df = _find_ended_silences(timeline_df, rules)
    if wall_clock:
        # The interval between two batches is not an outage if both have a heartbeat from the device.
        ended_df = ended_df.filter((col("reported") > 0) | col("last_ms").isNull())
    ongoing_df = materialize_if_needed(
        _find_ongoing_silences(timeline_df, rules, now_ms)
    )
    gaps_df = union_all(ended_df, ongoing_df)
    event_rules = replace(rules, announce_new=True)
    changes_df = liveness.build_gap_events(gaps_df, event_rules, col("reported"))
    return changes_df, ongoing_df.select(
        "device_id", "last_ms", get(statuses, "level").alias("status")
    )


def _find_ended_silences(timeline_df: DataFrame, rules: LivenessRules) -> DataFrame:
    """Return the gap before each bucket with a heartbeat newer than its device's saved state."""
    state_columns = {
        name: running_max(col(name)) for name in ("known_ms", "known_level")
    }
    previous_ms = running_max(col("last_ms"), inclusive=False)
    is_first = col("before").eqNullSafe(col("known_ms"))
    earliest_recovery_ms = _alarm_due_ms(rules, "known_ms", "known_level") + 1
    return (
        group_ordered(timeline_df, ["device_id"], ["first_ms"])
        .add(before=previous_ms, **state_columns)
        .rows()
        .filter(col("known_ms").isNull() | (col("last_ms") > col("known_ms")))
        .select(
            "device_id",
            greatest("before", when(~is_first, earliest_recovery_ms)).alias("last_ms"),
            greatest("first_ms", earliest_recovery_ms).alias("until_ms"),
            greatest("first_ms", earliest_recovery_ms).alias("next_ms"),
            when(is_first, col("known_level")).otherwise(0).alias("reported"),
        )
    )


def _find_ongoing_silences(
    timeline_df: DataFrame, rules: LivenessRules, now_ms: int | None
) -> DataFrame:
    """Return the open gap up to ``now_ms`` for each device with a new heartbeat or a new alarm due."""
    known_level = col("known_level")
    last_ms = col("last_ms")
    earliest_recovery_ms = _alarm_due_ms(rules, "known_ms", "known_level") + 1
    now = lit(now_ms).cast("bigint")
    num_alarms_due = sum(
        (rules.due_ms(last_ms, alarm) < now).cast("int") for alarm in rules.alarms
    )
    return (
        timeline_df.groupBy("device_id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("last_ms", "known_ms", "known_level")
            )
        )
        .withColumn("heard", ~last_ms.eqNullSafe(col("known_ms")))
        .withColumn(
            "last_ms", greatest(last_ms, when(col("heard"), earliest_recovery_ms))
        )
        .withColumn("reported", when(col("heard"), 0).otherwise(known_level))
        .withColumn("level", greatest("reported", num_alarms_due))
        .filter(col("heard") | (col("level") > known_level))
        .select("device_id", "last_ms", "reported", "level", now.alias("until_ms"))
    )


def _alarm_due_ms(rules: LivenessRules, last_ms_col: str, level_col: str) -> Column:
    """Return the due time of the alarm at the level in ``level_col``, or null if there is none."""
    due_times = array(
        *(rules.due_ms(col(last_ms_col), alarm) for alarm in rules.alarms)
    )
    return get(due_times, col(level_col) - 1)
