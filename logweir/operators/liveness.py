"""Reconstruct device outages and recoveries from stored heartbeats."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_string,
    inline,
    lit,
    struct,
    when,
)

from logweir.functions.times import (
    epoch_micros,
    epoch_millis,
    floor_div,
    floor_to_multiple,
    format_long,
    from_millis,
    timestamp_literal,
    to_millis,
)
from logweir.operators.basics import union_all
from logweir.operators.ordered import group_ordered, previous_row
from logweir.sources.intermediate import materialize


@dataclass(frozen=True)
class LivenessRules:
    """Timeouts and statuses to report when a device stops sending heartbeats.

    Attributes:
        alarms: Maps each status to the timeout a heartbeat gap must exceed, shortest first.
        recovered: The status emitted by the first heartbeat after an alarm.
        check_every: If set, timeouts are checked only at multiples of this interval since the
            Unix epoch, so a gap that closes between two checks is not reported.
        announce_new: Whether a device's first heartbeat also emits ``recovered``.
    """

    alarms: Mapping[str, timedelta]
    recovered: str = "ONLINE"
    check_every: timedelta | None = None
    announce_new: bool = False

    def __post_init__(self) -> None:
        timeouts_ms = [to_millis(timeout) for timeout in self.alarms.values()]
        if (
            not timeouts_ms
            or timeouts_ms[0] < 1
            or timeouts_ms != sorted(set(timeouts_ms))
        ):
            raise ValueError("alarms need positive periods in ascending order")

    @property
    def tolerated(self) -> timedelta:
        """The longest heartbeat gap that can never trigger an alarm."""
        return min(self.alarms.values())

    def due_ms(self, last_ms: Column, status: str) -> Column:
        """Return the time the alarm fires if no heartbeat follows the one at ``last_ms``."""
        deadline = last_ms + to_millis(self.alarms[status])
        if not self.check_every:
            return deadline
        interval_ms = to_millis(self.check_every)
        return floor_to_multiple(deadline, interval_ms) + interval_ms


def build_offline_rules(
    timeout: timedelta, check_every: timedelta | None = None, announce_new: bool = False
) -> LivenessRules:
    """Build rules that report devices as ``OFFLINE`` or ``ONLINE``."""
    return LivenessRules({"OFFLINE": timeout}, "ONLINE", check_every, announce_new)


def build_escalation_rules(
    warn_after: timedelta = timedelta(hours=2),
    fail_after: timedelta = timedelta(hours=3),
) -> LivenessRules:
    """Build rules for hourly heartbeats: ``WARNING``, then ``FAILURE``, then ``BACK_ONLINE``."""
    return LivenessRules({"WARNING": warn_after, "FAILURE": fail_after}, "BACK_ONLINE")


def beats(heartbeats: DataFrame, timestamp: Column) -> DataFrame:
    """Select ``device_id`` and ``at_ms`` from keyed heartbeats, using the given timestamp."""
    keyed = heartbeats.filter(col("msg_key").isNotNull())
    return keyed.select(
        col("msg_key").alias("device_id"), epoch_millis(timestamp).alias("at_ms")
    )


def bucket_heartbeats(heartbeats: DataFrame, rules: LivenessRules) -> DataFrame:
    """Aggregate `beats` output to ``first_ms`` and ``last_ms`` per device and time bucket.

    Gaps within a bucket are too short to trigger an alarm, so only its first and last heartbeats
    matter. This reduces the data before the shuffle, especially for high-frequency devices.
    """
    return (
        heartbeats.groupBy(
            "device_id", floor_to_multiple(col("at_ms"), to_millis(rules.tolerated))
        )
        .agg(F.min("at_ms").alias("first_ms"), F.max("at_ms").alias("last_ms"))
        .select("device_id", "first_ms", "last_ms")
        .filter(col("first_ms").isNotNull())
    )


def compute_status_transitions(
    heartbeats: DataFrame, rules: LivenessRules, as_of: datetime | None = None
) -> DataFrame:
    """Return status changes as ``device_id, event_at, status, last_seen`` from `beats` output.

    Gaps are evaluated up to ``as_of``, which defaults to the latest heartbeat of any device.
    """
    buckets = materialize(bucket_heartbeats(heartbeats, rules))
    closed_gaps = (
        group_ordered(buckets, ["device_id"], ["first_ms"])
        .add(before=previous_row("last_ms"))
        .rows()
        .select("device_id", "before.last_ms", col("first_ms").alias("next_ms"))
    )
    open_gaps = buckets.groupBy("device_id").agg(F.max("last_ms").alias("last_ms"))
    now_ms = (
        epoch_millis(timestamp_literal(as_of))
        if as_of
        else buckets.select(F.max("last_ms")).scalar()
    )
    gaps = union_all(closed_gaps, open_gaps).withColumn(
        "until_ms", coalesce("next_ms", now_ms)
    )
    events = build_gap_events(gaps, rules)
    return (
        events.filter(col("event_at") <= timestamp_literal(as_of)) if as_of else events
    )


def build_gap_events(
    gaps: DataFrame, rules: LivenessRules, num_reported: Column | None = None
) -> DataFrame:
    """Build alarm and recovery events for heartbeat gaps from ``last_ms`` to ``until_ms``.

    ``last_ms`` is null before a device's first heartbeat, and ``next_ms`` is the heartbeat that
    closed the gap, if any. ``num_reported`` counts the alarms already emitted for the gap.
    """
    gap_start = col("last_ms")
    gap_end = col("until_ms")
    num_reported = lit(0) if num_reported is None else num_reported
    deadlines = {status: rules.due_ms(gap_start, status) for status in rules.alarms}
    event_times = {
        status: when(
            (deadlines[status] < gap_end) & (num_reported <= level), deadlines[status]
        )
        for level, status in enumerate(rules.alarms)
    }
    emit_recovery = coalesce(
        next(iter(deadlines.values())) < gap_end, lit(rules.announce_new)
    )
    event_times[rules.recovered] = when(emit_recovery, col("next_ms"))
    candidates = array(
        *(
            struct(lit(name).alias("status"), ts.alias("at_ms"))
            for name, ts in event_times.items()
        )
    )
    return (
        gaps.select("device_id", "last_ms", inline(candidates))
        .filter(col("at_ms").isNotNull())
        .select(
            "device_id",
            from_millis(col("at_ms")).alias("event_at"),
            "status",
            from_millis(gap_start).alias("last_seen"),
        )
    )


def dated_message() -> Column:
    """Format an ``OFFLINE`` or ``ONLINE`` event as a message with the heartbeat timestamp."""
    offline = format_string(
        "%s offline since %s", "device_id", format_long(col("last_seen"))
    )
    online = format_string(
        "%s was online @ %s", "device_id", format_long(col("event_at"))
    )
    return when(col("status") == "OFFLINE", offline).otherwise(online)


def elapsed_message() -> Column:
    """Format an ``OFFLINE`` or ``ONLINE`` event as a message, with the gap duration if offline."""
    elapsed_micros = epoch_micros(col("event_at")) - epoch_micros(col("last_seen"))
    seconds = floor_div(elapsed_micros, 1_000_000)
    offline = format_string(
        "%s is OFFLINE (last heartbeat %ds ago)", "device_id", seconds
    )
    online = format_string("%s is back ONLINE", "device_id")
    return when(col("status") == "OFFLINE", offline).otherwise(online)
