"""Track which patient had each device over time, based on install and uninstall events."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    greatest,
    lit,
    struct,
    when,
)

from logweir.functions.times import epoch_millis, interval_literal
from logweir.operators.basics import last_per_group, latest, union_all
from logweir.operators.fleet import last_seen
from logweir.operators.joins import skew_safe_join
from logweir.operators.ordered import (
    group_ordered,
    last_non_null,
    running_max,
    running_sum,
)
from logweir.sources.intermediate import materialize_if_needed

_EVENT_ORDER = ("happened_at", "record_id")


def technician_worklist(
    heartbeats: DataFrame,
    installs: DataFrame,
    warn_after: timedelta,
    fail_after: timedelta,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return installed devices with no heartbeat or install within the last ``warn_after``."""
    now = latest(heartbeats, "arrived_at", as_of)
    past_events = moves(installs).filter(col("happened_at") <= now)
    in_service = last_per_group(past_events, ["device_id"], _EVENT_ORDER).filter(
        _is_install()
    )
    idle_time = now - col("silent_since")
    return (
        in_service.join(last_seen(heartbeats), "device_id", "left")
        .withColumn("silent_since", greatest("last_seen", "happened_at"))
        .filter(idle_time > interval_literal(warn_after))
        .select(
            "device_id",
            "patient_id",
            "last_seen",
            "silent_since",
            when(idle_time > interval_literal(fail_after), "FAILURE")
            .otherwise("WARNING")
            .alias("status"),
        )
    )


def compute_service_periods(
    installs: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return ``start_ms`` and ``end_ms`` for each period a device was installed with a patient.

    Repeated installs and uninstalls are ignored. Open periods end at ``as_of``, which defaults
    to the latest event time.
    """
    now = latest(installs, "happened_at", as_of)
    patient_events = moves(installs).filter(col("patient_id").isNotNull())
    if as_of:
        patient_events = patient_events.filter(col("happened_at") <= now)
    event_time = col("happened_at")
    return (
        group_ordered(patient_events, ["patient_id", "device_id"], _EVENT_ORDER)
        .add(removals=running_sum(~_is_install(), inclusive=False))
        .rows()
        .groupBy("patient_id", "device_id", "removals")
        .agg(
            F.min(when(_is_install(), event_time)).alias("start"),
            F.min(when(~_is_install(), event_time)).alias("end"),
        )
        .filter(col("start").isNotNull())
        .select(
            "patient_id",
            "device_id",
            epoch_millis(col("start")).alias("start_ms"),
            epoch_millis(coalesce("end", now)).alias("end_ms"),
        )
    )


def monitored_time(installs: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return each patient's time with at least one device, total device time and device count."""
    periods = materialize_if_needed(compute_service_periods(installs, as_of))
    start, end = col("start_ms"), col("end_ms")
    non_overlapping_ms = greatest(end - greatest(start, "covered_to"), lit(0))
    return (
        group_ordered(periods, ["patient_id"], ["start_ms", "end_ms", "device_id"])
        .add(covered_to=running_max(end, inclusive=False))
        .rows()
        .groupBy("patient_id")
        .agg(
            F.sum(non_overlapping_ms).alias("monitored_ms"),
            F.sum(end - start).alias("device_ms"),
            count_distinct("device_id").alias("devices"),
        )
    )


def with_patient_as_of(
    readings: DataFrame, installs: DataFrame, timestamp: Column
) -> DataFrame:
    """Add the ``patient_id`` who had each reading's device at ``timestamp``, or null if none.

    This as-of join unions readings and install/uninstall events into one timeline per device.
    """
    patient = struct(when(_is_install(), col("patient_id")).alias("patient_id"))
    events = moves(installs).select(
        "record_id",
        "device_id",
        col("happened_at").alias("_at"),
        patient.alias("_move"),
    )
    timeline = union_all(events, readings.withColumn("_at", timestamp))
    is_reading = col("_move").isNull()
    return (
        group_ordered(timeline, ["device_id"], ["_at", is_reading, "record_id"])
        .add(_last_move=last_non_null(col("_move")))
        .rows()
        .filter(is_reading)
        .select(*readings.columns, "_last_move.patient_id")
    )


def misrouted_readings(
    observations: DataFrame, installs: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return readings where the patient who had the device differs from its assigned patient."""
    readings = with_patient_as_of(
        observations.select("record_id", "device_id", "observed_at"),
        installs,
        col("observed_at"),
    ).withColumnRenamed("patient_id", "installed_patient")
    assigned = assignments.select(
        "device_id", col("patient_id").alias("assigned_patient")
    )
    return (
        skew_safe_join(
            readings, assigned, ["device_id"], spread_by="record_id", how="left"
        )
        .filter(~col("installed_patient").eqNullSafe(col("assigned_patient")))
        .select(*readings.columns, "assigned_patient")
    )


def moves(installs: DataFrame) -> DataFrame:
    """Return install and uninstall events with a non-null ``device_id``."""
    is_install_or_uninstall = col("event_type").isin("installed", "uninstalled")
    return installs.filter(is_install_or_uninstall & col("device_id").isNotNull())


def _is_install() -> Column:
    return col("event_type") == "installed"
