"""Streaming patient monitoring. Messages that cannot be processed go to a dead-letter topic.

``device_assignments`` is reloaded for each batch, so new assignments take effect immediately.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from logweir.functions.times import interval_literal, truncate_time
from logweir.operators import observations, patterns, vitals
from logweir.operators.basics import union_all
from logweir.operators.observations import CARE_TEAM_COLUMNS, MEASURES
from logweir.operators.ordered import group_ordered, running_max
from logweir.operators.records import to_topic_records, dead_letter_topic, json_value
from logweir.operators.vitals import DEFAULT_PRESSURE_LIMITS, PressureLimits
from logweir.sources.incremental import BatchTable, KeyedTable
from logweir.sources.intermediate import materialize, materialize_if_needed
from logweir.sources.tables import Table
from logweir.streaming.sink import Sink

ALARM_TOPIC = "patient-alarm"
VITALS_TOPIC = "patient-vitals"
REJECTED_TOPIC = dead_letter_topic("device-event")

_ORDERING_FIELDS = "observed_at: timestamp_ntz, batch: bigint, arrived_at: timestamp_ntz, record_id: bigint"
_VITALS_STATE_SCHEMA = f"""
    patient_id bigint, weight_kg struct<{_ORDERING_FIELDS}, value: double>,
    pulse struct<{_ORDERING_FIELDS}, value: int>, systolic struct<{_ORDERING_FIELDS}, value: int>,
    diastolic struct<{_ORDERING_FIELDS}, value: int>"""
_PRESSURE_COLUMNS = ("systolic", "diastolic")
_HOURLY_SCHEMA = """
    patient_id bigint, hour_start timestamp_ntz, readings bigint,
    systolic_sum bigint, diastolic_sum bigint, high_readings bigint"""
_LATE_READING_SCHEMA = """
    patient_id bigint, record_id bigint, observed_at timestamp_ntz, arrived_at timestamp_ntz,
    systolic int, diastolic int"""
_ALERT_SCHEMA = """
    patient_id bigint, hospital_id bigint, nurse_id bigint, emerged_on date, pattern string,
    severity string, evidence string, evidence_value double"""
_ALERT_KEY = ["patient_id", "pattern", "emerged_on"]


def alarm_on_high_pressure(
    device_events: DataFrame,
    sink: Sink,
    limits: PressureLimits = DEFAULT_PRESSURE_LIMITS,
) -> StreamingQuery:
    """Publish an alarm for every reading above the limits, keyed by device."""
    is_valid = col("reason").isNull()
    alarm_payload = json_value(
        "record_id", "device_id", "observed_at", "systolic", "diastolic"
    )
    records = (
        observations.decode(device_events)
        .filter(~is_valid | limits.exceeded())
        .select(
            when(is_valid, ALARM_TOPIC).otherwise(REJECTED_TOPIC).alias("topic"),
            when(is_valid, col("device_id")).otherwise(col("msg_key")).alias("msg_key"),
            when(is_valid, alarm_payload)
            .otherwise(col("msg_value"))
            .alias("msg_value"),
            "record_id",
            "reason",
        )
    )
    return sink.append(records)


def monitor_patients(
    device_events: DataFrame,
    device_assignments: Table,
    sink: Sink,
    limits: PressureLimits = DEFAULT_PRESSURE_LIMITS,
    publish_alarms: bool = True,
    publish_vitals: bool = True,
) -> StreamingQuery:
    """Publish a patient's vitals whenever one changes, and an alarm when pressure turns high.

    Readings are processed in arrival order, but a late reading never overwrites a newer value.

    Any reading may produce output, so a per-patient state function would have to process all of a
    high-volume patient's readings in one task. Instead, each batch goes through `group_ordered`,
    seeded from a vitals state table in the checkpoint directory.
    """

    def process_batch(decoded: DataFrame, batch_no: int) -> None:
        state_path = f"{sink.checkpoint}/vitals"
        state_table = KeyedTable(
            decoded.sparkSession, state_path, _VITALS_STATE_SCHEMA, keys=["patient_id"]
        )
        batch = _assign_care_teams(decoded, device_assignments)
        readings = _with_measure_structs(batch.filter(col("reason").isNull()), batch_no)
        timeline = union_all(
            materialize_if_needed(state_table.read(before=batch_no, only=readings)),
            readings,
        )
        history = _build_vitals_history(timeline)
        records = [rejected(batch)]
        if publish_alarms:
            records.append(
                _to_patient_records(
                    vitals.find_threshold_crossings(history, limits), ALARM_TOPIC
                )
            )
        if publish_vitals:
            records.append(_to_patient_records(vitals.changes(history), VITALS_TOPIC))
        sink.store(union_all(*records), batch_no)
        latest_measures = (F.max(name).alias(name) for name in MEASURES)
        state_table.upsert(
            timeline.groupBy("patient_id").agg(*latest_measures), batch_no
        )

    return sink.for_each_batch(observations.decode(device_events), process_batch)


def summarise_pressure(
    device_events: DataFrame,
    device_assignments: Table,
    sink: Sink,
    limits: PressureLimits = DEFAULT_PRESSURE_LIMITS,
    max_delay: timedelta = timedelta(hours=2),
) -> StreamingQuery:
    """Maintain hourly blood pressure aggregates per patient, and store late readings separately.

    A reading is late if it arrived more than ``max_delay`` after it was observed. All other
    readings are aggregated by observation hour, regardless of arrival order.
    """

    def process_batch(decoded: DataFrame, batch_no: int) -> None:
        spark = decoded.sparkSession
        readings = _assign_care_teams(decoded, device_assignments).filter(
            col("reason").isNull()
        )
        is_late = col("arrived_at") - col("observed_at") > interval_literal(max_delay)
        late_readings = readings.filter(is_late).to(
            StructType.fromDDL(_LATE_READING_SCHEMA)
        )
        late_readings_table(spark, sink.output).append(late_readings, batch_no)
        increments = readings.filter(~is_late).select(
            "patient_id",
            truncate_time(col("observed_at"), timedelta(hours=1)).alias("hour_start"),
            lit(1).alias("readings"),
            col("systolic").alias("systolic_sum"),
            col("diastolic").alias("diastolic_sum"),
            limits.exceeded().cast("int").alias("high_readings"),
        )
        sum_exprs = [F.sum(name).alias(name) for name in increments.columns[2:]]
        _hourly_sums_table(spark, sink.output).accumulate(
            increments, batch_no, sum_exprs
        )

    return sink.for_each_batch(
        vitals.filter_pressure_readings(observations.decode(device_events)),
        process_batch,
    )


def read_hourly_pressure(spark: SparkSession, output: str) -> DataFrame:
    """Read the current hourly aggregates maintained by `summarise_pressure`."""
    mean_exprs = (
        try_divide(f"{name}_sum", "readings").alias(f"mean_{name}")
        for name in _PRESSURE_COLUMNS
    )
    hourly_sums = _hourly_sums_table(spark, output).read()
    return hourly_sums.select(
        "patient_id", "hour_start", "readings", *mean_exprs, "high_readings"
    )


def late_readings_table(spark: SparkSession, output: str) -> BatchTable:
    """Return the table of late readings that `summarise_pressure` excluded from its aggregates."""
    return BatchTable(spark, f"{output}/too_late", _LATE_READING_SCHEMA)


def watch_patterns(
    device_events: DataFrame,
    device_assignments: Table,
    sink: Sink,
    rules: Sequence[patterns.AlertPattern] = patterns.ALERT_PATTERNS,
    limits: PressureLimits = DEFAULT_PRESSURE_LIMITS,
) -> StreamingQuery:
    """Alert doctors as soon as a patient's readings to date match an alert pattern.

    Each batch updates the daily totals and re-evaluates the affected patients. An alert based on
    a partial day may be wrong, so later readings can correct or withdraw it. The active alerts
    therefore reflect all readings, regardless of batch boundaries.
    """

    def process_batch(decoded: DataFrame, batch_no: int) -> None:
        spark = decoded.sparkSession
        readings = _assign_care_teams(decoded, device_assignments).filter(
            col("reason").isNull()
        )
        batch_totals = patterns.compute_daily_totals(readings)
        affected_patients = readings.select("patient_id")
        schema = batch_totals.schema.toNullable().toDDL()
        totals_table = KeyedTable(
            spark, f"{sink.checkpoint}/days", schema, keys=["patient_id", "day"]
        )
        totals_table.accumulate(
            batch_totals, batch_no, list(map(expr, patterns.TOTALS_MERGE_EXPRS))
        )

        history = patterns.compute_daily_summaries(
            totals_table.read(before=batch_no + 1, only=affected_patients)
        )
        features = patterns.compute_daily_features(history, limits)
        detected_alerts = materialize(patterns.detect_pattern_onsets(features, rules))
        alerts_table = pattern_alerts_table(spark, sink.output)
        active_alerts = _filter_active_alerts(
            alerts_table.read(before=batch_no, only=affected_patients)
        )
        new_or_updated = detected_alerts.subtract(active_alerts).withColumn(
            "withdrawn", lit(False)
        )
        withdrawn = active_alerts.join(
            detected_alerts, _ALERT_KEY, "left_anti"
        ).withColumn("withdrawn", lit(True))
        alerts_table.upsert(new_or_updated.unionByName(withdrawn), batch_no)

    return sink.for_each_batch(observations.decode(device_events), process_batch)


def pattern_alerts_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the `watch_patterns` table. Its ``changes`` are new, corrected or withdrawn alerts."""
    return KeyedTable(
        spark, output, f"{_ALERT_SCHEMA}, withdrawn boolean", keys=_ALERT_KEY
    )


def standing_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Return the alerts from `watch_patterns` that have not been withdrawn."""
    return _filter_active_alerts(pattern_alerts_table(spark, output).read())


def rejected(messages: DataFrame) -> DataFrame:
    """Convert messages with a rejection ``reason`` to dead-letter records."""
    invalid = messages.filter(col("reason").isNotNull())
    key, value = col("msg_key"), col("msg_value")
    return to_topic_records(invalid, REJECTED_TOPIC, key, value, "record_id", "reason")


def _filter_active_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.filter(~col("withdrawn")).drop("withdrawn")


def _hourly_sums_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output}/hourly", _HOURLY_SCHEMA, keys=["patient_id", "hour_start"]
    )


def _assign_care_teams(decoded: DataFrame, assignments: Table) -> DataFrame:
    """Add a care team or rejection ``reason`` and materialize. Only rejects keep the raw message."""
    reason = coalesce("reason", when(col("patient_id").isNull(), "unassigned"))
    raw_columns = {
        name: when(reason.isNotNull(), col(name)) for name in ("msg_key", "msg_value")
    }
    enriched = observations.with_care_team(
        decoded, assignments.read(), keep_unassigned=True
    )
    validated = enriched.withColumns({**raw_columns, "reason": reason})
    return materialize(validated.drop("device_id", "message_type"))


def _with_measure_structs(readings: DataFrame, batch_no: int) -> DataFrame:
    """Wrap each non-null measure in a struct that sorts by recency, so the max is the latest."""
    batch_col = lit(batch_no).cast("bigint").alias("batch")
    ordering_fields = ["observed_at", batch_col, "arrived_at", "record_id"]
    measures = (
        when(
            col(name).isNotNull(), struct(*ordering_fields, col(name).alias("value"))
        ).alias(name)
        for name in MEASURES
    )
    return readings.select(
        "record_id", "observed_at", "arrived_at", *CARE_TEAM_COLUMNS, *measures
    )


def _build_vitals_history(timeline: DataFrame) -> DataFrame:
    """Build the history as `vitals.build_vitals_history` does, but in arrival order.

    State rows have no arrival time and sort first.
    """
    previous_measures = {
        f"{name}_before": running_max(col(name), inclusive=False) for name in MEASURES
    }
    values = {name: greatest(name, f"{name}_before")["value"] for name in MEASURES}
    values |= {name: col(name)["value"] for name in previous_measures}
    ordered = group_ordered(timeline, ["patient_id"], ["arrived_at", "record_id"])
    return (
        ordered.add(**previous_measures)
        .rows()
        .filter(col("record_id").isNotNull())
        .withColumns(values)
    )


def _to_patient_records(df: DataFrame, topic: str) -> DataFrame:
    return to_topic_records(
        df, topic, col("patient_id"), json_value(*df.columns), "record_id"
    )
