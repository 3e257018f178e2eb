"""Stream device installs and removals to route each reading to the patient assigned at the time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    least,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from logweir.operators import installs, observations
from logweir.operators.basics import first_per_group, union_all
from logweir.operators.joins import skew_safe_join
from logweir.operators.observations import CARE_TEAM_COLUMNS, MEASURES
from logweir.operators.ordered import group_ordered, running_max
from logweir.operators.records import from_json_values, json_value
from logweir.operators.vitals import DEFAULT_PRESSURE_LIMITS, PressureLimits
from logweir.sources.incremental import KeyedTable
from logweir.sources.intermediate import materialize, materialize_if_needed
from logweir.sources.tables import SCHEMAS, Table
from logweir.sources.topics import read_topics
from logweir.streaming.patients import ALARM_TOPIC, rejected
from logweir.streaming.sink import Sink

READING_TOPIC = "patient-reading"
UNASSIGNED_TOPIC = "patient-reading-dlq"

_READING_SCHEMA = """
    record_id bigint, device_id string, observed_at timestamp_ntz, patient_id bigint,
    nurse_id bigint, hospital_id bigint, weight_kg double, pulse int, systolic int, diastolic int,
    alarm boolean"""
_PRESSURE_STATE_SCHEMA = """
    patient_id bigint, pressure struct<observed_at: timestamp_ntz, batch: bigint,
    arrived_at: timestamp_ntz, record_id: bigint, high: boolean>"""


def route_readings(
    device_installs: DataFrame,
    device_events: DataFrame,
    device_assignments: Table,
    sink: Sink,
    limits: PressureLimits = DEFAULT_PRESSURE_LIMITS,
) -> StreamingQuery:
    """Route readings to patients with an as-of join, and alert the nurse when pressure turns high.

    Both streams share a time base. An install or removal applies to readings in the same or later
    batches. The full install history is retained because a reading may arrive long after its
    device was reassigned. A patient's nurse and hospital come from their first device in
    ``device_assignments``, which is reloaded for each batch. A blood pressure reading older than
    the patient's latest one never raises an alarm.
    """

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        spark = batch.sparkSession
        batch = materialize(batch)
        device_map = device_map_table(spark, sink.checkpoint)
        device_map.upsert(installs.moves(batch.select("move.*")).distinct(), batch_no)

        messages = batch.filter(col("move").isNull())
        valid = messages.filter(col("reason").isNull())
        valid = valid.select(
            "record_id", "device_id", "observed_at", "arrived_at", *MEASURES
        )
        install_history = device_map.read(
            before=batch_no + 1, only=valid.select("device_id")
        )
        with_patient = installs.with_patient_as_of(
            valid, install_history, least("observed_at", "arrived_at")
        )
        enriched = _with_care_team(with_patient, device_assignments)
        readings = materialize(_with_pressure_struct(enriched, batch_no, limits))

        state_table = KeyedTable(
            spark,
            f"{sink.checkpoint}/pressures",
            _PRESSURE_STATE_SCHEMA,
            ["patient_id"],
        )
        pressure_readings = readings.filter(col("pressure").isNotNull())
        timeline = union_all(
            state_table.read(before=batch_no, only=pressure_readings), pressure_readings
        )
        other_readings = readings.filter(col("pressure").isNull()).withColumn(
            "alarm", lit(False)
        )
        flagged = union_all(_with_alarms(timeline), other_readings)
        sink.store(union_all(_to_output_records(flagged), rejected(messages)), batch_no)
        latest_pressures = timeline.groupBy("patient_id").agg(
            F.max("pressure").alias("pressure")
        )
        state_table.upsert(latest_pressures, batch_no)

    install_events = device_installs.select(struct("*").alias("move"))
    # Only dead-letter records need the raw payload.
    rejected_payload = when(col("reason").isNotNull(), col("msg_value"))
    decoded = observations.decode(device_events).withColumn(
        "msg_value", rejected_payload
    )
    return sink.for_each_batch(union_all(install_events, decoded), process_batch)


def device_map_table(spark: SparkSession, checkpoint: str) -> KeyedTable:
    """Return the table of installs and removals processed by `route_readings`."""
    keys = ["device_id", "record_id"]
    return KeyedTable(spark, f"{checkpoint}/moves", SCHEMAS["device_installs"], keys)


def read_routed(spark: SparkSession, output: str) -> DataFrame:
    """Read all valid readings published by `route_readings`, including unassigned ones."""
    return from_json_values(
        read_topics(spark, output, READING_TOPIC, UNASSIGNED_TOPIC), _READING_SCHEMA
    )


def _with_care_team(readings: DataFrame, assignments: Table) -> DataFrame:
    first_devices = first_per_group(assignments.read(), ["patient_id"], ["device_id"])
    care_teams = materialize_if_needed(first_devices.select(*CARE_TEAM_COLUMNS))
    return skew_safe_join(
        readings, care_teams, ["patient_id"], spread_by="record_id", how="left"
    )


def _with_pressure_struct(
    readings: DataFrame, batch_no: int, limits: PressureLimits
) -> DataFrame:
    """Add a ``pressure`` struct that sorts by recency to pressure readings that have a patient."""
    batch_col = lit(batch_no).cast("bigint").alias("batch")
    is_high = limits.exceeded().alias("high")
    is_patient_pressure = col("patient_id").isNotNull() & col("systolic").isNotNull()
    pressure = struct("observed_at", batch_col, "arrived_at", "record_id", is_high)
    return readings.withColumn("pressure", when(is_patient_pressure, pressure))


def _with_alarms(timeline: DataFrame) -> DataFrame:
    """Return new readings with an ``alarm`` flag. State rows have no arrival time and sort first."""
    previous_pressure = running_max(col("pressure"), inclusive=False)
    ordered = group_ordered(timeline, ["patient_id"], ["arrived_at", "record_id"]).add(
        before=previous_pressure
    )
    follows_normal = (col("pressure") > col("before")) & ~col("before.high")
    is_alarm = col("pressure.high") & (col("before").isNull() | follows_normal)
    return (
        ordered.rows()
        .filter(col("record_id").isNotNull())
        .withColumn("alarm", is_alarm)
    )


def _to_output_records(readings: DataFrame) -> DataFrame:
    """Build one topic record per reading, plus one per alarm."""
    is_unassigned = col("patient_id").isNull()
    reading_topic = when(is_unassigned, UNASSIGNED_TOPIC).otherwise(READING_TOPIC)
    value = json_value(
        "record_id", "device_id", "observed_at", *CARE_TEAM_COLUMNS, *MEASURES, "alarm"
    )
    topics = array_compact(array(reading_topic, when(col("alarm"), ALARM_TOPIC)))
    return readings.select(
        explode(topics).alias("topic"),
        col("patient_id").cast("string").alias("msg_key"),
        value.alias("msg_value"),
        when(is_unassigned, "no_patient").alias("reason"),
    )
