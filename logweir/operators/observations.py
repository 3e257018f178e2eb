"""Decode medical device messages and restrict access to them by care team."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, lit, when

from logweir.functions.json_fields import is_object, parse_json, get_typed_field
from logweir.functions.times import parse_iso
from logweir.operators.basics import with_pushdown_barrier
from logweir.operators.joins import skew_safe_join

MEASURES = ("weight_kg", "pulse", "systolic", "diastolic")
OBSERVATION_COLUMNS = (
    "record_id",
    "device_id",
    "observed_at",
    "message_type",
    *MEASURES,
)
CARE_TEAM_COLUMNS = ("patient_id", "nurse_id", "hospital_id")

# Message schema: common string header fields, plus a body keyed by the message type. Each
# measure maps to (body field name, data type, required).
_HEADER_FIELDS = ("device_id", "observed_at", "message_type")
_BODY_FIELDS_BY_TYPE = {
    "weight": {"weight_kg": ("kg", "double", True)},
    "blood_pressure": {
        "pulse": ("pulse", "int", False),
        "systolic": ("systolic", "int", True),
        "diastolic": ("diastolic", "int", True),
    },
}


def decode(events: DataFrame) -> DataFrame:
    """Parse each message into typed columns and add an error ``reason`` to invalid messages."""
    document = col("_document")
    message_type = col("message_type")
    reason = (
        when(col("msg_value").isNull(), "null_value")
        .when(~is_object(document), "malformed")
        .when(col("device_id").isNull(), "bad_device_id")
        .when(col("observed_at").isNull(), "bad_observed_at")
        .when(
            message_type.isNull() | ~message_type.isin(*_BODY_FIELDS_BY_TYPE),
            "unknown_type",
        )
    )
    measures = {}
    for body_type, fields in _BODY_FIELDS_BY_TYPE.items():
        for name, (field, data_type, required) in fields.items():
            value = get_typed_field(document, f"{body_type}.{field}", data_type)
            measures[name] = when(message_type == body_type, value)
            if required:
                reason = reason.when(
                    (message_type == body_type) & col(name).isNull(), f"bad_{name}"
                )
    decoded = (
        events.withColumn(
            "_document", parse_json(events.sparkSession, col("msg_value"))
        )
        .withColumns(
            {name: get_typed_field(document, name, "string") for name in _HEADER_FIELDS}
        )
        .withColumns({"observed_at": parse_iso(col("observed_at")), **measures})
        .withColumn("reason", reason)
        .drop("_document")
    )
    return with_pushdown_barrier(decoded, *_HEADER_FIELDS, *MEASURES, "reason")


def get_valid_observations(events: DataFrame) -> DataFrame:
    """Return valid messages as typed rows with their arrival time."""
    return (
        decode(events)
        .filter(col("reason").isNull())
        .select(*OBSERVATION_COLUMNS, "arrived_at")
    )


def with_care_team(
    observations: DataFrame, assignments: DataFrame, keep_unassigned: bool = False
) -> DataFrame:
    """Add the patient, nurse and hospital for each reading's device. Supports streaming input."""
    teams = assignments.select("device_id", *CARE_TEAM_COLUMNS)
    join_type = "left" if keep_unassigned else "inner"
    return skew_safe_join(
        observations, teams, ["device_id"], spread_by="record_id", how=join_type
    )


def get_nurse_observations(
    observations: DataFrame,
    assignments: DataFrame,
    hospital_id: int | None,
    nurse_id: int | None,
) -> DataFrame:
    """Return readings for a nurse's patients, limited to devices in that nurse's hospital."""
    hospital_assignments = assignments.filter(col("hospital_id") == lit(hospital_id))
    patients = hospital_assignments.filter(col("nurse_id") == lit(nurse_id))
    devices = hospital_assignments.drop("nurse_id").join(
        patients.select("patient_id", "nurse_id").distinct(), "patient_id"
    )
    return with_care_team(observations, devices).select(
        "record_id", "hospital_id", "nurse_id", "patient_id", "observed_at", *MEASURES
    )


def compute_nurse_workloads(assignments: DataFrame) -> DataFrame:
    """Count distinct patients per hospital and nurse."""
    return (
        assignments.filter(col("nurse_id").isNotNull())
        .groupBy("hospital_id", "nurse_id")
        .agg(count_distinct("patient_id").alias("patients"))
    )
