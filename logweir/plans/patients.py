"""Patient monitoring queries on ``device_events``, ``device_assignments``, ``device_installs``."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.streaming import StreamingQuery

from logweir.jobs.decoding import decode_observations, deliver_to_hospitals
from logweir.jobs.forecasting import forecast_high_pressure
from logweir.operators import installs, observations, vitals
from logweir.operators.observations import CARE_TEAM_COLUMNS, MEASURES
from logweir.operators.records import from_json_values
from logweir.plans.scenario import SCORING_START, create_temp_sink
from logweir.sources.folders import new_temp_path
from logweir.sources.intermediate import materialize_if_needed
from logweir.sources.tables import Table, read_table, read_tables, stream_table
from logweir.sources.topics import read_topics
from logweir.streaming import patients
from logweir.streaming.device_map import read_routed, route_readings
from logweir.streaming.replay import Replay
from logweir.streaming.sink import await_termination

_PRESSURE_SCHEMA = "observed_at timestamp_ntz, systolic int, diastolic int"
_DEVICE_ALARM_SCHEMA = f"record_id bigint, device_id string, {_PRESSURE_SCHEMA}"
_PATIENT_ALARM_SCHEMA = f"""
    record_id bigint, patient_id bigint, nurse_id bigint, hospital_id bigint, {_PRESSURE_SCHEMA}"""
_VITALS_SCHEMA = """
    record_id bigint, patient_id bigint, observed_at timestamp_ntz, weight_kg double, pulse int,
    systolic int, diastolic int"""


def observation_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return valid device messages as a typed table, quarantining invalid ones."""
    return decode_observations(
        read_table(spark, data_dir, "device_events"), new_temp_path(spark)
    )


def patient_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich readings with patient and nurse IDs and write them to per-hospital directories."""
    tables = read_tables(spark, data_dir, "device_events", "device_assignments")
    enriched_df = deliver_to_hospitals(*tables, new_temp_path(spark))
    return enriched_df.select(
        "record_id", "device_id", *CARE_TEAM_COLUMNS, "observed_at", *MEASURES
    )


def current_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's latest weight, pulse and blood pressure."""
    return vitals.current_vitals(_read_enriched_observations(spark, data_dir))


def nurse_view(
    spark: SparkSession,
    data_dir: str,
    hospital_id: int | None = None,
    nurse_id: int | None = None,
) -> DataFrame:
    """Return the readings visible to the matching nurse with the most patients."""
    assignments_df = read_table(spark, data_dir, "device_assignments")
    workloads_df = observations.compute_nurse_workloads(assignments_df)
    if hospital_id is not None:
        workloads_df = workloads_df.filter(col("hospital_id") == hospital_id)
    if nurse_id is not None:
        workloads_df = workloads_df.filter(col("nurse_id") == nurse_id)
    nurse = workloads_df.orderBy(desc("patients"), "hospital_id", "nurse_id").first()
    hospital_id, nurse_id = (
        (nurse.hospital_id, nurse.nurse_id) if nurse else (None, None)
    )
    return observations.get_nurse_observations(
        _read_valid_observations(spark, data_dir), assignments_df, hospital_id, nurse_id
    )


def bp_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored blood pressure readings with systolic above 150 or diastolic above 100."""
    high_readings_df = vitals.high_readings(_read_valid_observations(spark, data_dir))
    return high_readings_df.select(
        "record_id", "device_id", "observed_at", "systolic", "diastolic"
    )


def bp_crossing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's transitions from normal to high blood pressure."""
    return vitals.find_threshold_crossings(
        vitals.build_vitals_history(
            materialize_if_needed(_read_enriched_observations(spark, data_dir))
        )
    )


def vitals_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a full snapshot of a patient's vitals for every change in any measure."""
    return vitals.changes(
        vitals.build_vitals_history(
            materialize_if_needed(_read_enriched_observations(spark, data_dir))
        )
    )


def high_pressure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start time, peak values and end time of each high blood pressure episode."""
    return vitals.find_high_pressure_episodes(
        materialize_if_needed(_read_enriched_observations(spark, data_dir))
    )


def worrisome_pattern_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming pattern detection on patient readings and return the alerts for doctors."""
    output_path = _replay_device_events(spark, data_dir, patients.watch_patterns)
    return patients.standing_alerts(spark, output_path)


def high_pressure_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each patient's next-day risk of a high reading over the holdout period."""
    tables = read_tables(spark, data_dir, "device_events", "device_assignments")
    return forecast_high_pressure(*tables, new_temp_path(spark), SCORING_START)


def misrouted_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that the current assignments would attribute to the wrong patient."""
    valid_df = materialize_if_needed(
        _read_valid_observations(spark, data_dir).select(
            "record_id", "device_id", "observed_at"
        )
    )
    tables = read_tables(spark, data_dir, "device_installs", "device_assignments")
    return installs.misrouted_readings(valid_df, *tables)


def monitored_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patient's monitoring duration and device count for billing."""
    return installs.monitored_time(read_table(spark, data_dir, "device_installs"))


def bp_threshold_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming threshold check and return its alarms, one per high reading."""
    sink = create_temp_sink(spark)
    await_termination(
        patients.alarm_on_high_pressure(
            stream_table(spark, data_dir, "device_events"), sink
        )
    )
    return from_json_values(
        read_topics(spark, sink.output, patients.ALARM_TOPIC), _DEVICE_ALARM_SCHEMA
    )


def patient_alarm_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming monitor and return nurse alarms for transitions to high blood pressure."""
    output_path = _replay_device_events(
        spark, data_dir, patients.monitor_patients, publish_vitals=False
    )
    return from_json_values(
        read_topics(spark, output_path, patients.ALARM_TOPIC), _PATIENT_ALARM_SCHEMA
    )


def patient_vitals_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming monitor and return the vitals snapshots published on each change."""
    output_path = _replay_device_events(
        spark, data_dir, patients.monitor_patients, publish_alarms=False
    )
    return from_json_values(
        read_topics(spark, output_path, patients.VITALS_TOPIC), _VITALS_SCHEMA
    )


def stream_pressure_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final hourly blood pressure aggregates streamed to the nurse dashboard."""
    output_path = _replay_device_events(spark, data_dir, patients.summarise_pressure)
    return patients.read_hourly_pressure(spark, output_path)


def device_map_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings routed by the streaming job as it tracks installs and uninstalls."""
    table_names = ("device_installs", "device_events", "device_assignments")
    *streaming_tables, assignments_table = (
        Table.within(spark, data_dir, name) for name in table_names
    )
    sink = create_temp_sink(spark)
    Replay(*streaming_tables).run_in_step(
        partial(route_readings, device_assignments=assignments_table), sink
    )
    return read_routed(spark, sink.output).drop(*MEASURES)


def _read_valid_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return observations.get_valid_observations(
        read_table(spark, data_dir, "device_events")
    )


def _read_enriched_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    assignments_df = read_table(spark, data_dir, "device_assignments")
    return observations.with_care_team(
        _read_valid_observations(spark, data_dir), assignments_df
    )


def _replay_device_events(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., StreamingQuery],
    **job_options: bool,
) -> str:
    """Replay device events through a streaming job in arrival order and return its output path."""
    sink = create_temp_sink(spark)
    assignments_table = Table.within(spark, data_dir, "device_assignments")
    replay = Replay(Table.within(spark, data_dir, "device_events"))
    replay.run(partial(job, device_assignments=assignments_table, **job_options), sink)
    return sink.output
