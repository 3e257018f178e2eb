"""Jobs that decode raw topics into typed tables and quarantine malformed records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from logweir.operators import fleet, observations, parking


def decode_positions(gps_lines: DataFrame, output: str) -> DataFrame:
    """Write the parsed ``positions`` and ``rejected`` lines, and return the positions."""
    parking.find_incomplete_lines(gps_lines).write.parquet(f"{output}/rejected")
    return _write_and_reload(parking.parse_positions(gps_lines), f"{output}/positions")


def decode_heartbeats(heartbeats: DataFrame, output: str) -> DataFrame:
    """Write and return the decoded heartbeats."""
    return _write_and_reload(fleet.decode_heartbeats(heartbeats), output)


def decode_observations(device_events: DataFrame, output: str) -> DataFrame:
    """Write decoded readings and quarantined messages in one pass, and return the readings.

    The output is partitioned into ``status=valid`` and ``status=quarantined``.
    """
    is_valid = col("reason").isNull()
    decoded = observations.decode(device_events).withColumns(
        {
            "status": when(is_valid, "valid").otherwise("quarantined"),
            "msg_value": when(~is_valid, col("msg_value")),
        }
    )
    reloaded = _write_and_reload(decoded, output, "status")
    return reloaded.filter(col("status") == "valid").select(
        *observations.OBSERVATION_COLUMNS
    )


def deliver_to_hospitals(
    device_events: DataFrame, device_assignments: DataFrame, output: str
) -> DataFrame:
    """Write readings partitioned by hospital, and return all of them.

    Partitions are ``hospital=<id>``, plus ``hospital=unassigned`` for devices without a patient.
    """
    readings = observations.with_care_team(
        observations.get_valid_observations(device_events),
        device_assignments,
        keep_unassigned=True,
    )
    hospital = coalesce(col("hospital_id").cast("string"), lit("unassigned"))
    return _write_and_reload(
        readings.withColumn("hospital", hospital), output, "hospital"
    ).drop("hospital")


def deliver_to_nurse(
    device_events: DataFrame,
    device_assignments: DataFrame,
    output: str,
    hospital_id: int,
    nurse_id: int,
) -> DataFrame:
    """Write and return the readings that the given nurse at the given hospital may access."""
    valid_readings = observations.get_valid_observations(device_events)
    nurse_readings = observations.get_nurse_observations(
        valid_readings, device_assignments, hospital_id, nurse_id
    )
    return _write_and_reload(nurse_readings, output)


def _write_and_reload(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
