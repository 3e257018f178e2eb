"""DuckDB SQL equivalents of the patient queries."""

from logweir.plans.common_sql import iso_time, json_integer, json_object, json_text

_VALID_OBSERVATIONS = f"""(
    SELECT record_id, device_id, observed_at, message_type,
           if(message_type = 'weight', kg, NULL) AS weight_kg,
           if(message_type = 'weight', NULL, beats) AS pulse,
           if(message_type = 'weight', NULL, upper_value) AS systolic,
           if(message_type = 'weight', NULL, lower_value) AS diastolic, arrived_at
    FROM (
        SELECT record_id, arrived_at, {json_text("j", "device_id")} AS device_id,
               {iso_time("(j ->> '$.observed_at')")} AS observed_at,
               {json_text("j", "message_type")} AS message_type,
               if(json_type(j, '$.weight.kg') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
                  TRY_CAST(j ->> '$.weight.kg' AS DOUBLE), NULL) AS kg,
               {json_integer("j", "blood_pressure.pulse", "INT")} AS beats,
               {json_integer("j", "blood_pressure.systolic", "INT")} AS upper_value,
               {json_integer("j", "blood_pressure.diastolic", "INT")} AS lower_value
        FROM (SELECT *, {json_object("msg_value")} AS j FROM device_events))
    WHERE device_id IS NOT NULL AND observed_at IS NOT NULL AND CASE message_type
        WHEN 'weight' THEN isfinite(kg)
        WHEN 'blood_pressure' THEN upper_value IS NOT NULL AND lower_value IS NOT NULL END
)"""

_READINGS = (
    f"(SELECT * FROM {_VALID_OBSERVATIONS} JOIN device_assignments USING (device_id))"
)

_PRESSURE_READINGS = f"""(
    SELECT *, systolic > 150 OR diastolic > 100 AS high FROM {_READINGS}
    WHERE message_type = 'blood_pressure'
)"""


def _vitals_changes_sql(readings_sql: str, order_by: str) -> str:
    return f"""
SELECT record_id, patient_id, observed_at, w AS weight_kg, p AS pulse, s AS systolic, d AS diastolic
FROM (
    SELECT *, last_value(weight_kg IGNORE NULLS) OVER so_far AS w,
           last_value(pulse IGNORE NULLS) OVER so_far AS p,
           last_value(systolic IGNORE NULLS) OVER so_far AS s,
           last_value(diastolic IGNORE NULLS) OVER so_far AS d
    FROM {readings_sql} WINDOW so_far AS (PARTITION BY patient_id ORDER BY {order_by}))
QUALIFY [w, p, s, d] IS DISTINCT FROM
    lag([w, p, s, d]) OVER (PARTITION BY patient_id ORDER BY {order_by})
"""


def _null_if_stale_sql(measure: str) -> str:
    latest_observed_at = f"max(observed_at) FILTER ({measure} IS NOT NULL) OVER arrival"
    return f"if(observed_at = {latest_observed_at}, {measure}, NULL) AS {measure}"


OBSERVATION_DECODE = f"SELECT * EXCLUDE (arrived_at) FROM {_VALID_OBSERVATIONS}"

PATIENT_ENRICH = f"""
SELECT record_id, device_id, patient_id, nurse_id, hospital_id, observed_at,
       weight_kg, pulse, systolic, diastolic
FROM {_VALID_OBSERVATIONS} LEFT JOIN device_assignments USING (device_id)
"""

CURRENT_VITALS = f"""
SELECT patient_id,
       arg_max(weight_kg, (observed_at, record_id)) AS weight_kg,
       max(observed_at) FILTER (weight_kg IS NOT NULL) AS weight_at,
       arg_max(pulse, (observed_at, record_id)) AS pulse,
       max(observed_at) FILTER (pulse IS NOT NULL) AS pulse_at,
       arg_max(systolic, (observed_at, record_id)) AS systolic,
       arg_max(diastolic, (observed_at, record_id)) AS diastolic,
       max(observed_at) FILTER (systolic IS NOT NULL) AS pressure_at
FROM {_READINGS} GROUP BY patient_id
"""

NURSE_VIEW = f"""
WITH viewer AS (
    SELECT hospital_id, nurse_id FROM device_assignments WHERE nurse_id IS NOT NULL GROUP BY ALL
    ORDER BY count(DISTINCT patient_id) DESC, hospital_id, nurse_id LIMIT 1)
SELECT record_id, hospital_id, viewer.nurse_id, patient_id, observed_at,
       weight_kg, pulse, systolic, diastolic
FROM {_READINGS} JOIN viewer USING (hospital_id)
WHERE patient_id IN (
    SELECT patient_id FROM device_assignments JOIN viewer USING (hospital_id, nurse_id))
"""

BP_THRESHOLD = f"""
SELECT record_id, device_id, observed_at, systolic, diastolic FROM {_VALID_OBSERVATIONS}
WHERE systolic > 150 OR diastolic > 100
"""

BP_THRESHOLD_APP = BP_THRESHOLD

BP_CROSSING = f"""
SELECT record_id, patient_id, nurse_id, hospital_id, observed_at, systolic, diastolic
FROM {_PRESSURE_READINGS}
QUALIFY high
    AND NOT lag(high, 1, false) OVER (PARTITION BY patient_id ORDER BY observed_at, record_id)
"""

PATIENT_ALARM_APP = f"""
SELECT record_id, patient_id, nurse_id, hospital_id, observed_at, systolic, diastolic
FROM (SELECT * FROM {_PRESSURE_READINGS} QUALIFY observed_at =
          max(observed_at) OVER (PARTITION BY patient_id ORDER BY arrived_at, record_id))
QUALIFY high
    AND NOT lag(high, 1, false) OVER (PARTITION BY patient_id ORDER BY arrived_at, record_id)
"""

VITALS_CHANGES = _vitals_changes_sql(_READINGS, "observed_at, record_id")

PATIENT_VITALS_APP = _vitals_changes_sql(
    f"""(
    SELECT record_id, patient_id, observed_at, arrived_at, {_null_if_stale_sql("weight_kg")},
           {_null_if_stale_sql("pulse")}, {_null_if_stale_sql("systolic")}, {_null_if_stale_sql("diastolic")}
    FROM {_READINGS} WINDOW arrival AS (PARTITION BY patient_id ORDER BY arrived_at, record_id))""",
    "arrived_at, record_id",
)

HIGH_PRESSURE_EPISODES = f"""
SELECT patient_id, first(record_id ORDER BY place) AS record_id, min(observed_at) AS started_at,
       count(*) AS readings, max(systolic) AS peak_systolic, max(diastolic) AS peak_diastolic,
       last(next_at ORDER BY place) AS normal_at
FROM (
    SELECT *, row_number() OVER w AS place, lead(observed_at) OVER w AS next_at,
           row_number() OVER (PARTITION BY patient_id, high ORDER BY observed_at, record_id)
               AS place_in_kind
    FROM {_PRESSURE_READINGS} WINDOW w AS (PARTITION BY patient_id ORDER BY observed_at, record_id))
WHERE high GROUP BY patient_id, place - place_in_kind
"""

STREAM_PRESSURE_HOURLY = f"""
SELECT patient_id, date_trunc('hour', observed_at) AS hour_start, count(*) AS readings,
       avg(systolic) AS mean_systolic, avg(diastolic) AS mean_diastolic,
       count(*) FILTER (high) AS high_readings
FROM {_PRESSURE_READINGS} WHERE arrived_at <= observed_at + INTERVAL 2 HOUR GROUP BY ALL
"""

MISROUTED_READINGS = f"""
SELECT * FROM (
    SELECT v.record_id, v.device_id, observed_at,
           last(if(event_type = 'installed', i.patient_id, NULL) ORDER BY happened_at, i.record_id)
               AS installed_patient,
           a.patient_id AS assigned_patient
    FROM {_VALID_OBSERVATIONS} v
    LEFT JOIN (SELECT * FROM device_installs WHERE event_type IN ('installed', 'uninstalled')) i
        ON i.device_id = v.device_id AND happened_at <= observed_at
    LEFT JOIN device_assignments a ON a.device_id = v.device_id
    GROUP BY ALL)
WHERE installed_patient IS DISTINCT FROM assigned_patient
"""

MONITORED_TIME = """
WITH effective AS (
    SELECT * FROM device_installs
    WHERE device_id IS NOT NULL AND patient_id IS NOT NULL
      AND event_type IN ('installed', 'uninstalled')
    QUALIFY event_type <> lag(event_type, 1, 'uninstalled')
        OVER (PARTITION BY device_id, patient_id ORDER BY happened_at, record_id)),
periods AS (
    SELECT patient_id, device_id, epoch_us(happened_at) // 1000 AS since,
           epoch_us(coalesce(
               lead(happened_at)
                   OVER (PARTITION BY device_id, patient_id ORDER BY happened_at, record_id),
               (SELECT max(happened_at) FROM device_installs))) // 1000 AS till
    FROM effective QUALIFY event_type = 'installed'),
stretches AS (
    SELECT patient_id, lead(t) OVER w - t AS length, sum(sum(step)) OVER w AS in_use
    FROM (SELECT patient_id, unnest([since, till]) AS t, unnest([1, -1]) AS step FROM periods)
    GROUP BY patient_id, t WINDOW w AS (PARTITION BY patient_id ORDER BY t))
SELECT patient_id,
       (SELECT coalesce(sum(length), 0) FROM stretches s
        WHERE s.patient_id = periods.patient_id AND in_use > 0)::BIGINT AS monitored_ms,
       sum(till - since)::BIGINT AS device_ms, count(DISTINCT device_id) AS devices
FROM periods GROUP BY patient_id
"""

# Blood pressure forecast rows without the risk score, which cannot be computed in SQL.
PRESSURE_LABELS = f"""
SELECT patient_id, observed_at::DATE::TIMESTAMP AS cut_at,
       bool_or(systolic > 150 OR diastolic > 100) AS went_high
FROM ({PATIENT_ENRICH}) WHERE patient_id IS NOT NULL AND systolic IS NOT NULL GROUP BY 1, 2
QUALIFY cut_at >= '2025-03-09'
    AND lag(cut_at) OVER (PARTITION BY patient_id ORDER BY cut_at) = cut_at - INTERVAL 1 DAY
"""

DEVICE_MAP_APP = f"""
WITH routed AS (
    SELECT v.*, systolic > 150 OR diastolic > 100 AS high, (
        SELECT if(event_type = 'installed', patient_id, NULL) FROM device_installs i
        WHERE i.device_id = v.device_id AND event_type IN ('installed', 'uninstalled')
          AND happened_at <= least(observed_at, arrived_at)
        ORDER BY happened_at DESC, i.record_id DESC LIMIT 1) AS patient_id
    FROM {_VALID_OBSERVATIONS} v),
accepted AS (
    SELECT * FROM routed WHERE patient_id IS NOT NULL AND systolic IS NOT NULL
    QUALIFY observed_at
        = max(observed_at) OVER (PARTITION BY patient_id ORDER BY arrived_at, record_id)),
alarms AS (
    SELECT record_id FROM accepted QUALIFY high
        AND NOT lag(high, 1, false) OVER (PARTITION BY patient_id ORDER BY arrived_at, record_id)),
teams AS (
    SELECT patient_id, nurse_id, hospital_id FROM device_assignments
    QUALIFY device_id = min(device_id) OVER (PARTITION BY patient_id))
SELECT record_id, device_id, observed_at, patient_id, nurse_id, hospital_id,
       record_id IN (FROM alarms) AS alarm
FROM routed LEFT JOIN teams USING (patient_id)
"""
