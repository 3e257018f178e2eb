"""DuckDB SQL equivalents of the vehicle queries."""

from logweir.plans.common_sql import iso_time


def _number(text_expr: str) -> str:
    pattern = r"^[\x09-\x0d ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\x09-\x0d ]*$"
    cast_expr = f"TRY_CAST(regexp_extract({text_expr}, '{pattern}', 1) AS DOUBLE)"
    return f"CASE WHEN isfinite({cast_expr}) THEN {cast_expr} END"


GPS_PARSE = f"""
SELECT record_id, f[1] AS vehicle_id, {iso_time("f[2]")} AS observed_at,
       {_number("f[3]")} AS speed, {_number("f[4]")} AS heading,
       {_number("f[5]")} AS longitude, {_number("f[6]")} AS latitude
FROM (SELECT record_id, string_split(msg_value, chr(9)) AS f FROM gps_lines)
WHERE len(f) >= 6
"""

_GRID_POSITIONS = f"""(
    SELECT *, least(floor(longitude * 262144 / 360)::BIGINT + 131072, 262143) AS x,
           least(floor(latitude * 131072 / 180)::BIGINT + 65536, 131071) AS y
    FROM ({GPS_PARSE}) WHERE abs(longitude) <= 180 AND abs(latitude) <= 90
)"""

_CELLS = f"""(
    SELECT *, array_to_string(['0123456789bcdefghjkmnpqrstuvwxyz'[1 + (code >> (30 - 5 * c)) % 32]
                               FOR c IN range(7)], '') AS geohash
    FROM (SELECT *, list_sum([((x >> b) % 2 + (y >> b) % 2 * 2) << (2 * b)
                              FOR b IN range(18)])::BIGINT AS code FROM {_GRID_POSITIONS})
)"""

GPS_PARKED = f"SELECT * EXCLUDE (x, y) FROM {_GRID_POSITIONS} WHERE speed < 1"

GEOHASH_CELLS = f"""
SELECT record_id, vehicle_id, geohash, vehicle_id || '@' || geohash AS location_key FROM {_CELLS}
"""

PARKING_COUNT = f"""
SELECT vehicle_id, geohash, vehicle_id || '@' || geohash AS location_key, count(*) AS parked_count
FROM {_CELLS} WHERE speed < 1 GROUP BY ALL
"""

PARKING_MONITOR_APP = f"""
SELECT 'frequent-parking' AS topic, location_key AS msg_key, parked_count::VARCHAR AS msg_value
FROM ({PARKING_COUNT})
"""

FREQUENT_PARKING_TOP = f"""
SELECT vehicle_id,
       row_number() OVER (PARTITION BY vehicle_id ORDER BY parked_count DESC, geohash)::INT
           AS rank_no,
       geohash, parked_count,
       parked_count / sum(parked_count) OVER (PARTITION BY vehicle_id) AS parked_share
FROM ({PARKING_COUNT}) QUALIFY rank_no <= 3
"""

PARKING_STAYS = f"""
SELECT vehicle_id, first(record_id ORDER BY place) AS record_id,
       first(geohash ORDER BY place) AS geohash,
       min(observed_at) AS started_at, max(observed_at) AS ended_at, count(*) AS observations,
       (epoch_us(ended_at) - epoch_us(started_at)) // 1000000 AS stay_seconds
FROM (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY observed_at, record_id) AS place,
           row_number() OVER (PARTITION BY vehicle_id, speed < 1 ORDER BY observed_at, record_id)
               AS place_in_kind
    FROM {_CELLS} WHERE observed_at IS NOT NULL AND speed IS NOT NULL)
WHERE speed < 1 GROUP BY vehicle_id, place - place_in_kind
"""

PARKING_PLACES = f"""
WITH RECURSIVE parked AS MATERIALIZED (SELECT * FROM {_CELLS} WHERE speed < 1),
cells AS (SELECT DISTINCT geohash, x, y FROM parked),
touching AS MATERIALIZED (
    SELECT a.geohash AS a, b.geohash AS b FROM cells a
    JOIN cells b ON b.x BETWEEN a.x - 1 AND a.x + 1 AND b.y BETWEEN a.y - 1 AND a.y + 1),
reach AS (
    SELECT a, b FROM touching
    UNION SELECT reach.a, touching.b FROM reach JOIN touching ON touching.a = reach.b),
places AS (SELECT a AS geohash, min(b) AS place_id FROM reach GROUP BY a)
SELECT * FROM places JOIN (
    SELECT place_id, count(DISTINCT geohash) AS place_cells, count(*) AS place_parked,
           count(DISTINCT vehicle_id) AS place_vehicles
    FROM parked JOIN places USING (geohash) GROUP BY place_id) USING (place_id)
"""
