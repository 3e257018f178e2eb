"""The device queries in DuckDB SQL."""

from logweir.plans.common_sql import iso_time


def _heartbeat_gaps_sql(timestamp_expr: str, heartbeats: str = "heartbeats") -> str:
    """Build a subquery that pairs each distinct heartbeat with the device's next one.

    Times are in epoch milliseconds: ``t`` is the heartbeat, ``next`` is the following one, and
    ``n`` is ``next``, falling back to the latest heartbeat across all devices.
    """
    return f"""(
    SELECT device_id, t, lead(t) OVER w AS next, coalesce(lead(t) OVER w, max(t) OVER ()) AS n,
           row_number() OVER w = 1 AS is_first
    FROM (SELECT DISTINCT msg_key AS device_id, floor(epoch_us({timestamp_expr}) / 1000)::BIGINT AS t
          FROM {heartbeats} WHERE msg_key IS NOT NULL AND t IS NOT NULL)
    WINDOW w AS (PARTITION BY device_id ORDER BY t)
)"""


def _escalations_sql(timestamp_expr: str) -> str:
    return f"""
WITH gaps AS {_heartbeat_gaps_sql(timestamp_expr)}
SELECT device_id, epoch_ms(ms) AS event_at, status, epoch_ms(t) AS last_seen FROM (
    SELECT *, t + 7200000 AS ms, 'WARNING' AS status FROM gaps WHERE n - t > 7200000
    UNION ALL SELECT *, t + 10800000, 'FAILURE' FROM gaps WHERE n - t > 10800000
    UNION ALL SELECT *, next, 'BACK_ONLINE' FROM gaps WHERE next - t > 7200000)
"""


def _format_timestamp_sql(epoch_ms_expr: str) -> str:
    return f"strftime(epoch_ms({epoch_ms_expr}), '%a %b %d %H:%M:%S UTC %Y')"


_OFFLINE_HISTORY = f"""(
    WITH gaps AS {_heartbeat_gaps_sql(iso_time("msg_value"))}
    SELECT device_id, t, t AS ms, 'ONLINE' AS status FROM gaps WHERE is_first
    UNION ALL SELECT device_id, t, t + 60000, 'OFFLINE' FROM gaps WHERE n - t > 60000
    UNION ALL SELECT device_id, t, next, 'ONLINE' FROM gaps WHERE next - t > 60000
)"""

HEARTBEAT_DECODE = f"""
SELECT DISTINCT record_id, msg_key AS device_id, {iso_time("msg_value")} AS sent_at, arrived_at
FROM heartbeats WHERE msg_key IS NOT NULL
"""

LAST_SEEN = """
SELECT msg_key AS device_id, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
       count(DISTINCT record_id) AS beats
FROM heartbeats WHERE msg_key IS NOT NULL GROUP BY msg_key
"""

FLEET_STATUS = f"""
SELECT device_type, timeout_s, count(*) AS tracked,
       count(*) FILTER (silence <= timeout_s * 1000) AS online,
       count(*) FILTER (silence > timeout_s * 1000) AS offline
FROM (SELECT device_type, n - t AS silence, unnest([20, 60, 7200]) AS timeout_s
      FROM {_heartbeat_gaps_sql("arrived_at")} LEFT JOIN device_assignments USING (device_id) WHERE next IS NULL)
GROUP BY ALL
"""

FLEET_STATUS_HISTORY = f"""
WITH gaps AS {_heartbeat_gaps_sql("arrived_at")},
checks AS (SELECT DISTINCT (t // 3600000 + 1) * 3600000 AS c FROM gaps)
SELECT epoch_ms(c) AS checked_at, count(*) AS tracked,
       count(*) FILTER (c - t <= 7200000) AS healthy,
       count(*) FILTER (c - t > 7200000 AND c - t <= 10800000) AS warning,
       count(*) FILTER (c - t > 10800000) AS failed
FROM checks JOIN gaps ON t < c AND c <= coalesce(next, n + 3600000) GROUP BY c
"""

HEARTBEAT_TRANSITIONS = f"""
SELECT device_id, epoch_ms(ms) AS event_at, status FROM {_OFFLINE_HISTORY}
"""

ALERT_MESSAGES = f"""
SELECT device_id, epoch_ms(ms) AS event_at, status,
       device_id || if(status = 'ONLINE', ' was online @ ' || {_format_timestamp_sql("ms")},
                       ' offline since ' || {_format_timestamp_sql("t")}) AS dated_message,
       device_id || if(status = 'ONLINE', ' is back ONLINE', ' is OFFLINE (last heartbeat 60s ago)')
           AS elapsed_message
FROM {_OFFLINE_HISTORY}
"""

DEVICE_ESCALATION = _escalations_sql(iso_time("msg_value"))

DEVICE_STATUS_APP = _escalations_sql("arrived_at")

DEVICE_MONITOR_APP = f"""
WITH gaps AS (SELECT *, ((t + 60000) // 5000 + 1) * 5000 AS noticed FROM {_heartbeat_gaps_sql("arrived_at")})
SELECT device_id, epoch_ms(noticed) AS event_at, 'OFFLINE' AS status,
       device_id || ' offline since ' || {_format_timestamp_sql("t")} AS message
FROM gaps WHERE noticed < n
UNION ALL
SELECT device_id, epoch_ms(t), 'ONLINE', device_id || ' was online @ ' || {_format_timestamp_sql("t")}
FROM (SELECT device_id, t FROM gaps WHERE is_first
      UNION ALL SELECT device_id, next FROM gaps WHERE noticed < next)
"""


def _monitor_events_sql(heartbeats: str) -> str:
    return f"""
WITH gaps AS (
    SELECT *, ((t + 20000) // 5000 + 1) * 5000 AS noticed FROM {_heartbeat_gaps_sql("arrived_at", heartbeats)})
SELECT device_id, epoch_ms(noticed) AS event_at, 'OFFLINE' AS status,
       device_id || ' is OFFLINE (last heartbeat ' || ((noticed - t) // 1000) || 's ago)' AS message
FROM gaps WHERE noticed < n
UNION ALL
SELECT device_id, epoch_ms(next), 'ONLINE', device_id || ' is back ONLINE'
FROM gaps WHERE noticed < next
"""


HEARTBEAT_MONITOR_APP = _monitor_events_sql("heartbeats")

HEARTBEAT_MONITOR_FROM_LATEST = _monitor_events_sql(
    "(FROM heartbeats WHERE arrived_at >= '2025-03-08')"
)

STREAM_MONITOR_RESUME = HEARTBEAT_MONITOR_APP

MONITOR_STATE_TABLE = f"""
WITH gaps AS (SELECT *, ((t + 20000) // 5000 + 1) * 5000 AS noticed FROM {_heartbeat_gaps_sql("arrived_at")})
SELECT device_id, epoch_ms(noticed) AS changed_at, 'OFFLINE' AS status, epoch_ms(t) AS last_seen
FROM gaps WHERE noticed < n
UNION ALL SELECT device_id, epoch_ms(next), 'ONLINE', epoch_ms(t) FROM gaps WHERE noticed < next
UNION ALL SELECT device_id, epoch_ms(t), 'ONLINE', NULL FROM gaps WHERE is_first
"""

MONITOR_RESTART_STATE = f"""
SELECT device_id, max(epoch_ms(t)) FILTER (epoch_ms(t) < '2025-03-08') AS seen_at_stop,
       max(epoch_ms(t)) AS last_seen,
       if(((max(t) + 20000) // 5000 + 1) * 5000 < max(n), 'OFFLINE', 'ONLINE') AS status
FROM {_heartbeat_gaps_sql("arrived_at")} GROUP BY device_id
"""

TECHNICIAN_WORKLIST = f"""
WITH moves AS (
    SELECT *, (SELECT max(arrived_at) FROM heartbeats) AS present FROM device_installs
    WHERE device_id IS NOT NULL AND event_type IN ('installed', 'uninstalled')),
latest AS (
    SELECT * FROM moves WHERE happened_at <= present
    QUALIFY row_number() OVER (
        PARTITION BY device_id ORDER BY happened_at DESC, record_id DESC) = 1)
SELECT device_id, patient_id, last_seen, greatest(last_seen, happened_at) AS silent_since,
       if(silent_since < present - INTERVAL 3 HOUR, 'FAILURE', 'WARNING') AS status
FROM latest LEFT JOIN ({LAST_SEEN}) USING (device_id)
WHERE event_type = 'installed' AND silent_since < present - INTERVAL 2 HOUR
"""

# The failure prediction rows without the risk score, which cannot be computed in SQL.
FAILURE_LABELS = """
SELECT *, EXISTS (
    SELECT 1 FROM device_installs i WHERE i.device_id = e.device_id AND event_type = 'uninstalled'
        AND reason = 'fault' AND happened_at::DATE = cut_at) AS failed
FROM (SELECT DISTINCT msg_key AS device_id, (arrived_at::DATE + 1)::TIMESTAMP AS cut_at
      FROM heartbeats WHERE msg_key IS NOT NULL) e
WHERE cut_at BETWEEN '2025-03-09' AND '2025-03-12'
"""
