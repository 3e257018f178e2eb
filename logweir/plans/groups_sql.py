"""The consumer-group queries in DuckDB SQL."""

from logweir.plans.common_sql import (
    COMMITTED_OFFSETS,
    OFFSET_BOUNDS,
    RECORDS,
    key_hashes,
)

RESUME_FROM_COMMIT = f"""
SELECT group_id, topic, partition_no, log_offset, msg_key, msg_value
FROM {RECORDS} JOIN (SELECT DISTINCT group_id, topic FROM offset_commits) USING (topic)
LEFT JOIN {COMMITTED_OFFSETS} USING (group_id, topic, partition_no)
WHERE next_offset IS NULL OR log_offset >= next_offset
"""

CONSUMER_LAG = f"""
SELECT group_id, topic, partition_no, next_offset AS current_offset, end_offset,
       end_offset - coalesce(next_offset, start_offset) AS offset_lag
FROM {COMMITTED_OFFSETS} LEFT JOIN {OFFSET_BOUNDS} USING (topic, partition_no)
"""

LAG_HISTORY = """
SELECT group_id, c.topic, c.partition_no, committed_at, max(next_offset) AS current_offset,
       max(log_offset) + 1 AS end_offset, greatest(end_offset - current_offset, 0) AS offset_lag
FROM offset_commits c JOIN topic_log l
    ON l.topic = c.topic AND l.partition_no = c.partition_no AND created_at <= committed_at
WHERE next_offset IS NOT NULL GROUP BY 1, 2, 3, 4
"""

LAG_ALERTS = f"""
WITH samples AS (
    SELECT *, coalesce(offset_lag > lag(offset_lag) OVER w, false) AS rises FROM ({LAG_HISTORY})
    WINDOW w AS (PARTITION BY group_id, topic, partition_no ORDER BY committed_at)),
runs AS (
    SELECT *, if(rises, max(committed_at) FILTER (NOT rises) OVER so_far, NULL) AS rising_since
    FROM samples
    WINDOW so_far AS (PARTITION BY group_id, topic, partition_no ORDER BY committed_at))
SELECT group_id, topic, partition_no, committed_at, offset_lag, rising_since,
       offset_lag > 150 AS over_limit,
       coalesce(rising_since <= committed_at - INTERVAL 30 MINUTE, false) AS rising_long
FROM runs WHERE over_limit OR rising_long
"""

RETENTION_LOSS = f"""
SELECT group_id, b.topic, b.partition_no, count(log_offset) AS unread,
       count(*) FILTER (created_at < (SELECT max(created_at) FROM topic_log) - INTERVAL 7 DAY)
           AS expiring,
       min(created_at) AS oldest_unread_at
FROM {COMMITTED_OFFSETS} b LEFT JOIN {RECORDS} r ON r.topic = b.topic AND r.partition_no = b.partition_no
    AND log_offset >= coalesce(next_offset, -9223372036854775807)
GROUP BY 1, 2, 3
"""

OFFSET_RESET = f"""
WITH targets AS (
    SELECT *, coalesce(next_offset, start_offset) AS base,
           unnest(['earliest', 'latest', 'to_offset', 'shift_forward', 'shift_back', 'to_datetime'])
               AS reset_mode,
           unnest([start_offset, end_offset, 200, base + 1, base - 100,
                   coalesce(timed, end_offset)]) AS wanted
    FROM {COMMITTED_OFFSETS} JOIN {OFFSET_BOUNDS} USING (topic, partition_no)
    LEFT JOIN (SELECT topic, partition_no, min(log_offset) AS timed FROM topic_log
               WHERE created_at >= '2025-03-12' GROUP BY ALL) USING (topic, partition_no))
SELECT group_id, topic, partition_no, reset_mode, next_offset AS old_offset,
       greatest(start_offset, least(end_offset, wanted)) AS new_offset
FROM targets
"""

REPLAY_FROM_TIME = """
SELECT partition_no, log_offset, msg_key, msg_value,
       if(max(created_at) OVER (PARTITION BY partition_no ORDER BY log_offset) >= '2025-03-12',
          2, 1) AS run_no
FROM topic_log WHERE topic = 'user-events' QUALIFY marker IS NULL
"""

LAG_MONITOR_APP = CONSUMER_LAG


def _lag_at_sql(timestamp_expr: str) -> str:
    return f"""greatest(0,
        (SELECT max(log_offset) + 1 FROM topic_log l
         WHERE l.topic = b.topic AND l.partition_no = b.partition_no AND created_at <= {timestamp_expr})
        - coalesce(
            (SELECT next_offset FROM offset_commits c
             WHERE c.group_id = b.group_id AND c.topic = b.topic AND c.partition_no = b.partition_no
               AND committed_at <= {timestamp_expr}
             ORDER BY committed_at DESC, next_offset DESC NULLS LAST LIMIT 1),
            start_offset))"""


CATCH_UP_ESTIMATE = f"""
SELECT *, CASE WHEN offset_lag = 0 THEN 'caught_up' WHEN offset_lag < earlier_lag THEN 'catching_up'
               WHEN offset_lag = earlier_lag THEN 'steady' ELSE 'falling_behind' END AS trend,
       CASE trend WHEN 'caught_up' THEN 0
            WHEN 'catching_up' THEN offset_lag / (earlier_lag - offset_lag) * 3600 END AS catch_up_s
FROM (
    SELECT group_id, topic, partition_no, {_lag_at_sql("present - INTERVAL 1 HOUR")} AS earlier_lag,
           {_lag_at_sql("present")} AS offset_lag
    FROM (SELECT *, greatest((SELECT max(created_at) FROM topic_log),
                             (SELECT max(committed_at) FROM offset_commits)) AS present
          FROM {COMMITTED_OFFSETS} JOIN {OFFSET_BOUNDS} USING (topic, partition_no)) b)
"""

# Evaluates lag at every check interval, even if there are no new records or commits.
LAG_ALERT_APP = """
WITH commits AS (
    SELECT group_id, topic, partition_no, committed_at, max(next_offset) AS next_offset
    FROM offset_commits WHERE next_offset IS NOT NULL GROUP BY ALL),
ends AS (
    SELECT DISTINCT topic, partition_no, created_at,
           max(log_offset) OVER (PARTITION BY topic, partition_no ORDER BY created_at) AS highest
    FROM topic_log),
checks AS (
    SELECT group_id, topic, partition_no, unnest(generate_series(
        time_bucket(INTERVAL 10 MINUTE, min(committed_at)),
        greatest(max(committed_at), (SELECT max(created_at) FROM ends)) + INTERVAL 10 MINUTE,
        INTERVAL 10 MINUTE)) AS checked_at
    FROM commits GROUP BY 1, 2, 3),
lags AS (
    SELECT k.*, greatest(highest + 1 - next_offset, 0) AS offset_lag
    FROM checks k
    ASOF JOIN commits c ON c.group_id = k.group_id AND c.topic = k.topic
        AND c.partition_no = k.partition_no AND checked_at >= committed_at
    ASOF JOIN ends e ON e.topic = k.topic AND e.partition_no = k.partition_no
        AND checked_at >= created_at),
changes AS (
    SELECT *, offset_lag - lag(offset_lag)
        OVER (PARTITION BY group_id, topic, partition_no ORDER BY checked_at) AS change FROM lags),
runs AS (
    SELECT *, if(change > 0, checked_at, NULL) AS rose_at, count(*) FILTER (change < 0)
        OVER (PARTITION BY group_id, topic, partition_no ORDER BY checked_at) AS run FROM changes),
spans AS (
    SELECT *, coalesce(max(rose_at) OVER w >= min(rose_at) OVER w + INTERVAL 30 MINUTE, false)
        AS rising
    FROM runs WINDOW w AS (PARTITION BY group_id, topic, partition_no, run ORDER BY checked_at))
SELECT group_id, topic, partition_no, alert_rule, checked_at,
       if(holds, 'RAISED', 'CLEARED') AS status, offset_lag
FROM (SELECT *, 'rising' AS alert_rule, rising AS holds FROM spans
      UNION ALL SELECT *, 'over_limit', offset_lag > 150 FROM spans)
QUALIFY holds <> lag(holds, 1, false)
    OVER (PARTITION BY group_id, topic, partition_no, alert_rule ORDER BY checked_at)
"""

TOPIC_REPARTITION = f"""
WITH copied AS (FROM {RECORDS} WHERE topic IN ('user-events', 'catalog')),
placed AS (
    SELECT *, ((coalesce(key_hash, partition_no) % 50 + 50) % 50)::INT AS target,
           max(created_at) OVER (PARTITION BY topic, partition_no ORDER BY log_offset) AS turn
    FROM copied LEFT JOIN {key_hashes("copied")} USING (msg_key)),
moved AS (
    SELECT *, row_number() OVER (
        PARTITION BY topic, target ORDER BY turn, partition_no, log_offset) - 1 AS place
    FROM placed),
readers AS (
    SELECT DISTINCT group_id, topic, unnest(range(50))::INT AS target FROM offset_commits
    WHERE topic IN ('user-events', 'catalog')),
judged AS (
    SELECT group_id, topic, target, place, coalesce(log_offset < next_offset, false) AS is_read,
           min(if(is_read, NULL, place)) OVER (PARTITION BY group_id, topic, target) AS first_unread
    FROM readers LEFT JOIN moved USING (topic, target)
    LEFT JOIN {COMMITTED_OFFSETS} USING (group_id, topic, partition_no))
SELECT group_id, topic, target AS partition_no, count(place) AS end_offset,
       coalesce(min(first_unread), end_offset) AS new_offset,
       count(place) FILTER (NOT is_read) AS unread,
       count(*) FILTER (is_read AND place > first_unread) AS reread
FROM judged GROUP BY 1, 2, 3
"""
