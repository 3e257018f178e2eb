"""DuckDB SQL equivalents of the exact (non-approximate) traffic queries."""

from logweir.plans.common_sql import RECORDS

KEY_SKEW = f"""
SELECT topic, partition_no, sum(n)::BIGINT AS records,
       sum(n) / sum(sum(n)) OVER (PARTITION BY topic) AS topic_share,
       first(msg_key ORDER BY n DESC, msg_key) FILTER (msg_key IS NOT NULL) AS hottest_key,
       coalesce(max(n) FILTER (msg_key IS NOT NULL), 0) AS hottest_records
FROM (SELECT topic, partition_no, msg_key, count(*) AS n FROM {RECORDS} GROUP BY ALL)
GROUP BY topic, partition_no
"""

PARTITION_SIZING = f"""
WITH peaks AS (
    SELECT topic, date_trunc('second', created_at) AS peak_at, count(*) AS peak_per_s
    FROM {RECORDS} GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY topic ORDER BY peak_per_s DESC, peak_at) = 1)
SELECT topic, capacity, peak_per_s, peak_at, ceil(peak_per_s / capacity)::BIGINT AS min_partitions,
       5 * min_partitions AS suggested_partitions, current_partitions
FROM (SELECT *, unnest([10000, 10]) AS capacity FROM peaks)
JOIN (SELECT topic, count(DISTINCT partition_no) AS current_partitions FROM {RECORDS} GROUP BY 1)
    USING (topic)
"""

ORDER_AUDIT = f"""
WITH readings AS (
    SELECT *, regexp_replace(msg_value, '-reading-[0-9]+$', '') AS entity,
           TRY_CAST(regexp_extract(msg_value, '[0-9]+$') AS BIGINT) AS n
    FROM {RECORDS} WHERE topic IN ('sensor-events', 'sensor-rr')
        AND regexp_full_match(msg_value, '(?s).+-reading-[0-9]{{1,18}}'))
SELECT topic, entity, count(*) AS records, count(DISTINCT partition_no) AS partition_count,
       count(*) FILTER (n < earlier) AS out_of_order,
       partition_count = 1 AND out_of_order = 0 AS order_kept
FROM (SELECT *, lag(n) OVER (PARTITION BY topic, entity, partition_no ORDER BY log_offset)
                    AS earlier
      FROM readings)
GROUP BY topic, entity
"""

ACK_RECONCILE = f"""
SELECT producer_id, count(*) AS sent, count(*) FILTER (acked_offset >= 0) AS confirmed,
       count(*) FILTER (acked_offset < 0) AS unconfirmed,
       count(*) - count(acked_offset) AS unanswered, count(*) FILTER (copies = 0) AS lost,
       count(*) FILTER (copies = 0 AND acked_offset >= 0) AS lost_confirmed,
       count(*) FILTER (copies > 1) AS stored_twice
FROM (SELECT *, (SELECT count(*) FROM {RECORDS} r
                 WHERE r.message_id = s.message_id AND r.topic = s.topic) AS copies
      FROM (SELECT DISTINCT * FROM producer_sends) s)
GROUP BY producer_id
"""

THROUGHPUT_REPORT = """
WITH sends AS (
    SELECT *, if(isfinite(latency_ms), latency_ms, NULL) AS ms,
           epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER (
               PARTITION BY acks, linger_ms, batch_bytes, codec, producer_id ORDER BY sent_at) AS us
    FROM (SELECT DISTINCT * FROM producer_sends)),
settings AS (
    SELECT acks, linger_ms, batch_bytes, codec, count(*) AS records, sum(size_bytes) AS size,
           nullif(sum(us), 0) / 1e6 AS active, avg(ms) AS mean_ms, max(ms) AS max_ms,
           count(ms) AS n, list(ms ORDER BY ms NULLS LAST) AS sorted
    FROM sends GROUP BY ALL)
SELECT acks, linger_ms, batch_bytes, codec, records, records / active AS records_per_s,
       size / 1048576 / active AS mb_per_s, mean_ms, max_ms,
       sorted[(500 * n + 999) // 1000] AS p50_ms, sorted[(950 * n + 999) // 1000] AS p95_ms,
       sorted[(990 * n + 999) // 1000] AS p99_ms, sorted[(999 * n + 999) // 1000] AS p999_ms
FROM settings
"""

DROP_PRODUCER_RETRIES = f"""
SELECT topic, partition_no, log_offset, msg_key, msg_value, count(*) OVER message AS copies
FROM {RECORDS}
WINDOW message AS (PARTITION BY topic, partition_no, producer_id, message_id,
                   if(producer_id IS NULL OR message_id IS NULL, log_offset, NULL))
QUALIFY log_offset = min(log_offset) OVER message
"""
