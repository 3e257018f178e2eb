"""The log queries in DuckDB SQL."""

from logweir.plans.common_sql import (
    COMMITTED_RECORDS,
    TRANSACTION_OUTCOMES,
    RECORDS,
    key_hashes,
)

LOG_SCAN = f"""
SELECT topic, partition_no, log_offset, msg_key, msg_value, created_at FROM {RECORDS}
WHERE topic IN ('user-events', 'global-events')
"""

LOG_SINK = "SELECT * FROM topic_log"

LOG_RANGE_READ = f"""
SELECT row_number() OVER (ORDER BY log_offset) AS position_no,
       log_offset, msg_key, msg_value, created_at
FROM {RECORDS} WHERE topic = 'catalog' AND partition_no = 0 AND log_offset >= 20
QUALIFY position_no <= 50
"""

TAKE_RECORDS = f"""
SELECT row_number() OVER (ORDER BY log_offset, topic, partition_no) AS position_no,
       topic, partition_no, log_offset, msg_key, msg_value
FROM {RECORDS} QUALIFY position_no <= 200
"""

RECORD_EXPORT = f"""
SELECT topic, partition_no, log_offset,
       'Partition:' || partition_no || chr(9) || coalesce(msg_key, 'null') || chr(9)
           || coalesce(msg_value, 'null') AS text_line
FROM {RECORDS}
"""

END_OFFSETS = """
SELECT topic, partition_no, min(log_offset) AS start_offset, max(log_offset) + 1 AS end_offset,
       count(*) - count(marker) AS data_records, count(marker) AS markers
FROM topic_log GROUP BY ALL
"""

ORDERED_REPLAY = f"""
SELECT topic, partition_no, log_offset,
       row_number() OVER (PARTITION BY topic, partition_no ORDER BY log_offset)
           AS partition_position,
       row_number() OVER (ORDER BY created_at, topic, partition_no, log_offset) AS overall_position,
       msg_key, msg_value
FROM {RECORDS}
"""

READ_COMMITTED = f"SELECT topic, partition_no, log_offset, msg_key, msg_value FROM {COMMITTED_RECORDS}"

TRANSACTION_REPORT = f"""
SELECT topic, partition_no, producer_id, min(log_offset) AS first_offset,
       max(log_offset) AS last_offset, count(*) AS records, marker_offset, outcome
FROM {TRANSACTION_OUTCOMES} WHERE in_txn GROUP BY ALL
"""

LATEST_PER_KEY = f"""
SELECT topic, partition_no, msg_key, msg_value, log_offset, created_at
FROM {RECORDS} WHERE msg_key IS NOT NULL
QUALIFY log_offset = max(log_offset) OVER (PARTITION BY topic, partition_no, msg_key)
    AND msg_value IS NOT NULL
"""

LOG_COMPACT = f"""
WITH keyed AS (
    SELECT *, max(created_at) OVER () AS present FROM {RECORDS}
    WHERE topic IN ('catalog', 'user-events')),
marked AS (
    SELECT *, bool_or(created_at >= present - INTERVAL 24 HOUR)
                  OVER (PARTITION BY topic, partition_no ORDER BY log_offset) AS in_tail
    FROM keyed)
SELECT topic, partition_no, log_offset, msg_key, msg_value, created_at FROM marked
QUALIFY in_tail OR (
    msg_key IS NOT NULL
    AND log_offset = max(log_offset) OVER (PARTITION BY topic, partition_no, msg_key, in_tail)
    AND (msg_value IS NOT NULL OR created_at >= present - INTERVAL 72 HOUR))
"""

RETENTION_FILTER = """
WITH sized AS (
    SELECT *, coalesce(strlen(msg_key), 0) + coalesce(strlen(msg_value), 0) AS size_bytes
    FROM topic_log)
SELECT topic, partition_no, log_offset, created_at, size_bytes,
       sum(size_bytes) OVER (PARTITION BY topic, partition_no ORDER BY log_offset DESC)::BIGINT
           AS bytes_to_end
FROM sized
QUALIFY bytes_to_end <= (SELECT sum(size_bytes) // count(DISTINCT (topic, partition_no)) FROM sized)
    AND created_at >= (SELECT max(created_at) FROM sized) - INTERVAL 7 DAY
"""

PUBLISH_EVENTS = f"""
WITH sent AS (
    SELECT *, row_number() OVER (ORDER BY created_at, partition_no, log_offset) AS send_no
    FROM ({LOG_SCAN})),
placed AS (
    SELECT topic, msg_key, msg_value, created_at, send_no,
           coalesce(key_hash, row_number() OVER (PARTITION BY topic, msg_key ORDER BY send_no) - 1)
               % 50 AS target
    FROM sent LEFT JOIN {key_hashes("sent")} USING (msg_key))
SELECT topic, target::INT AS partition_no,
       row_number() OVER (PARTITION BY topic, target ORDER BY send_no) - 1 AS log_offset,
       msg_key, msg_value, created_at
FROM placed
"""

KEY_PARTITION = f"""
SELECT topic, msg_key, count(*) AS records, (key_hash % 10)::INT AS old_partition,
       (key_hash % 50)::INT AS new_partition, key_hash % 10 <> key_hash % 50 AS moved
FROM {RECORDS} JOIN {key_hashes("topic_log")} USING (msg_key) GROUP BY ALL
"""

ROUND_ROBIN_PARTITION = f"""
SELECT topic, source_partition, source_offset, (turn % 3)::INT AS partition_no
FROM (SELECT topic, partition_no AS source_partition, log_offset AS source_offset,
             row_number() OVER (
                 PARTITION BY topic ORDER BY created_at, partition_no, log_offset) - 1
                 AS turn
      FROM {RECORDS})
"""

SUBSCRIBE_EVENTS = f"""
SELECT topic, partition_no, log_offset,
       'Received ' || topic || ' message - '
           || if(topic = 'user-events', 'key: ' || coalesce(msg_key, 'null') || ' ', '')
           || 'value: ' || coalesce(msg_value, 'null') AS message
FROM ({LOG_SCAN})
"""

SUBSCRIBE_FROM_LATEST = """
SELECT topic, partition_no, log_offset, msg_key, msg_value FROM topic_log
WHERE topic IN ('sensor-events', 'sensor-rr')
QUALIFY marker IS NULL AND '2025-03-08' <=
    min(created_at) OVER (PARTITION BY topic, partition_no ORDER BY log_offset DESC)
"""

COMPACTION_SAVINGS = f"""
SELECT topic, partition_no, count(*) AS keyed_records,
       count(msg_value) FILTER (is_last) AS live_keys,
       count(*) FILTER (is_last) - live_keys AS deleted_keys, sum(size)::BIGINT AS stored_bytes,
       sum(if(is_last AND msg_value IS NOT NULL, size, 0))::BIGINT AS live_bytes,
       1 - live_bytes / nullif(stored_bytes, 0) AS saved_share
FROM (SELECT *, strlen(msg_key) + coalesce(strlen(msg_value), 0) AS size,
             log_offset = max(log_offset) OVER same_key AS is_last
      FROM {RECORDS} WHERE msg_key IS NOT NULL
      WINDOW same_key AS (PARTITION BY topic, partition_no, msg_key))
GROUP BY 1, 2
"""
