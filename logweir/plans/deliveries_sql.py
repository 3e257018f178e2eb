"""DuckDB reference SQL for the delivery queries."""

from logweir.plans.common_sql import COMMITTED_OFFSETS, RECORDS

DUPLICATE_REPORT = """
SELECT group_id, topic, partition_no, log_offset, count(*) AS times,
       count(DISTINCT consumer_id) AS consumers,
       min(received_at) AS first_at, max(received_at) AS last_at
FROM deliveries GROUP BY ALL HAVING count(*) > 1
"""

DELIVERY_AUDIT = f"""
SELECT group_id, topic, partition_no,
       count(*) FILTER (times = 1) AS handled_once, count(*) FILTER (times > 1) AS handled_again,
       count(*) FILTER (times IS NULL AND log_offset < next_offset) AS skipped,
       count(log_offset) - handled_once - handled_again - skipped AS pending
FROM (SELECT DISTINCT group_id, topic, partition_no FROM deliveries)
LEFT JOIN {COMMITTED_OFFSETS} USING (group_id, topic, partition_no)
LEFT JOIN {RECORDS} USING (topic, partition_no)
LEFT JOIN (SELECT group_id, topic, partition_no, log_offset, count(*) AS times
           FROM deliveries GROUP BY ALL) USING (group_id, topic, partition_no, log_offset)
GROUP BY 1, 2, 3
"""

REBALANCE_HANDOFFS = """
WITH steps AS (
    SELECT *, row_number() OVER w AS place, lag(consumer_id) OVER w AS earlier_consumer,
           epoch_us(received_at) - lag(epoch_us(received_at)) OVER w AS pause_us
    FROM deliveries
    WINDOW w AS (PARTITION BY group_id, topic, partition_no ORDER BY received_at, delivery_id)),
tenures AS (
    SELECT *, count(*) FILTER (consumer_id <> earlier_consumer)
                  OVER (PARTITION BY group_id, topic, partition_no ORDER BY place) AS tenure
    FROM steps)
SELECT group_id, topic, partition_no, arg_min(delivery_id, place) AS delivery_id,
       arg_min(earlier_consumer, place) AS from_consumer, min(consumer_id) AS to_consumer,
       arg_min(pause_us, place) // 1000 AS pause_ms, count(*) AS records,
       count(*) FILTER (first_tenure < tenure) AS redone
FROM (SELECT *, min(tenure) OVER (PARTITION BY group_id, topic, partition_no, log_offset)
                    AS first_tenure FROM tenures)
WHERE tenure > 0 GROUP BY group_id, topic, partition_no, tenure
"""

REPROCESSED_BY_BOTH = """
WITH handled AS (
    SELECT DISTINCT unnest(regexp_extract_all(msg_value, 'task-[0-9]*')) AS task_id, consumer_id
    FROM deliveries WHERE group_id = 'workers')
SELECT task_id, a.consumer_id AS consumer_a, b.consumer_id AS consumer_b
FROM handled a JOIN handled b USING (task_id) WHERE a.consumer_id < b.consumer_id
"""

STALLED_CONSUMERS = """
WITH pieces AS (
    SELECT group_id, consumer_id, received_at, topic, partition_no,
           min(log_offset) AS first_offset, count(*) AS records,
           sum(sum(coalesce(process_ms, 0)))
               OVER (PARTITION BY group_id, consumer_id, received_at)::BIGINT AS work_ms
    FROM deliveries GROUP BY 1, 2, 3, 4, 5)
SELECT pieces.*, work_ms > coalesce(max_poll_interval_ms, 5000) AS overran,
       first_offset IS NOT DISTINCT FROM lag(first_offset) OVER (
           PARTITION BY pieces.group_id, topic, partition_no ORDER BY received_at, consumer_id)
           AS repeated
FROM pieces LEFT JOIN group_members USING (consumer_id) QUALIFY overran OR repeated
"""

CONSUMER_LOAD = """
SELECT group_id, consumer_id,
       count(DISTINCT (topic, partition_no)) FILTER (topic IS NOT NULL) AS partition_count,
       count(delivery_id) AS records, coalesce(sum(process_ms), 0)::BIGINT AS work_ms,
       count(joined_at) > 0 AS listed
FROM deliveries FULL JOIN group_members USING (group_id, consumer_id) GROUP BY 1, 2
"""

FETCH_DELAY_REPORT = """
SELECT consumer_id, received_at, count(*) AS records,
       avg(epoch_us(received_at) - epoch_us(created_at)) / 1000 AS mean_wait_ms,
       max(epoch_us(received_at) - epoch_us(created_at)) / 1000 AS max_wait_ms,
       fetch_min_bytes, fetch_max_wait_ms
FROM deliveries LEFT JOIN group_members USING (consumer_id) GROUP BY ALL
"""

IDEMPOTENT_CONSUMER = """
SELECT group_id, topic, partition_no, log_offset, delivery_id, consumer_id, received_at, msg_value
FROM deliveries QUALIFY 1 = row_number() OVER (
    PARTITION BY group_id, topic, partition_no, log_offset ORDER BY received_at, delivery_id)
"""

# Assumes the deliveries span less than the 30-day deduplication window.
STREAM_DEDUP = (
    "SELECT DISTINCT group_id, topic, partition_no, log_offset FROM deliveries"
)

SKIP_PROCESSED = f"""
SELECT * EXCLUDE (received_at) FROM ({IDEMPOTENT_CONSUMER}) WHERE received_at >= '2025-03-08'
"""

STREAM_OVERDUE_TASKS = f"""
SELECT partition_no, log_offset, msg_value, created_at + INTERVAL 5 SECOND AS due_at
FROM {RECORDS} t WHERE topic = 'tasks' AND NOT EXISTS (
    SELECT 1 FROM deliveries d
    WHERE group_id = 'workers' AND d.topic = t.topic AND d.partition_no = t.partition_no
      AND d.log_offset = t.log_offset
      AND received_at BETWEEN t.created_at AND t.created_at + INTERVAL 5 SECOND)
"""

COMMIT_EXPOSURE = """
WITH progress AS (
    SELECT *, max(log_offset) OVER (PARTITION BY group_id, topic, partition_no ORDER BY received_at)
        AS furthest
    FROM deliveries),
stretches AS (
    SELECT d.group_id, d.topic, d.partition_no, committed_at, bookmark, max(furthest) AS furthest
    FROM progress d ASOF LEFT JOIN (
        SELECT * EXCLUDE (next_offset), max(next_offset) AS bookmark FROM offset_commits
        WHERE next_offset IS NOT NULL GROUP BY ALL) c
        ON c.group_id = d.group_id AND c.topic = d.topic AND c.partition_no = d.partition_no
        AND received_at >= committed_at
    GROUP BY ALL),
firsts AS (
    SELECT * FROM deliveries QUALIFY 1 = row_number() OVER (
        PARTITION BY group_id, topic, partition_no, log_offset ORDER BY received_at, delivery_id))
SELECT group_id, topic, partition_no, count(*) AS stretches, avg(records) AS mean_records,
       max(records) AS most_records, max(work_ms)::BIGINT AS most_work_ms
FROM (
    SELECT s.group_id, s.topic, s.partition_no, count(log_offset) AS records,
           greatest(sum(process_ms), 0) AS work_ms
    FROM stretches s LEFT JOIN firsts f
        ON f.group_id = s.group_id AND f.topic = s.topic AND f.partition_no = s.partition_no
        AND log_offset BETWEEN coalesce(bookmark, -9223372036854775807) AND furthest
    GROUP BY 1, 2, 3, committed_at)
GROUP BY 1, 2, 3
"""

SHARED_TASK_HANDLERS = """
SELECT *, count(*) OVER (PARTITION BY task_id) AS consumers
FROM (SELECT DISTINCT unnest(regexp_extract_all(msg_value, 'task-[0-9]*')) AS task_id, consumer_id
      FROM deliveries WHERE group_id = 'workers')
QUALIFY consumers > 1
"""

MESSAGE_TRACE = f"""
SELECT message_id, group_id, topic,
       count(DISTINCT [partition_no, log_offset]) FILTER (log_offset IS NOT NULL) AS copies,
       count(delivery_id) AS handled,
       (floor(epoch_us(min(received_at)) / 1000) - floor(epoch_us(min(sent_at)) / 1000))::BIGINT
           AS end_to_end_ms,
       CASE WHEN copies = 0 THEN 'lost' WHEN handled = 1 THEN 'once'
            WHEN handled > 1 THEN 'repeated'
            WHEN bool_and(coalesce(log_offset < next_offset, false)) THEN 'skipped'
            ELSE 'pending' END AS outcome
FROM (SELECT DISTINCT message_id, topic, sent_at FROM producer_sends)
LEFT JOIN (SELECT DISTINCT group_id, topic FROM deliveries) USING (topic)
LEFT JOIN {RECORDS} USING (message_id, topic)
LEFT JOIN deliveries USING (group_id, topic, partition_no, log_offset)
LEFT JOIN {COMMITTED_OFFSETS} USING (group_id, topic, partition_no)
GROUP BY 1, 2, 3
"""

POLL_SIZE_ADVICE = """
SELECT polls.group_id, max_poll_records, coalesce(max_poll_interval_ms, 5000) AS deadline_ms,
       count(*) AS polls, count(*) FILTER (work_ms > coalesce(max_poll_interval_ms, 5000))
           AS overruns,
       max(longest) AS slowest_ms,
       if(slowest_ms > 0, floor(deadline_ms / slowest_ms)::BIGINT, NULL) AS safe_poll_records,
       if(slowest_ms > 0, max_poll_records * slowest_ms::BIGINT, NULL) AS safe_deadline_ms
FROM (SELECT group_id, consumer_id, received_at, sum(process_ms) AS work_ms,
             max(process_ms) AS longest FROM deliveries GROUP BY ALL) polls
LEFT JOIN group_members USING (consumer_id) GROUP BY 1, 2, 3
"""
