"""DuckDB reference SQL for the catalog queries."""

from logweir.plans.common_sql import OFFSET_BOUNDS, RECORDS, key_hashes

PRICE_FILE_INGEST = """
SELECT line_id, if(len(parts) > 1, 'catalog', 'catalog-dlq') AS topic,
       if(len(parts) > 1, nullif(parts[1], 'NULL'), NULL) AS msg_key,
       if(len(parts) > 1, nullif(array_to_string(parts[2:], ':'), 'NULL'), raw_line) AS msg_value
FROM (SELECT *, string_split(raw_line, ':') AS parts FROM price_lines)
"""

_LATEST_RECORDS = f"""(
    SELECT * FROM {RECORDS} WHERE topic = 'catalog' AND msg_key IS NOT NULL
    QUALIFY log_offset = max(log_offset) OVER (PARTITION BY partition_no, msg_key)
)"""

SEQUENCE_RECORDS = f"""
WITH feed AS ({PRICE_FILE_INGEST}),
ends AS (SELECT * FROM {OFFSET_BOUNDS} WHERE topic = 'catalog'),
placed AS (
    SELECT line_id, msg_key, msg_value,
           (key_hash % (SELECT greatest(max(partition_no) + 1, 1) FROM ends))::INT AS partition_no
    FROM feed JOIN {key_hashes("feed")} USING (msg_key))
SELECT line_id, partition_no,
       coalesce(end_offset, 0) + row_number() OVER (PARTITION BY partition_no ORDER BY line_id) - 1
           AS log_offset,
       msg_key, msg_value
FROM placed LEFT JOIN ends USING (partition_no)
"""

CATALOG_PRICE_MERGE = f"""
WITH stored AS (
    SELECT msg_key, last(msg_value ORDER BY created_at, partition_no) AS old_value
    FROM {_LATEST_RECORDS} GROUP BY msg_key),
fed AS (
    SELECT msg_key, last(msg_value ORDER BY line_id) AS fed_value, true AS is_fed
    FROM ({PRICE_FILE_INGEST}) WHERE msg_key IS NOT NULL GROUP BY msg_key)
SELECT msg_key, old_value, if(is_fed, fed_value, old_value) AS new_value,
       CASE WHEN old_value IS NULL THEN 'inserted' WHEN new_value IS NULL THEN 'deleted'
            WHEN old_value = new_value THEN 'unchanged' ELSE 'updated' END AS outcome
FROM stored FULL JOIN fed USING (msg_key) WHERE coalesce(old_value, new_value) IS NOT NULL
"""

CATALOG_TABLE_UPSERT = f"""
SELECT partition_no, msg_key, msg_value, log_offset FROM {_LATEST_RECORDS} WHERE msg_value IS NOT NULL
"""

STREAM_LATEST_PER_KEY = f"""
SELECT partition_no, msg_key, msg_value, log_offset, msg_value IS NULL AS deleted FROM {_LATEST_RECORDS}
"""

CATALOG_HISTORY = f"""
WITH changes AS (
    SELECT * FROM {RECORDS} WHERE topic = 'catalog' AND msg_key IS NOT NULL
    QUALIFY msg_value IS DISTINCT FROM
        lag(msg_value) OVER (PARTITION BY partition_no, msg_key ORDER BY log_offset))
SELECT partition_no, msg_key, msg_value, log_offset AS from_offset,
       lead(log_offset) OVER w AS to_offset, created_at AS valid_from,
       lead(created_at) OVER w AS valid_to,
       CASE WHEN to_offset IS NULL THEN 'current'
            WHEN lead(msg_value) OVER w IS NULL THEN 'deleted' ELSE 'replaced' END AS status
FROM changes WINDOW w AS (PARTITION BY partition_no, msg_key ORDER BY log_offset)
QUALIFY msg_value IS NOT NULL
"""
