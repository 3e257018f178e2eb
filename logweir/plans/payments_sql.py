"""DuckDB SQL equivalents of the payment queries."""

from logweir.plans.common_sql import (
    COMMITTED_OFFSETS,
    OFFSET_BOUNDS,
    COMMITTED_RECORDS,
    RECORDS,
    json_integer,
    json_object,
)


def _validate_payments_sql(source_sql: str, value_column: str) -> str:
    return f"""(
    SELECT *, {json_integer("j", "amount_cents", "BIGINT")} AS cents,
           coalesce(cents BETWEEN 1 AND 1000000000000, false) AS is_valid
    FROM (SELECT *, {json_object(value_column)} AS j FROM {source_sql})
)"""


_PAYMENTS = _validate_payments_sql(f"{RECORDS} WHERE topic = 'payments'", "msg_value")

DEAD_LETTER_SPLIT = f"""
SELECT partition_no, log_offset, if(is_valid, 'payments', 'payments-dlq') AS target_topic,
       CASE WHEN is_valid THEN NULL WHEN msg_value IS NULL THEN 'null_value'
            WHEN j IS NULL THEN 'malformed' ELSE 'bad_amount' END AS reason,
       msg_key, msg_value
FROM {_PAYMENTS}
"""

DEAD_LETTER_REDRIVE = f"""
WITH repairs AS (
    SELECT * FROM {_validate_payments_sql("payment_corrections", "corrected_value")} WHERE is_valid
    QUALIFY row_number() OVER (
        PARTITION BY partition_no, log_offset ORDER BY corrected_at, correction_id) = 1)
SELECT partition_no, log_offset,
       if(correction_id IS NULL, 'payments-dlq', 'payments') AS target_topic, msg_key,
       coalesce(corrected_value, msg_value) AS msg_value, correction_id
FROM {_PAYMENTS} p LEFT JOIN repairs USING (partition_no, log_offset) WHERE NOT p.is_valid
"""

POISON_BACKLOG = f"""
SELECT group_id, partition_no, poison_offset,
       max(msg_value) FILTER (log_offset = poison_offset) AS poison_value,
       count(*) FILTER (is_valid AND log_offset < poison_offset) AS good_before,
       count(*) FILTER (is_valid AND log_offset > poison_offset) AS good_blocked,
       count(*) FILTER (NOT is_valid) - 1 AS more_poison
FROM (
    SELECT *, min(log_offset) FILTER (NOT is_valid) OVER (PARTITION BY group_id, partition_no)
                  AS poison_offset
    FROM {_PAYMENTS} JOIN {COMMITTED_OFFSETS} USING (topic, partition_no)
    WHERE next_offset IS NULL OR log_offset >= next_offset)
WHERE poison_offset IS NOT NULL GROUP BY 1, 2, 3
"""

POISON_RECOVERY = f"""
WITH starts AS (
    SELECT partition_no, coalesce(next_offset, start_offset) AS start_offset, end_offset
    FROM {OFFSET_BOUNDS} LEFT JOIN (SELECT * FROM {COMMITTED_OFFSETS} WHERE group_id = 'settlement')
        USING (topic, partition_no)
    WHERE topic = 'payments')
SELECT partition_no, start_offset,
       count(*) FILTER (log_offset >= start_offset AND is_valid) AS processed,
       count(*) FILTER (log_offset >= start_offset AND NOT is_valid) AS dead_lettered,
       greatest(start_offset, end_offset) AS new_offset
FROM starts LEFT JOIN {_PAYMENTS} USING (partition_no) GROUP BY ALL
"""

TRANSACTIONAL_PUBLISH = f"""
SELECT partition_no AS source_partition, log_offset AS source_offset,
       producer_id, msg_key, msg_value
FROM {_PAYMENTS} QUALIFY bool_and(is_valid) OVER (PARTITION BY producer_id)
"""

EXACTLY_ONCE_SETTLEMENT = f"""
SELECT msg_key AS account, count(*) AS payments, sum(cents)::BIGINT AS total_cents
FROM {_PAYMENTS} SEMI JOIN {COMMITTED_RECORDS} USING (topic, partition_no, log_offset)
WHERE is_valid GROUP BY msg_key
"""
