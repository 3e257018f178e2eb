"""Shared DuckDB SQL fragments for the reference queries."""

RECORDS = "(SELECT * FROM topic_log WHERE marker IS NULL)"

OFFSET_BOUNDS = """(
    SELECT topic, partition_no, min(log_offset) AS start_offset, max(log_offset) + 1 AS end_offset
    FROM topic_log GROUP BY ALL
)"""

COMMITTED_OFFSETS = """(
    SELECT group_id, topic, partition_no, next_offset FROM offset_commits
    QUALIFY 1 = row_number() OVER (
        PARTITION BY group_id, topic, partition_no
        ORDER BY committed_at DESC, next_offset DESC NULLS LAST)
)"""

# All data records, with the marker that commits or aborts each transactional record.
TRANSACTION_OUTCOMES = """(
    SELECT *, CASE WHEN NOT in_txn THEN 'none' WHEN next_marker = 'COMMIT' THEN 'committed'
                   WHEN next_marker IS NULL THEN 'open' ELSE 'aborted' END AS outcome
    FROM (
        SELECT *, first_value(marker IGNORE NULLS) OVER later AS next_marker,
               min(log_offset) FILTER (marker IS NOT NULL) OVER later AS marker_offset
        FROM topic_log
        WINDOW later AS (PARTITION BY topic, partition_no, producer_id ORDER BY log_offset
                         ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
    WHERE marker IS NULL
)"""

COMMITTED_RECORDS = f"""(
    SELECT * FROM {TRANSACTION_OUTCOMES}
    QUALIFY outcome IN ('none', 'committed')
        AND NOT bool_or(outcome = 'open')
            OVER (PARTITION BY topic, partition_no ORDER BY log_offset)
)"""


def iso_time(expr: str) -> str:
    """Build SQL that parses a full ISO-8601 timestamp with a time zone to UTC, or yields null."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)"
    utc_timestamp = f"make_timestamp(epoch_us(TRY_CAST({expr} AS TIMESTAMPTZ)))"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {utc_timestamp} END"


def json_object(expr: str) -> str:
    """Build SQL that yields ``expr`` if it is a valid JSON object, and null otherwise."""
    return f"CASE WHEN json_valid({expr}) AND regexp_matches({expr}, '^\\s*[{{]') THEN {expr} END"


def json_text(document: str, path: str) -> str:
    """Build SQL that extracts the JSON string at ``path``, or null if missing or not a string."""
    is_string = f"json_type({document}, '$.{path}') = 'VARCHAR'"
    return f"CASE WHEN {is_string} THEN {document} ->> '$.{path}' END"


def json_integer(document: str, path: str, sql_type: str) -> str:
    """Build SQL that extracts the unquoted JSON integer at ``path`` if it fits ``sql_type``, or null."""
    is_integer = f"json_type({document}, '$.{path}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST({document} ->> '$.{path}' AS {sql_type}) END"


def key_hashes(relation: str) -> str:
    """Build SQL that computes the masked MurmurHash2 of each distinct ``msg_key`` in ``relation``."""
    multiply_by_m = f"* {0x5BD1E995} % {2**32}"
    return f"""(
    WITH encoded AS (
        SELECT DISTINCT msg_key, hex(encode(msg_key)) || '00000000' AS digits,
               octet_length(encode(msg_key)) AS n
        FROM {relation} WHERE msg_key IS NOT NULL),
    split AS (
        SELECT msg_key, n,
               [list_sum([('0x' || digits[8 * w + 2 * b + 1:8 * w + 2 * b + 2])::BIGINT << (8 * b)
                          FOR b IN range(4)])::BIGINT FOR w IN range(n // 4 + 1)] AS words
        FROM encoded),
    folded AS (
        SELECT msg_key, n, words[-1] AS tail, list_reduce(
            [xor({0x9747B28C}, n)]
                || [xor(k, k >> 24) {multiply_by_m} FOR k IN [w {multiply_by_m} FOR w IN words[:-2]]],
            lambda h, k: xor(h {multiply_by_m}, k)) AS h
        FROM split)
    SELECT msg_key, if(n % 4 = 0, h, xor(h, tail) {multiply_by_m}) AS h1,
           xor(h1, h1 >> 13) {multiply_by_m} AS h2, xor(h2, h2 >> 15) % {2**31} AS key_hash
    FROM folded
)"""
