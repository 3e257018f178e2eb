"""DuckDB SQL equivalents of the user queries."""

from logweir.plans.common_sql import json_integer, json_object, json_text

_FRAMES = """(
    SELECT record_id, arrived_at, hex(frame_bytes) AS digits,
           if(digits LIKE '00________%', TRY_CAST('0x' || digits[3:10] AS BIGINT), NULL)
               AS writer_id,
           try(decode(unhex(digits[11:]))) AS body
    FROM user_frames
)"""

_VALIDATED_FRAMES = f"""(
    SELECT *, {json_integer("j", "id", "BIGINT")} AS id, {json_text("j", "name")} AS name,
           if(writer_id = 1, '', {json_text("j", "email")}) AS email,
           CASE WHEN writer_id IS NULL THEN 'not_framed'
                WHEN writer_id NOT IN (1, 2) THEN 'unknown_schema'
                WHEN j IS NULL THEN 'malformed'
                WHEN (j ->> '$.id') IS NULL THEN 'missing_id'
                WHEN id IS NULL THEN 'mistyped_id'
                WHEN (j ->> '$.name') IS NULL THEN 'missing_name'
                WHEN name IS NULL THEN 'mistyped_name'
                WHEN email IS NULL AND (j ->> '$.email') IS NOT NULL THEN 'mistyped_email'
           END AS reason
    FROM (SELECT *, {json_object("body")} AS j FROM {_FRAMES})
)"""

FRAMED_DECODE = f"""
SELECT record_id, TRY_CAST(writer_id AS INT) AS schema_id, if(reason IS NULL, id, NULL) AS id,
       if(reason IS NULL, name, NULL) AS name, if(reason IS NULL, email, NULL) AS email, reason
FROM {_VALIDATED_FRAMES}
"""

USERS_CONSUME = f"""
SELECT record_id, writer_id::INT AS schema_id, id, name, email FROM {_VALIDATED_FRAMES} WHERE reason IS NULL
"""

USERS_TABLE_FORWARD = f"""
SELECT id, name, writer_id::INT AS schema_id, record_id FROM {_VALIDATED_FRAMES} WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC, record_id DESC) = 1
"""

SCHEMA_CHANGE_IMPACT = f"""
SELECT reader_id, writer_id, frames, coalesce(missing = '', false) AS readable,
       defaulted, missing, dropped
FROM (SELECT writer_id, count(*) AS frames, unnest([1, 2, 3]) AS reader_id FROM {_FRAMES}
      WHERE writer_id IS NOT NULL GROUP BY writer_id)
LEFT JOIN (VALUES (1, 1, '', '', ''), (1, 2, '', '', 'email'),
                  (2, 1, 'email', '', ''), (2, 2, '', '', ''),
                  (3, 1, '', 'age', ''), (3, 2, '', 'age', 'email')
) AS fits(reader_id, writer_id, defaulted, missing, dropped) USING (reader_id, writer_id)
"""
