"""DuckDB SQL equivalents of the word queries."""

TOKENIZE = r"""
SELECT doc_id, generate_subscripts(words, 1)::INT AS word_no, unnest(words) AS word
FROM (
    SELECT doc_id, lower(regexp_replace(text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS clean,
           [piece FOR piece IN regexp_split_to_array(clean, '[\x09-\x0d .?!;:/,"-]')
            IF regexp_matches(piece, '[^\x00-\x20]')] AS words
    FROM documents)
"""

WORD_COUNT = f"SELECT word, count(*) AS occurrences FROM ({TOKENIZE}) GROUP BY word"

WORD_COUNT_APP = f"""
SELECT 'stream-output' AS topic, word AS msg_key, occurrences::VARCHAR AS msg_value
FROM ({WORD_COUNT})
"""

COUNT_CHANGELOG = f"""
SELECT *, row_number() OVER (PARTITION BY word ORDER BY doc_id, word_no) AS running_count
FROM ({TOKENIZE})
"""

REKEY = f"""
SELECT 'words' AS topic, word AS msg_key, doc_id || ':' || word_no AS msg_value FROM ({TOKENIZE})
"""
