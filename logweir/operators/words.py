"""Tokenization and word counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
)

from logweir.functions.text import words
from logweir.operators.ordered import group_ordered, row_number
from logweir.sources.intermediate import materialize_if_needed

# Spark reads stored rows in batches of thousands, so chunk long documents to keep rows small.
_WORDS_PER_CHUNK = 64


def tokenize(documents: DataFrame, reused: bool = False) -> DataFrame:
    """Explode ``text`` into one row per word, with its ``doc_id`` and 1-based position.

    Set ``reused`` if the result is read more than once. The text is then tokenized once and
    materialized in chunks, which avoids reading an ID and a position for every word.
    """
    start_position = lit(1)
    tokens = words(col("text"))
    if reused:
        documents = materialize_if_needed(_split_into_chunks(documents), "zstd")
        start_position = col("first_no")
        tokens = col("passage")
    exploded_tokens = posexplode(tokens).alias("index", "word")
    word_rows = documents.select(
        "doc_id", start_position.alias("first_no"), exploded_tokens
    )
    return word_rows.select(
        "doc_id", (col("index") + col("first_no")).alias("word_no"), "word"
    )


def _split_into_chunks(documents: DataFrame) -> DataFrame:
    """Split each document into word chunks (``passage``) with start positions (``first_no``)."""
    tokenized = documents.select("doc_id", words(col("text")).alias("words"))
    chunk_starts = sequence(
        lit(1), greatest(size("words"), lit(1)), lit(_WORDS_PER_CHUNK)
    )
    chunk = F.slice("words", "first_no", _WORDS_PER_CHUNK).alias("passage")
    return tokenized.withColumn("first_no", explode(chunk_starts)).select(
        "doc_id", "first_no", chunk
    )


def word_counts(messages: DataFrame, column: str = "text") -> DataFrame:
    """Count the occurrences of each word. Supports streaming DataFrames."""
    word_rows = messages.select(explode(words(col(column))).alias("word"))
    return word_rows.groupBy("word").agg(count("*").alias("occurrences"))


def running_word_counts(documents: DataFrame) -> DataFrame:
    """Return one row per word occurrence, with the running count for that word."""
    occurrences = group_ordered(
        tokenize(documents, reused=True), ["word"], ["doc_id", "word_no"]
    )
    return occurrences.add(running_count=row_number()).rows()
