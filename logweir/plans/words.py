"""Word count queries on ``documents``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from logweir.operators import words
from logweir.operators.records import to_topic_records
from logweir.plans.scenario import create_temp_sink
from logweir.sources.tables import read_table, stream_table
from logweir.streaming.counts import count_words
from logweir.streaming.sink import await_termination, read_latest_updates


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize documents into one row per word, with its position in the document."""
    return words.tokenize(read_table(spark, data_dir, "documents"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word across all documents."""
    return words.word_counts(read_table(spark, data_dir, "documents"))


def count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's running count, with one row per occurrence."""
    return words.running_word_counts(read_table(spark, data_dir, "documents"))


def word_count_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming word count and return the latest update for each word."""
    sink = create_temp_sink(spark)
    await_termination(count_words(stream_table(spark, data_dir, "documents"), sink))
    return read_latest_updates(spark, sink.output)


def rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert documents to topic records keyed by word, with ``doc_id:word_no`` as the value."""
    word_position = concat_ws(":", "doc_id", "word_no")
    return to_topic_records(
        tokenize(spark, data_dir), "words", col("word"), word_position
    )
