"""Log maintenance jobs: compaction, retention, sorting and text export.

Each job writes to a new directory and does not modify its input.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from logweir.operators import changelog, retention
from logweir.operators.records import (
    PARTITION_COLUMNS,
    RECORD_ID_COLUMNS,
    data_records,
    filter_topics,
    add_replay_positions,
    text_line,
)
from logweir.sources.topics import write_topics


def compact_topics(
    topic_log: DataFrame,
    output: str,
    topics: Sequence[str],
    keep_recent: timedelta = timedelta(hours=24),
    keep_deletes: timedelta = timedelta(hours=72),
    as_of: datetime | None = None,
) -> None:
    """Write a compacted copy of keyed topics, dropping superseded records."""
    records = filter_topics(topic_log, *topics)
    write_topics(changelog.compact(records, keep_recent, keep_deletes, as_of), output)


def apply_retention(
    topic_log: DataFrame,
    output: str,
    max_age: timedelta = timedelta(days=7),
    max_bytes: int | None = None,
    as_of: datetime | None = None,
) -> None:
    """Write each partition's latest records within the age and size retention limits.

    ``max_bytes`` defaults to the mean partition size.
    """
    if max_bytes is None:
        max_bytes = retention.mean_partition_bytes(topic_log)
    write_topics(retention.retain(topic_log, max_age, max_bytes, as_of), output)


def write_in_order(topic_log: DataFrame, output: str) -> None:
    """Write each partition as numbered segments, one file per segment, sorted by offset."""
    partition_cols = [*PARTITION_COLUMNS, "segment"]
    # Adding replay positions already co-locates each segment, so the write needs no extra shuffle.
    sorted_df = add_replay_positions(topic_log).sortWithinPartitions(
        *partition_cols, "log_offset"
    )
    sorted_df.write.partitionBy(*partition_cols).parquet(output)


def export_text(
    topic_log: DataFrame,
    output: str,
    show_partition: bool = True,
    show_key: bool = True,
) -> DataFrame:
    """Export records as text files partitioned by topic, and return the formatted lines."""
    line = text_line(show_partition, show_key).alias("text_line")
    lines = data_records(topic_log).select(*RECORD_ID_COLUMNS, line)
    lines.select("topic", "text_line").write.partitionBy("topic").text(output)
    return lines
