"""Read, transform and route log records.

A log row is identified by ``topic``, ``partition_no`` and ``log_offset``, and also has the columns
``msg_key``, ``msg_value``, ``created_at`` and ``marker``. A row with a marker ends a transaction.
It occupies an offset but is not a data record. Offsets may have gaps, and timestamps may be out
of order.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    inline,
    instr,
    left,
    lit,
    nullif,
    octet_length,
    struct,
    substr,
    to_json,
    when,
)

from logweir.functions.text import format_nullable
from logweir.operators.basics import union_all
from logweir.operators.ordered import (
    group_ordered,
    last_non_null,
    row_number,
    running_sum,
)
from logweir.sources.intermediate import materialize_if_needed

PARTITION_COLUMNS = ("topic", "partition_no")
RECORD_ID_COLUMNS = (*PARTITION_COLUMNS, "log_offset")
SEND_ORDER_COLUMNS = ("created_at", "source_partition", "source_offset")

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"}


def filter_topics(log: DataFrame, *topics: str) -> DataFrame:
    """Filter the log to the given topics, or return all rows if none are given."""
    return log.filter(col("topic").isin(*topics)) if topics else log


def data_records(log: DataFrame, *topics: str) -> DataFrame:
    """Apply `filter_topics` and exclude transaction markers."""
    return filter_topics(log, *topics).filter(col("marker").isNull())


def record_bytes() -> Column:
    """Return the size of a record's key and value in UTF-8 bytes, counting nulls as 0."""
    key_bytes, value_bytes = (
        coalesce(octet_length(name), lit(0)) for name in ("msg_key", "msg_value")
    )
    return key_bytes.cast("bigint") + value_bytes


def to_outgoing_messages(records: DataFrame) -> DataFrame:
    """Prepare records for republishing by renaming their partition and offset to source columns."""
    return records.withColumnsRenamed(
        {"partition_no": "source_partition", "log_offset": "source_offset"}
    )


def read_range(
    log: DataFrame, topic: str, partition_no: int, offset: int, count: int
) -> DataFrame:
    """Read a partition's first ``count`` records at or after ``offset``, adding ``position_no``."""
    in_range = (col("partition_no") == partition_no) & (col("log_offset") >= offset)
    return take_first(filter_topics(log, topic).filter(in_range), count)


def take_first(log: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` records with the lowest offsets, forming a prefix of each partition."""
    order_by = ["log_offset", *PARTITION_COLUMNS]
    first_records = data_records(log).orderBy(*order_by).limit(count)
    position = F.row_number().over(Window.orderBy(*order_by))
    return first_records.withColumn("position_no", position.cast("bigint"))


def add_replay_positions(log: DataFrame) -> DataFrame:
    """Number records by offset within each partition and by timestamp across the whole log.

    ``segment`` splits each partition into contiguous chunks small enough for one task to write.
    The global order is computed without the payload, so the payload is shuffled only once. Each
    global position is unioned in as a separate row, sorted just before its record and
    forward-filled.
    """
    records = data_records(log).select(
        *RECORD_ID_COLUMNS, "created_at", "msg_key", "msg_value"
    )
    by_time = group_ordered(records, [], ["created_at", *RECORD_ID_COLUMNS]).add(
        position=row_number()
    )
    combined = union_all(
        records,
        materialize_if_needed(by_time.rows().select(*RECORD_ID_COLUMNS, "position")),
    )
    is_record = col("position").isNull()
    by_offset = group_ordered(
        combined, PARTITION_COLUMNS, ["log_offset", is_record]
    ).add(
        overall_position=last_non_null(col("position")),
        partition_position=running_sum(is_record),
    )
    return by_offset.rows(chunk_as="segment").filter(is_record).drop("position")


def text_line(show_partition: bool = True, show_key: bool = True) -> Column:
    """Format a record as a tab-separated line, without quoting or escaping."""
    fields = [concat(lit("Partition:"), "partition_no")] if show_partition else []
    if show_key:
        fields.append(format_nullable(col("msg_key")))
    return concat_ws("\t", *fields, format_nullable(col("msg_value")))


def split_key_value(
    lines: DataFrame, topic: str, separator: str = ":", null_marker: str = "NULL"
) -> DataFrame:
    """Split each ``raw_line`` into a record key and value at the first separator.

    A key or value equal to ``null_marker`` becomes null. Lines without the separator are routed
    to the dead-letter topic with a null key.
    """
    line = col("raw_line")
    separator_pos = instr(line, separator)
    key = nullif(left(line, separator_pos - 1), lit(null_marker))
    value = nullif(substr(line, separator_pos + len(separator)), lit(null_marker))
    return lines.withColumns(
        {
            "topic": topic_or_dead_letter(topic, separator_pos > 0),
            "msg_key": when(separator_pos > 0, key),
            "msg_value": when(separator_pos > 0, value).otherwise(line),
        }
    )


def to_topic_records(
    df: DataFrame, topic: str, key: Column, value: Column, *extra_columns: str
) -> DataFrame:
    """Convert rows to topic records with string keys and values, keeping ``extra_columns``."""
    return df.select(
        lit(topic).alias("topic"),
        key.cast("string").alias("msg_key"),
        value.cast("string").alias("msg_value"),
        *extra_columns,
    )


def json_value(*columns: str) -> Column:
    """Serialize the given columns as a JSON message with ISO-8601 timestamps."""
    return to_json(struct(*columns), _JSON_OPTIONS)


def from_json_values(records: DataFrame, schema: str) -> DataFrame:
    """Deserialize ``msg_value`` into columns. This is the inverse of `json_value`."""
    return records.select(inline(array(from_json("msg_value", schema, _JSON_OPTIONS))))


def apply_topic_handlers(
    log: DataFrame, topics: Sequence[str], handlers: Mapping[str, Column]
) -> DataFrame:
    """Return the records of the given topics with a ``message`` computed by each topic's handler."""
    if not topics:
        raise ValueError("subscribe to at least one topic")
    if unhandled := [topic for topic in topics if topic not in handlers]:
        raise ValueError(f"no handler for topic {', '.join(unhandled)}")
    handler_exprs = (when(col("topic") == topic, handlers[topic]) for topic in topics)
    return data_records(log, *topics).withColumn("message", coalesce(*handler_exprs))


def dead_letter_topic(topic: str) -> str:
    """Return the dead-letter topic name for ``topic``."""
    return f"{topic}-dlq"


def topic_or_dead_letter(topic: str, is_valid: Column) -> Column:
    """Return ``topic`` for valid records and its dead-letter topic otherwise."""
    return when(is_valid, topic).otherwise(dead_letter_topic(topic))
