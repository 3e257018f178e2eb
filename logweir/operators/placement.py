"""Assign partitions and offsets to outgoing messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, struct

from logweir.functions.key_hash import key_hash
from logweir.operators.joins import skew_safe_join
from logweir.operators.offsets import get_partition_bounds
from logweir.operators.ordered import group_ordered, row_number
from logweir.operators.records import PARTITION_COLUMNS, data_records
from logweir.sources.intermediate import fits_one_task, materialize_if_needed


def assign_partitions_by_key(messages: DataFrame, num_partitions: int) -> DataFrame:
    """Set ``partition_no`` from the key hash, so equal keys share a partition."""
    return messages.withColumn(
        "partition_no", key_hash(col("msg_key")) % num_partitions
    )


def assign_partitions_round_robin(
    messages: DataFrame, num_partitions: int, order_by: Sequence[str]
) -> DataFrame:
    """Assign each topic's messages to partitions round-robin, in send order."""
    numbered = (
        group_ordered(messages, ["topic"], order_by).add(_turn=row_number()).rows()
    )
    partition = ((col("_turn") - 1) % num_partitions).cast("int")
    return numbered.withColumn("partition_no", partition).drop("_turn")


def place(
    messages: DataFrame, num_partitions: int, order_by: Sequence[str]
) -> DataFrame:
    """Partition keyed messages by key hash and unkeyed messages round-robin."""
    if num_partitions < 1:
        raise ValueError(f"a topic needs at least one partition, not {num_partitions}")
    has_key = col("msg_key").isNotNull()
    return assign_partitions_by_key(
        messages.filter(has_key), num_partitions
    ).unionByName(
        assign_partitions_round_robin(
            messages.filter(~has_key), num_partitions, order_by
        )
    )


def assign_offsets(
    messages: DataFrame, order_by: Sequence[str], bounds: DataFrame | None = None
) -> DataFrame:
    """Assign offsets in send order, starting at 0 or at each partition's ``end_offset``."""
    numbered = (
        group_ordered(messages, PARTITION_COLUMNS, order_by)
        .add(_number=row_number())
        .rows()
    )
    offset = col("_number") - 1
    if bounds is not None:
        end_offsets = bounds.select(*PARTITION_COLUMNS, col("end_offset").alias("_end"))
        numbered = skew_safe_join(
            numbered, end_offsets, PARTITION_COLUMNS, spread_by="_number", how="left"
        )
        offset += coalesce("_end", lit(0))
    return numbered.withColumn("log_offset", offset).drop("_number", "_end")


def assign_partitions_and_offsets(
    messages: DataFrame,
    num_partitions: int,
    order_by: Sequence[str],
    existing_log: DataFrame | None = None,
) -> DataFrame:
    """Assign partitions with `place`, and offsets continuing from the end of ``existing_log``.

    ``order_by`` must uniquely identify a message within its topic. For large inputs, only these
    columns and the keys are sorted, and the payload is shuffled once to join it to its partition
    and offset. Messages already in the log are skipped, matching on ``producer_id``, ``topic``
    and the ``order_by`` columns.
    """
    partitioned = place(messages, num_partitions, order_by)
    bounds = None
    if existing_log is not None:
        bounds = materialize_if_needed(get_partition_bounds(existing_log))
        dedup_key = struct("producer_id", "topic", *order_by).alias("_sent_as")
        producers = messages.select("producer_id").distinct()
        existing_keys = existing_log.join(producers, "producer_id", "left_semi").select(
            dedup_key
        )
        partitioned = (
            partitioned.select("*", dedup_key)
            .join(existing_keys, "_sent_as", "left_anti")
            .drop("_sent_as")
        )
    if fits_one_task(messages):
        return assign_offsets(materialize_if_needed(partitioned), order_by, bounds)
    join_key = struct("topic", *order_by).alias("_message")
    numbered = assign_offsets(
        materialize_if_needed(partitioned.select(*PARTITION_COLUMNS, *order_by)),
        order_by,
        bounds,
    )
    assignments = numbered.select(join_key, "partition_no", "log_offset")
    return messages.select("*", join_key).join(assignments, "_message").drop("_message")


def compare_key_partitions(
    log: DataFrame, old_num_partitions: int, new_num_partitions: int
) -> DataFrame:
    """Compare each key's partition before and after a partition count change, per topic."""
    keys = (
        data_records(log)
        .filter(col("msg_key").isNotNull())
        .groupBy("topic", "msg_key")
        .agg(count("*").alias("records"))
        .withColumn("_hash", key_hash(col("msg_key")))
    )
    old = col("_hash") % old_num_partitions
    new = col("_hash") % new_num_partitions
    comparison = keys.withColumns(
        {"old_partition": old, "new_partition": new, "moved": old != new}
    )
    return comparison.drop("_hash")
