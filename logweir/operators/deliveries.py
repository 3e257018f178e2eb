"""Redeliveries: finding them, skipping them and explaining them.

A delivery is one consumer of a group handling one record. Crashes and rebalances make records
come again, so a group may have several deliveries of the same record.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    dense_rank,
    explode,
    first,
    greatest,
    lit,
    min_by,
    posexplode,
    regexp_extract_all,
    sequence,
    struct,
    when,
)

from logweir.functions.times import epoch_micros, floor_div
from logweir.operators.basics import first_per_group, union_all
from logweir.operators.joins import skew_safe_join, split_hot_keys
from logweir.operators.offsets import GROUP_PARTITION_KEY, bookmarks
from logweir.operators.ordered import (
    group_ordered,
    last_non_null,
    previous_row,
    row_number,
    running_max,
    running_sum,
)
from logweir.operators.records import PARTITION_COLUMNS, RECORD_ID_COLUMNS, data_records
from logweir.sources.intermediate import materialize_if_needed

GROUP_RECORD_KEY = ("group_id", *RECORD_ID_COLUMNS)
_ARRIVAL_ORDER = ("received_at", "delivery_id")
_TASK_ID_PATTERN = r"task-[0-9]*"


def get_first_deliveries(deliveries: DataFrame) -> DataFrame:
    """The earliest delivery of each record to each group."""
    return first_per_group(
        deliveries, ["log_offset", *GROUP_PARTITION_KEY], _ARRIVAL_ORDER
    )


def get_unprocessed_deliveries(deliveries: DataFrame, ledger: DataFrame) -> DataFrame:
    """The first delivery of each record that is missing from a ledger of processed records."""
    return get_first_deliveries(deliveries).join(
        ledger, list(GROUP_RECORD_KEY), "left_anti"
    )


def build_duplicate_report(*runs: DataFrame) -> DataFrame:
    """The records that a group handled more than once, over the deliveries of all given runs.

    A distinct count shuffles twice, which pays only for a record with too many deliveries for one
    task. All other records are shuffled once and counted in sorted order.
    """
    hot, usual = split_hot_keys(union_all(*runs), GROUP_RECORD_KEY)
    hot_totals = hot.groupBy(*GROUP_RECORD_KEY).agg(
        count("*").alias("times"),
        count_distinct("consumer_id").alias("consumers"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    )
    return union_all(_compute_totals_by_sort(usual), hot_totals).filter(
        col("times") > 1
    )


def _compute_totals_by_sort(deliveries: DataFrame) -> DataFrame:
    """Each record's totals, read off the last of its deliveries in order of their consumers."""
    by_consumer = Window.partitionBy("log_offset", *GROUP_PARTITION_KEY).orderBy(
        "consumer_id"
    )
    record = by_consumer.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Null is no consumer, but it takes the first rank.
    null_ranks = first("consumer_id").over(record).isNull().cast("bigint")
    totals = deliveries.select(
        *GROUP_RECORD_KEY,
        count("*").over(record).alias("times"),
        (dense_rank().over(by_consumer) - null_ranks).alias("consumers"),
        F.min("received_at").over(record).alias("first_at"),
        F.max("received_at").over(record).alias("last_at"),
        F.row_number().over(by_consumer).alias("number"),
    )
    return totals.filter(col("number") == col("times")).drop("number")


def delivery_audit(
    log: DataFrame, deliveries: DataFrame, commits: DataFrame
) -> DataFrame:
    """Per group and partition: the records handled once, again, never (skipped) or not yet."""
    audited = deliveries.select(*GROUP_PARTITION_KEY).distinct()
    positions = materialize_if_needed(
        audited.join(bookmarks(commits), list(GROUP_PARTITION_KEY), "left")
    )
    handled = deliveries.groupBy(*GROUP_RECORD_KEY).agg(count("*").alias("times"))
    never = col("times").isNull()
    passed = coalesce(col("log_offset") < col("next_offset"), lit(False))
    classes = {
        "handled_once": col("times") == 1,
        "handled_again": col("times") > 1,
        "skipped": never & passed,
        "pending": never & ~passed,
    }
    counts = (
        skew_safe_join(
            data_records(log), positions, PARTITION_COLUMNS, spread_by="log_offset"
        )
        .join(handled, list(GROUP_RECORD_KEY), "left")
        .groupBy(*GROUP_PARTITION_KEY)
        .agg(*(count_if(applies).alias(name) for name, applies in classes.items()))
    )
    report = positions.select(*GROUP_PARTITION_KEY).join(
        counts, list(GROUP_PARTITION_KEY), "left"
    )
    return report.fillna(0, list(classes))


def compute_worst_case_replay(deliveries: DataFrame, commits: DataFrame) -> DataFrame:
    """Per group and partition: the most work that a crash at the worst moment would have redone.

    A stretch is the deliveries between two commits. If the consumer dies at its end, the group
    goes back to its bookmark and handles again all its records from there up to the furthest one
    so far, which takes as long as each took the first time. A commit that does not move the
    bookmark therefore saves nothing, and one without a position is ignored.
    """
    saves = materialize_if_needed(
        commits.filter(col("next_offset").isNotNull())
        .groupBy(*GROUP_PARTITION_KEY, col("committed_at").alias("received_at"))
        .agg(F.max("next_offset").alias("next_offset"))
    )
    timeline = union_all(deliveries.select(*GROUP_RECORD_KEY, *_ARRIVAL_ORDER), saves)
    is_commit = col("delivery_id").isNull()
    stretches = materialize_if_needed(
        group_ordered(timeline, GROUP_PARTITION_KEY, _ARRIVAL_ORDER)
        .add(
            stretch=running_sum(is_commit),
            bookmark=last_non_null(col("next_offset")),
            reached=running_max(col("log_offset") + 1),
        )
        .rows()
        .filter(~is_commit)
        .groupBy(*GROUP_PARTITION_KEY, "stretch", "bookmark")
        .agg(F.max("reached").alias("reached"))
    )
    return (
        _sum_work_between_offsets(
            stretches, "bookmark", "reached", get_first_deliveries(deliveries)
        )
        .groupBy(*GROUP_PARTITION_KEY)
        .agg(
            count("*").alias("stretches"),
            avg("records").alias("mean_records"),
            F.max("records").alias("most_records"),
            F.max("work_ms").alias("most_work_ms"),
        )
    )


def _sum_work_between_offsets(
    stretches: DataFrame, low: str, high: str, handled: DataFrame
) -> DataFrame:
    """Each stretch's ``records`` and ``work_ms`` between two offsets, from their running totals."""
    edge = posexplode(array(low, high)).alias("is_high", "log_offset")
    edges = stretches.select(*GROUP_PARTITION_KEY, "stretch", edge)
    line = union_all(
        edges, materialize_if_needed(handled.select(*GROUP_RECORD_KEY, "process_ms"))
    )
    is_record = col("stretch").isNull()
    totals = {
        "records": running_sum(is_record),
        "work_ms": running_sum(col("process_ms")),
    }
    sign = 2 * col("is_high") - 1
    return (
        group_ordered(
            line, GROUP_PARTITION_KEY, ["log_offset", is_record, "stretch", "is_high"]
        )
        .add(**totals)
        .rows()
        .filter(~is_record)
        .groupBy(*GROUP_PARTITION_KEY, "stretch")
        .agg(
            *(greatest(F.sum(sign * col(name)), lit(0)).alias(name) for name in totals)
        )
    )


def find_partition_handoffs(deliveries: DataFrame) -> DataFrame:
    """Each move of a partition to another consumer, with the pause and the work done again.

    A tenure is an unbroken run of a partition's deliveries to one consumer.
    """
    moved = col("consumer_id") != col("before.consumer_id")
    pause = epoch_micros(col("received_at")) - epoch_micros(col("before.received_at"))
    handoff = struct(
        "delivery_id",
        col("before.consumer_id").alias("from_consumer"),
        col("consumer_id").alias("to_consumer"),
        floor_div(pause, 1000).alias("pause_ms"),
    )
    tenures = materialize_if_needed(
        group_ordered(deliveries, GROUP_PARTITION_KEY, _ARRIVAL_ORDER)
        .add(before=previous_row("consumer_id", "received_at"))
        .add(tenure=running_sum(moved))
        .rows()
        .select(*GROUP_RECORD_KEY, "tenure", when(moved, handoff).alias("handoff"))
    )

    tenure = [*GROUP_PARTITION_KEY, "tenure"]
    visits = tenures.groupBy(*GROUP_RECORD_KEY, "tenure").agg(count("*").alias("times"))
    total = visits.groupBy(*tenure).agg(F.sum("times").alias("records"))
    fresh = (
        visits.groupBy(*GROUP_RECORD_KEY)
        .agg(F.min("tenure").alias("tenure"), min_by("times", "tenure").alias("times"))
        .groupBy(*tenure)
        .agg(F.sum("times").alias("fresh"))
    )
    redone = col("records") - coalesce("fresh", lit(0))
    return (
        tenures.filter(col("handoff").isNotNull())
        .join(total, tenure)
        .join(fresh, tenure, "left")
        .select(*GROUP_PARTITION_KEY, "handoff.*", "records", redone.alias("redone"))
    )


def find_shared_task_consumers(
    deliveries: DataFrame, id_pattern: str = _TASK_ID_PATTERN
) -> DataFrame:
    """Each consumer of each task id that several received, with the number of ``consumers``."""
    handlers = _get_task_consumers(deliveries, id_pattern)
    counts = handlers.groupBy("task_id").agg(count("*").alias("consumers"))
    shared = materialize_if_needed(counts.filter(col("consumers") > 1))
    return skew_safe_join(handlers, shared, ["task_id"], spread_by="consumer_id")


def find_task_consumer_pairs(
    deliveries: DataFrame, id_pattern: str = _TASK_ID_PATTERN, block_size: int = 256
) -> DataFrame:
    """Each task id found in the messages, with every two consumers that both received it.

    The pairs are the result, so their number is as large as it has to be. Repeats are removed
    first, and a task's consumers are paired block by block so that no one task forms them all.
    """
    handlers = _get_task_consumers(deliveries, id_pattern)
    ranked = (
        group_ordered(handlers, ["task_id"], ["consumer_id"])
        .add(rank=row_number())
        .rows()
    )
    block = floor_div(col("rank") - 1, block_size)
    earlier = ranked.select(
        "task_id", col("consumer_id").alias("consumer_a"), block.alias("block")
    )
    later = ranked.filter(col("rank") > 1).select(
        "task_id",
        col("consumer_id").alias("consumer_b"),
        explode(sequence(lit(0), block)).alias("block"),
    )
    return (
        earlier.join(later.hint("merge"), ["task_id", "block"])
        .filter(col("consumer_a") < col("consumer_b"))
        .drop("block")
    )


def _get_task_consumers(deliveries: DataFrame, id_pattern: str) -> DataFrame:
    task = explode(regexp_extract_all("msg_value", lit(id_pattern), 0))
    return materialize_if_needed(
        deliveries.select(task.alias("task_id"), "consumer_id").distinct()
    )
