"""Repartition live topics and migrate their committed offsets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from logweir.functions.key_hash import key_hash
from logweir.operators.basics import union_all
from logweir.operators.joins import skew_safe_join
from logweir.operators.offsets import GROUP_PARTITION_KEY, bookmarks
from logweir.operators.ordered import group_ordered, running_max
from logweir.operators.placement import assign_offsets
from logweir.operators.records import (
    PARTITION_COLUMNS,
    RECORD_ID_COLUMNS,
    to_outgoing_messages,
    data_records,
    filter_topics,
)
from logweir.sources.folders import Folder
from logweir.sources.intermediate import materialize, materialize_if_needed
from logweir.sources.topics import STORED_RECORD_SCHEMA, read_topics, write_topics

MOVED_RECORD = f"{STORED_RECORD_SCHEMA}, source_partition int, source_offset bigint"
_ORIGIN = ("topic", "source_partition", "source_offset")
_BOOKMARKS = """
    group_id string, topic string, partition_no int, end_offset bigint, new_offset bigint,
    unread bigint, reread bigint"""


def repartition_topics(
    topic_log: DataFrame,
    offset_commits: DataFrame,
    output: str,
    topics: Sequence[str],
    partitions: int = 50,
    dry_run: bool = False,
) -> DataFrame:
    """Copy topics to ``<output>/log`` with a new partition count and migrate committed offsets.

    Keyed records are partitioned by key hash, and unkeyed records by their source partition.
    Records from the same source partition keep their order. A group's ``new_offset`` points to its
    first unread record, so nothing is skipped, and ``reread`` counts the already consumed records
    after that offset.

    The log is published only after verifying that it contains every record exactly once, followed
    by ``<output>/bookmarks``. A rerun skips completed steps. Returns the migrated offsets.
    """
    if partitions < 1:
        raise ValueError(f"a topic needs at least one partition, not {partitions}")
    spark = topic_log.sparkSession
    records = data_records(topic_log, *topics)
    commits = filter_topics(offset_commits, *topics)
    if dry_run:
        return _migrate_committed_offsets(
            _new_places(records, partitions), commits, partitions
        )

    log_dir = Folder(spark, output) / "log"
    offsets_dir = Folder(spark, output) / "bookmarks"
    if not log_dir.exists():
        with log_dir.staged() as staging_path:
            source_records = to_outgoing_messages(records).withColumn(
                "in_txn", lit(False)
            )
            write_topics(
                source_records.join(_new_places(records, partitions), list(_ORIGIN)),
                staging_path,
            )
            _verify_repartitioned_records(
                read_topics(spark, staging_path, schema=MOVED_RECORD), source_records
            )
    if not offsets_dir.exists():
        with offsets_dir.staged() as staging_path:
            repartitioned = read_topics(spark, log_dir.path, schema=MOVED_RECORD)
            _migrate_committed_offsets(
                repartitioned, commits, partitions
            ).write.parquet(staging_path)
    return spark.read.schema(_BOOKMARKS).parquet(offsets_dir.path)


def _new_places(records: DataFrame, partitions: int) -> DataFrame:
    """Map each source record to its new partition and offset, without shuffling payloads."""
    target_partition = pmod(
        coalesce(key_hash(col("msg_key")), "partition_no"), lit(partitions)
    )
    assignments = materialize_if_needed(
        records.select(
            *RECORD_ID_COLUMNS, "created_at", target_partition.alias("target")
        )
    )
    # Timestamps can be out of order, but their running maximum is monotonic in offset order.
    max_created_at = running_max(col("created_at"))
    with_sort_key = to_outgoing_messages(
        group_ordered(assignments, PARTITION_COLUMNS, ["log_offset"])
        .add(turn=max_created_at)
        .rows()
    )
    partitioned = materialize_if_needed(
        with_sort_key.withColumnRenamed("target", "partition_no")
    )
    with_offsets = assign_offsets(
        partitioned, ["turn", "source_partition", "source_offset"]
    )
    return materialize(with_offsets.select(*_ORIGIN, "partition_no", "log_offset"))


def _verify_repartitioned_records(moved: DataFrame, source_records: DataFrame) -> None:
    content_hash = xxhash64("msg_key", "msg_value", "created_at").alias("content")
    signed_inputs = ((moved, 1), (source_records, -1))
    combined = union_all(
        *(
            df.select(*_ORIGIN, content_hash, lit(sign).alias("n"))
            for df, sign in signed_inputs
        )
    )
    count_diffs = combined.groupBy(*_ORIGIN, "content").agg(F.sum("n").alias("n"))
    if n_mismatches := count_diffs.filter(col("n") != 0).count():
        raise RuntimeError(
            f"{n_mismatches} records are missing from the new log, changed or repeated"
        )


def _migrate_committed_offsets(
    moved: DataFrame, commits: DataFrame, partitions: int
) -> DataFrame:
    subscriptions = commits.select("group_id", "topic").distinct()
    source_keys = ["topic", "source_partition"]
    group_partitions = (
        moved.select(*source_keys).distinct().join(subscriptions, "topic")
    )
    committed = group_partitions.join(
        to_outgoing_messages(bookmarks(commits)), ["group_id", *source_keys], "left"
    )

    is_unread = coalesce(col("source_offset") >= col("next_offset"), lit(True))
    partition_stats = (
        skew_safe_join(
            moved,
            materialize_if_needed(committed),
            source_keys,
            spread_by="source_offset",
        )
        .groupBy(*GROUP_PARTITION_KEY)
        .agg(
            count("*").alias("end_offset"),
            F.min(when(is_unread, col("log_offset"))).alias("new_offset"),
            count_if(is_unread).alias("unread"),
        )
    )
    all_partitions = explode(sequence(lit(0), lit(partitions - 1)))
    return (
        subscriptions.withColumn("partition_no", all_partitions)
        .join(partition_stats, list(GROUP_PARTITION_KEY), "left")
        .fillna(0, ["end_offset", "unread"])
        .withColumn("new_offset", coalesce("new_offset", "end_offset"))
        .withColumn("reread", col("end_offset") - col("new_offset") - col("unread"))
    )
