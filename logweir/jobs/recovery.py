"""Consumer recovery jobs: skip, rewind and catch up on offsets. All are safe to rerun."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, greatest, lit

from logweir.operators.basics import first_per_group, union_all
from logweir.operators.deliveries import GROUP_RECORD_KEY, get_unprocessed_deliveries
from logweir.operators.joins import skew_safe_join
from logweir.operators.offsets import (
    OffsetReset,
    bookmarks,
    get_partition_bounds,
    reset_offsets,
    unread,
)
from logweir.operators.payments import route_dead_letters, validate_payments
from logweir.operators.records import (
    PARTITION_COLUMNS,
    RECORD_ID_COLUMNS,
    data_records,
    dead_letter_topic,
    filter_topics,
)
from logweir.sources.incremental import BatchTable, KeyedTable
from logweir.sources.intermediate import materialize_if_needed
from logweir.sources.tables import SCHEMAS
from logweir.sources.topics import (
    ROUTED_RECORD_SCHEMA,
    STORED_RECORD_SCHEMA,
    read_topics,
)

_SOURCE_OFFSET_COLUMNS = ["partition_no", "log_offset"]
_COMMITTED_OFFSETS_SCHEMA = "topic string, partition_no int, next_offset bigint"
_OFFSET_RANGES_SCHEMA = f"{_COMMITTED_OFFSETS_SCHEMA}, new_offset bigint"
_LEDGER_SCHEMA = "group_id string, topic string, partition_no int, log_offset bigint"


def reset_bookmarks(
    topic_log: DataFrame,
    offset_commits: DataFrame,
    reset: OffsetReset,
    output: str | None = None,
    group_id: str | None = None,
    topics: Sequence[str] = (),
) -> DataFrame:
    """Return the offset reset plan and, if ``output`` is given, write the new committed offsets.

    The reset applies to all consumer groups and topics unless ``group_id`` or ``topics`` is set.
    """
    log = filter_topics(topic_log, *topics)
    commits = filter_topics(offset_commits, *topics)
    if group_id is not None:
        commits = commits.filter(col("group_id") == group_id)
    reset_plan = reset_offsets(log, commits, {"reset": reset}).drop("reset_mode")
    if output:
        new_offsets = reset_plan.drop("old_offset").withColumnRenamed(
            "new_offset", "next_offset"
        )
        new_offsets.write.parquet(output)
    return reset_plan


def recover_group(
    topic_log: DataFrame,
    offset_commits: DataFrame,
    output: str,
    group_id: str,
    topic: str = "payments",
    dry_run: bool = False,
) -> DataFrame:
    """Drain a stalled group's payment backlog, dead-letter invalid records and return a report.

    Each run writes its planned offset ``ranges``, then the ``records``, then the new committed
    offsets (``bookmarks``). After a failure, the next run completes the same ranges, so no record
    is skipped even if the log has grown since. ``output`` must not be shared between groups.
    """
    spark = topic_log.sparkSession
    ranges_table = BatchTable(spark, f"{output}/ranges", _OFFSET_RANGES_SCHEMA)
    records_table = BatchTable(spark, f"{output}/records", ROUTED_RECORD_SCHEMA)
    offsets_table = BatchTable(spark, f"{output}/bookmarks", _COMMITTED_OFFSETS_SCHEMA)
    batch_no = offsets_table.next_batch_no()

    log = filter_topics(topic_log, topic)
    committed = bookmarks(offset_commits.filter(col("group_id") == group_id))
    ranges = _get_pending_offset_ranges(
        log, union_all(committed, offsets_table.read([batch_no - 1]))
    )
    if not dry_run:
        ranges_table.append(ranges, batch_no)
        ranges = ranges_table.read([batch_no]).drop("batch_no")
    backlog = unread(data_records(log), ranges).filter(
        col("log_offset") < col("new_offset")
    )
    records = route_dead_letters(validate_payments(backlog), topic)
    if not dry_run:
        records_table.append(records, batch_no, partition_by=["topic"])
        records = records_table.read([batch_no])
        offsets_table.append(
            ranges.select(*PARTITION_COLUMNS, col("new_offset").alias("next_offset")),
            batch_no,
        )

    counts = records.groupBy("partition_no").agg(
        count_if(col("topic") == topic).alias("processed"),
        count_if(col("topic") != topic).alias("dead_lettered"),
    )
    start_offset = col("next_offset").alias("start_offset")
    report = ranges.join(counts, "partition_no", "left").fillna(0)
    return report.select(
        "partition_no", start_offset, "processed", "dead_lettered", "new_offset"
    )


def redrive(
    spark: SparkSession, source: str, output: str, repair: str, topic: str = "payments"
) -> DataFrame:
    """Redrive the dead letters that pass validation after a repair, and return the rest.

    ``source`` is the output of a job that dead-letters payments, and ``repair`` is a SQL expression
    for the corrected ``msg_value``. Each record is redriven at most once, so different repairs
    can be tried in successive runs.
    """
    output_table = BatchTable(spark, output, ROUTED_RECORD_SCHEMA)
    dead_letters = read_topics(
        spark, source, dead_letter_topic(topic), schema=ROUTED_RECORD_SCHEMA
    )

    def get_pending() -> DataFrame:
        return dead_letters.join(
            filter_topics(output_table.read(), topic),
            _SOURCE_OFFSET_COLUMNS,
            "left_anti",
        )

    validated = validate_payments(get_pending().withColumn("msg_value", expr(repair)))
    repaired = route_dead_letters(validated.filter(col("reason").isNull()), topic)
    output_table.append(repaired, output_table.next_batch_no(), partition_by=["topic"])
    return get_pending()


def redrive_corrected(
    payment_corrections: DataFrame, source: str, output: str, topic: str = "payments"
) -> DataFrame:
    """Redrive each dead letter's earliest valid correction; return redriven and pending records.

    ``source`` is the output of a job that dead-letters payments, and is not modified. Unused
    corrections go to ``<topic>-corrections-dlq`` with a reason. Each run's output is committed
    atomically and serves as the next run's checkpoint, so reruns never lose or duplicate records.
    """
    spark = payment_corrections.sparkSession
    output_table = BatchTable(
        spark, output, f"{ROUTED_RECORD_SCHEMA}, correction_id bigint"
    )
    dead_letters = read_topics(
        spark, source, dead_letter_topic(topic), schema=ROUTED_RECORD_SCHEMA
    )

    def get_redriven_and_pending() -> tuple[DataFrame, DataFrame]:
        redriven = filter_topics(output_table.read(), topic)
        return redriven, dead_letters.join(
            redriven, _SOURCE_OFFSET_COLUMNS, "left_anti"
        )

    corrections = payment_corrections.withColumnRenamed("corrected_value", "msg_value")
    validated = materialize_if_needed(validate_payments(corrections))
    valid = validated.filter(col("reason").isNull())
    earliest = first_per_group(
        valid, _SOURCE_OFFSET_COLUMNS, ["corrected_at", "correction_id"]
    )
    pending = get_redriven_and_pending()[1].select(*_SOURCE_OFFSET_COLUMNS, "msg_key")
    repaired = materialize_if_needed(
        earliest.join(pending, _SOURCE_OFFSET_COLUMNS).withColumn("topic", lit(topic))
    )

    processed_ids = union_all(output_table.read(), repaired).select("correction_id")
    dlq_lookup = dead_letters.select(
        *_SOURCE_OFFSET_COLUMNS, "msg_key", lit("already_repaired").alias("otherwise")
    )
    unused = validated.join(processed_ids, "correction_id", "left_anti")
    unused = skew_safe_join(
        unused,
        dlq_lookup,
        _SOURCE_OFFSET_COLUMNS,
        spread_by="correction_id",
        how="left",
    ).withColumns(
        {
            "topic": lit(dead_letter_topic(f"{topic}-corrections")),
            "reason": coalesce("reason", "otherwise", lit("no_dead_letter")),
        }
    )
    records = union_all(repaired, unused).select(*dead_letters.columns, "correction_id")
    output_table.append(records, output_table.next_batch_no(), partition_by=["topic"])

    target_topic = col("topic").alias("target_topic")
    report = union_all(*get_redriven_and_pending())
    return report.select(
        *_SOURCE_OFFSET_COLUMNS, target_topic, "msg_key", "msg_value", "correction_id"
    )


def process_topic(
    topic_log: DataFrame,
    output: str,
    topic: str,
    run_no: int,
    since: datetime | None = None,
) -> None:
    """Upsert a topic's records into a table, replaying from ``since`` if it is given.

    Each partition rewinds to its first offset created at or after ``since``. A ``run_no`` that
    is already committed is skipped. See `processed_table`.
    """
    spark = topic_log.sparkSession
    log = filter_topics(topic_log, topic)
    records = data_records(log)
    if since:
        offsets_table = BatchTable(
            spark, f"{output}/bookmarks", _COMMITTED_OFFSETS_SCHEMA
        )
        offsets_table.append(
            get_partition_bounds(log, OffsetReset(since).place().alias("next_offset")),
            run_no,
        )
        records = unread(records, offsets_table.read([run_no]))
    columns = (
        *RECORD_ID_COLUMNS,
        "msg_key",
        "msg_value",
        "created_at",
        lit(run_no).alias("run_no"),
    )
    processed_table(spark, output).upsert(records.select(*columns), run_no)


def processed_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the `process_topic` output table, with the ``run_no`` that last wrote each record."""
    keys = ["log_offset", *PARTITION_COLUMNS]
    return KeyedTable(
        spark, f"{output}/table", f"{STORED_RECORD_SCHEMA}, run_no int", keys
    )


def process_new(deliveries: DataFrame, output: str) -> DataFrame:
    """Process and return the records not yet in the ledger, then add them to it."""
    spark = deliveries.sparkSession
    ledger = ledger_table(spark, output)
    output_table = BatchTable(spark, f"{output}/processed", SCHEMAS["deliveries"])
    batch_no = ledger.next_batch_no()
    if output_table.has(batch_no):
        # The previous run failed after writing its output, so add its records to the ledger first.
        ledger.append(output_table.read([batch_no]).select(*GROUP_RECORD_KEY), batch_no)
        batch_no += 1
    output_table.append(get_unprocessed_deliveries(deliveries, ledger.read()), batch_no)
    result = output_table.read([batch_no]).drop("batch_no")
    ledger.append(result.select(*GROUP_RECORD_KEY), batch_no)
    return result


def ledger_table(spark: SparkSession, output: str) -> BatchTable:
    """Return the ledger of records that `process_new` has processed for each consumer group."""
    return BatchTable(spark, f"{output}/ledger", _LEDGER_SCHEMA)


def _get_pending_offset_ranges(log: DataFrame, committed: DataFrame) -> DataFrame:
    """Return each partition's range from its highest committed offset up to ``new_offset``."""
    max_offsets = committed.groupBy(*PARTITION_COLUMNS).agg(
        F.max("next_offset").alias("next_offset")
    )
    range_start = coalesce("next_offset", "start_offset")
    return (
        get_partition_bounds(log)
        .join(max_offsets, list(PARTITION_COLUMNS), "left")
        .select(
            *PARTITION_COLUMNS,
            range_start.alias("next_offset"),
            greatest(range_start, "end_offset").alias("new_offset"),
        )
    )
