"""Streaming consumer lag alarms, each raised once and cleared once.

Lag is checked at fixed intervals, so a stopped group is detected as its partitions grow. It can
only change at a check with a new record or commit, so only these checks (*steps*) are evaluated.
There is at most one step per group, partition and check, so window sizes are bounded by elapsed
time rather than data volume.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lag,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.times import (
    epoch_micros,
    floor_to_multiple,
    from_micros,
    to_millis,
)
from logweir.operators.basics import last_per_group, union_all
from logweir.operators.offsets import GROUP_PARTITION_KEY
from logweir.operators.records import (
    PARTITION_COLUMNS,
    to_topic_records,
    from_json_values,
    json_value,
)
from logweir.sources.incremental import BatchTable
from logweir.sources.intermediate import materialize
from logweir.sources.topics import read_topics
from logweir.streaming.sink import Sink

ALARM_TOPIC = "lag-alert"

_ALARM_SCHEMA = """
    group_id string, topic string, partition_no int, alert_rule string, checked_at timestamp_ntz,
    status string, offset_lag bigint"""
# A step with no group advances a partition's end offset; one with no topic only advances the
# watermark. Finalized steps are compacted into one row per key with a null check_us.
_STEP_SCHEMA = """
    group_id string, topic string, partition_no int, check_us bigint, complete_us bigint,
    end_offset bigint, commit struct<committed_at: timestamp_ntz, next_offset: bigint>,
    first_rise_us bigint, last_rise_us bigint"""


def alarm_on_lag(
    topic_log: DataFrame,
    offset_commits: DataFrame,
    sink: Sink,
    clock_ticks: DataFrame | None = None,
    limit: int = 150,
    rising_for: timedelta = timedelta(minutes=30),
    check_every: timedelta = timedelta(minutes=10),
    lateness: timedelta = timedelta(0),
) -> StreamingQuery:
    """Raise and clear alarms for lag that exceeds a limit or keeps rising without a decrease.

    Both streams share a watermark. A check is finalized once either stream passes it by more than
    ``lateness``, or once a ``tick_at`` in ``clock_ticks`` marks both as complete up to that time.
    Rows that arrive after their check is finalized take effect from the next check.
    """
    period_us = 1000 * to_millis(check_every)

    def get_next_check_us(micros: Column) -> Column:
        return floor_to_multiple(micros, period_us) + period_us

    def to_steps(df: DataFrame, time_column: str, *columns: Column | str) -> DataFrame:
        preceding_us = epoch_micros(col(time_column)) - 1
        watermark_us = (preceding_us - 1000 * to_millis(lateness)).alias("complete_us")
        return df.select(
            *columns, get_next_check_us(preceding_us).alias("check_us"), watermark_us
        )

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        state_table = BatchTable(
            batch.sparkSession, f"{sink.checkpoint}/steps", _STEP_SCHEMA
        )
        previous_steps = state_table.read([batch_no - 1]).drop("batch_no")
        next_check_us = get_next_check_us(_get_watermark_us(previous_steps))
        new_steps = batch.withColumn("check_us", greatest("check_us", next_check_us))
        steps = materialize(_merge_steps(union_all(previous_steps, new_steps)))

        is_pending = coalesce(col("check_us") > _get_watermark_us(steps), lit(False))
        lag_metrics = materialize(_with_lag_metrics(steps.filter(~is_pending)))
        alarms = _detect_alarm_transitions(
            lag_metrics, limit, 1000 * to_millis(rising_for)
        )
        value = json_value(*alarms.columns)
        sink.store(
            to_topic_records(alarms, ALARM_TOPIC, col("group_id"), value), batch_no
        )

        latest_metrics = last_per_group(lag_metrics, GROUP_PARTITION_KEY, ["check_us"])
        finalized = union_all(
            latest_metrics, steps.filter(~is_pending & col("group_id").isNull())
        )
        state_table.append(
            _merge_steps(
                union_all(finalized.drop("check_us"), steps.filter(is_pending))
            ),
            batch_no,
        )

    valid_commits = offset_commits.filter(col("next_offset").isNotNull())
    commit = struct("committed_at", "next_offset").alias("commit")
    inputs = [
        to_steps(
            topic_log,
            "created_at",
            *PARTITION_COLUMNS,
            (col("log_offset") + 1).alias("end_offset"),
        ),
        to_steps(valid_commits, "committed_at", *GROUP_PARTITION_KEY, commit),
    ]
    if clock_ticks is not None:
        inputs.append(
            clock_ticks.select(epoch_micros(col("tick_at")).alias("complete_us"))
        )
    return sink.for_each_batch(union_all(*inputs), process_batch)


def read_lag_alarms(spark: SparkSession, output: str) -> DataFrame:
    """Read the raised and cleared alarm events published by `alarm_on_lag`."""
    return from_json_values(read_topics(spark, output, ALARM_TOPIC), _ALARM_SCHEMA)


def _get_watermark_us(steps: DataFrame) -> Column:
    return lit(steps.select(F.max("complete_us")).first()[0]).cast("bigint")


def _merge_steps(steps: DataFrame) -> DataFrame:
    value_columns = (
        "complete_us",
        "end_offset",
        "commit",
        "first_rise_us",
        "last_rise_us",
    )
    return steps.groupBy(*GROUP_PARTITION_KEY, "check_us").agg(
        *(F.max(name).alias(name) for name in value_columns)
    )


def _with_lag_metrics(steps: DataFrame) -> DataFrame:
    """Add ``offset_lag`` per group and partition, and its first and last rise since it decreased."""
    commits = steps.filter(col("group_id").isNotNull())
    end_offsets = steps.filter(col("group_id").isNull()).drop("group_id")
    group_end_offsets = end_offsets.join(
        commits.select(*GROUP_PARTITION_KEY).distinct(), list(PARTITION_COLUMNS)
    )

    running_window = Window.partitionBy(*GROUP_PARTITION_KEY).orderBy("check_us")
    since_decrease_window = Window.partitionBy(*GROUP_PARTITION_KEY, "falls").orderBy(
        "check_us"
    )
    raw_lag = col("end_offset") - col("commit.next_offset")
    rise_us = when(col("change") > 0, col("check_us"))
    return (
        _merge_steps(union_all(commits, group_end_offsets))
        .withColumns(
            {
                name: F.max(name).over(running_window)
                for name in ("end_offset", "commit")
            }
        )
        .withColumn("offset_lag", when(raw_lag < 0, 0).otherwise(raw_lag))
        .withColumn(
            "change", col("offset_lag") - lag("offset_lag").over(running_window)
        )
        .withColumn("falls", count_if(col("change") < 0).over(running_window))
        .withColumn(
            "first_rise_us",
            F.min(coalesce("first_rise_us", rise_us)).over(since_decrease_window),
        )
        .withColumn(
            "last_rise_us",
            F.max(coalesce("last_rise_us", rise_us)).over(since_decrease_window),
        )
        .drop("change", "falls")
    )


def _detect_alarm_transitions(
    lag_metrics: DataFrame, limit: int, rising_for_us: int
) -> DataFrame:
    """Return a RAISED or CLEARED row for each check at which a rule's result changes."""
    rules = {
        "over_limit": col("offset_lag") > limit,
        "rising": col("last_rise_us") - col("first_rise_us") >= rising_for_us,
    }
    rule_window = Window.partitionBy(*GROUP_PARTITION_KEY, "alert_rule").orderBy(
        "check_us"
    )
    return (
        lag_metrics.withColumns(
            {name: condition.eqNullSafe(True) for name, condition in rules.items()}
        )
        .unpivot(
            [*GROUP_PARTITION_KEY, "check_us", "offset_lag"],
            list(rules),
            "alert_rule",
            "holds",
        )
        .withColumn("held", lag("holds", default=False).over(rule_window))
        .filter((col("holds") != col("held")) & col("check_us").isNotNull())
        .select(
            *GROUP_PARTITION_KEY,
            "alert_rule",
            from_micros(col("check_us")).alias("checked_at"),
            when(col("holds"), "RAISED").otherwise("CLEARED").alias("status"),
            "offset_lag",
        )
    )
