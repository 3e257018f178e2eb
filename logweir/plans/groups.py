"""Consumer group offset and lag queries over ``topic_log`` and ``offset_commits``."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from logweir.jobs import recovery
from logweir.jobs.repartitioning import repartition_topics
from logweir.operators import lag, offsets, retention
from logweir.operators.offsets import OffsetReset
from logweir.operators.records import RECORD_ID_COLUMNS
from logweir.plans.scenario import REWIND_TO, create_temp_sink
from logweir.sources.folders import new_temp_path
from logweir.sources.intermediate import materialize_if_needed
from logweir.sources.tables import Table, read_table, read_tables, stream_table
from logweir.streaming.lag import monitor_lag, read_lag
from logweir.streaming.lag_alarms import alarm_on_lag, read_lag_alarms
from logweir.streaming.replay import EndOfInput, Replay
from logweir.streaming.sink import await_termination

_RESET_STRATEGIES = {
    "earliest": OffsetReset("earliest"),
    "latest": OffsetReset("latest"),
    "to_offset": OffsetReset(200),
    "shift_forward": OffsetReset(shift=1),
    "shift_back": OffsetReset(shift=-100),
    "to_datetime": OffsetReset(REWIND_TO),
}


def resume_from_commit(
    spark: SparkSession, data_dir: str, auto_offset_reset: str = "earliest"
) -> DataFrame:
    """Return each group's unconsumed records.

    ``auto_offset_reset`` (``earliest`` or ``latest``) applies when there is no committed offset.
    """
    unconsumed_records = offsets.get_unconsumed_records(
        *_read_log_and_commits(spark, data_dir), auto_offset_reset
    )
    return unconsumed_records.select(
        "group_id", *RECORD_ID_COLUMNS, "msg_key", "msg_value"
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consumer lag per group and partition."""
    return lag.consumer_lag(*_read_log_and_commits(spark, data_dir))


def lag_monitor_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming lag monitor over the log and commits, and return the final lag."""
    sink = create_temp_sink(spark)
    streams = (
        stream_table(spark, data_dir, name) for name in ("topic_log", "offset_commits")
    )
    await_termination(monitor_lag(*streams, sink))
    return read_lag(spark, sink.output)


def catch_up_estimate(
    spark: SparkSession, data_dir: str, lookback: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Return each group's lag trend and estimated time to catch up."""
    return lag.estimate_catch_up_times(
        *_read_log_and_commits(spark, data_dir), lookback
    )


def lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's lag at every offset commit."""
    return lag.lag_history(*_read_log_and_commits(spark, data_dir))


def lag_alerts(
    spark: SparkSession,
    data_dir: str,
    lag_threshold: int = 150,
    min_rise_duration: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Return commits where lag exceeded the threshold or had risen for ``min_rise_duration``."""
    return lag.find_lag_alerts(
        materialize_if_needed(lag_history(spark, data_dir)),
        lag_threshold,
        min_rise_duration,
    )


def lag_alert_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log and commits, and return the lag alerts the streaming job raises and clears."""
    sink = create_temp_sink(spark)
    end_of_input = EndOfInput(spark)
    tables = (
        Table.within(spark, data_dir, name) for name in ("topic_log", "offset_commits")
    )
    job = partial(alarm_on_lag, clock_ticks=end_of_input.stream())
    Replay(*tables).run_in_step(job, sink, at_end=end_of_input.announce)
    return read_lag_alarms(spark, sink.output)


def topic_repartition(
    spark: SparkSession,
    data_dir: str,
    topics: Sequence[str] = ("user-events", "catalog"),
    num_partitions: int = 50,
) -> DataFrame:
    """Repartition the given topics and return each group's new offsets."""
    tables = _read_log_and_commits(spark, data_dir)
    return repartition_topics(*tables, new_temp_path(spark), topics, num_partitions)


def retention_loss(
    spark: SparkSession, data_dir: str, max_age: timedelta = timedelta(days=7)
) -> DataFrame:
    """Count the unconsumed records each group would lose with a retention period of ``max_age``."""
    return retention.retention_loss(*_read_log_and_commits(spark, data_dir), max_age)


def offset_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview six offset reset strategies, and write the ``to_datetime`` result to a new table."""
    log, commits = _read_log_and_commits(spark, data_dir)
    recovery.reset_bookmarks(
        log, commits, _RESET_STRATEGIES["to_datetime"], new_temp_path(spark)
    )
    return offsets.reset_offsets(log, commits, _RESET_STRATEGIES)


def replay_from_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the user events, reprocess them from a timestamp, and return the final table."""
    log = read_table(spark, data_dir, "topic_log")
    output_path = new_temp_path(spark)
    recovery.process_topic(log, output_path, "user-events", run_no=1)
    recovery.process_topic(log, output_path, "user-events", run_no=2, since=REWIND_TO)
    processed_records = recovery.processed_table(spark, output_path).read()
    return processed_records.select(
        "partition_no", "log_offset", "msg_key", "msg_value", "run_no"
    )


def _read_log_and_commits(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "topic_log", "offset_commits")
