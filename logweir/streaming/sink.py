"""Output and trigger configuration for streaming jobs, and helpers for awaiting queries."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logweir.functions.times import to_millis
from logweir.operators.basics import last_per_group
from logweir.sources.folders import Folder, scratch_scope
from logweir.sources.incremental import BatchTable
from logweir.sources.topics import MESSAGE_SCHEMA
from logweir.streaming.checkpoints import list_started_batches, get_uncommitted_batch

_log = logging.getLogger(__name__)

# Keep state on disk and upload only each batch's changes. Explicit session settings take precedence.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_MIN_CLUSTER_PARTITIONS = 200
_SNAPSHOT_INTERVAL = 32


@dataclass(frozen=True)
class Sink:
    """The output, checkpoint and trigger of one streaming job. All write methods are exactly-once.

    Attributes:
        output: The output directory, which no other job may write to.
        checkpoint: The directory for progress and state. A restarted job resumes from it.
        every: The trigger interval. If unset, the job processes the available input and stops.
        before_commit: Called with the batch number after `for_each_batch` writes a batch and
            before it is committed. Raising stops the job, and a restart reprocesses the batch.
    """

    output: str
    checkpoint: str
    every: timedelta | None = None
    before_commit: Callable[[int], None] | None = None

    def kept_running(self) -> Self:
        """Return a copy of this sink that processes input as soon as it arrives, until stopped."""
        return replace(self, every=timedelta(0))

    def until_done(self) -> Self:
        """Return a copy of this sink that processes the available input and then stops."""
        return replace(self, every=None)

    def start_at(self, rows: DataFrame, position: str) -> None:
        """Set the starting position of a `for_each_batch` job over ``rows``: ``earliest`` or ``latest``.

        With ``latest``, existing input is checkpointed as processed without being read. This only
        applies to a job's first start. A restart always resumes from the checkpoint.
        """
        if position not in ("earliest", "latest"):
            raise ValueError(
                f"a job starts from 'earliest' or 'latest', not {position!r}"
            )
        start_marker = Folder(rows.sparkSession, self.checkpoint) / "started"
        if position == "latest" and not start_marker.exists():
            await_termination(
                self.until_done().for_each_batch(
                    rows, lambda _batch_df, _batch_no: None
                )
            )
        start_marker.create()

    def append(self, records_df: DataFrame) -> StreamingQuery:
        """Append records to their topics. Spark's commit log hides the files of failed batches."""
        writer = records_df.writeStream.format("parquet").partitionBy("topic")
        return self._start(records_df.sparkSession, writer.option("path", self.output))

    def update(self, records_df: DataFrame) -> StreamingQuery:
        """Append the changed rows of an aggregate to their topics. See `read_latest_updates`."""

        def write_batch(batch_df: DataFrame, batch_no: int) -> None:
            spark = batch_df.sparkSession
            self.store(batch_df, batch_no)
            if (batch_no + 1) % _SNAPSHOT_INTERVAL == 0:
                _snapshots(spark, self.output).append(
                    read_latest_updates(spark, self.output), batch_no
                )

        return self.for_each_batch(records_df, write_batch, mode="update")

    def store(self, records_df: DataFrame, batch_no: int) -> None:
        """Append one batch of records to their topics, unless it has already been written."""
        BatchTable(records_df.sparkSession, self.output, MESSAGE_SCHEMA).append(
            records_df, batch_no, ["topic"]
        )

    def for_each_batch(
        self,
        rows: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call an idempotent function with each micro-batch and its batch number.

        Any scratch data the function creates is removed when the batch ends.
        """
        uncommitted_batch_no = get_uncommitted_batch(rows.sparkSession, self.checkpoint)

        @scratch_scope()
        def process_batch(batch_df: DataFrame, batch_no: int) -> None:
            if batch_no == uncommitted_batch_no:
                # The function may skip reading the batch if its output already exists, but Spark
                # only saves a batch's state when the batch is evaluated.
                with _cached(batch_df):
                    batch_df.count()
                    write_batch(batch_df, batch_no)
            else:
                write_batch(batch_df, batch_no)
            if self.before_commit:
                self.before_commit(batch_no)

        writer = rows.writeStream.outputMode(mode).foreachBatch(process_batch)
        return self._start(rows.sparkSession, writer)

    def _claim_output(self, spark: SparkSession) -> None:
        """Require an empty output directory for a new job, since batches are identified by number."""
        output_dir = Folder(spark, self.output)
        output_dir.create()
        if not list_started_batches(spark, self.checkpoint) and output_dir.size():
            raise ValueError(
                f"{self.output} holds output that {self.checkpoint} did not write"
            )

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        self._claim_output(spark)
        if self.every is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{to_millis(self.every)} milliseconds"
            )
        partition_conf = {
            "spark.sql.shuffle.partitions": str(_choose_state_partitions(spark))
        }
        with _session_defaults(spark, _STATE_DEFAULTS | partition_conf):
            return writer.option("checkpointLocation", self.checkpoint).start()


def await_termination(query: StreamingQuery, log_interval_s: int = 10) -> None:
    """Wait for a query to terminate, logging its progress. On error, stop it and re-raise."""
    last_logged_batch = -1
    try:
        terminated = False
        while not terminated:
            terminated = query.awaitTermination(log_interval_s)
            last_logged_batch = _log_progress(query, last_logged_batch)
    finally:
        query.stop()


@contextmanager
def running(query: StreamingQuery) -> Iterator[Callable[[], None]]:
    """Yield a function that blocks until all available input is processed. Stop the query on exit."""
    last_logged_batch = -1

    def process_available() -> None:
        nonlocal last_logged_batch
        query.processAllAvailable()
        last_logged_batch = _log_progress(query, last_logged_batch)

    try:
        yield process_available
    finally:
        query.stop()


def read_latest_updates(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest record written by `Sink.update` for each topic and key."""
    updates = BatchTable(spark, output, MESSAGE_SCHEMA)
    snapshots = _snapshots(spark, output)
    start_batch_no = snapshots.next_batch_no()
    recent_df = updates.read(range(start_batch_no, updates.next_batch_no()))
    combined_df = recent_df.unionByName(snapshots.read([start_batch_no - 1]))
    latest_df = last_per_group(combined_df, ["msg_key", "topic"], ["batch_no"])
    return latest_df.select("topic", "msg_key", "msg_value")


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a batch, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _snapshots(spark: SparkSession, output: str) -> BatchTable:
    """Return the snapshot table. Topic readers skip its directory because of the underscore prefix."""
    return BatchTable(spark, f"{output}/_snapshots", MESSAGE_SCHEMA)


def _log_progress(query: StreamingQuery, last_logged_batch: int) -> int:
    """Log the batches after ``last_logged_batch`` and return the last batch number logged."""
    if not _log.isEnabledFor(logging.INFO):
        return last_logged_batch
    for progress in query.recentProgress:
        if progress.batchId > last_logged_batch and "addBatch" in progress.durationMs:
            last_logged_batch = progress.batchId
            num_state_rows = sum(
                operator.numRowsTotal for operator in progress.stateOperators
            )
            _log.info(
                "batch %d: read %d rows, tracking %d keys",
                last_logged_batch,
                progress.numInputRows,
                num_state_rows,
            )
    return last_logged_batch


def _choose_state_partitions(spark: SparkSession) -> int:
    """Choose the number of state partitions.

    It is fixed for the job's lifetime, so on a cluster it leaves headroom for more executors.
    """
    cores = spark.sparkContext.defaultParallelism
    if spark.sparkContext.master.startswith("local"):
        return cores
    return max(2 * cores, _MIN_CLUSTER_PARTITIONS)


@contextmanager
def _session_defaults(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
