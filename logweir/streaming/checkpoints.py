"""Helpers for inspecting Structured Streaming checkpoints."""

from pyspark.sql import DataFrame, SparkSession

from logweir.sources.folders import Folder


def list_started_batches(spark: SparkSession, checkpoint: str) -> list[int]:
    """Return the batch numbers retained in the offset log, in ascending order."""
    return (Folder(spark, checkpoint) / "offsets").numbered()


def list_committed_batches(spark: SparkSession, checkpoint: str) -> list[int]:
    """Return the batch numbers retained in the commit log, in ascending order."""
    return (Folder(spark, checkpoint) / "commits").numbered()


def get_uncommitted_batch(spark: SparkSession, checkpoint: str) -> int | None:
    """Return the number of the batch that will be retried on restart, if any."""
    last_started = max(list_started_batches(spark, checkpoint), default=None)
    return (
        None
        if last_started in list_committed_batches(spark, checkpoint)
        else last_started
    )


def has_readable_state(spark: SparkSession, checkpoint: str) -> bool:
    """Return whether `read_state` can run. Spark needs a commit and a path with no URI escapes."""
    return (
        bool(list_committed_batches(spark, checkpoint))
        and "%" not in Folder(spark, checkpoint).uri()
    )


def read_state(spark: SparkSession, checkpoint: str, **options: str | int) -> DataFrame:
    """Read checkpointed state using Spark's ``statestore`` data source."""
    # The source needs the state store coordinator, which starts lazily on first use of streams.
    _ = spark.streams.active
    return spark.read.format("statestore").load(checkpoint, **options)
