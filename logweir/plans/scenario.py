"""The dates, folders and staged failures that the ready-made queries have in common."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col

from logweir.functions.times import timestamp_literal
from logweir.sources.folders import new_temp_path
from logweir.streaming.sink import Sink

# Where the queries that run a job in two parts divide their input.
CUTOVER = datetime(2025, 3, 8)
# Where the queries that rewind go back to.
REWIND_TO = datetime(2025, 3, 12)
# The midnights at which the risk models are scored. They learn from the ones before.
SCORING_START = datetime(2025, 3, 9)
SCORING_END = datetime(2025, 3, 12)


class PlannedCrash(RuntimeError):
    """The failure that a recovery drill causes on purpose."""


def is_after_cutover(column: str) -> Column:
    """Whether a row belongs to the second part of the input."""
    return col(column) >= timestamp_literal(CUTOVER)


def create_temp_sink(spark: SparkSession) -> Sink:
    """Fresh output and checkpoint folders for a streaming job that runs to the end of its input."""
    folder = new_temp_path(spark)
    return Sink(f"{folder}/output", f"{folder}/checkpoint")


@contextmanager
def crash_drill() -> Iterator[Callable[[int], None]]:
    """Give a ``before_commit`` hook that crashes a job, and let only that crash pass."""

    def crash(commit_no: int) -> None:
        raise PlannedCrash(f"stopped on purpose before commit {commit_no}")

    try:
        yield crash
    except PlannedCrash:
        pass
    except StreamingQueryException as failure:
        if PlannedCrash.__name__ not in str(failure):
            raise
