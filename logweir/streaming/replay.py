"""Replay stored tables through streaming jobs, for backfills and recovery testing.

A file stream reads files in write order, which for an archive is unrelated to the order of the
rows. For order-dependent jobs, the archive is split into slices that are released sequentially.
"""

import math
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from logweir.functions.times import epoch_millis, timestamp_literal
from logweir.operators.basics import union_all
from logweir.operators.records import filter_topics
from logweir.session import replay_batch_bytes
from logweir.sources.folders import Folder
from logweir.sources.tables import SCHEMAS, Table
from logweir.streaming.sink import Sink, await_termination, running

# Arrival time column for each table that does not use ``arrived_at``.
_ARRIVAL_COLUMNS = {
    "topic_log": "created_at",
    "offset_commits": "committed_at",
    "deliveries": "received_at",
    "device_installs": "happened_at",
}
_MAX_TIMESTAMP = datetime(9999, 12, 31)


class Feed:
    """A file source that stages each load in numbered slices, invisible to streams until released."""

    def __init__(self, folder: Folder, schema: str):
        self._spark = folder.spark
        self._schema = schema
        self._folder = folder
        self._load_no = max(folder.numbered("load-"), default=-1)
        self._released = folder / "released"
        self._released.create()

    def fill(self, df: DataFrame, slice_no: Column) -> None:
        """Write all slices of the next load in one pass."""
        self._load_no += 1
        with self._load().staged() as staging_path:
            sliced_df = df.select(
                *self.read().columns, slice_no.cast("bigint").alias("slice")
            )
            sliced_df.write.partitionBy("slice").parquet(staging_path)

    def waiting(self) -> list[int]:
        """Return the numbers of the non-empty, unreleased slices in the latest load."""
        return self._load().numbered("slice=")

    def release(self, slice_no: int) -> None:
        """Make all files of a slice visible at once."""
        slice_dir = self._load() / f"slice={slice_no}"
        if slice_dir.exists():
            slice_dir.move_to(self._released / f"{self._load_no}-{slice_no}")

    def stream(self) -> DataFrame:
        reader = self._spark.readStream.schema(self._schema)
        return reader.parquet(self._released.path, recursiveFileLookup=True)

    def read(self) -> DataFrame:
        """Read the rows released so far."""
        reader = self._spark.read.schema(self._schema)
        return reader.parquet(self._released.path, recursiveFileLookup=True)

    def _load(self) -> Folder:
        return self._folder / f"load-{self._load_no}"


class Replay:
    """Replays whole tables as streams, in arrival order and in batches sized to the cluster.

    The UTC timestamps in ``stops`` split the rows into segments, and each `run` or `append`
    consumes the next segment. Tables that fit into a single batch are read in place. Others are
    copied in slices, so a job that reads only some ``topics`` should specify them. With
    ``by_offset``, a log is replayed in offset order instead of timestamp order.
    """

    def __init__(
        self,
        *tables: Table,
        stops: Sequence[datetime] = (),
        topics: Sequence[str] = (),
        by_offset: bool = False,
    ):
        stops_ms = [stop.replace(tzinfo=UTC).timestamp() * 1000 for stop in stops]
        positioned_dfs = [
            _read_with_position(table, topics, by_offset) for table in tables
        ]
        boundaries = sorted(
            {*_compute_batch_boundaries(tables, positioned_dfs), *stops_ms}
        )
        self._tables = tables
        self._feeds = (
            [
                _build_sliced_feed(*pair, boundaries)
                for pair in zip(tables, positioned_dfs)
            ]
            if boundaries
            else []
        )
        start_slices = [0, *(boundaries.index(stop) + 1 for stop in stops_ms)]
        self._parts = map(range, start_slices, [*start_slices[1:], len(boundaries) + 1])

    def append(self) -> None:
        """Release the next segment while no job is running."""
        for slice_no in next(self._parts):
            self._release(slice_no)

    def run(
        self,
        job: Callable[..., StreamingQuery],
        sink: Sink,
        at_end: Callable[[], None] | None = None,
    ) -> None:
        """Start a job with one stream per table and the ``sink``, replay a segment, then stop it.

        The optional ``at_end`` callback can signal end of input to the job.
        """
        if not self._feeds:
            self.run_in_step(job, sink, at_end)
            return
        with running(
            job(*self._streams(), sink=sink.kept_running())
        ) as process_available:
            for slice_no in next(self._parts, ()):
                self._release(slice_no)
                process_available()
            if at_end:
                at_end()
                process_available()

    def run_in_step(
        self,
        job: Callable[..., StreamingQuery],
        sink: Sink,
        at_end: Callable[[], None] | None = None,
    ) -> None:
        """Like `run`, for a job whose streams share one clock.

        A running job could see one table's slice before another's, so it is restarted per slice.
        """
        slices = next(self._parts) if self._feeds else range(1)
        for slice_no in slices:
            self._release(slice_no)
            if at_end and slice_no == slices[-1]:
                at_end()
            await_termination(job(*self._streams(), sink=sink))

    def _streams(self) -> list[DataFrame]:
        return [source.stream() for source in self._feeds or self._tables]

    def _release(self, slice_no: int) -> None:
        for feed in self._feeds:
            feed.release(slice_no)


class EndOfInput:
    """A ``clock_ticks`` stream that signals end of input with a single sentinel tick."""

    def __init__(self, spark: SparkSession):
        self._ticks = Table(spark, "clock_ticks", Folder.temporary(spark).path)

    def stream(self) -> DataFrame:
        return self._ticks.stream()

    def announce(self) -> None:
        tick_df = self._ticks.spark.sql("SELECT 1").select(
            timestamp_literal(_MAX_TIMESTAMP).alias("tick_at")
        )
        tick_df.write.mode("append").parquet(self._ticks.path)


def _compute_batch_boundaries(
    tables: Sequence[Table], positioned_dfs: Sequence[DataFrame]
) -> list[float]:
    """Return the positions that split the tables into batches of roughly the target size."""
    batch_bytes = replay_batch_bytes(tables[0].spark)
    num_batches = math.ceil(sum(table.size() for table in tables) / batch_bytes)
    if num_batches <= 1:
        return []
    positions_df = union_all(*(df.select("_place") for df in positioned_dfs))
    probabilities = [batch_no / num_batches for batch_no in range(1, num_batches)]
    return positions_df.approxQuantile("_place", probabilities, 0.1 / num_batches)


def _build_sliced_feed(
    table: Table, positioned_df: DataFrame, boundaries: Sequence[float]
) -> Feed:
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol="_place", outputCol="_slice"
    )
    sliced_df = bucketizer.transform(positioned_df)
    if len(boundaries) > 1:
        # Without a rebalance, every task would write a small file to every slice.
        sliced_df = sliced_df.hint("rebalance", "_slice")
    feed = Feed(Folder.temporary(table.spark), SCHEMAS[table.name])
    feed.fill(sliced_df, col("_slice"))
    return feed


def _read_with_position(
    table: Table, topics: Sequence[str], by_offset: bool
) -> DataFrame:
    arrival_ms = epoch_millis(col(_ARRIVAL_COLUMNS.get(table.name, "arrived_at")))
    position = col("log_offset") if by_offset else arrival_ms
    return filter_topics(table.read(), *topics).withColumn(
        "_place", position.cast("double")
    )
