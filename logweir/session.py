"""Spark session defaults and size thresholds read from the session configuration."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    """A size threshold configurable per session. Affects query plans, never results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Stored tables up to this size skip hot key detection and use standard windows and joins.
ONE_TASK_BYTES = ConfigLimit("spark.logweir.oneTaskBytes", 4 * 2**20)
# A key is split across tasks only if its row count exceeds this threshold.
CHUNK_ROWS = ConfigLimit("spark.logweir.chunkRows", 32_768)
# To be split, a key's row count times this factor must also exceed the average rows per task.
KEYS_PER_TASK = ConfigLimit("spark.logweir.keysPerTask", 2)
# A lookup table is broadcast only if its measured size is within this threshold.
BROADCAST_BYTES = ConfigLimit("spark.logweir.broadcastBytes", 64 * 2**20)
# Approximate on-disk bytes per core in each micro-batch when replaying an archive.
REPLAY_BYTES_PER_CORE = ConfigLimit("spark.logweir.replayBytesPerCore", 128 * 2**20)

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library works without them."""
    builder = SparkSession.builder.appName("logweir").config(
        map=_DEFAULTS | (conf or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        # AQE coalesces small shuffle partitions but never raises the initial partition count.
        num_partitions = 4 * spark.sparkContext.defaultParallelism
        if num_partitions > int(spark.conf.get(_SHUFFLE_PARTITIONS)):
            spark.conf.set(_SHUFFLE_PARTITIONS, num_partitions)
    return spark


def replay_batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch size in bytes for replaying an archive on this cluster."""
    return REPLAY_BYTES_PER_CORE.of(spark) * spark.sparkContext.defaultParallelism
