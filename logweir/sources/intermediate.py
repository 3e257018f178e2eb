"""Size checks and materialization for intermediate results."""

from pyspark.sql import DataFrame

from logweir.session import ONE_TASK_BYTES
from logweir.sources.folders import new_temp_path


def fits_one_task(df: DataFrame) -> bool:
    """Return whether each source table of ``df`` is small enough to read in a single task.

    Key skew is not a concern at this size. Uses file sizes only and triggers no Spark job.
    """
    if df.isStreaming:
        return False
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
    return max(sizes) <= ONE_TASK_BYTES.of(df.sparkSession)


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so the result survives executor loss."""
    spark = df.sparkSession
    path = new_temp_path(spark)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def materialize_if_needed(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``df`` for reuse, unless it is small enough that recomputing is cheaper."""
    return df if fits_one_task(df) else materialize(df, compression)
