"""Helpers for reading the corpus tables: ``documents``, ``labels``, ``benchmark`` and ``pages``."""

from pyspark.sql import DataFrame, SparkSession

from logweir.sources.folders import Folder

_ROW_GROUP_BYTES = 128 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def ensure_parallelism(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Repartition by ``key`` if the input files may have fewer row groups than half the cores."""
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if not 0 < len(files) < n_cores / 2:
        return df
    input_bytes = sum(Folder.of_uri(spark, file).size() for file in files)
    return (
        df.repartition(n_cores, key)
        if input_bytes < _ROW_GROUP_BYTES * n_cores / 2
        else df
    )
