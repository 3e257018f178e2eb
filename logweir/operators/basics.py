"""DataFrame helpers shared by the other operators."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, max_by, min_by, struct
from pyspark.sql.types import StructType

from logweir.functions.times import timestamp_literal


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.range(0).to(StructType.fromDDL(schema)).limit(0)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per group. Partial aggregation reduces hot keys before the shuffle."""
    return _one_per_group(df, keys, order_by, min_by)


def last_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per group. Partial aggregation reduces hot keys before the shuffle."""
    return _one_per_group(df, keys, order_by, max_by)


def latest(df: DataFrame, column: str, as_of: datetime | None = None) -> Column:
    """Return a batch run's reference time: ``as_of`` if given, else the maximum of ``column``."""
    return timestamp_literal(as_of) if as_of else df.select(F.max(column)).scalar()


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown so downstream filters do not recompute expensive columns.

    Catalyst pushes a filter below a projection by inlining the expression at every reference,
    which would parse a message once per filtered field. It does not do so through a generator.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.select(*other_columns, inline(array(struct(*columns)))).select(
        *df.columns
    )


def _one_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    aggregated = df.groupBy(*keys).agg(
        agg_func(struct(*value_columns), struct(*order_by)).alias("_row")
    )
    return aggregated.select(*keys, "_row.*").select(*df.columns)
