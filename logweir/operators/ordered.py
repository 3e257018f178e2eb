"""Skew-safe running aggregates over ordered groups that may be too large for one task.

A standard window sorts each group in one task, which fails when a single partition, device or word
accounts for a large share of the rows. `OrderedGroups` produces the same results in three steps:

1. A bounded sample identifies large groups and the split points that divide them into even chunks.
2. The window is partitioned by group and chunk, so the rows are still shuffled only once.
3. Each chunk is aggregated, and each row's result is combined with that of the preceding chunks.

Small groups are never split. If there are no large groups, the plan is a standard window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_list,
    count,
    get,
    greatest,
    last,
    lit,
    max_by,
    sort_array,
    struct,
    when,
    xxhash64,
)

from logweir.operators.sampling import KeySample
from logweir.sources.intermediate import fits_one_task, materialize

# Caps the data this module collects or broadcasts. Beyond this limit, chunks get larger instead.
_MAX_SPLIT_POINTS = 16_384


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate over all preceding rows, optionally including the current row."""

    value: Column
    inclusive: bool
    over_window: Callable[[Column], Column]
    over_chunk: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]

    def over(self, window: WindowSpec) -> Column:
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if self.inclusive else -1
        )
        return self.over_window(self.value).over(frame)


def running_sum(value: Column, inclusive: bool = True) -> RunningAggregate:
    """Return the cumulative sum, which is 0 for an empty window frame."""
    return RunningAggregate(
        value.cast("bigint"),
        inclusive,
        over_window=F.sum,
        over_chunk=lambda col, _sort_key: F.sum(col),
        combine=lambda acc, x: coalesce(acc, lit(0)) + coalesce(x, lit(0)),
    )


def running_max(value: Column, inclusive: bool = True) -> RunningAggregate:
    """Return the cumulative maximum, ignoring nulls."""
    return RunningAggregate(
        value,
        inclusive,
        over_window=F.max,
        over_chunk=lambda col, _sort_key: F.max(col),
        combine=greatest,
    )


def last_non_null(value: Column, inclusive: bool = True) -> RunningAggregate:
    """Return the most recent non-null value (forward fill)."""
    return RunningAggregate(
        value,
        inclusive,
        over_window=lambda col: last(col, ignorenulls=True),
        over_chunk=lambda col, sort_key: max_by(col, when(col.isNotNull(), sort_key)),
        combine=lambda acc, x: coalesce(x, acc),
    )


def row_number() -> RunningAggregate:
    """Return the 1-based row number within the group as a ``bigint``."""
    return running_sum(lit(1))


def previous_row(*columns: str) -> RunningAggregate:
    """Return a struct of the given columns from the previous row, or null for the first row."""
    return last_non_null(struct(*columns), inclusive=False)


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped, ordered rows that support running aggregates. See `group_ordered`."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str | Column]
    _is_cut: bool

    def add(self, **aggs: RunningAggregate) -> OrderedGroups:
        """Add one column per aggregate. Later calls may reference columns from earlier calls."""
        # Partitioning by the flag lets later calls shuffle only split groups to aggregate chunks.
        chunk_keys = ["_chunk", "_in_cut_group"] if self._is_cut else []
        window = Window.partitionBy(*chunk_keys, *self._keys).orderBy(*self._order)
        prefix_cols = {name: f"_carried_{name}" for name in aggs}
        if self._is_cut:
            df = self._carry({prefix_cols[name]: agg for name, agg in aggs.items()})
        else:
            df = self._rows.withColumns(dict.fromkeys(prefix_cols.values(), lit(None)))
        values = {
            name: agg.combine(F.col(prefix_cols[name]), agg.over(window))
            for name, agg in aggs.items()
        }
        return replace(self, _rows=df.withColumns(values).drop(*prefix_cols.values()))

    def rows(self, chunk_as: str | None = None) -> DataFrame:
        """Return the result, optionally with a chunk index that increases within each group."""
        df = self._rows
        if chunk_as:
            df = df.withColumn(chunk_as, F.col("_chunk") if self._is_cut else lit(0))
        return df.drop("_chunk", "_in_cut_group")

    def _carry(self, aggs: dict[str, RunningAggregate]) -> DataFrame:
        """Add the aggregates of all preceding chunks to each row of a split group."""
        chunk_keys = ["_chunk", *self._keys]
        sort_key = _position(self._order)
        chunk_aggs = (
            self._rows.filter("_in_cut_group")
            .groupBy(*chunk_keys)
            .agg(
                *(
                    agg.over_chunk(agg.value, sort_key).alias(name)
                    for name, agg in aggs.items()
                )
            )
        )
        chunk_window = Window.partitionBy(*self._keys).orderBy("_chunk")
        prefix_aggs = chunk_aggs.select(
            *(F.col(name).alias(f"_of_{name}") for name in chunk_keys),
            *(
                replace(agg, value=F.col(name), inclusive=False)
                .over(chunk_window)
                .alias(name)
                for name, agg in aggs.items()
            ),
        )
        join_condition = [
            F.col(name).eqNullSafe(F.col(f"_of_{name}")) for name in chunk_keys
        ]
        # One row per chunk of a split group, so at most twice the number of split points.
        # Materialize them so downstream actions do not recompute the chunk aggregates.
        joined = self._rows.join(
            broadcast(materialize(prefix_aggs)), join_condition, "left"
        )
        return joined.drop(*(f"_of_{name}" for name in chunk_keys))


def group_ordered(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    wide: bool = False,
) -> OrderedGroups:
    """Group ``df`` by ``keys``, which may be empty, and sort each group ascending by ``order_by``.

    Null is a valid key. ``order_by`` must be unique within each group. The input is sampled eagerly
    and read again later, so call `materialize_if_needed` on it first if it is expensive to compute.
    Set ``wide`` for rows of several kilobytes each to use smaller chunks.
    """
    # With no keys, all rows form a single group, so always check whether it needs splitting.
    if keys and fits_one_task(df):
        return OrderedGroups(df, keys, order_by, False)
    group_hash = xxhash64(lit(0), *keys)
    sort_key = _position(order_by)
    split_points, max_splits = _find_split_points(
        KeySample.of(df, wide), group_hash, sort_key
    )
    if not max_splits:
        return OrderedGroups(df, keys, order_by, False)

    if keys:
        df = df.withColumn("_group", group_hash).join(
            broadcast(split_points), "_group", "left"
        )
    else:
        df = df.withColumn("_cuts", split_points.select("_cuts").scalar())
    df = df.withColumns(
        {
            "_in_cut_group": F.col("_cuts").isNotNull(),
            "_position": sort_key,
            "_chunk": lit(0),
        }
    )
    # Binary search for the number of split points at or before the row, one projection per bit.
    for bit in reversed(range(max_splits.bit_length())):
        reached_split = get("_cuts", F.col("_chunk") + (2**bit - 1)) <= F.col(
            "_position"
        )
        df = df.withColumn(
            "_chunk", F.col("_chunk") + when(reached_split, 2**bit).otherwise(0)
        )
    return OrderedGroups(df.drop("_group", "_cuts", "_position"), keys, order_by, True)


def _position(order_by: Sequence[str | Column]) -> Column:
    columns = (F.col(col) if isinstance(col, str) else col for col in order_by)
    return struct(*(column.alias(f"_{index}") for index, column in enumerate(columns)))


def _find_split_points(
    sample: KeySample, group_hash: Column, sort_key: Column
) -> tuple[DataFrame | None, int]:
    """Return the sorted split points of each large group and their maximum count per group."""
    spark = sample.rows.sparkSession
    sampled_keys = (
        sample.rows.select(group_hash.alias("_group"), sort_key.alias("_position"))
        .withColumn("_draw", xxhash64("_group", "_position"))
        # Downsample in two stages so the final task's input is also bounded.
        .repartition(math.isqrt(spark.sparkContext.defaultParallelism), "_draw")
        .orderBy("_draw")
        .limit(sample.per_chunk * _MAX_SPLIT_POINTS)
    )
    rank = F.row_number().over(Window.partitionBy("_group").orderBy("_position"))
    is_split_point = F.col("_rank") % sample.per_chunk == 0
    split_points = (
        sampled_keys.withColumn("_rank", rank)
        .groupBy(when(is_split_point, F.col("_group")).alias("_group"))
        .agg(
            sort_array(collect_list(when(is_split_point, F.col("_position")))).alias(
                "_cuts"
            ),
            count("*").alias("_samples"),
        )
    )
    # Collect to the driver, since a retried task could resample and change the chunk boundaries.
    collected = split_points.toArrow()
    split_counts = pc.list_value_length(collected["_cuts"]).to_numpy().astype(int)
    is_hot = (
        split_counts * sample.per_chunk
        > collected["_samples"].to_numpy().sum() / sample.pieces
    )
    if not is_hot.any():
        return None, 0
    hot_groups = spark.createDataFrame(collected.filter(is_hot), split_points.schema)
    return hot_groups.drop("_samples"), int(split_counts.max())
