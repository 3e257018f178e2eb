"""Tests that skew-handling operators give exact results while spreading a hot key across tasks."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, repeat, spark_partition_id, when

from logweir.operators.joins import skew_safe_join
from logweir.operators.ordered import (
    group_ordered,
    last_non_null,
    previous_row,
    row_number,
    running_max,
    running_sum,
)
from logweir.session import BROADCAST_BYTES, CHUNK_ROWS
from tests.helpers import frame, physical_plan, collect_rows, hot_key_settings

NUM_ROWS = 600_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one hot key and one time value."""
    is_hot = col("id") % 3 == 0
    return spark.range(NUM_ROWS).withColumns(
        {
            "key": when(is_hot, -1).otherwise(col("id") % 5000),
            "time": when(is_hot, 0).otherwise(F.hash("id")),
        }
    )


def max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().select(F.max("count")).first()[0]


@pytest.mark.parametrize("chunk_rows", [1, 7, 40, 10**6])
def test_running_aggregates_match_python_reference(spark, configure, chunk_rows):
    configure(hot_key_settings(chunk_rows))
    rng = random.Random(0)
    keys = ["hot", "hot", "hot", "", "rare", None]
    values = [None] * 9 + [-3, 0, 8]
    rows = [
        (n, rng.choice(keys), rng.randrange(9), rng.choice(values)) for n in range(400)
    ]

    expected = []
    values_by_key = defaultdict(list)
    ids_by_key = defaultdict(list)
    for n, key, _, value in sorted(rows, key=lambda row: (-row[2], row[0])):
        preceding = list(values_by_key[key])
        values_by_key[key] += [] if value is None else [value]
        last_value = values_by_key[key][-1] if values_by_key[key] else None
        prev_id = ids_by_key[key][-1] if ids_by_key[key] else None
        ids_by_key[key].append(n)
        aggregates = (
            sum(values_by_key[key]),
            sum(preceding),
            max(preceding, default=None),
            last_value,
            prev_id,
        )
        expected.append(
            (n, len(ids_by_key[key]), *aggregates, sum(ids_by_key[key][:-1]))
        )

    value = col("value")
    df = frame(spark, "n int, key string, time int, value int", rows)
    result_df = (
        group_ordered(df, ["key"], [-col("time"), "n"])
        .add(
            number=row_number(),
            total=running_sum(value),
            total_before=running_sum(value, inclusive=False),
            peak_before=running_max(value, inclusive=False),
            known=last_non_null(value),
            before=previous_row("n"),
        )
        .add(chained=running_sum(col("before.n")))
        .rows()
        .withColumn("before", col("before.n"))
    )
    assert collect_rows(result_df.drop("key", "time", "value")) == sorted(expected)


def test_splits_only_hot_groups_into_balanced_chunks(skewed):
    numbered_df = (
        group_ordered(skewed, ["key"], ["time", "id"])
        .add(n=row_number())
        .rows(chunk_as="chunk")
    )
    is_hot = col("key") == -1
    chunk_sizes = [
        size
        for _, size in collect_rows(numbered_df.filter(is_hot).groupBy("chunk").count())
    ]
    assert sum(chunk_sizes) == NUM_ROWS // 3
    assert max(chunk_sizes) < 2 * CHUNK_ROWS.default
    assert numbered_df.filter(is_hot & (col("n") != col("id") / 3 + 1)).isEmpty()
    assert numbered_df.filter(~is_hot & (col("chunk") > 0)).isEmpty()


def test_uses_plain_window_without_hot_keys(skewed):
    numbered_df = (
        group_ordered(skewed.filter("key >= 0"), ["key"], ["id"])
        .add(n=row_number())
        .rows()
    )
    plan = physical_plan(numbered_df)
    assert plan.count("Exchange") == 1
    assert "Join" not in plan


def test_large_balanced_groups_are_not_split(spark):
    balanced_df = spark.range(2_000_000).withColumn("key", col("id") % 40)
    assert "Join" not in physical_plan(
        group_ordered(balanced_df, ["key"], ["id"]).add(n=row_number()).rows()
    )


def test_broadcasts_lookup_table_only_below_size_threshold(spark, skewed, configure):
    configure({BROADCAST_BYTES.key: 100_000})
    keys_df = spark.range(-1, 99).select(col("id").alias("key"))
    for width, is_broadcast in ((10, True), (2000, False)):
        lookup_df = keys_df.withColumn("text", repeat(lit("x"), width))
        plan = physical_plan(skew_safe_join(skewed, lookup_df, ["key"], spread_by="id"))
        # The only inner join is the lookup itself; the outer joins attach the hot key list.
        strategy = "BroadcastHashJoin" if is_broadcast else "SortMergeJoin"
        assert re.findall(r"(\w+Join) .*Inner", plan) == [strategy]


def test_salted_join_distributes_hot_key_and_preserves_row_count(
    spark, skewed, configure
):
    configure({BROADCAST_BYTES.key: 0, "spark.sql.adaptive.enabled": False})
    lookup_df = spark.range(-1, 5000).select(col("id").alias("key"))
    joined_df = skew_safe_join(skewed, lookup_df, ["key"], spread_by="id")
    assert joined_df.count() == NUM_ROWS
    assert max_partition_rows(joined_df) < NUM_ROWS / 5


def test_salted_join_distributes_hot_null_key(spark, skewed, configure):
    configure({BROADCAST_BYTES.key: 0, "spark.sql.adaptive.enabled": False})
    df = skewed.withColumn("key", nullif("key", lit(-1)))
    joined_df = skew_safe_join(
        df, spark.range(5000).toDF("key"), ["key"], spread_by="id", how="left"
    )
    assert joined_df.count() == NUM_ROWS
    assert max_partition_rows(joined_df) < NUM_ROWS / 5


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, configure, how):
    configure(hot_key_settings(3) | {BROADCAST_BYTES.key: -1})
    keys = [*["hot", "unmatched", None] * 20, "rare", "stray"]
    df = frame(spark, "n int, key string", enumerate(keys))
    lookup_df = frame(
        spark,
        "value int, key string",
        enumerate(["hot", "hot", "rare", "unused", None]),
    )
    assert collect_rows(
        skew_safe_join(df, lookup_df, ["key"], "n", how)
    ) == collect_rows(df.join(lookup_df, "key", how))
