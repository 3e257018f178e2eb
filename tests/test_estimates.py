"""Tests that sketch estimates stay within their error bounds relative to exact results."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter

from pyspark.sql.functions import col, date_add, lit

from logweir.operators import producers, traffic
from logweir.streaming.counts import read_hot_keys, track_hot_keys
from tests.helpers import TableSource, at, frame, record, collect_rows


def test_latency_percentiles_are_observed_values_within_rank_error(spark):
    rng = random.Random(0)
    latencies = [rng.lognormvariate(1, 1) for _ in range(40_000)]
    sends = [
        {
            "message_id": n,
            "topic": "t",
            "acks": "1",
            "sent_at": at(n),
            "latency_ms": latency,
        }
        for n, latency in enumerate([*latencies, None, math.nan, math.inf])
    ]
    sends_with_duplicates = frame(spark, "producer_sends", sends + sends[:1] * 5000)
    [(_, _, day, count, *estimates)] = collect_rows(
        producers.estimate_daily_latency_percentiles(sends_with_duplicates)
    )

    latencies.sort()
    assert (day, count) == (at().date(), len(latencies))
    for quantile, estimate in zip((0.5, 0.95, 0.99, 0.999), estimates):
        rank = bisect_right(latencies, estimate)
        assert rank == bisect_left(latencies, estimate) + 1
        assert abs(rank - quantile * count) <= 0.0005 * count + 1


def test_daily_and_cumulative_distinct_key_estimates_are_within_five_percent(spark):
    day = (col("id") % 3).cast("int")
    log = spark.range(600_000).select(
        lit("t").alias("topic"),
        (col("id") % 100_000 + day * 50_000).cast("string").alias("msg_key"),
        date_add(lit("2025-03-03"), day).cast("timestamp_ntz").alias("created_at"),
        lit(None).alias("marker"),
    )
    estimates = collect_rows(traffic.estimate_distinct_keys(log))
    for (_, _, record_count, daily_keys, cumulative_keys), expected_thousands in zip(
        estimates, (100, 150, 200), strict=True
    ):
        assert record_count == 200_000
        assert math.isclose(daily_keys, 100_000, rel_tol=0.05)
        assert math.isclose(cumulative_keys, expected_thousands * 1000, rel_tol=0.05)


def test_distinct_keys_include_empty_key_and_exclude_nulls_and_markers(spark):
    rows = [
        record(0, ""),
        record(1, ""),
        record(2, None),
        record(3, "m", marker="ABORT"),
    ]
    estimates = traffic.estimate_distinct_keys(frame(spark, "topic_log", rows))
    assert collect_rows(estimates) == [("t", at().date(), 2, 1, 1)]


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path, sink
):
    keys_by_batch = [
        ["early"] * 620 + ["steady"] * 210 + ["minor"] * 290,
        ["steady"] * 210 + [""] * 5000,
        ["steady"] * 210 + ["late"] * 620,
    ]
    batches = []
    for batch_no, keys in enumerate(keys_by_batch):
        keys += [f"rare-{batch_no}-{n}" for n in range(20_000 - len(keys))]
        random.Random(batch_no).shuffle(keys)
        batches.append(
            [record(n, key) for n, key in enumerate([*keys, None], batch_no * 10**5)]
        )
    TableSource(spark, tmp_path, "topic_log").run(
        lambda log: track_hot_keys(log, sink), *batches
    )

    exact_counts = Counter(sum(keys_by_batch, []))
    hot_keys = collect_rows(read_hot_keys(spark, sink.output))
    assert [key for _, key, _, _ in hot_keys] == ["", "early", "late", "steady"]
    for _, key, estimate, total in hot_keys:
        assert total == exact_counts.total()
        assert abs(estimate - exact_counts[key]) <= 0.0025 * total
