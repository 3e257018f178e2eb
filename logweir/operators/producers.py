"""Producer metrics: message loss, throughput and latency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    first,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from logweir.functions.numbers import finite_or_null
from logweir.functions.times import epoch_micros
from logweir.operators.joins import skew_safe_join
from logweir.operators.ordered import group_ordered, running_sum
from logweir.operators.records import PARTITION_COLUMNS, data_records
from logweir.sources.intermediate import materialize_if_needed

SETTINGS = ("acks", "linger_ms", "batch_bytes", "codec")
# The reported latency percentiles, in thousandths.
_PERCENTILES = {"p50_ms": 500, "p95_ms": 950, "p99_ms": 990, "p999_ms": 999}


def reconcile_acks(sends: DataFrame, log: DataFrame) -> DataFrame:
    """Reconcile each producer's acknowledgements against the records stored in the log."""
    key_columns = ["message_id", "topic"]
    stored_counts = (
        data_records(log).groupBy(*key_columns).agg(count("*").alias("copies"))
    )
    acked_offset = col("acked_offset")
    is_lost = col("copies").isNull()
    return (
        sends.groupBy(*key_columns)
        .agg(
            first("producer_id").alias("producer_id"),
            first(acked_offset).alias("acked_offset"),
        )
        .join(stored_counts, key_columns, "left")
        .groupBy("producer_id")
        .agg(
            count("*").alias("sent"),
            count_if(acked_offset >= 0).alias("confirmed"),
            count_if(acked_offset < 0).alias("unconfirmed"),
            count_if(acked_offset.isNull()).alias("unanswered"),
            count_if(is_lost).alias("lost"),
            count_if(is_lost & (acked_offset >= 0)).alias("lost_confirmed"),
            count_if(col("copies") > 1).alias("stored_twice"),
        )
    )


def deduplicate_retries(log: DataFrame) -> DataFrame:
    """Deduplicate retried messages to match the output of an idempotent producer.

    Duplicates share a partition, producer ID and message ID, and the lowest offset is kept. Records
    with a null ID cannot be matched and are all kept. Only the IDs are shuffled to find retried
    messages, which are usually few enough to broadcast.
    """
    key_columns = ["message_id", "producer_id", *PARTITION_COLUMNS]
    records = data_records(log)
    duplicates = (
        records.dropna(subset=key_columns)
        .groupBy(*key_columns)
        .agg(F.min("log_offset").alias("first_offset"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return (
        skew_safe_join(
            records,
            materialize_if_needed(duplicates),
            key_columns,
            spread_by="log_offset",
            how="left",
        )
        .filter(col("log_offset") == coalesce("first_offset", "log_offset"))
        .select(*log.columns, coalesce("copies", lit(1)).alias("copies"))
    )


def throughput_report(sends: DataFrame) -> DataFrame:
    """Compute throughput and exact latency percentiles per producer configuration.

    Rates are based on each producer's active time, from first to last send. Percentiles use a
    cumulative count over distinct latencies, so no task has to hold all values for a configuration.
    """
    # Pack the settings into a struct to get a single null-safe join key.
    distinct_sends = materialize_if_needed(
        sends.select(
            "message_id",
            struct(*SETTINGS).alias("setting"),
            "producer_id",
            epoch_micros(col("sent_at")).alias("sent_us"),
            "size_bytes",
            finite_or_null(col("latency_ms")).alias("latency"),
        ).distinct()
    )
    active_seconds = F.sum("active_us") / 1e6
    rates = (
        distinct_sends.groupBy("setting", "producer_id")
        .agg(
            count("*").alias("sent"),
            F.sum("size_bytes").alias("sent_bytes"),
            (F.max("sent_us") - F.min("sent_us")).cast("double").alias("active_us"),
        )
        .groupBy("setting")
        .agg(
            F.sum("sent").alias("records"),
            try_divide(F.sum("sent"), active_seconds).alias("records_per_s"),
            try_divide(F.sum("sent_bytes") / 2**20, active_seconds).alias("mb_per_s"),
        )
    )
    report = rates.join(
        _compute_latency_stats(distinct_sends.filter(col("latency").isNotNull())),
        "setting",
        "left",
    )
    return report.select("setting.*", *report.columns[1:])


def estimate_daily_latency_percentiles(
    sends: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate latency percentiles per topic, ``acks`` and day.

    The relative rank error is at most ``1 / accuracy``.
    """
    group_columns = ["topic", "acks", "sent_on"]
    quantiles = [thousandths / 1000 for thousandths in _PERCENTILES.values()]
    return (
        sends.filter(finite_or_null(col("latency_ms")).isNotNull())
        .withColumn("sent_on", col("sent_at").cast("date"))
        .select("message_id", *group_columns, "latency_ms")
        .distinct()
        .groupBy(*group_columns)
        .agg(
            count("*").alias("sends"),
            percentile_approx("latency_ms", quantiles, accuracy).alias("estimates"),
        )
        .select(
            *group_columns,
            "sends",
            *(
                col("estimates")[index].alias(name)
                for index, name in enumerate(_PERCENTILES)
            ),
        )
    )


def _compute_latency_stats(sends: DataFrame) -> DataFrame:
    histogram = sends.groupBy("setting", "latency").agg(count("*").alias("times"))
    totals = sends.groupBy("setting").agg(count("*").alias("total"))
    ranked = group_ordered(histogram, ["setting"], ["latency"]).add(
        rank=running_sum(col("times"))
    )
    latency = col("latency")
    percentiles = (
        F.min(when(col("rank") * 1000 >= col("total") * thousandths, latency)).alias(
            name
        )
        for name, thousandths in _PERCENTILES.items()
    )
    return (
        skew_safe_join(ranked.rows(), totals, ["setting"], spread_by="latency")
        .groupBy("setting")
        .agg(
            (F.sum(latency * col("times")) / F.sum("times")).alias("mean_ms"),
            F.max(latency).alias("max_ms"),
            *percentiles,
        )
    )
