"""Build labelled examples for the risk models and evaluate their scores with ROC AUC.

Each example represents a device or patient at a UTC midnight cutoff, ``cut_at``. Features use
only data that had arrived by the cutoff, and the label is the outcome on the following day.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    bool_or,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    greatest,
    hour,
    least,
    lit,
    log,
    log1p,
    sequence,
    sqrt,
    try_divide,
    when,
)

from logweir.functions.times import (
    epoch_millis,
    timestamp_literal,
    interval_literal,
    parse_iso,
    truncate_time,
)
from logweir.operators.joins import skew_safe_join
from logweir.operators.ordered import group_ordered, running_sum
from logweir.operators.vitals import (
    DEFAULT_PRESSURE_LIMITS,
    PressureLimits,
    filter_pressure_readings,
)

FAILURE_FEATURES = (
    "slowness",
    "skipped_share",
    "silence",
    "slow_and_silent",
    "active_share",
)
PRESSURE_FEATURES = (
    "systolic_margin",
    "diastolic_margin",
    "high_share",
    "evidence",
    "unknown",
)

_DAY = timedelta(days=1)
# Typical heartbeat delay for a healthy device. Delays outside the valid range are caused by clock
# skew or outages and do not reflect device health.
_BASELINE_DELAY_MS = 100
_VALID_DELAY_RANGE_MS = (1, 30_000)
# Lookback window for forecast features. Weights decay exponentially with a one-day half-life.
_LOOKBACK_DAYS = 5


def build_failure_examples(
    heartbeats: DataFrame, installs: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Build one example per device and active day, labelled by whether it ``failed`` the next day.

    A failing device has delayed and missed heartbeats, then stops reporting a few hours before it
    is uninstalled. A device that has been inactive for long has usually been uninstalled already.
    """
    arrived_at = col("arrived_at")
    delay_ms = epoch_millis(arrived_at) - epoch_millis(parse_iso(col("msg_value")))
    recency_weight = when(
        col("delay").between(*_VALID_DELAY_RANGE_MS), exp(col("hour") / 12)
    )
    daily_stats = (
        heartbeats.filter(col("msg_key").isNotNull())
        .withColumns({"delay": delay_ms, "hour": hour(arrived_at)})
        .groupBy(
            col("msg_key").alias("device_id"),
            _next_midnight(arrived_at).alias("cut_at"),
        )
        .agg(
            _weighted_mean(
                log(col("delay") / _BASELINE_DELAY_MS), recency_weight
            ).alias("slowness"),
            bit_count(bit_or(expr("shiftleft(1, hour)"))).alias("active_hours"),
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
        )
        .fillna(0.0, ["slowness"])
    )
    trailing_inactivity = (23 - col("last_hour")) / 24
    features = {
        "skipped_share": 1
        - col("active_hours") / (col("last_hour") - col("first_hour") + 1),
        "silence": trailing_inactivity,
        "slow_and_silent": col("slowness") * trailing_inactivity,
        "active_share": col("active_hours") / 24,
    }
    failure_labels = (
        installs.filter(
            (col("event_type") == "uninstalled") & (col("reason") == "fault")
        )
        .select("device_id", truncate_time(col("happened_at"), _DAY).alias("cut_at"))
        .distinct()
        .withColumn("failed", lit(True))
    )
    device_types = assignments.select("device_id", "device_type")
    return (
        skew_safe_join(
            daily_stats.withColumns(features),
            device_types,
            ["device_id"],
            spread_by="cut_at",
            how="left",
        )
        .join(failure_labels, ["device_id", "cut_at"], "left")
        .fillna(False, ["failed"])
        .select("device_id", "cut_at", "device_type", "failed", *FAILURE_FEATURES)
    )


def aggregate_daily_pressure(
    readings: DataFrame, limits: PressureLimits = DEFAULT_PRESSURE_LIMITS
) -> DataFrame:
    """Aggregate blood pressure readings by patient, day and ``known_at``.

    ``known_at`` is the first midnight after a reading was both observed and received.
    """
    observed_at = col("observed_at")
    return (
        filter_pressure_readings(readings)
        .groupBy(
            "patient_id",
            truncate_time(observed_at, _DAY).alias("day"),
            _next_midnight(greatest(observed_at, "arrived_at")).alias("known_at"),
        )
        .agg(
            count("*").alias("readings"),
            (avg("systolic") - limits.max_systolic).alias("systolic_margin"),
            (avg("diastolic") - limits.max_diastolic).alias("diastolic_margin"),
            avg(limits.exceeded().cast("int")).alias("high_share"),
        )
    )


def build_pressure_examples(
    daily_stats: DataFrame, known_by: datetime | None = None
) -> DataFrame:
    """Build one example per patient and pair of consecutive days in `aggregate_daily_pressure`.

    The ``went_high`` label indicates a high reading on the second day. If ``known_by`` is set,
    labels as well as features use only readings that had arrived by that midnight.
    """
    if known_by:
        daily_stats = daily_stats.filter(col("known_at") <= timestamp_literal(known_by))
    age_days = col("age")
    exploded = daily_stats.withColumn(
        "age", explode(sequence(lit(0), lit(_LOOKBACK_DAYS)))
    )
    exploded = exploded.withColumn(
        "cut_at", col("day") + interval_literal(_DAY) * age_days
    )
    weight = when(
        col("known_at") <= col("cut_at"), sqrt("readings") / F.pow(2, age_days)
    )
    # Clip the margins so outliers caused by measurement errors do not dominate the model.
    margins = (
        _weighted_mean(greatest(least(name, lit(60)), lit(-60)), weight).alias(name)
        for name in ("systolic_margin", "diastolic_margin")
    )
    examples = exploded.groupBy("patient_id", "cut_at").agg(
        (bool_or(age_days == 0) & bool_or(age_days == 1)).alias("between_days"),
        bool_or((age_days == 0) & (col("high_share") > 0)).alias("went_high"),
        *margins,
        _weighted_mean(col("high_share"), weight).alias("high_share"),
        log1p(F.sum(weight)).alias("evidence"),
        F.sum(weight).isNull().cast("double").alias("unknown"),
    )
    return (
        examples.filter("between_days")
        .drop("between_days")
        .fillna(0.0, list(PRESSURE_FEATURES))
    )


def compute_roc_auc(
    predictions: DataFrame, label_column: str, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute the ROC AUC of ``risk`` per group, or null unless both classes are present."""
    positives = col("positives")
    negatives = col("negatives")
    score_counts = predictions.groupBy(*group_columns, "risk").agg(
        count_if(label_column).alias("positives"),
        count_if(~col(label_column)).alias("negatives"),
    )
    ranked = group_ordered(score_counts, group_columns, ["risk"]).add(
        lower=running_sum(negatives, inclusive=False)
    )
    concordant_pairs = F.sum(positives * (col("lower") + negatives / 2))
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return (
        ranked.rows()
        .groupBy(*group_columns)
        .agg(
            F.sum(positives + negatives).alias("examples"),
            F.sum(positives).alias("positives"),
            try_divide(concordant_pairs, total_pairs).alias("roc_auc"),
        )
    )


def _next_midnight(timestamp: Column) -> Column:
    return truncate_time(timestamp, _DAY) + interval_literal(_DAY)


def _weighted_mean(value: Column, weight: Column) -> Column:
    return F.sum(value * weight) / F.sum(weight)
