"""Rule-based alerting on multi-day patterns in patient readings.

Each rule is a SQL condition over the features from `compute_daily_features`, so rules can be
changed without modifying the job. The default rules are examples, not medical advice.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    last,
    lit,
    struct,
    try_divide,
    unix_date,
    when,
)

from logweir.operators.observations import MEASURES
from logweir.operators.vitals import DEFAULT_PRESSURE_LIMITS, PressureLimits

_MEASURE = "decimal(18, 6)"
_SUM = "decimal(28, 6)"
TOTALS_MERGE_EXPRS = (
    *(f"CAST(sum({name}_sum) AS {_SUM}) AS {name}_sum" for name in MEASURES),
    *(f"sum({name}_count) AS {name}_count" for name in MEASURES),
    *(f"max({name}) AS {name}" for name in ("peak_systolic", "peak_diastolic", "last")),
)


@dataclass(frozen=True)
class AlertPattern:
    """A named SQL condition on a patient's daily features, and the feature reported as evidence."""

    name: str
    severity: str
    condition: str
    evidence: str


ALERT_PATTERNS = (
    AlertPattern(
        "pressure_crisis",
        "urgent",
        "peak_systolic > 180 OR peak_diastolic > 120",
        "peak_systolic",
    ),
    AlertPattern(
        "sustained_high_pressure", "warning", "high_days_of_three = 3", "systolic"
    ),
    AlertPattern("climbing_pressure", "notice", "systolic_rise >= 15", "systolic_rise"),
    AlertPattern(
        "rapid_weight_gain", "warning", "weight_gain_kg >= 2", "weight_gain_kg"
    ),
    AlertPattern(
        "weight_gain_with_strain",
        "urgent",
        "weight_gain_kg >= 1 AND (systolic_rise >= 10 OR pulse_rise >= 10)",
        "weight_gain_kg",
    ),
    AlertPattern(
        "low_pressure_fast_pulse",
        "urgent",
        "systolic < 100 AND pulse > 0.9 * systolic",
        "pulse",
    ),
)


def compute_daily_totals(readings: DataFrame) -> DataFrame:
    """Aggregate sums, counts and peaks per patient and UTC day.

    The results can be merged incrementally with `TOTALS_MERGE_EXPRS`. Sums use decimals so they
    do not depend on aggregation order.
    """
    sums = {f"{name}_sum": col(name).try_cast(_MEASURE) for name in MEASURES}
    counts = {
        f"{name}_count": sums[f"{name}_sum"].isNotNull().cast("bigint")
        for name in MEASURES
    }
    partial_totals = readings.withColumns(sums | counts).withColumns(
        {
            "day": col("observed_at").cast("date"),
            "peak_systolic": col("systolic"),
            "peak_diastolic": col("diastolic"),
            "last": struct("observed_at", "record_id", "hospital_id", "nurse_id"),
        }
    )
    return partial_totals.groupBy("patient_id", "day").agg(
        *map(expr, TOTALS_MERGE_EXPRS)
    )


def compute_daily_summaries(totals: DataFrame) -> DataFrame:
    """Derive means, peak pressures and the latest hospital and nurse from `compute_daily_totals`."""
    means = (
        try_divide(col(f"{name}_sum").cast("double"), f"{name}_count").alias(name)
        for name in MEASURES
    )
    provider_columns = ("last.hospital_id", "last.nurse_id")
    return totals.select(
        "patient_id",
        "day",
        *means,
        "peak_systolic",
        "peak_diastolic",
        *provider_columns,
    )


def compute_daily_features(
    summaries: DataFrame, limits: PressureLimits = DEFAULT_PRESSURE_LIMITS
) -> DataFrame:
    """Add per-patient rolling-window features to the output of `compute_daily_summaries`.

    ``systolic_rise`` and ``pulse_rise`` are relative to the mean of the previous seven days, and
    require at least two days of data in that window. ``weight_gain_kg`` is relative to the minimum
    of the previous three days. ``high_days_of_three`` counts days with a high mean pressure among
    the current and previous two days.
    """
    # There is one row per patient and day, so the date range bounds each window partition's size.
    patient_window = Window.partitionBy("patient_id").orderBy(unix_date("day"))
    prior_week = patient_window.rangeBetween(-7, -1)
    features = {
        f"{name}_rise": when(
            count(name).over(prior_week) >= 2, col(name) - avg(name).over(prior_week)
        )
        for name in ("systolic", "pulse")
    }
    min_weight = F.min("weight_kg").over(patient_window.rangeBetween(-3, -1))
    features["weight_gain_kg"] = F.round(col("weight_kg") - min_weight, 3)
    features["high_days_of_three"] = count_if(limits.exceeded()).over(
        patient_window.rangeBetween(-2, 0)
    )
    return summaries.withColumns(features)


def detect_pattern_onsets(
    features: DataFrame, patterns: Sequence[AlertPattern] = ALERT_PATTERNS
) -> DataFrame:
    """Emit an alert on the day a pattern becomes active, suppressing repeats while it stays active.

    A day on which the condition is null due to missing readings leaves the state unchanged.
    """
    prior_days = (
        Window.partitionBy("patient_id")
        .orderBy(unix_date("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    alerts = []
    for pattern in patterns:
        is_active = expr(pattern.condition)
        was_active = coalesce(
            last(is_active, ignorenulls=True).over(prior_days), lit(False)
        )
        alert = struct(
            lit(pattern.name).alias("pattern"),
            lit(pattern.severity).alias("severity"),
            lit(pattern.evidence).alias("evidence"),
            F.round(expr(pattern.evidence).cast("double"), 3).alias("evidence_value"),
        )
        alerts.append(when(is_active & ~was_active, alert))
    return features.withColumn("findings", array_compact(array(*alerts))).select(
        "patient_id",
        "hospital_id",
        "nurse_id",
        col("day").alias("emerged_on"),
        inline("findings"),
    )
