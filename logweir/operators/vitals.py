"""Patient vitals over time, computed from readings keyed by ``patient_id``."""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from logweir.operators.observations import CARE_TEAM_COLUMNS, MEASURES
from logweir.operators.ordered import group_ordered, last_non_null, running_sum

_ORDER_COLUMNS = ("observed_at", "record_id")


@dataclass(frozen=True)
class PressureLimits:
    """Blood pressure thresholds. A reading is high if either value is strictly above its limit."""

    max_systolic: int = 150
    max_diastolic: int = 100

    def exceeded(
        self, systolic_col: str = "systolic", diastolic_col: str = "diastolic"
    ) -> Column:
        """Return whether either column exceeds its limit, or false if the pressure is null."""
        is_high = (col(systolic_col) > self.max_systolic) | (
            col(diastolic_col) > self.max_diastolic
        )
        return coalesce(is_high, lit(False))


DEFAULT_PRESSURE_LIMITS = PressureLimits()


def filter_pressure_readings(readings: DataFrame) -> DataFrame:
    """Return the readings that include a blood pressure measurement."""
    return readings.filter(col("systolic").isNotNull())


def high_readings(
    readings: DataFrame, limits: PressureLimits = DEFAULT_PRESSURE_LIMITS
) -> DataFrame:
    """Return the readings that exceed the limits. Supports streaming DataFrames."""
    return readings.filter(limits.exceeded())


def current_vitals(readings: DataFrame) -> DataFrame:
    """Return the most recently observed weight, pulse and blood pressure for each patient."""

    def get_latest(*measures: str) -> Column:
        return F.max(
            when(col(measures[0]).isNotNull(), struct(*_ORDER_COLUMNS, *measures))
        )

    latest_readings = readings.groupBy("patient_id").agg(
        get_latest("weight_kg").alias("scale"),
        get_latest("pulse").alias("heart"),
        get_latest("systolic", "diastolic").alias("cuff"),
    )
    return latest_readings.select(
        "patient_id",
        "scale.weight_kg",
        col("scale.observed_at").alias("weight_at"),
        "heart.pulse",
        col("heart.observed_at").alias("pulse_at"),
        "cuff.systolic",
        "cuff.diastolic",
        col("cuff.observed_at").alias("pressure_at"),
    )


def build_vitals_history(readings: DataFrame) -> DataFrame:
    """Forward-fill each patient's vitals and add the previous values as ``<measure>_before``.

    Readings are ordered by observation time, so late-arriving data is sequenced correctly.
    """
    previous_values = {
        f"{name}_before": last_non_null(col(name), inclusive=False) for name in MEASURES
    }
    filled_values = {name: coalesce(name, f"{name}_before") for name in MEASURES}
    return (
        group_ordered(readings, ["patient_id"], _ORDER_COLUMNS)
        .add(**previous_values)
        .rows()
        .withColumns(filled_values)
    )


def changes(history: DataFrame) -> DataFrame:
    """Return the rows from `build_vitals_history` where any measure changed."""
    change_conditions = (
        ~col(name).eqNullSafe(col(f"{name}_before")) for name in MEASURES
    )
    changed = history.filter(reduce(operator.or_, change_conditions))
    return changed.select("record_id", "patient_id", "observed_at", *MEASURES)


def find_threshold_crossings(
    history: DataFrame, limits: PressureLimits = DEFAULT_PRESSURE_LIMITS
) -> DataFrame:
    """Return the rows from `build_vitals_history` where blood pressure became or started high."""
    became_high = limits.exceeded() & ~limits.exceeded(
        "systolic_before", "diastolic_before"
    )
    return history.filter(became_high).select(
        "record_id", *CARE_TEAM_COLUMNS, "observed_at", "systolic", "diastolic"
    )


def find_high_pressure_episodes(
    readings: DataFrame, limits: PressureLimits = DEFAULT_PRESSURE_LIMITS
) -> DataFrame:
    """Group each patient's consecutive high readings into episodes, with peaks and end times."""
    is_high = limits.exceeded()
    # Count only preceding normal readings, so an episode is grouped with the reading that ends it.
    episodes = (
        group_ordered(
            filter_pressure_readings(readings), ["patient_id"], _ORDER_COLUMNS
        )
        .add(normal_before=running_sum(~is_high, inclusive=False))
        .rows()
        .groupBy("patient_id", "normal_before")
        .agg(
            F.min(struct(*_ORDER_COLUMNS)).alias("first"),
            count_if(is_high).alias("readings"),
            F.max(when(is_high, col("systolic"))).alias("peak_systolic"),
            F.max(when(is_high, col("diastolic"))).alias("peak_diastolic"),
            F.min(when(~is_high, col("observed_at"))).alias("normal_at"),
        )
    )
    return episodes.filter(col("readings") > 0).select(
        "patient_id",
        "first.record_id",
        col("first.observed_at").alias("started_at"),
        "readings",
        "peak_systolic",
        "peak_diastolic",
        "normal_at",
    )
