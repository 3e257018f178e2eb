"""Tests for risk model labels, ranking quality on held-out days and temporal data leakage."""

import pytest
from pyspark.sql.functions import col, regexp_replace, when

from logweir.functions.times import timestamp_literal
from logweir.jobs import forecasting
from logweir.operators import risk
from logweir.plans.devices_sql import FAILURE_LABELS
from logweir.plans.patients_sql import PRESSURE_LABELS
from logweir.plans.scenario import SCORING_START, SCORING_END
from logweir.sources.tables import read_tables
from tests.helpers import assert_same_rows, frame, collect_rows, run_sql, collect_values

DEVICE_TABLES = ("heartbeats", "device_installs", "device_assignments")
PATIENT_TABLES = ("device_events", "device_assignments")


def roc_auc(scores):
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    positives = [score for *_, label, score in scores if label]
    negatives = [score for *_, label, score in scores if not label]
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / (len(positives) * len(negatives))


def collect_first_risks(scores):
    first_cutoff_scores = scores.filter(
        col("cut_at") == timestamp_literal(SCORING_START)
    )
    return dict(collect_rows(first_cutoff_scores, scores.columns[0], "risk"))


def test_failing_devices_rank_high_on_held_out_days(spark, data_root, output):
    data_dir = data_root / "sf0.1"
    tables = read_tables(spark, str(data_dir), *DEVICE_TABLES)
    scores = forecasting.predict_device_failures(
        *tables, output, SCORING_START, SCORING_END
    )
    assert_same_rows(scores.drop("risk").toArrow(), run_sql(FAILURE_LABELS, data_dir))
    assert roc_auc(collect_rows(scores)) >= 0.8
    metrics = spark.read.parquet(f"{output}/quality")
    assert sum(collect_values(metrics, "examples")) == scores.count()
    assert metrics.select("device_type").distinct().count() == metrics.count() > 1


def test_patients_at_risk_rank_high_on_held_out_days(spark, data_root, output):
    data_dir = data_root / "sf0.1"
    tables = read_tables(spark, str(data_dir), *PATIENT_TABLES)
    scores = forecasting.forecast_high_pressure(*tables, output, SCORING_START)
    assert_same_rows(scores.drop("risk").toArrow(), run_sql(PRESSURE_LABELS, data_dir))
    measured_auc = roc_auc(collect_rows(scores))
    assert measured_auc >= 0.8
    reported_auc = collect_values(spark.read.parquet(f"{output}/quality"), "roc_auc")
    assert reported_auc == [pytest.approx(measured_auc)]


def test_failure_risk_ignores_events_after_cutoff(spark, awkward_tables, output):
    heartbeats, installs, assignments = read_tables(
        spark, str(awkward_tables), *DEVICE_TABLES
    )
    period = (SCORING_START, SCORING_END)
    cutoff = timestamp_literal(SCORING_START)
    baseline_scores = forecasting.predict_device_failures(
        heartbeats, installs, assignments, f"{output}/a", *period
    )
    assert_same_rows(
        baseline_scores.drop("risk").toArrow(), run_sql(FAILURE_LABELS, awkward_tables)
    )
    pre_cutoff_tables = heartbeats.filter(col("arrived_at") < cutoff), installs.filter(
        col("happened_at") < cutoff
    )
    pre_cutoff_scores = forecasting.predict_device_failures(
        *pre_cutoff_tables, assignments, f"{output}/b", *period
    )
    assert collect_first_risks(pre_cutoff_scores) == pytest.approx(
        collect_first_risks(baseline_scores), abs=2e-6
    )


def test_pressure_risk_ignores_readings_arriving_after_cutoff(
    spark, awkward_tables, output
):
    events, assignments = read_tables(spark, str(awkward_tables), *PATIENT_TABLES)
    baseline_scores = forecasting.forecast_high_pressure(
        events, assignments, f"{output}/a", SCORING_START
    )
    assert_same_rows(
        baseline_scores.drop("risk").toArrow(), run_sql(PRESSURE_LABELS, awkward_tables)
    )
    lowered_reading = regexp_replace("msg_value", r'stolic": \d\d\d', 'stolic": 70')
    is_future = col("arrived_at") >= timestamp_literal(SCORING_START)
    modified_events = events.withColumn(
        "msg_value", when(is_future, lowered_reading).otherwise(col("msg_value"))
    )
    modified_scores = forecasting.forecast_high_pressure(
        modified_events, assignments, f"{output}/b", SCORING_START
    )
    assert collect_first_risks(modified_scores) == pytest.approx(
        collect_first_risks(baseline_scores), abs=2e-6
    )


@pytest.mark.parametrize("labels", [[], [False, False], [True]])
def test_model_trains_on_empty_or_single_class_data(spark, output, labels):
    schema = "x double, y boolean"
    forecasting.train_model(
        frame(spark, schema, [(1.0, label) for label in labels]), ["x"], "y", output
    )
    [score] = collect_values(
        forecasting.score(frame(spark, schema, [(2.0, None)]), output), "risk"
    )
    assert 0 <= score <= 1


def test_roc_auc_gives_half_credit_for_ties(spark, both_plans):
    rows = [("a", True, 0.9), ("a", True, 0.5), ("a", False, 0.5), ("a", False, 0.1)]
    scores = frame(spark, "g string, y boolean, risk double", [*rows, ("b", True, 1)])
    metrics = risk.compute_roc_auc(scores, "y", ["g"])
    assert collect_rows(metrics) == [("a", 4, 2, 0.875), ("b", 1, 1, None)]
