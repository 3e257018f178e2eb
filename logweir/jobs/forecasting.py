"""Jobs that train a risk model on data before a cutoff and score the held-out days that follow.

Each writes the ``model``, the saved model's ``scores`` and their evaluation metrics (``quality``).
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from logweir.functions.times import timestamp_literal
from logweir.operators import risk
from logweir.operators.observations import get_valid_observations, with_care_team
from logweir.operators.vitals import DEFAULT_PRESSURE_LIMITS, PressureLimits
from logweir.sources.intermediate import materialize


def predict_device_failures(
    heartbeats: DataFrame,
    device_installs: DataFrame,
    device_assignments: DataFrame,
    output: str,
    first_cut: datetime,
    last_cut: datetime,
) -> DataFrame:
    """Predict each device's risk of failing within a day, at each midnight cutoff in a range."""
    examples = materialize(
        risk.build_failure_examples(heartbeats, device_installs, device_assignments)
    )
    train_df = examples.filter(col("cut_at") < timestamp_literal(first_cut))
    train_model(train_df, risk.FAILURE_FEATURES, "failed", f"{output}/model")
    test_df = examples.filter(
        col("cut_at").between(timestamp_literal(first_cut), timestamp_literal(last_cut))
    )
    scores = _score_and_evaluate(test_df, "failed", output, by=["device_type"])
    return scores.select("device_id", "cut_at", "failed", "risk")


def forecast_high_pressure(
    device_events: DataFrame,
    device_assignments: DataFrame,
    output: str,
    first_cut: datetime,
    limits: PressureLimits = DEFAULT_PRESSURE_LIMITS,
) -> DataFrame:
    """Predict the same-day risk of high blood pressure at each midnight from ``first_cut`` on."""
    readings = with_care_team(get_valid_observations(device_events), device_assignments)
    daily_pressure = materialize(risk.aggregate_daily_pressure(readings, limits))
    train_df = risk.build_pressure_examples(daily_pressure, known_by=first_cut)
    train_model(train_df, risk.PRESSURE_FEATURES, "went_high", f"{output}/model")
    test_df = risk.build_pressure_examples(daily_pressure).filter(
        col("cut_at") >= timestamp_literal(first_cut)
    )
    scores = _score_and_evaluate(test_df, "went_high", output)
    return scores.select("patient_id", "cut_at", "went_high", "risk")


def train_model(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str, model_path: str
) -> None:
    """Fit and save a logistic regression model."""
    train_df = examples.select(
        *feature_cols,
        col(label_col).cast("double").alias("label"),
        lit(1.0).alias("weight"),
    )
    # Add one half-weight row per class as a prior, so the fit is defined with few or no rows.
    prior_df = examples.sparkSession.range(0, 2, numPartitions=1).select(
        *(lit(0.0).alias(name) for name in feature_cols),
        col("id").cast("double").alias("label"),
        lit(0.5).alias("weight"),
    )
    stages = [
        VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
        LogisticRegression(weightCol="weight", regParam=0.01, maxIter=25, tol=1e-4),
    ]
    Pipeline(stages=stages).fit(train_df.unionByName(prior_df)).save(model_path)


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Add a ``risk`` column with the saved model's predicted probability, from 0 to 1."""
    predictions = PipelineModel.load(model_path).transform(examples)
    # Round because the last digits depend on floating-point summation order.
    probability = F.round(vector_to_array(col("probability"))[1], 6)
    return predictions.select(*examples.columns, probability.alias("risk"))


def _score_and_evaluate(
    examples: DataFrame, label_col: str, output: str, by: Sequence[str] = ()
) -> DataFrame:
    predictions = score(examples, f"{output}/model")
    predictions.write.parquet(f"{output}/scores")
    scores = examples.sparkSession.read.schema(predictions.schema).parquet(
        f"{output}/scores"
    )
    risk.compute_roc_auc(scores, label_col, by).write.parquet(f"{output}/quality")
    return scores
