"""Shared classifier utilities: fold assignment, bounded stratified sampling and calibration."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    create_map,
    greatest,
    lit,
    pmod,
    xxhash64,
)

from logweir.llm.batches import sanitize_text
from logweir.sources.intermediate import materialize

_MAX_CLASSES = 1_000


def assign_fold(id_col: str, n_folds: int) -> Column:
    """Assign a deterministic fold: the CRC-32 of the id as a string, modulo ``n_folds``."""
    return crc32(col(id_col).cast("string")) % n_folds


def sample_per_class(
    docs: DataFrame, labels: DataFrame, docs_per_class: int
) -> DataFrame:
    """Materialize a stratified sample of about ``docs_per_class`` documents per class.

    The result has ``doc_id``, ``label``, the full ``text`` and ``weight``, the number of labelled
    documents that each row represents. Documents are sampled by a hash of their id, so the sample
    is independent of partitioning. Its size never exceeds ``docs_per_class`` times the number of
    classes. Only ids are shuffled during selection. Rows with a null id, a null label or no text
    carry no training signal and are dropped. If an id has multiple labels or texts, the maximum
    is used.
    """
    labels_df = (
        labels.select("doc_id", "label").dropna().groupBy("doc_id").agg(F.max("label"))
    )
    labels_df = materialize(
        labels_df.toDF("doc_id", "label").join(
            docs.select("doc_id").distinct(), "doc_id"
        )
    )
    class_sizes = dict(
        labels_df.groupBy("label").count().limit(_MAX_CLASSES + 1).collect()
    )
    if len(class_sizes) > _MAX_CLASSES:
        raise ValueError(f"the labels have more than {_MAX_CLASSES} different values")
    size_by_label = create_map(
        *(lit(value) for pair in class_sizes.items() for value in pair)
    )
    class_size = size_by_label[col("label")] if class_sizes else lit(0)
    # The document's expected rank within its class when sorted by hash.
    expected_rank = pmod(xxhash64("doc_id"), lit(2**53)) / 2**53 * class_size
    sampled_ids_df = (
        labels_df.filter(expected_rank < docs_per_class)
        .orderBy(expected_rank, "doc_id")
        .limit(docs_per_class * len(class_sizes))
    )
    texts_df = docs.select("doc_id", "text").join(broadcast(sampled_ids_df), "doc_id")
    sample_df = texts_df.groupBy("doc_id", "label").agg(
        sanitize_text(F.max("text")).alias("text")
    )
    weight = greatest(class_size / docs_per_class, lit(1.0))
    return materialize(sample_df.filter(col("text") != "").withColumn("weight", weight))


@dataclass(frozen=True)
class PlattCalibration:
    """A logistic mapping from a raw score to the probability of label 1 (Platt, 1999)."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> Self:
        """Fit by Newton's method. Label smoothing keeps coefficients finite on separable data."""
        pos_weight = weights[labels == 1].sum()
        neg_weight = weights[labels != 1].sum()
        targets = np.where(
            labels == 1, (pos_weight + 1) / (pos_weight + 2), 1 / (neg_weight + 2)
        )
        scale = (scores.std() if len(scores) else 0) or 1
        features = np.column_stack([scores / scale, np.ones(len(scores))])
        weighted_features = features.T * weights
        coefs = np.zeros(2)
        for _ in range(200):
            probs = _sigmoid(features @ coefs)
            hessian = (
                weighted_features * probs * (1 - probs)
            ) @ features + 1e-6 * np.eye(2)
            step = np.linalg.solve(hessian, weighted_features @ (targets - probs))
            coefs += step / max(1, np.abs(step).max())
            if np.abs(step).max() < 1e-9:
                break
        return cls(float(coefs[0] / scale), float(coefs[1]))

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * scores + self.intercept)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
