"""Text quality classification based on which of two Zstandard dictionaries compresses better."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, lit, pmod, xxhash64

from logweir.llm.batches import WorkerSingleton, sanitize_text, with_struct_fields
from logweir.llm.training import PlattCalibration, sample_per_class

# On a long text the compressor adapts to the text itself and stops relying on the dictionary.
# Compressing each passage separately keeps the metric comparable across text lengths.
_PASSAGE_BYTES = 1024
_COMPRESSION_LEVEL = 3
# Smoothing prior: score each text as if this many bytes of typical text were appended. Otherwise
# a byte or two would decide the score of a tiny text, on which neither dictionary saves anything.
_PRIOR_BYTES = 64
_CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries trained on bad and good text, and the calibration from advantage to probability.

    A text's advantage is the bytes saved by the good dictionary over the bad one, per input byte.
    """

    bad: bytes
    good: bytes
    usual_advantage: float = 0.0
    calibration: PlattCalibration = PlattCalibration(0.0, np.inf)


class _Compressors:
    def __init__(self, model: QualityModel):
        self._prior = _PRIOR_BYTES * model.usual_advantage
        self._bad, self._good = (
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(dictionary),
                write_dict_id=False,
            ).compress
            for dictionary in (model.bad, model.good)
        )

    def advantage(self, text: bytes) -> float:
        bytes_saved = sum(
            len(self._bad(passage)) - len(self._good(passage))
            for passage in _split_passages(text)
        )
        return (bytes_saved + self._prior) / (len(text) + _PRIOR_BYTES)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    docs_per_class: int = 6_000,
    passages_per_class: int = 6_000,
    dictionary_bytes: int = 2**18,
) -> QualityModel:
    """Fit a model on the documents whose ``label`` in ``labels`` is 1 (good) or 0 (bad).

    Samples ``docs_per_class`` documents per class. Two thirds train the dictionaries on the
    driver, using at most ``passages_per_class`` passages of 1 KiB. The other third is held out to
    calibrate the score, reweighted to the true class proportions. If either class has no training
    examples, every non-empty text scores 1.
    """
    labels = labels.filter(col("label").isin(0, 1))
    sample = sample_per_class(docs, labels, docs_per_class)
    is_holdout = pmod(F.hash("text"), lit(_CALIBRATION_FOLDS)) == 0
    bad_passages, good_passages = (
        _sample_passages(
            sample.filter(~is_holdout & (col("label") == label)), passages_per_class
        )
        for label in (0, 1)
    )
    if not bad_passages or not good_passages:
        return QualityModel(b"", b"")
    # Use the same size for both dictionaries, or the larger one would compress any text better.
    size = min(
        dictionary_bytes,
        *(
            sum(map(len, passages)) // 2 + 1
            for passages in (bad_passages, good_passages)
        ),
    )
    model = QualityModel(
        _train_dictionary(bad_passages, size), _train_dictionary(good_passages, size)
    )
    advantages, _, weights = _collect_calibration_data(sample.filter(is_holdout), model)
    if len(advantages):
        median = np.quantile(advantages, 0.5, weights=weights, method="inverted_cdf")
        model = replace(model, usual_advantage=float(median))
    return replace(
        model,
        calibration=PlattCalibration.fit(
            *_collect_calibration_data(sample.filter(is_holdout), model)
        ),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Add or replace ``score``, ``predicted`` (1 if ``score >= threshold``) and ``advantage``.

    ``score`` is the probability that the full ``text`` is good. A null or empty text scores 0.
    Rows are scored independently, without a shuffle.
    """
    compressors = WorkerSingleton(docs.sparkSession, lambda: _Compressors(model))
    calibration = model.calibration

    @arrow_udf("score double, predicted int, advantage double")
    def score_quality_udf(texts: pa.Array) -> pa.Array:
        compute_advantage = compressors.get().advantage
        advantage = np.array([compute_advantage(text.as_py()) for text in texts], float)
        score = calibration(advantage) * (pc.binary_length(texts).to_numpy() > 0)
        columns = [score, (score >= threshold).astype(np.int32), advantage]
        return pa.StructArray.from_arrays(columns, ["score", "predicted", "advantage"])

    return with_struct_fields(
        docs, score_quality_udf(sanitize_text("text").cast("binary"))
    )


def _collect_calibration_data(
    sample: DataFrame, model: QualityModel
) -> list[np.ndarray]:
    """Collect the advantages, labels and weights of a bounded sample to the driver."""
    columns = ("advantage", "label", "weight")
    rows = (
        score_quality(sample, model)
        .select("doc_id", *columns)
        .toArrow()
        .sort_by("doc_id")
    )
    return [rows[name].to_numpy() for name in columns]


def _split_passages(text: bytes) -> list[bytes]:
    """Split a text into evenly sized passages of at most `_PASSAGE_BYTES` bytes."""
    n_passages = -(-len(text) // _PASSAGE_BYTES)
    return [
        text[len(text) * i // n_passages : len(text) * (i + 1) // n_passages]
        for i in range(n_passages)
    ]


def _passages_column(text: Column) -> Column:
    @arrow_udf("array<binary>")
    def split_passages_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_split_passages(text.as_py()) for text in texts], pa.list_(pa.binary())
        )

    return split_passages_udf(text.cast("binary"))


def _sample_passages(docs: DataFrame, max_passages: int) -> list[bytes]:
    passages = docs.select(explode(_passages_column(col("text"))).alias("passage"))
    sampled = passages.distinct().orderBy(xxhash64("passage")).limit(max_passages)
    return [bytes(row.passage) for row in sampled.collect()]


def _train_dictionary(passages: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, passages, k=200, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data. Fall back to using the raw text as the dictionary.
        return b"".join(passages)[:size]
