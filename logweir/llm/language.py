"""Language identification with a nearest-centroid classifier.

Each text is a unit vector of TF-IDF weights over its hashed character n-grams. Each language has
several centroids, so that its different scripts, topics and styles are not averaged together.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, explode, size

from logweir.llm.batches import (
    WorkerSingleton,
    list_array,
    flatten_lists,
    lengths_to_offsets,
    find_run_starts,
    sanitize_text,
    with_struct_fields,
)
from logweir.llm.training import sample_per_class
from logweir.sources.intermediate import materialize

UNDETERMINED = "und"
_BUCKET_BITS = 15
_BUCKETS = 2**_BUCKET_BITS
_MAX_NGRAM_LENGTH = 3
_CLUSTERING_ITERATIONS = 8
# Reject a text if its cosine similarity is below this fraction of the expected value for its length.
_REJECTION_THRESHOLD = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """L2-normalized centroids in TF-IDF space. Each centroid takes 128 KiB.

    Attributes:
        idf: Inverse document frequency of each n-gram bucket.
        centroids: Matrix with one column per centroid.
        languages: Language of each centroid.
        spreads: Per centroid, its language's median of the squared tangent of the angle to the
            nearest centroid times the text's bucket count. Shorter texts are further away.
        usual: Per centroid, its language's median cosine similarity to the nearest centroid.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    spreads: np.ndarray
    usual: np.ndarray


class NgramCounter:
    """Counts character n-grams over a text's lowercased letters, with one separator between words."""

    def __init__(self):
        characters = np.arange(0x110000, dtype="<u4").view("<U1")
        self._is_letter = np.strings.isalpha(characters)

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's n-gram buckets and log-scaled counts, both empty if it has no letters."""
        codepoints = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
        is_letter = self._is_letter.take(codepoints)
        keep_mask = np.concatenate([[True], is_letter[1:] | is_letter[:-1]])
        codepoints = (
            (codepoints * is_letter)[keep_mask] if is_letter.any() else codepoints[:0]
        )
        hashes = np.ones(len(codepoints) + 1, np.uint32)
        ngram_hashes = []
        for start in range(_MAX_NGRAM_LENGTH):
            hashes = (
                hashes[:-1] ^ (hashes[:-1] >> 15) ^ codepoints[start:]
            ) * np.uint32(0x9E3779B1)
            ngram_hashes.append(hashes)
        buckets = np.sort(np.concatenate(ngram_hashes) >> (32 - _BUCKET_BITS)).view(
            np.int32
        )
        run_starts = find_run_starts(buckets)
        counts = np.diff(run_starts, append=len(buckets)).astype(np.float32)
        return buckets[run_starts], 1 + np.log(counts)


def fit_language_model(
    docs: DataFrame, *, docs_per_language: int = 2_000, centroids_per_language: int = 4
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, sampling ``docs_per_language`` documents per language.

    Documents with no ``doc_id``, no ``lang`` or no letters are skipped. Each language's
    sample is clustered with spherical k-means in its own task.
    """
    spark = docs.sparkSession
    labels = docs.select("doc_id", col("lang").alias("label"))
    sample = sample_per_class(docs, labels, docs_per_language)
    counter = WorkerSingleton(spark, NgramCounter)

    @arrow_udf("buckets array<int>, counts array<float>")
    def count_ngrams_udf(texts: pa.Array) -> pa.Array:
        buckets, counts = zip(*(counter.get()(text.as_py()) for text in texts))
        offsets = lengths_to_offsets(list(map(len, buckets)))
        columns = [
            list_array(np.concatenate(arrays), offsets) for arrays in (buckets, counts)
        ]
        return pa.StructArray.from_arrays(columns, ["buckets", "counts"])

    ngram_counts = with_struct_fields(sample, count_ngrams_udf("text")).filter(
        size("buckets") > 0
    )
    ngram_counts = materialize(
        ngram_counts.select("doc_id", "label", "buckets", "counts")
    )
    idf = _compute_idf(ngram_counts)

    def cluster_language(texts: pa.Table) -> pa.Table:
        return _fit_centroids(
            texts.sort_by("doc_id").combine_chunks(), idf, centroids_per_language
        )

    schema = "language string, number int, centroid array<float>, spread double, usual double"
    clusters = (
        ngram_counts.groupBy("label").applyInArrow(cluster_language, schema).toArrow()
    )
    clusters = clusters.sort_by([("language", "ascending"), ("number", "ascending")])
    centroids = (
        clusters["centroid"].combine_chunks().flatten().to_numpy().reshape(-1, _BUCKETS)
    )
    spreads = clusters["spread"].to_numpy()
    median_cosines = clusters["usual"].to_numpy()
    return LanguageModel(
        idf,
        centroids.T.copy(),
        clusters["language"].to_pylist(),
        spreads,
        median_cosines,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred``, ``score`` and ``rejected``, computed from the full ``text``.

    ``lang_pred`` is the language of the nearest centroid, with ties broken by name, and ``score``
    is the cosine similarity to it. A text is ``rejected`` if it scores far below that language's
    texts of the same length, as happens with unknown languages. A text that is null or has no
    letters is labeled ``und``, scores 0 and is rejected, as is every text if the model has no
    languages. Rows are classified independently, without a shuffle.
    """
    worker_state = WorkerSingleton(docs.sparkSession, lambda: (model, NgramCounter()))
    result_type = pa.struct(
        {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
    )

    @arrow_udf("lang_pred string, score double, rejected boolean")
    def identify_language_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_identify_language(text.as_py(), *worker_state.get()) for text in texts],
            result_type,
        )

    return with_struct_fields(docs, identify_language_udf(sanitize_text("text")))


def _identify_language(
    text: str, model: LanguageModel, counter: NgramCounter
) -> tuple[str, float, bool]:
    buckets, counts = counter(text)
    if not len(buckets) or not model.languages:
        return UNDETERMINED, 0.0, True
    cosines = _l2_normalize(counts * model.idf.take(buckets)) @ model.centroids.take(
        buckets, axis=0
    )
    nearest = cosines.argmax()
    expected_cosine = 1 / math.sqrt(1 + model.spreads[nearest] / len(buckets))
    score = min(float(cosines[nearest]), 1.0)
    rejected = score < _REJECTION_THRESHOLD * min(expected_cosine, model.usual[nearest])
    return model.languages[nearest], score, bool(rejected)


def _compute_idf(ngram_counts: DataFrame) -> np.ndarray:
    bucket_counts = (
        ngram_counts.select(explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .count()
        .toArrow()
    )
    doc_frequencies = np.zeros(_BUCKETS)
    doc_frequencies[bucket_counts["bucket"].to_numpy()] = bucket_counts[
        "count"
    ].to_numpy()
    # Every text contains a word separator, so the highest document frequency is the document count.
    return (1 + np.log((1 + doc_frequencies.max()) / (1 + doc_frequencies))).astype(
        np.float32
    )


def _fit_centroids(texts: pa.Table, idf: np.ndarray, n_clusters: int) -> pa.Table:
    """Fit one language's centroids with spherical k-means. Empty clusters are dropped."""
    buckets, offsets = flatten_lists(texts["buckets"].chunk(0))
    starts, lengths = offsets[:-1], np.diff(offsets)
    weights = flatten_lists(texts["counts"].chunk(0))[0] * idf[buckets]
    weights /= np.repeat(np.sqrt(np.add.reduceat(weights**2, starts)), lengths)
    assignments = np.arange(len(texts)) % n_clusters
    for _ in range(_CLUSTERING_ITERATIONS):
        flat_indices = np.repeat(assignments, lengths) * _BUCKETS + buckets
        sums = np.bincount(flat_indices, weights, n_clusters * _BUCKETS).reshape(
            n_clusters, _BUCKETS
        )
        centroids = [
            _l2_normalize(total.astype(np.float32)) for total in sums if total.any()
        ]
        cosines = np.array(
            [np.add.reduceat(c[buckets] * weights, starts) for c in centroids]
        )
        assignments = cosines.argmax(axis=0)
    max_cosines = cosines.max(axis=0).astype(float)
    spread = max(np.median((max_cosines**-2 - 1) * lengths), 0.0)
    return pa.table(
        {
            "language": [texts["label"][0].as_py()] * len(centroids),
            "number": np.arange(len(centroids), dtype=np.int32),
            "centroid": pa.array(centroids, pa.list_(pa.float32())),
            "spread": [spread] * len(centroids),
            "usual": [np.median(max_cosines)] * len(centroids),
        }
    )


def _l2_normalize(vector: np.ndarray) -> np.ndarray:
    return vector / np.sqrt(vector @ vector)
