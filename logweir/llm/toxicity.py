"""Toxicity scoring with a weighted lexicon, either user-supplied or fitted on labelled data."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    left,
    lit,
    log,
    size,
    struct,
)

from logweir.llm.batches import (
    WorkerSingleton,
    flatten_lists,
    sanitize_text,
    with_struct_fields,
)
from logweir.llm.lexicon import LexiconMatcher, normalize_words
from logweir.llm.training import sample_per_class
from logweir.sources.intermediate import materialize

# Allowlist of common English phrases containing a word that is an insult in other contexts.
HARMLESS_PHRASES = (
    "circus clown",
    "clown fish",
    "garbage collect*",
    "idiot proof",
    "knee jerk",
    "soap scum",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
)

_STEM_LENGTHS = (4, 5, 6, 7)
# Unrelated words often share a short prefix, but rarely one this long.
_MIN_SPECIFIC_STEM_LENGTH = 6
_MAX_WORD_LENGTH = 40
# Smoothing: every term gets a pseudocount of one clean sample text, plus one per this many toxic
# texts, where harmless words also accumulate counts by chance or through near duplicates.
_TOXIC_TEXTS_PER_PSEUDOCOUNT = 1_000
_EM_ITERATIONS = 8
_MIN_WEIGHT = 0.05


@dataclass(frozen=True)
class Lexicon:
    """Term weights (1 means certainly toxic) and exception phrases in which terms are harmless.

    See `LexiconMatcher` for the term syntax.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = HARMLESS_PHRASES


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    *,
    exceptions: Sequence[str] = HARMLESS_PHRASES,
    docs_per_class: int = 10_000,
    max_terms: int = 5_000,
) -> Lexicon:
    """Fit a lexicon on the documents whose ``label`` in ``labels`` is 1 (toxic) or 0 (clean).

    Candidates are the ``max_terms`` words and stems most associated with the toxic class in a
    sample of about ``docs_per_class`` documents per class. A noisy-OR model then weights each by
    how often it is needed to explain a toxic label, which filters out words that merely co-occur
    with insults. A short stem must be supported by multiple words. The lexicon is empty unless
    both classes have examples.
    """
    sample_df = sample_per_class(
        docs, labels.filter(col("label").isin(0, 1)), docs_per_class
    )
    deduped_df = sample_df.dropDuplicates(["label", "text"])
    terms_df = materialize(
        deduped_df.select("label", "weight", _terms_column("text").alias("terms"))
    )
    class_stats = (
        terms_df.groupBy("label").agg(F.max("weight"), F.sum(size("terms"))).collect()
    )
    if len(class_stats) < 2:
        return Lexicon({}, exceptions)
    (_, clean_weight, n_clean_terms), (_, toxic_weight, n_toxic_terms) = sorted(
        class_stats
    )
    toxic_prior = (n_toxic_terms + 1) / (n_toxic_terms + n_clean_terms + 2)
    candidates = _select_candidate_terms(terms_df, toxic_prior, max_terms).collect()

    term_to_id = {row.term: term_id for term_id, row in enumerate(candidates)}
    clean_counts = (
        np.array([row.clean + 1 for row in candidates]) * clean_weight / toxic_weight
    )
    probs = _fit_noisy_or(
        _candidates_per_text(terms_df.filter("label = 1"), term_to_id), clean_counts
    )
    return Lexicon(
        _combine_stem_probabilities(dict(zip(term_to_id, probs.tolist()))), exceptions
    )


def score_toxicity(
    docs: DataFrame,
    lexicon: Lexicon,
    threshold: float = 0.3,
    midpoint_density: float = 0.1,
) -> DataFrame:
    """Add or replace ``score``, ``predicted`` (1 if ``score >= threshold``) and ``n_hits``.

    Match density is the total weight of all matches in the full ``text`` divided by the square root
    of its word count, so long texts tolerate more matches without fully diluting a toxic passage.
    The score rises from 0 towards 1 with density and is 0.5 at ``midpoint_density``. A null or
    empty text scores 0. Rows are scored independently, without a shuffle.
    """
    matcher = WorkerSingleton(
        docs.sparkSession, lambda: LexiconMatcher(lexicon.weights, lexicon.exceptions)
    )

    @arrow_udf("score double, predicted int, n_hits int")
    def score_udf(texts: pa.Array) -> pa.Array:
        density = np.zeros(len(texts))
        n_hits = np.zeros(len(texts), np.int32)
        for i, text in enumerate(texts):
            words = normalize_words(text.as_py())
            if hits := matcher.get().hits(words):
                density[i], n_hits[i] = math.fsum(hits) / math.sqrt(len(words)), len(
                    hits
                )
        score = density / (density + midpoint_density)
        columns = [score, (score >= threshold).astype(np.int32), n_hits]
        return pa.StructArray.from_arrays(columns, ["score", "predicted", "n_hits"])

    return with_struct_fields(docs, score_udf(sanitize_text("text")))


def _terms_column(text_col: str) -> Column:
    @arrow_udf("array<string>")
    def extract_terms_udf(texts: pa.Array) -> pa.Array:
        term_arrays = [
            pa.array([_extract_terms(text.as_py())], pa.list_(pa.string()))
            for text in texts
        ]
        return pa.concat_arrays(term_arrays)

    return extract_terms_udf(text_col)


def _extract_terms(text: str) -> list[str]:
    """Return the distinct words of a text and their stems."""
    words = {
        word for word in set(normalize_words(text)) if len(word) <= _MAX_WORD_LENGTH
    }
    stems = {
        word[:length]
        for length in _STEM_LENGTHS
        for word in words
        if len(word) >= length
    }
    return [*words, *(f"{stem}*" for stem in stems)]


def _select_candidate_terms(
    terms_df: DataFrame, toxic_prior: float, max_terms: int
) -> DataFrame:
    """Select the terms most significantly associated with toxic texts, ranked by the G-test."""
    counts_df = materialize(
        terms_df.select("label", explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean"))
    )
    n_toxic, n_clean = col("toxic"), col("clean")
    toxic_rate = n_toxic / (n_toxic + n_clean)
    g_score = n_toxic * log(toxic_rate / toxic_prior)
    g_score += coalesce(n_clean * log((1 - toxic_rate) / (1 - toxic_prior)), lit(0))
    is_predictive = 2 * n_toxic > (1 + toxic_prior) * (n_toxic + n_clean)
    unsupported_stems_df = _count_short_stems_excluding_top_word(counts_df).filter(
        ~is_predictive
    )
    candidates_df = counts_df.filter((n_toxic >= 2) & is_predictive).join(
        unsupported_stems_df, "term", "left_anti"
    )
    return candidates_df.orderBy(g_score.desc(), "term").limit(max_terms)


def _count_short_stems_excluding_top_word(counts_df: DataFrame) -> DataFrame:
    """Sum word counts per short stem, excluding the word found in the most toxic texts.

    One word is not enough evidence for a short stem: "pathetic" must not mark "path" as toxic.
    """
    lengths = [length for length in _STEM_LENGTHS if length < _MIN_SPECIFIC_STEM_LENGTH]
    top_word_counts = F.max(struct("toxic", "clean"))
    return (
        counts_df.filter(~col("term").endswith("*"))
        .withColumn("length", explode(lit(lengths)))
        .filter(F.length("term") >= col("length"))
        .groupBy(concat(left("term", "length"), lit("*")).alias("term"))
        .agg(
            *(
                (F.sum(name) - top_word_counts[name]).alias(name)
                for name in ("toxic", "clean")
            )
        )
    )


def _candidates_per_text(terms_df: DataFrame, term_to_id: dict[str, int]) -> pa.Array:
    """Collect each text's candidate term ids, sorted so the order is independent of partitioning."""

    @arrow_udf("array<int>")
    def lookup_ids_udf(term_lists: pa.Array) -> pa.Array:
        id_lists = [
            sorted(map(term_to_id.get, term_to_id.keys() & terms.as_py()))
            for terms in term_lists
        ]
        return pa.array(id_lists, pa.list_(pa.int32()))

    id_lists = terms_df.select(lookup_ids_udf("terms")).toArrow().column(0).to_pylist()
    return pa.array(sorted(id_lists), pa.list_(pa.int32()))


def _fit_noisy_or(toxic_texts: pa.Array, clean_counts: np.ndarray) -> np.ndarray:
    """Estimate the probability that each term alone makes a text toxic, using the EM algorithm."""
    term_ids, offsets = flatten_lists(toxic_texts)
    text_ids = np.repeat(np.arange(len(toxic_texts)), np.diff(offsets))
    toxic_counts = np.bincount(term_ids, minlength=len(clean_counts))
    total_counts = (
        toxic_counts + clean_counts + len(toxic_texts) / _TOXIC_TEXTS_PER_PSEUDOCOUNT
    )
    probs = toxic_counts / total_counts
    for _ in range(_EM_ITERATIONS):
        text_probs = -np.expm1(np.bincount(text_ids, np.log1p(-probs[term_ids])))
        probs = (
            np.bincount(
                term_ids, probs[term_ids] / text_probs[text_ids], len(clean_counts)
            )
            / total_counts
        )
    return probs


def _combine_stem_probabilities(probs: dict[str, float]) -> dict[str, float]:
    """Combine each term's probability with those of its stems, which match wherever it does."""
    weights = {}
    for term in probs:
        word = term.removesuffix("*")
        stems = (f"{word[:length]}*" for length in _STEM_LENGTHS if len(word) >= length)
        weight = 1 - math.prod(
            1 - probs.get(pattern, 0) for pattern in sorted({term, *stems})
        )
        if weight >= _MIN_WEIGHT:
            weights[term] = round(weight, 6)
    return weights
