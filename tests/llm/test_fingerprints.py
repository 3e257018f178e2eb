"""Tests for fingerprint feature selection and document similarity estimation."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from logweir.llm import fingerprints
from logweir.llm.batches import flatten_bytes
from logweir.llm.fingerprints import (
    ENTROPY_CLASSES,
    MIN_VOTES,
    WINDOW,
    compute_similarity,
)
from tests.helpers import collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose

RARITY_RANKS = np.random.default_rng(0).permutation(ENTROPY_CLASSES)


def classes_of(text):
    data, offsets = flatten_bytes(pa.array([text]))
    classes = fingerprints.compute_entropy_classes(data, offsets, 0, len(data) + 1)
    return classes[classes < ENTROPY_CLASSES]


def digests(*texts):
    return fingerprints.compute_fingerprints(pa.array(texts), RARITY_RANKS).to_pylist()


def test_entropy_classes_match_shannon_entropy():
    text = prose(40) + "\0" * 40 + "".join(map(chr, range(40, 100)))
    windows = [text[start : start + WINDOW] for start in range(len(text) - WINDOW + 1)]
    distributions = [
        [count / WINDOW for count in Counter(window).values()] for window in windows
    ]
    entropies = np.array(
        [-sum(p * math.log2(p) for p in probs) for probs in distributions]
    )
    expected = (1 - entropies / math.log2(WINDOW)) * (ENTROPY_CLASSES - 1)
    assert classes_of(text) == pytest.approx(expected, abs=1)


@pytest.mark.parametrize("span", [128, 2**16])
def test_feature_selection_keeps_windows_meeting_vote_threshold(monkeypatch, span):
    monkeypatch.setattr(fingerprints, "_SPAN", span)
    texts = [prose(200), "a" * WINDOW, prose(9, seed=1), "ab" * 80, prose(60, seed=2)]
    data, offsets = flatten_bytes(pa.array(texts))
    expected = []
    for text, offset in zip(texts, offsets):
        ranks = RARITY_RANKS[classes_of(text)]
        voting_ranges = (
            range(len(ranks))[max(i, 0) : i + WINDOW]
            for i in range(1 - WINDOW, len(ranks))
        )
        votes = Counter(
            min(positions, key=ranks.__getitem__) for positions in voting_ranges
        )
        expected += [
            offset + position for position, count in votes.items() if count >= MIN_VOTES
        ]
    assert fingerprints.find_feature_positions(
        data, offsets, RARITY_RANKS
    ).tolist() == sorted(expected)


def test_fingerprint_is_independent_of_other_texts_in_batch():
    texts = [
        text or ""
        for text in [*EDGE_CASE_TEXTS, prose(30_000), prose(30_000), prose(50)]
    ]
    assert digests(*texts) == [digests(text)[0] for text in texts]


@pytest.mark.parametrize("length", [150, 2_000, 60_000])
def test_similarity_approximates_text_overlap(length):
    text = prose(length)
    unrelated_text = prose(length, seed=1)
    shifted = f"{unrelated_text[: len(text) // 20]} {text}"
    spliced = text[: len(text) // 2] + unrelated_text[len(unrelated_text) // 2 :]
    base_digest, *other_digests = digests(text, shifted, spliced, unrelated_text)
    shifted_score, spliced_score, unrelated_score = (
        compute_similarity(base_digest, digest) for digest in other_digests
    )
    assert (
        shifted_score > 0.85 and 0.35 < spliced_score < 0.65 and unrelated_score < 0.05
    )
    assert compute_similarity(other_digests[1], base_digest) == pytest.approx(
        spliced_score
    )


def test_rarity_ranks_count_all_windows_in_corpus(spark):
    texts = [*EDGE_CASE_TEXTS, prose(30_000)]
    window_classes = np.concatenate([classes_of(text or "") for text in texts])
    counts = np.bincount(window_classes, minlength=ENTROPY_CLASSES)
    classes_by_rank = np.argsort(
        fingerprints.compute_rarity_ranks(documents(spark, texts))
    )
    assert classes_by_rank.tolist() == np.argsort(counts, kind="stable").tolist()


def test_handles_null_short_and_duplicate_texts_and_empty_input(spark):
    rarity_ranks = fingerprints.compute_rarity_ranks(documents(spark, []))
    docs_df = documents(spark, [None, "", "a", "a"])
    text_fingerprint, empty_fingerprint = (
        fingerprints.fingerprint(text_col, rarity_ranks)
        for text_col in ("text", lit(""))
    )
    null_fingerprint = lit(None).cast("binary")
    similarity_df = docs_df.select(
        "doc_id",
        fingerprints.fingerprint_similarity(text_fingerprint, empty_fingerprint).alias(
            "to_empty"
        ),
        fingerprints.fingerprint_similarity(text_fingerprint, null_fingerprint).alias(
            "to_null"
        ),
    )
    assert collect_rows(similarity_df) == [
        (0, 1.0, None),
        (1, 1.0, None),
        (2, 0.0, None),
        (3, 0.0, None),
    ]
