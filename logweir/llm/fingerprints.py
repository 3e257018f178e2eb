"""Similarity digests based on statistically improbable features (Roussev, 2010).

Each 32-byte window is ranked by how rare its entropy is in the corpus. In each run of 32 windows
the rarest one gets a vote, and a window with at least 8 votes is a *feature*. Selection depends
only on nearby bytes, so a passage yields the same features regardless of its position. Features are
inserted into a chain of 2,048-bit Bloom filters, which are concatenated to form the fingerprint.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from logweir.llm.batches import (
    binary_array,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    find_run_starts,
    chunk_texts,
    sanitize_text,
)

WINDOW = 32
MIN_VOTES = 8
ENTROPY_CLASSES = 1024
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
_BITS_PER_FEATURE = 5
# Overlap counts only if it is this many standard deviations above the overlap expected by chance.
_SIGNIFICANCE = 4
_SPAN = 2**16
_NO_WINDOW = ENTROPY_CLASSES

# A window's entropy decreases as the sum of n * log2(n) over its byte counts increases. These are
# the increments of that sum, stored as integers to keep the rolling sum exact, and scaled so that
# its upper bits give the entropy class.
_COUNTS = np.arange(WINDOW + 1)
_SUMS = _COUNTS * np.log2(np.maximum(_COUNTS, 1))
_GAINS = np.diff(np.rint(_SUMS / _SUMS[-1] * (ENTROPY_CLASSES - 1) * 2**16)).astype(
    np.int32
)


def compute_rarity_ranks(docs: DataFrame) -> np.ndarray:
    """Rank the entropy classes by their window count across the corpus, rarest first.

    Persist the ranks: fingerprints are only comparable if they were computed with the same ones.
    """

    def count_entropy_classes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ENTROPY_CLASSES + 1, np.int64)
        for batch in batches:
            data, offsets = flatten_bytes(batch.column(0))
            for start in range(0, len(data), _SPAN):
                classes = compute_entropy_classes(data, offsets, start, start + _SPAN)
                counts += np.bincount(classes, minlength=len(counts))
        yield pa.record_batch(
            {"entropy": np.arange(ENTROPY_CLASSES), "windows": counts[:-1]}
        )

    partition_counts = docs.select(sanitize_text("text")).mapInArrow(
        count_entropy_classes, "entropy bigint, windows bigint"
    )
    totals = dict(partition_counts.groupBy("entropy").sum("windows").collect())
    counts = [totals.get(entropy, 0) for entropy in range(ENTROPY_CLASSES)]
    return np.argsort(np.argsort(counts, kind="stable"))


def fingerprint(text: Column | str, rarity_ranks: np.ndarray) -> Column:
    """Return the binary fingerprint of a full text: 256 bytes per 160 features (about 4 KB of text).

    A text shorter than one window becomes a single feature. Null is treated as an empty string.
    """

    @arrow_udf("binary")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        chunks = chunk_texts(texts, 16 * _SPAN)
        return pa.concat_arrays(
            [compute_fingerprints(texts[chunk], rarity_ranks) for chunk in chunks]
        )

    return fingerprint_udf(text)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the chance-corrected fraction of set bits that two fingerprints share, from 0 to 1.

    Identical fingerprints score 1. The result is null if either input is null.
    """

    @arrow_udf("double")
    def similarity_udf(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(left_batch.to_pylist(), right_batch.to_pylist())
        return pa.array(
            [compute_similarity(a, b) if a and b else None for a, b in pairs],
            pa.float64(),
        )

    return similarity_udf(left, right)


def compute_entropy_classes(
    data: np.ndarray, offsets: np.ndarray, start: int, stop: int
) -> np.ndarray:
    """Return each window's entropy class, or `ENTROPY_CLASSES` if it is not within a single text."""
    # Seed the rolling sum with a window of zeros before the first real window.
    padded = np.zeros(stop - start + 2 * WINDOW - 1, np.uint8)
    chunk = data[max(start, 0) : stop + WINDOW - 1]
    padded[WINDOW + max(-start, 0) :][: len(chunk)] = chunk
    matches_after, matches_before = np.zeros((2, len(padded)), np.uint8)
    for distance in range(1, WINDOW):
        is_match = (padded[distance:] == padded[:-distance]).view(np.uint8)
        matches_after[:-distance] += is_match
        matches_before[distance:] += is_match
    deltas = _GAINS.take(matches_before[WINDOW:]) - _GAINS.take(matches_after[:-WINDOW])
    classes = (
        np.cumsum(deltas, dtype=np.int32)[WINDOW - 1 :] + _GAINS.sum(dtype=np.int32)
    ) >> 16

    boundaries = offsets[slice(*offsets.searchsorted([start, stop + WINDOW]))]
    crossing = (boundaries[:, None] - start - np.arange(1, WINDOW)).ravel()
    classes[crossing[(crossing >= 0) & (crossing < len(classes))]] = _NO_WINDOW
    classes[: max(-start, 0)] = classes[len(data) - start :] = _NO_WINDOW
    return classes


def find_feature_positions(
    data: np.ndarray, offsets: np.ndarray, rarity_ranks: np.ndarray
) -> np.ndarray:
    """Return the start of each feature in the concatenated texts. Ties go to the earliest window."""
    index_bits = _SPAN.bit_length()
    rank_keys = np.append(rarity_ranks, _NO_WINDOW).astype(np.int32) << index_bits
    position_chunks = []
    for start in range(0, len(data), _SPAN):
        scan_start = start - WINDOW + 1
        stop = min(start + _SPAN, len(data))
        keys = rank_keys.take(
            compute_entropy_classes(data, offsets, scan_start, stop + WINDOW - 1)
        )
        keys |= np.arange(len(keys), dtype=np.int32)
        for level in range(WINDOW.bit_length() - 1):
            keys = np.minimum(keys[: -(2**level)], keys[2**level :])
        run_starts = find_run_starts(keys)
        feature_keys = keys[
            run_starts[np.diff(run_starts, append=len(keys)) >= MIN_VOTES]
        ]
        indices = feature_keys[feature_keys >> index_bits != _NO_WINDOW] & (
            2**index_bits - 1
        )
        positions = indices.astype(np.int64) + scan_start
        position_chunks.append(positions[(positions >= start) & (positions < stop)])
    return np.concatenate(position_chunks)


def compute_fingerprints(texts: pa.Array, rarity_ranks: np.ndarray) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    # Pad short texts to one full window with a byte that never occurs in UTF-8.
    pad_lengths = np.maximum(WINDOW - np.diff(offsets), 0)
    data = np.insert(data, np.repeat(offsets[1:], pad_lengths), 0xFF)
    offsets = offsets + lengths_to_offsets(pad_lengths)

    positions = find_feature_positions(data, offsets, rarity_ranks)
    hashes = np.zeros(len(positions), np.uint64)
    for word in sliding_window_view(data, WINDOW)[positions].view("<u8").T:
        hashes = mix64(hashes ^ word)
    text_indices = offsets.searchsorted(positions, "right") - 1
    unique_indices = np.sort(
        np.unique(hashes + mix64(text_indices), return_index=True)[1]
    )
    hashes = hashes[unique_indices]
    text_indices = text_indices[unique_indices]

    feature_counts = np.bincount(text_indices, minlength=len(texts))
    filter_offsets = lengths_to_offsets(-(-feature_counts // FEATURES_PER_FILTER))
    feature_indices = (
        np.arange(len(text_indices)) - lengths_to_offsets(feature_counts)[text_indices]
    )
    bit_offsets = (
        filter_offsets[text_indices] + feature_indices // FEATURES_PER_FILTER
    ) * FILTER_BITS
    bits = np.zeros(filter_offsets[-1] * FILTER_BITS, bool)
    for _ in range(_BITS_PER_FEATURE):
        hashes, bit_indices = np.divmod(hashes, np.uint64(FILTER_BITS))
        bits[bit_offsets + bit_indices.view(np.int64)] = True
    return binary_array(np.packbits(bits), filter_offsets * (FILTER_BITS // 8))


def compute_similarity(left: bytes, right: bytes) -> float:
    if left == right:
        return 1.0
    a, b = (
        np.frombuffer(digest, "<u8").reshape(-1, FILTER_BITS // 64)
        for digest in (left, right)
    )
    bits_a, bits_b = (
        np.bitwise_count(chain).sum(axis=1, dtype=float) for chain in (a, b)
    )
    # An insertion spreads a filter's features across two filters of the other chain, so each filter
    # is scored on its two best matches.
    matched_a, best_b = 0.0, np.zeros((2, len(b)))
    batch_size = max(_SPAN // len(b), 1)
    for start in range(0, len(a), batch_size):
        filters = a[start : start + batch_size, None]
        bits = bits_a[start : start + batch_size]
        overlap = _chance_corrected_overlap(
            np.bitwise_count(filters & b).sum(axis=2), bits[:, None], bits_b
        )
        matched_a += np.minimum(np.sort(overlap)[:, -2:].sum(axis=1), bits).sum()
        best_b = np.sort(np.concatenate([best_b, overlap]), axis=0)[-2:]
    matched_bits = matched_a + np.minimum(best_b.sum(axis=0), bits_b).sum()
    return min(float(matched_bits / (bits_a.sum() + bits_b.sum())), 1.0)


def _chance_corrected_overlap(
    overlap: np.ndarray, bits_a: np.ndarray, bits_b: np.ndarray
) -> np.ndarray:
    """Estimate how many of the bits set in both filters come from shared features."""
    expected = bits_a * bits_b / FILTER_BITS
    variance = expected * (1 - bits_a / FILTER_BITS) * (1 - bits_b / FILTER_BITS)
    excess = overlap - expected
    is_significant = excess > _SIGNIFICANCE * np.sqrt(variance) + 2
    return is_significant * excess / (1 - (bits_a + bits_b - overlap) / FILTER_BITS)
