"""Compact word shingle sets for similarity joins.

Shingles that occur in exactly the same documents contribute identically to every overlap, so they
are merged into one weighted *element*. Two near duplicates then have a few elements instead of
thousands of shingles. Shingles that occur in only one document produce no element.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from logweir.llm.batches import (
    WorkerSingleton,
    binary_array,
    flatten_bytes,
    mix64,
    find_run_starts,
    chunk_texts,
)
from logweir.session import CHUNK_ROWS
from logweir.sources.intermediate import materialize

_CHUNK_BYTES = 4 * 2**20
# A shingle is counted as a hot key candidate in each chunk where at least this many documents
# contain it.
_MIN_REPEATS_PER_CHUNK = 3
# Caps the broadcast at 16 MiB. Any shingle beyond the cap has under a millionth of all postings.
_MAX_HOT_SHINGLES = 2**20
_POSTINGS_PER_BUCKET = 2**20


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct shingles of ``width`` words.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than ``width``
    words yields a single shingle of all its words, and a text without words yields none.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    n_shingles = max(len(word_hashes) - width + 1, 1)
    hashes = word_hashes[:n_shingles]
    for start in range(1, min(width, len(word_hashes))):
        hashes = (hashes ^ (hashes >> 29)) * np.uint64(0x9E3779B97F4A7C15)
        hashes += word_hashes[start : start + n_shingles]
    hashes = np.sort(hashes.view(np.int64))
    return hashes[find_run_starts(hashes)]


class ShingleSets:
    """Shingle sets for a DataFrame with a unique ``doc_id`` and a binary ``text`` column.

    The texts are scanned twice and never shuffled. The first pass computes set sizes and detects
    hot shingles, which occur in too many documents to be grouped in one task.

    Attributes:
        sizes: One row per document with ``doc_id``, ``n_shingles`` and a 128-bit set ``digest``.
    """

    def __init__(self, texts: DataFrame, width: int):
        self._texts, self._width = texts, width
        schema = "doc_id bigint, n_shingles bigint, digest binary, shingle bigint, docs bigint"
        stats_df = materialize(
            texts.mapInArrow(
                lambda batches: _compute_shingle_stats(batches, width), schema
            )
        )
        is_document = col("doc_id").isNotNull()
        self.sizes = stats_df.filter(is_document).select(
            "doc_id", "n_shingles", "digest"
        )
        self._repeats = stats_df.filter(~is_document)

    def elements(self) -> DataFrame:
        """Return one row per (``doc_id``, element) pair.

        An element is keyed by ``docs``, its document frequency, and a ``signature`` of the ids of
        the documents that contain it. ``weight`` is the number of shingles merged into it.
        """
        spark = self._texts.sparkSession
        width = self._width
        n_postings = self.sizes.select(F.sum("n_shingles")).first()[0] or 0
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_buckets = max(n_partitions, n_postings // _POSTINGS_PER_BUCKET)
        hot_shingles = self._hot_shingles()
        hot_lookup = WorkerSingleton(spark, lambda: hot_shingles)

        def emit_postings(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _build_postings(*chunk, hot_lookup.get(), n_buckets)
                for chunk in _iter_shingle_sets(batches, width)
            )

        def merge_shingles(bucket: pa.Table) -> pa.Table:
            return _elements(bucket, hot_lookup.get())

        return (
            self._texts.mapInArrow(
                emit_postings, "bucket int, shingles binary, doc_ids binary"
            )
            .repartitionById(max(n_partitions, n_buckets // 16), "bucket")
            .groupBy("bucket")
            .applyInArrow(
                merge_shingles,
                "doc_id bigint, docs bigint, signature bigint, weight bigint",
            )
            .groupBy("doc_id", "docs", "signature")
            .agg(F.sum("weight").alias("weight"))
        )

    def _hot_shingles(self) -> pa.Table:
        counts_df = self._repeats.groupBy("shingle").agg(F.sum("docs").alias("docs"))
        hot_df = counts_df.filter(col("docs") > CHUNK_ROWS.of(counts_df.sparkSession))
        top_hot_df = hot_df.orderBy(desc("docs"), "shingle").limit(_MAX_HOT_SHINGLES)
        return top_hot_df.toArrow().sort_by("shingle").combine_chunks()


def _iter_shingle_sets(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    for batch in batches:
        for chunk in chunk_texts(batch["text"], _CHUNK_BYTES):
            shingle_sets = [
                shingle_hashes(text, width) for text in batch["text"][chunk].to_pylist()
            ]
            yield batch["doc_id"][chunk].to_numpy(), shingle_sets


def _compute_shingle_stats(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per document, plus one row per hot shingle candidate in each chunk."""
    for doc_ids, shingle_sets in _iter_shingle_sets(batches, width):
        doc_stats = {
            "doc_id": doc_ids,
            "n_shingles": list(map(len, shingle_sets)),
            "digest": list(map(xxhash.xxh3_128_digest, shingle_sets)),
        }
        shingles, doc_freqs = np.unique(
            np.concatenate(shingle_sets), return_counts=True
        )
        is_candidate = doc_freqs >= _MIN_REPEATS_PER_CHUNK
        candidates = {
            "shingle": shingles[is_candidate],
            "docs": doc_freqs[is_candidate],
        }
        stats = pa.concat_tables(
            [pa.table(doc_stats), pa.table(candidates)], promote_options="default"
        )
        yield from stats.to_batches()


def _build_postings(
    doc_ids: np.ndarray,
    shingle_sets: list[np.ndarray],
    hot_shingles: pa.Table,
    n_buckets: int,
) -> pa.RecordBatch:
    """Pack postings into buckets by shingle, or by document id for hot shingles to avoid skew."""
    shingles = np.concatenate(shingle_sets)
    posting_doc_ids = np.repeat(doc_ids, list(map(len, shingle_sets)))
    bucket_keys = np.where(
        _lookup_hot_counts(shingles, hot_shingles) > 0, posting_doc_ids, shingles
    )
    bucket_ids = (mix64(bucket_keys) % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    starts = find_run_starts(bucket_ids[order])
    offsets = np.append(starts, len(order))
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[starts]].astype(np.int32),
            "shingles": binary_array(shingles[order], offsets),
            "doc_ids": binary_array(posting_doc_ids[order], offsets),
        }
    )


def _elements(bucket: pa.Table, hot_shingles: pa.Table) -> pa.Table:
    """Aggregate one bucket's postings into partial element weights per document."""
    shingles, doc_ids = (
        np.concatenate([flatten_bytes(chunk)[0] for chunk in bucket[name].chunks]).view(
            np.int64
        )
        for name in ("shingles", "doc_ids")
    )
    order = np.argsort(shingles)
    shingles = shingles[order]
    doc_ids = doc_ids[order]
    starts = find_run_starts(shingles)
    shingles = shingles[starts]
    posting_counts = np.diff(starts, append=len(doc_ids))
    # A bucket holds only some of a hot shingle's postings, so each hot shingle is its own element.
    hot_counts = _lookup_hot_counts(shingles, hot_shingles)
    doc_freqs = np.where(hot_counts > 0, hot_counts, posting_counts)
    signatures = np.add.reduceat(mix64(doc_ids), starts).view(np.int64)
    signatures = np.where(hot_counts > 0, shingles, signatures)

    is_shared = doc_freqs > 1
    shared_postings = pa.table(
        {
            "doc_id": doc_ids[np.repeat(is_shared, posting_counts)],
            "docs": np.repeat(doc_freqs[is_shared], posting_counts[is_shared]),
            "signature": np.repeat(signatures[is_shared], posting_counts[is_shared]),
        }
    )
    counts = shared_postings.group_by(
        shared_postings.column_names, use_threads=False
    ).aggregate([([], "count_all")])
    return counts.rename_columns({"count_all": "weight"})


def _lookup_hot_counts(shingles: np.ndarray, hot_shingles: pa.Table) -> np.ndarray:
    """Return each shingle's document count from ``hot_shingles``, or 0 if it is not hot."""
    if not hot_shingles.num_rows:
        return np.zeros(len(shingles), np.int64)
    hot_hashes = hot_shingles["shingle"].to_numpy()
    counts = hot_shingles["docs"].to_numpy()
    indices = np.searchsorted(hot_hashes[:-1], shingles)
    return np.where(hot_hashes[indices] == shingles, counts[indices], 0)
