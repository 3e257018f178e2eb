"""Detect and remove benchmark contamination in training documents, entirely in the JVM.

Words are runs of digits, ASCII letters and non-ASCII characters, with A to Z lower-cased. A
*window* is an n-gram of ``width`` words from a benchmark item, or the whole item if it is shorter
but non-empty. Each document's windows are hashed and looked up in a broadcast set of benchmark
hashes. Only the matching candidates are converted to text and compared exactly. If the set is too
large to broadcast, a Bloom filter is used instead, and that comparison drops its false positives.
"""

import re
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_remove,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from logweir.operators.basics import with_pushdown_barrier
from logweir.operators.joins import skew_safe_join
from logweir.session import BROADCAST_BYTES
from logweir.sources.intermediate import materialize

_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
_BYTES_PER_HASH = 16
# The six hash bits at each of these shifts select one bit of a 64-bit Bloom filter slot.
_BLOOM_SHIFTS = (40, 46, 52, 58)


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, width: int = 10
) -> DataFrame:
    """Report each document's overlap with the benchmark items' ``text``, even if it has none.

    Returns ``doc_id``, ``n_words``, ``hit_words`` (the sorted, zero-based positions of the words
    in any matching window) and ``item_ids`` (the sorted, distinct ``item_id`` values matched).
    Null text has no words. An item with a null id produces hits but is not listed. Rows are
    deduplicated on ``doc_id`` and ``text``, and other columns are ignored.
    """
    return _find_contamination(docs, benchmark, width).drop("text_hash")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = 10
) -> DataFrame:
    """Drop the rows whose text contains a benchmark window, preserving all columns."""
    df = _with_hit_words(docs, benchmark, width)
    return df.filter(col("hit_words").isNull()).select("row.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, width: int = 10
) -> DataFrame:
    """Remove each matched word and its trailing separators from ``text``, keeping all rows.

    The remaining text is preserved verbatim. Other columns, such as a length, are not updated.
    """
    text = col("row.text")
    separators = re.escape(_SEPARATORS)
    leading_separators = regexp_extract(text, f"^[{separators}]*", 0)
    segments = regexp_extract_all(text, lit(f"[^{separators}]+[{separators}]*"), 0)
    has_hits = col("hit_words").isNotNull()
    df = _with_hit_words(docs, benchmark, width).withColumn(
        "pieces", when(has_hits, segments)
    )
    clean_indices = array_except(sequence(lit(0), size("pieces") - 1), "hit_words")
    remaining_text = array_join(
        transform(clean_indices, lambda i: get("pieces", i)), ""
    )
    cleaned_text = when(has_hits, concat(leading_separators, remaining_text)).otherwise(
        text
    )
    row = col("row").withField("text", cleaned_text).alias("row")
    return with_pushdown_barrier(df, "pieces").select(row).select("row.*")


def _words(text: str) -> Column:
    """Split text into words, mapping separators to spaces first to avoid a regex split."""
    spaces = " " * len(_SEPARATORS)
    normalized = translate(
        text, string.ascii_uppercase + _SEPARATORS, string.ascii_lowercase + spaces
    )
    return array_remove(split(coalesce(normalized, lit("")), " "), "")


def _window_hash(width: int) -> Column:
    """Hash the ``length`` words beginning at ``start``, without copying them."""
    words = (
        when(col("length") > offset, get("words", col("start") + offset))
        for offset in range(width)
    )
    return xxhash64(*words)


def _window_text() -> Column:
    return array_join(F.slice("words", col("start") + 1, col("length")), " ")


def _benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Return the distinct (``window``, ``item_id``) pairs, with each window's length and hash."""
    items = benchmark.select("item_id", _words("text").alias("words")).filter(
        size("words") > 0
    )
    items = items.withColumn("length", least(size("words"), lit(width)))
    starts = explode(sequence(lit(0), size("words") - col("length")))
    windows = items.withColumn("start", starts).select(
        "item_id",
        "length",
        _window_hash(width).alias("hash"),
        _window_text().alias("window"),
    )
    return materialize(windows.distinct())


def _find_candidate_windows(
    docs: DataFrame, windows: DataFrame, width: int
) -> DataFrame:
    """Return the windows that may match a benchmark hash, plus each document's first window.

    The first window carries each document's word count to the report, so texts are scanned once.
    """
    n_hashes, lengths = windows.select(
        count_distinct("hash"), collect_set("length")
    ).first()
    text_hash = xxhash64("text").alias("text_hash")
    df = docs.select("doc_id", text_hash, _words("text").alias("words"))
    last_start = greatest(size("words") - min(lengths, default=width), lit(0))
    df = df.withColumn("start", explode(sequence(lit(0), last_start)))
    df = df.withColumn("length", explode(lit(sorted(lengths) or [width])))
    n_slots = max(BROADCAST_BYTES.of(docs.sparkSession) // _BYTES_PER_HASH, 1)
    if n_hashes <= n_slots:
        df = _probe_hash_set(df, _window_hash(width), windows)
    else:
        df = _probe_bloom_filter(df, _window_hash(width), windows, n_slots)
    df = df.filter(col("is_suspect") | (col("start") == 0))
    n_words = size("words").cast("bigint").alias("n_words")
    return materialize(
        df.select(
            "doc_id", "text_hash", n_words, "start", _window_text().alias("window")
        )
    )


def _probe_hash_set(df: DataFrame, probe_hash: Column, windows: DataFrame) -> DataFrame:
    """Add ``is_suspect``, which is true if ``probe_hash`` matches a hash in ``windows``."""
    hashes = broadcast(windows.select("hash").distinct())
    probed = df.join(hashes, probe_hash == col("hash"), "left")
    return probed.withColumn("is_suspect", col("hash").isNotNull())


def _probe_bloom_filter(
    df: DataFrame, probe_hash: Column, windows: DataFrame, n_slots: int
) -> DataFrame:
    """Like `_probe_hash_set`, but allow false positives and broadcast at most ``n_slots`` rows."""
    slot = pmod("hash", lit(n_slots))
    bit_indices = (
        (shiftrightunsigned("hash", shift) % 64).cast("int") for shift in _BLOOM_SHIFTS
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), index)
        for index in bit_indices
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom = broadcast(
        windows.groupBy(slot.alias("slot")).agg(bit_or(mask).alias("bits"))
    )
    probed = df.withColumn("hash", probe_hash).join(bloom, slot == col("slot"), "left")
    return probed.withColumn(
        "is_suspect", col("bits").bitwiseAND(mask).eqNullSafe(mask)
    )


def _find_contamination(docs: DataFrame, benchmark: DataFrame, width: int) -> DataFrame:
    windows = _benchmark_windows(benchmark, width)
    candidates = _find_candidate_windows(docs, windows, width)
    verified = skew_safe_join(
        candidates, windows.drop("hash"), ["window"], spread_by="doc_id", how="left"
    )
    hit_positions = sequence("start", col("start") + col("length") - 1)
    return verified.groupBy("doc_id", "text_hash", "n_words").agg(
        sort_array(array_distinct(flatten(collect_set(hit_positions)))).alias(
            "hit_words"
        ),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )


def _with_hit_words(docs: DataFrame, benchmark: DataFrame, width: int) -> DataFrame:
    """Return each document as a ``row`` struct with its ``hit_words``, or null if it has none."""
    # Join on a hash of the id so that rows with a null id also match.
    id_hash = xxhash64("doc_id").alias("id_hash")
    contaminated = _find_contamination(docs, benchmark, width).filter(
        size("hit_words") > 0
    )
    hits = materialize(contaminated.select(id_hash, "text_hash", "hit_words"))
    df = docs.select(
        id_hash, xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    return skew_safe_join(
        df, hits, ["id_hash", "text_hash"], spread_by="row.text", how="left"
    )
