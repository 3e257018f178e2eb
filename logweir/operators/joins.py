"""Join a DataFrame with skewed keys to a lookup table with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
)

from logweir.operators.sampling import KeySample
from logweir.session import BROADCAST_BYTES
from logweir.sources.intermediate import fits_one_task, materialize

# Salt buckets hash to arbitrary tasks, so many small buckets balance better than a few large ones.
_SALTS_PER_SPLIT = 16
_STREAM_SALTS = 32
_ROW_OVERHEAD_BYTES = 32


def skew_safe_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup`` without sending all rows of a hot key to one task.

    The lookup table is broadcast if its estimated size is small enough. Otherwise both sides are
    shuffled, and hot keys are salted by hashing the ``spread_by`` column into as many buckets as
    needed. Only the lookup rows for hot keys are replicated. Streams cannot be sampled, so they
    use a fixed number of salts for every key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Estimating the size evaluates
    ``lookup``, so call `materialize_if_needed` on it first if it is expensive to compute.
    """
    if fits_one_task(df):
        return df.join(lookup, list(join_keys), how)
    spark = df.sparkSession
    if _estimate_size_bytes(lookup) <= BROADCAST_BYTES.of(spark):
        return df.join(broadcast(lookup), list(join_keys), how)
    if df.isStreaming:
        df, lookup = (
            side.withColumn("_salts", lit(_STREAM_SALTS)) for side in (df, lookup)
        )
    else:
        hot_keys = _find_hot_keys(df, join_keys)
        df, lookup = (_with_salts(side, hot_keys, join_keys) for side in (df, lookup))
    salted = df.withColumn("_salt", pmod(F.hash(spread_by), "_salts")).drop("_salts")
    replicated = lookup.withColumn(
        "_salt", explode(sequence(lit(0), col("_salts") - 1))
    )
    return salted.join(
        replicated.drop("_salts").hint("merge"), [*join_keys, "_salt"], how
    ).drop("_salt")


def split_hot_keys(
    df: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with hot keys (too large for one task) and all remaining rows."""
    if fits_one_task(df):
        return df.limit(0), df
    annotated = _with_salts(df, _find_hot_keys(df, join_keys), join_keys)
    is_hot = col("_salts") > 1
    return annotated.filter(is_hot).drop("_salts"), annotated.filter(~is_hot).drop(
        "_salts"
    )


def _find_hot_keys(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return hot keys and their ``_salts`` counts, materialized so both join sides agree."""
    sample = KeySample.of(df)
    key_counts = materialize(sample.rows.groupBy(*join_keys).count())
    row_fraction = col("count") / key_counts.select(F.sum("count")).scalar()
    num_splits = row_fraction * sample.pieces
    hot_keys = key_counts.filter((col("count") > sample.per_chunk) & (num_splits > 1))
    num_salts = least(ceil(num_splits * _SALTS_PER_SPLIT), "count")
    return materialize(hot_keys.select(*join_keys, num_salts.alias("_salts")))


def _with_salts(
    df: DataFrame, hot_keys: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Add each key's ``_salts`` count. Null keys never match in a join but can still be hot."""
    aliases = {name: f"_hot_{name}" for name in join_keys}
    join_condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    # Safe to broadcast: each hot key exceeds one split, so `KeySample.pieces` bounds their count.
    joined = df.join(
        broadcast(hot_keys.withColumnsRenamed(aliases)), join_condition, "left"
    )
    return joined.drop(*aliases.values()).fillna(1, ["_salts"])


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the uncompressed size by scanning the rows. Nested values are overestimated."""
    row_bytes = lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns))
    for name, data_type in df.dtypes:
        if data_type in ("string", "binary"):
            row_bytes += coalesce(octet_length(name), lit(0))
        elif data_type.startswith(("array", "map", "struct")):
            row_bytes += 4 * coalesce(octet_length(to_json(name)), lit(0))
    return df.select(F.sum(row_bytes)).first()[0] or 0
