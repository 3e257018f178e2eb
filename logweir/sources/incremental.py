"""Incremental Parquet tables with idempotent batch writes."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from logweir.operators.basics import last_per_group, empty_dataframe
from logweir.sources.folders import Folder
from logweir.sources.intermediate import fits_one_task

# Maximum number of key values to push down to the scan as an IN filter.
_MAX_FILTER_KEYS = 1_000


class BatchTable:
    """An append-only table with one atomically committed partition per batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = f"{schema}, batch_no bigint"

    def has(self, batch_no: int) -> bool:
        return self._batch(batch_no).exists()

    def next_batch_no(self) -> int:
        return max(self._folder.numbered("batch_no="), default=-1) + 1

    def append(
        self, df: DataFrame, batch_no: int, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a batch unless it has already been committed."""
        if not self.has(batch_no):
            with self._batch(batch_no).staged() as staging_path:
                df.write.partitionBy(*partition_by).parquet(staging_path)

    def read(self, batch_nos: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches (default: all) with their ``batch_no``, skipping missing ones."""
        folders = [self._folder] if batch_nos is None else map(self._batch, batch_nos)
        paths = [folder.path for folder in folders if folder.exists()]
        if not paths:
            return empty_dataframe(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option(
            "basePath", self._folder.path
        )
        return reader.parquet(*paths)

    def _batch(self, batch_no: int) -> Folder:
        return self._folder / f"batch_no={batch_no}"


class KeyedTable:
    """A merge-on-read table with one current row per key, stored as batches of changes.

    The current row for a key has the highest ``version``, with ties broken by batch number.
    Upserts write only changed rows. A full snapshot is written every ``snapshot_every`` batches,
    so a read merges one snapshot with a bounded number of batches. Deletes are stored as
    tombstones, so replaying an older value cannot restore a deleted key. Files are sorted by
    key so that selective reads can skip Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        version: Sequence[str] = (),
        snapshot_every: int = 32,
    ):
        self.changes = BatchTable(spark, f"{path}/changes", schema)
        self._snapshots = BatchTable(spark, f"{path}/snapshots", schema)
        self._keys = keys
        self._version = version
        self._snapshot_every = snapshot_every

    def upsert(self, df: DataFrame, batch_no: int | None = None) -> None:
        """Upsert a batch unless already committed. ``df`` must have at most one row per key."""
        if batch_no is None:
            batch_no = self.changes.next_batch_no()
        self.changes.append(df.sortWithinPartitions(*self._keys), batch_no)
        if (batch_no + 1) % self._snapshot_every == 0:
            self._snapshots.append(
                self.read(before=batch_no + 1).sort(*self._keys), batch_no
            )

    def accumulate(
        self, df: DataFrame, batch_no: int, agg_exprs: Sequence[Column]
    ) -> None:
        """Aggregate any number of new rows per key with the current row and upsert the result."""
        combined_df = self.read(before=batch_no, only=df).unionByName(df)
        self.upsert(combined_df.groupBy(*self._keys).agg(*agg_exprs), batch_no)

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally from batches earlier than ``before``.

        If given, ``only`` restricts the result to its keys. It must include the first key column.
        """
        if before is None:
            before = self.changes.next_batch_no()
        snapshot_candidates = range(
            self._snapshot_every - 1, before, self._snapshot_every
        )
        snapshot_no = next(
            filter(self._snapshots.has, reversed(snapshot_candidates)), -1
        )
        change_batch_nos = range(snapshot_no + 1, before)
        df = self.changes.read(change_batch_nos)
        if snapshot_no >= 0:
            df = df.unionByName(self._snapshots.read([snapshot_no]))
        if only is not None:
            df = _filter_by_keys(
                df, only.select(*(k for k in self._keys if k in only.columns))
            )
        if len(change_batch_nos) + (snapshot_no >= 0) > 1:
            df = last_per_group(df, self._keys, [*self._version, "batch_no"])
        return df.drop("batch_no")


def _filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    if not fits_one_task(df):
        key_col = col(keys_df.columns[0])
        rows = keys_df.select(key_col).distinct().limit(_MAX_FILTER_KEYS + 1).collect()
        if len(rows) <= _MAX_FILTER_KEYS:
            non_null = [value for (value,) in rows if value is not None]
            df = df.filter(
                key_col.isin(non_null)
                | (key_col.isNull() & (len(non_null) < len(rows)))
            )
    join_keys_df = keys_df.select(struct("*").alias("_key")).distinct()
    return df.join(join_keys_df, struct(*keys_df.columns) == col("_key"), "left_semi")
