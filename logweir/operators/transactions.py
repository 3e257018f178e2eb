"""Transaction outcomes and read isolation for a log.

A record with ``in_txn`` set is resolved by its producer's next marker in the same partition:
``COMMIT`` commits it and any other marker aborts it. Until then, its transaction is open.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from logweir.operators.joins import skew_safe_join
from logweir.operators.ordered import group_ordered, last_non_null
from logweir.operators.records import PARTITION_COLUMNS, RECORD_ID_COLUMNS, data_records
from logweir.sources.intermediate import materialize_if_needed

_PRODUCER_PARTITION_COLUMNS = ("producer_id", *PARTITION_COLUMNS)


def resolve_transaction_outcomes(log: DataFrame) -> DataFrame:
    """Return each transactional record's ``outcome`` and ``marker_offset``, without its payload."""
    is_marker = col("marker").isNotNull()
    txn_rows = log.filter(col("in_txn") | is_marker).select(
        *_PRODUCER_PARTITION_COLUMNS, "log_offset", "marker"
    )
    by_offset_desc = group_ordered(
        txn_rows, _PRODUCER_PARTITION_COLUMNS, [-col("log_offset")]
    )
    with_next_marker = by_offset_desc.add(
        end=last_non_null(when(is_marker, struct("log_offset", "marker")))
    )
    outcome = (
        when(col("end").isNull(), "open")
        .when(col("end.marker") == "COMMIT", "committed")
        .otherwise("aborted")
    )
    return data_records(with_next_marker.rows()).select(
        *RECORD_ID_COLUMNS,
        "producer_id",
        col("end.log_offset").alias("marker_offset"),
        outcome.alias("outcome"),
    )


def transaction_report(log: DataFrame) -> DataFrame:
    """Return one row per transaction and partition, with its offset range and outcome."""
    return (
        resolve_transaction_outcomes(log)
        .groupBy(*_PRODUCER_PARTITION_COLUMNS, "marker_offset", "outcome")
        .agg(
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
            count("*").alias("records"),
        )
        .select(
            *PARTITION_COLUMNS,
            "producer_id",
            "first_offset",
            "last_offset",
            "records",
            "marker_offset",
            "outcome",
        )
    )


def find_uncommitted_offsets(log: DataFrame) -> DataFrame:
    """Return the offsets of records in aborted or open transactions, usually a small set."""
    return (
        resolve_transaction_outcomes(log)
        .filter(col("outcome") != "committed")
        .select(*RECORD_ID_COLUMNS, "outcome")
    )


def split_at_stable_offset(
    log: DataFrame, uncommitted: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split a log at each partition's last stable offset (its first open transactional record).

    ``uncommitted`` is the output of `find_uncommitted_offsets`. Returns the records visible to a
    ``read_committed`` consumer and the rows blocked by an open transaction.
    """
    stable_offsets = (
        uncommitted.filter(col("outcome") == "open")
        .groupBy(*PARTITION_COLUMNS)
        .agg(F.min("log_offset").alias("stable_offset"))
    )
    with_stable_offset = skew_safe_join(
        log, stable_offsets, PARTITION_COLUMNS, spread_by="log_offset", how="left"
    )
    is_blocked = coalesce(col("log_offset") >= col("stable_offset"), lit(False))
    stable_records = data_records(with_stable_offset.filter(~is_blocked))
    # Join only the transactional records to avoid shuffling the rest.
    in_txn = col("in_txn").eqNullSafe(True)
    committed = stable_records.filter(in_txn).join(
        uncommitted, list(RECORD_ID_COLUMNS), "left_anti"
    )
    visible = stable_records.filter(~in_txn).unionByName(committed)
    return visible.select(*log.columns), with_stable_offset.filter(is_blocked).select(
        *log.columns
    )


def read_with_isolation(log: DataFrame, isolation: str = "read_committed") -> DataFrame:
    """Return the records visible under ``read_committed`` or ``read_uncommitted`` isolation."""
    if isolation == "read_uncommitted":
        return data_records(log)
    if isolation != "read_committed":
        raise ValueError(f"unknown isolation level {isolation!r}")
    visible, _ = split_at_stable_offset(
        log, materialize_if_needed(find_uncommitted_offsets(log))
    )
    return visible
