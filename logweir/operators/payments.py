"""Validate payments and find poison pills that block consumers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from logweir.functions.json_fields import is_object, parse_json, get_typed_field
from logweir.operators.basics import with_pushdown_barrier, first_per_group
from logweir.operators.offsets import GROUP_PARTITION_KEY, bookmarks, unread
from logweir.operators.records import RECORD_ID_COLUMNS, topic_or_dead_letter
from logweir.sources.intermediate import materialize_if_needed

MAX_CENTS = 10**12


def validate_payments(records: DataFrame) -> DataFrame:
    """Add ``amount_cents`` to valid payments and a rejection ``reason`` to invalid records."""
    document = col("_document")
    amount = get_typed_field(document, "amount_cents", "bigint")
    reason = (
        when(col("msg_value").isNull(), "null_value")
        .when(~is_object(document), "malformed")
        .when(~coalesce(amount, lit(0)).between(1, MAX_CENTS), "bad_amount")
    )
    validated = (
        records.withColumn(
            "_document", parse_json(records.sparkSession, col("msg_value"))
        )
        .withColumn("reason", reason)
        .withColumn("amount_cents", when(col("reason").isNull(), amount))
        .drop("_document")
    )
    return with_pushdown_barrier(validated, "reason", "amount_cents")


def route_dead_letters(validated: DataFrame, topic: str) -> DataFrame:
    """Route invalid records to the dead-letter topic, keeping their source partition and offset."""
    return validated.select(
        topic_or_dead_letter(topic, col("reason").isNull()).alias("topic"),
        "partition_no",
        "log_offset",
        "reason",
        "msg_key",
        "msg_value",
    )


def compute_poison_pill_backlog(validated: DataFrame, commits: DataFrame) -> DataFrame:
    """Find the first unread invalid record per consumer group and partition.

    Also count the unread valid records before and after it, and any further invalid records.
    """
    is_invalid = col("reason").isNotNull()
    poison_value = when(is_invalid, col("msg_value")).alias("poison_value")
    validation_results = materialize_if_needed(
        validated.select(*RECORD_ID_COLUMNS, "reason", poison_value)
    )
    unread_invalid = unread(validation_results.filter(is_invalid), bookmarks(commits))
    first_invalid = first_per_group(
        unread_invalid.drop("reason"), GROUP_PARTITION_KEY, ["log_offset"]
    )
    poison_pills = materialize_if_needed(
        first_invalid.withColumnRenamed("log_offset", "poison_offset")
    )

    is_blocked = col("log_offset") > col("poison_offset")
    counts = (
        unread(validation_results, poison_pills.drop("poison_value"))
        .groupBy(*GROUP_PARTITION_KEY)
        .agg(
            count_if(~is_invalid & ~is_blocked).alias("good_before"),
            count_if(~is_invalid & is_blocked).alias("good_blocked"),
            count_if(is_invalid & is_blocked).alias("more_poison"),
        )
    )
    poison_pills = poison_pills.select(
        *GROUP_PARTITION_KEY, "poison_offset", "poison_value"
    )
    return poison_pills.join(counts, list(GROUP_PARTITION_KEY))


def compute_batch_outcomes(
    validated: DataFrame, previous_outcomes: DataFrame
) -> DataFrame:
    """Merge each producer's total and invalid record counts with ``previous_outcomes``.

    Any invalid record marks the producer's batch as aborted.
    """
    is_invalid = col("reason").isNotNull().cast("int").alias("invalid")
    increments = validated.select("producer_id", lit(1).alias("records"), is_invalid)
    sums = (F.sum(name).alias(name) for name in ("records", "invalid"))
    counts = (
        increments.unionByName(previous_outcomes.drop("outcome"))
        .groupBy("producer_id")
        .agg(*sums)
    )
    outcome = when(col("invalid") == 0, "committed").otherwise("aborted")
    return counts.withColumn("outcome", outcome)
