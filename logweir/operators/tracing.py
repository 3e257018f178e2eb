"""End-to-end message tracing from the producer through the log to each consumer group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from logweir.functions.times import epoch_millis
from logweir.operators.basics import union_all
from logweir.operators.deliveries import GROUP_RECORD_KEY
from logweir.operators.joins import skew_safe_join
from logweir.operators.offsets import GROUP_PARTITION_KEY, bookmarks
from logweir.operators.records import RECORD_ID_COLUMNS, data_records
from logweir.sources.intermediate import materialize_if_needed


def trace_messages(
    sends: DataFrame, log: DataFrame, deliveries: DataFrame, commits: DataFrame
) -> DataFrame:
    """Return the delivery outcome of each sent message for each group that consumes its topic.

    ``copies`` counts the message's log records, and ``handled`` counts their deliveries to the
    group. ``outcome`` is ``lost``, ``once`` or ``repeated``. A stored message that was never
    delivered is ``skipped`` if the group has committed past all its copies, and ``pending``
    otherwise. Topics with no consumers get a null ``group_id``.
    """
    # Only topics with sends appear in the result, so filter out the rest before the shuffle.
    topics = materialize_if_needed(sends.select("topic").distinct())
    groups = deliveries.select("group_id", "topic").distinct()
    topic_groups = materialize_if_needed(
        topics.join(groups, "topic", "left")
    ).withColumn("has_sends", lit(True))
    group_sends = skew_safe_join(
        sends, topic_groups, ["topic"], spread_by="message_id", how="left"
    )
    log_records = (
        data_records(log)
        .filter(col("message_id").isNotNull())
        .select(*RECORD_ID_COLUMNS, "message_id")
    )
    copies = skew_safe_join(
        log_records, topic_groups, ["topic"], spread_by="log_offset", how="left"
    )
    # Null topics never match in a join, but the aggregation below still groups them with their sends.
    copies = copies.filter(col("has_sends") | col("topic").isNull())
    copies = skew_safe_join(
        copies,
        materialize_if_needed(bookmarks(commits)),
        GROUP_PARTITION_KEY,
        "log_offset",
        "left",
    )
    topic_deliveries = skew_safe_join(
        deliveries, topics, ["topic"], spread_by="received_at", how="left_semi"
    )
    delivery_stats = topic_deliveries.groupBy(*GROUP_RECORD_KEY).agg(
        count("*").alias("times"), F.min("received_at").alias("received_at")
    )
    copies = copies.join(delivery_stats, list(GROUP_RECORD_KEY), "left")

    # Union and aggregate sends and copies to avoid join fan-out on heavily retried messages.
    latency_ms = epoch_millis(F.min("received_at")) - epoch_millis(F.min("sent_at"))
    traces = (
        union_all(
            group_sends.select("message_id", "group_id", "topic", "sent_at"), copies
        )
        .groupBy("message_id", "group_id", "topic")
        .agg(
            count("log_offset").alias("copies"),
            coalesce(F.sum("times"), lit(0)).alias("handled"),
            latency_ms.alias("end_to_end_ms"),
            count_if(col("log_offset") < col("next_offset")).alias("passed"),
            count("sent_at").alias("sends"),
        )
    )
    outcome = (
        when(col("copies") == 0, "lost")
        .when(col("handled") == 1, "once")
        .when(col("handled") > 1, "repeated")
        .when(col("passed") == col("copies"), "skipped")
        .otherwise("pending")
    )
    return (
        traces.filter(col("sends") > 0)
        .withColumn("outcome", outcome)
        .drop("passed", "sends")
    )
