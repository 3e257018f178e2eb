"""Tests for the physical plan properties that keep queries efficient at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from logweir import plans
from tests.helpers import physical_plan, hot_key_settings


@pytest.fixture
def plan_of(spark, data_root):
    return lambda name: physical_plan(
        plans.get_query_registry()[name](spark, str(data_root / "sf0.001"))
    )


@pytest.mark.parametrize(
    "name", ["parking_count", "word_count", "current_vitals", "latest_per_key"]
)
def test_aggregates_use_partial_aggregation_without_python_udfs_or_windows(
    plan_of, name
):
    plan = plan_of(name)
    assert "partial_" in plan
    assert not re.search("Python|Pandas|Arrow|Window", plan)


def test_lines_and_messages_are_parsed_once(plan_of):
    assert plan_of("parking_count").count("split(") == 1
    assert plan_of("current_vitals").count("parseJson") == 1
    assert plan_of("framed_decode").count("parseJson") == 1


def test_unused_fields_of_a_line_are_not_parsed(plan_of):
    assert "timestamp" not in plan_of("parking_count").lower()


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    assert "GreaterThanOrEqual(log_offset,20)" in plan_of("log_range_read")
    for name in ("consumer_lag", "transaction_report", "lag_history", "delivery_audit"):
        assert "msg_value" not in plan_of(name)


def test_top_cells_are_limited_before_the_shuffle(plan_of):
    assert re.search("WindowGroupLimit.*Partial", plan_of("frequent_parking_top"))


@pytest.fixture
def large_plans_of(spark, data_root, configure, monkeypatch):
    """Return a function that explains a query's writes and result, with hot-key handling forced."""
    configure(hot_key_settings(100) | {"spark.sql.autoBroadcastJoinThreshold": -1})
    captured_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_write(writer, *args, **kwargs):
        captured_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    def explain_query(name):
        captured_dfs.append(
            plans.get_query_registry()[name](spark, str(data_root / "sf0.001"))
        )
        explain = spark._jvm.PythonSQLUtils.explainString
        return "".join(
            explain(df._jdf.queryExecution(), "formatted") for df in captured_dfs
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return explain_query


@pytest.mark.parametrize(
    "name", ["publish_events", "ordered_replay", "topic_repartition"]
)
def test_message_payload_is_shuffled_once(large_plans_of, name):
    all_plans = large_plans_of(name)
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", all_plans)
    assert sum("msg_value" in columns for columns in exchange_inputs) == 1
    assert "NestedLoop" not in all_plans


def test_running_word_counts_tokenize_once(large_plans_of):
    assert large_plans_of("count_changelog").count("documents.parquet") == 1


def test_heartbeat_monitor_uses_no_python_udfs(large_plans_of):
    assert not re.search(
        "EvalPython|InPandas|InArrow", large_plans_of("heartbeat_monitor_app")
    )
