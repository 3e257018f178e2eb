"""Check that each registered query returns the same rows as its reference SQL, if it has any."""

import importlib
import os
import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from logweir import plans
from logweir.session import BROADCAST_BYTES, REPLAY_BYTES_PER_CORE
from tests.helpers import assert_same_rows, physical_plan, run_sql, hot_key_settings

QUERIES = plans.get_query_registry()
# Force the large-data code paths: chunked groups, salted joins and multi-batch archive replay.
PLANS_FOR_LARGE_DATA = {
    **hot_key_settings(5),
    BROADCAST_BYTES.key: -1,
    REPLAY_BYTES_PER_CORE.key: 6_000 // os.cpu_count(),
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
}


def sql_of(name: str) -> str | None:
    sql_module = importlib.import_module(f"{QUERIES[name].__module__}_sql")
    return getattr(sql_module, name.upper(), None)


@pytest.fixture(scope="module")
def folders(data_root, awkward_tables, empty_tables) -> dict[str, Path]:
    return {
        "sample": data_root / "sf0.01",
        "awkward": awkward_tables,
        "awkward_as_if_large": awkward_tables,
        "empty": empty_tables,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since a query on small tables leaves most cores idle."""

    def run_query(name: str, dataset: str) -> pa.Table:
        session = spark.newSession()
        if dataset == "awkward_as_if_large":
            for key, value in PLANS_FOR_LARGE_DATA.items():
                session.conf.set(key, value)
        result_df = QUERIES[name](session, str(folders[dataset]))
        assert not re.search("Cartesian|NestedLoop", physical_plan(result_df))
        return result_df.toArrow()

    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_items
    ]
    with ThreadPoolExecutor(min(os.cpu_count(), 6)) as pool:
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "awkward_as_if_large"])
@pytest.mark.parametrize("name", list(filter(sql_of, QUERIES)))
def test_query_matches_reference_sql(results, folders, name, tables):
    assert_same_rows(
        results[name, tables].result(), run_sql(sql_of(name), folders[tables])
    )


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(results, name, tables):
    assert results[name, tables].result().num_rows == 0
