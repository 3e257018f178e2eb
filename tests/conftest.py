import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from logweir.session import BROADCAST_BYTES, build_session
from logweir.streaming.sink import Sink
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import hot_key_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # The test data spans a DST transition in this time zone, which must not affect results.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory) -> Path:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> Path:
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), seed=None)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["small_plan", "large_plan"])
def both_plans(request, configure) -> None:
    """Run a test with the default plans, then with those for data too large to sort or broadcast."""
    if request.param == "large_plan":
        configure(hot_key_settings(2) | {BROADCAST_BYTES.key: -1})


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def sink(tmp_path, output) -> Sink:
    return Sink(output, str(tmp_path / "checkpoint"))
