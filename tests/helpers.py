"""Test helpers for building small tables and streams and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from logweir.session import CHUNK_ROWS, KEYS_PER_TASK, ONE_TASK_BYTES
from logweir.sources.tables import SCHEMAS, Table
from logweir.streaming.sink import await_termination

START = datetime(2025, 3, 3)


def at(seconds: float = 0, **more: float) -> datetime:
    """Return a timestamp relative to the start of the test data."""
    return START + timedelta(seconds=seconds, **more)


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table for a standard table name or DDL schema. Missing dict keys become null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def frame(spark: SparkSession, schema: str, rows: Iterable[dict | tuple]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def record(
    offset: int, key: str | None = None, value: str | None = None, **columns
) -> dict:
    """Build a ``topic_log`` row."""
    defaults = {
        "topic": "t",
        "partition_no": 0,
        "created_at": at(offset % 10**6),
        "in_txn": False,
    }
    return (
        defaults | {"log_offset": offset, "msg_key": key, "msg_value": value} | columns
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all or the given columns as tuples, sorted ascending with nulls first."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def collect_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]


def hot_key_settings(row_threshold: int) -> dict[str, int]:
    """Return settings that treat every key with more than ``row_threshold`` rows as a hot key."""
    return {
        ONE_TASK_BYTES.key: -1,
        CHUNK_ROWS.key: row_threshold,
        KEYS_PER_TASK.key: 10**6,
    }


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_shuffles(df: DataFrame) -> list[tuple[set[str], int]]:
    """Run a query and return the column names and row count of each shuffle in its plan."""

    def find_shuffles(node) -> Iterator[tuple[set[str], int]]:
        if node.nodeName() == "Exchange":
            yield set(node.schema().names()), node.metrics().apply(
                "shuffleRecordsWritten"
            ).value()
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from find_shuffles(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            yield from find_shuffles(node.plan())
        for index in range(node.children().size()):
            yield from find_shuffles(node.children().apply(index))

    df.collect()
    return list(find_shuffles(df._jdf.queryExecution().executedPlan()))


def crash(number: int) -> None:
    """Simulate a crash when used as a ``before_commit`` hook."""
    raise RuntimeError(f"crash before commit {number}")


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    """Run DuckDB SQL over a directory of Parquet tables."""
    with duckdb.connect() as connection:
        for path in data_dir.glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order, with a 1e-9 tolerance for doubles."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


class TableSource:
    """A file source for one standard table, which a test populates batch by batch."""

    def __init__(self, spark: SparkSession, parent_dir: Path, name: str):
        self._folder = parent_dir / name
        self._folder.mkdir()
        self.table = Table(spark, name, str(self._folder))

    def add(self, rows: Iterable[dict | tuple]) -> None:
        path = self._folder / f"{len(list(self._folder.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(self.table.name, rows), path)

    def run(self, start: Callable[[DataFrame], StreamingQuery], *batches: list) -> None:
        """Add each batch and rerun the job, so every batch boundary also tests a restart."""
        for rows in batches:
            self.add(rows)
            await_termination(start(self.table.stream()))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
