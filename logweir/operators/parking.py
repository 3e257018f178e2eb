"""Parse tab-separated vehicle positions and aggregate parking activity by location."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    get,
    row_number,
    split,
    struct,
    when,
)

from logweir.functions.geohash import GeohashGrid
from logweir.functions.numbers import parse_decimal
from logweir.functions.times import epoch_micros, floor_div, parse_iso
from logweir.operators.basics import with_pushdown_barrier
from logweir.operators.ordered import group_ordered, running_sum

# A vehicle below this speed is considered parked.
PARKED_SPEED_THRESHOLD = 1.0
# Numeric fields in input order, following the vehicle ID and timestamp.
_NUMERIC_FIELDS = ("speed", "heading", "longitude", "latitude")
_FIELD_COUNT = 2 + len(_NUMERIC_FIELDS)


def parse_positions(lines: DataFrame) -> DataFrame:
    """Parse complete lines into typed columns. Unparseable fields become null."""
    fields = col("fields")
    positions = lines.withColumn("fields", _split_fields()).select(
        "record_id",
        get(fields, 0).alias("vehicle_id"),
        parse_iso(get(fields, 1)).alias("observed_at"),
        *(
            parse_decimal(get(fields, index)).alias(name)
            for index, name in enumerate(_NUMERIC_FIELDS, 2)
        ),
        _is_complete(fields).alias("is_complete"),
    )
    positions = with_pushdown_barrier(
        positions, "speed", "longitude", "latitude", "is_complete"
    )
    return positions.filter("is_complete").drop("is_complete")


def find_incomplete_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines rejected by `parse_positions`, with a ``reason`` column."""
    reason = when(col("msg_value").isNull(), "null_value").otherwise("too_few_fields")
    return lines.filter(~_is_complete(_split_fields())).withColumn("reason", reason)


def parked(
    positions: DataFrame, speed_threshold: float = PARKED_SPEED_THRESHOLD
) -> DataFrame:
    """Return positions with valid coordinates and a speed below the threshold."""
    return positions.filter(_has_valid_coordinates() & (col("speed") < speed_threshold))


def with_grid_cells(positions: DataFrame, grid: GeohashGrid) -> DataFrame:
    """Filter to valid coordinates and add the grid cell indices ``x`` and ``y``."""
    cell_columns = {"x": grid.x(col("longitude")), "y": grid.y(col("latitude"))}
    return positions.filter(_has_valid_coordinates()).withColumns(cell_columns)


def compute_geohash_cells(positions: DataFrame, precision: int = 7) -> DataFrame:
    """Compute each position's ``geohash`` and ``<vehicle>@<geohash>`` location key."""
    grid = GeohashGrid(precision)
    geohashed = _with_location_key(with_grid_cells(positions, grid), grid)
    return geohashed.select("record_id", "vehicle_id", "geohash", "location_key")


def compute_parking_counts(
    positions: DataFrame,
    speed_threshold: float = PARKED_SPEED_THRESHOLD,
    precision: int = 7,
) -> DataFrame:
    """Count parked observations per vehicle and cell. Supports batch and streaming input."""
    grid = GeohashGrid(precision)
    counts = (
        with_grid_cells(parked(positions, speed_threshold), grid)
        .groupBy("vehicle_id", "x", "y")
        .agg(count("*").alias("parked_count"))
    )
    return _with_location_key(counts, grid).select(
        "vehicle_id", "geohash", "location_key", "parked_count"
    )


def get_top_parking_cells(counts: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each vehicle's top cells from `compute_parking_counts`, with their share of its total.

    Spark also applies the rank limit before the shuffle, so each task shuffles only a few rows per
    vehicle, even for vehicles with many cells.
    """
    rank_window = Window.partitionBy("vehicle_id").orderBy(
        desc("parked_count"), "geohash"
    )
    top_cells = counts.withColumn("rank_no", row_number().over(rank_window)).filter(
        col("rank_no") <= top_n
    )
    totals = counts.groupBy("vehicle_id").agg(F.sum("parked_count").alias("total"))
    share = col("parked_count") / col("total")
    return top_cells.join(totals, "vehicle_id").select(
        "vehicle_id", "rank_no", "geohash", "parked_count", share.alias("parked_share")
    )


def find_parking_sessions(
    positions: DataFrame,
    speed_threshold: float = PARKED_SPEED_THRESHOLD,
    precision: int = 7,
) -> DataFrame:
    """Group each vehicle's consecutive parked positions into sessions, in event-time order."""
    grid = GeohashGrid(precision)
    is_moving = col("speed") >= speed_threshold
    valid_positions = with_grid_cells(positions, grid).dropna(
        subset=["observed_at", "speed"]
    )
    sessions = (
        group_ordered(valid_positions, ["vehicle_id"], ["observed_at", "record_id"])
        .add(moves=running_sum(is_moving))
        .rows()
        .filter(~is_moving)
        .groupBy("vehicle_id", "moves")
        .agg(
            F.min(struct("observed_at", "record_id", "x", "y")).alias("first"),
            F.max("observed_at").alias("ended_at"),
            count("*").alias("observations"),
        )
    )
    duration_us = epoch_micros(col("ended_at")) - epoch_micros(col("first.observed_at"))
    return sessions.select(
        "vehicle_id",
        "first.record_id",
        grid.geohash(col("first.x"), col("first.y")).alias("geohash"),
        col("first.observed_at").alias("started_at"),
        "ended_at",
        "observations",
        floor_div(duration_us, 1_000_000).alias("stay_seconds"),
    )


def _split_fields() -> Column:
    return split("msg_value", "\t", _FIELD_COUNT + 1)


def _is_complete(fields: Column) -> Column:
    return get(fields, _FIELD_COUNT - 1).isNotNull()


def _has_valid_coordinates() -> Column:
    return (F.abs("longitude") <= 180) & (F.abs("latitude") <= 90)


def _with_location_key(df: DataFrame, grid: GeohashGrid) -> DataFrame:
    geohashed = df.withColumn("geohash", grid.geohash(col("x"), col("y")))
    return geohashed.withColumn("location_key", concat_ws("@", "vehicle_id", "geohash"))
