"""Vehicle position and parking queries on ``gps_lines``."""

from pyspark.sql import DataFrame, SparkSession

from logweir.jobs.decoding import decode_positions
from logweir.operators import parking, places
from logweir.plans.scenario import create_temp_sink
from logweir.sources.folders import new_temp_path
from logweir.sources.intermediate import materialize_if_needed
from logweir.sources.tables import read_table, stream_table
from logweir.streaming.counts import count_parking
from logweir.streaming.sink import await_termination, read_latest_updates


def gps_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw GPS lines, write them to a typed table and return it."""
    return decode_positions(
        read_table(spark, data_dir, "gps_lines"), new_temp_path(spark)
    )


def gps_parked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions where a vehicle was stationary."""
    return parking.parked(_read_positions(spark, data_dir))


def geohash_cells(spark: SparkSession, data_dir: str, precision: int = 7) -> DataFrame:
    """Compute the geohash cell for each position."""
    return parking.compute_geohash_cells(_read_positions(spark, data_dir), precision)


def parking_count(spark: SparkSession, data_dir: str, precision: int = 7) -> DataFrame:
    """Count parked observations per vehicle and geohash cell."""
    return parking.compute_parking_counts(
        _read_positions(spark, data_dir), precision=precision
    )


def frequent_parking_top(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Return each vehicle's most frequent parking cells."""
    return parking.get_top_parking_cells(parking_count(spark, data_dir), top)


def parking_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's parking sessions with start time, end time and duration."""
    return parking.find_parking_sessions(
        materialize_if_needed(_read_positions(spark, data_dir).drop("heading"))
    )


def parking_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent parking cells so that a site spanning several cells is counted once."""
    return places.cluster_parking_cells(_read_positions(spark, data_dir))


def parking_monitor_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming parking count and return the latest update for each key."""
    sink = create_temp_sink(spark)
    await_termination(count_parking(stream_table(spark, data_dir, "gps_lines"), sink))
    return read_latest_updates(spark, sink.output)


def _read_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return parking.parse_positions(read_table(spark, data_dir, "gps_lines"))
