"""Tests for parking counts, and for geohash cell clustering against a reference flood fill."""

import random

import pytest
from pyspark.sql.functions import col

from logweir.functions.geohash import GeohashGrid
from logweir.jobs.decoding import decode_positions
from logweir.operators import parking, places
from logweir.sources.tables import Table
from logweir.streaming.counts import count_parking
from logweir.streaming.files import ingest_lines
from logweir.streaming.sink import Sink, await_termination, read_latest_updates, running
from tests.helpers import TableSource, at, frame, collect_rows, collect_values


def line(speed="0", vehicle="88", time="2025-03-03T00:00:00Z", latitude="27.76451"):
    return "\t".join([vehicle, time, speed, "90", "-97.40273", latitude])


def numbered(lines):
    return [(n, text, at(n)) for n, text in enumerate(lines)]


def test_parking_detection_depends_only_on_speed_and_position(spark):
    # The malformed lines are synthetic test data.
    included_lines = [line("0.99"), line("-1"), line(time="never"), line() + "\textra"]
    excluded_lines = [
        line("1.0"),
        line("NaN"),
        line("n/a"),
        line(latitude=""),
        line(latitude="91"),
        None,
    ]
    positions_df = parking.parse_positions(
        frame(spark, "gps_lines", numbered(included_lines + excluded_lines))
    )
    assert collect_rows(parking.compute_parking_counts(positions_df)) == [
        ("88", "9uftzw3", "88@9uftzw3", 4)
    ]
    assert set(
        collect_values(
            parking.compute_geohash_cells(positions_df, precision=4), "geohash"
        )
    ) == {"9uft"}


def test_decoding_rejects_incomplete_lines(spark, output):
    lines_df = frame(spark, "gps_lines", numbered([line(), "\t" * 5, "\t" * 4, None]))
    assert collect_values(decode_positions(lines_df, output), "record_id") == [0, 1]
    rejected = collect_rows(
        spark.read.parquet(f"{output}/rejected"), "msg_value", "reason"
    )
    assert rejected == [(None, "null_value"), ("\t" * 4, "too_few_fields")]


def test_streaming_count_resumes_after_restart(spark, tmp_path, sink):
    batches = (
        numbered([line(), "junk", line(vehicle="7")]),
        numbered([line(), line("30")]),
        [],
    )
    TableSource(spark, tmp_path, "gps_lines").run(
        lambda lines_df: count_parking(lines_df, sink), *batches
    )
    counts = collect_rows(
        read_latest_updates(spark, sink.output), "msg_key", "msg_value"
    )
    assert counts == [("7@9uftzw3", "1"), ("88@9uftzw3", "2")]


def test_streaming_count_consumes_newly_ingested_lines(spark, tmp_path, sink):
    ingest_sink = Sink(str(tmp_path / "topic"), str(tmp_path / "loader"))
    (tmp_path / "topic").mkdir()
    lines_df = Table(spark, "gps_lines", ingest_sink.output).stream()
    with running(count_parking(lines_df, sink.kept_running())) as process_available:
        for name in "ab":
            (tmp_path / f"{name}.tsv").write_text(f"{line()}\n{line('30')}\n")
            await_termination(ingest_lines(spark, str(tmp_path / "*.tsv"), ingest_sink))
            process_available()
    counts = collect_rows(
        read_latest_updates(spark, sink.output), "msg_key", "msg_value"
    )
    assert counts == [("88@9uftzw3", "2")]


def flood_fill(geohash_by_cell):
    unvisited, labels = set(geohash_by_cell), {}
    for start in sorted(geohash_by_cell, key=geohash_by_cell.get):
        frontier = {start} & unvisited
        while frontier:
            unvisited -= frontier
            labels |= {
                geohash_by_cell[cell]: geohash_by_cell[start] for cell in frontier
            }
            deltas = (-1, 0, 1)
            neighbors = {
                (x + dx, y + dy) for x, y in frontier for dx in deltas for dy in deltas
            }
            frontier = neighbors & unvisited
    return sorted(labels.items())


@pytest.mark.parametrize("precision", [3, 7])
def test_connected_cell_labels_match_flood_fill(spark, precision):
    grid = GeohashGrid(precision)
    rng = random.Random(0)
    width, height = 2**grid.x_bits, 2**grid.y_bits
    half_length = min(1500, height // 2)
    diagonal = {
        (width // 2 + step, height // 2 - 1 - step)
        for step in range(-half_length, half_length)
    }
    random_cells = {
        (x + rng.randrange(-12, 12), y + rng.randrange(-12, 12))
        for x, y in (
            (width // 2, height // 2),
            (width // 4, height // 4),
            (width // 16, 20),
        )
        for _ in range(260)
    }
    boundary_cells = {(0, 5), (width - 1, 5), (9, 0), (9, height - 1)}
    cells_df = frame(
        spark, "x bigint, y bigint", diagonal | random_cells | boundary_cells
    )
    cells_df = cells_df.withColumn("geohash", grid.geohash(col("x"), col("y")))
    geohash_by_cell = {(x, y): geohash for x, y, geohash in collect_rows(cells_df)}
    assert collect_rows(
        places.label_connected_cells(cells_df, grid), "geohash", "place_id"
    ) == flood_fill(geohash_by_cell)
