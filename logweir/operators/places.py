"""Cluster adjacent parking cells into places.

Connected components on a grid can be found without iterating to convergence. Cells are first
merged within small square tiles, in parallel. Components that meet at tile boundaries are then
merged within progressively larger tiles, up to the full grid. Each level processes only the
boundary edges left by the previous one, so the work per task is bounded by the grid rather than
the data volume, and the number of levels does not depend on component diameter.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    shiftright,
    struct,
)

from logweir.functions.geohash import GeohashGrid
from logweir.operators.joins import skew_safe_join
from logweir.operators.parking import PARKED_SPEED_THRESHOLD, parked, with_grid_cells
from logweir.sources.intermediate import materialize, materialize_if_needed

# Tiles start 2^9 cells wide and grow 2^5 times wider at each level.
_FIRST_TILE_BITS = 9
_TILE_STEP_BITS = 5
# Adjacency is symmetric, so only four of a cell's eight neighbours need to be checked.
_NEIGHBOURS = ((1, -1), (1, 0), (1, 1), (0, 1))


def cluster_parking_cells(
    positions: DataFrame,
    speed_threshold: float = PARKED_SPEED_THRESHOLD,
    precision: int = 7,
) -> DataFrame:
    """Return each cell containing a parked position, with its ``place_id`` and place totals."""
    grid = GeohashGrid(precision)
    visits = materialize(
        with_grid_cells(parked(positions, speed_threshold), grid)
        .groupBy("x", "y", "vehicle_id")
        .agg(count("*").alias("parked"))
        .withColumn("geohash", grid.geohash(col("x"), col("y")))
    )
    cell_labels = label_connected_cells(
        visits.select("x", "y", "geohash").distinct(), grid
    )
    sizes = cell_labels.groupBy("place_id").agg(count("*").alias("place_cells"))
    usage = (
        skew_safe_join(visits, cell_labels, ["geohash"], spread_by="vehicle_id")
        .groupBy("place_id")
        .agg(
            F.sum("parked").alias("place_parked"),
            count_distinct("vehicle_id").alias("place_vehicles"),
        )
    )
    totals = materialize_if_needed(sizes.join(usage, "place_id"))
    return skew_safe_join(
        cell_labels, totals, ["place_id"], spread_by="geohash"
    ).select("geohash", "place_id", "place_cells", "place_parked", "place_vehicles")


def label_connected_cells(cells: DataFrame, grid: GeohashGrid) -> DataFrame:
    """Set each cell's ``place_id`` to the smallest ``geohash`` in its connected component."""
    edges = materialize(_build_adjacency_edges(cells))
    max_differing_bits = edges.select(F.max("differing_bits")).first()[0] or 0
    cell_labels = cells.select("geohash", col("geohash").alias("place_id"))
    for tile_bits in _tile_sizes(grid):
        in_same_tile = shiftright("differing_bits", tile_bits) == 0
        label_mapping = materialize(
            edges.filter(in_same_tile)
            .select(
                *(shiftright(axis, tile_bits).alias(axis) for axis in "xy"), "a", "b"
            )
            .distinct()
            .groupBy("x", "y")
            .applyInArrow(_find_connected_components, "old string, new string")
        )
        cell_labels = _remap_labels(
            cell_labels, "place_id", label_mapping, spread_by="geohash"
        )
        if max_differing_bits >> tile_bits == 0:
            break
        edges = _remap_labels(
            _remap_labels(edges.filter(~in_same_tile), "a", label_mapping, "x"),
            "b",
            label_mapping,
            "y",
        )
    return materialize(cell_labels)


def _tile_sizes(grid: GeohashGrid) -> list[int]:
    return [*range(_FIRST_TILE_BITS, grid.x_bits, _TILE_STEP_BITS), grid.x_bits]


def _build_adjacency_edges(cells: DataFrame) -> DataFrame:
    """Build one edge per pair of adjacent cells ``a`` and ``b``. The grid does not wrap around."""
    offsets = array(
        *(struct(lit(dx).alias("dx"), lit(dy).alias("dy")) for dx, dy in _NEIGHBOURS)
    )
    to_x = col("x") + col("dx")
    to_y = col("y") + col("dy")
    differing_bits = to_x.bitwiseXOR(col("x")).bitwiseOR(to_y.bitwiseXOR(col("y")))
    candidate_edges = cells.select("*", inline(offsets)).select(
        to_x.alias("x"),
        to_y.alias("y"),
        col("geohash").alias("a"),
        differing_bits.alias("differing_bits"),
    )
    return candidate_edges.join(
        cells.select("x", "y", col("geohash").alias("b")), ["x", "y"]
    )


def _remap_labels(
    df: DataFrame, column: str, label_mapping: DataFrame, spread_by: str
) -> DataFrame:
    joined = skew_safe_join(
        df, label_mapping.withColumnRenamed("old", column), [column], spread_by, "left"
    )
    return joined.withColumn(column, coalesce("new", column)).drop("new")


def _find_connected_components(links: pa.Table) -> pa.Table:
    """Map each label in a tile's edges to its component's minimum, omitting unchanged labels."""
    endpoints = np.concatenate([links[column].to_numpy() for column in "ab"]).astype(
        str
    )
    labels, node_ids = np.unique(endpoints, return_inverse=True)
    a, b = np.split(node_ids, 2)
    root = np.arange(len(labels))
    while (unmerged := root[a] != root[b]).any():
        a, b = root[a[unmerged]], root[b[unmerged]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    changed = root != np.arange(len(labels))
    return pa.table({"old": labels[changed], "new": labels[root[changed]]})
