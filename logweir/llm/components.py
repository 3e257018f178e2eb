"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least, when

from logweir.operators.joins import skew_safe_join
from logweir.sources.intermediate import materialize


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges (``a``, ``b``) with the minimum node of its ``component``.

    The minimum nodes themselves are omitted. The number of iterations is logarithmic in component
    size, the edge count never increases, and each step is materialized.
    """
    high = greatest("a", "b").alias("high")
    low = least("a", "b").alias("low")
    edges = materialize(
        raw_edges.filter(col("a") != col("b")).select(high, low).distinct()
    )
    while True:
        node_stats = materialize(_compute_node_stats(edges))
        # The graph has converged to a star forest once no node with a smaller neighbour has others.
        if node_stats.filter(
            (col("least") < col("node")) & (col("degree") > 1)
        ).isEmpty():
            return edges.toDF("node", "component")
        edges = materialize(_small_star(materialize(_large_star(edges, node_stats))))


def _compute_node_stats(edges: DataFrame) -> DataFrame:
    """Compute each node's degree and the minimum of itself and its neighbours."""
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("least"), count("*").alias("degree")
    )


def _large_star(edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = node_stats.select(col("node").alias("low"), "least")
    joined = skew_safe_join(edges, min_neighbours, ["low"], spread_by="high")
    return joined.select("high", col("least").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = skew_safe_join(edges, min_neighbours, ["high"], spread_by="low")
    return joined.select(node.alias("high"), col("least").alias("low")).distinct()
