"""Connected components for graphs with long chains and high-degree nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.operators.slices import get_rows_per_slice
from gaugelake.sources.workspace import materialize, release


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``id`` in a two-column ``edge_list`` with the minimum id of its ``component``.

    Alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014) turn every component into a star centred on its minimum node. The iteration
    count is roughly logarithmic in the diameter, and adjacency lists are never collected.
    """
    src, dst = map(F.col, edge_list.columns)
    edges = edge_list.filter(src != dst).select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    materialized: list[DataFrame] = []

    def get_min_neighbours(edges: DataFrame) -> DataFrame:
        min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
        if not is_skewed:
            return min_neighbours
        # AQE splits skewed partitions in a join with a materialized table, but not an aggregate.
        materialized.append(materialize(min_neighbours))
        return materialized[-1]

    while True:
        has_converged, is_skewed = _check_convergence_and_skew(edges)
        if has_converged:
            roots = edges.select("low", "low").distinct()
            return edges.union(roots).toDF("id", "component")
        edges = _large_star(edges, get_min_neighbours(edges))
        edges = materialize(_small_star(edges, get_min_neighbours(edges)))
        release(*materialized)
        materialized[:] = [edges]


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    joined = edges.join(min_neighbours.toDF("low", "least"), "low", "left")
    return joined.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    child = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = edges.join(min_neighbours, "high")
    return joined.select(child.alias("high"), F.col("least").alias("low")).distinct()


def _check_convergence_and_skew(edges: DataFrame) -> tuple[bool, bool]:
    """Return whether all non-root nodes are leaves, and whether any node has a very high degree."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("hangs", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("hangs").alias("hangs"), F.count("*").alias("edges")
    )
    return degrees.agg(
        F.count_if((F.col("hangs") > 0) & (F.col("edges") > 1)) == 0,
        F.count_if(F.col("edges") > get_rows_per_slice(edges)) > 0,
    ).first()
