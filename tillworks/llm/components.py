"""Distributed connected components for graphs that may not fit on one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.workspace import materialize, scratch_scope


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its component.

    ``edges`` has two node columns. Alternates large-star and small-star steps as in Kiveris et al.
    2014, "Connected components in MapReduce and beyond": the edge count never grows, and even long
    chains converge in few iterations. Neighbours are only aggregated, never collected into a list.
    """
    with scratch_scope(edges.sparkSession) as persist_result:
        edges = materialize(_orient_edges(edges))
        while not _is_forest_of_stars(edges):
            edges = materialize(_small_star(materialize(_large_star(edges))))
        return persist_result(edges)


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Direct edges from larger ``node`` to smaller ``root``, dropping self-loops and duplicates."""
    endpoints = edges.columns
    directed = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    return directed.filter(F.col("node") != F.col("root")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("node").agg(F.min("root").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    new_root = F.coalesce("least", "root").alias("root")
    return edges.join(min_neighbours, "root", "left").select("node", new_root)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    source = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    edges_with_min = edges.join(_min_neighbours(edges), "node")
    return _orient_edges(edges_with_min.select(source.alias("tied"), "least"))


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_larger", "end")
    )
    is_inner = (F.max("is_larger") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(is_inner.alias("is_inner"))
        .filter("is_inner")
        .count()
        == 0
    )
