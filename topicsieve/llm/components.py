"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit

from topicsieve.llm.tables import stage


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Root nodes are omitted from the result. The number of iterations is logarithmic in the component
    size, and no step collects a node's full adjacency list.
    """
    non_loop_edges = edge_list.toDF("one", "other").filter("one != other")
    edges = non_loop_edges.select(
        greatest("one", "other").alias("node"), least("one", "other")
    )
    while True:
        edges = stage(edges.toDF("node", "root").distinct(), "component-edges")
        children = stage(_find_child_nodes(edges), "component-children")
        if children.filter("unsettled").isEmpty():
            return edges
        edges = _small_star(_large_star(edges, children))


def _find_child_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that have a smaller neighbour. At convergence it is their only neighbour."""
    parent_nodes = edges.select(col("root").alias("node"), lit(None).alias("root"))
    edges_by_node = edges.unionByName(parent_nodes).groupBy("node")
    node_stats = edges_by_node.agg(
        F.min("root").alias("lowest"), (count("*") > 1).alias("unsettled")
    )
    return node_stats.filter(col("lowest").isNotNull())


def _large_star(edges: DataFrame, children: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    joined_edges = edges.join(
        children.select(col("node").alias("root"), "lowest"), "root", "left"
    )
    return joined_edges.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = stage(
        edges.groupBy("node").agg(F.min("root").alias("lowest")), "component-lowest"
    )
    rewired_edges = (
        edges.join(min_neighbours, "node")
        .filter("root != lowest")
        .select("root", "lowest")
    )
    return min_neighbours.union(rewired_edges)
