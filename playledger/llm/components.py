"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neither step increases
the edge count, and no task collects an adjacency list: the minimum is aggregated and joined back.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from playledger.llm.frames import Workspace
from playledger.operators.joins import join_balanced


def find_connected_components(links: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the smallest node in its connected component.

    ``links`` is an edge list with two integer columns. Roots have no output row of their own.
    Edges with a null endpoint, duplicate edges and self-loops are ignored.
    """
    src, dst = (links[name] for name in links.columns)
    edges = links.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = workspace.save(edges.where("node != root").distinct())
    while not _is_star_forest(edges):
        edges = workspace.save(_large_star(edges))
        edges = workspace.save(_small_star(edges))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_balanced(edges, min_neighbours, "root", "left")
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = join_balanced(edges, _smallest_neighbours(edges), "node")
    node_expr = "if(root = smallest, node, root) AS node"
    return joined.selectExpr(node_expr, "smallest AS root").distinct()


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, larger)")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), F.max("larger").alias("larger")
    )
    return degrees.where("larger AND edges > 1").isEmpty()
