"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al.).

No iterations are needed if the edges already form stars rooted at their minimum node, as most
duplicate clusters do.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsight.llm.corpus import settled
from callsight.operators.joins import join_lookup


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node in its connected component, as ``root``.

    ``input_edges`` holds edges between ``node`` and ``root``. The minimum node of a component gets
    no output row of its own.
    """
    endpoints = F.greatest("node", "root").alias("node"), F.least("node", "root").alias(
        "root"
    )
    edges = settled(input_edges.select(*endpoints).filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = settled(_small_star(_large_star(edges)).distinct())
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    by_node = edges.select(F.posexplode(F.array("root", "node"))).groupBy("col")
    node_stats = by_node.agg(
        F.max("pos").alias("is_leaf"), F.count("*").alias("degree")
    )
    return node_stats.filter("is_leaf = 1 AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_lookup(
        edges, _get_min_neighbours(edges).withColumnRenamed("node", "root"), ["root"]
    )
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_lookup(edges, _get_min_neighbours(edges), ["node"], "inner")
    return joined.select(source_node.alias("node"), F.col("least").alias("root"))


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))
