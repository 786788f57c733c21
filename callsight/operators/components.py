"""Cluster strings into connected components, linking those at edit distance 1."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsight.operators.joins import join_lookup
from callsight.sources.shared import checkpoint


def build_single_edit_edges(texts: DataFrame, column: str) -> DataFrame:
    """Build edges ``(a, b)`` that connect all distinct strings at Levenshtein distance 1.

    Each string is expanded into patterns by replacing one character with a wildcard or inserting
    one. Two strings are one edit apart if and only if they share a pattern. Linking each string to
    the pattern's minimum string gives the same connectivity as all pairs, with one edge per string.
    """
    text, position = F.col(column), F.col("gap")
    char_deleted = F.concat(F.left(text, position), F.substr(text, position + 2))
    patterns = (
        texts.select(text, F.explode(F.sequence(F.lit(0), F.length(text))).alias("gap"))
        .select(
            text.alias("a"),
            position,
            F.explode(F.array(text, char_deleted)).alias("rest"),
        )
        .select("a", position, F.unhex(F.sha2("rest", 256)).alias("rest"))
    )
    pattern_bounds = patterns.groupBy("gap", "rest").agg(
        F.min("a").alias("b"), F.max("a").alias("last")
    )
    shared_patterns = pattern_bounds.filter(F.col("b") != F.col("last"))
    edges = join_lookup(patterns, shared_patterns, ["gap", "rest"], "inner")
    return edges.filter(F.col("a") != F.col("b")).select("a", "b")


def find_connected_components(
    nodes: DataFrame, column: str, edges: DataFrame
) -> DataFrame:
    """Add ``group``, which labels each connected component with one member's ``column`` value.

    Each iteration merges every node into the node with the smallest hash among itself and its
    neighbours. Reseeding the hash each time shrinks even a long chain by a constant factor, so the
    iteration count is logarithmic (Boegeholz, Brand and Todor, In-database connected component
    analysis).
    """
    components = nodes.withColumn("group", F.col(column))
    for seed in count():
        edges = checkpoint(edges.filter(F.col("a") != F.col("b")).distinct())
        if edges.isEmpty():
            return components
        endpoints = F.array("a", "b")
        neighbours = edges.select(
            endpoints.alias("ends"), F.explode(endpoints).alias("node")
        ).select("node", F.explode("ends").alias("other"))
        priority = F.struct(F.xxhash64("other", F.lit(seed)), "other")
        merges = neighbours.groupBy("node").agg(
            F.min_by("other", priority).alias("into")
        )
        edges = _apply_merges(_apply_merges(edges, "a", merges), "b", merges)
        components = _apply_merges(components, "group", merges)


def _apply_merges(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = join_lookup(df, merges.withColumnRenamed("node", column), [column])
    return joined.withColumn(column, F.coalesce("into", column)).drop("into")
