"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and long chains converge in a number of iterations polylogarithmic in their length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from assaylens.operators.joins import skew_join
from assaylens.storage import materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = [("node", "parent"), ("parent", "node")]
    arcs = [
        struct(col(src).alias("hub"), col(dst).alias("spoke"))
        for src, dst in directions
    ]
    return edges.select(inline(array(*arcs)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest lower neighbour, if it has one."""
    min_parents = edges.groupBy("node").agg(F.min("parent")).toDF("parent", "lowest")
    joined = skew_join(edges, min_parents, ["parent"], "left")
    return joined.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of them."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return (
        skew_join(edges, min_parents, ["node"])
        .select(child.alias("node"), col("lowest").alias("parent"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a lower neighbour has no other neighbour."""
    by_node = _symmetrize_edges(edges).groupBy("hub")
    degrees = by_node.agg(count("*").alias("degree"), F.min("spoke").alias("lowest"))
    return degrees.filter((col("lowest") < col("hub")) & (col("degree") > 1)).isEmpty()


def connected_components(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each `node` to `component`, the smallest node connected to it. Root nodes are omitted."""
    edges = links.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("parent"),
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "component")
