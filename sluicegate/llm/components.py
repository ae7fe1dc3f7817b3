"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicegate.llm.frames import skew_aware_join
from sluicegate.session import Workspace, materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, given undirected edges between ``a`` and ``b``.

    Nodes can be of any sortable type. A component is identified by its smallest node, which is
    itself omitted from the output. Each step is an aggregation and a skew-aware join, and each
    iteration is materialized, so the job tolerates very large components and executor loss.
    """
    with Workspace(links.sparkSession) as workspace:
        edges = materialize(_orient_edges(links), "edges")
        while not _is_star_forest(edges):
            edges = materialize(_small_star(_large_star(edges)), "edges")
        return workspace.keep(edges.toDF("node", "component"), "components")


def _orient_edges(links: DataFrame) -> DataFrame:
    return (
        links.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent"))
        .distinct()
    )


def _get_min_parents(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent")).toDF(join_key, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    joined = skew_aware_join(edges, _get_min_parents(edges, "parent"), "parent", "left")
    return joined.select("child", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each child and its other parents to its smallest parent."""
    joined = skew_aware_join(edges, _get_min_parents(edges, "child"), "child")
    new_child = F.when(F.col("parent") == F.col("lowest"), F.col("child")).otherwise(
        F.col("parent")
    )
    return joined.select(
        new_child.alias("child"), F.col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children."""
    endpoints = edges.selectExpr("stack(2, child, 1, parent, 0) AS (node, is_child)")
    degrees = endpoints.groupBy("node").agg(
        F.max("is_child").alias("child"), F.count("*").alias("n")
    )
    return degrees.filter("child = 1 AND n > 1").isEmpty()
