"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shelfgauge.operators.joins import lookup
from shelfgauge.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node to its root, the smallest node in its connected component.

    Input edges are (node, parent) with parent < node. Roots have no output row of their own. The
    number of iterations is logarithmic in the size of the largest component, the edge count never
    grows, and no node's adjacency list is collected in a single task.
    """
    edges_df = materialize(edges_df.distinct(), "links")
    while not _is_star_forest(edges_df):
        edges_df = _small_star(_large_star(edges_df))
    return edges_df


def _with_min_parent(edges_df: DataFrame, join_key: str, salt_column: str) -> DataFrame:
    min_parents_df = (
        edges_df.groupBy("node").agg(F.min("parent")).toDF(join_key, "smallest")
    )
    return lookup(
        edges_df,
        min_parents_df,
        [join_key],
        "left",
        spread_by=salt_column,
        bound=edges_df,
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    joined_df = _with_min_parent(edges_df, "parent", "node")
    return materialize(
        joined_df.selectExpr("node", "coalesce(smallest, parent) AS parent"), "links"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    reparented_df = _with_min_parent(edges_df, "node", "parent").selectExpr(
        "IF(parent = smallest, node, parent) AS node", "smallest AS parent"
    )
    return materialize(reparented_df.distinct(), "links")


def _is_star_forest(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, 1, parent, 0) AS (node, is_child)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n")
    )
    return degrees_df.where("is_child = 1 AND n > 1").count() == 0
