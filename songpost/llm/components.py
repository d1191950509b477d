"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least

from songpost.llm.tables import Store
from songpost.operators.relational import join_lookup


def connected_components(pairs: DataFrame, store: Store) -> DataFrame:
    """Map each `doc_id` in a two-column edge list to the smallest id in its component, omitting the smallest itself.

    The number of iterations is logarithmic in the longest path, and the edge count never grows. Each step is an
    aggregation and a join that Spark can split, so no task has to collect all neighbours of a node.
    """
    id_cols = pairs.columns
    edges = pairs.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("parent")
    )
    edges = store(edges.filter("node != parent").distinct())
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)).distinct())
    return edges.toDF("doc_id", "component_id")


def with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add `component_id` to each row, defaulting to its `doc_id` when `components` has no match."""
    return join_lookup(df, components, ["doc_id"]).withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    joined = join_lookup(
        edges, _get_min_parents(edges).toDF("parent", "lowest"), ["parent"]
    )
    return joined.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its minimum parent."""
    joined = join_lookup(edges, _get_min_parents(edges), ["node"], "inner")
    return joined.selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (id, parents, has_child)"
    )
    role_counts = endpoints.groupBy("id").agg(
        (F.sum("parents") + F.max("has_child")).alias("ties")
    )
    return role_counts.filter("ties > 1").count() == 0
