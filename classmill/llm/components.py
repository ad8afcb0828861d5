"""Connected components of an edge list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.operators.lookup import Lookup
from classmill.runtime.scratch import stored


def connected_components(edge_list: DataFrame) -> Lookup:
    """Map each ``key`` in the two-column ``edge_list`` to its ``component``, the minimum key reachable from it.

    Component roots (the minimum keys) are omitted. Each iteration hooks a key to its minimum neighbour, shortcuts to
    that neighbour's parent (pointer jumping), and rewires its other edges to the parents of their endpoints. The edge
    count never grows, path lengths halve, and high-degree keys are handled by aggregation and a salted join.
    """
    edges = _orient_edges(edge_list, *map(F.col, edge_list.columns))
    while True:
        # A single aggregation yields the distinct edges and, where ``other`` is null, each key's minimum neighbour.
        edges = edges.withColumn("neighbour", F.col("other"))
        grouped = edges.groupingSets([["key", "other"], ["key"]], "key", "other")
        agg_df = stored(grouped.agg(F.min("neighbour").alias("component")))
        parents = Lookup.of(agg_df.where(F.isnull("other")).drop("other"), ["key"])
        joined_df = parents.attach(
            agg_df.where(F.isnotnull("other")).drop("component")
        ).toDF("child", "key", "parent")
        joined_df = parents.attach(joined_df)
        is_parent_edge = F.col("key") == F.col("parent")
        if joined_df.where(~is_parent_edge | F.isnotnull("component")).count() == 0:
            return parents
        new_src = F.when(is_parent_edge, F.col("child")).otherwise(F.col("parent"))
        edges = _orient_edges(joined_df, new_src, F.coalesce("component", "key"))


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    return edges.where(src != dst).select(
        F.greatest(src, dst).alias("key"), F.least(src, dst).alias("other")
    )
