"""Distributed connected components using iterative joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from loanloom.llm.corpus import materialize_aggregate
from loanloom.operators.joins import lookup_join_all


def connected_components(df: DataFrame) -> DataFrame:
    """Given edges ``a``, ``b``, return each non-root ``node`` and its ``component``, the smallest reachable node.

    In each iteration, every node takes its smallest neighbour as parent. The edge to the parent is redirected to
    the grandparent (pointer jumping), and every other edge to the parents of its endpoints. This preserves the
    components, never adds an edge, and converges to star graphs in a logarithmic number of iterations. Each
    iteration is materialized to truncate lineage. Edges of high-degree nodes are spread across tasks to avoid skew.
    """
    edges_df = materialize_aggregate(
        _normalize_edges(df.select("a", "b", lit(True).alias("moved")))
    )
    while not edges_df.filter("moved").isEmpty():
        parents_df = materialize_aggregate(
            edges_df.groupBy("high").agg(F.min("low")).toDF("node", "parent")
        )
        parent_lookups = [
            (parents_df.toDF(endpoint, f"above_{endpoint}"), [endpoint])
            for endpoint in ("high", "low")
        ]
        joined_df = lookup_join_all(edges_df, parent_lookups, spread_by="high ^ low")
        a = when(col("low") == col("above_high"), col("high")).otherwise(
            col("above_high")
        )
        b = coalesce("above_low", "low")
        moved = (a != col("high")) | (b != col("low"))
        edges_df = materialize_aggregate(
            _normalize_edges(
                joined_df.select(a.alias("a"), b.alias("b"), moved.alias("moved"))
            )
        )
    return edges_df.select(col("high").alias("node"), col("low").alias("component"))


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = greatest("a", "b").alias("high"), least("a", "b").alias("low")
    return (
        edges_df.filter("a != b").groupBy(*endpoints).agg(F.max("moved").alias("moved"))
    )
