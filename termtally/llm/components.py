"""Distributed connected components for graphs that do not fit on one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtally.llm.frames import Store, select_as
from termtally.operators.joins import Salts, join_skewed


def connected_components(input_edges_df: DataFrame, materialize: Store) -> DataFrame:
    """Given edges between ``a`` and ``b``, map each ``id`` to its smallest reachable ``root``.

    Roots themselves are excluded. In each iteration, a vertex takes its smallest neighbour as its
    parent. The edge to the parent is redirected to the grandparent, and every other edge to the
    parents of its endpoints (Liu and Tarjan, 2019). The edge count never grows, path lengths halve,
    and the loop converges when every component is a star. Each iteration is stored with
    ``materialize``. Both joins are salted against skew, as one vertex may neighbour most others.
    """
    edges_df = select_as(
        input_edges_df, a=F.greatest("a", "b"), b=F.least("a", "b")
    ).filter("a > b")
    while True:
        parents_df = materialize(
            edges_df.groupBy("a").agg(F.min("b").alias("parent_a"))
        )
        joined_df = join_skewed(edges_df, parents_df, ["a"], by=F.col("b"))
        b_parents_df = parents_df.toDF("b", "parent_b")
        joined_df = Salts.of(edges_df, ["b"]).join(
            joined_df, b_parents_df, ["b"], F.col("a"), "left"
        )
        is_parent_edge = F.col("b") == F.col("parent_a")
        b_parent_or_self = F.coalesce("parent_b", "b")
        endpoints = (
            F.when(is_parent_edge, F.col("a")).otherwise(F.col("parent_a")),
            b_parent_or_self,
        )
        is_converged = is_parent_edge & F.col("parent_b").isNull()
        updated_df = select_as(
            joined_df,
            a=F.greatest(*endpoints),
            b=F.least(*endpoints),
            settled=is_converged,
        )
        updated_df = materialize(
            updated_df.filter("a > b")
            .groupBy("a", "b")
            .agg(F.max("settled").alias("settled"))
        )
        edges_df = updated_df.drop("settled")
        if updated_df.filter("NOT settled").isEmpty():
            return edges_df.toDF("id", "root")
