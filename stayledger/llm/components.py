"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b: bigint); root is the component's smallest id.

    Each node points at its smallest neighbour, pointers are doubled until they reach a root, and
    the edges between different roots form the next, at most half as large, graph. The number of
    steps is logarithmic, whatever the shape; no component is gathered in one place.
    """
    edges = links.where("a <> b").select("a", "b").distinct()
    found = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parent = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("root")))
        while True:
            up = parent.select(F.col("node").alias("root"), F.col("root").alias("next"))
            jumped = materialize(parent.join(up, "root").select("node", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")))
            parent = jumped.select("node", "root")
            if jumped.where("moved").isEmpty():
                break
        if found is None:
            found = parent
        else:
            step = parent.select(F.col("node").alias("root"), F.col("root").alias("next"))
            found = materialize(found.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root")))
        a, b = parent.toDF("a", "root_a"), parent.toDF("b", "root_b")
        edges = materialize(
            edges.join(a, "a").join(b, "b").where("root_a <> root_b")
            .select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct()
        )
        if edges.isEmpty():
            return found
