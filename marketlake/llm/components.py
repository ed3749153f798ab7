"""Connected components of a link table, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.session import ensure_checkpoint_dir


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` of every node that has a link; ``links`` has longs ``a`` and ``b``.

    Each round maps a node to the smallest among itself and its neighbours and
    joins nodes that map to one.  With node numbers unrelated to the links the
    graph shrinks by a constant factor a round, whatever its shape.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges, steps = links.select("a", "b").where("a != b").distinct().checkpoint(), []
    while not edges.isEmpty():
        ends = edges.union(edges.select("b", "a"))
        step = ends.groupBy("a").agg(F.least("a", F.min("b")).alias("to")).checkpoint()
        steps.append(step)
        edges = (edges.join(step, "a").select(F.col("to").alias("x"), "b")
                 .join(step.withColumnRenamed("a", "b"), "b").select(F.col("x").alias("a"), F.col("to").alias("b"))
                 .where("a != b").distinct().checkpoint())
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    nodes = steps[0].select(F.col("a").alias("node"), F.col("to").alias("component"))
    for step in steps[1:]:
        nodes = (nodes.join(step.select(F.col("a").alias("component"), "to"), "component", "left")
                 .select("node", F.coalesce("to", "component").alias("component")))
    return nodes.checkpoint()
