"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.llm.texts import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b); a component is named by its smallest node.

    Every node takes the smallest name among its neighbours, then the name that
    this name's own node has, until nothing changes: a star settles in one
    step and a chain in steps that grow with the logarithm of its length.
    Minima are taken before rows move, so a node with very many links is no
    hot spot, and each step is stored, so a lost executor costs one step.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    names = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("component")), "components")
    while True:
        near = both.join(names, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        lower = names.join(near, F.col("node") == F.col("a")).select("node", F.col("component").alias("old"), F.least("component", "near").alias("step"))
        of_name = names.select(F.col("node").alias("step"), F.col("component").alias("jump"))
        after = stored(lower.join(of_name, "step").select("node", "old", F.least("step", "jump").alias("component")), "components")
        names = after.select("node", "component")
        if after.where(F.col("old") != F.col("component")).isEmpty():
            return names
