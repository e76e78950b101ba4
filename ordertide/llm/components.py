"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.session import Scratch


def connected_components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """The smallest node that each linked node can reach: node, component.

    ``links`` has columns a and b of type long, in any direction.  In each
    round every node takes the smallest component among its neighbours and
    then that node's own component, so long chains shrink quickly.  Rounds end
    when nothing changes.
    """
    both = scratch.keep(
        links.select(F.col("a").alias("node"), F.col("b").alias("other")).union(links.select("b", "a")).distinct(),
        f"{name}_links",
    )
    labels = scratch.keep(both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), f"{name}_0")
    step = 0
    while True:
        step += 1
        other = labels.toDF("other", "near")
        near = both.join(other, "other").groupBy("node").agg(F.min("near").alias("near"))
        lower = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("lower"))
        jump = labels.toDF("lower", "lowest")
        moved = lower.join(jump, "lower").select("node", F.least("lower", "lowest").alias("component"), F.col("component").alias("was"))
        moved = scratch.keep(moved, f"{name}_{step}")
        changed = not moved.filter("component < was").isEmpty()
        scratch.drop(f"{name}_{step - 1}")
        labels = moved.drop("was")
        if not changed:
            scratch.drop(f"{name}_links")
            return labels
