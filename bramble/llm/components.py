"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bramble.operators.materialize import Outputs


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (columns a and b, both long) the smallest node that it reaches.

    Every round gives each node the smallest label among its neighbours and then that label's
    own label, so that paths shorten by half or more; both steps combine before the shuffle.
    Rounds are written to the shared folder, which keeps plans short and lost executors cheap.
    There is a label for every node, so labels are joined by a merge and never gathered in the driver.
    """
    outputs = Outputs(edges.sparkSession, "components")
    both = outputs.write(edges.where("a <> b").select("a", "b").unionByName(edges.where("a <> b").select(
        F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    labels = outputs.write(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "round_0")
    step = 0
    while True:
        step += 1
        seen = (both.join(labels.withColumnRenamed("node", "b").hint("merge"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("label").alias("near")))
        nearer = labels.join(seen.hint("merge"), "node").select("node", F.col("label").alias("before"),
                                                  F.least("label", "near").alias("next"))
        jumps = labels.select(F.col("node").alias("next"), F.col("label").alias("jump"))
        found = outputs.write(nearer.join(jumps.hint("merge"), "next", "left").select(
            "node", "before", F.least("next", "jump").alias("label")), f"round_{step}")
        labels = found.select("node", "label")
        if found.where("label <> before").isEmpty():
            return labels
