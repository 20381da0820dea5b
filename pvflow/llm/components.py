"""Connected components of a link table by shrinking labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvflow.llm.common import materialize


def components(links: DataFrame) -> DataFrame:
    """(node, label) for every node of ``links`` (a, b): the label is the smallest node reachable.

    Each round takes the smallest label among a node's neighbours and then the
    label of that label, so long chains shrink fast.  Rounds are written to
    the shared folder; only the count of changes reaches the Spark driver.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = materialize(both, "links")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select(
        "node", F.least("node", "b").alias("label")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        best = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("best"))
        parent = labels.select(F.col("node").alias("p"), F.col("label").alias("up"))
        new = materialize(best.join(parent, F.col("best") == F.col("p")).select(
            "node", "old", F.least("best", "up").alias("label")), "labels")
        labels = new.select("node", "label")
        if new.where("label < old").isEmpty():
            return labels
