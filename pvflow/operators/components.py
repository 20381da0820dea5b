"""Connected components of a bipartite user-device graph by label propagation.

Every user starts with its own id as label.  Each round, a device takes the
smallest label among its users and a user the smallest label among its
devices (and its own); rounds repeat until no label changes, so each
component ends labelled by its smallest user id.  Rounds are joins and
min-aggregations over the edge list, which combine partially per task; a
device shared by a huge number of accounts is a skewed join key that
adaptive execution splits.  Labels are checkpointed each round to cut the
lineage, which would otherwise grow with the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _cut(df: DataFrame) -> DataFrame:
    """Materialise in the shared checkpoint folder, dropping the lineage."""
    return df.checkpoint(eager=True)


def bipartite_components(edges: DataFrame, user: str = "user_id", device: str = "device_id") -> DataFrame:
    """(kind, id, group_id, group_size) for every node of the user-device edges.

    ``edges`` holds one row per link; nulls are not allowed.  ``group_id`` is
    the smallest user id of the component (binary string order, which is
    code-point order), ``group_size`` its number of nodes.
    """
    e = edges.select(F.col(user).alias("u"), F.col(device).alias("d")).distinct()
    e = _cut(e)
    labels = _cut(e.select("u").distinct().withColumn("label", F.col("u")))
    while True:
        dev = e.join(labels, "u").groupBy("d").agg(F.min("label").alias("label"))
        from_dev = e.join(dev, "d").groupBy("u").agg(F.min("label").alias("cand"))
        new = labels.join(from_dev, "u", "left").select("u", F.least("label", "cand").alias("label"))
        new = _cut(new)
        changed = new.join(labels.withColumnRenamed("label", "old"), "u").where(F.col("label") != F.col("old")).count()
        labels = new
        if changed == 0:
            break
    dev = e.join(labels, "u").groupBy("d").agg(F.min("label").alias("label"))
    nodes = labels.select(F.lit("user").alias("kind"), F.col("u").alias("id"), "label").unionByName(
        dev.select(F.lit("device").alias("kind"), F.col("d").alias("id"), "label")
    )
    sizes = nodes.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return nodes.join(sizes, "label").select("kind", "id", F.col("label").alias("group_id"), "group_size")
