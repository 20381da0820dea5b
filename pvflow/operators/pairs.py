"""Item pairs co-viewed by at least ``min_users`` users within one hour.

Only items that enough users viewed can be part of such a pair.  A pair with
``min_users`` users has at least one outside any ``min_users`` - 1 of them, so
the users with the largest hours, such as crawlers, never have their items
expanded into pairs: the others give the candidates, and the heaviest users are
added to them by joining the candidates with their views (item a, then item b
in the same hour).  The result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pairs_within(sets: DataFrame) -> DataFrame:
    """(item_a, item_b, user) for item pairs of the same (user, hour)."""
    a = sets.select("user", "hour", F.col("item").alias("item_a"))
    b = sets.select("user", "hour", F.col("item").alias("item_b"))
    return a.join(b, ["user", "hour"]).where(F.col("item_a") < F.col("item_b")).select("item_a", "item_b", "user")


def co_view_pairs(views: DataFrame, min_users: int = 3) -> DataFrame:
    """(item_a, item_b, users) from (user, hour, item) views, item_a < item_b."""
    v = views.select("user", "hour", "item").distinct()
    viewed = v.select("user", "item").distinct().groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    # Used by every branch below: materialise once instead of re-deriving the views.
    v = v.join(viewed.where(F.col("n") >= min_users).select("item"), "item").checkpoint(eager=True)

    sizes = v.groupBy("user", "hour").agg(F.count(F.lit(1)).alias("k"))
    load = sizes.groupBy("user").agg(F.sum(F.col("k").cast("double") * F.col("k")).alias("pairs"))
    heaviest = F.broadcast(load.orderBy(F.desc("pairs"), "user").limit(min_users - 1).select("user"))
    heavy = v.join(heaviest, "user", "left_semi")

    from_others = _pairs_within(v.join(heaviest, "user", "left_anti")).distinct()
    candidates = from_others.select("item_a", "item_b").distinct()
    with_a = candidates.join(heavy.withColumnRenamed("item", "item_a"), "item_a")
    with_b = with_a.join(heavy.withColumnRenamed("item", "item_b"), ["user", "hour", "item_b"])

    users = from_others.unionByName(with_b.select("item_a", "item_b", "user")).distinct()
    return users.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("users")).where(
        F.col("users") >= min_users)
