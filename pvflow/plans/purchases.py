"""How buyers come to their purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pvflow.plans import inputs
from pvflow.plans.topic_sql import EVENTS_CTE
from pvflow.sources.topic import RECORD_ID, behavior_events

PAIR = ("user_id", "item_id")


def views_before(buys: DataFrame, views: DataFrame, block: str = "hour") -> DataFrame:
    """``buys`` with n_views, first_view and last_view of the same user and item up to ``bought_at``.

    Views of one user and item are cut into blocks of time.  A window runs
    inside each block, and the blocks' totals carry the counts from one to the
    next, so a pair with very many views is spread over many tasks.
    """
    part = F.date_trunc(block, "at")
    # Views of items that the user never bought don't matter; views at one time count as one row.
    seen = views.join(buys.select(*PAIR).distinct(), list(PAIR), "left_semi").groupBy(
        *PAIR, F.col("ts").alias("at")).agg(F.count(F.lit(1)).alias("n"))
    both = buys.withColumnRenamed("bought_at", "at").unionByName(seen, allowMissingColumns=True).withColumn("block", part)
    view_time = F.when(F.col("n").isNotNull(), F.col("at"))
    inside = Window.partitionBy(*PAIR, "block").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumns({"inside": F.sum("n").over(inside), "first_inside": F.min(view_time).over(inside),
                              "last_inside": F.max(view_time).over(inside)}).where("n is null").drop("n")

    totals = both.groupBy(*PAIR, "block").agg(
        F.sum("n").alias("n"), F.min(view_time).alias("first"), F.max(view_time).alias("last"))
    earlier = Window.partitionBy(*PAIR).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*PAIR, "block", F.sum("n").over(earlier).alias("before"),
                            F.min("first").over(earlier).alias("first_before"),
                            F.max("last").over(earlier).alias("last_before"))
    counted = F.coalesce("inside", F.lit(0)) + F.coalesce("before", F.lit(0))
    return found.join(carried, [*PAIR, "block"]).select(
        *[F.col("at").alias(c) if c == "bought_at" else c for c in buys.columns], counted.alias("n_views"),
        F.least("first_inside", "first_before").alias("first_view"),
        F.greatest("last_inside", "last_before").alias("last_view"))


def purchase_view_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every purchase, how often and since when the buyer had viewed the item."""
    events = behavior_events(inputs.topic(spark, data_dir), fields=(*PAIR, "behavior")).where(
        "user_id is not null and item_id is not null").withColumn("behavior", F.lower(F.trim("behavior")))
    buys = events.where("behavior = 'buy'").select(*RECORD_ID, *PAIR, F.col("ts").alias("bought_at"))
    return views_before(buys, events.where("behavior = 'pv'"))


PURCHASE_VIEW_HISTORY_SQL = EVENTS_CTE + """
, kept AS (
  SELECT topic, partition, "offset", user_id, item_id, ts, lower(trim(behavior, ' ')) AS b
  FROM events WHERE user_id IS NOT NULL AND item_id IS NOT NULL
)
SELECT b.topic, b.partition, b."offset", b.user_id, b.item_id, b.ts AS bought_at, count(v.ts) AS n_views,
       min(v.ts) AS first_view, max(v.ts) AS last_view
FROM kept b LEFT JOIN kept v ON v.b = 'pv' AND v.user_id = b.user_id AND v.item_id = b.item_id AND v.ts <= b.ts
WHERE b.b = 'buy' GROUP BY ALL
"""
