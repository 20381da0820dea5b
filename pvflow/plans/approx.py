"""Approximate and heavy-hitter reports over behaviour events.

Distinct counts use mergeable HLL sketches (``hll_sketch_agg``): sketches of
separate parts of the input can be unioned without re-reading rows.
Quantiles use ``percentile_approx``, whose answers are values of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvflow.functions.timefmt import day_label, hour_label
from pvflow.plans import inputs
from pvflow.plans.topic_sql import EVENTS_CTE
from pvflow.session import checkpoint_root
from pvflow.sources.synthetic import random_rows
from pvflow.sources.topic import behavior_events, normalized_behavior

# log2 of HLL buckets: 2^14 buckets give about 0.8% relative standard error.
HLL_LG_K = 14


def hourly_uv_sketches(events: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """(dt, pv, uv_sketch): exact PV and an HLL sketch of the hour's users."""
    return events.groupBy(hour_label("ts").alias("dt")).agg(
        F.count(F.lit(1)).alias("pv"),
        F.hll_sketch_agg("user_id", lg_k).alias("uv_sketch"),
    )


def merge_uv_sketches(*parts: DataFrame) -> DataFrame:
    """Union hourly (dt, pv, uv_sketch) results of separate parts of the input.

    PV adds up; the sketches are unioned, so no row is read again.  Parts
    must not share records (PV would count a shared record twice; UV would not).
    """
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    return df.groupBy("dt").agg(F.sum("pv").cast("long").alias("pv"), F.hll_union_agg("uv_sketch").alias("uv_sketch"))


def approx_hourly_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly page views with approximate unique visitors."""
    sketches = hourly_uv_sketches(behavior_events(inputs.topic(spark, data_dir), fields=("user_id",)))
    return sketches.select("dt", "pv", F.hll_sketch_estimate("uv_sketch").alias("uv_estimate"))


def heavy_hitters(views: DataFrame, share: float = 0.001) -> DataFrame:
    """Items with at least ``share`` of all views, with their view counts.

    Counts are exact: per-item counts combine in each task before the
    shuffle, so memory per task is bounded by the distinct items it sees and
    spills beyond that.  The counts are materialised once (one pass over the
    events) and the total, a scalar, is summed from them.
    """
    counts = views.groupBy("item_id").agg(F.count(F.lit(1)).alias("views_estimate")).checkpoint(eager=True)
    total = counts.agg(F.sum("views_estimate")).first()[0] or 0
    return counts.where(F.col("views_estimate") >= F.lit(share * total))


def heavy_hitter_items(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Items reaching 0.1% of all views."""
    checkpoint_root(spark)
    ev = behavior_events(inputs.topic(spark, data_dir), fields=("item_id", "behavior"))
    views = ev.where((normalized_behavior("behavior") == "pv") & F.col("item_id").isNotNull()).select("item_id")
    return heavy_hitters(views, share)


HEAVY_HITTER_ITEMS_SQL = EVENTS_CTE + """
, views AS (SELECT item_id FROM nevents WHERE nbehavior = 'pv' AND item_id IS NOT NULL)
SELECT item_id, count(*) AS views_estimate FROM views GROUP BY 1
HAVING count(*) >= 0.001 * (SELECT count(*) FROM views)
"""


def activity_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per day the 50th, 90th and 99th percentile of events per active user."""
    per_user = events.where(F.col("user_id").isNotNull()).groupBy(day_label("ts").alias("day"), "user_id").agg(
        F.count(F.lit(1)).alias("c")
    )
    q = F.percentile_approx("c", [0.5, 0.9, 0.99], accuracy)
    return per_user.groupBy("day").agg(q.alias("q")).select(
        "day", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def user_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily approximate quantiles of events per user."""
    return activity_quantiles(behavior_events(inputs.topic(spark, data_dir), fields=("user_id",)))


def synthetic_costs(spark: SparkSession, data_dir: str, rows: int | None = None, seed: int = 0) -> DataFrame:
    """Random (user_id, cost) rows for load tests, as many as the topic has rows unless a number is given."""
    rows = inputs.topic(spark, data_dir).count() if rows is None else rows
    return random_rows(spark, rows, seed).select("user_id", "cost")
