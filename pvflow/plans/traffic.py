"""Traffic reports over the behaviour topic (batch).

Every job reads the topic export, keeps each distinct record once, skips
null, empty and malformed payloads, and labels events by their record time
in UTC.  The results are the batch form of the live hourly PV/UV job and
the reports derived from the same events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pvflow.functions.timefmt import day_label, hour_label
from pvflow.operators.traffic import daily_pvuv as _daily_pvuv
from pvflow.operators.pairs import co_view_pairs
from pvflow.operators.traffic import hourly_pvuv, hourly_pvuv_by
from pvflow.plans import inputs
from pvflow.plans.topic_sql import EVENTS_CTE
from pvflow.session import checkpoint_root, scratch_path
from pvflow.sources.tables import ensure_database
from pvflow.sources.topic import (
    PERMISSIVE, behavior_events, decode_records, distinct_records, keep_decoded, malformed_records,
    normalized_behavior,
)


def _events(spark: SparkSession, data_dir: str, fields=("user_id",)) -> DataFrame:
    return behavior_events(inputs.topic(spark, data_dir), fields=fields)


def hourly_pvuv_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly page views and exact unique visitors over the whole topic."""
    return hourly_pvuv(_events(spark, data_dir))


HOURLY_PVUV_SQL = EVENTS_CTE + """
SELECT strftime(ts, '%Y-%m-%d %H:00') AS dt, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM events GROUP BY 1
"""


def daily_pvuv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily page views and exact daily unique visitors."""
    return _daily_pvuv(_events(spark, data_dir))


DAILY_PVUV_SQL = EVENTS_CTE + """
SELECT strftime(ts, '%Y-%m-%d') AS day, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM events GROUP BY 1
"""


def hourly_pvuv_by_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly PV/UV per raw behaviour value, kept exactly as sent."""
    return hourly_pvuv_by(_events(spark, data_dir, ("user_id", "behavior")), "behavior")


HOURLY_PVUV_BY_BEHAVIOR_SQL = EVENTS_CTE + """
SELECT strftime(ts, '%Y-%m-%d %H:00') AS dt, behavior, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM events GROUP BY 1, 2
"""


def category_hourly_pvuv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly PV/UV per product category, kept exactly as sent."""
    return hourly_pvuv_by(_events(spark, data_dir, ("user_id", "category_id")), "category_id")


CATEGORY_HOURLY_PVUV_SQL = EVENTS_CTE + """
SELECT strftime(ts, '%Y-%m-%d %H:00') AS dt, category_id, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM events GROUP BY 1, 2
"""


def behavior_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of each normalised behaviour among all events of the day."""
    ev = _events(spark, data_dir, ("behavior",))
    counts = ev.groupBy(day_label("ts").alias("day"), normalized_behavior("behavior").alias("behavior")).agg(
        F.count(F.lit(1)).alias("n")
    )
    day_total = F.sum("n").over(Window.partitionBy("day"))
    return counts.select("day", "behavior", "n", (F.col("n") / day_total).alias("share"))


BEHAVIOR_MIX_DAILY_SQL = EVENTS_CTE + """
SELECT day, behavior, n, n / sum(n) OVER (PARTITION BY day) AS share FROM (
  SELECT strftime(ts, '%Y-%m-%d') AS day, nbehavior AS behavior, count(*) AS n FROM nevents GROUP BY 1, 2)
"""


def conversion_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily viewers, carters, buyers and same-day viewer-buyers."""
    ev = _events(spark, data_dir, ("user_id", "behavior")).where(F.col("user_id").isNotNull())
    b = normalized_behavior("behavior")
    per_user = ev.groupBy(day_label("ts").alias("day"), "user_id").agg(
        F.max((b == "pv").cast("int")).alias("v"),
        F.max((b == "cart").cast("int")).alias("c"),
        F.max((b == "buy").cast("int")).alias("b"),
    )
    return per_user.groupBy("day").agg(
        F.sum("v").cast("long").alias("viewers"),
        F.sum("c").cast("long").alias("carters"),
        F.sum("b").cast("long").alias("buyers"),
        F.sum(F.col("v") * F.col("b")).cast("long").alias("viewer_buyers"),
    )


CONVERSION_FUNNEL_DAILY_SQL = EVENTS_CTE + """
SELECT day, sum(v) AS viewers, sum(c) AS carters, sum(b) AS buyers, sum(v * b) AS viewer_buyers FROM (
  SELECT strftime(ts, '%Y-%m-%d') AS day, user_id,
         max(CASE WHEN nbehavior = 'pv' THEN 1 ELSE 0 END) AS v,
         max(CASE WHEN nbehavior = 'cart' THEN 1 ELSE 0 END) AS c,
         max(CASE WHEN nbehavior = 'buy' THEN 1 ELSE 0 END) AS b
  FROM nevents WHERE user_id IS NOT NULL GROUP BY 1, 2)
GROUP BY day
"""


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and day: views, carts, favourites, purchases and other events."""
    ev = _events(spark, data_dir, ("user_id", "behavior")).where(F.col("user_id").isNotNull())
    b = normalized_behavior("behavior")
    kinds = ["pv", "cart", "fav", "buy"]
    return ev.groupBy("user_id", day_label("ts").alias("day")).agg(
        *[F.count(F.when(b == k, 1)).alias(k) for k in kinds],
        F.count(F.when(~b.isin(*kinds), 1)).alias("other"),
    )


USER_DAILY_ACTIVITY_SQL = EVENTS_CTE + """
SELECT user_id, strftime(ts, '%Y-%m-%d') AS day,
       count(*) FILTER (WHERE nbehavior = 'pv') AS pv,
       count(*) FILTER (WHERE nbehavior = 'cart') AS cart,
       count(*) FILTER (WHERE nbehavior = 'fav') AS fav,
       count(*) FILTER (WHERE nbehavior = 'buy') AS buy,
       count(*) FILTER (WHERE nbehavior NOT IN ('pv', 'cart', 'fav', 'buy')) AS other
FROM nevents WHERE user_id IS NOT NULL GROUP BY 1, 2
"""


def top_user_share_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, the most active user and its share of the hour's events.

    The winner is the minimum of (-events, user_id) per hour, an ordinary
    aggregate that combines partially per task, so no hour's users are
    gathered or sorted in one place.
    """
    ev = _events(spark, data_dir)
    per_user = ev.groupBy(hour_label("ts").alias("dt"), "user_id").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.when(F.col("user_id").isNotNull(), F.struct((-F.col("n")).alias("neg_n"), F.col("user_id").alias("u"))))
    hours = per_user.groupBy("dt").agg(best.alias("best"), F.sum("n").alias("total"))
    return hours.where(F.col("best").isNotNull()).select(
        "dt",
        F.col("best.u").alias("top_user"),
        (-F.col("best.neg_n")).cast("long").alias("top_n"),
        ((-F.col("best.neg_n")) / F.col("total")).alias("share"),
    )


TOP_USER_SHARE_HOURLY_SQL = EVENTS_CTE + """
, per_user AS (SELECT strftime(ts, '%Y-%m-%d %H:00') AS dt, user_id, count(*) AS n FROM events GROUP BY 1, 2)
, totals AS (SELECT dt, sum(n) AS total FROM per_user GROUP BY 1)
, ranked AS (SELECT *, row_number() OVER (PARTITION BY dt ORDER BY n DESC, user_id) AS rk
             FROM per_user WHERE user_id IS NOT NULL)
SELECT r.dt, r.user_id AS top_user, r.n AS top_n, r.n / t.total AS share
FROM ranked r JOIN totals t USING (dt) WHERE rk = 1
"""


def item_daily_topk(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most viewed items of each day, ranked 1..k (views desc, item asc).

    ``row_number() <= k`` lets Spark keep only the top k per day in each task
    before the shuffle (window group limit), so a day's items are never all
    moved to one task.
    """
    ev = _events(spark, data_dir, ("item_id", "behavior"))
    views = (
        ev.where((normalized_behavior("behavior") == "pv") & F.col("item_id").isNotNull())
        .groupBy(day_label("ts").alias("day"), "item_id")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    w = Window.partitionBy("day").orderBy(F.col("views").desc(), F.col("item_id").asc())
    return views.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


ITEM_DAILY_TOPK_SQL = EVENTS_CTE + """
SELECT * FROM (
  SELECT day, item_id, views, CAST(row_number() OVER (PARTITION BY day ORDER BY views DESC, item_id) AS INTEGER) AS rank
  FROM (SELECT strftime(ts, '%Y-%m-%d') AS day, item_id, count(*) AS views
        FROM nevents WHERE nbehavior = 'pv' AND item_id IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10
"""


def item_co_view_pairs(spark: SparkSession, data_dir: str, min_users: int = 3) -> DataFrame:
    """Item pairs viewed by the same user in the same hour, shared by at least three users."""
    checkpoint_root(spark)
    ev = _events(spark, data_dir, ("user_id", "item_id", "behavior"))
    views = ev.where(
        (normalized_behavior("behavior") == "pv") & F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
    ).select(F.col("user_id").alias("user"), hour_label("ts").alias("hour"), F.col("item_id").alias("item"))
    return co_view_pairs(views, min_users)


ITEM_CO_VIEW_PAIRS_SQL = EVENTS_CTE + """
, v AS (SELECT DISTINCT user_id, strftime(ts, '%Y-%m-%d %H:00') AS h, item_id FROM nevents
        WHERE nbehavior = 'pv' AND user_id IS NOT NULL AND item_id IS NOT NULL)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(DISTINCT a.user_id) AS users
FROM v a JOIN v b ON a.user_id = b.user_id AND a.h = b.h AND a.item_id < b.item_id
GROUP BY 1, 2 HAVING count(DISTINCT a.user_id) >= 3
"""


def topic_decode(spark: SparkSession, data_dir: str, mode: str = PERMISSIVE) -> DataFrame:
    """Typed behaviour rows of the topic, the record time as event time.

    Each record once; null and empty payloads skipped; malformed payloads fail
    the job unless ``mode`` is permissive.
    """
    rec = distinct_records(decode_records(inputs.topic(spark, data_dir)))
    return keep_decoded(rec, mode).select(
        "user_id", "item_id", "category_id", "behavior", F.date_trunc("millisecond", "ts").alias("ts")
    )


TOPIC_DECODE_SQL = EVENTS_CTE + """
SELECT user_id, item_id, category_id, behavior, ts FROM events
"""


def topic_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records whose non-empty payload cannot be decoded, in their own table."""
    base = scratch_path(spark, "topic_quarantine")
    table = f"tmp.topic_quarantine_{base.rsplit('-', 1)[-1]}"
    ensure_database(spark, table)
    malformed_records(inputs.topic(spark, data_dir)).write.format("parquet").option(
        "path", f"{base}/table").saveAsTable(table)
    return spark.table(table)


TOPIC_QUARANTINE_SQL = """
WITH records AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", "timestamp", value
  FROM behavior_topic
)
SELECT topic, partition, "offset", timezone('UTC', "timestamp") AS "timestamp", value FROM records
WHERE value IS NOT NULL AND octet_length(value) > 0
  AND NOT coalesce(json_valid(try(decode(value)))
                   AND CASE WHEN json_valid(try(decode(value))) THEN json_type(try(decode(value))) END = 'OBJECT', false)
"""
