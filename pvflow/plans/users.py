"""Per-user reports over behaviour events: first and last seen, retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pvflow.functions.timefmt import day_label, hour_label
from pvflow.plans import inputs
from pvflow.plans.topic_sql import EVENTS_CTE
from pvflow.sources.topic import behavior_events


def _user_events(spark: SparkSession, data_dir: str, fields=("user_id",)) -> DataFrame:
    ev = behavior_events(inputs.topic(spark, data_dir), fields=fields)
    return ev.where(F.col("user_id").isNotNull())


def first_last_seen(events: DataFrame) -> DataFrame:
    """Per user: first and last event time, events and distinct active hours."""
    per_hour = events.groupBy("user_id", hour_label("ts").alias("dt")).agg(
        F.min("ts").alias("lo"), F.max("ts").alias("hi"), F.count(F.lit(1)).alias("n")
    )
    return per_hour.groupBy("user_id").agg(
        F.min("lo").alias("first_ts"),
        F.max("hi").alias("last_ts"),
        F.sum("n").cast("long").alias("n_events"),
        F.count(F.lit(1)).alias("active_hours"),
    )


def user_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last event time, event count and active hours of each user."""
    return first_last_seen(_user_events(spark, data_dir))


USER_FIRST_LAST_SEEN_SQL = EVENTS_CTE + """
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_events,
       count(DISTINCT strftime(ts, '%Y-%m-%d %H:00')) AS active_hours
FROM events WHERE user_id IS NOT NULL GROUP BY 1
"""


def retention(events: DataFrame) -> DataFrame:
    """(cohort_day, day_offset, cohort_size, retained) by first-seen day.

    Each user's distinct active days are gathered per user; that set is
    bounded by the calendar span, not by the user's event count, and the
    events themselves are combined per task before the shuffle.
    """
    per_user = events.groupBy("user_id").agg(F.collect_set(F.to_date(day_label("ts"))).alias("days"))
    visits = per_user.select(F.array_min("days").alias("cohort"), F.explode("days").alias("day")).select(
        "cohort", F.datediff("day", "cohort").alias("day_offset"))
    counts = visits.groupBy("cohort", "day_offset").agg(F.count(F.lit(1)).alias("retained"))
    size = F.max(F.when(F.col("day_offset") == 0, F.col("retained"))).over(Window.partitionBy("cohort"))
    return counts.select(
        F.date_format("cohort", "yyyy-MM-dd").alias("cohort_day"),
        F.col("day_offset").cast("int").alias("day_offset"),
        size.alias("cohort_size"),
        "retained",
    )


def user_retention_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily retention of first-seen cohorts."""
    return retention(_user_events(spark, data_dir))


USER_RETENTION_DAILY_SQL = EVENTS_CTE + """
, days AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM events WHERE user_id IS NOT NULL)
, cohorts AS (SELECT user_id, min(day) AS cohort FROM days GROUP BY 1)
, counts AS (
  SELECT c.cohort, CAST(d.day - c.cohort AS INTEGER) AS day_offset, count(*) AS retained
  FROM days d JOIN cohorts c USING (user_id) GROUP BY 1, 2)
SELECT strftime(c.cohort, '%Y-%m-%d') AS cohort_day, c.day_offset, s.retained AS cohort_size, c.retained
FROM counts c JOIN counts s ON s.cohort = c.cohort AND s.day_offset = 0
"""
