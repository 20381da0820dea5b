"""Page views (PV) and exact unique visitors (UV) per group.

Exact distinct counts are computed in two aggregation levels: first one row
per (group, user) with its event count, then per group the sum of counts (PV)
and the number of non-null users (UV).  Both levels aggregate partially on
the map side, so a hot user or hot hour collapses to one row per task before
any shuffle, and no group's users are ever collected into one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvflow.functions.timefmt import day_label, hour_label


def pvuv_by(
    events: DataFrame,
    keys: Sequence[str],
    user_col: str = "user_id",
    pv_name: str = "pv",
    uv_name: str = "uv",
) -> DataFrame:
    """(keys..., pv, uv): events per group and distinct non-null users per group."""
    per_user = events.groupBy(*keys, user_col).agg(F.count(F.lit(1)).alias("_n"))
    return per_user.groupBy(*keys).agg(
        F.sum("_n").cast("long").alias(pv_name),
        F.count(user_col).cast("long").alias(uv_name),
    )


def hourly_pvuv(events: DataFrame, ts_col: str = "ts", user_col: str = "user_id") -> DataFrame:
    """(dt, pv, uv) per UTC hour label 'yyyy-MM-dd HH:00'."""
    e = events.select(hour_label(ts_col).alias("dt"), F.col(user_col).alias("user_id"))
    return pvuv_by(e, ["dt"])


def daily_pvuv(events: DataFrame, ts_col: str = "ts", user_col: str = "user_id") -> DataFrame:
    """(day, pv, uv) per UTC day 'yyyy-MM-dd'."""
    e = events.select(day_label(ts_col).alias("day"), F.col(user_col).alias("user_id"))
    return pvuv_by(e, ["day"])


def hourly_pvuv_by(events: DataFrame, column: str, ts_col: str = "ts") -> DataFrame:
    """(dt, column, pv, uv) per hour and value of another column, nulls a group."""
    e = events.select(hour_label(ts_col).alias("dt"), column, "user_id")
    return pvuv_by(e, ["dt", column])


def constant_counts(events: DataFrame, ts_col: str = "ts", pv: int = 100, uv: int = 200) -> DataFrame:
    """(dt, pv, uv) per event with constant placeholder counts, widened to BIGINT."""
    return events.select(
        hour_label(ts_col).alias("dt"),
        F.lit(pv).cast("long").alias("pv"),
        F.lit(uv).cast("long").alias("uv"),
    )
