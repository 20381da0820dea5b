"""Exact sessionisation of per-user event times without one task per user.

A session ends when a user is inactive for ``gap``: an event starts a new
session when the user's previous event is ``gap`` or more before it.  Both
"previous event" and "start of my session" are running maxima over the
user's events in time order, computed as blocked prefix scans (see
``operators.scan``) with hour blocks, so a user with a third of all events
is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvflow.operators.scan import max_before

HOUR_US = 3600 * 1_000_000


def sessionize(events: DataFrame, gap_seconds: int = 1800, user: str = "user_id", ts: str = "ts") -> DataFrame:
    """(user, session_start, session_end, n_events) with end = last event + gap."""
    gap_us = gap_seconds * 1_000_000
    e = events.select(user, F.unix_micros(ts).alias("_t"))
    block = F.floor(F.col("_t") / F.lit(HOUR_US))
    prev = max_before(e, [user], "_t", "_t", block, out="_prev")
    starts = prev.withColumn(
        "_start", F.when(F.col("_prev").isNull() | (F.col("_t") - F.col("_prev") >= gap_us), F.col("_t"))
    ).drop("_prev")
    owned = max_before(starts, [user], "_t", "_start", block, out="_sess", inclusive=True)
    per_session = owned.groupBy(user, "_sess").agg(F.count(F.lit(1)).alias("n_events"), F.max("_t").alias("_last"))
    return per_session.select(
        user,
        F.timestamp_micros("_sess").alias("session_start"),
        F.timestamp_micros(F.col("_last") + gap_us).alias("session_end"),
        "n_events",
    )
