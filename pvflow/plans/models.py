"""Model-based reports over behaviour events: forecast, propensity, segments,
recommendations.

Features are built with DataFrame aggregations; models come from Spark ML,
so training and scoring stay distributed.  Anything that reaches the driver
is of fixed size (24 forecasts, 4 centroids, model coefficients).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pvflow.functions.timefmt import HOUR_FORMAT, day_label
from pvflow.operators.traffic import hourly_pvuv
from pvflow.plans import inputs
from pvflow.session import checkpoint_root
from pvflow.sources.topic import behavior_events, normalized_behavior

KINDS = ("pv", "cart", "fav", "buy")


def _events(spark: SparkSession, data_dir: str, fields=("user_id", "item_id", "category_id", "behavior")) -> DataFrame:
    return behavior_events(inputs.topic(spark, data_dir), fields=fields)


# ------------------------------------------------------------ forecast

def seasonal_forecast(hourly: DataFrame, target_day: str, half_life_days: float = 7.0) -> DataFrame:
    """(dt, forecast) for each hour of ``target_day``: the weighted mean pv of
    that hour of day over all earlier days with records (hours without records
    count as zero).  A day's weight halves every ``half_life_days``.
    """
    day0 = _dt.datetime.fromisoformat(target_day).replace(tzinfo=_dt.timezone.utc)
    t = F.to_timestamp("dt", "yyyy-MM-dd HH:mm")
    train = hourly.where(t < F.lit(day0)).select(
        F.hour(t).alias("h"), "pv", F.datediff(F.lit(target_day).cast("date"), F.to_date(t)).alias("age"))

    def weight(age: Column) -> Column:
        return F.pow(F.lit(0.5), age / F.lit(half_life_days))

    sums = [F.coalesce(F.sum(F.when(F.col("h") == i, weight(F.col("age")) * F.col("pv"))), F.lit(0.0)) for i in range(24)]
    one = train.agg(F.array(*sums).alias("sums"), F.collect_set("age").alias("ages"))
    total = F.aggregate("ages", F.lit(0.0), lambda s, age: s + weight(age))
    return one.select(total.alias("total"), F.posexplode("sums").alias("h", "s")).select(
        F.date_format(F.lit(day0) + F.make_dt_interval(hours=F.col("h")), HOUR_FORMAT).alias("dt"),
        F.when(F.col("total") > 0, F.col("s") / F.col("total")).otherwise(F.lit(0.0)).alias("forecast"))


def hourly_pv_forecast(spark: SparkSession, data_dir: str, target_day: str = "2024-03-17") -> DataFrame:
    """Hourly page-view forecast for the last day of the span from all days before."""
    day0 = _dt.datetime.fromisoformat(target_day).replace(tzinfo=_dt.timezone.utc)
    earlier = inputs.topic(spark, data_dir).where(F.col("timestamp") < F.lit(day0))
    return seasonal_forecast(hourly_pvuv(behavior_events(earlier, fields=("user_id",))), target_day)


# ------------------------------------------------------------ propensity

def _kind_counts() -> list[Column]:
    b = normalized_behavior("behavior")
    return [F.count(F.when(b == k, 1)).alias(f"n_{k}") for k in KINDS] + [
        F.count(F.when(~b.isin(*KINDS), 1)).alias("n_other")
    ]


def user_features(events: DataFrame, cutoff: _dt.datetime) -> DataFrame:
    """Per user with events before ``cutoff``: behaviour counts, activity and recency."""
    before = events.where(F.col("ts") < F.lit(cutoff))
    cut_s = int(cutoff.timestamp())
    # Items and days are counted apart: two distinct counts in one aggregate copy every event for each of them.
    per_item = before.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        *_kind_counts(),
        F.max(F.unix_seconds("ts")).alias("last_s"),
        F.count(F.when(F.col("ts") >= F.lit(cutoff - _dt.timedelta(days=2)), 1)).alias("n_2d"),
        F.count(F.when(F.col("ts") >= F.lit(cutoff - _dt.timedelta(days=7)), 1)).alias("n_7d"),
        F.count(F.when((normalized_behavior("behavior") == "buy")
                       & (F.col("ts") >= F.lit(cutoff - _dt.timedelta(days=2))), 1)).alias("n_buy_recent"),
    )
    counts = ("n_events", *[f"n_{k}" for k in KINDS], "n_other", "n_2d", "n_7d", "n_buy_recent")
    per_user = per_item.groupBy("user_id").agg(
        *[F.sum(c).alias(c) for c in counts],
        F.count("item_id").alias("n_items"),
        ((F.lit(cut_s) - F.max("last_s")) / 3600.0).alias("hours_since_last"),
    )
    days = before.select(F.col("user_id").alias("_user"), day_label("ts").alias("_day")).distinct().groupBy("_user").agg(
        F.count("_day").alias("active_days"))
    return per_user.join(days, F.col("user_id").eqNullSafe(F.col("_user"))).drop("_user")


FEATURES = ("n_events", "n_pv", "n_cart", "n_fav", "n_buy", "n_other", "active_days", "n_items",
            "hours_since_last", "n_2d", "n_7d", "n_buy_recent")


def held_out(user: Column) -> Column:
    """About half of the users are held out from training: the MD5 of their id starts with '8' to 'f'."""
    return F.md5(user) >= "8"


def propensity_scores(events: DataFrame, cutoff: _dt.datetime) -> DataFrame:
    """(user_id, score, label): P(buy at or after cutoff) from earlier behaviour.

    Logistic regression on log-scaled, standardised features, trained on
    users not held out.
    """
    feats = user_features(events, cutoff)
    b = normalized_behavior("behavior")
    buyers = events.where((F.col("ts") >= F.lit(cutoff)) & (b == "buy")).select("user_id").distinct()
    labelled = feats.join(buyers.withColumn("label", F.lit(1)), "user_id", "left").fillna(0, ["label"])
    logged = labelled.select(
        "user_id", "label", *[F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(c) for c in FEATURES]
    )
    # One row per user: materialise once so fitting and scoring do not re-read the events.
    logged = logged.checkpoint(eager=True)
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="raw").transform(logged)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    train = assembled.where(~held_out(F.col("user_id")))
    scale_model = scaler.fit(train)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)
    model = lr.fit(scale_model.transform(train))
    scored = model.transform(scale_model.transform(assembled))
    return scored.select(
        "user_id", vector_to_array("probability")[1].alias("score"), F.col("label").cast("int").alias("label")
    )


def purchase_propensity(spark: SparkSession, data_dir: str, cutoff: str = "2024-03-16") -> DataFrame:
    """Each user's chance of buying in the last two days, from earlier behaviour."""
    checkpoint_root(spark)
    c = _dt.datetime.fromisoformat(cutoff).replace(tzinfo=_dt.timezone.utc)
    ev = _events(spark, data_dir, ("user_id", "item_id", "behavior")).where(F.col("user_id").isNotNull())
    return propensity_scores(ev, c)


# ------------------------------------------------------------ segments

SHARES = ("s_pv", "s_cart", "s_fav", "s_buy", "s_other")


def behaviour_mix(events: DataFrame, min_events: int = 5) -> DataFrame:
    """(user_id, s_pv, s_cart, s_fav, s_buy, s_other) for users with enough events."""
    counts = events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), *_kind_counts()
    )
    return counts.where(F.col("n") >= min_events).select(
        "user_id", *[(F.col(f"n_{k}") / F.col("n")).alias(f"s_{k}") for k in (*KINDS, "other")]
    )


def _distance(center: list[float]) -> Column:
    return F.sqrt(sum((F.col(c) - F.lit(v)) ** 2 for c, v in zip(SHARES, center)))


def _assign(df: DataFrame, centers: list[list[float]]) -> DataFrame:
    dists = [_distance(c) for c in centers]
    best = F.least(*dists)
    seg = F.lit(None).cast("int")
    for i in reversed(range(len(centers))):
        seg = F.when(dists[i] == best, F.lit(i)).otherwise(seg)
    return df.withColumn("segment", seg).withColumn("distance", best)


def segment_users(mix: DataFrame, k: int = 4, seed: int = 7, max_rounds: int = 1000) -> DataFrame:
    """(user_id, segment, distance): k-means on behaviour shares.

    Spark ML's k-means gives the starting centroids; Lloyd steps then repeat
    until the centroids are exactly the means of their members and every
    user sits with its nearest centroid, or fail after ``max_rounds``.  Every
    segment has a member; fewer than ``k`` different mixes give as many
    segments as there are mixes.  Only the k centroids reach the driver.
    """
    mix = mix.checkpoint(eager=True)
    vec = VectorAssembler(inputCols=list(SHARES), outputCol="features").transform(mix)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=1e-12).fit(vec)
    centers = [[float(x) for x in c] for c in model.clusterCenters()]
    assigned = _assign(mix, centers)
    for _ in range(max_rounds):
        rows = assigned.groupBy("segment").agg(*[F.avg(c).alias(c) for c in SHARES]).collect()
        means = {r["segment"]: [float(r[c]) for c in SHARES] for r in rows}
        new = [means.get(i, c) for i, c in enumerate(centers)]
        empty = [i for i in range(len(centers)) if i not in means]
        if empty:
            # A segment without members starts again at the user farthest from its centroid.
            far = assigned.orderBy(F.desc("distance"), "user_id").first()
            if far is not None and far["distance"] > 0:
                new[empty[0]] = [float(far[c]) for c in SHARES]
            else:
                new = [means[i] for i in sorted(means)]
        settled = len(new) == len(centers) and max(
            (abs(a - b) for old, nw in zip(centers, new) for a, b in zip(old, nw)), default=0.0) < 1e-12
        centers = new
        assigned = _assign(mix, centers)
        if settled:
            break
    else:
        raise RuntimeError(f"segments still change after {max_rounds} rounds")
    return assigned.select("user_id", "segment", "distance")


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users clustered into four segments by their behaviour mix."""
    checkpoint_root(spark)
    return segment_users(behaviour_mix(_events(spark, data_dir, ("user_id", "behavior"))))


# ------------------------------------------------------------ recommendations

# Implicit feedback weights of normalised behaviours.
FEEDBACK_WEIGHTS = {"pv": 1.0, "fav": 2.0, "cart": 3.0, "buy": 4.0}


def by_popularity(items: DataFrame, *within: str) -> DataFrame:
    """(*within, place, item_id, iw): items numbered from 1 by falling engagement, ties by id, for each value of ``within``.

    Ranges of the order are numbered on their own and then moved by the sizes of the ranges before them.
    """
    ranges = items.select(*within, "item_id", "iw").repartitionByRange(*within, F.desc("iw"), "item_id").withColumn(
        "part", F.spark_partition_id()).checkpoint(eager=True)
    before = Window.partitionBy(*within).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = ranges.groupBy(*within, "part").agg(F.count(F.lit(1)).alias("k")).select(
        *within, "part", F.coalesce(F.sum("k").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy(*within, "part").orderBy(F.desc("iw"), "item_id")
    return ranges.withColumn("nth", F.row_number().over(inside)).join(starts, [*within, "part"]).select(
        *within, (F.col("start") + F.col("nth")).alias("place"), "item_id", "iw")


# Neighbouring places of a popularity list travel in one row of this many.
LIST_ROW = 32
# So many rows of the list of all items, which every user asks for, go to all tasks.
HEAD_ROWS = 32
# Users with more touched items than this have their candidates dealt over several tasks.
BUSY_ITEMS = 100_000
# About so many candidates are unpacked by one task, to rank them in memory.
TASK_CANDIDATES = 1_000_000


def _listed(places: DataFrame, *within: str) -> DataFrame:
    """(*within, block, listed): popularity lists with LIST_ROW neighbouring places in a row."""
    return places.groupBy(*within, F.floor((F.col("place") - 1) / LIST_ROW).alias("block")).agg(
        F.collect_list(F.struct("place", "item_id", "iw")).alias("listed"))


def _asked(reach: Column) -> Column:
    """One row for each block of a popularity list that holds places up to ``reach``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.floor((reach - 1) / LIST_ROW)))


def _found(asked: DataFrame, listed: DataFrame, *keys: str) -> DataFrame:
    """(user_id, share, items): the items up to the place that each user asks for."""
    within = F.filter("listed", lambda x: x["place"] <= F.col("reach"))
    return asked.join(listed, [*keys, "block"]).select(
        "user_id", "share", F.transform(within, lambda x: F.struct(x["item_id"], x["iw"])).alias("items"))


def recommend(events: DataFrame, n: int = 10) -> DataFrame:
    """(user_id, item_id, score, rank): n items per active user.

    Candidates are the most engaged items of every category the user engaged
    with, plus the most engaged items overall.  A user who touched t items of a
    category, or of all, gets the t + n most engaged ones there, so n new ones
    are left if that many exist, and all candidates together grow with the
    interactions.  Items the user already
    interacted with are excluded.  Scores
    weight an item's engagement by the user's share in its category.

    Candidates are shuffled once, packed into one row per user and stretch of
    a list, and are unpacked where all of a user's rows meet.
    """
    b = normalized_behavior("behavior")
    weight = F.lit(0.0)
    for kind, w in FEEDBACK_WEIGHTS.items():
        weight = F.when(b == kind, F.lit(w)).otherwise(weight)
    fb = events.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull()).select(
        "user_id", "item_id", F.coalesce("category_id", F.lit("")).alias("cat"), weight.alias("w"))
    # Every (user, item, category) touched, with its feedback weight; materialised once.
    touched = fb.groupBy("user_id", "item_id", "cat").agg(F.sum("w").alias("w")).checkpoint(eager=True)
    items = touched.where(F.col("w") > 0).groupBy("item_id", "cat").agg(F.sum("w").alias("iw"))
    max_iw = items.agg(F.max("iw")).first()[0] or 1.0
    user_total = Window.partitionBy("user_id")
    uc = touched.groupBy("user_id", "cat").agg(F.sum("w").alias("cw"), F.count(F.lit(1)).alias("t")).where(F.col("cw") > 0)
    asked = uc.select("user_id", "cat", (F.col("cw") / F.sum("cw").over(user_total)).alias("share"), (F.col("t") + n).alias("reach"))
    from_cats = _found(asked.withColumn("block", _asked(F.col("reach"))), _listed(by_popularity(items, "cat"), "cat"), "cat")

    users = touched.groupBy("user_id").agg(F.count(F.lit(1)).alias("t"))
    wanted = users.select("user_id", F.lit(0.01).alias("share"), (F.col("t") + n).alias("reach"), _asked(F.col("t") + n).alias("block"))
    overall = _listed(by_popularity(touched.groupBy("item_id").agg(F.sum("w").alias("iw"))))
    head = F.col("block") < HEAD_ROWS
    from_all = _found(wanted.where(head), F.broadcast(overall.where(head))).unionByName(
        _found(wanted.where(~head), overall.where(~head)))

    # Touched items come along without an engagement.
    known = touched.select("user_id", F.lit(None).cast("double").alias("share"),
                           F.array(F.struct("item_id", F.lit(None).cast("double").alias("iw"))).alias("items"))
    busy = users.where(F.col("t") > BUSY_ITEMS).select("user_id", F.lit(True).alias("busy"))
    packed = from_cats.unionByName(from_all).unionByName(known).join(F.broadcast(busy), "user_id", "left")
    packed = packed.select("user_id", "share", "busy", F.explode(
        F.when(F.col("busy"), F.transform("items", lambda x: F.array(x))).otherwise(F.array("items"))).alias("items"))
    hand = F.when(F.col("busy"), F.pmod(F.xxhash64(F.col("items")[0]["item_id"]), F.lit(64))).otherwise(F.lit(0))
    tasks = 1 + touched.count() * (n + 2) // TASK_CANDIDATES
    met = packed.select("user_id", "share", "items", hand.alias("hand")).repartition(tasks, "user_id", "hand")
    cands = met.select("user_id", "hand", "share", F.inline("items")).groupBy("user_id", "hand", "item_id").agg(
        F.max(F.col("share") * F.col("iw") / F.lit(max_iw)).alias("score"), F.bool_or(F.col("iw").isNull()).alias("known"))
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("item_id"))
    return cands.where(~F.col("known")).select("user_id", "item_id", "score").withColumn("rank", F.row_number().over(w)).where(
        F.col("rank") <= n)


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten recommended items per active user from views, carts, favourites and purchases."""
    checkpoint_root(spark)
    return recommend(_events(spark, data_dir))
