import numpy as np
import pandas as pd

from pvflow.plans import models
from pvflow.plans.topic_sql import EVENTS_CTE
from pvflow.plans.traffic import HOURLY_PVUV_SQL
from tests.compare import duck
from tests.conftest import data_dir


def test_forecast_beats_previous_day(spark):
    d = data_dir("sf0.01")
    got = models.hourly_pv_forecast(spark, d).toPandas().set_index("dt")["forecast"]
    assert len(got) == 24 and (got >= 0).all()
    h = duck(d, HOURLY_PVUV_SQL).set_index("dt")["pv"]
    actual = pd.Series({dt: h.get(dt, 0) for dt in got.index})
    naive = pd.Series({dt: h.get(str(pd.Timestamp(dt) - pd.Timedelta(days=1))[:13] + ":00", 0) for dt in got.index})
    mape = float(np.mean(np.abs(got - actual) / actual))
    naive_mape = float(np.mean(np.abs(naive - actual) / actual))
    assert mape <= 0.25
    assert mape <= naive_mape


def auc(scores, labels):
    pos = [s for s, l in zip(scores, labels) if l == 1]
    neg = [s for s, l in zip(scores, labels) if l == 0]
    wins = 0.0
    for p in pos:
        for n in neg:
            wins += 1.0 if p > n else 0.5 if p == n else 0.0
    return wins / (len(pos) * len(neg))


def test_propensity_holdout_auc(spark):
    d = data_dir("sf0.1")
    got = models.purchase_propensity(spark, d).toPandas()
    assert got["score"].between(0, 1).all()
    import hashlib

    held = got[[hashlib.md5(u.encode()).hexdigest() >= "8" for u in got["user_id"]]]
    counts = duck(d, EVENTS_CTE + "SELECT user_id, count(*) AS n FROM events WHERE user_id IS NOT NULL "
                  "AND ts < TIMESTAMP '2024-03-16' GROUP BY 1").set_index("user_id")["n"]
    a = auc(held["score"].tolist(), held["label"].tolist())
    base = auc([counts[u] for u in held["user_id"]], held["label"].tolist())
    assert a >= base - 0.02, (a, base)
    assert a >= 0.65


def test_segments_are_a_fixed_point(spark):
    d = data_dir("sf0.01")
    mix = models.behaviour_mix(models._events(spark, d, ("user_id", "behavior"))).toPandas().set_index("user_id")
    seg = models.user_segments(spark, d).toPandas().set_index("user_id")
    assert set(seg.index) == set(mix.index)
    assert sorted(seg["segment"].unique()) == [0, 1, 2, 3]
    X = mix[list(models.SHARES)]
    cents = X.groupby(seg["segment"]).mean()
    for u, row in X.iterrows():
        dists = np.sqrt(((cents.values - row.values) ** 2).sum(axis=1))
        own = dists[seg.loc[u, "segment"]]
        assert abs(own - seg.loc[u, "distance"]) < 1e-6
        assert own <= dists.min() + 1e-9


def test_recommendations_are_new_items(spark):
    d = data_dir("sf0.01")
    rec = models.item_recommendations(spark, d).toPandas()
    assert rec.groupby("user_id").size().max() <= 10
    assert not rec.duplicated(["user_id", "item_id"]).any()
    seen = duck(d, EVENTS_CTE + "SELECT DISTINCT user_id, item_id FROM events WHERE user_id IS NOT NULL")
    both = rec.merge(seen, on=["user_id", "item_id"])
    assert both.empty
    assert set(rec["user_id"]) == set(seen.dropna()["user_id"])
    assert (rec.groupby("user_id").size() == 10).all()


def test_users_of_all_popular_items_still_get_new_ones(spark):
    """Made-up events: one user touched the 60 most viewed items, another only clicked."""
    rows = [(f"u{u}", f"i{i:03}", "c", "pv") for i in range(80) for u in range(80 - i)]
    rows += [("busy", f"i{i:03}", "c", "pv") for i in range(60)] + [("clicks", "i000", None, "click")]
    rec = models.recommend(spark.createDataFrame(rows, "user_id string, item_id string, category_id string, behavior string"))
    got = rec.where("user_id in ('busy', 'clicks')").toPandas().groupby("user_id")["item_id"].apply(set)
    assert got["busy"] == {f"i{i:03}" for i in range(60, 70)}
    assert got["clicks"] == {f"i{i:03}" for i in range(1, 11)}


def test_recommendations_come_from_every_category_of_a_user(spark):
    """Made-up events: a user of four categories who knows the 40 most viewed items of the last one."""
    rows = [(f"u{u}", f"{c}{i:02}", c, "pv") for c in "abcd" for i in range(45) for u in range((400 if c == "d" else 50) - i)]
    rows += [("fan", f"{c}{i:02}", c, "buy") for c in "abc" for i in range(45)] + [("fan", f"d{i:02}", "d", "pv") for i in range(40)]
    rec = models.recommend(spark.createDataFrame(rows, "user_id string, item_id string, category_id string, behavior string"), n=5)
    got = {r["item_id"]: r["score"] for r in rec.where("user_id = 'fan'").collect()}
    assert set(got) == {f"d{i}" for i in range(40, 45)}
    assert min(got.values()) > 0.02  # by the share of the category, not as items popular overall


def shuffled_rows(node) -> int:
    """Rows that an executed plan wrote to its shuffles."""
    kind = node.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return shuffled_rows(node.executedPlan())
    if kind.endswith("QueryStageExec"):
        return shuffled_rows(node.plan())
    own = node.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
    return own + sum(shuffled_rows(node.children().apply(i)) for i in range(node.children().length()))


def test_candidates_are_not_shuffled_one_by_one(spark):
    """Made-up events: 400 users who each viewed one item in each of six categories of 40 items."""
    rows = [(f"u{u}", f"{c}{(u * 7 + i) % 40:02}", c, "pv") for u in range(400) for i, c in enumerate("abcdef")]
    rec = models.recommend(spark.createDataFrame(rows, "user_id string, item_id string, category_id string, behavior string"))
    assert len(rec.collect()) == 4000
    # 400 users have 400 * (6 * 11 + 16) candidates, of which 4,000 are returned.
    assert 4000 < shuffled_rows(rec._jdf.queryExecution().executedPlan()) < 400 * 6 * 11


def test_busy_users_get_the_same_recommendations(spark, monkeypatch):
    """Made-up events of users who touched from 1 to 60 items, some under two categories."""
    rows = [(f"u{u:02}", f"i{(i * i + u) % 90:02}", "abc"[(i + u % 2) % 3], ("pv", "buy", "click")[(i + u) % 3])
            for u in range(60) for i in range(u + 1)]
    events = spark.createDataFrame(rows, "user_id string, item_id string, category_id string, behavior string")
    want = sorted(map(tuple, models.recommend(events).collect()))
    for name, value in (("BUSY_ITEMS", 20), ("LIST_ROW", 4), ("HEAD_ROWS", 2)):
        monkeypatch.setattr(models, name, value)
    assert len(want) == 600 and sorted(map(tuple, models.recommend(events).collect())) == want


def test_forecast_learns_from_all_earlier_days(spark):
    """Made-up traffic that ended a month before the day in question."""
    hourly = spark.createDataFrame([("2024-01-01 05:00", 30), ("2024-01-02 05:00", 30), ("2024-02-09 05:00", 999)], "dt string, pv long")
    got = {r["dt"]: r["forecast"] for r in models.seasonal_forecast(hourly, "2024-02-09").collect()}
    assert len(got) == 24 and abs(got.pop("2024-02-09 05:00") - 30) < 1e-9 and set(got.values()) == {0.0}


def test_few_behaviour_mixes_give_as_many_segments(spark):
    """Made-up shares with three different mixes for four segments."""
    mixes = [(1.0, 0.0, 0.0, 0.0, 0.0), (0.0, 1.0, 0.0, 0.0, 0.0), (0.5, 0.5, 0.0, 0.0, 0.0)]
    df = spark.createDataFrame([(f"u{i}", *mixes[i % 3]) for i in range(12)], ["user_id", *models.SHARES])
    got = models.segment_users(df).collect()
    assert len(got) == 12 and {r["segment"] for r in got} == {0, 1, 2} and all(r["distance"] == 0 for r in got)


def test_user_features_count_items_and_days_without_copying_events(spark):
    """Made-up events of two users; one has an event without an item, one event lies after the cutoff."""
    import datetime as dt

    def at(day, hour):
        return dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc)

    rows = [("a", "i1", "pv", at(1, 5)), ("a", "i1", " BUY ", at(9, 5)), ("a", "i2", "pv", at(9, 22)), ("a", None, None, at(9, 23)),
            ("b", "i1", "cart", at(4, 0)), ("b", "i3", "pv", at(10, 0))]
    events = spark.createDataFrame(rows, "user_id string, item_id string, behavior string, ts timestamp")
    feats = models.user_features(events, at(10, 0))
    assert "Expand" not in feats._jdf.queryExecution().toString()
    got = {r["user_id"]: [r[c] for c in models.FEATURES] for r in feats.collect()}
    assert got == {"a": [4, 2, 0, 0, 1, 1, 2, 2, 1.0, 3, 3, 1], "b": [1, 0, 1, 0, 0, 0, 1, 1, 144.0, 0, 1, 0]}
