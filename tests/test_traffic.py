import pytest

from pvflow.plans import traffic
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    (traffic.hourly_pvuv_batch, traffic.HOURLY_PVUV_SQL),
    (traffic.daily_pvuv, traffic.DAILY_PVUV_SQL),
    (traffic.hourly_pvuv_by_behavior, traffic.HOURLY_PVUV_BY_BEHAVIOR_SQL),
    (traffic.category_hourly_pvuv, traffic.CATEGORY_HOURLY_PVUV_SQL),
    (traffic.behavior_mix_daily, traffic.BEHAVIOR_MIX_DAILY_SQL),
    (traffic.conversion_funnel_daily, traffic.CONVERSION_FUNNEL_DAILY_SQL),
    (traffic.user_daily_activity, traffic.USER_DAILY_ACTIVITY_SQL),
    (traffic.top_user_share_hourly, traffic.TOP_USER_SHARE_HOURLY_SQL),
    (traffic.item_daily_topk, traffic.ITEM_DAILY_TOPK_SQL),
    (traffic.item_co_view_pairs, traffic.ITEM_CO_VIEW_PAIRS_SQL),
    (traffic.topic_decode, traffic.TOPIC_DECODE_SQL),
    (traffic.topic_quarantine, traffic.TOPIC_QUARANTINE_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same(job(spark, d), d, sql)


def test_co_view_pairs_large_sets_are_credited(spark):
    from pvflow.operators.pairs import co_view_pairs

    # Made-up views: users c1..c3 have large hourly sets, s1 a small one.
    rows = []
    for u in ("c1", "c2", "c3"):
        rows += [(u, "h1", f"i{k}") for k in range(10)]
    rows += [("s1", "h1", "i0"), ("s1", "h1", "i1"), ("s2", "h2", "i0"), ("s2", "h2", "i1")]
    rows += [("s1", "h2", "x"), ("s2", "h3", "x"), ("s1", "h2", "y"), ("s2", "h3", "y"), ("c1", "h1", "x")]
    df = spark.createDataFrame(rows, "user string, hour string, item string")
    got = {(r.item_a, r.item_b): r.users for r in co_view_pairs(df, 3).collect()}
    want = {}
    sets = {}
    for u, h, i in rows:
        sets.setdefault((u, h), set()).add(i)
    for (u, h), items in sets.items():
        for a in items:
            for b in items:
                if a < b:
                    want.setdefault((a, b), set()).add(u)
    want = {p: len(us) for p, us in want.items() if len(us) >= 3}
    assert got == want
