import pytest

from pvflow.plans import approx, topic_audit, users, words
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = [
    (topic_audit.topic_offset_audit, topic_audit.TOPIC_OFFSET_AUDIT_SQL),
    (topic_audit.topic_field_drift, topic_audit.TOPIC_FIELD_DRIFT_SQL),
    (topic_audit.late_record_report, topic_audit.LATE_RECORD_REPORT_SQL),
    (users.user_first_last_seen, users.USER_FIRST_LAST_SEEN_SQL),
    (users.user_retention_daily, users.USER_RETENTION_DAILY_SQL),
    (words.word_count, words.WORD_COUNT_SQL),
    (words.word_count_topk, words.WORD_COUNT_TOPK_SQL),
    (approx.heavy_hitter_items, approx.HEAVY_HITTER_ITEMS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_same(job(spark, d), d, sql)


def test_late_records_small_blocks_equal_one_block(spark):
    d = data_dir("odd")
    from pvflow.plans import inputs

    rec = inputs.topic(spark, d)
    small = topic_audit.late_records(rec, block_size=37)
    assert_same(small, d, topic_audit.LATE_RECORD_REPORT_SQL)


def test_approx_hourly_uv_within_bounds(spark):
    d = data_dir("sf0.01")
    got = {r.dt: (r.pv, r.uv_estimate) for r in approx.approx_hourly_uv(spark, d).collect()}
    from pvflow.plans.topic_sql import EVENTS_CTE

    exact = duck(d, EVENTS_CTE + "SELECT strftime(ts, '%Y-%m-%d %H:00') AS dt, count(*) AS pv, "
                 "count(DISTINCT user_id) AS uv FROM events GROUP BY 1")
    assert len(got) == len(exact)
    within2 = 0
    for dt, pv, uv in exact.itertuples(index=False):
        gpv, est = got[dt]
        assert gpv == pv
        assert abs(est - uv) <= 0.05 * uv
        within2 += abs(est - uv) <= 0.02 * uv
    assert within2 >= 0.9 * len(exact)


def test_device_reach_estimates_within_bounds(spark):
    from pvflow.plans import installs

    d = data_dir("sf0.01")
    got = {r.package_name: r.devices_estimate for r in installs.approx_package_device_reach(spark, d).collect()}
    exact = duck(d, "SELECT package_name, count(DISTINCT device_id) AS n FROM install_log "
                    "WHERE package_name IS NOT NULL AND device_id IS NOT NULL GROUP BY 1")
    assert len(got) == len(exact)
    for p, n in exact.itertuples(index=False):
        assert abs(got[p] - n) <= max(0.05 * n, 3)


def test_activity_quantiles_rank_bounds(spark):
    d = data_dir("sf0.01")
    got = {r.day: (r.p50, r.p90, r.p99) for r in approx.user_activity_quantiles(spark, d).collect()}
    from pvflow.plans.topic_sql import EVENTS_CTE

    per_user = duck(d, EVENTS_CTE + "SELECT strftime(ts, '%Y-%m-%d') AS day, user_id, count(*) AS c "
                    "FROM events WHERE user_id IS NOT NULL GROUP BY 1, 2")
    import math

    for day, grp in per_user.groupby("day"):
        cs = sorted(grp["c"].tolist())
        n = len(cs)
        vals = got[day]
        assert vals[0] <= vals[1] <= vals[2]
        for q, v in zip((0.5, 0.9, 0.99), vals):
            assert v in cs
            le = sum(1 for c in cs if c <= v)
            assert math.floor((q - 0.01) * n) <= le <= math.ceil((q + 0.01) * n) or cs.count(v) > 1


def test_sample_is_reproducible_and_sized(spark):
    from pvflow.plans import inputs

    d = data_dir("sf0.1")
    rec = inputs.topic(spark, d)
    a = topic_audit.sample_records(rec, 0.1, seed=7)
    b = topic_audit.sample_records(rec.repartition(13), 0.1, seed=7)
    ids = lambda df: sorted(tuple(r) for r in df.select("topic", "partition", "offset").collect())
    ia = ids(a)
    assert ia == ids(b)
    n = rec.select("topic", "partition", "offset").distinct().count()
    assert abs(len(ia) - 0.1 * n) <= 0.05 * 0.1 * n
    assert len(set(ia)) == len(ia)
    from pyspark.sql import functions as F

    whole = rec.dropDuplicates(["topic", "partition", "offset"])
    def share(df):
        total = df.count()
        counts = df.groupBy("key").agg(F.count(F.lit(1)).alias("c")).collect()
        return {(bytes(r.key) if r.key is not None else None): r.c / total for r in counts}

    sw, sa = share(whole), share(a)
    for k, s in sw.items():
        assert abs(sa.get(k, 0.0) - s) <= 0.01


def test_uv_sketches_of_parts_merge_to_the_whole(spark):
    from pyspark.sql import functions as F

    from pvflow.plans import inputs
    from pvflow.sources.topic import behavior_events

    d = data_dir("sf0.01")
    ev = behavior_events(inputs.topic(spark, d), fields=("user_id",))
    half = F.col("partition") % 2 == 0
    merged = approx.merge_uv_sketches(approx.hourly_uv_sketches(ev.where(half)), approx.hourly_uv_sketches(ev.where(~half)))
    whole = approx.hourly_uv_sketches(ev)
    def est(df):
        cols = df.select("dt", "pv", F.hll_sketch_estimate("uv_sketch").alias("e"))
        return sorted((r.dt, r.pv, r.e) for r in cols.collect())

    assert est(merged) == est(whole)
