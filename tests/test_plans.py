"""Physical-plan properties the jobs rely on for scale."""

import pytest

from pvflow.plans import installs, topic_audit, traffic, users, words
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_scan_reads_only_needed_columns(spark):
    p = plan(traffic.hourly_pvuv_batch(spark, data_dir("sf0.01")))
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    schema = scan.split("ReadSchema: ")[1]
    assert "value" in schema and "key" not in schema and "timestampType" not in schema


def test_hourly_counts_need_three_exchanges_and_parse_once(spark):
    p = plan(traffic.hourly_pvuv_batch(spark, data_dir("sf0.01")))
    assert p.count("Exchange") <= 3
    assert p.count("from_json") == 1
    assert "SortAggregate" not in p


@pytest.mark.parametrize("job", [
    traffic.hourly_pvuv_batch, traffic.user_daily_activity, traffic.item_daily_topk, traffic.topic_decode,
    installs.install_key_collisions, installs.lookup_cell_readback, topic_audit.late_record_report,
    users.user_retention_daily, words.word_count_topk,
])
def test_no_python_in_the_plan(spark, job):
    p = plan(job(spark, data_dir("sf0.01")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                   "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in p, marker


def test_daily_top_items_limit_before_shuffle(spark):
    assert "WindowGroupLimit" in plan(traffic.item_daily_topk(spark, data_dir("sf0.01")))


def test_merge_reads_snapshot_without_shuffle(spark):
    from pvflow.operators.keyed import merge_families

    d = data_dir("sf0.01")
    target = installs._lookup_table(spark, "row_key", installs.AUDIT_FAMILY, "plan")
    target.replace(installs.lookup_cell_readback(spark, d))
    load = installs.lookup_load(installs._installs(spark, d)).withColumnRenamed("unique_id", "row_key")
    lines = plan(merge_families(target.read(), load, "row_key", target.families)).splitlines()
    scans = [i for i, line in enumerate(lines) if "Bucketed: true" in line]
    assert scans, "snapshot scan is not bucketed"

    def depth(line: str) -> int:
        return len(line) - len(line.lstrip(" :|+-"))

    # Walk from the snapshot scan up through its ancestors to the join: no exchange on the way.
    i, d = scans[0], depth(lines[scans[0]])
    ancestors = []
    while i > 0:
        i -= 1
        if depth(lines[i]) < d:
            d = depth(lines[i])
            ancestors.append(lines[i])
            if "SortMergeJoin" in lines[i]:
                break
    assert any("SortMergeJoin" in a for a in ancestors)
    assert not any("Exchange" in a for a in ancestors), ancestors


def test_results_do_not_depend_on_partition_count(spark):
    d = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(tuple, traffic.hourly_pvuv_batch(spark, d).collect())))
            results.append(sorted(map(tuple, users.user_retention_daily(spark, d).collect())))
        assert results[0] == results[2] and results[1] == results[3]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
