"""Purchase histories, bulk files of the lookup, arriving reports and random rows."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pvflow.plans import approx, inputs, lookup_jobs, purchases
from pvflow.plans.installs import lookup_cell_encode
from pvflow.session import scratch_path
from pvflow.sources.topic import RECORD_ID, behavior_events, malformed_records
from tests.compare import assert_same
from tests.conftest import data_dir


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_jobs_match_their_statements(spark, name):
    folder = data_dir(name)
    assert_same(purchases.purchase_view_history(spark, folder), folder, purchases.PURCHASE_VIEW_HISTORY_SQL)
    assert_same(lookup_jobs.install_report_lookup(spark, folder), folder, lookup_jobs.INSTALL_REPORT_LOOKUP_SQL)


def test_views_of_one_busy_pair(spark):
    """Made-up views every ten minutes, with ties, and purchases at and between them."""
    at = F.timestamp_seconds(F.col("id") * 600)
    pair = [F.lit("u").alias("user_id"), F.lit("i").alias("item_id")]
    views = spark.range(500).union(spark.range(0, 500, 7)).select(*pair, at.alias("ts"))
    buys = spark.range(0, 500, 25).select("id", *pair, (at + F.expr("INTERVAL 5 SECONDS") * (F.col("id") % 2)).alias("bought_at"))
    got = purchases.views_before(buys, views).collect()
    assert len(got) == 20
    for r in got:
        assert r.n_views == r.id + 1 + r.id // 7 + 1
        assert (r.last_view - r.first_view).total_seconds() == r.id * 600


def test_regions_hold_every_cell_once_in_order(spark):
    cells = lookup_cell_encode(spark, data_dir("odd"))
    path = f"{scratch_path(spark, 'regions')}/cells"
    lookup_jobs.write_regions(cells, path, 8)
    stored = spark.read.parquet(path)
    assert stored.drop("region").exceptAll(cells).isEmpty() and stored.count() == cells.count()
    rows = stored.select("region", "row_key", "family", "qualifier", F.col("_metadata.file_path").alias("file")).collect()
    last = {}
    for r in rows:  # each file is read in its own order
        assert last.get(r.file, ()) < (r.row_key, r.family, r.qualifier)
        last[r.file] = (r.row_key, r.family, r.qualifier)
    regions = lookup_jobs.lookup_bulk_load(spark, data_dir("sf0.01")).orderBy("region").collect()
    assert [r.region for r in regions] == list(range(16))
    assert all(a.last_key < b.first_key for a, b in zip(regions, regions[1:]))
    share = sum(r.n_keys for r in regions) / 16
    assert all(abs(r.n_keys - share) <= max(0.2 * share, 50) for r in regions)


def test_synthetic_costs(spark):
    rows = approx.synthetic_costs(spark, data_dir("odd"))
    assert rows.count() == inputs.topic(spark, data_dir("odd")).count()
    again = approx.synthetic_costs(spark, data_dir("odd")).repartition(3)
    assert rows.exceptAll(again).isEmpty()
    assert not rows.exceptAll(approx.synthetic_costs(spark, data_dir("odd"), seed=1)).isEmpty()
    share = {r.user_id: r["count"] / rows.count() for r in rows.groupBy("user_id").count().collect()}
    assert sorted(share) == list(range(1, 11)) and all(0.085 < x < 0.115 for x in share.values())


def test_a_payload_is_exactly_one_object(spark):
    """Made-up payloads; only the first three are whole JSON objects."""
    texts = ['{"user_id":"1"}', ' {"user_id":"1","x":[{"y":1}]} ', "{}", '{"user_id":"1"}]', '{"user_id":"1"}] junk',
             '{"user_id":"1"},{"~end":"1"}] junk', '{"user_id":"1"} {}', '{"user_id":"1"', "[]", "5", '{"user_id":"1"},', "{bad"]
    records = spark.createDataFrame([(None, t.encode(), "t", 0, i, datetime(2024, 3, 4), 0) for i, t in enumerate(texts)],
                                    "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    assert sorted(r.offset for r in behavior_events(records).select(*RECORD_ID).collect()) == [0, 1, 2]
    assert sorted(r.offset for r in malformed_records(records).collect()) == list(range(3, len(texts)))
