"""Laws of the landing table: each record once, committed hours only, restarts, compaction, lasting names."""

import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from pvflow.plans import inputs, landing
from pvflow.session import scratch_path
from pvflow.sinks.landed import LandedTable
from pvflow.sources.topic import behavior_events, read_topic_stream
from tests.compare import assert_same
from tests.conftest import data_dir


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture()
def records(spark):
    """A few hours of the topic, as every hour means files to write."""
    return inputs.topic(spark, data_dir("odd")).where("date_format(timestamp, 'dd HH') between '05 08' and '05 15'").cache()


@pytest.fixture()
def events(records):
    return behavior_events(records)


def thirds(records):
    pick = F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(3))
    return [records.where(pick == i) for i in range(3)]


def test_published_traffic(spark):
    assert_same(landing.committed_traffic_publish(spark, data_dir("odd")), data_dir("odd"),
                landing.COMMITTED_TRAFFIC_PUBLISH_SQL)


def test_portions_in_new_sessions_publish_the_same(spark, records):
    base = scratch_path(spark, "portions")
    records.write.parquet(f"{base}/whole/behavior_topic.parquet")
    want = landing.committed_traffic_publish(spark, f"{base}/whole")
    target = f"tmp.portions_{base[-8:]}"
    locations = []
    for part in [*thirds(records), None]:  # late rows in every portion; nothing new in the last run
        if part is not None:
            part.write.mode("append").parquet(f"{base}/feed")
        session = spark.newSession()
        session.conf.set("spark.sql.session.timeZone", "UTC")
        session.sql(f"DROP TABLE IF EXISTS {target}")  # a catalog that has forgotten the table
        got = landing.land_and_publish(session, read_topic_stream(session, f"{base}/feed"), f"{base}/warehouse",
                                       f"{base}/checkpoint", target_name=target)
        locations.append(session.sql(f"DESCRIBE TABLE EXTENDED {target}").where("col_name = 'Location'").first()[1])
    assert sorted(got.collect()) == sorted(want.collect())
    assert locations[-1] == locations[-2]


def test_a_batch_stopped_midway_lands_once(spark, records, events, monkeypatch):
    base = scratch_path(spark, "stopped")
    records.write.parquet(f"{base}/feed")
    stopped = LandedTable(spark, "log", base)
    monkeypatch.setattr(stopped, "_add_entry", lambda *_: 1 / 0)
    with pytest.raises(Exception, match="ZeroDivision"):
        stopped.land(read_topic_stream(spark, f"{base}/feed"), f"{base}/checkpoint")
    later = LandedTable(spark.newSession(), "log", base)
    assert later.read(committed=False).isEmpty()
    later.land(read_topic_stream(spark, f"{base}/feed"), f"{base}/checkpoint")
    later.land(read_topic_stream(spark, f"{base}/feed"), f"{base}/another")  # delivers everything again
    landed = later.read(committed=False)
    assert landed.count() == events.count() == landed.select("topic", "partition", "offset").distinct().count()


def test_readers_see_committed_hours_only(spark, records, events):
    table = LandedTable(spark, "log", scratch_path(spark, "committed"))
    assert table.read().isEmpty()
    table.land_batch(records, "all")
    latest = records.agg(F.max("timestamp")).first()[0]
    hour = F.date_trunc("hour", "ts") + F.expr("INTERVAL 1 HOUR")
    assert table.read().count() == events.where(hour < F.lit(latest)).count() < events.count()
    assert table.expose().count() == spark.table("log").count()


def test_compaction_keeps_rows_and_lets_landing_go_on(spark, records, monkeypatch):
    table = LandedTable(spark, "log", scratch_path(spark, "compact"))
    first, second, third = thirds(records)
    table.land_batch(first, "1")
    table.land_batch(second, "2")
    before = table.read(committed=False)  # a reader that goes on with the files it has found
    add_entry = table._add_entry
    monkeypatch.setattr(table, "_add_entry", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        table.compact()
    assert same_rows(table.read(committed=False), before)
    monkeypatch.setattr(table, "_add_entry", add_entry)
    rows = table.compact().collect()
    assert same_rows(table.read(committed=False), before)
    assert all(r.files_after == 1 <= r.files_before for r in rows) and any(r.files_before > 1 for r in rows)
    files = table.files().select("path")
    kept = {r.path for r in files.collect()}
    assert all(r.files_before == r.files_after for r in table.compact().collect())
    assert {r.path for r in table.files().collect()} == kept
    table.land_batch(third, "3")
    assert table.read(committed=False).count() == behavior_events(records).count()
    small = table.compact(target_bytes=2000).collect()
    assert all(r.files_after <= r.files_before for r in small)
    assert table.read(committed=False).count() == behavior_events(records).count()


def test_compacted_topic(spark):
    rows = landing.landed_table_compaction(spark, data_dir("odd")).collect()
    assert sum(r.n for r in rows) == behavior_events(inputs.topic(spark, data_dir("odd"))).count()
    assert all(r.files_after == 1 for r in rows)


def test_names_outlive_the_process_with_a_metastore(tmp_path):
    start = (f"from pvflow.session import build_session\n"
             f"spark = build_session(master='local[1]', metastore={str(tmp_path / 'metastore')!r}, "
             f"**{{'spark.checkpoint.dir': {str(tmp_path / 'shared')!r}, "
             f"'spark.sql.warehouse.dir': {str(tmp_path / 'warehouse')!r}}})\n"
             f"from pvflow.sources.tables import create_table, insert_by_position, read_table\n")
    for step in ("create_table(spark, 'tmp.kept', spark.range(1).schema); insert_by_position(spark.range(5), 'tmp.kept')",
                 "assert read_table(spark, 'kept').count() == 5"):
        subprocess.run([sys.executable, "-c", start + step], check=True, timeout=300)
