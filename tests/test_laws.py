import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pvflow.functions.cells import decode_long, encode_long
from pvflow.functions.keys import row_key
from pvflow.operators.keyed import from_cells, to_cells
from pvflow.operators.traffic import hourly_pvuv
from pvflow.plans import installs, traffic_tables
from pvflow.session import scratch_path
from pvflow.sinks.wide_column import WideColumnTable
from pvflow.sources.synthetic import random_rows
from pvflow.sources.topic import FAILFAST, PERMISSIVE, TOPIC_SCHEMA, behavior_events
from pvflow.plans.words import word_count_files
from tests.conftest import data_dir


def topic_rows(spark, rows):
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def rec(value, when, offset, partition=0):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + when
    return (None, value, "t", partition, offset, t, 0)


def H(h, m=0, s=0, ms=0):
    return dt.timedelta(hours=h, minutes=m, seconds=s, milliseconds=ms)


def test_hand_made_traffic_rows(spark):
    # Made-up payloads covering missing fields, numeric ids, null users and a late record.
    rows = [
        rec(b'{"user_id": "1", "behavior": "pv"}', H(10), 0),
        rec(b'{"user_id": 1, "behavior": "buy"}', H(10, 59, 59, 999), 1),
        rec(b'{"user_id": "1"}', H(11), 2),
        rec(b'{"item_id": "9"}', H(11, 10), 3),
        rec(b'{"ts": "1999-01-01"}', H(13), 4),
        rec(b'{"user_id": "01"}', H(10, 30), 5),
        rec(None, H(10, 31), 6),
        rec(b"", H(10, 32), 7),
        rec(b'{"user_id": "01"}', H(10, 30), 5),
    ]
    got = {r.dt: (r.pv, r.uv) for r in hourly_pvuv(behavior_events(topic_rows(spark, rows))).collect()}
    assert got == {"2024-01-01 10:00": (3, 2), "2024-01-01 11:00": (2, 1), "2024-01-01 13:00": (1, 0)}


def test_malformed_payload_fails_unless_permissive(spark):
    # Made-up corrupt payload.
    rows = [rec(b'{"user_id": "1"}', H(1), 0), rec(b"{bad", H(1), 1)]
    df = topic_rows(spark, rows)
    assert behavior_events(df, mode=PERMISSIVE).count() == 1
    with pytest.raises(Exception, match="malformed payload"):
        behavior_events(df, mode=FAILFAST).collect()
    # No payload field is used, yet the payload is still checked.
    with pytest.raises(Exception, match="malformed payload"):
        behavior_events(df, fields=(), mode=FAILFAST).collect()


def test_row_key_vectors(spark):
    df = spark.createDataFrame(
        [("u1", "d1", "com.example.app"), ("1", "23", "app"), ("12", "3", "app"), ("u2", None, "app"),
         (None, None, None)],
        "user_id string, device_id string, package_name string",
    )
    keys = [r.k for r in df.select(row_key().alias("k")).collect()]
    assert keys == [
        "e4250fa1b3739d80b1d60772f41d9cbc", "b6ce4d47591e882e0b90f265c80bd63f",
        "b6ce4d47591e882e0b90f265c80bd63f", "fc10af8999d42b8fd56fa7dcc4bc9507",
        "d41d8cd98f00b204e9800998ecf8427e",
    ]


def test_long_cells_round_trip(spark):
    vals = [0, -1, 1630000000000, None, 2**63 - 1, -(2**63)]
    df = spark.createDataFrame([(v,) for v in vals], "v long")
    out = df.select(F.hex(encode_long("v")).alias("h"), decode_long(encode_long("v")).alias("back")).collect()
    assert [r.h for r in out[:3]] == ["0000000000000000", "FFFFFFFFFFFFFFFF", "0000017B83922C00"]
    assert out[3].h == ""
    assert [r.back for r in out] == vals


def test_cells_round_trip_keyed_rows(spark):
    fam = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    rows = spark.createDataFrame([("k1", (5, "x")), ("k2", (None, None)), ("k3", (-7, "é"))],
                                 T.StructType([T.StructField("row_key", T.StringType()),
                                               T.StructField("family1", fam)]))
    cells = to_cells(rows, "row_key", ["family1"]).withColumn("version", F.lit(1))
    back = from_cells(cells, "family1", fam)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))


def test_upsert_is_idempotent_and_keeps_other_families(spark):
    base = scratch_path(spark, "law")
    fams = {"family1": traffic_tables.PV_FAMILY, "family2": traffic_tables.UV_FAMILY}
    table = WideColumnTable(spark, f"tmp.law_{base.rsplit('-', 1)[-1]}", base, "dt", fams)
    first = spark.createDataFrame([("h1", 1, 10), ("h2", 2, 20)], "dt string, pv long, uv long")
    traffic_tables.load_traffic_families(first, table)
    once = sorted(map(tuple, table.read().collect()))
    traffic_tables.load_traffic_families(first, table)
    assert sorted(map(tuple, table.read().collect())) == once
    only_pv = spark.createDataFrame([("h1", 100)], "dt string, pv long").select("dt", F.struct("pv").alias("family1"))
    table.upsert(only_pv)
    got = {r.dt: (r.family1.pv, r.family2.uv) for r in table.read().collect()}
    assert got == {"h1": (100, 10), "h2": (2, 20)}
    # An empty load keeps the snapshot.
    table.upsert(only_pv.limit(0))
    assert {r.dt: (r.family1.pv, r.family2.uv) for r in table.read().collect()} == got


def test_latest_report_wins_not_minimum(spark):
    rows = [("u", "d", "p", 100, "2024-01-01 00:00:00"), ("u", "d", "p", 200, "2024-01-02 00:00:00")]
    df = spark.createDataFrame(rows, "user_id string, device_id string, package_name string, "
                                     "first_install_time long, reported_at string").withColumn(
        "reported_at", F.to_timestamp("reported_at"))
    got = installs.lookup_load(df).collect()
    assert [(r.family1.first_install_time) for r in got] == [200]


def test_audit_load_twice_changes_nothing(spark):
    d = data_dir("odd")
    a = installs.first_install_audit_load(spark, d)
    once = sorted(map(str, a.collect()))
    target = installs._lookup_table(spark, "unique_id_md5", installs.AUDIT_FAMILY, "twice")
    view = installs.source_view(spark, d, "install_log")
    installs.load_first_install_audit(spark, view, target)
    installs.load_first_install_audit(spark, view, target)
    assert sorted(map(str, target.read().collect())) == once


def test_refresh_cells_read_back_to_snapshot(spark):
    d = data_dir("odd")
    snap = installs.install_lookup_daily_refresh(spark, d)
    rows = sorted(map(str, snap.collect()))
    cells = to_cells(snap, "row_key", ["family1"]).withColumn("version", F.lit(1))
    back = installs.read_lookup_cells(cells)
    # A stored text 'null' cannot be told from a null, so compare with that folded.
    fold = F.struct(
        F.col("family1.first_install_time").alias("first_install_time"),
        F.when(F.col("family1.unique_id_md5") != "null", F.col("family1.unique_id_md5")).alias("unique_id_md5"),
        F.when(F.col("family1.unique_id") != "null", F.col("family1.unique_id")).alias("unique_id"),
    )
    want = sorted(map(str, snap.select("row_key", fold.alias("family1")).collect()))
    assert sorted(map(str, back.collect())) == want
    assert len(rows) == len(want)


def test_synthetic_rows_are_reproducible_and_in_range(spark):
    a = random_rows(spark, 5000, seed=3, partitions=7)
    b = random_rows(spark, 5000, seed=3, partitions=2)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    s = a.agg(F.min("user_id"), F.max("user_id"), F.min("cost"), F.max("cost"), F.countDistinct("user_id")).first()
    assert s[0] == 1 and s[1] == 10 and s[2] >= 1.0 and s[3] <= 100.0 and s[4] == 10


def test_word_count_files_writes_text_lines(spark):
    # Made-up text lines with mixed case, punctuation and a Kelvin sign.
    src = tempfile.mkdtemp(prefix="pvflow-words-")
    with open(os.path.join(src, "a.txt"), "w", encoding="utf-8") as f:
        f.write("Hello, hello world!\n\n  Kelvin  café_1 ß\n")
    out = scratch_path(spark, "words") + "/out"
    counts = {r.word: r.n for r in word_count_files(spark, src, out).collect()}
    assert counts == {"hello": 2, "world": 1, "kelvin": 1, "caf": 1, "_1": 1}
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines == sorted(f"{w} {n}" for w, n in counts.items())


def _feed(spark, rows):
    folder = tempfile.mkdtemp(prefix="pvflow-feed-")
    topic_rows(spark, rows).write.mode("overwrite").parquet(folder + "/feed")
    return folder + "/feed"


def test_catalog_reload_by_position_and_schema_guard(spark):
    from pvflow.sources.tables import create_table, read_table

    src = spark.createDataFrame([("a", 1, 2), ("a", 1, 2), (None, None, 5)], "x string, y long, z long")
    src.createOrReplaceTempView("reload_src")
    base = scratch_path(spark, "reload")
    name = "copy_" + base[-6:]
    traffic_tables.reload_table(spark, "reload_src", name, reset=True)
    traffic_tables.reload_table(spark, "reload_src", name)
    assert read_table(spark, name, max_readers=1).count() == 6
    traffic_tables.reload_table(spark, "reload_src", name, reset=True)
    got = sorted(map(tuple, read_table(spark, name).collect()), key=str)
    assert got == sorted([("a", 1, 2), ("a", 1, 2), (None, None, 5)], key=str)
    with pytest.raises(ValueError):
        create_table(spark, f"tmp.{name}", T.StructType([T.StructField("dt", T.StringType())]))


def test_synthetic_stream_matches_table_rows(spark):
    import time

    from pvflow.sources.synthetic import random_stream

    q = (random_stream(spark, rows_per_second=200, seed=5).writeStream.format("memory").queryName("synthetic_rows")
         .option("checkpointLocation", scratch_path(spark, "rate")).trigger(processingTime="1 second").start())
    try:
        deadline = time.time() + 60
        while time.time() < deadline and spark.table("synthetic_rows").count() < 200:
            time.sleep(0.5)
    finally:
        q.stop()
    streamed = spark.table("synthetic_rows")
    n = streamed.count()
    assert n >= 200
    table = random_rows(spark, int(streamed.agg(F.max("id")).first()[0]) + 1, seed=5)
    assert streamed.exceptAll(table).count() == 0


def test_quarantine_splits_every_row_once(spark):
    from pvflow.sinks.quarantine import quarantine

    d = data_dir("odd")
    rows = installs._installs(spark, d)
    base = scratch_path(spark, "split")
    table = "tmp.split_" + base[-6:]
    clean = quarantine(rows.withColumn("reason", installs.validation_reason(rows)), table, base + "/judged")
    assert clean.columns == rows.columns
    assert clean.count() + spark.table(table).count() == rows.count()
    assert clean.exceptAll(rows).count() == 0
    assert installs.valid_reports(rows).exceptAll(clean).count() == 0


def test_command_line_runs_a_job(spark, capsys):
    from pvflow.__main__ import find_job

    assert find_job("daily_pvuv").__name__ == "daily_pvuv"
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_unique_visitor_laws(spark):
    from pvflow.plans import traffic

    d = data_dir("odd")
    hourly = traffic.hourly_pvuv_batch(spark, d)
    assert hourly.where(F.col("uv") > F.col("pv")).count() == 0
    days = {r.day: r.uv for r in traffic.daily_pvuv(spark, d).collect()}
    per_day = hourly.groupBy(F.substring("dt", 1, 10).alias("day")).agg(F.sum("uv").alias("s"), F.max("uv").alias("m"))
    for r in per_day.collect():
        assert r.m <= days[r.day] <= r.s


def test_keyed_snapshot_replay_is_harmless(spark):
    from pvflow.sinks.snapshot import KeyedSnapshotTable

    base = scratch_path(spark, "replay")
    schema = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])
    sink = KeyedSnapshotTable(spark, "tmp.replay_" + base[-6:], base, ["word"], schema)
    b0 = spark.createDataFrame([("a", 1), ("b", 2)], schema)
    b1 = spark.createDataFrame([("a", 5)], schema)
    sink(b0, 0)
    sink(b1, 1)
    sink(b1, 1)
    assert sorted(map(tuple, sink.read().collect())) == [("a", 5), ("b", 2)]


def test_payload_validity_edge_cases(spark):
    # Made-up payloads: valid objects, trailing text, arrays, scalars, bad UTF-8.
    cases = {
        b'{"user_id": "1"}': True, b' \n{"user_id": 1}\n ': True, b'{}': True,
        b'{"user_id": "x", "user_id": "y"}': True,
        b'{"a": 1} x': False, b'[{"user_id": "1"}]': False, b'"s"': False, b'123': False, b'null': False,
        b'{"a": 1,}': False, b'{"user_id": }': False, b'\xff\xfe{"a": 1}': False, b'{"u": "\xff"}': False,
        b' ': False,
    }
    rows = [rec(v, H(1), i) for i, v in enumerate(cases)]
    kept = {r.offset for r in behavior_events(topic_rows(spark, rows), fields=("user_id",)).collect()}
    assert kept == {i for i, ok in enumerate(cases.values()) if ok}


def test_only_one_complete_json_object_is_valid(spark):
    """Made-up payloads: each bad one parses in part."""
    from pyspark.sql import functions as F

    from pvflow.sources.topic import MALFORMED, OK, parse_payload, payload_code

    good = ['{"user_id":"1"}', ' {"user_id": 1, "ext": [{"a": 1}, {"b": "} {"}]} ', "{}"]
    bad = ["{'user_id': 'a'}", '{"user_id": NaN}', '{"user_id":"1"}{"user_id":"2"}', '{"user_id":"1"} junk}',
           '{"user_id":"1"},{"user_id":"2"}', '{"user_id":"1"},"x":{}}', '[{"user_id":"1"}]', "{bad"]
    df = spark.createDataFrame([(v.encode(),) for v in good + bad], "value binary")
    codes = [r[0] for r in df.selectExpr("value", "'t' AS topic", "0 AS partition", "0 AS offset").select(
        payload_code("value", parse_payload("value"))).collect()]
    assert codes == [OK] * len(good) + [MALFORMED] * len(bad)
