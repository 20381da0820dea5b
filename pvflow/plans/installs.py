"""First-install reports: row keys, audits and the wide-column install lookup.

The lookup is keyed by the MD5 of user, device and package joined without a
separator (null parts skipped) and stores the first-install time, optionally
with the reporter's own ids, under column family ``family1``.  Loads read
the warehouse table by name, keep the latest report per key and upsert it
into a snapshot-backed wide-column table; cells in the store's byte encoding
can be written and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from pvflow.functions.keys import row_key
from pvflow.operators.keyed import from_cells, latest_by_key, merge_families, to_cells
from pvflow.plans import inputs
from pvflow.operators.components import bipartite_components
from pvflow.session import checkpoint_root, scratch_path
from pvflow.sinks.quarantine import quarantine
from pvflow.sinks.wide_column import WideColumnTable

TRIPLE = ("user_id", "device_id", "package_name")

# Layouts of family1 in the lookup tables.
LOOKUP_FAMILY = T.StructType([T.StructField("first_install_time", T.LongType())])
AUDIT_FAMILY = T.StructType([
    T.StructField("first_install_time", T.LongType()),
    T.StructField("unique_id_md5", T.StringType()),
    T.StructField("unique_id", T.StringType()),
])
TRIAL_FAMILY = T.StructType([
    T.StructField("first_install_time", T.LongType()),
    T.StructField("unique_id", T.StringType()),
])

# Smallest plausible install time: 2000-01-01 in epoch milliseconds.
MIN_INSTALL_MS = 946684800000


def source_view(spark: SparkSession, data_dir: str, name: str) -> str:
    """Expose ``<data_dir>/<name>.parquet`` under the catalog name ``name``."""
    inputs.table(spark, data_dir, name).createOrReplaceTempView(name)
    return name


def _installs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.table(source_view(spark, data_dir, inputs.INSTALL_LOG))


INSTALLS_SQL_KEYS = """
WITH keyed AS (
  SELECT *, md5(concat_ws('', user_id, device_id, package_name)) AS row_key FROM install_log
)
"""


# ---------------------------------------------------------------- row keys

def install_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookup row key of every install report, repeats included."""
    return _installs(spark, data_dir).select(*TRIPLE, row_key(*TRIPLE).alias("row_key"))


INSTALL_ROW_KEYS_SQL = """
SELECT user_id, device_id, package_name, md5(concat_ws('', user_id, device_id, package_name)) AS row_key
FROM install_log
"""


def install_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the reporter's unique_id_md5 agrees with the recomputed key."""
    df = _installs(spark, data_dir)
    key = row_key(*TRIPLE)
    mine = F.col("unique_id_md5")
    status = (
        F.when(mine.isNull(), "missing")
        .when(mine == key, "match")
        .when(F.lower(mine) == F.lower(key), "case_only")
        .otherwise("different")
    )
    return df.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("n"))


INSTALL_ID_AUDIT_SQL = INSTALLS_SQL_KEYS + """
SELECT CASE WHEN unique_id_md5 IS NULL THEN 'missing'
            WHEN unique_id_md5 = row_key THEN 'match'
            WHEN lower(unique_id_md5) = lower(row_key) THEN 'case_only'
            ELSE 'different' END AS status, count(*) AS n
FROM keyed GROUP BY 1
"""


def install_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row keys shared by different triples (parts joined without separator)."""
    triples = _installs(spark, data_dir).select(*TRIPLE).distinct()
    return (
        triples.groupBy(row_key(*TRIPLE).alias("row_key"))
        .agg(F.count(F.lit(1)).alias("n_triples"))
        .where(F.col("n_triples") >= 2)
    )


INSTALL_KEY_COLLISIONS_SQL = """
SELECT md5(concat_ws('', user_id, device_id, package_name)) AS row_key, count(*) AS n_triples
FROM (SELECT DISTINCT user_id, device_id, package_name FROM install_log)
GROUP BY 1 HAVING count(*) >= 2
"""


# ---------------------------------------------------------------- reports

def earliest_install_per_triple(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest reported install time and distinct report count per triple."""
    rows = _installs(spark, data_dir).distinct()
    return rows.groupBy(*TRIPLE).agg(
        F.min("first_install_time").alias("first_install_time"),
        F.count(F.lit(1)).alias("n_reports"),
    )


EARLIEST_INSTALL_PER_TRIPLE_SQL = """
SELECT user_id, device_id, package_name, min(first_install_time) AS first_install_time, count(*) AS n_reports
FROM (SELECT DISTINCT * FROM install_log) GROUP BY 1, 2, 3
"""


def repeated_install_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triples reported more than once, with distinct install times."""
    rows = _installs(spark, data_dir).distinct()
    return (
        rows.groupBy(*TRIPLE)
        .agg(
            F.count(F.lit(1)).alias("n_reports"),
            F.count_distinct("first_install_time").alias("n_times"),
        )
        .where(F.col("n_reports") >= 2)
    )


REPEATED_INSTALL_REPORTS_SQL = """
SELECT user_id, device_id, package_name, count(*) AS n_reports, count(DISTINCT first_install_time) AS n_times
FROM (SELECT DISTINCT * FROM install_log) GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""


def daily_package_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reports and distinct devices per landing day and package."""
    rows = _installs(spark, data_dir).distinct()
    per_device = rows.groupBy("report_dt", "package_name", "device_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_device.groupBy("report_dt", "package_name").agg(
        F.sum("_n").cast("long").alias("n_reports"),
        F.count("device_id").alias("n_devices"),
    )


DAILY_PACKAGE_REPORTS_SQL = """
SELECT report_dt, package_name, count(*) AS n_reports, count(DISTINCT device_id) AS n_devices
FROM (SELECT DISTINCT * FROM install_log) GROUP BY 1, 2
"""


def package_device_reach_topk(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k packages on the most distinct devices, ranked (devices desc, name asc)."""
    df = _installs(spark, data_dir).where(F.col("package_name").isNotNull() & F.col("device_id").isNotNull())
    reach = df.select("package_name", "device_id").distinct().groupBy("package_name").agg(
        F.count(F.lit(1)).alias("devices")
    )
    top = reach.orderBy(F.col("devices").desc(), F.col("package_name").asc()).limit(k)
    w = Window.orderBy(F.col("devices").desc(), F.col("package_name").asc())
    return top.withColumn("rank", F.row_number().over(w))


PACKAGE_DEVICE_REACH_TOPK_SQL = """
SELECT package_name, devices, CAST(rank AS INTEGER) AS rank FROM (
  SELECT package_name, devices, row_number() OVER (ORDER BY devices DESC, package_name) AS rank
  FROM (SELECT package_name, count(DISTINCT device_id) AS devices FROM install_log
        WHERE package_name IS NOT NULL AND device_id IS NOT NULL GROUP BY 1))
WHERE rank <= 20
"""


def device_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First report time, distinct packages and distinct accounts per device."""
    df = _installs(spark, data_dir).where(F.col("device_id").isNotNull())
    return df.groupBy("device_id").agg(
        F.min("reported_at").alias("first_reported"),
        F.count_distinct("package_name").alias("n_packages"),
        F.count_distinct("user_id").alias("n_users"),
    )


DEVICE_FIRST_SEEN_SQL = """
SELECT device_id, timezone('UTC', min(reported_at)) AS first_reported, count(DISTINCT package_name) AS n_packages,
       count(DISTINCT user_id) AS n_users
FROM install_log WHERE device_id IS NOT NULL GROUP BY 1
"""


def approx_package_device_reach(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct devices per package from mergeable HLL sketches."""
    df = _installs(spark, data_dir).where(F.col("package_name").isNotNull() & F.col("device_id").isNotNull())
    return df.groupBy("package_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("device_id", lg_k)).alias("devices_estimate")
    )


def device_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts and devices linked directly or through others, as connected groups."""
    checkpoint_root(spark)
    df = _installs(spark, data_dir)
    linked = F.col("user_id").isNotNull() & (F.col("user_id") != "") & F.col("device_id").isNotNull() & (
        F.col("device_id") != "")
    return bipartite_components(df.where(linked).select("user_id", "device_id"))


DEVICE_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT user_id AS u, device_id AS d FROM install_log
  WHERE user_id IS NOT NULL AND user_id <> '' AND device_id IS NOT NULL AND device_id <> ''
), uu AS (
  SELECT DISTINCT a.u AS u, b.u AS v FROM links a JOIN links b ON a.d = b.d
), reach(u, v) AS (
  SELECT u, v FROM uu
  UNION
  SELECT r.u, uu.v FROM reach r JOIN uu ON r.v = uu.u
), user_label AS (
  SELECT u, min(v) AS label FROM reach GROUP BY u
), nodes AS (
  SELECT 'user' AS kind, u AS id, label FROM user_label
  UNION ALL
  SELECT 'device', l.d, min(ul.label) FROM links l JOIN user_label ul ON l.u = ul.u GROUP BY l.d
)
SELECT kind, id, label AS group_id, count(*) OVER (PARTITION BY label) AS group_size FROM nodes
"""


# ---------------------------------------------------------------- validation

def validation_reason(df: DataFrame) -> F.Column:
    """'key_part', 'time' or null (valid) for an install report."""
    blank = [F.col(c).isNull() | (F.trim(F.col(c)) == "") for c in TRIPLE]
    t = F.col("first_install_time")
    reported_ms = F.unix_millis(F.col("reported_at"))
    return (
        F.when(blank[0] | blank[1] | blank[2], F.lit("key_part"))
        .when(t.isNull() | (t < MIN_INSTALL_MS) | (t > reported_ms), F.lit("time"))
    )


def install_report_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports that cannot give a trustworthy lookup row, with the reason.

    They are written to a quarantine table (returned here); the valid
    reports pass on unchanged to the loads.
    """
    df = _installs(spark, data_dir)
    base = scratch_path(spark, "install_validation")
    table = f"tmp.install_quarantine_{base.rsplit('-', 1)[-1]}"
    quarantine(df.withColumn("reason", validation_reason(df)), table, f"{base}/judged")
    return spark.table(table)


INSTALL_REPORT_VALIDATION_SQL = """
SELECT user_id, device_id, package_name, first_install_time, unique_id, unique_id_md5, report_dt,
       timezone('UTC', reported_at) AS reported_at, reason FROM (
  SELECT *, CASE
    WHEN user_id IS NULL OR trim(user_id, ' ') = '' OR device_id IS NULL OR trim(device_id, ' ') = ''
         OR package_name IS NULL OR trim(package_name, ' ') = '' THEN 'key_part'
    WHEN first_install_time IS NULL OR first_install_time < 946684800000
         OR first_install_time > epoch_ms(reported_at) THEN 'time' END AS reason
  FROM install_log)
WHERE reason IS NOT NULL
"""


def valid_reports(df: DataFrame) -> DataFrame:
    return df.where(validation_reason(df).isNull())


# ---------------------------------------------------------------- loads

def lookup_load(installs: DataFrame) -> DataFrame:
    """(unique_id, family1<first_install_time>): latest report per MD5 key."""
    keyed = installs.select(row_key(*TRIPLE).alias("unique_id"), "reported_at", "first_install_time")
    latest = latest_by_key(keyed, "unique_id", ["reported_at", "first_install_time"], ["first_install_time"])
    return latest.select("unique_id", F.struct("first_install_time").alias("family1"))


def audit_load(installs: DataFrame, key_name: str = "unique_id_md5") -> DataFrame:
    """(key, family1<first_install_time, unique_id_md5, unique_id>): latest report per key.

    Ties on reported_at go to the larger install time, then unique_id, then
    unique_id_md5.  family1.unique_id_md5 is the reporter's own value.
    """
    keyed = installs.select(
        row_key(*TRIPLE).alias("_key"), "reported_at", "first_install_time", "unique_id", "unique_id_md5"
    )
    latest = latest_by_key(
        keyed, "_key",
        ["reported_at", "first_install_time", "unique_id", "unique_id_md5"],
        ["first_install_time", "unique_id_md5", "unique_id"],
    )
    fam = F.struct("first_install_time", "unique_id_md5", "unique_id").alias("family1")
    return latest.select(F.col("_key").alias(key_name), fam)


# Buckets of lookup snapshots; size so one bucket file stays near a few hundred MB.
LOOKUP_BUCKETS = 16


def _lookup_table(spark: SparkSession, key: str, family: T.StructType, name: str) -> WideColumnTable:
    base = scratch_path(spark, name)
    table = f"tmp.{name}_{base.rsplit('-', 1)[-1]}"
    return WideColumnTable(spark, table, base, key, {"family1": family}, buckets=LOOKUP_BUCKETS)


def load_first_install_lookup(spark: SparkSession, source_table: str, target: WideColumnTable) -> DataFrame:
    """Read the install table by name and upsert family1 under the MD5 key."""
    return target.upsert(lookup_load(spark.table(source_table)))


def first_install_lookup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The install lookup after loading install_log into an empty target."""
    target = _lookup_table(spark, "unique_id", LOOKUP_FAMILY, "install_lookup")
    return load_first_install_lookup(spark, source_view(spark, data_dir, inputs.INSTALL_LOG), target)


FIRST_INSTALL_LOOKUP_LOAD_SQL = INSTALLS_SQL_KEYS + """
SELECT row_key AS unique_id, struct_pack(first_install_time := first_install_time) AS family1 FROM (
  SELECT row_key, first_install_time,
         row_number() OVER (PARTITION BY row_key
                            ORDER BY reported_at DESC, first_install_time DESC NULLS LAST) AS rn
  FROM keyed)
WHERE rn = 1
"""


def load_first_install_audit(spark: SparkSession, source_table: str, target: WideColumnTable) -> DataFrame:
    """Read the install table by name and upsert three family1 qualifiers."""
    return target.upsert(audit_load(spark.table(source_table)))


def first_install_audit_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audited install lookup after loading install_log into an empty target."""
    target = _lookup_table(spark, "unique_id_md5", AUDIT_FAMILY, "install_audit")
    return load_first_install_audit(spark, source_view(spark, data_dir, inputs.INSTALL_LOG), target)


AUDIT_LOAD_SQL = INSTALLS_SQL_KEYS + """
, audit AS (
  SELECT row_key, first_install_time, unique_id_md5, unique_id FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key
                                 ORDER BY reported_at DESC, first_install_time DESC NULLS LAST,
                                          unique_id DESC NULLS LAST, unique_id_md5 DESC NULLS LAST) AS rn
    FROM keyed)
  WHERE rn = 1
)
"""

FIRST_INSTALL_AUDIT_LOAD_SQL = AUDIT_LOAD_SQL + """
SELECT row_key AS unique_id_md5,
       struct_pack(first_install_time := first_install_time, unique_id_md5 := unique_id_md5,
                   unique_id := unique_id) AS family1
FROM audit
"""


def install_trial_load(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Trial load of any n reports keyed by the reporter's unique_id_md5.

    The row limit is the point of a trial load.  Rows without a key are
    rejected; one row per key is kept.
    """
    trial = _installs(spark, data_dir).limit(n).where(F.col("unique_id_md5").isNotNull())
    latest = latest_by_key(
        trial.select(F.col("unique_id_md5").alias("unique_id"), "first_install_time",
                     F.col("unique_id").alias("uid")),
        "unique_id", ["first_install_time", "uid"], ["first_install_time", "uid"],
    )
    load = latest.select("unique_id", F.struct("first_install_time", F.col("uid").alias("unique_id")).alias("family1"))
    target = _lookup_table(spark, "unique_id", TRIAL_FAMILY, "install_trial")
    return target.upsert(load)


# ---------------------------------------------------------------- cells

CELL_LAYOUT = AUDIT_FAMILY


def lookup_cell_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the audited load in the store's byte encoding."""
    load = audit_load(_installs(spark, data_dir), key_name="row_key")
    return to_cells(load, "row_key", ["family1"])


LOOKUP_CELL_ENCODE_SQL = AUDIT_LOAD_SQL + """
SELECT row_key, 'family1' AS family, 'first_install_time' AS qualifier,
       CASE WHEN first_install_time IS NULL THEN ''::BLOB
            ELSE unhex(lpad(hex(first_install_time), 16, '0')) END AS value FROM audit
UNION ALL
SELECT row_key, 'family1', 'unique_id_md5', encode(coalesce(unique_id_md5, 'null')) FROM audit
UNION ALL
SELECT row_key, 'family1', 'unique_id', encode(coalesce(unique_id, 'null')) FROM audit
"""


def read_lookup_cells(cells: DataFrame) -> DataFrame:
    """(row_key, family1<...>) from stored cells, newest version per cell."""
    return from_cells(cells, "family1", CELL_LAYOUT)


def lookup_cell_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide-column install lookup read back from its cells."""
    return read_lookup_cells(inputs.table(spark, data_dir, inputs.LOOKUP_CELLS))


READBACK_SQL = """
WITH newest AS (
  SELECT row_key, qualifier, value FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS rn
    FROM lookup_cells WHERE family = 'family1')
  WHERE rn = 1
), snapshot AS (
  SELECT row_key,
    max(CASE WHEN qualifier = 'first_install_time' AND octet_length(value) = 8
             THEN (('0x' || hex(value))::UBIGINT::HUGEINT
                   - CASE WHEN substr(hex(value), 1, 1) >= '8' THEN 18446744073709551616::HUGEINT ELSE 0 END)::BIGINT
        END) AS first_install_time,
    max(CASE WHEN qualifier = 'unique_id_md5' AND decode(value) <> 'null' THEN decode(value) END) AS unique_id_md5,
    max(CASE WHEN qualifier = 'unique_id' AND decode(value) <> 'null' THEN decode(value) END) AS unique_id
  FROM newest GROUP BY row_key
)
"""

LOOKUP_CELL_READBACK_SQL = READBACK_SQL + """
SELECT row_key, struct_pack(first_install_time := first_install_time, unique_id_md5 := unique_id_md5,
                            unique_id := unique_id) AS family1
FROM snapshot
"""


def lookup_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Any n rows of the read-back lookup (a preview; which rows is open)."""
    return lookup_cell_readback(spark, data_dir).limit(n)


# ---------------------------------------------------------------- merges

def lookup_merge_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the first-install load into the stored lookup.

    The load writes only family1.first_install_time; the stored
    unique_id_md5 and unique_id are kept.  The merged snapshot is written to
    a new location, never over the one being read.
    """
    stored = lookup_cell_readback(spark, data_dir)
    target = _lookup_table(spark, "row_key", AUDIT_FAMILY, "install_lookup_merge")
    target.replace(stored)
    load = lookup_load(_installs(spark, data_dir)).withColumnRenamed("unique_id", "row_key")
    return target.upsert(load)


LOOKUP_MERGE_LOAD_SQL = READBACK_SQL + "," + INSTALLS_SQL_KEYS.strip().removeprefix("WITH") + """
, load AS (
  SELECT row_key, first_install_time FROM (
    SELECT row_key, first_install_time,
           row_number() OVER (PARTITION BY row_key
                              ORDER BY reported_at DESC, first_install_time DESC NULLS LAST) AS rn
    FROM keyed)
  WHERE rn = 1
)
SELECT coalesce(l.row_key, s.row_key) AS row_key,
       struct_pack(first_install_time := CASE WHEN l.row_key IS NOT NULL THEN l.first_install_time
                                              ELSE s.first_install_time END,
                   unique_id_md5 := s.unique_id_md5, unique_id := s.unique_id) AS family1
FROM snapshot s FULL OUTER JOIN load l ON s.row_key = l.row_key
"""


def lookup_load_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each key as new, kept, same or changed under the audited load."""
    stored = lookup_cell_readback(spark, data_dir).alias("s")
    load = audit_load(_installs(spark, data_dir), key_name="row_key").alias("l")
    j = stored.join(load, F.col("s.row_key") == F.col("l.row_key"), "full_outer")
    same = F.lit(True)
    for q in AUDIT_FAMILY.fieldNames():
        same = same & F.col(f"s.family1.{q}").eqNullSafe(F.col(f"l.family1.{q}"))
    status = (
        F.when(F.col("s.row_key").isNull(), "new")
        .when(F.col("l.row_key").isNull(), "kept")
        .when(same, "same")
        .otherwise("changed")
    )
    return j.select(F.coalesce(F.col("l.row_key"), F.col("s.row_key")).alias("row_key"), status.alias("status"))


LOOKUP_LOAD_DIFF_SQL = READBACK_SQL + "," + AUDIT_LOAD_SQL.strip().removeprefix("WITH") + """
SELECT coalesce(a.row_key, s.row_key) AS row_key,
       CASE WHEN s.row_key IS NULL THEN 'new' WHEN a.row_key IS NULL THEN 'kept'
            WHEN s.first_install_time IS NOT DISTINCT FROM a.first_install_time
             AND s.unique_id_md5 IS NOT DISTINCT FROM a.unique_id_md5
             AND s.unique_id IS NOT DISTINCT FROM a.unique_id THEN 'same'
            ELSE 'changed' END AS status
FROM snapshot s FULL OUTER JOIN audit a ON s.row_key = a.row_key
"""


def refresh_install_lookup(
    spark: SparkSession,
    installs: DataFrame,
    stored_cells: DataFrame,
    target: WideColumnTable,
    quarantine_path: str,
    cells_path: str,
) -> DataFrame:
    """Daily refresh: validate, merge the audited load, publish snapshot and cells.

    Invalid reports are written with their reason to ``quarantine_path``.
    The merged snapshot is published through the catalog only once complete,
    and its cells are written to ``cells_path``.  Both paths must be new: the
    job never replaces files it did not write in this run.
    """
    reason = validation_reason(installs)
    rejects = installs.withColumn("reason", reason).where(reason.isNotNull())
    rejects.write.mode("errorifexists").parquet(quarantine_path)
    load = audit_load(valid_reports(installs), key_name="row_key")
    stored = read_lookup_cells(stored_cells)
    merged = merge_families(stored, load, "row_key", {"family1": AUDIT_FAMILY})
    snapshot = target.replace(merged)
    target.cells().write.mode("errorifexists").parquet(cells_path)
    return snapshot


def install_lookup_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The new lookup snapshot after a daily refresh from install_log."""
    target = _lookup_table(spark, "row_key", AUDIT_FAMILY, "install_lookup_refresh")
    return refresh_install_lookup(
        spark,
        _installs(spark, data_dir),
        inputs.table(spark, data_dir, inputs.LOOKUP_CELLS),
        target,
        quarantine_path=f"{target.base_path}/quarantine",
        cells_path=f"{target.base_path}/cells",
    )


INSTALL_LOOKUP_DAILY_REFRESH_SQL = READBACK_SQL + """
, keyed AS (
  SELECT *, md5(concat_ws('', user_id, device_id, package_name)) AS row_key FROM install_log
  WHERE user_id IS NOT NULL AND trim(user_id, ' ') <> '' AND device_id IS NOT NULL AND trim(device_id, ' ') <> ''
    AND package_name IS NOT NULL AND trim(package_name, ' ') <> '' AND first_install_time IS NOT NULL
    AND first_install_time >= 946684800000 AND first_install_time <= epoch_ms(reported_at)
), audit AS (
  SELECT row_key, first_install_time, unique_id_md5, unique_id FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key
                                 ORDER BY reported_at DESC, first_install_time DESC NULLS LAST,
                                          unique_id DESC NULLS LAST, unique_id_md5 DESC NULLS LAST) AS rn
    FROM keyed)
  WHERE rn = 1
)
SELECT coalesce(a.row_key, s.row_key) AS row_key,
       CASE WHEN a.row_key IS NOT NULL
            THEN struct_pack(first_install_time := a.first_install_time, unique_id_md5 := a.unique_id_md5,
                             unique_id := a.unique_id)
            ELSE struct_pack(first_install_time := s.first_install_time, unique_id_md5 := s.unique_id_md5,
                             unique_id := s.unique_id) END AS family1
FROM snapshot s FULL OUTER JOIN audit a ON s.row_key = a.row_key
"""
