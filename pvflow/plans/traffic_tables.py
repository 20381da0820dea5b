"""Jobs over the warehouse's hourly traffic table (dt, pv, uv).

The table is copied into catalog tables by position, published into a
wide-column table with page views and unique visitors in separate families,
laid out as cells, checked for gaps and bad rows, and reconciled with counts
recomputed from the behaviour topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from pvflow.functions.timefmt import HOUR_FORMAT, is_hour_label
from pvflow.operators.keyed import latest_by_key, to_cells
from pvflow.operators.traffic import hourly_pvuv
from pvflow.plans import inputs
from pvflow.plans.installs import source_view
from pvflow.plans.topic_sql import EVENTS_CTE
from pvflow.session import checkpoint_root, scratch_path
from pvflow.sinks.quarantine import quarantine
from pvflow.sinks.wide_column import WideColumnTable
from pvflow.sources.tables import DEFAULT_DATABASE, create_table, ensure_database, insert_by_position, qualify
from pvflow.sources.topic import behavior_events

TRAFFIC_SCHEMA = T.StructType([
    T.StructField("dt", T.StringType()),
    T.StructField("pv", T.LongType()),
    T.StructField("uv", T.LongType()),
])
PV_FAMILY = T.StructType([T.StructField("pv", T.LongType())])
UV_FAMILY = T.StructType([T.StructField("uv", T.LongType())])


def _traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.table(source_view(spark, data_dir, inputs.HOURLY_TRAFFIC))


def default_database(spark: SparkSession, database: str = DEFAULT_DATABASE) -> str:
    """Make sure the default database exists (placed under the shared root)."""
    ensure_database(spark, f"{database}.x")
    return database


def reload_table(
    spark: SparkSession,
    source: str,
    target: str,
    database: str = DEFAULT_DATABASE,
    reset: bool = False,
    schema: T.StructType = TRAFFIC_SCHEMA,
) -> DataFrame:
    """Copy a table into ``target``: create if missing, drop first on reset, insert by position."""
    default_database(spark, database)
    name = qualify(target, database)
    create_table(spark, name, schema, reset=reset)
    insert_by_position(spark.table(source), name)
    return spark.table(name)


def traffic_table_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """hourly_traffic copied by position into a new tmp.hourly_traffic_copy_<run> after a reset."""
    source = source_view(spark, data_dir, inputs.HOURLY_TRAFFIC)
    run = scratch_path(spark, "traffic_reload").rsplit("-", 1)[-1]
    return reload_table(spark, source, f"hourly_traffic_copy_{run}", reset=True)


TRAFFIC_TABLE_RELOAD_SQL = "SELECT dt, pv, uv FROM hourly_traffic"


def traffic_families(traffic: DataFrame) -> DataFrame:
    """(dt, family1<pv>, family2<uv>), one row per non-null dt.

    When a label repeats with different counts, one whole row wins (the
    largest (pv, uv) pair), never a mix of rows.
    """
    one = latest_by_key(traffic, "dt", ["pv", "uv"], ["pv", "uv"])
    return one.select("dt", F.struct("pv").alias("family1"), F.struct("uv").alias("family2"))


def traffic_family_table(spark: SparkSession, name: str = "hourly_traffic_families") -> WideColumnTable:
    base = scratch_path(spark, name)
    return WideColumnTable(
        spark, f"tmp.{name}_{base.rsplit('-', 1)[-1]}", base, "dt", {"family1": PV_FAMILY, "family2": UV_FAMILY}
    )


def load_traffic_families(source: DataFrame, target: WideColumnTable) -> DataFrame:
    """Upsert both families under row key dt; rows with a null dt are rejected."""
    return target.upsert(traffic_families(source.where(F.col("dt").isNotNull())))


def hourly_traffic_families_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """hourly_traffic published into an empty two-family wide-column table."""
    return load_traffic_families(_traffic(spark, data_dir), traffic_family_table(spark))


TRAFFIC_FAMILIES_SQL = """
WITH one AS (
  SELECT dt, pv, uv FROM (
    SELECT *, row_number() OVER (PARTITION BY dt ORDER BY pv DESC NULLS LAST, uv DESC NULLS LAST) AS rn
    FROM hourly_traffic WHERE dt IS NOT NULL)
  WHERE rn = 1
)
"""

HOURLY_TRAFFIC_FAMILIES_LOAD_SQL = TRAFFIC_FAMILIES_SQL + """
SELECT dt, struct_pack(pv := pv) AS family1, struct_pack(uv := uv) AS family2 FROM one
"""


def traffic_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """hourly_traffic as cells: pv under family1, uv under family2, keyed by dt."""
    fam = traffic_families(_traffic(spark, data_dir).where(F.col("dt").isNotNull()))
    return to_cells(fam, "dt", ["family1", "family2"])


TRAFFIC_CELLS_SQL = TRAFFIC_FAMILIES_SQL + """
SELECT dt AS row_key, 'family1' AS family, 'pv' AS qualifier,
       CASE WHEN pv IS NULL THEN ''::BLOB ELSE unhex(lpad(hex(pv), 16, '0')) END AS value FROM one
UNION ALL
SELECT dt, 'family2', 'uv', CASE WHEN uv IS NULL THEN ''::BLOB ELSE unhex(lpad(hex(uv), 16, '0')) END FROM one
"""


def hour_gaps(traffic: DataFrame) -> DataFrame:
    """Hours between the first and last well-formed label that no label names.

    The range of hours comes from two scalars; the hours themselves are
    generated with ``spark.range`` so they are spread over tasks.
    """
    spark = traffic.sparkSession
    hours = traffic.where(is_hour_label("dt")).select(
        (F.unix_timestamp(F.to_timestamp("dt", "yyyy-MM-dd HH:mm")) / 3600).cast("long").alias("h")
    ).distinct()
    bounds = hours.agg(F.min("h").alias("lo"), F.max("h").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], "dt string")
    every = spark.range(bounds["lo"], bounds["hi"] + 1).select(F.col("id").alias("h"))
    missing = every.join(hours, "h", "left_anti")
    return missing.select(F.date_format(F.timestamp_seconds(F.col("h") * 3600), HOUR_FORMAT).alias("dt"))


def traffic_hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours missing from hourly_traffic between its first and last good label."""
    return hour_gaps(_traffic(spark, data_dir))


TRAFFIC_HOUR_GAPS_SQL = """
WITH good AS (
  SELECT DISTINCT strptime(dt, '%Y-%m-%d %H:%M') AS h FROM hourly_traffic
  WHERE regexp_full_match(dt, '\\d{4}-\\d{2}-\\d{2} \\d{2}:00')
    AND try_strptime(dt, '%Y-%m-%d %H:%M') IS NOT NULL
    AND strftime(try_strptime(dt, '%Y-%m-%d %H:%M'), '%Y-%m-%d %H:00') = dt
)
SELECT strftime(h, '%Y-%m-%d %H:00') AS dt
FROM generate_series((SELECT min(h) FROM good), (SELECT max(h) FROM good), INTERVAL 1 HOUR) t(h)
WHERE h NOT IN (SELECT h FROM good)
"""


def validate_traffic(traffic: DataFrame) -> DataFrame:
    """Every row with its first failing check, or null when it passes.

    Checks in order: bad_label, null_count, uv_over_pv, conflict (another
    row of the same dt carries a different (pv, uv) pair, nulls equal).
    """
    pairs = F.size(F.collect_set(F.struct("pv", "uv")).over(Window.partitionBy("dt")))
    reason = (
        F.when(~is_hour_label("dt"), F.lit("bad_label"))
        .when(F.col("pv").isNull() | F.col("uv").isNull(), F.lit("null_count"))
        .when(F.col("uv") > F.col("pv"), F.lit("uv_over_pv"))
        .when(F.col("_pairs") > 1, F.lit("conflict"))
    )
    return traffic.withColumn("_pairs", pairs).withColumn("reason", reason).drop("_pairs")


def hourly_traffic_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged hourly_traffic rows with the reason, written to a quarantine table.

    The clean rows are what a keyed hourly load would take next; the job
    returns the quarantine table.
    """
    base = scratch_path(spark, "traffic_validation")
    table = f"tmp.traffic_quarantine_{base.rsplit('-', 1)[-1]}"
    quarantine(validate_traffic(_traffic(spark, data_dir)), table, f"{base}/judged")
    return spark.table(table)


HOURLY_TRAFFIC_VALIDATION_SQL = """
WITH pairs AS (
  SELECT dt, count(DISTINCT (coalesce(pv::VARCHAR, 'N'), coalesce(uv::VARCHAR, 'N'))) AS n FROM hourly_traffic GROUP BY dt
), checked AS (
  SELECT t.dt, t.pv, t.uv, CASE
    WHEN t.dt IS NULL OR NOT regexp_full_match(t.dt, '\\d{4}-\\d{2}-\\d{2} \\d{2}:00')
         OR try_strptime(t.dt, '%Y-%m-%d %H:%M') IS NULL
         OR strftime(try_strptime(t.dt, '%Y-%m-%d %H:%M'), '%Y-%m-%d %H:00') <> t.dt THEN 'bad_label'
    WHEN t.pv IS NULL OR t.uv IS NULL THEN 'null_count'
    WHEN t.uv > t.pv THEN 'uv_over_pv'
    WHEN p.n > 1 THEN 'conflict' END AS reason
  FROM hourly_traffic t LEFT JOIN pairs p ON t.dt IS NOT DISTINCT FROM p.dt
)
SELECT * FROM checked WHERE reason IS NOT NULL
"""


def reconcile(table: DataFrame, topic_counts: DataFrame) -> DataFrame:
    """Compare warehouse counts per dt with counts recomputed from the topic."""
    side = table.where(F.col("dt").isNotNull()).groupBy("dt").agg(
        F.count_distinct(F.struct("pv", "uv")).alias("_pairs"),
        F.first("pv").alias("_pv"),
        F.first("uv").alias("_uv"),
    )
    agree = F.col("_pairs") == 1
    t = side.select(
        "dt",
        F.when(agree, F.col("_pv")).alias("pv_table"),
        F.when(agree, F.col("_uv")).alias("uv_table"),
        F.lit(True).alias("_in_table"),
        agree.alias("_agree"),
    ).alias("t")
    c = topic_counts.select("dt", F.col("pv").alias("pv_topic"), F.col("uv").alias("uv_topic"),
                            F.lit(True).alias("_in_topic")).alias("c")
    j = t.join(c, "dt", "full_outer")
    status = (
        F.when(F.col("_in_table").isNull(), "topic_only")
        .when(F.col("_in_topic").isNull(), "table_only")
        .when(~F.col("_agree"), "conflict")
        .when((F.col("pv_table") == F.col("pv_topic")) & (F.col("uv_table") == F.col("uv_topic")), "match")
        .otherwise("differ")
    )
    return j.select("dt", "pv_table", "uv_table", "pv_topic", "uv_topic", status.alias("status"))


def traffic_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """hourly_traffic against hourly PV/UV recomputed from the behaviour topic."""
    topic_counts = hourly_pvuv(behavior_events(inputs.topic(spark, data_dir), fields=("user_id",)))
    return reconcile(_traffic(spark, data_dir), topic_counts)


TRAFFIC_RECONCILE_SQL = EVENTS_CTE + """
, topic_side AS (
  SELECT strftime(ts, '%Y-%m-%d %H:00') AS dt, count(*) AS pv, count(DISTINCT user_id) AS uv FROM events GROUP BY 1
), table_side AS (
  SELECT dt, count(DISTINCT (coalesce(pv::VARCHAR, 'N'), coalesce(uv::VARCHAR, 'N'))) = 1 AS agree,
         min(pv) AS pv, min(uv) AS uv
  FROM hourly_traffic WHERE dt IS NOT NULL GROUP BY dt
)
SELECT coalesce(t.dt, c.dt) AS dt,
       CASE WHEN t.agree THEN t.pv END AS pv_table, CASE WHEN t.agree THEN t.uv END AS uv_table,
       c.pv AS pv_topic, c.uv AS uv_topic,
       CASE WHEN t.dt IS NULL THEN 'topic_only' WHEN c.dt IS NULL THEN 'table_only'
            WHEN NOT t.agree THEN 'conflict'
            WHEN t.pv = c.pv AND t.uv = c.uv THEN 'match' ELSE 'differ' END AS status
FROM table_side t FULL OUTER JOIN topic_side c ON t.dt = c.dt
"""
