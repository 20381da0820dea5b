"""Jobs on the landing table that outlives its session: publishing committed hours, and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvflow.operators.traffic import hourly_pvuv
from pvflow.plans import inputs
from pvflow.plans.topic_sql import EVENTS_CTE
from pvflow.plans.traffic_tables import PV_FAMILY, UV_FAMILY, traffic_families
from pvflow.session import scratch_path, table_path, use_utc
from pvflow.sinks.landed import LandedTable
from pvflow.sinks.wide_column import WideColumnTable
from pvflow.sources.tables import restore_names, save_name
from pvflow.sources.topic import read_topic_stream


def publish_committed(landed: LandedTable, target: WideColumnTable) -> None:
    """Upsert page views and unique visitors of committed hours whose rows have changed since the last time.

    The landing table's log knows the rows of every hour, so only hours whose
    number of rows differs from the published page views are read.
    """
    label = F.concat("dt", F.lit(" "), "hr", F.lit(":00"))
    rows = landed.files().where("committed").groupBy("dt", "hr").agg(F.sum("n").alias("n")).withColumn("label", label)
    published = target.read().select(F.col("dt").alias("label"), F.col("family1.pv").alias("pv"))
    changed = rows.join(published, "label", "left").where(~F.col("n").eqNullSafe(F.col("pv")))
    hours = [r.label for r in changed.select("label").toLocalIterator()]  # at most one per hour of data
    if hours:
        target.upsert(traffic_families(hourly_pvuv(landed.read(label.isin(hours)))))


def land_and_publish(spark: SparkSession, records: DataFrame, warehouse: str, checkpoint: str,
                     name: str = "user_log", target_name: str = "tmp.committed_traffic") -> DataFrame:
    """Land what is new in a stream of topic records and publish its committed hours.

    May run in a new session each time.  All it needs to know lies in the
    warehouse folder and the checkpoint.  Returns the published table.
    """
    restore_names(spark, warehouse)
    landed = LandedTable(spark, name, warehouse)
    landed.land(records, checkpoint)
    landed.mark_committed()
    target = WideColumnTable(spark, target_name, f"{warehouse}/{target_name}", "dt",
                             {"family1": PV_FAMILY, "family2": UV_FAMILY})
    before = target.location()
    publish_committed(landed, target)
    if target.location() != before:
        save_name(spark, target_name, warehouse)
    return target.read()


def committed_traffic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and unique visitors of the topic's committed hours, published from a landing table."""
    use_utc(spark)
    base = scratch_path(spark, "committed_traffic")
    records = read_topic_stream(spark, table_path(data_dir, inputs.BEHAVIOR_TOPIC))
    return land_and_publish(spark, records, base, f"{base}/checkpoint",
                            target_name=f"tmp.committed_traffic_{base.rsplit('-', 1)[-1]}")


COMMITTED_TRAFFIC_PUBLISH_SQL = EVENTS_CTE + """
SELECT strftime(ts, '%Y-%m-%d %H:00') AS dt, struct_pack(pv := count(*)) AS family1,
       struct_pack(uv := count(DISTINCT user_id)) AS family2
FROM events GROUP BY 1
HAVING min(date_trunc('hour', ts)) + INTERVAL 1 HOUR < (SELECT max(timezone('UTC', "timestamp")) FROM behavior_topic)
"""


def landed_table_compaction(spark: SparkSession, data_dir: str, portions: int = 3) -> DataFrame:
    """Land the topic in portions, as continuous landing does, and merge the files of every hour."""
    use_utc(spark)
    landed = LandedTable(spark, "user_log", scratch_path(spark, "compaction"))
    records = inputs.topic(spark, data_dir)
    for i in range(portions):
        landed.land_batch(records.where(F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(portions)) == i),
                          f"portion-{i}")
    return landed.compact()
