"""Jobs beside the install lookup: its first fill in bulk, and lookups of arriving reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pvflow.functions.keys import row_key
from pvflow.plans import inputs
from pvflow.plans.installs import READBACK_SQL, TRIPLE, lookup_cell_encode, lookup_cell_readback
from pvflow.session import scratch_path, table_path, use_utc


def key_position(key: str) -> Column:
    """The first 15 digits of a hexadecimal key as a number; it ascends with the keys."""
    return F.conv(F.substring(key, 1, 15), 16, 10).cast("long")


def write_regions(cells: DataFrame, path: str, regions: int = 16) -> None:
    """Write cells with hexadecimal row keys as sorted files, below one ``region=`` folder per key range.

    The ranges are cut at quantiles of the distinct keys.  A large region is
    written by several tasks, each with a range of its own, so its files are
    in key order one after the other.
    """
    ranks = [i / regions for i in range(1, regions)]
    keys = cells.select("row_key").distinct()
    cuts = keys.agg(F.percentile_approx(key_position("row_key"), ranks, 100_000)).first()[0] if ranks else []
    region = sum((F.when(key_position("row_key") > cut, 1).otherwise(0) for cut in cuts or []), F.lit(0))
    order = ["region", "row_key", "family", "qualifier"]
    cells.withColumn("region", region).repartitionByRange("region", "row_key").sortWithinPartitions(*order).write.partitionBy(
        "region").parquet(path)


def lookup_bulk_load(spark: SparkSession, data_dir: str, regions: int = 16) -> DataFrame:
    """The audited install load as sorted cell files; returns each region's key range and counts."""
    path = f"{scratch_path(spark, 'bulk_load')}/cells"
    write_regions(lookup_cell_encode(spark, data_dir), path, regions)
    return spark.read.parquet(path).groupBy(F.col("region").cast("int").alias("region")).agg(
        F.min("row_key").alias("first_key"), F.max("row_key").alias("last_key"),
        F.count_distinct("row_key").alias("n_keys"), F.count(F.lit(1)).alias("n_cells"))


def look_up_reports(reports: DataFrame, lookup: DataFrame, path: str, checkpoint: str) -> None:
    """Append each report of a stream with what the lookup knows of its install; a restart goes on where it stopped."""
    stored = lookup.select("row_key", F.lit(True).alias("found"), F.col("family1.first_install_time").alias("stored_install_time"))
    found = reports.withColumn("row_key", row_key(*TRIPLE)).join(stored, "row_key", "left").select(
        *TRIPLE, "first_install_time", "reported_at", F.coalesce("found", F.lit(False)).alias("known"), "stored_install_time")
    found.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start().awaitTermination()


def install_report_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every install report as it arrives, with whether the stored lookup knows the install and since when."""
    use_utc(spark)
    base = scratch_path(spark, "report_lookup")
    # Read back once: each micro-batch joins the same snapshot.
    lookup_cell_readback(spark, data_dir).write.parquet(f"{base}/lookup")
    path = table_path(data_dir, inputs.INSTALL_LOG)
    reports = spark.readStream.schema(spark.read.parquet(path).schema).parquet(f"{path[:-1]}[{path[-1]}]")
    look_up_reports(reports, spark.read.parquet(f"{base}/lookup"), f"{base}/reports", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/reports")


INSTALL_REPORT_LOOKUP_SQL = READBACK_SQL + """
SELECT user_id, device_id, package_name, i.first_install_time, reported_at, s.row_key IS NOT NULL AS known,
       s.first_install_time AS stored_install_time
FROM install_log i LEFT JOIN snapshot s ON s.row_key = md5(concat_ws('', user_id, device_id, package_name))
"""
