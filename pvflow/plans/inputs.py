"""Named input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pvflow.session import table_path, use_utc
from pvflow.sources.topic import read_topic

BEHAVIOR_TOPIC = "behavior_topic"
INSTALL_LOG = "install_log"
LOOKUP_CELLS = "lookup_cells"
HOURLY_TRAFFIC = "hourly_traffic"
TEXT_LINES = "text_lines"


def topic(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_topic(spark, table_path(data_dir, BEHAVIOR_TOPIC))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))
