"""Split judged rows into clean rows and a quarantine table of rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvflow.sources.tables import ensure_database


def quarantine(judged: DataFrame, table: str, path: str, reason: str = "reason") -> DataFrame:
    """Append rows with a non-null ``reason`` to ``table``; return the others without it.

    The judged rows are materialised at ``path`` first, so the checks run
    once and the rejects and the clean rows come from the same pass.
    """
    spark = judged.sparkSession
    judged.write.mode("errorifexists").parquet(path)
    stored = spark.read.parquet(path)
    rejects = stored.where(F.col(reason).isNotNull())
    ensure_database(spark, table)
    if spark.catalog.tableExists(table):
        rejects.write.insertInto(table)
    else:
        rejects.write.format("parquet").option("path", f"{path.rstrip('/')}-quarantine").saveAsTable(table)
    return stored.where(F.col(reason).isNull()).drop(reason)
