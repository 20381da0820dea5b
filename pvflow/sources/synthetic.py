"""Random rows with per-field ranges, as a table or a stream.

Each field is derived from a hash of (seed, field name, row number), so a
row's values depend only on its number: the table is reproducible, splits
freely over tasks, and a stream made from Spark's rate source yields the
same rows in arrival order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Default fields: an integer user id in 1..10 and a cost in 1..100.
DEFAULT_FIELDS: Mapping[str, tuple[str, float, float]] = {
    "user_id": ("int", 1, 10),
    "cost": ("double", 1.0, 100.0),
}


def _uniform(seed: int, name: str, n: Column) -> Column:
    h = F.xxhash64(F.lit(seed), F.lit(name), n)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def _field(seed: int, name: str, kind: str, lo: float, hi: float, n: Column) -> Column:
    u = _uniform(seed, name, n)
    if kind == "int":
        return (F.lit(int(lo)) + F.floor(u * F.lit(int(hi) - int(lo) + 1))).cast("int").alias(name)
    return (F.lit(float(lo)) + u * F.lit(float(hi) - float(lo))).alias(name)


def random_rows(
    spark: SparkSession,
    rows: int,
    seed: int = 0,
    fields: Mapping[str, tuple[str, float, float]] = DEFAULT_FIELDS,
    partitions: int | None = None,
) -> DataFrame:
    """``rows`` random rows (id, fields...) spread over ``partitions`` tasks."""
    ids = spark.range(0, rows, 1, partitions) if partitions else spark.range(rows)
    return ids.select("id", *[_field(seed, f, *spec, F.col("id")) for f, spec in fields.items()])


def random_stream(
    spark: SparkSession,
    rows_per_second: int = 500,
    seed: int = 0,
    fields: Mapping[str, tuple[str, float, float]] = DEFAULT_FIELDS,
) -> DataFrame:
    """The same rows as a stream, ``rows_per_second`` at a time (rate source)."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return rate.select(F.col("value").alias("id"), *[_field(seed, f, *spec, F.col("value")) for f, spec in fields.items()])
