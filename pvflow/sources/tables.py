"""Catalog tables: names with a default database, creation, reload, insert.

Tables are resolved as ``[database.]table``; a bare name uses the default
database given to the job (``tmp`` unless configured), which is created on
demand.  Targets are created when missing, refused when their schema differs,
dropped only on an explicit reset, and filled by position.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pvflow.session import checkpoint_root
from pvflow.sinks.markers import exists

DEFAULT_DATABASE = "tmp"


def qualify(name: str, database: str = DEFAULT_DATABASE) -> str:
    return name if "." in name else f"{database}.{name}"


def ensure_database(spark: SparkSession, table_name: str, location: str | None = None) -> None:
    """Create the database of ``db.table`` if missing.

    A new database is placed in a new folder under the shared checkpoint root
    unless a location is given, so managed tables never land in a
    machine-local default warehouse nor meet folders of earlier sessions.
    """
    if "." in table_name:
        db = table_name.split(".")[-2]
        if not spark.catalog.databaseExists(db):
            if location is None:
                location = f"{checkpoint_root(spark).rstrip('/')}/{db}-{uuid.uuid4().hex[:12]}.db"
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def table_location(spark: SparkSession, name: str) -> str | None:
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect():
        if row.col_name == "Location":
            return row.data_type
    return None


def register_parquet(spark: SparkSession, name: str, path: str) -> str:
    """Expose Parquet files as a catalog table (an external table over ``path``)."""
    ensure_database(spark, name)
    if not table_exists(spark, name):
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    return name


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    location: str | None = None,
    reset: bool = False,
    partition_by: tuple[str, ...] = (),
) -> str:
    """Create a Parquet table if missing; with ``reset`` drop it first.

    An existing table with another schema is refused rather than reused.
    """
    ensure_database(spark, name)
    if reset:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    if table_exists(spark, name):
        have = spark.table(name).schema
        want = [(f.name, f.dataType) for f in schema.fields]
        if [(f.name, f.dataType) for f in have.fields] != want:
            raise ValueError(f"{name} exists with schema {have.simpleString()}, expected {schema.simpleString()}")
        return name
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet{parts}{loc}")
    return name


def save_name(spark: SparkSession, name: str, warehouse: str) -> None:
    """Note in the warehouse folder what a table's name stands for now.

    Only needed where the session's catalog ends with the session, that is
    without a metastore (see ``build_session``).
    """
    ddl = spark.sql(f"SHOW CREATE TABLE {name}").first()[0]
    noted = [(name, time.time_ns(), table_location(spark, name), ddl)]
    spark.createDataFrame(noted, "name string, at long, location string, ddl string").coalesce(1).write.mode(
        "append").parquet(f"{warehouse.rstrip('/')}/_names")


def restore_names(spark: SparkSession, warehouse: str) -> list[str]:
    """Make all names noted in a warehouse folder known to this session, as they stand now."""
    folder = f"{warehouse.rstrip('/')}/_names"
    if not exists(spark, folder):
        return []
    latest = spark.read.parquet(folder).groupBy("name").agg(F.max_by(F.struct("location", "ddl"), "at").alias("last"))
    names = []
    for row in latest.collect():  # a row per table
        if table_exists(spark, row.name):
            spark.sql(f"ALTER TABLE {row.name} SET LOCATION '{row.last.location}'")
            spark.catalog.refreshTable(row.name)
        else:
            ensure_database(spark, row.name)
            spark.sql(row.last.ddl)
        names.append(row.name)
    return names


def insert_by_position(df: DataFrame, name: str) -> None:
    """``INSERT INTO name SELECT ...``: columns matched by position."""
    df.write.insertInto(name)


def read_table(spark: SparkSession, name: str, database: str = DEFAULT_DATABASE,
               max_readers: int | None = None) -> DataFrame:
    """Read a catalog table by name, optionally capping the number of scan tasks.

    The cap (``coalesce``) bounds the load a job puts on a shared store, at
    the cost of parallelism; it merges scan splits without a shuffle.
    """
    df = spark.table(qualify(name, database))
    return df.coalesce(max_readers) if max_readers else df
