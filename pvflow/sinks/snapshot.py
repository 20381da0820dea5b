"""A keyed table kept as immutable Parquet snapshots behind a catalog name.

``upsert`` replaces the rows of the keys it receives and keeps all others,
writing a new snapshot and switching the catalog entry to it once written.
Used as a ``foreachBatch`` sink for streaming results that are updated by
key; replaying a micro-batch of absolute values leaves the table unchanged.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pvflow.sources.tables import ensure_database, table_exists


class KeyedSnapshotTable:
    def __init__(self, spark: SparkSession, name: str, base_path: str, key: Sequence[str], schema: T.StructType):
        self.spark = spark
        self.name = name
        self.base_path = base_path.rstrip("/")
        self.key = list(key)
        self.schema = schema

    def read(self) -> DataFrame:
        if not table_exists(self.spark, self.name):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.table(self.name)

    def _publish(self, df: DataFrame) -> None:
        location = f"{self.base_path}/snapshot-{uuid.uuid4().hex}"
        df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.parquet(location)
        if table_exists(self.spark, self.name):
            self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{location}'")
            self.spark.catalog.refreshTable(self.name)
        else:
            ensure_database(self.spark, self.name)
            ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
            self.spark.sql(f"CREATE TABLE {self.name} ({ddl}) USING parquet LOCATION '{location}'")

    def replace(self, rows: DataFrame) -> None:
        """Replace the whole table by ``rows`` (one row per key)."""
        self._publish(rows)

    def upsert(self, rows: DataFrame) -> None:
        """Replace the rows of the given keys (one row per key) and keep the rest."""
        kept = self.read().join(rows.select(*self.key), self.key, "left_anti")
        self._publish(kept.unionByName(rows.select(*self.schema.fieldNames())))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.upsert(batch)

