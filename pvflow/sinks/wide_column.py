"""A wide-column table kept as immutable Parquet snapshots behind a catalog name.

Each load merges into the current snapshot by row key and writes the result
to a new location; only when that write has committed does the catalog entry
switch to it (``ALTER TABLE ... SET LOCATION``).  Readers going through the
catalog therefore see either the old or the new snapshot, never a partial
one, and the snapshot being read is never overwritten.  Cells in the store's
byte encoding can be produced from any snapshot.

With ``buckets`` set, snapshots are stored bucketed and sorted by row key.
A merge then reads the snapshot already partitioned by key, so only the
load is shuffled, and the merged rows come out partitioned by the same
buckets, one file per bucket.  The snapshot may grow far beyond any single
load without making each load pay for shuffling it.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pvflow.operators.keyed import merge_families, to_cells
from pvflow.sources.tables import ensure_database, table_exists, table_location


class WideColumnTable:
    """Row key plus one struct column per family, stored as snapshots."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        base_path: str,
        key: str,
        families: Mapping[str, T.StructType],
        buckets: int | None = None,
    ) -> None:
        self.spark = spark
        self.buckets = buckets
        self.name = name
        self.base_path = base_path.rstrip("/")
        self.key = key
        self.families = dict(families)
        self.schema = T.StructType(
            [T.StructField(key, T.StringType())]
            + [T.StructField(f, t) for f, t in self.families.items()]
        )

    def _ddl(self) -> str:
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)

    def exists(self) -> bool:
        return table_exists(self.spark, self.name)

    def check_schema(self) -> None:
        """Refuse an existing table whose layout differs from this one."""
        if self.exists():
            have = self.spark.table(self.name).schema
            if [(f.name, f.dataType) for f in have.fields] != [(f.name, f.dataType) for f in self.schema.fields]:
                raise ValueError(f"{self.name} exists with schema {have.simpleString()}, "
                                 f"expected {self.schema.simpleString()}")

    def read(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        return self.spark.table(self.name)

    def _clustering(self) -> str:
        if not self.buckets:
            return ""
        return f" CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`) INTO {self.buckets} BUCKETS"

    def _write(self, df: DataFrame, location: str) -> None:
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        if not self.buckets:
            out.write.parquet(location)
            return
        # Bucketed files can only be written through a table; register the new
        # location under a staging name, then drop that name (the files stay).
        staging = f"{self.name}_staging_{uuid.uuid4().hex[:8]}"
        ensure_database(self.spark, staging)
        (out.write.format("parquet").bucketBy(self.buckets, self.key).sortBy(self.key)
            .option("path", location).saveAsTable(staging))
        self.spark.sql(f"DROP TABLE {staging}")

    def _publish(self, df: DataFrame) -> str:
        """Write a new snapshot, then switch the catalog entry to it."""
        location = f"{self.base_path}/snapshot-{uuid.uuid4().hex}"
        self._write(df, location)
        if self.exists():
            self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{location}'")
            self.spark.catalog.refreshTable(self.name)
        else:
            ensure_database(self.spark, self.name)
            self.spark.sql(
                f"CREATE TABLE {self.name} ({self._ddl()}) USING parquet{self._clustering()} LOCATION '{location}'"
            )
        return location

    def upsert(self, load: DataFrame) -> DataFrame:
        """Merge a load (at most one row per key) into the table.

        Rows with a null key are rejected.  Families and qualifiers the load
        does not carry keep their stored values.  Returns the new snapshot.
        """
        self.check_schema()
        load = load.where(F.col(self.key).isNotNull())
        merged = merge_families(self.read(), load, self.key, self.families)
        self._publish(merged)
        return self.spark.table(self.name)

    def replace(self, snapshot: DataFrame) -> DataFrame:
        """Publish a complete snapshot built elsewhere (one row per key)."""
        self.check_schema()
        self._publish(snapshot.where(F.col(self.key).isNotNull()))
        return self.spark.table(self.name)

    def location(self) -> str | None:
        return table_location(self.spark, self.name) if self.exists() else None

    def cells(self) -> DataFrame:
        """The snapshot as (row_key, family, qualifier, value) cells."""
        return to_cells(self.read(), self.key, list(self.families))
