"""A landing table that outlives its session, with committed hours for readers.

The table is a folder below a warehouse, found by its name in any later
session.  Events are stored by day and hour (``dt``, ``hr``).  A log lists the
files that count; what it doesn't list is left over from failed runs and is
never read.  Every change is one new file of the log, so readers see it whole
or not at all:

* A micro-batch writes its files to a folder named after the checkpoint and
  the batch, then its entry.  A batch that is run again finds its entry and
  does nothing, or overwrites what it had left unfinished.
* Compaction writes merged files, then an entry that adds them and removes the
  files they replace.

A record delivered again has the same time, so it can only repeat a row of its
own hour.  New rows are compared with the stored ids of the hours they fall
into, and no record ids are kept as stream state.

Hours are committed once the latest record time seen passes their start by
``delay_seconds``.  Readers get committed hours only.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pvflow.functions.timefmt import day_label, hour_part
from pvflow.sinks.markers import exists, find, write_markers
from pvflow.sources.tables import qualify
from pvflow.sources.topic import MALFORMED, PAYLOAD_FIELDS, RECORD_ID, decode_records, distinct_records, keep_decoded

EVENTS = ("topic string, partition int, offset long, ts timestamp, user_id string, item_id string, "
          "category_id string, behavior string, dt string, hr string")
#: One row per file added or removed, and one per micro-batch with the latest record time (epoch ms) it saw.
LOG = "path string, dt string, hr string, n long, bytes long, added boolean, latest long"


class LandedTable:
    def __init__(self, spark: SparkSession, name: str, warehouse: str, delay_seconds: int = 3600) -> None:
        self.spark = spark
        self.name = qualify(name)
        self.root = f"{warehouse.rstrip('/')}/{self.name.replace('.', '.db/')}"
        self.delay_seconds = delay_seconds

    # ---------------------------------------------------------------- log

    def _log(self) -> DataFrame:
        if not exists(self.spark, f"{self.root}/log"):
            return self.spark.createDataFrame([], LOG)
        return self.spark.read.schema(LOG).option("recursiveFileLookup", True).parquet(f"{self.root}/log")

    def _add_entry(self, entry: str, rows: DataFrame) -> None:
        """Write one file; its final renaming makes all of its rows count at once."""
        rows.select([F.col(c.split()[0]) for c in LOG.split(", ")]).coalesce(1).write.mode("overwrite").parquet(
            f"{self.root}/log/{entry}")

    def _written(self, folder: str) -> DataFrame:
        """The files of a folder of events, as rows of the log."""
        stored = self._scan([folder]).groupBy(
            F.col("_metadata.file_path").alias("path"), "dt", "hr", F.col("_metadata.file_size").alias("bytes"))
        return stored.agg(F.count(F.lit(1)).alias("n")).withColumns(
            {"added": F.lit(True), "latest": F.lit(None).cast("long")})

    def _scan(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(f"{EVENTS}, entry string").option("basePath", f"{self.root}/data").parquet(*paths)

    def _read(self, paths: list[str]) -> DataFrame:
        return self._scan(paths).drop("entry") if paths else self.spark.createDataFrame([], EVENTS)

    def files(self) -> DataFrame:
        """(path, dt, hr, n, bytes, committed) of every file that counts."""
        log = self._log()
        latest = F.lit(log.agg(F.max("latest")).first()[0]).cast("long")
        start = F.try_to_timestamp(F.concat("dt", F.lit(" "), "hr"), F.lit("yyyy-MM-dd HH"))
        passed = F.unix_millis(start) + self.delay_seconds * 1000 < latest
        return log.where("path is not null").groupBy("path", "dt", "hr").agg(
            F.max("n").alias("n"), F.max("bytes").alias("bytes"), F.bool_and("added").alias("counts")).where(
            "counts").select("path", "dt", "hr", "n", "bytes", F.coalesce(passed, F.lit(False)).alias("committed"))

    # ------------------------------------------------------------ readers

    def read(self, where: Column | None = None, committed: bool = True) -> DataFrame:
        """The events of committed hours (of all hours with ``committed=False``).

        ``where`` is a condition on dt and hr that spares the listing of
        other hours' files.
        """
        files = self.files()
        files = files.where("committed") if committed else files
        files = files.where(where) if where is not None else files
        return self._read([r.path for r in files.select("path").toLocalIterator()])

    def expose(self) -> DataFrame:
        """Let SQL of this session read the committed hours under the table's own name, without its database."""
        events = self.read()
        events.createOrReplaceTempView(self.name.split(".")[-1])
        return events

    # ------------------------------------------------------------ landing

    def land_batch(self, records: DataFrame, entry: str) -> None:
        """Land each record of a batch once; ``entry`` names the batch.

        Malformed payloads go to the table's ``quarantine`` folder.
        """
        if exists(self.spark, f"{self.root}/log/{entry}/_SUCCESS"):
            return
        decoded = decode_records(records, fields=PAYLOAD_FIELDS, keep=("value",)).withColumn(
            "value", F.when(F.col("payload_code") == MALFORMED, F.col("value")))
        decoded = distinct_records(decoded).withColumns({"dt": day_label("ts"), "hr": hour_part("ts")}).persist()
        try:
            decoded.where(F.col("payload_code") == MALFORMED).select(*RECORD_ID, "ts", "value").write.mode(
                "overwrite").parquet(f"{self.root}/quarantine/{entry}")
            rows = keep_decoded(decoded, "PERMISSIVE").drop("payload_code", "value")
            hours = [r.hour for r in rows.select(F.concat("dt", "hr").alias("hour")).distinct().toLocalIterator()]
            stored = self.read(F.concat("dt", "hr").isin(hours), committed=False)
            rows = rows.join(stored.select(*RECORD_ID), list(RECORD_ID), "left_anti")
            folder = f"{self.root}/data/entry={entry}"
            rows.hint("rebalance", "dt", "hr").write.mode("overwrite").partitionBy("dt", "hr").parquet(folder)
            # Skipped records count for the latest time, too.
            latest = decoded.agg(F.max(F.unix_millis("ts")).alias("latest"))
            self._add_entry(entry, self._written(folder).unionByName(latest, allowMissingColumns=True))
        finally:
            decoded.unpersist()

    def land(self, records: DataFrame, checkpoint: str, trigger: Mapping[str, object] | None = None) -> StreamingQuery:
        """Land a stream of topic records; restart with the same checkpoint to go on.

        A new checkpoint reads the topic from its start again, which adds nothing twice.
        """
        source = hashlib.md5(checkpoint.encode()).hexdigest()[:12]
        trigger = dict(trigger or {"availableNow": True})
        query = records.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger).foreachBatch(
            lambda batch, number: self.land_batch(batch, f"{source}-{number}")).start()
        if trigger.get("availableNow"):
            query.awaitTermination()
        return query

    def mark_committed(self) -> None:
        """Register committed hours: a folder with a success marker for each, made once."""
        hours = self.files().where("committed").select("dt", "hr").distinct()
        done = {tuple(path.split("/")[-3:-1]) for path in find(self.spark, f"{self.root}/committed/*/*/_SUCCESS")}
        new = {(f"dt={r.dt}", f"hr={r.hr}") for r in hours.toLocalIterator()} - done
        write_markers(self.spark, [f"{self.root}/committed/{dt}/{hr}" for dt, hr in sorted(new)])

    # --------------------------------------------------------- compaction

    def _merge(self, target_bytes: int) -> bool:
        """Merge the files of hours that have more than their data needs; false if there are none."""
        entry = f"merged-{uuid.uuid4().hex[:12]}"
        files = self.files().drop("committed")
        needed = F.greatest(F.ceil(F.sum("bytes") / target_bytes), F.lit(1)).cast("int")
        hours = files.groupBy("dt", "hr").agg(F.count(F.lit(1)).alias("files"), needed.alias("parts")).where("files > parts")
        # The list is fixed here: the log changes below.
        old = files.join(hours, ["dt", "hr"]).select(*files.columns, "parts").collect()
        if not old:
            return False
        old = self.spark.createDataFrame(old, "path string, dt string, hr string, n long, bytes long, parts int")
        parts = old.select("dt", "hr", "parts").distinct()
        rows = self._read([r.path for r in old.select("path").toLocalIterator()]).join(parts, ["dt", "hr"]).withColumn(
            "part", F.pmod(F.xxhash64(*RECORD_ID), F.col("parts")))
        folder = f"{self.root}/data/entry={entry}"
        rows.repartition("dt", "hr", "part").drop("parts", "part").write.partitionBy("dt", "hr").parquet(folder)
        removed = old.drop("parts").withColumn("added", F.lit(False))
        self._add_entry(entry, self._written(folder).unionByName(removed, allowMissingColumns=True))
        return True

    def compact(self, target_bytes: int = 128 << 20) -> DataFrame:
        """Merge each hour's files until it has no more than its data needs at ``target_bytes`` a file.

        Returns (dt, hr, n, files_before, files_after).  Readers see an hour's
        old files or its new ones.  If the run fails, the old ones stay.
        Landing may go on meanwhile, but only one compaction may run at a time.
        Replaced files stay on disk for readers that still use them.
        """
        def per_hour(count: str) -> DataFrame:
            return self.files().groupBy("dt", "hr").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias(count))

        schema = "dt string, hr string, files_before long"
        before = self.spark.createDataFrame(per_hour("files_before").drop("n").collect(), schema)  # a row per hour
        while self._merge(target_bytes):
            pass
        return per_hour("files_after").join(before, ["dt", "hr"]).select("dt", "hr", "n", "files_before", "files_after")
