"""Web archives (WARC) as a Spark data source, for reading and writing.

Records are written uncompressed around gzip-encoded payloads, so a reader can
take a record's headers, compare them with the query's predicates and jump
over the payload if the record isn't wanted.  Predicates on header columns are
pushed down when ``spark.sql.python.filterPushdown.enabled`` is on.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage)
from pyspark.sql.types import StructType

from pvflow.llm.common import materialize, require

#: Column, and the header that holds it.
HEADERS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
    "warc_date": "WARC-Date", "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To",
    "payload_length": "X-Payload-Length",
}
SCHEMA = ("record_id string, record_type string, target_uri string, warc_date string, payload_digest string, "
          "refers_to string, payload_length long, payload binary")
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Encoding: gzip\r\nContent-Length: %d\r\n\r\n"
BATCH_BYTES = 8 << 20


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def record_bytes(row: dict) -> bytes:
    """One record; a record without payload has an empty body."""
    body = b""
    if row["payload"] is not None:
        packed = gzip.compress(row["payload"], 1, mtime=0)
        body = HTTP % len(packed) + packed
    lines = ["WARC/1.1"]
    for column, header in HEADERS.items():
        if row.get(column) is not None:
            lines.append(f"{header}: " + str(row[column]).replace("\r", "%0D").replace("\n", "%0A"))
    lines.append("Content-Type: application/http; msgtype=response")
    lines.append(f"Content-Length: {len(body)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def read_records(stream, wanted, payloads: bool = True) -> Iterator[dict]:
    """The records whose headers ``wanted`` accepts; the payloads of others are never read."""
    while True:
        line = stream.readline()
        if not line:
            return
        if not line.startswith(b"WARC/"):
            continue  # the blank lines between records
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        length = int(headers.get("content-length", 0))
        row = {column: headers.get(header.lower()) for column, header in HEADERS.items()}
        row["payload_length"] = int(row["payload_length"]) if row["payload_length"] else None
        if not wanted(row) or not payloads or not length:
            stream.seek(length, 1)
            if wanted(row):
                yield row | {"payload": None}
            continue
        block = stream.read(length)
        if len(block) < length:
            raise ValueError("the archive ends inside a record")
        if "application/http" in headers.get("content-type", ""):
            head, _, block = block.partition(b"\r\n\r\n")
            if b"content-encoding: gzip" in head.lower():
                block = gzip.decompress(block)
        yield row | {"payload": block}


@dataclass
class Archives(InputPartition):
    paths: list[str]


@dataclass
class Written(WriterCommitMessage):
    path: str | None


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str], schema: StructType):
        self.path, self.schema = options["path"], schema
        self.payloads = options.get("payloads", "true").lower() == "true"
        self.split = int(options.get("partitionbytes", 64 << 20))
        self.accepted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            name = f.attribute[0] if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 else None
            if name not in HEADERS:
                yield f
                continue
            values = {f.value} if isinstance(f, EqualTo) else set(f.value)
            self.accepted[name] = self.accepted.get(name, values) & values

    def partitions(self) -> list[InputPartition]:
        """Small files share a partition; a file is never cut."""
        store, root = _open(self.path)
        files = [f for f in store.get_file_info(fs.FileSelector(root)) if f.path.endswith(".warc")]
        groups: list[list[str]] = []
        room = 0
        for f in sorted(files, key=lambda f: f.path):
            if not groups or f.size > room:
                groups.append([])
                room = self.split
            groups[-1].append(f.path)
            room -= f.size
        return [Archives(g) for g in groups] or [Archives([])]

    def read(self, partition: Archives) -> Iterator[pa.RecordBatch]:
        store, _ = _open(self.path)
        accepted, names = self.accepted, [f.name for f in self.schema.fields]
        types = pa.schema([(n, {"payload": pa.binary(), "payload_length": pa.int64()}.get(n, pa.string())) for n in names])

        def wanted(row: dict) -> bool:
            return all(row[column] in values for column, values in accepted.items())

        rows, held = [], 0
        for path in partition.paths:
            with store.open_input_file(path) as raw:
                for row in read_records(io.BufferedReader(raw, 1 << 20), wanted, self.payloads):
                    rows.append(row)
                    held += 200 + len(row["payload"] or b"")
                    if held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=types)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=types)


class WarcWriter(DataSourceArrowWriter):
    """Each task attempt writes a file of its own; only those of successful tasks get their final name."""

    def __init__(self, path: str):
        self.path = path
        store, root = _open(path)
        store.create_dir(root, recursive=True)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        store, root = _open(self.path)
        target, out = f"{root}/{uuid.uuid4().hex}", None
        for batch in iterator:
            for row in batch.to_pylist():
                out = out or store.open_output_stream(f"{target}.part")
                out.write(record_bytes(row))
        if out:
            out.close()
        return Written(target if out else None)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        store, _ = _open(self.path)
        for m in messages:
            if m and m.path:
                store.move(f"{m.path}.part", f"{m.path}.warc")

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        """Unfinished files keep their other name, which readers ignore."""


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(dict(self.options), schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make ``spark.read.format("warc")`` and ``df.write.format("warc")`` known, with predicates pushed down."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def archive_pages(pages: DataFrame, path: str, date: str, min_bytes: int = 1000) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to a new folder.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with
    the largest id is stored in full; the others revisit it.  Rows that repeat
    that id are stored in full too.  A null page has an empty payload.
    """
    require(pages, ["page_id", "url", "html"])
    register(pages.sparkSession)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    d = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    size = F.octet_length("payload")
    groups = d.where(size >= min_bytes).groupBy("digest").agg(
        F.max("page_id").alias("kept_id"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "kept_id")
    d = d.join(materialize(groups, "equal-payloads"), "digest", "left")
    again = F.col("kept_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("kept_id"))

    def urn(c: str):
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))

    d.select(
        urn("page_id").alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), F.lit(date).alias("warc_date"),
        F.concat(F.lit("sha1:"), F.col("digest")).alias("payload_digest"),
        F.when(again, urn("kept_id")).alias("refers_to"), size.cast("long").alias("payload_length"),
        F.when(~again, F.col("payload")).alias("payload"),
    ).write.format("warc").mode("append").save(path)
