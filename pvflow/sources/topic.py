"""The behaviour topic: reading records and decoding their JSON payloads.

A record has the columns a topic reader returns (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType``).
``(topic, partition, offset)`` names one record; an overlapping export may
deliver the same record twice as identical rows, so jobs that count records
deduplicate on that id.

Payloads are UTF-8 JSON objects decoded with a declared four-string schema.
One ``from_json`` pass both extracts the fields and flags malformed payloads
(through its corrupt-record column), so validation costs no second parse.
A JSON number in a string field becomes its text.

Payload states (``payload_code``):

* ``null`` / ``empty`` - tombstones and empty messages, skipped silently;
* ``malformed``        - not a complete UTF-8 JSON object: fails the job in
  ``FAILFAST`` mode, is skipped (and can be quarantined) in ``PERMISSIVE``;
* ``ok``               - decoded.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of a topic record, as a topic reader returns them.
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
TOPIC_COLUMNS = tuple(f.name for f in TOPIC_SCHEMA.fields)

# Identity of a record.
RECORD_ID = ("topic", "partition", "offset")

# Declared payload fields of a behaviour event; all are read as strings.
PAYLOAD_FIELDS = ("user_id", "item_id", "category_id", "behavior")

FAILFAST = "FAILFAST"
PERMISSIVE = "PERMISSIVE"

_END = "~end"


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of topic records stored as Parquet (an export of the topic)."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def _stream_glob(path: str) -> str:
    """File streams need a folder or a glob; turn a single file into a glob."""
    local = path.removeprefix("file:")
    if "://" not in path and os.path.isfile(local):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay topic records from Parquet files as a stream.

    New files dropped into the folder are picked up in later micro-batches,
    which is how an exported topic is fed to the streaming jobs offline.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_glob(path))


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    group_id_prefix: str | None = None,
    **options: str,
) -> DataFrame:
    """Read a Kafka topic from its earliest offset without end.

    Needs the Spark Kafka connector on the classpath.  The returned columns
    are the record columns used everywhere else in this package.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if group_id_prefix:
        reader = reader.option("groupIdPrefix", group_id_prefix)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(*TOPIC_COLUMNS)


def _end_mark() -> Column:
    """A text that a record's payload can't hold by chance: the record's own id."""
    return F.concat_ws("/", *RECORD_ID)


def parse_payload(value: Column | str = "value", fields: Sequence[str] = PAYLOAD_FIELDS) -> Column:
    """``from_json`` of the payload and of a mark put behind it, as an array of two structs.

    The parser stops after the first complete value and ignores what follows.
    Only if the payload is exactly one JSON value does the mark come out second.
    """
    v = F.col(value) if isinstance(value, str) else value
    item = T.StructType([T.StructField(f, T.StringType()) for f in (*fields, _END)])
    marked = F.concat(F.lit("["), v.cast("string"), F.lit(f',{{"{_END}":"'), _end_mark(), F.lit('"}]'))
    return F.from_json(marked, T.ArrayType(item), {
        "mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


# Payload state codes, in the order of precedence used by de-duplication.
OK, NULL_VALUE, EMPTY_VALUE, MALFORMED = 0, 1, 2, 3
STATE_NAMES = {OK: "ok", NULL_VALUE: "null", EMPTY_VALUE: "empty", MALFORMED: "malformed"}


def payload_code(value: Column | str, parsed: Column) -> Column:
    """State code of a payload and its parse (see ``STATE_NAMES``)."""
    v = F.col(value) if isinstance(value, str) else value
    text = v.cast("string")
    whole = (F.size(parsed) == 2) & (F.get(parsed, F.lit(1)).getField(_END) == _end_mark())
    malformed = ~F.is_valid_utf8(v) | ~text.rlike(r"^\s*\{") | ~F.coalesce(whole, F.lit(False))
    return (
        F.when(v.isNull(), F.lit(NULL_VALUE))
        .when(F.length(v) == 0, F.lit(EMPTY_VALUE))
        .when(malformed, F.lit(MALFORMED))
        .otherwise(F.lit(OK))
    )


def with_payload(records: DataFrame, fields: Sequence[str] = PAYLOAD_FIELDS) -> DataFrame:
    """Add ``payload_code`` and the decoded fields (null unless decodable)."""
    df = records.withColumn("_payload", parse_payload("value", fields))
    return df.select(
        "*",
        payload_code("value", F.col("_payload")).alias("payload_code"),
        *[F.get("_payload", F.lit(0)).getField(f).alias(f) for f in fields],
    ).drop("_payload")


def keep_decoded(df: DataFrame, mode: str = FAILFAST) -> DataFrame:
    """Keep rows whose payload decoded; fail on a malformed one unless permissive.

    Apply this after any de-duplication: a filter placed directly on the
    decoded projection would be pushed below it and parse every payload twice.
    """
    mode = mode.upper()
    if mode not in (FAILFAST, PERMISSIVE):
        raise ValueError(f"mode must be {FAILFAST} or {PERMISSIVE}, not {mode!r}")
    state = F.col("payload_code")
    if mode == FAILFAST:
        keep = F.when(
            state == MALFORMED,
            F.raise_error(F.concat(
                F.lit("malformed payload at "), F.col("topic"), F.lit("/"),
                F.col("partition").cast("string"), F.lit("@"), F.col("offset").cast("string"),
            )),
        ).otherwise(state == OK)
    else:
        keep = state == OK
    return df.where(keep)


def decode_records(
    records: DataFrame,
    fields: Sequence[str] = PAYLOAD_FIELDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Every record with ``payload_code``, ``ts`` (record time) and its fields.

    Nothing is filtered yet; see ``keep_decoded``.
    """
    df = with_payload(records, fields)
    return df.select(*RECORD_ID, F.col("timestamp").alias("ts"), "payload_code", *fields, *keep)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record id.

    Copies of a record are identical rows, and so are the columns derived
    from them, so a plain ``distinct`` over the record id and the derived
    columns equals de-duplication by id.  It runs as a hash aggregate with
    map-side combining (``dropDuplicates`` on a subset would need ``first``
    buffers and falls back to sorting).  A ``payload_code`` column is carried
    as an aggregate rather than a key, so a later filter on it cannot be
    pushed below the shuffle and force a second parse of every payload.
    """
    if "payload_code" in df.columns:
        keys = [c for c in df.columns if c != "payload_code"]
        return df.groupBy(*keys).agg(F.max("payload_code").alias("payload_code")).select(*df.columns)
    return df.distinct()


def behavior_events(
    records: DataFrame,
    fields: Sequence[str] = PAYLOAD_FIELDS,
    mode: str = PERMISSIVE,
) -> DataFrame:
    """Each distinct record once, decoded: (topic, partition, offset, ts, fields).

    Decoding happens before the de-duplication shuffle so only the narrow
    decoded columns are shuffled, never the raw payload bytes; the validity
    filter runs after it so each payload is parsed once.
    """
    decoded = distinct_records(decode_records(records, fields=fields))
    return keep_decoded(decoded, mode).drop("payload_code")


def malformed_records(records: DataFrame) -> DataFrame:
    """Distinct records whose non-empty payload is not a UTF-8 JSON object."""
    df = records.select(*RECORD_ID, "timestamp", "value")
    code = payload_code("value", parse_payload("value", ()))
    return distinct_records(df.where(code == MALFORMED))


def normalized_behavior(col: Column | str = "behavior") -> Column:
    """Behaviour trimmed of spaces and lower-cased; null or blank is 'unknown'."""
    c = F.col(col) if isinstance(col, str) else col
    b = F.lower(F.trim(c))
    return F.when(b.isNull() | (b == ""), F.lit("unknown")).otherwise(b)
