"""Audits of the behaviour topic before a landing is trusted.

Offsets per partition (gaps and repeated deliveries), the payload fields
actually sent, records arriving well behind earlier ones, and a reproducible
sample of records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvflow.operators.scan import max_before
from pvflow.plans import inputs
from pvflow.plans.topic_sql import EVENTS_CTE
from pvflow.sources.topic import OK, PAYLOAD_FIELDS, RECORD_ID, distinct_records, payload_code, parse_payload


def offset_audit(records: DataFrame) -> DataFrame:
    """Per (topic, partition): distinct offsets, bounds, missing and repeated offsets."""
    per_offset = records.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("_rows"))
    return per_offset.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.sum("_rows").alias("_rows"),
    ).select(
        "topic", "partition", "n_records", "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_records")).alias("missing"),
        (F.col("_rows") - F.col("n_records")).cast("long").alias("repeats"),
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset gaps and repeated deliveries per topic partition."""
    return offset_audit(inputs.topic(spark, data_dir))


TOPIC_OFFSET_AUDIT_SQL = """
SELECT topic, partition, count(DISTINCT "offset") AS n_records, min("offset") AS min_offset,
       max("offset") AS max_offset, max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS repeats
FROM behavior_topic GROUP BY 1, 2
"""


def field_drift(records: DataFrame, declared=PAYLOAD_FIELDS) -> DataFrame:
    """Top-level payload field names with the number of records carrying them.

    Keys are taken map-side from the payload text, so only the small key
    arrays take part in the de-duplication shuffle.
    """
    text = F.col("value").cast("string")
    d = records.select(
        *RECORD_ID,
        payload_code("value", parse_payload("value", ())).alias("payload_code"),
        F.array_distinct(F.json_object_keys(text)).alias("_keys"),
    )
    kept = distinct_records(d).where(F.col("payload_code") == OK)
    return (
        kept.select(F.explode("_keys").alias("field"))
        .groupBy("field")
        .agg(F.count(F.lit(1)).alias("n_records"))
        .withColumn("declared", F.col("field").isin(*declared))
    )


def topic_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload fields sent on the topic, marking those outside the declared schema."""
    return field_drift(inputs.topic(spark, data_dir))


TOPIC_FIELD_DRIFT_SQL = EVENTS_CTE.replace(
    "json_extract_string(s, '$.user_id') AS user_id,",
    "json_keys(s) AS keys, json_extract_string(s, '$.user_id') AS user_id,",
) + """
SELECT field, count(*) AS n_records, field IN ('user_id', 'item_id', 'category_id', 'behavior') AS declared
FROM (SELECT DISTINCT topic, partition, "offset", unnest(keys) AS field FROM events)
GROUP BY field
"""


def late_records(records: DataFrame, threshold_ms: int = 10 * 60 * 1000, block_size: int = 1 << 20) -> DataFrame:
    """Records more than ``threshold_ms`` behind the latest earlier record of their partition.

    ``ahead`` is the largest timestamp among records of the same topic
    partition with a smaller offset, computed as a blocked prefix maximum so
    no partition's records are sorted in one task.
    """
    d = records.select(*RECORD_ID, "timestamp").distinct()
    block = F.floor(F.col("offset") / F.lit(block_size))
    d = max_before(d, ["topic", "partition"], "offset", "timestamp", block, out="ahead")
    lateness = F.unix_micros("ahead") - F.unix_micros("timestamp")
    return d.where(lateness > F.lit(threshold_ms * 1000)).select(
        *RECORD_ID, "timestamp", F.floor(lateness / 1000).cast("long").alias("lateness_ms")
    )


def late_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose time lies more than ten minutes behind earlier records."""
    return late_records(inputs.topic(spark, data_dir))


LATE_RECORD_REPORT_SQL = """
WITH r AS (SELECT DISTINCT topic, partition, "offset", "timestamp" FROM behavior_topic),
a AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, partition ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead
  FROM r)
SELECT topic, partition, "offset", timezone('UTC', "timestamp") AS "timestamp",
       (epoch_us(ahead) - epoch_us("timestamp")) // 1000 AS lateness_ms
FROM a WHERE epoch_us(ahead) - epoch_us("timestamp") > 600000000
"""


def sample_records(records: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Each distinct record kept with probability ``fraction``.

    The decision hashes (seed, topic, partition, offset), so it does not
    depend on partitioning or order, and copies of a record share it; the
    sample is taken before de-duplication so only kept records are shuffled.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in RECORD_ID])
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return records.where(u < F.lit(fraction)).distinct()


def topic_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """A reproducible one-percent sample of topic records."""
    return sample_records(inputs.topic(spark, data_dir), fraction, seed)
