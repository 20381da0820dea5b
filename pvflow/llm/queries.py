"""Queries that apply the text operators to whole tables.

Each takes a session and a data folder and returns one row per document or
page.  They derive short columns (digests, counts, labels) from what the
operators return, so that results can be compared between runs and systems.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pvflow.llm import html_extract, jaccard_join, language, line_dedup, repeats, warc
from pvflow.llm.common import count_words, materialize, shared_path, table
from pvflow.llm.decontamination import mark_leaks
from pvflow.llm.mixing import take_budgets
from pvflow.llm.sharding import assign_shards, jump_shard, number_slots
from pvflow.llm.simhash import edit_tails, fingerprints, likeness, near_counts

SHARDS = 40


def as_hex(value: str) -> Column:
    """A long as 16 lower-case hex digits."""
    return F.lpad(F.lower(F.hex(value)), 16, "0")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot, and its shard if there were one more."""
    docs = table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    placed = assign_shards(docs, "doc_id", SHARDS).withColumn(
        "grown_shard", jump_shard(F.col("doc_id"), SHARDS + 1))
    return number_slots(placed, "doc_id", ("text_crc32", "size")).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources takes of each document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", count_words(F.col("text")).alias("size"))
    return take_budgets(docs).select("doc_id", "size", "source_size", "target", "taken", "source")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold ten or more consecutive words of a benchmark item."""
    marked = mark_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                         F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every text and of an edited form of it, and how near they are.

    ``n_near`` counts the documents within three bits, itself included, for
    every hundredth id; it is null for the others.
    """
    docs = table(spark, data_dir, "documents")
    keys = ["doc_id", "next_id", "n_chars", "text_hash", "edited_sha256", "edit"]
    texts = edit_tails(docs).select(
        "doc_id", "next_id", F.char_length("text").cast("long").alias("n_chars"), F.xxhash64("text").alias("text_hash"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        F.posexplode(F.array("text", "edited")).alias("edit", "body"))
    prints = materialize(fingerprints(texts, "body", keys), "fingerprints")
    both = prints.where("edit = 0").withColumnRenamed("fingerprint", "own").drop("edit").join(
        prints.where("edit = 1").select("text_hash", "edited_sha256", F.col("fingerprint").alias("edited")).distinct(),
        ["text_hash", "edited_sha256"])
    following = prints.where("edit = 0").groupBy(F.col("doc_id").alias("id")).agg(F.min("fingerprint").alias("following"))
    both = both.join(following, both["next_id"].eqNullSafe(following["id"]))
    own = both.select("doc_id", F.col("own").alias("fingerprint"))
    near = near_counts(own, own.where(F.col("doc_id") % 100 == 0)).withColumnRenamed("fingerprint", "own")
    # One result row for every input row, repeated ones included.
    rows = docs.groupBy(F.col("doc_id").alias("__id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("__hash")).agg(
        F.count(F.lit(1)).cast("int").alias("__rows"))
    both = both.join(near, "own", "left").join(
        rows, both["doc_id"].eqNullSafe(rows["__id"]) & (both["text_hash"] == rows["__hash"]))
    return both.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__rows")))).select(
        "doc_id", "n_chars", "edited_sha256", as_hex("own").alias("fingerprint"),
        as_hex("edited").alias("edited_fingerprint"), likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"),
        F.when(F.col("doc_id") % 100 == 0, F.col("n_near")).alias("n_near"))


def held_out() -> Column:
    """True for the quarter of documents that no language model may learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; three quarters of them may serve as training data."""
    docs = table(spark, data_dir, "documents")
    model = language.fit(docs.where(~F.coalesce(held_out(), F.lit(False))).select("text", "lang"))
    return language.identify(docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "text"),
                             model).select("doc_id", "held_out", "lang_pred", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    found = html_extract.extract_main_text(table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", F.col("main_text").alias("text"),
                        F.char_length("main_text").cast("long").alias("n_chars"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and read the archives back.

    Stored payloads are decoded and digested anew; for revisits, the headers
    are enough.
    """
    path = shared_path(spark, "archives")
    warc.archive_pages(table(spark, data_dir, "pages"), path, "2024-03-18T00:00:00Z")
    # Each read has a source of its own: Spark keeps the pushed predicates with the source.
    stored = spark.read.format("warc").load(path).where("record_type = 'response'").select(
        "record_id", F.octet_length(F.coalesce("payload", F.lit(b""))).cast("long").alias("payload_bytes"),
        F.sha1(F.coalesce("payload", F.lit(b""))).alias("payload_digest"), "record_type", "refers_to")
    again = spark.read.format("warc").load(path).where("record_type = 'revisit'").select(
        "record_id", F.col("payload_length").alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"), "record_type", "refers_to")

    def page_id(urn: str) -> Column:
        return F.nullif(F.regexp_extract(urn, r"^<urn:page:(-?\d*)>$", 1), F.lit("")).cast("long")

    return stored.unionByName(again).select(page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                                            "record_type", page_id("refers_to").alias("refers_to"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word runs."""
    return jaccard_join.group_documents(table(spark, data_dir, "documents"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the 100-byte strings that occur earlier."""
    found = repeats.remove_repeats(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of every document equal or nearly equal an earlier line, and what remains."""
    found = line_dedup.dedup_lines(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_repeated", "n_near", F.char_length("kept").cast("long").alias("n_kept_chars"),
                        F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
