"""Finding benchmark text in documents by winnowing.

Both sides hash their runs of five words and keep the smallest hash of every
sliding window, placed so that any ten words that a document and an item share
contain a kept hash on both sides.  Joining the kept hashes finds every such
place; the hits are then extended to whole ten-word spans and compared word
for word, so nothing is missed and nothing is reported by chance.  Everything
runs as column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvflow.llm.common import count_parts, let, lower_ascii, materialize, require, with_results

#: What lies between words.  Words are ASCII letters and digits and all characters beyond ASCII;
#: capitals count as letters here, since texts are cut before A-Z become lower case.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GRAM = 5


def words_of(text: Column) -> Column:
    """The words of a text, as written; none for null."""
    return F.array_remove(F.coalesce(F.split(text, BETWEEN), F.array().cast("array<string>")), "")


def _upto(first: int, last: Column) -> Column:
    """first, ..., last; empty if last is smaller."""
    return F.when(last >= first, F.sequence(F.lit(first), last)).otherwise(F.array().cast("array<int>"))


def winnow(words: Column, span: int, gram: int = GRAM) -> Column:
    """Kept hashes of an array of words, as an array of (at, hash) without repeats.

    Any ``span`` consecutive words hold at least one kept hash, and which one
    depends on those words alone.  ``at`` counts words from 1.  Short spans
    hash ``span`` words at a time.
    """
    gram = min(gram, span)
    width = span - gram + 1
    place = F.lit(2 ** 31 - 1).cast("long")

    def hashed(w: Column) -> Column:
        # lower() also joins some letters that differ beyond A-Z: that can only add hits to compare.
        return let(F.transform(w, lambda x: F.xxhash64(F.lower(x))), lambda h: F.transform(
            _upto(1, F.size(h) - gram + 1), lambda i: F.xxhash64(*[F.element_at(h, i + j) for j in range(gram)])))

    def smallest(hashes: Column) -> Column:
        # A hash's upper half with its place below it: the least of these longs is the
        # leftmost smallest hash, and repeats drop out as plain numbers.
        packed = F.transform(hashes, lambda h, i: h.bitwiseAND(F.lit(-(2 ** 31))).bitwiseOR((i + 1).cast("long")))
        kept = let(packed, lambda p: F.array_distinct(F.transform(
            _upto(1, F.size(p) - width + 1), lambda i: F.least(*[F.element_at(p, i + j) for j in range(width)]))))
        return F.transform(kept, lambda v: let(v.bitwiseAND(place).cast("int"), lambda at: F.struct(
            F.element_at(hashes, at).alias("hash"), at.alias("at"))))

    if width == 1:
        return let(words, lambda w: F.transform(hashed(w), lambda h, i: F.struct(h.alias("hash"), (i + 1).alias("at"))))
    return let(let(words, hashed), smallest)


def span_text(words: Column, at: Column, span: int) -> Column:
    """The ``span`` words from ``at`` on with a-z for A-Z, joined by blanks; words hold no blanks."""
    return lower_ascii(F.array_join(F.slice(words, at, span), " "))


def item_spans(items: DataFrame, span: int) -> DataFrame:
    """(span, item_id, words): the items' words; shorter items are spans of their own length."""
    d = items.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    return d.select(F.least(F.size("words"), F.lit(span)).alias("span"), "item_id", "words")


def find_leaks(docs: DataFrame, items: DataFrame, span: int = 10) -> DataFrame:
    """One row for each document text with a hit: (doc_id, text_hash, n_hit, item_ids).

    ``n_hit`` counts the words inside any span of ``span`` words that an item
    has too, ``item_ids`` lists the items with such spans as sorted strings.
    Items without an id give hits but no entry in the list.  Rows with equal
    ``doc_id`` and text share a result row.
    """
    require(docs, ["doc_id", "text"])
    require(items, ["item_id", "text"])
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    wanted = materialize(item_spans(items, span), "benchmark-words")
    lengths = sorted(r["span"] for r in wanted.select("span").distinct().collect())
    found = None
    for n in lengths:
        own = wanted.where(F.col("span") == n)
        kept = own.select(F.explode(winnow(F.col("words"), n)).alias("k")).select(F.col("k.hash").alias("hash"))
        kept = materialize(kept.distinct(), "benchmark-hashes")
        gram, width = min(GRAM, n), n - min(GRAM, n) + 1
        of_docs = keyed.select("doc_id", "text_hash", F.explode(winnow(words_of(F.col("text")), n)).alias("k"))
        anchors = of_docs.select("doc_id", "text_hash", F.col("k.at").alias("at"), F.col("k.hash").alias("hash"))
        anchors = materialize(anchors.join(kept, "hash").groupBy("doc_id", "text_hash").agg(
            F.collect_set("at").alias("at")), "benchmark-anchors")
        # Every span that holds an anchor: it starts up to width - 1 words before.
        a = anchors.select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), "at")
        hit_docs = keyed.join(a, keyed["doc_id"].eqNullSafe(a["__id"]) & (keyed["text_hash"] == a["__hash"]))
        hit_docs = hit_docs.dropDuplicates(["doc_id", "text_hash"]).withColumn("words", words_of(F.col("text")))
        starts = F.array_distinct(F.flatten(F.transform("at", lambda p: F.filter(
            F.sequence(p - (width - 1), p), lambda s: (s >= 1) & (s + (n - 1) <= F.size("words"))))))
        spans = hit_docs.select("doc_id", "text_hash", F.explode(F.transform(
            starts, lambda s: F.struct(s.alias("start"), span_text(F.col("words"), s, n).alias("span_text")))).alias("s"))
        texts = own.select("item_id", F.explode(F.transform(
            _upto(1, F.size("words") - n + 1), lambda s: span_text(F.col("words"), s, n))).alias("span_text"))
        hits = spans.select("doc_id", "text_hash", "s.start", "s.span_text").join(texts.distinct(), "span_text")
        hits = hits.select("doc_id", "text_hash", "start", F.lit(n).alias("span"), F.col("item_id").cast("string"))
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        return keyed.limit(0).select("doc_id", "text_hash", F.lit(0).cast("long").alias("n_hit"),
                                     F.array().cast("array<string>").alias("item_ids"))
    places = F.collect_set(F.struct("start", "span"))
    inside = F.flatten(F.transform(places, lambda s: F.sequence(s["start"], s["start"] + s["span"] - 1)))
    return found.groupBy("doc_id", "text_hash").agg(
        F.size(F.array_distinct(inside)).cast("long").alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"))


def mark_leaks(docs: DataFrame, items: DataFrame, span: int = 10) -> DataFrame:
    """``docs`` with n_words, n_hit, item_ids and contaminated (n_hit > 0).

    Null and empty texts have no words and no hits.  An empty benchmark hits
    nothing.  Input columns with the names of results are replaced.
    """
    leaks = materialize(find_leaks(docs, items, span), "leaks").select(
        F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"),
        F.col("n_hit").alias("__hit"), F.col("item_ids").alias("__items"))
    d = docs.withColumn("__text_hash", F.xxhash64("text"))
    d = d.join(leaks, d["doc_id"].eqNullSafe(leaks["__id"]) & (d["__text_hash"] == leaks["__hash"]), "left")
    hit = F.coalesce("__hit", F.lit(0).cast("long"))
    return with_results(d, {
        "n_words": count_alnum_words(F.col("text")), "n_hit": hit,
        "item_ids": F.coalesce("__items", F.array().cast("array<string>")),
        "contaminated": hit > 0,
    }).drop("__text_hash", "__id", "__hash", "__hit", "__items")


def count_alnum_words(text: Column) -> Column:
    """Number of words as ``words_of`` finds them, without building them."""
    return count_parts(text, BETWEEN)


def drop_leaks(docs: DataFrame, items: DataFrame, span: int = 10) -> DataFrame:
    """The documents without benchmark text, all columns as they were."""
    leaks = materialize(find_leaks(docs, items, span).select(
        F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")), "leaks")
    same = docs["doc_id"].eqNullSafe(leaks["__id"]) & (F.xxhash64(docs["text"]) == leaks["__hash"])
    return docs.join(leaks, same, "left_anti")
