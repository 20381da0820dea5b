"""Document fingerprints: SimHash, and a search for near fingerprints.

Terms are runs of five words.  Each term's hash votes on 64 bits, once for
every time the term occurs; a bit is set if most votes say so.  Fingerprints
of similar texts differ in few bits.  Everything runs as column expressions,
joins and sums.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pvflow.llm.common import SPACE, let, materialize, require

GRAM = 5
LOW = 2 ** 32 - 1


def term_hashes(text: Column) -> Column:
    """One hash for each run of five words, repeats included; shorter texts are one term; none without words."""
    words = F.array_remove(F.coalesce(F.split(text, SPACE), F.array().cast("array<string>")), "")

    def terms(h: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(h) - (GRAM - 1)),
                           lambda i: F.xxhash64(*[F.element_at(h, i + j) for j in range(GRAM)]))
        return F.when(F.size(h) >= GRAM, runs).when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(
            F.array().cast("array<bigint>"))

    return let(F.transform(words, lambda w: F.xxhash64(w)), terms)


def fingerprints(df: DataFrame, text: str, keys: list[str]) -> DataFrame:
    """``keys`` and ``fingerprint`` (long), one row per distinct key.

    The key must decide the text.  Each sum counts the votes for two bits, one
    in each half of a long, so 32 sums per row are enough; they combine inside
    each task, and only finished counts are shuffled.  Texts without words
    have fingerprint 0.
    """
    votes = df.select(*keys, F.explode_outer(term_hashes(F.col(text))).alias("__h"))
    pair = F.lit(2 ** 32 + 1).cast("long")
    sums = [F.sum(F.shiftrightunsigned("__h", i).bitwiseAND(pair)).alias(f"__v{i}") for i in range(32)]
    counted = votes.groupBy(*keys).agg(F.count("__h").alias("__n"), *sums)
    bits = []
    for i in range(32):
        low, high = F.col(f"__v{i}").bitwiseAND(F.lit(LOW)), F.shiftrightunsigned(f"__v{i}", 32)
        for at, count in ((i, low), (i + 32, high)):
            bit = 1 << at if at < 63 else -(1 << 63)
            bits.append(F.when(count * 2 > F.col("__n"), F.lit(bit).cast("long")).otherwise(F.lit(0).cast("long")))
    return counted.select(*keys, reduce(lambda a, b: a.bitwiseOR(b), bits).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine of the texts' term counts, 0 to 1, from the share of differing bits."""
    return F.greatest(F.lit(0.0), F.cos(F.bit_count(a.bitwiseXOR(b)) * F.lit(3.141592653589793 / 64)))


def near_counts(prints: DataFrame, queries: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """(fingerprint, n_near): rows of ``prints`` within ``radius`` bits of each queried fingerprint, itself included.

    The 64 bits fall into ``blocks`` blocks.  Two fingerprints within the
    radius agree on at least blocks - radius whole blocks, so one table for
    each choice of that many blocks, keyed by their bits, finds all of them.
    Equal fingerprints are joined once, with their count.
    """
    if not 0 < radius < blocks:
        raise ValueError("radius must be above 0 and below blocks")
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    parts = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]

    def tables(df: DataFrame, name: str) -> DataFrame:
        keys = F.transform(F.array(*[F.lit(m).cast("long") for m in signed]),
                           lambda m, i: F.struct(i.alias("table"), m.bitwiseAND(F.col("fingerprint")).alias("key")))
        return df.withColumn("__t", F.explode(keys)).select(
            F.col("fingerprint").alias(name), "__t.table", "__t.key", *[c for c in df.columns if c != "fingerprint"])

    counted = prints.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("rows"))
    found = tables(queries.select("fingerprint").distinct(), "query").join(tables(counted, "other"), ["table", "key"])
    found = found.where(F.bit_count(F.col("query").bitwiseXOR(F.col("other"))) <= radius)
    return found.select("query", "other", "rows").distinct().groupBy(
        F.col("query").alias("fingerprint")).agg(F.sum("rows").alias("n_near"))


def next_ids(ids: DataFrame) -> DataFrame:
    """(doc_id, next_id) for every distinct id in ascending order, null first; the last is followed by the first.

    The ids are cut into ranges, each ordered on its own; a range's last id is
    followed by the first of the next range.
    """
    ranged = ids.select("doc_id").distinct().repartitionByRange("doc_id").select(
        "doc_id", F.spark_partition_id().alias("part"))
    ranged = materialize(ranged, "id-ranges")  # both uses below must see the same ranges
    firsts = ranged.groupBy("part").agg(F.min(F.struct("doc_id")).alias("first"))
    parts = Window.orderBy("part")
    firsts = firsts.select("part", F.coalesce(F.lead("first").over(parts), F.min("first").over(Window.partitionBy()))
                           .alias("follower"))
    inside = Window.partitionBy("part").orderBy("doc_id")
    return ranged.withColumn("after", F.lead(F.struct("doc_id")).over(inside)).join(firsts, "part").select(
        "doc_id", F.coalesce("after", "follower")["doc_id"].alias("next_id"))


def edit_tails(docs: DataFrame) -> DataFrame:
    """(doc_id, next_id, text, edited) with the last quarter of each text replaced by the next text's start.

    A null text counts as empty.  If several rows share the next id, the
    smallest start counts.
    """
    require(docs, ["doc_id", "text"])
    links = materialize(next_ids(docs), "next-ids")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    quarter = F.floor(F.char_length("text") / 4).cast("int")
    l = links.select(F.col("doc_id").alias("__id"), "next_id")
    own = texts.join(l, texts["doc_id"].eqNullSafe(l["__id"])).select("doc_id", "next_id", "text")
    need = docs.select("doc_id", F.floor(F.char_length(F.coalesce("text", F.lit(""))) / 4).cast("int").alias("need"))
    need = need.join(l, need["doc_id"].eqNullSafe(l["__id"])).groupBy("doc_id", "next_id").agg(
        F.max("need").alias("need")).select(F.col("doc_id").alias("for_id"), F.col("next_id").alias("__id"), "need")
    starts = texts.join(need, texts["doc_id"].eqNullSafe(need["__id"])).groupBy("for_id").agg(
        F.min(F.expr("left(text, need)")).alias("start"))
    d = own.join(starts, own["doc_id"].eqNullSafe(starts["for_id"]))
    return d.withColumn("__q", quarter).select("doc_id", "next_id", "text", F.concat(
        F.expr("left(text, char_length(text) - __q)"), F.expr("left(start, __q)")).alias("edited"))
