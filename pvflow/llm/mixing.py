"""Mixing sources to target weights.

Each source gets a budget of words.  Its documents are put in a hash-random
order, running totals are computed in ranges of the hash, and the order is cut
at the exact budget; a budget above the source's size starts further epochs.
Everything runs as column expressions and windows over narrow rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pvflow.llm.common import SPACE, count_words, require, running_total

WEIGHTS = (5.0, 2.0, 1.0)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5,
                   most_epochs: float = 2.0) -> DataFrame:
    """(source, source_size, target) from one row per source with its ``source_size``.

    Sources in code point order, null last, take the weights in turn and share
    ``share`` times the sum of all sizes.  No target exceeds ``most_epochs``
    times its source's size; what is above goes to the others by weight.  That
    settles at one level: a target is weight times level, or the source's
    limit if that is less.  Sources sorted by limit / weight reach their
    limits in that order, so running sums over one row per source find it.
    """
    if share > most_epochs:
        raise ValueError("share must not exceed most_epochs")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = Window.orderBy("__ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    place = (F.row_number().over(by_name) - 1) % len(weights) + 1
    d = (
        sizes.withColumn("__weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place))
        .withColumn("__limit", F.col("source_size") * F.lit(most_epochs))
        .withColumn("__ratio", F.col("__limit") / F.col("__weight"))
        .withColumn("__budget", F.sum("source_size").over(everything) * F.lit(share))
        .withColumn("__weights", F.sum("__weight").over(everything))
    )
    nothing = F.lit(0.0)
    level_before = (F.col("__budget") - F.coalesce(F.sum("__limit").over(before), nothing)) / (
        F.col("__weights") - F.coalesce(F.sum("__weight").over(before), nothing))
    d = d.withColumn("__full", F.col("__ratio") <= level_before)
    limits = F.sum(F.when(F.col("__full"), F.col("__limit")).otherwise(nothing)).over(everything)
    used = F.sum(F.when(F.col("__full"), F.col("__weight")).otherwise(nothing)).over(everything)
    level = F.try_divide(F.col("__budget") - limits, F.col("__weights") - used)
    target = F.when(F.col("__full"), F.col("__limit")).otherwise(
        F.least(F.col("__limit"), F.col("__weight") * level))
    return d.select("source", "source_size", target.alias("target"))


def take_budgets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5,
                 most_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """``sized`` rows (doc_id, source, size) with source_size, target and ``taken``.

    ``taken`` counts the words the mix takes of a document: whole epochs times
    its size, plus what the last epoch takes before its budget ends.  The
    takings of a source add up to its target rounded to a whole word.  The
    order depends on ids, sizes and ``seed`` only, so reruns agree.
    """
    require(sized, ["doc_id", "source", "size"])
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, share, most_epochs).withColumnRenamed("source", "__source")
    d = sized.withColumn("__key", F.xxhash64(F.lit(seed), "doc_id", "size"))
    d = running_total(d, "source", "__key", "size", "__upto", ties=("doc_id", "size"))
    d = d.join(targets, d["source"].eqNullSafe(targets["__source"]))
    budget = F.round("target").cast("long")
    epochs = F.coalesce(F.try_divide(budget - budget % F.greatest("source_size", F.lit(1)), F.col("source_size")),
                        F.lit(0)).cast("long")
    d = d.withColumn("__epochs", epochs).withColumn("__rest", budget - F.col("__epochs") * F.col("source_size"))
    last = F.greatest(F.lit(0), F.least("size", F.col("__rest") - (F.col("__upto") - F.col("size"))))
    return d.withColumn("taken", (F.col("__epochs") * F.col("size") + last).cast("long")).drop(
        "__key", "__upto", "__source", "__epochs", "__rest")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5,
                most_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, one row for each epoch that takes a document.

    The document on which a budget ends keeps its first words up to there;
    ``n_chars``, if there is such a column, follows the text.  Documents
    without words are never taken.  Null sources form one source, equal rows
    are taken alike, an empty table gives an empty one.
    """
    require(docs, ["doc_id", "source", "text"])
    unit = F.xxhash64("doc_id", "source", "text")
    sized = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), unit.alias("__unit"))
    took = take_budgets(sized, weights, share, most_epochs, seed).where("taken > 0").select(
        "__unit", F.col("size").alias("__size"), F.col("taken").alias("__taken"))
    # Equal rows share a unit: one of them joins the takings of all.
    first = Window.partitionBy("__unit").orderBy("__unit")
    d = docs.withColumn("__unit", unit).withColumn("__nth", F.row_number().over(first)).where("__nth = 1")
    d = d.join(took, "__unit")
    epochs = F.ceil(F.col("__taken") / F.col("__size")).cast("int")
    d = d.withColumn("__epoch", F.explode(F.sequence(F.lit(1), epochs)))
    words = F.least("__size", F.col("__taken") - (F.col("__epoch") - 1) * F.col("__size")).cast("int")
    d = d.withColumn("__take", words)
    leading = F.when(F.col("text").rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    parts = F.split("text", SPACE, F.col("__take") + 1 + leading)
    cut = F.rtrim(F.expr("left(text, char_length(text) - char_length(__tail))"))
    d = d.withColumn("__tail", F.when(F.col("__take") < F.col("__size"), F.element_at(parts, -1)))
    changed = {"text": F.when(F.col("__tail").isNull(), F.col("text")).otherwise(cut)}
    out = d.withColumns(changed)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("__tail").isNull(), F.col("n_chars")).otherwise(
            F.char_length("text").cast(docs.schema["n_chars"].dataType)))
    return out.select(*[F.col(f"`{c}`") for c in docs.columns])

