"""Placing documents into shards by jump consistent hashing.

The shard depends only on the key and the number of shards; no ring table is
kept.  Going from n to n + 1 shards moves about one row in n + 1, each of them
into the new shard.  Everything runs as column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvflow.llm.common import require, running_total, with_results


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards`` - 1 of a key of any type; a null key is a key like any other.

    A key jumps from shard b to shard floor((b + 1) / r), with r drawn evenly
    from (0, 1] by hashing the key with the number of the jump; the last shard
    below ``shards`` holds it.  Each jump goes up, so ``shards`` jumps are
    always enough.  For many shards the loop is shorter: a key needs about
    ln(shards) jumps, and one that needs far more fails loudly instead of
    getting a wrong shard.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    steps = min(shards, 64 + 8 * math.ceil(math.log(shards + 1)))
    n = F.lit(shards).cast("long")

    def jump(at: Column, step: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, step), 11) + 1) * F.lit(2.0 ** -53)
        to = F.floor(F.least((at["next"] + 1) / draw, F.lit(float(shards)))).cast("long")
        return F.when(at["next"] < n, F.struct(at["next"].alias("shard"), to.alias("next"))).otherwise(at)

    start = F.struct(F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    end = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, jump, lambda at: F.when(
        at["next"] >= n, at["shard"]).otherwise(F.raise_error(F.lit("jump hash did not end"))))
    return end.cast("int")


def assign_shards(df: DataFrame, key: str = "doc_id", shards: int = 40) -> DataFrame:
    """``df`` with ``shard``.  One projection: no shuffle, whatever the size or skew.

    Rows with equal keys, null ones included, share a shard.  An empty table
    stays empty; an input column named ``shard`` is replaced.
    """
    require(df, [key])
    return with_results(df, {"shard": jump_shard(F.col(key), shards)})


def number_slots(df: DataFrame, key: str = "doc_id", ties: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with ``slot``: 0, 1, 2, ... without gaps inside each ``shard``.

    The order is by hash of the key and ``ties``.  Equal rows get neighbouring
    slots in any order.  Pass narrow rows: they are shuffled by shard and
    range of the hash.
    """
    require(df, ["shard", key, *ties])
    d = df.drop("slot").withColumns({"__key": F.xxhash64(key, *ties), "__one": F.lit(1).cast("long")})
    numbered = running_total(d, "shard", "__key", "__one", "__upto", ties=(key, *ties))
    return numbered.withColumn("slot", F.col("__upto") - 1).drop("__key", "__one", "__upto")
