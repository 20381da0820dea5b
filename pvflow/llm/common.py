"""Small helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pvflow.session import checkpoint_root, table_path

#: ASCII white space, as a regular expression.
SPACE = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the input tables of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def shared_path(spark: SparkSession, name: str) -> str:
    """A new location in the folder that driver and executors share."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage, so lost executors cost no recomputation of what came
    before, and gives the planner the true size of the data for its joins.
    """
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def require(df: DataFrame, columns: Iterable[str]) -> None:
    """Fail early, naming the missing columns."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}; found {', '.join(df.columns)}")


def with_results(df: DataFrame, results: dict[str, Column]) -> DataFrame:
    """``df`` with the result columns last; they replace input columns of the same name."""
    taken = {name.lower() for name in results}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken],
                     *[value.alias(name) for name, value in results.items()])


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; all other letters stay as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def count_parts(text: Column, between: str) -> Column:
    """Number of non-empty parts between matches of a pattern that matches runs; 0 for null.

    Splitting is many times faster than counting matches of the parts.
    """
    def full(parts: Column) -> Column:
        empty_last = (F.size(parts) > 1) & (F.element_at(parts, -1) == "")
        return F.size(parts) - (F.element_at(parts, 1) == "").cast("int") - empty_last.cast("int")

    return F.coalesce(let(F.split(text, between), lambda p: F.when(p.isNotNull(), full(p))), F.lit(0)).cast("long")


def count_words(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return count_parts(text, SPACE)


def running_total(df: DataFrame, group: str, key: str, value: str, out: str,
                  ties: Iterable[str] = (), block_bits: int = 10) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same group up to and including this one.

    Rows run in the order of ``key``, a uniformly hashed long, then ``ties``.
    The top ``block_bits`` bits of the key cut each group into ranges of
    nearly equal size; a window runs inside each range, and the totals of the
    ranges, a table of at most 2**block_bits rows per group, carry the sums
    from one range to the next.  So a group that holds most rows is spread
    over many tasks.  Null groups form one group.
    """
    d = df.withColumn("__block", F.shiftright(F.col(key), 64 - block_bits))
    totals = d.groupBy(group, "__block").agg(F.sum(value).alias("__sum"))
    earlier = Window.partitionBy(group).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(F.col(group).alias("__g"), F.col("__block").alias("__b"),
                            F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__carry"))
    inside = Window.partitionBy(group, "__block").orderBy(key, *ties).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("__within", F.sum(value).over(inside))
    same = d[group].eqNullSafe(carried["__g"]) & (d["__block"] == carried["__b"])
    return d.join(carried, same).withColumn(out, F.col("__within") + F.col("__carry")).drop(
        "__block", "__within", "__carry", "__g", "__b")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once.

    An expression that a lambda refers to is computed again for every element
    it runs over; binding it as a lambda's own variable prevents that.
    """
    return F.element_at(F.transform(F.array(value), use), 1)
