"""Integer vectors, and the pairing of queries with all rows in blocks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def is_finite(vector: Column) -> Column:
    """True for vectors that are not null and hold neither null nor NaN nor infinite components."""
    def odd(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    return vector.isNotNull() & ~F.coalesce(F.exists(vector, lambda x: odd(x.cast("double"))), F.lit(False))


def quantize(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component, computed in double precision, as longs."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * float(scale)).cast("long"))


def score_in_blocks(queries: DataFrame, rows: DataFrame, key: str, score: Callable[[pa.Table, pa.Table], pa.Table],
                    schema: str, block_rows: int = 1 << 16) -> DataFrame:
    """Run ``score(queries, rows)`` on every pair of a block of queries and a block of rows.

    Both tables are cut by a hash of ``key`` into blocks of about
    ``block_rows`` rows at most, and the rows into at least as many as there
    are shuffle partitions.  Each pair of blocks is one group, so a task holds
    two blocks however large the tables are, and a lost task repeats only its
    own pairs.
    """
    spark = queries.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_rows = max(-(-rows.count() // block_rows), tasks)
    n_queries = -(-queries.count() // block_rows) or 1

    def blocks(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        df = df.toDF(*df.columns)  # columns of its own, as both tables may come from one
        return df.withColumn(own, F.pmod(F.xxhash64(key), F.lit(count)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    pairs = ["__query_block", "__row_block"]
    left = blocks(queries, pairs[0], n_queries, pairs[1], n_rows).groupBy(*pairs)
    right = blocks(rows, pairs[1], n_rows, pairs[0], n_queries).groupBy(*pairs)
    return left.cogroup(right).applyInArrow(score, schema)


def top_rows(found: DataFrame, group: list[str], score: str, tie: str, k: int) -> DataFrame:
    """The k rows of each group with the highest score, ties to the smaller ``tie``, with their ``rank`` from 1."""
    order = Window.partitionBy(*group).orderBy(F.desc(score), F.asc(tie))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def best_places(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores; of equal scores, the first places count."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])


def exact_type(a: np.ndarray, b: np.ndarray, length: int) -> type:
    """A number type in which no inner product of ``length`` terms of ``a`` and ``b`` overflows."""
    def largest(x: np.ndarray) -> int:
        return max(abs(int(x.max())), abs(int(x.min()))) if len(x) else 0

    return np.int64 if largest(a.ravel()) * largest(b.ravel()) * length < 2**63 else object


def as_longs(scores: np.ndarray) -> np.ndarray:
    """Exact scores as longs; those beyond the range of a long become its limits."""
    if scores.dtype == object:
        scores = np.clip(scores, -(2**63), 2**63 - 1)
    return scores.astype(np.int64)
