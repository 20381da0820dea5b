"""Exact search for the rows with the highest inner products, term at a time.

Vectors are sparse rows: lists of (term, weight) with integer weights.  A
block of rows is turned into postings, the rows and weights of each term.  A
query adds, term after term, its weight times the term's postings into a
dense array of scores, one for each row of the block, and a partial selection
picks the block's best.  The best of all blocks are merged per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pvflow.llm.common import require, table
from pvflow.llm.vectors import (as_longs, best_places, exact_type, is_finite, quantize, score_in_blocks,
                                top_rows)

FOUND = "query_id long, id long, score long"


def to_terms(vector: Column) -> Column:
    """A dense vector of longs as a sparse row: its places and their weights, without zeros."""
    pairs = F.transform(vector, lambda x, i: F.struct(i.alias("term"), x.alias("weight")))
    return F.filter(pairs, lambda p: p["weight"] != 0)


def _flat(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids in ascending order, where each row's entries start, and all terms and weights."""
    rows = rows.select(["id", "terms"]).sort_by("id").combine_chunks()
    lists = rows["terms"].combine_chunks()
    starts = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)])
    entries = lists.flatten()
    return (rows["id"].to_numpy(), starts, entries.field("term").to_numpy().astype(np.int64),
            entries.field("weight").to_numpy().astype(np.int64))


def _block_scorer(k: int):
    def score(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out: list[np.ndarray] = [np.empty((3, 0), np.int64)]
        if queries.num_rows and rows.num_rows:
            query_ids, q_starts, q_terms, q_weights = _flat(queries)
            ids, starts, terms, weights = _flat(rows)
            exact = exact_type(q_weights, weights, int(np.diff(q_starts).max()))
            q_weights = q_weights.astype(exact)
            order = np.argsort(terms, kind="stable")
            owner = np.repeat(np.arange(len(ids)), np.diff(starts))[order]
            terms, weights = terms[order], weights[order].astype(exact)
            first, last = np.searchsorted(terms, q_terms), np.searchsorted(terms, q_terms, side="right")
            for q, query_id in enumerate(query_ids):
                scores = np.zeros(len(ids), exact)
                for t in range(q_starts[q], q_starts[q + 1]):
                    at = slice(first[t], last[t])
                    scores[owner[at]] += q_weights[t] * weights[at]
                others = np.flatnonzero(ids != query_id)
                best = others[best_places(scores[others], k)]
                out.append(np.stack([np.full(len(best), query_id), ids[best], as_longs(scores[best])]))
        return pa.table(dict(zip(("query_id", "id", "score"), np.concatenate(out, axis=1))))

    return score


def top_k(queries: DataFrame, rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest inner product with each query (all, if there are fewer).

    Both tables hold ``id`` (long) and ``terms`` (an array of structs of
    ``term`` and ``weight``, each term at most once in a row); other columns
    are ignored.  Returns query_id, rank (from 1), id, score.  A row with the
    query's own id is no result of it.  Equal scores go to the smaller id.
    Rows with a null id or null terms take no part; a row without terms scores
    0.  Of rows that share an id, each counts.  Empty tables give an empty
    result.  Scores are exact; those beyond the range of a long are given as
    its limits.
    """
    require(queries, ("id", "terms"))
    require(rows, ("id", "terms"))
    own = [df.select("id", "terms").where("id is not null and terms is not null") for df in (queries, rows)]
    found = score_in_blocks(*own, "id", _block_scorer(k), FOUND)
    return top_rows(found, ["query_id"], "score", "id", k).select("query_id", "rank", "id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product with every hundredth vector."""
    rows = table(spark, data_dir, "embeddings").where(is_finite(F.col("embedding"))).select(
        F.col("vec_id").alias("id"), to_terms(quantize(F.col("embedding"), 1024)).alias("terms"))
    return top_k(rows.where("id % 100 = 0"), rows).select("query_id", "rank", F.col("id").alias("vec_id"), "score")


# Every query against every row, in DuckDB.
NEAREST_VECTORS_SQL = """
WITH v AS (
  SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS q FROM embeddings
  WHERE embedding IS NOT NULL AND len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scored AS (
  SELECT a.vec_id AS query_id, b.vec_id,
         coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(a.q, b.q)]), 0)::BIGINT AS score
  FROM v a JOIN v b ON a.vec_id <> b.vec_id WHERE a.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER w::INT AS rank, vec_id, score FROM scored
WINDOW w AS (PARTITION BY query_id ORDER BY score DESC, vec_id) QUALIFY row_number() OVER w <= 10
"""
