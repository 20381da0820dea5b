"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Each vector is rotated at random and stored as a few one-bit codes: the signs
of the rotated vector, then the signs of what the codes before leave over.
With every code goes its alignment, the vector's projection on it, and at the
end the length of the rest.  An anchor's inner product with a row is estimated
from bit counts alone.  By the Cauchy-Schwarz inequality the true value lies
within the anchor's length times the length of the row's rest, plus a like
term for the anchor's own rounding, so the interval is certain, not likely.
Only rows whose interval can reach the wanted range are scored, with integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvflow.llm.common import materialize, require
from pvflow.llm.vectors import (as_longs, best_places, exact_type, is_finite, quantize, score_in_blocks,
                                top_rows)

CODES = 4  # one-bit codes of a row
PLANES = 8  # bits of each component of an anchor
CODED = "id long, label long, vector array<long>, codes binary, alignments array<double>, rest double"


def rotation(dims: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    return np.linalg.qr(np.random.default_rng(dims).standard_normal((dims, dims)))[0]


def _matrix(vectors: pa.ChunkedArray, dims: int) -> np.ndarray:
    """Vectors as rows of a matrix; short ones are filled up with zeros."""
    lists = vectors.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lists), dims), np.int64)
    out[np.arange(dims) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def encode(dims: int):
    """A function that adds codes, alignments and the length of the rest to batches of rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(dims)
        for batch in batches:
            rest = _matrix(pa.chunked_array([batch["vector"]]), dims).astype(float) @ turn
            codes, alignments = [], []
            for _ in range(CODES):
                positive = rest >= 0
                signs = np.where(positive, 1.0, -1.0)
                alignment = (rest * signs).mean(axis=1)
                rest -= alignment[:, None] * signs
                codes.append(np.packbits(positive, axis=1))
                alignments.append(alignment)
            codes, alignments = np.concatenate(codes, axis=1), np.stack(alignments, axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["label"], batch["vector"], pa.array([c.tobytes() for c in codes], pa.binary()),
                 pa.array(list(alignments), pa.list_(pa.float64())), pa.array(np.linalg.norm(rest, axis=1))],
                names=["id", "label", "vector", "codes", "alignments", "rest"])

    return run


class Block:
    """Coded rows in ascending order of id, and certain bounds on their inner products with an anchor."""

    def __init__(self, rows: pa.Table, dims: int):
        rows = rows.sort_by("id").combine_chunks()
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        self.vectors = _matrix(rows["vector"], dims)
        self.dims, self.turn = dims, rotation(dims)
        packed = np.frombuffer(b"".join(rows["codes"].to_pylist()), np.uint8).reshape(len(rows), CODES, -1)
        width = -(-packed.shape[2] // 8) * 8  # whole words of 64 bits
        self.codes = np.zeros((CODES, len(rows), width), np.uint8)
        self.codes[:, :, : packed.shape[2]] = packed.transpose(1, 0, 2)
        self.codes = self.codes.view(np.uint64)
        self.alignments = np.stack(rows["alignments"].to_pylist(), axis=1)
        self.rest = rows["rest"].to_numpy()
        self.coded_length = np.abs(self.alignments).sum(axis=0) * np.sqrt(dims)

    def bounds(self, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every row, a value that its inner product with ``vector`` can't be below, and one it can't exceed."""
        turned = vector.astype(float) @ self.turn
        low, step = turned.min(), max(np.ptp(turned) / (2**PLANES - 1), 1e-300)
        levels = np.rint((turned - low) / step).astype(np.int64)
        error = np.linalg.norm(turned - (low + step * levels))
        estimate = np.zeros(len(self.ids))
        planes = np.zeros((PLANES + 1, self.codes.shape[2] * 8), np.uint8)
        bits = np.concatenate([[np.ones(self.dims, bool)], levels >> np.arange(PLANES)[:, None] & 1 == 1])
        packed = np.packbits(bits, axis=1)
        planes[:, : packed.shape[1]] = packed
        for code, alignment in zip(self.codes, self.alignments):
            ones, *counts = (np.bitwise_count(code & plane).sum(axis=1, dtype=np.int64) for plane in planes.view(np.uint64))
            above = sum(count << i for i, count in enumerate(counts))
            estimate += alignment * (step * (2 * above - levels.sum()) + low * (2 * ones - self.dims))
        length = np.linalg.norm(turned)
        reach = length * self.rest + error * self.coded_length
        reach += 1e-9 * (length * (self.rest + self.coded_length) + 1)  # rounding of floating-point numbers
        return estimate - reach, estimate + reach

    def scores(self, vector: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Exact integer inner products with the rows at these places."""
        own = self.vectors[places]
        exact = exact_type(vector, own, self.dims)
        return as_longs(own.astype(exact) @ vector.astype(exact))


def _reach_top(lower: np.ndarray, upper: np.ndarray, certain: np.ndarray, k: int) -> np.ndarray:
    """Which upper bounds reach the k-th highest lower bound of the certain members."""
    sure = lower[certain]
    return upper >= np.partition(sure, len(sure) - k)[len(sure) - k] if len(sure) > k else np.ones(len(upper), bool)


def _table(parts: list[np.ndarray], names: list[str]) -> pa.Table:
    return pa.table(dict(zip(names, np.concatenate([np.empty((len(names), 0), np.int64), *parts], axis=1))))


def _positive_scorer(dims: int, k: int):
    def score(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if anchors.num_rows and rows.num_rows:
            block = Block(rows, dims)
            for anchor, label, vector in zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(),
                                             _matrix(anchors["vector"], dims)):
                lower, upper = block.bounds(vector)
                same = (block.labels == label) & (block.ids != anchor)
                places = np.flatnonzero(same & _reach_top(lower, upper, same, k))
                scores = block.scores(vector, places)
                best = best_places(scores, k)
                out.append(np.stack([np.full(len(best), anchor), block.ids[places[best]], scores[best]]))
        return _table(out, ["anchor_id", "positive_id", "positive_score"])

    return score


def _negative_scorer(dims: int, k: int, percent: int):
    def score(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if anchors.num_rows and rows.num_rows:
            block = Block(rows, dims)
            for anchor, label, positives, vector in zip(
                    anchors["id"].to_pylist(), anchors["label"].to_pylist(), anchors["positives"].to_pylist(),
                    _matrix(anchors["vector"], dims)):
                lower, upper = block.bounds(vector)
                other = block.labels != label
                for positive in positives:
                    most = positive["positive_score"]
                    least = -(-percent * most // 100)  # rounded up: scores are whole
                    certain = other & (lower >= least) & (upper <= most)
                    places = np.flatnonzero(other & (upper >= least) & (lower <= most)
                                            & _reach_top(lower, upper, certain, k))
                    scores = block.scores(vector, places)
                    inside = (scores >= least) & (scores <= most)
                    places, scores = places[inside], scores[inside]
                    best = best_places(scores, k)
                    out.append(np.stack([np.full(len(best), anchor), np.full(len(best), positive["positive_id"]),
                                         np.full(len(best), most), block.ids[places[best]], scores[best]]))
        return _table(out, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return score


def mine(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80,
         scale: int = 256) -> DataFrame:
    """Hard negatives of each anchor and each of its positives.

    ``rows`` holds id (long), label (a whole number) and vector (an array of
    numbers); ``anchors`` holds the ids of the rows to serve as anchors.
    Components become ``floor(scale * x)``, and scores are exact inner products
    of these.  An anchor's positives are the ``positives`` other rows of its
    label with the highest scores.  For each, the ``negatives`` highest scores
    among rows of other labels count that are at most the positive's and at
    least ``percent`` per cent of it.  Equal scores go to the smaller id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score; a positive without such rows, or with a negative
    score, gives none.  Rows with a null id, label or vector, or with a null or
    non-finite component, take no part.  Short vectors count as if filled up
    with zeros.  Ids must be unique.  Other columns are ignored, and empty
    tables give an empty result.
    """
    require(rows, ("id", "label", "vector"))
    require(anchors, ("id",))
    kept = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("vector"))).select(
        F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
        quantize(F.col("vector"), scale).alias("vector"))
    dims = max(kept.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    coded = materialize(kept.mapInArrow(encode(dims), CODED), "coded-vectors")
    own = coded.select("id", "label", "vector").join(anchors.select("id").distinct(), "id")

    found = score_in_blocks(own, coded, "id", _positive_scorer(dims, positives),
                            "anchor_id long, positive_id long, positive_score long")
    best = top_rows(found, ["anchor_id"], "positive_score", "positive_id", positives).where("positive_score >= 0")
    wanted = best.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))  # a few per anchor
    found = score_in_blocks(materialize(own.join(wanted, "id"), "anchors"), coded, "id",
                            _negative_scorer(dims, negatives, percent),
                            "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return top_rows(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
