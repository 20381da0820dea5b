"""Removing lines that an earlier line nearly equals.

Two lines are near if at most ``edits`` insertions, deletions and replacements
of characters turn one into the other.  A line is cut into ``edits`` + 1 segments;
a near line then holds one of them unchanged, at most ``edits`` places off.
So every line is indexed by its segments and looks up the substrings, at the
places and lengths that fit, of lines as long or a little shorter.  What meets
in the index is checked with a banded bit-parallel edit distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvflow.llm.common import materialize, require
from pvflow.llm.phrases import Marks
from pvflow.llm.rolling import RangeHash, mix

#: Index entries that one task sorts at a time.
GROUP_ENTRIES = 2_000_000

#: Counters that tell common differences of lines from rare ones.  If many share one, more lines are compared.
COUNTERS = 1 << 20


def within_edits(a: str, b: str, edits: int) -> bool:
    """Whether at most ``edits`` edits turn a into b.

    Bit k of each word stands for row column - edits + k of the table of
    distances, so only a band around the diagonal is kept.  The distance is
    followed along the diagonal that ends in the last cell.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > edits:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    a, b = a[same:], b[same:]
    same = next((i for i, (x, y) in enumerate(zip(reversed(a), reversed(b))) if x != y), len(b))
    a, b = a[:len(a) - same], b[:len(b) - same]
    if not b or len(a) <= edits:
        return len(a) <= edits
    places: dict[str, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << (i + edits)
    band = (1 << (2 * edits + 2)) - 1
    falls = (1 << edits) - 1
    rises = band ^ falls
    distance = len(a) - len(b)
    last = 1 << (edits + distance)
    for column, y in enumerate(b):
        match = (places.get(y, 0) >> column) & band
        level = ((((match & rises) + rises) ^ rises) | match | falls) & band
        if not level & last:
            distance += 1
            if distance > edits:
                return False
        right_up = falls | (band & ~(level | rises))
        right_down = level & rises
        rises = right_down | (band & ~((level >> 1) | right_up))
        falls = (level >> 1) & right_up
    return True


def _segments(size: np.ndarray, edits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """(first, length) of each segment of lines of these sizes; the last ones are longer by one if need be."""
    parts = edits + 1
    short, longer = size // parts, size % parts
    cuts, at = [], np.zeros_like(size)
    for i in range(parts):
        length = short + (i >= parts - longer)
        cuts.append((at, length))
        at = at + length
    return cuts


def index_entries(data: np.ndarray, first: np.ndarray, size: np.ndarray, edits: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """(key, line, lookup): entries of the lines at ``first`` with ``size`` characters, and what they look up."""
    hashes = RangeHash(data)
    lines = np.arange(len(first))

    def key(at: np.ndarray, length: np.ndarray, segment: int, whole: np.ndarray) -> np.ndarray:
        return mix(hashes.ranges(at, at + length) + (whole * (edits + 1) + segment).astype(np.uint64))

    for i, (at, length) in enumerate(_segments(size, edits)):
        yield key(first + at, length, i, size), lines, False
    for less in range(edits + 1):
        whole = size - less
        for i, (at, length) in enumerate(_segments(whole, edits)):
            # Edits before the segment move it; those must leave enough for the rest of the line.
            for shift in range(-edits, edits + 1):
                if abs(shift) + abs(less - shift) > edits or abs(shift) > i or abs(less - shift) > edits - i:
                    continue
                if less == shift == 0:  # The line's own entry, which is there already.
                    continue
                fits = (at + shift >= 0) & (at + shift + length <= size) & (length > 0)
                yield key((first + at + shift)[fits], length[fits], i, whole[fits]), lines[fits], True


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _grams(line: str) -> np.ndarray:
    """Hashes of the runs of three characters in a line, repeated ones numbered, in ascending order."""
    data = code_points(line).astype(np.uint64)
    hashes = mix(mix(mix(data[:-2]) + data[1:-1]) + data[2:]) >> np.uint64(24)
    grams = np.sort(hashes.astype(np.int64))
    return np.sort(grams | (np.arange(len(grams)) - np.searchsorted(grams, grams)) << 40)


def _flat(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """(rows, number of tokens in each, all tokens, their counters), a thousand rows at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            tokens = part.column("tokens")
            size = np.diff(tokens.offsets.to_numpy()).astype(np.int64)
            token = tokens.flatten().to_numpy()
            head = mix(part.column("head").to_numpy().view(np.uint64))
            place = mix(np.repeat(head, size) + token.view(np.uint64)) % np.uint64(COUNTERS)
            yield part, size, token, place.astype(np.int64)


def _alike(apart: DataFrame, edits: int) -> DataFrame:
    """(line, near): lines that aren't settled, with earlier ones that differ from the same head in a similar way.

    ``apart`` has head, line, doc, no, settled, text and head_text.  An edit
    changes three runs of a line into three others.  So the differences
    of two near lines from a third one are equal but for ``room`` runs.  Each
    line is found by its rarest differences, as many as must hold a common
    one.  Lines with so few that they need none in common meet by their number.
    """
    room = 2 * 3 * edits

    def differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, head in zip(batch.column(5).to_pylist(), batch.column(6).to_pylist()):
                own, other = _grams(text), _grams(head)
                found.append(np.concatenate([np.setdiff1d(own, other, True) * 2, np.setdiff1d(other, own, True) * 2 + 1]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(found, pa.list_(pa.int64()))],
                                             names=["head", "line", "doc", "no", "settled", "tokens"])

    d = apart.select("head", "line", "doc", "no", "settled", "text", "head_text").mapInArrow(
        differences, "head long, line long, doc long, no long, settled boolean, tokens array<long>")
    d = materialize(d.select("head", "line", F.struct("doc", "no", "line").alias("place"), "settled", "tokens",
                             F.size("tokens").alias("differ")), "line-differences")

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, place in _flat(batches):
            place, n = np.unique(place, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(n)], names=["counter", "n"])

    counted = d.select("head", "tokens").mapInArrow(tally, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    owners = np.zeros(COUNTERS, np.int64)
    owners[counted["counter"]] = counted["n"]
    owners = d.sparkSession.sparkContext.broadcast(owners)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rare ones come first; ``left`` counts a difference and those after it.  Those of one owner needn't be kept."""
        for part, size, token, place in _flat(batches):
            n, row = owners.value[place], np.repeat(np.arange(len(size)), size)
            order = np.lexsort((token, n, row))
            rank = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
            keep = (rank <= room) & (n[order] > 1)
            own = part.select(["head", "place", "settled", "differ"]).take(pa.array(row[keep]))
            yield pa.RecordBatch.from_arrays(
                [*own.columns, pa.array(token[order][keep]), pa.array((np.repeat(size, size) - rank)[keep])],
                names=["head", "place", "settled", "differ", "token", "left"])

    each = materialize(d.select("head", "tokens", "place", "settled", "differ").mapInArrow(
        rarest, "head long, place struct<doc:long,no:long,line:long>, settled boolean, differ int, token long, left long"),
        "rare-differences")

    def side(rows: DataFrame, name: str, *keys: str) -> DataFrame:
        return rows.select("head", *keys, *[F.col(c).alias(f"{name}_{c}") for c in rows.columns if c in ("place", "differ", "left")])

    alike = side(each.where("not settled"), "x", "token").join(side(each, "y", "token"), ["head", "token"]).where(
        (F.col("x_place") > F.col("y_place"))
        & (2 * F.least("x_left", "y_left") >= F.col("x_differ") + F.col("y_differ") - room))
    few = d.where(F.col("differ") <= room)
    asks = side(few.where("not settled").withColumn("others", F.explode(F.sequence(F.lit(0), room - F.col("differ")))), "x", "others")
    few = asks.join(side(few.withColumn("others", F.col("differ")), "y", "others"), ["head", "others"]).where("x_place > y_place")
    return alike.select("x_place", "y_place").unionByName(few.select("x_place", "y_place")).select(
        F.col("x_place.line").alias("line"), F.col("y_place.line").alias("near"))


def marked(rows: DataFrame, lines: DataFrame, bits: int = 1 << 27) -> DataFrame:
    """The rows whose ``line`` is among ``lines``, and a few others, found without shuffling ``rows``.

    A table of ``bits`` bits, a multiple of 32,768, marks the places of the lines' hashes.  If it
    is too small for them, more other rows stay.
    """
    marks = Marks(bits)
    marks.add(lines.select((F.shiftrightunsigned("line", 8) % bits).alias("place"), F.lit(1).alias("n")), 1)
    # Only the bits are broadcast: executors need no copy of this package to read them.
    table = rows.sparkSession.sparkContext.broadcast(marks.table)

    @F.pandas_udf("boolean")
    def has(line: pd.Series) -> pd.Series:
        place = (line.to_numpy().view(np.uint64) >> np.uint64(8)) % np.uint64(bits)
        return pd.Series(table.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1)

    return rows.where(has("line"))


def repeated_lines(docs: DataFrame, edits: int = 2, min_chars: int = 20) -> DataFrame:
    """(line, near): hashes of the distinct lines that an earlier line nearly equals, and one such line's hash.

    ``docs`` has a long ``doc`` and a string ``text`` without nulls.  Earlier
    means a smaller doc, or a line further up.  Lines below ``min_chars``
    characters are left out.
    """
    lines = docs.select("doc", F.posexplode(F.split("text", "\n")).alias("no", "text")).where(
        F.char_length("text") >= min_chars).withColumn("line", F.xxhash64("text"))
    buckets = max(1, math.ceil(lines.count() * 4 * (edits + 1) / GROUP_ENTRIES))

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Copies of a line have the same entries; one of them will do.
            line, one = np.unique(batch.column(0).to_numpy(), return_index=True)
            texts = batch.column(1).take(pa.array(one)).to_pylist()
            size = np.fromiter(map(len, texts), np.int64, len(texts))
            found = list(index_entries(code_points("".join(texts)), np.cumsum(size) - size, size, edits))
            # The last bit of a key tells what is looked up from what is indexed.
            key = np.concatenate([f[0] >> np.uint64(1) << np.uint64(1) | np.uint64(f[2]) for f in found])
            at = np.concatenate([f[1] for f in found])
            bucket = ((key >> np.uint64(1)) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
            ends = [*cuts[1:], len(order)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[order][cuts], pa.int64()),
                 *[pa.array([c[order[a:b]].tobytes() for a, b in zip(cuts, ends)], pa.binary()) for c in (key, line[at])]],
                names=["bucket", "keys", "lines"])

    def meetings(group: pa.Table) -> pa.Table:
        """For each key that different lines share, and one of them is indexed by: the lines."""
        key, line = (np.frombuffer(b"".join(group[c].to_pylist()), t) for c, t in (("keys", np.uint64), ("lines", np.int64)))
        order = np.lexsort((line, key))
        key, line = key[order], line[order]
        entry = key >> np.uint64(1)
        starts = np.flatnonzero(np.concatenate([[True], entry[1:] != entry[:-1]])) if len(key) else np.empty(0, int)
        keep = np.zeros(len(key), bool)
        if len(key):
            differ = np.maximum.reduceat(line, starts) != np.minimum.reduceat(line, starts)
            keep = np.repeat(differ & (key[starts] & np.uint64(1) == 0), np.diff(starts, append=len(key)))
        return pa.table({"entry": entry.view(np.int64)[keep], "line": line[keep]})

    packed = lines.select("line", "text").mapInArrow(entries, "bucket long, keys binary, lines binary")
    met = materialize(packed.groupBy("bucket").applyInArrow(meetings, "entry long, line long").distinct(), "line-index")
    # Few lines meet others, so only their texts are dealt out, each once and with its first place.
    texts = marked(lines, met.select("line").distinct()).groupBy("line").agg(F.min(F.struct("doc", "no", "text")).alias("first"))
    texts = materialize(texts.select("line", "first.*"), "line-texts")
    met = met.join(texts.select("line", "doc", F.col("no").cast("long").alias("no")), "line")

    def near(pairs: DataFrame) -> DataFrame:
        def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                good = [within_edits(x, y, edits) for x, y in zip(
                    batch.column(2).to_pylist(), batch.column(3).to_pylist())]
                yield batch.select(["line", "near"]).filter(pa.array(good, pa.bool_()))

        own = texts.select("line", "text")
        other = own.select(F.col("line").alias("near"), F.col("text").alias("near_text"))
        return pairs.join(own, "line").join(other, "near").select("line", "near", "text", "near_text").mapInArrow(
            check, "line long, near long")

    # First against the earliest line of each entry: that settles most lines of large groups.
    heads = met.groupBy("entry").agg(F.min(F.struct("doc", "no", "line")).alias("head"))
    placed = materialize(met.join(heads, "entry").select(F.col("head.line").alias("head"), "line", "doc", "no").where(
        "line != head").distinct(), "headed-lines")
    settled = materialize(near(placed.select("line", F.col("head").alias("near"))), "near-heads")
    # What is left meets the other lines of its entries by how both differ from that earliest line.
    known = placed.join(settled.select("line", F.lit(True).alias("settled")).distinct(), "line", "left").withColumn(
        "settled", F.coalesce("settled", F.lit(False)))
    unclear = known.groupBy("head").agg(F.count(F.lit(1)).alias("n"), F.bool_and("settled").alias("all")).where("n > 1 and not all")
    apart = known.join(unclear, "head", "left_semi").join(texts.select("line", "text"), "line").join(
        texts.select(F.col("line").alias("head"), F.col("text").alias("head_text")), "head")
    found = settled.unionByName(near(_alike(apart, edits).select("line", "near").distinct()))
    return found.groupBy("line").agg(F.min("near").alias("near"))


def dedup_lines(docs: DataFrame, edits: int = 2, min_chars: int = 20) -> DataFrame:
    """(doc_id, n_lines, n_repeated, n_near, kept) for every row of ``docs`` (doc_id, text).

    ``kept`` is the text without lines that equal an earlier line
    (``n_repeated``) or, from ``min_chars`` characters on, are near one
    (``n_near``).  Blank lines stay.  Null texts are empty, null ids come first; rows that repeat an id
    and text are one document and get the same result.
    """
    require(docs, ["doc_id", "text"])
    rows = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-2 ** 63)).alias("doc"),
                       F.coalesce("text", F.lit("")).alias("text"))
    near = materialize(repeated_lines(rows.select("doc", "text"), edits, min_chars), "near-lines").select("line", F.lit(True).alias("near"))
    lines = rows.select("doc", F.xxhash64("text").alias("of"), F.posexplode(F.split("text", "\n")).alias("no", "text")).where(
        F.col("text").rlike(r"\S")).select("doc", "of", "no", F.xxhash64("text").alias("line")).distinct()
    first = lines.groupBy("line").agg(F.min(F.struct("doc", "no")).alias("first"), F.count(F.lit(1)).alias("n"))
    marks = first.join(near, "line", "left").where((F.col("n") > 1) | F.col("near"))
    gone = lines.join(marks, "line").withColumn("again", F.struct("doc", "no") != F.col("first")).where(
        F.col("again") | F.col("near"))
    gone = materialize(gone.groupBy(F.col("doc").alias("d"), F.col("of").alias("o")).agg(
        F.collect_set("no").alias("gone"), F.count_if("again").alias("n_repeated"),
        F.count_if(~F.col("again")).alias("n_near")), "repeated-lines")
    d = rows.withColumn("of", F.xxhash64("text")).join(gone, (F.col("doc") == F.col("d")) & (F.col("of") == F.col("o")), "left")
    parts = F.split("text", "\n")
    kept = F.array_join(F.filter(parts, lambda line, i: ~F.array_contains("gone", i)), "\n")
    return d.select("doc_id", F.size(parts).cast("long").alias("n_lines"), F.coalesce("n_repeated", F.lit(0)).alias("n_repeated"),
                    F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept).alias("kept"))
