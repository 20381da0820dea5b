"""Removing long byte strings that occur earlier in the corpus.

Every byte covered by a string of ``length`` bytes that also starts earlier is
removed; what counts as earlier is the order of document ids, then of places.

Each string of that length has an anchor: the leftmost smallest hash among its
short substrings, which depends on the string alone.  Neighbouring strings
mostly share an anchor, so a text falls into runs of starts with one anchor.
Equal strings have equal anchor hashes, and runs that meet by anchor hash are
settled in two steps: runs with equal bytes all repeat the first of them; the
first ones, where they differ, are compared string by string: in memory, or as
rows of a table if an anchor has too many runs for one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvflow.llm.common import materialize, require
from pvflow.llm.rolling import RangeHash, mix

GRAM = 24
#: Bytes of text hashed at a time.
SLICE = 2 << 20
#: Runs that one task sorts at a time, and bytes of text for each of them.
GROUP_RUNS = 1_000_000
#: Runs of one anchor that are still compared in memory; each holds up to about 80 strings.
COMMON_RUNS = 10_000
_PLACE = np.uint64((1 << 24) - 1)


def _least(h: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        h = np.minimum(h[:-size], h[size:])
        size *= 2
    return np.minimum(h[:len(h) - (width - size)], h[width - size:]) if width > size else h


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, first, last, anchor, content) of the runs of starts that share an anchor.

    ``data`` holds the texts one after the other, cut at ``offsets``.  Strings
    never reach into the next text.  ``content`` hashes all bytes of a run's
    strings together with where the anchor lies in them.
    """
    for lo in range(0, len(data) - length + 1, SLICE):
        starts = min(SLICE, len(data) - length + 1 - lo)
        hashes = RangeHash(data[lo:lo + starts + length - 1])
        grams = hashes.every(GRAM)
        packed = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
        anchor = (_least(packed, length - GRAM + 1) & _PLACE).astype(np.int64)
        # Starts whose string would cross the end of a text: the last length - 1 of each.
        change = np.zeros(starts + 1, np.int64)
        ends = offsets[1:] - lo
        first_bad = np.maximum(offsets[:-1] - lo, ends - length + 1)
        np.add.at(change, np.clip(first_bad, 0, starts), 1)
        np.add.at(change, np.clip(ends, 0, starts), -1)
        good = np.cumsum(change[:-1]) == 0
        same = np.zeros(starts + 1, bool)  # same[i]: start i goes on with the run of i - 1
        same[1:-1] = good[1:] & good[:-1] & (anchor[1:] == anchor[:-1])
        first, last = np.flatnonzero(good & ~same[:-1]), np.flatnonzero(good & ~same[1:])
        at = anchor[first]
        shape = ((at - first) * length + (last - first)).astype(np.uint64)
        content = mix(hashes.ranges(first, last + length) + shape)
        text = np.searchsorted(offsets, first + lo, side="right") - 1
        yield text, first + lo - offsets[text], last + lo - offsets[text], grams[at], content


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column without nulls, one value after the other, and where each begins."""
    kind = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _settle(group: pa.Table) -> pa.Table:
    """Runs that repeat an earlier run with the same bytes, and first runs that need a closer look (with ``anchor``)."""
    def column(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(group[name].to_pylist()), kind)

    anchor, content = column("anchors", np.uint64), column("contents", np.uint64)
    doc, first, last = column("docs", np.int64), column("firsts", np.int32), column("lasts", np.int32)
    order = np.lexsort((first, doc, content, anchor))
    anchor, content, doc, first, last = (x[order] for x in (anchor, content, doc, first, last))
    new_anchor = np.ones(len(anchor), bool)
    new_anchor[1:] = anchor[1:] != anchor[:-1]
    new = new_anchor.copy()
    new[1:] |= content[1:] != content[:-1]
    again = np.zeros(len(anchor), bool)  # rows that repeat a document id bring the same place again
    again[1:] = ~new[1:] & (doc[1:] == doc[:-1]) & (first[1:] == first[:-1])
    kinds = np.add.reduceat(new.astype(np.int64), np.flatnonzero(new_anchor)) if len(anchor) else np.empty(0, np.int64)
    open_ = new & (kinds[np.cumsum(new_anchor) - 1] > 1)
    # A place that comes twice is no earlier place: only what follows another place repeats it.
    start = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0)) if len(new) else np.empty(0, int)
    repeat = ~new & ~again & ~((doc == doc[start]) & (first == first[start]))
    keep = open_ | repeat
    return pa.table({"doc": doc[keep], "first": first[keep].astype(np.int64), "last": last[keep].astype(np.int64),
                     "anchor": pa.array(anchor.view(np.int64)[keep], pa.int64(), mask=~open_[keep])})


def _compare(length: int):
    def compare(group: pa.Table) -> pa.Table:
        """Starts in these runs whose string also starts earlier."""
        group = group.combine_chunks()
        parts = group["bytes"].to_pylist()
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        hashes = RangeHash(np.frombuffer(b"".join(parts), np.uint8))
        counts = sizes - length + 1
        run = np.repeat(np.arange(len(parts)), counts)
        inside = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = np.repeat(np.cumsum(sizes) - sizes, counts) + inside
        string = hashes.ranges(at, at + length)
        doc = group["doc"].to_numpy()[run]
        start = group["first"].to_numpy()[run] + inside
        order = np.lexsort((start, doc, string))
        s, d, f = string[order], doc[order], start[order]
        seen = np.zeros(len(run), bool)
        lead = np.concatenate([[True], s[1:] != s[:-1]])
        head = np.maximum.accumulate(np.where(lead, np.arange(len(lead)), 0))
        seen[order] = ~lead & ~((d == d[head]) & (f == f[head]))
        # Neighbouring starts of a run become one row.
        joined = np.zeros(len(run) + 1, bool)
        joined[1:-1] = seen[1:] & seen[:-1] & (run[1:] == run[:-1])
        a, b = np.flatnonzero(seen & ~joined[:-1]), np.flatnonzero(seen & ~joined[1:])
        return pa.table({"doc": doc[a], "first": start[a], "last": start[b]})
    return compare


def _strings(docs: list[int], firsts: list[int], parts: list[bytes], length: int) -> pa.RecordBatch:
    """The strings of these runs: hash, document, start, and whether the document has the same one further up."""
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    hashes = RangeHash(np.frombuffer(b"".join(parts), np.uint8))
    counts = sizes - length + 1
    inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at = np.repeat(np.cumsum(sizes) - sizes, counts) + inside
    string = hashes.ranges(at, at + length)
    doc = np.repeat(np.array(docs, np.int64), counts)
    start = np.repeat(np.array(firsts, np.int64), counts) + inside
    order = np.lexsort((start, string, doc))
    string, doc, start = string[order], doc[order], start[order]
    lead = np.ones(len(string), bool)
    lead[1:] = (string[1:] != string[:-1]) | (doc[1:] != doc[:-1])
    head = np.maximum.accumulate(np.where(lead, np.arange(len(lead)), 0))
    return pa.RecordBatch.from_arrays([pa.array(string.view(np.int64)), pa.array(doc), pa.array(start), pa.array(start != start[head])],
                                      names=["string", "doc", "start", "again"])


def find_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """(doc, first, last): ranges of places where a string starts that also starts earlier.

    ``docs`` has a long ``doc`` and binary ``body``, both without nulls.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    total = docs.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    buckets = max(1, math.ceil(total / ((length - GRAM) / 2) / GROUP_RUNS))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for text, first, last, anchor, content in anchored_runs(*_bytes_of(batch.column(1)), length):
                bucket = (anchor % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
                ends = [*cuts[1:], len(order)]

                def cut(values: np.ndarray) -> pa.Array:
                    values = values[order]
                    return pa.array([values[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary())

                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array(bucket[order][cuts], pa.int64()), "anchors": cut(anchor), "contents": cut(content),
                    "docs": cut(ids[text]), "firsts": cut(first.astype(np.int32)), "lasts": cut(last.astype(np.int32))})

    packed = docs.select("doc", "body").mapInArrow(
        runs, "bucket long, anchors binary, contents binary, docs binary, firsts binary, lasts binary")
    settled = materialize(packed.groupBy("bucket").applyInArrow(
        _settle, "doc long, first long, last long, anchor long"), "runs")
    open_ = settled.where("anchor is not null")
    # A passage shared by many documents gives each of them a run of its own with the same anchor.
    common = materialize(open_.groupBy("anchor").agg(F.count(F.lit(1)).alias("runs")).where(
        F.col("runs") > COMMON_RUNS).select("anchor"), "common-anchors")
    rare = open_.join(common, "anchor", "left_anti")
    buckets = max(1, math.ceil(rare.count() * length / 2 / GROUP_RUNS))

    def cut_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(r["anchor"] % buckets, doc, r["first"], body[r["first"]:r["last"] + length])
                    for doc, body, own in zip(*(c.to_pylist() for c in batch.columns)) for r in own]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                names=["bucket", "doc", "first", "bytes"])

    def open_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, firsts, parts, size = [], [], [], 0
            for doc, body, own in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                body = body.as_py()
                for r in own:
                    docs.append(doc)
                    firsts.append(r["first"])
                    parts.append(body[r["first"]:r["last"] + length])
                    size += len(parts[-1])
                if size >= SLICE:
                    yield _strings(docs, firsts, parts, length)
                    docs, firsts, parts, size = [], [], [], 0
            if parts:
                yield _strings(docs, firsts, parts, length)

    def with_bodies(runs: DataFrame, name: str) -> DataFrame:
        wanted = materialize(runs.groupBy("doc").agg(F.collect_set(F.struct("first", "last", "anchor")).alias("runs")), name)
        return docs.join(wanted, "doc").select("doc", "body", "runs")

    found = with_bodies(rare, "rare-runs").mapInArrow(cut_runs, "bucket long, doc long, first long, bytes binary").groupBy(
        "bucket").applyInArrow(_compare(length), "doc long, first long, last long")
    found = settled.where("anchor is null").select("doc", "first", "last").unionByName(found)
    if common.isEmpty():
        return found
    strings = materialize(with_bodies(open_.join(common, "anchor", "left_semi"), "common-runs").mapInArrow(
        open_strings, "string long, doc long, start long, again boolean"), "common-strings")
    earliest = strings.groupBy("string").agg(F.min("doc").alias("earliest"), F.max("doc").alias("latest")).where(
        "earliest < latest").drop("latest")
    later = strings.where("not again").join(earliest, "string").where("doc > earliest")
    return found.unionByName(later.select("doc", "start").unionByName(strings.where("again").select("doc", "start")).select(
        "doc", F.col("start").alias("first"), F.col("start").alias("last")))


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``docs`` (doc_id, text).

    ``kept`` holds the remaining bytes; a cut may split a character.  Null
    texts are empty, null ids come first.  Rows that repeat an id count as one
    document and get the same cuts, so they should repeat its text.
    """
    require(docs, ["doc_id", "text"])
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-2 ** 63)).alias("doc"), "doc_id",
                       F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("body"))
    spans = find_repeats(rows.select("doc", "body"), length)
    spans = materialize(spans.groupBy(F.col("doc").alias("at")).agg(
        F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts")), "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for body, firsts, lasts in zip(*(c for c in batch.columns[1:])):
                data = np.frombuffer(body.as_py(), np.uint8)
                if firsts.as_py() is None:
                    out.append((len(data), 0, 0, body.as_py()))
                    continue
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, np.minimum(firsts.values.to_numpy(), len(data)), 1)
                np.add.at(change, np.minimum(lasts.values.to_numpy() + length, len(data)), -1)
                gone = np.cumsum(change[:-1]) > 0
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                out.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            columns = [pa.array([r[i] for r in out], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = rows.join(spans, rows["doc"] == spans["at"], "left").select("doc_id", "body", "firsts", "lasts")
    schema = joined.select("doc_id", *[F.lit(0).cast("long").alias(c) for c in ("n_bytes", "n_removed", "n_spans")],
                           F.col("body").alias("kept")).schema
    return joined.mapInArrow(cut, schema)
