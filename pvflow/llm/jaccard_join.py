"""Groups of near-equal documents: a similarity join on sets of word runs.

Two documents link when their sets of five-word runs (tokens) have a Jaccard
similarity of at least the threshold; groups are what links connect.  The join
is exact.  It works on hashes of the tokens, in these steps:

1. Documents with equal sets become one node.
2. Linked nodes must share some of the tokens that come first in a common
   order.  Nodes that share too few with any other drop out; most do.
3. The rest order their tokens by the number of nodes that have them.  A
   prefix of that order is indexed: rare tokens one by one, frequent ones in
   pairs, for which the prefix is made longer, since linked nodes that share
   no rare token there must share two frequent ones of some class.
4. Nodes with a common index entry are compared in full: first each with one
   centre, then what that left in different groups, as far as both differ from
   a centre in the same tokens.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pvflow.llm.common import materialize, require
from pvflow.llm.components import components
from pvflow.llm.rolling import RangeHash, mix

RUN = 5
#: Share of a set's size that the first, coarse prefix is longer than needed, and that nodes must then share.
SLACK = 0.15
#: Tokens of more nodes than this are frequent: they are indexed in pairs.
FREQUENT = 50
#: Tokens that one task sorts at a time.
GROUP_TOKENS = 2_000_000
_STEP = 200_000


def token_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's runs of five words, A-Z in lower case.

    Fewer words are one run; no words give an empty set.  A run is hashed as
    the bytes of its words with single blanks, from sums over the whole text.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    run = min(RUN, len(words))
    found = []
    for at in range(0, len(words) - run + 1 if words else 0, _STEP):
        part = words[at:at + _STEP + run - 1]
        data = np.frombuffer(b" ".join(part), dtype=np.uint8)
        ends = np.cumsum(np.fromiter(map(len, part), np.int64, len(part)) + 1) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])
        found.append(RangeHash(data).ranges(starts[:len(part) - run + 1], ends[run - 1:]))
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.uint64)


def node_of(tokens: np.ndarray) -> int:
    """The node of all documents with this set."""
    return int.from_bytes(hashlib.blake2b(tokens.tobytes(), digest_size=8).digest(), "big", signed=True)


def _needed(n: int, threshold: float) -> int:
    """Tokens that a set of n shares with any set it links to."""
    return max(1, math.ceil(threshold * n - 1e-9))


def _packed(nodes: list[int], sets: list[np.ndarray], buckets: int) -> pa.RecordBatch:
    """Tokens and their nodes, one row per bucket of the token's hash."""
    sizes = [len(s) for s in sets]
    tokens = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    owner = np.repeat(np.array(nodes, dtype=np.int64), sizes)
    bucket = (tokens % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    tokens, owner, bucket = tokens[order], owner[order], bucket[order]
    ends = [*cuts[1:], len(tokens)]
    return pa.RecordBatch.from_pydict({
        "bucket": pa.array(bucket[cuts], pa.int64()),
        "tokens": pa.array([tokens[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
        "nodes": pa.array([owner[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary())})


def _shared(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(node, token, number of nodes) for the tokens of a bucket that more than one node has."""
    tokens = np.frombuffer(b"".join(group["tokens"].to_pylist()), np.uint64)
    nodes = np.frombuffer(b"".join(group["nodes"].to_pylist()), np.int64)
    order = np.lexsort((nodes, tokens))
    tokens, nodes = tokens[order], nodes[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (nodes[1:] != nodes[:-1])  # copies bring the same node again
    tokens, nodes = tokens[new], nodes[new]
    starts = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]]))
    count = np.repeat(np.diff(starts, append=len(tokens)), np.diff(starts, append=len(tokens)))
    return nodes[count > 1], tokens[count > 1], count[count > 1]


def _buckets(tokens: int) -> int:
    return max(1, math.ceil(tokens / GROUP_TOKENS))


def with_nodes(docs: DataFrame) -> DataFrame:
    """(doc_id, n, node): the size of each document's set and its node."""
    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [token_set(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([node_of(s) for s in sets], pa.int64())],
                names=["doc_id", "n", "node"])

    ids = docs.select("doc_id", "text")
    schema = ids.select("doc_id", F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("node")).schema
    return ids.mapInArrow(nodes, schema)


def _possible(docs: DataFrame, members: DataFrame, threshold: float) -> DataFrame:
    """(doc_id): one document of each node that shares enough of its first tokens with other nodes."""
    def extra(n: int) -> int:
        return 1 + int(SLACK * n)

    total = members.agg(F.sum("n")).first()[0] or 0
    buckets = _buckets(int(total * (1 - threshold + SLACK)))

    def first_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for t in batch.column(0) if len(s := token_set(t.as_py()))]
            yield _packed([node_of(s) for s in sets],
                          [s[:len(s) - _needed(len(s), threshold) + extra(len(s))] for s in sets], buckets)

    def counts(group: pa.Table) -> pa.Table:
        nodes, _, _ = _shared(group)
        part = nodes % buckets
        parts = np.unique(part)
        return pa.table({"part": parts, "nodes": pa.array([nodes[part == p].tobytes() for p in parts], pa.binary())})

    def sums(group: pa.Table) -> pa.Table:
        nodes, n = np.unique(np.frombuffer(b"".join(group["nodes"].to_pylist()), np.int64), return_counts=True)
        return pa.table({"node": nodes, "shared": n.astype(np.int64)})

    packed = docs.select("text").mapInArrow(first_tokens, "bucket long, tokens binary, nodes binary")
    shared = packed.groupBy("bucket").applyInArrow(counts, "part long, nodes binary").groupBy("part").applyInArrow(
        sums, "node long, shared long")
    nodes = members.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.min("n").alias("n"))
    # The partner may be smaller and share only as much as its own prefix promises.
    least = F.floor(F.ceil(F.col("n") * threshold - 1e-9) * SLACK) + 1
    return materialize(nodes.join(shared, "node").where(F.col("shared") >= least).select("doc_id"), "possible")


def _index(sets: DataFrame, threshold: float) -> DataFrame:
    """(entry, node): index entries of each node, such that linked nodes have one in common."""
    buckets = _buckets(int(sets.agg(F.sum("n")).first()[0] or 0))

    def all_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _packed(batch.column(0).to_pylist(), [np.frombuffer(t.as_py(), np.uint64) for t in batch.column(1)], buckets)

    def per_node(group: pa.Table) -> pa.Table:
        nodes, tokens, count = _shared(group)
        order = np.argsort(nodes, kind="stable")
        nodes, tokens, count = nodes[order], tokens[order], count[order]
        cuts = np.flatnonzero(np.concatenate([[True], nodes[1:] != nodes[:-1]])) if len(nodes) else np.empty(0, int)
        ends = [*cuts[1:], len(nodes)]
        return pa.table({"node": pa.array(nodes[cuts], pa.int64()),
                         "tokens": pa.array([tokens[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
                         "counts": pa.array([count[a:b].astype(np.int64).tobytes() for a, b in zip(cuts, ends)], pa.binary())})

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, found = [], []
            for node, n, parts in zip(*(c.to_pylist() for c in batch.columns)):
                tokens = np.frombuffer(b"".join(p["tokens"] for p in parts), np.uint64)
                count = np.frombuffer(b"".join(p["counts"] for p in parts), np.int64)
                own = index_entries(n, tokens, count, threshold)
                nodes.append(np.full(len(own), node, np.int64))
                found.append(own)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found), pa.int64()),
                                                  pa.array(np.concatenate(nodes), pa.int64())], names=["entry", "node"])

    packed = sets.select("node", "tokens").mapInArrow(all_tokens, "bucket long, tokens binary, nodes binary")
    parts = packed.groupBy("bucket").applyInArrow(per_node, "node long, tokens binary, counts binary")
    parts = parts.groupBy("node").agg(F.collect_list(F.struct("tokens", "counts")).alias("parts"))
    return parts.join(sets.select("node", "n"), "node").select("node", "n", "parts").mapInArrow(
        entries, "entry long, node long")


def index_entries(n: int, tokens: np.ndarray, count: np.ndarray, threshold: float) -> np.ndarray:
    """Index entries of a set of ``n`` tokens, of which ``tokens`` occur in ``count`` nodes each, others only here.

    Tokens are taken by rising count until sharing no entry would leave too
    few for a link: a rare token counts one, frequent tokens of a class one
    less than there are, since sharing a single one gives no common pair.
    Frequent tokens fall into classes by hash, more of them for larger sets;
    a set uses the classes of each size that its partners can have.
    """
    needed = n - _needed(n, threshold) + 1 - (n - len(tokens))
    if needed <= 0:
        return np.empty(0, np.int64)
    order = np.lexsort((tokens, count))
    tokens, rare = tokens[order], int((count <= FREQUENT).sum())
    if needed <= rare:
        return mix(tokens[:needed]).view(np.int64)
    found = [mix(tokens[:rare])]
    for level in {_needed(n, threshold).bit_length(), n.bit_length()}:
        if level < 5:  # small sets: every token by itself
            found.append(mix(tokens[rare:needed]))
            continue
        classes: dict[int, list[int]] = {}
        left = needed - rare
        for token in tokens[rare:].tolist():
            own = classes.setdefault((token >> 20) % (1 << (level - 4)), [])
            left -= bool(own)
            own.append(token)
            if not left:
                break
        pairs = np.array([p for own in classes.values() for p in combinations(sorted(own), 2)], np.uint64).reshape(-1, 2)
        found.append(mix(mix(pairs[:, 0]) * np.uint64(3) + pairs[:, 1] + np.uint64(level)))
    return np.unique(np.concatenate(found)).view(np.int64)


def _linked(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, compared in full."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                both = np.concatenate([x, y])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                good.append(common >= threshold * (len(both) - common) - 1e-9)
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    def side(name: str) -> DataFrame:
        return sets.select(F.col("node").alias(name), F.col("tokens").alias(f"{name}_tokens"), F.col("n").alias(f"{name}_n"))

    d = pairs.join(side("a"), "a").join(side("b"), "b").where(
        F.least("a_n", "b_n") >= F.greatest("a_n", "b_n") * threshold - 1e-9)
    return d.select("a", "b", "a_tokens", "b_tokens").mapInArrow(compare, "a long, b long")


def _mixed_entries(index: DataFrame, labels: DataFrame) -> DataFrame:
    """(entry, node, label, main): entries whose nodes have different labels, with the commonest of these."""
    placed = index.join(labels, "node", "left").select("entry", "node", F.coalesce("label", "node").alias("label"))
    sizes = placed.groupBy("entry", "label").agg(F.count(F.lit(1)).alias("size"))
    largest = sizes.groupBy("entry").agg(F.max_by("label", F.struct("size", "label")).alias("main"),
                                         F.count(F.lit(1)).alias("groups")).where("groups > 1").select("entry", "main")
    return materialize(placed.join(largest, "entry"), "mixed-entries")


def _differences(mixed: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """How the nodes of mixed entries differ from a centre, a member of the entries' largest group.

    A difference is what only one of two sets has.  Linked sets of n and m
    tokens differ in at most r * (n + m) tokens, r = (1 - threshold) / (1 + threshold).
    So if x isn't linked with the centre, but with y, the differences of x and
    y from the centre have more than (d + r * (c - m)) / 2 tokens in common,
    where y has m tokens, d of them different, and the centre c: ``offers``.
    Nor can they have fewer than those of x exceed what x and its largest
    possible partner may differ in: ``asks``, null for nodes that need no partner.
    """
    ratio = (1 - threshold) / (1 + threshold)
    placed = mixed.groupBy("main", "node", "label").agg(F.count(F.lit(1)).alias("entries"))
    centres = placed.groupBy("main").agg(
        F.max_by("node", F.struct(F.col("label") == F.col("main"), "entries", "node")).alias("centre"),
        F.count(F.lit(1)).alias("nodes"))
    own = sets.select("node", "tokens")
    middle = sets.select(F.col("node").alias("centre"), F.col("tokens").alias("centre_tokens"))
    d = placed.join(centres, "main").where("node != centre").join(own, "node").join(middle, "centre").select(
        "main", "centre", "node", "label", "nodes", "tokens", "centre_tokens")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, differ, linked, tokens, offers, asks = [], [], [], [], [], []
            for main, label, nodes, x, c in zip(*(batch.column(i).to_pylist() for i in (0, 3, 4, 5, 6))):
                x, c = np.frombuffer(x, np.uint64), np.frombuffer(c, np.uint64)
                added, lacking = np.setdiff1d(x, c, assume_unique=True), np.setdiff1d(c, x, assume_unique=True)
                both = np.concatenate([added, lacking]).view(np.int64)
                sizes.append(len(x))
                differ.append(len(both))
                linked.append(len(x) - len(added) >= threshold * (len(c) + len(added)) - 1e-9)
                tokens.append(both if nodes > 2 else both[:0])
                offers.append(max(1, math.floor((len(both) + ratio * (len(c) - len(x))) / 2 - 1e-6) + 1))
                asks.append(None if label == main or linked[-1] else max(
                    1, math.ceil(len(both) - len(x) * (1 - threshold) / threshold - 1e-6)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(sizes, pa.int64()), pa.array(differ, pa.int64()), pa.array(linked, pa.bool_()),
                 pa.array(tokens, pa.list_(pa.int64())), pa.array(offers, pa.int64()), pa.array(asks, pa.int64())],
                names=["main", "centre", "node", "label", "n", "differ", "linked", "tokens", "offers", "asks"])

    return d.mapInArrow(compare, "main long, centre long, node long, label long, n long, differ long, linked boolean, "
                                 "tokens array<long>, offers long, asks long")


def _similar_differences(apart: DataFrame, threshold: float) -> DataFrame:
    """(a, b): nodes of different groups whose differences from a centre are alike enough for a link."""
    each = apart.withColumn("token", F.explode("tokens")).drop("tokens")
    owners = each.groupBy("main", "token").agg(F.count(F.lit(1)).alias("owners")).where("owners > 1")
    # Rare tokens come first; ``left`` counts a token and those after it, so tokens of one owner needn't be kept.
    order = Window.partitionBy("main", "node").orderBy(F.desc("owners"), F.desc("token"))
    each = materialize(each.join(owners, ["main", "token"]).withColumn("left", F.row_number().over(order)).where(
        "left >= least(offers, asks)"), "ordered-differences")

    def side(role: str, name: str) -> DataFrame:
        return each.where(F.col("left") >= F.col(role)).select("main", "token", *[
            F.col(c).alias(f"{name}_{c}") for c in ("node", "label", "n", "differ", "left")])

    ratio = (1 - threshold) / (1 + threshold)
    # The first common token is followed by the other common ones in both orders.
    common = F.ceil((F.col("x_differ") + F.col("y_differ") - ratio * (F.col("x_n") + F.col("y_n"))) / 2 - 1e-6)
    met = side("asks", "x").join(side("offers", "y"), ["main", "token"]).where(
        (F.col("x_label") != F.col("y_label")) & (F.least("x_left", "y_left") >= common))
    return met.select(F.least("x_node", "y_node").alias("a"), F.greatest("x_node", "y_node").alias("b")).distinct()


def group_documents(docs: DataFrame, threshold: float = 0.75) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable by links, the own one
    included.  Null and empty texts have size 0 and link with nothing, not
    even with each other.  Rows with a null id take part; their group has the
    smallest id that isn't null, if any.  An empty table gives an empty one.
    """
    require(docs, ["doc_id", "text"])
    if not 0.5 < threshold <= 1:
        raise ValueError("threshold must be above 0.5 and at most 1")
    members = materialize(with_nodes(docs), "nodes")
    possible = _possible(docs, members, threshold).select(F.col("doc_id").alias("__id"))

    def token_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for t in batch.column(0) if len(s := token_set(t.as_py()))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([node_of(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([s.tobytes() for s in sets], pa.binary())], names=["node", "n", "tokens"])

    texts = docs.select("doc_id", "text")
    sets = texts.join(possible, texts["doc_id"].eqNullSafe(possible["__id"]), "left_semi").select("text").mapInArrow(
        token_sets, "node long, n long, tokens binary")
    sets = materialize(sets.dropDuplicates(["node"]), "token-sets")
    index = materialize(_index(sets, threshold), "index")

    # Each node with the centre that most of its entries name.
    centres = index.groupBy("entry").agg(F.min("node").alias("a"), F.max("node").alias("last")).where("a < last")
    stars = index.join(centres, "entry").where("node > a").groupBy(F.col("node").alias("b"), "a").count()
    stars = stars.groupBy("b").agg(F.max_by("a", F.struct("count", "a")).alias("a"))
    links = materialize(_linked(stars.select("a", "b"), sets, threshold), "star-links")
    labels = components(links)

    # Where an entry's nodes are still in different groups, its outsiders try a member of the largest one:
    # the first centre may itself have been unlike most others.
    mixed = _mixed_entries(index, labels)
    centre = mixed.where("label = main").groupBy("entry").agg(F.max_by("node", F.xxhash64("node")).alias("other"))
    tries = mixed.where("label != main").join(centre, "entry").select(
        F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
    links = materialize(links.unionByName(_linked(tries, sets, threshold)), "more-links")
    labels = components(links)

    # The rest is told apart by how it differs from the centre of the entry's largest group.
    apart = materialize(_differences(_mixed_entries(index, labels), sets, threshold), "differences")
    to_centre = apart.where("linked and label != main").select(
        F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b"))
    links = links.unionByName(to_centre).unionByName(_linked(_similar_differences(apart, threshold), sets, threshold))
    groups = components(materialize(links, "all-links"))

    d = members.join(groups, "node", "left").withColumn("label", F.coalesce("label", "node"))
    least = d.where("n > 0").groupBy("label").agg(F.min("doc_id").alias("least"))
    return d.join(least, "label", "left").select("doc_id", F.col("n").alias("n_shingles"), F.when(
        F.col("n") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_per_group(docs: DataFrame, threshold: float = 0.75) -> DataFrame:
    """The documents with the smallest id of their group, all columns as they were; texts without words all stay.

    Of rows that repeat a kept id with the same text, one stays.
    """
    found = group_documents(docs, threshold)
    keep = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.col("doc_id").alias("__id")).distinct()
    kept = docs.join(keep, docs["doc_id"].eqNullSafe(keep["__id"]), "left_semi")
    same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    return kept.withColumn("__nth", F.row_number().over(same)).where("__nth = 1").drop("__nth")
