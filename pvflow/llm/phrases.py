"""Phrases that occur more often than their parts suggest, per language.

Every task cuts its documents into shards of half a million words and indexes
each (``word_index``).  Phrases are counted by extending the index's intervals
word by word, and the counts of all shards are summed.

Most phrases are rare, but a phrase can only be frequent if its parts are.  So
lengths are counted one after the other: a table of bits marks where the
hashes of frequent phrases fall, and the next length extends only marked ones.
A table that is too small for the corpus marks some rare phrases as well.
They cost work but change no result, as the last pass counts the phrases
themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pvflow.llm.common import materialize, require, table
from pvflow.llm.vectors import top_rows
from pvflow.llm.word_index import BREAK, Phrases, WordIndex

SHARD_WORDS = 1 << 19
SLICE_BYTES = 1 << 22
OUT_ROWS = 1 << 18
BITMAP_BITS = 1 << 15  # of one bitmap of Spark's bitmap functions

#: What a byte is: 0 part of a word, 1 blank, 2 end of a piece.
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")] = 1
KINDS[list(b".,;:!?\n\x0b\x0c\r")] = 2


class Shard:
    """Words of documents in one language, in order."""

    def __init__(self) -> None:
        self.words: list[pa.Array] = []
        self.ends: list[np.ndarray] = []
        self.size = 0

    def add(self, texts: list[bytes]) -> int:
        """Add whole texts; A-Z become lower case.  Returns the number of words."""
        data = np.frombuffer(b"\n".join(texts).lower() + b"\n", np.uint8)
        kind = KINDS[data]
        inside = np.concatenate([[False], kind == 0, [False]])
        start, end = (np.flatnonzero(x) for x in (inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]))
        if len(start):
            offsets = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int64)
            self.words.append(pa.Array.from_buffers(pa.large_binary(), len(start), [
                None, pa.py_buffer(offsets), pa.py_buffer(data[kind == 0])]))
            self.ends.append(np.maximum.reduceat(kind, start) == 2)
            self.size += len(start)
        return len(start)

    def text(self) -> tuple[np.ndarray, pa.Array]:
        """Word ids with ``BREAK`` after each piece, and the words that the ids from 1 stand for."""
        coded = pa.concat_arrays(self.words).dictionary_encode()
        ends = np.concatenate(self.ends)
        text = np.full(len(ends) + ends.sum(), BREAK, np.int32)
        text[np.arange(len(ends)) + np.cumsum(ends) - ends] = coded.indices.to_numpy() + 1
        return text, coded.dictionary


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Shard]]:
    """(language, shard) for all documents of a task, a bounded number of words at a time."""
    open_shards: dict[str, Shard] = {}
    words = 0
    for batch in batches:
        step = max(1, batch.num_rows * SLICE_BYTES // max(batch.nbytes, 1))
        for at in range(0, batch.num_rows, step):
            part = pa.table(batch.slice(at, step))
            for lang in pc.unique(part["lang"]).to_pylist():
                texts = part.filter(pc.equal(part["lang"], lang))["text"].cast(pa.binary()).to_pylist()
                words += open_shards.setdefault(lang, Shard()).add(texts)
            if words >= SHARD_WORDS:
                yield from open_shards.items()
                open_shards, words = {}, 0
    yield from open_shards.items()


class Marks:
    """A table of bits over phrase hashes."""

    def __init__(self, bits: int):
        self.bits, self.table = bits, np.zeros(bits // 8, np.uint8)

    def add(self, counted: DataFrame, least: int) -> None:
        """Mark the places (``place``) whose counts (``n``) sum to ``least`` or more.

        Spark builds the bits; at most ``bits / 8`` bytes reach the driver.
        """
        frequent = counted.groupBy("place").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        for row in frequent.groupBy(F.floor(F.col("place") / BITMAP_BITS).alias("part")).agg(
                F.bitmap_construct_agg(F.col("place") % BITMAP_BITS).alias("bitmap")).toLocalIterator():
            at = row["part"] * BITMAP_BITS // 8
            self.table[at: at + BITMAP_BITS // 8] |= np.frombuffer(row["bitmap"], np.uint8)

    def place(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(8)) % np.uint64(self.bits)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        place = self.place(hashes)
        return self.table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1


def mix(value: np.ndarray) -> np.ndarray:
    return (value ^ value >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15)


def hash_words(words: pa.Array) -> np.ndarray:
    """A hash of every (not empty) word: its bytes, each times a random number for its place, summed and mixed."""
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset: words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2], np.uint8)[offsets[0]: offsets[-1]]
    place = np.arange(len(data)) - np.repeat(offsets[:-1] - offsets[0], np.diff(offsets))
    factors = np.random.default_rng(0).integers(1, 2**63, 1 << 10, np.uint64)
    return mix(np.add.reduceat(data * factors[place % len(factors)], offsets[:-1] - offsets[0]))


class Counter:
    """Counts the phrases of one shard, extending only marked ones."""

    def __init__(self, lang: str, shard: Shard, depth: int, marks: Marks, marked: int):
        text, self.words = shard.text()
        self.lang, self.marks, self.marked = lang, marks, marked
        self.hashes = np.concatenate([[np.uint64(0)], hash_words(self.words) ^ hash_words(pa.array([lang.encode()], pa.large_binary()))])
        if marked:  # Rare words end a piece, which keeps the index small.
            text[~np.concatenate([[True], marks.has(self.hashes[1:])])[text]] = BREAK
            text = text[np.concatenate([[True], (text[1:] != BREAK) | (text[:-1] != BREAK)])]
        self.index = WordIndex(text, len(self.hashes), depth)

    def hash(self, places: np.ndarray, length: int) -> np.ndarray:
        """A hash of the ``length`` words from each place on; that of one word is the word's."""
        value = self.hashes[self.index.text[places]]
        for step in range(1, length):
            value = mix(value) + self.hashes[self.index.text[places + step]]
        return value

    def levels(self) -> Iterator[Phrases]:
        """Phrases of each length up to the index's depth.

        A phrase is left out if it isn't marked or a part of it isn't, as far
        as these have up to ``marked`` words.
        """
        found = self.index.words()
        while True:
            length = found.length
            if length <= self.marked:
                found = found.pick(self.marks.has(self.hash(found.place, length)))
            yield found
            if length == self.index.depth:
                return
            before = (self.index.depth - length) % 2 == 1  # The last extension is by a word before.
            found = self.index.extend(found, before)
            if length <= self.marked:  # The other part of that length must be marked, too.
                found = found.pick(self.marks.has(self.hash(found.place + (0 if before else 1), length)))


def _hash_counter(length: int, marks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, shard in shards(batches):
            if shard.size:
                counter = Counter(lang, shard, length, marks.value, length - 1)
                *_, found = counter.levels()
                rows = pa.table({"place": marks.value.place(counter.hash(found.place, length)).astype(np.int64),
                                 "n": found.count.astype(np.int64)})
                yield from rows.to_batches(OUT_ROWS)

    return run


def _phrase_counter(longest: int, marks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, shard in shards(batches):
            if not shard.size:
                continue
            yield _named(lang, pa.array([b""], pa.large_binary()), 0, np.array([shard.size]))
            counter = Counter(lang, shard, longest, marks.value, longest - 1)
            for found in counter.levels():
                for at in range(0, len(found.place), OUT_ROWS):
                    own = found.place[at: at + OUT_ROWS]
                    words = [counter.words.take(pa.array(counter.index.text[own + i] - 1)) for i in range(found.length)]
                    phrases = pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.large_binary()))
                    yield _named(lang, phrases, found.length, found.count[at: at + OUT_ROWS])

    return run


def _named(lang: str, phrases: pa.Array, length: int, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(phrases)), phrases.cast(pa.large_string()).cast(pa.string()),
         pa.array(np.full(len(phrases), length, np.int32)), pa.array(counts.astype(np.int64))],
        names=["lang", "phrase", "length", "n"])


def count_phrases(docs: DataFrame, longest: int = 4, least: int = 30, bits: int = 1 << 27) -> DataFrame:
    """(lang, phrase, length, n): all phrases of up to ``longest`` words that occur at least ``least`` times.

    The row with length 0 and an empty phrase counts all words of a language.
    ``bits``, a multiple of 32,768, is the size of the table of marks that each
    task holds.
    """
    spark = docs.sparkSession
    texts = docs.where("text is not null").select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    marks = Marks(bits)
    for length in range(1, longest):
        marks.add(texts.mapInArrow(_hash_counter(length, spark.sparkContext.broadcast(marks)), "place long, n long"), least)
    found = texts.mapInArrow(_phrase_counter(longest, spark.sparkContext.broadcast(marks)),
                             "lang string, phrase string, length int, n long")
    return found.groupBy("lang", "phrase", "length").agg(F.sum("n").alias("n")).where((F.col("length") == 0) | (F.col("n") >= least))


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, contained: int = 80, scale: int = 2_000_000,
                 bits: int = 1 << 27) -> DataFrame:
    """Phrases of 2 to ``longest`` words, scored by how seldom their parts occur apart.

    ``docs`` holds text and lang; other columns are ignored.  Texts are taken
    whole, with A-Z in lower case.  Pieces end at ``.,;:!?`` and line breaks,
    words at blanks and tabs.  All counts are per language (null: ``und``) and
    include overlapping occurrences.

    A phrase occurring a times, cut into parts that occur l and r times,
    scores ``floor(scale * a / (l + r))``; the lowest-scoring cut counts, and
    of equal ones the first.  Phrases occurring fewer than ``least`` times are
    left out, and so are those inside a longer phrase that occurs at least
    ``contained`` per cent as often.

    Returns lang, phrase, a, l, r, n (the words of the language) and score.
    Null and empty texts have no words.  Repeated rows count each time.  An
    empty table gives an empty result.
    """
    require(docs, ("text", "lang"))
    counted = materialize(count_phrases(docs, longest, least, bits), "phrase-counts")

    def exact(value: str) -> Column:
        return F.col(value).cast("decimal(20,0)")

    # A phrase inside a longer one is also inside a phrase that is one word longer and at least as frequent.
    longer = counted.where("length > 2").select("lang", "n", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', length - 1)"), F.expr("substring_index(phrase, ' ', 1 - length)"))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = counted.where("length > 1").join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (exact("longer") * 100 < exact("n") * contained))
    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), "length",
                       F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k")).withColumns({
        "first": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring_index(phrase, ' ', k - length)")})
    parts = counted.where(F.col("length").between(1, longest - 1))
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    cuts = cuts.withColumns({"a_": exact("a") * scale, "parts": exact("l") + exact("r")})
    lowest = F.min(F.struct(F.expr("a_ div parts").alias("score"), "k", "l", "r"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest.alias("cut"))
    totals = counted.where("length = 0").select("lang", "n")
    return scored.join(totals, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def common_phrases_sql() -> str:
    """A DuckDB statement of what ``common_phrases`` returns."""
    return Path(__file__).with_name("common_phrases.sql").read_text()


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best collocations of every language."""
    found = collocations(table(spark, data_dir, "documents")).withColumn("order", F.struct(-F.col("a"), "phrase"))
    return top_rows(found, ["lang"], "score", "order", 2000).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
