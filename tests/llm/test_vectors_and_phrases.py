"""Vector searches and phrase counts against brute force, on given tables and on small made-up rows."""

import random
from collections import Counter

import numpy as np
import pytest

from pvflow.llm import hard_negatives, phrases, top_k_search, vectors
from pvflow.llm.word_index import BREAK, WordIndex
from pyspark.sql import functions as F
from tests.compare import assert_same
from tests.conftest import data_dir


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_queries_match_their_statements(spark, name):
    folder = data_dir(name)
    assert_same(top_k_search.nearest_vectors(spark, folder), folder, top_k_search.NEAREST_VECTORS_SQL)
    assert_same(phrases.common_phrases(spark, folder), folder, phrases.common_phrases_sql())


def made_up_vectors(n: int = 120) -> list[tuple]:
    """Few different vectors, so that scores tie; nulls, NaN, infinity, short, empty and huge ones."""
    rnd = random.Random(5)
    pool = [[rnd.uniform(-1, 1) for _ in range(70)] for _ in range(25)]
    rows = [(i, i % 3, rnd.choice(pool), "x") for i in range(n)]
    odd = [None, [], [None] * 70, [float("nan")] * 70, [float("inf")], [0.5, -0.5], [1e30, -1e30], [0.0] * 70]
    return rows + [(n + i, i % 3, v, "x") for i, v in enumerate(odd)] + [(None, 1, pool[0], "x"), (n + 50, None, pool[0], "x")]


SCHEMA = "id long, label long, vector array<double>, score string"


def product(a, b) -> int:
    return max(-(2**63), min(2**63 - 1, sum(x * y for x, y in zip(a, b))))


def usable(rows, scale):
    for i, label, v, _ in rows:
        if i is not None and v is not None and all(x is not None and np.isfinite(x) for x in v):
            yield i, label, [max(-(2**63), min(2**63 - 1, int(np.floor(x * scale)))) for x in v]


@pytest.mark.parametrize("block_rows", [1 << 16, 20])
def test_top_k_equals_brute_force(spark, monkeypatch, block_rows):
    pair = vectors.score_in_blocks
    monkeypatch.setattr(top_k_search, "score_in_blocks", lambda *a: pair(*a, block_rows=block_rows))
    rows = made_up_vectors()
    df = spark.createDataFrame(rows, SCHEMA).where(vectors.is_finite(F.col("vector"))).select(
        "id", "score", top_k_search.to_terms(vectors.quantize(F.col("vector"), 100)).alias("terms"))
    got = [tuple(r) for r in top_k_search.top_k(df.where("id % 4 = 0"), df, 7).orderBy("query_id", "rank").collect()]
    own = list(usable(rows, 100))
    want = []
    for q, _, v in own:
        if q % 4 == 0:
            best = sorted((-product(v, w), i) for i, _, w in own if i != q)[:7]
            want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert got == want
    assert top_k_search.top_k(df.limit(0), df).isEmpty() and top_k_search.top_k(df, df.limit(0)).isEmpty()


def test_hard_negatives_equal_brute_force(spark):
    rows = made_up_vectors()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {tuple(r) for r in hard_negatives.mine(df, df.where("id % 5 = 0"), 4, 3, scale=64).collect()}
    own = [r for r in usable(rows, 64) if r[1] is not None]
    want = set()
    for a, label, v in own:
        if a % 5 == 0:
            scored = sorted((-product(v, w), i, other == label) for i, other, w in own if i != a)
            for s, p, _ in [x for x in scored if x[2]][:4]:
                fits = [(-n, i) for n, i, same in scored if not same and 80 * -s <= 100 * -n <= 100 * -s][:3]
                want |= {(a, p, rank, i, -s, n) for rank, (n, i) in enumerate(fits, 1)}
    assert got == want and want
    assert hard_negatives.mine(df.limit(0), df).isEmpty()


def test_bounds_hold_for_every_row():
    rnd = np.random.default_rng(2)
    import pyarrow as pa

    rows = rnd.integers(-300, 300, (200, 70))
    batch = pa.RecordBatch.from_pydict({"id": list(range(200)), "label": [0] * 200, "vector": rows.tolist()})
    block = hard_negatives.Block(pa.table(next(hard_negatives.encode(70)(iter([batch])))), 70)
    for anchor in rnd.integers(-300, 300, (20, 70)):
        lower, upper = block.bounds(anchor)
        assert (lower <= rows @ anchor).all() and (rows @ anchor <= upper).all()
        assert np.mean(upper - lower) < 0.5 * np.linalg.norm(anchor) * np.linalg.norm(rows, axis=1).mean()


@pytest.mark.parametrize("n,words", [(1, 3), (5, 2), (300, 5), (3000, 30)])
def test_index_finds_every_phrase(n, words):
    text = np.random.default_rng(n).integers(0, words, n).astype(np.int32)
    text[-1] = BREAK
    index = WordIndex(text, words, 4)
    found = index.words()
    for length in range(1, 5):
        want = Counter(tuple(text[i: i + length].tolist()) for i in range(n - length + 1) if (text[i: i + length] != BREAK).all())
        assert {tuple(text[p: p + length].tolist()): c for p, c in zip(found.place, found.count)} == want
        found = index.extend(found, length % 2 == 1) if length < 4 else found


def test_phrase_counts_do_not_depend_on_shards_or_marks(spark, monkeypatch):
    """Made-up texts with nulls, empty texts, repeated rows and a column named like a result."""
    rnd = random.Random(1)
    texts = ["".join(rnd.choice(["a ", "b\t", "Ü ", "C ", "d. ", "e\n"]) for _ in range(400)) for _ in range(20)]
    rows = [(t, ("x", None)[i % 2], 1) for i, t in enumerate(texts + [None, "", " .\n", texts[0]])]
    df = spark.createDataFrame(rows, "text string, lang string, score int").repartition(2)
    want = sorted(phrases.collocations(df, least=5).collect())
    assert want and {r.lang for r in want} == {"x", "und"}
    assert sorted(phrases.collocations(df, least=5, bits=1 << 15).collect()) == want
    assert sorted(phrases.collocations(df.repartition(7), least=5).collect()) == want
    assert phrases.collocations(df.limit(0)).isEmpty()
