"""The text operators against brute-force versions, on small made-up rows with nulls, repeats and clashing names."""

import hashlib
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pvflow.llm import html_extract, jaccard_join, language, line_dedup, repeats, warc
from pvflow.llm.common import shared_path
from pvflow.llm.decontamination import mark_leaks
from pvflow.llm.mixing import mix_sources, take_budgets
from pvflow.llm.sharding import assign_shards, jump_shard, number_slots
from pvflow.llm.simhash import edit_tails, fingerprints, near_counts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string"


def made_up_rows(n: int = 60) -> list[tuple]:
    """Random words, copies with edits, nulls, empty texts and a repeated row."""
    rnd = random.Random(3)
    vocabulary = ["".join(rnd.choices("abcdeé", k=rnd.randint(2, 7))) for _ in range(300)]
    texts = []
    for i in range(n):
        if i % 3 or i < 6:
            texts.append("\n".join(" ".join(rnd.choices(vocabulary, k=rnd.randint(8, 30))) for _ in range(4)))
        else:
            words = rnd.choice(texts).split(" ")
            for _ in range(rnd.randint(0, 5)):
                words[rnd.randrange(len(words))] = rnd.choice(vocabulary)
            texts.append(" ".join(words))
    rows = [(i * 7, t, "en", f"s{i % 4}", len(t), "x") for i, t in enumerate(texts)]
    return rows + [(1000, None, None, None, None, None), (1001, "", "en", "", 0, "x"), (1002, " \t", None, None, 2, "x"),
                   (1003, "two words", "en", "s1", 9, "x"), (None, "a text without an id", "en", "s1", 20, "x"), rows[5]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_more_shards_move_rows_only_into_the_new_one(spark):
    keys = spark.range(20000).select("id", *[jump_shard(F.col("id"), n).alias(f"n{n}") for n in (1, 9, 10)])
    assert keys.where("n1 != 0").isEmpty()
    assert keys.where("n9 != n10 and n10 != 9").isEmpty()
    assert 1700 < keys.where("n9 != n10").count() < 2300
    assert all(1700 < r["count"] < 2300 for r in keys.groupBy("n10").count().collect())


def test_slots_have_no_gaps(docs, no_docs):
    rows = number_slots(assign_shards(docs, "doc_id", 5), "doc_id").collect()
    assert len(rows) == docs.count() and rows[0].asDict().keys() >= {"shard", "slot", "text"}
    for shard in range(5):
        own = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert own == list(range(len(own)))
    assert number_slots(assign_shards(no_docs)).isEmpty()


def test_mix_meets_the_targets(docs, no_docs):
    sized = docs.select("doc_id", "source", F.size(F.split(F.trim(F.coalesce("text", F.lit(""))), r"\s+")).cast("long").alias("size"))
    rows = take_budgets(sized).collect()
    sizes = Counter()
    for r in rows:
        sizes[r["source"]] += r["size"]
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, left, free = {}, 1.5 * sum(sizes.values()), set(sizes)
    while free:  # share out, fix whatever is above its limit, and share again
        level = left / sum(weights[s] for s in free)
        full = {s for s in free if weights[s] * level >= 2 * sizes[s]}
        for s in full or free:
            target[s] = 2 * sizes[s] if full else weights[s] * level
            left -= target[s]
        free = free - full if full else set()
    took = Counter()
    for r in rows:
        assert r["target"] == pytest.approx(target[r["source"]]) and 0 <= r["taken"] <= 2 * r["size"]
        took[r["source"]] += r["taken"]
    assert all(abs(took[s] - target[s]) <= 1 for s in target)
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns and mix_sources(no_docs).isEmpty()
    words = mixed.groupBy("source").agg(F.sum(F.size(F.split(F.trim("text"), r"\s+"))).alias("n")).collect()
    assert sum(r["n"] for r in words) == pytest.approx(1.5 * (sum(sizes.values()) - 3), rel=0.02)


def test_leaks_equal_brute_force(spark, docs, no_docs):
    text = made_up_rows()[8][1]
    items = [(1, " ".join(text.split()[3:18]).upper()), (2, "TWO, words"), (None, "no such words here"), (3, None)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    spans = {}
    words = lambda t: "".join(c if c.isalnum() or ord(c) > 127 else " " for c in (t or "")).translate(
        str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).split()
    for i, t in items:
        w = words(t)
        for at in range(len(w) - min(10, len(w)) + 1 if w else 0):
            spans.setdefault(tuple(w[at:at + min(10, len(w))]), set()).add(str(i))
    for r in mark_leaks(docs, bench).collect():
        w, hit, found = words(r["text"]), set(), set()
        for n in {len(s) for s in spans}:
            for at in range(len(w) - n + 1):
                if own := spans.get(tuple(w[at:at + n])):
                    hit.update(range(at, at + n))
                    found |= own
        assert (r["n_words"], r["n_hit"], r["item_ids"]) == (len(w), len(hit), sorted(found))
    assert mark_leaks(no_docs, bench).isEmpty()
    assert mark_leaks(docs, bench.limit(0)).where("contaminated").isEmpty()


def test_edited_texts_and_fingerprints(docs, no_docs):
    by_id = {}
    for r in docs.collect():
        by_id[r["doc_id"]] = r["text"] or ""
    order = sorted(by_id, key=lambda i: (i is not None, i or 0))
    rows = edit_tails(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        following = by_id[order[(order.index(r["doc_id"]) + 1) % len(order)]]
        n = len(r["text"]) // 4
        assert r["edited"] == r["text"][:len(r["text"]) - n] + following[:n]
    prints = fingerprints(docs.select("doc_id", "text"), "text", ["doc_id", "text"]).collect()
    assert all(r["fingerprint"] == 0 for r in prints if not (r["text"] or "").strip())
    assert edit_tails(no_docs).isEmpty()


def test_near_fingerprints_equal_brute_force(spark):
    rnd = random.Random(5)
    base = [rnd.getrandbits(63) for _ in range(20)]
    prints = [b ^ sum(1 << rnd.randrange(63) for _ in range(rnd.randint(0, 5))) for b in base for _ in range(10)]
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    for r in near_counts(df, df).collect():
        assert r["n_near"] == sum((r["fingerprint"] ^ p).bit_count() <= 3 for p in prints)


def test_document_groups_equal_brute_force(docs, no_docs):
    rows = [r for r in docs.collect()]
    sets = []
    for r in rows:
        w = (r["text"] or "").lower().split()
        n = min(5, len(w))
        sets.append({tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set())
    label = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    want = Counter()
    for i, r in enumerate(rows):
        ids = [x["doc_id"] for x, own in zip(rows, label) if own == label[i] and x["doc_id"] is not None]
        want[r["doc_id"], len(sets[i]), min(ids) if ids and sets[i] else r["doc_id"]] += 1
    assert Counter(tuple(r) for r in jaccard_join.group_documents(docs).collect()) == want
    assert jaccard_join.group_documents(no_docs).isEmpty()
    assert jaccard_join.keep_one_per_group(docs).columns == docs.columns


@pytest.mark.parametrize("common", [0, 10_000])
def test_long_repeats_equal_brute_force(spark, no_docs, monkeypatch, common):
    monkeypatch.setattr(repeats, "COMMON_RUNS", common)
    rows = [(i, t) for i, t, *_ in made_up_rows() if i is not None][:-1]
    rows += [(2000, "ab" * 300), (2001, "x" * 99), (2002, "x" * 130)]
    seen = set()
    found = {r["doc_id"]: r for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in sorted(rows):
        b = (text or "").encode()
        gone = set()
        for at in range(len(b) - 99):
            if b[at:at + 100] in seen:
                gone.update(range(at, at + 100))
            seen.add(b[at:at + 100])
        assert bytes(found[i]["kept"]) == bytes(x for at, x in enumerate(b) if at not in gone)
        assert (found[i]["n_removed"], found[i]["n_spans"]) == (len(gone), sum(at - 1 not in gone for at in gone))
    assert repeats.remove_repeats(no_docs).isEmpty()


def test_passages_shared_by_many_never_meet_in_one_group(spark, monkeypatch):
    """Made-up documents with one passage between words of their own, compared in memory and as rows."""
    rnd = random.Random(4)
    own = ["".join(rnd.choices("abcdefgh ", k=120)) for _ in range(600)]
    passage = "".join(rnd.choices("klmnopqr ", k=200))
    docs = spark.createDataFrame([(i, own[2 * i] + passage + own[2 * i + 1]) for i in range(300)], "doc_id long, text string")
    together = {tuple(r) for r in repeats.remove_repeats(docs).collect()}
    assert sum(r[2] >= 200 for r in together) == 299
    compare = repeats._compare
    monkeypatch.setattr(repeats, "COMMON_RUNS", 50)
    monkeypatch.setattr(repeats, "GROUP_RUNS", 10)  # so many groups that hardly any two anchors share one

    def watched(length):
        def checked(group):
            assert group.num_rows <= 100
            return compare(length)(group)
        return checked

    monkeypatch.setattr(repeats, "_compare", watched)
    assert {tuple(r) for r in repeats.remove_repeats(docs).collect()} == together


def distance(a: bytes, b: bytes) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_groups_around_the_threshold_equal_brute_force(spark):
    """Made-up copies of one text whose edits leave many just above or below the threshold."""
    rnd = random.Random(8)
    text = [f"w{i}" for i in range(90)]
    rows = []
    for i in range(260):
        words = list(text) if i % 4 else rows[rnd.randrange(len(rows))][1].split() if rows else list(text)
        for _ in range(rnd.randint(0, 9)):
            words[rnd.randrange(len(words))] = f"x{rnd.randrange(60)}"
        rows.append((i, " ".join(words)))
    sets = [frozenset(zip(*(t.split()[k:] for k in range(5)))) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = jaccard_join.group_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(set(group)) > 5
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(group))


def test_near_lines_equal_brute_force(spark, no_docs):
    rnd = random.Random(9)
    lines = ["".join(rnd.choices("ab漢 ", k=rnd.randint(18, 30))) for _ in range(25)]
    for _ in range(120):
        line = list(rnd.choice(lines[:25]))
        for _ in range(rnd.randint(0, 4)):
            at = rnd.randrange(len(line))
            line[at:at + rnd.randint(0, 1)] = rnd.choice(["", "a", "b"])
        lines.append("".join(line))
    rows = [(i, "\n".join(lines[i * 5:i * 5 + 5])) for i in range(29)] + [(90, None), (91, "")]
    found = {r["doc_id"]: r["kept"] for r in line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    before: list[str] = []
    for i, text in rows:
        kept = []
        for line in (text or "").split("\n"):
            near = len(line) >= 20 and any(distance(line, x) <= 2 for x in before if len(x) >= 20 and abs(len(x) - len(line)) <= 2)
            if not line.strip() or not (near or line in before):
                kept.append(line)
            before.append(line)
        assert found[i] == "\n".join(kept)
    assert line_dedup.dedup_lines(no_docs).isEmpty()


def test_lines_that_differ_from_a_common_one_in_a_word_equal_brute_force(spark):
    """Made-up lines: one sentence with a word replaced, and some of these with up to three edits more."""
    rnd = random.Random(7)
    base = "the quiet harbour keeps its grey boats near a long stone wall in winter".split()
    lines = [" ".join(base)]
    for _ in range(150):
        if rnd.random() < 0.5:
            words = list(base)
            words[rnd.randrange(len(words))] = "".join(rnd.choices("aeinrst", k=rnd.randint(1, 7)))
            lines.append(" ".join(words))
        else:
            line = list(rnd.choice(lines))
            for _ in range(rnd.randint(1, 3)):
                at = rnd.randrange(len(line))
                line[at:at + rnd.randint(0, 1)] = rnd.choice(["", "e", "z"])
            lines.append("".join(line))
    rnd.shuffle(lines)
    docs = spark.createDataFrame(list(enumerate(lines)), "doc long, text string")
    found = {r["line"] for r in line_dedup.repeated_lines(docs).collect()}
    hashes = [r["h"] for r in docs.orderBy("doc").selectExpr("xxhash64(text) AS h").collect()]
    first = {}
    for line, h in zip(lines, hashes):
        first.setdefault(line, h)
    order = list(first)
    want = {first[x] for i, x in enumerate(order) if any(distance(x, y) <= 2 for y in order[:i])}
    assert found == want
    assert 20 < len(want) < len(order) - 20


def test_texts_of_lines_that_meet_no_other_are_not_written(spark):
    """Made-up lines of random letters, and one pair of near ones."""
    rnd = random.Random(3)
    lines = ["".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=2000)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate([*lines, lines[5] + "e"])), "doc long, text string")
    root = Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))
    before = set(root.rglob("*.parquet"))
    assert line_dedup.repeated_lines(docs).count() == 1
    assert sum(f.stat().st_size for f in set(root.rglob("*.parquet")) - before if f.is_file()) < 100_000


def test_language_of_unseen_texts(spark, no_docs):
    words = {"de": "der die und nicht schön über haus straße", "en": "the and with this house road which there",
             "fr": "le la les être avec maison où déjà", "es": "el los las está casa calle según niño"}
    rnd = random.Random(2)
    rows = [(i, lang, " ".join(rnd.choices(words[lang].split(), k=12))) for i in range(240) for lang in words]
    df = spark.createDataFrame(rows, "i int, lang string, text string")
    model = language.fit(df.where("i < 120"), per_language=60)
    found = language.identify(df.where("i >= 120").withColumn("score", F.lit("old")), model)
    assert found.where("lang_pred = lang and score between 0 and 1").count() >= 0.98 * found.count()
    odd = spark.createDataFrame([(None,), ("",), ("12 34!",)], "text string")
    assert {tuple(r)[1:] for r in language.identify(odd, model).collect()} == {("und", 0.0)}
    assert language.identify(no_docs, language.fit(no_docs)).isEmpty()


def test_page_text_without_templates(spark):
    shared = "<div class='x'>Read more of our best stories</div>"
    rows = [(i, f"http://a.example/{i}", f"<html><head><title>t</title></head><body><nav>menu</nav>{shared}<div><p>Own &amp; text\n {i}<p>More of {i}"
             f"</div><footer>f</footer></body>") for i in range(12)]
    rows += [(20, None, None), (21, "http://b.example/", ""), (22, "http://b.example/x",
             "<article><h1>Head</h1><p><b>One<br>two<p>Three</p><section class=comments><p>me too</p></section></article><p>out")]
    found = {r["page_id"]: r["main_text"] for r in html_extract.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Own & text {i}\nMore of {i}" for i in range(12)} | {20: "", 21: "", 22: "Head\nOne two\nThree"}


def test_recurring_paragraphs_inside_articles_are_templates(spark):
    """Made-up pages: every article has one paragraph of the site's, and a list item that only two share."""
    rows = [(i, f"http://a.example/{i}", f"<nav><p>menu</p></nav><article><h1>Head {i}</h1><p>Own <i class=share>Tell us</i>text {i}"
             f"<p>Sign up for our letter</p><ul><li>Point {i // 2}</ul></article>") for i in range(12)]
    found = {r["page_id"]: r["main_text"] for r in html_extract.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Head {i}\nOwn text {i}\nPoint {i // 2}" for i in range(12)}


def test_copies_of_a_page_are_no_templates(spark):
    """Made-up pages: one text stored 15 times under changing menus, with and without an article, among 30 others."""
    rows = [(i, f"http://{host}.example/{i}", f"<nav>menu {i}</nav><{tag}><p>{text}</p><div><p>More of it</p></div></{tag}>")
            for host, tag in (("a", "article"), ("b", "div")) for i, text in enumerate(["Copied"] * 15)]
    rows += [(i, f"http://{host}.example/{i}", f"<p>Other {i}</p>") for host in "ab" for i in range(15, 45)]
    found = html_extract.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == 90
    assert all(r["main_text"] == ("Copied\nMore of it" if r["page_id"] < 15 else f"Other {r['page_id']}") for r in found)


def test_articles_survive_names_near_copies_and_common_headings(spark):
    """Made-up pages of a host: odd class names, twelve near copies of an article, and a heading on every recipe."""
    odd = ['<body class="home no-sidebar"><article class="post has-comments"><p>Text</article>',
           '<div class="page menu"><article><p class="share-price">Text</article></div>',
           '<main class=search><div id="related-work"><p>Text</div></main><div class=comments><article>me too</article></div>']
    pages = [(f"<div>{i}</div>" + page, "Text") for i, page in enumerate(odd)]
    story = [f"Part {k} of a long story that many pages tell in the same words" for k in range(5)]
    pages += [(f"<article><h1>Edition {i}</h1><p>{'<p>'.join(story)}</article>", "\n".join([f"Edition {i}", *story])) for i in range(12)]
    pages += [(f"<article><h1>Dish {i}</h1><h2>Ingredients</h2><p>Flour and {i} eggs</article>",
               f"Dish {i}\nIngredients\nFlour and {i} eggs") for i in range(60)]
    df = spark.createDataFrame([("http://a.example/", page, want, 1) for page, want in pages],
                               "url string, html string, want string, templates int")
    found = html_extract.extract_main_text(df)
    assert found.count() == len(pages) and found.columns == ["url", "want", "templates", "main_text"]
    assert found.where("main_text != want").collect() == []
    assert html_extract.extract_main_text(df.limit(0)).isEmpty()


def test_archives_return_what_was_written(spark):
    page = "é" * 700
    rows = [(1, "http://a/", page), (2, "http://b/\nx", page), (3, None, None), (4, "http://c/", "small"), (5, "http://d/", "small")]
    path = shared_path(spark, "archives")
    warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), path, "2024-01-01T00:00:00Z")
    found = {r["record_id"]: r for r in spark.read.format("warc").load(path).collect()}
    assert len(found) == 5 and found["<urn:page:1>"]["refers_to"] == "<urn:page:2>"
    assert bytes(found["<urn:page:2>"]["payload"]) == page.encode() and found["<urn:page:1>"]["payload"] is None
    assert found["<urn:page:1>"]["payload_digest"] == "sha1:" + hashlib.sha1(page.encode()).hexdigest()
    again = spark.read.format("warc").load(path).where("record_type = 'revisit'")
    assert again.count() == 1
