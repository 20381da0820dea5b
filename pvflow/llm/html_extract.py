"""The main text of web pages, without what a site repeats around it.

A page is read into text blocks and the elements that hold them.  Elements
whose content recurs on many pages of a host are its templates, wherever on the
page they are: their hashes are counted per host in Spark, and they are deleted
from every page that has them.  Two things that recur stay: a heading over the
page's own text, and an article of which next to nothing would be left, as it
is one of many near copies.  Of the rest, text that the page marks as menu,
notice, advert, form or comment goes as well, and if some of it is in an
article, only that stays.
"""

from __future__ import annotations

import hashlib
import html as entities
import re
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvflow.llm.common import materialize, require

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*'|[\"'])*+)>", re.S)
MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style noscript template iframe svg textarea title".split())
SKIPPED = RAW | frozenset("head nav footer aside form button select dialog menu".split())
#: Whole names of a class, id or role that mark what is not the page's own text.
SKIPPED_MARKS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo "
    "cookie cookies consent disqus footer form gdpr masthead menu nav navbar navigation newsletter notice popup promo "
    "related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PAGE = frozenset("html body main article".split())
BLOCKS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th figcaption caption address article body center details div dl "
    "fieldset figure footer form header hr html main nav ol section summary table tbody tfoot thead tr ul aside".split())
#: What a text block is: part of something marked as not the page's own, of an article, or neither.
MARKED, PLAIN, ARTICLE = range(3)


def _has_marks(attributes: str) -> bool:
    for found in MARKS.finditer(attributes) if "=" in attributes else ():
        if not SKIPPED_MARKS.isdisjoint(next(g for g in found.groups(default=None) if g is not None).lower().split()):
            return True
    return False


def read_page(page: str) -> tuple[list[str], list[int], list[tuple[str, int, int]]]:
    """(blocks, kinds, elements): all text blocks, what each is, and (tag, first, end) of elements that hold some."""
    blocks: list[str] = []
    kinds: list[int] = []
    parts: list[str] = []
    aside: list[str] = []  # text of a marked part, which may lie inside a paragraph
    elements: list[tuple[str, int, int]] = []
    open_: list[tuple[str, int]] = []
    skip, articles, at, n = 0, 0, 0, len(page)
    by_name, had_article = False, False

    def end_block() -> None:
        found = aside if skip else parts
        if found:
            text = " ".join(entities.unescape("".join(found)).split())
            found.clear()
            if text:
                blocks.append(text)
                kinds.append(MARKED if skip else ARTICLE if articles else PLAIN)

    def close(upto: int) -> None:
        nonlocal skip, articles
        while len(open_) > upto:
            tag, first = open_.pop()
            marked = skip > 0
            if marked and len(open_) < skip:
                end_block()
                skip = 0
            if tag in BLOCKS and len(blocks) > first and tag not in ("body", "html"):
                elements.append((tag, first, len(blocks)))
            if not marked:
                articles -= tag in ("article", "main")

    while at < n:
        token = TOKEN.search(page, at)
        (aside if skip else parts).append(page[at:token.start() if token else n])
        if not token:
            break
        at = token.end()
        tag = (token[2] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            end_block()
        if token[1]:
            for i in range(len(open_) - 1, -1, -1):
                if open_[i][0] == tag:
                    close(i)
                    break
            continue
        if tag == "br":
            (aside if skip else parts).append(" ")
        if tag in VOID or token[3].endswith("/") and tag not in BLOCKS:
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else n
            continue
        if tag in BLOCKS:  # an open paragraph ends where the next block starts
            for i in range(len(open_) - 1, -1, -1):
                if open_[i][0] == "p":
                    close(i)
                    break
                if open_[i][0] in BLOCKS:
                    break
        if skip and by_name and not had_article and tag in ("article", "main"):
            skip = 0  # What holds the page's first article is no menu or advert, whatever its name.
        open_.append((tag, len(blocks)))
        if not skip:
            by_tag = tag in SKIPPED or tag == "header" and not articles
            by_name = not by_tag and tag not in PAGE and _has_marks(token[3])
            if by_tag or by_name:
                skip = len(open_)
            elif tag in ("article", "main"):
                articles += 1
                had_article = True
    end_block()
    close(0)
    end_block()
    return blocks, kinds, elements


def element_hashes(blocks: list[str], elements: list[tuple[str, int, int]]) -> list[int]:
    """A hash of each element's tag and text blocks."""
    digests = [hashlib.blake2b(b.encode("utf-8", "replace"), digest_size=8).digest() for b in blocks]
    return [int.from_bytes(hashlib.blake2b(b"".join([*digests[a:b], tag.encode("utf-8", "replace")]), digest_size=8).digest(),
                           "big", signed=True) for tag, a, b in elements]


def recurring(blocks: list[str], kinds: list[int], elements: list[tuple[str, int, int]], templates: Collection[int]) -> set[int]:
    """The blocks of elements whose hashes are among ``templates``, without headings over blocks that stay."""
    gone: set[int] = set()
    headings = []
    for digest, (tag, a, b) in zip(element_hashes(blocks, elements), elements):
        if digest in templates:
            if tag in HEADINGS:
                headings.append(a)
            else:
                gone.update(range(a, b))
    for i in sorted(headings, reverse=True):
        if i + 1 == len(blocks) or i + 1 in gone or kinds[i + 1] != kinds[i]:
            gone.add(i)
    return gone


def main_blocks(blocks: list[str], kinds: list[int], gone: Collection[int] = ()) -> list[str]:
    """The page's own blocks among those not ``gone``: the article's if any are left, else all that aren't marked.

    If less than a quarter of an article's text is left, but some, all of it stays.
    """
    article = [i for i, kind in enumerate(kinds) if kind == ARTICLE]
    left = sum(len(blocks[i]) for i in article if i not in gone)
    if 0 < 4 * left < sum(len(blocks[i]) for i in article):
        return [blocks[i] for i in article]
    kind = ARTICLE if left else PLAIN
    return [block for i, block in enumerate(blocks) if kinds[i] == kind and i not in gone]


def _page_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents, found = [], []
        for page in batch.column(1):
            blocks, kinds, elements = read_page(page.as_py() or "")
            own = "\n".join(main_blocks(blocks, kinds)).encode("utf-8", "replace")
            contents.append(int.from_bytes(hashlib.blake2b(own, digest_size=8).digest(), "big", signed=True))
            found.append(sorted(set(element_hashes(blocks, elements))))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(contents, pa.int64()), pa.array(found, pa.list_(pa.int64()))],
                                         names=["host", "content", "elements"])


def _main_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for page, templates in zip(batch.column(1), batch.column(2)):
            blocks, kinds, elements = read_page(page.as_py() or "")
            known = set(templates.as_py() or ())
            gone = recurring(blocks, kinds, elements, known) if known else ()
            texts.append("\n".join(main_blocks(blocks, kinds, gone)))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["page", "main_text"])


def host_key() -> Column:
    """A hash of the url's host; pages without one share a key."""
    return F.xxhash64(F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit(""))))


def templates_of(pages: DataFrame, min_pages: int = 10, min_share: float = 0.05) -> DataFrame:
    """(host, templates): the hashes of each host's template elements.

    An element is a template if at least ``min_pages`` pages of its host and
    ``min_share`` of them have it.  Pages with the same main text count as one,
    whatever surrounds it, so copies of a page don't make its text a template.
    """
    found = materialize(pages.select(host_key().alias("host"), "html").mapInArrow(
        _page_elements, "host long, content long, elements array<long>"), "page-elements")
    sizes = found.select("host", "content").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    each = found.select("host", "content", F.explode("elements").alias("element")).distinct()
    often = each.groupBy("host", "element").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_pages)
    return often.join(sizes, "host").where(F.col("n") >= F.col("pages") * min_share).groupBy("host").agg(
        F.collect_list("element").alias("templates"))


def extract_main_text(pages: DataFrame, min_pages: int = 10, min_share: float = 0.05) -> DataFrame:
    """``pages`` (url, html and any other columns) with ``main_text`` in place of ``html``.

    Blocks are joined by line breaks, white space inside them becomes one
    blank, character references are decoded.  Null and empty pages, and pages
    without text, give an empty string.  A null url counts as one host.
    """
    require(pages, ["url", "html"])
    found = materialize(templates_of(pages, min_pages, min_share), "host-templates").toDF("__own_host", "__templates")
    kept = [c for c in pages.columns if c.lower() not in ("html", "main_text")]
    keyed = pages.withColumn("__host", host_key())
    joined = keyed.join(found, keyed["__host"] == found["__own_host"], "left").select(
        F.struct(*[keyed[f"`{c}`"].alias(c) for c in kept]).alias("page"), "html", "__templates")
    schema = joined.select("page", F.col("html").alias("main_text")).schema
    out = joined.mapInArrow(_main_text, schema)
    return out.select(*[F.col("page").getField(c).alias(c) for c in kept], "main_text")
