"""Main text of web pages, by deducing the template that the pages of a host share.

A host fills one template with different content. Tokens of the template (tags in their place, and
fixed texts such as a slogan) occur equally often in the same pages, so they share an occurrence
vector. Spark groups the tokens of each host by that vector; large classes that occur in most pages
form the template. A token is known by its place among the tags, so classes nest as the tags do. What
is not template fills its slots, inside articles as well. The main text is what fills the slots of the
article, or of everything but navigation, notices and the like where a page marks no article.
"""

from __future__ import annotations

import html as markup
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.urls import url_parts

LEAST_PAGES = 4
"""Hosts with fewer pages show no template; their pages are read by their tags alone."""

LEAST_SHARE = 0.8
LEAST_CLASS = 3
HOST_PARTS = 64

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)>|<[!?][^>]*>|[^<]+|<""", re.S)
_NAMES = re.compile(r"""(?<![\w:-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HEADING = re.compile(r"h[1-6]")

RAW = {"script", "style", "textarea", "noscript", "template", "iframe", "svg"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
ASIDE_TAGS = {"aside", "button", "dialog", "footer", "form", "head", "header", "menu", "nav", "select", "title"}
ASIDE_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie", "cookies",
    "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "share",
    "sidebar", "sponsor", "sponsored", "subscribe",
}
ADVERT = re.compile(r"(?:ads?|advert|advertisement|promo|sponsor|sponsored)(?:[-_].*)?")
"""Class, id or role of an advert, with or without a further part as in ``ad-slot``."""

ARTICLE_TAGS = {"article", "main"}
CLOSED_BY_BLOCK = {"p"}


@dataclass
class Block:
    """A run of text between block tags: the slot it stands in, and what surrounds it."""

    slot: str
    text: str
    aside: bool
    """Inside navigation, a notice or the like; within an article, only what the article holds counts."""
    article: bool
    wrapped: bool
    """In an article that stands as a whole inside navigation, a notice or the like."""

    @property
    def heads_article(self) -> bool:
        """A headline belongs to its article even where a host uses it again and again."""
        return self.article and bool(_HEADING.fullmatch(self.slot.rpartition("/")[2]))


def is_aside(name: str, attributes: str) -> bool:
    """Whether a tag, or a whole class, id or role of it, names something beside the main text.

    The id of a heading is an anchor made from its words and says nothing about its use.
    """
    if name in ASIDE_TAGS:
        return True
    if name in ("html", "body", *ARTICLE_TAGS):
        return False
    found = [(kind.lower(), "".join(values).lower().split()) for kind, *values in _NAMES.findall(attributes)]
    found = [words for kind, words in found if kind != "id" or not _HEADING.fullmatch(name)]
    if name in INLINE:  # part of a sentence, unless it is an advert
        return any(ADVERT.fullmatch(word) for words in found for word in words)
    return any(word in ASIDE_NAMES or ADVERT.fullmatch(word) for words in found for word in words)


def page_blocks(page: str) -> tuple[list[Block], Counter]:
    """The text blocks of a page in order, and how often each tag occurs in each place."""
    blocks, tags, pieces = [], Counter(), []
    open_tags: list[tuple[str, str, bool, bool, bool]] = [("", "", False, False, False)]  # name, slot, aside, article, wrapped

    def end_block() -> None:
        text = " ".join(markup.unescape("".join(pieces)).split())
        if text:
            blocks.append(Block(open_tags[-1][1], text, *open_tags[-1][2:]))
        pieces.clear()

    advert, opened, below = "", 0, 0  # an advert within a line: its tag, how often that is open, and below which tags
    at = 0
    while match := _TOKEN.match(page, at):
        at = match.end()
        closing, name, attributes = match.groups()
        if name is None:
            if match[0][:2] not in ("<!", "<?") and not opened:
                pieces.append(match[0])
            continue
        name = name.lower()
        if name == "br":
            pieces.append(" ")
        if name in RAW and not closing:
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in INLINE:
            if opened:
                opened += 0 if name != advert else -1 if closing else 1
            elif not closing and name not in VOID and is_aside(name, attributes):
                advert, opened, below = name, 1, len(open_tags)
            continue
        if closing:
            depth = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == name), 0)
            if depth:
                end_block()
                del open_tags[depth:]
                if depth < below:  # what held the advert has ended
                    opened = 0
            continue
        end_block()
        while open_tags[-1][0] in CLOSED_BY_BLOCK or (name in ("li", "td", "tr", "dd", "dt", "option") and open_tags[-1][0] == name):
            open_tags.pop()
        _, slot, aside, article, wrapped = open_tags[-1]
        slot = f"{slot}/{name}"
        tags[slot] += 1
        if name not in VOID:
            if name in ARTICLE_TAGS and not article:
                aside, article, wrapped = False, True, aside
            open_tags.append((name, slot, aside or is_aside(name, attributes), article, wrapped))
    end_block()
    return blocks, tags


def main_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks of the page's article, or all that are not aside where it has none."""
    article = [block for block in blocks if block.article and not block.aside]
    # An article in a side bar is a teaser, unless the page has no other: then its wrapper is only named so.
    return [block for block in article if not block.wrapped] or article or [block for block in blocks if not block.aside]


def _token(kind: str, slot: str, text: str = "") -> int:
    return xxhash.xxh3_64_intdigest(f"{kind}\n{slot}\n{text}") - (1 << 63)


def occurrence_classes(pages: DataFrame) -> DataFrame:
    """Template texts of each host of (id, host, html): ``host`` and ``fixed``, their token numbers.

    A class is the set of a host's tokens with one occurrence vector: in which pages, how often.
    Copies of one page show no template. Each page therefore sets one of 64 bits by its content, and
    a token must reach most of the bits of its host as well as most of its pages.
    """
    pages = pages.withColumn("bits", F.expr("shiftleft(1L, cast(pmod(xxhash64(html), 64) as int))"))

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for page, host, html, bits in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                blocks, tags = page_blocks(html)
                texts = Counter((block.slot, block.text) for block in blocks)
                rows += [(page, host, _token("tag", slot), False, n, bits) for slot, n in tags.items()]
                rows += [(page, host, _token("text", *key), True, n, bits) for key, n in texts.items()]
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.bool_(), pa.int64(), pa.int64()]
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["id", "host", "token", "fixed", "n", "bits"])

    found = pages.mapInArrow(tokens, "id bigint, host string, token bigint, fixed boolean, n bigint, bits bigint")
    vectors = found.groupBy("host", "token", "fixed").agg(
        F.count(F.lit(1)).alias("pages"), F.bit_xor(F.xxhash64("id", "n")).alias("vector"), F.bit_count(F.bit_or("bits")).alias("spread")
    )
    # No host needs fewer pages than this, so texts of single pages never meet in the task of their host.
    vectors = vectors.filter(F.least("pages", "spread") >= LEAST_SHARE * LEAST_PAGES)
    hosts = pages.groupBy("host").agg(F.count(F.lit(1)).alias("of"), F.bit_count(F.bit_or("bits")).alias("of_spread"))
    hosts = hosts.filter(F.least("of", "of_spread") >= LEAST_PAGES)
    frequent = vectors.join(hosts, "host").filter((F.col("pages") >= LEAST_SHARE * F.col("of")) & (F.col("spread") >= LEAST_SHARE * F.col("of_spread")))
    classes = frequent.groupBy("host", "pages", "vector").agg(F.count(F.lit(1)).alias("size"), F.collect_set(F.when(F.col("fixed"), F.col("token"))).alias("texts"))
    valid = classes.filter(F.col("size") >= LEAST_CLASS)
    return valid.groupBy("host").agg(F.flatten(F.collect_list("texts")).alias("fixed"))  # no more than one page holds


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: id, url, ``text`` and ``n_chars`` (code points).

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined by a newline in page order. Null and empty pages, and pages without any main text, give
    the empty text. Pages of a null url count as one host. Repeated rows are answered one by one.
    """
    host, _ = url_parts(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), F.coalesce(html_col, F.lit("")).alias("html"))
    templates = occurrence_classes(rows.select("id", "host", "html"))

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, fixed in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                blocks, fixed = page_blocks(html)[0], set(fixed or ())
                slots = [b for b in main_blocks(blocks) if b.heads_article or not fixed or _token("text", b.slot, b.text) not in fixed]
                texts.append("\n".join(block.text for block in slots))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(text) for text in texts], pa.int64())],
                ["id", "url", "text", "n_chars"],
            )

    # A host may hold a third of all pages: its pages are dealt to several tasks, its template to each.
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(HOST_PARTS)).cast("int"))
    templates = templates.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    joined = dealt.join(templates, ["host", "part"], "left").select("id", "url", "html", "fixed")
    return joined.mapInArrow(extracted, "id bigint, url string, text string, n_chars bigint").withColumnRenamed("id", id_col)


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_text(spark.read.parquet(f"{source}/pages.parquet"))
