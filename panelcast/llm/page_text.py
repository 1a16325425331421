"""The main text of web pages by block rules in two passes.

A page is cut into blocks at its block-level tags. The first pass judges each block by its share of
stop words, its length and its share of linked text; blocks in parts of the page that hold no article
(menus, footers, adverts, forms, comments and the like) are out from the start. Short or unclear blocks
stay undecided, and in the second pass take the label of the nearest decided blocks.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a about after all also an and any are as at be because been but by can could do for from had has have he her his how
i if in into is it its may more not of on one only or other our she so some such than that the their them then there
these they this to up was we were what when which who will with would you your
aber als am an auch auf aus bei bin bis da das dass dem den der des die doch du durch ein eine einem einen einer er es
für hat ich ihr im in ist ja kann mit nach nicht noch nur oder sein sich sie sind so über um und uns unter vom von vor
war was wenn wer wie wir wird zu zum zur
au aux avec ce ces cette dans de des du elle en est et eux il ils je la le les leur mais même ne nous on ou où par pas
plus pour qu que qui sa sans se ses son sont sur tout un une vous y
al como con cuando del desde donde el ella en entre era es esta este fue ha hay la las lo los más me mi muy no nos para
pero por porque que se sin sobre son su sus también te todo tu un una uno y ya
""".split())

STOP_SHARE = 0.3
"""A block with at least this share of stop words reads like running text."""
LONG_CHARS, SHORT_CHARS = 200, 70
LINK_SHARE = 0.33
"""A block with more linked text is a list of links."""

# Elements whose text is never shown or never prose.
SKIPPED = frozenset("script style title textarea select svg iframe noscript template canvas object button annotation annotation-xml".split())
# Elements that hold something else than the article.
ASIDE = frozenset("nav footer aside form dialog menu".split())
ARTICLE = frozenset(["article", "main"])
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meter q
s samp small span strike strong sub sup time tt u var wbr
math mfrac mi mn mo mover mrow mspace msqrt mstyle msub msubsup msup mtext munder munderover semantics""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in class, id and role attributes that name such parts of a page.
PART_WORDS = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary
consent contentinfo cookie cookies copyright disclaimer disqus footer gdpr login masthead menu modal nav navbar navigation
newsletter notice pager pagination popup promo promoted recommended related replies reply respond search share sharing sidebar
signup social sponsor sponsored subscribe toolbar widget""".split())
# Words that go with these in a name. Inside an article a name must hold nothing else, since sections are named for their subject.
HOLDER_WORDS = frozenset("""area bar block body box btn button buttons content container form inner item items label link links list
main outer panel post posts row section site slot tags text thread title top unit wrap wrapper""".split())

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S)
_ATTRIBUTE = re.compile(r"(?:^|[\s\"'])(class|id|role|hidden)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))|(?=[\s/]|$))", re.I)
_WORD = re.compile(r"[^\W\d_]+")
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def stop_share(text: str) -> float:
    """The share of known stop words among the words of a text."""
    words = _WORD.findall(text.lower())
    return sum(word in STOP_WORDS for word in words) / max(len(words), 1)


@dataclass
class Block:
    """A stretch of text between block-level tags."""

    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    outside: bool = False
    article: int = 0

    def label(self, text: str, known_language: bool = True) -> bool | None:
        """Whether the block belongs to the article; None while undecided.

        Where no block of a page holds enough known stop words, its long blocks count as prose.
        """
        if self.outside or self.linked > LINK_SHARE * len(text):
            return False
        if len(text) < SHORT_CHARS:
            return None
        if not known_language or stop_share(text) >= STOP_SHARE:
            return True if self.article or len(text) >= LONG_CHARS else None
        return None if self.article else False


def _names_other_part(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element starts a part of the page that is not the article."""
    if name in ASIDE or name == "header" and not in_article:
        return True
    if name in ARTICLE or name in ("body", "html") or name in HEADINGS and in_article:
        return False
    for key, *values in _ATTRIBUTE.findall(attributes):
        if key.lower() == "hidden":
            return True
        for value in " ".join(values).split():
            words = {word.lower() for word in _PARTS.findall(value)}
            if words & PART_WORDS and (not in_article or words <= PART_WORDS | HOLDER_WORDS) or "header" in words and not in_article:
                return True
    return False


def page_blocks(html: str) -> list[Block]:
    """The blocks of a page in order. Missing end tags and cut-off pages are allowed."""
    blocks, block = [], Block()
    open_elements: list[tuple[str, bool, int]] = []  # name, outside the article, number of the article
    articles, links, place = 0, 0, 0
    while place < len(html):
        tag = _TAG.search(html, place)
        text = html[place:tag.start() if tag else len(html)]
        if text:
            text = unescape(text)
            block.pieces.append(text)
            if links:
                block.linked += len(" ".join(text.split()))
        if not tag:
            break
        place = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "a":
                links = 0 if tag[1] else 1
            elif name == "br":
                block.pieces.append(" ")
            continue
        if name in SKIPPED:
            if not tag[1] and not tag[3].endswith("/"):
                end = re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.I).search(html, place)
                place = end.end() if end else len(html)
            continue
        if tag[1]:
            for depth in range(len(open_elements) - 1, -1, -1):
                if open_elements[depth][0] == name:
                    del open_elements[depth:]
                    break
        elif name not in VOID and name != "p":
            _, outside, article = open_elements[-1] if open_elements else ("", False, 0)
            if name in ARTICLE and not outside:
                articles += 1
                article = articles
            open_elements.append((name, outside or _names_other_part(name, tag[3], bool(article)), article))
        _, outside, article = open_elements[-1] if open_elements else ("", False, 0)
        if name == "p" and not tag[1]:
            outside = outside or _names_other_part(name, tag[3], bool(article))
        blocks.append(block)
        links = 0
        block = Block(outside=outside, article=article)
    blocks.append(block)
    return blocks


def main_text(html: str | None) -> str:
    """The article of a page: one line for each block, white space inside a block as one blank."""
    found = [(text, block) for block in page_blocks(html or "") if (text := " ".join("".join(block.pieces).split()))]
    known_language = any(stop_share(text) >= STOP_SHARE for text, block in found if not block.outside and len(text) >= SHORT_CHARS)
    labels = [block.label(text, known_language) for text, block in found]
    kept = []
    for i, (text, block) in enumerate(found):
        label = labels[i]
        if label is None:
            near = []
            for step in (-1, 1):
                at = i + step
                while 0 <= at < len(found) and (labels[at] is None or found[at][1].article != block.article):
                    at += step
                if 0 <= at < len(found):
                    near.append((abs(at - i), not labels[at]))
            # Inside an article element, what no decided block speaks against belongs to it.
            label = not min(near)[1] if near else bool(block.article)
            if block.article and not label:
                label = not all(other for _, other in near) or not block.linked
        if label:
            kept.append(text)
    return "\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) for every row of ``pages``.

    Other columns are ignored. A null, empty or article-free page has an empty text.
    """

    def extract(batches):
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    columns = [F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")]
    return pages.select(*columns).mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
