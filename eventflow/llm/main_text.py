"""Extract the main text of web pages with two passes of block rules.

A page is cut into blocks at block-level tags.  The first pass decides clear
cases: blocks inside menus, footers, forms, adverts, comments and the like are
out, as are blocks made of links; long blocks are judged by how many of their
words are stop words.  In the second pass, the short blocks still open take the
label of the nearest decided neighbour, and stay out between unlike ones at equal
distance unless they are headings.

Standing in ``<article>`` or ``<main>`` speaks for a block: there, long blocks with
few stop words (code, other languages) stay open, and open blocks are out only between
blocks that are.  An article much smaller than the running text elsewhere is a mere card.

Class names and ids such as ``sidebar`` mark an element as no part of the main text,
unless it is itself an article or holds most of the page's running text.

Null and empty pages, and pages without main text, give an empty string.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession

from eventflow.llm.tokens import Texts, map_texts
from eventflow.sources.tables import read_table

MAX_LINK_SHARE = 0.5
MIN_STOP_SHARE = 0.15
MIN_JUDGED_WORDS = 12
MAX_CARD_SHARE = 0.2
# An element with more of the running text than this is a frame around the main text, whatever its name.
# Readers' comments may well be longer than the article.
MAX_NAMED_SHARE, MAX_COMMENTS_SHARE = 0.5, 0.9

# Frequent small words of English, German, French and Spanish.
STOP_WORDS = frozenset((
    "a an and are as at be been but by for from had has have he her his i in is it its not of on or she that the "
    "their they this to was we were which will with you "
    "auch auf aus bei das dem den der des die durch ein eine einer er es für hat ich im ist mit nicht sich sie sind "
    "und von war werden wie wird zu zum zur "
    "au aux avec ce cette dans de du elle en est et il ils je la le les mais ne nous ou par pas plus pour que qui sa "
    "se son sont sur un une "
    "al como con del el ella era esta este fue ha las lo los más no o para pero por su sus también una y").split())

BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead title tr ul".split())
_HIDDEN = frozenset("head title script style noscript template svg math iframe object select option textarea button".split())
_CHROME = frozenset("nav aside footer form menu dialog".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_CHROME_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
# Parts of class names and ids that mark what is not the article.
_CHROME_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs byline comment comments consent cookie "
    "cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notification "
    "pagination popup promo promoted promotion related replies respond share sharing sidebar signup social sponsor "
    "sponsored subscribe tags teaser toolbar widget".split())
_COMMENT_NAMES = frozenset("comment comments disqus replies respond".split())
_MAIN_NAMES = frozenset("articlebody storybody".split())
_NAME_PART = re.compile(r"[a-z0-9]+")


@dataclass
class Block:
    text: str
    words: int
    linked: int
    chrome: bool
    main: bool
    heading: bool
    named: tuple[tuple[int, float], ...] = ()  # elements around it whose names mark them, each with the share it may hold


@dataclass
class _Open:
    tag: str
    hidden: bool
    chrome: bool
    main: bool
    named: tuple[tuple[int, float], ...] = ()


@dataclass
class _Gathered:
    parts: list[str] = field(default_factory=list)
    linked: int = 0


class BlockParser(HTMLParser):
    """Collects the visible blocks of a page with the kind of place they stand in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open = [_Open("", False, False, False)]
        self._now = _Gathered()
        self._in_link = self._in_heading = False
        self._n_named = 0

    def end_block(self) -> None:
        words = "".join(self._now.parts).split()
        if words:
            place = self._open[-1]
            self.blocks.append(Block(" ".join(words), len(words), self._now.linked, place.chrome, place.main,
                                     self._in_heading, place.named))
        self._now = _Gathered()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            self._in_heading = tag[0] == "h" and tag[1:].isdigit()
        if tag == "a":
            self._in_link = True
        if tag in _VOID or (tag not in BLOCK_TAGS and tag not in _HIDDEN and tag != "span"):
            return
        if tag in ("p", "li", "td", "tr", "dd", "dt", "option") and self._open[-1].tag == tag:
            self._open.pop()  # these need no closing tag
        own, given = self._open[-1], {k: (v or "") for k, v in attrs}
        if tag == "body":
            own = self._open[0]
        names = set(_NAME_PART.findall(f"{given.get('class', '')} {given.get('id', '')}".lower()))
        article = tag in ("article", "main") or given.get("role") in ("main", "article") or bool(names & _MAIN_NAMES)
        main = own.main or article
        chrome = own.chrome or tag in _CHROME or (tag == "header" and not own.main) or given.get("role") in _CHROME_ROLES
        named = own.named
        if names & _CHROME_NAMES and not article and tag not in ("body", "html"):
            self._n_named += 1
            named += ((self._n_named, MAX_NAMED_SHARE if names & _CHROME_NAMES - _COMMENT_NAMES else MAX_COMMENTS_SHARE),)
        hidden = (own.hidden or tag in _HIDDEN or "hidden" in given or given.get("aria-hidden") == "true"
                  or "display:none" in given.get("style", "").replace(" ", "").lower())
        self._open.append(_Open(tag, hidden, chrome, main, named))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            self._in_heading = False
        if tag == "a":
            self._in_link = False
        for i in range(len(self._open) - 1, max(0, len(self._open) - 200), -1):
            if self._open[i].tag == tag:
                del self._open[i:]
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1].hidden:
            self._now.parts.append(data)
            if self._in_link:
                self._now.linked += len(data.split())


def _links(b: Block) -> bool:
    return b.linked > MAX_LINK_SHARE * b.words and (b.words > 2 or not b.main)


def _apply_names(blocks: list[Block]) -> None:
    """Mark the blocks in elements with telling names, except those that hold most of the article or running text."""
    text = [b for b in blocks if not b.chrome and not _links(b)]
    articles = [b for b in text if b.main]
    running = [b for b in text if b.words >= MIN_JUDGED_WORDS]
    words = lambda some: sum(b.words for b in some)
    if articles and words(articles) >= MAX_CARD_SHARE * words(b for b in running if not b.main):
        text = articles
    else:
        text = running or text
    total, held = words(text), Counter()
    for b in text:
        for element, _ in b.named:
            held[element] += b.words
    for b in blocks:
        b.chrome = b.chrome or any(held[element] <= share * total for element, share in b.named)


def _nearest(labels: list[bool | None], edge: bool) -> list[tuple[int, bool]]:
    """Distance and label of the last decided block up to each block, or ``edge``."""
    found, near = [], (len(labels) + 1, edge)
    for label in labels:
        near = (0, label) if label is not None else (near[0] + 1, near[1])
        found.append(near)
    return found


def decide(blocks: list[Block]) -> list[bool]:
    """Which blocks belong to the main text."""
    _apply_names(blocks)
    first: list[bool | None] = []
    for b in blocks:
        if b.chrome or _links(b):
            first.append(False)
        elif b.words < MIN_JUDGED_WORDS:
            first.append(None)
        else:
            stops = sum(w.strip(".,;:!?\"'()").lower() in STOP_WORDS for w in b.text.split())
            first.append(True if stops >= MIN_STOP_SHARE * b.words else None if b.main else False)
    elsewhere = sum(b.words for b, label in zip(blocks, first) if label and not b.main)
    article = sum(b.words for b, label in zip(blocks, first) if b.main and label is not False)
    chosen = [False] * len(blocks)
    for main in (False, True):
        # What stands outside an article says nothing about the blocks in it, nor do adverts and the like within.
        own = [i for i, b in enumerate(blocks) if b.main == main and not (main and b.chrome)]
        labels = [first[i] for i in own]
        edge = main and article >= MAX_CARD_SHARE * elsewhere
        after = _nearest(labels[::-1], edge)[::-1]
        for i, x, y in zip(own, _nearest(labels, edge), after):
            if main:
                chosen[i] = x[1] or y[1]  # both are its own label if it is decided
            elif blocks[i].heading and y[0]:
                chosen[i] = y[1]  # a heading belongs to what follows it
            else:
                chosen[i] = x[1] if x[0] < y[0] else y[1] if y[0] < x[0] else x[1] and y[1]
    return chosen


def main_text(html: str) -> str:
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return " ".join(b.text for b, ok in zip(parser.blocks, decide(parser.blocks)) if ok)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per page: ``page_id``, ``url``, main ``text`` and its length ``n_chars``."""
    def work(texts: Texts) -> dict:
        made = [main_text(texts.text(i)) for i in range(len(texts))]
        return {"text": made, "n_chars": [len(t) for t in made]}

    return map_texts(pages, ["page_id", "url"], work, "text string, n_chars long", text="html")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
