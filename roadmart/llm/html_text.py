"""Main text of web pages by consensus over the pages of a host.

Every page's containers are scored by how much running text they hold. A
container is named by its path of tags and classes, with numbers generalised, so
that the same place of a template has one name on all pages. The pages of a host
vote on the paths; the texts are then taken from the winning path, also on pages
where the article is too short to stand out.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

#: Elements that never hold article text, and classes, ids or roles that mark such parts.
LEFT_OUT = {"nav", "footer", "aside", "form", "script", "style", "noscript", "template", "iframe", "svg", "button", "select",
            "textarea", "title", "head", "object", "canvas", "dialog", "menu", "audio", "video", "math"}
ASIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|side-?bar|aside|nav\w*|menu\w*|breadcrumbs?|footer|"
    r"masthead|site-?header|page-?header|top-?bar|cookies?|consent|gdpr|notice|alert|popup|pop-?up|modal|overlay|newsletter|subscribe|signup|"
    r"comments?|comment-?\w*|respond|replies|disqus|related|recommend\w*|more-?stories|share|sharing|social|widget|pagination|pager|"
    r"search|login|contentinfo|navigation|complementary|hidden|sr-only)(?:$|[\s_-])", re.I)
#: Class names that say how a page is laid out, such as has-sidebar, comments-open and overflow-hidden, mark no such part.
LAYOUT = re.compile(r"^(?:has|with|without|no|is|overflow|supports)[_-]|[_-](?:open|closed|enabled|disabled|layout|template)$", re.I)
CONTAINERS = {"body", "article", "main", "section", "div", "td", "center"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
#: A paragraph left open ends where one of these begins; a list item or cell where the next one does.
CLOSED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>?", re.S)
_MARKS = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
_DIGITS = re.compile(r"\d+")
#: Likelihood of an element to be the article, before its text is seen.
_PRIOR = {"article": 1.6, "main": 1.3, "body": 0.8}
_CONTENT = re.compile(r"article|content|post|entry|story|main|text", re.I)


@dataclass
class Block:
    """A run of text between block elements, and the containers around it."""

    text: str
    containers: tuple[str, ...]
    linked: int


@dataclass
class _Open:
    tag: str
    path: str
    left_out: bool
    container: bool


@dataclass
class _Page:
    blocks: list[Block] = field(default_factory=list)
    stack: list[_Open] = field(default_factory=list)
    held: list[str] = field(default_factory=list)
    linked: int = 0

    def end_block(self) -> None:
        text = " ".join(unescape("".join(self.held)).split())
        if text:
            self.blocks.append(Block(text, tuple(o.path for o in self.stack if o.container), min(self.linked, len(text))))
        self.held, self.linked = [], 0

    def close(self, tag: str) -> None:
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return
            if self.stack[i].tag in CONTAINERS and tag not in CONTAINERS | LEFT_OUT | {"html", "ul", "ol", "table"}:
                return


def blocks(html: str | None) -> list[Block]:
    """The visible text blocks of a page in order, without those in left-out parts. Tolerates unclosed elements."""
    page, at, html = _Page(), 0, html or ""
    while at < len(html):
        tag = _TOKEN.search(html, at)
        text = html[at: tag.start() if tag else len(html)]
        if text and not (page.stack and page.stack[-1].left_out):
            page.held.append(text)
            if any(o.tag == "a" for o in page.stack[-3:]):
                page.linked += len(text)
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name == "br":
            page.held.append(" ")
            continue
        if name not in INLINE:
            page.end_block()
        if tag[1]:
            page.close(name)
            continue
        if name in RAW:
            end = re.compile(rf"</{name}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if name in EMPTY or tag[3].endswith("/"):
            continue
        if name not in INLINE and any(o.tag == "p" for o in page.stack):
            page.close("p")
        if name in CLOSED_BY_NEXT:
            for other in CLOSED_BY_NEXT[name]:
                if page.stack and page.stack[-1].tag == other:
                    page.close(other)
        page.stack.append(_opened(page.stack, name, tag[3]))
    page.end_block()
    return page.blocks


def _opened(stack: list[_Open], name: str, attributes: str) -> _Open:
    above = stack[-1] if stack else _Open("", "", False, False)
    marks = {k.lower(): (v or "").strip("\"'") for k, v in _MARKS.findall(attributes)} if attributes.strip() else {}
    inside_article = any(o.tag in ("article", "main") for o in stack)
    left_out = above.left_out or name in LEFT_OUT or (name == "header" and not inside_article) or "hidden" in marks \
        or marks.get("aria-hidden") == "true" or (name not in ("html", "body", "article", "main") and any(
            ASIDE.search(mark) and not LAYOUT.search(mark) for k in ("class", "id", "role") for mark in marks.get(k, "").split()))
    if name in INLINE:
        return _Open(name, above.path, left_out, False)
    classes = ".".join(sorted(_DIGITS.sub("#", marks.get("class", "")).split()))
    return _Open(name, f"{above.path}>{name}" + (f".{classes}" if classes else ""), left_out, name in CONTAINERS)


def container_scores(found: list[Block]) -> dict[str, float]:
    """How much running text each container path of a page holds, less its stray lines and links; the best has 1."""
    running, stray = defaultdict(float), defaultdict(float)
    for b in found:
        good = b.text[-1] in ".!?…\"”" or len(b.text) > 80
        for path in set(b.containers):
            running[path] += (len(b.text) - b.linked) * (1.0 if good else 0.3)
            stray[path] += b.linked + (0 if good else 0.7 * len(b.text))
    scores = {}
    for path, text in running.items():
        last = path.rpartition(">")[2]
        prior = _PRIOR.get(last.partition(".")[0], 1.15 if _CONTENT.search(last) else 1.0)
        scores[path] = prior * text * text / (text + stray[path] + 1)
    most = max(scores.values(), default=0)
    return {p: s / most for p, s in scores.items()} if most else {}


def text_of(found: list[Block], ranked: list[str]) -> str:
    """The blocks inside the first of the ranked paths that the page has; without one, inside its own best container."""
    present = {p for b in found for p in b.containers}
    chosen = next((p for p in ranked if p in present), None)
    if chosen is None and present:
        own = container_scores(found)
        chosen = max(own, key=lambda p: (own[p], p)) if own else None
    return " ".join(b.text for b in found if chosen is None or chosen in b.containers)


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes, pages = defaultdict(float), defaultdict(int)
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            for path, score in container_scores(blocks(html)).items():
                votes[host, path] += score
                pages[host, path] += 1
        yield pa.RecordBatch.from_arrays([pa.array([h for h, _ in votes], pa.string()), pa.array([p for _, p in votes], pa.string()),
                                          pa.array(list(votes.values()), pa.float64()), pa.array(list(pages.values()), pa.int64())],
                                         names=["host", "path", "votes", "pages"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text_of(blocks(html), ranked or []) for html, ranked in
                 zip(batch.column("html").to_pylist(), batch.column("paths").to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            names=["page_id", "url", "text", "n_chars"])


def host_of(url: str) -> F.Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/@?#]*@)?([^/:?#]+)", 1)), F.lit(""))


def extract_text(pages: DataFrame, ranks: int = 20) -> DataFrame:
    """The main text of every page (page_id, url, html) and its number of characters.

    Character references are decoded, white space inside a block becomes one
    space, blocks are joined by one space. A page without html, or without text
    outside menus, adverts and the like, has an empty text. Pages without a
    readable url vote together. Other columns are ignored.

    A host can have several page templates. Its ``ranks`` paths with the most
    votes stay, in the order of their votes per page that has the path, and
    each page takes the first that it has; a page of a rarer template uses its
    own best container.
    """
    pages = pages.select("page_id", "url", "html", host_of("url").alias("host"))
    votes = (pages.select("host", "html").mapInArrow(_votes, "host string, path string, votes double, pages long")
             .groupBy("host", "path").agg(F.sum("votes").alias("votes"), F.sum("pages").alias("pages")))
    order = Window.partitionBy("host").orderBy(F.desc("votes"), "path")
    # A fifth of a page without votes keeps the paths of single odd pages behind those of a template.
    share = (-F.col("votes") / (F.col("pages") + 0.2)).alias("share")
    best = (votes.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= ranks)
            .groupBy("host").agg(F.array_sort(F.collect_list(F.struct(share, "rank", "path"))).alias("paths"))
            .select("host", F.col("paths.path").alias("paths")))
    return pages.join(best, "host", "left").select("page_id", "url", "html", "paths").mapInArrow(
        _texts, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
