"""Main text of web pages, with the templates of their sites removed."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tripmart.llm.runs import checkpointed, joined

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style template noscript iframe object svg annotation annotation-xml title textarea select".split())
FURNITURE = frozenset("head nav header footer aside button menu dialog".split()) | RAW
CONTENT = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl li dt dd blockquote pre table thead tbody tfoot tr td th figure figcaption".split())
BLOCKS = CONTENT | FURNITURE | frozenset("html body main article section div form address details summary hr fieldset caption".split())
# Tags whose end may be left out: a start tag of the set closes the open one.
CLOSED_BY = {
    "p": BLOCKS,
    "li": frozenset({"li"}),
    "dt": frozenset({"dt", "dd"}),
    "dd": frozenset({"dt", "dd"}),
    "td": frozenset({"td", "th", "tr", "tbody", "tfoot"}),
    "th": frozenset({"td", "th", "tr", "tbody", "tfoot"}),
    "tr": frozenset({"tr", "tbody", "tfoot"}),
    "option": frozenset({"option"}),
}
FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
# Words of class and id values that mark an element as no part of the article.
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner sponsored promo cookie cookies consent notice newsletter subscribe "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar footer masthead related share sharing social "
    "comment comments respond disqus popup modal login signup".split()
)
TOKEN, BROKEN_TOKEN = (
    re.compile(
        r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)"
        rf"((?:[^>\"'{less}]|\"[^\"{less}]*\"|'[^'{less}]*')*+)>",
        re.S,
    )
    for less in ("", "<")
)
ATTRIBUTE = re.compile(r"([^\s=/\"']+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")
SPACE = re.compile(r"\s+")
TAG_START = re.compile("</?[a-zA-Z]")

MIN_PAGES = 4
MOST = 0.75  # of a page's text: a subtree with more is what the page is about, however often it recurs
TEASER = 0.25  # of a page's text: an article with less does not tell where the main text is


class Element:
    """An element of a page: its tag, its children (elements and strings), and
    whether markup alone shows that it is no part of the article."""

    __slots__ = ("tag", "children", "furniture", "hash", "size")

    def __init__(self, tag: str, attributes: str = "") -> None:
        self.tag = tag
        self.children: list[Element | str] = []
        self.furniture = tag in FURNITURE or tag == "form" or bool(attributes) and tag not in ("html", "body") and _marked(attributes)
        self.hash = self.size = 0


def _marked(attributes: str) -> bool:
    for name, *values in ATTRIBUTE.findall(attributes):
        words = set(re.split(r"[^a-z0-9]+", "".join(values).lower()))
        if name.lower() in ("class", "id") and words & FURNITURE_WORDS or name.lower() == "role" and words & FURNITURE_ROLES:
            return True
    return bool(re.search(r"(?:^|\s)hidden(?:\s|=|$)", attributes))


def parse(html: str) -> Element:
    """The element tree of a page. Unclosed and stray tags are tolerated: once a tag
    has no end, the rest of the page is read with tags that end before the next one
    starts, and a mere ``<`` is text. This takes time in proportion to the page."""
    root = Element("html")
    stack, at, token, opened = [root], 0, TOKEN, Counter()
    while (start := html.find("<", at)) >= 0:
        match = token.match(html, start)
        if not match and token is TOKEN and TAG_START.match(html, start):
            token = BROKEN_TOKEN
            match = token.match(html, start)
        if start > at or not match:
            stack[-1].children.append(html[at : start + (not match)])
        if not match:
            at = start + 1
            continue
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if match[1]:
            if opened[tag]:
                while (closed := stack.pop().tag) != tag:
                    opened[closed] -= 1
                opened[tag] -= 1
            continue
        while len(stack) > 1 and tag in CLOSED_BY.get(stack[-1].tag, ()):
            opened[stack.pop().tag] -= 1
        if tag in BLOCKS:  # a block also ends a paragraph that is open around inline tags
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == "p":
                    opened.subtract(e.tag for e in stack[depth:])
                    del stack[depth:]
                    break
                if stack[depth].tag in BLOCKS:
                    break
        element = Element(tag, match[3])
        stack[-1].children.append(element)
        if tag in RAW and not match[3].endswith("/"):
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in VOID:
            stack.append(element)
            opened[tag] += 1
    if at < len(html):
        stack[-1].children.append(html[at:])
    spare_article(root)
    return root


def spare_article(root: Element) -> None:
    """Measure the text of every element, and take back the marks of those around the
    article: a class may say ``has-sidebar`` of the whole page. The article is the
    largest ``article`` or, without any, ``main``; if that holds little of the text,
    elements that hold most of it are spared instead."""
    order, waiting = [], [root]
    while waiting:
        element = waiting.pop()
        order.append(element)
        waiting += [c for c in element.children if isinstance(c, Element) and c.tag not in FURNITURE]
    for element in reversed(order):
        element.size = sum(len(c.strip()) if isinstance(c, str) else c.size for c in element.children)
    marked = [e for e in order if e.furniture]
    if not marked:
        return
    articles = [e for e in order if e.tag == "article"] or [e for e in order if e.tag == "main"]
    article = max(articles, key=lambda e: e.size, default=None)
    if article is None or article.size < TEASER * root.size:
        around = {id(e) for e in order if e.size > root.size / 2}
    else:
        around = {id(article)}
        for element in reversed(order):
            if any(id(c) in around for c in element.children):
                around.add(id(element))
    for element in marked:
        if id(element) in around:
            element.furniture = False


def outermost(root: Element, tag: str, templates: frozenset[int]) -> list[Element]:
    """The outermost elements of a tag that are no furniture and in no template, in
    page order."""
    found, waiting = [], [root]
    while waiting:
        element = waiting.pop()
        if element.furniture or element.hash in templates:
            continue
        if element.tag == tag:
            found.append(element)
        else:
            waiting += [c for c in reversed(element.children) if isinstance(c, Element)]
    return found


def hash_subtrees(root: Element) -> set[int]:
    """Set the hash of every element with text, and return those of the subtrees
    that may be templates. The hash covers tags and text, not attributes. Menus,
    footers and the like count as wholes; their hashes never equal those of other
    elements, so an article may hold the words of a teaser, and other elements are
    hashed without them. Inside an article, headings, lists, tables and paragraphs are
    its content and never templates."""
    found, waiting = set(), [(root, False, False, False)]
    while waiting:
        element, inside, within_furniture, ready = waiting.pop()
        whole = within_furniture or element.furniture
        if not ready:
            waiting.append((element, inside, within_furniture, True))
            within = inside or element.tag in ("article", "main")
            waiting += [(c, within, whole, False) for c in element.children if isinstance(c, Element)]
            continue
        parts = [SPACE.sub(" ", c).strip() if isinstance(c, str) else f"\x00{c.hash}" if c.hash and (whole or not c.furniture) else "" for c in element.children]
        if any(parts):
            element.hash = xxh64_intdigest("\x01".join(["\x02" * whole + element.tag, *parts]).encode("utf-8", "surrogatepass")) | 1
            block = element.tag in BLOCKS and element.tag not in ("html", "body") and not (inside and element.tag in CONTENT)
            if not within_furniture and (element.furniture or block):
                found.add(element.hash)
    return found


def without_main_part(root: Element, templates: frozenset[int]) -> frozenset[int]:
    """``templates`` less the subtrees that hold most of the page's text, and less all
    that these consist of: the same article may stand at several addresses."""
    waiting, kept = [(root, False)], set()
    while waiting:
        element, inside = waiting.pop()
        inside = inside or element.hash in templates and element.size > MOST * root.size
        if inside:
            kept.add(element.hash)
        waiting += [(c, inside) for c in element.children if isinstance(c, Element)]
    return templates - kept


def block_texts(top: Element, templates: frozenset[int]) -> list[str]:
    """Texts of the blocks below ``top`` in page order, without furniture and
    without subtrees whose hash is in ``templates``."""
    blocks: list[str] = []
    line: list[str] = []

    def end_block() -> None:
        if text := SPACE.sub(" ", unescape("".join(line))).strip():
            blocks.append(text)
        line.clear()

    waiting: list[Element | str | None] = [top]
    while waiting:
        node = waiting.pop()
        if node is None:
            end_block()
        elif isinstance(node, str):
            line.append(node)
        elif node.tag == "br":
            line.append(" ")
        elif not node.furniture and node.hash not in templates:
            if node.tag in BLOCKS:
                end_block()
                waiting.append(None)
            waiting += reversed(node.children)
        elif node.tag in BLOCKS:
            end_block()
    end_block()
    return blocks


def article_text(root: Element, templates: frozenset[int]) -> str:
    """The text of a page's main or article elements, whichever hold more once the
    templates are gone; that of the whole page if it has neither."""
    marked = [tops for tag in ("main", "article") if (tops := outermost(root, tag, templates))] or [[root]]
    return max(("\n".join(b for top in tops for b in block_texts(top, templates)) for tops in marked), key=len)


def _candidates(html: str) -> tuple[list[int], int]:
    """Hashes of the subtrees of a page that may be templates, and a hash of its text."""
    root = parse(html)
    hashes = hash_subtrees(root)
    return sorted(hashes), xxh64_intdigest("\n".join(block_texts(root, frozenset())).encode("utf-8", "surrogatepass"))


def _signed(number: int) -> int:
    return number - 2**64 if number >= 2**63 else number


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", min_pages: int = MIN_PAGES) -> DataFrame:
    """Extract the article of every page.

    Returns ``id, url, text``, one row per row of ``pages``: the blocks of the main
    text in page order, joined by line feeds, with character references decoded and
    white space collapsed. Null or empty pages give an empty text.

    Templates go first, by repetition: the subtrees of the whole page are hashed, menus
    and footers included, and those that occur on at least ``min_pages`` different
    pages of a host are deleted from all its pages. Pages of the same text count once,
    so copies of an article do not make it a template. In what is left, scripts, menus,
    forms, comments and the like go by their tags, roles, classes and ids, but never an
    element around the article itself.
    Ids are taken to be unique; pages without an id keep their templates.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    given = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), host.alias("host"), F.col(html_col).cast("string").alias("html"))

    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_candidates(h.as_py() or "") for h in batch.column(2)]
            hashes = pa.array([[_signed(h) for h in hs] for hs, _ in found], pa.list_(pa.int64()))
            texts = pa.array([_signed(t) for _, t in found], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts, hashes], ["id", "host", "page", "hashes"])

    seen = checkpointed(given.select("id", "host", "html").mapInArrow(subtrees, "id long, host string, page long, hashes array<long>"))
    each = seen.select("id", "page", "host", F.explode("hashes").alias("hash")).select("id", "page", "hash", F.xxhash64("host", "hash").alias("subtree"))
    templates = each.select("subtree", "page").distinct().groupBy("subtree").count().where(F.col("count") >= min_pages).select("subtree")
    # A large host's menu stands on a great part of all pages.
    to_remove = joined(each.select("id", "hash", "subtree"), templates, "subtree").groupBy("id").agg(F.collect_set("hash").alias("templates"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, remove in zip(batch.column(2), batch.column(3)):
                root = parse(html.as_py() or "")
                if remove.as_py():
                    hash_subtrees(root)
                templates = without_main_part(root, frozenset(h % 2**64 for h in remove.as_py() or ()))
                texts.append(article_text(root, templates))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["id", "url", "text"])

    judged = given.join(to_remove, "id", "left").select("id", "url", "html", "templates")
    return judged.mapInArrow(extract, "id long, url string, text string")
