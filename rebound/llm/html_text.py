"""The main text of web pages, found by scoring the containers of their paragraphs."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose content is never part of an article's text.
DROPPED = frozenset("script style noscript template iframe object svg canvas video audio select button "
                    "nav footer aside menu dialog head title".split())
# What a page's head may hold; anything else begins the body, whether or not the head was closed.
IN_HEAD = frozenset("base link meta title script style noscript template head".split())
# Elements that begin and end a block of text.
BLOCKS = frozenset("address article blockquote body center dd details div dl dt fieldset figcaption figure form h1 h2 h3 h4 "
                   "h5 h6 header hgroup html li main ol p pre section summary table tbody td tfoot th thead tr ul".split())
# A new one of the first kind ends an open one of the second kind.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
# Words of names that mark page furniture.
FURNITURE = frozenset("ad ads advert adverts advertisement advertisements advertising banner banners branding breadcrumb breadcrumbs "
                      "consent cookie cookies copyright footer gdpr logo masthead menu menus modal more nav navbar navigation newsletter notice "
                      "notices popup promo promos search share sharing sidebar sidebars signup social subscribe tagline toolbar widget widgets".split())
# Those of texts by others, which may be longer than the article.
OTHERS = frozenset("comment comments commentlist disqus promoted recommended related replies reply respond responses sponsor sponsored sponsors".split())
# Words that say nothing about an element's content: a name made of these and the ones above is
# furniture's, as in "site-footer" and "related-posts", but "related-work" is a text's own.
LAYOUT = frozenset("alert area article articles bar block body bottom box btn button buttons col column container content entry form global "
                   "group header holder icons inner item items left link links list main media outer page panel post posts primary right row "
                   "secondary section site stories story text thread title tools top wrap wrapper".split())
SITE_NAMES = frozenset("site-title site-name site-header site-description".split())
FURNITURE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar".split())
# Elements that hold text of their own. Page builders make their ids from that text.
TEXT_TAGS = frozenset("p pre blockquote h1 h2 h3 h4 h5 h6 li dt dd td th figcaption summary".split())
HEADINGS = {f"h{level}": level for level in range(1, 7)}
WHOLE_PAGE = ("", "html", "body")
#: Unlinked characters of a block that is a paragraph of running text, at least.
RUNNING = 80
_SPACE = re.compile(r"\s+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_SENTENCE = re.compile(r"""[.!?:;\u2026]["')\]\u00bb\u2019\u201d]*$""")
_LEGAL = re.compile(r"^\W*(?:\u00a9|\(c\)|copyright\b)|\ball rights reserved\b", re.I)


def furniture_mark(tag: str, marks: dict[str, str]) -> str:
    """Whether an element's class and id name page furniture: "", "weak" or, for names that are nothing else, "strong"."""
    if tag in ("html", "body", "article", "main"):
        return ""
    strength = "strong" if tag == "form" else ""
    for name in (marks.get("class", "") + ("" if tag in TEXT_TAGS else " " + marks.get("id", ""))).split():
        words = {w.lower() for w in _NAME_WORD.findall(name)}
        if words & OTHERS and words <= OTHERS | FURNITURE | LAYOUT or words and words <= FURNITURE or name.lower() in SITE_NAMES:
            return "strong"
        if words & FURNITURE and words <= FURNITURE | LAYOUT:
            strength = strength or "weak"
    return strength


class Node:
    """An element and what is known of the text in it."""

    __slots__ = ("tag", "parent", "dropped", "mark", "score", "text", "links", "running", "reads", "legal", "heading", "core")

    def __init__(self, tag: str, parent: Node | None, dropped: bool, mark: str = ""):
        self.tag, self.parent, self.dropped, self.mark = tag, parent, dropped, mark
        self.score = 0.0
        self.clear()

    def clear(self) -> None:
        self.text = self.links = 0  # characters below it, and those of them in links
        self.running = 0  # blocks of running text
        self.reads = self.legal = self.core = False  # holds a sentence, a copyright line, the marked main part
        self.heading = 9  # level of its highest heading

    def take(self, text: str, linked: int) -> None:
        """Count a block that lies directly in the element."""
        self.text += len(text)
        self.links += linked
        self.running += len(text) - linked >= RUNNING
        self.legal |= bool(_LEGAL.search(text)) and len(text) < 3 * RUNNING
        self.reads |= 2 * linked < len(text) and (bool(_SENTENCE.search(text)) or self.tag in ("li", "dd", "td"))
        self.heading = min(self.heading, HEADINGS.get(self.tag, 9))

    def take_all(self, other: Node) -> None:
        """Count all that an element in it holds."""
        self.text += other.text
        self.links += other.links
        self.running += other.running
        self.legal |= other.legal
        self.reads |= other.reads
        self.core |= other.core
        self.heading = min(self.heading, other.heading)

    @property
    def link_density(self) -> float:
        return self.links / self.text if self.text else 0.0


Block = tuple[Node, str, int]  # innermost element, text, characters in links


class PageTree(HTMLParser):
    """Reads a page into its text blocks and the elements around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("", None, False)
        self.open = [self.root]
        self.nodes = [self.root]  # an element comes after the one around it
        self.blocks: list[Block] = []
        self._open_tags: Counter[str] = Counter()
        self._text: list[str] = []
        self._linked = 0
        self._in_link = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._close("head")
        if tag in BLOCKS:
            self.end_block()
            if self.open[-1].tag == "p":  # a paragraph ends where another block begins
                self._close("p")
            for ended in ENDED_BY.get(tag, ()):
                if self.open[-1].tag == ended:
                    self._close(ended)
        elif tag in DROPPED:
            self.end_block()
        else:  # runs on within its block
            self._in_link += tag == "a"
            if tag == "br":
                self._text.append(" ")
            return
        parent = self.open[-1]
        marks = {name: value or "" for name, value in attrs}
        node = Node(tag, parent, parent.dropped or tag in DROPPED or self._is_furniture(tag, marks), furniture_mark(tag, marks))
        self.nodes.append(node)
        self.open.append(node)
        self._open_tags[tag] += 1

    def _is_furniture(self, tag: str, marks: dict[str, str]) -> bool:
        """Whether the element is certainly something else than the article."""
        if tag in ("html", "body", "article", "main"):
            return False
        if tag == "header" and not self._open_tags["article"] and not self._open_tags["main"]:
            return True
        return "hidden" in marks or marks.get("aria-hidden") == "true" or marks.get("role", "").lower() in FURNITURE_ROLES

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = max(0, self._in_link - 1)
        elif tag in BLOCKS or tag in DROPPED:
            self.end_block()
            self._close(tag)

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and what is open in it; ignore an end without a start."""
        while self._open_tags[tag]:
            closed = self.open.pop().tag
            self._open_tags[closed] -= 1
            if closed == tag:
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self._close("head")
        if not self.open[-1].dropped:
            self._text.append(data)
            if self._in_link:
                self._linked += len(data.strip())

    def end_block(self) -> None:
        """Keep the text since the last block's edge as a block of the innermost element."""
        if self._text:
            if text := _SPACE.sub(" ", "".join(self._text)).strip():
                self.blocks.append((self.open[-1], text, min(self._linked, len(text))))
            self._text.clear()
            self._linked = 0


def count_text(nodes: list[Node], blocks: list[Block]) -> None:
    """Give every element the figures of all blocks in it."""
    for node in nodes:
        node.clear()
    for node, text, linked in blocks:
        node.take(text, linked)
    for node in reversed(nodes):
        if node.parent:
            node.parent.take_all(node)


def without_furniture(nodes: list[Node], blocks: list[Block]) -> list[Block]:
    """The blocks outside elements whose class or id marks furniture.

    An element that holds most of the page's unlinked text is the article's frame and
    stays, whatever its name; only the furniture inside it goes. Where a page has text
    in a ``main`` element, or else in ``article`` elements, just that text counts.
    Comments, related pages and forms can outweigh a short article, so they stay only if
    no running text lies outside them.
    """
    for strength in ("strong", "weak"):
        if not any(node.mark == strength for node in nodes):
            continue
        count_text(nodes, blocks)
        core = next((tag for tag in ("main", "article") if any(n.tag == tag and n.text > n.links for n in nodes)), "")
        within = {n for n in nodes if n.tag == core}
        for node in nodes:  # the outermost ones of the main part, then all inside them
            node.core = node in within or bool(node.parent and node.parent.core)
        tops = [n for n in nodes if n.core and not (n.parent and n.parent.core)]
        size, running = sum(n.text - n.links for n in tops), sum(n.running for n in tops)
        frames = set()
        for top in tops:
            while (top := top.parent) and top not in frames:
                frames.add(top)
        # Inner ones first; what they take away no longer counts for those around them.
        lost: Counter[Node] = Counter()
        lost_running: Counter[Node] = Counter()
        gone = set()
        for node in reversed(nodes):
            own, own_running = node.text - node.links - lost[node], node.running - lost_running[node]
            if node.mark == strength and node not in frames:
                framing = 2 * own > size and (strength == "weak" or own_running == running)
                if not (node.core and framing):
                    gone.add(node)
                    lost[node], lost_running[node] = node.text - node.links, node.running
                    if node.core:
                        size, running = size - own, running - own_running
            if node.parent:
                lost[node.parent] += lost[node]
                lost_running[node.parent] += lost_running[node]
        blocks = outside(nodes, blocks, gone)
    return blocks


def outside(nodes: list[Node], blocks: list[Block], gone: set[Node]) -> list[Block]:
    """The blocks that lie in none of the elements ``gone``."""
    for node in nodes:
        if node.parent in gone:
            gone.add(node)
    return [block for block in blocks if block[0] not in gone]


def kept_beside(best: Node, siblings: list[Node]) -> set[Node]:
    """The elements beside the best one that belong to the article too.

    These are sentences and lists, containers of such text, and headings over them.
    Mostly linked text, copyright lines and names without a sentence are the site's. Right
    before the article a heading is its title, unless the article has one of that level
    itself. Straight in the page's body a container needs a fifth of the best one's points.
    """
    kept, below = set(), None  # the element after this one that isn't a heading
    at = siblings.index(best)
    for k in range(len(siblings) - 1, -1, -1):
        node = siblings[k]
        if node is best:
            below = node
            continue
        if not node.text:
            continue
        if node.tag in HEADINGS or node.tag in ("header", "hgroup"):
            title = k < at and below is best and node.heading < best.heading
            if node.link_density < 0.5 and (title or below in kept):
                kept.add(node)
            continue
        below = node
        own_text = node.tag in TEXT_TAGS or node.tag in ("ul", "ol", "dl") or best.parent.tag not in WHOLE_PAGE
        if node.link_density < 0.5 and not node.legal and (own_text and node.reads or node.score >= max(3, best.score / 5)):
            kept.add(node)
    return kept


def main_text(html: str | None) -> str:
    """The article of a page: its blocks of text in page order, with an empty line between them.

    Every block gives its container points for its length and commas, half of them go
    to the next container, a third and a quarter to the two after that. An element's
    points are discounted by the share of its text in links. The element with most
    points, or the ``article`` around it, is kept whole, and so is what ``kept_beside``
    finds next to it. Menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles and comments are left out wherever they are, unless an element named
    like one frames the article (``without_furniture``). White space in a block becomes
    one space. A page without text gives "". The time taken is in proportion to the page.
    """
    page = PageTree()
    page.feed(html or "")
    page.close()
    page.end_block()
    blocks = without_furniture(page.nodes, page.blocks)
    if not blocks:
        return ""
    count_text(page.nodes, blocks)
    for node, text, _ in blocks:
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        container = node.parent if node.tag in TEXT_TAGS and node.parent else node
        for share in (1, 1 / 2, 1 / 3, 1 / 4):
            container.score += points * share
            if not (container := container.parent):
                break
    for node in page.nodes:
        node.score *= 1 - node.link_density
    best = max(page.nodes, key=lambda n: n.score)  # of equals the outermost
    around = best
    while around and around.tag != "article":
        around = around.parent
    best = around or best
    kept = {best}
    if best.parent:
        kept.update(kept_beside(best, [n for n in page.nodes if n.parent is best.parent]))
    for node in page.nodes:
        if node.parent in kept:
            kept.add(node)
    return "\n\n".join(text for node, text, linked in blocks if node in kept or (
        node is best.parent and 2 * linked < len(text) and _SENTENCE.search(text) and not _LEGAL.search(text)))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` and its length ``n_chars`` for each row of ``pages``.

    Reads the whole ``html``; a null page has an empty text.
    """

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages_html in batches:
            yield pd.Series([main_text(h) for h in pages_html], dtype=object)

    return pages.select("page_id", "url", extract("html").alias("text")).select(
        "page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))
