"""Main text of web pages by composite text density.

Every node of a page's tree gets a density: its characters per tag, lowered by the share
of them that is link text. Menus have many tags and links for few characters, articles
the opposite. Formatting tags inside a line do not count. The node whose children's
densities add up to the most holds the article; the lowest density on the path from the
body to it is the threshold. Of every other part that reaches it, the subtree whose sum is
largest is text as well. The measure is that of Sun, Song and Liao, "DOM Based Content
Extraction via Text Density" (SIGIR 2011).

A density grows with the logarithm of the tags, so single paragraphs stay below the
threshold that their container sets. Paragraphs and sections beside the article's node are
therefore kept unless links make up much of them, and headings stay with the text that they
introduce.

Elements whose name or class says that they are no article text (navigation, forms,
adverts, reader comments and the like) are left out beforehand. A class does not count on
an element that holds most of the page's unlinked text, or its only article.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handover.llm.arrow import map_slices

SKIPPED = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe|select)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.I | re.S,
)
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
TAG_TO_NEXT_END = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
# One of these signs ends a tag whatever quotes are open before it.
SURE_END = """>">'>"""
LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
NO_TEXT = {"nav", "footer", "aside", "form", "menu", "button", "dialog", "head"}
# Class names, ids and roles, as a whole. Words for a place or a form may stand around them.
NO_TEXT_LABEL = re.compile(
    r"(?:(?:site|page|post|entry|main|top|bottom|left|right|user)[_-])?(?:promos?|promotions?|banner|sidebar|nav|navbar|navigation"
    r"|menu|breadcrumbs?|footer|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|sharing|social|related|recommended|widget"
    r"|(ads?|adverts?|advertisements?|advertising|sponsors?|sponsored|comments?|disqus|respond))"
    r"(?:[_-](?:list|area|section|bar|box|links|buttons|posts|container|wrapper|thread|form|top|bottom|left|right|\d+))*",
    re.I,
)
# Start tags that end an open element of the named kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ENDS_PARAGRAPH = {
    "address", "article", "blockquote", "div", "dl", "fieldset", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "main", "ol",
    "p", "pre", "section", "table", "ul",
}
CONTAINERS = {"article", "body", "div", "main", "section", "table", "td", "ul", "ol", "blockquote"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PROSE = {"p", "section", "blockquote", "pre"}


class Node:
    __slots__ = ("name", "parent", "children", "out", "label", "chars", "tags", "link_chars", "link_tags", "density", "sum", "largest")

    def __init__(self, name: str, parent: Node | None, out: bool, label: str = ""):
        self.name, self.parent, self.out, self.label = name, parent, out, label
        self.children: list[Node | str] = []


class _Open:
    """The elements that are open at a place in a page, the innermost as `at`.

    They are counted by name, in all and since the innermost container, so that only those
    that end are ever walked through."""

    def __init__(self, body: Node):
        self.at = body
        self.counts: Counter[str] = Counter()
        self.inner: list[Counter[str]] = [Counter()]

    def push(self, node: Node) -> None:
        self.at = node
        self.counts[node.name] += 1
        if node.name in CONTAINERS:
            self.inner.append(Counter())
        self.inner[-1][node.name] += 1

    def end(self, names: set[str]) -> None:
        """End the innermost open element with one of the names; there must be one."""
        ended = ""
        while ended not in names:
            ended = self.at.name
            self.counts[ended] -= 1
            self.inner[-1][ended] -= 1
            if ended in CONTAINERS:
                self.inner.pop()
            self.at = self.at.parent


def _tags(html: str) -> Iterator[re.Match[str]]:
    """All tags. Signs > inside quotes do not end a tag, unless a quote is never closed: from
    that tag on quotes do not count."""
    for tag in TAG.finditer(html + SURE_END):
        if tag.end() > len(html):
            yield from TAG_TO_NEXT_END.finditer(html, tag.start(), html.rfind(">") + 1)
            return
        yield tag


def _label(name: str, attributes: str) -> str:
    """What the attributes call the element: "others" for text of advertisers and readers,
    "extra" for further things that are no article text, or nothing."""
    found = ""
    if attributes and name not in ("body", "article", "main"):
        for values in LABELS.findall(attributes):
            for value in "".join(values).split():
                if named := NO_TEXT_LABEL.fullmatch(value):
                    found = "others" if named[1] or found == "others" else "extra"
    return found


def _leave_out_labelled(nodes: list[Node]) -> None:
    """Mark labelled elements as out, unless they hold most of the page's unlinked text or
    its only article. Advertisers and readers may write more than the author, so their text
    must be nine tenths of a page without any article to count as the page's own."""
    plain, articles = dict.fromkeys(nodes, 0), dict.fromkeys(nodes, 0)
    for node in reversed(nodes):
        if node.out or node.name == "a":
            continue
        for child in node.children:
            plain[node] += len(child.strip()) if isinstance(child, str) else plain[child]
            articles[node] += 0 if isinstance(child, str) else articles[child] + (child.name in ("article", "main"))
    whole = nodes[0]
    for node in nodes[1:]:
        if node.parent.out:
            node.out = True
        elif node.label and not node.out:
            share = 0.5 if node.label == "extra" else 0.9 if articles[node] == articles[whole] else 1.0
            only = articles[node] == articles[whole] == 1
            node.out = not only and plain[node] <= share * plain[whole]


def parse(html: str) -> tuple[Node, list[Node]]:
    """The body and all nodes below it, parents first. Missing end tags are supplied, and end
    tags of nothing ignored. The time taken grows with the page's length, however broken."""
    body = Node("body", None, False)
    nodes, opened, end = [body], _Open(body), 0
    html = SKIPPED.sub(" ", html)
    for tag in _tags(html):
        if tag.start() > end:
            opened.at.children.append(html[end : tag.start()])
        end = tag.end()
        closing, name, attributes = tag[1], tag[2].lower(), tag[3]
        if name in ("html", "body"):
            continue
        if closing:
            if opened.counts[name]:
                opened.end({name})
            continue
        ended = {"p"} if name in ENDS_PARAGRAPH else ENDS.get(name, ())
        if any(opened.inner[-1][n] for n in ended):
            opened.end(ended)
        at = opened.at
        # A header belongs to the page unless it stands in an article.
        of_page = name == "header" and not (opened.counts["article"] or opened.counts["main"])
        node = Node(name, at, at.out or name in NO_TEXT or of_page, _label(name, attributes))
        at.children.append(node)
        nodes.append(node)
        if name not in VOID and not attributes.endswith("/"):
            opened.push(node)
    if end < len(html):
        opened.at.children.append(html[end:])
    if any(n.label for n in nodes):
        _leave_out_labelled(nodes)
    return body, nodes


def measure(nodes: list[Node]) -> None:
    """Set density, the sum of the children's densities, and the node at or below with the
    largest sum (the outermost of equals) on every node."""
    for node in reversed(nodes):
        link = node.name == "a"
        node.chars = node.tags = node.link_chars = node.link_tags = 0
        node.sum = 0.0
        for child in node.children:
            if isinstance(child, str):
                node.chars += 0 if node.out else len(child.strip())
            elif not child.out:
                node.chars += child.chars
                node.tags += child.tags + (child.name == "a" or child.name not in INLINE)
                node.link_chars += child.link_chars
                node.link_tags += child.link_tags + (child.name == "a")
        if link:
            node.link_chars = node.chars
    whole = nodes[0]
    linked = whole.link_chars / max(1, whole.chars)
    for node in reversed(nodes):
        chars, tags = node.chars, max(1, node.tags)
        if chars and not node.out:
            links, link_tags = max(1, node.link_chars), max(1, node.link_tags)
            base = math.log(chars / max(1, chars - node.link_chars) * node.link_chars + linked * chars + math.e)
            node.density = chars / tags * max(0.0, math.log(chars / links * tags / link_tags) / max(math.log(base), 1.0))
        else:
            node.density = 0.0
        node.largest = node
        for child in node.children:
            if isinstance(child, Node) and not child.out and child.largest.sum > node.largest.sum:
                node.largest = child.largest
        if node.parent:
            node.parent.sum += node.sum if node.name in INLINE else node.density


def select(nodes: list[Node]) -> set[Node]:
    """The subtrees that hold the main text."""
    body = nodes[0]
    top = body.largest
    threshold, at = top.density, top
    while at.parent:
        at = at.parent
        threshold = min(threshold, at.density)
    chosen, stack = {top}, [body]
    while stack:
        node = stack.pop()
        if node in chosen or node.name in INLINE or not node.chars:
            continue
        if node.density >= threshold:
            chosen.add(node.largest)
            if node.largest is not node:
                stack.extend(c for c in node.children if isinstance(c, Node) and not c.out)
        elif node.parent is top.parent and top.name not in ("article", "main"):
            if node.name in PROSE and node.link_chars * 4 < node.chars:
                chosen.add(node)
    return chosen | _headings(nodes, chosen)


def _headings(nodes: list[Node], chosen: set[Node]) -> set[Node]:
    """Headings outside the chosen subtrees that stand before chosen text, and the page's
    headline: the last h1 before that text, if the text has none."""
    inside: set[Node] = set()
    first, titled = None, False
    for i, node in enumerate(nodes):
        if node in chosen or node.parent in inside:
            inside.add(node)
            first = i if first is None else first
            titled = titled or node.name == "h1"
    found, before_text = set(), False
    for node in reversed(nodes):
        if node.out or not node.chars or node.name in INLINE:
            continue
        if node.name in HEADINGS and node not in inside:
            if before_text:
                found.add(node)
                titled = titled or node.name == "h1"
        elif any(c.strip() if isinstance(c, str) else c.name in INLINE and c.chars for c in node.children):
            before_text = node in inside
    if not titled:
        found.update([n for n in nodes[:first] if n.name == "h1" and n.chars and not n.out][-1:])
    return found


def blocks(body: Node, chosen: set[Node]) -> list[str]:
    """Text of the chosen subtrees by block, white space reduced to single spaces."""
    found: list[list[str]] = [[]]
    stack: list[tuple[Node | str | None, bool]] = [(body, False)]
    while stack:
        item, wanted = stack.pop()
        if isinstance(item, str):
            if wanted:
                found[-1].append(item)
        elif item is None:
            found.append([])
        elif not item.out:
            wanted = wanted or item in chosen
            if item.name == "br":
                found[-1].append(" ")
            block = item.name not in INLINE
            if block:
                found.append([])
                stack.append((None, wanted))
            stack.extend((c, wanted) for c in reversed(item.children))
    return [t for t in (" ".join(unescape("".join(b)).split()) for b in found) if t]


def main_text(html: str | None) -> str:
    """The article of a page, one block a line; empty if the page has no text."""
    if not html:
        return ""
    body, nodes = parse(html)
    measure(nodes)
    return "\n".join(blocks(body, select(nodes)))


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of every page; a null html gives an empty text."""

    def run(piece: pa.RecordBatch) -> pa.RecordBatch:
        found = pa.array([main_text(h) for h in piece.column(2).to_pylist()], pa.string())
        return pa.RecordBatch.from_arrays([piece.column(0), piece.column(1), found], ["page_id", "url", "text"])

    narrow = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return map_slices(narrow, run, "page_id long, url string, text string")
