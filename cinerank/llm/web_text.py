"""Main-text extraction from HTML by composite text density.

The density of a node is its number of characters for each tag, lowered where
text stands in links.  The core of a page is the node with the largest sum of
its children's densities.  The main part reaches from the core up the path to
the body for as long as densities stay above the lowest one on that path.
Menus, headers, footers, forms, notices, adverts, reader comments and blocks
of mere links below that threshold are left out.  A form or a name such as
"has-sidebar" can also wrap the whole page, so these count only where they don't
hold the article; and links inside the article, such as its sources, stay.  So
do its headings, and named parts and headers that consist of text instead of links.
"""

from __future__ import annotations

import math
import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*'|["'])*+)>|<[!?][^>]*>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements whose content is not markup.
_RAW = frozenset("script style textarea title noscript template iframe xmp noembed noframes".split())
#: Elements without content.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that flow within a line of text.
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
#: Elements that never hold main text.
_FURNITURE = frozenset("head nav header footer aside form menu dialog button select option svg canvas object audio video map "
                       .split()) | _RAW
#: Words in class, id or role that mark page furniture.
_FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|sponsor|sponsored|promo|banner|nav|navbar|navigation|menu|"
    r"breadcrumbs?|sidebar|header|footer|cookies?|consent|notices?|popup|modal|newsletter|subscribe|share|sharing|social|related|"
    r"recommended|comments?|commentlist|disqus|repl(?:y|ies)|complementary|contentinfo)(?:$|[\s_-])", re.I)
#: Of these, words that inside an article always mark furniture.  Parts of an article have names like "page-header" or "related-work".
_CERTAIN_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|sponsor|sponsored|promo|banner|nav|navbar|navigation|breadcrumbs?|sidebar|"
    r"footer|cookies?|consent|popup|modal|newsletter|subscribe|comments?|commentlist|disqus|repl(?:y|ies)|complementary|contentinfo)"
    r"(?:$|[\s_-])|(?:^|\s)(?:menu|notices?|share|sharing|social|related|recommended)(?:$|\s)", re.I)
_COMMENT_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|commentlist|disqus|repl(?:y|ies))(?:$|[\s_-])", re.I)
#: Share of the page's text from which a form or a named element is a wrapper of the page.
_WRAPPER_SHARE = 0.8
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that their own kind closes, with the elements that end the search for one.
_SIBLINGS = {"li": "ul ol menu", "dt": "dl", "dd": "dl", "tr": "table", "td": "tr table", "th": "tr table", "option": "select"}


class _Node:
    __slots__ = ("tag", "parent", "items", "furniture", "names", "chars", "tags", "link_chars", "link_tags")

    def __init__(self, tag: str, parent: _Node | None, names: str = ""):
        self.tag, self.parent, self.items, self.furniture, self.names = tag, parent, [], False, names
        self.chars = self.tags = self.link_chars = self.link_tags = 0


def _parse(page: str) -> tuple[_Node, list[_Node]]:
    """The tree of a page, and its nodes with parents before children."""
    root = node = _Node("body", None)
    nodes, done = [root], 0
    while token := _TOKEN.search(page, done):
        if token.start() > done:
            node.items.append(unescape(page[done:token.start()]))
        done = token.end()
        tag = (token[2] or "").lower()
        if not tag:
            continue
        if token[1]:
            node = _closed(node, {tag}) or node
            continue
        if tag in ("html", "body"):
            continue
        if tag not in _INLINE:
            node = _closed(node, {"p"}, None) or node
        if tag in _SIBLINGS:
            node = _closed(node, {"dt", "dd"} if tag in ("dt", "dd") else {"td", "th"} if tag in ("td", "th") else {tag},
                           _SIBLINGS[tag].split()) or node
        names = " ".join(filter(None, (x for found in _NAMES.findall(token[3]) for x in found))) if token[3] else ""
        child = _Node(tag, node, names if names and _FURNITURE_NAMES.search(names) else "")
        node.items.append(child)
        nodes.append(child)
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, done)
            done = end.end() if end else len(page)
        elif tag not in _VOID and not token[3].endswith("/"):
            node = child
    node.items.append(unescape(page[done:]))
    return root, nodes


def _closed(node: _Node, tags: set[str], within: list[str] | None = ()) -> _Node | None:
    """The parent of the nearest open element of these tags, if there is one.

    The search ends at elements named in ``within``, or at any block if it is None.
    """
    while node.parent:
        if node.tag in tags:
            return node.parent
        if node.tag not in _INLINE if within is None else node.tag in within:
            return None
        node = node.parent
    return None


def _article_parts(nodes: list[_Node], doubtful: list[_Node]) -> set[int]:
    """Which doubtful elements belong to an article: headings, and blocks inside one whose text is mostly not in links."""
    inside: set[int] = set()
    for node in nodes:
        if node.tag in ("article", "main") or node.parent and id(node.parent) in inside:
            inside.add(id(node))
    counts: dict[int, list[int]] = {id(node): [0, 0, 0, 0] for node in nodes}  # characters, those in links, text blocks, forms
    for node in reversed(nodes):
        own = counts[id(node)]
        own[0] += sum(len(x.strip()) for x in node.items if isinstance(x, str))
        if node.tag == "a":
            own[1] = own[0]
        own[2] += node.tag == "p" or node.tag in _HEADINGS
        own[3] += node.tag == "form"
        if node.parent:
            counts[id(node.parent)] = [x + y for x, y in zip(counts[id(node.parent)], own)]
    found = set()
    for node in doubtful:
        chars, linked, blocks, forms = counts[id(node)]
        text = blocks and not forms and 2 * linked < chars and not _CERTAIN_NAMES.search(node.names)
        if node.tag in _HEADINGS or text and (node.tag == "p" or id(node) in inside):
            found.add(id(node))
    return found


def _mark_furniture(nodes: list[_Node]) -> None:
    """Mark elements that never hold main text, and forms, headers and named elements that neither wrap the page's article nor belong to it."""
    for node in nodes[1:]:
        node.furniture = node.parent.furniture or (node.tag in _FURNITURE and node.tag not in ("form", "header"))
    doubtful = [n for n in nodes if not n.furniture and (n.tag in ("form", "header") or n.names and n.tag not in ("article", "main"))]
    if not doubtful:
        return
    parts = _article_parts(nodes, doubtful)
    for node in doubtful:
        node.furniture = node.tag == "header" and id(node) not in parts
    for node in nodes[1:]:
        node.furniture = node.furniture or node.parent.furniture
    doubtful = [n for n in doubtful if not n.furniture and id(n) not in parts]
    chars: dict[int, int] = {}
    for node in reversed(nodes):
        if not node.furniture:
            chars[id(node)] = chars.get(id(node), 0) + sum(len(x.strip()) for x in node.items if isinstance(x, str))
            if node.parent:
                chars[id(node.parent)] = chars.get(id(node.parent), 0) + chars[id(node)]
    holders: dict[str, set[int]] = {}
    articles = [n for n in nodes if n.tag == "article" and not n.names and not n.furniture]
    largest = max(articles, key=lambda n: chars[id(n)], default=None)
    for kind, inner in (("article", [n for n in nodes if n.tag == "main" and not n.furniture] + ([largest] if largest else [])),
                        ("heading", [n for n in nodes if n.tag == "h1" and not n.furniture])):
        found = holders[kind] = set()
        for node in inner:
            while node and id(node) not in found:
                found.add(id(node))
                node = node.parent
    enough = _WRAPPER_SHARE * chars[id(nodes[0])]
    for node in doubtful:
        # Comments can be longer than the article, but don't hold the page's heading.
        wraps = id(node) in holders["article"] or (chars[id(node)] >= max(enough, 1) and (
            id(node) in holders["heading"] or not _COMMENT_NAMES.search(node.names)))
        node.furniture = not wraps
    for node in nodes[1:]:
        node.furniture = node.furniture or node.parent.furniture


def _density(node: _Node, body_links: float) -> float:
    """Characters for each tag, adjusted by the share of links."""
    if not node.chars:
        return 0.0
    tags, links, link_tags = max(node.tags, 1), max(node.link_chars, 1), max(node.link_tags, 1)
    plain = max(node.chars - node.link_chars, 1)
    base = math.log(node.chars / plain * node.link_chars + body_links * node.chars + math.e)
    return node.chars / tags * max(math.log(node.chars / links * tags / link_tags), 0.0) / max(math.log(base), 1.0)


def main_text(page: str | None) -> str:
    """The main text of a page: its blocks in order, joined by single spaces."""
    root, nodes = _parse(page or "")
    _mark_furniture(nodes)
    for node in reversed(nodes):
        if not node.furniture:
            node.chars += sum(len(x.strip()) for x in node.items if isinstance(x, str))
            if node.tag == "a":
                node.link_chars, node.link_tags = node.chars, node.link_tags + 1
            if node.parent:
                up = node.parent
                up.chars, up.tags = up.chars + node.chars, up.tags + node.tags + 1
                up.link_chars, up.link_tags = up.link_chars + node.link_chars, up.link_tags + node.link_tags
    body_links = root.link_chars / max(root.chars, 1)
    density = {id(node): _density(node, body_links) for node in nodes if not node.furniture}
    sums: dict[int, float] = {}
    for node in nodes[1:]:
        sums[id(node.parent)] = sums.get(id(node.parent), 0.0) + density.get(id(node), 0.0)
    core = max((n for n in nodes if not n.furniture), key=lambda n: sums.get(id(n), 0.0))
    path = [core]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(density[id(node)] for node in path)
    main = core
    for node in path[1:]:
        if main.tag in ("article", "main") or density[id(node)] <= threshold:
            break
        main = node
    return " ".join(_blocks(main, core, density, threshold))


def _in_article(node: _Node | None, core: _Node, begun: bool) -> bool:
    """Whether a node is inside an article, or else inside the core after the text has begun."""
    inside = False
    while node:
        if node.tag == "article":
            return True
        inside = inside or node is core or node.tag == "main"
        node = node.parent
    return inside and begun


def _blocks(main: _Node, core: _Node, density: dict[int, float], threshold: float) -> list[str]:
    blocks, text = [], []
    stack: list = [main]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            text.append(item)
            continue
        if item is None or item.tag not in _INLINE:
            blocks.append(" ".join("".join(text).split()))
            text.clear()
        if item is None or item.furniture:
            continue
        if item.tag == "br":
            text.append(" ")
        elif (item is not main and item.link_tags > 2 and item.link_chars > 0.8 * item.chars and density[id(item)] < threshold
              and not _in_article(item, core, any(blocks))):
            continue  # a list of links before or outside the article
        else:
            if item.tag not in _INLINE:
                stack.append(None)
            stack.extend(reversed(item.items))
    blocks.append(" ".join("".join(text).split()))
    return [block for block in blocks if block]


def extract_main_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """Add the main text of each whole page; empty for null, empty and textless pages.

    Rows, repeated ones too, and other columns stay as they are; a column named
    like ``into`` is replaced.
    """

    @F.arrow_udf("string")
    def extract(batch: pa.Array) -> pa.Array:
        return pa.array((main_text(page.as_py()) for page in batch), pa.string())

    return pages.withColumn(into, extract(F.col(html).cast("string")))
