"""Main text of web pages by scoring the element tree.

Every block of text earns points for its length and its commas and passes them
up: all to the element that holds it, half to the next, a third to the one
above.  An element's points are discounted by the share of its text that is in
links.  The best element shows where the article is; all that stands with it in
the same container is kept, but for lists of links.  Page furniture is left out
first, unless it turns out to be a wrapper around the text of the page.  What
readers say and notices are left out however long they are.

Elements are kept in page order, parents first, so that sums go up and decisions
go down the tree in one pass each, however deep it is.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Elements whose content is never text of the page.
UNREAD = frozenset("script style noscript template title textarea select option svg math iframe object canvas audio video head".split())

#: Elements that hold page furniture.
FURNITURE = frozenset("nav header footer aside form button dialog menu fieldset".split())

#: Words in class, id or role that mark page furniture.
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs byline captcha comment comments complementary consent contentinfo cookie cookies"
    " disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promoted promotion"
    " recommended related search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)

#: Of these, the ones that mark what can be longer than the article and still is no part of it.
ASIDE_WORDS = frozenset("ad ads advert adverts advertisement advertising comment comments complementary consent cookie cookies disqus gdpr modal notice popup promo promoted promotion sponsored".split())

#: Names that begin so tell what an element has around or in it, not what it is.
MODIFIERS = frozenset("has with no without".split())

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: Elements that never have content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements inside a line of text; all others begin a new block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split())

#: Start tags that end an open element of the given kinds, up to the nearest holder.
_CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
_HOLDERS = frozenset("html body div article section main aside header footer nav ul ol dl table td th blockquote form figure".split())

_TAG = re.compile(r"""<(?:!--(?s:.*?)(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(?:>|\Z)|[!?/][^>]*+(?:>|\Z))""")
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[a-z0-9]+")


class _Element:
    __slots__ = ("aside", "block", "doubt", "drop", "first", "holder", "linked", "main", "name", "parent", "points", "prose", "size", "text", "title", "topic")

    def __init__(self, name, parent, drop, depth):
        self.name, self.parent, self.drop = name, parent, drop
        #: Nearest element here or above that is no part of a line; depth of the nearest that ends what is open in it.
        self.block = parent.block if parent is not None and name in INLINE else self
        self.holder = depth if parent is None or name in _HOLDERS else parent.holder
        self.doubt, self.aside, self.topic = False, False, None
        self.points, self.size, self.linked, self.prose, self.text = 0.0, 0, 0, 0, 0
        self.title, self.main, self.first = name == "h1", name in ("main", "h1"), None


def _judge(element: _Element, attributes: str) -> None:
    """Drop what is hidden, and doubt what looks like furniture."""
    name = element.name
    if name in ("html", "body", "article", "main"):
        return
    element.doubt = name in FURNITURE and not (name == "header" and element.parent.name == "article")
    if not attributes or "=" not in attributes and "hidden" not in attributes:
        return
    element.drop = element.drop or bool(_HIDDEN.search(attributes))
    for m in _NAMED.finditer(attributes):
        kind, value = m[1].lower(), (m[2] or m[3] or m[4] or "").lower()
        if kind == "id" and name in HEADINGS:  # made from the heading's words
            continue
        for parts in map(_NAME_PARTS.findall, value.split()):
            words = FURNITURE_WORDS.intersection(parts)
            if not words or parts[0] in MODIFIERS:
                continue
            if kind == "id" and not element.doubt and not FURNITURE_WORDS.issuperset(parts):
                element.topic = parts
            else:
                element.topic = None
            element.doubt = True
            element.aside = element.aside or bool(words & ASIDE_WORDS)


class _Stack:
    """The open elements, with the depths at which each name is open."""

    def __init__(self, root: _Element):
        self.elements, self.depths = [root], {}

    def push(self, element: _Element) -> None:
        self.depths.setdefault(element.name, []).append(len(self.elements))
        self.elements.append(element)

    def innermost(self, *names: str) -> int:
        """Depth of the innermost open element with one of the names; 0 if none is open."""
        return max((own[-1] for own in map(self.depths.get, names) if own), default=0)

    def cut(self, depth: int) -> None:
        """Close all elements from ``depth`` on."""
        for element in self.elements[depth:]:
            self.depths[element.name].pop()
        del self.elements[depth:]


def _read(page: str) -> tuple[list[_Element], list[tuple[_Element, str, int]]]:
    """The page's elements, and its blocks in order: the element each stands in, its text, and how much of it is in links."""
    root = _Element("", None, False, 0)
    stack, elements, blocks, pending, linked = _Stack(root), [root], [], [], 0

    def close_block():
        nonlocal linked
        text = " ".join(unescape("".join(pending)).split()) if pending else ""
        if text:
            holder = stack.elements[-1].block
            if not holder.drop:
                blocks.append((holder, text, linked))
        pending.clear()
        linked = 0

    at = 0
    while at < len(page):
        tag = _TAG.search(page, at)
        text = page[at : tag.start() if tag else len(page)]
        if text and not stack.elements[-1].drop:
            pending.append(text)
            if any(x.name == "a" for x in stack.elements[-3:]):
                linked += len(text)
        if not tag:
            break
        at = tag.end()
        closing, name, attributes = (tag[1], tag[2], tag[3]) if tag[2] else (tag[4], tag[5], tag[6])
        if not name:
            continue
        name = name.lower()
        if name not in INLINE:
            close_block()
        if closing:
            depth = stack.innermost(name)
            if depth and not (name in INLINE and stack.elements[-1].holder >= depth):
                stack.cut(depth)
            continue
        if name in UNREAD and name != "head":
            if not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
            continue
        if name in VOID:
            continue
        ends = stack.innermost(*_CLOSES.get(name, () if name in INLINE else ("p",)))
        if ends and ends >= stack.elements[-1].holder:
            stack.cut(ends)
        if name == "body" and stack.innermost("head"):
            stack.cut(stack.innermost("head"))
        parent = stack.elements[-1]
        element = _Element(name, parent, parent.drop or name == "head", len(stack.elements))
        _judge(element, attributes)
        stack.push(element)
        elements.append(element)
    close_block()
    return elements, blocks


def _without_furniture(elements: list[_Element], blocks: list[tuple[_Element, str, int]]) -> list[tuple[_Element, str, int]]:
    """Leave out the elements in doubt, unless they are wrappers that hold most of the page's paragraph text."""
    everything = 0
    for holder, text, linked in blocks:
        plain = max(0, len(text) - linked)
        everything += plain
        holder.prose += plain if holder.name in ("p", "pre", "blockquote") else 0
        holder.text += len(text)
    # The first text of an element comes from its own start or from the child that begins with it.
    order = {id(holder): i for i, (holder, _, _) in reversed([*enumerate(blocks)])}
    begins = {}
    for element in reversed(elements):
        begin = min(order.get(id(element), len(blocks)), begins.get(id(element), len(blocks)))
        parent = element.parent
        if begin < len(blocks):
            element.first = blocks[begin][1]
        if parent is not None:
            begins[id(parent)] = min(begin, begins.get(id(parent), len(blocks)))
            parent.prose, parent.text, parent.main = parent.prose + element.prose, parent.text + element.text, parent.main or element.main
    paragraphs = elements[0].prose
    for element in elements:
        if element.topic and element.first and _NAME_PARTS.findall(element.first.lower())[: len(element.topic)] == element.topic:
            element.doubt = False  # an id made from the first words names a topic
        wrapper = element.prose > paragraphs / 2 and (element.main or not element.aside)
        # Some pages have no paragraphs but one form around everything.
        wrapper = wrapper or not paragraphs and element.name == "form" and element.text > everything / 2
        element.drop = element.drop or element.doubt and not wrapper or element.parent is not None and element.parent.drop
    return [block for block in blocks if not block[0].drop]


def _score_blocks(elements: list[_Element], blocks: list[tuple[_Element, str, int]]) -> None:
    for element in elements:
        element.title = False
    for holder, text, linked in blocks:
        holder.size, holder.linked, holder.title = holder.size + len(text), holder.linked + min(linked, len(text)), holder.name == "h1"
        points, element = 1 + text.count(",") + text.count("，") + len(text) / 100, holder
        if element.name in ("p", "pre", "li") or element.name in HEADINGS:
            element = element.parent
        for share in (1, 2, 3):
            if element is not None:
                element.points, element = element.points + points / share, element.parent
    for element in reversed(elements[1:]):
        parent = element.parent
        parent.size, parent.linked, parent.title = parent.size + element.size, parent.linked + element.linked, parent.title or element.title


def _container(best: _Element) -> _Element:
    """What holds the whole article: an article element, or else the nearest that has the title or is the main part."""
    up = [best]
    while up[-1].parent is not None:
        up.append(up[-1].parent)
    articles = [x for x in up if x.name == "article"]
    if articles:
        return articles[-1]
    titled = next((x for x in up if x.title or x.name == "main"), None)
    if titled is None or titled is best and best.name == "section":
        return next((x for x in up[1:] if x.size > best.size), best)
    return titled


def main_text(page: str | None) -> str:
    """The article of an HTML page as plain text.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by one space in page order.  A page without
    text (or null) gives the empty string; equal pages give equal texts.
    """
    elements, blocks = _read(page) if page else ([], [])
    blocks = _without_furniture(elements, blocks) if blocks else []
    if not blocks:
        return ""
    _score_blocks(elements, blocks)

    def score(x: _Element) -> float:
        return x.points * (1 - x.linked / x.size) * (1.5 if x.name in ("article", "main") else 1) if x.size else 0.0

    def plain(x: _Element) -> bool:
        return x.linked <= 0.25 * x.size

    best = max((x for x in elements if x.size), key=score)
    whole, path = _container(best), {id(best)}
    around, least, element = whole.parent, 0.2 * score(best), best
    while element is not whole:
        element = element.parent
        path.add(id(element))
    if whole.name == "article":
        path, best = {id(whole)}, whole

    kept = {id(None): False}
    for element in elements:
        parent = element.parent
        if id(element) in path:
            kept[id(element)] = True
        elif id(parent) in path:
            kept[id(element)] = parent is best or plain(element)
        elif parent is around and around is not None:
            beside = element.name in ("p", "h1") and whole.name not in ("article", "main", "body")
            kept[id(element)] = plain(element) and (score(element) >= least or beside)
        else:
            kept[id(element)] = kept[id(parent)]
    return " ".join(text for element, text, _ in blocks if kept[id(element)])


@F.arrow_udf(StringType())
def article_text(pages: pa.Array) -> pa.Array:
    """Column function from HTML to :func:`main_text`; never null."""
    return pa.array([main_text(page.as_py()) for page in pages], pa.string())
