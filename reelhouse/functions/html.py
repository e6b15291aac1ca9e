"""Reading fields out of fetched HTML pages.

A small tree builder (one regular expression tokenizes the page) plus the
few element lookups the pages need. It copes with void and unclosed tags, stray
end tags, entities and multi-class attributes. It returns raw strings only:
all cleaning (trimming, numbers, dates, placeholders) happens in Spark
expressions, see ``reelhouse.functions.columns``.

Two kinds of element text are used:

* whole text: every text node below the element, joined as is;
* stripped text: every text node stripped of white space at both ends and
  joined with nothing, so ``Good <b>cast</b><br>weak plot`` reads
  ``Goodcastweak plot``.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape

VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)


class Element:
    """An element; ``start``..``end`` is its subtree's slice of the document order.

    Attributes are kept as raw text and parsed on first use: most elements
    are only ever compared by tag name.
    """

    __slots__ = ("tag", "_raw", "children", "parent", "order", "start", "end")

    def __init__(self, tag: str, raw_attrs: str, parent: "Element | None", order: list):
        self.tag = tag
        self._raw = raw_attrs
        self.children: list = []
        self.parent = parent
        self.order = order
        self.start = len(order)
        self.end = self.start

    @property
    def attrs(self) -> dict:
        return _attrs(self._raw)

    @property
    def classes(self) -> frozenset:
        return _classes(self._raw)

    def has_classes(self, names: frozenset) -> bool:
        """Whether the class list holds all ``names``; raw text is checked first, parsing only on a hit."""
        raw = self._raw
        for n in names:
            if n not in raw:
                return False
        return names <= _classes(raw)

    def has_value(self, name: str, value: str) -> bool:
        """Whether the attribute has this value; raw text that can't hold it is not parsed."""
        return (value in self._raw or "&" in self._raw) and self.attrs.get(name) == value

    def release(self) -> None:
        """Undo the links between the page's elements, so that their memory is free at once."""
        for e in self.order:
            e.parent = None
        self.order.clear()

    def elements(self) -> list:
        """Descendant elements in document order."""
        return self.order[self.start + 1:self.end]

    def find(self, tag: str, classes: frozenset = frozenset(), attr: tuple | None = None):
        """First descendant with this tag, holding these classes and this attribute value."""
        for e in self.order[self.start + 1:self.end]:
            if e.tag == tag and e.has_classes(classes) and (attr is None or e.has_value(*attr)):
                return e
        return None

    def strings(self):
        """Descendant text nodes in document order."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                yield node
            else:
                stack.extend(reversed(node.children))

    def whole_text(self) -> str:
        return "".join(self.strings())

    def stripped_text(self) -> str:
        children = self.children
        if len(children) == 1 and isinstance(children[0], str):
            return children[0].strip()
        return "".join([s.strip() for s in self.strings()])


# One match per tag-like token: a comment, a declaration or processing
# instruction, or a start or end tag. Text is what lies between matches; a
# '<' that starts no tag stays text. A quote may hide a '>' only right after
# '='; if that hides all of them up to the end, the next '>' ends the tag.
_TOKEN = r"<(?:!--.*?(?:-->|$)|[!?][^>]*>?|(/?)([a-zA-Z][^\s/>]*)"
_TAG = re.compile(_TOKEN + r"""(?:((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?)*+)>|([^>]*)>))""", re.S)
_PLAIN_TAG = re.compile(_TOKEN + r"([^>]*)>())", re.S)
# Their content is text up to the end tag, whatever it looks like.
_RAW_TEXT_END = {tag: re.compile(f"</{tag}(?=[\\s/>])", re.I) for tag in ("script", "style")}
_ATTR = re.compile(r"""([^\s=/>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")


def _attrs(raw: str) -> dict:
    out = {}
    if raw:
        for name, dq, sq, bare in _ATTR.findall(raw):
            value = dq or sq or bare
            out.setdefault(name.lower(), unescape(value) if "&" in value else value)
    return out


@lru_cache(1024)
def _classes(raw: str) -> frozenset:
    """The class list in an element's raw attributes; a page's elements share few of them."""
    return frozenset((_attrs(raw).get("class") or "").split())


def parse_html(html: str | None) -> Element:
    """Build an element tree: end tags close the nearest open element of that name."""
    order: list = []
    root = Element("#document", "", None, order)
    root.start = -1
    current = root
    pos = 0
    if html:
        append = order.append
        void = VOID_TAGS
        last = html.rfind(">") + 1
        pattern = _TAG
        tokens = pattern.finditer(html, pos, last)
        while m := next(tokens, None):
            begin, end = m.span()
            if begin > pos:
                _add_text(current, html[pos:begin])
            pos = end
            close, tag, raw, plain = m.groups()
            if tag is None:
                if pos == last and html.startswith("<!--", begin) and not html.endswith("-->", begin + 4, pos):
                    pos = len(html)
                continue
            if raw is None:
                raw = plain
                pattern = _PLAIN_TAG
                tokens = pattern.finditer(html, pos, last)
            tag = tag.lower()
            if close:
                node = current
                while node is not root and node.tag != tag:
                    node = node.parent
                if node is not root:
                    stop = node.parent
                    n = len(order)
                    while current is not stop:
                        current.end = n
                        current = current.parent
                continue
            node = Element(tag, raw, current, order)
            append(node)
            node.end = node.start + 1
            current.children.append(node)
            if tag not in void and not raw.endswith("/"):
                current = node
                if tag in _RAW_TEXT_END:
                    end = _RAW_TEXT_END[tag].search(html, pos)
                    stop = end.start() if end else len(html)
                    if stop > pos:
                        node.children.append(html[pos:stop])
                    pos = stop
                    tokens = pattern.finditer(html, pos, last)
        if pos < len(html):
            _add_text(current, html[pos:])
    while current is not None:
        current.end = len(order)
        current = current.parent
    return root


def _add_text(node: Element, text: str) -> None:
    if "&" in text:
        text = unescape(text)
    children = node.children
    if children and isinstance(children[-1], str):
        children[-1] += text
    else:
        children.append(text)


def resolve_child_path(root: Element, start_id: str, path: str) -> Element | None:
    """First element reached by ``//*[@id=start_id]/path``.

    ``path`` is a chain of child steps such as ``main/div[2]``; an index
    counts same-tag element children from 1 and a step without one takes all
    children of that tag.
    """
    steps = []
    for step in path.split("/"):
        tag, _, index = step.partition("[")
        steps.append((tag, int(index[:-1]) if index else None))
    nodes = [e for e in root.order if e.attrs.get("id") == start_id]
    for tag, index in steps:
        reached = []
        for node in nodes:
            kids = [c for c in node.children if isinstance(c, Element) and c.tag == tag]
            reached.extend(kids if index is None else kids[index - 1:index])
        nodes = reached
    return nodes[0] if nodes else None


# --------------------------------------------------------------- listing pages

def read_listing_page(html: str | None, total_path: str):
    """(header text or None, [(href or None, title text or None) per entry])."""
    root = parse_html(html)
    header = resolve_child_path(root, "__next", total_path)
    entries = []
    for item in root.order:
        if item.tag == "li" and item.has_classes(_ENTRY):
            link = item.find("a", _LINK)
            title = item.find("h3", _TITLE)
            entries.append((
                None if link is None else link.attrs.get("href"),
                None if title is None else title.whole_text(),
            ))
    text = None if header is None else header.whole_text()
    root.release()
    return text, entries


# ---------------------------------------------------------------- review pages

_ENTRY = frozenset(["ipc-metadata-list-summary-item"])
_LINK = frozenset(["ipc-title-link-wrapper"])
_TITLE = frozenset(["ipc-title__text"])

# Field lookups per layout: (tag, class, more classes, attribute, tag inside); the first match in the block wins.
# With a tag inside, the field is the first such element inside any match.
_NONE: frozenset = frozenset()
_MODERN_FIELDS = {
    "rating": ("span", "ipc-rating-star--rating", _NONE, None, None),
    "summary": ("h3", "ipc-title__text", _NONE, None, None),
    "text": ("div", "ipc-html-content-inner-div", _NONE, None, None),
    "author": ("a", "", _NONE, ("data-testid", "author-link"), None),
    "date": ("li", "review-date", _NONE, None, None),
    "up": ("span", "ipc-voting__label__count--up", _NONE, None, None),
    "down": ("span", "ipc-voting__label__count--down", _NONE, None, None),
}
_LEGACY_FIELDS = {
    "rating": ("span", "rating-other-user-rating", _NONE, None, "span"),
    "summary": ("a", "title", _NONE, None, None),
    "text": ("div", "show-more__control", frozenset(["text"]), None, None),
    "author": ("span", "display-name-link", _NONE, None, "a"),
    "date": ("span", "review-date", _NONE, None, None),
    "sentence": ("div", "text-muted", frozenset(["actions"]), None, None),
}
_MODERN_BLOCK = frozenset(["user-review-item"])
_LEGACY_BLOCK = frozenset(["lister-item", "mode-detail", "imdb-user-review"])

REVIEW_FIELDS = ("rating", "summary", "text", "author", "date", "up", "down", "sentence")


def _by_tag(fields: dict) -> dict:
    """Field lookups grouped by the tag that they seek."""
    out: dict = {}
    for name, (tag, *rest) in fields.items():
        out.setdefault(tag, []).append((name, *rest))
    return out


_MODERN_BY_TAG, _LEGACY_BY_TAG = _by_tag(_MODERN_FIELDS), _by_tag(_LEGACY_FIELDS)


def _read_fields(block: Element, by_tag: dict, layout: str) -> dict:
    """The layout and the stripped text of each field's first element in the block, found in one pass."""
    found = dict.fromkeys(REVIEW_FIELDS)
    found["layout"] = layout
    for e in block.elements():
        fields = by_tag.get(e.tag)
        if fields is None:
            continue
        raw = e._raw
        for name, cls, more, attr, inside in fields:
            if cls in raw and found[name] is None and (e.has_value(*attr) if attr else cls in _classes(raw) and more <= _classes(raw)):
                hit = e.find(inside) if inside else e
                if hit is not None:
                    found[name] = hit.stripped_text()
    return found


def _first_span_in_header(root: Element) -> Element | None:
    """First span, in document order, inside any div whose class attribute is exactly 'header'."""
    best = None
    for e in root.order:
        if e.tag == "div" and e.has_value("class", "header"):
            hit = e.find("span")
            if hit is not None and (best is None or hit.start < best.start):
                best = hit
    return best


def read_review_page(html: str | None):
    """(modern total text, legacy total text, [review block dicts]).

    A page's blocks are its modern blocks if it has any, else its legacy
    ones. Each block dict holds ``layout`` and the stripped text of each
    field element, None where the block lacks it.
    """
    root = parse_html(html)
    modern_total = root.find("div", attr=("data-testid", "tturv-total-reviews"))
    legacy_total = _first_span_in_header(root)
    modern = [e for e in root.order if e.tag == "article" and e.has_classes(_MODERN_BLOCK)]
    if modern:
        blocks = [_read_fields(e, _MODERN_BY_TAG, "modern") for e in modern]
    else:
        legacy = [e for e in root.order if e.tag == "div" and e.has_classes(_LEGACY_BLOCK)]
        blocks = [_read_fields(e, _LEGACY_BY_TAG, "legacy") for e in legacy]
    totals = [None if total is None else total.whole_text() for total in (modern_total, legacy_total)]
    root.release()
    return *totals, blocks
