"""An independent, slow reader of the page fields, for checking the extractor.

It builds its tree with the standard library's ``html.parser`` and finds
elements by plain recursion, sharing no code with ``reelhouse.functions.html``.
"""

from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link", "meta", "param",
        "source", "track", "wbr"}


class Node:
    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.parent, self.kids = tag, attrs, parent, []


class Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: v or "" for k, v in reversed(attrs)}, self.cur)
        self.cur.kids.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.cur.kids.append(Node(tag, {k: v or "" for k, v in reversed(attrs)}, self.cur))

    def handle_endtag(self, tag):
        n = self.cur
        while n is not self.root and n.tag != tag:
            n = n.parent
        if n is not self.root:
            self.cur = n.parent

    def handle_data(self, data):
        if self.cur.kids and isinstance(self.cur.kids[-1], str):
            self.cur.kids[-1] += data
        else:
            self.cur.kids.append(data)


def tree(html):
    b = Builder()
    b.feed(html or "")
    b.close()
    return b.root


def walk(node):
    for k in node.kids:
        if isinstance(k, Node):
            yield k
            yield from walk(k)


def texts(node):
    for k in node.kids:
        if isinstance(k, str):
            yield k
        else:
            yield from texts(k)


def cls(node):
    return set(node.attrs.get("class", "").split())


def first(node, test):
    return next((n for n in walk(node) if test(n)), None)


def inside(node, wrapper_test, test):
    for n in walk(node):
        if test(n):
            p = n.parent
            while p is not None:
                if wrapper_test(p):
                    return n
                if p is node:
                    break
                p = p.parent
    return None


def stripped(node):
    return None if node is None else "".join(t.strip() for t in texts(node))


def review_page(html):
    root = tree(html)
    modern_total = first(root, lambda n: n.tag == "div" and n.attrs.get("data-testid") == "tturv-total-reviews")
    legacy_total = None
    for n in walk(root):
        if n.tag == "span":
            p = n.parent
            while p is not None and not (p.tag == "div" and p.attrs.get("class") == "header"):
                p = p.parent
            if p is not None:
                legacy_total = n
                break
    modern = [n for n in walk(root) if n.tag == "article" and "user-review-item" in cls(n)]
    legacy = [n for n in walk(root) if n.tag == "div" and {"lister-item", "mode-detail", "imdb-user-review"} <= cls(n)]
    out = []
    for b in modern or legacy:
        if modern:
            def f(tag, c):
                return stripped(first(b, lambda n: n.tag == tag and c in cls(n)))
            out.append({"layout": "modern", "rating": f("span", "ipc-rating-star--rating"),
                        "summary": f("h3", "ipc-title__text"), "text": f("div", "ipc-html-content-inner-div"),
                        "author": stripped(first(b, lambda n: n.tag == "a" and n.attrs.get("data-testid") == "author-link")),
                        "date": f("li", "review-date"), "up": f("span", "ipc-voting__label__count--up"),
                        "down": f("span", "ipc-voting__label__count--down"), "sentence": None})
        else:
            out.append({"layout": "legacy",
                        "rating": stripped(inside(b, lambda n: n.tag == "span" and "rating-other-user-rating" in cls(n),
                                                  lambda n: n.tag == "span")),
                        "summary": stripped(first(b, lambda n: n.tag == "a" and "title" in cls(n))),
                        "text": stripped(first(b, lambda n: n.tag == "div" and {"text", "show-more__control"} <= cls(n))),
                        "author": stripped(inside(b, lambda n: n.tag == "span" and "display-name-link" in cls(n),
                                                  lambda n: n.tag == "a")),
                        "date": stripped(first(b, lambda n: n.tag == "span" and "review-date" in cls(n))),
                        "up": None, "down": None,
                        "sentence": stripped(first(b, lambda n: n.tag == "div" and {"actions", "text-muted"} <= cls(n)))})
    return whole(modern_total), whole(legacy_total), out


def whole(node):
    return None if node is None else "".join(texts(node))


def listing_page(html, path):
    root = tree(html)
    nodes = [n for n in walk(root) if n.attrs.get("id") == "__next"]
    for step in path.split("/"):
        tag, _, idx = step.partition("[")
        nxt = []
        for n in nodes:
            kids = [k for k in n.kids if isinstance(k, Node) and k.tag == tag]
            nxt += kids if not idx else kids[int(idx[:-1]) - 1:int(idx[:-1])]
        nodes = nxt
    entries = []
    for li in walk(root):
        if li.tag == "li" and "ipc-metadata-list-summary-item" in cls(li):
            a = first(li, lambda n: n.tag == "a" and "ipc-title-link-wrapper" in cls(n))
            h = first(li, lambda n: n.tag == "h3" and "ipc-title__text" in cls(n))
            entries.append((None if a is None else a.attrs.get("href"), whole(h)))
    return (whole(nodes[0]) if nodes else None), entries
