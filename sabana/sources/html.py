"""A small HTML tree built with the standard library's ``html.parser``.

It runs inside Spark tasks (``mapInPandas``) to turn one cached page into
rows; it is deliberately tolerant of unclosed tags, as browsers are.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Tags that implicitly close an open sibling of the same kind.
SELF_NESTING = {"li", "p", "tr", "td", "th", "option"}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Node | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Node | str] = []
        self.parent = parent

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def has_classes(self, *names: str) -> bool:
        own = self.classes()
        return all(n in own for n in names)

    def elements(self) -> list[Node]:
        return [c for c in self.children if isinstance(c, Node)]

    def iter(self) -> Iterator[Node]:
        """This node and every descendant element, in document order."""
        stack: list[Node] = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed(node.elements()))

    def find_all(self, tag: str | None = None, classes: tuple[str, ...] = (), **attrs: str) -> list[Node]:
        out = []
        for node in self.iter():
            if node is self:
                continue
            if tag and node.tag != tag:
                continue
            if classes and not node.has_classes(*classes):
                continue
            if any(node.attrs.get(k) != v for k, v in attrs.items()):
                continue
            out.append(node)
        return out

    def find(self, tag: str | None = None, classes: tuple[str, ...] = (), **attrs: str) -> Node | None:
        found = self.find_all(tag, classes, **attrs)
        return found[0] if found else None

    def text(self) -> str:
        parts: list[str] = []
        stack: list[Node | str] = [self]
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                parts.append(item)
            else:
                stack.extend(reversed(item.children))
        return "".join(parts)

    def following_siblings(self) -> list[Node]:
        if self.parent is None:
            return []
        sibs = self.parent.elements()
        return sibs[sibs.index(self) + 1 :]


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        if tag in SELF_NESTING and self.cur.tag == tag and self.cur.parent is not None:
            self.cur = self.cur.parent
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)

    def handle_endtag(self, tag):
        node = self.cur
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.cur = node.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse(html: str | None) -> Node:
    """Parse a page; empty or missing text gives an empty document."""
    builder = _TreeBuilder()
    if html:
        builder.feed(html)
        builder.close()
    return builder.root


def clean(text: str | None) -> str | None:
    return text.strip() if text is not None else None


def resolve(base: str | None, href: str | None) -> str | None:
    """``href`` made absolute against ``base`` by standard relative-URL rules."""
    if href is None:
        return None
    href = href.strip()
    return urljoin(base or "", href)
