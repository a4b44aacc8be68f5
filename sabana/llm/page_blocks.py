"""Web pages as a sequence of text blocks, each with the path of elements around it."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

#: Elements that never hold visible text.
UNSEEN = frozenset("head script style noscript template svg iframe object".split())

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table tbody td textarea tfoot th thead tr ul".split()
)

#: An open element (the key) ends where one of these begins.
ENDED_BY = {
    "p": BLOCKS,
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "option": frozenset(["option"]),
    "td": frozenset(["td", "th", "tr"]),
    "th": frozenset(["td", "th", "tr"]),
    "tr": frozenset(["tr"]),
}

_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")


class Place:
    """Where a block stands: the names of the innermost element, and the place around it.

    An element's names are its tag and the words of its class, id and role.
    Elements with equal names in the same place share one ``Place``, so pages
    nested to any depth cost no more than their elements.
    """

    __slots__ = ("names", "around", "within", "view")

    def __init__(self, names: tuple[str, ...] = (), around: Place | None = None):
        self.names, self.around = names, around
        self.within: dict[tuple[str, ...], Place] = {}
        #: What a reader of the page has worked out about this place.
        self.view: object = None

    def inside(self, *elements: tuple[str, ...]) -> Place:
        """The place within these elements, from the outside in."""
        at = self
        for names in elements:
            at = at.within.get(names) or at.within.setdefault(names, Place(names, at))
        return at


class Block(NamedTuple):
    """A block's text, its place on the page, and its characters in links."""

    text: str
    place: Place
    linked: int


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Place()
        self.open: list[tuple[str, Place]] = []
        self.counts: Counter[str] = Counter()
        #: Depths of the open elements that make blocks or end by themselves.
        self.bounds: list[int] = []
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = self.unseen = 0

    def place(self) -> Place:
        return self.open[-1][1] if self.open else self.page

    def finish(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, self.place(), self.linked))
        self.parts, self.linked = [], 0

    def _close(self, depth: int) -> None:
        for tag, _ in self.open[depth:]:
            self.counts[tag] -= 1
            self.unseen -= tag in UNSEEN
        del self.open[depth:]
        while self.bounds and self.bounds[-1] >= depth:
            self.bounds.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.finish()
            if self.bounds and tag in ENDED_BY.get(self.open[self.bounds[-1]][0], ()):
                self._close(self.bounds[-1])
        elif tag == "br":
            self.parts.append(" ")
        if tag not in VOID:
            named = " ".join(value for name, value in attrs if value and name in ("class", "id", "role"))
            if tag in BLOCKS or tag in ENDED_BY:
                self.bounds.append(len(self.open))
            self.open.append((tag, self.place().inside((tag, *(f".{word.lower()}" for word in _NAME.findall(named))))))
            self.counts[tag] += 1
            self.unseen += tag in UNSEEN

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.counts[tag]:
            depth = next(k for k in range(len(self.open) - 1, -1, -1) if self.open[k][0] == tag)
            if self.bounds and self.bounds[-1] >= depth:
                self.finish()
            self._close(depth)

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)
            self.linked += len(data) * (self.counts["a"] > 0)


def blocks(html: str | None) -> list[Block]:
    """All visible blocks of a whole page, in page order; unclosed and stray tags are put up with."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.finish()
    return reader.blocks
