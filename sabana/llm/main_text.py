"""The main text of web pages, told from menus, adverts and comments by a recurrent labeller.

Every block of a page becomes a vector of the names on its tag path and of its
hashed words.  A bidirectional LSTM reads the page's blocks in order and labels
each as article or not, so a block is judged by its neighbours as well.

Pages carry no such labels.  The model learns from the names that page authors
commonly use: the sample's own blocks are labelled by the innermost telling
name around them, and are also laid out anew in other common page structures, so
that the labeller doesn't depend on one template.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import Any, NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sabana.llm.common import read, whole_text
from sabana.llm.page_blocks import Block, Place, blocks
from sabana.llm.recurrent import Adam, Labeller
from sabana.llm.words import text_word_hashes

#: Names of elements around an article.
ARTICLE = "article main .article .content .post .entry .story .main .body .text .prose".split()

#: Elements around everything else, and all names that tell of it.
OTHER_TAGS = "nav footer aside form button menu select textarea dialog".split()
OTHER = OTHER_TAGS + (
    ".nav .navbar .navigation .menu .footer .sidebar .aside .ad .ads .advert .advertisement "
    ".sponsored .promo .banner .comment .comments .disqus .replies .reply .cookie .consent .notice .alert .popup .modal .newsletter .subscribe .share "
    ".social .related .recommended .breadcrumb .breadcrumbs .pagination .widget .login .search .copyright .masthead "
    ".opinions .reader .readers .discussion .responses .feedback .reviews .most .popular .trending .latest .teaser .teasers .sponsor .privacy .gdpr .signup "
    ".toolbar .rail .tags .legal .poll .survey .complementary .contentinfo"
).split()

#: Names that tell of something else only outside an article.
OUTSIDE = ["header", ".header"]

#: Names of elements that hold anything.
NEUTRAL = "div section .container .wrapper .page .site .row .col .column .grid .layout .inner .section .box .block .left .right .center .top .bottom".split()

PATH_SLOTS, WORD_BITS = 8192, 11
PATH_SIZE, WORD_SIZE = 16, 4
SAMPLE_PAGES = 300
#: Pages laid out anew, in as many structures.
LAID_OUT = 1800
EPOCHS = 6
BATCH_PAGES = 32

#: The labeller learns from a stretch of so many blocks, from anywhere in a page; pages to extract from are read whole.
TRAINING_BLOCKS = 60


class View(NamedTuple):
    """What the names around a place tell: whether an article is among them, its label, and hashed names."""

    article: bool
    label: float
    known: frozenset[int]
    slots: np.ndarray


@lru_cache(maxsize=50_000)
def slot(name: str) -> int:
    return crc32(name.encode()) % PATH_SLOTS


def view(place: Place) -> View:
    """The view from a place, by way of those around it.

    The label is 1 for article and 0 for others, by the innermost telling name;
    0.5 if there is none.  The three innermost elements also count by their
    depth from the block.
    """
    unseen: list[Place] = []
    at: Place | None = place
    while at and not at.view:
        unseen.append(at)
        at = at.around
    for at in reversed(unseen):
        around = at.around.view if at.around else View(False, 0.5, frozenset(), np.zeros(1, np.int64))
        article = around.article or any(name in ARTICLE for name in at.names)
        told = around.label
        if any(name in OTHER or (not article and name in OUTSIDE) for name in at.names):
            told = 0.0
        elif any(name in ARTICLE for name in at.names):
            told = 1.0
        own = {slot(name) for name in at.names if name not in ("html", "body")}
        known = around.known if own <= around.known else around.known | own
        near, inner = [], at
        for depth in range(3):
            near += [slot(f"{depth}{name}") for name in inner.names]
            inner = inner.around or Place()
        at.view = View(article, told, known, np.array([*known, *near] or [0], np.int64))
    return place.view


class Page(NamedTuple):
    """What the labeller sees of a page: for all blocks, slots of names and words, counts of both, and shapes."""

    names: np.ndarray
    name_counts: np.ndarray
    words: np.ndarray
    word_counts: np.ndarray
    shapes: np.ndarray

    @classmethod
    def of(cls, found: list[Block]) -> Page:
        paths = [view(b.place).slots for b in found]
        words = (text_word_hashes("\n".join(b.text for b in found)) >> np.uint64(64 - WORD_BITS)).astype(np.int64)
        # Length on a log scale, the share in links, and whether the text ends like a sentence.
        shapes = [(np.log1p(len(b.text)) / 8, min(1.0, b.linked / len(b.text)), b.text[-1] in ".!?…\"”»。") for b in found]
        return cls(
            np.concatenate(paths), np.array([len(p) for p in paths]), words, np.array([b.text.count(" ") + 1 for b in found]), np.array(shapes, np.float32)
        )


def _sums(table: np.ndarray, slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(table[slots], np.r_[0, np.cumsum(counts)[:-1]], axis=0)


class Model:
    """Name and word vectors with the labeller that reads them."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.names = rng.normal(0, 0.01, (PATH_SLOTS, PATH_SIZE)).astype(np.float32)
        self.words = rng.normal(0, 0.1, (1 << WORD_BITS, WORD_SIZE)).astype(np.float32)
        self.labeller = Labeller(PATH_SIZE + WORD_SIZE + 3, seed=seed)

    def batch(self, pages: list[Page]) -> tuple[np.ndarray, np.ndarray]:
        """Padded vectors (block, page, feature) and the mask of real blocks."""
        longest = max(len(page.shapes) for page in pages)
        x = np.zeros((longest, len(pages), PATH_SIZE + WORD_SIZE + 3), np.float32)
        mask = np.zeros((longest, len(pages)), np.float32)
        for k, page in enumerate(pages):
            n = len(page.shapes)
            x[:n, k, :PATH_SIZE] = _sums(self.names, page.names, page.name_counts) / np.sqrt(page.name_counts)[:, None]
            x[:n, k, PATH_SIZE:-3] = _sums(self.words, page.words, page.word_counts) / page.word_counts[:, None]
            x[:n, k, -3:] = page.shapes
            mask[:n, k] = 1
        return x, mask

    def extract(self, pages: list[str | None]) -> list[str]:
        """The main text of each page; empty if no block belongs to an article."""
        found = [blocks(html) for html in pages]
        texts = [""] * len(pages)
        order = sorted((k for k, page in enumerate(found) if page), key=lambda k: len(found[k]))
        for first in range(0, len(order), BATCH_PAGES):
            some = order[first : first + BATCH_PAGES]
            x, mask = self.batch([Page.of(found[k]) for k in some])
            article = self.labeller.forward(x, mask) >= 0.5
            for at, k in enumerate(some):
                texts[k] = "\n".join(b.text for b, kept in zip(found[k], article[:, at], strict=False) if kept)
        return texts


def laid_out(rng: np.random.Generator, prose: list[Block], links: list[Block]) -> list[tuple[Block, float]]:
    """Blocks of the sample in another common page structure, with their labels."""

    def one_of(options: Sequence) -> Any:
        return options[rng.integers(len(options))]

    def named(names: list[str]) -> tuple[str, ...]:
        name = one_of(names)
        # Half of the class names come with another word, as in "post-container".
        return (one_of(("div", "section")), name, *((one_of(NEUTRAL[2:]),) if rng.random() < 0.5 else ())) if name[0] == "." else (name,)

    def wrappers(most: int) -> list[tuple[str, ...]]:
        return [named(NEUTRAL) for _ in range(rng.integers(0, most + 1))]

    outer = Place().inside(("html",), ("body",), *wrappers(2))
    page: list[tuple[Block, float]] = []

    def put(count: int, source: list[Block], place: Place, value: float, linked: bool = False) -> None:
        for _ in range(count):
            block = one_of(source)
            page.append((Block(block.text, place, len(block.text) if linked else block.linked), value))

    def aside(count: int, around: Place) -> None:
        linked = rng.random() < 0.4
        # Lists of links outside an article need no telling name.
        telling = NEUTRAL if linked and around is outer and rng.random() < 0.3 else one_of((OTHER_TAGS, OTHER, OTHER))
        box = around.inside(named(telling), *wrappers(1))
        if rng.random() < 0.3:
            put(1, links, box.inside((one_of(("h2", "h3", "h4")),)), 0.0)
        put(count, links if linked else prose, box.inside(*one_of(((), (("p",),), (("ul",), ("li",)), (("div",), ("p",)), (("ol",), ("li",)), (("p",), ("b",))))), 0.0, linked)

    for _ in range(rng.integers(0, 3)):
        put(rng.integers(1, 3), links, outer.inside(named(OUTSIDE), *one_of(((), (("h1",),), (("p",),), (("div",),)))), 0.0)
    for _ in range(rng.integers(0, 4)):
        aside(rng.integers(1, 7), outer)
    # One page in five has nothing around its article that tells of it.
    main = outer.inside(*([named(ARTICLE)] if rng.random() < 0.8 else []), *wrappers(2))
    put(1, links, main.inside(*([named(OUTSIDE)] if rng.random() < 0.3 and view(main).article else []), (one_of(("h1", "h2")),)), 1.0)
    for _ in range(rng.integers(1, 5)):
        if rng.random() < 0.6:
            put(rng.integers(1, 7), prose, main.inside(("p",)), 1.0)
        else:
            inner = one_of(
                ((("ul",), ("li",)), (("ol",), ("li",)), (("blockquote",),), (("blockquote",), ("p",)), (("h2",),), (("h3",),), (("table",), ("tr",), ("td",)),
                 (("table",), ("tbody",), ("tr",), ("td",)), (("figure",), ("figcaption",)), (("pre",),), (("dl",), ("dd",)), (("dl",), ("dt",)), (("div",),), ())
            )
            put(rng.integers(1, 7), links if rng.random() < 0.6 else prose, main.inside(*inner), 1.0, linked=view(main).article and rng.random() < 0.15)
        if rng.random() < 0.5:
            aside(rng.integers(1, 4), main)
    for _ in range(rng.integers(0, 4)):
        aside(rng.integers(1, 6), outer)
    return page


def stretch(rng: np.random.Generator, page: list[tuple[Block, float]]) -> list[tuple[Block, float]]:
    """At most ``TRAINING_BLOCKS`` blocks from anywhere in a page, its ends as likely as its middle."""
    half = TRAINING_BLOCKS // 2
    start = min(max(0, int(rng.integers(-half, len(page) - half + 1))), max(0, len(page) - TRAINING_BLOCKS))
    return page[start : start + TRAINING_BLOCKS]


def train(pages: list[list[Block]], seed: int = 4) -> Model:
    """Fit the labeller on sample pages as they are and as laid out anew."""
    rng = np.random.default_rng(seed)
    model = Model(seed)
    every = [b for page in pages for b in page] or [Block("Text.", (), 0)]
    prose = [b for b in every if b.linked < len(b.text) / 2] or every
    links = [b for b in every if len(b.text) < 80] or every
    labelled = [[(b, view(b.place).label) for b in page] for page in pages if page]
    labelled += [laid_out(rng, prose, links) for _ in range(LAID_OUT)]
    read = [stretch(rng, page) for page in labelled]
    data = [(Page.of([b for b, _ in page]), np.array([v for _, v in page], np.float32)) for page in read]
    lengths = np.array([len(page.shapes) for page, _ in data])
    adam = Adam([*model.labeller.weights(), model.names, model.words])
    for _ in range(EPOCHS):
        # Pages of much the same length go together, in a new order each time.
        order = rng.permutation(len(data))
        batches = np.array_split(order[np.argsort(lengths[order] // 8, kind="stable")], -(-len(data) // BATCH_PAGES))
        for chosen in (batches[k] for k in rng.permutation(len(batches))):
            some = [data[k][0] for k in chosen]
            x, mask = model.batch(some)
            wanted = np.full(mask.shape, 0.5, np.float32)
            for at, k in enumerate(chosen):
                wanted[: len(data[k][1]), at] = data[k][1]
            error = (model.labeller.forward(x, mask, keep=True) - wanted) * mask * (wanted != 0.5)
            dx, gradients = model.labeller.backward(x, error / len(chosen))
            names, words = np.zeros_like(model.names), np.zeros_like(model.words)
            for at, page in enumerate(some):
                own = dx[: len(page.shapes), at]
                np.add.at(names, page.names, np.repeat(own[:, :PATH_SIZE] / np.sqrt(page.name_counts)[:, None], page.name_counts, axis=0))
                np.add.at(words, page.words, np.repeat(own[:, PATH_SIZE:-3] / page.word_counts[:, None], page.word_counts, axis=0))
            adam.step([*gradients, names, words])
    return model


def fit(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> Model:
    """Train on at most ``sample_pages`` different pages, chosen by a hash of their content.

    Only hashes are sorted; the chosen pages are fetched afterwards.
    """
    hashed = pages.where("html IS NOT NULL").select("html", F.xxhash64("html").alias("h"))
    chosen = [row["h"] for row in hashed.select("h").distinct().orderBy("h").limit(sample_pages).collect()]
    sample = hashed.where(F.col("h").isin(chosen)).dropDuplicates(["h"])
    return train([blocks(row["html"]) for row in sorted(sample.collect(), key=lambda row: row["h"])])


def extract(html: Column, model: Model) -> Column:
    """The main text of a column of pages; empty for null and for pages without an article."""

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series(model.extract(list(pages)), index=pages.index, dtype=object)

    return texts(whole_text(html))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, ready to join a text corpus."""
    pages = read(spark, folder, "pages")
    out = pages.select("page_id", "url", extract(F.col("html"), fit(pages)).alias("text"))
    return out.withColumn("n_chars", F.char_length("text").cast("long"))
