"""Near-duplicate documents by Order MinHash and banded alignment.

A sketch takes the few smallest of a text's five-word runs under a random hash
and keeps them in text order, so two texts share a sketch with a likelihood that
follows their edit similarity.  Documents that share a sketch are compared with
one of them, the one that shares most sketches with others, and linked if an
alignment confirms that they are alike.  Where this leaves documents with a
common sketch apart, those that share one of their rarest shingles are compared
too, which no two near duplicates lack.  Linked documents form a class.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sabana.llm.common import cut_lineage, read, whole_text
from sabana.llm.components import components
from sabana.llm.skewed_join import join_per_key
from sabana.llm.words import mix, run_hashes, text_word_hashes

#: Words in a shingle, and the share of common shingles that makes a near duplicate.
SHINGLE = 5
SIMILARITY = 0.8

#: Sketches of a text, and shingles in each.
SKETCHES = 24
PICKED = 5

#: The share of shingles that must also stand in the same order.
ORDERED = 0.6

#: Inserted and deleted words up to which texts are aligned word by word; the cost grows with the square.
FEW_EDITS = 400

#: An odd factor for each sketch; multiplying by it orders hashes at random.
_FACTORS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of five words; a shorter text is one run."""
    return run_hashes(words, min(SHINGLE, max(1, len(words))))


def occurrences(values: np.ndarray) -> np.ndarray:
    """For each value, how many equal ones stand before it."""
    order = np.argsort(values, kind="stable")
    new = np.r_[True, values[order][1:] != values[order][:-1]][: len(values)]
    out = np.empty(len(values), np.uint64)
    out[order] = np.arange(len(values)) - np.maximum.accumulate(np.where(new, np.arange(len(values)), 0))
    return out


def sketch_keys(start: np.ndarray, picked: np.ndarray) -> np.ndarray:
    """A hash of each row of ``picked``, in order, from its own start."""
    key = start
    for column in picked.T:
        key = mix(key * np.uint64(31) + column)
    return key


def sketches(text: str) -> np.ndarray:
    """A hash for each sketch of a whole text; none for a text without words.

    A text with hardly more shingles than a sketch holds also gets sketches of
    all but one of them, as a text that is a word shorter may have no others.
    """
    runs = shingles(text_word_hashes(text))
    if not len(runs):
        return np.zeros(0, np.int64)
    labelled = mix(runs + occurrences(runs) * np.uint64(0x9E3779B97F4A7C15))
    hashed = labelled * _FACTORS[:, None]
    picked = min(PICKED, len(runs))
    places = np.sort(np.argpartition(hashed, picked - 1, axis=1)[:, :picked], axis=1)
    keys = sketch_keys(_FACTORS, labelled[places])
    if PICKED <= len(runs) <= PICKED + 1:
        shorter = np.array([np.delete(labelled, k) for k in range(len(runs))])
        keys = np.r_[keys, sketch_keys(np.repeat(_FACTORS[:1], len(runs)), shorter)]
    return keys.view(np.int64)


def common_share(a: np.ndarray, b: np.ndarray) -> float:
    """Distinct shingles that two word sequences share, of all that they have (Jaccard)."""
    a, b = np.unique(shingles(a)), np.unique(shingles(b))
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / max(1, len(a) + len(b) - common)


def alignment(left: list[int], right: list[int], edits_allowed: int) -> int | None:
    """Shingles matched by the alignment with the fewest insertions and deletions of words; None if they are too many."""
    n, m = len(left), len(right)
    # By diagonal: how far ``left`` is aligned, and the shingles matched on the way.
    reach: dict[int, tuple[int, int]] = {1: (0, 0)}
    for edits in range(edits_allowed):
        for d in range(-edits, edits + 1, 2):
            down, along = reach.get(d + 1, (-1, 0)), reach.get(d - 1, (-1, 0))
            x, matched = down if d == -edits or (d != edits and along[0] < down[0]) else (along[0] + 1, along[1])
            y, start = x - d, x
            while x < n and y < m and left[x] == right[y]:
                x, y = x + 1, y + 1
            matched += max(0, x - start - SHINGLE + 1)
            reach[d] = (x, matched)
            if x >= n and y >= m:
                return matched
    return None


def sparse_alignment(a: np.ndarray, b: np.ndarray, band: float) -> int:
    """The most shingles of ``a`` and ``b`` matched in order, no further than ``band`` places apart.

    The k-th occurrence of a shingle can only match the k-th in the other text,
    so a text costs little more than sorting it, however different the order.
    """
    a, b = (mix(x + occurrences(x) * np.uint64(0x9E3779B97F4A7C15)) for x in (a, b))
    _, here, there = np.intersect1d(a, b, return_indices=True)
    near = np.abs(here - there) <= band
    # The longest rising run of places: the least last place for each length.
    ends: list[int] = []
    for place in there[near][np.argsort(here[near])].tolist():
        at = bisect_left(ends, place)
        ends[at : at + 1] = [place]
    return len(ends)


def ordered_share(a: np.ndarray, b: np.ndarray, least: float = ORDERED) -> float:
    """The share of shingles matched by a banded alignment of two word sequences; 0 if under ``least``.

    No alignment that leaves the band can reach ``least``.  Texts that need more
    than ``FEW_EDITS`` are aligned by their shingles instead of word by word.
    """
    if min(len(a), len(b)) < SHINGLE:
        return float(np.array_equal(a, b))
    runs_a, runs_b = shingles(a), shingles(b)
    size = len(runs_a) + len(runs_b)
    matched = alignment(a.tolist(), b.tolist(), min(FEW_EDITS, int((1 - least) * size) + 2 * SHINGLE))
    if matched is None:
        matched = sparse_alignment(runs_a, runs_b, size * (1 - least) / (1 + least))
    share = matched / (size - matched)
    return share if share >= least else 0.0


def near_duplicate(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> bool:
    """Whether two word sequences share enough shingles, in much the same order."""
    return common_share(a, b) >= least and ordered_share(a, b) > 0


def text_key(text: Column) -> Column:
    """128 bits that stand for a whole text."""
    return F.struct(F.xxhash64(text).alias("h"), F.xxhash64(F.lit(1), text).alias("g"))


def shared_sketches(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """doc_id, key, size: the sketches that ``size`` documents have in common, more than one."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            keys = [sketches(text) for text in part["text"]]
            yield pd.DataFrame({"doc_id": np.repeat(part["doc_id"].to_numpy(), [len(k) for k in keys]), "key": np.concatenate([np.zeros(0, np.int64), *keys])})

    sketched = docs.mapInPandas(rows, "doc_id long, key long").join(nodes, "doc_id", "left_semi")
    shared = sketched.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return cut_lineage(sketched.join(shared, "key"))


def candidate_links(sharing: DataFrame) -> DataFrame:
    """a, b: each document with two of those that share a sketch with it.

    These are the one that shares most sketches with others, which tends to be
    the text that the others were made from, and the one with the smallest id.
    A group of any size so costs in proportion to its members.
    """
    standing = sharing.groupBy("doc_id").agg(F.sum("size").alias("standing"))
    by_key = sharing.join(standing, "doc_id").groupBy("key")
    best = by_key.agg(F.max_by("doc_id", F.struct("standing", "doc_id")).alias("best"), F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n"))
    links = join_per_key(sharing, cut_lineage(best), "key", "n").select(F.col("doc_id").alias("a"), F.explode(F.array("best", "least")).alias("b"))
    return links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def apart(sharing: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, label: the documents of every sketch whose documents are not all in one class."""
    placed = sharing.join(labels, F.col("doc_id") == F.col("node"), "left").select("key", "doc_id", F.coalesce("label", "doc_id").alias("label"))
    mixed = placed.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    return placed.join(mixed, "key", "left_semi").select("doc_id", "label").distinct()


def rare_shingles(docs: DataFrame, members: DataFrame, least: float) -> DataFrame:
    """doc_id, label, size, shingle, place: the rarest of each member's ``size`` shingles, in order from ``place`` 1.

    There are as many as a text can miss in a near duplicate, and one more.
    Those that no other member has are left out.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            for row, doc_id, label, text in part[["row", "doc_id", "label", "text"]].itertuples(index=False):
                found = np.unique(shingles(text_word_hashes(text))).view(np.int64)
                yield pd.DataFrame({"row": row, "doc_id": doc_id, "label": label, "size": len(found), "shingle": found})

    texts = docs.join(members, "doc_id").withColumn("row", F.monotonically_increasing_id())
    every = cut_lineage(texts.mapInPandas(rows, "row long, doc_id long, label long, size long, shingle long"))
    common = every.groupBy("shingle").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    rarest = Window.partitionBy("row").orderBy(F.coalesce("held", F.lit(1)), "shingle")
    ranked = every.join(common, "shingle", "left").withColumn("place", F.row_number().over(rarest))
    kept = F.col("place") <= F.col("size") - F.ceil(F.col("size") * least - 1e-9) + 1
    return ranked.where(kept & F.col("held").isNotNull()).select("doc_id", "label", "size", "shingle", "place")


def remaining_links(rare: DataFrame, least: float) -> DataFrame:
    """a, b: the pairs of different classes that may be near duplicates, by their rarest shingles.

    Two texts with ``n`` shingles in common share one of the first ``size - n +
    1`` of each, in any order that holds for all texts.  Within a class nothing
    is paired: of each shingle's documents, those outside its largest class
    meet the others.
    """
    classes = rare.groupBy("shingle", "label").agg(F.count(F.lit(1)).alias("n"))
    largest = classes.groupBy("shingle").agg(F.max_by("label", F.struct("n", "label")).alias("largest"), F.count(F.lit(1)).alias("classes")).where("classes > 1")
    mixed = cut_lineage(rare.join(largest.drop("classes"), "shingle"))
    needed = F.ceil((F.col("x.size") + F.col("y.size")) * (least / (1 + least)) - 1e-9)
    meet = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.label") != F.col("y.label"))
    early = (F.col("x.place") <= F.col("x.size") - needed + 1) & (F.col("y.place") <= F.col("y.size") - needed + 1)
    pairs = mixed.where("label != largest").alias("x").join(mixed.alias("y"), meet & early)
    return pairs.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()


def confirmed_links(docs: DataFrame, links: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Those of the links (a, b) whose texts are near duplicates."""

    def alike(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, words = None, np.zeros(0, np.uint64)
        for part in batches:
            kept = []
            for a, b in zip(part["text_a"], part["text_b"], strict=True):
                if b is not last and b != last:
                    last, words = b, text_word_hashes(b)
                kept.append(near_duplicate(text_word_hashes(a), words, least))
            yield part.loc[kept, ["a", "b"]]

    first = links.join(docs.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    pairs = first.join(docs.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return pairs.select("a", "b", "text_a", "text_b").mapInPandas(alike, "a long, b long")


def near_duplicate_classes(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """doc_id, class_id: one row per row of ``docs``; class_id is the smallest doc_id of its class.

    Equal texts share a class, empty and null texts among them; only one of
    equal texts is compared with others.  Rows without a doc_id have no class.
    """
    docs = docs.select("doc_id", whole_text("text").alias("text"))
    keyed = cut_lineage(docs.select("doc_id", text_key(F.col("text")).alias("key")))
    first = keyed.groupBy("key").agg(F.min("doc_id").alias("node"))
    members = cut_lineage(keyed.join(first, "key").select("doc_id", "node"))
    nodes = members.select(F.col("node").alias("doc_id")).where("doc_id IS NOT NULL").distinct()
    sharing = shared_sketches(docs, nodes)
    links = cut_lineage(confirmed_links(docs, candidate_links(sharing), least))
    labels = components(links)
    rare = rare_shingles(docs, apart(sharing, labels), least)
    more = cut_lineage(confirmed_links(docs, remaining_links(rare, least), least))
    if not more.isEmpty():
        labels = components(links.union(more))
    classed = members.join(labels, "node", "left")
    return classed.select("doc_id", F.coalesce("label", "node").alias("class_id"))


def one_of_each(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """One document of each class, the one with the smallest doc_id, with all its columns.

    Rows without a doc_id stay.  Of rows that share a doc_id, one stays.
    """
    classes = near_duplicate_classes(docs, least).where("doc_id IS NOT NULL")
    fate = cut_lineage(classes.groupBy("doc_id").agg(F.min(F.col("doc_id") == F.col("class_id")).alias("first"), F.count(F.lit(1)).alias("rows")))
    single = docs.join(fate.where("NOT first OR rows > 1").select("doc_id"), "doc_id", "left_anti")
    repeated = docs.join(fate.where("first AND rows > 1").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.select(docs.columns).unionByName(repeated.select(docs.columns))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document, to keep one text of each."""
    return near_duplicate_classes(read(spark, folder, "documents"))
