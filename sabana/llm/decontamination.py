"""Benchmark items that leaked into training documents.

Pairs of neighbouring words serve as seeds.  An alignment that scores high
enough must keep a certain number of an item's pairs, however its edits are
spread, so a stretch of a document that holds fewer cannot be a copy.  The other
stretches are aligned with the item (Smith-Waterman), so that copies with words
changed, added or left out still score high and chance hits score low.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sabana.llm.common import read, whole_text
from sabana.llm.words import plain_word_hashes, run_hashes

#: Score of a word that matches, of one that differs, and of one without a partner.
MATCH, DIFFER, GAP = 2, -1, -1

#: An item has leaked if its alignment reaches this share of a perfect one.
THRESHOLD = 0.6

#: Benchmark text handled in one pass over the documents, in characters.
BLOCK_CHARS = 20_000_000

#: Pairs aligned at once.
ALIGNED = 256


def seeds_needed(size: int, threshold: float) -> tuple[int, int]:
    """(words in a seed, seeds kept): what any alignment of an item of ``size`` words has if it reaches ``threshold``.

    With ``m`` words matched and ``e`` edits the score is ``2m - e``, and the
    matched words stand in at most ``e + 1`` runs, which hold ``m - e - 1``
    pairs or more.  As ``m`` is at most ``size``, a score of ``2 * threshold *
    size`` leaves ``(2 * threshold - 1) * size - 1`` pairs.  Where that is none,
    single words are the seeds, of which ``threshold * size`` must match.
    """
    pairs = math.ceil((2 * threshold - 1) * size - 1 - 1e-9)
    return (2, pairs) if pairs > 0 else (1, max(1, math.ceil(threshold * size - 1e-9)))


@dataclass(frozen=True)
class Items:
    """A block of benchmark items as word hashes, with their seeds sorted by hash.

    ``needed`` is the number of an item's seeds that a copy has at least, and
    ``slack`` the number of words that a copy may have more than the item.
    """

    ids: np.ndarray
    words: list[np.ndarray]
    sizes: np.ndarray
    needed: np.ndarray
    slack: np.ndarray
    lengths: list[int]
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[int, str]], threshold: float = THRESHOLD) -> Items:
        words = [plain_word_hashes(text) for _, text in rows]
        sizes = np.array([len(w) for w in words], int)
        rules = [seeds_needed(len(w), threshold) for w in words]
        runs = [run_hashes(w, length) for w, (length, _) in zip(words, rules, strict=True)]
        seeds = np.concatenate([np.zeros(0, np.uint64), *runs])
        item = np.repeat(np.arange(len(rows)), [len(r) for r in runs])
        place = np.concatenate([np.zeros(0, int), *[np.arange(len(r)) for r in runs]]).astype(int)
        needed = np.array([n for _, n in rules], int)
        # Half of the needed seeds can be spared: those that most items have, as they hit most often.
        _, number, count = np.unique(seeds, return_inverse=True, return_counts=True)
        order = np.lexsort((place, -count[number], item))
        rank = np.empty(len(order), int)
        held = np.array([len(r) for r in runs], int)
        rank[order] = np.arange(len(order)) - np.repeat(np.cumsum(held) - held, held)
        spared = needed // 2
        kept = np.flatnonzero(rank >= spared[item])
        kept = kept[np.argsort(seeds[kept], kind="stable")]
        slack = np.ceil(2 * (1 - threshold) * sizes).astype(int)
        return cls(np.array([i for i, _ in rows]), words, sizes, needed - spared, slack, sorted({length for w, (length, _) in zip(words, rules, strict=True) if len(w)}), seeds[kept], item[kept], place[kept])


class Finder:
    """Looks seeds up in documents; a bit table turns most words away at once."""

    def __init__(self, items: Items):
        self.items = items
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[items.seeds >> np.uint64(44)] = True

    def hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position in the document, number of the seed) of every seed found."""
        at, number = [np.zeros(0, int)], [np.zeros(0, int)]
        for length in self.items.lengths:
            runs = run_hashes(words, length)
            places = np.flatnonzero(self.maybe[runs >> np.uint64(44)])
            first = np.searchsorted(self.items.seeds, runs[places])
            count = np.searchsorted(self.items.seeds, runs[places], side="right") - first
            at.append(np.repeat(places, count))
            number.append(np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum()))
        return np.concatenate(at), np.concatenate(number)

    def candidates(self, words: np.ndarray) -> list[tuple[int, int, int]]:
        """(item, start, end): the stretches of a document that an item may fill, overlapping ones merged."""
        at, number = self.hits(words)
        found: list[tuple[int, int, int]] = []
        if not len(at):
            return found
        item = self.items.item[number]
        order = np.lexsort((at, item))
        at, item, place = at[order], item[order], self.items.place[number[order]]
        # A copy starts with a hit that is followed by enough others of its item, no further away than a copy is long.
        last = np.arange(len(at)) + self.items.needed[item] - 1
        full = np.minimum(last, len(at) - 1)
        near = (last < len(at)) & (item[full] == item) & (at[full] - at <= self.items.sizes[item] + self.items.slack[item])
        at, item, place = at[near], item[near], place[near]
        slack = self.items.slack[item]
        start = np.maximum(0, at - place - slack)
        end = np.minimum(len(words), at - place + self.items.sizes[item] + slack)
        for i, s, e in sorted(zip(item.tolist(), start.tolist(), end.tolist(), strict=True)):
            if found and found[-1][0] == i and s <= found[-1][2] - len(self.items.words[i]) // 2:
                found[-1] = (i, found[-1][1], max(e, found[-1][2]))
            else:
                found.append((i, s, e))
        return found


def align(pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The best local alignment of each (item, stretch), as a share of the item's perfect score.

    All pairs advance together, one item word at a time.  Gaps along the
    stretch come from a running maximum, as each costs the same.
    """
    rows, columns = max(len(a) for a, _ in pairs), max(len(b) for _, b in pairs)
    item = np.zeros((len(pairs), rows), np.uint64)
    stretch = np.ones((len(pairs), columns), np.uint64)
    for k, (a, b) in enumerate(pairs):
        item[k, : len(a)], stretch[k, : len(b)] = a, b
    ramp = -GAP * np.arange(columns + 1, dtype=np.int32)
    score, best = np.zeros((len(pairs), columns + 1), np.int32), np.zeros(len(pairs), np.int32)
    for r in range(rows):
        new = np.maximum(score + GAP, 0)
        np.maximum(new[:, 1:], score[:, :-1] + np.where(stretch == item[:, r, None], MATCH, DIFFER), out=new[:, 1:])
        score = np.maximum.accumulate(new + ramp, axis=1) - ramp
        np.maximum(best, score.max(1), out=best)
    return best / (MATCH * np.array([len(a) for a, _ in pairs]))


def _leaks_of_block(docs: DataFrame, items: Items, threshold: float) -> DataFrame:
    def leaks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = Finder(items)
        for part in batches:
            found: list[tuple[object, int, np.ndarray]] = []
            for doc_id, text in zip(part["doc_id"].astype("Int64"), part["text"], strict=True):
                words = plain_word_hashes(text)
                found += [(doc_id, i, words[s:e]) for i, s, e in finder.candidates(words)]
            found.sort(key=lambda f: (len(items.words[f[1]]), len(f[2])))
            for k in range(0, len(found), ALIGNED):
                some = found[k : k + ALIGNED]
                score = align([(items.words[i], stretch) for _, i, stretch in some])
                kept = np.flatnonzero(score >= threshold)
                yield pd.DataFrame({"doc_id": pd.array([some[j][0] for j in kept], "Int64"), "item_id": [int(items.ids[some[j][1]]) for j in kept], "score": score[kept]})

    return docs.select("doc_id", whole_text("text").alias("text")).mapInPandas(leaks, "doc_id long, item_id long, score double")


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, item_id, score: every benchmark item found in a document, with its best score there.

    Documents are read whole; empty and null texts, and items without a word,
    match nothing.  A benchmark of any size is worked off in blocks of
    ``BLOCK_CHARS``, each in its own pass over the documents.
    """
    tests = benchmark.select("item_id", whole_text("text").alias("text")).where(F.col("item_id").isNotNull()).distinct()
    size = tests.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARS
    out = None
    for block in range(blocks):
        rows = tests.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        part = _leaks_of_block(docs, Items.of(sorted((r[0], r[1]) for r in rows), threshold), threshold)
        out = part if out is None else out.unionByName(part)
    return out.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents in which no benchmark item was found; rows without a doc_id stay."""
    leaked = find_leaks(docs, benchmark, threshold).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items, so that they can be kept out of training."""
    return find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
