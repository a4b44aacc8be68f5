"""Best fuzzy match of text keys against a reference key set.

The score of two keys is the larger of two edit-distance ratios, on the keys
as they are and on their space-separated tokens sorted:
``r = floor(100 · (1 − distance / longer length))``.

The search is exact.  An index of letter pairs tells how many pairs a query has
in common with each reference key, which together with the lengths bounds their
score from above.  Keys are scored in the order of this bound until it falls
below the best score found, so most are never scored.

Queries and reference keys are spread over a grid of cells of bounded size, each
searched in one Arrow batch; no pair ever becomes a row.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUERY_CELL = 2_000
REFERENCE_CELL = 20_000

#: Reference keys scored at a time.
AT_ONCE = 32


def _codes(keys: list[str]) -> tuple[np.ndarray, np.ndarray]:
    width = max((len(k) for k in keys), default=0)
    arr = np.full((len(keys), max(width, 1)), -1, dtype=np.int32)
    for i, k in enumerate(keys):
        if k:
            arr[i, : len(k)] = [ord(c) for c in k]
    return arr, np.array([len(k) for k in keys], dtype=np.int32)


def edit_distances(a: str, refs: np.ndarray, lens: np.ndarray) -> np.ndarray:
    """Levenshtein distance from ``a`` to every reference row (unit costs)."""
    n, width = refs.shape
    prev = np.tile(np.arange(width + 1, dtype=np.int32), (n, 1))
    for i, ch in enumerate(a, start=1):
        cur = np.empty_like(prev)
        cur[:, 0] = i
        sub = prev[:, :-1] + (refs != ord(ch))
        dele = prev[:, 1:] + 1
        best = np.minimum(sub, dele)
        for j in range(1, width + 1):
            cur[:, j] = np.minimum(best[:, j - 1], cur[:, j - 1] + 1)
        prev = cur
    return prev[np.arange(n), lens]


def sort_tokens(key: str) -> str:
    return " ".join(sorted(key.split()))


def _score(distance: np.ndarray, longer: np.ndarray) -> np.ndarray:
    return np.where(longer == 0, 100, (100 * (longer - distance)) // np.maximum(longer, 1))


class PairIndex:
    """Reference keys by their letter pairs, with a sign before the first letter and after the last."""

    def __init__(self, keys: list[str]):
        self.codes, self.lengths = _codes(keys)
        found: dict[str, tuple[list[int], list[int]]] = defaultdict(lambda: ([], []))
        for i, key in enumerate(keys):
            for pair, n in self.pairs(key).items():
                found[pair][0].append(i)
                found[pair][1].append(n)
        self.found = {pair: (np.array(at), np.array(n)) for pair, (at, n) in found.items()}

    @staticmethod
    def pairs(key: str) -> Counter:
        return Counter(map("".join, zip(f"\x00{key}", f"{key}\x00", strict=True)))

    def bounds(self, key: str) -> np.ndarray:
        """The highest score that each reference key could have: an edit changes two pairs at most."""
        common = np.zeros(len(self.lengths), np.int64)
        for pair, n in self.pairs(key).items():
            if pair in self.found:
                at, held = self.found[pair]
                common[at] += np.minimum(held, n)
        longer = np.maximum(self.lengths, len(key))
        least = np.maximum(np.abs(self.lengths - len(key)), -(-(longer + 1 - common) // 2))
        return _score(np.minimum(least, longer), longer)

    def scores(self, key: str, chosen: np.ndarray) -> np.ndarray:
        lengths = self.lengths[chosen]
        codes = self.codes[chosen, : max(int(lengths.max()), 1)]
        return _score(edit_distances(key, codes, lengths), np.maximum(lengths, len(key)))


def best_matches(queries: list[str], refs: list[str], ties_from: int = 101) -> list[tuple[str, str | None, int | None, int]]:
    """For each query key: (query, best reference key, score, keys scored).

    Ties go to the smaller key; from the score ``ties_from`` on all tied keys are returned.
    """
    if not refs:
        return [(q, None, None, 0) for q in queries]
    refs = sorted(refs)
    plain, by_token = PairIndex(refs), PairIndex([sort_tokens(r) for r in refs])
    out = []
    for q in queries:
        tokens = sort_tokens(q)
        bounds = np.maximum(plain.bounds(q), by_token.bounds(tokens))
        order = np.argsort(-bounds, kind="stable")
        top, keys, scored = -1, [], 0
        while scored < len(order) and bounds[order[scored]] >= top:
            chosen = order[scored : scored + AT_ONCE]
            scores = np.maximum(plain.scores(q, chosen), by_token.scores(tokens, chosen))
            if scores.max() > top:
                top, keys = int(scores.max()), []
            keys += chosen[scores == top].tolist()
            scored += len(chosen)
        out += [(q, refs[i], top, scored) for i in (sorted(keys) if top >= ties_from else [min(keys)])]
    return out


def fuzzy_matches(queries: DataFrame, q_col: str, refs: DataFrame, r_col: str, ties_from: int = 101) -> DataFrame:
    """Exact best reference key, score and number of keys scored for every distinct query key.

    From the score ``ties_from`` on, a query has one row per tied key.
    """
    q = queries.select(F.col(q_col).alias("q")).where(F.col("q").isNotNull()).distinct()
    r = refs.select(F.col(r_col).alias("r")).where(F.col("r").isNotNull()).distinct()
    qb = max(1, math.ceil(q.count() / QUERY_CELL))
    rb = max(1, math.ceil(r.count() / REFERENCE_CELL))
    qg = q.withColumn("__qb", F.pmod(F.xxhash64("q"), F.lit(qb))).withColumn("__rb", F.explode(F.sequence(F.lit(0), F.lit(rb - 1))))
    rg = r.withColumn("__rb", F.pmod(F.xxhash64("r"), F.lit(rb))).withColumn("__qb", F.explode(F.sequence(F.lit(0), F.lit(qb - 1))))

    def search_cell(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        res = best_matches(list(left["q"]), list(right["r"]), ties_from)
        return pd.DataFrame(res, columns=["q", "r", "score", "scored"]).astype({"score": "Int32"})

    cells = qg.groupBy("__qb", "__rb").cogroup(rg.groupBy("__qb", "__rb")).applyInPandas(search_cell, "q string, r string, score int, scored long")
    top = cells.groupBy("q").agg(
        F.max("score").alias("score"),
        F.collect_list(F.struct("score", "r")).alias("found"),
        F.sum("scored").alias("scored"),
    )
    tied = F.array_sort(F.transform(F.filter("found", lambda x: x["score"].eqNullSafe(F.col("score"))), lambda x: x["r"]))
    kept = F.when(F.col("score") >= ties_from, tied).otherwise(F.slice(tied, 1, 1))
    return top.select(F.col("q").alias(q_col), F.explode_outer(kept).alias("best_key"), "score", "scored")


def fuzzy_best(queries: DataFrame, q_col: str, refs: DataFrame, r_col: str) -> DataFrame:
    """Exact best reference key and score for every distinct query key; ties go to the smaller key."""
    return fuzzy_matches(queries, q_col, refs, r_col).drop("scored")
