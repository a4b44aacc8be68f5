"""Passages that repeat within a corpus, removed everywhere but where they first stand.

Every window of 20 words is represented by its smallest hash of four words, its
anchor.  Neighbouring windows mostly share an anchor and travel as one passage,
and equal windows have equal anchors wherever they stand, so only passages with
a common anchor need to meet.  Most of these are equal as a whole.  The others
differ somewhere: they are read in the order of the corpus, each matched
against a suffix automaton of those before it, which tells word by word how long
a stretch has been seen before.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sabana.llm.common import read, stored, whole_text
from sabana.llm.suffix_automaton import SuffixAutomaton
from sabana.llm.words import run_hashes, span_hashes, text_word_hashes

#: Words in a window, the shortest passage that counts as repeated.
WINDOW = 20

#: Words in an anchor.
ANCHOR = 4

#: An automaton holds the passages of one share of the anchors; this many shares to a shuffle partition.
SHARES = 4

#: Passages with one anchor that an automaton takes; windows of a more common anchor are compared singly.
PASSAGES = 2000

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LEAST = -(1 << 63)


def passages(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, hash, first window, number of windows) of every passage of a text."""
    count = len(words) - WINDOW + 1
    if count <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    grams = run_hashes(words, ANCHOR)
    spread = np.lib.stride_tricks.sliding_window_view(grams, WINDOW - ANCHOR + 1)
    anchor = spread.argmin(1) + np.arange(count)
    start = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    end = np.r_[start[1:], count]
    return grams[anchor[start]].view(np.int64), span_hashes(words, start, end + WINDOW - 1).view(np.int64), start, end - start


def place(digest: np.ndarray | int, start: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """A passage's place in a document in one number that sorts by it: digest, start, windows."""
    return (np.int64(digest) << np.int64(40)) | (start.astype(np.int64) << 8) | windows.astype(np.int64)


def packed(words: np.ndarray) -> bytes:
    """The upper 48 bits of each word hash, enough to tell the words of neighbouring texts apart."""
    return np.ascontiguousarray(words).view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """The word hashes that ``packed`` kept, with zeros below."""
    words = np.zeros((len(data) // 6, 8), np.uint8)
    words[:, 2:] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return words.view(np.int64).ravel()


def _start(column: str = "place") -> Column:
    return F.shiftright(column, 8).bitwiseAND(F.lit(0xFFFFFFFF))


def _windows(column: str = "place") -> Column:
    return F.col(column).bitwiseAND(F.lit(0xFF))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """id, digest, start, windows: the stretches of windows that also start earlier.

    ``docs`` has id, digest and text.  Counting goes through partial aggregates
    and joins, so a passage that a third of all documents share is never
    gathered in one task.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            found = [passages(text_word_hashes(text)) for text in part["text"]]
            places = [place(digest, start, n) for digest, (_, _, start, n) in zip(part["digest"], found, strict=True)]
            yield pd.DataFrame(
                {
                    "anchor": np.concatenate([f[0] for f in found]),
                    "passage": np.concatenate([f[1] for f in found]),
                    "id": np.repeat(part["id"].to_numpy(), [len(p) for p in places]),
                    "place": np.concatenate(places),
                }
            )

    found = docs.select("id", "digest", "text").mapInPandas(rows, "anchor long, passage long, id long, place long")
    repeated = found.groupBy("anchor").count().where("count > 1").select("anchor")
    shared = stored(found.join(repeated, "anchor"), "repeated_passages")

    # Of equal passages the first stands for all; those that differ are compared.
    first = shared.groupBy("anchor", "passage").agg(F.min(F.struct("id", "place")).alias("first"), F.count(F.lit(1)).alias("n"))
    first = stored(first.select("anchor", "passage", "first.id", "first.place", "n"), "first_passages")
    original = first.where("n > 1").select("anchor", "passage", F.struct("id", "place").alias("first"))
    copies = shared.join(original, ["anchor", "passage"]).where(F.struct("id", "place") > F.col("first")).select("id", "place")
    variants = first.groupBy("anchor").agg(F.count(F.lit(1)).alias("variants")).where("variants > 1")
    partly = _compared(docs, first.join(variants, "anchor").select("anchor", "variants", "id", "place"))
    return copies.union(partly).select("id", F.shiftright("place", 40).alias("digest"), _start().alias("start"), _windows().alias("windows"))


def _compared(docs: DataFrame, compare: DataFrame) -> DataFrame:
    """id, place of the windows that occur in an earlier passage with the same anchor."""
    wanted = compare.select("id", F.shiftright("place", 40).alias("digest"), F.struct("anchor", "variants", "place").alias("passage"))
    by_document = wanted.groupBy("id", "digest").agg(F.collect_list("passage").alias("wanted"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            out = []
            for doc, text, wanted in zip(part["id"], part["text"], part["wanted"], strict=True):
                words = text_word_hashes(text)
                singles = run_hashes(words, WINDOW).view(np.int64)
                for passage in wanted:
                    at, n = (passage["place"] >> 8) & 0xFFFFFFFF, passage["place"] & 0xFF
                    if passage["variants"] > PASSAGES:
                        first = passage["place"] & ~0xFF
                        out += [(int(singles[at + k]), doc, first + (k << 8) + 1, None) for k in range(n)]
                    else:
                        out.append((passage["anchor"], doc, passage["place"], packed(words[at : at + n + WINDOW - 1])))
            yield pd.DataFrame(out, columns=["anchor", "id", "place", "words"])

    passages = docs.join(by_document, ["id", "digest"]).select("id", "text", "wanted").mapInPandas(cut, "anchor long, id long, place long, words binary")
    shares = SHARES * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def seen_before(group: pd.DataFrame) -> pd.DataFrame:
        out = []
        # A repeated row gives the same passage again, at the same place.
        group = group.drop_duplicates(["anchor", "id", "place"]).sort_values(["anchor", "id", "place"])
        for _, same in group.groupby("anchor", sort=False):
            automaton = SuffixAutomaton()
            for doc, at, words in zip(same["id"], same["place"], same["words"], strict=True):
                sequence = unpacked(words).tolist()
                known = automaton.matches(sequence)
                out += [(doc, (at & ~0xFF) + (k << 8) + 1) for k, length in enumerate(known[WINDOW - 1 :]) if length >= WINDOW]
                automaton.add(sequence)
        return pd.DataFrame(out, columns=["id", "place"])

    passages = stored(passages, "compared_passages")
    grouped = passages.where("words IS NOT NULL").groupBy(F.pmod("anchor", F.lit(shares)).alias("share"))
    # For windows compared singly, ``anchor`` is the hash of the window itself.
    singles = passages.where("words IS NULL").select("anchor", "id", "place")
    first = singles.groupBy("anchor").agg(F.min(F.struct("id", "place")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = singles.join(first, "anchor").where(F.struct("id", "place") > F.col("first")).select("id", "place")
    return grouped.applyInPandas(seen_before, "id long, place long").union(later)


def without_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, text, n_words, n_removed: every document without the words of repeated windows.

    Words are runs of characters other than ASCII white space, kept as they are
    and joined by one space.  Earlier means a smaller doc_id, then an earlier
    word.  A missing doc_id counts as the smallest; rows with one doc_id but
    different texts follow a hash of the text, and equal rows fare alike.
    Null and empty texts have no words.
    """
    text = whole_text("text")
    docs = docs.select(F.coalesce("doc_id", F.lit(_LEAST)).alias("id"), F.xxhash64(text).bitwiseAND(F.lit(0x3FFFFF)).alias("digest"), text.alias("text"))
    marks = repeated_windows(docs).groupBy("id", "digest").agg(F.collect_set(F.struct("start", "windows")).alias("marks"))

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            kept = []
            for text, marks in zip(part["text"], part["marks"], strict=True):
                words, removed = _WORD.findall(text), 0
                total = len(words)
                if marks is not None:
                    edge = np.zeros(total + 1, np.int64)
                    np.add.at(edge, [m["start"] for m in marks], 1)
                    np.add.at(edge, [m["start"] + m["windows"] + WINDOW - 1 for m in marks], -1)
                    stay = np.cumsum(edge[:-1]) == 0
                    words = [w for w, s in zip(words, stay.tolist(), strict=True) if s]
                    removed = total - len(words)
                kept.append((" ".join(words), total, removed))
            yield pd.concat([part[["id"]].reset_index(drop=True), pd.DataFrame(kept, columns=["text", "n_words", "n_removed"])], axis=1)

    out = docs.join(marks, ["id", "digest"], "left").select("id", "text", "marks").mapInPandas(keep, "id long, text string, n_words long, n_removed long")
    return out.select(F.when(F.col("id") != _LEAST, F.col("id")).alias("doc_id"), "text", "n_words", "n_removed")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, with a digest of what is left."""
    kept = without_repeats(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
