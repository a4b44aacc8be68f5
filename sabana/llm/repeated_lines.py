"""Lines that several documents share, kept only in the first of them.

Most lines occur once and need not travel.  Two Bloom filters, for lines seen
in one document and in a second one, tell which may be repeated; digests of
these alone are shuffled, to confirm them and to find the first document.

The filters have a fixed size.  In a corpus with far more lines than bits more
lines are taken for repeats and their digests shuffled, which costs time but
changes no result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sabana.llm.common import read, stored, whole_text
from sabana.llm.skewed_join import join_per_key

#: Shorter lines, in code points, are never removed.
SHORTEST = 10

#: Each filter has 2**FILTER_BITS bits (32 MB), in 2**SLICES slices that are merged apart.
FILTER_BITS = 28
SLICES = 6

#: A worker passes on what it has seen after so many lines.
HELD_LINES = 1 << 22

#: Stands for a missing doc_id, which counts as the smallest.
NO_ID = -(1 << 63)


def line_keys(text: str) -> list[bytes]:
    """Each line without white space at its ends and in lower case, A-Z only; short ones are empty."""
    keys = [line.strip() for line in text.encode("utf-8", "surrogatepass").lower().split(b"\n")]
    return [k if len(k) >= 4 * SHORTEST or len(k) >= SHORTEST and len(k.decode("utf-8", "surrogatepass")) >= SHORTEST else b"" for k in keys]


def positions(keys: list[bytes], filter_bits: int) -> np.ndarray:
    """The bit of each key in a filter."""
    return np.fromiter((xxhash.xxh3_64_intdigest(k) for k in keys), np.uint64, len(keys)) >> np.uint64(64 - filter_bits)


def _seen(batches: Iterator[pd.DataFrame], filter_bits: int) -> Iterator[pd.DataFrame]:
    """Per slice of the filters: bits set by one document of this partition, and by several."""
    held: list[np.ndarray] = []
    n = 0

    def pass_on() -> Iterator[pd.DataFrame]:
        bits, counts = np.unique(np.concatenate(held), return_counts=True)
        part = (bits >> np.uint64(filter_bits - SLICES)).astype(np.int64)
        bits = (bits & np.uint64((1 << filter_bits - SLICES) - 1)).astype("<u4")
        cuts = np.flatnonzero(np.diff(part)) + 1
        once = [b.tobytes() for b in np.split(bits, cuts)]
        twice = [b[c > 1].tobytes() for b, c in zip(np.split(bits, cuts), np.split(counts, cuts), strict=True)]
        yield pd.DataFrame({"slice": part[np.r_[0, cuts]], "once": once, "twice": twice})

    for batch in batches:
        for text in batch["text"]:
            found = np.unique(positions([k for k in line_keys(text) if k], filter_bits))
            if len(found):
                held.append(found)
                n += len(found)
        if n >= HELD_LINES:
            yield from pass_on()
            held, n = [], 0
    if n:
        yield from pass_on()


def _merged(batches: Iterator[pd.DataFrame], filter_bits: int) -> Iterator[pd.DataFrame]:
    """The second filter, slice by slice; the rows of a slice come together."""
    current, once, twice = None, np.zeros(0, bool), np.zeros(0, bool)
    size = 1 << filter_bits - SLICES

    def finished() -> pd.DataFrame:
        return pd.DataFrame({"slice": [current], "bits": [zlib.compress(np.packbits(twice, bitorder="little").tobytes(), 1)]})

    for batch in batches:
        for row in batch.itertuples(index=False):
            if row.slice != current:
                if current is not None:
                    yield finished()
                current, once, twice = row.slice, np.zeros(size, bool), np.zeros(size, bool)
            bits = np.frombuffer(row.once, "<u4")
            twice[bits[once[bits]]] = True
            twice[np.frombuffer(row.twice, "<u4")] = True
            once[bits] = True
    if current is not None:
        yield finished()


def repeat_filter(docs: DataFrame, filter_bits: int) -> dict[int, bytes]:
    """The filter of lines seen in a second document: compressed bits by slice, never more than the filter's size."""
    seen = docs.select(whole_text("text").alias("text")).mapInPandas(partial(_seen, filter_bits=filter_bits), "slice long, once binary, twice binary")
    merged = seen.repartition("slice").sortWithinPartitions("slice").mapInPandas(partial(_merged, filter_bits=filter_bits), "slice long, bits binary")
    return {row.slice: bytes(row.bits) for row in merged.collect()}


def suspected_lines(docs: DataFrame, filter_bits: int) -> DataFrame:
    """doc and line (a 128-bit digest) of every line that the filter takes for a repeat, once per row."""
    shared = docs.sparkSession.sparkContext.broadcast(repeat_filter(docs, filter_bits))

    def suspected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = np.zeros(1 << filter_bits - 3, np.uint8)
        size = len(bits) >> SLICES
        for part, packed in shared.value.items():
            bits[part * size : (part + 1) * size] = np.frombuffer(zlib.decompress(packed), np.uint8)
        for batch in batches:
            ids: list[int] = []
            lines: list[bytes] = []
            for doc, text in zip(batch["doc"], batch["text"], strict=True):
                keys = list({k for k in line_keys(text) if k})
                at = positions(keys, filter_bits)
                for i in np.flatnonzero(bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1):
                    ids.append(doc)
                    lines.append(xxhash.xxh3_128_digest(keys[i]))
            yield pd.DataFrame({"doc": np.array(ids, np.int64), "line": pd.Series(lines, dtype=object)})

    return docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), whole_text("text").alias("text")).mapInPandas(suspected, "doc long, line binary")


def lines_to_drop(docs: DataFrame, filter_bits: int) -> DataFrame:
    """doc, and the digests of the lines that an earlier document holds too."""
    suspects = stored(suspected_lines(docs, filter_bits), "suspected_lines")
    repeated = suspects.groupBy("line").agg(F.min("doc").alias("first"), F.max("doc").alias("last"), F.count(F.lit(1)).alias("n")).where("first < last")
    later = join_per_key(suspects, repeated.drop("last"), "line", "n").where("doc > first")
    return later.groupBy("doc").agg(F.collect_set("line").alias("repeats"))


def remove_repeated_lines(docs: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """doc_id, kept text, n_lines and n_dropped of every document.

    Lines are alike if they differ only in white space at their ends and in
    the case of A-Z.  A line of at least ``SHORTEST`` code points that several
    documents hold stays in the one with the smallest doc_id, as often as it
    stands there.  Null and empty texts are one empty line.  Rows that share a
    doc_id are one document; a missing doc_id counts as the smallest.  Texts
    travel once, to the list of lines that they lose.
    """

    def kept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, repeats in zip(batch["text"], batch["repeats"], strict=True):
                lines = text.split("\n")
                rest = lines
                if repeats is not None:
                    gone = {bytes(r) for r in repeats}
                    rest = [line for line, key in zip(lines, line_keys(text), strict=True) if not key or xxhash.xxh3_128_digest(key) not in gone]
                texts.append("\n".join(rest))
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(rest))
            yield pd.DataFrame({"doc": batch["doc"], "text": texts, "n_lines": n_lines, "n_dropped": n_dropped})

    texts = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), whole_text("text").alias("text"))
    found = texts.join(lines_to_drop(docs, filter_bits), "doc", "left").select("doc", "text", "repeats")
    done = found.mapInPandas(kept, "doc long, text string, n_lines long, n_dropped long")
    return done.select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "text", "n_lines", "n_dropped")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and dropped lines of every document, with a digest of the text that stays."""
    kept = remove_repeated_lines(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
