"""How the tokens of two tokenizers line up, over a whole corpus.

Both tokenizers cut the same bytes, so two of their tokens are linked where
their byte ranges overlap, and a document falls into groups at the bytes where
both end a token.  How reliable a link is shows in the number of documents that
hold the same pair of ids linked.

There are far more links than words, so they never become rows.  A worker
sorts what it has found by pair and writes it as compressed runs, cut by the
first tokenizer's ids.  Runs are merged in the order of these ids, which gives
the count of every pair and the highest count of every id, and the counts are
then streamed past the runs once more, back to their documents.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sabana.llm.byte_bpe import encoding, pieces
from sabana.llm.common import read, stored, tokenizer_file, whole_text

BYTE_RANKS = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"

#: The first tokenizer's ids are dealt over so many parts.
PARTS = 64

#: A worker writes its runs when it holds about this many links.
HELD_LINKS = 1 << 22

#: Documents of one block, numbered by 16 bits.
BLOCK_DOCUMENTS = 1 << 16

#: Runs merged at once.
FAN_IN = 64

#: Blocks whose documents one task brings the counts back to.
BLOCKS_AT_ONCE = 8

DOCUMENT_SCHEMA = "row long, doc long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
RUN_SCHEMA = "block long, part int, pairs binary, documents binary, links binary"


class Tokens:
    """Both tokenizers, with the length of every token in bytes and its id as text."""

    def __init__(self, ranks: str, model: str):
        from sentencepiece import SentencePieceProcessor

        self.ranks = encoding(ranks)
        self.model = SentencePieceProcessor(model_file=model)
        self.a_bytes = [self.ranks.decode_single_token_bytes(i) for i in range(self.ranks.max_token_value + 1)]
        found = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(found)]
        self.a_length, self.b_length = (np.array([len(t) for t in side], np.int64) for side in (self.a_bytes, self.b_bytes))
        self.a_text, self.a_last = (np.array([f"{i}{sign}" for i in range(len(self.a_bytes))], "S") for sign in ",|")
        self.b_text, self.b_last = (np.array([f"{i}{sign}" for i in range(len(self.b_bytes))], "S") for sign in ",;")
        #: First ids per part, so that a pair's key begins with its part.
        self.width = -(-len(self.a_bytes) // PARTS)

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both sides; none where the text is empty or a side doesn't give back its bytes."""
        none = np.zeros(0, np.int64)
        side_a, side_b = [], []
        for text, b in zip(texts, self.model.encode(texts, num_threads=1), strict=True):
            whole = f" {text}".encode("utf-8", "replace")
            a = np.concatenate([self.ranks.encode_to_numpy(p, disallowed_special=()) for p in pieces(f" {text}")])
            same = text and self.ranks.decode_bytes(a) == whole and b"".join(map(self.b_bytes.__getitem__, b)) == whole
            side_a.append(a.astype(np.int64) if same else none)
            side_b.append(np.array(b, np.int64) if same else none)
        return side_a, side_b

    def keys(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """One number per pair, ordered by part, then first id, then second id."""
        return ((a % PARTS) * self.width + a // PARTS) * len(self.b_bytes) + b


@lru_cache(maxsize=1)
def tokens(ranks: str, model: str) -> Tokens:
    return Tokens(ranks, model)


def align(both: Tokens, texts: list[str]) -> tuple[pd.DataFrame, np.ndarray]:
    """Figures of each text, and the pair key of each link, text by text.

    Between two neighbouring token ends of either side lies exactly one link.
    """
    side_a, side_b = both.encode(texts)
    a, b = np.concatenate(side_a), np.concatenate(side_b)
    end_a, end_b = np.cumsum(both.a_length[a]), np.cumsum(both.b_length[b])
    ends = np.zeros(int(end_a[-1]) + 1 if len(a) else 1, np.uint8)
    ends[end_a] |= 1
    ends[end_b] |= 2
    if len(a):
        at = np.flatnonzero(ends)
        kind = ends[at]
    else:
        at, kind = np.zeros(0, np.int64), np.zeros(0, np.uint8)
    is_a, is_b, is_both = (kind & 1).astype(np.int64), (kind >> 1).astype(np.int64), kind == 3
    a_done, b_done = np.cumsum(is_a), np.cumsum(is_b)
    keys = both.keys(a[a_done - is_a], b[b_done - is_b])

    # Ids of a group stand together, those of the first side before those of the second.
    group = np.cumsum(is_both) - is_both
    b_before = np.r_[0, b_done[is_both]]
    a_within = a_done[is_both]
    a_last, b_last = is_both[is_a > 0], is_both[is_b > 0]
    text = np.zeros(len(a) + len(b), f"S{max(both.a_text.itemsize, both.b_text.itemsize)}")
    text[np.arange(len(a)) + b_before[group[is_a > 0]]] = np.where(a_last, both.a_last[a], both.a_text[a])
    text[np.arange(len(b)) + a_within[group[is_b > 0]]] = np.where(b_last, both.b_last[b], both.b_text[b])

    n_a, n_b = (np.array([len(x) for x in side], np.int64) for side in (side_a, side_b))
    ends_at = np.r_[0, end_a][np.cumsum(n_a)]
    links = np.searchsorted(at, ends_at, "right")
    groups = np.searchsorted(at[is_both], ends_at, "right")
    cuts = np.r_[0, np.cumsum(n_a + n_b)]
    digests = [hashlib.sha256(text[s:e].tobytes().replace(b"\0", b"")[:-1]).hexdigest() if e > s else "" for s, e in zip(cuts, cuts[1:], strict=False)]
    figures = pd.DataFrame({"n_a": n_a, "n_b": n_b, "n_groups": np.diff(groups, prepend=0), "n_links": np.diff(links, prepend=0), "groups_sha256": digests})
    return figures, keys


def squeeze(values: np.ndarray) -> bytes:
    """Compressed integers, byte by byte of their places, as most high bytes are alike."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), 1)


def unsqueeze(data: bytes, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(width, -1).T).view(kind).ravel()


def runs(block: int, keys: np.ndarray, documents: np.ndarray, span: int) -> pd.DataFrame:
    """The links of a block, sorted by pair and document, one row per part.

    ``pairs`` holds the steps from key to key; ``documents`` the number of
    documents of each pair; ``links`` their numbers and how often each has the pair.
    """
    found = np.sort(keys * BLOCK_DOCUMENTS + documents)
    first = np.flatnonzero(np.diff(found, prepend=-1))
    times = np.diff(first, append=len(found)).astype("<u4")
    found = found[first]
    pair, number = found // BLOCK_DOCUMENTS, (found % BLOCK_DOCUMENTS).astype("<u2")
    new = np.flatnonzero(np.diff(pair, prepend=-1))
    many = np.diff(new, append=len(pair)).astype("<u4")
    distinct = pair[new]
    part = distinct // span
    cuts = np.r_[0, np.flatnonzero(np.diff(part)) + 1, len(part)]
    rows = []
    for s, e in zip(cuts, cuts[1:], strict=False):
        inside = slice(new[s], new[e] if e < len(new) else len(pair))
        links = squeeze(np.diff(number[inside], prepend=np.uint16(0)))
        rows.append((block, int(part[s]), squeeze(np.diff(distinct[s:e], prepend=0)), squeeze(many[s:e]), len(links).to_bytes(4, "little") + links + squeeze(times[inside])))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in RUN_SCHEMA.split(", ")])


def aligned(docs: DataFrame, ranks: str, model: str) -> DataFrame:
    """Stored rows of two kinds: the figures of each document, and the runs of its block."""

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = tokens(ranks, model)
        span = both.width * len(both.b_bytes)
        block, n, held = TaskContext.get().partitionId() << 32, 0, []
        for batch in batches:
            figures, keys = align(both, list(batch["text"]))
            if n + len(batch) > BLOCK_DOCUMENTS or sum(len(k) for k, _ in held) >= HELD_LINKS:
                yield runs(block, *map(np.concatenate, zip(*held, strict=True)), span)
                block, n, held = block + 1, 0, []
            held.append((keys, np.repeat(np.arange(n, n + len(batch)), figures["n_links"])))
            yield figures.assign(doc=batch["doc"], row=np.arange(n, n + len(batch)) + block * BLOCK_DOCUMENTS)
            n += len(batch)
        if held and sum(len(k) for k, _ in held):
            yield runs(block, *map(np.concatenate, zip(*held, strict=True)), span)

    def complete(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in f"{DOCUMENT_SCHEMA}, {RUN_SCHEMA}".split(", ")]
        for rows in blocks(batches):
            yield rows.reindex(columns=names).astype({c: "Int64" for c in names if c not in ("groups_sha256", "pairs", "documents", "links")}).replace({np.nan: None})

    no_id = F.coalesce("doc_id", F.lit(NO_ID))
    return stored(docs.select(no_id.alias("doc"), whole_text("text").alias("text")).mapInPandas(complete, f"{DOCUMENT_SCHEMA}, {RUN_SCHEMA}"), "aligned_tokens")


#: Stands for a missing doc_id on the way through Python.
NO_ID = -(1 << 63)


def merged(found: list[tuple[np.ndarray, np.ndarray]], n_b: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted runs of (pair, documents) as one: a heap gives the first ids in order."""
    cuts = []
    for keys, _ in found:
        first = keys // n_b
        cuts.append((first, np.r_[np.flatnonzero(np.diff(first, prepend=-1)), len(first)]))
    heap = [(int(first[0]), run, 0) for run, (first, _) in enumerate(cuts) if len(first)]
    heapq.heapify(heap)
    keys_out, counts_out = [], []
    while heap:
        now, same = heap[0][0], []
        while heap and heap[0][0] == now:
            _, run, step = heap[0]
            first, cut = cuts[run]
            same.append((found[run][0][cut[step] : cut[step + 1]], found[run][1][cut[step] : cut[step + 1]]))
            if cut[step + 1] < len(first):
                heapq.heapreplace(heap, (int(first[cut[step + 1]]), run, step + 1))
            else:
                heapq.heappop(heap)
        keys, counts = same[0]
        if len(same) > 1:
            keys, inverse = np.unique(np.concatenate([k for k, _ in same]), return_inverse=True)
            counts = np.zeros(len(keys), np.int64)
            np.add.at(counts, inverse, np.concatenate([c for _, c in same]))
        keys_out.append(keys)
        counts_out.append(counts)
    return np.concatenate(keys_out), np.concatenate(counts_out).astype("<i8")


def pair_counts(found: DataFrame, n_b: int) -> DataFrame:
    """part, pairs, documents: in how many documents each pair is linked, one row per part.

    About ``FAN_IN`` runs are merged in a task, as often as it takes, so no
    task reads more than these, however common a pair is.
    """

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        current = None

        def finished() -> pd.DataFrame:
            keys, counts = merged(held, n_b)
            return pd.DataFrame({"part": [current[0]], "share": [current[1]], "pairs": [squeeze(np.diff(keys, prepend=0))], "documents": [squeeze(counts)]})

        for batch in batches:
            for row in batch.itertuples(index=False):
                if current != (row.part, row.share):
                    if held:
                        yield finished()
                    current, held = (row.part, row.share), []
                counts = unsqueeze(row.documents, row.kind)
                held.append((np.cumsum(unsqueeze(row.pairs, "<i8")), counts))
                if len(held) > 2 * FAN_IN:
                    held = [merged(held, n_b)]
        if held:
            yield finished()

    most = found.groupBy("part").count().agg(F.max("count")).first()[0] or 0
    left, kind, name = found.select("part", "pairs", "documents", F.col("block").alias("share")), "<u4", 0
    while True:
        most = -(-most // FAN_IN)
        shares = left.withColumns({"share": F.pmod(F.xxhash64("share"), F.lit(max(most, 1))), "kind": F.lit(kind)})
        dealt = shares.repartition("part", "share").sortWithinPartitions("part", "share")
        left, kind, name = stored(dealt.mapInPandas(merge, "part int, share long, pairs binary, documents binary"), f"pair_counts_{name}"), "<i8", name + 1
        if most <= 1:
            return left.drop("share")


def brought_back(found: DataFrame, counts: DataFrame, n_b: int) -> DataFrame:
    """row, n_best, count_sum of every document with links.

    Some blocks at a time meet the counts part by part, so a task holds the
    counts of one part and two numbers per document.
    """

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        share, keys, total, best = None, None, None, None
        sums: dict[int, np.ndarray] = {}

        def finished() -> Iterator[pd.DataFrame]:
            for block, both in sums.items():
                used = np.flatnonzero(both[1])
                yield pd.DataFrame({"row": used + block * BLOCK_DOCUMENTS, "n_best": both[0][used], "count_sum": both[1][used]})

        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.share != share:
                    yield from finished()
                    share, sums = row.share, {}
                if row.links is None:
                    keys, total = np.cumsum(unsqueeze(row.pairs, "<i8")), unsqueeze(row.documents, "<i8")
                    starts = np.flatnonzero(np.diff(keys // n_b, prepend=-1))
                    best = total == np.repeat(np.maximum.reduceat(total, starts), np.diff(starts, append=len(keys)))
                    continue
                at = np.searchsorted(keys, np.cumsum(unsqueeze(row.pairs, "<i8")))
                many = unsqueeze(row.documents, "<u4")
                cut = 4 + int.from_bytes(row.links[:4], "little")
                number = np.cumsum(unsqueeze(row.links[4:cut], "<u2"), dtype=np.uint16)
                times = unsqueeze(row.links[cut:], "<u4").astype(np.int64)
                of_block = sums.setdefault(int(row.block), np.zeros((2, BLOCK_DOCUMENTS), np.int64))
                np.add.at(of_block[0], number, times * np.repeat(best[at], many))
                np.add.at(of_block[1], number, times * np.repeat(total[at], many))
        yield from finished()

    shares = -(-found.select("block").distinct().count() // BLOCKS_AT_ONCE)
    mine = found.withColumn("share", F.pmod(F.xxhash64("block"), F.lit(max(shares, 1))))
    theirs = counts.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(max(shares, 1) - 1)))).withColumn("share", F.col("share").cast("long"))
    order = ["share", "part", F.col("links").isNotNull()]
    dealt = mine.unionByName(theirs, allowMissingColumns=True).repartition("share").sortWithinPartitions(*order)
    return dealt.mapInPandas(add, "row long, n_best long, count_sum long")


def alignment(docs: DataFrame, ranks: str, model: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common its links are.

    ``n_best`` counts the links whose pair is the most common one of its first
    id, ``count_sum`` adds up the documents of each link's pair.  Null and empty
    texts, and those that a tokenizer doesn't give back byte by byte, have no
    tokens.  Every row is a document of its own, also with a repeated doc_id.
    """
    n_b = len(tokens(ranks, model).b_bytes)
    both = aligned(docs, ranks, model)
    found = both.where("part is not null").select(*[c.split()[0] for c in RUN_SCHEMA.split(", ")])
    figures = both.where("part is null").select(*[c.split()[0] for c in DOCUMENT_SCHEMA.split(", ")])
    back = brought_back(found, pair_counts(found, n_b), n_b)
    return figures.join(back, "row", "left").select(
        F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256",
    )


def corpus_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of the byte-level and the piece vocabulary over all documents, to carry a model from one to the other."""
    return alignment(read(spark, folder, "documents"), tokenizer_file(BYTE_RANKS), tokenizer_file(PIECE_MODEL))
