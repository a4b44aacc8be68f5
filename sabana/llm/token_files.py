"""Token-id files: a corpus as one long run of ids, packed and seekable.

Documents are tokenized in ascending doc_id order and their ids written in
blocks.  A block stores its smallest id once, the distance of every id from it
in as many bits as most of the block needs, and the few larger distances in an
exception list.  An index of block starts lets a reader unpack any stretch of
ids without touching the rest.

Packed chunks are the rows of a Parquet table, so Spark commits them, retries
them and reads them on any store.
"""

from __future__ import annotations

import re
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sabana.llm.common import read, tokenizer_file, whole_text
from sabana.session import job_folder

VOCABULARY = "word_bpe_49k.json"

#: The id that ends every document.
END_ID = 1

BLOCK = 256

#: Share of a block's ids that must fit its bit width; the rest are exceptions.
FITTING = 0.95

#: Documents are gathered into chunks of about this many ids.
CHUNK_IDS = 1 << 16

#: Distinct words that a worker remembers before it forgets those that it no longer meets.
REMEMBERED_WORDS = 300_000

#: Between a letter and an ASCII sign other than the apostrophe the vocabulary always parts a word.
LETTER_THEN_SIGN = re.compile(r"(?<=[^\W\d_İ])(?=[!-&(-/:-@\[-^`{-~])")

#: How byte-level vocabularies spell each byte: printable ones as themselves, the others from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_SIGNS = {b: 0x100 + n for n, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}

_HEADER = struct.Struct("<4sII")
_MAGIC = b"PFR1"

CHUNK_SCHEMA = "part int, start long, n_tokens long, doc_ids binary, no_id binary, lengths binary, ids binary"


def pack(ids: np.ndarray) -> bytes:
    """Unsigned 32-bit ids as blocks: header, minima, widths, block starts, exceptions, packed bits."""
    count = -(-len(ids) // BLOCK)
    blocks = np.zeros(count * BLOCK, np.uint32)
    blocks[: len(ids)] = ids
    if len(ids):
        blocks[len(ids) :] = ids[-1]
    blocks = blocks.reshape(count, BLOCK)
    low = blocks.min(1, initial=np.iinfo(np.uint32).max)
    rest = blocks - low[:, None]
    bits = np.frexp(rest.astype(np.float64))[1]
    fit = int(FITTING * (BLOCK - 1))
    width = np.partition(bits, fit, axis=1)[:, fit].astype(np.uint8)
    starts = np.zeros(count + 1, np.uint32)
    np.cumsum(width.astype(np.uint32) * (BLOCK // 8), out=starts[1:])
    large_block, large_at = np.nonzero(bits > width[:, None])
    payload = np.zeros(int(starts[-1]), np.uint8)
    for w in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == w)
        single = (rest[rows, :, None] >> np.arange(w, dtype=np.uint32)) & np.uint32(1)
        packed = np.packbits(single.astype(np.uint8).reshape(len(rows), -1), axis=1, bitorder="little")
        payload[starts[rows][:, None] + np.arange(packed.shape[1])] = packed
    return b"".join(
        [
            _HEADER.pack(_MAGIC, len(ids), len(large_at)),
            low.astype("<u4").tobytes(),
            width.tobytes(),
            starts.astype("<u4").tobytes(),
            np.bincount(large_block, minlength=count).astype("<u2").tobytes(),
            large_at.astype(np.uint8).tobytes(),
            rest[large_block, large_at].astype("<u4").tobytes(),
            payload.tobytes(),
        ]
    )


def unpack(data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids from position ``first`` up to ``last``; only the blocks that hold them are read."""
    magic, total, exceptions = _HEADER.unpack_from(data)
    if magic != _MAGIC:
        raise ValueError("not a chunk of packed token ids")
    last = total if last is None else min(last, total)
    if first >= last:
        return np.zeros(0, np.uint32)
    count, at = -(-total // BLOCK), _HEADER.size

    def part(kind: str, n: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(data, kind, n, at)
        at += out.nbytes
        return out

    low, width, starts, larger = part("<u4", count), part("u1", count), part("<u4", count + 1), part("<u2", count)
    large_at, large = part("u1", exceptions), part("<u4", exceptions)
    payload = np.frombuffer(data, "u1", offset=at)
    begin, end = first // BLOCK, -(-last // BLOCK)
    out = np.zeros((end - begin, BLOCK), np.uint32)
    for w in np.unique(width[begin:end]):
        rows = np.flatnonzero(width[begin:end] == w)
        if w:
            packed = payload[starts[rows + begin][:, None] + np.arange(int(w) * BLOCK // 8)]
            single = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(rows), BLOCK, int(w))
            out[rows] = single @ (np.uint32(1) << np.arange(w, dtype=np.uint32))
    before = np.r_[0, np.cumsum(larger, dtype=np.int64)]
    chosen = slice(before[begin], before[end])
    out[np.repeat(np.arange(end - begin), larger[begin:end]), large_at[chosen]] = large[chosen]
    out += low[begin:end, None]
    return out.reshape(-1)[first - begin * BLOCK : last - begin * BLOCK]


class WordIds:
    """Packed ids of texts, through the tokenizers library.

    The vocabulary never joins characters across white space, nor a letter with
    the sign after it, so a text's ids are those of its words in order, and
    each distinct word is encoded once.  Plain words go straight to the BPE
    model; the steps before it would leave them as they are.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode_word(self, word: str) -> bytes:
        """The ids of a word without white space."""
        small = word.lower()
        # Python alone writes a sigma at the end of a word in another way.
        if small.isalpha() and (small.isascii() or "\u03a3" not in word and is_normalized("NFC", word)):
            signs = small if small.isascii() else small.encode().decode("latin-1").translate(BYTE_SIGNS)
            return array("I", [token.id for token in self.model.tokenize(signs)]).tobytes()
        parts = LETTER_THEN_SIGN.split(word)
        if len(parts) > 1:
            return b"".join(map(self.remember, parts))
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def remember(self, word: str) -> bytes:
        ids = self.known.get(word)
        if ids is None:
            ids = self.older.get(word)
            self.known[word] = ids = self.encode_word(word) if ids is None else ids
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            # Words in use come back from the older memory; rare ones go with it.
            self.known, self.older = {}, self.known
        for word in set().union(*split).difference(self.known):
            self.remember(word)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordIds(path)


def write(docs: DataFrame, target: str, vocabulary: str, end_id: int = END_ID) -> str:
    """Tokenize every document and write the packed chunks to the folder ``target``.

    Null and empty texts hold the end id alone.  Documents follow each other
    by ascending doc_id, those without one first; rows that share an id are
    ordered by their text.
    """
    end = np.array([end_id], "<u4").tobytes()
    ordered = docs.select("doc_id", whole_text("text").alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, start = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        ids: list[bytes] = []
        held = 0

        def chunk() -> pd.DataFrame:
            nonlocal start, held
            lengths = np.array([len(i) // 4 for i in ids], "<i8")
            known = np.array([0 if pd.isna(d) else d for d in doc_ids], "<i8")
            absent = np.array([pd.isna(d) for d in doc_ids], np.uint8)
            total = int(lengths.sum())
            row = (part, start, total, known.tobytes(), absent.tobytes(), lengths.tobytes(), pack(np.frombuffer(b"".join(ids), "<u4")))
            start, held = start + total, 0
            doc_ids.clear()
            ids.clear()
            return pd.DataFrame([row], columns=[c.split()[0] for c in CHUNK_SCHEMA.split(", ")])

        for batch in batches:
            for doc_id, packed in zip(batch["doc_id"].astype("Int64"), word_ids(vocabulary).encode(list(batch["text"])), strict=True):
                doc_ids.append(doc_id)
                ids.append(packed + end)
                held += len(packed) // 4 + 1
                if held >= CHUNK_IDS:
                    yield chunk()
        if ids:
            yield chunk()

    ordered.mapInPandas(chunks, CHUNK_SCHEMA).write.parquet(target)
    return target


def read_documents(spark: SparkSession, target: str) -> DataFrame:
    """doc_id, start, n_tokens and packed ids of every document in token files.

    ``start`` counts the ids of all documents before it.  Each part's own
    count is known from its chunks, so only one small row per part is summed.
    """
    stored = spark.read.parquet(target)
    totals = stored.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()
    before, offsets = 0, {}
    for row in sorted(totals):
        offsets[row["part"]] = before
        before += row["n"]

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                lengths = np.frombuffer(row.lengths, "<i8")
                ends = np.cumsum(lengths)
                ids = unpack(row.ids).astype("<u4").tobytes()
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array(np.frombuffer(row.doc_ids, "<i8"), "Int64").copy(),
                        "start": offsets[row.part] + row.start + ends - lengths,
                        "n_tokens": lengths,
                        "ids": [ids[4 * (e - n) : 4 * e] for e, n in zip(ends, lengths, strict=True)],
                    }
                ).assign(doc_id=lambda d: d["doc_id"].mask(np.frombuffer(row.no_id, np.uint8) > 0))

    return stored.mapInPandas(documents, "doc_id long, start long, n_tokens long, ids binary")


def corpus_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files under the shared folder and list what they hold.

    The list, read back from the files, is the index that a training job uses
    to find a document's ids, with a checksum of them.
    """
    target = write(read(spark, folder, "documents"), job_folder(spark, "token_files"), tokenizer_file(VOCABULARY))
    return read_documents(spark, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
