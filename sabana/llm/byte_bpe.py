"""Byte-level BPE encoding and decoding with a local rank file.

Token ids are kept packed, four little-endian bytes each, so a document's ids
are one binary value: its length gives the token count, and it can be hashed,
stored or decoded as it is.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sabana.llm.common import read, tokenizer_file, whole_text

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: How the vocabulary's tokenizer splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Longer texts are encoded in pieces of about this many characters.
PIECE_CHARS = 200_000

#: No match of the split pattern runs from a letter or digit into a space.
_SAFE_CUT = re.compile(r"(?<=[^\W_])(?= )")


@lru_cache(maxsize=2)
def encoding(path: str):
    """The tiktoken encoding of a rank file, loaded once per worker."""
    import tiktoken

    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Consecutive parts of ``text`` that encode independently of each other."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def pack_ids(text: str, path: str) -> bytes:
    """The ids of a whole text as little-endian unsigned 32-bit integers."""
    encode = encoding(path).encode_to_numpy
    return b"".join(encode(part, disallowed_special=()).astype("<u4").tobytes() for part in pieces(text))


def encode(text: Column, path: str) -> Column:
    """Packed token ids of a text column; null and the empty text have none.

    Strings that spell special tokens are encoded as ordinary text.
    """

    @F.pandas_udf("binary")
    def packed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: pack_ids(t, path))

    return packed(whole_text(text))


def decode(ids: Column, path: str) -> Column:
    """The raw bytes that packed token ids stand for.

    Bytes, not text: a run of ids taken from the middle of a document may
    begin or end inside a character.
    """

    @F.pandas_udf("binary")
    def raw(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for packed in batches:
            yield packed.map(lambda b: encoding(path).decode_bytes(np.frombuffer(b or b"", "<u4")))

    return raw(ids)


def n_tokens(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """doc_id, n_tokens, token_ids and the decoded bytes of every document.

    One output row per input row: null and empty texts have no ids and empty
    bytes, repeated rows repeat, other columns are not read.
    """
    ids = docs.select("doc_id", encode(F.col("text"), path).alias("token_ids"))
    return ids.select("doc_id", n_tokens(F.col("token_ids")).alias("n_tokens"), "token_ids", decode(F.col("token_ids"), path).alias("decoded"))


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document.

    Equal digests across clusters or library versions show that a corpus was
    tokenized alike; the decoded digest equals that of the text itself.
    """
    encoded = encode_documents(read(spark, folder, "documents"), tokenizer_file(RANK_FILE))
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
