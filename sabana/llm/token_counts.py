"""Token counts of texts under a unigram vocabulary, without building the tokens.

The best segmentation of a text is found by dynamic programming over all
vocabulary matches, which an Aho-Corasick automaton lists in one pass.  Each
position keeps only its best score and the number of pieces behind it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sabana.llm.common import read, tokenizer_file, whole_text

MODEL = "piece_bpe_32k.model"

#: How a vocabulary writes a space.
SPACE = "▁"

#: A character outside the vocabulary scores this much below the worst piece.
UNKNOWN_PENALTY = 10.0

REMEMBERED_STRETCHES = 500_000


class PieceCounter:
    """Counts pieces of the best segmentation by ``pieces``, a score for each.

    Ties follow the unigram tokenizer: of equally good last pieces the longest
    stands.  A character that no piece covers counts as its UTF-8 bytes.

    A text is cut where no piece can reach across: before a space that follows
    another character, and around line breaks.  Each distinct stretch between
    cuts is segmented once.
    """

    def __init__(self, pieces: dict[str, float]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(pieces.values()) - UNKNOWN_PENALTY
        separate = all(SPACE not in p.lstrip(SPACE) and (p == "\n" or "\n" not in p) for p in pieces)
        self.stretches = re.compile(f"{SPACE}+[^{SPACE}\n]*|\n|[^{SPACE}\n]+" if separate else r"(?s).+")
        self.known: dict[str, int] = {}

    def segment(self, stretch: str) -> int:
        """The number of pieces of one stretch."""
        size = len(stretch)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(size + 1)]
        for last, match in self.automaton.iter(stretch):
            ending[last + 1].append(match)
        score, count = [0.0] * (size + 1), [0] * (size + 1)
        for end in range(1, size + 1):
            best, pieces, longest, single = float("-inf"), 0, 0, False
            for length, own in ending[end]:
                single = single or length == 1
                total = score[end - length] + own
                if total > best or (total == best and length > longest):
                    best, pieces, longest = total, count[end - length] + 1, length
            if not single and score[end - 1] + self.unknown > best:
                best, pieces = score[end - 1] + self.unknown, count[end - 1] + len(stretch[end - 1].encode("utf-8", "surrogatepass"))
            score[end], count[end] = best, pieces
        return count[size]

    def count(self, text: str) -> int:
        """The number of pieces of a whole text, which is read as if a space stood before it."""
        if not text:
            return 0
        total, known = 0, self.known
        for stretch in self.stretches.findall(SPACE + text.replace(" ", SPACE)):
            n = known.get(stretch)
            if n is None:
                if len(known) >= REMEMBERED_STRETCHES:
                    known.clear()
                n = known[stretch] = self.segment(stretch)
            total += n
        return total


def vocabulary(path: str) -> dict[str, float]:
    """The pieces of a sentencepiece model that match text, with their scores."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    usable = (i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)))
    return {model.id_to_piece(i): model.get_score(i) for i in usable}


@lru_cache(maxsize=2)
def counter(path: str) -> PieceCounter:
    return PieceCounter(vocabulary(path))


def count_tokens(text: Column, path: str) -> Column:
    """The number of tokens of a text column; 0 for null and the empty text."""

    @F.pandas_udf("long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(counter(path).count).astype("int64")

    return counts(whole_text(text))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, to budget a training run or weigh its sources."""
    path = tokenizer_file(MODEL)
    return read(spark, folder, "documents").select("doc_id", count_tokens(F.col("text"), path).alias("n_tokens"))
