"""Categorical encodings: yes/no flags and ordered levels."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from sabana.functions.text import fold_upper

YES = ("SI", "S")
NO = ("NO", "N")


def _looked_up(c: Column, values: dict) -> Column:
    """The value that belongs to ``c``, else null; ``c`` is computed only once."""
    return F.try_element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), c)


def to_binary(c: Column) -> Column:
    """Folded ``SI``/``S`` → 1, ``NO``/``N`` → 0, anything else null."""
    return _looked_up(fold_upper(c), {y: 1 for y in YES} | {n: 0 for n in NO})


def level_or_null(c: Column, levels: Sequence[str]) -> Column:
    """The value when it is one of ``levels``, else null."""
    return _looked_up(c, {x: x for x in levels})


def level_code(c: Column, levels: Sequence[str]) -> Column:
    """Position 0..K-1 of the value in ``levels``; null when absent."""
    arr = F.array(*[F.lit(x) for x in levels])
    return (F.nullif(F.array_position(arr, c), F.lit(0)) - 1).cast("int")


def spelled_level_or_null(c: Column, levels: Sequence[str], words: dict[str, str]) -> Column:
    """Like :func:`level_or_null`, with numbers also written as words (``SEIS O MAS`` → ``6 O MAS``)."""
    spellings = {number: [number, *[w for w, n in words.items() if n == number]] for number in words.values()}
    known = {" ".join(parts): level for level in levels for parts in product(*[spellings.get(part, [part]) for part in level.split(" ")])}
    return _looked_up(c, known)


def stratum(c: Column, max_level: int = 6) -> Column:
    """``ESTRATO n`` or ``n`` (1..max_level) → n, ``SIN ESTRATO`` → 0, else null."""
    f = fold_upper(c)
    usual = {"SIN ESTRATO": 0} | {text: n for n in range(1, max_level + 1) for text in (f"ESTRATO {n}", str(n))}
    # Other white space and leading zeros are rare, so few values need the pattern.
    digits = F.regexp_extract(f, r"^(?:ESTRATO\s+)?0*(\d+)$", 1)
    return F.coalesce(_looked_up(f, usual), _looked_up(digits, {str(n): n for n in range(1, max_level + 1)}))
