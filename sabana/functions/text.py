"""Text normalisation as native column expressions.

Spark has no Unicode normalisation function, so accent folding uses a
``translate`` table generated once from :mod:`unicodedata`: every Latin letter
whose canonical decomposition is a base letter plus combining marks maps to
that base letter.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

_ENYE = "ñÑ"


@lru_cache(maxsize=None)
def _fold_table(keep_enye: bool) -> tuple[str, str]:
    src, dst = [], []
    for code in range(0x00C0, 0x0250):
        ch = chr(code)
        if keep_enye and ch in _ENYE:
            continue
        base = unicodedata.normalize("NFD", ch)
        stripped = "".join(c for c in base if not unicodedata.combining(c))
        if stripped != ch and len(stripped) == 1:
            src.append(ch)
            dst.append(stripped)
    return "".join(src), "".join(dst)


def strip_accents(c: Column, keep_enye: bool = False) -> Column:
    """Remove accents from Latin letters; ``keep_enye`` leaves Ñ/ñ alone.

    Plain ASCII text (byte length equal to character length) is passed
    through without the per-character translation.
    """
    src, dst = _fold_table(keep_enye)
    folded = F.regexp_replace(F.translate(c, src, dst), r"\p{Mn}+", "")
    return F.when(F.octet_length(c) == F.length(c), c).otherwise(folded)


def _upper_plain(c: Column, keep_enye: bool = False) -> Column:
    """Upper case without accents; ASCII text is only upper-cased, once."""
    src, dst = _fold_table(keep_enye)
    folded = F.regexp_replace(F.translate(F.upper(c), src, dst), r"\p{Mn}+", "")
    return F.when(F.octet_length(c) == F.length(c), F.upper(c)).otherwise(folded)


def squish(c: Column) -> Column:
    """Collapse runs of white space to one space and trim; null stays null."""
    # Single spaces stay as they are, so most text has nothing to replace.
    return F.trim(F.regexp_replace(c, r"(?U)\s{2,}|[^\S ]", " "))


def fold_upper(c: Column, keep_enye: bool = False) -> Column:
    """Upper case, trimmed, accents removed (Ñ kept when asked)."""
    return F.trim(_upper_plain(c, keep_enye))


def place_key(c: Column) -> Column:
    """Matching key for place names.

    Upper case, accents and Ñ folded to plain letters, commas and periods
    removed, white space collapsed and trimmed: ``Villa Real, D.C.`` and
    ``villa real d.c.`` both give ``VILLA REAL DC``.
    """
    no_punct = F.replace(F.replace(_upper_plain(c), F.lit("."), F.lit("")), F.lit(","), F.lit(""))
    return squish(no_punct)


def title_case(c: Column) -> Column:
    """Title case where a letter after any non-letter starts a new word.

    ``o'neil-smith`` gives ``O'Neil-Smith``; plain ``initcap`` only restarts
    after white space.
    """
    lowered = F.lower(c)
    # Each letter that follows a non-letter (or starts the text) is upper-cased
    # by splitting before it and capitalising every piece.
    parts = F.split(lowered, r"(?<=\P{L})(?=\p{L})")
    rebuilt = F.array_join(
        F.transform(parts, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))),
        "",
    )
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(rebuilt)


def lower_trim(c: Column) -> Column:
    """Trimmed and lower-cased; null stays null."""
    return F.lower(F.trim(c))


def canonicalize(c: Column, aliases: dict[str, str | None]) -> Column:
    """Whole-value alias replacement; unmapped values (and aliases to None) pass through."""
    pairs = {k: v for k, v in aliases.items() if v is not None}
    if not pairs:
        return c
    mapping = F.create_map(*[F.lit(x) for kv in pairs.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, c), c)


def map_strict(c: Column, mapping: dict[str, str]) -> Column:
    """Case-sensitive whole-value map; unmapped values become null."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.try_element_at(m, c)
