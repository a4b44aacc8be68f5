"""Number parsing from text, as native column expressions.

Casting text straight to a number accepts spellings such as ``nan`` or ``12d``
and, under ANSI mode, throws on bad input.  These helpers first check the text
against a plain decimal pattern and only then convert, so bad input gives
null and never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, an
# optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
DIGITS_PATTERN = r"^\d+$"


def to_double(c: Column) -> Column:
    """Trimmed decimal text as a double; anything else null."""
    t = F.trim(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def to_int_half_even(c: Column, target: str = "int") -> Column:
    """Decimal text rounded half to even (``2.5`` → 2, ``3.5`` → 4) as an integer."""
    # Most values are plain whole numbers, which need no pattern.  Text with a point is none,
    # and trying it as one would raise and catch an exception in every such row.
    plain = F.when(~F.contains(c, F.lit(".")), c.try_cast(target))
    return F.when(plain.cast("string") == c, plain).otherwise(F.bround(to_double(c), 0).try_cast(target))


def decimal_comma(c: Column) -> Column:
    """Number written with a decimal comma (``0,861``) as a double."""
    return to_double(F.replace(F.trim(c), F.lit(","), F.lit(".")))


def grouped_integer(c: Column, label: str | None = None, dots: bool = True) -> Column:
    """Integer written with space, no-break-space or (if ``dots``) ``.`` grouping.

    ``label`` is removed first, so ``Población 12.345`` gives 12345.  The rest
    must be all digits, else null.
    """
    t = c
    if label:
        t = F.replace(t, F.lit(label), F.lit(""))
    t = F.regexp_replace(t, r"[.\s\u00A0\u202F]" if dots else r"[ \u00A0]", "")
    return F.when(t.rlike(DIGITS_PATTERN), t.try_cast("long"))


def all_digits(c: Column) -> Column:
    """Every digit of the text read as one integer; null when there are none."""
    d = F.regexp_replace(c, r"[^0-9]", "")
    return F.when(F.length(d) > 0, d.try_cast("long"))


def parse_amount(c: Column) -> Column:
    """Money text: ``$`` and ``€`` removed, comma read as the decimal point.

    ``$12,50`` gives 12.5; ``1,234.50`` has two separators after that and is
    null, as is empty text.
    """
    t = F.translate(F.trim(c), "$€", "")
    t = F.replace(t, F.lit(","), F.lit("."))
    return to_double(t)
