"""Date and time parsing with explicit, ordered formats.

Every parse uses ``try_to_timestamp``/``try_to_date`` so that text that does
not fit (including impossible dates such as 31 February) is null rather than
an error under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event-time formats, tried in this order.  Text without an offset is UTC.
ISO_Z = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z$"
ISO_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?[+-]\d{2}:\d{2}$"
ISO_SPACE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
SLASH_MINUTE = r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}$"

TIMESTAMP_FORMATS = [
    (ISO_Z, "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]'Z'"),
    (ISO_OFFSET, "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"),
    (ISO_SPACE, "yyyy-MM-dd HH:mm:ss"),
    (SLASH_MINUTE, "yyyy/MM/dd HH:mm"),
]


def _try_ts(c: Column, fmt: str) -> Column:
    return F.try_to_timestamp(c, F.lit(fmt))


def parse_event_time(c: Column) -> Column:
    """Event time text as a UTC timestamp.

    ISO-8601 with ``Z`` or an offset, ``yyyy-MM-dd HH:mm:ss`` as UTC, then
    ``yyyy/MM/dd HH:mm`` as UTC; anything else null.  The pattern guard keeps
    each format from reading text meant for another.
    """
    t = F.trim(c)
    parsed = [F.when(t.rlike(p), _try_ts(t, f)) for p, f in TIMESTAMP_FORMATS]
    return F.coalesce(*parsed).cast("timestamp")


def event_time_format(c: Column) -> Column:
    """Name of the first event-time format the text fits, ``null`` or ``unrecognised``."""
    t = c
    names = ["iso_z", "iso_offset", "iso_space", "slash_minute"]
    expr = F.when(c.isNull(), F.lit("null"))
    for name, (p, f) in zip(names, TIMESTAMP_FORMATS):
        expr = expr.when(t.rlike(p) & _try_ts(t, f).isNotNull(), F.lit(name))
    return expr.otherwise(F.lit("unrecognised"))


def parse_date(c: Column, formats: Sequence[str]) -> Column:
    """Date text tried against ``formats`` in order; null when none fits.

    Each format must match the whole text, so ``dd/MM/yyyy`` does not read
    ``2020/01/02``.
    """
    t = F.trim(c)
    parsed = []
    for fmt in formats:
        pattern = "^" + fmt.replace("yyyy", r"\d{4}").replace("MM", r"\d{1,2}").replace("dd", r"\d{1,2}") + "$"
        parsed.append(F.when(t.rlike(pattern), F.try_to_date(t, fmt)))
    return F.coalesce(*parsed)


def date_parts(c: Column) -> dict[str, Column]:
    """Calendar attributes of a date column, keyed by output name."""
    return {
        "year": F.year(c),
        "quarter": F.quarter(c),
        "month": F.month(c),
        "day": F.dayofmonth(c),
        "day_name": F.date_format(c, "EEEE"),
        "iso_week": F.weekofyear(c),
    }


def month_of(c: Column) -> Column:
    """``yyyy-MM`` of a timestamp in the session time zone (UTC)."""
    return F.date_format(c, "yyyy-MM")
