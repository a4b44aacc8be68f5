"""Joining rows to one value per key when a few keys hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent when it holds more than one in so many rows, so there are never more frequent keys than this.
FREQUENT_KEYS = 1000


def join_per_key(rows: DataFrame, values: DataFrame, key: str, n: str) -> DataFrame:
    """Inner join of ``rows`` to ``values``, which has one row per ``key`` and its number of rows in ``n``.

    Frequent keys, at most ``FREQUENT_KEYS`` of them whatever the data, are
    broadcast and their rows stay where they are; all others are shuffled.
    ``rows`` is read twice, so it should be a stored table.
    """
    total = values.agg(F.sum(n)).first()[0] or 0
    frequent = F.col(n) > total / FREQUENT_KEYS
    few, many = values.where(frequent), values.where(~frequent)
    here = rows.join(F.broadcast(few), key)
    others = rows.join(F.broadcast(few.select(key)), key, "left_anti")
    return here.unionByName(others.join(many, key))
