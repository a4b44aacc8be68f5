"""Enrichment joins with key checks, and deduplication.

Lookups are joined many-to-one.  A lookup is broadcast only after its row
count has been checked against ``broadcast_rows``; larger lookups fall back to
a shuffle join that adaptive execution can still re-plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 2_000_000


class LookupKeyError(ValueError):
    """A lookup that must be many-to-one has a repeated key."""


def _cols(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def key_stats(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """One row: rows, distinct non-null keys, repeated keys, null keys."""
    k = _cols(keys)
    any_null = F.greatest(*[F.col(c).isNull() for c in k]) if len(k) > 1 else F.col(k[0]).isNull()
    per_key = df.groupBy(*k).agg(F.count(F.lit(1)).alias("_n")).withColumn("_null", any_null)
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.count_if(~F.col("_null")).alias("distinct_keys"),
        F.count_if(~F.col("_null") & (F.col("_n") > 1)).alias("repeated_keys"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).cast("long").alias("null_keys"),
    )


def require_unique(df: DataFrame, keys: str | Sequence[str], name: str = "lookup") -> None:
    """Raise :class:`LookupKeyError` when a non-null key occurs twice."""
    k = _cols(keys)
    dup = (
        df.where(F.greatest(*[F.col(c).isNotNull() for c in k]) if len(k) > 1 else F.col(k[0]).isNotNull())
        .groupBy(*k)
        .count()
        .where(F.col("count") > 1)
        .limit(1)
        .collect()
    )
    if dup:
        raise LookupKeyError(f"{name}: key {tuple(dup[0])[:-1]} occurs {dup[0]['count']} times")


def sized_broadcast(lookup: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``lookup`` with a broadcast hint when it has at most ``max_rows`` rows."""
    return F.broadcast(lookup) if lookup.count() <= max_rows else lookup


def enrich(
    df: DataFrame,
    lookup: DataFrame,
    left_on: str | Sequence[str],
    right_on: str | Sequence[str] | None = None,
    *,
    validate: bool = True,
    null_safe: bool = False,
    name: str = "lookup",
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Left join of ``lookup``'s other columns onto ``df``; the row count is kept.

    ``validate`` first checks that the lookup keys are unique.  With
    ``null_safe`` a null key matches a null key.  The right-hand key columns
    are dropped.
    """
    lk = _cols(left_on)
    rk = _cols(right_on) if right_on is not None else lk
    if validate:
        require_unique(lookup, rk, name)
    renamed = lookup.select(
        *[F.col(r).alias(f"__k{i}") for i, r in enumerate(rk)],
        *[F.col(c) for c in lookup.columns if c not in rk],
    )
    right = sized_broadcast(renamed, broadcast_rows)
    conds: list[Column] = []
    for i, left in enumerate(lk):
        lc, rc = df[left], right[f"__k{i}"]
        conds.append(lc.eqNullSafe(rc) if null_safe else lc == rc)
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    joined = df.join(right, cond, "left")
    return joined.drop(*[f"__k{i}" for i in range(len(rk))])


def keep_first(df: DataFrame, keys: str | Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the smallest by ``order_by`` (ascending, nulls first).

    Written as an aggregate (``min_by`` over a struct of the row) rather than
    a window, so rows are combined map-side and a key holding a large share
    of the rows never has to be sorted in one task.  Rows tied on
    ``order_by`` must be interchangeable.
    """
    k = _cols(keys)
    rest = [c for c in df.columns if c not in k]
    best = df.groupBy(*k).agg(
        F.min_by(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in order_by])).alias("__row")
    )
    return best.select(*k, *[F.col(f"__row.{c}").alias(c) for c in rest]).select(*df.columns)


def duplicate_members(df: DataFrame, keys: str | Sequence[str], count_name: str = "copies") -> DataFrame:
    """Every row whose key occurs more than once, with the size of its group.

    Group sizes come from a partial aggregate joined back, so one very large
    group is counted map-side instead of being gathered into one task.
    """
    k = _cols(keys)
    counts = (
        df.groupBy(*k)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
        .select(*[F.col(c).alias(f"__d{i}") for i, c in enumerate(k)], count_name)
    )
    cond = None
    for i, c in enumerate(k):
        e = df[c].eqNullSafe(counts[f"__d{i}"])
        cond = e if cond is None else cond & e
    return df.join(counts, cond, "inner").drop(*[f"__d{i}" for i in range(len(k))])


def surplus(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """One row: surplus = Σ(group size − 1) and groups with more than one row.

    Without ``keys`` rows are compared in every column; nulls compare equal.
    """
    k = list(keys) if keys else df.columns
    g = df.groupBy(*k).agg(F.count(F.lit(1)).alias("_n"))
    return g.agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("surplus"),
        F.count_if(F.col("_n") > 1).alias("groups"),
    )
