"""Dimensional modelling: dimensions with dense surrogate keys, facts built by
null-safe joins, and key-integrity checks.

Dense ids 1..n follow the sorted natural key.  They are assigned without a
single-partition window: the distinct tuples are range-sorted, each row takes
its position inside its partition, and per-partition counts (one small row per
partition) give the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sabana.operators.joins import sized_broadcast

_LOW_BITS = (1 << 33) - 1


def dense_ids(df: DataFrame, order_cols: Sequence[str], id_name: str, nulls_first: bool = True) -> DataFrame:
    """``df`` with ``id_name`` = 1..n in the order of ``order_cols`` (ascending)."""
    order = [F.asc_nulls_first(c) if nulls_first else F.asc_nulls_last(c) for c in order_cols]
    tagged = df.orderBy(*order).withColumn("__mid", F.monotonically_increasing_id())
    # The ids depend on the physical partitioning, so pin them before reuse.
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftright(F.col("__mid"), 33)
    counts = tagged.groupBy(part.alias("__p")).agg(F.count(F.lit(1)).alias("__c")).collect()
    offsets, acc = [], 0
    for p, c in sorted((r["__p"], r["__c"]) for r in counts):
        offsets.append((p, acc))
        acc += c
    spark = df.sparkSession
    off = spark.createDataFrame(offsets or [(0, 0)], "__p long, __off long")
    out = tagged.withColumn("__p", part).join(F.broadcast(off), "__p")
    ident = F.col("__off") + F.col("__mid").bitwiseAND(F.lit(_LOW_BITS)) + 1
    return out.select(ident.cast("long").alias(id_name), *df.columns)


def build_dimension(df: DataFrame, attrs: Sequence[str], id_name: str) -> DataFrame:
    """Distinct attribute tuples (nulls are values) with dense ids, nulls first."""
    return dense_ids(df.select(*attrs).distinct(), attrs, id_name)


def attach_keys(
    df: DataFrame,
    dims: Sequence[tuple[DataFrame, Sequence[str], str]],
    broadcast_rows: int = 2_000_000,
) -> DataFrame:
    """Replace each dimension's attribute tuple by its id, matching null to null.

    ``dims`` holds (dimension, attributes, id column).  Small dimensions are
    broadcast after a size check; large ones are shuffle-joined.
    """
    out = df
    for i, (dim, attrs, id_name) in enumerate(dims):
        d = dim.select(F.col(id_name), *[F.col(a).alias(f"__a{i}_{j}") for j, a in enumerate(attrs)])
        d = sized_broadcast(d, broadcast_rows)
        cond = None
        for j, a in enumerate(attrs):
            e = out[a].eqNullSafe(d[f"__a{i}_{j}"])
            cond = e if cond is None else cond & e
        out = out.join(d, cond, "left").drop(*[f"__a{i}_{j}" for j in range(len(attrs))])
    return out


def key_integrity(
    fact: DataFrame,
    dims: Sequence[tuple[str, DataFrame, str]],
    fks: Sequence[tuple[str, str, DataFrame, str]],
) -> DataFrame:
    """One row per constraint: violations and null keys.

    ``dims`` holds (constraint name, dimension, id column) for primary keys:
    violations are repeated ids, nulls are null ids.  ``fks`` holds
    (constraint name, fact column, dimension, id column): violations are
    non-null fact keys with no dimension row, nulls are null fact keys.
    """
    spark = fact.sparkSession
    rows = []
    for name, dim, idc in dims:
        r = (
            dim.groupBy(idc)
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(
                F.coalesce(F.sum(F.when(F.col(idc).isNotNull() & (F.col("n") > 1), F.col("n") - 1)), F.lit(0)).alias("v"),
                F.coalesce(F.sum(F.when(F.col(idc).isNull(), F.col("n"))), F.lit(0)).alias("z"),
            )
            .select(F.lit(name).alias("constraint"), F.col("v").cast("long").alias("violations"), F.col("z").cast("long").alias("nulls"))
        )
        rows.append(r)
    for name, col, dim, idc in fks:
        keys = sized_broadcast(dim.select(F.col(idc).alias("__id")).distinct())
        j = fact.select(F.col(col).alias("__fk")).join(keys, F.col("__fk") == F.col("__id"), "left")
        r = j.agg(
            F.count_if(F.col("__fk").isNotNull() & F.col("__id").isNull()).alias("violations"),
            F.count_if(F.col("__fk").isNull()).alias("nulls"),
        ).select(F.lit(name).alias("constraint"), "violations", "nulls")
        rows.append(r)
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


class IntegrityError(RuntimeError):
    """A star or snowflake schema failed a key constraint."""


def require_integrity(report: DataFrame) -> None:
    bad = report.where((F.col("violations") > 0) | (F.col("nulls") > 0)).collect()
    if bad:
        raise IntegrityError("; ".join(f"{r['constraint']}: {r['violations']} violations, {r['nulls']} nulls" for r in bad))
