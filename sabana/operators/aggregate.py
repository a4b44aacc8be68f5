"""Report-style aggregates: means, rates, top/bottom marks, pivots, moving averages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sabana.operators.warehouse import dense_ids

#: Consecutive rows that one task averages in a moving mean.
BLOCK_ROWS = 100_000


def ratio_rounded(numerator: Column, denominator: Column, digits: int) -> Column:
    """The quotient of two whole numbers, rounded half away from zero in one step.

    The rounding is done on whole numbers, so a quotient just under a half
    isn't first rounded up to it.  Null unless the denominator is above 0.
    """
    den = F.when(denominator > 0, denominator.cast("decimal(20,0)") * 2).cast("decimal(38,0)")
    doubled = (F.abs(numerator).cast("decimal(24,0)") * F.lit(2 * 10**digits).cast("decimal(13,0)")).cast("decimal(38,0)") + denominator
    whole = ((doubled - doubled % den) / den).cast("decimal(38,0)").cast("double")
    return F.signum(numerator.cast("double")) * whole / F.lit(float(10**digits))


def mean_rounded(c: Column, digits: int) -> Column:
    """Mean of a column of whole numbers, rounded half away from zero."""
    return ratio_rounded(F.sum(c.cast("decimal(20,0)")), F.count(c), digits)


def rate_per(count: Column, population: Column, per: int = 1000, digits: int = 3) -> Column:
    """``count · per / population`` rounded; null when population is 0 or null."""
    return ratio_rounded(count * F.lit(per), population, digits)


def mark_extremes(
    df: DataFrame, by: str, tie: str, k: int, top_name: str, bottom_name: str
) -> DataFrame:
    """Flag the ``k`` largest and ``k`` smallest non-null ``by`` values.

    Ties are broken by ``tie`` ascending; a row may carry both flags.  Meant
    for report-sized inputs (one row per dimension member).
    """
    has = F.col(by).isNotNull()
    top = Window.orderBy(F.when(has, 0).otherwise(1), F.desc(by), F.asc(tie))
    bot = Window.orderBy(F.when(has, 0).otherwise(1), F.asc(by), F.asc(tie))
    return (
        df.withColumn(top_name, has & (F.row_number().over(top) <= k))
        .withColumn(bottom_name, has & (F.row_number().over(bot) <= k))
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (planned as a take-ordered, no full sort)."""
    return df.orderBy(*order).limit(k)


def crosstab(df: DataFrame, row: str, col: str, values: Sequence[str]) -> DataFrame:
    """Counts of ``row`` × ``col`` for the given ``values`` of col, zero filled."""
    p = df.groupBy(row).pivot(col, list(values)).agg(F.count(F.lit(1)))
    return p.select(row, *[F.coalesce(F.col(f"`{v}`"), F.lit(0)).cast("long").alias(v) for v in values])


def trailing_mean(df: DataFrame, value: str, order: Sequence[str], rows: int = 7, name: str = "rolling") -> DataFrame:
    """Mean of ``value`` over the current row and up to ``rows − 1`` before it, in the order of some columns.

    Rows are numbered in order without a single-task sort and averaged in
    blocks; the last rows of a block also go to the next one, which needs them.
    """
    number, block = "__number", "__block"
    numbered = dense_ids(df, order, number).withColumn(block, F.floor(F.col(number) / BLOCK_ROWS))
    ahead = F.floor((F.col(number) + rows - 1) / BLOCK_ROWS)
    shared = numbered.withColumn("__for", F.explode(F.sequence(F.col(block), ahead)))
    w = Window.partitionBy("__for").orderBy(number).rowsBetween(-(rows - 1), 0)
    return shared.withColumn(name, F.avg(value).over(w)).where(F.col(block) == F.col("__for")).select(*df.columns, name)
