"""Kernel densities of long series on a fixed fine grid.

Summing a kernel over every distinct value at every point costs too much for
amounts, where nearly all values differ.  Here each value is shared out between
the two nearest nodes of a fine grid, in proportion to its distance, and only
the nodes are summed.  With ``NODES_PER_BANDWIDTH`` nodes a bandwidth h, the
error of a value's kernel is at most (h / nodes)² / 8 times its second
derivative, which stays below 0.02% of the kernel's peak.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NODES_PER_BANDWIDTH = 32

#: Beyond so many bandwidths a kernel adds less than 2e-11 of its peak.
REACH = 7


def binned_density(long: DataFrame, key: str, grid: int = 200) -> DataFrame:
    """key, j, x, density of the non-null values ``v`` per ``key``, on an even grid from least to greatest.

    The kernel is Gaussian with bandwidth s·n^(−1/5).  Series with fewer than
    two distinct values give no rows.  Values are summed up per node before
    they are shuffled, and each node only meets the grid points in its reach.
    """
    values = long.where(F.col("v").isNotNull())
    stats = values.groupBy(key).agg(F.count("v").alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("least"), F.max("v").alias("most"))
    stats = stats.where("n >= 2 and most > least").select(key, "n", "least", "most", (F.col("s") * F.pow("n", F.lit(-0.2))).alias("h"))
    step = F.col("h") / NODES_PER_BANDWIDTH
    # One row per measure: small whatever the number of values.
    placed = values.join(F.broadcast(stats), key).withColumn("at", (F.col("v") - F.col("least")) / step).withColumn("node", F.floor("at"))
    share = F.col("at") - F.col("node")
    halves = F.array(F.struct(F.col("node").alias("node"), (1 - share).alias("weight")), F.struct((F.col("node") + 1).alias("node"), share.alias("weight")))
    nodes = placed.select(key, F.inline(halves)).groupBy(key, "node").agg(F.sum("weight").alias("weight"))

    width = (F.col("most") - F.col("least")) / (grid - 1)
    centre = F.col("least") + F.col("node") * step
    first = F.greatest(F.lit(0), F.ceil((centre - REACH * F.col("h") - F.col("least")) / width))
    last = F.least(F.lit(grid - 1), F.floor((centre + REACH * F.col("h") - F.col("least")) / width))
    near = nodes.join(F.broadcast(stats), key).where(first <= last).select("*", centre.alias("centre"), F.explode(F.sequence(first, last)).alias("j"))
    z = (F.col("least") + F.col("j") * width - F.col("centre")) / F.col("h")
    sums = near.groupBy(key, "j").agg(F.sum(F.col("weight") * F.exp(-0.5 * z * z)).alias("total"))

    points = stats.withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(grid - 1)))).join(sums, [key, "j"], "left")
    x = F.when(F.col("j") == grid - 1, F.col("most")).otherwise(F.col("least") + F.col("j") * width)
    density = F.coalesce("total", F.lit(0.0)) / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))
    return points.select(key, F.col("j").cast("int").alias("j"), x.alias("x"), density.alias("density"))
