"""Following next-page links through cached pages.

Every page knows the page some links further on.  In each round it takes over
what that page knows, which doubles the distance, so a chain of a million pages
takes twenty rounds of joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sabana.session import shared_root


def page_chain(links: DataFrame) -> DataFrame:
    """Place and end of the chain for every page and every linked page that is missing.

    ``links`` has one row per page: page_url and next_url, null at an end.
    """
    shared_root(links.sparkSession)
    pages = links.select("page_url", "next_url").withColumn("state", F.lit("cached")).checkpoint()
    linked = pages.select(F.col("next_url").alias("page_url")).where(F.col("page_url").isNotNull()).distinct()
    missing = linked.join(pages, "page_url", "left_anti").select("page_url", F.lit(None).cast("string").alias("next_url"), F.lit("missing").alias("state"))
    nodes = pages.union(missing).checkpoint()

    # to: the page after `steps` links, or the end if it comes sooner; before: the most links known to lead here.
    known = nodes.select(
        "page_url", F.coalesce("next_url", "page_url").alias("to"), F.col("next_url").isNotNull().cast("long").alias("steps"), F.lit(0).cast("long").alias("before")
    )
    reach, n = 1, nodes.count()
    while True:
        on_the_way = F.col("steps") == reach
        arriving = known.where(on_the_way).groupBy(F.col("to").alias("page_url")).agg((F.max("before") + reach).alias("arriving"))
        known = known.join(arriving, "page_url", "left").select("page_url", "to", "steps", F.greatest("before", F.coalesce("arriving", F.lit(0))).alias("before")).checkpoint()
        if reach > n or known.where(on_the_way).isEmpty():
            break
        further = known.select(F.col("page_url").alias("to"), F.col("to").alias("beyond"), F.col("steps").alias("more"))
        moved = known.where(on_the_way).join(further, "to").select("page_url", F.col("beyond").alias("to"), (F.col("steps") + F.col("more")).alias("steps"), "before")
        known = known.where(~on_the_way).unionByName(moved).checkpoint()
        reach *= 2

    # Who is still on the way after more links than there are pages has come to a loop and stands on it.
    endless = F.col("steps") == reach
    loops = known.where(endless).select(F.col("to").alias("page_url")).distinct().withColumn("looped", F.lit(True))
    placed = nodes.join(known, "page_url").join(loops, "page_url", "left")
    in_loop = F.col("looped").isNotNull()
    return placed.select(
        "page_url", F.when(in_loop, "loop").otherwise(F.col("state")).alias("state"), "next_url",
        F.when(~in_loop, F.col("before") + 1).alias("position"),
        F.when(~endless, F.col("to")).alias("last_url"), F.when(~endless, F.col("steps")).alias("remaining"),
    )
