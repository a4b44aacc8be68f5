"""Connected components of a graph of links, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sabana.llm.common import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """node, label for every node of ``links`` (a, b): the smallest node it is connected to.

    In each round a node takes the smallest label among its neighbours, then
    that label's own label, so long chains shorten by half or more.  Labels
    are combined before they are shuffled; links and labels never leave Spark.
    """
    both = cut_lineage(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = cut_lineage(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")).withColumnRenamed("a", "node"))
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        nearest = labels.join(near, F.col("node") == F.col("a")).select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        beyond = labels.select(F.col("node").alias("via"), F.col("label").alias("beyond"))
        new = cut_lineage(nearest.join(beyond, F.col("label") == F.col("via")).select("node", "old", F.least("label", "beyond").alias("label")))
        labels = new.select("node", "label")
        if new.where("label < old").isEmpty():
            return labels
