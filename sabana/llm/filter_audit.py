"""How document filters interact: what each one removes, depending on those before it.

Every filter leaves a table of the ids that fail it.  What a filter removes
after some others is its table without the ids in theirs (a left-anti join);
what they had removed already is redundant (a left-semi join).  Only ids and
labels take part, never texts, and the order within a prefix does not matter,
so all orders follow from one pair of joins over the sets of earlier filters.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sabana.llm.common import read, stored, whole_text
from sabana.llm.skewed_join import join_per_key

#: What parts words.
SPACE = r"[\x20\x09-\x0D]+"

FEWEST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
MARKUP = r"[#$%&*|]"


def text_failures(text: Column) -> dict[str, Column]:
    """Failure conditions that a text decides alone: too short, repetitive, shouting, full of markup."""
    words = F.filter(F.split(text, SPACE), lambda word: word != "")
    n_words = F.size(words).cast("long")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long")
    return {
        "A": n_words < FEWEST_WORDS,
        "B": 100 * F.size(F.array_distinct(words)).cast("long") < LEAST_DISTINCT_PERCENT * n_words,
        "C": 100 * capitals > MOST_CAPITALS_PERCENT * F.length(text),
        "D": text.rlike(MARKUP),
    }


def later_copies(rows: DataFrame) -> DataFrame:
    """The rows (row, doc_id, digest) whose digest also belongs to a smaller doc_id."""
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return join_per_key(rows, first, "digest", "n").where("doc_id > first")


def failing_ids(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The documents as (row, part, good, toxic), and one stored table of row ids per filter.

    ``row`` numbers the documents, so repeated and missing doc_ids are no
    trouble: each row is a document of its own, copies with equal doc_ids
    don't make each other fail, and one without doc_id is never a later copy.
    Null texts are empty.  A document is good or toxic if any of its labels says so.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    text = whole_text("text")
    facts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.sha2(text, 256).alias("digest"), F.struct(*[c.alias(f) for f, c in text_failures(text).items()]).alias("fails"))
    marked = facts.join(marks, "doc_id", "left").select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "part", "digest", "fails.*",
        *[F.coalesce(c, F.lit(False)).cast("int").alias(c) for c in ("good", "toxic")],
    )
    rows = stored(marked, "filter_audit_documents")
    failing = {f: rows.where(f) for f in text_failures(text)}
    failing["E"] = later_copies(rows.select("row", "doc_id", "digest"))
    return rows.select("row", "part", "good", "toxic"), {f: stored(ids.select("row"), f"failing_{f}") for f, ids in failing.items()}


def removals(rows: DataFrame, failing: Mapping[str, DataFrame]) -> DataFrame:
    """Per part, filter and set of earlier filters: rows removed, redundant, and labels lost.

    Combinations without any failing row are absent.
    """
    fails = None
    for name, ids in failing.items():
        named = ids.select("row", F.lit(name).alias("filter"))
        fails = named if fails is None else fails.union(named)
    names = sorted(failing)
    prefixes = [",".join(p) for n in range(len(names)) for p in combinations(names, n)]
    before = F.filter(F.split(F.lit(";".join(prefixes)), ";"), lambda p: ~F.contains(p, F.col("filter")))
    cases = rows.join(fails, "row").withColumn("before", F.explode(before))
    earlier = fails.select(F.col("row").alias("earlier_row"), F.col("filter").alias("earlier"))
    failed_before = (F.col("row") == F.col("earlier_row")) & F.contains("before", "earlier")
    key = ["part", "filter", "before"]
    zero = F.lit(0).cast("long")
    removed = cases.join(earlier, failed_before, "left_anti").groupBy(*key).agg(
        F.count(F.lit(1)).alias("removed"), F.sum("good").alias("good_lost"), F.sum("toxic").alias("toxic_lost"), zero.alias("redundant"))
    redundant = cases.join(earlier, failed_before, "left_semi").groupBy(*key).agg(
        zero.alias("removed"), zero.alias("good_lost"), zero.alias("toxic_lost"), F.count(F.lit(1)).alias("redundant"))
    return removed.unionByName(redundant).groupBy(*key).agg(*[F.sum(c).alias(c) for c in removed.columns[3:]])


def interactions(rows: DataFrame, failing: Mapping[str, DataFrame]) -> DataFrame:
    """One row per part, order of all filters and step, zeros included.

    Filters have one-letter names.  An empty table of documents gives no rows.
    """
    names = sorted(failing)
    orders = ";".join("".join(p) for p in permutations(names))
    steps = (
        rows.groupBy("part").agg(F.count(F.lit(1)).alias("documents"))
        .withColumn("filter_order", F.explode(F.split(F.lit(orders), ";")))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(names)))))
        .withColumn("filter", F.substr("filter_order", F.col("step"), F.lit(1)))
        .withColumn("before", F.array_join(F.array_sort(F.split(F.substr("filter_order", F.lit(1), F.col("step") - 1), "")), ","))
    )
    counts = steps.join(removals(rows, failing), ["part", "filter", "before"], "left").na.fill(0, ["removed", "redundant", "good_lost", "toxic_lost"])
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    of_filter = Window.partitionBy("part", "filter")
    return counts.select(
        "part", "filter_order", "step",
        (F.col("documents") - F.sum("removed").over(so_far)).alias("kept"),
        "removed", "redundant",
        # After all others, a filter removes what fails it alone.
        F.max(F.when(F.col("step") == len(names), F.col("removed"))).over(of_filter).alias("unique_fails"),
        "good_lost", "toxic_lost",
        F.sum("removed").over(of_filter).alias("shapley"),
    )


def corpus_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What the text filters remove from each source in every order, to choose filters and their order."""
    return interactions(*failing_ids(read(spark, folder, "documents"), read(spark, folder, "labels")))
