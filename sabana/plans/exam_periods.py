"""Incremental load of the exam star: one exam period at a time.

Stored dimension ids never change.  A load appends the tuples that are not
stored yet with the next free ids, then writes the period's partition of the
fact table, replacing what an earlier load of the same period left there.  A
load that stops half-way can be repeated: tuples already stored are found
again and the partition is written as a whole.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sabana.operators.joins import sized_broadcast
from sabana.operators.warehouse import attach_keys, dense_ids
from sabana.plans.exams import DIMENSIONS, FACT_COLUMNS

FACT = "fact_exam"


def create_period_star(curated: DataFrame, database: str) -> None:
    """Empty dimension tables and an empty fact table partitioned by period."""
    nothing = curated.limit(0)
    for name, (id_name, attrs) in DIMENSIONS.items():
        nothing.select(F.lit(0).cast("long").alias(id_name), *attrs).write.mode("overwrite").saveAsTable(f"{database}.{name}")
    keys = [F.lit(0).cast("long").alias(id_name) for id_name, _ in DIMENSIONS.values()]
    fact = nothing.select(*keys, *FACT_COLUMNS[len(keys):], "periodo")
    fact.write.mode("overwrite").partitionBy("periodo").saveAsTable(f"{database}.{FACT}")


def append_tuples(rows: DataFrame, table: str, id_name: str, attrs: list[str]) -> None:
    """Store the attribute tuples of ``rows`` that ``table`` lacks, under the next ids."""
    stored = rows.sparkSession.table(table)
    known = sized_broadcast(stored.select(*[F.col(a).alias(f"__{a}") for a in attrs]))
    tuples = rows.select(*attrs).distinct()
    same = reduce(and_, [tuples[a].eqNullSafe(known[f"__{a}"]) for a in attrs])
    last = stored.agg(F.coalesce(F.max(id_name), F.lit(0))).first()[0]
    new = dense_ids(tuples.join(known, same, "left_anti"), attrs, id_name)
    new.withColumn(id_name, F.col(id_name) + F.lit(last)).write.mode("append").insertInto(table)


def append_period(curated: DataFrame, period: int, database: str) -> None:
    """Load the rows of one period into the stored star; other periods' facts stay."""
    rows = curated.where(F.col("periodo") == period)
    spark = curated.sparkSession
    for name, (id_name, attrs) in DIMENSIONS.items():
        append_tuples(rows, f"{database}.{name}", id_name, attrs)
    dims = [(spark.table(f"{database}.{name}"), attrs, id_name) for name, (id_name, attrs) in DIMENSIONS.items()]
    fact = attach_keys(rows, dims).select(*FACT_COLUMNS)
    spark.sql(f"INSERT OVERWRITE TABLE {database}.{FACT} PARTITION (periodo = {int(period)}) SELECT * FROM {{fact}}", fact=fact)


def municipalities_by_first_period(spark: SparkSession, database: str) -> DataFrame:
    """Stored municipalities with the first period that has them and their students over all periods."""
    per = spark.table(f"{database}.{FACT}").groupBy("id_municipio").agg(
        F.min("periodo").alias("primer_periodo"), F.count(F.lit(1)).alias("estudiantes")
    )
    return spark.table(f"{database}.dim_municipio").join(per, "id_municipio", "left").select(
        "id_municipio", "estu_mcpio_reside", "poblacion_mcpio", "primer_periodo", F.coalesce("estudiantes", F.lit(0)).alias("estudiantes")
    )
