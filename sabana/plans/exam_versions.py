"""The exam star as complete published versions, one per period loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sabana.operators.warehouse import require_integrity
from sabana.plans.exam_jobs import ExamWarehouse
from sabana.plans.exams import build_star, star_constraints
from sabana.session import job_folder
from sabana.sources.versions import VersionedTables


def publish_periods(curated: DataFrame, store: VersionedTables) -> None:
    """Publish a version for each period, ascending: the star over it and all earlier ones.

    Periods published before are skipped, so a stopped load can start again.
    """
    periods = [str(p) for (p,) in curated.select("periodo").distinct().orderBy("periodo").collect()]
    for period in periods[len(store.labels()) :]:
        star = build_star(curated.where(F.col("periodo") <= int(period)))
        # The written tables are checked, so that the facts are joined to their dimensions only once.
        store.publish(star, period, check=lambda written: require_integrity(star_constraints(written)))


def version_report(spark: SparkSession, store: VersionedTables) -> DataFrame:
    """Latest period, facts, departments, municipalities and score total of every stored version."""
    rows = []
    for version, period in enumerate(store.labels(), start=1):
        star = store.read(version)
        places = [star[d].agg(F.count(F.lit(1)).alias(n)) for d, n in (("dim_departamento", "departamentos"), ("dim_municipio", "municipios"))]
        facts = star["fact_exam"].agg(F.count(F.lit(1)).alias("filas"), F.sum(F.col("punt_global").cast("long")).alias("suma_global"))
        head = [F.lit(version).alias("version"), F.lit(int(period)).alias("hasta_periodo"), F.lit(version == store.current()).alias("vigente")]
        rows.append(facts.crossJoin(places[0]).crossJoin(places[1]).select(*head, "filas", "departamentos", "municipios", "suma_global"))
    schema = "version int, hasta_periodo int, vigente boolean, filas long, departamentos long, municipios long, suma_global long"
    return reduce(DataFrame.union, rows) if rows else spark.createDataFrame([], schema)


def publish_exam_star_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star of a folder's exams period by period and list the versions."""
    store = VersionedTables(spark, job_folder(spark, "exam_star_versions"))
    publish_periods(ExamWarehouse.of(spark, folder).curated, store)
    return version_report(spark, store)
