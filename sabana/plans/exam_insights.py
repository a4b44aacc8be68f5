"""Reports for those who run the exam warehouse: value added by schools, drift between periods, unknown places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sabana.functions.numbers import to_double, to_int_half_even
from sabana.functions.text import place_key
from sabana.operators.fuzzy import fuzzy_matches
from sabana.plans.exam_jobs import ExamWarehouse
from sabana.plans.exams import FOREIGN

#: Columns that tell sittings apart or vary freely, so that their values can't drift.
NOT_COMPARED = ("estu_consecutivo", "periodo", "estu_inse_individual")

#: Below this score a place is too unlike any official one to suggest an alias.
ALIAS_SCORE = 60

PLACE_PAIRS = (("estu_depto_reside", "estu_mcpio_reside"), ("estu_depto_presentacion", "estu_mcpio_presentacion"), ("cole_depto_ubicacion", "cole_mcpio_ubicacion"))


def school_value_added(raw: DataFrame) -> DataFrame:
    """Mean score of each school against what the socioeconomic index of its students leads one to expect.

    The expectation is the least-squares line over all students.  It follows
    from the means, variances and covariances within schools, so students are
    aggregated once.
    """
    school = "cole_cod_dane_establecimiento"
    students = raw.dropDuplicates(["estu_consecutivo"]).select(
        school, to_int_half_even(F.col("punt_global")).cast("double").alias("y"), to_double(F.col("estu_inse_individual")).alias("x")
    ).na.drop()
    schools = students.groupBy(school).agg(
        F.count(F.lit(1)).alias("estudiantes"), F.avg("x").alias("indice"), F.avg("y").alias("promedio"),
        F.var_pop("x").alias("vx"), F.covar_pop("x", "y").alias("cxy"), F.min("x").alias("least"), F.max("x").alias("most"),
    )
    n = F.col("estudiantes")
    means = schools.agg((F.sum(n * F.col("indice")) / F.sum(n)).alias("mx"), (F.sum(n * F.col("promedio")) / F.sum(n)).alias("my"))
    apart = F.col("indice") - F.col("mx")
    centred = schools.crossJoin(F.broadcast(means))
    line = centred.groupBy("mx", "my").agg(
        F.sum(n * (F.col("vx") + apart * apart)).alias("sxx"), F.sum(n * (F.col("cxy") + apart * (F.col("promedio") - F.col("my")))).alias("sxy"),
        (F.max("most") > F.min("least")).alias("varies"),
    ).select("mx", "my", F.when(F.col("varies"), F.col("sxy") / F.col("sxx")).otherwise(0.0).alias("slope"))
    expected = F.col("my") + F.col("slope") * (F.col("indice") - F.col("mx"))
    return schools.crossJoin(F.broadcast(line)).select(
        school, "estudiantes", "indice", "promedio", expected.alias("esperado"), F.round(F.col("promedio") - expected, 4).alias("valor_agregado")
    )


def period_drift(raw: DataFrame) -> DataFrame:
    """How far the values of each column differ from those of the period before.

    Values are counted once per period; a count then stands for its own period
    with its share and for the next one with its share taken away, and the sums
    are the differences.
    """
    columns = [c for c in raw.columns if c not in NOT_COMPARED]
    sizes = raw.groupBy("periodo").agg(F.count(F.lit(1)).alias("size"))
    periods = F.broadcast(sizes.withColumn("next", F.lead("periodo").over(Window.orderBy("periodo"))))
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    counts = raw.select("periodo", F.inline(cells)).groupBy("periodo", "column_name", "value").agg(F.count(F.lit(1)).alias("n")).join(periods, "periodo")
    share = F.col("n") / F.col("size")
    both = F.array(
        F.struct(F.col("periodo").alias("p"), F.col("n").alias("now"), share.alias("change"), F.lit(0).alias("known")),
        F.struct(F.col("next").alias("p"), F.lit(0).cast("long").alias("now"), (-share).alias("change"), F.lit(1).alias("known")),
    )
    first = periods.agg(F.min("periodo").alias("first"))
    values = counts.select("column_name", "value", F.inline(both)).where(F.col("p").isNotNull()).groupBy("p", "column_name", "value").agg(
        F.sum("now").alias("now"), F.sum("change").alias("change"), F.max("known").alias("known")
    )
    new = (F.col("known") == 0) & F.col("value").isNotNull()
    drift = values.groupBy(F.col("p").alias("periodo"), "column_name").agg(
        F.round(F.sum(F.abs("change")) / 2, 6).alias("distance"), F.count_if(new).alias("new_values"),
        F.coalesce(F.sum(F.when(new, F.col("now"))), F.lit(0)).alias("new_rows"),
        F.round(F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("change"))), F.lit(0.0)), 6).alias("null_change"),
    )
    return drift.join(F.broadcast(first), F.col("periodo") > F.col("first")).drop("first")


def place_alias_suggestions(raw: DataFrame, population: DataFrame) -> DataFrame:
    """The closest official municipality for every place in the exams that is none."""
    official = population.select(place_key(F.col("departamento")).alias("alias_departamento"), place_key(F.col("municipio")).alias("alias_municipio")).na.drop().distinct()
    # Raw spellings are counted first, so the keys are made once per spelling.
    pairs = F.array(*[F.struct(F.col(d).alias("d"), F.col(m).alias("m")) for d, m in PLACE_PAIRS])
    spelt = raw.select(F.inline(pairs)).na.drop().groupBy("d", "m").agg(F.count(F.lit(1)).alias("n"))
    found = spelt.groupBy(place_key(F.col("d")).alias("departamento"), place_key(F.col("m")).alias("municipio")).agg(F.sum("n").alias("veces"))
    known = (F.col("departamento") == F.col("alias_departamento")) & (F.col("municipio") == F.col("alias_municipio"))
    unknown = found.where(F.col("departamento") != FOREIGN).join(official, known, "left_anti")
    matches = fuzzy_matches(unknown, "municipio", official, "alias_municipio", ALIAS_SCORE).select("municipio", "score", F.when(F.col("score") >= ALIAS_SCORE, F.col("best_key")).alias("alias_municipio"))
    options = matches.join(official, "alias_municipio", "left")
    order = F.struct((F.col("departamento") != F.col("alias_departamento")).alias("elsewhere"), "alias_departamento", "alias_municipio")
    best = unknown.join(options, "municipio").groupBy("departamento", "municipio").agg(F.first("veces").alias("veces"), F.min(order).alias("alias"), F.first("score").alias("score"))
    return best.select("departamento", "municipio", "veces", "alias.alias_departamento", "alias.alias_municipio", "score")


def exam_school_value_added(spark: SparkSession, folder: str) -> DataFrame:
    return school_value_added(ExamWarehouse.of(spark, folder).raw)


def exam_period_drift(spark: SparkSession, folder: str) -> DataFrame:
    return period_drift(ExamWarehouse.of(spark, folder).raw)


def exam_place_aliases(spark: SparkSession, folder: str) -> DataFrame:
    w = ExamWarehouse.of(spark, folder)
    return place_alias_suggestions(w.raw, w.population)
