"""Exam reports over the prepared table and the star schema.

Fact-sized inputs are aggregated per dimension id first and only then joined
to the (small) dimension, so the shuffle carries one partial row per id and
partition instead of every fact row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sabana.functions.numbers import to_int_half_even
from sabana.functions.text import place_key
from sabana.operators.aggregate import mark_extremes, mean_rounded, rate_per, ratio_rounded
from sabana.operators.joins import sized_broadcast
from sabana.operators.profile import box_stats, histogram_long, kde_long
from sabana.plans.exams import SCORES, TYPED_COLUMNS

HIGH_SCORE = 300


def _ratio(sum_col: str, n_col: str, digits: int):
    return ratio_rounded(F.col(sum_col), F.col(n_col), digits)


def _per_id(fact: DataFrame, idc: str, cols: list[str]) -> DataFrame:
    """Per dimension id: sum and non-null count of each column, rows, high performers."""
    aggs = [F.count(F.lit(1)).alias("__rows"), F.count_if(F.col("punt_global") >= HIGH_SCORE).alias("__high"), F.count("punt_global").alias("__students")]
    for c in cols:
        aggs += [F.sum(F.col(c).cast("long")).alias(f"__s_{c}"), F.count(c).alias(f"__n_{c}")]
    return fact.groupBy(idc).agg(*aggs)


def _regroup(per_id: DataFrame, dim: DataFrame, idc: str, by: list[str], cols: list[str]) -> DataFrame:
    j = per_id.join(sized_broadcast(dim), idc)
    aggs = [F.sum("__rows").alias("__rows"), F.sum("__high").alias("__high"), F.sum("__students").alias("__students")]
    for c in cols:
        aggs += [F.sum(f"__s_{c}").alias(f"__s_{c}"), F.sum(f"__n_{c}").alias(f"__n_{c}")]
    return j.groupBy(*by).agg(*aggs)


def rate_by_department(star: dict[str, DataFrame]) -> DataFrame:
    """Per department with facts: students, high performers and rate per 1000 inhabitants."""
    per = _per_id(star["fact_exam"], "id_departamento", [])
    d = star["dim_departamento"]
    j = per.join(sized_broadcast(d), "id_departamento")
    return j.select(
        "id_departamento", "estu_depto_reside", "idh_depto", "pobreza_monetaria_depto", "poblacion_depto",
        F.col("__students").alias("total_estudiantes"), F.col("__high").alias("alto_desempeno"),
        rate_per(F.col("__high"), F.col("poblacion_depto")).alias("tasa_alto_desempeno_1000"),
    )


def rate_by_hdi(star: dict[str, DataFrame]) -> DataFrame:
    """Flagship: HDI, population, students, high performers and rate, top/bottom five marked."""
    r = rate_by_department(star)
    r = mark_extremes(r, "tasa_alto_desempeno_1000", "id_departamento", 5, "top5", "bottom5")
    return r.select(
        "id_departamento", F.col("estu_depto_reside").alias("nombre_departamento"),
        F.round(F.col("idh_depto"), 3).alias("idh"), "poblacion_depto", "total_estudiantes",
        "alto_desempeno", "tasa_alto_desempeno_1000", "top5", "bottom5",
    ).orderBy(F.desc_nulls_first("tasa_alto_desempeno_1000"), F.asc("id_departamento"))


def rate_by_poverty(star: dict[str, DataFrame]) -> DataFrame:
    """Poverty, population, students, high performers and rate, top/bottom ten marked."""
    r = rate_by_department(star)
    r = mark_extremes(r, "tasa_alto_desempeno_1000", "id_departamento", 10, "top10", "bottom10")
    return r.select(
        "id_departamento", F.col("estu_depto_reside").alias("nombre_depto"),
        F.round(F.col("pobreza_monetaria_depto"), 2).alias("pobreza"), "poblacion_depto", "total_estudiantes",
        "alto_desempeno", "tasa_alto_desempeno_1000", "top10", "bottom10",
    ).orderBy(F.asc_nulls_last("pobreza"), F.asc("id_departamento"))


def rate_by_municipality(star: dict[str, DataFrame]) -> DataFrame:
    """Mean socioeconomic level and high-performer rate per municipality, rates below 50."""
    ctx = star["dim_contexto_socioeconomico"].select("id_contexto", "estu_nse_individual")
    f = star["fact_exam"].select("id_municipio", "id_contexto", "punt_global").join(sized_broadcast(ctx), "id_contexto", "left")
    per = f.groupBy("id_municipio").agg(
        F.sum(F.col("estu_nse_individual").cast("long")).alias("__s"),
        F.count("estu_nse_individual").alias("__n"),
        F.count_if(F.col("punt_global") >= HIGH_SCORE).alias("alto_desempeno"),
        F.count("punt_global").alias("total_estudiantes"),
    )
    j = per.join(sized_broadcast(star["dim_municipio"]), "id_municipio")
    out = j.select(
        "id_municipio", F.col("estu_mcpio_reside").alias("nombre_municipio"), _ratio("__s", "__n", 2).alias("nse_promedio"),
        "poblacion_mcpio", "total_estudiantes", "alto_desempeno",
        rate_per(F.col("alto_desempeno"), F.col("poblacion_mcpio")).alias("tasa_alto_desempeno_1000"),
    )
    return out.where(
        F.col("poblacion_mcpio").isNotNull() & F.col("tasa_alto_desempeno_1000").isNotNull() & (F.col("tasa_alto_desempeno_1000") < 50)
    )


def scores_by_hdi(star: dict[str, DataFrame]) -> DataFrame:
    """Four subject means per unrounded department HDI value."""
    cols = ["punt_matematicas", "punt_lectura_critica", "punt_c_naturales", "punt_sociales_ciudadanas"]
    g = _regroup(_per_id(star["fact_exam"], "id_departamento", cols), star["dim_departamento"], "id_departamento", ["idh_depto"], cols)
    return g.select(
        "idh_depto", F.round("idh_depto", 3).alias("idh"),
        _ratio("__s_punt_matematicas", "__n_punt_matematicas", 2).alias("matematicas"),
        _ratio("__s_punt_lectura_critica", "__n_punt_lectura_critica", 2).alias("lectura_critica"),
        _ratio("__s_punt_c_naturales", "__n_punt_c_naturales", 2).alias("naturales"),
        _ratio("__s_punt_sociales_ciudadanas", "__n_punt_sociales_ciudadanas", 2).alias("sociales"),
    ).orderBy(F.asc_nulls_first("idh_depto"))


def scores_by_poverty(star: dict[str, DataFrame]) -> DataFrame:
    """Global and four subject means per unrounded department poverty value."""
    cols = ["punt_global", "punt_matematicas", "punt_lectura_critica", "punt_c_naturales", "punt_sociales_ciudadanas"]
    g = _regroup(_per_id(star["fact_exam"], "id_departamento", cols), star["dim_departamento"], "id_departamento", ["pobreza_monetaria_depto"], cols)
    return g.select(
        "pobreza_monetaria_depto", F.round("pobreza_monetaria_depto", 1).alias("pobreza_monetaria"),
        _ratio("__s_punt_global", "__n_punt_global", 2).alias("puntaje_global"),
        _ratio("__s_punt_matematicas", "__n_punt_matematicas", 2).alias("matematicas"),
        _ratio("__s_punt_lectura_critica", "__n_punt_lectura_critica", 2).alias("lectura_critica"),
        _ratio("__s_punt_c_naturales", "__n_punt_c_naturales", 2).alias("naturales"),
        _ratio("__s_punt_sociales_ciudadanas", "__n_punt_sociales_ciudadanas", 2).alias("sociales"),
    ).orderBy(F.asc_nulls_last("pobreza_monetaria_depto"))


def score_by_stratum(star: dict[str, DataFrame]) -> DataFrame:
    """Mean global score and rows per housing stratum."""
    cols = ["punt_global"]
    g = _regroup(_per_id(star["fact_exam"], "id_contexto", cols), star["dim_contexto_socioeconomico"], "id_contexto", ["fami_estratovivienda"], cols)
    return g.select(
        F.col("fami_estratovivienda").alias("estrato"), _ratio("__s_punt_global", "__n_punt_global", 2).alias("promedio_global"),
        F.col("__rows").alias("n"),
    ).orderBy("estrato")


def score_by_level(star: dict[str, DataFrame]) -> DataFrame:
    """Mean global score and mean global percentile per socioeconomic level."""
    cols = ["punt_global", "percentil_global"]
    g = _regroup(_per_id(star["fact_exam"], "id_contexto", cols), star["dim_contexto_socioeconomico"], "id_contexto", ["estu_nse_individual"], cols)
    return g.select(
        F.col("estu_nse_individual").alias("nivel_socioeconomico"),
        _ratio("__s_punt_global", "__n_punt_global", 2).alias("promedio_global"),
        _ratio("__s_percentil_global", "__n_percentil_global", 2).alias("promedio_percentil"),
    ).orderBy("nivel_socioeconomico")


def subject_means(star: dict[str, DataFrame]) -> DataFrame:
    """Overall mean of each subject score over every fact row."""
    names = {
        "lectura_critica": "punt_lectura_critica", "matematicas": "punt_matematicas",
        "sociales": "punt_sociales_ciudadanas", "naturales": "punt_c_naturales", "ingles": "punt_ingles",
    }
    f = star["fact_exam"]
    row = f.agg(*[F.sum(F.col(c).cast("long")).alias(f"__s_{c}") for c in names.values()], *[F.count(c).alias(f"__n_{c}") for c in names.values()])
    return row.select(*[_ratio(f"__s_{c}", f"__n_{c}", 2).alias(k) for k, c in names.items()])


def municipality_extremes(prepared: DataFrame, k: int = 10) -> DataFrame:
    """The k test-site municipalities with the lowest and the k with the highest mean score."""
    g = prepared.where(F.col("estu_mcpio_presentacion").isNotNull()).groupBy("estu_mcpio_presentacion").agg(
        F.avg("punt_global").alias("puntaje_promedio")
    )
    g = g.select(F.col("estu_mcpio_presentacion").alias("municipio"), "puntaje_promedio")
    bottom = g.orderBy(F.asc("puntaje_promedio"), F.asc("municipio")).limit(k).withColumn("grupo", F.lit("Bottom 10"))
    top = g.orderBy(F.desc("puntaje_promedio"), F.desc("municipio")).limit(k).withColumn("grupo", F.lit("Top 10"))
    return bottom.unionByName(top).select("grupo", "municipio", "puntaje_promedio")


GAP_FACTORS = ["periodo", "cole_naturaleza", "cole_area_ubicacion", "fami_numlibros", "fami_tieneinternet", "cole_bilingue"]
GAP_SCORES = ["punt_global", "punt_lectura_critica", "punt_matematicas", "punt_sociales_ciudadanas", "punt_c_naturales"]


def score_gaps(prepared: DataFrame) -> DataFrame:
    """Box statistics of five scores split by six factors."""
    return box_stats(prepared, GAP_SCORES, GAP_FACTORS).select(
        "factor", "level", "score", "n", "mean", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
    )


def exam_box_stats(prepared: DataFrame) -> DataFrame:
    """Global score per period, and subject scores per school type."""
    a = box_stats(prepared, ["punt_global"], ["periodo"])
    b = box_stats(prepared, GAP_SCORES, ["cole_naturaleza"])
    return a.unionByName(b).select(
        "score", "factor", "level", "n", "mean", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
    )


def _long_scores(prepared: DataFrame, with_period: bool) -> DataFrame:
    items = []
    for s in SCORES:
        items.append(F.struct(F.lit(s).alias("score"), F.lit("all").alias("scope"), F.col(s).cast("double").alias("v")))
        if with_period:
            items.append(F.struct(F.lit(s).alias("score"), F.col("periodo").cast("string").alias("scope"), F.col(s).cast("double").alias("v")))
    return prepared.select(F.explode(F.array(*items)).alias("m")).select("m.*").where(F.col("v").isNotNull())


def exam_score_histogram(prepared: DataFrame, bins: int = 30) -> DataFrame:
    """Thirty equal-width bins of each score, overall and per period."""
    return histogram_long(_long_scores(prepared, True), ["score", "scope"], bins)


def exam_score_density(prepared: DataFrame, grid: int = 200) -> DataFrame:
    """Gaussian kernel density of each score on a 200-point grid."""
    return kde_long(_long_scores(prepared, False).drop("scope"), ["score"], grid)


def approx_score_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles of the global score per department key.

    ``percentile_approx`` keeps a bounded sketch per group, so memory does not
    grow with the rows; its rank error is 1/accuracy.
    """
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    g = raw.select(place_key(F.col("estu_depto_reside")).alias("departamento"), to_int_half_even(F.col("punt_global")).alias("v"))
    agg = g.groupBy("departamento").agg(
        F.percentile_approx("v", F.array(*[F.lit(p) for p in probs]), accuracy).alias("q"), F.count("v").alias("n")
    ).where(F.col("n") > 0)
    return agg.select(
        "departamento", F.posexplode("q").alias("i", "value"), "n"
    ).select("departamento", F.round((F.col("i") + 1) / 10.0, 1).alias("p"), F.col("value").cast("double").alias("value"), "n")


def department_progress(star: dict[str, DataFrame], before: int = 20241, after: int = 20242) -> DataFrame:
    """Change of each department's mean global score between two exam periods.

    The change is taken from the unrounded means and rounded once.
    """
    per = star["fact_exam"].groupBy("id_departamento", "id_fecha").agg(
        F.count(F.lit(1)).alias("rows"), F.count("punt_global").alias("known"), F.sum(F.col("punt_global").cast("long")).alias("total")
    )
    per = per.join(sized_broadcast(star["dim_fecha"].where(F.col("periodo").isin(before, after))), "id_fecha")
    names = star["dim_departamento"].select("id_departamento", F.col("estu_depto_reside").alias("nombre_departamento"))
    sums = []
    for period in (before, after):
        here = F.col("periodo") == period
        for c in ("rows", "known", "total"):
            sums.append(F.coalesce(F.sum(F.when(here, F.col(c))), F.lit(0)).cast("decimal(18,0)").alias(f"{c}_{period}"))
    g = per.join(sized_broadcast(names), "id_departamento").groupBy("nombre_departamento").agg(*sums)
    k0, k1, t0, t1 = (F.col(f"{c}_{p}") for c in ("known", "total") for p in (before, after))
    return g.select(
        "nombre_departamento",
        *[F.col(f"rows_{p}").cast("long").alias(f"estudiantes_{p}") for p in (before, after)],
        *[_ratio(f"total_{p}", f"known_{p}", 2).alias(f"promedio_{p}") for p in (before, after)],
        # Adding 0 turns a rounded -0 into 0.
        (ratio_rounded(t1 * k0 - t0 * k1, k0 * k1, 2) + F.lit(0.0)).alias("cambio"),
    ).orderBy(F.desc_nulls_last("cambio"), F.asc("nombre_departamento"))


def school_ranking(raw: DataFrame) -> DataFrame:
    """Mean global score of every school and its place in its department.

    Copies of a sitting count once.  A school's name and department are the
    ones written most often in its sittings; equal means share a place.
    """
    sittings = raw.where(F.col("cole_cod_dane_establecimiento").isNotNull()).select(
        "estu_consecutivo", "cole_cod_dane_establecimiento", "cole_nombre_establecimiento", "cole_depto_ubicacion", "punt_global"
    ).dropDuplicates(["estu_consecutivo"])
    score = to_int_half_even(F.col("punt_global"))
    schools = sittings.groupBy("cole_cod_dane_establecimiento").agg(
        F.mode("cole_nombre_establecimiento", True).alias("nombre"),
        F.mode(place_key(F.col("cole_depto_ubicacion")), True).alias("departamento"),
        F.count(score).alias("estudiantes"),
        mean_rounded(score, 2).alias("promedio"),
    ).where(F.col("estudiantes") > 0)
    place = F.rank().over(Window.partitionBy("departamento").orderBy(F.desc("promedio")))
    return schools.withColumn("puesto", F.when(F.col("departamento").isNotNull(), place))


DRIVER_SCORES = ["percentil_global", "punt_matematicas", "punt_lectura_critica", "punt_sociales_ciudadanas", "punt_c_naturales", "punt_ingles"]
DRIVER_FACTORS = [
    c for c in TYPED_COLUMNS
    if c.startswith(("cole_", "fami_", "estu_dedicacion", "estu_nse_")) and c not in ("cole_depto_ubicacion", "cole_mcpio_ubicacion")
    or c in ("estu_genero", "estu_horassemanatrabaja")
]


def score_drivers(typed: DataFrame) -> DataFrame:
    """Share of each score's variation that each school, household and habit attribute explains.

    This is the between-level part of the sum of squares (eta squared).  Rows
    are reduced to counts, sums and sums of squares per level before any
    shuffle; the rest works on one row per level.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("level")) for f in DRIVER_FACTORS]))
    long = typed.select(pairs.alias("p"), *DRIVER_SCORES).select("p.*", *DRIVER_SCORES).where(F.col("level").isNotNull())
    sums = []
    for s in DRIVER_SCORES:
        v = F.col(s).cast("long")
        sums.append(F.struct(F.lit(s).alias("score"), F.count(v).alias("n"), F.sum(v).alias("s"), F.sum(v * v).alias("q")).alias(s))
    levels = long.groupBy("factor", "level").agg(*sums)
    levels = levels.select("factor", F.explode(F.array(*DRIVER_SCORES)).alias("m")).select("factor", "m.*").where(F.col("n") > 0)
    whole = Window.partitionBy("score", "factor")
    mean = F.sum("s").over(whole) / F.sum("n").over(whole)
    levels = levels.withColumn("between", F.col("n") * F.pow(F.col("s") / F.col("n") - mean, F.lit(2.0)))
    g = levels.groupBy("score", "factor").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("levels"), F.sum("between").alias("between"),
        F.sum("s").cast("decimal(18,0)").alias("s"), F.sum("q").cast("decimal(18,0)").alias("q"),
    )
    # n times the whole sum of squares, exact in whole numbers.
    spread = (F.col("n").cast("decimal(18,0)") * F.col("q") - F.col("s") * F.col("s")).cast("double")
    explained = F.when(spread > 0, F.round(F.least(F.col("between") * F.col("n") / spread, F.lit(1.0)), 6))
    every = typed.sparkSession.createDataFrame([(s, f) for s in DRIVER_SCORES for f in DRIVER_FACTORS], "score string, factor string")
    out = every.join(g.select("score", "factor", "n", "levels", explained.alias("explained")), ["score", "factor"], "left")
    out = out.na.fill(0, ["n", "levels"])
    order = Window.partitionBy("score").orderBy(F.desc_nulls_last("explained"), F.asc("factor"))
    return out.withColumn("position", F.row_number().over(order))
