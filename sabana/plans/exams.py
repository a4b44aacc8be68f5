"""Exam results: typing, preparation (imputation), curation with page lookups,
the star schema and the reports built on it.

The raw table has one all-text row per student sitting.  Preparation types
it, fills gaps with constants, a mode and fitted models, and drops rows that
are still incomplete.  Curation adds department and municipality figures
scraped from cached pages.  The star has five dimensions and one fact.
"""

from __future__ import annotations

from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sabana.functions.categorical import level_code, level_or_null, spelled_level_or_null, stratum, to_binary
from sabana.functions.numbers import to_double, to_int_half_even
from sabana.functions.text import fold_upper, place_key
from sabana.operators.impute import (
    linear_score,
    logistic_fit_many,
    mode_value,
    ridge_fit,
    ridge_fit_many,
    stratified_sample,
)
from sabana.operators.joins import enrich, require_unique
from sabana.operators.warehouse import attach_keys, build_dimension
from sabana.sources.files import spread

# Identifying and unused raw columns removed by typing.
DROPPED_RAW = [
    "estu_consecutivo", "estu_tipodocumento", "estu_fechanacimiento", "estu_cod_reside_mcpio",
    "cole_cod_dane_establecimiento", "cole_nombre_establecimiento", "estu_etnia", "estu_discapacidad",
    "fami_tieneautomovil",
]

SCORES = ["punt_global", "punt_matematicas", "punt_lectura_critica", "punt_sociales_ciudadanas", "punt_c_naturales", "punt_ingles"]
PERCENTILES = [
    "percentil_global", "percentil_matematicas", "percentil_lectura_critica",
    "percentil_sociales_ciudadanas", "percentil_c_naturales", "percentil_ingles",
]
INTEGER_TEXT = (
    ["periodo", "estu_grado"] + SCORES + PERCENTILES
    + ["desemp_c_naturales", "desemp_lectura_critica", "desemp_matematicas", "desemp_sociales_ciudadanas"]
    + ["estu_nse_individual", "estu_nse_establecimiento"]
)
BINARY = ["cole_bilingue", "fami_tienecomputador", "fami_tieneinternet"]
PLACES = [
    "estu_depto_reside", "estu_mcpio_reside", "estu_depto_presentacion", "estu_mcpio_presentacion",
    "cole_depto_ubicacion", "cole_mcpio_ubicacion",
]

# Ordered levels, low to high, of the ordinal text columns after folding.
COME_LEVELS = ["NUNCA O RARA VEZ COMEMOS ESO", "1 O 2 VECES POR SEMANA", "3 A 5 VECES POR SEMANA", "TODOS O CASI TODOS LOS DIAS"]
LEVELS = {
    "fami_numlibros": ["0 A 10 LIBROS", "11 A 25 LIBROS", "26 A 100 LIBROS", "MAS DE 100 LIBROS"],
    "fami_personashogar": ["1 A 2", "3 A 4", "5 A 6", "7 A 8", "9 O MAS"],
    "fami_cuartoshogar": ["1", "2", "3", "4", "5", "6", "6 O MAS"],
    "fami_comecarnepescadohuevo": COME_LEVELS,
    "fami_comecerealfrutoslegumbre": COME_LEVELS,
    "fami_comelechederivados": COME_LEVELS,
    "estu_dedicacioninternet": ["NO NAVEGA INTERNET", "30 MINUTOS O MENOS", "ENTRE 30 Y 60 MINUTOS", "ENTRE 1 Y 3 HORAS", "MAS DE 3 HORAS"],
    "estu_dedicacionlecturadiaria": ["NO LEO POR ENTRETENIMIENTO", "30 MINUTOS O MENOS", "ENTRE 30 Y 60 MINUTOS", "ENTRE 1 Y 2 HORAS", "MAS DE 2 HORAS"],
    "estu_horassemanatrabaja": ["0", "MENOS DE 10 HORAS", "ENTRE 11 Y 20 HORAS", "ENTRE 21 Y 30 HORAS", "MAS DE 30 HORAS"],
    "desemp_ingles": ["A-", "A1", "A2", "B1", "B+"],
}
# Room counts written as words.
ROOM_WORDS = {"UNO": "1", "DOS": "2", "TRES": "3", "CUATRO": "4", "CINCO": "5", "SEIS": "6"}

TYPED_COLUMNS = [
    "periodo", "estu_nacionalidad", "estu_genero", "estu_pais_reside", "estu_estudiante", "estu_grado",
    "estu_depto_reside", "estu_mcpio_reside", "estu_depto_presentacion", "estu_mcpio_presentacion",
    "cole_area_ubicacion", "cole_bilingue", "cole_calendario", "cole_caracter", "cole_genero", "cole_jornada",
    "cole_naturaleza", "cole_depto_ubicacion", "cole_mcpio_ubicacion", "fami_estratovivienda",
    "fami_educacionmadre", "fami_educacionpadre", "fami_numlibros", "fami_personashogar", "fami_cuartoshogar",
    "fami_tienecomputador", "fami_tieneinternet", "fami_comecarnepescadohuevo", "fami_comecerealfrutoslegumbre",
    "fami_comelechederivados", "estu_dedicacioninternet", "estu_dedicacionlecturadiaria", "estu_horassemanatrabaja",
    "estu_inse_individual", "estu_nse_individual", "estu_nse_establecimiento",
] + SCORES + PERCENTILES + [
    "desemp_c_naturales", "desemp_lectura_critica", "desemp_matematicas", "desemp_sociales_ciudadanas", "desemp_ingles",
]

# Model inputs for every fitted fill.
PREDICTORS = SCORES + PERCENTILES + ["estu_grado", "fami_estratovivienda"]
NOMINAL_FILL = [
    "cole_area_ubicacion", "cole_calendario", "cole_caracter", "cole_depto_ubicacion", "cole_genero",
    "cole_jornada", "cole_mcpio_ubicacion", "cole_naturaleza", "fami_educacionmadre", "fami_educacionpadre",
]
UNKNOWN = "DESCONOCIDO"
# Stands for typed columns of which only the gaps matter.
REST_KNOWN = "rest_known"
ORDINAL_TARGETS = [
    "fami_numlibros", "fami_comecerealfrutoslegumbre", "fami_comelechederivados", "fami_cuartoshogar",
    "estu_horassemanatrabaja", "estu_dedicacioninternet", "estu_dedicacionlecturadiaria",
    "estu_nse_establecimiento", "estu_nse_individual", "fami_comecarnepescadohuevo", "fami_personashogar",
]
NUMERIC_ORDINALS = ["estu_nse_establecimiento", "estu_nse_individual"]
BINARY_TRAIN_ROWS = 80_000
ORDINAL_TRAIN_ROWS = 60_000

CURATED_DROPPED = [
    "cole_genero", "cole_jornada", "cole_caracter", "estu_genero", "estu_grado", "estu_dedicacioninternet",
    "estu_dedicacionlecturadiaria", "estu_horassemanatrabaja", "fami_comecarnepescadohuevo",
    "fami_comecerealfrutoslegumbre", "fami_comelechederivados", "fami_cuartoshogar", "fami_educacionmadre",
    "fami_educacionpadre", "fami_numlibros", "fami_personashogar", "fami_tienecomputador", "fami_tieneinternet",
]
CURATED_COLUMNS = [c for c in TYPED_COLUMNS if c not in CURATED_DROPPED] + [
    "poblacion_depto", "poblacion_mcpio", "idh_depto", "pobreza_monetaria_depto",
]
FOREIGN = "EXTRANJERO"


def fold_exam_text(c: Column) -> Column:
    """Exam label folding: upper case, trimmed, accents removed, Ñ kept."""
    return fold_upper(c, keep_enye=True)


def type_exam_results(raw: DataFrame) -> DataFrame:
    """Typed exam rows: numbers, 0/1 flags and canonical ordinal levels.

    Identifying columns are dropped; text that does not fit becomes null.
    """
    out: dict[str, Column] = {}
    for c in TYPED_COLUMNS:
        src = F.col(c)
        if c in INTEGER_TEXT:
            out[c] = to_int_half_even(src)
        elif c == "estu_inse_individual":
            out[c] = to_double(src)
        elif c in BINARY:
            out[c] = to_binary(src)
        elif c == "fami_estratovivienda":
            out[c] = stratum(src)
        elif c in LEVELS:
            f = fold_exam_text(src)
            out[c] = spelled_level_or_null(f, LEVELS[c], ROOM_WORDS) if c == "fami_cuartoshogar" else level_or_null(f, LEVELS[c])
        else:
            out[c] = src
    return spread(raw).select([out[c].alias(c) for c in TYPED_COLUMNS])


def predictor_columns(typed: DataFrame, med: dict[str, float | None]) -> dict[str, Column]:
    return {f"__x_{p}": F.coalesce(F.col(p).cast("double"), F.lit(med[p])) for p in PREDICTORS}


def numeric_levels(typed: DataFrame, col: str) -> list[int]:
    """Sorted distinct observed values of a numeric ordinal (a handful of rows)."""
    return [r[0] for r in typed.where(F.col(col).isNotNull()).select(col).distinct().orderBy(col).collect()]


def predictor_medians(typed: DataFrame) -> dict[str, float | None]:
    row = typed.agg(*[F.percentile(F.col(p).cast("double"), 0.5).alias(p) for p in PREDICTORS]).collect()[0]
    return {p: row[p] for p in PREDICTORS}


def _filled(typed: DataFrame, med: dict | None, *families) -> DataFrame:
    """``typed`` with the fills of some families of models, each ``(rows with inputs, names of the inputs)`` → fills.

    All models are fitted before any gap is filled, and one projection fills all.
    """
    xcols = predictor_columns(typed, med or predictor_medians(typed))
    base = typed.withColumns(xcols)
    fills: dict[str, Column] = {}
    for family in families:
        fills |= family(base, list(xcols))
    return base.withColumns(fills).drop(*xcols) if fills else typed


def binary_fills(base: DataFrame, feats: list[str], seed: int = 1) -> dict[str, Column]:
    """The yes/no indicators, filled by class-balanced logistic models.

    Each target trains on a seeded stratified sample of at most
    ``BINARY_TRAIN_ROWS`` observed rows, weighted n/(2·n_class); the three
    models are fitted together (one grouped pass per Newton step).
    """
    stats = base.agg(*[F.count(t).alias(f"{t}__o") for t in BINARY], *[F.count_if(F.col(t).isNull()).alias(f"{t}__z") for t in BINARY]).collect()[0]
    targets = [t for t in BINARY if stats[f"{t}__o"] and stats[f"{t}__z"]]
    if not targets:
        return {}
    weights = {}
    entries = F.explode(F.array(*[F.struct(F.lit(t).alias("t"), F.col(t).cast("double").alias("y")) for t in targets]))
    observed = base.select(entries.alias("__e"), *feats).select("__e.t", "__e.y", *feats).where(F.col("y").isNotNull())
    # The sample is bounded, and every step of the fit reads it: one partition to a core is enough.
    cores = base.sparkSession.sparkContext.defaultParallelism
    train = stratified_sample(observed, "y", BINARY_TRAIN_ROWS, seed, within="t").repartition(cores).persist()
    counts = {(r["t"], int(r["y"])): r["n"] for r in train.groupBy("t", "y").agg(F.count(F.lit(1)).alias("n")).collect()}
    single = {}
    for t in targets:
        n0, n1 = counts.get((t, 0), 0), counts.get((t, 1), 0)
        if not n0 or not n1:
            single[t] = 1 if n1 else 0
            continue
        n = n0 + n1
        weights[t] = {0: n / (2.0 * n0), 1: n / (2.0 * n1)}
    fits = logistic_fit_many(train.where(F.col("t").isin(*weights)), list(weights), feats, weights) if weights else {}
    train.unpersist()
    fills: dict[str, Column] = {}
    for t in targets:
        if t in fits:
            b0, w = fits[t]
            pred = F.when(linear_score(b0, w, feats) >= 0, F.lit(1)).otherwise(F.lit(0))
        else:
            pred = F.lit(single[t])
        fills[t] = F.coalesce(F.col(t), pred).cast("int")
    return fills


def impute_binary_indicators(typed: DataFrame, med: dict | None = None, seed: int = 1) -> DataFrame:
    """``typed`` with :func:`binary_fills`."""
    return _filled(typed, med, partial(binary_fills, seed=seed))


def ordinal_levels(typed: DataFrame) -> dict[str, list]:
    specs = {}
    for t in ORDINAL_TARGETS:
        specs[t] = numeric_levels(typed, t) if t in NUMERIC_ORDINALS else LEVELS[t]
    return specs


def ordinal_fills(base: DataFrame, feats: list[str], seed: int = 1) -> dict[str, Column]:
    """Ordinal attributes, filled by ridge regression on level codes, rounded and clipped.

    Each target trains on about ``ORDINAL_TRAIN_ROWS`` of its observed rows
    (chosen by a seeded hash of the targets and the inputs); all targets are fitted in one aggregate pass.
    """
    specs = ordinal_levels(base)
    counts = base.agg(*[F.count(t).alias(t) for t in ORDINAL_TARGETS]).collect()[0]
    codes = {
        t: level_code(F.col(t).cast("string"), [str(x) for x in levels]).cast("double")
        for t, levels in specs.items()
        if counts[t] and levels
    }
    shares = {t: min(1.0, ORDINAL_TRAIN_ROWS / counts[t]) for t in codes}
    include = {t: F.col("__u") < F.lit(share) for t, share in shares.items()}
    drawn = base.withColumn("__u", F.pmod(F.xxhash64(F.lit(seed), *ORDINAL_TARGETS, *feats), F.lit(1 << 30)) / float(1 << 30))
    # Rows that no target trains on are left out before the others are expanded.
    drawn = drawn.where(F.col("__u") < F.lit(max(shares.values(), default=0.0)))
    fits = ridge_fit_many(drawn, codes, feats, include, alpha=1.0) if codes else {}
    fills: dict[str, Column] = {}
    for t, fit in fits.items():
        if fit is None:
            continue
        b0, w = fit
        levels = F.array(*[F.lit(x) for x in specs[t]])
        pcode = F.least(F.greatest(F.bround(linear_score(b0, w, feats), 0), F.lit(0.0)), F.lit(float(len(specs[t]) - 1))).cast("int")
        # The code always has a level, and Spark can tell from this that no gap is left.
        fills[t] = F.coalesce(F.col(t), F.element_at(levels, pcode + 1))
    return fills


def impute_ordinal_attributes(typed: DataFrame, med: dict | None = None, seed: int = 1) -> DataFrame:
    """``typed`` with :func:`ordinal_fills`."""
    return _filled(typed, med, partial(ordinal_fills, seed=seed))


def index_fill(base: DataFrame, feats: list[str]) -> dict[str, Column]:
    """The socioeconomic index, filled by exact ridge regression on every observed row."""
    t = "estu_inse_individual"
    if base.where(F.col(t).isNotNull()).limit(1).count() == 0:
        return {}
    b0, w = ridge_fit(base.select(t, *feats), t, feats, alpha=1.0)
    return {t: F.coalesce(F.col(t), linear_score(b0, w, feats))}


def impute_socioeconomic_index(typed: DataFrame, med: dict | None = None) -> DataFrame:
    """``typed`` with :func:`index_fill`."""
    return _filled(typed, med, index_fill)


def fill_unknown(typed: DataFrame) -> DataFrame:
    """Nominal gaps become ``DESCONOCIDO``; parent education is folded first."""
    folded = [c for c in ("fami_educacionmadre", "fami_educacionpadre") if c in typed.columns]
    out = typed.withColumns({c: fold_exam_text(F.col(c)) for c in folded})
    return out.withColumns({c: F.coalesce(F.col(c), F.lit(UNKNOWN)) for c in NOMINAL_FILL if c in typed.columns})


def grade_fill(base: DataFrame, feats: list[str]) -> dict[str, Column]:
    """Missing grades become the most common one."""
    m = mode_value(base, "estu_grado")
    return {} if m is None else {"estu_grado": F.coalesce(F.col("estu_grado"), F.lit(m))}


def prepare_exam_results(raw: DataFrame, seed: int = 1, typed: DataFrame | None = None) -> DataFrame:
    """Typed exams with every gap filled or the row dropped.

    Filling uses only typed values, so a non-null value is never changed.
    Every model reads the typed frame, so ``typed`` should be stored already;
    without it the frame is made and checkpointed to the shared checkpoint
    folder here.  The result is one pass over the typed frame and need not be
    stored before it is used; a job that reads some columns only fills these.
    ``typed`` may also be the narrower frame of :func:`star_inputs`.
    """
    typed = typed if typed is not None else type_exam_results(raw).checkpoint(eager=True)
    families = partial(binary_fills, seed=seed), partial(ordinal_fills, seed=seed), index_fill, grade_fill
    filled = fill_unknown(_filled(typed, None, *families)).select(*[c for c in (*TYPED_COLUMNS, REST_KNOWN) if c in typed.columns])
    # Columns without gaps are not looked at, or each of them would be filled for this check alone.
    return filled.na.drop(how="any", subset=[f.name for f in filled.schema if f.nullable])


# ---------------------------------------------------------------- curation


def department_lookup(hdi: DataFrame, poverty: DataFrame) -> tuple[DataFrame, DataFrame]:
    h = hdi.select(place_key(F.col("entidad")).alias("k"), F.col("idh").alias("idh_depto"), F.col("poblacion").alias("poblacion_depto"))
    p = poverty.select(place_key(F.col("departamento")).alias("k"), F.col("pobreza_2024").alias("pobreza_monetaria_depto"))
    return h, p


def municipality_lookup(population: DataFrame) -> DataFrame:
    return population.select(
        place_key(F.col("departamento")).alias("kd"),
        place_key(F.col("municipio")).alias("km"),
        F.col("poblacion").alias("poblacion_mcpio"),
    )


def keyed_places(prepared: DataFrame) -> DataFrame:
    return prepared.drop(*CURATED_DROPPED).withColumns({c: place_key(F.col(c)) for c in PLACES if c in prepared.columns})


def enrich_places(keyed: DataFrame, hdi: DataFrame, poverty: DataFrame, population: DataFrame) -> DataFrame:
    """Department and municipality figures joined by place key; repeated keys fail."""
    h, p = department_lookup(hdi, poverty)
    m = municipality_lookup(population)
    out = enrich(keyed, h, "estu_depto_reside", "k", name="department HDI")
    out = enrich(out, p, "estu_depto_reside", "k", name="department poverty")
    out = enrich(out, m, ["estu_depto_reside", "estu_mcpio_reside"], ["kd", "km"], name="municipality population")
    return out


def curate_exam_results(prepared: DataFrame, hdi: DataFrame, poverty: DataFrame, population: DataFrame) -> DataFrame:
    """Prepared exams with place keys and the four department/municipality figures.

    Foreign residents (department ``EXTRANJERO``) get 0 for all four.
    """
    out = enrich_places(keyed_places(prepared), hdi, poverty, population)
    foreign = F.col("estu_depto_reside") == F.lit(FOREIGN)
    figures = {
        "poblacion_depto": "bigint",
        "poblacion_mcpio": "bigint",
        "idh_depto": "double",
        "pobreza_monetaria_depto": "double",
    }
    out = out.withColumns({c: F.when(foreign, F.lit(0).cast(t)).otherwise(F.col(c).cast(t)) for c, t in figures.items()})
    return out.select(*[c for c in CURATED_COLUMNS if c in out.columns])


# ---------------------------------------------------------------- star schema

DIMENSIONS = {
    "dim_departamento": ("id_departamento", ["estu_depto_reside", "poblacion_depto", "idh_depto", "pobreza_monetaria_depto"]),
    "dim_municipio": ("id_municipio", ["estu_mcpio_reside", "poblacion_mcpio"]),
    "dim_contexto_socioeconomico": ("id_contexto", ["estu_inse_individual", "estu_nse_individual", "fami_estratovivienda"]),
    "dim_colegio": (
        "id_colegio",
        ["cole_area_ubicacion", "cole_bilingue", "cole_calendario", "cole_naturaleza", "cole_depto_ubicacion", "estu_nse_establecimiento"],
    ),
    "dim_fecha": ("id_fecha", ["periodo"]),
}
FACT_KEYS = [DIMENSIONS[d][0] for d in DIMENSIONS]
FACT_COLUMNS = FACT_KEYS + SCORES + PERCENTILES
# The curated columns that the star is made from.
STAR_COLUMNS = [a for _, attrs in DIMENSIONS.values() for a in attrs] + SCORES + PERCENTILES


def star_inputs(typed: DataFrame) -> DataFrame:
    """The typed columns that the star and the models behind it read.

    Of the others, those that are never filled decide which rows are dropped:
    ``REST_KNOWN`` is null where one of them is.
    """
    kept = {*STAR_COLUMNS, *PREDICTORS, *BINARY, *ORDINAL_TARGETS}
    rest = [F.col(c).isNotNull() for c in TYPED_COLUMNS if c not in kept and c not in NOMINAL_FILL]
    return typed.select(*[c for c in TYPED_COLUMNS if c in kept], F.when(reduce(and_, rest), True).alias(REST_KNOWN))


def build_star(curated: DataFrame) -> dict[str, DataFrame]:
    """The five dimensions and ``fact_exam`` from curated rows."""
    dims = {name: build_dimension(curated, attrs, idc) for name, (idc, attrs) in DIMENSIONS.items()}
    fact = attach_keys(curated, [(dims[n], DIMENSIONS[n][1], DIMENSIONS[n][0]) for n in DIMENSIONS])
    out = dict(dims)
    out["fact_exam"] = fact.select(*FACT_COLUMNS)
    return out


def star_constraints(star: dict[str, DataFrame]):
    from sabana.operators.warehouse import key_integrity

    dims = [(f"pk_{n}", star[n], DIMENSIONS[n][0]) for n in DIMENSIONS]
    fks = [(f"fk_{DIMENSIONS[n][0]}", DIMENSIONS[n][0], star[n], DIMENSIONS[n][0]) for n in DIMENSIONS]
    return key_integrity(star["fact_exam"], dims, fks)


def check_lookup_keys(hdi: DataFrame, poverty: DataFrame, population: DataFrame) -> None:
    h, p = department_lookup(hdi, poverty)
    require_unique(h, "k", "department HDI")
    require_unique(p, "k", "department poverty")
    require_unique(municipality_lookup(population), ["kd", "km"], "municipality population")
