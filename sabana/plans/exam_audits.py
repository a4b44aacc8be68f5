"""Audits and profiles of the exam tables: nulls, domains, attrition,
place-name normalisation, lookup coverage and fill summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sabana.functions.text import place_key
from sabana.operators.profile import counts_per_column, domain_profile, null_profile
from sabana.plans.exams import (
    NOMINAL_FILL,
    PLACES,
    PREDICTORS,
    department_lookup,
    fold_exam_text,
    keyed_places,
    municipality_lookup,
)

DOMAIN_EXCLUDED_PREFIXES = ("punt_", "percentil_")
DOMAIN_EXCLUDED = {"estu_consecutivo", "estu_fechanacimiento", "estu_inse_individual", "cole_nombre_establecimiento"}


def exam_null_profile(raw: DataFrame) -> DataFrame:
    """Null count and percentage of every raw column, highest first."""
    return null_profile(raw, raw.columns, digits=4)


def exam_domain_profile(raw: DataFrame) -> DataFrame:
    """Distinct raw values with counts of each categorical column."""
    cols = [c for c in raw.columns if c not in DOMAIN_EXCLUDED and not c.startswith(DOMAIN_EXCLUDED_PREFIXES)]
    return domain_profile(raw, cols)


def exam_attrition(raw: DataFrame, prepared: DataFrame) -> DataFrame:
    """Rows and columns removed by preparation, with percentages."""
    before = raw.agg(F.count(F.lit(1)).alias("rows_before"))
    after = prepared.agg(F.count(F.lit(1)).alias("rows_after"))
    cb, ca = len(raw.columns), len(prepared.columns)
    j = before.crossJoin(after)
    removed = F.col("rows_before") - F.col("rows_after")
    return j.select(
        "rows_before", "rows_after", removed.alias("rows_removed"),
        F.when(F.col("rows_before") > 0, F.round(removed * 100.0 / F.col("rows_before"), 2)).otherwise(F.lit(0.0)).alias("rows_removed_pct"),
        F.lit(cb).alias("cols_before"), F.lit(ca).alias("cols_after"), F.lit(cb - ca).alias("cols_removed"),
        F.lit(round(100.0 * (cb - ca) / cb, 2) if cb else 0.0).alias("cols_removed_pct"),
    )


def place_mapping_audit(raw: DataFrame) -> DataFrame:
    """Per place column: values changed by the key, distinct names before and after."""
    keyed = counts_per_column(raw, PLACES).withColumn("key", place_key(F.col("value")))
    audit = keyed.groupBy("column").agg(
        F.coalesce(F.sum(F.when(F.col("key") != F.col("value"), F.col("n"))), F.lit(0)).alias("changed"),
        F.count("value").alias("distinct_before"),
        F.count_distinct("key").alias("distinct_after"),
    )
    return audit.withColumn("merged", F.col("distinct_before") - F.col("distinct_after"))


def lookup_match_audit(prepared: DataFrame, hdi: DataFrame, poverty: DataFrame, population: DataFrame) -> DataFrame:
    """Matched and unmatched rows per lookup, with the unmatched names."""
    keyed = keyed_places(prepared).select("estu_depto_reside", "estu_mcpio_reside")
    h, p = department_lookup(hdi, poverty)
    m = municipality_lookup(population)
    hk = F.broadcast(h.select(F.col("k").alias("__h")).distinct())
    pk = F.broadcast(p.select(F.col("k").alias("__p")).distinct())
    mk = F.broadcast(m.select(F.col("kd").alias("__md"), F.col("km").alias("__mm")).distinct())
    j = (
        keyed.join(hk, keyed["estu_depto_reside"] == hk["__h"], "left")
        .join(pk, keyed["estu_depto_reside"] == pk["__p"], "left")
        .join(mk, (keyed["estu_depto_reside"] == mk["__md"]) & (keyed["estu_mcpio_reside"] == mk["__mm"]), "left")
    )
    long = j.select(
        F.explode(
            F.array(
                F.struct(F.lit("hdi").alias("lookup"), F.col("estu_depto_reside").alias("name"), F.col("__h").isNotNull().alias("ok")),
                F.struct(F.lit("poverty").alias("lookup"), F.col("estu_depto_reside").alias("name"), F.col("__p").isNotNull().alias("ok")),
                F.struct(
                    F.lit("municipality").alias("lookup"),
                    F.concat_ws("|", F.col("estu_depto_reside"), F.col("estu_mcpio_reside")).alias("name"),
                    F.col("__md").isNotNull().alias("ok"),
                ),
            )
        ).alias("e")
    ).select("e.*")
    per_name = long.groupBy("lookup", "name", "ok").agg(F.count(F.lit(1)).alias("n")).persist()
    totals = per_name.groupBy("lookup").agg(
        F.coalesce(F.sum(F.when(F.col("ok"), F.col("n"))), F.lit(0)).cast("long").alias("matched"),
        F.coalesce(F.sum(F.when(~F.col("ok"), F.col("n"))), F.lit(0)).cast("long").alias("unmatched"),
    )
    totals = totals.select(
        "lookup", F.lit(None).cast("string").alias("name"), "matched", "unmatched",
        F.round(F.col("matched") * 100.0 / (F.col("matched") + F.col("unmatched")), 2).alias("pct_matched"),
    )
    names = per_name.where(~F.col("ok")).select(
        "lookup", "name", F.lit(0).cast("long").alias("matched"), F.col("n").cast("long").alias("unmatched"),
        F.lit(None).cast("double").alias("pct_matched"),
    )
    return totals.unionByName(names)


def fill_grade_mode(typed: DataFrame) -> DataFrame:
    """Rows per school grade after filling gaps with the most frequent grade."""
    m = typed.agg(F.mode("estu_grado", True).alias("m"))
    filled = typed.select("estu_grado").crossJoin(F.broadcast(m)).select(F.coalesce(F.col("estu_grado"), F.col("m")).alias("estu_grado"))
    return filled.groupBy("estu_grado").agg(F.count(F.lit(1)).alias("n"))


def fill_predictor_medians(typed: DataFrame) -> DataFrame:
    """Median and null count of each model predictor."""
    row = typed.agg(
        *[F.percentile(F.col(c).cast("double"), 0.5).alias(f"{c}__m") for c in PREDICTORS],
        *[F.count_if(F.col(c).isNull()).alias(f"{c}__n") for c in PREDICTORS],
    )
    items = [F.struct(F.lit(c).alias("column"), F.col(f"{c}__m").alias("median"), F.col(f"{c}__n").alias("nulls")) for c in PREDICTORS]
    return row.select(F.explode(F.array(*items)).alias("r")).select("r.*")


def fill_unknown_nominals(typed: DataFrame, unknown: str = "DESCONOCIDO") -> DataFrame:
    """Per nominal column: gaps filled with the unknown marker and distinct values after."""
    value = F.when(F.col("column").startswith("fami_educacion"), fold_exam_text(F.col("value"))).otherwise(F.col("value"))
    return counts_per_column(typed, NOMINAL_FILL).withColumn("after", value).groupBy("column").agg(
        F.coalesce(F.sum(F.when(F.col("after").isNull(), F.col("n"))), F.lit(0)).alias("filled"),
        F.count_distinct(F.coalesce("after", F.lit(unknown))).alias("distinct_after"),
    )


# Reference SQL (DuckDB dialect): null count and percentage of every raw column.
EXAM_NULL_PROFILE_SQL = """
SELECT "column", COUNT(*) FILTER (WHERE value IS NULL) AS nulls,
       ROUND(100.0 * COUNT(*) FILTER (WHERE value IS NULL) / COUNT(*), 4) AS percent
FROM exam_results UNPIVOT INCLUDE NULLS (value FOR "column" IN (COLUMNS(*)))
GROUP BY "column"
"""

# Reference SQL (DuckDB dialect): raw values and their counts of each categorical column.
EXAM_DOMAIN_PROFILE_SQL = """
SELECT "column", value, COUNT(*) AS n
FROM exam_results UNPIVOT INCLUDE NULLS (value FOR "column" IN (COLUMNS(lambda c: NOT (
  regexp_matches(c, '^(punt_|percentil_)')
  OR c IN ('estu_consecutivo', 'estu_fechanacimiento', 'estu_inse_individual', 'cole_nombre_establecimiento')))))
GROUP BY ALL
"""
