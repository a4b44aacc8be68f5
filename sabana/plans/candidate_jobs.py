"""Candidate jobs: each takes a session and the input folder and returns a DataFrame."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sabana.plans import candidates as C
from sabana.session import job_folder
from sabana.sources.files import load, replace_table, write_json
from sabana.sources.stores import InputFrames, stored_database


class HiringFrames(InputFrames):
    """Shared frames of the candidate jobs for one input folder."""

    TABLES = ("candidates",)

    @cached_property
    def curated(self) -> DataFrame:
        return C.curate_candidates(self.table("candidates")).persist()


def _curated(spark: SparkSession, folder: str) -> DataFrame:
    return HiringFrames.of(spark, folder).curated


def curate_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Curated candidates; the stored table is truncated and reloaded and a report written."""
    raw = load(spark, folder, "candidates")
    cur = _curated(spark, folder)
    db = stored_database(spark, "hiring", folder)
    replace_table(cur, f"{db}.candidates")
    write_json(C.curation_report(raw, cur).coalesce(1), f"{job_folder(spark, 'candidate_curation')}/report")
    return spark.table(f"{db}.candidates")


def candidate_store_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the stored curated table into a second store and compare counts."""
    db = stored_database(spark, "hiring", folder)
    replace_table(_curated(spark, folder), f"{db}.candidates")
    src = spark.table(f"{db}.candidates")
    db2 = stored_database(spark, "hiring_copy", folder)
    replace_table(src, f"{db2}.candidates")
    tgt = spark.table(f"{db2}.candidates")
    a = src.agg(F.count(F.lit(1)).alias("rows_source"))
    b = tgt.agg(F.count(F.lit(1)).alias("rows_target"))
    return a.crossJoin(b).select("rows_source", "rows_target", (F.col("rows_source") == F.col("rows_target")).alias("equal"))


def candidate_email_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return C.candidate_email_duplicates(load(spark, folder, "candidates"))


def application_date_formats(spark: SparkSession, folder: str) -> DataFrame:
    return C.application_date_formats(load(spark, folder, "candidates"))


def country_variant_census(spark: SparkSession, folder: str) -> DataFrame:
    return C.country_variant_census(load(spark, folder, "candidates"))


def hires_by_technology(spark: SparkSession, folder: str) -> DataFrame:
    return C.hires_by_technology(_curated(spark, folder))


def hires_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return C.hires_by_year(_curated(spark, folder))


def hires_by_seniority(spark: SparkSession, folder: str) -> DataFrame:
    return C.hires_by_seniority(_curated(spark, folder))


def hire_share(spark: SparkSession, folder: str) -> DataFrame:
    return C.hire_share(_curated(spark, folder))


def hires_by_country_year(spark: SparkSession, folder: str) -> DataFrame:
    return C.hires_by_country_year(_curated(spark, folder))


def candidate_score_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return C.candidate_score_correlation(_curated(spark, folder))


def candidate_describe(spark: SparkSession, folder: str) -> DataFrame:
    return C.candidate_describe(load(spark, folder, "candidates"))


REPORTS = {
    "hires_by_technology": C.hires_by_technology,
    "hires_by_year": C.hires_by_year,
    "hires_by_seniority": C.hires_by_seniority,
    "hire_share": C.hire_share,
    "hires_by_country_year": C.hires_by_country_year,
}


def candidate_warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Store raw candidates, clean and reload, copy to the second store, write the reports.

    Every table is fully replaced, so a rerun gives the same tables.
    """
    raw = load(spark, folder, "candidates")
    db = stored_database(spark, "hiring", folder)
    replace_table(raw, f"{db}.candidates_raw")
    counts = [("raw", spark.table(f"{db}.candidates_raw").count())]
    cur = C.curate_candidates(spark.table(f"{db}.candidates_raw"))
    replace_table(cur, f"{db}.candidates")
    stored = spark.table(f"{db}.candidates")
    counts.append(("curate_candidates", stored.count()))
    db2 = stored_database(spark, "hiring_copy", folder)
    replace_table(stored, f"{db2}.candidates")
    counts.append(("candidate_store_copy", spark.table(f"{db2}.candidates").count()))
    for name, fn in REPORTS.items():
        replace_table(fn(stored), f"{db}.{name}")
        counts.append((name, spark.table(f"{db}.{name}").count()))
    return spark.createDataFrame(counts, "stage string, rows long")
