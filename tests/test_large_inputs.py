"""What keeps the work on large inputs in proportion to their size."""

import os

import pytest
from pyspark.sql import functions as F

from sabana.functions.categorical import spelled_level_or_null, stratum, to_binary
from sabana.functions.numbers import to_int_half_even
from sabana.functions.text import place_key
from sabana.operators.impute import stratified_sample
from sabana.plans import exam_jobs, exams
from sabana.plans import imputation_quality as quality
from sabana.sources import files


def test_csv_files_are_cut_by_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "CSV_FILE_ROWS", 10)
    numbers = spark.range(35).coalesce(1)
    files.write_csv(numbers, f"{tmp_path}/numbers")
    assert len([f for f in os.listdir(f"{tmp_path}/numbers") if f.endswith(".csv")]) == 4
    assert files.read_csv(spark, f"{tmp_path}/numbers", numbers.schema).count() == 35


def test_quick_ways_give_the_same_values(spark):
    texts = ["57", "57.0", "2.5", "3.5", " 7 ", "\t7", "-0", "007", "1e2", "9999999999", "x", "", None, "ESTRATO 06", "estrato 7", "Sin Estrato", "sí", "N"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i")
    got = df.select(to_int_half_even(F.col("t")), stratum(F.col("t")), to_binary(F.col("t"))).collect()
    assert [r[0] for r in got] == [57, 57, 2, 4, 7, None, 0, 7, 100, None, None, None, None, None, None, None, None, None]
    assert [r[1] for r in got][13:16] == [6, None, 0] and [r[2] for r in got][16:] == [1, 0]
    names = spark.createDataFrame([("villa  real, D.C. ",), ("Ñandú\t x",), (None,)], "t string")
    assert [r[0] for r in names.select(place_key(F.col("t"))).collect()] == ["VILLA REAL DC", "NANDU X", None]


def test_numbers_written_as_words_are_levels(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(["SEIS O MAS", "6 O MAS", "DOS", "2", "DIEZ", "DOSCIENTOS", None])], "i int, t string")
    got = df.orderBy("i").select(spelled_level_or_null(F.col("t"), ["2", "6 O MAS"], {"DOS": "2", "SEIS": "6"})).collect()
    assert [r[0] for r in got] == ["6 O MAS", "6 O MAS", "2", "2", None, None, None]


def test_sample_is_chosen_in_one_pass(spark):
    rows = spark.range(4000).select("id", (F.col("id") % 4 == 0).cast("int").alias("label"))
    sample = stratified_sample(rows, "label", 400, seed=3)
    assert sample._jdf.queryExecution().optimizedPlan().toString().count("Range (0, 4000") == 1
    assert {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()} == {0: 300, 1: 100}


@pytest.fixture()
def exams_folder(spark, tmp_path):
    """Exam rows made up for the test, with gaps in every filled column."""
    raw = {c: F.lit("x") for c in exams.TYPED_COLUMNS}
    raw |= {c: (F.col("id") % 90 + 1 + i).cast("string") for i, c in enumerate(exams.SCORES + exams.PERCENTILES)}
    raw |= {c: F.lit("2") for c in exams.INTEGER_TEXT if c not in raw or c.startswith(("desemp", "estu"))}
    raw |= {c: F.element_at(F.array(*[F.lit(x) for x in levels]), (F.col("id") % len(levels) + 1).cast("int")) for c, levels in exams.LEVELS.items()}
    raw |= {c: F.when(F.col("id") % 3 == 0, "Si").otherwise("No") for c in exams.BINARY}
    raw |= {"periodo": F.lit("20241"), "fami_estratovivienda": F.lit("Estrato 2"), "estu_inse_individual": (F.col("id") % 50).cast("string")}
    gaps = [*exams.BINARY, *exams.ORDINAL_TARGETS, "estu_inse_individual", "estu_grado", *exams.NOMINAL_FILL]
    raw |= {c: F.when((F.col("id") + i) % 11 != 0, raw[c]) for i, c in enumerate(gaps)}
    spark.range(300).select(*[c.alias(n) for n, c in raw.items()]).write.parquet(f"{tmp_path}/exam_results.parquet")
    return str(tmp_path)


def test_exams_are_prepared_in_one_pass_over_the_typed_rows(spark, exams_folder):
    typed = exams.type_exam_results(spark.read.parquet(f"{exams_folder}/exam_results.parquet"))
    typed.write.parquet(f"{exams_folder}/typed")
    stored = spark.read.parquet(f"{exams_folder}/typed")
    prepared = exams.prepare_exam_results(None, typed=stored)
    assert prepared.inputFiles() and set(prepared.inputFiles()) == set(stored.inputFiles())
    assert prepared.count() == 300 and prepared.na.drop().count() == 300


def test_held_out_rows_are_kept_in_files_and_not_in_memory(spark, exams_folder, monkeypatch):
    monkeypatch.setattr(quality, "job_folder", lambda spark, job: f"{exams_folder}/{job}")
    typed = exams.type_exam_results(spark.read.parquet(f"{exams_folder}/exam_results.parquet")).checkpoint()
    assert quality.imputation_quality(typed).count() == 15
    assert spark.read.parquet(f"{exams_folder}/imputation_quality/rows").count() == 300


@pytest.fixture()
def warehouse(spark, exams_folder):
    """The shared frames of those exams, with one department and one municipality made up for the test."""
    page = spark.createDataFrame([("https://places.example", "<p>none</p>")], "url string, html string")
    page.write.parquet(f"{exams_folder}/web_pages.parquet")
    frames = exam_jobs.ExamWarehouse.of(spark, exams_folder)
    frames.hdi = spark.createDataFrame([("X", 0.8, 1000)], "entidad string, idh double, poblacion long")
    frames.poverty = spark.createDataFrame([("X", 20.0)], "departamento string, pobreza_2024 double")
    frames.population = spark.createDataFrame([("X", "X", 500)], "departamento string, municipio string, poblacion long")
    return frames


def test_only_the_columns_that_a_job_reads_are_filled(spark, exams_folder):
    typed = exams.type_exam_results(spark.read.parquet(f"{exams_folder}/exam_results.parquet"))
    typed.write.parquet(f"{exams_folder}/typed")
    prepared = exams.prepare_exam_results(None, typed=spark.read.parquet(f"{exams_folder}/typed"))
    plan = prepared.select("punt_global", "cole_bilingue")._jdf.queryExecution().optimizedPlan().toString().rsplit("Relation", 1)[0]
    assert "cole_bilingue" in plan and "fami_numlibros" not in plan and "fami_educacionmadre" not in plan


def test_exported_exams_are_not_stored_once_more(spark, exams_folder, warehouse):
    assert tuple(exam_jobs.exam_curated_export(spark, exams_folder).first()) == (300, 300, 39)
    assert "curated" not in vars(warehouse)


def test_periods_are_loaded_from_the_columns_of_the_star(spark, exams_folder, warehouse):
    assert [tuple(r) for r in exam_jobs.append_exam_periods(spark, exams_folder).collect()] == [(1, "X", 500, 20241, 300)]
    assert "curated" not in vars(warehouse) and set(warehouse.star_rows.columns) == set(exams.STAR_COLUMNS)


def test_score_gaps_store_only_their_columns(spark, exams_folder, warehouse):
    gaps = exam_jobs.score_gaps(spark, exams_folder)
    assert gaps.where("factor = 'periodo' and score = 'punt_global'").first().n == 300
    assert "prepared" not in vars(warehouse) and len(warehouse.gap_rows.columns) == 11


def test_checked_facts_are_not_written_again(spark, exams_folder, warehouse):
    facts = exam_jobs.load_exam_star(spark, exams_folder)
    assert facts.count() == 300 and set(facts.inputFiles()) == set(warehouse.star["fact_exam"].inputFiles())


def test_only_the_columns_of_the_star_are_typed_and_stored_for_it(spark, exams_folder, warehouse):
    assert exam_jobs.load_exam_star(spark, exams_folder).count() == 300
    stored = spark.read.parquet(warehouse.paths["star_inputs"]).columns
    assert "typed" not in vars(warehouse) and "fami_numlibros" in stored and not {"estu_genero", "cole_jornada"} & set(stored)


def test_gaps_in_columns_outside_the_star_drop_the_same_rows(spark, exams_folder, warehouse):
    typed = exams.type_exam_results(spark.read.parquet(f"{exams_folder}/exam_results.parquet"))
    gaps = {c: F.when(F.col("punt_global") % n != 0, F.col(c)) for c, n in {"estu_genero": 7, "desemp_ingles": 5}.items()}
    typed = typed.withColumns(gaps).checkpoint()
    rows = []
    for frame in (typed, exams.star_inputs(typed)):
        prepared = exams.prepare_exam_results(None, typed=frame)
        curated = exams.curate_exam_results(prepared, warehouse.hdi, warehouse.poverty, warehouse.population)
        star = curated.select(*exams.STAR_COLUMNS).withColumn("estu_inse_individual", F.round("estu_inse_individual", 6))
        rows.append(sorted(map(str, star.collect())))
    assert rows[0] == rows[1] and 0 < len(rows[0]) < 300
