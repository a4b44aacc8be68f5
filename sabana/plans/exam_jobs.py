"""Exam warehouse jobs: each entry point takes a session and the folder
holding the input Parquet tables and returns its result as a DataFrame.

:class:`ExamWarehouse` holds the shared intermediate frames of one input
folder (typed, prepared, curated, star), so that several reports in one
session compute them once.  The typed, prepared and curated frames are Parquet
files in the shared folder: that cuts the long model-filling lineage, survives
the loss of executors, takes none of their memory, and each report reads only
the columns that it needs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sabana.operators.quality import Rule, gate, validate, write_checked
from sabana.operators.warehouse import require_integrity
from sabana.plans import exam_audits as A
from sabana.plans import exam_periods as Q
from sabana.plans import exam_reports as R
from sabana.plans import exams as E
from sabana.plans import pages as P
from sabana.session import job_folder
from sabana.sources.files import Stages, load, point_table, read_csv, replace_table, write_csv, write_json
from sabana.sources.stores import InputFrames, run_key, stored_database, stored_table

EXAM_RULES = [
    Rule("not_null_punt_global", "not_null", "punt_global", critical=True),
    Rule("range_punt_global_0_500", "between", "punt_global", low=0, high=500, critical=True),
    Rule("not_null_depto_reside", "not_null", "estu_depto_reside", critical=True),
    Rule("type_periodo_int", "of_type", "periodo", type_name="int"),
    Rule("type_pais_str", "of_type", "estu_pais_reside", type_name="string"),
    Rule("range_pobreza_0_100", "between", "pobreza_monetaria_depto", low=0, high=100),
    Rule("range_idh_0_1", "between", "idh_depto", low=0, high=1),
    Rule("rule_global_ge_math", "pair_ge", "punt_global", other="punt_matematicas"),
]

class ExamWarehouse(InputFrames):
    """Shared frames of the exam warehouse for one input folder."""

    TABLES = ("exam_results", "web_pages")

    @cached_property
    def paths(self) -> dict[str, str]:
        """Where the stored frames are, by name."""
        return {}

    def _stored(self, name: str, frame: DataFrame) -> DataFrame:
        path = f"{job_folder(self.spark, 'exam_frames')}/{name}"
        frame.write.parquet(path)
        self.paths[name] = path
        return self.spark.read.parquet(path)

    @cached_property
    def raw(self) -> DataFrame:
        return self.table("exam_results")

    @cached_property
    def pages(self) -> DataFrame:
        return self.table("web_pages")

    @cached_property
    def hdi(self) -> DataFrame:
        return P.extract_department_hdi(self.pages).persist()

    @cached_property
    def chart_link(self) -> DataFrame:
        return P.extract_poverty_chart_link(self.pages).persist()

    @cached_property
    def poverty(self) -> DataFrame:
        return P.extract_department_poverty(self.pages, self.chart_link).persist()

    @cached_property
    def population(self) -> DataFrame:
        return P.extract_municipality_population(self.pages).persist()

    @cached_property
    def typed(self) -> DataFrame:
        return self._stored("typed", E.type_exam_results(self.raw))

    @cached_property
    def _filled(self) -> DataFrame:
        """The prepared rows, made from the typed ones whenever they are read."""
        return E.prepare_exam_results(self.raw, typed=self.typed)

    @cached_property
    def prepared(self) -> DataFrame:
        return self._stored("prepared", self._filled)

    @cached_property
    def gap_rows(self) -> DataFrame:
        """The prepared rows for the score gaps; unless all columns are stored already, only theirs are filled and stored."""
        if "prepared" in vars(self):
            return self.prepared
        return self._stored("gap_rows", self._filled.select(*R.GAP_FACTORS, *R.GAP_SCORES))

    @cached_property
    def _enriched(self) -> DataFrame:
        """The curated rows, made from the prepared ones whenever they are read."""
        # Making the prepared rows once more takes less time than storing them only for this.
        prepared = vars(self).get("prepared", self._filled)
        return E.curate_exam_results(prepared, self.hdi, self.poverty, self.population)

    @cached_property
    def curated(self) -> DataFrame:
        return self._stored("curated", self._enriched)

    @property
    def curated_once(self) -> DataFrame:
        """The curated rows for a job that reads them once: stored ones if there are any, else not stored for it."""
        return vars(self).get("curated", self._enriched)

    @cached_property
    def star_rows(self) -> DataFrame:
        """The curated rows for the star; unless all columns are stored already, only theirs are typed, made and stored."""
        if "curated" in vars(self):
            return self.curated
        if "typed" in vars(self):
            enriched = self._enriched
        else:
            typed = self._stored("star_inputs", E.star_inputs(E.type_exam_results(self.raw)))
            prepared = E.prepare_exam_results(self.raw, typed=typed)
            enriched = E.curate_exam_results(prepared, self.hdi, self.poverty, self.population)
        return self._stored("star_rows", enriched.select(*E.STAR_COLUMNS))

    @cached_property
    def star(self) -> dict[str, DataFrame]:
        star = E.build_star(self.star_rows)
        star["fact_exam"] = self._stored("fact_exam", star["fact_exam"])
        return star


def _wh(spark: SparkSession, folder: str) -> ExamWarehouse:
    return ExamWarehouse.of(spark, folder)


# ---------------------------------------------------------------- extraction


def extract_department_hdi(spark: SparkSession, folder: str) -> DataFrame:
    return stored_table(_wh(spark, folder).hdi, "exam", folder, "staging_hdi")


def extract_poverty_chart_link(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).chart_link


def extract_department_poverty(spark: SparkSession, folder: str) -> DataFrame:
    return stored_table(_wh(spark, folder).poverty, "exam", folder, "staging_poverty")


def extract_municipality_population(spark: SparkSession, folder: str) -> DataFrame:
    return stored_table(_wh(spark, folder).population, "exam", folder, "staging_population")


# ---------------------------------------------------------------- preparation


def type_exam_results(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).typed


def prepare_exam_results(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared table, stored; a report tells how many rows and columns were removed."""
    w = _wh(spark, folder)
    prepared = stored_table(w.prepared, "exam", folder, "prepared")
    removed = [(w.raw.count() - prepared.count(), len(set(w.raw.columns) - set(prepared.columns)))]
    report = spark.createDataFrame(removed, "rows_removed long, columns_removed int")
    write_json(report.coalesce(1), f"{job_folder(spark, 'prepared_exams')}/report")
    return prepared


def impute_binary_indicators(spark: SparkSession, folder: str) -> DataFrame:
    typed = _wh(spark, folder).typed
    return E.impute_binary_indicators(typed).select(*E.BINARY)


def impute_ordinal_attributes(spark: SparkSession, folder: str) -> DataFrame:
    typed = _wh(spark, folder).typed
    return E.impute_ordinal_attributes(typed).select(*E.ORDINAL_TARGETS)


def impute_socioeconomic_index(spark: SparkSession, folder: str) -> DataFrame:
    typed = _wh(spark, folder).typed
    return E.impute_socioeconomic_index(typed).select("estu_inse_individual")


def stratified_training_sample(
    spark: SparkSession, folder: str, label: str = "cole_bilingue", max_n: int = 80_000, seed: int = 1
) -> DataFrame:
    """Class counts of a seeded stratified sample; the sample rows are written."""
    from sabana.operators.impute import stratified_sample

    typed = _wh(spark, folder).typed
    sample = stratified_sample(typed, label, max_n, seed)
    path = f"{job_folder(spark, 'training_sample')}/rows"
    sample.write.parquet(path)
    stored = spark.read.parquet(path)
    return stored.groupBy(F.col(label).cast("int").alias("label")).agg(F.count(F.lit(1)).alias("n_rows"))


def fill_grade_mode(spark: SparkSession, folder: str) -> DataFrame:
    return A.fill_grade_mode(_wh(spark, folder).typed)


def fill_predictor_medians(spark: SparkSession, folder: str) -> DataFrame:
    return A.fill_predictor_medians(_wh(spark, folder).typed)


def fill_unknown_nominals(spark: SparkSession, folder: str) -> DataFrame:
    return A.fill_unknown_nominals(_wh(spark, folder).typed)


def exam_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return A.exam_null_profile(_wh(spark, folder).raw)


def exam_domain_profile(spark: SparkSession, folder: str) -> DataFrame:
    return A.exam_domain_profile(_wh(spark, folder).raw)


def exam_attrition(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return A.exam_attrition(w.raw, w.prepared)


def place_mapping_audit(spark: SparkSession, folder: str) -> DataFrame:
    return A.place_mapping_audit(_wh(spark, folder).raw)


def lookup_match_audit(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return A.lookup_match_audit(w.prepared, w.hdi, w.poverty, w.population)


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_score_quantiles(_wh(spark, folder).raw)


# ---------------------------------------------------------------- curation and validation


def curate_exam_results(spark: SparkSession, folder: str) -> DataFrame:
    """Curated exams, written to the shared folder and validated in the same pass; critical rules gate."""
    w = _wh(spark, folder)
    E.check_lookup_keys(w.hdi, w.poverty, w.population)
    out = job_folder(spark, "curated_exams")
    report, n = write_checked(w.curated, EXAM_RULES, f"{out}/curated")
    rows = report.collect()
    _write_quality_report(spark, n, len(w.curated.columns), rows, f"{out}/quality_report")
    gate(rows, EXAM_RULES)
    return spark.read.parquet(f"{out}/curated")


def _write_quality_report(spark: SparkSession, n: int, columns: int, rows, path: str) -> None:
    doc = spark.createDataFrame(
        [(n, columns, [r.asDict() for r in rows])],
        "rows long, columns int, results array<struct<rule:string,critical:boolean,success:boolean,unexpected_count:long,unexpected_percent:double>>",
    )
    write_json(doc.coalesce(1), path)


def validate_curated_exams(spark: SparkSession, folder: str) -> DataFrame:
    """The eight-rule suite on the curated table; report written, then critical rules gate."""
    w = _wh(spark, folder)
    report = validate(w.curated, EXAM_RULES)
    rows = report.collect()
    _write_quality_report(spark, w.curated.count(), len(w.curated.columns), rows, f"{job_folder(spark, 'exam_quality')}/report")
    gate(rows, EXAM_RULES)
    return spark.createDataFrame(rows, report.schema)


def exam_curated_export(spark: SparkSession, folder: str) -> DataFrame:
    """Curated table to CSV with header and the quality report to JSON, read back and counted.

    The rows are made, checked, counted and written in one pass.
    """
    cur = _wh(spark, folder).curated_once
    out = job_folder(spark, "curated_export")
    report, written = write_checked(cur, EXAM_RULES, f"{out}/curated_csv", write=write_csv)
    _write_quality_report(spark, written, len(cur.columns), report.collect(), f"{out}/quality_report")
    back = read_csv(spark, f"{out}/curated_csv", cur.schema)
    return back.agg(F.count(F.lit(1)).alias("rows_read_back")).select(
        F.lit(written).cast("long").alias("rows_written"), "rows_read_back", F.lit(len(cur.columns)).alias("columns")
    )


def exam_store_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared table via CSV into a stored table; counts of both sides compared.

    Stops with an error if the copy has other contents.
    """
    w = _wh(spark, folder)
    out = job_folder(spark, "prepared_copy")
    write_csv(w.prepared, f"{out}/prepared_csv")
    src = read_csv(spark, f"{out}/prepared_csv", T.StructType(w.prepared.schema.fields))
    db = stored_database(spark, "exam", folder)
    replace_table(src, f"{db}.prepared_exams")
    tgt = spark.table(f"{db}.prepared_exams")
    # Equal sums of row hashes besides equal counts: the same rows, in any order.
    content = F.sum(F.xxhash64(*src.columns).cast("decimal(38,0)"))
    a = w.prepared.agg(F.count(F.lit(1)).alias("rows_source"), content.alias("a"))
    b = tgt.agg(F.count(F.lit(1)).alias("rows_target"), content.alias("b"))
    counts = a.crossJoin(b).first()
    if counts["rows_source"] == counts["rows_target"] and counts["a"] != counts["b"]:
        raise RuntimeError("the copy of the prepared exams has as many rows as the original, but other ones")
    row = (counts["rows_source"], counts["rows_target"], counts["rows_source"] == counts["rows_target"])
    return spark.createDataFrame([row], "rows_source long, rows_target long, equal boolean")


# ---------------------------------------------------------------- star


def load_exam_star(spark: SparkSession, folder: str) -> DataFrame:
    """Dimensions then fact, checked for key integrity, fully refreshing the stored star."""
    w = _wh(spark, folder)
    star = w.star
    require_integrity(E.star_constraints(star))
    db = stored_database(spark, "exam", folder)
    for name in E.DIMENSIONS:
        replace_table(star[name], f"{db}.{name}")
    # The facts that were checked are files already, which the table can show.
    point_table(spark, f"{db}.fact_exam", w.paths["fact_exam"])
    return spark.table(f"{db}.fact_exam")


def exam_star_integrity(spark: SparkSession, folder: str) -> DataFrame:
    return E.star_constraints(_wh(spark, folder).star)


def append_exam_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Load a new stored star period by period; returns its municipalities."""
    curated = _wh(spark, folder).star_rows
    db = stored_database(spark, "exam_periods", folder)
    Q.create_period_star(curated, db)
    for (period,) in curated.select("periodo").distinct().orderBy("periodo").collect():
        Q.append_period(curated, period, db)
    return Q.municipalities_by_first_period(spark, db)


def rate_by_hdi(spark: SparkSession, folder: str) -> DataFrame:
    return R.rate_by_hdi(_wh(spark, folder).star)


def rate_by_poverty(spark: SparkSession, folder: str) -> DataFrame:
    return R.rate_by_poverty(_wh(spark, folder).star)


def rate_by_municipality(spark: SparkSession, folder: str) -> DataFrame:
    return R.rate_by_municipality(_wh(spark, folder).star)


def scores_by_hdi(spark: SparkSession, folder: str) -> DataFrame:
    return R.scores_by_hdi(_wh(spark, folder).star)


def scores_by_poverty(spark: SparkSession, folder: str) -> DataFrame:
    return R.scores_by_poverty(_wh(spark, folder).star)


def score_by_stratum(spark: SparkSession, folder: str) -> DataFrame:
    return R.score_by_stratum(_wh(spark, folder).star)


def score_by_level(spark: SparkSession, folder: str) -> DataFrame:
    return R.score_by_level(_wh(spark, folder).star)


def subject_means(spark: SparkSession, folder: str) -> DataFrame:
    return R.subject_means(_wh(spark, folder).star)


def exam_results_by_period_growth(spark: SparkSession, folder: str) -> DataFrame:
    return R.department_progress(_wh(spark, folder).star)


def school_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return R.school_ranking(_wh(spark, folder).raw)


def score_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return R.score_drivers(_wh(spark, folder).typed)


def municipality_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return R.municipality_extremes(_wh(spark, folder).prepared)


def score_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return R.score_gaps(_wh(spark, folder).gap_rows)


def exam_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return R.exam_box_stats(_wh(spark, folder).prepared)


def exam_score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return R.exam_score_histogram(_wh(spark, folder).prepared)


def exam_score_density(spark: SparkSession, folder: str) -> DataFrame:
    return R.exam_score_density(_wh(spark, folder).prepared)


# ---------------------------------------------------------------- whole warehouse


REPORTS = {
    "rate_by_hdi": R.rate_by_hdi,
    "rate_by_poverty": R.rate_by_poverty,
    "rate_by_municipality": R.rate_by_municipality,
    "scores_by_hdi": R.scores_by_hdi,
    "scores_by_poverty": R.scores_by_poverty,
    "score_by_stratum": R.score_by_stratum,
    "score_by_level": R.score_by_level,
    "subject_means": R.subject_means,
}


def exam_warehouse_refresh(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Extract, prepare, curate, validate, load the star and write the reports.

    Each stage is committed under the run folder; a restarted run with the same
    ``run_id`` (by default derived from the input folder) skips committed
    stages and ends with the same tables.
    """
    st = Stages(spark, job_folder(spark, "exam_warehouse", run_id or run_key(spark, folder, ["web_pages", "exam_results"])))
    pages = load(spark, folder, "web_pages")
    raw = load(spark, folder, "exam_results")
    counts: list[tuple[str, int]] = []

    def stage(name, build, fmt="parquet"):
        df = st.run(name, build, fmt)
        counts.append((name, st.rows(name)))
        return df

    hdi = stage("staging_hdi", lambda: P.extract_department_hdi(pages))
    chart = P.extract_poverty_chart_link(pages)
    poverty = stage("staging_poverty", lambda: P.extract_department_poverty(pages, chart))
    population = stage("staging_population", lambda: P.extract_municipality_population(pages))
    typed = st.run("typed", lambda: E.type_exam_results(raw))
    prepared = stage("prepared", lambda: E.prepare_exam_results(raw, typed=typed))
    E.check_lookup_keys(hdi, poverty, population)
    curated = stage("curated", lambda: E.curate_exam_results(prepared, hdi, poverty, population))
    report = stage("quality_report", lambda: validate(curated, EXAM_RULES).coalesce(1), "json")
    gate(report.collect(), EXAM_RULES)
    star_cache: dict = {}

    def star_part(name):
        if "star" not in star_cache:
            star_cache["star"] = E.build_star(curated)
        return star_cache["star"][name]

    star = {}
    for name in list(E.DIMENSIONS) + ["fact_exam"]:
        star[name] = stage(name, lambda n=name: star_part(n))
    require_integrity(E.star_constraints(star))
    db = stored_database(spark, "exam", folder)
    for name in star:
        st.show_as(name, f"{db}.{name}")
    for name, fn in REPORTS.items():
        st.run(f"report_{name}", lambda f=fn: f(star))
    return spark.createDataFrame(counts, "stage string, rows long")
