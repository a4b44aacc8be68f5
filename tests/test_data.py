"""Jobs on the shared test tables: reference SQL, star and imputation laws, odd rows."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from sabana.plans import candidate_jobs, exam_jobs, listing_jobs, transaction_jobs
from sabana.plans import exams as E
from sabana.plans.candidates_sql import CANDIDATE_EMAIL_DUPLICATES_SQL, LISTING_DUPLICATE_COUNT_SQL
from sabana.plans.exam_audits import EXAM_DOMAIN_PROFILE_SQL, EXAM_NULL_PROFILE_SQL
from sabana.plans.transactions_sql import (
    ACTIVE_CUSTOMERS_BY_MONTH_SQL,
    CURRENCY_SHARE_SQL,
    DAILY_REVENUE_MOVING_AVERAGE_SQL,
    LOOKUP_CARDINALITY_CHECK_SQL,
    RARE_COUNTRY_CATEGORY_SQL,
    TICKET_BY_CATEGORY_SQL,
    TOP_REGIONS_SQL,
    TRANSACTIONS_DAILY_SQL,
    TRANSACTIONS_FACT_SQL,
    TRANSACTIONS_NULL_PROFILE_SQL,
    TRANSACTIONS_SUMMARY_SQL,
    TS_FORMAT_CENSUS_SQL,
    TXN_DUPLICATE_COUNT_SQL,
)

CASES = [
    (transaction_jobs.transactions_fact, TRANSACTIONS_FACT_SQL),
    (transaction_jobs.transactions_daily, TRANSACTIONS_DAILY_SQL),
    (transaction_jobs.top_regions, TOP_REGIONS_SQL),
    (transaction_jobs.currency_share, CURRENCY_SHARE_SQL),
    (transaction_jobs.active_customers_by_month, ACTIVE_CUSTOMERS_BY_MONTH_SQL),
    (transaction_jobs.ticket_by_category, TICKET_BY_CATEGORY_SQL),
    (transaction_jobs.rare_country_category, RARE_COUNTRY_CATEGORY_SQL),
    (transaction_jobs.txn_duplicate_count, TXN_DUPLICATE_COUNT_SQL),
    (transaction_jobs.lookup_cardinality_check, LOOKUP_CARDINALITY_CHECK_SQL),
    (candidate_jobs.candidate_email_duplicates, CANDIDATE_EMAIL_DUPLICATES_SQL),
    (listing_jobs.listing_duplicate_count, LISTING_DUPLICATE_COUNT_SQL),
    (exam_jobs.exam_null_profile, EXAM_NULL_PROFILE_SQL),
    (exam_jobs.exam_domain_profile, EXAM_DOMAIN_PROFILE_SQL),
    (transaction_jobs.transactions_null_profile, TRANSACTIONS_NULL_PROFILE_SQL),
    (transaction_jobs.daily_revenue_moving_average, DAILY_REVENUE_MOVING_AVERAGE_SQL),
    (transaction_jobs.transactions_summary, TRANSACTIONS_SUMMARY_SQL),
    (transaction_jobs.ts_format_census, TS_FORMAT_CENSUS_SQL),
]


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()[:19]
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def rows(rs):
    return sorted((tuple(norm(x) for x in r) for r in rs), key=repr)


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con.execute(sql).fetchall()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    assert rows(job(spark, folder).collect()) == rows(duck(folder, sql))


def test_imputation_keeps_observed_values(spark, folder):
    typed = E.type_exam_results(exam_jobs.ExamWarehouse.of(spark, folder).raw).withColumn("__rid", F.monotonically_increasing_id()).checkpoint()
    filled = E.impute_socioeconomic_index(E.impute_ordinal_attributes(E.impute_binary_indicators(typed)))
    targets = E.BINARY + E.ORDINAL_TARGETS + ["estu_inse_individual"]
    j = typed.alias("t").join(filled.alias("f"), "__rid")
    for c in targets:
        assert j.where(F.col(f"t.{c}").isNotNull() & ~F.col(f"t.{c}").eqNullSafe(F.col(f"f.{c}"))).count() == 0
        observed = typed.where(F.col(c).isNotNull()).limit(1).count()
        if observed:
            assert j.where(F.col(f"f.{c}").isNull()).count() == 0, c
    for c, levels in E.LEVELS.items():
        if c in E.ORDINAL_TARGETS:
            assert filled.where(F.col(c).isNotNull() & ~F.col(c).isin(*levels)).count() == 0


def test_prepared_rows_are_complete(spark, folder):
    prepared = exam_jobs.ExamWarehouse.of(spark, folder).prepared
    assert prepared.columns == E.TYPED_COLUMNS
    assert prepared.na.drop().count() == prepared.count()


def test_reports_run(spark, folder):
    r = exam_jobs.rate_by_hdi(spark, folder).collect()
    assert sum(x.top5 for x in r) <= 5 and sum(x.bottom5 for x in r) <= 5
    total = sum(x.total_estudiantes for x in r)
    assert total == exam_jobs.ExamWarehouse.of(spark, folder).curated.where("punt_global is not null").count()


def test_refresh_resumes_with_same_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    first = {r.stage: r.rows for r in transaction_jobs.transaction_warehouse_refresh(spark, folder, run_id="resume-check").collect()}
    second = {r.stage: r.rows for r in transaction_jobs.transaction_warehouse_refresh(spark, folder, run_id="resume-check").collect()}
    assert first == second and first["transactions_fact"] > 0


def test_curated_csv_round_trip(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    r = exam_jobs.exam_curated_export(spark, folder).collect()[0]
    assert r.rows_written == r.rows_read_back and r.columns == 39
    copy = exam_jobs.exam_store_copy(spark, folder).collect()[0]
    assert copy.equal and copy.rows_source == exam_jobs.ExamWarehouse.of(spark, folder).prepared.count()
