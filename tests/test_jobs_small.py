"""Jobs on small hand-built tables with odd rows (names and ids are made up for the test)."""

import datetime as dt

import duckdb
import pytest

from sabana.operators.joins import LookupKeyError
from sabana.plans import candidates as C
from sabana.plans import transactions as X
from sabana.plans.transactions_sql import TRANSACTIONS_DAILY_SQL, TRANSACTIONS_FACT_SQL

UTC = dt.timezone.utc
I0 = dt.datetime(2024, 3, 1, 0, 0, tzinfo=UTC)

TX = [
    ("t1", "c1", "p1", "2024-03-01T10:00:00Z", "paid", "USD", "$12,50", I0),
    ("t1", "c1", "p1", "2024/03/01 09:00", "Paid", "USD", "12.50", I0 + dt.timedelta(hours=2)),
    ("t2", "c2", "p2", "2024-03-02 10:00:00", "Cancelled", "EUR", "5", I0),
    ("t3", "c2", "p2", "2024-03-02T12:00:00+02:00", "refunded", "EUR", "1,234.50", I0),
    ("t4", "c9", "p1", "junk", "paid", "USD", "3", I0),
    ("t5", "c1", "p1", "2024-03-03T10:00:00Z", "PAID", "COP", "7", I0),
    ("t6", None, "p1", "2024-03-03T10:00:00Z", "paid", "USD", "7", I0),
    ("t7", "c3", "p1", "2024-03-04T10:00:00Z", "paid", None, "", I0),
    ("t8", "c1", "p2", "2024-03-04T10:00:00Z", "pending", "USD", "1", I0),
]
SHOPPERS = [("c1", "2021-01-01T00:00:00Z", "US"), ("c2", "x", "DE"), ("c3", None, " MX")]
PRODUCTS = [("p1", "toys", "1.0"), ("p2", "books", "2.0")]
REGIONS = [("US", "NA"), ("DE", "EU"), ("MX", "LATAM")]
FX = [("USD", "1.0"), ("EUR", "1.09")]


def tables(spark):
    return (
        spark.createDataFrame(TX, "txn_id string, customer_id string, product_id string, ts string, status string, currency string, amount string, ingest_ts timestamp"),
        spark.createDataFrame(SHOPPERS, "customer_id string, signup_ts string, country string"),
        spark.createDataFrame(PRODUCTS, "product_id string, category string, price_list string"),
        spark.createDataFrame(REGIONS, "country string, region string"),
        spark.createDataFrame(FX, "currency string, rate_to_usd string"),
    )


def duck(spark, sql, frames):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name, df in frames.items():
        pdf = df.toPandas()
        con.register(name, pdf)
    return con.execute(sql).fetchall()


def test_fact_keeps_earliest_copy_and_matches_sql(spark):
    tx, sh, pr, rg, fx = tables(spark)
    fact = X.transactions_fact(tx, sh, pr, rg, fx)
    got = {r.txn_id: r for r in fact.collect()}
    assert set(got) == {"t1", "t3", "t5", "t7"}
    assert got["t1"].ts == dt.datetime(2024, 3, 1, 9, 0) and got["t1"].amount == 12.5
    assert got["t3"].amount is None and got["t3"].ts == dt.datetime(2024, 3, 2, 10, 0)
    assert got["t5"].amount_usd is None and got["t7"].region is None
    frames = dict(zip(["transactions", "shoppers", "products", "country_region", "fx_rates"], tables(spark)))
    want = duck(spark, TRANSACTIONS_FACT_SQL, frames)
    assert sorted(map(str, want)) == sorted(map(str, [tuple(r) for r in fact.collect()]))
    daily = X.transactions_daily(fact)
    dwant = duck(spark, TRANSACTIONS_DAILY_SQL, frames)
    assert sorted(map(str, dwant)) == sorted(map(str, [tuple(r) for r in daily.collect()]))


def test_repeated_lookup_key_is_an_error(spark):
    tx, sh, pr, rg, fx = tables(spark)
    with pytest.raises(LookupKeyError):
        X.transactions_fact(tx, sh, pr, rg, fx.union(fx))


CANDS = [
    (1, "  o'neil-smith ", "DOE", "A@X.example", "2020-01-02", "united states of america", 3, "Junior", " data  eng ", 7, 7),
    (2, "ana", "díaz", "a@x.example", "03/04/2021", "Brasil", 4, "Senior", "Data Eng", 9, 9),
    (3, "bo", "li", None, "N/A", None, 1, "Junior", "qa", None, 9),
    (4, "cy", "wu", None, "2019/05/06", "  colombia ", 2, "Senior", "QA", 8, 6),
]


def test_curate_candidates(spark):
    raw = spark.createDataFrame(CANDS, "id long, first_name string, last_name string, email string, application_date string, country string, years_of_experience int, seniority string, technology string, code_challenge_score int, technical_interview_score int")
    cur = {r.id: r for r in C.curate_candidates(raw).collect()}
    assert set(cur) == {1, 3}
    assert cur[1].first_name == "O'Neil-Smith" and cur[1].email == "a@x.example" and cur[1].country == "USA"
    assert cur[1].technology == "Data Eng" and cur[1].hired == 1 and cur[1].application_date == dt.date(2020, 1, 2)
    assert cur[3].hired == 0 and cur[3].application_date is None
    dups = C.candidate_email_duplicates(raw).collect()
    assert [(r.id, r.copies) for r in dups] == [(1, 2), (2, 2)]
    census = {(r.canonical, r.spelling): r.n for r in C.country_variant_census(raw).collect()}
    assert census == {("USA", "United States Of America"): 1, ("Brazil", "Brasil"): 1, ("Colombia", "Colombia"): 1}
