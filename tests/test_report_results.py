"""Reports with stated results, nulls and ties included; all rows are made up for the tests."""

from datetime import date

import pytest

from sabana.plans import candidates as C
from sabana.plans import exam_reports as R
from sabana.plans import listings as L
from sabana.plans import transactions as X


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def star(spark):
    scores = "punt_global int, percentil_global int, punt_matematicas int, punt_lectura_critica int, punt_c_naturales int, punt_sociales_ciudadanas int, punt_ingles int"
    return {
        "dim_departamento": spark.createDataFrame(
            [(1, "NORTE", 0.8, 10.0, 1000), (2, "SUR", 0.8, 20.0, 0), (3, "ESTE", None, None, None)],
            "id_departamento long, estu_depto_reside string, idh_depto double, pobreza_monetaria_depto double, poblacion_depto long",
        ),
        "dim_municipio": spark.createDataFrame([(1, "A", 2000), (2, "B", 10), (3, "C", None)], "id_municipio long, estu_mcpio_reside string, poblacion_mcpio long"),
        "dim_contexto_socioeconomico": spark.createDataFrame(
            [(1, 1, "Estrato 1"), (2, 4, "Estrato 2"), (3, 4, "Estrato 1")], "id_contexto long, estu_nse_individual int, fami_estratovivienda string"
        ),
        "fact_exam": spark.createDataFrame(
            [
                (1, 1, 1, 300, 90, 50, 60, 70, 80, 10),
                (1, 1, 2, 299, 80, 51, 61, 70, 80, 20),
                (1, 1, 3, 301, 91, 50, 60, 71, 80, 12),
                (2, 2, 2, 350, 99, 53, 60, 70, 81, None),
                (3, 3, 3, None, None, None, None, None, None, None),
            ],
            f"id_departamento long, id_municipio long, id_contexto long, {scores}",
        ),
    }


def test_rates_of_high_performers(star):
    """A score of 300 counts; without inhabitants there is no rate, and no mark."""
    north, south, east = (1000, 3, 2, 2.0, True, True), (0, 1, 1, None, False, False), (None, 0, 0, None, False, False)
    assert rows(R.rate_by_hdi(star)) == [(2, "SUR", 0.8, *south), (3, "ESTE", None, *east), (1, "NORTE", 0.8, *north)]
    assert rows(R.rate_by_poverty(star)) == [(1, "NORTE", 10.0, *north), (2, "SUR", 20.0, *south), (3, "ESTE", None, *east)]
    # B has 100 per 1000 inhabitants, which is taken for an error; the size of C is unknown.
    assert rows(R.rate_by_municipality(star)) == [(1, "A", 3.0, 2000, 3, 2, 1.0)]


def test_mean_scores(star):
    assert rows(R.scores_by_hdi(star)) == [(None,) * 6, (0.8, 0.8, 51.0, 60.25, 70.25, 80.25)]
    assert rows(R.scores_by_poverty(star)) == [(10.0, 10.0, 300.0, 50.33, 60.33, 70.33, 80.0), (20.0, 20.0, 350.0, 53.0, 60.0, 70.0, 81.0), (None,) * 7]
    assert rows(R.score_by_stratum(star)) == [("Estrato 1", 300.5, 3), ("Estrato 2", 324.5, 2)]
    assert rows(R.score_by_level(star)) == [(1, 300.0, 90.0), (4, 316.67, 90.0)]
    assert rows(R.subject_means(star)) == [(60.25, 51.0, 80.25, 70.25, 14.0)]


def test_municipality_extremes(spark):
    data = [("A", 100), ("A", 200), ("B", 150), ("C", 300), (None, 1)]
    got = rows(R.municipality_extremes(spark.createDataFrame(data, "estu_mcpio_presentacion string, punt_global int"), 2))
    assert sorted(got) == [("Bottom 10", "A", 150.0), ("Bottom 10", "B", 150.0), ("Top 10", "B", 150.0), ("Top 10", "C", 300.0)]


def test_listing_snowflake_and_reports(spark):
    day = date(2024, 1, 2)
    data = [
        ("l1", "x", "m1", 2020, 10, 100.0, "c1", "s", "gas", "auto", "DE", day),
        ("l2", "x", "m2", 2020, 21, 200.0, "c1", "s", "gas", "manual", "DE", day),
        ("l3", "y", "m1", 2021, None, 50.0, "c2", "s", "diesel", "manual", None, None),
        ("l4", "y", None, None, 5, None, "c2", None, None, "auto", None, date(2024, 2, 1)),
    ]
    curated = spark.createDataFrame(
        data,
        "listing_id string, brand string, model string, year int, mileage_km long, price_usd double, city string, state string, fuel string, "
        "transmission string, brand_country string, listing_date date",
    ).selectExpr("*", "'private' AS seller_type", "concat(brand, ' ', model) AS listing_key", "1.0D AS price_clean", "'USD' AS currency", "'none' AS match")
    flake = L.build_snowflake(curated)
    assert {name: df.count() for name, df in flake.items()} == {"dim_brand": 2, "dim_model": 4, "dim_location": 3, "dim_date": 2, "fact_listings": 4}
    back = flake["fact_listings"].join(flake["dim_model"], "model_id").join(flake["dim_brand"].withColumnRenamed("brand", "b"), "brand_id")
    assert sorted(rows(back.select("listing_natural_id", "b", "model"))) == [("l1", "x", "m1"), ("l2", "x", "m2"), ("l3", "y", "m1"), ("l4", "y", None)]
    assert rows(L.listings_by_brand(flake)) == [("x", 2), ("y", 2)]
    assert rows(L.listings_by_brand(flake, 1)) == [("x", 2)]
    assert rows(L.price_by_brand(flake)) == [("x", 150.0), ("y", 50.0)]
    assert rows(L.price_by(flake, "fuel")) == [("gas", 150.0, 2), ("diesel", 50.0, 1), (None, None, 1)]
    assert rows(L.price_by(flake, "transmission")) == [("manual", 125.0, 2), ("auto", 100.0, 2)]
    assert rows(L.mileage_by_year(flake)) == [(2020, 16.0), (2021, None)]
    assert rows(L.listings_by_country(flake)) == [(None, 2), ("DE", 2)]


def test_hiring_reports(spark):
    data = [
        ("USA", date(2020, 1, 1), "Junior", "Go", 1), ("Brazil", date(2020, 5, 1), "Junior", "Go", 1), ("USA", date(2021, 1, 1), "Senior", "C", 0),
        ("Peru", date(2021, 2, 1), "Lead", "Ada", 1), ("USA", None, "Lead", "Ada", 1),
    ]
    curated = spark.createDataFrame(data, "country string, application_date date, seniority string, technology string, hired int")
    assert rows(C.hires_by_technology(curated)) == [("Ada", 2), ("Go", 2), ("C", 0)]
    assert rows(C.hires_by_seniority(curated)) == [("Junior", 2), ("Lead", 2)]
    assert rows(C.hires_by_year(curated)) == [(2020, 2), (2021, 1)]
    assert sorted(rows(C.hire_share(curated))) == [(0, 1, 20.0), (1, 4, 80.0)]
    assert rows(C.hires_by_country_year(curated)) == [(2020, 1, 1, 0, 0)]


def test_spellings_of_dates_and_countries(spark):
    dates = ["2020-01-31", "31/01/2020", "2020/01/31", "soon", "31/13/2020", None]
    got = C.application_date_formats(spark.createDataFrame([(d,) for d in dates], "application_date string"))
    assert dict(rows(got)) == {"yyyy-MM-dd": 1, "dd/MM/yyyy": 1, "yyyy/MM/dd": 1, "unrecognised": 2}
    countries = [" usa ", "USA", "brasil", "Columbian", None]
    got = C.country_variant_census(spark.createDataFrame([(c,) for c in countries], "country string"))
    assert sorted(rows(got)) == [("Brazil", "Brasil", 1), ("USA", "Usa", 2)]


def test_transaction_reports(spark):
    data = [
        ("a", "2024-01", "N", "CO", "toys", "USD", 10.0), ("a", "2024-01", "N", "CO", "toys", "USD", 30.0),
        ("b", "2024-01", "S", "CO", "food", "COP", None), ("b", None, None, None, None, None, 5.0),
    ]
    fact = spark.createDataFrame(data, "customer_id string, month string, region string, country string, category string, currency string, amount_usd double")
    assert rows(X.active_customers_by_month(fact)) == [("2024-01", 2)]
    assert rows(X.active_customers_by_region(fact)) == [("N", 1), ("S", 1)]
    assert rows(X.top_regions(fact)) == [("N", 40.0), ("S", 0.0)]
    assert sorted(rows(X.currency_share(fact))) == [("COP", 1, 100 / 3), ("USD", 2, 200 / 3)]
    assert sorted(rows(X.ticket_by_category(fact))) == [("food", 0, None, None, None, None), ("toys", 2, 20.0, pytest.approx(200**0.5), 10.0, 30.0)]
    assert rows(X.rare_country_category(fact)) == [("CO", "food", 1), ("CO", "toys", 2)]


def test_paid_daily_totals(spark):
    day = date(2024, 1, 2)
    data = [
        (day, "N", "CO", "toys", "paid", 10.0), (day, "N", "CO", "toys", "paid", None), (day, "N", "CO", "toys", "refunded", 7.0),
        (day, "S", "CO", "toys", "paid", None), (day, None, "CO", "toys", "paid", 1.0), (None, "N", "CO", "toys", "paid", 1.0),
    ]
    fact = spark.createDataFrame(data, "date date, region string, country string, category string, status string, amount_usd double")
    assert sorted(rows(X.transactions_daily(fact))) == [(day, "N", "CO", "toys", 10.0, 2), (day, "S", "CO", "toys", 0.0, 1)]
