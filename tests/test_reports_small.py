"""Reports and the load by period on small tables with stated results (all names are made up for the test)."""

from pyspark.sql import functions as F

from sabana.plans import exam_periods as Q
from sabana.plans import exam_reports as R
from sabana.plans import exams as E
from sabana.plans import listings as L
from sabana.plans import transactions as X
from sabana.sources.stores import stored_database
from sabana.sources.files import read_raw_csv


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_customer_retention(spark):
    data = [("a", "2023-12"), ("a", "2023-12"), ("a", "2024-02"), ("b", "2023-12"), ("c", "2024-02")]
    got = rows(X.customer_retention(spark.createDataFrame(data, "customer_id string, month string")))
    assert sorted(got) == [("2023-12", 0, 2, 2, 1.0), ("2023-12", 2, 2, 1, 0.5), ("2024-02", 0, 1, 1, 1.0)]


def test_later_refund_cancels_an_earlier_payment(spark):
    fact = spark.createDataFrame(
        [("t1", "2024-01", "toys", "paid", "USD", 10.0), ("t2", "2024-01", "toys", "paid", "COP", 1000.0), ("t3", "2024-01", "toys", "cancelled", "USD", 5.0),
         ("t4", "2024-01", None, "refunded", "usd", 7.0), ("t5", "2024-01", "toys", "paid", "USD", None)],
        "txn_id string, month string, category string, status string, currency string, amount double",
    )
    sent = [("t1", "paid"), ("t1", "Refunded"), ("t1", "Refunded"), ("t2", "paid"), ("t2", "REFUNDED"), ("t3", "cancelled"), ("t4", "refunded"), (None, "refunded")]
    rates = spark.createDataFrame([("USD", 1.0), ("COP", 0.25)], "currency string, rate_to_usd double")
    got = {r.category: tuple(r)[2:] for r in X.sales_after_refunds(fact, spark.createDataFrame(sent, "txn_id string, status string"), rates).collect()}
    assert got == {"toys": (3, 1, 260.0, 10.0, 250.0, 1 / 3), None: (1, 1, 0.0, 0.0, 0.0, 1.0)}


def test_listing_price_gap(spark):
    data = [("x", 50.0, 100.0, "EUR"), ("x", 150.0, 100.0, "EUR"), ("x", None, 1.0, "EUR"), ("y", 10.0, 100.0, "USD"), ("z", 5.0, None, None), ("w", 5.0, 0.0, "USD")]
    curated = spark.createDataFrame(data, "brand string, price_usd double, price_clean double, currency string")
    rates = spark.createDataFrame([("USD", 1.0), ("EUR", 2.0)], "currency string, rate_to_usd double")
    assert rows(L.listing_price_gap(curated, rates)) == [
        ("y", 1, 1, 10.0, 100.0, 0.1, 1), ("x", 3, 2, 100.0, 200.0, 0.5, 2), ("w", 1, 1, 5.0, 0.0, None, None), ("z", 1, 0, None, None, None, None),
    ]


def test_department_progress_rounds_once(spark):
    star = {
        "dim_fecha": spark.createDataFrame([(1, 20241), (2, 20242), (3, 20231)], "id_fecha long, periodo int"),
        "dim_departamento": spark.createDataFrame([(1, "NORTE"), (2, "SUR"), (3, "ESTE")], "id_departamento long, estu_depto_reside string"),
        "fact_exam": spark.createDataFrame(
            [(1, 1, 200), (1, 1, 201), (1, 1, 201), (1, 2, 201), (1, 2, None), (2, 1, 300), (3, 3, 100)],
            "id_departamento long, id_fecha long, punt_global int",
        ),
    }
    assert rows(R.department_progress(star)) == [("NORTE", 3, 2, 200.67, 201.0, 0.33), ("SUR", 1, 0, 300.0, None, None)]


def test_school_ranking(spark):
    data = [
        ("e1", "01", "Colegio B", " nariño", "300"), ("e1", "01", "Colegio B", " nariño", "300"), ("e2", "01", "Colegio A", "NARINO", "301"),
        ("e3", "2", None, "Nariño", "300.5"), ("e4", "2", None, None, "301"), ("e5", "3", "C", None, "400"), ("e6", "4", "D", "NARIÑO", "x"),
        ("e7", None, "E", "NARIÑO", "500"), ("e8", "5", "F", "NARIÑO.", "100"),
    ]
    raw = spark.createDataFrame(data, "estu_consecutivo string, cole_cod_dane_establecimiento string, cole_nombre_establecimiento string, cole_depto_ubicacion string, punt_global string")
    assert sorted(rows(R.school_ranking(raw))) == [
        ("01", "Colegio A", "NARINO", 2, 300.5, 1), ("2", None, "NARINO", 2, 300.5, 1), ("3", "C", None, 1, 400.0, None), ("5", "F", "NARINO", 1, 100.0, 3),
    ]


def test_score_drivers(spark):
    given = [("A", "x", 10), ("A", "y", 10), ("B", "x", 20), ("B", "y", 20), ("B", None, 50), (None, "x", None)]
    typed = spark.createDataFrame(given, "cole_genero string, cole_jornada string, punt_ingles int")
    types = {f: "string" for f in R.DRIVER_FACTORS} | {s: "int" for s in R.DRIVER_SCORES}
    typed = typed.withColumns({c: F.lit(None).cast(t) for c, t in types.items() if c not in typed.columns})
    got = {(r.score, r.factor): (r.n, r.levels, r.explained, r.position) for r in R.score_drivers(typed).collect()}
    assert len(got) == len(R.DRIVER_SCORES) * len(R.DRIVER_FACTORS)
    # Means 10 and 30 around 22: 2·144 + 3·64 of 1080.
    assert got["punt_ingles", "cole_genero"] == (5, 2, round(480 / 1080, 6), 1)
    assert got["punt_ingles", "cole_jornada"] == (4, 2, 0.0, 2)
    assert got["punt_matematicas", "cole_genero"][:3] == (0, 0, None)


def test_periods_are_appended_and_replaced(spark):
    types = {c: "string" for c in E.CURATED_COLUMNS} | {c: "int" for c in ["periodo", *E.SCORES, *E.PERCENTILES]} | {"poblacion_mcpio": "bigint"}

    def curated(data):
        df = spark.createDataFrame(data, "periodo int, estu_mcpio_reside string, poblacion_mcpio bigint")
        return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(types[c]).alias(c) for c in E.CURATED_COLUMNS])

    both = curated([(20241, "M", 5), (20241, "M", 5), (20241, "Z", None), (20242, "A", 1), (20242, "Z", None)])
    db = stored_database(spark, "test_periods", "made up")
    Q.create_period_star(both, db)
    Q.append_period(both, 20241, db)
    Q.append_period(both, 20242, db)
    want = [(1, "M", 5, 20241, 2), (2, "Z", None, 20241, 2), (3, "A", 1, 20242, 1)]
    assert sorted(rows(Q.municipalities_by_first_period(spark, db))) == want
    Q.append_period(both, 20241, db)
    assert sorted(rows(Q.municipalities_by_first_period(spark, db))) == want
    Q.append_period(curated([(20241, "M", 5), (20241, "B", 2)]), 20241, db)
    assert sorted(rows(Q.municipalities_by_first_period(spark, db))) == [
        (1, "M", 5, 20241, 1), (2, "Z", None, 20242, 1), (3, "A", 1, 20242, 1), (4, "B", 2, 20241, 1),
    ]
    assert spark.table(f"{db}.dim_fecha").count() == 2


def test_period_files_become_one_table(spark, tmp_path):
    (tmp_path / "20241.csv").write_text("periodo;region\n20241;NA\n20241;\n", encoding="utf-8")
    (tmp_path / "20242.csv").write_text("periodo;region\n20242;Ñ\n", encoding="utf-8")
    got = read_raw_csv(spark, [str(tmp_path / "20241.csv"), str(tmp_path / "20242.csv")], sep=";")
    assert sorted(rows(got), key=str) == [("20241", "NA"), ("20241", None), ("20242", "Ñ")]
