"""Transaction reports with stated results, on rows made up for the tests."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from sabana.plans import transactions as X


def test_mean_of_seven_calendar_days(spark):
    first = date(2024, 2, 26)
    days = {0: [10.0, 5.0], 1: [4.0], 6: [8.0], 7: [1.0], 30: [2.0]}
    rows = [(first + timedelta(d), "r", f"c{i}", "k", v, 1) for d, values in days.items() for i, v in enumerate(values)]
    daily = spark.createDataFrame(rows, "date date, region string, country string, category string, total_usd double, n long")
    got = [tuple(r) for r in X.daily_revenue_seven_day_mean(daily).collect()]
    totals = {first + timedelta(d): sum(v) for d, v in days.items()}
    expected = []
    for day in sorted(totals):
        window = [totals[d] for d in totals if timedelta(0) <= day - d < timedelta(7)]
        expected.append((day, totals[day], len(days[(day - first).days]), len(window), pytest.approx(sum(window) / len(window))))
    assert got == expected and [r[3] for r in got] == [1, 2, 3, 3, 1]


def test_amount_density_is_close_to_the_direct_sum(spark):
    rng = np.random.default_rng(4)
    amounts = np.r_[np.exp(rng.normal(3, 1.2, 3000)), np.full(400, 12.5), 5000.0]
    rows = [(float(a), float(a) * 2 if i % 3 else None) for i, a in enumerate(amounts)]
    fact = spark.createDataFrame(rows, "amount double, amount_usd double")
    got = X.amount_density(fact).orderBy("j").toPandas()
    for measure, v in (("amount", amounts), ("amount_usd", np.array([b for _, b in rows if b is not None]))):
        curve = got[got["measure"] == measure]
        assert len(curve) == 200
        h = v.std(ddof=1) * len(v) ** -0.2
        x = np.linspace(v.min(), v.max(), 200)
        direct = np.exp(-0.5 * ((x[:, None] - v) / h) ** 2).sum(1) / (len(v) * h * np.sqrt(2 * np.pi))
        assert np.allclose(curve["x"], x) and np.abs(curve["density"].to_numpy() - direct).max() < 0.001 * direct.max()
    assert X.amount_density(fact.limit(1).union(fact.limit(1))).count() == 0


def test_products_bought_together(spark):
    rows = [("a", "p1"), ("a", "p2"), ("a", "p2"), ("a", "P3"), ("b", "p1"), ("b", "p2"), ("c", "p1"), ("d", "p9")]
    fact = spark.createDataFrame(rows, "customer_id string, product_id string").withColumn("status", F.lit("paid"))
    fact = fact.union(spark.createDataFrame([("c", "p2", "cancelled")], fact.schema))
    got = {(r.product_a, r.product_b): tuple(r)[2:] for r in X.products_bought_together(fact).collect()}
    assert got == {("p1", "p2"): (3, 2, 2, 4 * 2 / 6), ("P3", "p1"): (1, 3, 1, 4 / 3), ("P3", "p2"): (1, 2, 1, 2.0)}
