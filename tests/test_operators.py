import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sabana.operators.aggregate import crosstab, mark_extremes, rate_per, trailing_mean
from sabana.operators.fuzzy import best_matches, edit_distances, _codes
from sabana.operators.impute import medians, mode_value, ridge_fit, stratified_sample
from sabana.operators.joins import LookupKeyError, duplicate_members, enrich, keep_first, key_stats, surplus
from sabana.operators.warehouse import build_dimension, dense_ids


def test_keep_first_and_duplicates(spark):
    df = spark.createDataFrame(
        [("a", 3, "x"), ("a", 1, "y"), (None, 5, "z"), (None, 2, "w"), ("b", 1, "v")], "k string, o int, v string"
    )
    got = sorted(((r.k or "", r.o, r.v) for r in keep_first(df, "k", ["o"]).collect()))
    assert got == [("", 2, "w"), ("a", 1, "y"), ("b", 1, "v")]
    dups = duplicate_members(df, "k", "copies")
    assert sorted((r.k or "", r.copies) for r in dups.collect()) == [("", 2), ("", 2), ("a", 2), ("a", 2)]
    s = surplus(df, ["k"]).collect()[0]
    assert (s.surplus, s.groups) == (2, 2)


def test_enrich_checks_keys_and_null_safe(spark):
    facts = spark.createDataFrame([(1, "x"), (2, None), (3, "q")], "id int, k string")
    lookup = spark.createDataFrame([("x", 10), (None, 20)], "k string, v int")
    plain = {r.id: r.v for r in enrich(facts, lookup, "k").collect()}
    assert plain == {1: 10, 2: None, 3: None}
    ns = {r.id: r.v for r in enrich(facts, lookup, "k", null_safe=True).collect()}
    assert ns == {1: 10, 2: 20, 3: None}
    with pytest.raises(LookupKeyError):
        enrich(facts, lookup.union(lookup), "k")
    st = key_stats(lookup.union(lookup), "k").collect()[0]
    assert (st.rows, st.distinct_keys, st.repeated_keys, st.null_keys) == (4, 1, 1, 2)


def test_dense_ids_nulls_first(spark):
    df = spark.createDataFrame([(v,) for v in ["b", None, "a", "c", "a"]], "v string").repartition(3)
    dim = build_dimension(df, ["v"], "id")
    assert [(r.id, r.v) for r in dim.orderBy("id").collect()] == [(1, None), (2, "a"), (3, "b"), (4, "c")]
    big = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("x")).repartition(7)
    ids = dense_ids(big, ["x"], "id")
    rows = ids.collect()
    assert sorted(r.id for r in rows) == list(range(1, 5001))
    assert all(r.id == r.x + 1 for r in rows)


def np_quantile(v, p):
    return float(np.quantile(np.array(v, dtype=float), p))


def test_ridge_matches_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 3)) * [1, 10, 100]
    y = 2 + x @ [0.5, -0.2, 0.01] + rng.normal(size=300)
    rows = [tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)] + [(1.0, 1.0, 1.0, None)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    b0, beta = ridge_fit(df, "y", ["a", "b", "c"], alpha=1.0)
    xc, yc = x - x.mean(0), y - y.mean()
    want = np.linalg.solve(xc.T @ xc + np.eye(3), xc.T @ yc)
    assert np.allclose(beta, want, rtol=1e-6)
    assert abs(b0 - (y.mean() - x.mean(0) @ want)) < 1e-6


def test_mode_and_medians(spark):
    df = spark.createDataFrame([(v,) for v in [10, 10, 11, 11, None]], "g int")
    assert mode_value(df, "g") == 10
    assert medians(df, ["g"]) == {"g": 10.5}


def test_stratified_sample(spark):
    df = spark.range(0, 10000).select("id", (F.col("id") % 10 < 3).cast("int").alias("label"))
    s1 = stratified_sample(df, "label", 1000, seed=7)
    c = {r.label: r["count"] for r in s1.groupBy("label").count().collect()}
    assert abs(c[1] - 300) <= 1 and abs(c[0] - 700) <= 1
    s2 = stratified_sample(df, "label", 1000, seed=7)
    assert sorted(r.id for r in s1.collect()) == sorted(r.id for r in s2.collect())
    assert stratified_sample(df, "label", 20000).count() == 10000


def test_rates_extremes_crosstab_trailing(spark):
    df = spark.createDataFrame([(1, 5, 1000), (2, 1, 0), (3, 2, None), (4, 9, 3000)], "id int, hi int, pop int")
    r = df.select("id", rate_per(F.col("hi"), F.col("pop")).alias("rate"))
    got = {x.id: x.rate for x in r.collect()}
    assert got == {1: 5.0, 2: None, 3: None, 4: 3.0}
    m = {x.id: (x.t, x.b) for x in mark_extremes(r, "rate", "id", 1, "t", "b").collect()}
    assert m == {1: (True, False), 2: (False, False), 3: (False, False), 4: (False, True)}
    ct = crosstab(spark.createDataFrame([(2020, "A"), (2020, "B"), (2021, "A")], "y int, c string"), "y", "c", ["A", "B", "C"])
    assert sorted(tuple(x) for x in ct.collect()) == [(2020, 1, 1, 0), (2021, 1, 0, 0)]
    tm = trailing_mean(spark.createDataFrame([(i, float(i)) for i in range(10)], "o int, v double"), "v", ["o"], 7, "m")
    assert [x.m for x in tm.orderBy("o").collect()][6:8] == [3.0, 4.0]


def lev(a, b):
    d = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        p = d[:]
        d[0] = i
        for j, cb in enumerate(b, 1):
            d[j] = min(p[j] + 1, d[j - 1] + 1, p[j - 1] + (ca != cb))
    return d[len(b)]


def brute_best(q, refs):
    def r(a, b):
        longer = max(len(a), len(b))
        return 100 if longer == 0 else (100 * (longer - lev(a, b))) // longer

    def score(a, b):
        return max(r(a, b), r(" ".join(sorted(a.split())), " ".join(sorted(b.split()))))

    return min(((-score(q, b), b) for b in refs))


def test_fuzzy_matches_brute_force():
    rng = np.random.default_rng(3)
    words = ["ropi", "motors", "bésa", "2", "cumara", "rila", "5", "ñabécu"]
    refs = sorted({" ".join(rng.choice(words, rng.integers(1, 4))) for _ in range(40)})
    queries = [" ".join(rng.choice(words, rng.integers(1, 4))) for _ in range(30)] + ["", "zz"]
    for q, best, score, scored in best_matches(queries, refs):
        assert 0 < scored <= len(refs)
        s, b = brute_best(q, refs)
        assert (best, score) == (b, -s)
    codes, lens = _codes(["abc", ""])
    assert list(edit_distances("abd", codes, lens)) == [1, 3]


def test_fuzzy_grid_equals_single_cell(spark, monkeypatch):
    import sabana.operators.fuzzy as fz

    refs = [f"brand{i % 7} model{i}" for i in range(60)]
    qs = [f"brand{i % 5} modl{i}" for i in range(45)]
    rdf = spark.createDataFrame([(r,) for r in refs], "key string")
    qdf = spark.createDataFrame([(q,) for q in qs], "k string")
    monkeypatch.setattr(fz, "QUERY_CELL", 8)
    monkeypatch.setattr(fz, "REFERENCE_CELL", 9)
    grid = {r.k: (r.best_key, r.score) for r in fz.fuzzy_best(qdf, "k", rdf, "key").collect()}
    found = best_matches(qs, refs)
    assert grid == {q: (b, s) for q, b, s, _ in found}
    # Most reference keys are ruled out by their letter pairs.
    many = [f"{a}{b}{c} {b}{c}{d}" for a in "bdfg" for b in "aeiou" for c in "klmn" for d in "rstv"]
    assert sum(n for *_, n in best_matches(many[::7], many)) < 0.2 * len(many[::7]) * len(many)
    # Tied keys all come back from a chosen score on.
    ties = fz.fuzzy_matches(spark.createDataFrame([("abx",), ("zzz",)], "k string"), "k", spark.createDataFrame([("aby",), ("abz",), ("q",)], "key string"), "key", 60)
    assert sorted((r.k, r.best_key, r.score) for r in ties.collect()) == [("abx", "aby", 66), ("abx", "abz", 66), ("zzz", "abz", 33)]


def test_ridge_many_matches_single(spark):
    from sabana.operators.impute import ridge_fit_many

    rng = np.random.default_rng(2)
    x = rng.normal(size=(200, 2)) * [3, 50]
    y1 = 1 + x @ [0.3, 0.02] + rng.normal(size=200)
    y2 = np.where(rng.random(200) < 0.3, np.nan, 4 - x @ [0.1, 0.05])
    rows = [(float(a), float(b), float(c), None if math.isnan(d) else float(d)) for (a, b), c, d in zip(x, y1, y2)]
    df = spark.createDataFrame(rows, "a double, b double, y1 double, y2 double")
    many = ridge_fit_many(df, {"y1": F.col("y1"), "y2": F.col("y2"), "none": F.lit(None).cast("double")}, ["a", "b"])
    for t in ("y1", "y2"):
        b0, beta = ridge_fit(df, t, ["a", "b"])
        assert np.allclose(many[t][1], beta, rtol=1e-8) and abs(many[t][0] - b0) < 1e-8
    assert many["none"] is None


def test_logistic_newton_separates_classes(spark):
    from sabana.operators.impute import logistic_fit_many

    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 2))
    y = (x[:, 0] - 0.5 * x[:, 1] + 0.3 * rng.normal(size=400) > 0.8).astype(float)
    df = spark.createDataFrame([("a", float(t), float(u), float(v)) for t, (u, v) in zip(y, x)], "t string, y double, u double, v double")
    n1 = y.sum()
    w = {"a": {0: 400 / (2 * (400 - n1)), 1: 400 / (2 * n1)}}
    b0, beta = logistic_fit_many(df, ["a"], ["u", "v"], w)["a"]
    pred = (b0 + x @ beta >= 0).astype(float)
    tpr = (pred[y == 1] == 1).mean()
    tnr = (pred[y == 0] == 0).mean()
    assert (tpr + tnr) / 2 > 0.85
    wi = np.where(y == 1, w["a"][1], w["a"][0])
    xt = np.c_[np.ones(400), x]
    bb = np.r_[b0, beta]
    p = 1 / (1 + np.exp(-xt @ bb))
    grad = xt.T @ (wi * (y - p)) - np.r_[0.0, beta]
    assert np.max(np.abs(grad)) < 1e-6


def test_moving_mean_in_blocks_equals_a_loop(spark, monkeypatch):
    from sabana.operators import aggregate

    monkeypatch.setattr(aggregate, "BLOCK_ROWS", 10)
    values = [float((i * 37) % 11) for i in range(64)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "o int, v double").repartition(5)
    got = {r.o: r.m for r in trailing_mean(df, "v", ["o"], 7, "m").collect()}
    assert len(got) == 64 and all(got[i] == pytest.approx(np.mean(values[max(0, i - 6) : i + 1])) for i in got)
