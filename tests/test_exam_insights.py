"""School value added, drift, place aliases, versions and imputation quality against plain versions, on rows made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sabana.operators.fuzzy import sort_tokens
from sabana.plans import exam_insights as I
from sabana.plans import imputation_quality as Q
from sabana.sources.versions import VersionedTables

RNG = random.Random(2)


def test_school_value_added(spark):
    rows = [(f"s{i}", f"0{i % 4}", str(200 + 3 * i), f"{40 + (i * 7) % 13}.5") for i in range(40)]
    rows += [rows[3], ("x1", None, "100", "50"), ("x2", "01", None, "50"), ("x3", "09", "300", "bad")]
    raw = spark.createDataFrame(rows, "estu_consecutivo string, cole_cod_dane_establecimiento string, punt_global string, estu_inse_individual string")
    x, y = np.array([float(r[3]) for r in rows[:40]]), np.array([float(r[2]) for r in rows[:40]])
    slope, start = np.polyfit(x, y, 1)
    got = {r[0]: tuple(r)[1:] for r in I.school_value_added(raw).collect()}
    for school in range(4):
        mine = slice(school, 40, 4)
        expected = start + slope * x[mine].mean()
        assert got.pop(f"0{school}") == pytest.approx((10, x[mine].mean(), y[mine].mean(), expected, round(y[mine].mean() - expected, 4)))
    assert not got
    same = raw.withColumn("estu_inse_individual", F.lit("50"))
    assert {r.esperado for r in I.school_value_added(same.where("estu_consecutivo like 's%'")).collect()} == {y.mean()}


def test_period_drift(spark):
    rows = [(f"{i}", RNG.choice(["1", "2", "2", "4"]), RNG.choice(["a", "A", None, "b", "c"]), RNG.choice(["x", None])) for i in range(90)]
    rows += [("n", "4", "new", "x"), ("n", "4", "new", "x")]
    raw = spark.createDataFrame(rows, "estu_consecutivo string, periodo string, one string, two string")
    expected = {}
    for before, now in (("1", "2"), ("2", "4")):
        for at, name in ((2, "one"), (3, "two")):
            old, new = (Counter(r[at] for r in rows if r[1] == p) for p in (before, now))
            n_old, n_new = sum(old.values()), sum(new.values())
            gap = {v: new[v] / n_new - old[v] / n_old for v in old | new}
            fresh = [v for v in new if v is not None and v not in old]
            expected[now, name] = (round(sum(map(abs, gap.values())) / 2, 6), len(fresh), sum(new[v] for v in fresh), round(gap.get(None, 0), 6))
    got = {(r.periodo, r.column_name): tuple(r)[2:] for r in I.period_drift(raw).collect()}
    assert got.keys() == expected.keys() and all(got[k] == pytest.approx(expected[k], abs=1e-6) for k in expected)


def score(a, b):
    def ratio(x, y):
        row = list(range(len(y) + 1))
        for i, c in enumerate(x, 1):
            last, row[0] = row[0], i
            for j, d in enumerate(y, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (c != d))
        return 100 * (max(len(x), len(y)) - row[-1]) // max(len(x), len(y), 1)

    return max(ratio(a, b), ratio(sort_tokens(a), sort_tokens(b)))


def test_place_aliases(spark):
    official = [("Norte", "San José"), ("Sur", "San Jose"), ("Sur", "Villa Real, D.C."), ("Este", "Lago"), ("Norte", "Lago")]
    found = [("sur", "san jsoe"), ("ESTE", "SAN JOSE."), ("norte", "lagos"), ("Oeste", "Lagos"), ("Sur", "Qqqqqq"), ("extranjero", "extranjero"), ("Sur", "villa real dc"), (None, "Lago"), ("SUR ", " San  Jsoe")]
    rows = [(d, m, *found[(i + 1) % len(found)], "Norte", "Lago") for i, (d, m) in enumerate(found)]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for pair in I.PLACE_PAIRS for c in pair))
    population = spark.createDataFrame([(d, m, 5) for d, m in official], "departamento string, municipio string, poblacion int")
    key = lambda t: " ".join(t.upper().replace("É", "E").replace(",", "").replace(".", "").split())
    places = {(key(d), key(m)) for d, m in official}
    times = Counter((key(r[i]), key(r[i + 1])) for r in rows for i in (0, 2, 4) if r[i] is not None)
    expected = {}
    for (d, m), n in times.items():
        if d != "EXTRANJERO" and (d, m) not in places:
            best = max(score(m, o) for _, o in places)
            alias = min((o != d, o, p) for o, p in places if score(m, p) == best)[1:] if best >= 60 else (None, None)
            expected[d, m] = (n, *alias, best)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in I.place_alias_suggestions(raw, population).collect()} == expected
    nothing = I.place_alias_suggestions(raw, population.where("false")).collect()
    assert len(nothing) > len(expected) and {tuple(r)[3:] for r in nothing} == {(None, None, None)}


def test_versions_switch_at_once(spark, tmp_path):
    store = VersionedTables(spark, str(tmp_path / "star"))
    first = {"dim": spark.range(3), "fact": spark.range(10)}
    assert store.current() == 0 and store.publish(first, "one") == 1
    broken = spark.range(5).select(F.raise_error(F.lit("stopped here")).alias("id"))
    with pytest.raises(Exception, match="stopped here"):
        store.publish({"dim": spark.range(4), "fact": broken}, "two")
    assert {n: t.count() for n, t in VersionedTables(spark, store.root).read().items()} == {"dim": 3, "fact": 10}
    assert store.publish({"dim": spark.range(4), "fact": spark.range(12)}, "two") == 2
    assert [store.read(v)["fact"].count() for v in (1, 2)] == [10, 12] and store.labels() == ["one", "two"]


def test_ridge_without_a_fold_equals_a_fit_on_the_other_rows(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(300, 2))
    y = 3 * x[:, 0] - x[:, 1] + rng.normal(size=300)
    fold = rng.integers(0, Q.FOLDS, 300)
    rows = [(*map(float, a), int(f), *([None if i % 9 == 0 else float(b)] * len(Q.RIDGE))) for i, (a, b, f) in enumerate(zip(x, y, fold, strict=True))]
    df = spark.createDataFrame(rows, "p double, q double, fold int, " + ", ".join(f"{t} double" for t in Q.RIDGE))
    models = Q.ridge_models(df, ["p", "q"])
    known = np.arange(300) % 9 != 0
    for f in range(Q.FOLDS):
        chosen = known & (fold != f)
        a = np.c_[np.ones(chosen.sum()), x[chosen]]
        assert np.allclose(models[Q.CONTINUOUS, f], np.linalg.solve(a.T @ a + np.diag([0.0, 1, 1]), a.T @ y[chosen]))


def test_tables_that_fail_their_check_do_not_become_current(spark, tmp_path):
    def refuse(written):
        assert written["numbers"].inputFiles() and written["numbers"].count() == 3
        raise ValueError("refused")

    store = VersionedTables(spark, str(tmp_path / "store"))
    store.publish({"numbers": spark.range(2)}, "first")
    with pytest.raises(ValueError, match="refused"):
        store.publish({"numbers": spark.range(3)}, "second", check=refuse)
    assert store.labels() == ["first"] and store.read()["numbers"].count() == 2
