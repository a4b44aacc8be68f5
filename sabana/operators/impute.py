"""Imputation: constants, modes, medians and fitted models.

Model fitting never gathers rows on the driver.  Ridge regression aggregates
the centred normal equations on Spark and solves the small p×p system
locally; logistic regression takes Newton steps.  Fitted models are applied as
native column expressions, and only null targets are replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Exact median of each column's non-null values (mean of the middle two)."""
    row = df.agg(*[F.percentile(F.col(c).cast("double"), 0.5).alias(c) for c in cols]).collect()[0]
    return {c: row[c] for c in cols}


def fill_values(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace nulls of each column by the given value (None leaves it as is)."""
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in values.items() if v is not None}
    )


def mode_value(df: DataFrame, col: str):
    """Most frequent non-null value; the lowest wins ties; None if all null."""
    return df.agg(F.mode(col, True).alias("m")).collect()[0]["m"]


def ridge_fit(df: DataFrame, target: str, features: Sequence[str], alpha: float = 1.0) -> tuple[float, np.ndarray]:
    """Exact ridge regression (penalty on coefficients, free intercept, unscaled).

    Two aggregate passes: the means, then the centred cross-products.  Rows
    with a null target are ignored; features must be non-null.
    """
    obs = df.where(F.col(target).isNotNull())
    p = len(features)
    xs = [F.col(f).cast("double") for f in features]
    y = F.col(target).cast("double")
    mrow = obs.agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("y"), *[F.avg(x).alias(f"x{i}") for i, x in enumerate(xs)]).collect()[0]
    n = mrow["n"]
    if not n:
        raise ValueError(f"no observed rows for {target}")
    ym = mrow["y"]
    xm = np.array([mrow[f"x{i}"] for i in range(p)], dtype=float)
    cx = [x - F.lit(float(xm[i])) for i, x in enumerate(xs)]
    cy = y - F.lit(float(ym))
    aggs = []
    for i in range(p):
        aggs.append(F.sum(cx[i] * cy).alias(f"xy{i}"))
        for j in range(i, p):
            aggs.append(F.sum(cx[i] * cx[j]).alias(f"xx{i}_{j}"))
    row = obs.agg(*aggs).collect()[0]
    xtx = np.zeros((p, p))
    xty = np.zeros(p)
    for i in range(p):
        xty[i] = row[f"xy{i}"]
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = row[f"xx{i}_{j}"]
    beta = np.linalg.solve(xtx + alpha * np.eye(p), xty)
    intercept = float(ym - xm @ beta)
    return intercept, beta


def ridge_fit_many(
    df: DataFrame,
    targets: dict[str, Column],
    features: Sequence[str],
    include: dict[str, Column] | None = None,
    alpha: float = 1.0,
) -> dict[str, tuple[float, np.ndarray] | None]:
    """Ridge fits for several targets over the same features in one pass.

    Each row is expanded to one (target, y) entry per target it trains
    (non-null y and ``include``); grouping by target gathers counts, sums and
    cross-products, which are centred on the driver before the p×p solve.
    A target with no rows maps to None.
    """
    include = include or {}
    p = len(features)
    entries = F.array(
        *[
            F.struct(F.lit(t).alias("t"), y.cast("double").alias("y"), (y.isNotNull() & include.get(t, F.lit(True))).alias("m"))
            for t, y in targets.items()
        ]
    )
    long = df.select(*[F.col(f).cast("double").alias(f"__x{i}") for i, f in enumerate(features)], F.explode(entries).alias("__e"))
    long = long.where(F.col("__e.m")).select("__e.t", "__e.y", *[f"__x{i}" for i in range(p)])
    xs = [F.col(f"__x{i}") for i in range(p)]
    y = F.col("y")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy")]
    for i in range(p):
        aggs += [F.sum(xs[i]).alias(f"x{i}"), F.sum(xs[i] * y).alias(f"xy{i}")]
        aggs += [F.sum(xs[i] * xs[j]).alias(f"xx{i}_{j}") for j in range(i, p)]
    rows = {r["t"]: r for r in long.groupBy("t").agg(*aggs).collect()}
    out: dict[str, tuple[float, np.ndarray] | None] = {}
    for t in targets:
        r = rows.get(t)
        if r is None or not r["n"]:
            out[t] = None
            continue
        n = r["n"]
        sx = np.array([r[f"x{i}"] for i in range(p)], dtype=float)
        sxy = np.array([r[f"xy{i}"] for i in range(p)], dtype=float)
        sxx = np.zeros((p, p))
        for i in range(p):
            for j in range(i, p):
                sxx[i, j] = sxx[j, i] = r[f"xx{i}_{j}"]
        xm, ym = sx / n, r["sy"] / n
        xtx = sxx - n * np.outer(xm, xm)
        xty = sxy - n * xm * ym
        beta = np.linalg.solve(xtx + alpha * np.eye(p), xty)
        out[t] = (float(ym - xm @ beta), beta)
    return out


def linear_score(intercept: float, beta: Sequence[float], features: Sequence[str]) -> Column:
    """``intercept + Σ βᵢ·xᵢ`` as a column expression."""
    expr = F.lit(float(intercept))
    for b, f in zip(beta, features):
        expr = expr + F.lit(float(b)) * F.col(f).cast("double")
    return expr


def stratified_sample(
    df: DataFrame, label: str, max_n: int, seed: int = 1, buckets: int = 4096, within: str | None = None
) -> DataFrame:
    """A seeded sample of at most about ``max_n`` rows keeping class shares.

    With n ≤ max_n every row is kept; otherwise class c keeps
    round(n_c·max_n/n) rows: those with the smallest seeded row hash.  The
    cut-off is found from per-(class, hash bucket) counts, so only rows up to
    the boundary bucket of their class are ever moved and ranked.  ``within`` names a column
    whose values are sampled independently (several samples in one pass).
    """
    base = df.where(F.col(label).isNotNull())
    g = F.col(within) if within else F.lit("")
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    hashed = base.withColumn("__h", h).withColumn("__b", F.pmod(F.col("__h"), F.lit(buckets))).withColumn("__g", g).withColumn("__l", F.col(label))
    per_bucket = hashed.groupBy("__g", "__l", "__b").agg(F.count(F.lit(1)).alias("n")).collect()
    counts: dict = {}
    by_class: dict = {}
    for r in per_bucket:
        key = (r["__g"], r["__l"])
        counts[key] = counts.get(key, 0) + r["n"]
        by_class.setdefault(key, []).append((r["__b"], r["n"]))
    totals: dict = {}
    for (gv, _), n in counts.items():
        totals[gv] = totals.get(gv, 0) + n
    want = {k: (n if totals[k[0]] <= max_n else int(round(n * max_n / totals[k[0]]))) for k, n in counts.items()}
    cut = {}
    for k, items in by_class.items():
        acc = 0
        for b, c in sorted(items):
            acc += c
            if acc >= want[k]:
                break
        cut[k] = (b, want[k])
    spark = df.sparkSession
    ltype = df.schema[label].dataType.simpleString()
    cuts = spark.createDataFrame(
        [(gk, lk, int(b), int(m)) for (gk, lk), (b, m) in cut.items()], f"__cg string, __cl {ltype}, __cb int, __cm long"
    )
    j = hashed.join(F.broadcast(cuts), (F.col("__g").cast("string") == F.col("__cg")) & (F.col("__l") == F.col("__cl")))
    w = F.row_number().over(Window.partitionBy("__g", "__l").orderBy("__b", "__h"))
    return j.where(F.col("__b") <= F.col("__cb")).withColumn("__rn", w).where(F.col("__rn") <= F.col("__cm")).select(*df.columns)


def _newton_partials(features: Sequence[str], beta: dict[str, np.ndarray]):
    """Per Arrow batch and target: gradient and Hessian sums of the weighted log-loss."""

    def run(batches):
        for pdf in batches:
            for t, g in pdf.groupby("t"):
                x = np.c_[np.ones(len(g)), g[list(features)].to_numpy(dtype=float)]
                eta = np.clip(x @ beta[t], -35.0, 35.0)
                prob = 1.0 / (1.0 + np.exp(-eta))
                w = g["__w"].to_numpy(dtype=float)
                y = g["y"].to_numpy(dtype=float)
                grad = x.T @ (w * (y - prob))
                hess = (x * (w * prob * (1.0 - prob))[:, None]).T @ x
                yield pd.DataFrame({"t": [t], "g": [grad.tolist()], "h": [hess.ravel().tolist()]})

    return run


def logistic_fit_many(
    df: DataFrame,
    targets: Sequence[str],
    features: Sequence[str],
    weights: dict[str, dict[int, float]],
    reg: float = 1.0,
    iterations: int = 25,
    tol: float = 1e-8,
) -> dict[str, tuple[float, np.ndarray]]:
    """Weighted L2 logistic regressions (penalty on coefficients) by Newton steps.

    ``df`` holds the training rows of every target in long form (columns
    ``t``, ``y`` and the features).  Each step is one pass in which every
    Arrow batch returns its gradient and Hessian sums per target; the small
    partials are added up and the (p+1)×(p+1) systems solved locally.
    ``weights[t][c]`` is the weight of class c.
    """
    p = len(features)
    beta = {t: np.zeros(p + 1) for t in targets}
    w_expr = F.lit(0.0)
    for t in targets:
        for c, wv in weights[t].items():
            w_expr = F.when((F.col("t") == t) & (F.col("y") == c), F.lit(float(wv))).otherwise(w_expr)
    base = df.select("t", F.col("y").cast("double").alias("y"), *[F.col(f).cast("double").alias(f) for f in features], w_expr.alias("__w"))
    active = set(targets)
    for _ in range(iterations):
        part = base.where(F.col("t").isin(*active)).mapInPandas(
            _newton_partials(features, dict(beta)), "t string, g array<double>, h array<double>"
        )
        sums: dict[str, list] = {}
        for row in part.collect():
            g, h = np.array(row["g"]), np.array(row["h"]).reshape(p + 1, p + 1)
            acc = sums.setdefault(row["t"], [np.zeros(p + 1), np.zeros((p + 1, p + 1))])
            acc[0] += g
            acc[1] += h
        for t, (g, h) in sums.items():
            pen = np.full(p + 1, reg)
            pen[0] = 0.0
            delta = np.linalg.lstsq(h + np.diag(pen), g - pen * beta[t], rcond=None)[0]
            beta[t] = beta[t] + delta
            if np.max(np.abs(delta)) < tol * (1 + np.max(np.abs(beta[t]))):
                active.discard(t)
        if not active or not sums:
            break
    return {t: (float(b[0]), b[1:]) for t, b in beta.items()}
