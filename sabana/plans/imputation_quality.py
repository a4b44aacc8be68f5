"""How well the models that fill missing exam attributes predict values that are known.

Rows are dealt over folds by their content, so copies stay together.  Each fold
is predicted by models that were fitted without it.  A ridge model only needs
sums of products, and those without a fold are all sums less the fold's own, so
the rows are read once for all fits and once to measure them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sabana.functions.categorical import level_code
from sabana.operators.impute import logistic_fit_many, stratified_sample
from sabana.plans.exam_jobs import ExamWarehouse
from sabana.plans.exams import BINARY, BINARY_TRAIN_ROWS, ORDINAL_TARGETS, ordinal_levels, predictor_columns, predictor_medians
from sabana.session import job_folder

FOLDS = 3
CONTINUOUS = "estu_inse_individual"
RIDGE = [*ORDINAL_TARGETS, CONTINUOUS]

Models = dict[tuple[str, int], np.ndarray]


def coded(typed: DataFrame) -> tuple[DataFrame, list[str]]:
    """Every target as a number, the model inputs and the fold of each row; and the names of the inputs."""
    inputs = predictor_columns(typed, predictor_medians(typed))
    codes = {t: level_code(F.col(t).cast("string"), [str(x) for x in levels]) for t, levels in ordinal_levels(typed).items()}
    targets = {t: codes.get(t, F.col(t)).cast("double") for t in [*BINARY, *RIDGE]}
    fold = F.pmod(F.xxhash64(*typed.columns), F.lit(FOLDS)).cast("int")
    return typed.select(*[c.alias(t) for t, c in targets.items()], *[F.coalesce(c, F.lit(0.0)).alias(n) for n, c in inputs.items()], fold.alias("fold")), list(inputs)


def ridge_models(rows: DataFrame, inputs: list[str], alpha: float = 1.0) -> Models:
    """Intercept and coefficients per target and left-out fold."""
    size = len(inputs) + 2

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(RIDGE), FOLDS, size, size))
        for batch in batches:
            x, fold = batch[inputs].to_numpy(float), batch["fold"].to_numpy()
            for i, target in enumerate(RIDGE):
                y = batch[target].to_numpy(float)
                for f in range(FOLDS):
                    chosen = (fold == f) & ~np.isnan(y)
                    whole = np.c_[np.ones(chosen.sum()), x[chosen], y[chosen]]
                    sums[i, f] += whole.T @ whole
        yield pd.DataFrame({"at": np.arange(sums.size), "total": sums.ravel()})

    totals = rows.mapInPandas(products, "at long, total double").groupBy("at").agg(F.sum("total").alias("total")).toPandas()
    sums = np.zeros((len(RIDGE), FOLDS, size, size))
    sums.ravel()[totals["at"]] = totals["total"]
    models: Models = {}
    penalty = np.diag([0.0] + [alpha] * len(inputs))
    for i, target in enumerate(RIDGE):
        for f in range(FOLDS):
            rest = sums[i].sum(0) - sums[i, f]
            models[target, f] = np.linalg.lstsq(rest[:-1, :-1] + penalty, rest[:-1, -1], rcond=None)[0]
    return models


def logistic_models(rows: DataFrame, inputs: list[str], seed: int = 1) -> Models:
    """Class-balanced logistic models per target and left-out fold, from a bounded sample."""
    entries = F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).alias("y")) for t in BINARY])
    known = rows.select("fold", *inputs, F.inline(entries)).where(F.col("y").isNotNull())
    others = F.filter(F.sequence(F.lit(0), F.lit(FOLDS - 1)), lambda f: f != F.col("fold"))
    sample = stratified_sample(known, "y", BINARY_TRAIN_ROWS, seed, within="target")
    train = sample.withColumn("without", F.explode(others)).select("y", *inputs, F.concat_ws(" ", "target", "without").alias("t")).persist()
    counts = {(r["t"], int(r["y"])): r["count"] for r in train.groupBy("t", "y").count().collect()}
    names = sorted({t for t, _ in counts if (t, 0) in counts and (t, 1) in counts})
    weights = {t: {c: (counts[t, 0] + counts[t, 1]) / (2.0 * counts[t, c]) for c in (0, 1)} for t in names}
    fits = logistic_fit_many(train.where(F.col("t").isin(names)), names, inputs, weights) if names else {}
    train.unpersist()
    models: Models = {}
    for target in BINARY:
        for f in range(FOLDS):
            name = f"{target} {f}"
            only = 1.0 if (name, 1) in counts else -1.0
            models[target, f] = np.r_[fits[name]] if name in fits else np.r_[only, np.zeros(len(inputs))]
    return models


def imputation_quality(typed: DataFrame) -> DataFrame:
    """Held-out quality of the model of every target, next to always guessing the commonest value or the mean.

    Balanced accuracy for yes/no targets, mean distance in levels for ordinal
    ones, root mean square error for the index.
    """
    rows, inputs = coded(typed)
    # As Parquet files the rows take a few bytes each, where cached ones take eight for every number.
    path = f"{job_folder(typed.sparkSession, 'imputation_quality')}/rows"
    rows.write.parquet(path)
    rows = typed.sparkSession.read.parquet(path)
    highest = {t: len(levels) - 1 for t, levels in ordinal_levels(typed).items()}
    models = ridge_models(rows, inputs) | logistic_models(rows, inputs)
    names = [*BINARY, *RIDGE]
    facts = rows.agg(*[
        F.struct(F.count(t).alias("n"), (F.avg(t) if t == CONTINUOUS else F.mode(t, True)).alias("guess"), F.min(t).alias("least"), F.max(t).alias("most")).alias(t) for t in names
    ]).first()

    def errors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Per target: right and all values of either class, or the errors of model and guess."""
        sums = np.zeros((len(names), 4))
        for batch in batches:
            x, fold = np.c_[np.ones(len(batch)), batch[inputs].to_numpy(float)], batch["fold"].to_numpy()
            for i, target in enumerate(names):
                y = batch[target].to_numpy(float)
                at = np.flatnonzero(~np.isnan(y))
                if not len(at):
                    continue
                by_fold = np.stack([models[target, f] for f in range(FOLDS)])
                found, y = (x[at] * by_fold[fold[at]]).sum(1), y[at]
                if target in BINARY:
                    right = (found >= 0) == (y == 1)
                    sums[i] += [right[y == 1].sum(), (y == 1).sum(), right[y == 0].sum(), (y == 0).sum()]
                elif target == CONTINUOUS:
                    sums[i] += [((found - y) ** 2).sum(), len(y), ((facts[target]["guess"] - y) ** 2).sum(), len(y)]
                else:
                    level = np.clip(np.rint(found), 0, highest[target])
                    sums[i] += [np.abs(level - y).sum(), len(y), np.abs(facts[target]["guess"] - y).sum(), len(y)]
        yield pd.DataFrame({"target": names, "a": sums[:, 0], "b": sums[:, 1], "c": sums[:, 2], "d": sums[:, 3]})

    sums = {r["target"]: r for r in rows.mapInPandas(errors, "target string, a double, b double, c double, d double").groupBy("target").agg(*[F.sum(c).alias(c) for c in "abcd"]).collect()}
    report = []
    for target in names:
        kind = "binary" if target in BINARY else "continuous" if target == CONTINUOUS else "ordinal"
        n, quality, baseline = facts[target]["n"], None, None
        if n and facts[target]["least"] < facts[target]["most"]:
            s = sums[target]
            model, guess = s["a"] / s["b"], s["c"] / s["d"]
            quality, baseline = {"binary": ((model + guess) / 2, 0.5), "continuous": (model**0.5, guess**0.5), "ordinal": (model, guess)}[kind]
        report.append((target, kind, n, quality, baseline))
    return typed.sparkSession.createDataFrame(report, "target string, kind string, n long, quality double, baseline double")


def exam_imputation_quality(spark: SparkSession, folder: str) -> DataFrame:
    return imputation_quality(ExamWarehouse.of(spark, folder).typed)
