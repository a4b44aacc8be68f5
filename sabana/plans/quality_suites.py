"""Quality suites stored as JSON files, so that rules change without new code.

A file holds a list of rules in order::

    [{"name": "range_hdi", "type": "between", "columns": ["idh_depto"], "low": 0, "high": 1}, ...]
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sabana.operators.quality import KINDS, Rule, validate
from sabana.plans.exam_jobs import EXAM_RULES, ExamWarehouse
from sabana.plans.listing_jobs import ListingWarehouse
from sabana.plans.listings import LISTING_RULES
from sabana.session import job_folder
from sabana.sources.files import write_json

#: Fields of a stored rule besides its name, type and columns.
BOUNDS = ("low", "high", "type_name")


class SuiteError(ValueError):
    """A stored suite can't be run as it stands."""


def write_suite(spark: SparkSession, rules: Sequence[Rule], path: str) -> str:
    """Store rules as a JSON file in the folder ``path``."""
    stored = [
        {"name": r.name, "type": r.kind, "columns": [c for c in (r.column, r.other) if c]} | {b: getattr(r, b) for b in BOUNDS if getattr(r, b) is not None}
        for r in rules
    ]
    spark.createDataFrame([(json.dumps(stored, indent=2),)], "value string").coalesce(1).write.text(path)
    return path


def read_suite(spark: SparkSession, path: str) -> list[Rule]:
    """The rules of a stored suite; an unknown type or field is an error that tells where it stands."""
    text = "\n".join(row.value for row in spark.read.text(path, wholetext=True).collect())
    try:
        stored = json.loads(text)
    except json.JSONDecodeError as error:
        raise SuiteError(f"{path}: not a JSON file: {error}") from error
    rules = []
    for position, rule in enumerate(stored, start=1):
        if rule.get("type") not in KINDS:
            raise SuiteError(f"{path}, rule {position}: unknown type {rule.get('type')!r}; known are {', '.join(KINDS)}")
        unknown = set(rule) - {"name", "type", "columns", *BOUNDS}
        if unknown or "name" not in rule:
            raise SuiteError(f"{path}, rule {position}: " + (f"unknown field {min(unknown)!r}" if unknown else "no name"))
        column, other = [*rule.get("columns", []), None, None][:2]
        found = Rule(rule["name"], rule["type"], column, other, **{b: rule.get(b) for b in BOUNDS})
        if found.kind not in ("row_count_between",) and column is None or found.kind == "pair_ge" and other is None:
            raise SuiteError(f"{path}, rule {position}: type {found.kind!r} needs more columns")
        rules.append(found)
    return rules


def run_suite(df: DataFrame, rules: Sequence[Rule], suite: str) -> DataFrame:
    """One row per rule, in the order of its suite.  Failed rules don't stop anything."""
    # Names may repeat in a file, so positions tell the rows apart.
    numbered = [replace(rule, name=f"{position} {rule.name}") for position, rule in enumerate(rules, start=1)]
    number, name = F.split_part("rule", F.lit(" "), F.lit(1)), F.regexp_replace("rule", "^[0-9]+ ", "")
    return validate(df, numbered).select(
        F.lit(suite).alias("suite"), number.cast("int").alias("position"), name.alias("rule"), "success", "unexpected_count", "unexpected_percent"
    )


def run_stored_quality_suites(spark: SparkSession, folder: str) -> DataFrame:
    """Store the exam and listing suites, run them from their files and write a report for each.

    Both files are read before any rule runs.
    """
    out = job_folder(spark, "quality_suites")
    known = {"exams": EXAM_RULES, "listings": LISTING_RULES}
    suites = {name: read_suite(spark, write_suite(spark, rules, f"{out}/{name}.json")) for name, rules in known.items()}
    tables = {"exams": ExamWarehouse.of(spark, folder).curated, "listings": ListingWarehouse.of(spark, folder).curated}
    for name, rules in suites.items():
        write_json(run_suite(tables[name], rules, name).coalesce(1), f"{out}/reports/suite_name={name}")
    schema = "suite string, position int, rule string, success boolean, unexpected_count long, unexpected_percent double"
    return spark.read.schema(schema).json([f"{out}/reports/suite_name={name}" for name in suites]).orderBy("suite", "position")
