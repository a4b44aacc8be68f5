"""Stored tables, shared frames and streams when folders take turns and inputs change.  All rows are made up for the tests."""

import os
import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sabana.plans import candidate_jobs, transaction_jobs
from sabana.plans import transaction_updates as U
from sabana.plans import transactions as X
from sabana.sources.files import load


@pytest.fixture
def folders(data_dir, tmp_path):
    """Two copies of the small tables, the second with a fifth of the transactions and candidates."""
    out = []
    for name in "ab":
        target = tmp_path / name
        target.mkdir()
        for table in [*transaction_jobs.INPUTS, "candidates", "currency_rates"]:
            shutil.copy(os.path.join(data_dir, "sf0.001", f"{table}.parquet"), target)
        out.append(str(target))
    return out


def replace(spark, folder, table, rows):
    """Another table in the place of one of the folder, as a folder of part files."""
    path = f"{folder}/{table}.parquet"
    rows.repartition(3).write.parquet(f"{path}.new")
    os.remove(path)
    os.rename(f"{path}.new", path)


def test_results_of_two_folders_stay_apart(spark, folders):
    a, b = folders
    replace(spark, b, "transactions", load(spark, b, "transactions").limit(60))
    replace(spark, b, "candidates", load(spark, b, "candidates").limit(20))
    facts = {f: transaction_jobs.transactions_fact(spark, f) for f in (a, b)}
    expected = {f: X.transactions_fact(*[load(spark, f, t) for t in transaction_jobs.INPUTS]).count() for f in (a, b)}
    transaction_jobs.transactions_fact(spark, a)
    assert {f: df.count() for f, df in facts.items()} == expected and expected[a] > expected[b]
    copies = {f: candidate_jobs.candidate_store_copy(spark, f).first() for f in (a, b)}
    assert copies[b].rows_source == copies[b].rows_target <= 20 < copies[a].rows_source

    # Refreshing one folder between two refreshes of the other leaves each with its own tables.
    for folder in (a, b, a):
        stages = {r.stage: r.rows for r in transaction_jobs.transaction_warehouse_refresh(spark, folder).collect()}
        db = transaction_jobs.stored_database(spark, "shop", folder)
        assert stages["transactions_fact"] == spark.table(f"{db}.fact_transactions").count() == expected[folder]

    # A changed input is seen by the next report.
    before = transaction_jobs.currency_share(spark, a).agg(F.sum("n")).first()[0]
    replace(spark, a, "transactions", spark.createDataFrame(load(spark, a, "transactions").limit(50).collect(), load(spark, a, "transactions").schema))
    assert transaction_jobs.currency_share(spark, a).agg(F.sum("n")).first()[0] < min(before, 51)


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_updates_by_day(spark, tmp_path):
    at = datetime(2024, 1, 1, 12)
    rows = [
        ("t1", "c1", "p1", "2024", "paid", "USD", "5", at),
        ("t1", "c1", "p1", "2024", "refunded", "USD", None, at.replace(day=3)),
        ("t2", None, "p1", "x", None, "USD", "1", at),
        ("t2", None, "p1", "x", "paid", "EUR", "1", at),
        ("t3", "c1", "P1", " ", "paid", "", "1,0", at.replace(day=2)),
    ]
    tx = spark.createDataFrame(rows, "txn_id string, customer_id string, product_id string, ts string, status string, currency string, amount string, ingest_ts timestamp")
    table = U.apply_updates(spark, tx, str(tmp_path / "t"))
    expected = {
        "t1": ("c1", "p1", "2024", "refunded", "USD", None, at.replace(day=3), at, 2),
        "t2": (None, "p1", "x", "paid", "EUR", "1", at, at, 2),
        "t3": ("c1", "P1", " ", "paid", "", "1,0", at.replace(day=2), at.replace(day=2), 1),
    }
    assert {r[0]: tuple(r)[1:] for r in table.read().collect()} == expected
    assert table.batches == {"2024-01-01", "2024-01-02", "2024-01-03"}
    before = dict(table.current)
    # A batch that comes again changes nothing; a row of one transaction rewrites one part.
    assert table.merge(["2024-01-03"], U.first_state(tx)) == [] and table.current == before
    assert len(table.merge(["2024-01-04"], U.first_state(tx.where("txn_id = 't3'")))) == 1
    changed = [p for p in before if table.current[p] != before[p]]
    assert len(changed) == 1
    again = U.apply_updates(spark, tx, str(tmp_path / "t")).read()
    assert again.agg(F.sum("versions")).first()[0] == 6
