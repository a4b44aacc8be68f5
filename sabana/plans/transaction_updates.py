"""The latest state of each transaction, kept up to date with what arrives each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sabana.session import job_folder
from sabana.sources.files import load
from sabana.sources.keyed import KeyedTable
from sabana.sources.stores import folder_key, run_key

#: What decides which of two rows is later; every value of a row takes part.
ORDER = ["ingest_ts", "status", "ts", "amount", "currency", "product_id", "customer_id"]

#: Days of a backlog that are committed together.
AT_ONCE = 30

STATE_SCHEMA = (
    "txn_id string, customer_id string, product_id string, ts string, status string, currency string, amount string, "
    "ingest_ts timestamp, first_ingest_ts timestamp, versions long"
)


def first_state(tx: DataFrame) -> DataFrame:
    """Each arriving row as the state of its transaction, were it the only one."""
    return tx.select("txn_id", *ORDER, F.col("ingest_ts").alias("first_ingest_ts"), F.lit(1).cast("long").alias("versions"))


def latest_state(states: DataFrame) -> DataFrame:
    """States of the same transaction as one: the latest values, the first arrival, all rows counted.

    Structs compare field by field, nulls first and texts by code point.
    """
    merged = states.groupBy("txn_id").agg(
        F.max(F.struct(*ORDER)).alias("latest"), F.min("first_ingest_ts").alias("first_ingest_ts"), F.sum("versions").alias("versions")
    )
    return merged.select("txn_id", "latest.*", "first_ingest_ts", "versions")


def apply_updates(spark: SparkSession, tx: DataFrame, root: str) -> KeyedTable:
    """Merge transactions into the table under ``root``, one batch per UTC day of arrival, oldest first.

    The days are first written apart, so that each batch reads its own rows
    only.  Days merged by an earlier run are skipped, and of a longer backlog
    ``AT_ONCE`` days are committed together.
    """
    schema = spark.createDataFrame([], STATE_SCHEMA).schema
    table = KeyedTable(spark, f"{root}/states", schema, "txn_id", latest_state)
    days = f"{job_folder(spark, 'transaction_days')}"
    dated = first_state(tx).withColumn("day", F.to_date("ingest_ts"))
    dated.repartitionByRange("day", "txn_id").write.partitionBy("day").parquet(days)
    waiting = [str(day) for (day,) in dated.select("day").distinct().orderBy("day").collect()]
    waiting = [day for day in waiting if day not in table.batches]
    for first in range(0, len(waiting), AT_ONCE):
        names = waiting[first : first + AT_ONCE]
        table.merge(names, spark.read.schema(schema).parquet(*[f"{days}/day={day}" for day in names]))
    return table


def apply_transaction_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The latest state of every transaction after all days of arrivals."""
    root = job_folder(spark, "transaction_updates", f"{folder_key(folder)}-{run_key(spark, folder, ['transactions'])}")
    return apply_updates(spark, load(spark, folder, "transactions"), root).read()
