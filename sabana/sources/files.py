"""Tables on disk: Parquet inputs, CSV and JSON outputs, stored catalog tables,
and committed stages that let a job resume after a stop.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sabana.session import configure, shared_root


#: CSV that gives every text back as it was: padding, quotes and line breaks stay, null and empty differ.
CSV_TEXT = {
    "header": True,
    "nullValue": "",
    "emptyValue": '""',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


#: The most rows of one CSV file.
CSV_FILE_ROWS = 250_000

#: Stands for a quoted empty field while reading, which Spark would take for a null.
_EMPTY = "\x00"


def _read_text(reader, path: str) -> DataFrame:
    """CSV as ``CSV_TEXT`` writes it, with empty text told from null."""
    df = reader.options(**CSV_TEXT | {"emptyValue": _EMPTY, "multiLine": True}).csv(path)
    return df.select([F.when(F.col(f.name) == _EMPTY, "").otherwise(F.col(f.name)).alias(f.name) if f.dataType == T.StringType() else F.col(f.name) for f in df.schema])


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``.

    Jobs begin by loading their inputs, so this also applies the session
    settings that all of them rely on.
    """
    configure(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over the cluster's cores when it arrives in fewer partitions.

    A small input (one Parquet row group) would otherwise run CPU-heavy
    parsing in one or two tasks; a large input already has enough splits and
    is returned as it is, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def as_text(df: DataFrame) -> DataFrame:
    """Every column cast to string: the all-text staging form of a raw file."""
    return df.select([F.col(c).cast("string").alias(c) for c in df.columns])


def read_raw_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    sep: str = ",",
    null_tokens: Sequence[str] = (),
) -> DataFrame:
    """All-text CSV ingest of one or many files into one table.

    Only the empty field is null; ``null_tokens`` adds spellings such as
    ``NA`` for sources that use them (a region code ``NA`` stays text
    otherwise).
    """
    df = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("inferSchema", False)
        .option("encoding", "UTF-8")
        .csv(list(paths) if not isinstance(paths, str) else paths)
    )
    if null_tokens:
        df = df.select([F.when(~F.col(c).isin(*null_tokens), F.col(c)).alias(c) for c in df.columns])
    return df


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """CSV with a header, read with declared column types."""
    return _read_text(spark.read.option("sep", sep).schema(schema), path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """CSV part files with one header line each; nulls as empty fields, text as it is.

    One task reads a file back, since text may hold line breaks, so no file gets
    more than ``CSV_FILE_ROWS`` rows.
    """
    df.write.mode(mode).options(**CSV_TEXT, maxRecordsPerFile=CSV_FILE_ROWS).csv(path)
    return path


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """A report as JSON lines (one object per row)."""
    df.write.mode(mode).json(path)
    return path


def replace_table(df: DataFrame, name: str, target: str | None = None, batch_size: int = 10_000) -> None:
    """Full refresh of a stored table, which may be made from its own earlier contents.

    ``target`` is a JDBC url for a database outside Spark; without it the
    table is a catalog table.  Either way earlier contents are replaced.
    """
    if target and target.startswith("jdbc:"):
        (
            df.write.format("jdbc")
            .option("url", target)
            .option("dbtable", name)
            .option("batchsize", batch_size)
            .option("truncate", True)
            .mode("overwrite")
            .save()
        )
    else:
        path = f"{shared_root(df.sparkSession)}/sabana/tables/{name}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        point_table(df.sparkSession, name, path)


def point_table(spark: SparkSession, name: str, path: str) -> None:
    """Let a catalog table show the Parquet files in ``path``.

    The files that it showed before stay, so results that still read them are
    not disturbed.
    """
    if spark.catalog.tableExists(name) and spark.table(name).schema == spark.read.parquet(path).schema:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=path, source="parquet")


def read_table(spark: SparkSession, name: str, target: str | None = None) -> DataFrame:
    """A stored table, from the catalog or through JDBC."""
    if target and target.startswith("jdbc:"):
        return spark.read.format("jdbc").option("url", target).option("dbtable", name).load()
    return spark.table(name)


class Stages:
    """Committed stage outputs under one run folder.

    Each stage is written to a fresh attempt folder and its rows are counted on
    the way; only after the write succeeds is a small commit record written
    that names the attempt.  A
    restarted run reads committed stages back instead of recomputing them,
    and never sees a half-written attempt.  Nothing is deleted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commit_path(self, name: str) -> str:
        return f"{self.root}/{name}/_commit"

    def committed(self, name: str) -> str | None:
        try:
            rows = self.spark.read.text(self._commit_path(name)).collect()
        except AnalysisException:
            return None
        return rows[0][0] if rows else None

    def done(self, name: str) -> bool:
        return self.committed(name) is not None

    def write(self, name: str, df: DataFrame, fmt: str = "parquet") -> DataFrame:
        attempt = f"{self.root}/{name}/attempt-{uuid.uuid4().hex}"
        seen = Observation()
        writer = df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if fmt == "csv":
            writer.options(**CSV_TEXT).csv(attempt)
        elif fmt == "json":
            writer.json(attempt)
        else:
            writer.parquet(attempt)
        record = self.spark.createDataFrame([(f"{fmt}\t{seen.get['rows']}\t{attempt}",)], "value string")
        record.coalesce(1).write.mode("errorifexists").text(self._commit_path(name))
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        rec = self.committed(name)
        if rec is None:
            raise KeyError(f"stage {name} has not been committed")
        fmt, _, path = rec.split("\t", 2)
        if fmt == "json":
            return self.spark.read.json(path)
        if fmt == "csv":
            return _read_text(self.spark.read, path)
        return self.spark.read.parquet(path)

    def rows(self, name: str) -> int:
        """How many rows a committed stage has."""
        return int((self.committed(name) or "\t0").split("\t")[1])

    def show_as(self, name: str, table: str) -> None:
        """Let a catalog table show the files of a committed stage; nothing is copied."""
        point_table(self.spark, table, (self.committed(name) or "").split("\t")[-1])

    def run(self, name: str, build, fmt: str = "parquet") -> DataFrame:
        """The committed output of ``name``, building and committing it if needed."""
        if self.done(name):
            return self.read(name)
        return self.write(name, build(), fmt)
