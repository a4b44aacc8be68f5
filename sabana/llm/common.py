"""What the text operators share: reading tables, batch sizes, files on workers."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sabana.session import job_folder, shared_root
from sabana.sources.files import load

BATCH_ROWS = 512


def small_batches(spark: SparkSession) -> None:
    """Let texts reach Python in batches of at most ``BATCH_ROWS`` rows."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder, to be handed to Python in small batches."""
    small_batches(spark)
    return load(spark, folder, name)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file; its folder defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def whole_text(column: str | Column) -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder and read back from there."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back, for tables that several steps read."""
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
