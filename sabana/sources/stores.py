"""Stored tables and shared frames, kept apart by input folder and by the state of its files.

Every input folder has its own catalog databases.  Frames that several jobs of
a session share are dropped as soon as a file behind them changes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sabana.session import configure, shared_root
from sabana.sources.files import load, replace_table


def input_files(spark: SparkSession, folder: str, tables: Sequence[str]) -> DataFrame:
    """path, length and modificationTime of every file behind some input tables."""
    configure(spark)
    paths = [f"{folder.rstrip('/')}/{name}.parquet" for name in tables]
    return spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")


def run_key(spark: SparkSession, folder: str, tables: Sequence[str]) -> str:
    """A run id for the present state of some input tables.

    It follows the names, sizes and times of their files: a restarted run
    resumes, and changed input starts a new one.
    """
    content = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    state = input_files(spark, folder, tables).agg(F.count(F.lit(1)), content).first()
    return hashlib.sha1(f"{folder.rstrip('/')} {state[0]} {state[1]}".encode()).hexdigest()[:16]


def folder_key(folder: str) -> str:
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:8]


def stored_database(spark: SparkSession, area: str, folder: str) -> str:
    """The catalog database of a subject area for one input folder; its files live under the shared folder."""
    name = f"sabana_{area}_{folder_key(folder)}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{shared_root(spark)}/sabana/warehouse/{name}.db'")
    return name


def stored_table(df: DataFrame, area: str, folder: str, name: str) -> DataFrame:
    """``df`` as a stored table that replaces an earlier one, read back."""
    table = f"{stored_database(df.sparkSession, area, folder)}.{name}"
    replace_table(df, table)
    return df.sparkSession.table(table)


class InputFrames:
    """Frames derived from one input folder, computed once per session and state of its files."""

    #: The input tables that the frames are made from.
    TABLES: ClassVar[tuple[str, ...]] = ()
    _held: ClassVar[dict[tuple[str, str, str], "InputFrames"]] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.state = ""

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> Self:
        key = (cls.__name__, spark.sparkContext.applicationId, folder)
        state = run_key(spark, folder, cls.TABLES)
        held = cls._held.get(key)
        if held is None or held.state != state:
            if held is not None:
                held.release()
            held = cls._held[key] = cls(spark, folder)
            held.state = state
        return held

    def release(self) -> None:
        """Free the memory of the cached frames; those in use are computed again."""
        for frame in vars(self).values():
            if isinstance(frame, DataFrame):
                frame.unpersist()

    def table(self, name: str) -> DataFrame:
        return load(self.spark, self.folder, name)
