"""Sets of tables that are published together, version by version."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from sabana.sources.commits import Commits


class VersionedTables:
    """Tables that belong together, such as a star schema.

    All tables of a version are written first; one commit then makes them the
    current ones.  Readers therefore never see tables of two loads, a load that
    stops leaves the version before it current, and older versions stay readable.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.commits = Commits(spark, root)

    def publish(self, tables: Mapping[str, DataFrame], label: str = "", check: Callable[[dict[str, DataFrame]], None] | None = None) -> int:
        """Write a complete version, make it current and return its number.

        ``check`` gets the written tables before they become the current ones; an
        error that it raises leaves the version before them current.
        """
        attempt = uuid.uuid4().hex
        for name, table in tables.items():
            table.write.parquet(f"{self.root}/{attempt}/{name}")
        if check:
            check(self._tables(attempt, tables))
        self.commits.add("\n".join([attempt, label, *tables]))
        return self.current()

    def labels(self) -> list[str]:
        """What each version was published as, from version 1 on."""
        return [commit.split("\n")[1] for commit in self.commits.all()]

    def current(self) -> int:
        """The number of the current version; 0 before the first."""
        return len(self.commits.names("commits"))

    def read(self, version: int | None = None) -> dict[str, DataFrame]:
        """The tables of one version, the current one by default."""
        published = self.commits.all()
        attempt, _, *names = published[(version or len(published)) - 1].split("\n")
        return self._tables(attempt, names)

    def _tables(self, attempt: str, names: Iterable[str]) -> dict[str, DataFrame]:
        return {name: self.spark.read.parquet(f"{self.root}/{attempt}/{name}") for name in names}
