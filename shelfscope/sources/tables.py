"""Reading the weekly extract tables.

`Extracts` opens the Parquet tables of one extract folder with their declared
schemas.  Reads are lazy: nothing is scanned until a result is computed, and
Catalyst pushes each rule's filters and column selection into the scan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.sources.schemas import REQUIRED_COLUMNS, SCHEMAS


class MissingSourceError(RuntimeError):
    """A source table, or a column a rule needs, is absent."""


def table_path(root: str, name: str) -> str:
    return posixpath.join(root.rstrip("/"), f"{name}.parquet")


class Extracts:
    """The extract tables under one folder, `<root>/<table>.parquet`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            reader = self.spark.read
            schema = SCHEMAS.get(name)
            if schema is not None:
                reader = reader.schema(schema)
            self._cache[name] = reader.parquet(table_path(self.root, name))
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def validate(self, names: list[str]) -> None:
        """Fail when a table is missing or lacks a column its rules need.

        Reads only file footers (the schema as stored), not the data.
        """
        problems = []
        for name in names:
            try:
                stored = self.spark.read.parquet(table_path(self.root, name)).columns
            except Exception as exc:
                problems.append(f"{name}: cannot be read ({type(exc).__name__})")
                continue
            absent = [c for c in REQUIRED_COLUMNS.get(name, ()) if c not in stored]
            if absent:
                problems.append(f"{name}: missing columns {absent}")
        if problems:
            raise MissingSourceError("; ".join(problems))


class CatalogExtracts(Extracts):
    """The extract tables registered in a catalog, `<database>.<table>` (or bare names).

    Columns are selected in the declared order and cast to the declared
    types, so every rule sees the same schema as with Parquet folders; a
    missing required column fails the read, a missing optional one reads as
    null.  Filters on the date columns still reach the table's scan.
    """

    def __init__(self, spark: SparkSession, database: str | None = None):
        super().__init__(spark, root=database or "")
        self.database = database

    def _name(self, name: str) -> str:
        return f"{self.database}.{name}" if self.database else name

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            df = self.spark.table(self._name(name))
            schema = SCHEMAS.get(name)
            if schema is not None:
                required = REQUIRED_COLUMNS.get(name, ())
                absent = [c for c in required if c not in df.columns]
                if absent:
                    raise MissingSourceError(f"{self._name(name)}: missing columns {absent}")
                df = df.select(*[
                    (df[f.name].cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)).alias(f.name)
                    for f in schema.fields
                ])
            self._cache[name] = df
        return self._cache[name]

    def validate(self, names: list[str]) -> None:
        problems = []
        for name in names:
            try:
                stored = self.spark.table(self._name(name)).columns
            except Exception as exc:
                problems.append(f"{self._name(name)}: cannot be read ({type(exc).__name__})")
                continue
            absent = [c for c in REQUIRED_COLUMNS.get(name, ()) if c not in stored]
            if absent:
                problems.append(f"{self._name(name)}: missing columns {absent}")
        if problems:
            raise MissingSourceError("; ".join(problems))


CATALOG_PREFIX = "catalog:"


def open_extracts(spark: SparkSession, root: str) -> Extracts:
    """Extracts under a folder, or in a catalog database when `root` is `catalog:<database>`."""
    if root.startswith(CATALOG_PREFIX):
        return CatalogExtracts(spark, root[len(CATALOG_PREFIX):] or None)
    return Extracts(spark, root)
