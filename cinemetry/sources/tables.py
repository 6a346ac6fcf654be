"""Catalogue tables stored as one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; filters and column choices later reach the Parquet scan.

    Catalogue tables are read with their declared schema, which spares the
    driver from opening file footers to infer it; other tables are inferred.
    """
    from cinemetry.schema import TABLES

    path = table_path(folder, name)
    if name in TABLES:
        return spark.read.schema(TABLES[name].struct).parquet(path)
    return spark.read.parquet(path)


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, path).movies``.

    Each attribute is a fresh scan, so Catalyst prunes columns and pushes
    filters per query instead of sharing one wide read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)
