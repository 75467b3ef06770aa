"""Access to the input tables by name.

Tables are Parquet datasets named ``<name>.parquet`` under one folder. Reading is
lazy: Catalyst prunes columns and pushes the date filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class Tables:
    """Named Parquet tables under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._frames: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """The table as a DataFrame; files are listed once per Tables instance."""
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(self.path(name))
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)
