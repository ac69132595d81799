"""Parquet sources of the tenant tables, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.schemas import TABLES


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table ``<root>/<name>.parquet`` with its declared schema.

    A file whose column types differ from the declaration fails at scan time
    instead of being coerced.
    """
    return spark.read.schema(TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Sources:
    """The bundle of tenant tables one run reads, loaded lazily by name.

    Tables can be replaced (for example by a rebuilt ledger) with
    :meth:`replace`, which returns a new bundle and leaves this one intact.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, frames: dict | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name} is not in this bundle")
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **frames: DataFrame) -> "Sources":
        merged = dict(self._frames)
        merged.update(frames)
        return Sources(self.spark, self.root, merged)


def load_sources(spark: SparkSession, root: str) -> Sources:
    """All tenant tables under ``root`` (one ``<name>.parquet`` each)."""
    return Sources(spark, root)
