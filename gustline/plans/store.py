"""Where the jobs keep their output tables."""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gustline.session import store_root
from gustline.sources.sinks import read_by_year


@dataclass(frozen=True)
class Store:
    """Output tables of one landing folder, each a Parquet or text table under ``root``."""

    spark: SparkSession
    root: str

    @classmethod
    def for_tables(cls, spark: SparkSession, tables_dir: str) -> Store:
        tag = os.path.basename(os.path.normpath(tables_dir)) or "tables"
        digest = hashlib.sha1((tables_dir if "://" in tables_dir else os.path.abspath(tables_dir)).encode()).hexdigest()[:8]
        return cls(spark, store_root(spark, f"{tag}-{digest}"))

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def read(self, table: str, years: list[int] | None = None) -> DataFrame:
        """A table kept by year, or only the given years of it."""
        return read_by_year(self.spark, self.path(table), years)
