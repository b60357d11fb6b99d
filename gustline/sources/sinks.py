"""Writers for the output tables.

Working tables are Parquet kept by year. Every write is a new version in a
folder of its own, listed beside the table with the years that it stands for;
readers take each year from its newest version. So a year without rows is
empty, not stale, other years stay as they were, and a result read before a
rerun can still be read after it. Text exports are comma
separated with ``NA`` for null and ISO timestamps with a literal ``Z`` (the
local standard time is written as is, never converted).
"""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSIONS = "version string, years array<int>, adds boolean, schema string"

TEXT_OPTIONS = {
    "nullValue": "NA",
    "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'",
    "dateFormat": "yyyy-MM-dd",
}


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write the new state of a whole Parquet table as a run of its own, so that results of earlier runs stay readable.

    Returns what was written; :func:`read_table` finds it again.
    """
    run = f"{path}/run={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(run)
    return df.sparkSession.read.schema(df.schema).parquet(run)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest run of a table written by :func:`write_table`."""
    newest = max(re.search(r"run=[^/]+", file)[0] for file in spark.read.parquet(path).inputFiles())
    return spark.read.parquet(f"{path}/{newest}")


def write_by_year(df: DataFrame, path: str, years: Sequence[int] | None = None, adds: bool = False) -> None:
    """Write rows that have a ``year`` as the new state of ``years``, or of the whole table when None.

    With ``adds`` they join the rows already there.
    """
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.partitionBy("year").parquet(f"{path}/data/{version}")
    listed = F.lit(None) if years is None else F.array(*map(F.lit, years))
    entry = [F.lit(version).alias("version"), listed.cast("array<int>").alias("years"), F.lit(adds).alias("adds"), F.lit(df.schema.json()).alias("schema")]
    df.sparkSession.range(0, 1, 1, 1).select(*entry).write.mode("append").parquet(f"{path}/versions")


def path_exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def has_versions(spark: SparkSession, path: str) -> bool:
    """Whether a table kept by year has been written under ``path``."""
    return path_exists(spark, f"{path}/versions")


def read_by_year(spark: SparkSession, path: str, years: Sequence[int] | None = None) -> DataFrame:
    """The current rows of a table kept by year, or of the given years of it."""
    newest_first = sorted(spark.read.schema(VERSIONS).parquet(f"{path}/versions").collect(), reverse=True)
    parts, settled = [], set()
    schema = T.StructType.fromJson(json.loads(newest_first[0].schema))
    for entry in newest_first:
        rows = spark.read.schema(schema).parquet(f"{path}/data/{entry.version}").select(schema.names)
        if entry.years is not None:
            rows = rows.where(F.col("year").isin(*entry.years))
        if settled:
            rows = rows.where(F.col("year").isNull() | ~F.col("year").isin(*settled))
        parts.append(rows if years is None else rows.where(F.col("year").isin(*years)))
        if not entry.adds:
            if entry.years is None:
                break
            settled |= set(entry.years)
        if years is not None and settled >= set(years):
            break
    return reduce(DataFrame.union, parts)


def write_text_export(
    df: DataFrame, path: str, order_by: Sequence[str], header: bool = True, years: Sequence[int] | None = None
) -> None:
    """Comma-separated text, one file set per year, rows ordered by ``order_by``.

    The export becomes the new state of ``years``, or of all years when None:
    a year that has lost its last row keeps no file with rows. Every column
    stays inside the files; the year folders are named ``file_year=<year>`` so
    that a reader gets the table back column for column. The order is a global
    range-partitioned sort, so part files read in name order give the rows in
    order without funnelling a year through one task.
    """

    def writer(rows: DataFrame) -> DataFrameWriter:
        return rows.write.mode("overwrite").options(**TEXT_OPTIONS).option("header", header)

    if years is None:
        whole = df.orderBy("year", *order_by).withColumn("file_year", F.col("year"))
        writer(whole).option("partitionOverwriteMode", "static").partitionBy("file_year").csv(path)
    for year in years or ():
        writer(df.where(F.col("year") == year).orderBy(*order_by)).csv(f"{path}/file_year={year}")


def write_headerless_csv(df: DataFrame, path: str, order_by: Sequence[str], years: Sequence[int] | None = None) -> None:
    """Headerless comma-separated text for older tools, one file set per year."""
    write_text_export(df, path, order_by, header=False, years=years)


def write_quarantine(df: DataFrame, path: str) -> DataFrame:
    """Write quarantined rows beside the clean tables and return them."""
    return write_table(df, path)
