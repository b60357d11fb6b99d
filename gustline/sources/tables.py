"""Input tables.

The landed data is five Parquet tables in one folder:

* ``logger_lines`` - one row per line of a fetched station file (the large one);
* ``stations``, ``calibrations``, ``measures`` - small lookups;
* ``report_requests`` - one row per requested report run.

Raw station files that have not been loaded yet can be scanned with
:func:`read_logger_files`, which yields the same columns as ``logger_lines``.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.session import tune_for_wide_records

LOGGER_LINE_COLUMNS = ("line_id", "file_name", "line_no", "fetched_at", "line")
LOGGER_LINES_SCHEMA = "line_id bigint, file_name string, line_no bigint, fetched_at timestamp_ntz, line string"


@dataclass
class TableSet:
    """Lazily opened Parquet tables of one landing folder."""

    spark: SparkSession
    root: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        tune_for_wide_records(self.spark)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(os.path.join(self.root, f"{name}.parquet"))
        return self._cache[name]

    @property
    def logger_lines(self) -> DataFrame:
        return self.table("logger_lines")

    @property
    def stations(self) -> DataFrame:
        return self.table("stations")

    @property
    def calibrations(self) -> DataFrame:
        return self.table("calibrations")

    @property
    def measures(self) -> DataFrame:
        return self.table("measures")

    @property
    def report_requests(self) -> DataFrame:
        return self.table("report_requests")


def read_logger_files(spark: SparkSession, path: str) -> DataFrame:
    """Scan raw station files (``met<station>.dat``, no header) into ``logger_lines`` columns.

    ``line_id`` follows file order and, within a file, line order; ``line_no``
    is the 1-based line within its file and ``fetched_at`` the file's
    modification time. Ids and line numbers are computed without gathering a
    file in one task: each scan partition counts its lines per file, running
    sums over those few counts (one row per input split) give each split's
    first id and first line number, and a join puts them back on the lines.
    """
    raw = (
        spark.read.text(path)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("fetched_at"),
            F.monotonically_increasing_id().alias("row_id"),
        )
        .withColumn("file_name", F.regexp_extract("path", r"([^/]+)$", 1))
        .withColumn("part", F.shiftright("row_id", 33))
    )
    # One row per (file, scan partition).
    splits = raw.groupBy("path", "part").agg(
        F.count("*").alias("n"),
        F.min("row_id").alias("first_row"),
        F.min("fetched_at").alias("fetched_at"),
    )
    splits = splits.select(
        "path",
        "part",
        "first_row",
        F.coalesce(F.sum("n").over(Window.partitionBy("path").orderBy("part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("line_before"),
        F.coalesce(F.sum("n").over(Window.orderBy("fetched_at", "path", "part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("id_before"),
    )
    offset = F.col("row_id") - F.col("first_row")
    return raw.join(splits, ["path", "part"]).select(
        (F.col("id_before") + offset).cast("bigint").alias("line_id"),
        "file_name",
        (F.col("line_before") + offset + F.lit(1)).cast("bigint").alias("line_no"),
        "fetched_at",
        "line",
    )


def read_fetched_copies(spark: SparkSession, path: str) -> DataFrame:
    """Scan a folder tree of fetched copies of station files: file_name, fetched_at and line.

    A copy is the headerless text in ``fetched_at=<time>/file_name=<station file>/``, so its name and time come from the
    folders and are never guessed from a file's own dates.
    """
    columns = "line string, fetched_at timestamp_ntz, file_name string"
    return spark.read.schema(columns).option("lineSep", "\n").text(path).select("file_name", "fetched_at", "line")


def read_text_export(spark: SparkSession, path: str, schema, header: bool = True) -> DataFrame:
    """Read a comma-separated export back with the rules it was written with (NA for null, ISO times).

    ``schema`` is the table's schema; the ``file_year`` folder column the
    writer adds is dropped, since the year is also inside every row.
    """
    from pyspark.sql import types as T

    from gustline.sources.sinks import TEXT_OPTIONS

    full = T.StructType([*schema.fields, T.StructField("file_year", T.IntegerType())])
    return spark.read.schema(full).options(**TEXT_OPTIONS).option("header", header).csv(path).drop("file_year")
