"""Loading of fetched station files: the records of all copies in one table, and what each copy brought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.config import HOURLY_FIELDS, RAW_FIELDS
from gustline.operators.ingest import parse_logger_lines
from gustline.plans.raw_processing import malformed_reason
from gustline.session import materialize
from gustline.sources.tables import read_fetched_copies

COPY = ("file_name", "fetched_at")


def copy_report(records: DataFrame) -> DataFrame:
    """One row per fetched copy: its lines, those malformed or too long, its new records and its repeats.

    A record is new in the first copy of a file that holds it; records are the same when all 28 fields are. Only each
    record's first copy is kept while grouping, so a file fetched over and over shrinks before it is shuffled.
    """

    def number(condition: Column) -> Column:
        return F.count(F.when(condition, True))

    lines = records.groupBy(*COPY).agg(
        F.count("*").alias("lines"), number(malformed_reason().isNotNull()).alias("malformed"), number(F.col("field_count") > HOURLY_FIELDS).alias("long_lines")
    )
    first = records.groupBy("file_name", *RAW_FIELDS).agg(F.min("fetched_at").alias("fetched_at"))
    new = first.groupBy(*COPY).agg(F.count("*").alias("new_records"))
    fresh = F.coalesce("new_records", F.lit(0))
    return lines.join(new, [*COPY], "left").select(*COPY, "lines", "malformed", "long_lines", fresh.alias("new_records"), (F.col("lines") - fresh).alias("repeats"))


def load_station_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every copy under ``folder`` into one table of records and report on each copy."""
    lines = read_fetched_copies(spark, folder).withColumn("line_id", F.monotonically_increasing_id())
    return copy_report(materialize(parse_logger_lines(lines), "station_records"))
