"""Continuous ingest of logger lines with Structured Streaming.

Lines are read as a file stream in arrival order. Each micro-batch
(``foreachBatch``) does three things:

1. appends its raw lines to a line store partitioned by the record's
   ``(year, day)`` - the smallest unit that every record rule (exact dedup, rain
   split, first row per station hour) stays inside;
2. recomputes the hourly and rain tables of just the ``(year, day)``
   partitions the batch touched, from every line stored for them so far, and
   replaces those partitions (dynamic partition overwrite);
3. recomputes the daily weather of the touched dates the same way.

Because each touched partition is rebuilt from all of its lines, the final
tables equal a batch run over the whole history whatever the batch
boundaries, and a late block of old records simply re-touches its days. A
batch that is replayed after a failure appends lines that are exact copies
(which the exact dedup removes) and overwrites the same partitions, so replays
are harmless; the stream's checkpoint makes sure no landed file is skipped.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from gustline.config import HIGH_WIND_MPH
from gustline.functions.calendar import date_from_day_of_year
from gustline.functions.numbers import is_whole, parse_number
from gustline.operators import aggregates, ingest, quality
from gustline.operators.ingest import year_value_ok
from gustline.operators.joins import spread_by
from gustline.operators.lookups import measure_specs
from gustline.plans.raw_processing import hourly_from_lines, hourly_order, rain_table
from gustline.session import materialize
from gustline.sources.tables import LOGGER_LINE_COLUMNS, LOGGER_LINES_SCHEMA

PARTITION_KEYS = ("year_key", "day_key")

#: Tasks that share the lines of a batch that belong to no day.
UNDATED_PARTS = 16


def with_partition_keys(lines: DataFrame) -> DataFrame:
    """Raw lines plus the record's year and day (null when not whole), read from fields 2 and 3 only."""
    fields = F.split(F.col("line"), ",", 4)
    x2 = parse_number(F.try_element_at(fields, F.lit(2)))
    x3 = parse_number(F.try_element_at(fields, F.lit(3)))
    return lines.select(
        *LOGGER_LINE_COLUMNS,
        F.when(year_value_ok(x2), x2).try_cast("int").alias("year_key"),
        F.when(is_whole(x3), x3).try_cast("int").alias("day_key"),
    )


@dataclass
class IngestTables:
    """Tables the streaming ingest keeps under one folder."""

    root: str

    @property
    def lines(self) -> str:
        return os.path.join(self.root, "lines")

    @property
    def hourly(self) -> str:
        return os.path.join(self.root, "hourly_raw")

    @property
    def rain(self) -> str:
        return os.path.join(self.root, "rain_raw")

    @property
    def daily(self) -> str:
        return os.path.join(self.root, "daily_weather")


class HourlyIngest:
    """``foreachBatch`` handler that keeps the hourly, rain and daily tables current."""

    def __init__(self, spark: SparkSession, tables: IngestTables, calibrations: DataFrame, measures: DataFrame):
        self.spark = spark
        self.tables = tables
        self.calibrations = calibrations
        self.specs = measure_specs(measures)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        routed = with_partition_keys(batch)
        undated = F.when(F.col("year_key").isNull() | F.col("day_key").isNull(), F.col("line_id") % UNDATED_PARTS)
        dealt = spread_by(routed.withColumn("undated_part", undated), *PARTITION_KEYS, "undated_part").drop("undated_part")
        found = Observation()
        seen = dealt.observe(found, F.collect_set(F.struct(*PARTITION_KEYS)).alias("days"))
        seen.write.mode("append").partitionBy(*PARTITION_KEYS).parquet(self.tables.lines)
        touched = found.get["days"]
        if not touched:
            return
        stored = self.spark.read.parquet(self.tables.lines).where(_any_day(touched))
        keyed = ingest.keyed_lines(stored)
        rain = materialize(ingest.distinct_rain(keyed), "stream-rain")
        first = ingest.first_hourly_lines(keyed, rain, deal_by=("year", "day"))
        _replace_days(hourly_from_lines(first, self.calibrations), touched, self.tables.hourly)
        _replace_days(spread_by(rain_table(rain), "year", "day"), touched, self.tables.rain)
        hourly = self.spark.read.parquet(self.tables.hourly).where(_any_day(touched, "year", "day_part") & F.col("is_row"))
        qc = quality.mask_to_null(quality.add_calendar(hourly), self.specs)
        days = self.spark.createDataFrame(touched, "year int, day int")
        dates = days.select(date_from_day_of_year(F.col("year"), F.col("day")).alias("Date")).where("Date is not null").distinct().collect()
        _replace(spread_by(aggregates.daily_weather(qc), "Date"), dates, self.tables.daily, ["Date"])


def _any_day(touched: Sequence[Row], year_key: str = "year_key", day_key: str = "day_key") -> Column:
    """A filter on a table's partitions: the days of one batch, at most one per calendar day in it."""
    by_year: dict[int | None, list[int | None]] = {}
    for year, day in touched:
        by_year.setdefault(year, []).append(day)
    found = F.lit(False)
    for year, days in by_year.items():
        day = F.col(day_key).isin(*[d for d in days if d is not None])
        if None in days:
            day = F.coalesce(day, F.lit(False)) | F.col(day_key).isNull()
        found = found | (F.col(year_key).eqNullSafe(F.lit(year)) & day)
    return found


def _replace(df: DataFrame, touched: Sequence[Row], path: str, keys: list[str]) -> None:
    """Replace the partitions named by ``touched``; one that has no rows left keeps only a marker that readers skip.

    The rows of a partition should lie in one task, which then writes them as one file.
    """
    spark, found = df.sparkSession, Observation()

    def write(rows: DataFrame) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)

    write(df.withColumn("is_row", F.lit(True)).observe(found, F.collect_set(F.struct(*keys)).alias("parts")))
    empty = {tuple(part) for part in touched} - {tuple(part) for part in found.get["parts"]}
    if empty:
        marks = spark.createDataFrame(sorted(empty, key=str), T.StructType([df.schema[key] for key in keys]))
        columns = [F.col(c.name) if c.name in keys else F.lit(None).cast(c.dataType).alias(c.name) for c in df.schema]
        write(spread_by(marks.select(*columns, F.lit(False).alias("is_row")), *keys))


def _replace_days(df: DataFrame, days: Sequence[Row], path: str) -> None:
    """Replace whole days of records; the day stays a column of the rows too."""
    _replace(df.withColumn("day_part", F.col("day")), days, path, ["year", "day_part"])


def start_hourly_ingest(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    calibrations: DataFrame,
    measures: DataFrame,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream over the Parquet line files landing in ``landing_dir`` (a folder or a glob).

    Progress lives in ``<store_dir>/_stream_checkpoint``; restarting with the
    same folders resumes after the last committed batch.
    """
    reader = spark.readStream.schema(LOGGER_LINES_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(landing_dir).select(*LOGGER_LINE_COLUMNS)
    handler = HourlyIngest(spark, IngestTables(store_dir), calibrations, measures)
    writer = lines.writeStream.foreachBatch(handler).option(
        "checkpointLocation", os.path.join(store_dir, "_stream_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_hourly(spark: SparkSession, store_dir: str) -> DataFrame:
    hourly = spark.read.parquet(IngestTables(store_dir).hourly).where("is_row").drop("day_part", "is_row")
    return hourly_order(hourly)


def read_rain(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.parquet(IngestTables(store_dir).rain).where("is_row").select("line_id", "sta", "year", "day", "time", "ppt")


def read_daily(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.parquet(IngestTables(store_dir).daily).where("is_row").select(*aggregates.DAILY_WEATHER_COLUMNS)


def read_alerts(spark: SparkSession, store_dir: str, threshold_mph: float = HIGH_WIND_MPH) -> DataFrame:
    return aggregates.high_wind_days(read_daily(spark, store_dir), threshold_mph)
