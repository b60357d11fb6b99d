"""Incremental jobs: streaming ingest with its daily weather and alerts, and merging new fetches into a store."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.config import HIGH_WIND_MPH, HOURLY_KEY_COLUMNS
from gustline.plans.raw_processing import RawStages, hourly_order
from gustline.plans.store import Store
from gustline.session import materialize
from gustline.sources.sinks import has_versions, path_exists, read_by_year, read_table, write_by_year, write_table
from gustline.sources.tables import TableSet
from gustline.streaming.ingest import read_alerts, read_daily, read_hourly, start_hourly_ingest

DEFAULT_CUTOFF = dt.datetime(2024, 12, 1)


def merge_new_station_hours(store_path: str, new_rows: DataFrame) -> None:
    """Append to the stored hourly table only the station hours it does not hold yet.

    Stored rows never change, and merging the same rows twice appends nothing
    the second time. The anti join is on the station-hour key; the new rows
    are the small side in the usual daily merge, and adaptive execution picks
    the join from their runtime size.
    """
    spark = new_rows.sparkSession
    if not has_versions(spark, store_path):
        write_by_year(new_rows, store_path)
        return
    new_rows = materialize(new_rows, "merge")
    years = [r[0] for r in new_rows.select("year").distinct().collect()]
    stored = read_by_year(spark, store_path, years).select(*HOURLY_KEY_COLUMNS)
    write_by_year(new_rows.join(stored, list(HOURLY_KEY_COLUMNS), "left_anti"), store_path, years, adds=True)


def _hourly_from(lines: DataFrame, calibrations: DataFrame) -> DataFrame:
    return RawStages(lines, calibrations, None).hourly_raw


def upsert_hourly_store(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Merge newly fetched lines into the stored hourly table and return it.

    The first call builds the table from lines fetched before ``cutoff`` and merges the later ones. A mark beside the table
    holds the last line merged: further calls parse only lines that arrived since, and without any they write nothing.
    """
    tables = TableSet(spark, tables_dir)
    store = Store.for_tables(spark, tables_dir)
    path = store.path(f"merged_hourly_{cutoff:%Y%m%dT%H%M%S}")
    lines, marks = tables.logger_lines, f"{path}/merged"
    started = path_exists(spark, marks)
    if started:
        new = lines.where(F.col("line_id") > read_table(spark, marks).first().last_line)
    else:
        if not has_versions(spark, path):
            write_by_year(_hourly_from(lines.where(F.col("fetched_at") < F.lit(cutoff)), tables.calibrations), path)
        new = lines.where(F.col("fetched_at") >= F.lit(cutoff))
    last = lines.agg(F.coalesce(F.max("line_id"), F.lit(-1))).first()[0]
    arrived = not new.isEmpty()
    if arrived:
        merge_new_station_hours(path, _hourly_from(new, tables.calibrations))
    if arrived or not started:
        write_table(spark.createDataFrame([(last,)], "last_line bigint"), marks)
    return hourly_order(read_by_year(spark, path))


def _ingest_all(spark: SparkSession, tables_dir: str) -> str:
    tables = TableSet(spark, tables_dir)
    store_dir = Store.for_tables(spark, tables_dir).path("stream")
    landed = os.path.join(tables_dir, "{logger_lines.parquet}")  # as a pattern it may be one file or a folder of parts
    query = start_hourly_ingest(spark, landed, store_dir, tables.calibrations, tables.measures)
    query.awaitTermination()
    return store_dir


def stream_ingest_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ingest stream over the landed lines and return the hourly table of every year it keeps."""
    return read_hourly(spark, _ingest_all(spark, tables_dir))


def stream_daily_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ingest stream and return the daily weather table it keeps current."""
    return read_daily(spark, _ingest_all(spark, tables_dir))


def stream_high_wind_alerts(spark: SparkSession, tables_dir: str, threshold_mph: float = HIGH_WIND_MPH) -> DataFrame:
    """Run the ingest stream and return the windy station-days of the daily table it keeps."""
    return read_alerts(spark, _ingest_all(spark, tables_dir), threshold_mph)
