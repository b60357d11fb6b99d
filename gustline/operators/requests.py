"""Report requests turned into the station-days and station-years they ask about.

A request names a kind (``wind`` or ``precip``), a report date and a list of
stations that may be empty, repeat an id or name an unknown station. Each
request is answered on its own, so a request filed twice is answered under
both ids. Requests are expanded into equi-join keys (station and day, or
station and year) so the reports join on equality instead of scanning each
station's history per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.config import WIND_REPORT_DAYS


def requested_stations(requests: DataFrame, kind: str) -> DataFrame:
    """One row per request of ``kind`` and distinct station id: request_id, as_of, sta."""
    return (
        requests.where(F.col("kind") == F.lit(kind))
        .select("request_id", "as_of", F.explode(F.array_distinct("station_ids")).alias("sta"))
        .where(F.col("sta").isNotNull())
    )


def report_days(wanted: DataFrame, days: int = WIND_REPORT_DAYS) -> DataFrame:
    """Each requested station with every whole day in the ``days`` days before the report date."""
    return wanted.select(
        "request_id",
        "sta",
        F.explode(F.sequence(F.date_sub("as_of", days), F.date_sub("as_of", 1))).alias("date"),
    )


def previous_day(wanted: DataFrame) -> DataFrame:
    """Each requested station with the day before the report date."""
    return wanted.select("request_id", "sta", F.date_sub("as_of", 1).alias("date"))


def report_year(wanted: DataFrame) -> DataFrame:
    """Each requested station with the year and month of the report date."""
    return wanted.select(
        "request_id", "sta", F.year("as_of").alias("year"), F.month("as_of").alias("month")
    )


def record_keys_for_days(days: DataFrame) -> DataFrame:
    """Distinct raw record keys (x1 = station, x2 = year, x3 = day of year) covering the given station-days."""
    return days.select(
        F.col("sta").cast("double").alias("x1"),
        F.year("date").cast("double").alias("x2"),
        F.dayofyear("date").cast("double").alias("x3"),
    ).distinct()


def record_keys_for_years(years: DataFrame) -> DataFrame:
    """Distinct raw record keys (x1 = station, x2 = year) covering the given station-years."""
    return years.select(F.col("sta").cast("double").alias("x1"), F.col("year").cast("double").alias("x2")).distinct()
