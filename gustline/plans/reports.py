"""Report jobs: daily weather and precipitation tables, the request-driven wind and
precipitation reports, high-wind alerts and the scheduled daily run.

Request-driven reports first turn the requests into the station-days (wind) or
station-years (precipitation) they need and keep only those raw records right
after parsing, so a report reads the whole landing table once but shuffles and
aggregates only the records it reports on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.config import HIGH_WIND_MPH, SECTOR_WIDTH_DEG, SPEED_BIN_MPS
from gustline.operators import aggregates, requests
from gustline.plans.quality_control import quality_controlled, run_quality_control
from gustline.plans.raw_processing import run_raw_processing
from gustline.plans.store import Store
from gustline.session import materialize
from gustline.sources.sinks import write_table
from gustline.sources.tables import TableSet

WIND_REPORT_COLUMNS = ("request_id", *aggregates.DAILY_WEATHER_COLUMNS)


def wind_report_rows(daily: DataFrame, wanted: DataFrame) -> DataFrame:
    """Daily weather rows of each wind request's stations over the seven days before its date."""
    days = requests.report_days(wanted).select("request_id", F.col("sta").alias("Station"), F.col("date").alias("Date"))
    return days.join(daily, ["Station", "Date"], "inner").select(*WIND_REPORT_COLUMNS)


def peak_gust_rows(daily: DataFrame, wanted: DataFrame) -> DataFrame:
    """Peak gust of the day before each wind request's date, per requested station with a row that day."""
    day = requests.previous_day(wanted).select("request_id", F.col("sta").alias("Station"), F.col("date").alias("Date"))
    return day.join(daily, ["Station", "Date"], "inner").select(
        "request_id", "Station", F.col("Maximum_Daily_Wind_Speed_mph").alias("peak_mph")
    )


def alert_rows(peaks: DataFrame, threshold_mph: float = HIGH_WIND_MPH) -> DataFrame:
    """Windy when the rounded peak gust reached the threshold; a null peak is calm."""
    return peaks.select(
        "request_id",
        "Station",
        "peak_mph",
        F.coalesce(F.col("peak_mph") >= F.lit(threshold_mph), F.lit(False)).alias("windy"),
    )


def alert_messages(alerts: DataFrame) -> DataFrame:
    """One readable line per requested station saying windy or calm."""
    return alerts.select(
        "request_id",
        "Station",
        F.when(
            F.col("windy"),
            F.format_string("Station %d: windy, peak gust %.2f mph", F.col("Station"), F.col("peak_mph")),
        )
        .otherwise(F.format_string("Station %d: calm", F.col("Station")))
        .alias("message"),
    )


def wind_frequency_rows(
    qc: DataFrame, wanted: DataFrame, sector_width: float = SECTOR_WIDTH_DEG, speed_width: float = SPEED_BIN_MPS
) -> DataFrame:
    """Hours of the day before each wind request's date, counted by direction sector and speed bin."""
    day = requests.previous_day(wanted)
    bins = aggregates.wind_rose_bins(qc, sector_width, speed_width).select("sta", "date", "sector", "speed_bin")
    return (
        day.join(bins, ["sta", "date"], "inner")
        .groupBy("request_id", "sta", "sector", "speed_bin")
        .agg(F.count(F.lit(1)).alias("hours"))
    )


def coverage_rows(qc: DataFrame, wanted: DataFrame) -> DataFrame:
    """First and last hour and row count of each requested station in its report year (0 rows if none)."""
    years = requests.report_year(wanted).select("request_id", "sta", "year")
    cover = aggregates.station_coverage(qc)
    return years.join(cover, ["sta", "year"], "left").select(
        "request_id", "sta", "min_date", "max_date", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )


def precip_report_rows(qc: DataFrame, wanted: DataFrame) -> DataFrame:
    """Daily rain of each requested station from the report month to the end of its year."""
    years = requests.report_year(wanted).withColumnRenamed("month", "from_month")
    daily = aggregates.daily_precip(qc).withColumn("year", F.year("date"))
    return (
        years.join(daily, ["sta", "year"], "inner")
        .where(F.month("date") >= F.col("from_month"))
        .select("request_id", "sta", "date", "precip_total_mm", "no_hrly_records")
    )


def _qc_for_days(tables: TableSet, days: DataFrame) -> DataFrame:
    return quality_controlled(tables, None, only_keys=requests.record_keys_for_days(days))


def _qc_for_years(tables: TableSet, years: DataFrame) -> DataFrame:
    return quality_controlled(tables, None, only_keys=requests.record_keys_for_years(years))


# ---------------------------------------------------------------------------
# Runnable queries over a landing folder: (spark, tables_dir, ...) -> DataFrame
# ---------------------------------------------------------------------------


def daily_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily wind, temperature and rain summary for every station and day."""
    return aggregates.daily_weather(quality_controlled(TableSet(spark, tables_dir), None))


def daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily chart series (peak gust, mean temperature, rain) per station."""
    return aggregates.daily_series(daily_weather(spark, tables_dir))


def high_wind_days(spark: SparkSession, tables_dir: str, threshold_mph: float = HIGH_WIND_MPH) -> DataFrame:
    """Every station-day whose rounded peak gust reached the threshold."""
    return aggregates.high_wind_days(daily_weather(spark, tables_dir), threshold_mph)


def daily_precip_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rain total and reporting hours for every station and day."""
    return aggregates.daily_precip(quality_controlled(TableSet(spark, tables_dir), None))


def wind_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily weather table of each wind request's stations over the seven days before its date.

    Also writes what goes out with the reports: the high-wind messages and wind-rose counts of the day before, and the
    daily series for the charts.
    """
    tables = TableSet(spark, tables_dir)
    store = Store.for_tables(spark, tables_dir)
    wanted = requests.requested_stations(tables.report_requests, "wind")
    qc = materialize(_qc_for_days(tables, requests.report_days(wanted)), "report_hours")
    daily = materialize(aggregates.daily_weather(qc), "report_days")
    write_table(alert_messages(alert_rows(peak_gust_rows(daily, wanted))), store.path("reports/wind/high_wind_alert"))
    write_table(wind_frequency_rows(qc, wanted), store.path("reports/wind/wind_frequency"))
    write_table(aggregates.daily_series(daily), store.path("reports/wind/daily_series"))
    return wind_report_rows(daily, wanted)


def yesterday_peak_gust(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak gust of the day before each wind request's date, per requested station."""
    tables = TableSet(spark, tables_dir)
    wanted = requests.requested_stations(tables.report_requests, "wind")
    qc = _qc_for_days(tables, requests.previous_day(wanted))
    return peak_gust_rows(aggregates.daily_weather(qc), wanted)


def high_wind_alert(spark: SparkSession, tables_dir: str, threshold_mph: float = HIGH_WIND_MPH) -> DataFrame:
    """Windy or calm for each requested station on the day before the report date; the messages are written beside."""
    alerts = materialize(alert_rows(yesterday_peak_gust(spark, tables_dir), threshold_mph), "alerts")
    write_table(alert_messages(alerts), Store.for_tables(spark, tables_dir).path("reports/high_wind_alert"))
    return alerts


def wind_frequency(
    spark: SparkSession, tables_dir: str, sector_width: float = SECTOR_WIDTH_DEG, speed_width: float = SPEED_BIN_MPS
) -> DataFrame:
    """Wind-rose counts of the previous day's hours per wind request and station, by sector (degrees) and speed (m/s)."""
    tables = TableSet(spark, tables_dir)
    wanted = requests.requested_stations(tables.report_requests, "wind")
    qc = _qc_for_days(tables, requests.previous_day(wanted))
    return wind_frequency_rows(qc, wanted, sector_width, speed_width)


def station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last hour and row count of each precipitation request's stations in the report year."""
    tables = TableSet(spark, tables_dir)
    wanted = requests.requested_stations(tables.report_requests, "precip")
    qc = _qc_for_years(tables, requests.report_year(wanted))
    return coverage_rows(qc, wanted)


def precip_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rain of each precipitation request's stations from the report month onward; their coverage is written beside."""
    tables = TableSet(spark, tables_dir)
    wanted = requests.requested_stations(tables.report_requests, "precip")
    qc = materialize(_qc_for_years(tables, requests.report_year(wanted)), "report_hours")
    write_table(coverage_rows(qc, wanted), Store.for_tables(spark, tables_dir).path("reports/precip/station_coverage"))
    return precip_report_rows(qc, wanted)


def latest_request_date(requests_df: DataFrame, kind: str = "wind") -> dt.date | None:
    """The newest report date among requests of ``kind`` (one scalar)."""
    row = requests_df.where(F.col("kind") == kind).agg(F.max("as_of").alias("d")).first()
    return row["d"] if row else None


def daily_run(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """The scheduled run for ``run_date`` (default: the newest wind request date).

    Rebuilds the processed and checked tables of every year touched by the
    seven days up to the run date, writes them, then answers that day's
    requests from the rebuilt tables: the wind report rows are returned; the
    alerts, wind-rose counts, precipitation reports and coverage, stage counts
    and the split reconciliation are written beside them.
    """
    tables = TableSet(spark, tables_dir)
    store = Store.for_tables(spark, tables_dir)
    if run_date is None:
        run_date = latest_request_date(tables.report_requests)
    if run_date is None:
        raise ValueError("no run date given and no wind request to take it from")
    years = sorted({(run_date - dt.timedelta(days=k)).year for k in range(0, 8)})
    run_raw_processing(tables, store, years)
    run_quality_control(tables, store, years)
    qc = store.read("hourly_filtered").where(F.col("year").isin(*years))
    todays = tables.report_requests.where(F.col("as_of") == F.lit(run_date))
    wind = requests.requested_stations(todays, "wind")
    precip = requests.requested_stations(todays, "precip")
    daily = aggregates.daily_weather(qc)
    tag = run_date.isoformat()
    report = write_table(wind_report_rows(daily, wind), store.path(f"reports/{tag}/wind_report"))
    write_table(alert_messages(alert_rows(peak_gust_rows(daily, wind))), store.path(f"reports/{tag}/high_wind_alert"))
    write_table(wind_frequency_rows(qc, wind), store.path(f"reports/{tag}/wind_frequency"))
    write_table(precip_report_rows(qc, precip), store.path(f"reports/{tag}/precip_report"))
    write_table(coverage_rows(qc, precip), store.path(f"reports/{tag}/station_coverage"))
    return report.select(*WIND_REPORT_COLUMNS)
