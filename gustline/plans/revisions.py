"""Figures of reports already sent that lines fetched later have changed.

Every request has a moment of its own at which its report was made, but a station-day looks different only after new
records of that day came in. So each day is processed once per state that some report saw, and once as it is now. The
states run through the same rules as any hourly table in one pass, each under a number that stands in for its station.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.config import RAW_FIELDS, SENTINELS
from gustline.operators import aggregates, ingest, quality, requests
from gustline.operators.lookups import MeasureSpec, measure_specs
from gustline.plans.raw_processing import RawStages
from gustline.session import materialize
from gustline.sources.tables import TableSet

WIND_FIGURES = aggregates.DAILY_WEATHER_COLUMNS[2:]
PRECIP_FIGURES = ("precip_total_mm", "no_hrly_records")
DAY = ("x1", "x2", "x3")


def reported_days(report_requests: DataFrame) -> DataFrame:
    """(request_id, kind, sent_at, sta, date, x1, x2, x3): every day before its date that a request reports on."""
    wind = requests.report_days(requests.requested_stations(report_requests, "wind"))
    precip = requests.requested_stations(report_requests, "precip").where(F.dayofmonth("as_of") > 1)
    month = F.explode(F.sequence(F.trunc("as_of", "month"), F.date_sub("as_of", 1))).alias("date")
    days = wind.select("request_id", "sta", "date").union(precip.select("request_id", "sta", month))
    sent = report_requests.select("request_id", "kind", F.col("requested_at").alias("sent_at"))
    keys = [F.col("sta").cast("double").alias("x1"), F.year("date").cast("double").alias("x2"), F.dayofyear("date").cast("double").alias("x3")]
    return days.where(~F.col("sta").isin(*map(int, SENTINELS))).join(sent, "request_id").select("request_id", "kind", "sent_at", "sta", "date", *keys)


def day_states(days: DataFrame, records: DataFrame) -> DataFrame:
    """`days` with `sent`, the newest arrival that their report saw, and `current`, the newest of all; null if there is none."""
    arrivals = records.select(*DAY, "first_seen").distinct()
    seen = F.when(F.col("first_seen") <= F.col("sent_at"), F.col("first_seen"))
    return days.join(arrivals, [*DAY], "left").groupBy(*days.columns).agg(F.max(seen).alias("sent"), F.max("first_seen").alias("current"))


def process_states(states: DataFrame, records: DataFrame, calibrations: DataFrame, specs: Sequence[MeasureSpec]) -> DataFrame:
    """Checked hours of each state (x1, x2, x3, state, number): of a station-day, the records first seen up to `state`.

    The station of the result is the state's number, under which the station's calibration applies.
    """
    number = F.col("number").cast("double")
    seen = records.join(states, [*DAY]).where(F.col("first_seen") <= F.col("state")).withColumn("x1", number)
    divisors = calibrations.withColumn("x1", F.col("station_id").cast("double")).join(states, "x1").select(F.col("number").alias("station_id"), "variable", "divisor")
    stages = RawStages(records, divisors, records=materialize(seen.select("line_id", *RAW_FIELDS), "records"))
    return quality.mask_to_null(quality.add_calendar(stages.hourly_raw), specs)


def differs(sent: Column, current: Column) -> Column:
    """Whether two figures differ by more than a rounding error; two nulls don't."""
    return F.when(sent.isNull() | current.isNull(), sent.isNull() != current.isNull()).otherwise(F.abs(sent - current) > 1e-6)


def revised_figures(compared: DataFrame, daily: DataFrame, figures: Sequence[str]) -> DataFrame:
    """One row per figure whose value in the state `sent_number` is not that in `current_number`."""

    def figures_of(name: str) -> DataFrame:
        return daily.select(F.col("number").alias(f"{name}_number"), F.struct(*figures).alias(f"{name}_figures"))

    both = compared.join(figures_of("sent"), "sent_number", "left").join(figures_of("current"), "current_number", "left")
    pairs = [F.struct(F.lit(f).alias("figure"), F.col(f"sent_figures.{f}").cast("double").alias("sent_value"), F.col(f"current_figures.{f}").cast("double").alias("current_value")) for f in figures]
    changed = F.filter(F.array(*pairs), lambda p: differs(p["sent_value"], p["current_value"]))
    return both.select("request_id", F.col("sta").alias("Station"), F.col("date").alias("Date"), F.inline(changed))


def report_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each figure of a wind or precipitation report that would be another today, with both values.

    A report was made from the lines fetched up to `requested_at`. Later lines may add, change or remove a day. Lines are
    numbered in the order in which they arrived, so a record's smallest line id is also its earliest arrival.
    """
    tables = TableSet(spark, tables_dir)
    days = materialize(reported_days(tables.report_requests), "reported_days")
    lines = ingest.lines_of_keys(tables.logger_lines, days.select(*DAY).distinct())
    first = ingest.parse_logger_lines(lines).groupBy(*RAW_FIELDS).agg(F.min("line_id").alias("line_id"), F.min("fetched_at").alias("first_seen"))
    records = materialize(first, "records")
    compared = day_states(days, records).where("current is not null and (sent is null or sent < current)")
    compared = materialize(compared, "compared_days")
    states = compared.select(*DAY, F.explode(F.array("sent", "current")).alias("state")).where("state is not null").distinct()
    states = materialize(states.withColumn("number", F.monotonically_increasing_id() + 1), "states")
    hours = materialize(process_states(states, records, tables.calibrations, measure_specs(tables.measures)), "state_hours")
    for name in ("sent", "current"):
        numbered = states.select(*DAY, F.col("state").alias(name), F.col("number").alias(f"{name}_number"))
        compared = compared.join(numbered, [*DAY, name], "left")
    wind = aggregates.daily_weather(hours).withColumnRenamed("Station", "number")
    precip = aggregates.daily_precip(hours).withColumnRenamed("sta", "number")
    return revised_figures(compared.where("kind = 'wind'"), wind, WIND_FIGURES).union(revised_figures(compared.where("kind = 'precip'"), precip, PRECIP_FIGURES))
