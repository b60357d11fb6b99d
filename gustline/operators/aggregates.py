"""Aggregates over the quality-controlled hourly table.

All are grouped aggregates with map-side partial aggregation. Per-station
summaries of many measures are computed in one wide ``agg`` (one pass, one
shuffle of at most one partial row per station and map task) and only the
tiny result is turned long, instead of unpivoting every hour 24 times before
the shuffle. Exact medians and quartiles come from counts per value; the
``approx`` variants use ``percentile_approx`` with a bounded sketch for very
long histories.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.config import HIGH_WIND_MPH, MEASURES, SECTOR_WIDTH_DEG, SPEED_BIN_MPS
from gustline.functions.numbers import round_half_away
from gustline.functions.wind import mps_to_mph, vector_direction_deg, vector_speed, wind_east, wind_north
from gustline.operators.joins import spread_by
from gustline.operators.quantiles import exact_summary

# Rank accuracy of the approximate quantiles: relative rank error about 1 / accuracy.
APPROX_ACCURACY = 10_000

DAILY_WEATHER_COLUMNS = (
    "Station",
    "Date",
    "Maximum_Daily_Wind_Speed_mph",
    "Mean_Temperature_C",
    "Minimum_Temperature_C",
    "Maximum_Temperature_C",
    "Precipitation_mm",
    "Mean_Wind_Speed_mph",
    "Mean_Vectored_Wind_Speed_mph",
    "Mean_Vectored_Wind_Direction_mph",
)


def wind_components(qc: DataFrame) -> DataFrame:
    """East and north components of the hourly vector mean wind, for hours with both speed and direction."""
    return qc.where(F.col("vms").isNotNull() & F.col("dir").isNotNull()).select(
        "sta",
        "dt",
        "year",
        "day_of_year",
        "hour",
        wind_east(F.col("vms"), F.col("dir")).alias("ue"),
        wind_north(F.col("vms"), F.col("dir")).alias("un"),
    )


def daily_weather(qc: DataFrame) -> DataFrame:
    """Per station and day: peak gust, temperatures, rain, mean wind and mean wind vector.

    Aggregates skip nulls; rain sums to 0 on a day without values, the others
    are null. The wind vector averages the hourly components over hours that
    have both speed and direction. Rounding is half away from zero:
    temperatures to 1 decimal, rain to 3, the rest to 2; the direction is
    wrapped into [0, 360] before it is rounded, so 360.0 can occur.
    """
    both = F.col("vms").isNotNull() & F.col("dir").isNotNull()
    daily = (
        qc.where(F.col("date").isNotNull())
        .groupBy("sta", "date")
        .agg(
            F.max("maxw").alias("peak"),
            F.avg("airt").alias("airt_mean"),
            F.min("minair").alias("air_min"),
            F.max("maxair").alias("air_max"),
            F.sum("ppt").alias("rain"),
            F.avg("ms").alias("ms_mean"),
            F.avg(F.when(both, wind_east(F.col("vms"), F.col("dir")))).alias("ue"),
            F.avg(F.when(both, wind_north(F.col("vms"), F.col("dir")))).alias("un"),
        )
    )
    return daily.select(
        F.col("sta").alias("Station"),
        F.col("date").alias("Date"),
        round_half_away(mps_to_mph(F.col("peak")), 2).alias("Maximum_Daily_Wind_Speed_mph"),
        round_half_away(F.col("airt_mean"), 1).alias("Mean_Temperature_C"),
        round_half_away(F.col("air_min"), 1).alias("Minimum_Temperature_C"),
        round_half_away(F.col("air_max"), 1).alias("Maximum_Temperature_C"),
        round_half_away(F.coalesce(F.col("rain"), F.lit(0.0)), 3).alias("Precipitation_mm"),
        round_half_away(mps_to_mph(F.col("ms_mean")), 2).alias("Mean_Wind_Speed_mph"),
        round_half_away(mps_to_mph(vector_speed(F.col("ue"), F.col("un"))), 2).alias("Mean_Vectored_Wind_Speed_mph"),
        round_half_away(vector_direction_deg(F.col("ue"), F.col("un")), 2).alias("Mean_Vectored_Wind_Direction_mph"),
    )


def daily_series(daily: DataFrame) -> DataFrame:
    """Chart series of the daily table: peak gust, mean temperature and rain as long rows."""
    return daily.select(
        "Station",
        "Date",
        F.inline(
            F.array(
                F.struct(F.lit("peak_gust_mph").alias("series"), F.col("Maximum_Daily_Wind_Speed_mph").alias("value")),
                F.struct(F.lit("mean_temperature_c").alias("series"), F.col("Mean_Temperature_C").alias("value")),
                F.struct(F.lit("precipitation_mm").alias("series"), F.col("Precipitation_mm").alias("value")),
            )
        ),
    )


def high_wind_days(daily: DataFrame, threshold_mph: float = HIGH_WIND_MPH) -> DataFrame:
    """Station-days whose rounded peak gust reached the threshold."""
    return daily.where(F.col("Maximum_Daily_Wind_Speed_mph") >= F.lit(threshold_mph)).select(
        "Station", "Date", "Maximum_Daily_Wind_Speed_mph"
    )


def daily_precip(qc: DataFrame) -> DataFrame:
    """Per station and day: rain total (0 without values, not rounded) and the hours with a value."""
    return (
        qc.where(F.col("date").isNotNull())
        .groupBy("sta", "date")
        .agg(
            F.coalesce(F.sum("ppt"), F.lit(0.0)).alias("precip_total_mm"),
            F.count("ppt").alias("no_hrly_records"),
        )
    )


def growing_seasons(qc: DataFrame, base_c: float = 10.0) -> DataFrame:
    """Per station and year: the last frost before July, the first from July on, and the season between them.

    A day has frost when its lowest temperature is below 0. ``degree_days`` adds up by how much each measured day's mean
    of low and high exceeds ``base_c``. What describes the season is null unless both frosts exist.
    """
    days = qc.where("date is not null").groupBy("sta", "year", "date").agg(F.min("minair").alias("low"), F.max("maxair").alias("high"), F.sum("ppt").alias("rain"))
    of_year = Window.partitionBy("sta", "year")
    frost, spring = F.col("low") < 0, F.month("date") < 7
    seen = days.withColumn("last", F.max(F.when(frost & spring, F.col("date"))).over(of_year)).withColumn("first", F.min(F.when(frost & ~spring, F.col("date"))).over(of_year))
    inside = (F.col("date") > F.col("last")) & (F.col("date") < F.col("first"))
    measured = inside & F.col("low").isNotNull() & F.col("high").isNotNull()
    warmth = F.greatest((F.col("low") + F.col("high")) / 2 - base_c, F.lit(0.0))
    found = seen.groupBy("sta", "year", F.col("last").alias("last_spring_frost"), F.col("first").alias("first_autumn_frost")).agg(
        F.count(F.when(measured, True)).alias("measured_days"),
        F.coalesce(F.sum(F.when(measured, warmth)), F.lit(0.0)).alias("degree_days"),
        F.coalesce(F.sum(F.when(inside, F.col("rain"))), F.lit(0.0)).alias("precip_mm"),
    )
    length = (F.date_diff("first_autumn_frost", "last_spring_frost") - 1).cast("bigint")
    both = [F.when(length.isNotNull(), F.col(c)).alias(c) for c in ("measured_days", "degree_days", "precip_mm")]
    return found.select("sta", "year", "last_spring_frost", "first_autumn_frost", length.alias("season_days"), *both)


def station_coverage(qc: DataFrame) -> DataFrame:
    """Per station and year: first and last hour and the number of rows (null hours counted)."""
    return qc.groupBy("sta", "year").agg(
        F.min("dt").alias("min_date"), F.max("dt").alias("max_date"), F.count(F.lit(1)).alias("count")
    )


def _approx_summary(qc: DataFrame, keys: Sequence[str], measures: Sequence[str], probabilities: Sequence[float]) -> DataFrame:
    """As :func:`exact_summary`, with quantiles from a bounded sketch, in one wide pass.

    A group's rows meet before they are summed up: with many groups, sketches from every task would outweigh the rows.
    """
    dealt = spread_by(qc.select(*keys, *measures), *keys) if keys else qc
    summary = dealt.groupBy(*keys).agg(
        *[
            F.struct(
                F.count(m).alias("n"),
                F.count_if(F.col(m).isNull()).alias("nulls"),
                F.min(m).alias("min"),
                F.max(m).alias("max"),
                F.avg(m).alias("mean"),
                F.percentile_approx(F.col(m), list(probabilities), APPROX_ACCURACY).cast("array<double>").alias("quantiles"),
            ).alias(m)
            for m in measures
        ]
    )
    rows = F.array(*[F.struct(F.lit(m).alias("variable"), F.col(m).alias("s")) for m in measures])
    return summary.select(*keys, F.inline(rows)).select(*keys, "variable", "s.*")


def station_measure_stats(qc: DataFrame, measures: Sequence[str] = MEASURES, approx: bool = False) -> DataFrame:
    """Per station and measure: n, min, max, median and mean over non-null values."""
    found = (_approx_summary if approx else exact_summary)(qc, ["sta"], measures, [0.5])
    return found.select("sta", "variable", "n", "min", "max", F.col("quantiles")[0].alias("median"), "mean")


def station_variable_summary(qc: DataFrame, variable: str = "bar") -> DataFrame:
    """Per station: min, max, median and mean of one measure, named ``<variable>_min`` and so on."""
    found = station_measure_stats(qc, [variable])
    return found.select("sta", *[F.col(c).alias(f"{variable}_{c}") for c in ("min", "max", "median", "mean")])


def profile_columns(qc: DataFrame, measures: Sequence[str] = MEASURES, approx: bool = False) -> DataFrame:
    """Per measure: min, quartiles, mean, max of non-null values and the null count.

    Exact quartiles interpolate linearly between neighbouring ranks. A table without rows still lists every measure.
    """
    found = (_approx_summary if approx else exact_summary)(qc, [], measures, [0.25, 0.5, 0.75])
    names = qc.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, measures))).alias("variable"))
    q1, median, q3 = (F.col("quantiles")[k].alias(name) for k, name in enumerate(("q1", "median", "q3")))
    nulls = F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls")
    return names.join(found, "variable", "left").select("variable", "min", q1, median, "mean", q3, "max", nulls)


def wind_rose_bins(
    qc: DataFrame, sector_width: float = SECTOR_WIDTH_DEG, speed_width: float = SPEED_BIN_MPS
) -> DataFrame:
    """Hourly rows with a direction sector and a speed bin (the cells of a wind rose).

    sector = width * ceil(dir / width - 0.5), with 0 written as 360; speed bin
    = max(1, ceil(vms / speed_width)) * speed_width. Hours without speed or
    direction, or with a direction outside 0..360, are left out. Bins of whole
    widths are integers, others doubles.
    """

    def kind(width: float) -> str:
        return "int" if float(width).is_integer() else "double"

    ok = F.col("vms").isNotNull() & F.col("dir").isNotNull() & F.col("dir").between(0, 360)
    sector = F.lit(sector_width) * F.ceil(F.col("dir") / F.lit(sector_width) - F.lit(0.5))
    sector = F.when(sector == 0, F.lit(360.0)).otherwise(sector).cast(kind(sector_width))
    speed = (F.greatest(F.lit(1), F.ceil(F.col("vms") / F.lit(speed_width))) * F.lit(speed_width)).cast(kind(speed_width))
    return qc.where(ok).withColumn("sector", sector).withColumn("speed_bin", speed)


def preview(df: DataFrame, order_by: Sequence[str], n: int = 6) -> DataFrame:
    """The first ``n`` rows in a stated order, for a quick look at a table (a top-n, not a sample)."""
    return df.orderBy(*order_by).limit(n)
