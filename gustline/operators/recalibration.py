"""Hourly values under divisors that change over time, beside those under one divisor per station and measure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.config import CALIBRATED_MEASURES, MEASURES
from gustline.operators.joins import bounded_side
from gustline.operators.lookups import MeasureSpec, station_divisors
from gustline.operators.quality import is_out_of_range, is_sentinel


#: Station-years whose lists of divisors may be sent to every task; a list has one or two divisors per measure.
MAX_SERIES = 1_000_000


def yearly_series(recalibrations: DataFrame, low: Column, high: Column) -> DataFrame:
    """Per station and year from ``low`` to ``high``, for each measure the (valid_from, divisor) that hold on a day of it, in order.

    The first divisor of a series also holds in the years before it, the last one in those after it.
    """
    order = Window.partitionBy("station_id", "variable").orderBy("valid_from", "divisor")
    start = F.when(F.row_number().over(order) == 1, low).otherwise(F.year("valid_from"))
    end = F.coalesce(F.year(F.lead("valid_from").over(order)), high)
    held = recalibrations.select("*", start.alias("start"), end.alias("end"))
    by_year = held.select(F.col("station_id").alias("sta"), "variable", "valid_from", "divisor", F.explode(F.sequence("start", "end")).alias("series_year"))
    return by_year.groupBy("sta", "series_year").agg(
        *[F.sort_array(F.collect_set(F.when(F.col("variable") == m, F.struct("valid_from", "divisor")))).alias(f"series_{m}") for m in CALIBRATED_MEASURES]
    )


def recalibrated(calendar: DataFrame, calibrations: DataFrame, recalibrations: DataFrame, specs: Sequence[MeasureSpec]) -> DataFrame:
    """``calendar`` (measures as recorded) with checked ``old`` and ``new`` values and the new divisors, as structs.

    ``recalibrations`` has station_id, variable, valid_from and divisor; each holds until the next one of its station and
    measure, and the first also before its date. An hour is compared only with the divisors that hold in its year.
    """
    low, high = recalibrations.agg(F.min(F.year("valid_from")), F.max(F.year("valid_from"))).first()
    low, high = F.lit(low).cast("int"), F.lit(high).cast("int")
    series = bounded_side(yearly_series(recalibrations, low, high), MAX_SERIES)
    divisors = station_divisors(calibrations).withColumnRenamed("cal_station", "sta")
    in_series = F.when(F.col("date").isNull(), low).otherwise(F.greatest(low, F.least(high, F.year("date"))))
    joined = calendar.join(bounded_side(divisors), "sta", "left").withColumn("series_year", in_series).join(series, ["sta", "series_year"], "left")

    def held(m: str) -> Column:
        past = F.filter(f"series_{m}", lambda r: r["valid_from"] <= F.col("date"))
        return F.coalesce(F.try_element_at(past, F.lit(-1)), F.get(f"series_{m}", F.lit(0)))["divisor"].alias(m)

    dated = joined.withColumn("held", F.struct(*map(held, CALIBRATED_MEASURES)))
    by_name = {s.variable: s for s in specs}

    def checked(m: str, divisor: Column | None) -> Column:
        value = F.col(m) if divisor is None else F.when(divisor.isNull(), F.col(m)).otherwise(F.try_divide(F.col(m), divisor))
        return F.when(~is_sentinel(value) & ~is_out_of_range(value, by_name[m]), value).alias(m)

    old = F.struct(*[checked(m, F.col(f"div_{m}")) for m in CALIBRATED_MEASURES]).alias("old")
    new = F.struct(*[checked(m, F.col(f"held.{m}") if m in CALIBRATED_MEASURES else None) for m in MEASURES]).alias("new")
    return dated.select(*[c for c in calendar.columns if c not in MEASURES], "held", old, new)


def changed_values(both: DataFrame) -> DataFrame:
    """One row per value that another divisor changes; two nulls are equal."""
    cells = [F.struct(F.lit(m).alias("variable"), F.col(f"held.{m}").alias("divisor"), F.col(f"old.{m}").alias("old_value"), F.col(f"new.{m}").alias("new_value")) for m in CALIBRATED_MEASURES]
    return both.where("dt is not null").select("sta", "dt", F.inline(F.filter(F.array(*cells), lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))))
