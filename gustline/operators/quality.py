"""Calendar columns, range checks and masking of the processed hourly table.

The range check is done wide: each measure column is masked in place with a
``CASE`` on its own value, which needs no shuffle. The long route (unpivot,
mask, pivot back) is kept as :func:`to_long` and :func:`long_to_wide` for
users who work on long rows; both routes give the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.config import CALENDAR_COLUMNS, MEASURES, MISSING, NOT_COLLECTED, SENTINELS
from gustline.functions.calendar import date_from_day_of_year, hour_from_time, timestamp_from_date_hour
from gustline.operators.lookups import MeasureSpec


def add_calendar(hourly_raw: DataFrame) -> DataFrame:
    """Calendar block (sta, dt, date, year, month, day_of_month, day_of_year, hour), then the 24 measures.

    Measures are copied unchanged, sentinels and out-of-range values included.
    """
    hour = hour_from_time(F.col("time"))
    date = date_from_day_of_year(F.col("year"), F.col("day"))
    with_keys = hourly_raw.select(
        "sta", "year", "day", hour.alias("hour"), date.alias("date"), *MEASURES
    )
    return with_keys.select(
        "sta",
        timestamp_from_date_hour(F.col("date"), F.col("hour")).alias("dt"),
        "date",
        "year",
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day_of_month"),
        F.col("day").alias("day_of_year"),
        "hour",
        *MEASURES,
    )


def is_sentinel(value: Column) -> Column:
    return value.isin(*SENTINELS)


def is_out_of_range(value: Column, spec: MeasureSpec) -> Column:
    """A non-sentinel value outside the inclusive valid range; never true for unchecked measures."""
    if not spec.checked:
        return F.lit(False)
    return ~is_sentinel(value) & ((value < F.lit(spec.valid_min)) | (value > F.lit(spec.valid_max)))


def mask_keep_sentinels(calendar: DataFrame, specs: Sequence[MeasureSpec]) -> DataFrame:
    """Out-of-range values become -999; sentinels and in-range values stay; bat and pan never change."""
    masked = {
        s.variable: F.when(is_out_of_range(F.col(s.variable), s), F.lit(MISSING))
        .otherwise(F.col(s.variable))
        .alias(s.variable)
        for s in specs
    }
    return calendar.select(*CALENDAR_COLUMNS, *[masked[m] for m in MEASURES])


def mask_to_null(calendar: DataFrame, specs: Sequence[MeasureSpec]) -> DataFrame:
    """Sentinels and out-of-range values become null; everything else is unchanged."""
    masked = {
        s.variable: F.when(is_sentinel(F.col(s.variable)) | is_out_of_range(F.col(s.variable), s), F.lit(None))
        .otherwise(F.col(s.variable))
        .cast("double")
        .alias(s.variable)
        for s in specs
    }
    return calendar.select(*CALENDAR_COLUMNS, *[masked[m] for m in MEASURES])


def sentinels_to_null(table: DataFrame) -> DataFrame:
    """Turn -999 and -888 into null in all 24 measures."""
    return table.select(
        *CALENDAR_COLUMNS,
        *[F.when(~is_sentinel(F.col(m)), F.col(m)).alias(m) for m in MEASURES],
    )


def error_log(calendar: DataFrame, specs: Sequence[MeasureSpec]) -> DataFrame:
    """One row per bad cell of a range-checked measure, with out-of-range, missing and not-collected flags.

    -999 gives (0, 1, 0), -888 gives (0, 0, 1) and an out-of-range value
    (1, 1, 0), carrying the value from before masking. Good cells are blanked
    first, so that hours without a bad one are dropped before the others are
    turned into rows.
    """
    checked = [s for s in specs if s.checked]
    names = [s.variable for s in checked]
    bad = [F.when(is_sentinel(F.col(s.variable)) | is_out_of_range(F.col(s.variable), s), F.col(s.variable)).alias(s.variable) for s in checked]
    found = calendar.select(*CALENDAR_COLUMNS, *bad).where(F.coalesce(*names).isNotNull())
    value = F.col("value")
    return found.unpivot(list(CALENDAR_COLUMNS), names, "variable", "value").where("value is not null").select(
        *CALENDAR_COLUMNS,
        "variable",
        "value",
        (~is_sentinel(value)).cast("int").alias("out_of_range_flag"),
        (value != F.lit(NOT_COLLECTED)).cast("int").alias("missing_flag"),
        (value == F.lit(NOT_COLLECTED)).cast("int").alias("not_collected_flag"),
    )


def to_long(calendar: DataFrame) -> DataFrame:
    """One row per station hour and measure: the calendar block, ``variable`` and ``value`` (nulls kept)."""
    return calendar.unpivot(list(CALENDAR_COLUMNS), list(MEASURES), "variable", "value")


def mask_long(long: DataFrame, specs: Sequence[MeasureSpec]) -> DataFrame:
    """Long rows with out-of-range values set to -999, using each row's own measure range."""
    by_name = {s.variable: s for s in specs}
    oor = F.lit(False)
    for m in MEASURES:
        oor = F.when(F.col("variable") == F.lit(m), is_out_of_range(F.col("value"), by_name[m])).otherwise(oor)
    return long.withColumn("value", F.when(oor, F.lit(MISSING)).otherwise(F.col("value")))


def long_to_wide(long: DataFrame) -> DataFrame:
    """Spread long rows back to one row per station hour with the 24 measures as columns.

    The station-hour key (sta, year, day_of_year, hour) is unique, so each
    measure column takes the one value of its variable; the other calendar
    columns follow the key. Written as one conditional aggregate per measure,
    which is what a pivot with known values amounts to, in a single pass.
    """
    return long.groupBy(*CALENDAR_COLUMNS).agg(
        *[F.max(F.when(F.col("variable") == F.lit(m), F.col("value"))).alias(m) for m in MEASURES]
    )
