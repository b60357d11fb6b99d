"""The public hourly archive: checked values, and beside them why each blank cell is blank.

Why a value is unusable is decided on the reading as recorded. A reading that is missing or was never collected is not
calibrated, so its code can't be mistaken for a measurement, and what the range check removes is told apart from both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.config import CALIBRATED_MEASURES, MEASURES, MISSING, NOT_COLLECTED
from gustline.functions.calendar import date_from_day_of_year, hour_from_time, timestamp_from_date_hour
from gustline.operators import ingest
from gustline.operators.joins import bounded_side
from gustline.operators.lookups import MeasureSpec, station_divisors

REASONS = ("missing", "not_collected", "out_of_range")
ARCHIVE_COLUMNS = ("sta", "dt", "year", "day_of_year", "hour", *MEASURES, *REASONS)


def hourly_records(lines: DataFrame) -> DataFrame:
    """The first record of each station hour. A record with any measure after the fifth field is hourly by its shape alone."""
    return ingest.parse_fields(ingest.first_hourly_lines(ingest.keyed_lines(lines), None))


def archive_rows(hourly: DataFrame, calibrations: DataFrame, specs: Sequence[MeasureSpec]) -> DataFrame:
    """One row per station hour with its measures, null where unusable, and their names listed by reason."""
    divisors = bounded_side(station_divisors(calibrations))
    joined = hourly.join(divisors, hourly["x1"] == divisors["cal_station"], "left")
    values, reasons = [], []
    for s in specs:
        recorded = value = F.col(s.field.lower())
        if s.variable in CALIBRATED_MEASURES:
            value = F.when(F.col(f"div_{s.variable}").isNull(), recorded).otherwise(F.try_divide(recorded, F.col(f"div_{s.variable}")))
        outside = ~F.coalesce(value.between(s.valid_min, s.valid_max), F.lit(False)) if s.checked else F.lit(False)
        reason = F.when(recorded.isNull() | (recorded == MISSING), 0).when(recorded == NOT_COLLECTED, 1).when(outside, 2)
        values.append(value.alias(s.variable))
        reasons.append(reason.alias(f"why_{s.variable}"))
    hour = hour_from_time(F.col("x4").cast("int")).alias("hour")
    keys = [F.col("x1").cast("bigint").alias("sta"), F.col("x2").cast("int").alias("year"), F.col("x3").cast("int").alias("day_of_year")]
    cells = joined.select(*keys, hour, *values, *reasons)
    listed = [F.array_compact(F.array(*[F.when(F.col(f"why_{m}") == k, F.lit(m)) for m in MEASURES])).alias(name) for k, name in enumerate(REASONS)]
    return cells.select(
        "sta",
        timestamp_from_date_hour(date_from_day_of_year(F.col("year"), F.col("day_of_year")), F.col("hour")).alias("dt"),
        "year",
        "day_of_year",
        "hour",
        *[F.when(F.col(f"why_{m}").isNull(), F.col(m)).alias(m) for m in MEASURES],
        *listed,
    )
