"""Small lookup tables turned into the shapes the jobs use.

``measures`` is a fixed table of 24 rows (one per measure field) and is read
once on the driver into :class:`MeasureSpec` objects; the bound is checked so a
malformed table fails loudly instead of flooding the driver. ``calibrations``
grows with the number of stations and stays a DataFrame that is joined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.config import CALIBRATED_MEASURES, MEASURES, UNCHECKED_MEASURES

_MAX_MEASURE_ROWS = 1000


@dataclass(frozen=True)
class MeasureSpec:
    """One measure field: positional name (``X5``..``X28``), short name and inclusive valid range."""

    position: int
    field: str
    variable: str
    valid_min: float | None
    valid_max: float | None

    @property
    def checked(self) -> bool:
        return (
            self.variable not in UNCHECKED_MEASURES
            and self.valid_min is not None
            and self.valid_max is not None
        )


def measure_specs(measures: DataFrame) -> list[MeasureSpec]:
    """Read the measure definitions, in field order, and check them against the record layout."""
    rows = measures.select("position", "field", "variable", "valid_min", "valid_max").take(_MAX_MEASURE_ROWS + 1)
    if len(rows) > _MAX_MEASURE_ROWS:
        raise ValueError("measures table is far larger than a record has fields")

    def bound(v):
        return None if v is None or v != v else float(v)

    specs = sorted(
        (MeasureSpec(int(r.position), r.field, r.variable, bound(r.valid_min), bound(r.valid_max)) for r in rows),
        key=lambda s: s.position,
    )
    names = tuple(s.variable for s in specs)
    if names != MEASURES:
        raise ValueError(f"measures table does not match the hourly record layout: {names}")
    return specs


def station_divisors(calibrations: DataFrame) -> DataFrame:
    """One row per station with a divisor column per calibrated measure (null when not calibrated).

    Exact copies of a row are ignored; there is at most one distinct divisor
    per station and measure, so ``max`` just picks it.
    """
    return (
        calibrations.where(F.col("variable").isin(*CALIBRATED_MEASURES))
        .groupBy(F.col("station_id").alias("cal_station"))
        .pivot("variable", list(CALIBRATED_MEASURES))
        .agg(F.max("divisor"))
        .select("cal_station", *[F.col(m).alias(f"div_{m}") for m in CALIBRATED_MEASURES])
    )
