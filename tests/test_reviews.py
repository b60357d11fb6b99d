"""Review queries on small tables whose results are worked out by hand. All values are made up for the test."""

import datetime as dt

from gustline.config import MEASURES
from gustline.operators.aggregates import wind_rose_bins


def hours(spark, rows):
    """Checked hourly rows from (sta, dt, airt, ppt); all other measures are null."""
    schema = "sta bigint, dt timestamp_ntz, date date, " + ", ".join(f"{m} double" for m in MEASURES)
    return spark.createDataFrame(
        [(s, t, t.date(), *({"airt": a, "ppt": p}.get(m) for m in MEASURES)) for s, t, a, p in rows], schema
    )


def test_wind_rose_bins_of_fractional_width(spark):
    hour = spark.createDataFrame([(30.0, 1.2), (5.0, 0.0)], "dir double, vms double")
    assert [(r.sector, r.speed_bin) for r in wind_rose_bins(hour, 22.5, 0.5).collect()] == [(22.5, 1.5), (360.0, 0.5)]
    assert [(r.sector, r.speed_bin) for r in wind_rose_bins(hour).collect()] == [(30, 2), (360, 1)]
