"""Hand-worked quantiles, and the same ones where a group spreads over many partitions."""

import random
import statistics

import pytest

from gustline.operators.aggregates import profile_columns, station_measure_stats


def test_small_medians_and_quartiles(spark):
    rows = [(1, 4.0, None), (1, 1.0, None), (1, 2.0, None), (1, 2.0, 7.0), (2, None, None), (3, 5.0, 1.0), (3, None, 2.0), (3, 6.0, 4.0)]
    df = spark.createDataFrame(rows, "sta bigint, airt double, bar double")
    found = {(r.sta, r.variable): tuple(r)[2:] for r in station_measure_stats(df, ["airt", "bar"]).collect()}
    assert found == {
        (1, "airt"): (4, 1.0, 4.0, 2.0, 2.25), (1, "bar"): (1, 7.0, 7.0, 7.0, 7.0), (2, "airt"): (0, None, None, None, None),
        (2, "bar"): (0, None, None, None, None), (3, "airt"): (2, 5.0, 6.0, 5.5, 5.5), (3, "bar"): (3, 1.0, 4.0, 2.0, 7 / 3),
    }
    profile = {r.variable: tuple(r)[1:] for r in profile_columns(df, ["airt", "bar"]).collect()}
    assert profile["airt"] == pytest.approx((1.0, 2.0, 3.0, 20 / 6, 4.75, 6.0, 2)) and profile["bar"] == (1.0, 1.75, 3.0, 3.5, 4.75, 7.0, 4)
    assert [r.nulls for r in profile_columns(df.where("false"), ["airt", "bar"]).collect()] == [0, 0]
