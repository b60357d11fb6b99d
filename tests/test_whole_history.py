"""Steps of the jobs over the whole history: what they shuffle and compare, and that they give the right rows."""

import datetime as dt

import numpy as np
from landing import hour
from pyspark.sql import functions as F
from gustline.operators import ingest, outliers, recalibration


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stages_are_labelled_with_one_shuffle(spark):
    """The lines are made up for the test."""
    lines = [
        hour(1, 2024, 1, 100),
        hour(1, 2024, 1, 100),  # a copy
        hour(1, 2024, 1, 100, airt=11),  # a later delivery
        hour(1, 2024, 1, 200, airt=0),  # a rain record has the same first fields
        "1,2024,1,200,-0.0",
        hour(1, 2024, 1, 230),
        hour("NA", 2024, 1, 300, airt="NA"),
        "NA,2024,1,300,NA",
        hour("NA", 2024, 1, 300),
    ]
    parsed = ingest.parse_logger_lines(spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string"), carry=("line_id",))
    staged = ingest.label_stages(parsed)
    assert plan_of(staged).count("Exchange hashpartitioning") == 1
    found = {r.line_id: r.stage for r in staged.collect()}
    assert found == {0: "hourly", 2: "repeated", 3: "lost", 4: "rain", 5: "off_hour", 6: "lost", 7: "rain", 8: "rejected"}


def test_rain_records_are_told_from_hours_by_their_text(spark):
    texts = ["1,2024,1,1,0.2", "1,2024,1,1,0.2,,", "1,2024,1,1,0.2,NA,3", hour(1, 2024, 1, 100), "1,2024,1,1,0.2,-7.", "1,2024,1,1,0.2,1e999"]
    lines = spark.createDataFrame([(t,) for t in texts], "line string")
    assert [r[0] for r in lines.select(ingest.has_sixth_number(F.col("line"))).collect()] == [False, False, False, True, True, False]


def test_an_hour_meets_only_the_divisors_of_its_year(spark):
    changes = [(1, "ppt", dt.date(2000 + k, 7, 1), float(k)) for k in range(1, 21)]
    series = recalibration.yearly_series(spark.createDataFrame(changes, "station_id bigint, variable string, valid_from date, divisor double"), F.lit(2000), F.lit(2021))
    found = {r.series_year: [d.divisor for d in r.series_ppt] for r in series.collect()}
    assert found == {2000: [1.0], 2001: [1.0], **{2000 + k: [k - 1.0, float(k)] for k in range(2, 21)}, 2021: [20.0]}


def test_outliers_of_a_long_series_are_those_of_each_window(spark):
    days, rng = 600, np.random.default_rng(5)
    values = np.round(rng.normal(10, 1, days), 1)
    values[::37] += 30
    first = dt.date(2022, 1, 1)
    rows = [(1, dt.datetime.combine(first + dt.timedelta(k), dt.time(5)), first + dt.timedelta(k), 5, float(v)) for k, v in enumerate(values)]
    found = outliers.seasonal_outliers(spark.createDataFrame(rows, "sta bigint, dt timestamp_ntz, date date, hour int, airt double"), ["airt"]).collect()
    expected = {}
    for k, value in enumerate(values):
        window = values[max(0, k - 15) : k + 16]
        middle = np.median(window)
        spread = np.median(np.abs(window - middle))
        if spread > 0 and round(abs(value - middle) / spread, 6) > 10:
            expected[rows[k][1]] = (value, middle)
    assert {r.dt: (r.value, r.median) for r in found} == expected and len(expected) > 10
    assert outliers.medians(np.array([[[1.0, 2.0, np.nan], [5.0, 1.0, 3.0]]]), 2).tolist() == [[1.5, 3.0]]
