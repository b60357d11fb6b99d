"""Each job's rows on thirteen made-up lines, worked out by hand."""

import datetime as dt
import glob

import pytest
from landing import hour, land

from gustline.plans import quality_control, raw_processing, reports
from gustline.plans.store import Store
from gustline.sources.sinks import read_table

LINES = [
    hour(49, 2024, 60, 100),
    hour(49, 2024, 60, 100),  # an exact repeat
    hour(49, 2024, 60, 100, airt=11),  # delivered again with another value
    hour(49, 2024, 60, 200, maxw=20.115, dir=270, airt=14),
    hour(49, 2024, 60, 230),
    hour(49, 2024, -999, 300),
    "49,2024,60,300,0.254",
    hour(49, 2024, 60, 300, airt=0.254),  # its first five fields are those of the rain record
    hour(50, 2024, 61, 2400, bar=860, ppt=-999),
    hour(49, 2023, 365, 100),
    "49,2024,60",
    "49,2024,60,x,1",
    hour(49, 2024, 60, 400) + ",9",
]
LEAP, MARCH, YEAR_END = dt.date(2024, 2, 29), dt.date(2024, 3, 1), dt.date(2023, 12, 31)
AS_OF = dt.date(2024, 3, 2)
REQUESTS = [(1, "wind", AS_OF, [49, 50, 50, 7], dt.datetime(2024, 3, 2)), (2, "precip", AS_OF, [49, 50], dt.datetime(2024, 3, 2))]


def at(day, hour):
    return dt.datetime(2024, 2 if day == 29 else 3, day, hour)


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory):
    return land(spark, data_root, str(tmp_path_factory.mktemp("hand")), LINES, requests=REQUESTS)


CASES = [
    (raw_processing.dedup_audit, [(13, 12, 1)]),
    (raw_processing.count_by_year, [("all", 2023, 1), ("all", 2024, 11), ("hourly", 2024, 7), ("rain", 2024, 3)]),
    (raw_processing.count_by_station, [("hourly", 49, 6), ("hourly", 50, 1), ("in_year", 49, 10), ("in_year", 50, 1)]),
    (raw_processing.time_frequency, [("after", t, 1) for t in (100, 200, 400, 2400)] + [("before", t, 1) for t in (100, 200, 230, 400, 2400)]),
    (raw_processing.split_lost_rows, [(7, 49.0, 2024.0, 60.0, 300.0, 0.254)]),
    (raw_processing.rejected_key_rows, [(5, 49.0, -999.0, 300.0)]),
    (raw_processing.duplicate_key_conflicts, [(49, 2024, 60, 100, 2, 0)]),
    (raw_processing.off_hour_rows, [(4, 49, 2024, 60, 230)]),
    (quality_control.variable_series, [(49, at(29, 0), 850.0), (49, at(29, 1), 850.0), (49, at(29, 3), 850.0), (50, at(1, 23), 860.0)]),
    (quality_control.station_stats, [(49, 850.0, 850.0, 850.0, 850.0), (50, 860.0, 860.0, 860.0, 860.0)]),
    (reports.high_wind_days, [(49, LEAP, 45.0)]),
    (reports.daily_precip_all, [(49, YEAR_END, 0.5, 1), (49, LEAP, 1.5, 3), (50, MARCH, 0.0, 0)]),
]


@pytest.mark.parametrize("query, expected", CASES, ids=[q.__name__ for q, _ in CASES])
def test_rows(spark, folder, query, expected):
    assert sorted(map(tuple, query(spark, folder).collect())) == expected


def test_malformed_lines(spark, folder):
    found = raw_processing.malformed_lines(spark, folder).collect()
    assert sorted((r.line_id, r.field_count, r.reason) for r in found) == [(10, 3, "field_count"), (11, 5, "key"), (12, 29, "field_count")]


def test_long_rows_and_stats_of_one_measure(spark, folder):
    long = quality_control.hourly_long(spark, folder).collect()
    assert len(long) == 4 * 24 and {(r.hour, r.value) for r in long if r.variable == "airt" and r.sta == 49} == {(0, 10.0), (1, 14.0), (3, 10.0)}
    stats = {(r.sta, r.variable): r for r in quality_control.station_variable_stats(spark, folder).collect()}
    assert tuple(stats[49, "maxw"])[2:] == pytest.approx((3, 6.0, 20.115, 6.0, 32.115 / 3)) and stats[50, "ppt"].n == 0
    profile = {r.variable: tuple(r)[1:] for r in quality_control.profile_columns(spark, folder).collect()}
    assert profile["airt"] == (10.0, 10.0, 10.0, 11.0, 11.0, 14.0, 0) and profile["ppt"][-1] == 1


def test_wind_components_and_daily_series(spark, folder):
    wind = {(r.sta, r.hour): (round(r.ue, 9), round(r.un, 9)) for r in quality_control.hourly_wind_components(spark, folder).collect()}
    assert wind == {(49, 0): (2, 0), (49, 1): (-2, 0), (49, 3): (2, 0), (50, 23): (2, 0)}
    series = sorted(map(tuple, reports.daily_series(spark, folder).where("Date = '2024-02-29'").collect()))
    assert series == [(49, LEAP, "mean_temperature_c", 11.3), (49, LEAP, "peak_gust_mph", 45.0), (49, LEAP, "precipitation_mm", 1.5)]


def side_rows(spark, folder, table):
    return sorted(map(tuple, read_table(spark, Store.for_tables(spark, folder).path(table)).collect()))


def test_daily_run_writes_every_report_of_the_day(spark, folder):
    assert sorted(tuple(r)[:4] for r in reports.daily_run(spark, folder).collect()) == [(1, 49, LEAP, 45.0), (1, 50, MARCH, 13.42)]
    day = f"reports/{AS_OF}"
    assert side_rows(spark, folder, f"{day}/high_wind_alert") == [(1, 50, "Station 50: calm")]
    assert side_rows(spark, folder, f"{day}/wind_frequency") == [(1, 50, 90, 2, 1)]
    assert side_rows(spark, folder, f"{day}/precip_report") == [(2, 50, MARCH, 0.0, 0)]
    assert side_rows(spark, folder, f"{day}/station_coverage") == [(2, 49, at(29, 0), at(29, 3), 3), (2, 50, at(1, 23), at(1, 23), 1)]


def test_reports_write_their_side_tables(spark, folder):
    assert reports.wind_report(spark, folder).count() == 2 and reports.precip_report(spark, folder).count() == 1
    assert side_rows(spark, folder, "reports/wind/high_wind_alert") == [(1, 50, "Station 50: calm")]
    assert side_rows(spark, folder, "reports/wind/wind_frequency") == [(1, 50, 90, 2, 1)]
    assert (49, LEAP, "peak_gust_mph", 45.0) in side_rows(spark, folder, "reports/wind/daily_series")
    assert side_rows(spark, folder, "reports/precip/station_coverage")[1] == (2, 50, at(1, 23), at(1, 23), 1)
    assert reports.high_wind_alert(spark, folder, threshold_mph=13.42).count() == 1
    assert side_rows(spark, folder, "reports/high_wind_alert") == [(1, 50, "Station 50: windy, peak gust 13.42 mph")]


def test_exported_rows_are_in_order(spark, folder):
    quality_control.export_filtered_csv(spark, folder)
    files = sorted(glob.glob(f"{Store.for_tables(spark, folder).path('export/hourly_filtered')}/file_year=2024/*.csv"))
    rows = [line.split(",")[:2] for f in files for line in open(f) if not line.startswith("sta")]
    assert rows == [["49", "2024-02-29T00:00:00Z"], ["49", "2024-02-29T01:00:00Z"], ["49", "2024-02-29T03:00:00Z"], ["50", "2024-03-01T23:00:00Z"]]


def test_records_in_the_wrong_layout(spark, data_root, scratch_dir):
    switch = dt.date(2024, 2, 29)
    short = [hour(sta, 2024, day, 100).rsplit(",", 1)[0] for sta, day in ((49, 59), (49, 60), (49, 61), (50, 60), (7, 60))]
    lines = [*short, *(hour(49, 2024, day, 200) for day in (59, 60, 61)), "49,2024,59,1,1"]
    folder = land(spark, data_root, scratch_dir, lines, stations=[(49, 1.0, 1.0, switch), (50, 1.0, 1.0)])
    found = raw_processing.layout_mismatch_lines(spark, folder).collect()
    assert sorted((r.line_id, r.sta, r.field_count) for r in found) == [(0, 49, 27), (3, 50, 27), (4, 7, 27), (7, 49, 28)]
