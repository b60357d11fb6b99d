"""Hand-worked expectations on a small set of station lines.

All lines below are made up for the test: four station files with exact
copies, a re-sent key, sentinels, junk text, rain records, off-hour and
out-of-year rows, and wind either side of north.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gustline.plans import quality_control, raw_processing, reports

MET40 = [
    "40,2021,60,100,10,12,8,40,3,2,90,15,6,1,11,12,5,0.975,1,1,101.17,200,50,0,10,850,13,0",
    "40,2021,60,100,10,12,8,40,3,2,90,15,6,1,11,12,5,0.975,1,1,101.17,200,50,0,10,850,13,0",
    "40,2021,60,100,11,12,8,40,3,2,90,15,6,1,11,12,5,0,1,1,100,200,50,0,10,850,13,0",
    "40,2021,60,200,50,50.1,8,-888,3,2,90,15,6,1,11,12,5,-999,0,1,-888,200,50,0,10,850,-999,0",
    "40,2021,60,215,0.254",
    "40,2021,60,230,10,12,8,40,3,2,90,15,6,1,11,12,5,0,1,1,100,200,50,0,10,850,13,0",
    "40,2021,60,0,10,12,8,40,3,2,90,15,6,1,11,12,5,0,1,1,100,200,50,0,10,850,13,0",
    "40,2020,366,2400,10,12,8,40,3,2,90,15,6,1,11,12,5,0,1,1,100,200,50,0,10,850,13,0",
    "40,2021,-999,300,10,12,8,40,3,2,90,15,6,1,11,12,5,0,1,1,100,200,50,0,10,850,13,0",
    "40,2021,60,300,0.254,12,8,40,3,2,90,15,6,1,11,12,5,0,1,1,100,200,50,0,10,850,13,0",
    "40,2021,60,300,0.254",
    "40,2021,60,2400,10,12,8,NAN,3,2,90,15,6,1,11,12,ERR,0,1,1,100,200,50,0,10,850,13,0",
]
MET42 = ["42,2021,60,100,10,12,8,40,3,2,90,15,6,1,11,12,5,0,1,1,100,200,50,0,10,850,13"]
MET49 = [
    "49,2021,53,100,10,12,8,40,3,2,90,15,6,1,11,12,5,0,1,1,100,200,50,0,10,850,13,0",
    "49,2021,54,100,10,12,8,40,3,2,270,15,6,1,11,12,5,0,1,1,100,200,50,0,10,850,13,0",
    "49,2021,60,100,10,12,8,40,3,2,350,15,20.115,1,11,12,5,0.94,1,1,100,200,50,0,10,850,13,0",
    "49,2021,60,200,13,14,9,40,5,2,30,15,6,1,11,12,5,0,1,1,100,200,50,0,10,850,13,0",
    "49,2021,61,100,10,12,8,40,3,2,90,15,6,1,11,12,5,0,1,1,100,200,50,0,10,850,13,0",
]
MET50 = [
    "50,2021,59,100,10,12,8,40,-999,-999,-999,15,-999,1,11,12,5,-999,1,1,100,200,50,0,10,850,13,0",
    "50,2021,60,100,10,12,8,40,3,2,90,15,20.11,1,11,12,5,1.5,1,1,277.7,200,50,0,10,850,13,0",
    "50,2021,60,200,10,12,8,40,3,2,90,15,6,1,11,12,5,-999,1,1,100,200,50,0,10,850,13,0",
    "50,2021,61,100,10,12,8,40,3,2,90,15,6,1,11,12,5,-888,1,1,100,200,50,0,10,850,13,0",
]

# Divisors of the four stations: (station, measure, divisor).
DIVISORS = [
    (40, "sol", 1.0117), (40, "maxsol", 1.0117), (40, "minsol", 1.0117), (40, "ppt", 0.975),
    (42, "sol", 1.014), (42, "maxsol", 1.014), (42, "minsol", 1.014), (42, "ppt", 0.960),
    (49, "ppt", 0.94),
    (50, "sol", 2.777), (50, "maxsol", 2.777), (50, "minsol", 2.777),
]


@pytest.fixture(scope="module")
def golden_dir(spark, data_root, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    rows, line_id = [], 0
    fetched = dt.datetime(2021, 3, 2, 6, 0)
    for name, lines in (("met40.dat", MET40), ("met42.dat", MET42), ("met49.dat", MET49), ("met50.dat", MET50)):
        for no, line in enumerate(lines, start=1):
            rows.append((line_id, name, no, fetched, line))
            line_id += 1
    spark.createDataFrame(
        rows, "line_id bigint, file_name string, line_no bigint, fetched_at timestamp_ntz, line string"
    ).write.parquet(os.path.join(root, "logger_lines.parquet"))
    spark.createDataFrame(
        [(s, v, d, dt.date(2019, 1, 1)) for s, v, d in DIVISORS],
        "station_id bigint, variable string, divisor double, noted_on date",
    ).write.parquet(os.path.join(root, "calibrations.parquet"))
    spark.read.parquet(os.path.join(data_root, "sf0.001", "measures.parquet")).write.parquet(
        os.path.join(root, "measures.parquet")
    )
    spark.createDataFrame(
        [(s, f"Station {s}", 34.0, -106.0, None, dt.date(2000, 1, 1), None, dt.date(2019, 1, 1) if s == 42 else None, None)
         for s in (40, 42, 49, 50)],
        "station_id bigint, station_name string, latitude double, longitude double, elevation_m double, "
        "installed_on date, retired_on date, short_layout_since date, notes string",
    ).write.parquet(os.path.join(root, "stations.parquet"))
    spark.createDataFrame(
        [(1, "wind", dt.date(2021, 3, 2), [49, 50, 49, 999], dt.datetime(2021, 3, 2, 7, 0)),
         (2, "precip", dt.date(2021, 3, 2), [50], dt.datetime(2021, 3, 2, 7, 0)),
         (3, "wind", dt.date(2021, 3, 2), [], dt.datetime(2021, 3, 2, 7, 0))],
        "request_id bigint, kind string, as_of date, station_ids array<bigint>, requested_at timestamp_ntz",
    ).write.parquet(os.path.join(root, "report_requests.parquet"))
    return root


def test_stage_counts(spark, golden_dir):
    counts = {r.stage: r.rows for r in raw_processing.stage_row_counts(spark, golden_dir, 2021).collect()}
    assert counts == {
        "parsed": 22, "deduplicated": 21, "in_year": 20, "rain": 2, "hourly": 17,
        "valid_keys": 16, "first_per_key": 15, "on_the_hour": 13,
    }
    balance = raw_processing.split_reconciliation(spark, golden_dir, 2021).first()
    assert (balance.all_rows, balance.rain_rows, balance.hourly_rows, balance.balanced) == (20, 2, 17, False)


def test_hourly_values(spark, golden_dir):
    hourly = raw_processing.process_raw_year(spark, golden_dir, 2021)
    first = hourly.where("sta = 40 AND day = 60 AND time = 100").first()
    assert first.airt == 10.0
    assert first.ppt == pytest.approx(1.0)
    assert first.sol == pytest.approx(100.0)
    junk = hourly.where("sta = 40 AND time = 2400").first()
    assert (junk.rh, junk.vp) == (-999.0, -999.0)
    assert hourly.where("sta = 42").first().pan == -999.0
    rain = raw_processing.rain_records(spark, golden_dir, 2021).orderBy("time").collect()
    assert [(r.time, r.ppt) for r in rain] == [(215, 0.254), (300, 0.254)]


def test_logs(spark, golden_dir):
    missing = raw_processing.missing_value_log(spark, golden_dir, 2021)
    assert missing.count() == 10
    assert sorted(r.variable_name for r in missing.where("sta = 40").collect()) == ["bat", "rh", "vp"]
    assert raw_processing.not_collected_log(spark, golden_dir, 2021).count() == 2
    errors = quality_control.error_log(spark, golden_dir, 2021)
    flags = errors.groupBy().agg(
        F.sum("out_of_range_flag"), F.sum("missing_flag"), F.sum("not_collected_flag"), F.count("*")
    ).first()
    assert tuple(flags) == (4, 12, 2, 14)
    oor = {r.variable for r in errors.where("out_of_range_flag = 1").collect()}
    assert oor == {"maxair", "sm10", "ppt", "sol"}


def test_quality_controlled_and_calendar(spark, golden_dir):
    qc = quality_control.quality_control_year(spark, golden_dir, 2021)
    assert qc.count() == 13
    row = qc.where("sta = 40 AND hour = 23").first()
    assert row.dt == dt.datetime(2021, 3, 1, 23, 0)
    row = qc.where("sta = 40 AND hour = 1").first()
    assert row.airt == 50.0 and row.maxair is None and row.ppt is None and row.sol is None and row.rh is None


def test_wind_report(spark, golden_dir):
    rows = {(r.Station, r.Date): r for r in reports.wind_report(spark, golden_dir).collect()}
    assert set(rows) == {
        (49, dt.date(2021, 2, 23)), (49, dt.date(2021, 3, 1)), (50, dt.date(2021, 2, 28)), (50, dt.date(2021, 3, 1))
    }
    a = rows[(49, dt.date(2021, 2, 23))]
    assert (a.Maximum_Daily_Wind_Speed_mph, a.Mean_Temperature_C, a.Mean_Wind_Speed_mph) == (13.42, 10.0, 6.71)
    assert (a.Mean_Vectored_Wind_Speed_mph, a.Mean_Vectored_Wind_Direction_mph) == (4.47, 270.0)
    b = rows[(49, dt.date(2021, 3, 1))]
    assert (b.Maximum_Daily_Wind_Speed_mph, b.Mean_Temperature_C, b.Maximum_Temperature_C) == (45.0, 11.5, 14.0)
    assert (b.Precipitation_mm, b.Mean_Wind_Speed_mph, b.Mean_Vectored_Wind_Speed_mph) == (1.0, 8.95, 4.2)
    assert b.Mean_Vectored_Wind_Direction_mph == 10.0
    c = rows[(50, dt.date(2021, 2, 28))]
    assert c.Maximum_Daily_Wind_Speed_mph is None and c.Precipitation_mm == 0.0 and c.Mean_Vectored_Wind_Speed_mph is None
    d = rows[(50, dt.date(2021, 3, 1))]
    assert (d.Maximum_Daily_Wind_Speed_mph, d.Precipitation_mm, d.Mean_Vectored_Wind_Direction_mph) == (44.98, 1.5, 90.0)


def test_alerts_bins_and_precip(spark, golden_dir):
    alerts = {r.Station: r.windy for r in reports.high_wind_alert(spark, golden_dir).collect()}
    assert alerts == {49: True, 50: False}
    bins = sorted(tuple(r) for r in reports.wind_frequency(spark, golden_dir).select("sta", "sector", "speed_bin", "hours").collect())
    assert bins == [(49, 30, 2, 1), (49, 350, 2, 1), (50, 90, 2, 2)]
    cover = reports.station_coverage(spark, golden_dir).first()
    assert (cover.min_date, cover.max_date, cover["count"]) == (
        dt.datetime(2021, 2, 28, 0, 0), dt.datetime(2021, 3, 2, 0, 0), 4
    )
    precip = sorted((r.date, r.precip_total_mm, r.no_hrly_records) for r in reports.precip_report(spark, golden_dir).collect())
    assert precip == [(dt.date(2021, 3, 1), 1.5, 1), (dt.date(2021, 3, 2), 0.0, 0)]


def test_layout_mismatch(spark, golden_dir):
    # Station 42 switched to 27 fields in 2019, so its 27-field line fits; the others never switched.
    assert raw_processing.layout_mismatch_lines(spark, golden_dir).count() == 0
