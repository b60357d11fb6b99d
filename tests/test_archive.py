"""Hand-worked archive rows, storms, filled gaps, loaded copies and revised reports. All station lines are made up."""

import datetime as dt

import pytest
from landing import GOOD, NAMES, hour, land
from pyspark.sql import functions as F

from gustline.operators.neighbours import fill_from_nearest, nearest_stations
from gustline.plans import archive, reports, revisions, station_files


def test_blank_cells_have_their_true_reason_and_no_hour_is_lost(spark, data_root, scratch_dir):
    lines = [
        hour(49, 2023, 60, 100, ppt=-999, sol=-888, airt="NAN", bat=9999, pan=""),
        hour(49, 2023, 60, 200, airt="0.254"),
        "49,2023,60,200,0.254",
        hour(49, 2023, 60, 200, airt=30),
        hour(49, 2023, 60, 300, ppt=-998.001, maxair=70),
        hour(49, 2023, 366, 400),
        hour(49, 2023, 60, 330),
        hour(-888, 2023, 60, 400),
        hour(50, 2022, 1, 2400).rsplit(",", 1)[0],
    ]
    folder = land(spark, data_root, scratch_dir, lines, divisors=[(49, "ppt", 0.999), (49, "ppt", 0.999), (49, "sol", 2.0)])
    found = {(r.sta, r.year, r.day_of_year, r.hour): r for r in archive.publish_hourly_archive(spark, folder).collect()}
    assert set(found) == {(49, 2023, 60, 0), (49, 2023, 60, 1), (49, 2023, 60, 2), (49, 2023, 366, 3), (50, 2022, 1, 23)}
    first = found[49, 2023, 60, 0]
    assert (first.missing, first.not_collected, first.out_of_range) == (["airt", "ppt", "pan"], ["sol"], [])
    assert first.bat == 9999 and {n for n in NAMES if first[n] is None} == {"airt", "ppt", "sol", "pan"}
    assert found[49, 2023, 60, 1].airt == 0.254 and found[49, 2023, 60, 1].sol == 50
    assert found[49, 2023, 60, 2].out_of_range == ["maxair", "ppt"] and found[49, 2023, 60, 2].missing == []
    assert found[49, 2023, 366, 3].dt is None
    last = found[50, 2022, 1, 23]
    assert last.dt == dt.datetime(2022, 1, 1, 23) and last.missing == ["pan"] and last.ppt == float(GOOD[13])


def test_building_one_year_leaves_the_others(spark, data_root, scratch_dir):
    folder = land(spark, data_root, scratch_dir, [hour(49, 2022, 1, 100), hour(49, 2023, 1, 100)])
    archive.publish_hourly_archive(spark, folder)
    assert [r.year for r in archive.publish_hourly_archive(spark, folder, [2023]).collect()] == [2023]
    assert archive.Store.for_tables(spark, folder).read("hourly_archive").count() == 2


def test_storms_run_across_midnight_and_new_year(spark, data_root, scratch_dir):
    lines = [
        "49,2023,365,2345,1", "49,2023,365,2350,0.5", "49,2023,365,2350,0.5", "49,2023,365,2350,0.25", "49,2024,1,10,2", "49,2024,1,20,1",
        "49,2024,1,619,4", "49,2024,1,1219,8", "50,2024,60,2359,1", "50,2024,61,28,1", "50,2024,61,29,1",
        "49,2024,1,2400,9", "49,2024,1,1260,9", "49,2024,1,700,-999", "49,2024,1,701,", "-999,2024,1,700,9", "49,2023,366,700,9",
    ]
    folder = land(spark, data_root, scratch_dir, lines)
    found = sorted(map(tuple, archive.storm_events(spark, folder).collect()))
    assert found == [
        (49, dt.datetime(2023, 12, 31, 23, 45), dt.datetime(2024, 1, 1, 6, 19), 5, 8.75, 4.0),
        (49, dt.datetime(2024, 1, 1, 12, 19), dt.datetime(2024, 1, 1, 12, 19), 1, 8.0, 8.0),
        (50, dt.datetime(2024, 2, 29, 23, 59), dt.datetime(2024, 3, 1, 0, 29), 3, 3.0, 2.0),
    ]
    assert archive.storm_events(spark, folder, dry_hours=1).where("sta = 49").count() == 3


def test_gaps_take_the_nearest_measured_value(spark, data_root, scratch_dir):
    stations = [(1, 34.0, -106.0), (2, 34.0, -107.0), (3, 34.0, -105.0), (4, 34.5, -106.0), (9, 50.0, 10.0)]
    lines = [
        hour(1, 2023, 1, 100, airt=-999, rh=500, evap=-888, bat=-999, sol=-999),
        hour(2, 2023, 1, 100, airt=2, rh=22, sol=-999), hour(3, 2023, 1, 100, airt=3, rh=33, sol=-999), hour(4, 2023, 1, 100, airt=-999, rh=44, sol=-999),
        hour(9, 2023, 1, 200, airt=-999), hour(5, 2023, 1, 200, airt=5), hour(1, 2023, 1, 300, airt=-999), hour(9, 2023, 1, 300, airt=9),
    ]
    folder = land(spark, data_root, scratch_dir, lines, stations=stations)
    found = sorted((r.sta, r.dt.hour, r.variable, r.donor, r.value) for r in archive.fill_gaps_from_neighbours(spark, folder).collect())
    assert found == [(1, 0, "airt", 2, 2.0), (1, 0, "rh", 4, 44.0), (1, 2, "airt", 9, 9.0), (4, 0, "airt", 2, 2.0)]
    ranked = nearest_stations(spark.read.parquet(f"{folder}/stations.parquet"), 0, 9).where("sta = 1").sort("rank")
    assert [r.donor for r in ranked.collect()] == [4, 2, 3, 9]


def test_gaps_ask_further_stations_until_one_has_a_value(spark):
    stations = spark.createDataFrame([(k, 0.0, float(k)) for k in range(40)], "station_id bigint, latitude double, longitude double")
    hours = spark.createDataFrame([(k, 1, float(k) if k == 39 else None, ["airt"] if k < 39 else []) for k in range(40)], "sta bigint, dt int, airt double, gaps array<string>")
    found = fill_from_nearest(hours, stations, ["airt"], step=2).collect()
    assert sorted((r.sta, r.donor, r.value) for r in found) == [(k, 39, 39.0) for k in range(39)]
    assert fill_from_nearest(hours, stations.limit(1), ["airt"]).count() == 0


def test_copies_report_what_they_brought(spark, scratch_dir):
    copies = {
        ("met49.dat", "2024-01-01 10:00:00"): [hour(49, 2023, 1, 100), "49,2023,1,105,0.2", "49,2023,1,105, 0.20", "x,1", ""],
        ("met49.dat", "2024-01-02 10:00:00"): [hour(49, 2023, 1, 100), "x,9,1", hour(49, 2023, 1, 200) + ",7", hour(49, 2023, 1, 200)],
        ("met50.dat", "2024-01-02 10:00:00"): [hour(49, 2023, 1, 100)],
    }
    rows = [(line, at, name) for (name, at), lines in copies.items() for line in lines]
    table = spark.createDataFrame(rows, "line string, fetched_at string, file_name string")
    table.write.partitionBy("fetched_at", "file_name").text(f"{scratch_dir}/copies")
    found = sorted((r[0], r[1].day, *r[2:]) for r in station_files.load_station_files(spark, f"{scratch_dir}/copies").collect())
    assert found == [("met49.dat", 1, 5, 2, 0, 4, 1), ("met49.dat", 2, 4, 2, 1, 2, 2), ("met50.dat", 2, 1, 0, 0, 1, 0)]


NOON = {day: dt.datetime(2024, 3, day, 12) for day in range(1, 20)}


@pytest.fixture()
def revised(spark, data_root, scratch_dir):
    """Days that later lines add (station 49, 4 March), change (5 March) and remove (6 March), and one they leave alone."""
    lines = [
        (NOON[7], hour(49, 2024, 65, 100, maxw=10)), (NOON[7], hour(49, 2024, 66, 100)), (NOON[7], hour(49, 2024, 67, 100)),
        (NOON[9], hour(49, 2024, 64, 100)), (NOON[9], hour(49, 2024, 65, 200, maxw=20)), (NOON[9], hour(49, 2024, 65, 100, maxw=30)), (NOON[9], "49,2024,66,100,10"),
        (NOON[12], hour(49, 2024, 65, 300, maxw=25, ppt=1)), (NOON[12], hour(49, 2024, 67, 100)),
    ]
    as_of = dt.date(2024, 3, 8)
    requests = [(1, "wind", as_of, [49, 49, 77], NOON[8]), (2, "wind", as_of, [49], NOON[10]), (3, "precip", as_of, [49], NOON[8]), (4, "wind", as_of, [49], NOON[13]), (5, "precip", dt.date(2024, 3, 1), [49], NOON[8])]
    return land(spark, data_root, scratch_dir, lines, divisors=[(49, "ppt", 0.5)], requests=requests), lines, requests


def test_revisions_list_days_that_later_lines_add_change_and_remove(spark, revised):
    found = revisions.report_revisions(spark, revised[0]).collect()
    rows = {(r.request_id, r.Date.day, r.figure): (r.sent_value, r.current_value) for r in found}
    assert {k[:2] for k in rows} == {(1, 4), (1, 5), (1, 6), (2, 5), (3, 4), (3, 5), (3, 6)}
    assert rows[1, 4, "Maximum_Daily_Wind_Speed_mph"] == (None, 13.42) and rows[1, 6, "Precipitation_mm"] == (1.0, None)
    assert rows[1, 5, "Maximum_Daily_Wind_Speed_mph"] == (22.37, 55.92) and rows[2, 5, "Maximum_Daily_Wind_Speed_mph"] == (44.74, 55.92)
    assert rows[3, 5, "precip_total_mm"] == (1.0, 4.0) and rows[3, 6, "no_hrly_records"] == (1.0, None)
    assert (1, 5, "Mean_Temperature_C") not in rows


def test_revisions_equal_reports_run_at_both_times(spark, data_root, revised, tmp_path):
    folder, lines, requests = revised
    expected = set()
    for request in [r for r in requests if r[0] in (1, 2, 3)]:
        kind, versions = request[1], []
        for k, seen in enumerate([[x for x in lines if x[0] <= request[4]], lines]):
            target = tmp_path / f"{request[0]}-{k}"
            target.mkdir()
            land(spark, data_root, str(target), seen, divisors=[(49, "ppt", 0.5)], requests=[request])
            report = reports.wind_report(spark, str(target)) if kind == "wind" else reports.precip_report(spark, str(target)).where(F.col("date") < request[2])
            versions.append({(r[1], r[2]): r.asDict() for r in report.collect()})
        for day in versions[0].keys() | versions[1].keys():
            sent, current = (v.get(day, {}) for v in versions)
            for figure in list((sent or current))[3:]:
                if sent.get(figure) != current.get(figure):
                    expected.add((request[0], *day, figure, sent.get(figure), current.get(figure)))
    found = revisions.report_revisions(spark, folder).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
