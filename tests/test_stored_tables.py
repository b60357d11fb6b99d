"""Kept tables hold exactly what the landed lines say, also when a year or day has lost its last row."""

import glob
import os
import shutil

import pytest

from gustline.plans import continuous, quality_control, raw_processing, reports
from gustline.plans.store import Store
from gustline.sources.sinks import read_table

VALUES = "10,12,8,40,3,2,90,15,6,1,11,12,5,0,1,1,100,200,50,0,10,850,13,0"
LINES = [f"3000000000,2021,60,100,{VALUES}", f"49,2021,61,200,{VALUES}", "49,2021,,215,0.254", f"49,1000000000,5,100,{VALUES}"]


@pytest.fixture()
def landing(spark, data_root, scratch_dir):
    """A landing folder with a few made-up lines in a table of several files; call it with lines to add."""
    source = os.path.join(data_root, "sf0.001")
    for name in ("stations", "calibrations", "measures", "report_requests"):
        shutil.copy(f"{source}/{name}.parquet", scratch_dir)
    landed = []

    def add(lines):
        rows = [(len(landed) + i, "met49.dat", i, line) for i, line in enumerate(lines)]
        landed.extend(rows)
        df = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, line string")
        df = df.selectExpr("line_id", "file_name", "line_no", "timestamp_ntz'2024-01-01 00:00:00' as fetched_at", "line")
        df.repartition(2).write.mode("append").parquet(f"{scratch_dir}/logger_lines.parquet")
        return scratch_dir

    return add


def stations(df):
    return sorted((r.sta, r.day) for r in df.select("sta", "day").collect())


def test_late_rain_line_empties_a_day_in_batch_and_stream(spark, landing):
    folder = landing(LINES)
    before = raw_processing.process_raw_year(spark, folder, 2021)
    assert stations(before) == [(49, 61), (3000000000, 60)]
    assert stations(continuous.stream_ingest_hourly(spark, folder).where("year = 2021")) == stations(before)
    late = "49,2021,61,200,10"
    landing([late])
    assert stations(raw_processing.process_raw_year(spark, folder, 2021)) == [(3000000000, 60)]
    assert stations(continuous.stream_ingest_hourly(spark, folder).where("year = 2021")) == [(3000000000, 60)]
    assert [r.Station for r in continuous.stream_daily_weather(spark, folder).collect()] == [3000000000]
    assert stations(before) == [(49, 61), (3000000000, 60)]


def exported_rows(spark, folder, table):
    path = Store.for_tables(spark, folder).path(table)
    return [line for f in glob.glob(f"{path}/file_year=2021/*.csv") for line in open(f) if line[0].isdigit()]


def test_emptied_year_leaves_no_row_in_text_exports(spark, landing):
    folder = landing([LINES[1], f"49,2022,61,200,{VALUES}"])
    quality_control.export_filtered_csv(spark, folder, 2021)
    raw_processing.process_raw_year(spark, folder, 2022)
    raw_processing.process_raw_year(spark, folder, 2021)
    assert [len(exported_rows(spark, folder, t)) for t in ("hourly_headerless", "export/hourly_filtered", "export/hourly_filtered_sentinels")] == [1, 1, 1]
    landing(["49,2021,61,200,10"])
    quality_control.export_filtered_csv(spark, folder, 2021)
    raw_processing.process_raw_year(spark, folder, 2021)
    assert [exported_rows(spark, folder, t) for t in ("hourly_headerless", "export/hourly_filtered", "export/hourly_filtered_sentinels")] == [[], [], []]
    assert glob.glob(f"{Store.for_tables(spark, folder).path('hourly_headerless')}/file_year=2022/*.csv")


def test_quarantined_lines_stay_readable_after_the_next_run(spark, landing):
    folder = landing([*LINES, "49,2021"])
    first = raw_processing.malformed_lines(spark, folder)
    landing(["x,2021,1,100,1"])
    second = raw_processing.malformed_lines(spark, folder)
    reasons = [sorted((r.line_id, r.reason) for r in found.collect()) for found in (first, second)]
    assert reasons == [[(2, "key"), (4, "field_count")], [(2, "key"), (4, "field_count"), (5, "key")]]
    assert read_table(spark, Store.for_tables(spark, folder).path("quarantine_malformed")).count() == 3


def test_run_log_counts_the_stages_of_the_year_built(spark, landing):
    hour = f"49,2021,61,200,{VALUES}"
    folder = landing([hour, hour, f"49,2021,61,200,{VALUES[:-1]}7", f"49,2021,61,230,{VALUES}", f"49,2021,,200,{VALUES}", "49,2021,61,300,10", f"49,2021,61,300,{VALUES}", f"49,2020,61,200,{VALUES}"])
    raw_processing.process_raw_year(spark, folder, 2021)
    log = Store.for_tables(spark, folder)
    counts = dict(read_table(spark, log.path("run_log/stage_counts_2021")).collect())
    assert counts == {"parsed": 7, "deduplicated": 6, "in_year": 6, "rain": 1, "hourly": 4, "valid_keys": 3, "first_per_key": 2, "on_the_hour": 1}
    assert tuple(read_table(spark, log.path("run_log/split_balance_2021")).first()) == (6, 1, 4, False)
    assert [tuple(r) for r in read_table(spark, log.path("quarantine_rejected_keys_2021")).collect()] == [(4, 49.0, -999.0, 200.0)]


def test_merge_without_new_lines_writes_nothing(spark, landing):
    folder = landing(LINES[:1])
    continuous.upsert_hourly_store(spark, folder)
    stored = Store.for_tables(spark, folder).root
    files = set(glob.glob(f"{stored}/**", recursive=True))
    assert continuous.upsert_hourly_store(spark, folder).count() == 1
    assert set(glob.glob(f"{stored}/**", recursive=True)) == files
    landing(LINES[1:2] + [LINES[0].replace(",10,", ",11,", 1)])
    assert sorted((r.sta, r.airt) for r in continuous.upsert_hourly_store(spark, folder).collect()) == [(49, 10.0), (3000000000, 10.0)]


def test_year_without_rain_or_sentinels_is_empty(spark, landing):
    folder = landing(LINES[:1])
    assert raw_processing.rain_records(spark, folder, 2021).count() == 0
    assert raw_processing.not_collected_log(spark, folder, 2021).count() == 0


def test_impossible_year_has_no_date(spark, landing):
    folder = landing(LINES)
    assert reports.daily_weather(spark, folder).count() == 2
    assert quality_control.backfill_all_years(spark, folder).where("date is null").count() == 1
