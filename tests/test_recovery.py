"""Garbled hourly lines put back between their neighbours. All station lines are made up."""

import datetime as dt

import pytest
from landing import hour, land
from pyspark.sql import functions as F

from gustline.operators import recovery
from gustline.plans import archive
from gustline.plans.store import Store


@pytest.mark.parametrize("block", [200_000, 2])
def test_garbled_lines_take_the_hour_between_their_neighbours(spark, data_root, scratch_dir, monkeypatch, block):
    monkeypatch.setattr(recovery, "BLOCK_LINES", block)
    lines = [
        hour(49, 2023, 365, 2200),
        hour(49, 2000, 365, 2300, ppt=3, airt=999),  # the clock lost its year
        hour(49, 2023, 365, 2400),
        "49,2023,365,2355,0.5",  # a rain record and an off-hour one stand between the hours
        hour(49, 2023, 365, 2430),
        hour(49, "", 1, -999, ppt=-999),
        hour(49, 2024, 1, 200),
        hour(50, 2024, 1, 300),  # names another station
        hour(49, 2024, 1, 400),
        hour(49, "x", 1, 500),  # two in a row: no neighbours two hours apart
        hour(49, "x", 1, 600),
        hour(49, 2024, 1, 700),
        hour(49, 2024, 2, ""),  # names another day
        hour(49, 2024, 1, 900),
    ]
    folder = land(spark, data_root, scratch_dir, lines, divisors=[(49, "ppt", 2.0)])
    one_copy = spark.read.parquet(f"{folder}/logger_lines.parquet").withColumn("file_name", F.lit("met49.dat"))
    one_copy.write.parquet(f"{folder}/copy/logger_lines.parquet")
    for name in ("calibrations", "stations", "measures"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{folder}/copy/{name}.parquet")
    found = sorted(archive.recover_lost_hours(spark, f"{folder}/copy").collect())
    assert [(r.sta, r.dt, r.line_id, r.airt, r.ppt) for r in found] == [
        (49, dt.datetime(2023, 12, 31, 22), 1, None, 1.5),
        (49, dt.datetime(2024, 1, 1, 0), 5, 10.0, None),
    ]
    table = Store.for_tables(spark, f"{folder}/copy").read("hourly_recovered")
    assert table.where("sta = 49 and dt = timestamp_ntz'2023-12-31 22:00:00' and year = 2023 and hour = 22").count() == 1
    assert table.count() == table.select("sta", "year", "day_of_year", "hour").distinct().count()
