"""Incremental jobs end where a batch run over the whole history ends."""

import datetime as dt
import os

import pytest
from compare import compare
from pyspark.sql import Window
from pyspark.sql import functions as F

from gustline.operators import aggregates
from gustline.plans import continuous
from gustline.plans.quality_control import quality_controlled
from gustline.plans.raw_processing import RawStages, hourly_order
from gustline.sources.tables import TableSet
from gustline.streaming.ingest import read_alerts, read_daily, read_hourly, start_hourly_ingest


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return TableSet(spark, os.path.join(data_root, "sf0.001"))


def test_stream_with_restart_matches_batch(spark, tables, tmp_path):
    landing, store = str(tmp_path / "landing"), str(tmp_path / "store")
    lines = tables.logger_lines
    n = lines.count()
    cuts = [0, n // 5, n // 2, (3 * n) // 4, n + 1]
    ordered = lines.withColumn("rank", F.row_number().over(Window.orderBy("line_id")) - 1)

    def land(i):
        part = ordered.where((F.col("rank") >= cuts[i]) & (F.col("rank") < cuts[i + 1])).drop("rank")
        part.coalesce(1).write.parquet(os.path.join(landing, f"part{i}"))

    def run():
        q = start_hourly_ingest(spark, os.path.join(landing, "*"), store, tables.calibrations, tables.measures, file_glob="*.parquet",
                                max_files_per_trigger=1)
        q.awaitTermination()

    os.makedirs(landing)
    land(0)
    land(1)
    run()
    land(2)
    land(3)
    run()
    run()  # a restart with nothing new changes nothing

    batch_hourly = hourly_order(RawStages(lines, tables.calibrations, None).hourly_raw)
    assert compare(read_hourly(spark, store).toPandas(), batch_hourly.toPandas()) == []
    batch_daily = aggregates.daily_weather(quality_controlled(tables, None))
    assert compare(read_daily(spark, store).toPandas(), batch_daily.toPandas()) == []
    assert compare(read_alerts(spark, store, 30.0).toPandas(), aggregates.high_wind_days(batch_daily, 30.0).toPandas()) == []


def test_a_batch_writes_each_day_once(spark, tables, tmp_path):
    landing, store = str(tmp_path / "landing"), tmp_path / "store"
    tables.logger_lines.repartition(6).write.parquet(landing)
    start_hourly_ingest(spark, landing, str(store), tables.calibrations, tables.measures).awaitTermination()
    for table, day in (("hourly_raw", "year=*/day_part=*"), ("rain_raw", "year=*/day_part=*"), ("daily_weather", "Date=*"), ("lines", "year_key=2*/day_key=[0-9]*")):
        days = list((store / table).glob(day))
        assert days and all(len(list(d.glob("*.parquet"))) == 1 for d in days), table


def test_upsert_keeps_stored_rows_and_adds_new_keys(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    tables = TableSet(spark, tables_dir)
    cutoff = dt.datetime(2024, 12, 1)
    merged = continuous.upsert_hourly_store(spark, tables_dir, cutoff).toPandas()
    lines = tables.logger_lines
    stored = RawStages(lines.where(F.col("fetched_at") < cutoff), tables.calibrations, None).hourly_raw
    later = RawStages(lines.where(F.col("fetched_at") >= cutoff), tables.calibrations, None).hourly_raw
    expected = stored.unionByName(later.join(stored.select("sta", "year", "day", "time"), ["sta", "year", "day", "time"], "left_anti"))
    assert compare(merged, hourly_order(expected).toPandas()) == []
    again = continuous.upsert_hourly_store(spark, tables_dir, cutoff).toPandas()
    assert compare(again, merged) == []
