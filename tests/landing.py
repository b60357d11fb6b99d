"""A small landing folder of made-up station lines for a test."""

from __future__ import annotations

import datetime as dt
import os
import shutil

LINES = "line_id bigint, file_name string, line_no bigint, fetched_at timestamp_ntz, line string"
STATIONS = "station_id bigint, latitude double, longitude double, short_layout_since date"
REQUESTS = "request_id bigint, kind string, as_of date, station_ids array<bigint>, requested_at timestamp_ntz"
DIVISORS = "station_id bigint, variable string, divisor double, noted_on date"

#: The 24 measures of an hour in field order, all in range.
GOOD = "10 12 8 40 3 2 90 15 6 1 11 12 5 0.5 1 1 100 200 50 0 10 850 13 0".split()
NAMES = "airt maxair minair rh ms vms dir sddir maxw minw cm1 cm10 vp ppt sm10 sm30 sol maxsol minsol evap th2o bar bat pan".split()


def hour(sta, year, day, time, **changed):
    """An hourly record whose measures are `GOOD` but for those named."""
    return ",".join([*map(str, (sta, year, day, time)), *(str(changed.get(n, v)) for n, v in zip(NAMES, GOOD))])


def land(spark, data_root, folder, lines, divisors=(), stations=(), requests=()):
    """Write the tables; `lines` are (fetch time, line) in order of arrival, or lines alone."""
    rows = []
    for k, entry in enumerate(lines):
        fetched, line = entry if isinstance(entry, tuple) else (dt.datetime(2024, 1, 1), entry)
        rows.append((k, f"met{line.split(',')[0]}.dat", k, fetched, line))
    tables = {
        "logger_lines": (rows, LINES),
        "calibrations": ([(*d, dt.date(2019, 1, 1)) for d in divisors], DIVISORS),
        "stations": ([(*s, None)[:4] for s in stations], STATIONS),
        "report_requests": (list(requests), REQUESTS),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    shutil.copy(os.path.join(data_root, "sf0.001", "measures.parquet"), folder)
    return folder
