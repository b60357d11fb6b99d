"""Fixed vocabulary of the station datalogger format and the report defaults.

Everything here describes the record layout or a documented unit constant.
Station-specific values (calibration divisors, valid ranges, layout switch
dates) live in the ``calibrations``, ``measures`` and ``stations`` tables and
are read from there at run time.
"""

from __future__ import annotations

# Names of the 24 measure fields of an hourly record, in field order
# (positions 5..28 of the record; positions 1..4 are sta, year, day, time).
MEASURES: tuple[str, ...] = (
    "airt", "maxair", "minair", "rh", "ms", "vms", "dir", "sddir", "maxw", "minw", "cm1", "cm10",
    "vp", "ppt", "sm10", "sm30", "sol", "maxsol", "minsol", "evap", "th2o", "bar", "bat", "pan",
)

# Number of comma-separated fields per record layout.
HOURLY_FIELDS = 28
SHORT_HOURLY_FIELDS = 27
RAIN_FIELDS = 5
VALID_FIELD_COUNTS = (RAIN_FIELDS, SHORT_HOURLY_FIELDS, HOURLY_FIELDS)

# Positional names of the raw fields after parsing: x1..x28.
RAW_FIELDS: tuple[str, ...] = tuple(f"x{i}" for i in range(1, HOURLY_FIELDS + 1))
KEY_FIELDS: tuple[str, ...] = ("x1", "x2", "x3", "x4")  # sta, year, day, time
MEASURE_FIELDS: tuple[str, ...] = RAW_FIELDS[4:]  # x5..x28, one per entry of MEASURES

# Sentinel codes written by the loggers.
MISSING = -999.0
NOT_COLLECTED = -888.0
SENTINELS = (MISSING, NOT_COLLECTED)

# Measures that have no valid range and are never range-checked.
UNCHECKED_MEASURES = ("bat", "pan")

# Measures whose raw readings carry a per-station calibration divisor.
CALIBRATED_MEASURES = ("sol", "maxsol", "minsol", "ppt")

# Metres per second to miles per hour.
MPS_TO_MPH = 2.23694

# Default high-wind threshold for the alert, in mph, compared after rounding to 2 decimals.
HIGH_WIND_MPH = 45.0

# Wind report window: the whole days before the report date.
WIND_REPORT_DAYS = 7

# Wind rose bins: direction sector width in degrees and speed bin width in m/s.
SECTOR_WIDTH_DEG = 10.0
SPEED_BIN_MPS = 1.0

# Columns of the calendar block that leads every quality-controlled table.
CALENDAR_COLUMNS = ("sta", "dt", "date", "year", "month", "day_of_month", "day_of_year", "hour")
HOURLY_KEY_COLUMNS = ("sta", "year", "day", "time")

# Upper bound on rows of a lookup side that may be broadcast to every task.
BROADCAST_MAX_ROWS = 200_000
