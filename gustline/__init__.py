"""Weather-station datalogger processing on Spark.

Raw logger lines are parsed, de-duplicated, split into one-minute rain records
and hourly records, calibrated, key-checked and range-checked into an hourly
table; daily weather, precipitation and wind reports and data-quality audits
are computed from it. Everything is a DataFrame plan built from Spark's own
functions, so it runs the same on a laptop and on a cluster.
"""

__version__ = "0.1.0"
