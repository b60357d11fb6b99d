"""Each query's result stated in plain SQL (DuckDB dialect) over the landing tables.

These statements are a second, independent statement of what the Spark jobs
return: the tests run them in DuckDB over the same Parquet tables (registered
as views under their table names) and compare. They follow the record rules
literally - long-form range checks joined to ``measures``, correlated
``NOT EXISTS`` for the rain split, window ranking for the first row per key -
so they share no code path with the Spark plans.

Statements are assembled from common table expressions; queries with a year
parameter are given for ``DEFAULT_YEAR``.
"""

from __future__ import annotations

from gustline.config import CALIBRATED_MEASURES, MEASURES

DEFAULT_YEAR = 2024

_X = [f"x{i}" for i in range(1, 29)]
_NUMBER = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
_FIELD_OF = {m: f"x{i + 5}" for i, m in enumerate(MEASURES)}
_CAL = "sta, dt, date, year, month, day_of_month, day_of_year, hour"


def _parse_field(i: int) -> str:
    raw = f"f[{i}]"
    value = f"TRY_CAST(regexp_replace({raw}, '^\\s+|\\s+$', '', 'g') AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({raw}, '{_NUMBER}') AND isfinite({value}) THEN {value} END AS x{i}"


def _whole(x: str) -> str:
    return f"({x} IS NOT NULL AND {x} = floor({x}))"


def _ctes(year: int | None) -> list[tuple[str, str]]:
    year_filter = f"x2 = {float(year)}" if year is not None else f"{_whole('x2')} AND x2 BETWEEN -2147483648 AND 2147483647"
    rain_shape = f"coalesce({', '.join(_X[5:])}) IS NULL"
    same5 = " AND ".join(f"r.{x} IS NOT DISTINCT FROM c.{x}" for x in _X[:5])
    divisor_cols = ", ".join(
        f"max(CASE WHEN variable = '{m}' THEN divisor END) AS d_{m}" for m in CALIBRATED_MEASURES
    )
    calibrated_field = {_FIELD_OF[m]: m for m in CALIBRATED_MEASURES}
    calibrated_cols = ", ".join(
        f"CASE WHEN d.d_{calibrated_field[x]} IS NULL THEN f.{x} ELSE f.{x} / d.d_{calibrated_field[x]} END AS {x}"
        if x in calibrated_field
        else f"f.{x}"
        for x in _X
    )
    key_ok = " AND ".join(f"{x} NOT IN (-999, -888) AND {x} = floor({x}) AND abs({x}) < {limit}" for x, limit in (("x1", 2.0**63), ("x3", 2.0**31), ("x4", 2.0**31)))
    measures_out = ", ".join(f"{_FIELD_OF[m]} AS {m}" for m in MEASURES)
    wide_back = ", ".join(f"max(CASE WHEN variable = '{m}' THEN value END) AS {m}" for m in MEASURES)
    wide_sentinel = ", ".join(f"max(CASE WHEN variable = '{m}' THEN kept END) AS {m}" for m in MEASURES)
    return [
        (
            "parsed",
            "SELECT line_id, file_name, fetched_at, CAST(len(f) AS INTEGER) AS field_count, "
            + ", ".join(_parse_field(i) for i in range(1, 29))
            + " FROM (SELECT *, string_split(line, ',') AS f FROM logger_lines)",
        ),
        ("deduped", f"SELECT min(line_id) AS line_id, {', '.join(_X)} FROM parsed GROUP BY {', '.join(_X)}"),
        ("in_year", f"SELECT * FROM deduped WHERE {year_filter}"),
        ("rain", f"SELECT * FROM in_year WHERE {rain_shape}"),
        ("candidates", f"SELECT * FROM in_year WHERE NOT ({rain_shape})"),
        ("hourly_split", f"SELECT * FROM candidates c WHERE NOT EXISTS (SELECT 1 FROM rain r WHERE {same5})"),
        ("lost", f"SELECT * FROM candidates c WHERE EXISTS (SELECT 1 FROM rain r WHERE {same5})"),
        ("divisors", f"SELECT station_id, {divisor_cols} FROM calibrations GROUP BY station_id"),
        ("filled", "SELECT line_id, " + ", ".join(f"coalesce({x}, -999.0) AS {x}" for x in _X) + " FROM hourly_split"),
        (
            "calibrated",
            f"SELECT f.line_id, {calibrated_cols} FROM filled f LEFT JOIN divisors d ON f.x1 = d.station_id",
        ),
        ("valid", f"SELECT * FROM calibrated WHERE {key_ok}"),
        ("rejected", f"SELECT * FROM calibrated WHERE NOT ({key_ok})"),
        (
            "firsts",
            "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
            "(PARTITION BY x1, x2, x3, x4 ORDER BY line_id) AS rn FROM valid) WHERE rn = 1",
        ),
        ("on_hour", "SELECT * FROM firsts WHERE x4 % 100 = 0 AND x4 <> 0"),
        (
            "hourly_raw",
            "SELECT CAST(x1 AS BIGINT) AS sta, CAST(x2 AS INTEGER) AS year, CAST(x3 AS INTEGER) AS day, "
            f'CAST(x4 AS INTEGER) AS "time", {measures_out} FROM on_hour',
        ),
        (
            "calendar",
            "SELECT sta, CASE WHEN date IS NOT NULL AND hour BETWEEN 0 AND 23 "
            "THEN CAST(date AS TIMESTAMP) + to_hours(hour) END AS dt, date, year, "
            "CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day_of_month, "
            f"day AS day_of_year, hour, {', '.join(MEASURES)} FROM ("
            'SELECT *, CAST("time" // 100 - 1 AS INTEGER) AS hour, '
            "CASE WHEN day BETWEEN 1 AND dayofyear(make_date(year, 12, 31)) "
            "THEN make_date(year, 1, 1) + (day - 1) END AS date FROM hourly_raw)",
        ),
        (
            "long",
            f"SELECT * FROM calendar UNPIVOT INCLUDE NULLS (value FOR variable IN ({', '.join(MEASURES)}))",
        ),
        (
            "checked",
            "SELECT l.*, "
            "(l.value NOT IN (-999, -888) AND m.valid_min IS NOT NULL AND m.valid_max IS NOT NULL "
            "AND l.variable NOT IN ('bat', 'pan') "
            "AND (l.value < m.valid_min OR l.value > m.valid_max)) AS oor "
            "FROM long l JOIN measures m ON l.variable = m.variable",
        ),
        (
            "masked",
            "SELECT *, CASE WHEN oor OR value IN (-999, -888) THEN NULL ELSE value END AS cleaned, "
            "CASE WHEN oor THEN -999.0 ELSE value END AS kept FROM checked",
        ),
        ("qc", f"SELECT {_CAL}, {wide_back.replace('THEN value', 'THEN cleaned')} FROM masked GROUP BY ALL"),
        ("qc_sentinels", f"SELECT {_CAL}, {wide_sentinel} FROM masked GROUP BY ALL"),
    ]


def _with(year: int | None, body: str) -> str:
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in _ctes(year))
    return f"WITH {ctes}\n{body}"


def _round(x: str, n: int) -> str:
    return f"CAST(round(CAST({x} AS DECIMAL(38, 9)), {n}) AS DOUBLE)"


_DAILY = f"""daily AS (
  SELECT sta AS "Station", date AS "Date",
    {_round('max(maxw) * 2.23694', 2)} AS "Maximum_Daily_Wind_Speed_mph",
    {_round('avg(airt)', 1)} AS "Mean_Temperature_C",
    {_round('min(minair)', 1)} AS "Minimum_Temperature_C",
    {_round('max(maxair)', 1)} AS "Maximum_Temperature_C",
    {_round('coalesce(sum(ppt), 0)', 3)} AS "Precipitation_mm",
    {_round('avg(ms) * 2.23694', 2)} AS "Mean_Wind_Speed_mph",
    {_round('sqrt(avg(ue) * avg(ue) + avg(un) * avg(un)) * 2.23694', 2)} AS "Mean_Vectored_Wind_Speed_mph",
    {_round('CASE WHEN atan2(avg(ue), avg(un)) * 180 / pi() < 0 THEN atan2(avg(ue), avg(un)) * 180 / pi() + 360 ELSE atan2(avg(ue), avg(un)) * 180 / pi() END', 2)} AS "Mean_Vectored_Wind_Direction_mph"
  FROM (SELECT *,
      CASE WHEN vms IS NOT NULL AND dir IS NOT NULL THEN vms * sin(dir * pi() / 180) END AS ue,
      CASE WHEN vms IS NOT NULL AND dir IS NOT NULL THEN vms * cos(dir * pi() / 180) END AS un
    FROM qc WHERE date IS NOT NULL)
  GROUP BY sta, date)"""

_DAILY_COLS = (
    '"Station", "Date", "Maximum_Daily_Wind_Speed_mph", "Mean_Temperature_C", "Minimum_Temperature_C", '
    '"Maximum_Temperature_C", "Precipitation_mm", "Mean_Wind_Speed_mph", "Mean_Vectored_Wind_Speed_mph", '
    '"Mean_Vectored_Wind_Direction_mph"'
)


def _all_years(extra: str, body: str) -> str:
    """Statement over every year, with extra CTEs after the common ones."""
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in _ctes(None))
    return f"WITH {ctes},\n{extra}\n{body}"


_WANTED = """wanted AS (
  SELECT DISTINCT request_id, as_of, CAST(s AS BIGINT) AS sta, kind
  FROM (SELECT request_id, as_of, kind, unnest(station_ids) AS s FROM report_requests) WHERE s IS NOT NULL)"""


def _archive_ctes() -> str:
    """The public archive, record by record, and each of its blank cells with the reason."""
    scaled = {_FIELD_OF[m]: f"coalesce(x{_FIELD_OF[m][1:]} / d_{m}, x{_FIELD_OF[m][1:]})" for m in CALIBRATED_MEASURES}
    reasons, values = [], []
    for m, x in _FIELD_OF.items():
        bounds = " AND ".join(f"{scaled.get(x, x)} {sign} (SELECT valid_{end} FROM measures WHERE variable = '{m}')" for sign, end in ((">=", "min"), ("<=", "max")))
        outside = "" if m in ("bat", "pan") else f" WHEN NOT ({bounds}) THEN 'out_of_range'"
        reasons.append(f"CASE WHEN {x} IS NULL OR {x} = -999 THEN 'missing' WHEN {x} = -888 THEN 'not_collected'{outside} END AS why_{m}")
        values.append(f"{scaled.get(x, x)} AS {m}")
    key_ok = " AND ".join(f"{x} NOT IN (-999, -888) AND {x} = floor({x}) AND abs({x}) < {limit}" for x, limit in (("x1", 2.0**63), ("x3", 2.0**31), ("x4", 2.0**31)))
    lists = ", ".join(f"list_filter([{', '.join(f"CASE WHEN why_{m} = '{r}' THEN '{m}' END" for m in MEASURES)}], lambda v: v IS NOT NULL) AS {r}" for r in ("missing", "not_collected", "out_of_range"))
    usable = ", ".join(f"CASE WHEN why_{m} IS NULL THEN {m} END AS {m}" for m in MEASURES)
    return f"""kept AS (SELECT * FROM in_year WHERE coalesce({', '.join(_X[5:])}) IS NOT NULL AND {key_ok}
    QUALIFY row_number() OVER (PARTITION BY x1, x2, x3, x4 ORDER BY line_id) = 1),
  cells AS (SELECT CAST(x1 AS BIGINT) AS sta, CAST(x2 AS INTEGER) AS year, CAST(x3 AS INTEGER) AS day_of_year,
    CAST(x4 // 100 - 1 AS INTEGER) AS hour, {', '.join(values)}, {', '.join(reasons)}
    FROM kept LEFT JOIN divisors ON x1 = station_id WHERE x4 % 100 = 0 AND x4 <> 0),
  archive AS (SELECT sta, CASE WHEN day_of_year BETWEEN 1 AND dayofyear(make_date(year, 12, 31)) AND hour BETWEEN 0 AND 23
    THEN CAST(make_date(year, 1, 1) + (day_of_year - 1) AS TIMESTAMP) + to_hours(hour) END AS dt, year, day_of_year, hour, {usable}, {lists} FROM cells)"""


_GAPS = f"""hours AS (SELECT a.* FROM archive a JOIN stations s ON a.sta = s.station_id WHERE dt IS NOT NULL),
  measured AS (SELECT sta, dt, variable, value FROM hours UNPIVOT (value FOR variable IN ({', '.join(m for m in MEASURES if m not in ('bat', 'pan'))}))),
  gaps AS (SELECT sta, dt, unnest(list_concat(missing, out_of_range)) AS variable FROM hours),
  apart AS (SELECT a.station_id AS sta, b.station_id AS donor, round(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2), 15) AS distance
    FROM stations a JOIN stations b ON a.station_id <> b.station_id)"""

_STORMS = """minutes AS (SELECT CAST(x1 AS BIGINT) AS sta, CAST(make_date(CAST(x2 AS INTEGER), 1, 1) + CAST(x3 - 1 AS INTEGER) AS TIMESTAMP)
    + to_hours(CAST(floor(x4 / 100) AS BIGINT)) + to_minutes(CAST(x4 % 100 AS BIGINT)) AS dt, sum(x5) AS ppt FROM rain
    WHERE x1 = floor(x1) AND x1 NOT IN (-999, -888) AND x3 = floor(x3) AND x2 BETWEEN 1 AND 9999 AND x3 >= 1
      AND x3 <= dayofyear(make_date(CAST(CASE WHEN x2 BETWEEN 1 AND 9999 THEN x2 END AS INTEGER), 12, 31))
      AND x4 = floor(x4) AND x4 BETWEEN 0 AND 2359 AND x4 % 100 < 60 AND x5 > 0 GROUP BY ALL),
  parted AS (SELECT *, sum(ppt) OVER (PARTITION BY sta ORDER BY dt RANGE BETWEEN CURRENT ROW AND INTERVAL 29 MINUTE FOLLOWING) AS ahead,
    dt - lag(dt) OVER (PARTITION BY sta ORDER BY dt) >= INTERVAL 6 HOUR AS breaks FROM minutes),
  numbered AS (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY sta ORDER BY dt) AS storm FROM parted)"""

_SENTINEL_KEY = "coalesce({x}, -999) IN (-999, -888)"

_LOST_HOURS = f"""placed AS (SELECT p.*, l.line_no, CASE WHEN x1 = floor(x1) AND x1 NOT IN (-999, -888) AND x2 = floor(x2) AND x2 BETWEEN 1 AND 9999
      AND x3 = floor(x3) AND x3 BETWEEN 1 AND dayofyear(make_date(CAST(CASE WHEN x2 BETWEEN 1 AND 9999 THEN x2 END AS INTEGER), 12, 31)) AND x4 > 0
      THEN CAST(make_date(CAST(x2 AS INTEGER), 1, 1) + CAST(x3 - 1 AS INTEGER) AS TIMESTAMP) + to_hours(CAST(x4 / 100 - 1 AS BIGINT)) END AS own_dt
    FROM parsed p JOIN logger_lines l USING (line_id)
    WHERE coalesce({', '.join(_X[5:])}) IS NOT NULL AND ({_SENTINEL_KEY.format(x='x4')} OR x4 IN (SELECT 100 * unnest(range(1, 25))))),
  near AS (SELECT *, last_value(CASE WHEN own_dt IS NOT NULL THEN [x1, epoch(own_dt)] END IGNORE NULLS) OVER (PARTITION BY file_name, fetched_at ORDER BY line_no, line_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before,
    first_value(CASE WHEN own_dt IS NOT NULL THEN [x1, epoch(own_dt)] END IGNORE NULLS) OVER (PARTITION BY file_name, fetched_at ORDER BY line_no, line_id
      ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS after FROM placed),
  between_two AS (SELECT *, CAST(before[1] AS BIGINT) AS sta, CAST(make_timestamp(CAST((before[2] + 3600) * 1000000 AS BIGINT)) AS TIMESTAMP) AS dt
    FROM near WHERE before[1] = after[1] AND after[2] - before[2] = 7200),
  lost_hours AS (SELECT * FROM between_two b WHERE ({_SENTINEL_KEY.format(x='x1')} OR x1 = sta) AND ({_SENTINEL_KEY.format(x='x3')} OR x3 = dayofyear(dt))
      AND ({_SENTINEL_KEY.format(x='x4')} OR x4 = 100 * hour(dt) + 100) AND NOT EXISTS (SELECT 1 FROM qc WHERE qc.sta = b.sta AND qc.dt = b.dt)
    QUALIFY row_number() OVER (PARTITION BY sta, dt ORDER BY line_id) = 1)"""

_COUNT_KEY = "CASE WHEN {x} = floor({x}) THEN {x} END"


def _statements() -> dict[str, str]:
    y = DEFAULT_YEAR
    measures = ", ".join(MEASURES)
    out: dict[str, str] = {}
    out["parse_logger_lines"] = _with(y, "SELECT * FROM parsed")
    out["dedup_exact_records"] = _with(y, "SELECT * FROM deduped")
    out["dedup_audit"] = _with(
        y,
        "SELECT b AS rows_before, a AS rows_after, b - a AS duplicates_removed FROM "
        "(SELECT (SELECT count(*) FROM parsed) AS b, (SELECT count(*) FROM deduped) AS a)",
    )
    key = _COUNT_KEY
    out["rain_records"] = _with(
        y,
        f"SELECT line_id, CAST({key.format(x='x1')} AS BIGINT) AS sta, CAST({key.format(x='x2')} AS INTEGER) AS year, "
        f'CAST({key.format(x="x3")} AS INTEGER) AS day, CAST({key.format(x="x4")} AS INTEGER) AS "time", x5 AS ppt FROM rain',
    )
    out["split_lost_rows"] = _with(y, "SELECT line_id, x1, x2, x3, x4, x5 FROM lost")
    out["split_reconciliation"] = _with(
        y,
        "SELECT a AS all_rows, r AS rain_rows, h AS hourly_rows, a = r + h AS balanced FROM "
        "(SELECT (SELECT count(*) FROM in_year) AS a, (SELECT count(*) FROM rain) AS r, "
        "(SELECT count(*) FROM hourly_split) AS h)",
    )
    stages = [
        ("parsed", "logger_lines"),
        ("deduplicated", "deduped"),
        ("in_year", "in_year"),
        ("rain", "rain"),
        ("hourly", "hourly_split"),
        ("valid_keys", "valid"),
        ("first_per_key", "firsts"),
        ("on_the_hour", "on_hour"),
    ]
    out["stage_row_counts"] = _with(
        y, " UNION ALL ".join(f"SELECT '{s}' AS stage, count(*) AS rows FROM {t}" for s, t in stages)
    )
    out["count_by_year"] = _with(
        y,
        f"SELECT 'all' AS stage, CAST({key.format(x='x2')} AS INTEGER) AS year, count(*) AS rows FROM deduped GROUP BY 2 "
        f"UNION ALL SELECT 'rain', {y}, count(*) FROM rain "
        f"UNION ALL SELECT 'hourly', {y}, count(*) FROM hourly_split",
    )
    out["count_by_station"] = _with(
        y,
        f"SELECT 'in_year' AS stage, CAST({key.format(x='x1')} AS BIGINT) AS sta, count(*) AS rows FROM in_year GROUP BY 2 "
        f"UNION ALL SELECT 'hourly', CAST({key.format(x='x1')} AS BIGINT), count(*) FROM hourly_split GROUP BY 2",
    )
    out["time_frequency"] = _with(
        y,
        "SELECT 'before' AS stage, CAST(x4 AS INTEGER) AS \"time\", count(*) AS rows FROM firsts GROUP BY 2 "
        "UNION ALL SELECT 'after', CAST(x4 AS INTEGER), count(*) FROM on_hour GROUP BY 2",
    )
    out["duplicate_key_conflicts"] = _with(
        y,
        "SELECT CAST(x1 AS BIGINT) AS sta, CAST(x2 AS INTEGER) AS year, CAST(x3 AS INTEGER) AS day, "
        'CAST(x4 AS INTEGER) AS "time", count(*) AS rows, min(line_id) AS kept_line_id '
        "FROM valid GROUP BY x1, x2, x3, x4 HAVING count(*) >= 2",
    )
    out["off_hour_rows"] = _with(
        y,
        "SELECT line_id, CAST(x1 AS BIGINT) AS sta, CAST(x2 AS INTEGER) AS year, CAST(x3 AS INTEGER) AS day, "
        'CAST(x4 AS INTEGER) AS "time" FROM firsts WHERE NOT (x4 % 100 = 0 AND x4 <> 0)',
    )
    out["rejected_key_rows"] = _with(y, 'SELECT line_id, x1 AS sta, x3 AS day, x4 AS "time" FROM rejected')
    out["malformed_lines"] = _with(
        y,
        "SELECT line_id, file_name, field_count, CASE WHEN field_count NOT IN (5, 27, 28) THEN 'field_count' "
        "ELSE 'key' END AS reason FROM parsed WHERE field_count NOT IN (5, 27, 28) OR NOT ("
        + " AND ".join(_whole(x) for x in ("x1", "x2", "x3", "x4"))
        + ")",
    )
    out["layout_mismatch_lines"] = _with(
        y,
        "SELECT p.line_id, p.sta, p.date, p.field_count, s.short_layout_since FROM ("
        "SELECT line_id, CAST(x1 AS BIGINT) AS sta, field_count, CASE WHEN x3 BETWEEN 1 AND "
        "dayofyear(make_date(CAST(x2 AS INTEGER), 12, 31)) THEN make_date(CAST(x2 AS INTEGER), 1, 1) + "
        "CAST(x3 - 1 AS INTEGER) END AS date FROM parsed WHERE field_count IN (27, 28) AND "
        + " AND ".join(_whole(x) for x in ("x1", "x2", "x3"))
        + ") p LEFT JOIN stations s ON s.station_id = p.sta WHERE p.date IS NOT NULL AND ("
        "(p.field_count = 27 AND (s.short_layout_since IS NULL OR p.date < s.short_layout_since)) OR "
        "(p.field_count = 28 AND p.date > s.short_layout_since))",
    )
    out["process_raw_year"] = _with(y, "SELECT * FROM hourly_raw")
    sentinel_log = (
        'SELECT sta, year, day, "time", m.field AS variable, value, m.variable AS variable_name FROM '
        f'(SELECT * FROM hourly_raw UNPIVOT (value FOR variable IN ({measures}))) u JOIN measures m USING (variable) '
        "WHERE value = {code}"
    )
    out["missing_value_log"] = _with(y, sentinel_log.format(code="-999"))
    out["not_collected_log"] = _with(y, sentinel_log.format(code="-888"))
    out["headerless_export"] = _with(y, 'SELECT * EXCLUDE (bat, pan) FROM hourly_raw')
    out["hourly_calendar"] = _with(y, "SELECT * FROM calendar")
    out["quality_control_year"] = _with(y, "SELECT * FROM qc")
    out["export_filtered_csv"] = _with(y, "SELECT * FROM qc")
    out["filtered_with_sentinels"] = _with(y, "SELECT * FROM qc_sentinels")
    out["pivot_long_to_wide"] = _with(y, "SELECT * FROM qc_sentinels")
    out["hourly_long"] = _with(y, "SELECT * FROM long")
    out["error_log"] = _with(
        y,
        f"SELECT {_CAL}, variable, value, CAST(oor AS INTEGER) AS out_of_range_flag, "
        "CAST(oor OR value = -999 AS INTEGER) AS missing_flag, CAST(value = -888 AS INTEGER) AS not_collected_flag "
        "FROM checked WHERE variable NOT IN ('bat', 'pan') AND (oor OR value IN (-999, -888))",
    )
    out["variable_series"] = _with(y, "SELECT sta, dt, bar AS value FROM qc WHERE dt IS NOT NULL")
    out["hourly_wind_components"] = _with(
        y,
        "SELECT sta, dt, year, day_of_year, hour, vms * sin(dir * pi() / 180) AS ue, vms * cos(dir * pi() / 180) AS un "
        "FROM qc WHERE vms IS NOT NULL AND dir IS NOT NULL",
    )
    out["station_stats"] = _with(
        y,
        "SELECT sta, min(bar) AS bar_min, max(bar) AS bar_max, quantile_cont(bar, 0.5) AS bar_median, "
        "avg(bar) AS bar_mean FROM qc GROUP BY sta",
    )
    out["station_variable_stats"] = _with(
        y,
        "SELECT sta, variable, count(value) AS n, min(value) AS min, max(value) AS max, "
        "quantile_cont(value, 0.5) AS median, avg(value) AS mean FROM "
        f"(SELECT * FROM qc UNPIVOT INCLUDE NULLS (value FOR variable IN ({measures}))) GROUP BY sta, variable",
    )
    out["profile_columns"] = _with(
        y,
        "SELECT variable, min(value) AS min, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, "
        "avg(value) AS mean, quantile_cont(value, 0.75) AS q3, max(value) AS max, count(*) - count(value) AS nulls "
        f"FROM (SELECT * FROM qc UNPIVOT INCLUDE NULLS (value FOR variable IN ({measures}))) GROUP BY variable",
    )
    out["backfill_all_years"] = _with(None, "SELECT * FROM qc")
    out["daily_weather"] = _all_years(_DAILY, f"SELECT {_DAILY_COLS} FROM daily")
    out["daily_series"] = _all_years(
        _DAILY,
        "SELECT \"Station\", \"Date\", 'peak_gust_mph' AS series, \"Maximum_Daily_Wind_Speed_mph\" AS value FROM daily "
        "UNION ALL SELECT \"Station\", \"Date\", 'mean_temperature_c', \"Mean_Temperature_C\" FROM daily "
        "UNION ALL SELECT \"Station\", \"Date\", 'precipitation_mm', \"Precipitation_mm\" FROM daily",
    )
    out["high_wind_days"] = _all_years(
        _DAILY,
        'SELECT "Station", "Date", "Maximum_Daily_Wind_Speed_mph" FROM daily '
        'WHERE "Maximum_Daily_Wind_Speed_mph" >= 45.0',
    )
    precip = (
        "precip AS (SELECT sta, date, coalesce(sum(ppt), 0) AS precip_total_mm, count(ppt) AS no_hrly_records "
        "FROM qc WHERE date IS NOT NULL GROUP BY sta, date)"
    )
    out["daily_precip_all"] = _all_years(precip, "SELECT * FROM precip")
    wind = f"{_DAILY},\n{_WANTED}"
    report_cols = "w.request_id, " + ", ".join(f"d.{c.strip()}" for c in _DAILY_COLS.split(","))
    out["wind_report"] = _all_years(
        wind,
        f"SELECT {report_cols} FROM wanted w JOIN daily d ON d.\"Station\" = w.sta "
        "AND d.\"Date\" BETWEEN w.as_of - 7 AND w.as_of - 1 WHERE w.kind = 'wind'",
    )
    out["daily_run"] = _all_years(
        wind,
        f"SELECT {report_cols} FROM wanted w JOIN daily d ON d.\"Station\" = w.sta "
        "AND d.\"Date\" BETWEEN w.as_of - 7 AND w.as_of - 1 WHERE w.kind = 'wind' "
        "AND w.as_of = (SELECT max(as_of) FROM report_requests WHERE kind = 'wind')",
    )
    peak = (
        'SELECT w.request_id, d."Station", d."Maximum_Daily_Wind_Speed_mph" AS peak_mph FROM wanted w '
        "JOIN daily d ON d.\"Station\" = w.sta AND d.\"Date\" = w.as_of - 1 WHERE w.kind = 'wind'"
    )
    out["yesterday_peak_gust"] = _all_years(wind, peak)
    out["high_wind_alert"] = _all_years(
        wind, f"SELECT *, coalesce(peak_mph >= 45.0, false) AS windy FROM ({peak})"
    )
    out["wind_frequency"] = _all_years(
        _WANTED,
        "SELECT w.request_id, w.sta, CAST(CASE WHEN s = 0 THEN 360 ELSE s END AS INTEGER) AS sector, "
        "CAST(greatest(1, ceil(q.vms)) AS INTEGER) AS speed_bin, count(*) AS hours FROM wanted w JOIN "
        "(SELECT *, 10 * ceil(dir / 10 - 0.5) AS s FROM qc WHERE vms IS NOT NULL AND dir IS NOT NULL "
        "AND dir BETWEEN 0 AND 360) q ON q.sta = w.sta AND q.date = w.as_of - 1 WHERE w.kind = 'wind' "
        "GROUP BY ALL",
    )
    out["station_coverage"] = _all_years(
        _WANTED,
        "SELECT w.request_id, w.sta, min(q.dt) AS min_date, max(q.dt) AS max_date, count(q.sta) AS count "
        "FROM wanted w LEFT JOIN qc q ON q.sta = w.sta AND q.year = year(w.as_of) WHERE w.kind = 'precip' "
        "GROUP BY w.request_id, w.sta",
    )
    out["precip_report"] = _all_years(
        f"{precip},\n{_WANTED}",
        "SELECT w.request_id, w.sta, p.date, p.precip_total_mm, p.no_hrly_records FROM wanted w "
        "JOIN precip p ON p.sta = w.sta AND year(p.date) = year(w.as_of) AND month(p.date) >= month(w.as_of) "
        "WHERE w.kind = 'precip'",
    )
    out["station_day_completeness"] = _all_years(
        "days AS (SELECT station_id AS sta, unnest(generate_series(installed_on::TIMESTAMP, least(retired_on, "
        "(SELECT max(fetched_at)::DATE - 1 FROM logger_lines))::TIMESTAMP, INTERVAL 1 DAY))::DATE AS date FROM stations), "
        "\npresent AS (SELECT sta, date, count(*) AS n FROM qc WHERE dt IS NOT NULL GROUP BY ALL)",
        "SELECT sta, date, coalesce(n, 0) AS hours_present, 24 - coalesce(n, 0) AS hours_missing, d.date IS NOT NULL "
        "AS in_service FROM days d FULL JOIN present p USING (sta, date)",
    )
    out["sensor_stuck_runs"] = _all_years(
        f"cells AS (SELECT sta, dt, variable, value FROM (SELECT sta, dt, {', '.join(MEASURES)} FROM qc WHERE dt IS NOT NULL) "
        f"UNPIVOT (value FOR variable IN ({', '.join(MEASURES)}))), \nislands AS (SELECT *, dt - INTERVAL 1 HOUR * "
        "row_number() OVER (PARTITION BY sta, variable, value ORDER BY dt) AS island FROM cells)",
        "SELECT sta, variable, min(dt) AS start_dt, max(dt) AS end_dt, count(*) AS hours, value FROM islands "
        "GROUP BY sta, variable, value, island HAVING count(*) >= 2",
    )
    out["monthly_climate"] = _all_years(
        "normals AS (SELECT sta, month(date) AS month, avg(airt) AS normal_airt FROM qc WHERE date IS NOT NULL GROUP BY ALL)",
        "SELECT q.sta, year(q.date) AS year, month(q.date) AS month, count(*) AS hours, avg(airt) AS mean_airt, "
        "min(minair) AS min_airt, max(maxair) AS max_airt, avg(ms) AS mean_ms, coalesce(sum(ppt), 0) AS precip_mm, "
        "count(ppt) AS precip_hours, any_value(normal_airt) AS normal_airt FROM qc q JOIN normals n ON n.sta = q.sta "
        "AND n.month = month(q.date) WHERE q.date IS NOT NULL GROUP BY q.sta, year(q.date), month(q.date)",
    )
    out["report_request_dedup"] = (
        "WITH filed AS (SELECT request_id, kind, as_of, list_sort(list_distinct(station_ids)) AS station_ids FROM "
        "(SELECT * FROM report_requests UNION ALL BY NAME SELECT * FROM crew_requests)) "
        "SELECT min(request_id) AS first_request_id, kind, as_of, station_ids, list_sort(list_distinct(list(request_id))) "
        "AS request_ids FROM filed GROUP BY kind, as_of, station_ids HAVING count(DISTINCT request_id) > 1"
    )
    out["stream_ingest_hourly"] = _with(None, "SELECT * FROM hourly_raw")
    out["stream_daily_weather"] = out["daily_weather"]
    out["stream_high_wind_alerts"] = out["high_wind_days"]
    archive = _archive_ctes()
    out["publish_hourly_archive"] = _all_years(archive, "SELECT * FROM archive")
    out["fill_gaps_from_neighbours"] = _all_years(
        f"{archive},\n{_GAPS}",
        "SELECT g.sta, g.dt, g.variable, l.sta AS donor, l.value FROM gaps g JOIN measured l ON l.dt = g.dt AND l.variable = g.variable "
        "JOIN apart p ON p.sta = g.sta AND p.donor = l.sta "
        "QUALIFY row_number() OVER (PARTITION BY g.sta, g.dt, g.variable ORDER BY distance, l.sta) = 1",
    )
    out["storm_events"] = _all_years(
        _STORMS,
        "SELECT sta, min(dt) AS start_dt, max(dt) AS end_dt, count(*) AS rain_minutes, sum(ppt) AS total_mm, max(ahead) AS peak_30min_mm "
        "FROM numbered GROUP BY sta, storm",
    )
    values = []
    for m, x in _FIELD_OF.items():
        value = f"coalesce({x}, -999) / coalesce(d_{m}, 1)" if m in CALIBRATED_MEASURES else x
        bounds = f"AND {value} BETWEEN (SELECT valid_min FROM measures WHERE variable = '{m}') AND (SELECT valid_max FROM measures WHERE variable = '{m}')"
        values.append(f"CASE WHEN {value} NOT IN (-999, -888) {'' if m in ('bat', 'pan') else bounds} THEN {value} END AS {m}")
    out["recover_lost_hours"] = _all_years(_LOST_HOURS, f"SELECT sta, dt, line_id, {', '.join(values)} FROM lost_hours LEFT JOIN divisors ON sta = station_id")
    return out


EXPECTED_SQL: dict[str, str] = _statements()
