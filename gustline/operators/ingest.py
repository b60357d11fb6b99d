"""Raw logger lines to the calibrated hourly table: the ingest operators, in pipeline order.

Every function is ``DataFrame -> DataFrame`` and stays on built-in Spark
expressions, so each stage compiles into whole-stage code generation. The
shuffles in the whole chain are: the exact de-duplication (grouped on all 28
fields, with map-side partial aggregation), the rain anti join (on the first
five fields) and the first-row-per-key window (with a partial group limit on
the map side, so a hot key reaches the shuffle as one row per map task).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.config import (
    CALIBRATED_MEASURES,
    HOURLY_FIELDS,
    HOURLY_KEY_COLUMNS,
    MEASURE_FIELDS,
    MEASURES,
    MISSING,
    NOT_COLLECTED,
    RAW_FIELDS,
    SENTINELS,
)
from gustline.functions.numbers import finite_or_null, is_whole, only_numbers, parse_number
from gustline.operators.joins import bounded_side, spread_by
from gustline.operators.lookups import station_divisors
from gustline.session import materialize

RAIN_SHARED_FIELDS = RAW_FIELDS[:5]  # sta, year, day, time, and airt / ppt: fields a rain record shares
RAIN_ONLY_NULL_FIELDS = RAW_FIELDS[5:]  # x6..x28, all null in a rain record
HOURLY_KEY = ("x1", "x2", "x3", "x4")

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def spread_small_scan(lines: DataFrame) -> DataFrame:
    """Spread the lines over the cluster's cores when the scan gives fewer splits than cores.

    Parsing is the most expensive per-row step. A landing table stored as one
    or a few large files scans as a handful of tasks; a round-robin
    repartition then lets every core parse. A large table already scans as
    many splits and is left alone, so no shuffle is added at scale.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        return lines.repartition(cores)
    return lines


def computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` with these columns set, each computed once per row however often later filters use it.

    The optimizer moves a filter below plain projections and repeats their expressions at every use in it, so a test of
    three fields would split the line dozens of times. It does not move one below a generator that makes its columns.
    """
    row = F.struct(*[value.alias(name) for name, value in columns.items()])
    return df.select(*[c for c in df.columns if c not in columns], F.inline(F.array(row)))


def parse_logger_lines(lines: DataFrame, carry: Sequence[str] = ("line_id", "file_name", "fetched_at")) -> DataFrame:
    """Split each raw line at every comma into 28 positional DOUBLE fields ``x1..x28``.

    ``field_count`` is the number of fields in the line. Positions past the
    end are null and fields after the 28th are ignored (they still count in
    ``field_count``), so a 27-field record gets a null ``x28`` and a rain record
    null ``x6..x28``. Each field is trimmed and must be a finite number;
    anything else is null. The columns named in ``carry`` come first, as they are.
    """
    return parse_fields(spread_small_scan(lines), carry)


def parse_fields(lines: DataFrame, carry: Sequence[str] = ("line_id",)) -> DataFrame:
    """:func:`parse_logger_lines` for lines that are already spread over the cluster, such as those after a shuffle."""
    split = lines.select(*carry, only_numbers(F.col("line")).alias("plain"), F.split(F.col("line"), ",", -1).alias("fields"))
    texts = split.select(
        *carry,
        "plain",
        F.size("fields").cast("int").alias("field_count"),
        *[F.try_element_at("fields", F.lit(i)).alias(f"s{i}") for i in range(1, HOURLY_FIELDS + 1)],
    )
    numbers = texts.select(
        *carry,
        "field_count",
        *[parse_number(F.col(f"s{i}"), F.col("plain")).alias(f"x{i}") for i in range(1, HOURLY_FIELDS + 1)],
    )
    return computed_once(numbers, {"field_count": F.col("field_count"), **{c: finite_or_null(F.col(c)) for c in RAW_FIELDS}})


def dedup_exact(parsed: DataFrame) -> DataFrame:
    """One row per distinct ``x1..x28`` tuple (null equals null), keeping the earliest ``line_id``.

    Re-fetched files repeat most records many times; the partial aggregate
    collapses those copies inside each map task before anything is shuffled.
    """
    return parsed.groupBy(*RAW_FIELDS).agg(F.min("line_id").alias("line_id")).select("line_id", *RAW_FIELDS)


def year_value_ok(x2: Column) -> Column:
    """True when the year field is a whole number that fits a calendar year column."""
    return is_whole(x2) & x2.between(_INT_MIN, _INT_MAX)


def in_year(records: DataFrame, year: int | None) -> DataFrame:
    """Records of one year, or of every whole, non-null year when ``year`` is None."""
    if year is None:
        return records.where(year_value_ok(F.col("x2")))
    return records.where(F.col("x2") == F.lit(float(year)))


def _raw_field(position: int) -> Column:
    """One field of a raw line by the same number rule as the full parse."""
    return finite_or_null(parse_number(F.try_element_at(F.split(F.col("line"), ",", position + 1), F.lit(position))))


def lines_of_year(lines: DataFrame, year: int | Sequence[int] | None) -> DataFrame:
    """Raw lines whose year field parses to ``year`` (one, several, or any whole year when None), tested before the full parse.

    Only the second field is cut out and read, so the test is cheap and exact:
    every record it keeps has ``x2`` equal to the year, and every record it
    drops has not. Filtering the raw lines keeps the year test out of the
    28-field parse, where the optimizer would otherwise repeat the parse for
    each use of the year.
    """
    x2 = F.col("line_year")
    years = [year] if isinstance(year, int) else year
    wanted = year_value_ok(x2) if years is None else x2.isin(*[float(y) for y in years])
    return computed_once(lines, {"line_year": _raw_field(2)}).where(wanted).select(*lines.columns)


def lines_of_keys(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """Raw lines whose leading fields equal a row of ``keys`` (x1, x2 or x1, x2, x3), matched before the full parse."""
    names = keys.columns
    cut = lines.select("*", *[_raw_field(int(name[1:])).alias(name) for name in names])
    return cut.join(bounded_side(keys), names, "left_semi").select(*lines.columns)


def keyed_lines(lines: DataFrame, year: int | None = None) -> DataFrame:
    """Lines of ``year`` (any whole year when None) as text, with their first five fields and whether they are rain records.

    Fields after the sixth are read only where the sixth holds no number, so this costs a fraction of the full parse.
    """
    plain = only_numbers(F.substring_index("line", ",", 6)).alias("plain")
    split = lines.select("line_id", "line", plain, F.split(F.col("line"), ",", 7).alias("fields"))
    texts = split.select("line_id", "line", "plain", *[F.try_element_at("fields", F.lit(k)).alias(f"s{k}") for k in range(1, 8)])
    numbers = texts.select("line_id", "line", "s7", *[parse_number(F.col(f"s{k}"), F.col("plain")).alias(f"x{k}") for k in range(1, 7)])
    rest = F.slice(F.split("s7", ",", -1), 1, HOURLY_FIELDS - 6)
    later = F.exists(rest, lambda text: finite_or_null(parse_number(text)).isNotNull())
    is_rain = F.when(finite_or_null(F.col("x6")).isNotNull(), False).otherwise(~F.coalesce(later, F.lit(False)))
    cut = computed_once(numbers, {**{c: finite_or_null(F.col(c)) for c in RAIN_SHARED_FIELDS}, "is_rain": is_rain})
    return in_year(cut.drop("s7", "x6"), year)


def has_sixth_number(line: Column) -> Column:
    """True for most hourly lines and no rain record: the sixth field is a plain number. Costs far less than reading the fields."""
    return line.rlike(r"^(?:[^,]*,){5}[+-]?[0-9]{1,15}(?:\.[0-9]*)?(?:,|$)")


def distinct_rain(keyed: DataFrame) -> DataFrame:
    """Distinct rain records (x1..x5) of :func:`keyed_lines`, each with its earliest ``line_id``.

    Lines that a look at their text rules out are dropped before any field is read.
    """
    return keyed.where(~has_sixth_number(F.col("line")) & F.col("is_rain")).groupBy(*RAIN_SHARED_FIELDS).agg(F.min("line_id").alias("line_id"))


def first_hourly_lines(keyed: DataFrame, rain: DataFrame | None, deal_by: Sequence[str] = ()) -> DataFrame:
    """(line_id, line) of the first hourly record of each station hour, from :func:`keyed_lines`.

    Records that share their first five fields with one of ``rain`` do not count. Lines stay text until the one of each
    hour is found, so they are shuffled once, at half the size of 28 numbers, and copies need no removal of their own.
    With ``deal_by`` (some of sta, year, day, time) all hours that agree on those columns end in one task.
    """
    usable = F.coalesce(valid_keys_condition() & on_the_hour_condition(), F.lit(False))
    hourly = keyed.where(~F.col("is_rain") & usable)
    if rain is not None:
        keys = bounded_side(materialize(rain.where(usable).select(*[F.col(c).alias(f"rain_{c}") for c in RAIN_SHARED_FIELDS]), "rain_hours"))
        hourly = hourly.join(keys, _matches_rain(hourly, keys), "left_anti")
    key = {"sta": "bigint", "year": "int", "day": "int", "time": "int"}
    named = hourly.select("line_id", "line", *[F.col(x).cast(kind).alias(c) for x, (c, kind) in zip(HOURLY_KEY, key.items())])
    dealt = spread_by(named, *deal_by) if deal_by else named
    rank = F.row_number().over(Window.partitionBy(*key).orderBy("line_id"))
    return dealt.withColumn("rank", rank).where("rank = 1").select("line_id", "line")


def is_rain_shape(prefix: str = "") -> Column:
    """A rain record: every field after the fifth is null."""
    return F.coalesce(*[F.col(prefix + c) for c in RAIN_ONLY_NULL_FIELDS]).isNull()


def rain_rows(records: DataFrame) -> DataFrame:
    """Records shaped like one-minute rain records."""
    return records.where(is_rain_shape())


def _rain_keys(records: DataFrame) -> DataFrame:
    return rain_rows(records).select(*[F.col(c).alias(f"rain_{c}") for c in RAIN_SHARED_FIELDS]).distinct()


def _matches_rain(candidates: DataFrame, keys: DataFrame) -> Column:
    return reduce(and_, [candidates[c].eqNullSafe(keys[f"rain_{c}"]) for c in RAIN_SHARED_FIELDS])


def split_hourly(records: DataFrame) -> DataFrame:
    """Non-rain records that equal no rain record on the five shared fields (null equals null).

    The rain side is reduced to its distinct keys first. The join is left to
    the planner: rain grows with the data, so it is not forced to broadcast,
    and adaptive execution can split a skewed key on the probe side.
    """
    candidates = records.where(~is_rain_shape())
    keys = _rain_keys(records)
    return candidates.join(keys, _matches_rain(candidates, keys), "left_anti")


def split_lost(records: DataFrame) -> DataFrame:
    """Non-rain records removed by the rain split because a rain record shares their first five fields."""
    candidates = records.where(~is_rain_shape())
    keys = _rain_keys(records)
    return candidates.join(keys, _matches_rain(candidates, keys), "left_semi")


def label_stages(parsed: DataFrame) -> DataFrame:
    """Each distinct record (with its earliest line) and the last stage of raw processing that it reaches, in ``stage``.

    ``rain``; ``lost`` (a rain record has its first five fields); ``rejected`` (unusable key); ``repeated`` (a later
    delivery of a station hour); ``off_hour``; ``hourly`` (a row of the hourly table). Copies, rain records with the same
    first fields and other deliveries all share a record's key, so one shuffle by key and one sort settle every stage.
    Sorted by its fields, a record follows its copies, and the rain record that it matches. Records without a usable key
    are only compared where the fifth field is the same too, and are spread by it.
    """
    usable = F.coalesce(valid_keys_condition(), F.lit(False))
    hours = parsed.select("line_id", *RAW_FIELDS, is_rain_shape().alias("is_rain"), usable.alias("usable"), F.when(~usable, F.col("x5")).alias("apart"))
    key = Window.partitionBy(*HOURLY_KEY, "apart")
    in_order = key.orderBy(*MEASURE_FIELDS, "line_id")
    values = F.struct(*MEASURE_FIELDS)
    last_rain = F.last(F.when(F.col("is_rain"), F.struct("x5")), ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    compared = hours.withColumn("is_copy", F.lag(values).over(in_order).eqNullSafe(values)).withColumn("last_rain", last_rain)
    lost = F.col("last_rain").isNotNull() & F.col("last_rain.x5").eqNullSafe(F.col("x5"))
    counts = F.col("usable") & ~F.col("is_rain") & ~F.col("lost")
    distinct = compared.where(~F.col("is_copy")).withColumn("lost", lost).withColumn("first", F.min(F.when(counts, F.col("line_id"))).over(key))
    stage = (
        F.when(F.col("is_rain"), "rain")
        .when(F.col("lost"), "lost")
        .when(~F.col("usable"), "rejected")
        .when(F.col("line_id") != F.col("first"), "repeated")
        .when(~on_the_hour_condition(), "off_hour")
        .otherwise("hourly")
    )
    return distinct.select("line_id", *RAW_FIELDS, stage.alias("stage"))


def fill_missing(hourly: DataFrame) -> DataFrame:
    """Every null field becomes the missing code -999."""
    return hourly.select(
        *[c for c in hourly.columns if c not in RAW_FIELDS],
        *[F.coalesce(F.col(c), F.lit(MISSING)).alias(c) for c in RAW_FIELDS],
    )


def calibrate(hourly: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Divide the calibrated measures by their station's divisor; stations without one are unchanged.

    Sentinels are divided too, exactly as the raw values are, which is why a
    calibrated -999 no longer reads as missing further down. The divisor table
    has one row per station and is broadcast behind a size check.
    """
    field_of = dict(zip(MEASURES, MEASURE_FIELDS))
    divisors = bounded_side(station_divisors(calibrations))
    joined = hourly.join(divisors, hourly["x1"] == divisors["cal_station"], "left")
    scaled = {
        field_of[m]: F.when(F.col(f"div_{m}").isNull(), F.col(field_of[m]))
        .otherwise(F.try_divide(F.col(field_of[m]), F.col(f"div_{m}")))
        .alias(field_of[m])
        for m in CALIBRATED_MEASURES
    }
    return joined.select(*[scaled.get(c, F.col(c)) for c in hourly.columns])


def key_is_valid(c: Column) -> Column:
    """A key field that is a whole number and not a sentinel (the fill turned nulls into -999)."""
    return is_whole(c) & ~c.isin(*SENTINELS)


def valid_keys_condition() -> Column:
    """Station, day and time are usable. Station ids are 64-bit; day and time must fit their integer columns."""
    station = key_is_valid(F.col("x1")) & (F.abs("x1") < float(1 << 63))
    fits = F.col("x3").between(_INT_MIN, _INT_MAX) & F.col("x4").between(_INT_MIN, _INT_MAX)
    return station & fits & key_is_valid(F.col("x3")) & key_is_valid(F.col("x4"))


def first_per_key(hourly: DataFrame) -> DataFrame:
    """Per station hour ``(x1, x2, x3, x4)``, the row that arrived first (smallest ``line_id``)."""
    w = Window.partitionBy(*HOURLY_KEY).orderBy("line_id")
    return hourly.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def on_the_hour_condition() -> Column:
    """Time written as text ends in ``00``: a multiple of 100 other than 0."""
    return ((F.col("x4") % F.lit(100.0)) == F.lit(0.0)) & (F.col("x4") != F.lit(0.0))


def hourly_columns(records: DataFrame) -> DataFrame:
    """Name the positional fields: integer keys and the 24 measures in field order."""
    return records.select(
        F.col("x1").cast("bigint").alias("sta"),
        F.col("x2").cast("int").alias("year"),
        F.col("x3").cast("int").alias("day"),
        F.col("x4").cast("int").alias("time"),
        *[F.col(f).alias(m) for f, m in zip(MEASURE_FIELDS, MEASURES)],
    )


def sentinel_log(hourly_raw: DataFrame, code: float, specs) -> DataFrame:
    """One row per cell of the hourly table equal to ``code`` (-999 or -888), over all 24 measures.

    Hours without such a cell are dropped before the others are turned into rows.
    """
    cells = [F.when(F.col(s.variable) == F.lit(code), F.col(s.variable)).alias(s.variable) for s in specs]
    found = hourly_raw.select(*HOURLY_KEY_COLUMNS, *cells).where(F.coalesce(*MEASURES).isNotNull())
    long = found.unpivot(list(HOURLY_KEY_COLUMNS), list(MEASURES), "variable_name", "value").where("value is not null")
    field = F.create_map(*[F.lit(text) for s in specs for text in (s.variable, s.field)])
    return long.select(*HOURLY_KEY_COLUMNS, field[F.col("variable_name")].alias("variable"), "value", "variable_name")


def missing_log(hourly_raw: DataFrame, specs) -> DataFrame:
    return sentinel_log(hourly_raw, MISSING, specs)


def not_collected_log(hourly_raw: DataFrame, specs) -> DataFrame:
    return sentinel_log(hourly_raw, NOT_COLLECTED, specs)
